"""Exact duplicates through an extendible-hash index on shared files.

A directory maps the leading bits of a text's 64-bit hash to buckets.  A bucket
with more than ``capacity`` different hashes splits on its next bit, which
doubles the directory where needed.  Rows go to the bucket that owns their
hash.  There texts with equal hashes form a chain, told apart by their bytes,
and each link of the chain settles which row stays.  Every bucket is a folder of
shared Parquet files, so a lost task only rereads its own range of hashes.

Only built-in DataFrame functions are used.  Copies meet on the task that reads
them before they travel, so a text that fills a third of the table sends one row
per task to its bucket.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.llm.blocks import documents
from moodlake.session import work_dir

CAPACITY = 1_000_000
#: A directory of at most this many pointers (24 bytes each) is sent to every task; a larger one is joined by a shuffle.
SENT_POINTERS = 1 << 20


def leading_bits(hash: Column, depth: int) -> Column:
    return F.shiftrightunsigned(F.shiftrightunsigned(hash, 63 - depth), 1)  # a shift by 64 would do nothing


def grow_directory(hashes: DataFrame, capacity: int = CAPACITY) -> tuple[DataFrame, int]:
    """``cell, depth, bucket`` for each ``n``-bit beginning ``cell`` of a hash, and ``n``.

    ``hashes`` holds each hash once.  The directory starts with the buckets that
    evenly spread hashes would fill, and overfull ones split until none is left.
    """
    depth = max(0, int(log2(max(hashes.count(), 1) / capacity)))
    left, buckets = hashes, None
    while True:
        load = left.groupBy(leading_bits(F.col("hash"), depth).alias("bucket")).agg(F.count("*").alias("load")).checkpoint()
        fits = load.filter(F.col("load") <= capacity).select(F.lit(depth).alias("depth"), "bucket")
        buckets = fits if buckets is None else buckets.union(fits)
        overfull = load.filter(F.col("load") > capacity).select("bucket")
        if overfull.isEmpty():
            break
        left = left.withColumn("bucket", leading_bits(F.col("hash"), depth)).join(overfull, "bucket", "left_semi").select("hash")
        depth += 1
    width = F.expr(f"shiftleft(1L, {depth} - depth)")  # pointers to one bucket
    cells = F.sequence(F.col("bucket") * width, (F.col("bucket") + 1) * width - 1)
    return buckets.select(F.explode(cells).alias("cell"), "depth", "bucket"), depth


def build_index(
    docs: DataFrame,
    path: str,
    capacity: int = CAPACITY,
    key: str = "doc_id",
    text: str = "text",
    hashed: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Write the index of ``docs`` to the new shared folder ``path`` and return it.

    One row per different text: ``hash, link, text_sha256, keep_id, group_size,
    depth, bucket``; ``link`` numbers the texts that share a hash, from 0.
    """
    spark = docs.sparkSession
    body = F.coalesce(F.col(text), F.lit(""))
    rows = docs.select(F.col(key).alias("id"), body.alias("body"), hashed(body).alias("hash"))
    rows.select("hash").distinct().write.parquet(f"{path}/hashes")
    directory, depth = grow_directory(spark.read.parquet(f"{path}/hashes"), capacity)
    if 1 << depth <= SENT_POINTERS:
        directory = F.broadcast(directory)
    filed = rows.withColumn("cell", leading_bits(F.col("hash"), depth)).join(directory, "cell")
    texts = filed.groupBy("depth", "bucket", "hash", "body").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    links = texts.select("hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size", "depth", "bucket")
    chain = Window.partitionBy("depth", "bucket", "hash").orderBy("text_sha256")
    owned = links.repartition("depth", "bucket").withColumn("link", F.row_number().over(chain) - 1)
    owned.write.partitionBy("depth", "bucket").parquet(f"{path}/buckets")
    return spark.read.schema(owned.schema).parquet(f"{path}/buckets")


def exact_duplicates(docs: DataFrame, index: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: key, keep_id, group_size, kept and text_sha256.

    Texts are equal when their bytes are; null counts as empty.  Of equal texts
    the row with the largest id is kept.  Rows that repeat an id with the same
    text share its verdict.  A null id loses to any other; if all are null, all
    are kept.  Other columns of ``docs`` are ignored, whatever their names.
    """
    rows = docs.select(F.col(key).alias(key), F.sha2(F.coalesce(F.col(text), F.lit("")), 256).alias("text_sha256"))
    found = rows.join(index.select("text_sha256", "keep_id", "group_size"), "text_sha256")
    return found.select(key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def find_duplicates(docs: DataFrame) -> DataFrame:
    """Index ``docs`` in a fresh shared folder and judge every row."""
    return exact_duplicates(docs, build_index(docs, work_dir(docs.sparkSession, "text-index")))


def keep_one_of_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The kept row of every distinct text, with all its columns; of repeated rows one stays."""
    index = build_index(docs, work_dir(docs.sparkSession, "text-index"), key=key, text=text)
    kept = index.select(F.col("text_sha256").alias("_kept_text"), F.col("keep_id").alias("_keep_id"))
    named = docs.withColumn("_text", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    rows = named.join(kept, (F.col("_text") == F.col("_kept_text")) & F.col(key).eqNullSafe(F.col("_keep_id")), "left_semi")
    return rows.dropDuplicates(["_text", key]).drop("_text")


def exact_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find every document's exact copies and keep one of each text."""
    return find_duplicates(documents(spark, sf_dir))
