"""Near copies by SimHash fingerprints, found through multi-index hashing.

Two fingerprints of 64 bits that differ in at most three bits differ in at most
one bit of one of their halves.  So every fingerprint is filed in a table under
the value of each half, and looks in the table under all values one bit away.
Whoever meets there is compared over all 64 bits.  A crowded bucket is split
again by the halves of the bits that its key leaves open, by the same rule, so
that no task holds more than ``CROWD`` fingerprints of a bucket.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodlake.llm.blocks import documents
from moodlake.operators.ordered import connected_components
from moodlake.session import checkpoint_root, shuffle_files_freed

#: Words of a shingle.
SHINGLE = 3
#: Bits in which linked fingerprints may differ.
RADIUS = 3
#: Fingerprints of one bucket that are compared in one task; larger buckets are split.
CROWD = 1 << 14
#: Shingles hashed at a time.
CHUNK = 1 << 16
SEED = 42

SPACES = re.compile(rb"[ \t-\r]+")


def fingerprint(text: bytes, size: int = SHINGLE) -> int:
    """The SimHash of a text: each bit is set if more than half of the shingles' XXH64 hashes have it.

    A-Z are lower-cased, words are joined by single spaces, and repeated shingles
    count each time.  A text of fewer words is one shingle; without words it is 0.
    """
    line = SPACES.sub(b" ", text.lower()).strip(b" ")
    if not line:
        return 0
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts, ends = np.append(0, gaps + 1), np.append(gaps, len(line))
    n = max(1, len(starts) - size + 1)
    ends = ends[-n:]
    ones = np.zeros(64, np.int64)
    for k in range(0, n, CHUNK):
        spans = zip(starts[k : min(n, k + CHUNK)].tolist(), ends[k : k + CHUNK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(line[a:b], SEED) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprint_texts(docs: DataFrame, size: int = SHINGLE) -> DataFrame:
    """``id, fingerprint`` (as a signed number) of every row of ``docs(id, text)``; null counts as an empty text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary())
            prints = np.array([fingerprint(t.as_py() or b"", size) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(prints)], ["id", "fingerprint"])

    return docs.select("id", "text").mapInArrow(run, f"id {docs.schema['id'].dataType.simpleString()}, fingerprint long")


# --------------------------------------------------------------------------- the index


def file_by_halves(rows: DataFrame, width: int) -> DataFrame:
    """File ``rows(bucket, open, fingerprint)`` anew by each half of their open bits.

    The open bits start at bit ``open`` and number ``2 * width``.  A fingerprint
    is filed under the half's own value (``own``) and under the values that turn
    one of its zeros into a one: of two values one bit apart, the smaller one finds
    the other.  What the key leaves open is the other half.
    """
    halves = F.explode(F.array(*[F.struct((F.col("open") + a).alias("at"), (F.col("open") + b).alias("rest")) for a, b in ((0, width), (width, 0))]))
    split = rows.select("bucket", "fingerprint", halves.alias("h")).select("bucket", "fingerprint", "h.*")
    value = F.expr(f"shiftrightunsigned(fingerprint, at) & {(1 << width) - 1}L")
    ball = F.expr(
        f"""concat(array(struct(value, true AS own)),
                   transform(filter(sequence(0, {width - 1}), b -> getbit(value, b) = 0),
                             b -> struct(value | shiftleft(1L, b) AS value, false AS own)))"""
    )
    filed = split.withColumn("value", value).select("bucket", "at", "rest", "fingerprint", F.explode(ball).alias("key"))
    return filed.select(F.xxhash64("bucket", "at", "key.value").alias("bucket"), F.col("rest").alias("open"), "fingerprint", "key.own")


def meeting(rows: DataFrame) -> DataFrame:
    """The filed rows whose bucket also holds others, one of them under its own value; ``members`` counts them."""
    bucket = Window.partitionBy("bucket")
    counted = rows.select("bucket", "open", "fingerprint", F.count("*").over(bucket).alias("members"), F.max("own").over(bucket).alias("held"))
    return counted.filter("held AND members > 1").drop("held")


def spanning_links(prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what lies within ``radius`` bits of one another: a tree for each connected part, not all pairs."""
    left, right = [], []
    free = np.unique(prints)
    while len(free):
        reached, free = free[:1], free[1:]
        while len(reached) and len(free):
            at, reached = reached[0], reached[1:]
            near = np.bitwise_count(free ^ at) <= radius
            found, free = free[near], free[~near]
            left.append(np.full(len(found), at))
            right.append(found)
            reached = np.concatenate([reached, found])
    none = np.zeros(0, prints.dtype)
    return np.concatenate([none, *left]), np.concatenate([none, *right])


def links_in_buckets(rows: DataFrame) -> DataFrame:
    """``src, dst``: fingerprints of a bucket linked at ``RADIUS`` bits, as spanning trees."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [spanning_links(np.array(members.as_py(), np.int64).view(np.uint64)) for members in batch.column("prints")]
            sides = [np.concatenate(side).view(np.int64) for side in zip(*found)] or [np.zeros(0, np.int64)] * 2
            yield pa.RecordBatch.from_arrays([pa.array(side) for side in sides], ["src", "dst"])

    return rows.groupBy("bucket").agg(F.collect_list("fingerprint").alias("prints")).select("prints").mapInArrow(run, "src long, dst long")


def near_fingerprints(prints: DataFrame) -> DataFrame:
    """``src, dst``: links that connect all distinct ``fingerprint`` values within ``RADIUS`` bits of one another."""
    crowded = prints.select(F.lit(0).cast("long").alias("bucket"), F.lit(0).alias("open"), "fingerprint")
    width, links = 32, []
    while True:
        met = meeting(file_by_halves(crowded, width)).checkpoint()
        last = width == 1  # all bits are in the key: a bucket's size then has a constant bound
        links.append(links_in_buckets(met if last else met.filter(F.col("members") <= CROWD)))
        crowded = met.filter(F.col("members") > CROWD)
        width //= 2
        if last or crowded.isEmpty():
            break
    found = links[0]
    for more in links[1:]:
        found = found.union(more)
    return found.distinct()


def simhash_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``RADIUS`` bits.

    Returns one row for every row of ``docs``: its id, ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of its group.  Null and empty
    texts have fingerprint zero and group like any other.  Repeated rows come back
    as often as they are given; a null id never names a group unless all its ids
    are null.  Other columns are ignored, and an empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    with shuffle_files_freed(docs.sparkSession):
        named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        prints = fingerprint_texts(named).checkpoint()
        distinct = prints.groupBy("fingerprint").agg(F.min("id").alias("first")).checkpoint()
        parts = connected_components(near_fingerprints(distinct)).checkpoint()
    placed = distinct.join(parts.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("component", F.coalesce("component", "fingerprint"))
    named_parts = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = placed.join(named_parts, "component").select("fingerprint", "component_id")
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return prints.join(groups, "fingerprint").select(F.col("id").alias(id_col), digits.alias("fingerprint"), "component_id")


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near copies among all documents, by their fingerprints."""
    return simhash_groups(documents(spark, sf_dir))
