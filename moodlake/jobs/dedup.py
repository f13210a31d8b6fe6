"""Text cleaning, fingerprints, dedup and ledger jobs over the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.text import CleanOptions
from moodlake.jobs.common import cleaned_arrivals, fetched, keyed_arrivals
from moodlake.operators import dedup as D
from moodlake.session import checkpoint_root, work_dir
from moodlake.sources.ledger import read_ledger, write_batch
from moodlake.sources.tables import arrivals, read_table


def clean_post_text(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every arrival (default cleaner options)."""
    return cleaned_arrivals(spark, root).select("seq", "text")


def clean_post_text_no_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned text of every arrival with the optional hashtag removal switched on."""
    return cleaned_arrivals(spark, root, CleanOptions(remove_hashtags=True)).select("seq", "text")


def content_hashes(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 content fingerprint of every arrival's cleaned text."""
    return keyed_arrivals(spark, root).select("seq", "hash")


def dedup_by_id(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of each submission id; keyless rows all kept."""
    return D.dedup_by_id(arrivals(fetched(spark, root).select("seq", "id")))


def dedup_by_content(spark: SparkSession, root: str) -> DataFrame:
    """First arrival of each content hash; rows without text all kept."""
    return D.dedup_by_content(keyed_arrivals(spark, root).select("seq", "hash"))


def dedup_posts(spark: SparkSession, root: str) -> DataFrame:
    """The collector's greedy id-or-content rule over all arrivals, no ledger."""
    checkpoint_root(spark)
    keyed = keyed_arrivals(spark, root).select("seq", "id", "id_key", "hash").checkpoint()
    return D.dedup_verdicts(keyed).select("seq", "id", "hash", "kept", "reason")


def drop_seen(spark: SparkSession, root: str) -> DataFrame:
    """Arrivals whose id and hash no earlier run recorded in the ledger."""
    seen = read_table(spark, root, "seen_keys")
    return D.drop_seen(keyed_arrivals(spark, root), seen).select("seq", "id", "hash")


def kept_after_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Rows the greedy rule keeps when the ledger's keys count as kept before every row."""
    seen = read_table(spark, root, "seen_keys")
    checkpoint_root(spark)
    keyed = keyed_arrivals(spark, root).select("seq", "id_key", "hash").checkpoint()
    return D.dedup_verdicts(keyed, seen).filter("kept")


def mark_seen(spark: SparkSession, root: str) -> DataFrame:
    """Append the kept rows' new keys to a copy of the ledger as a new batch; returns the batch."""
    seen = read_table(spark, root, "seen_keys")
    number = D.next_batch_id(seen)
    out = work_dir(spark, "ledger")
    write_batch(D.mark_seen(seen, kept_after_ledger(spark, root), number), out, number)
    return read_ledger(spark, out).select("kind", "key", "batch_id")


def seen_stats(spark: SparkSession, root: str) -> DataFrame:
    """Distinct ids and hashes recorded in the ledger."""
    return D.seen_stats(read_table(spark, root, "seen_keys"))


def ledger_compaction(spark: SparkSession, root: str) -> DataFrame:
    """The ledger compacted to one row per key, written as a new table."""
    out = work_dir(spark, "ledger-compacted")
    D.compact_ledger(read_table(spark, root, "seen_keys")).write.parquet(out)
    return spark.read.parquet(out)
