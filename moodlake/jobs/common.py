"""Shared inputs of the table-level jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.once import with_columns_once
from moodlake.functions.text import CleanOptions, clean_text_col, post_text_col
from moodlake.operators.dedup import with_keys
from moodlake.sources.tables import arrivals, read_table


def fetched(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fetched_posts")


def cleaned_arrivals(spark: SparkSession, root: str, opts: CleanOptions | None = None) -> DataFrame:
    """Polled submissions, one row per arrival, with the cleaned post text as ``text``."""
    subs = arrivals(fetched(spark, root))
    return with_columns_once(subs, {"text": clean_text_col(post_text_col(F.col("title"), F.col("selftext")), opts)})


def keyed_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned arrivals with the dedup keys ``id_key`` and ``hash``."""
    return with_keys(cleaned_arrivals(spark, root))
