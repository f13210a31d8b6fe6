"""Readers for the tables a deployment keeps as Parquet under one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "fetched_posts",
    "posts",
    "event_lines",
    "lake_files",
    "seen_keys",
    "outcomes",
    "collector_logs",
    "watchlist",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``{root}/{name}.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def arrivals(df: DataFrame) -> DataFrame:
    """One row per arrival: replays after a restart repeat an arrival's row exactly.

    Rows sharing a ``seq`` are identical copies, so a distinct over the whole
    row keeps one per ``seq``.  It plans as a hash aggregate with partial
    aggregation on every map task (no sort), which ``dropDuplicates(["seq"])``
    would not: keeping the first of each string column forces a sort-based
    aggregate.
    """
    return df.distinct()


def _file_system(spark: SparkSession, path: str):
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the store it names; other errors are raised, not taken for an empty table."""
    target, fs = _file_system(spark, path)
    return fs.exists(target)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """The names directly under ``path``; none if it does not exist."""
    target, fs = _file_system(spark, path)
    return [f.getPath().getName() for f in fs.listStatus(target)] if fs.exists(target) else []


def matching_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The existing paths that a glob pattern names; only its own levels are listed."""
    target, fs = _file_system(spark, pattern)
    return [f.getPath().toString() for f in fs.globStatus(target) or []]


def finished_slices(spark: SparkSession, root: str, name: str) -> list[int]:
    """The numbers of the folders ``name=N`` under ``root`` whose write came to its end."""
    numbers = [int(n.split("=")[1]) for n in folder_names(spark, root) if n.startswith(f"{name}=")]
    return sorted(n for n in numbers if folder_exists(spark, f"{root}/{name}={n}/_SUCCESS"))
