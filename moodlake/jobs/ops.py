"""Pipeline-health reports over collector outcomes, collector logs and lake files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import ops as O
from moodlake.sources.tables import arrivals, read_table


def _outcomes(spark: SparkSession, root: str) -> DataFrame:
    return arrivals(read_table(spark, root, "outcomes"))


def _logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "collector_logs")


def run_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per collector: processed, deduplicated, errors, duplicate share, elapsed time, recent rate."""
    outcomes = _outcomes(spark, root)
    return O.run_metrics(outcomes, O.trailing_rate(outcomes))


def trailing_rate(spark: SparkSession, root: str) -> DataFrame:
    """Events per minute over the trailing minute at each arrival."""
    return O.trailing_rate(_outcomes(spark, root))


def daily_dedup_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Processed, duplicates, errors and duplicate percentage per collector and day."""
    return O.daily_dedup_ratio(_outcomes(spark, root))


def collector_downtime(spark: SparkSession, root: str) -> DataFrame:
    """Gaps over 30 minutes between consecutive arrivals of a collector."""
    return O.collector_downtime(_outcomes(spark, root))


def lake_stats(spark: SparkSession, root: str) -> DataFrame:
    """Files, MiB and last modification per lake day."""
    return O.lake_stats(read_table(spark, root, "lake_files"))


def log_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Counters reported at the end of each daily collector log."""
    return O.log_metrics(_logs(spark, root))


def metric_line_series(spark: SparkSession, root: str) -> DataFrame:
    """Every complete metrics line of the collector logs as numbers."""
    return O.metric_lines(_logs(spark, root))


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Log lines per collector, day and level."""
    return O.log_level_counts(_logs(spark, root))


def collector_restarts(spark: SparkSession, root: str) -> DataFrame:
    """Metric lines and restarts per collector and day."""
    return O.collector_restarts(O.metric_lines(_logs(spark, root)))


def monitor_daily_report(spark: SparkSession, root: str) -> DataFrame:
    """Per collector and day: lake files written and the day's last log counters."""
    return O.monitor_daily_report(read_table(spark, root, "lake_files"), _logs(spark, root))
