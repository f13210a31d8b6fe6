"""Pipeline health: collector outcomes, collector logs and lake files.

Per-collector sequences (trailing rates, gaps, restarts) are ordered within a
host, and one host may produce a third of all rows.  None of them windows over
a whole host: rows are cut into time buckets and each bucket sees only its own
rows plus what it needs from its neighbour.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.text import WS
from moodlake.functions.time import utc_date
from moodlake.operators.history import top_k_per_group
from moodlake.operators.ordered import with_previous
from moodlake.sources.lake import day_of_path

MIB = 1048576.0

#: A complete metrics line of the collector log; groups: time, processed,
#: deduped, dedup percentage, errors, rate, elapsed seconds.
NUM = r"(\d+(?:\.\d+)?)"
METRIC_LINE = (
    r"^\[(\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2})\] \[INFO\] \[METRICS\] "
    rf"Processed: (\d+) \| Deduped: (\d+) \({NUM}%\) \| Errors: (\d+) \| "
    rf"Rate: {NUM} events/min \| Elapsed: {NUM}s$"
)
#: Level word of a log line, in the second bracket after the time.
LEVEL_LINE = r"^\[\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\] \[([A-Za-z]+)\]"


def path_segment(path: Column, n: int) -> Column:
    """The ``n``-th (1-based) ``/``-separated segment of ``path``."""
    return F.get(F.split(path, "/"), n - 1)


def log_day(path: Column) -> Column:
    """Date in a log file's name (``...-YYYY-MM-DD.log``)."""
    return F.try_to_date(F.regexp_extract(F.element_at(F.split(path, "/"), -1), r"(\d{4}-\d{2}-\d{2})", 1), "yyyy-MM-dd")


def utc_seconds(ts: Column) -> Column:
    return F.unix_micros(ts).cast("double") / F.lit(1e6)


# --------------------------------------------------------------------------- outcomes


def outcome_counts(outcomes: DataFrame, group: list[Column]) -> DataFrame:
    """processed, duplicates and errors per group of outcome rows."""
    return outcomes.groupBy(*group).agg(
        F.count("*").alias("processed"),
        F.count_if(F.col("status") == "duplicate").alias("duplicates"),
        F.count_if(F.col("status") == "error").alias("errors"),
    )


def pct(part: Column, whole: Column) -> Column:
    """100 x part / whole rounded half-even to 2 places; 0 when whole is 0."""
    return F.when(whole > 0, F.bround(F.lit(100.0) * part / whole, 2)).otherwise(F.lit(0.0))


def daily_dedup_ratio(outcomes: DataFrame) -> DataFrame:
    per = outcome_counts(outcomes, [F.col("host"), utc_date(F.col("ingest_ts")).alias("day")])
    return per.withColumn("dedup_pct", pct(F.col("duplicates"), F.col("processed")))


def trailing_rate(outcomes: DataFrame, window_sec: int = 60) -> DataFrame:
    """Events per minute over the trailing ``window_sec`` at each arrival of a host.

    Rows are bucketed by ``window_sec``; each bucket is joined by a copy of the
    previous bucket's rows, which is all its trailing windows can reach.  The
    window itself is a RANGE frame on the arrival time; rows tied on time but
    later in ``seq`` are taken back out of the count.
    """
    us = F.unix_micros("ingest_ts")
    width = window_sec * 1_000_000
    base = outcomes.select("seq", "host", "ingest_ts", us.alias("_t"), F.floor(us / F.lit(width)).alias("_b"))
    own = base.withColumn("_own", F.lit(True))
    ahead = base.withColumn("_b", F.col("_b") + 1).withColumn("_own", F.lit(False))
    both = own.unionByName(ahead)
    frame = Window.partitionBy("host", "_b").orderBy("_t").rangeBetween(-width, 0)
    ties = Window.partitionBy("host", "_b", "_t")
    tie_pos = Window.partitionBy("host", "_b", "_t").orderBy("seq")
    counted = both.select(
        "*",
        F.count("*").over(frame).alias("_in_range"),
        F.min("_t").over(frame).alias("_first"),
        F.count("*").over(ties).alias("_ties"),
        F.row_number().over(tie_pos).alias("_tie_pos"),
    ).filter("_own")
    n = F.col("_in_range") - F.col("_ties") + F.col("_tie_pos")
    span = (F.col("_t") - F.col("_first")).cast("double") / F.lit(1e6)
    rate = F.when(span > 0, F.lit(60.0) * n / span).otherwise(F.lit(0.0))
    return counted.select("seq", "host", "ingest_ts", rate.alias("rate"))


def run_metrics(outcomes: DataFrame, rates: DataFrame) -> DataFrame:
    """Per host: totals, duplicate percentage, elapsed seconds and the last trailing rate."""
    per = outcomes.groupBy("host").agg(
        F.count("*").alias("events_processed"),
        F.count_if(F.col("status") == "duplicate").alias("events_deduplicated"),
        F.count_if(F.col("status") == "error").alias("errors"),
        (utc_seconds(F.max("ingest_ts")) - utc_seconds(F.min("ingest_ts"))).alias("_elapsed"),
    )
    last = rates.groupBy("host").agg(F.max_by("rate", F.struct("ingest_ts", "seq")).alias("_rate"))
    return per.join(last, "host", "left").select(
        "host",
        F.bround("_elapsed", 2).alias("elapsed_sec"),
        "events_processed",
        "events_deduplicated",
        "errors",
        F.bround(F.coalesce("_rate", F.lit(0.0)), 2).alias("rate_per_min"),
        pct(F.col("events_deduplicated"), F.col("events_processed")).alias("dedup_ratio_pct"),
    )


def collector_downtime(outcomes: DataFrame, gap_sec: int = 1800) -> DataFrame:
    """Consecutive arrivals of a host more than ``gap_sec`` apart."""
    linked = with_previous(
        outcomes.select("host", "seq", "ingest_ts"),
        ["host"],
        F.date_trunc("hour", F.col("ingest_ts")),
        ["ingest_ts", "seq"],
        ["ingest_ts"],
    )
    gap = utc_seconds(F.col("ingest_ts")) - utc_seconds(F.col("prev_ingest_ts"))
    return linked.filter(gap > gap_sec).select(
        "host", F.col("prev_ingest_ts").alias("gap_start"), F.col("ingest_ts").alias("gap_end"), gap.alias("seconds")
    )


# --------------------------------------------------------------------------- logs


def metric_lines(logs: DataFrame) -> DataFrame:
    """Complete metrics lines parsed into numbers; anything else is skipped."""
    line = F.col("line")

    def g(i: int) -> Column:
        return F.regexp_extract(line, METRIC_LINE, i)

    parsed = logs.filter(line.rlike(METRIC_LINE)).select(
        "path",
        "line_no",
        path_segment(F.col("path"), 2).alias("host"),
        F.try_to_timestamp(F.concat(g(1), F.lit(" +00:00")), F.lit("yyyy-MM-dd HH:mm:ss xxx")).alias("ts"),
        g(2).try_cast("long").alias("processed"),
        g(3).try_cast("long").alias("deduped"),
        g(4).try_cast("double").alias("dedup_pct"),
        g(5).try_cast("long").alias("errors"),
        g(6).try_cast("double").alias("rate"),
        g(7).try_cast("double").alias("elapsed_sec"),
    )
    return parsed.dropna()


def log_level_counts(logs: DataFrame) -> DataFrame:
    """Lines per (host, day of the log file, level); unbracketed non-blank lines are 'other'."""
    level = F.regexp_extract(F.col("line"), LEVEL_LINE, 1)
    blank = F.regexp_replace(F.col("line"), f"[{WS}]", "") == ""
    return (
        logs.filter(~blank)
        .select(
            path_segment(F.col("path"), 2).alias("host"),
            log_day(F.col("path")).alias("day"),
            F.when(level != "", level).otherwise(F.lit("other")).alias("level"),
        )
        .groupBy("host", "day", "level")
        .agg(F.count("*").alias("lines"))
    )


def collector_restarts(metrics: DataFrame) -> DataFrame:
    """Metric lines and restarts (processed falling back) per host and UTC day."""
    linked = with_previous(
        metrics.select("host", "ts", "path", "line_no", "processed"),
        ["host"],
        F.date_trunc("day", F.col("ts")),
        ["ts", "path", "line_no"],
        ["processed"],
    )
    return linked.groupBy("host", utc_date(F.col("ts")).alias("day")).agg(
        F.count("*").alias("metric_lines"),
        F.count_if(F.col("processed") < F.col("prev_processed")).alias("restarts"),
    )


def _last_value(marker: str) -> Column:
    """Digits after ``marker`` on the last (largest line_no) line containing it; 0 when none."""
    hit = F.col("line").contains(marker)
    digits = F.regexp_extract(F.col("line"), rf"{marker}[{WS}]*(\d+)", 1)
    value = F.when(digits != "", digits.cast("long"))
    last = F.max_by(F.struct(value.alias("v")), F.when(hit, F.col("line_no")))
    return F.coalesce(last.getField("v"), F.lit(0).cast("long"))


def log_metrics(logs: DataFrame, tail: int = 20) -> DataFrame:
    """Per log file: the counters its last ``tail`` lines report, and the monitor's rate."""
    last_lines = top_k_per_group(logs, ["path"], [F.col("line_no").desc()], tail)
    per = last_lines.groupBy("path").agg(
        _last_value("Processed:").alias("processed"),
        _last_value("Deduped:").alias("deduped"),
        _last_value("Errors:").alias("errors"),
    )
    return per.withColumn("rate", F.bround(F.col("processed") / F.lit(60.0), 1))


# --------------------------------------------------------------------------- lake files


def lake_stats(files: DataFrame, group: list[Column] | None = None) -> DataFrame:
    """Files, MiB and latest modification per lake day (files outside day folders ignored)."""
    dated = files.withColumn("day", day_of_path(F.col("path"))).filter(F.col("day").isNotNull())
    keys = (group or []) + [F.col("day")]
    return dated.groupBy(*keys).agg(
        F.count("*").alias("files"),
        F.bround(F.sum("size_bytes") / F.lit(MIB), 2).alias("mib"),
        F.max("modified_at").alias("last_modified"),
    )


def monitor_daily_report(files: DataFrame, logs: DataFrame) -> DataFrame:
    """Per (host, day): lake files written and the counters of that day's log."""
    lake = lake_stats(files, [path_segment(F.col("path"), 1).alias("host")])
    metrics = log_metrics(logs).select(
        path_segment(F.col("path"), 2).alias("host"), log_day(F.col("path")).alias("day"), "processed", "deduped", "errors", "rate"
    )
    both = lake.join(metrics, ["host", "day"], "full_outer")
    zero = F.lit(0).cast("long")
    return both.select(
        "host",
        "day",
        F.coalesce("files", zero).alias("files"),
        F.coalesce("mib", F.lit(0.0)).alias("mib"),
        "last_modified",
        F.coalesce("processed", zero).alias("processed"),
        F.coalesce("deduped", zero).alias("deduped"),
        F.coalesce("errors", zero).alias("errors"),
        F.coalesce("rate", F.lit(0.0)).alias("rate"),
    )
