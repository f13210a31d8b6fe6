"""The JSONL event lake: reading lines, selecting days, appending events.

Two layouts are accepted.  The collector's own files sit under
``ROOT/YYYY/MM/DD[/HH]/name.jsonl``; this package writes Spark partition
folders ``year=YYYY/month=M/day=D[/hour=H]``.  Folders always follow the time the
event was written (its arrival), never the event's own creation time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.functions.time import utc_part
from moodlake.schemas import EVENT_FIELDS
from moodlake.sources.tables import matching_folders

#: A day folder in a path, optionally followed by an hour folder, then the file name.
DAY_FOLDERS = r"(?:^|/)(\d{4})/(\d{2})/(\d{2})/(?:\d{2}/)?[^/]+$"

#: Timestamps in written events: ISO 8601 with microseconds and a +00:00 offset.
EVENT_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"

JSON_WRITE_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": EVENT_TS_FORMAT,
    "timeZone": "UTC",
}

PARTITIONINGS = {"date": ["year", "month", "day"], "hour": ["year", "month", "day", "hour"]}


def day_of_path(path: Column) -> Column:
    """Date of the ``YYYY/MM/DD`` folders in ``path``; null when it has none."""
    y = F.regexp_extract(path, DAY_FOLDERS, 1)
    m = F.regexp_extract(path, DAY_FOLDERS, 2)
    d = F.regexp_extract(path, DAY_FOLDERS, 3)
    return F.when(y != "", F.try_to_date(F.concat_ws("-", y, m, d), "yyyy-MM-dd"))


def lines_of_day(lines: DataFrame, day: str) -> DataFrame:
    """Lines of files filed under ``day`` (``YYYY-MM-DD``), daily or hourly layout."""
    y, m, d = day.split("-")
    # The cheap substring test is pushed to the scan; the regex confirms the folder shape.
    return lines.filter(F.col("path").contains(f"{y}/{m}/{d}/")).filter(
        day_of_path(F.col("path")) == F.lit(day).cast("date")
    )


def number_file_lines(raw: DataFrame) -> DataFrame:
    """Number lines 1.. per file from the scan position, without a window over a whole file.

    ``raw`` has ``path``, ``_block`` (the split's start offset in its file) and
    ``_pos`` (``monotonically_increasing_id`` taken at the scan, consecutive
    within a split).  A split's first position and line count are aggregated
    (one row per split), prefix sums over each file's splits give the split's
    first line number, and every line adds its offset within the split.  A
    huge file is thus numbered by as many tasks as it has splits.  Other columns
    of ``raw``, such as ``line``, are kept.
    """
    splits = raw.groupBy("path", "_block").agg(F.min("_pos").alias("_start"), F.count("*").alias("_n"))
    w = Window.partitionBy("path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select("path", "_block", "_start", F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_before"))
    numbered = raw.join(offsets, ["path", "_block"])
    line_no = (F.col("_before") + F.col("_pos") - F.col("_start") + 1).cast("long")
    kept = [c for c in raw.columns if c not in ("path", "_block", "_pos")]
    return numbered.select("path", line_no.alias("line_no"), *kept)


def scan_positions(lines: DataFrame) -> DataFrame:
    """``path``, ``_block``, ``_pos`` and ``line`` of a text scan (batch or stream)."""
    return lines.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )


def read_lake_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line of every file under ``root`` as ``(path, line_no, line)``; line numbers are 1-based per file."""
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(root)
    return number_file_lines(scan_positions(raw))


def partition_folders(spark: SparkSession, root: str, day: str, hour: int | None = None) -> list[str]:
    """The existing folders of one day (or hour) of a lake, in either layout; other days are not opened.

    The days lie under ``root`` or under one folder for each collector.
    """
    y, m, d = day.split("-")
    plain, named = f"{y}/{m}/{d}", f"year={int(y)}/month={int(m)}/day={int(d)}"
    if hour is not None:
        plain, named = f"{plain}/{hour:02d}", f"{named}/hour={hour}"
    return [folder for under in (root, f"{root}/*") for days in (plain, named) for folder in matching_folders(spark, f"{under}/{days}")]


def read_partition(spark: SparkSession, root: str, day: str, hour: int | None = None) -> DataFrame:
    """Lines filed under one day (or hour) of a lake root, in either layout; no rows for a day without events."""
    folders = partition_folders(spark, root.rstrip("/"), day, hour)
    if not folders:
        return spark.createDataFrame([], "path string, line_no long, line string")
    raw = spark.read.option("recursiveFileLookup", "true").option("lineSep", "\n").text(folders)
    return number_file_lines(scan_positions(raw))


def with_folders(events: DataFrame, partition_by: str = "date", ts_col: str = "ingest_ts") -> DataFrame:
    """Add the lake folder columns derived from the write time ``ts_col`` in UTC."""
    if partition_by not in PARTITIONINGS:
        raise ValueError(f"partition_by must be 'date' or 'hour', not {partition_by!r}")
    cols = [utc_part(F.col(ts_col), p).cast("int").alias(p) for p in PARTITIONINGS[partition_by]]
    return events.select("*", *cols)


def event_columns(df: DataFrame) -> list[str]:
    return [f.name for f in EVENT_FIELDS if f.name in df.columns]


def write_events(events: DataFrame, root: str, partition_by: str = "date", ts_col: str = "ingest_ts", run: int | None = None) -> DataFrame:
    """Append ``events`` as JSON lines under folders of their arrival time.

    With ``run``, the files lie in a folder ``run=N`` below these, and writing the same
    run again replaces them.

    Nulls are written out and non-ASCII text is not escaped.  A rebalance on the
    folder columns keeps files per folder few while letting adaptive execution
    split a very busy day across tasks.  Returns the rows as filed (with the
    folder columns).
    """
    filed = with_folders(events, partition_by, ts_col)
    parts = PARTITIONINGS[partition_by]
    payload = filed.select(*event_columns(filed), *parts).hint("rebalance", *parts)
    if run is None:
        writer = payload.write.mode("append").partitionBy(*parts)
    else:
        slices = payload.withColumn("run", F.lit(run)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer = slices.partitionBy(*parts, "run")
    for k, v in JSON_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.json(root)
    return filed


def write_lines(lines: DataFrame, root: str) -> None:
    """File raw lines (``path, line``) unchanged under ``year=/month=/day=`` folders of the day in their path."""
    day = day_of_path(F.col("path"))
    parts = PARTITIONINGS["date"]
    dated = lines.select("line", *[f(day).alias(p) for f, p in zip((F.year, F.month, F.dayofmonth), parts)])
    dated.hint("rebalance", *parts).write.partitionBy(*parts).option("lineSep", "\n").text(root)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    """Typed events of every JSONL file under ``root``; bad or blank lines are skipped, never fatal."""
    from moodlake.operators.events import read_events as typed

    return typed(read_lake_lines(spark, root))
