"""Event-lake jobs over the stored lines of the lake (``event_lines``).

Each line is judged independently, so parsing, validation and flattening are
narrow projections over the scan; only the per-day summaries and the
post-table upserts shuffle.  Jobs that the pipeline runs for their side
outputs (clean and quarantined lines, rejects, set-aside lines, snapshots)
write them under a fresh folder of the session's checkpoint root and return
what they wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.text import strip_ws_col
from moodlake.operators import backfill as B
from moodlake.operators import events as E
from moodlake.operators.emotion import with_lexicon_prediction
from moodlake.session import work_dir
from moodlake.sources.lake import day_of_path, lines_of_day
from moodlake.sources.tables import read_table

#: Day a lake-day query reads when none is given.
DEFAULT_DAY = "2024-03-10"


def event_lines(spark: SparkSession, root: str) -> DataFrame:
    """The lake's lines, one row per (path, line_no)."""
    return read_table(spark, root, "event_lines")


def parse_event_lines(spark: SparkSession, root: str) -> DataFrame:
    """Every line parsed with the event schema; blank or malformed lines flagged ``corrupt``."""
    return E.parse_event_lines(event_lines(spark, root)).select(*E.PARSED_COLUMNS)


def corrupt_line_count(spark: SparkSession, root: str) -> DataFrame:
    """Number of corrupt lines in the lake (one row)."""
    return parse_event_lines(spark, root).agg(F.count_if("corrupt").alias("corrupt_lines"))


def read_lake_day(spark: SparkSession, root: str, day: str = DEFAULT_DAY) -> DataFrame:
    """Lines filed under ``day`` by their folders, daily or hourly layout, unchanged."""
    return lines_of_day(event_lines(spark, root), day).select("path", "line_no", "line")


def _parsed_with_variant(spark: SparkSession, root: str) -> DataFrame:
    return E.parse_event_lines(event_lines(spark, root), keep_variant=True).filter(~F.col("corrupt"))


def split_scored(spark: SparkSession, root: str) -> DataFrame:
    """Tag non-corrupt lines ``scored``; the scored and unscored sides are written apart.

    One pass writes every line under ``side=scored|unscored|corrupt``; reading
    back two sides prunes folders instead of filtering on parsed fields (a
    filter there would be pushed into the parsing and re-parse each line).
    """
    parsed = E.parse_event_lines(event_lines(spark, root), keep_variant=True)
    flag = E.scored_flag(F.col("v"))
    side = F.when(F.col("corrupt"), "corrupt").when(flag, "scored").otherwise("unscored")
    out = work_dir(spark, "split-scored")
    parsed.select("path", "line_no", "id", flag.alias("scored"), side.alias("side")).write.partitionBy("side").parquet(out)
    written = spark.read.parquet(out)
    return written.filter(F.col("side").isin("scored", "unscored")).select("path", "line_no", "id", "scored")


def flatten_post_rows(spark: SparkSession, root: str) -> DataFrame:
    """Post rows of non-corrupt lines; rows missing a required field go to a rejects table."""
    rows = E.flatten_post_rows(_parsed_with_variant(spark, root)).checkpoint()
    rows.filter(~F.col("ok")).select("path", "line_no", "reason").write.parquet(work_dir(spark, "flatten-rejects"))
    return rows


def validate_events_collected(spark: SparkSession, root: str) -> DataFrame:
    """Contract rules each non-corrupt line breaks, as the collector writes events."""
    return E.validate_events(event_lines(spark, root), "collected")


def validate_events_declared(spark: SparkSession, root: str) -> DataFrame:
    """Contract rules each non-corrupt line breaks under the declared schema (UUID ids, no extras)."""
    return E.validate_events(event_lines(spark, root), "declared")


def _judged_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each line with ``corrupt`` and its sorted ``violations`` (null when corrupt)."""
    parsed = E.parse_event_lines(event_lines(spark, root), keep_variant=True)
    keys = F.json_object_keys(strip_ws_col(F.col("line")))
    return parsed.select(
        "path",
        "line_no",
        "line",
        "corrupt",
        F.when(~F.col("corrupt"), E.violations_col(F.col("v"), keys, "collected")).alias("violations"),
    )


def violation_summary(spark: SparkSession, root: str) -> DataFrame:
    """Lines breaking each rule per lake day, plus a 'corrupt' row per day."""
    judged = _judged_lines(spark, root)
    rules = F.when(F.col("corrupt"), F.array(F.lit("corrupt"))).otherwise(F.col("violations"))
    return (
        judged.select(day_of_path(F.col("path")).alias("day"), F.explode(rules).alias("rule"))
        .groupBy("day", "rule")
        .agg(F.count("*").alias("lines"))
    )


def quarantine_bad_lines(spark: SparkSession, root: str) -> DataFrame:
    """Status of each line; valid events and quarantined raw lines are written apart."""
    judged = _judged_lines(spark, root)
    reason = F.when(F.col("corrupt"), F.lit("corrupt")).otherwise(F.get(F.col("violations"), 0))
    tagged = judged.select(
        "path",
        "line_no",
        "line",
        F.when(reason.isNull(), "valid").otherwise("quarantined").alias("status"),
        reason.alias("reason"),
    )
    out = work_dir(spark, "quarantine")
    tagged.write.partitionBy("status").parquet(out)
    written = spark.read.parquet(out)
    return written.select("path", "line_no", "status", "reason")


def prediction_failures_daily(spark: SparkSession, root: str) -> DataFrame:
    """Lines whose prediction failed, per lake day and error message."""
    parsed = _parsed_with_variant(spark, root)
    failed = parsed.filter(F.col("prediction_error").isNotNull())
    return failed.groupBy(day_of_path(F.col("path")).alias("day"), F.col("prediction_error").alias("error")).agg(
        F.count("*").alias("lines")
    )


def backfill_emotions(spark: SparkSession, root: str) -> DataFrame:
    """Keep usable predictions, score the rest with the lexicon; lines without text set aside.

    Every line is judged in one pass and written under ``side=`` folders
    (``kept``, ``no_text``, ``corrupt``); the result is the ``kept`` folder.
    """
    parsed = E.parse_event_lines(event_lines(spark, root), keep_variant=True)
    usable = E.scored_flag(F.col("v"))
    side = F.when(F.col("corrupt"), "corrupt").when(F.col("text").isNull(), "no_text").otherwise("kept")
    lines = parsed.select(
        "path",
        "line_no",
        "line",
        "id",
        side.alias("side"),
        usable.alias("_usable"),
        F.when(~usable & F.col("text").isNotNull(), F.col("text")).alias("_to_score"),
        F.try_variant_get(F.col("v"), "$.emotion_prediction.label", "string").alias("_label"),
        F.col("emotion_score").alias("_score"),
    )
    scored = with_lexicon_prediction(lines, "_to_score", "_pred")
    judged = scored.select(
        "path",
        "line_no",
        "id",
        F.when(F.col("side") != "kept", F.col("line")).alias("line"),
        F.when(F.col("_usable"), F.col("_label")).otherwise(F.col("_pred.label")).alias("label"),
        F.when(F.col("_usable"), F.col("_score")).otherwise(F.col("_pred.score")).alias("score"),
        (~F.col("_usable")).alias("rescored"),
        "side",
    )
    out = work_dir(spark, "backfill-emotions")
    judged.write.partitionBy("side").parquet(out)
    return spark.read.parquet(out).filter(F.col("side") == "kept").select("path", "line_no", "id", "label", "score", "rescored")


def _backfill(spark: SparkSession, root: str) -> tuple[DataFrame, str]:
    """Judge and score every line once, written to a fresh folder; returns (outcomes, folder)."""
    out = work_dir(spark, "backfill")
    B.backfill_lines(event_lines(spark, root)).write.parquet(f"{out}/lines")
    return spark.read.parquet(f"{out}/lines"), out


def backfill_line_report(spark: SparkSession, root: str) -> DataFrame:
    """Per line: loaded ('success') or not ('error'), and whether it was scored anew."""
    outcomes, _ = _backfill(spark, root)
    return outcomes.select("path", "line_no", "status", "rescored")


def backfill_posts(spark: SparkSession, root: str) -> DataFrame:
    """The post table after loading the lake: a new snapshot, the counts and set-aside lines written."""
    outcomes, out = _backfill(spark, root)
    outcomes.groupBy("status").agg(F.count("*").alias("lines")).write.parquet(f"{out}/counts")
    outcomes.filter(F.col("status") == "error").select("path", "line_no", "line").write.parquet(f"{out}/failed")
    updates = outcomes.filter(F.col("status") == "success")
    B.upsert(read_table(spark, root, "posts"), updates).write.parquet(f"{out}/posts")
    return spark.read.parquet(f"{out}/posts")


def upsert_posts(spark: SparkSession, root: str) -> DataFrame:
    """The post table after applying already-scored lake lines; written as a new snapshot."""
    updates = B.scored_updates(event_lines(spark, root))
    out = work_dir(spark, "posts-snapshot")
    B.upsert(read_table(spark, root, "posts"), updates).write.parquet(out)
    return spark.read.parquet(out)


def reconcile_lake_posts(spark: SparkSession, root: str) -> DataFrame:
    """Ids only in the lake, only in the post table, or whose text differs."""
    parsed = E.parse_event_lines(event_lines(spark, root))
    return B.reconcile(B.last_lake_text(parsed), read_table(spark, root, "posts"))
