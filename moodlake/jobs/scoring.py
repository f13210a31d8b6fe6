"""Emotion scoring, event shaping and lake filing over polled submissions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.jobs.common import cleaned_arrivals, fetched
from moodlake.operators import emotion as M
from moodlake.operators.events import to_events
from moodlake.schemas import EMOTIONS
from moodlake.session import work_dir
from moodlake.sources.lake import write_events


def _flat(scored: DataFrame, with_error: bool) -> DataFrame:
    p = F.col("emotion_prediction")
    cols = [
        "seq",
        p.getField("label").alias("label"),
        p.getField("score").alias("score"),
        *[p.getField("raw_scores").getField(e).alias(e) for e in EMOTIONS],
    ]
    if with_error:
        cols.append(p.getField("error").alias("error"))
    return scored.select(*cols)


def score_emotions_lexicon(spark: SparkSession, root: str) -> DataFrame:
    """Lexicon prediction (label, score, six raw scores) of every arrival's cleaned text."""
    arrivals = cleaned_arrivals(spark, root).select("seq", "text")
    return _flat(M.with_lexicon_prediction(arrivals, "text"), with_error=False)


def score_emotions_model(
    spark: SparkSession, root: str, model: Callable[[], M.EmotionModel] = M.KeywordModel
) -> DataFrame:
    """Scores of a user model (built once per task from ``model``); failures become error rows.

    The scores are written once and read back, so consumers never run the model
    a second time.
    """
    arrivals = cleaned_arrivals(spark, root).select("seq", "text")
    out = work_dir(spark, "model-scores")
    _flat(M.score_with_model(arrivals, model, "text"), with_error=True).write.parquet(out)
    return spark.read.parquet(out)


def build_events(spark: SparkSession, root: str, query: str = "") -> DataFrame:
    """Every polled submission (replays included) shaped into the nested event."""
    return to_events(fetched(spark, root), query=query)


def write_lake_layout(spark: SparkSession, root: str, partition_by: str = "date") -> DataFrame:
    """Append every built event as JSON lines under folders of its arrival time.

    Returns each written line's ``seq`` and folder fields.
    """
    events = build_events(spark, root)
    filed = write_events(events, work_dir(spark, "lake"), partition_by=partition_by)
    folders = ["year", "month", "day"] + (["hour"] if partition_by == "hour" else [])
    return filed.select("seq", *folders)
