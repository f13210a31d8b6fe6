"""Batch ingest runs: polled submissions to the lake, the post table or a topic.

Runs that share an :class:`IngestStore` build on one another: a post is kept once over
all of them.  A run writes its sink first, then its reports, and its keys to the ledger
last; only then does it count as done.  Everything it writes carries the run's number.
A run that failed has left no keys, so the next one takes the same number and replaces
whatever the failed one wrote: nothing is lost and nothing comes twice.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.functions.time import utc_date
from moodlake.operators.dedup import next_batch_id
from moodlake.operators.emotion import EmotionModel
from moodlake.plans import ingest as P
from moodlake.schemas import POST_ROW
from moodlake.session import work_dir
from moodlake.sources.lake import read_partition, write_events
from moodlake.sources.ledger import read_ledger, write_batch
from moodlake.sources.tables import arrivals, finished_slices, read_table
from moodlake.sources.topic import TopicConfig, deliver

log = logging.getLogger("moodlake.ingest")


@dataclass(frozen=True)
class IngestStore:
    """Where runs write: all under ``root``, save what is given a place of its own."""

    root: str
    lake: str | None = None
    ledger: str | None = None
    posts: str | None = None
    topic: TopicConfig | None = None

    def place(self, name: str) -> str:
        return getattr(self, name, None) or f"{self.root}/{name}"


def _write_slice(df: DataFrame, folder: str, run: int) -> DataFrame:
    """Write the part of a table that belongs to ``run``, replacing an earlier attempt; returns it as stored."""
    df.write.mode("overwrite").parquet(f"{folder}/run={run}")
    return df.sparkSession.read.parquet(f"{folder}/run={run}")


def current_posts(spark: SparkSession, store: IngestStore, first: DataFrame | None = None, before: int | None = None) -> DataFrame:
    """The newest snapshot of the post table (of runs below ``before``), else ``first``, the table before any run."""
    runs = [n for n in finished_slices(spark, store.place("posts"), "run") if before is None or n < before]
    if runs:
        return spark.read.parquet(f"{store.place('posts')}/run={runs[-1]}")
    return spark.createDataFrame([], POST_ROW) if first is None else first


def _to_file(kept: DataFrame, store: IngestStore, run: int, posts: DataFrame | None) -> None:
    write_events(kept, store.place("lake"), run=run)
    _write_slice(P.lake_rows(kept), store.place("filed"), run)


def _to_table(kept: DataFrame, store: IngestStore, run: int, posts: DataFrame | None) -> None:
    rows = P.post_rows(kept).checkpoint()
    _write_slice(rows.filter("not ok").select("seq", "reason", "raw_data"), store.place("rejects"), run)
    _write_slice(P.upsert_kept(current_posts(kept.sparkSession, store, posts, run), rows), store.place("posts"), run)


def _to_topic(kept: DataFrame, store: IngestStore, run: int, posts: DataFrame | None) -> None:
    topic = store.topic or TopicConfig(topic="events", folder=store.place("topics"))
    deliver(P.topic_messages(kept), topic, run)


SINKS = {"file": _to_file, "table": _to_table, "topic": _to_topic}


def run_ingest(
    submissions: DataFrame,
    watchlist: DataFrame,
    store: IngestStore,
    sink: str = "file",
    enabled: bool = True,
    seen: DataFrame | None = None,
    posts: DataFrame | None = None,
    model: Callable[[], EmotionModel] | None = None,
    host: str = "spark-ingest",
) -> int | None:
    """Ingest ``submissions`` into ``sink`` (``file``, ``table`` or ``topic``); returns the run's number.

    ``seen`` holds keys recorded before the store's first run, ``posts`` the post table
    of that time.  A disabled source writes nothing and returns None.  To repeat a
    failed run, pass the same submissions again; later ones may follow them.
    """
    if sink not in SINKS:
        raise ValueError(f"sink must be one of {', '.join(SINKS)}, not {sink!r}")
    if not enabled:
        return None
    spark = submissions.sparkSession
    ledger = read_ledger(spark, store.place("ledger"))
    ledger = ledger if seen is None else ledger.unionByName(seen)
    done = finished_slices(spark, store.place("ledger"), "batch_id")
    run = done[-1] + 1 if done else next_batch_id(ledger)
    result = P.ingest(arrivals(submissions), watchlist, ledger, model=model)
    SINKS[sink](result.kept.checkpoint(), store, run, posts)
    outcomes = _write_slice(P.outcomes(result, host, run), store.place("outcomes"), run)
    summary = _write_slice(P.metrics_summary(outcomes), store.place("metrics"), run)
    log.info("run %d %s", run, P.summary_line(summary.first()))
    write_batch(P.ledger_batch(result, run), store.place("ledger"), run)
    return run


# --------------------------------------------------------------------------- jobs over the stored tables


def _ingest_all(spark: SparkSession, root: str, store: IngestStore, sink: str) -> int:
    tables = {name: read_table(spark, root, name) for name in ("fetched_posts", "watchlist", "seen_keys")}
    posts = read_table(spark, root, "posts") if sink == "table" else None
    return run_ingest(tables["fetched_posts"], tables["watchlist"], store, sink, seen=tables["seen_keys"], posts=posts)


def ingest_to_lake(spark: SparkSession, root: str, store: IngestStore | None = None) -> DataFrame:
    """Kept, scored events appended to the lake by arrival day; returns what was filed."""
    store = store or IngestStore(work_dir(spark, "ingest-lake"))
    run = _ingest_all(spark, root, store, "file")
    return spark.read.parquet(f"{store.place('filed')}/run={run}")


def ingest_to_table(spark: SparkSession, root: str, store: IngestStore | None = None) -> DataFrame:
    """The post table after upserting the run's kept posts; rejects kept apart."""
    store = store or IngestStore(work_dir(spark, "ingest-table"))
    _ingest_all(spark, root, store, "table")
    return current_posts(spark, store)


def ingest_to_topic(spark: SparkSession, root: str, topic: TopicConfig | None = None) -> DataFrame:
    """The run's kept events as keyed messages, delivered to ``topic`` or else to a folder."""
    store = IngestStore(work_dir(spark, "ingest-topic"))
    run = _ingest_all(spark, root, store, "topic")
    messages = spark.read.parquet(f"{store.place('topics')}/events/run={run}")
    if topic:
        deliver(messages, topic)
    return messages


def read_ingested_day(spark: SparkSession, root: str, day: str = "2024-03-10") -> DataFrame:
    """Ingest into a new lake and read the events filed under one day back from it."""
    from moodlake.operators.events import read_events

    store = IngestStore(work_dir(spark, "ingest-day"))
    _ingest_all(spark, root, store, "file")
    return read_events(read_partition(spark, store.place("lake"), day)).select(
        "id",
        "text",
        "raw_text",
        "timestamp",
        "meta.subreddit",
        "engagement.score",
        "engagement.num_comments",
        F.col("emotion_prediction.label").alias("emotion_label"),
        F.col("emotion_prediction.score").alias("emotion_score"),
    )


def ledger_growth(ledger: DataFrame, runs: DataFrame) -> DataFrame:
    """For each ``run``: the distinct ids and hashes that the ledger held after it."""
    firsts = ledger.groupBy("kind", "key").agg(F.min("batch_id").alias("run"))
    new = firsts.groupBy("run").agg(F.count_if(F.col("kind") == "id").alias("ids"), F.count_if(F.col("kind") == "hash").alias("hashes"))
    new = new.unionByName(runs.select("run", F.lit(0).alias("ids"), F.lit(0).alias("hashes"))).groupBy("run").agg(F.sum("ids").alias("ids"), F.sum("hashes").alias("hashes"))
    so_far = Window.orderBy("run").rowsBetween(Window.unboundedPreceding, 0)  # one row a run
    totals = new.select("run", F.sum("ids").over(so_far).alias("unique_ids"), F.sum("hashes").over(so_far).alias("unique_hashes"))
    return runs.select("run").join(totals, "run")


def ingest_in_runs(spark: SparkSession, root: str, store: IngestStore | None = None, sink: str = "file") -> DataFrame:
    """Ingest the polled submissions week by week, as a scheduler does; one row for each week.

    A week runs from Monday to Sunday by the UTC date of arrival.  Weeks share the
    store, so a post that any earlier week kept is a duplicate.
    """
    store = store or IngestStore(work_dir(spark, "ingest-runs"))
    fetched, seen = read_table(spark, root, "fetched_posts"), read_table(spark, root, "seen_keys")
    monday = F.date_trunc("week", utc_date(F.col("ingest_ts"))).cast("date")
    weeks = sorted(r.week for r in fetched.select(monday.alias("week")).distinct().collect())
    runs = []
    for week in weeks:
        part = fetched.filter(utc_date(F.col("ingest_ts")).between(week, week + timedelta(days=6)))
        runs.append((week, run_ingest(part, read_table(spark, root, "watchlist"), store, sink, seen=seen, posts=read_table(spark, root, "posts"))))
    numbered = spark.createDataFrame(runs, "week_start date, run long")
    if not runs:
        metrics = spark.createDataFrame([], "run long, events_processed long, events_deduplicated long, dedup_ratio_pct double")
    else:
        metrics = spark.read.parquet(store.place("metrics"))
    growth = ledger_growth(read_ledger(spark, store.place("ledger")).unionByName(seen), numbered)
    processed, duplicates = F.col("events_processed"), F.col("events_deduplicated")
    return numbered.join(metrics, "run").join(growth, "run").select(
        "week_start",
        processed.alias("processed"),
        (processed - duplicates).alias("written"),
        duplicates.alias("duplicates"),
        F.col("dedup_ratio_pct").alias("dedup_pct"),
        "unique_ids",
        "unique_hashes",
    )
