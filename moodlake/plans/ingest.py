"""The ingest chain: polled submissions to cleaned, deduplicated, scored events.

One run (or one micro-batch of a stream) goes:

1. keep submissions of enabled watched communities (case-insensitive);
2. shape each into the nested event;
3. decide duplicates with the greedy id-or-content rule, the ledger's keys
   counting as kept before every row;
4. score the kept events with the lexicon model (or a user model).

Sinks then append the events to the lake, upsert them into the post table or
send them to a topic, and every run appends its kept keys to the ledger, one
outcome row per arrival and a metrics summary.  Writes of a batch are keyed by
its batch id, so a retried batch replaces its own output instead of adding to
it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.time import utc_part
from moodlake.operators import dedup as D
from moodlake.operators.backfill import upsert
from moodlake.operators.emotion import EmotionModel, enrich_emotion
from moodlake.operators.events import event_json, to_events
from moodlake.operators.history import community_col
from moodlake.schemas import LEDGER


@dataclass
class IngestResult:
    verdicts: DataFrame  # seq, ingest_ts, id_key, hash, kept, reason
    kept: DataFrame  # scored events of kept rows, with seq and ingest_ts


def watched(submissions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Submissions whose community is an enabled watchlist entry, compared case-insensitively."""
    enabled = watchlist.filter("enabled").select(community_col("community").alias("_c")).distinct()
    return submissions.join(enabled, community_col("subreddit") == F.col("_c"), "left_semi")


def ingest(
    submissions: DataFrame,
    watchlist: DataFrame,
    ledger: DataFrame | None,
    query: str = "",
    model: Callable[[], EmotionModel] | None = None,
) -> IngestResult:
    """Run the chain over ``submissions`` (one row per arrival ``seq``)."""
    events = to_events(watched(submissions, watchlist), query=query)
    keyed = D.with_keys(events).checkpoint()
    found = D.dedup_verdicts(keyed.select("seq", "ingest_ts", "id_key", "hash"), ledger)
    if ledger is not None:
        found = _without_filed_again(found, ledger)
    verdicts = found.checkpoint()  # the ledger, the outcomes and the sink all read it
    kept = keyed.join(verdicts.filter("kept").select("seq"), "seq", "left_semi").drop("emotion_prediction")
    return IngestResult(verdicts=verdicts, kept=enrich_emotion(kept, model))


def _keyless() -> Column:
    return F.col("id_key").isNull() & F.col("hash").isNull()


def _without_filed_again(verdicts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Arrivals without id and text count as duplicates (``seq``) if an earlier run filed the same arrival."""
    filed = D.ledger_keys(ledger, "seq").select(F.col("key").cast("long").alias("seq"))
    again = verdicts.filter(_keyless()).join(filed, "seq", "left_semi").select("seq", F.lit(True).alias("_again"))
    known = verdicts.join(again, "seq", "left")
    return known.select(
        *[c for c in verdicts.columns if c not in ("kept", "reason")],
        (F.col("kept") & F.col("_again").isNull()).alias("kept"),
        F.when(F.col("_again"), "seq").otherwise(F.col("reason")).alias("reason"),
    )


def ledger_batch(result: IngestResult, batch_id: int) -> DataFrame:
    """Ledger rows of a run, tagged with ``batch_id``: the kept rows' ids and hashes, or ``seq`` where a row has neither."""
    kept = result.verdicts.filter("kept")
    arrivals = kept.filter(_keyless()).select(F.lit("seq").alias("kind"), F.col("seq").cast("string").alias("key"))
    keys = D.kept_keys(kept).union(arrivals)
    return keys.select("kind", "key", F.lit(batch_id).cast("long").alias("batch_id")).select(
        *[f.name for f in LEDGER.fields]
    )


def outcomes(result: IngestResult, host: str, batch_id: int) -> DataFrame:
    """One outcome row per arrival: ``written`` or ``duplicate``."""
    status = F.when(F.col("kept"), "written").otherwise("duplicate")
    return result.verdicts.select(
        "seq", "ingest_ts", F.lit(host).alias("host"), status.alias("status"), F.lit(batch_id).cast("long").alias("batch_id")
    )


def metrics_summary(outcome_rows: DataFrame) -> DataFrame:
    """Processed, deduplicated, errors and duplicate percentage of a run (one row)."""
    return outcome_rows.agg(
        F.count("*").alias("events_processed"),
        F.count_if(F.col("status") == "duplicate").alias("events_deduplicated"),
        F.count_if(F.col("status") == "error").alias("errors"),
    ).withColumn(
        "dedup_ratio_pct",
        F.when(F.col("events_processed") > 0, F.bround(F.lit(100.0) * F.col("events_deduplicated") / F.col("events_processed"), 2)).otherwise(0.0),
    )


def summary_line(row) -> str:
    """The metrics line a run logs."""
    return (
        f"[METRICS] Processed: {row['events_processed']} | Deduped: {row['events_deduplicated']} "
        f"({row['dedup_ratio_pct']}%) | Errors: {row['errors']}"
    )


def lake_rows(kept: DataFrame) -> DataFrame:
    """The report of what was filed: seq, event fields, label, score and arrival folders."""
    return kept.select(
        "seq",
        "id",
        "text",
        F.col("meta.subreddit").alias("subreddit"),
        F.col("emotion_prediction.label").alias("emotion_label"),
        F.col("emotion_prediction.score").alias("emotion_score"),
        *[utc_part(F.col("ingest_ts"), p).cast("int").alias(p) for p in ("year", "month", "day")],
    )


def post_rows(kept: DataFrame) -> DataFrame:
    """Kept events as post rows with ``ok``/``reason`` (flatten rules) and the arrival time."""
    pred = F.col("emotion_prediction")
    reason = (
        F.when(F.col("id").isNull() | (F.col("id") == ""), "id")
        .when(F.col("text").isNull(), "text")
        .when(pred.getField("label").isNull(), "label")
        .when(pred.getField("score").isNull(), "score")
    )
    return kept.select(
        "seq",
        "ingest_ts",
        reason.isNull().alias("ok"),
        reason.alias("reason"),
        F.col("id").alias("post_id"),
        "text",
        F.coalesce(F.col("meta.subreddit"), F.lit("unknown")).alias("subreddit"),
        pred.getField("label").alias("emotion_label"),
        pred.getField("score").alias("emotion_score"),
        F.coalesce(F.col("engagement.score"), F.lit(0).cast("long")).alias("engagement_score"),
        F.coalesce(F.col("engagement.num_comments"), F.lit(0).cast("long")).alias("num_comments"),
        event_json(kept).alias("raw_data"),
    )


def upsert_kept(posts: DataFrame, rows: DataFrame) -> DataFrame:
    """The post table after upserting ok rows; new ids take their arrival time as ``created_at``."""
    ok = rows.filter("ok").withColumn("created_at", F.col("ingest_ts"))
    return upsert(posts, ok.drop("ok", "reason", "ingest_ts"), order=["seq"])


def topic_messages(kept: DataFrame) -> DataFrame:
    """Keyed messages: UTF-8 id (empty when missing) and the event as UTF-8 JSON."""
    key = F.encode(F.coalesce(F.col("id"), F.lit("")), "UTF-8")
    return kept.select(key.alias("key"), F.encode(event_json(kept), "UTF-8").alias("value"))
