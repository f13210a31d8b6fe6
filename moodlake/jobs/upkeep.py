"""Jobs that keep the stored posts in order.

Each writes what it changed as new tables under a fresh folder; the stored ones
stay as they are.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.jobs import lake as lake_jobs
from moodlake.operators import upkeep as U
from moodlake.operators.dedup import dedup_verdicts, mark_seen, next_batch_id, with_keys
from moodlake.operators.emotion import EmotionModel, enrich_emotion
from moodlake.operators.events import to_events
from moodlake.plans import ingest as P
from moodlake.session import work_dir
from moodlake.sources.lake import write_events, write_lines
from moodlake.sources.ledger import write_batch
from moodlake.sources.tables import arrivals, read_table

log = logging.getLogger("moodlake.upkeep")


def merge_collector_lakes(spark: SparkSession, root: str, lake: str | None = None) -> DataFrame:
    """Merge all collectors' lakes into one, each post once; returns the verdict on every line but the corrupt ones.

    The kept lines go to ``lake``, unchanged, filed by day.  Corrupt lines are set aside.
    """
    out = work_dir(spark, "merged-lakes")
    U.merge_verdicts(read_table(spark, root, "event_lines")).write.parquet(f"{out}/verdicts")
    judged = spark.read.parquet(f"{out}/verdicts")
    write_lines(judged.filter("kept"), lake or f"{out}/lake")
    judged.filter("corrupt").select("path", "line_no", "line").write.parquet(f"{out}/corrupt")
    return judged.filter("NOT corrupt").select("path", "line_no", "day", "kept", "reason")


def refresh_engagement(spark: SparkSession, root: str) -> DataFrame:
    """The post table with the newest scores and comment counts that polls have seen, as a new snapshot."""
    out = work_dir(spark, "refreshed-posts")
    polls = read_table(spark, root, "fetched_posts").select("seq", "id", "score", "num_comments")
    U.refresh_engagement(read_table(spark, root, "posts"), polls).write.parquet(f"{out}/posts")
    posts = spark.read.parquet(f"{out}/posts")
    log.info("%d posts have new engagement counts", posts.filter("changed").count())
    return posts.drop("changed")


def purge_removed_posts(spark: SparkSession, root: str) -> DataFrame:
    """Posts removed at the source that are still stored; the post table and the lake are written without them."""
    out = work_dir(spark, "purged")
    posts = read_table(spark, root, "posts")
    removed = U.removed_ids(arrivals(read_table(spark, root, "fetched_posts").select("seq", "id", "selftext"))).checkpoint()
    gone = removed.select("id", F.lit(True).alias("gone"))
    U.with_line_id(read_table(spark, root, "event_lines")).join(gone, "id", "left").write.parquet(f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    found = U.stored_of(removed, posts, lines.filter("gone").select("id"))
    posts.join(removed.withColumnRenamed("id", "post_id"), "post_id", "left_anti").select(*posts.columns).write.parquet(f"{out}/posts")
    write_lines(lines.filter("gone IS NULL"), f"{out}/lake")
    return found


def rescore_posts(spark: SparkSession, root: str, model: Callable[[], EmotionModel] | None = None) -> DataFrame:
    """Old and new prediction of every post, after scoring the whole table anew with ``model`` (default: the lexicon)."""
    out = work_dir(spark, "rescored-posts")
    U.rescore_posts(read_table(spark, root, "posts"), model).write.parquet(f"{out}/posts")
    posts = spark.read.parquet(f"{out}/posts")
    posts.groupBy("old_label", "emotion_label").agg(F.count("*").alias("posts")).write.parquet(f"{out}/moved")
    changed = ~F.col("old_label").eqNullSafe(F.col("emotion_label"))
    return posts.select("post_id", "old_label", "old_score", "emotion_label", "emotion_score", changed.alias("changed"))


def repair_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Keys of stored posts that the dedup ledger lacks, recorded as its next batch."""
    seen = read_table(spark, root, "seen_keys")
    batch = max(1, next_batch_id(seen))
    out = work_dir(spark, "repaired-ledger")
    missing = U.missing_keys(read_table(spark, root, "event_lines"), read_table(spark, root, "posts"), seen)
    missing.write.parquet(f"{out}/missing")
    found = spark.read.parquet(f"{out}/missing")
    write_batch(found, f"{out}/ledger", batch)
    return found.select("kind", "key", F.lit(batch).cast("long").alias("batch_id"), "in_lake", "in_posts")


def recover_lost_posts(spark: SparkSession, root: str, lake: str | None = None, model: Callable[[], EmotionModel] | None = None) -> DataFrame:
    """Ingest posts that the dedup ledger calls seen though neither the lake nor the post table holds them.

    A run that recorded its keys and then failed leaves such posts; every later ingest drops them.
    Posts removed at the source stay away.  The events go to ``lake``, posts with an id to a
    new snapshot of the table, and keys that the ledger lacks to its next batch, last.
    """
    out = work_dir(spark, "recovered-posts")
    seen, posts = read_table(spark, root, "seen_keys"), read_table(spark, root, "posts")
    polls = arrivals(read_table(spark, root, "fetched_posts"))
    with_keys(to_events(polls)).write.parquet(f"{out}/polled")
    polled = spark.read.parquet(f"{out}/polled")
    lost = U.lost_rows(polled.select("seq", "id_key", "hash"), U.stored_keys(read_table(spark, root, "event_lines"), posts), seen)
    removed = U.removed_ids(polls).withColumnRenamed("id", "id_key")
    kept = dedup_verdicts(lost.join(removed, "id_key", "left_anti").checkpoint()).filter("kept").checkpoint()

    events = polled.join(kept.select("seq"), "seq", "left_semi").drop("emotion_prediction")
    events = enrich_emotion(events, model).checkpoint()
    write_events(events, lake or f"{out}/lake")
    P.upsert_kept(posts, P.post_rows(events)).write.parquet(f"{out}/posts")
    batch = next_batch_id(seen)
    write_batch(mark_seen(seen, kept, batch), f"{out}/ledger", batch)
    return P.lake_rows(events).select("seq", "id", "text", "subreddit", "emotion_label", "emotion_score")


def publish_table_changes(spark: SparkSession, root: str) -> DataFrame:
    """Rows that the latest load changed in the post table: what a hosted copy of the table must receive.

    The load applies the lake's scored events and erases posts removed at the source.  New and
    updated rows go to ``upserts`` with all their columns, ids of erased ones to ``deletes``.
    """
    out = work_dir(spark, "table-changes")
    removed = U.removed_ids(arrivals(read_table(spark, root, "fetched_posts").select("seq", "id", "selftext")))
    loaded = lake_jobs.upsert_posts(spark, root).join(removed.withColumnRenamed("id", "post_id"), "post_id", "left_anti")
    U.table_changes(read_table(spark, root, "posts"), loaded).write.parquet(f"{out}/changes")
    changes = spark.read.parquet(f"{out}/changes")
    changes.filter("change <> 'delete'").select("row.*").write.parquet(f"{out}/upserts")
    changes.filter("change = 'delete'").select("post_id").write.parquet(f"{out}/deletes")
    return changes.select("post_id", "change", "changed")
