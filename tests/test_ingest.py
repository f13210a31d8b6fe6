"""The ingest chain: watch filter, dedup against the ledger, scoring, and its laws."""

from __future__ import annotations

import datetime as dt

import pytest
from models import greedy_dedup
from pyspark.sql import functions as F

from moodlake.jobs import ingest as I
from moodlake.jobs.common import keyed_arrivals
from moodlake.operators.dedup import kept_keys
from moodlake.plans import ingest as P
from moodlake.sources.lake import read_lake_lines
from moodlake.sources.tables import finished_slices

T0 = dt.datetime(2024, 3, 1, 23, 59, 0)
SCHEMA = (
    "seq long, ingest_ts timestamp, id string, title string, selftext string, created_utc double, "
    "subreddit string, score long, num_comments long"
)
# Made-up polled submissions: a watched community in two spellings, an unwatched
# one, a replayed id, a repost of the same text and a post fetched after midnight.
ROWS = [
    (1, T0, "a1", "I am so happy", None, 1709337540.25, "Cats", 3, 1),
    (2, T0 + dt.timedelta(minutes=1), "a1", "I am so happy", "", 1709337540.25, "cats", 4, 1),
    (3, T0 + dt.timedelta(minutes=2), "b2", "i am SO happy", None, 1709337600.0, "CATS", None, None),
    (4, T0 + dt.timedelta(minutes=3), "c3", "sad news", "body", 1709337000.0, "Dogs", 1, 0),
    (5, T0 + dt.timedelta(minutes=4), "d4", "afraid of the dark", None, 1709337000.0, "Birds", 1, 0),
]
WATCH = [("cats", "reddit", True, None, 10, T0), ("Birds", "reddit", False, None, 5, T0)]


def frames(spark):
    subs = spark.createDataFrame(ROWS, SCHEMA)
    watch = spark.createDataFrame(WATCH, "community string, source string, enabled boolean, query string, limit_per_call long, added_at timestamp")
    return subs, watch


def test_chain_keeps_watched_unique_posts_and_scores_them(spark):
    subs, watch = frames(spark)
    result = P.ingest(subs, watch, None)
    verdicts = {r.seq: (r.kept, r.reason) for r in result.verdicts.collect()}
    assert verdicts == {1: (True, None), 2: (False, "id"), 3: (False, "content")}
    (kept,) = P.lake_rows(result.kept).collect()
    assert (kept.seq, kept.text, kept.emotion_label) == (1, "i am so happy", "joy")
    assert (kept.year, kept.month, kept.day) == (2024, 3, 1)
    (row,) = P.post_rows(result.kept).collect()
    assert row.ok and row.engagement_score == 3 and row.subreddit == "Cats"


def test_second_run_with_its_ledger_keeps_nothing(spark):
    subs, watch = frames(spark)
    first = P.ingest(subs, watch, None)
    ledger = P.ledger_batch(first, 0)
    second = P.ingest(subs, watch, ledger)
    assert second.kept.count() == 0
    assert {r.kind for r in kept_keys(first.verdicts.filter("kept")).collect()} == {"id", "hash"}


def test_runs_that_share_a_store_file_a_post_once(spark, sf001, tmp_path):
    store = I.IngestStore(str(tmp_path / "runs"), lake=str(tmp_path / "lake"), ledger=str(tmp_path / "ledger"))
    first = I.ingest_to_lake(spark, sf001, store).count()
    assert first > 0 and read_lake_lines(spark, store.lake).count() == first
    assert I.ingest_to_lake(spark, sf001, store).count() == 0
    assert read_lake_lines(spark, store.lake).count() == first


WRITES = ["write_events", "deliver", "_write_slice", "write_batch"]


@pytest.mark.parametrize(("sink", "after"), [("file", False), ("table", True), ("topic", True)])
def test_a_failed_run_can_be_repeated(spark, tmp_path, monkeypatch, sink, after):
    """Each write of the second run fails once, before or after its files are there; the end is as if none had."""
    subs, watch = frames(spark)
    subs = subs.union(spark.createDataFrame([(9, T0, None, "", None, 1.0, "cats", None, None)], SCHEMA))  # made up: neither id nor text
    parts = [subs.filter("seq <= 2"), subs.filter("seq > 1")]
    watch = watch.withColumn("enabled", F.lit(True))

    def stored(store):
        rows = {"topic": "topics/events", "table": "posts", "file": "filed"}[sink]
        frame = spark.read.parquet(f"{store.root}/{rows}").drop("raw_data")
        lake = read_lake_lines(spark, f"{store.root}/lake").select("line").collect() if sink == "file" else []
        ledger = spark.read.parquet(f"{store.root}/ledger").collect()
        return [sorted(map(str, x)) for x in (frame.collect(), lake, ledger)]

    whole = I.IngestStore(str(tmp_path / "whole"))
    assert [I.run_ingest(p, watch, whole, sink) for p in parts] == [0, 1]
    broken = I.IngestStore(str(tmp_path / "broken"))
    I.run_ingest(parts[0], watch, broken, sink)
    calls = 0

    def failing(real, number):
        def write(*args, **kwargs):
            nonlocal calls
            calls += 1
            out = real(*args, **kwargs) if after or calls != number else None
            if calls == number:
                raise OSError("the store is away")
            return out

        return write

    for number in range(1, 9):
        calls = 0
        with monkeypatch.context() as m:
            for name in WRITES:
                m.setattr(I, name, failing(getattr(I, name), number))
            try:
                run = I.run_ingest(parts[1], watch, broken, sink)
            except OSError:
                if after and len(read_runs(spark, broken)) == 2:  # only the last write ends the run
                    break
                continue
        assert run == 1
        break
    assert number >= 3 and stored(broken) == stored(whole)


def read_runs(spark, store):
    return finished_slices(spark, store.place("ledger"), "batch_id")


def test_unknown_sinks_and_disabled_sources_write_nothing(spark, tmp_path):
    subs, watch = frames(spark)
    store = I.IngestStore(str(tmp_path / "none"))
    with pytest.raises(ValueError, match="sink"):
        I.run_ingest(subs, watch, store, "paper")
    assert I.run_ingest(subs, watch, store, enabled=False) is None
    assert not (tmp_path / "none").exists()


def test_weekly_runs_equal_a_walk_over_all_weeks(spark, sf001):
    got = {r.week_start: r for r in I.ingest_in_runs(spark, sf001).collect()}
    seen = spark.read.parquet(f"{sf001}/seen_keys.parquet").collect()
    ids, hashes = ({r.key for r in seen if r.kind == kind} for kind in ("id", "hash"))
    watched = {r.community.lower() for r in spark.read.parquet(f"{sf001}/watchlist.parquet").collect() if r.enabled}
    rows = keyed_arrivals(spark, sf001).select("seq", "id", "hash", "ingest_ts", F.lower("subreddit").alias("c")).collect()
    weeks = {}
    for r in sorted(rows, key=lambda r: r.seq):
        day = r.ingest_ts.date()
        weeks.setdefault(day - dt.timedelta(days=day.weekday()), []).append(r)
    assert got.keys() == weeks.keys() and len(weeks) > 2
    for week, arrived in sorted(weeks.items()):
        mine = [(r.seq, r.id, r.hash) for r in arrived if r.c in watched]
        kept = {seq for seq, (keep, _) in greedy_dedup(mine, ids, hashes).items() if keep}
        ids |= {i for seq, i, _ in mine if seq in kept and i}
        hashes |= {h for seq, _, h in mine if seq in kept and h}
        r = got[week]
        assert (r.processed, r.written, r.duplicates) == (len(mine), len(kept), len(mine) - len(kept))
        assert (r.unique_ids, r.unique_hashes) == (len(ids), len(hashes))
        assert r.dedup_pct == pytest.approx(100 * r.duplicates / r.processed, abs=0.0051)


def test_a_day_comes_back_from_the_lake(spark, sf001, tmp_path):
    filed = I.ingest_to_lake(spark, sf001, I.IngestStore(str(tmp_path)))
    wanted = filed.filter("year = 2024 AND month = 3 AND day = 10").select("id", "text", "subreddit", "emotion_label", "emotion_score")
    got = I.read_ingested_day(spark, sf001).cache()
    assert sorted(map(repr, got.select(*wanted.columns).collect())) == sorted(map(repr, wanted.collect())) and got.count() > 0
    titles = {r.title for r in spark.read.parquet(f"{sf001}/fetched_posts.parquet").select("title").collect()}
    assert {r.raw_text for r in got.collect()} <= titles
    assert I.read_ingested_day(spark, sf001, "1999-01-01").count() == 0


def test_topic_messages_are_keyed_by_id(spark):
    subs, watch = frames(spark)
    (msg,) = P.topic_messages(P.ingest(subs, watch, None).kept).collect()
    assert bytes(msg.key) == b"a1"
    assert b'"emotion_prediction":{"label":"joy"' in bytes(msg.value)
    assert b'"timestamp":"2024-03-01T23:59:00.250000+00:00"' in bytes(msg.value)
