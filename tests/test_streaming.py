"""Streams in which copies of an arrival come again in a later batch."""

from __future__ import annotations

import datetime as dt
import json
from pathlib import Path

from moodlake.operators import analytics as A
from moodlake.streaming import jobs as S

COLUMNS = "seq long, ingest_ts timestamp, id string, title string, selftext string, created_utc double, subreddit string, score long, num_comments long"


def at(hour, minute=0):
    return dt.datetime(2024, 3, 1, hour, minute)


def stream_chunks(spark, folder, chunks, schema, start):
    """Each chunk lands and is streamed on its own, with a restart before the next."""
    paths = S.StreamPaths(f"{folder}/out")
    for i, rows in enumerate(chunks):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/source/chunk={i}")
        start(spark.readStream.schema(schema).parquet(f"{folder}/source"), paths).awaitTermination()
    return paths


def post(seq, ts, post_id, title, community="Cats"):
    """A made-up submission."""
    return (seq, ts, post_id, title, None, 1.0, community, 1, 0)


def test_hours_count_an_arrival_once_and_are_reported_once_complete(spark, tmp_path):
    first = [post(1, at(0, 5), "a", "x"), post(2, at(0, 50), None, "y")]
    chunks = [first, [*first, post(3, at(0, 55), "a", "x"), post(4, at(1, 5), "b", "z")], [first[1], post(5, at(3), "c", "w", "Dogs")]]
    paths = stream_chunks(spark, tmp_path, chunks, COLUMNS, S.start_hourly_volume)
    done = {(at(0), "cats", 3, 1), (at(1), "cats", 1, 1)}
    assert sorted(map(tuple, S.complete_hours(spark, paths).collect())) == sorted(done)
    assert sorted(map(tuple, S.hourly_volume(spark, paths).collect())) == sorted(done | {(at(3), "dogs", 1, 1)})


def test_hourly_volume_broadcasts_nothing(spark, tmp_path):
    # The last two have no time: they are counted as arrivals, but in no hour's posts.
    rows = [post(1, at(0), "a", "x"), post(2, at(0), "a", "x"), post(3, at(0), None, "y"), post(4, at(0), "b", "z", None), post(5, None, "c", "v"), post(6, None, "", "w")]
    volume = S.hourly_volume(spark, stream_chunks(spark, tmp_path, [rows], COLUMNS, S.start_hourly_volume))
    assert set(map(tuple, volume.collect())) == {(at(0), "cats", 3, 1), (at(0), None, 1, 1), (None, "cats", 2, 0)}
    assert "Broadcast" not in volume._jdf.queryExecution().executedPlan().toString()


def test_metrics_count_an_outcome_once(spark, tmp_path):
    schema = "seq long, ingest_ts timestamp, host string, status string, batch_id long"
    first = [(1, at(0), "h", "ok", 0), (2, at(0), "h", "duplicate", 0)]
    paths = stream_chunks(spark, tmp_path, [first, [first[1], (3, at(1), "h", "error", 1), (4, at(1), "h", "ok", 1)]], schema, S.start_metrics)
    got = sorted(map(tuple, S.stream_metrics(spark, paths).collect()))
    assert got == [("h", 0, 2, 1, 0, 50.0), ("h", 1, 4, 1, 1, 25.0)]


def test_a_post_without_keys_is_filed_once(spark, tmp_path):
    watch = spark.createDataFrame([("cats", True)], "community string, enabled boolean")
    keyless = post(1, at(0), None, None)
    chunks = [[keyless, post(2, at(0), "a", "some text")], [keyless, post(3, at(1), "b", "other text")]]
    paths = stream_chunks(spark, tmp_path, chunks, COLUMNS, lambda s, p: S.start_ingest(s, watch, p))
    assert sorted(r.seq for r in S.filed_rows(spark, paths).collect()) == [1, 2, 3]


def test_share_shift_follows_first_arrivals(spark, tmp_path):
    def on(day):
        return dt.datetime(2024, 3, day, 12)

    first = [post(1, on(1), "a", "x"), post(2, on(9), "b", "y"), post(3, on(9), "c", "z", "Dogs"), post(4, on(9), None, "no id")]
    # The second chunk repeats rows, polls a known post in another community and brings a post twice; the third only moves the date.
    second = [*first[:2], post(5, on(10), "a", "x", "Dogs"), post(6, on(10), "d", "v", "DOGS"), post(7, on(11), "d", "v", "Birds")]
    chunks = [first, second, [post(8, on(16), "", "empty id")]]
    paths = stream_chunks(spark, tmp_path, chunks, COLUMNS, S.start_share_shift)
    got = {r.community: tuple(r)[1:] for r in spark.read.parquet(paths.table("shift")).collect()}
    # Of 3 to 16 March: a came before; b and c on the 9th, d on the 10th.
    assert got == {"cats": (0, 1, 0.0, 0.5, -0.5), "dogs": (1, 1, 1.0, 0.5, 0.5)}


def test_share_shift_state_has_a_bounded_number_of_partitions(spark, tmp_path):
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(S.STATE_PARTITIONS + 10))
    try:
        paths = stream_chunks(spark, tmp_path, [[post(1, at(0), "a", "x")]], COLUMNS, S.start_share_shift)
        assert spark.conf.get(name) == str(S.STATE_PARTITIONS + 10)
    finally:
        spark.conf.set(name, before)
    assert sum(f.name.isdigit() for f in Path(f"{paths.checkpoint}/state/0").iterdir()) == S.STATE_PARTITIONS
    assert [tuple(r)[:3] for r in spark.read.parquet(paths.table("shift")).collect()] == [("cats", 1, 0)]


def test_dashboard_is_refreshed_without_a_copy_of_the_post_table(spark, tmp_path):
    # Made-up posts; each carries an event of 2 kB.
    def stored(i):
        event = json.dumps({"meta": {"subreddit": f"c{i % 7}"}, "timestamp": "2024-02-01T10:00:00+00:00", "pad": "x" * 2000})
        return (f"p{i}", f"text {i}", f"c{i % 7}", ["joy", "fear", "love"][i % 3], 0.5, i, 0, event, dt.datetime(2024, 2, 1) + dt.timedelta(minutes=i))

    schema = "post_id string, text string, subreddit string, emotion_label string, emotion_score double, engagement_score long, num_comments long, raw_data string, created_at timestamp"
    spark.createDataFrame([stored(i) for i in range(3000)], schema).write.parquet(f"{tmp_path}/posts")
    posts = spark.read.parquet(f"{tmp_path}/posts")
    watch = spark.createDataFrame([("cats", True)], "community string, enabled boolean")
    chunks = [[post(1, at(0), "p5", "so happy"), post(2, at(1), "new", "what a joy")], [post(3, at(2), "p2999", "I am afraid")]]
    paths = stream_chunks(spark, tmp_path, chunks, COLUMNS, lambda s, p: S.start_ingest(s, watch, p, "table"))
    kept = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))

    def size():
        return sum(f.stat().st_size for f in kept.rglob("*") if f.is_file())

    before = size()
    S.dashboard_refresher(paths, posts)(spark, 1)
    assert size() - before < 3000 * 2000 / 2
    table = S.current_posts(spark, paths, posts)
    expected = {
        "top_communities": A.dashboard_top_communities(table, 500, 8),
        "emotion_distribution": A.emotion_distribution(table),
        "headline": A.headline_stats(table),
        "feed": A.post_feed(table, 10),
    }
    for name, figures in expected.items():
        assert sorted(map(tuple, spark.read.parquet(paths.table(f"dashboard/{name}")).collect())) == sorted(map(tuple, figures.collect()))


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_arrivals_are_recorded_without_their_texts(spark, tmp_path, monkeypatch):
    spark.createDataFrame([post(1, at(0), "a", "x"), post(1, at(0), "a", "x"), post(2, at(0), "b", "y")], COLUMNS).write.parquet(f"{tmp_path}/in")
    plans, write = [], S.write_batch
    monkeypatch.setattr(S, "write_batch", lambda df, *args: (plans.append(plan_of(df)), write(df, *args)))
    fresh = S.new_arrivals(spark.read.parquet(f"{tmp_path}/in"), S.StreamPaths(f"{tmp_path}/out"), 0)
    assert sorted(r.seq for r in fresh.collect()) == [1, 2]
    assert len(plans) == 1 and "title" not in plans[0]


def test_dedup_cleans_each_text_once(spark, tmp_path, monkeypatch):
    plans, judge = [], S.D.dedup_verdicts
    monkeypatch.setattr(S.D, "dedup_verdicts", lambda rows, seen: (plans.append(plan_of(rows)), judge(rows, seen))[1])
    paths = stream_chunks(spark, tmp_path, [[post(1, at(0), "a", "x"), post(2, at(0), "b", "X ")]], COLUMNS, S.start_dedup)
    assert sorted(map(tuple, S.dedup_results(spark, paths).collect())) == [(1, True, None), (2, False, "content")]
    assert len(plans) == 1 and "regexp_replace" not in plans[0]


def test_lines_are_relayed_without_searching_them_for_whitespace(spark):
    # Made-up lines.
    lines = spark.createDataFrame([('　 {"id": "a"}\t',), ("{}",), (" \n",), ("[1]",)], "line string")
    messages = S.relay_messages(lines)
    assert sorted((bytes(r.key), bytes(r.value)) for r in messages.collect()) == [(b"", b"{}"), (b"a", b'{"id": "a"}')]
    assert r"\x{1c}" not in plan_of(messages)  # part of every pattern for whitespace
