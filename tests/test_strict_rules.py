"""Cases that loose readers get wrong, with expected values worked out by hand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from models import greedy_dedup
from moodlake.functions.time import is_rfc3339, utc_date, utc_hhmm, utc_hour
from moodlake.operators import events as E
from moodlake.operators.dedup import dedup_verdicts
from moodlake.operators.emotion import KeywordModel
from moodlake.operators.history import approx_distinct_posts_daily
from moodlake.operators.ops import metric_lines
from moodlake.operators.ordered import connected_components


def parsed(spark, lines):
    df = spark.createDataFrame([("p/2024/03/10/e.jsonl", i, t) for i, t in enumerate(lines)], "path string, line_no long, line string")
    return E.parse_event_lines(df, keep_variant=True)


def test_a_line_is_exactly_one_object(spark):
    # Made-up lake lines.
    lines = ['{"id": "a"}', '{"id": "a"} junk', '{"id": "a"}{"id": "b"}', '{"id": "a"}, {"id": "b"}', '{"id": "a"}, "end of line"', '["a"]', ""]
    rows = parsed(spark, lines).orderBy("line_no").collect()
    assert [r.corrupt for r in rows] == [False] + [True] * 6
    assert [r.id for r in rows] == ["a"] + [None] * 6


def test_the_last_value_of_a_repeated_key_counts(spark):
    lines = ['{"id": "a", "id": "b", "meta": {"subreddit": "x", "subreddit": "y"}}', '{"id": "a", "id": "b"} junk']
    first, second = parsed(spark, lines).orderBy("line_no").collect()
    assert (first.corrupt, first.id, first.subreddit, second.corrupt) == (False, "b", "y", True)


def test_a_label_of_any_type_counts_as_scored(spark):
    lines = ['{"emotion_prediction": {"label": %s}}' % v for v in ("5", '"joy"', "null")] + ["{}"]
    rows = parsed(spark, lines).select("line_no", E.scored_flag(F.col("v")).alias("s")).orderBy("line_no").collect()
    assert [r.s for r in rows] == [True, True, False, False]


def test_extra_keys_are_seen_behind_odd_white_space(spark):
    df = spark.createDataFrame([("p", 1, '\u00a0\x0b{"id": "a", "odd": 1}')], "path string, line_no long, line string")
    assert "extra_key:odd" in E.validate_events(df).first().violations


def test_leap_seconds_are_valid_times(spark):
    texts = ["2016-12-31T23:59:60Z", "2016-12-31T23:59:61Z", "2016-12-31T23:60:00Z"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    assert [r[0] for r in df.select(is_rfc3339(F.col("t"))).collect()] == [True, False, False]


def test_utc_parts_ignore_the_session_zone(spark):
    df = spark.createDataFrame([(1_711_846_800,), (-1,)], "s long").select(F.timestamp_seconds("s").alias("t"))
    spark.conf.set("spark.sql.session.timeZone", "Europe/Paris")  # skips the hour from 01:00 UTC on 31 March 2024
    try:
        rows = df.select(utc_date(F.col("t")), utc_hour(F.col("t")), utc_hhmm(F.col("t"))).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [tuple(r) for r in rows] == [(dt.date(2024, 3, 31), 1, "01:00"), (dt.date(1969, 12, 31), 23, "23:59")]


def test_a_metric_line_with_an_impossible_time_is_skipped(spark):
    text = "[2024-03-10 %s] [INFO] [METRICS] Processed: 5 | Deduped: 1 (20.0%%) | Errors: 0 | Rate: 2.0 events/min | Elapsed: 9.0s"
    df = spark.createDataFrame([("logs/h/a.log", i, text % t) for i, t in enumerate(("25:61:00", "10:00:00"))], "path string, line_no long, line string")
    assert [r.line_no for r in metric_lines(df).collect()] == [1]


def test_small_distinct_counts_are_exact(spark):
    df = spark.range(3000).select(F.timestamp_seconds(F.lit(0)).alias("ingest_ts"), F.lit("c").alias("subreddit"), F.concat(F.lit("p"), "id").alias("id"))
    assert approx_distinct_posts_daily(df).first().posts == 3000


def test_a_long_repost_chain_settles(spark):
    # Row 2k shares its id with the row before and its content with the row after.
    rows = [(i, f"i{(i + 1) // 2}", f"h{i // 2}") for i in range(40)]
    got = dedup_verdicts(spark.createDataFrame(rows, "seq long, id_key string, hash string")).collect()
    assert {r.seq: (r.kept, r.reason) for r in got} == greedy_dedup(rows)


def test_components_of_a_long_path_with_numeric_nodes(spark):
    edges = spark.range(200).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    assert {r.component for r in connected_components(edges).collect()} == {0}


def test_the_keyword_model_reads_long_texts():
    (scores,) = KeywordModel().predict(["happy " + "word " * 5000])
    assert max(scores) == scores[1]
