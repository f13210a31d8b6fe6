"""Parsing, validation, splitting and flattening of lake lines, on made-up lines."""

from __future__ import annotations

import json

import pytest

from moodlake.operators import events as E

GOOD = {
    "id": "abc123",
    "text": "hello",
    "raw_text": "Hello",
    "timestamp": "2024-03-10T10:00:00.5+00:00",
    "platform": "reddit",
    "author": "member_1",
    "lang": "en",
    "engagement": {"score": 3, "num_comments": 1},
    "meta": {"subreddit": "Cats", "query": "", "submission_id": "abc123"},
    "emotion_prediction": {"label": "joy", "score": 0.9},
}

# Made-up lake lines, each breaking the event contract in its own way.
LINES = [
    json.dumps(GOOD),
    "",
    "   ",
    "[1, 2]",
    "{not json",
    json.dumps({**GOOD, "id": 7, "lang": "EN", "extra": 1}),
    json.dumps({**GOOD, "id": "", "text": "", "platform": "myspace", "timestamp": "yesterday"}),
    json.dumps({**GOOD, "engagement": {"score": -1, "num_comments": "3"}}),
    json.dumps({k: v for k, v in GOOD.items() if k not in ("text", "timestamp")}),
    json.dumps({**GOOD, "id": "0b7e1f2a-1234-4abc-8def-0123456789ab", "emotion_prediction": {"error": "timeout"}}),
    "  " + json.dumps({**GOOD, "emotion_prediction": {"label": None}}) + "\r",
]


def lines_df(spark):
    return spark.createDataFrame([("p/2024/03/10/e.jsonl", i + 1, l) for i, l in enumerate(LINES)], "path string, line_no long, line string")


def test_parse_flags_corrupt_and_types_strictly(spark):
    rows = {r.line_no: r for r in E.parse_event_lines(lines_df(spark)).collect()}
    assert [n for n, r in sorted(rows.items()) if r.corrupt] == [2, 3, 4, 5]
    assert rows[1].id == "abc123" and rows[1].engagement_score == 3 and rows[1].emotion_label == "joy"
    assert str(rows[1].timestamp) == "2024-03-10 10:00:00.500000"
    assert rows[6].id is None  # a number is not a string
    assert rows[8].num_comments is None  # "3" is not a number
    assert rows[10].prediction_error == "timeout"
    assert rows[11].id == "abc123" and rows[11].emotion_label is None


def test_collected_and_declared_rules(spark):
    collected = {r.line_no: r.violations for r in E.validate_events(lines_df(spark), "collected").collect()}
    declared = {r.line_no: r.violations for r in E.validate_events(lines_df(spark), "declared").collect()}
    assert collected[1] == []
    assert collected[6] == ["extra_key:extra", "lang_pattern", "type:id"]
    assert collected[7] == ["id_pattern", "platform_enum", "text_min_length", "timestamp_format"]
    assert collected[8] == ["minimum:score", "type:num_comments"]
    assert collected[9] == ["required:text", "required:timestamp"]
    assert declared[1] == ["extra_key:emotion_prediction", "id_pattern"]
    assert declared[10] == ["extra_key:emotion_prediction"]


def test_split_and_flatten(spark):
    parsed = E.parse_event_lines(lines_df(spark), keep_variant=True).filter("not corrupt")
    scored, unscored = E.split_scored(parsed)
    assert {r.line_no for r in scored.collect()} == {1, 6, 7, 8, 9}
    assert {r.line_no for r in unscored.collect()} == {10, 11}
    flat = {r.line_no: r for r in E.flatten_post_rows(parsed).collect()}
    assert flat[1].ok and flat[1].subreddit == "Cats" and flat[1].num_comments == 1
    assert (flat[6].ok, flat[6].reason) == (False, "id")
    assert (flat[9].ok, flat[9].reason) == (False, "text")
    assert (flat[10].ok, flat[10].reason) == (False, "label")
    assert flat[8].ok and flat[8].num_comments == 0 and flat[8].engagement_score == -1


def test_lake_reader_numbers_lines_across_splits(spark, tmp_path):
    from moodlake.sources.lake import read_lake_lines, read_partition

    # Made-up lake files: one daily, one hourly, one large enough to be split.
    day = tmp_path / "c1" / "2024" / "03" / "10"
    hour = tmp_path / "c2" / "2024" / "03" / "10" / "07"
    day.mkdir(parents=True)
    hour.mkdir(parents=True)
    big = [json.dumps({"id": str(i), "text": "x" * 50}) for i in range(40000)]
    (day / "events.jsonl").write_text("\n".join(big) + "\n", encoding="utf-8")
    (hour / "events.jsonl").write_text("a\n\nb\r\n", encoding="utf-8")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "262144")
    try:
        rows = read_lake_lines(spark, str(tmp_path)).collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    by_file = {}
    for r in rows:
        by_file.setdefault(r.path.rsplit("/c", 1)[1], {})[r.line_no] = r.line
    big_file = by_file["1/2024/03/10/events.jsonl"]
    assert len(big_file) == 40000 and all(big_file[i + 1] == big[i] for i in range(40000))
    assert by_file["2/2024/03/10/07/events.jsonl"] == {1: "a", 2: "", 3: "b\r"}
    assert read_partition(spark, str(tmp_path), "2024-03-10", hour=7).count() == 3


@pytest.mark.parametrize("layout", ["date", "hour"])
def test_a_written_day_reads_back(spark, tmp_path, layout):
    from moodlake.sources.lake import read_partition, write_events

    # Made-up events on both sides of midnight UTC.
    at = ["2024-03-09 23:59:59", "2024-03-10 00:00:00", "2024-03-10 07:30:00", "2024-03-11 00:00:00"]
    events = spark.createDataFrame([(str(i), t) for i, t in enumerate(at)], "id string, t string")
    write_events(events.selectExpr("id", "to_timestamp(concat(t, '+00:00')) AS ingest_ts"), str(tmp_path), layout)
    day = read_partition(spark, str(tmp_path), "2024-03-10")
    assert sorted(json.loads(r.line)["id"] for r in day.collect()) == ["1", "2"]
    if layout == "hour":
        assert [json.loads(r.line)["id"] for r in read_partition(spark, str(tmp_path), "2024-03-10", hour=7).collect()] == ["2"]
    assert read_partition(spark, str(tmp_path), "2024-03-12").count() == 0


def test_read_events_skips_bad_lines(spark):
    events = E.read_events(lines_df(spark))
    assert events.count() == len(LINES) - 4
    (first,) = events.filter("line_no = 1").collect()
    assert first.meta.subreddit == "Cats" and first.engagement.num_comments == 1
    assert first.emotion_prediction.label == "joy" and first.emotion_prediction.raw_scores is None
