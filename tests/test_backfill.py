"""Backfill outcomes and upserts: line rules, last write wins, idempotence."""

from __future__ import annotations

import datetime as dt
import json

from moodlake.operators import backfill as B

BASE = {"id": "p1", "text": "so happy", "meta": {"subreddit": "Cats"}, "engagement": {"score": 5, "num_comments": 2}}

# Made-up lake lines for the loader's rules.
LINES = [
    json.dumps({**BASE, "emotion_prediction": {"label": "joy", "score": 0.8}}),
    json.dumps({**BASE, "id": "p2", "emotion_prediction": {"error": "503"}}),
    json.dumps({**BASE, "id": "p3", "emotion_prediction": {"label": "sadness"}}),
    json.dumps({**BASE, "id": "", "emotion_prediction": {"label": "joy", "score": 0.5}}),
    json.dumps({**BASE, "id": "p4", "engagement": {"score": "many"}}),
    "not json",
    json.dumps({**BASE, "emotion_prediction": {"label": "anger", "score": 0.6}, "text": "later text"}),
    json.dumps({"id": "p5", "text": "plain"}),
]


def lines(spark):
    return spark.createDataFrame([("l/2024/03/10/a.jsonl", i + 1, l) for i, l in enumerate(LINES)], "path string, line_no long, line string")


def posts(spark):
    when = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame(
        [("p1", "old", "Cats", "fear", 0.4, 1, 0, "{}", when), ("p9", "keep", "Dogs", "joy", 0.9, 0, 0, "{}", when)],
        "post_id string, text string, subreddit string, emotion_label string, emotion_score double, "
        "engagement_score long, num_comments long, raw_data string, created_at timestamp",
    )


def test_line_outcomes(spark):
    out = {r.line_no: (r.status, r.rescored, r.emotion_label) for r in B.backfill_lines(lines(spark)).collect()}
    assert out[1] == ("success", False, "joy")
    assert out[2] == ("success", True, "joy")
    assert out[3] == ("error", False, None)  # usable label, no score
    assert out[4] == ("error", False, None)  # empty id
    assert out[5] == ("error", True, None)  # scored, then rejected for a non-integer count
    assert out[6] == ("error", False, None)
    assert out[8][:2] == ("success", True)


def test_upsert_last_write_wins_keeps_created_at_and_is_idempotent(spark):
    updates = B.scored_updates(lines(spark))
    once = B.upsert(posts(spark), updates)
    got = {r.post_id: r for r in once.collect()}
    assert set(got) == {"p1", "p9"}
    assert got["p1"].text == "later text" and got["p1"].emotion_label == "anger"
    assert got["p1"].created_at == dt.datetime(2024, 1, 1)
    assert got["p9"].text == "keep"
    twice = B.upsert(once, updates)
    cols = ["post_id", "text", "subreddit", "emotion_label", "emotion_score", "engagement_score", "num_comments", "raw_data", "created_at"]
    assert sorted(map(tuple, twice.select(cols).collect())) == sorted(map(tuple, once.select(cols).collect()))
