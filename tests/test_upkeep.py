"""Merging lakes, refreshing engagement and erasing removed posts, against plain walks over the same rows."""

from __future__ import annotations

import json
import re

import pytest
from models import content_hash, event, greedy_dedup, lexicon, rows, text_of

from moodlake.functions.jsoncontent import content
from moodlake.jobs import dedup, lake
from moodlake.jobs import upkeep as J
from moodlake.operators import upkeep as U
from moodlake.sources.lake import read_lake_lines


def test_merged_lakes_equal_a_walk_over_the_lines(spark, sf001, tmp_path):
    got = {(r.path, r.line_no): r for r in J.merge_collector_lakes(spark, sf001, str(tmp_path / "lake")).collect()}
    day = re.compile(r"(\d{4})/(\d{2})/(\d{2})/")
    lines = [(day.search(r.path).groups(), r.path, r.line_no, event(r.line), r.line) for r in rows(spark, sf001, "event_lines")]
    walked = sorted((x for x in lines if x[3] is not None), key=lambda x: x[:3])
    keys = [(i, text_of(e, "id"), content_hash(text_of(e, "text"))) for i, (*_, e, _) in enumerate(walked)]
    wanted = greedy_dedup(keys)
    assert len(got) == len(walked) < len(lines)
    for i, (date, path, line_no, *_) in enumerate(walked):
        r = got[path, line_no]
        assert (r.kept, r.reason, r.day.isoformat()) == (*wanted[i], "-".join(date))
    merged = read_lake_lines(spark, str(tmp_path / "lake"))
    assert sorted(r.line for r in merged.collect()) == sorted(x[-1] for i, x in enumerate(walked) if wanted[i][0])
    # Paths of the merged lake name their day in other folders; any order drops nothing.
    assert U.merge_verdicts(merged).filter("kept").count() == merged.count()


def test_engagement_takes_the_newest_known_counts(spark, sf001):
    polls = {}
    for r in sorted(rows(spark, sf001, "fetched_posts"), key=lambda r: r.seq):
        known = polls.setdefault(r.id, {})
        known.update({k: v for k, v in (("score", r.score), ("num_comments", r.num_comments)) if v is not None})
    got = {r.post_id: r for r in J.refresh_engagement(spark, sf001).collect()}
    posts = rows(spark, sf001, "posts")
    assert len(got) == len(posts)
    for old in posts:
        new, seen = got[old.post_id], polls.get(old.post_id, {})
        assert new.engagement_score == seen.get("score", old.engagement_score)
        assert new.num_comments == seen.get("num_comments", old.num_comments)
        before, after = json.loads(old.raw_data), json.loads(new.raw_data)
        if seen:
            before["engagement"] = {**(before.get("engagement") or {}), **seen}
        assert after == before
        assert new[:5] == old[:5] and new.created_at == old.created_at


def test_a_second_refresh_changes_nothing(spark):
    posts = spark.createDataFrame(
        [("a", 1, None, '{"id": "a", "engagement": null, "odd": [1.50, {"k": "\\u00e9"}]}'), ("b", 2, 3, "{}")],
        "post_id string, engagement_score long, num_comments long, raw_data string",
    )
    for c in ("text", "subreddit", "emotion_label", "emotion_score", "created_at"):
        posts = posts.selectExpr("*", f"NULL AS {c}")
    # Made-up polls: the last one lost its score, and one comes twice.
    polls = spark.createDataFrame([(1, "a", 5, None), (2, "a", -4, 7), (2, "a", -4, 7), (3, "a", None, 8)], "seq long, id string, score long, num_comments long")
    first = U.refresh_engagement(posts, polls)
    a, b = first.orderBy("post_id").collect()
    assert (a.engagement_score, a.num_comments, a.changed, b.changed, b.raw_data) == (-4, 8, True, False, "{}")
    assert json.loads(a.raw_data) == {"id": "a", "engagement": {"score": -4, "num_comments": 8}, "odd": [1.5, {"k": "é"}]}
    again = U.refresh_engagement(first.drop("changed"), polls).orderBy("post_id").collect()
    assert [r.changed for r in again] == [False, False] and again[0].raw_data == a.raw_data


def test_removed_posts_are_found_wherever_they_are_stored(spark, sf001):
    last = {r.id: r.selftext for r in sorted(rows(spark, sf001, "fetched_posts"), key=lambda r: r.seq) if r.id}
    removed = {i for i, body in last.items() if (body or "").strip() == "[removed]"}
    posts = {r.post_id for r in rows(spark, sf001, "posts")}
    ids = [text_of(e, "id") for e in (event(r.line) for r in rows(spark, sf001, "event_lines")) if e is not None]
    got = {r.id: (r.in_posts, r.lake_lines) for r in J.purge_removed_posts(spark, sf001).collect()}
    assert got == {i: (i in posts, ids.count(i)) for i in removed if i in posts or i in ids} and got


@pytest.mark.parametrize("removed", [["a", "x"], ["nobody"]])
def test_only_folders_with_removed_posts_are_written_anew(spark, tmp_path, removed):
    # Made-up lake files, with a corrupt line, odd spacing and a day that loses all its lines.
    files = {"day=1": ['{"id":"a"}', '{"id": "b",  "t":"é"}\r', "", '{"id":"a" broken'], "day=2": ['{"id":"x"}'], "day=3": ['{"id":"c"}']}
    for folder, lines in files.items():
        path = tmp_path / "year=2024" / "month=3" / folder
        path.mkdir(parents=True)
        (path / "part.txt").write_bytes(("\n".join(lines) + "\n").encode())
    changed = U.purge_lake(spark, str(tmp_path), spark.createDataFrame([(i,) for i in removed], "id string"))

    def stored(day):
        return b"".join(p.read_bytes() for p in sorted((tmp_path / "year=2024" / "month=3" / day).glob("part*")))

    whole = {day: ("\n".join(lines) + "\n").encode() for day, lines in files.items()}
    if "a" in removed:
        whole["day=1"], whole["day=2"] = whole["day=1"].replace(b'{"id":"a"}\n', b""), b""
    assert changed == (2 if "a" in removed else 0)
    assert {day: sorted(stored(day).split(b"\n")) for day in files} == {day: sorted(text.split(b"\n")) for day, text in whole.items()}
    assert (tmp_path / "year=2024" / "month=3" / "day=3" / "part.txt").exists()


def test_the_ledger_gets_back_the_keys_of_stored_posts(spark, sf001):
    found = {}
    events = (event(r.line) for r in rows(spark, sf001, "event_lines"))
    stored = [("lake", text_of(e, "id"), text_of(e, "text")) for e in events if e is not None]
    stored += [("posts", r.post_id, r.text) for r in rows(spark, sf001, "posts")]
    for place, post_id, text in stored:
        for key in (("id", post_id), ("hash", content_hash(text))):
            if key[1]:
                found.setdefault(key, set()).add(place)
    seen = rows(spark, sf001, "seen_keys")
    known, batch = {(r.kind, r.key) for r in seen}, 1 + max(r.batch_id for r in seen)
    got = J.repair_ledger(spark, sf001).collect()
    assert {(r.kind, r.key): (r.in_lake, r.in_posts, r.batch_id) for r in got} == {
        key: ("lake" in places, "posts" in places, batch) for key, places in found.items() if key not in known
    }
    assert len(got) == len({(r.kind, r.key) for r in got}) > 0


def test_new_predictions_reach_the_stored_event(spark, sf001):
    posts = spark.read.parquet(f"{sf001}/posts.parquet").limit(50)
    for r in U.rescore_posts(posts).collect():
        prediction = json.loads(r.raw_data)["emotion_prediction"]
        assert (prediction["label"], prediction["score"]) == (r.emotion_label, pytest.approx(r.emotion_score))
    again = U.rescore_posts(U.rescore_posts(posts).drop("old_label", "old_score"))
    assert again.filter("old_label <> emotion_label").count() == 0


def test_lost_posts_are_recovered_once(spark, sf001, tmp_path):
    clean = {r.seq: r.text for r in dedup.clean_post_text(spark, sf001).collect()}
    polls = {r.seq: r for r in rows(spark, sf001, "fetched_posts")}
    last = {r.id: r.selftext for _, r in sorted(polls.items())}
    stored = {("id", r.post_id) for r in rows(spark, sf001, "posts")} | {("hash", content_hash(r.text)) for r in rows(spark, sf001, "posts")}
    for e in filter(None, (event(r.line) for r in rows(spark, sf001, "event_lines"))):
        stored |= {("id", text_of(e, "id")), ("hash", content_hash(text_of(e, "text")))}
    seen = {(r.kind, r.key) for r in rows(spark, sf001, "seen_keys")}
    lost = []
    for seq, r in polls.items():
        keys = {k for k in (("id", r.id), ("hash", content_hash(clean[seq]))) if k[1]}
        if keys & seen and not keys & stored and not (r.id and (last[r.id] or "").strip() == "[removed]"):
            lost.append((seq, r.id, content_hash(clean[seq])))
    wanted = {seq for seq, (kept, _) in greedy_dedup(lost).items() if kept}
    got = {r.seq: r for r in J.recover_lost_posts(spark, sf001, str(tmp_path / "lake")).collect()}
    assert set(got) == wanted and wanted
    for seq, r in got.items():
        assert (r.id, r.subreddit, r.text) == (polls[seq].id, polls[seq].subreddit, clean[seq])
        assert r.emotion_label == lexicon(r.text)[0]

    lines = spark.read.parquet(f"{sf001}/event_lines.parquet")
    lines.unionByName(read_lake_lines(spark, str(tmp_path / "lake")), allowMissingColumns=True).write.parquet(str(tmp_path / "event_lines.parquet"))
    for name in ("fetched_posts", "seen_keys", "posts"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{sf001}/{name}.parquet")
    assert J.recover_lost_posts(spark, str(tmp_path)).count() == 0


def test_published_changes_turn_the_old_table_into_the_new(spark, sf001):
    removed = {r.id for r in U.removed_ids(spark.read.parquet(f"{sf001}/fetched_posts.parquet")).collect()}
    old = {r.post_id: r.asDict() for r in rows(spark, sf001, "posts")}
    new = {r.post_id: r.asDict() for r in lake.upsert_posts(spark, sf001).collect() if r.post_id not in removed}

    def value(row, c):
        return content(row[c]) if c == "raw_data" and row[c] is not None else row[c]

    wanted = {i: ("insert", []) for i in new.keys() - old.keys()} | {i: ("delete", []) for i in old.keys() - new.keys()}
    for i in old.keys() & new.keys():
        if names := sorted(c for c in old[i] if value(old[i], c) != value(new[i], c)):
            wanted[i] = ("update", names)
    got = {r.post_id: (r.change, r.changed) for r in J.publish_table_changes(spark, sf001).collect()}
    assert got == wanted and {change for change, _ in got.values()} == {"insert", "update", "delete"}


def test_rows_differ_by_value_and_json_by_content(spark):
    schema = "post_id string, score double, text string, raw_data string"
    old = spark.createDataFrame(
        [("a", 1.0, "x", '{"n": 1.0, "k": [1, null], "z": null}'), ("b", None, "x", "{}"), ("c", 1.0, "x", "{"), ("d", 1.0, "x", '{"n": 1}'), ("e", 1.0, None, None)], schema
    )
    new = spark.createDataFrame(
        [("a", 1.0, "x", '{"k":[1,null],"n":1}'), ("b", 2.0, "X", "{}"), ("c", 1.0, "x", "{ "), ("d", 1.0, "x", '{"n": true}'), ("f", 1.0, None, None)], schema
    )
    got = {r.post_id: (r.change, r.changed) for r in U.table_changes(old, new).collect()}
    changes = {"b": ("update", ["score", "text"]), "c": ("update", ["raw_data"]), "d": ("update", ["raw_data"])}
    assert got == {**changes, "e": ("delete", []), "f": ("insert", [])}
    assert U.table_changes(old, old).count() == 0
