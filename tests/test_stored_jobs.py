"""Jobs over the stored tables, against plain walks over the same rows."""

from __future__ import annotations

import json
import re
from collections import Counter

import pytest
from models import EMOTIONS, content_hash, event, greedy_dedup, lexicon, rows, text_of

from moodlake.jobs import dashboard, dedup, lake, ops


@pytest.fixture(scope="module")
def polls(spark, sf001):
    """``(seq, id, hash)`` of every poll, in order."""
    clean = {r.seq: r.text for r in dedup.clean_post_text(spark, sf001).collect()}
    return [(seq, r.id, content_hash(clean[seq])) for seq, r in sorted({r.seq: r for r in rows(spark, sf001, "fetched_posts")}.items())]


@pytest.fixture(scope="module")
def lines(spark, sf001):
    """Every lake line in order, with the object it holds."""
    return [(r.path, r.line_no, event(r.line)) for r in sorted(rows(spark, sf001, "event_lines"), key=lambda r: (r.path, r.line_no))]


def prediction_of(found):
    p = found.get("emotion_prediction")
    return p if isinstance(p, dict) and p.get("label") is not None else None


def test_first_arrivals_by_id_and_by_content(spark, sf001, polls):
    by_id = greedy_dedup([(seq, i, None) for seq, i, _ in polls])
    assert {r.seq for r in dedup.dedup_by_id(spark, sf001).collect()} == {seq for seq, (kept, _) in by_id.items() if kept}
    by_hash = greedy_dedup([(seq, None, h) for seq, _, h in polls])
    got = {r.seq: r.hash for r in dedup.dedup_by_content(spark, sf001).collect()}
    assert got == {seq: h for seq, _, h in polls if by_hash[seq][0]}


def test_recorded_keys_drop_rows(spark, sf001, polls):
    seen = {(r.kind, r.key) for r in rows(spark, sf001, "seen_keys")}
    wanted = {seq for seq, i, h in polls if ("id", i) not in seen and ("hash", h) not in seen}
    got = [r.seq for r in dedup.drop_seen(spark, sf001).collect()]
    assert set(got) == wanted and len(got) == len(wanted) < len(polls)


def test_events_are_rebuilt_from_posts(spark, sf001):
    posts = {r.post_id: r for r in rows(spark, sf001, "posts")}
    got = dashboard.rebuild_events_from_posts(spark, sf001).collect()
    assert len(got) == len(posts)
    for r in got:
        post = posts[r.post_id]
        raw = json.loads(post.raw_data)
        scores = (prediction_of(raw) or {}).get("raw_scores") or {}
        assert (r.emotion_label, r.emotion_score, r.created_at) == (post.emotion_label, post.emotion_score, post.created_at)
        assert (r.id, r.text, r.subreddit) == (raw.get("id"), raw.get("text"), (raw.get("meta") or {}).get("subreddit"))
        assert [r[e] for e in EMOTIONS] == [scores.get(e) for e in EMOTIONS]


def test_labels_that_contradict_the_stored_prediction(spark, sf001):
    wanted = {}
    for r in rows(spark, sf001, "posts"):
        p = json.loads(r.raw_data).get("emotion_prediction") or {}
        scores, score = p.get("raw_scores"), p.get("score")
        best = max(EMOTIONS, key=lambda e: scores[e]) if scores else None
        far = (score is None) != (r.emotion_score is None) or (score is not None and abs(score - r.emotion_score) > 1e-9)
        if r.emotion_label != p.get("label") or (best and r.emotion_label != best) or far:
            wanted[r.post_id] = (p.get("label"), best)
    assert {r.post_id: (r.raw_label, r.raw_argmax) for r in dashboard.label_mismatch(spark, sf001).collect()} == wanted


def test_only_lines_without_a_usable_prediction_are_scored(spark, sf001, lines):
    wanted = {}
    for path, line_no, found in lines:
        if found is not None and (text := text_of(found, "text")) is not None:
            p = prediction_of(found)
            wanted[path, line_no] = (p["label"], False) if p else (lexicon(text)[0], True)
    got = {(r.path, r.line_no): (r.label, r.rescored) for r in lake.backfill_emotions(spark, sf001).collect()}
    assert got == wanted and {again for _, again in got.values()} == {True, False}


def test_the_lake_is_loaded_into_the_post_table(spark, sf001, lines):
    wanted = {r.post_id: (r.text, r.subreddit, r.emotion_label, r.engagement_score, r.num_comments) for r in rows(spark, sf001, "posts")}
    for _, _, found in lines:
        if found is None or not text_of(found, "id") or text_of(found, "text") is None:
            continue
        p, engagement = prediction_of(found), found.get("engagement") or {}
        counts = [0 if engagement.get(c) is None else engagement[c] for c in ("score", "num_comments")]
        if (p and not isinstance(p.get("score"), (int, float))) or not all(isinstance(c, int) for c in counts):
            continue
        community = (found.get("meta") or {}).get("subreddit") or "unknown"
        wanted[found["id"]] = (found["text"], community, p["label"] if p else lexicon(found["text"])[0], *counts)
    got = lake.backfill_posts(spark, sf001).collect()
    assert {r.post_id: (r.text, r.subreddit, r.emotion_label, r.engagement_score, r.num_comments) for r in got} == wanted
    assert len(got) == len(wanted)


def test_lines_are_quarantined_for_their_first_violation(spark, sf001, lines):
    broken = {(r.path, r.line_no): sorted(r.violations) for r in lake.validate_events_collected(spark, sf001).collect()}
    wanted, rules = {}, Counter()
    for path, line_no, found in lines:
        reasons = ["corrupt"] if found is None else broken.get((path, line_no), [])
        wanted[path, line_no] = reasons[0] if reasons else None
        day = "-".join(re.search(r"(\d{4})/(\d{2})/(\d{2})/", path).groups())
        rules.update((day, rule) for rule in reasons)
    got = lake.quarantine_bad_lines(spark, sf001).collect()
    assert {(r.path, r.line_no): r.reason for r in got} == wanted
    assert all((r.status == "valid") == (r.reason is None) for r in got)
    assert {(r.day.isoformat(), r.rule): r.lines for r in lake.violation_summary(spark, sf001).collect()} == rules
    assert lake.corrupt_line_count(spark, sf001).first()[0] == sum(found is None for *_, found in lines)


def test_lake_and_table_are_reconciled(spark, sf001, lines):
    last = {found["id"]: text_of(found, "text") for *_, found in lines if found is not None and text_of(found, "id")}
    table = {r.post_id: r.text for r in rows(spark, sf001, "posts")}
    wanted = {i: "lake_only" for i in last.keys() - table.keys()} | {i: "table_only" for i in table.keys() - last.keys()}
    wanted |= {i: "text_differs" for i in last.keys() & table.keys() if last[i] != table[i]}
    assert {r.id: r.side for r in lake.reconcile_lake_posts(spark, sf001).collect()} == wanted


def test_run_metrics_count_each_outcome_once(spark, sf001):
    hosts = {}
    for r in {r.seq: r for r in rows(spark, sf001, "outcomes")}.values():
        hosts.setdefault(r.host, []).append(r)
    rates = {r.seq: r.rate for r in ops.trailing_rate(spark, sf001).collect()}
    got = {r.host: r for r in ops.run_metrics(spark, sf001).collect()}
    assert got.keys() == hosts.keys()
    for host, found in hosts.items():
        found.sort(key=lambda r: (r.ingest_ts, r.seq))
        status = Counter(r.status for r in found)
        r = got[host]
        assert (r.events_processed, r.events_deduplicated, r.errors) == (len(found), status["duplicate"], status["error"])
        assert r.elapsed_sec == pytest.approx((found[-1].ingest_ts - found[0].ingest_ts).total_seconds(), abs=0.006)
        assert r.dedup_ratio_pct == pytest.approx(100 * status["duplicate"] / len(found), abs=0.006)
        assert r.rate_per_min == pytest.approx(rates[found[-1].seq], abs=0.006)
