"""The greedy id-or-content rule against a sequential walk, and the ledger helpers."""

from __future__ import annotations

import random

from models import greedy_dedup
from moodlake.operators import dedup as D


def verdicts(spark, rows, ledger=None):
    df = spark.createDataFrame(rows, "seq long, id_key string, hash string")
    seen = None if ledger is None else spark.createDataFrame(ledger, "kind string, key string, batch_id long")
    return {r.seq: (r.kept, r.reason) for r in D.dedup_verdicts(df, seen).collect()}


def test_rejected_rows_record_nothing(spark):
    rows = [(1, "a", "x"), (2, "a", "y"), (3, "b", "y")]
    assert verdicts(spark, rows) == {1: (True, None), 2: (False, "id"), 3: (True, None)}


def test_keyless_rows_are_kept_and_ledger_counts_first(spark):
    rows = [(1, None, None), (2, None, "x"), (3, "c", None), (4, "d", "z"), (5, "e", "z")]
    ledger = [("id", "d", 0), ("hash", "x", 0)]
    got = verdicts(spark, rows, ledger)
    assert got == {1: (True, None), 2: (False, "content"), 3: (True, None), 4: (False, "id"), 5: (True, None)}


def test_random_inputs_match_sequential_walk(spark):
    rng = random.Random(7)
    rows = []
    for seq in range(1, 400):
        id_ = rng.choice([None, *[f"i{k}" for k in range(60)]])
        h = rng.choice([None, *[f"h{k}" for k in range(50)]])
        rows.append((seq * 3, id_, h))
    ledger = [("id", "i1", 0), ("hash", "h2", 1), ("id", "i1", 2)]
    expected = greedy_dedup(rows, ["i1"], ["h2"])
    assert verdicts(spark, rows, ledger) == expected


def test_batches_carrying_kept_keys_give_same_verdicts(spark):
    rng = random.Random(11)
    rows = [(s, rng.choice(["a", "b", "c", None]), rng.choice(["x", "y", "z", None])) for s in range(1, 60)]
    whole = verdicts(spark, rows)
    first, second = rows[:25], rows[25:]
    v1 = verdicts(spark, first)
    kept = [r for r in first if v1[r[0]][0]]
    ledger = [("id", r[1], 0) for r in kept if r[1]] + [("hash", r[2], 0) for r in kept if r[2]]
    v2 = verdicts(spark, second, ledger)
    assert {**v1, **v2} == whole


def test_dedup_posts_job_matches_sequential_walk(spark, sf001):
    from moodlake.jobs.dedup import dedup_posts

    got = {r.seq: (r.kept, r.reason) for r in dedup_posts(spark, sf001).collect()}
    rows = [(r.seq, r.id, r.hash) for r in dedup_posts(spark, sf001).select("seq", "id", "hash").collect()]
    assert got == greedy_dedup(rows)


def test_ledger_helpers(spark):
    seen = spark.createDataFrame(
        [("id", "a", 0), ("id", "a", 1), ("hash", "x", 1), ("other", "q", 1)], "kind string, key string, batch_id long"
    )
    (stats,) = D.seen_stats(seen).collect()
    assert (stats.unique_ids, stats.unique_hashes) == (1, 1)
    compact = {(r.kind, r.key): (r.first_batch, r.times) for r in D.compact_ledger(seen).collect()}
    assert compact[("id", "a")] == (0, 2)
    kept = spark.createDataFrame([("a", "y"), ("b", None)], "id_key string, hash string")
    batch = {(r.kind, r.key, r.batch_id) for r in D.mark_seen(seen, kept).collect()}
    assert batch == {("hash", "y", 2), ("id", "b", 2)}
