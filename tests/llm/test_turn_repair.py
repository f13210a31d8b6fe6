"""Repairs against a search over all edits.  The conversations are made up for the test."""

from __future__ import annotations

import heapq
import random
from hashlib import sha256

import pytest

from moodlake.llm import turn_repair as T

SCHEMA = "conv_id long, turn long, role string, text string, edit string, place string"  # the last two clash with columns of the result
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}


def flaws(rows: list[tuple[str, str]]) -> list[str | None]:
    seen, out = set(), []
    for role, text in rows:
        body = text.rstrip(" \t\n\v\f\r")
        out.append("blank" if not body else "duplicate" if (role, text) in seen else None if body[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def cheapest(rows: list[tuple[str, str]]) -> tuple[int, str, str]:
    """Cost, edits and digest of the cheapest repair, the alphabetically first of equals."""
    found, heap, done = flaws(rows), [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, out = heapq.heappop(heap)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, sha256("\n".join(out).encode()).hexdigest()
        if (i, last) in done:
            continue
        done.add((i, last))
        names = [n for n in ("user", "assistant") if n[0] in FOLLOWS[last]]
        options = [(5, "I", i, n, "") for n in names]
        if i < len(rows):
            (role, text), cut = rows[i], 5 * (found[i] == "truncated")
            heapq.heappush(heap, (cost + 2, audit + "D", i + 1, last, out))
            if found[i] in (None, "truncated"):
                options += [(1 + cut, "R", i + 1, n, text) for n in names]
                options += [(cut, "K", i + 1, role, text)] if role and role[0] in FOLLOWS[last] else []
        for more, letter, at, role, text in options:
            heapq.heappush(heap, (cost + more, audit + letter, at, role[0], (*out, f"{role}:{text}")))


def made_up_conversations() -> dict[int, list[tuple]]:
    rng = random.Random(8)
    texts = ["yes.", "no!", "why?", "cut of", " \n", "", None, "done. \t", "x" * 50_000 + "."]
    roles = ["user", "assistant", "system", "tool", None, "user", "assistant"]
    sizes = [*range(1, 12), 700]
    return {c: [(None if i < c % 3 else i + i // 5, rng.choice(roles), f"{rng.choice(texts[:4])}{i}." if rng.random() < 0.6 else rng.choice(texts)) for i in range(n)] for c, n in enumerate(sizes)}


@pytest.fixture(scope="module")
def turns(spark):
    rows = [(c, *row, "?", "?") for c, conv in made_up_conversations().items() for row in conv]
    return spark.createDataFrame([*rows, (None, 1, "user", "hello.", None, None)], SCHEMA).coalesce(1)


def test_repairs_are_cheapest_also_across_tasks(spark, turns):
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(merging, "false")  # otherwise one task takes all these rows
    assert T.in_order(turns).filter("conv_id = 11").select("task").distinct().count() > 2
    got = {r.conv_id: r for r in T.account(T.repair_conversations(turns)).collect()}
    spark.conf.unset(merging)
    convs = {**made_up_conversations(), None: [(1, "user", "hello.")]}
    assert got.keys() == convs.keys()
    for c, conv in convs.items():
        rows = [(role or "", text or "") for _, role, text in conv]
        r, found = got[c], flaws(rows)
        assert (r.cost, r.audit, r.repaired_sha256) == cheapest(rows)
        assert [r.blank, r.duplicate, r.truncated] == [found.count(f) for f in T.FLAWS]
        assert r.illegal == sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
        numbers = {t for t, *_ in conv if t is not None}
        assert r.gaps == (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0)


def test_repaired_rows(spark):
    rows = [(1, 0, "user", "hi."), (1, 1, "tool", "well"), (1, 2, "tool", "well!"), (1, 3, "user", "bye.")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    got = T.repair_conversations(turns).orderBy("place").collect()
    assert [(r.edit, r.turn, r.was, r.role, r.flaw) for r in got] == [
        ("K", 0, "user", "user", None),
        ("D", 1, "tool", "tool", "truncated"),
        ("D", 2, "tool", "tool", None),
        ("R", 3, "user", "assistant", None),
    ]
    assert T.account(T.repair_conversations(turns.limit(0))).count() == 0
