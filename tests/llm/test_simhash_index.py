"""Fingerprints and their groups against brute force, on made-up texts with odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from moodlake.llm import simhash_index as S


def slow_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def smallest_linked(prints: dict[int, int]) -> dict[int, int]:
    part = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    part[a] = part[b] = min(part[a], part[b])
    return part


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = [a + b for a in "kotelamirusa" for b in ("an", "el", "ir", "o")]
    long = rng.choices(words, k=9000)
    texts = [" ".join(long), " ".join([*long[:-1], "end"]), "\t".join(long).upper(), None, "", " \r\n", "one", "One two", "a b c", "café x Ü y z"]
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, "one", None, None)], "doc_id long, text string, fingerprint string, bucket string").repartition(3)


def test_groups_of_texts(docs):
    texts = {r.doc_id: r.text for r in docs.collect() if r.doc_id is not None}
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    part = smallest_linked(prints)
    got = S.simhash_groups(docs).collect()
    assert len(got) == docs.count()
    for r in got:
        i = 6 if r.doc_id is None else r.doc_id  # the row without an id has the text of row 6
        assert (r.fingerprint, r.component_id) == (f"{prints[i]:016x}", part[i])
    assert part[1] == part[2] == 0 and part[5] == 3
    assert S.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("crowd", [1 << 14, 8])
def test_links_connect_what_is_near(spark, monkeypatch, crowd):
    """Also when buckets are crowded and split again, down to few open bits."""
    monkeypatch.setattr(S, "CROWD", crowd)
    rng = random.Random(crowd)
    cloud = [0x0123456789ABCDEF ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 4, 5]))) for _ in range(120)]
    prints = dict(enumerate([*dict.fromkeys(cloud), 0, (1 << 64) - 1, 7, 1 << 63]))
    signed = np.array(list(prints.values()), np.uint64).view(np.int64).tolist()
    links = S.near_fingerprints(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    number = {p: i for i, p in enumerate(signed)}
    part = {i: i for i in prints}
    for _ in prints:
        for src, dst in links:
            a, b = number[src], number[dst]
            assert (prints[a] ^ prints[b]).bit_count() <= 3
            part[a] = part[b] = min(part[a], part[b])
    assert part == smallest_linked(prints)
