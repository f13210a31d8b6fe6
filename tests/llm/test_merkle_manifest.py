"""Manifests against a plain hash tree, and proofs against changed rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from moodlake.llm import merkle_manifest as M

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, steps int, tree string"


def slow_leaf(row) -> str:
    parts = [None if row[f] is None else str(row[f]) for f in M.DOCUMENT_FIELDS]
    return sha256("".join("-" if p is None else f"{len(p.encode())}:{p}" for p in parts).encode()).hexdigest()


def slow_root(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [sha256("".join(nodes[i : i + 3]).encode()).hexdigest() for i in range(0, len(nodes), 3)]
    return nodes[0]


def made_up_rows() -> list[tuple]:
    sizes = {None: 4, "": 1, "a": 1, "b": 3, "ü": 10, "z": 100}
    rows = [(i, s, "en", i, f"téxt {i}" * (i % 5)) for s, n in sizes.items() for i in range(n)]
    rows += [(7, "z", None, None, None), (7, "z", None, None, None), (None, "z", "en", 1, "x" * 100_000)]
    return [(*r, 1, "clash") for r in rows]


def test_roots_and_proofs(spark):
    docs = spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)
    received = M.row_digest(*[F.col(f) if f != "text" else F.regexp_replace("text", "3", "") for f in M.DOCUMENT_FIELDS])
    got = M.document_manifest(docs, {"received": received})
    hexes = [M.hexed(F.col(c)).alias(c) for c in ("leaf", "subroot", "root", "received")]
    got = got.select("doc_id", "source", *hexes, *[M.hexed(M.folded(F.col(c), F.col("steps"))).alias(f"{c}_leads_to") for c in ("leaf", "received")]).collect()
    groups = {}
    for row in docs.collect():
        groups.setdefault(row.source, []).append((row.doc_id is not None, row.doc_id or 0, slow_leaf(row)))
    subroots = {s: slow_root([leaf for *_, leaf in sorted(rows)]) for s, rows in groups.items()}
    root = slow_root([subroots[s] for s in sorted(subroots, key=lambda s: (s is not None, (s or "").encode()))])
    assert sorted((r.source or "", r.leaf) for r in got) == sorted((s or "", leaf) for s, rows in groups.items() for *_, leaf in rows)
    for r in got:
        assert r.subroot == subroots[r.source] and r.root == r.leaf_leads_to == root
        assert (r.received_leads_to == root) == (r.received == r.leaf)
    assert 0 < sum(r.received != r.leaf for r in got) < len(got)


@pytest.mark.parametrize("n", [0, 1])
def test_few_rows(spark, n):
    docs = spark.createDataFrame(made_up_rows()[:n], SCHEMA)
    got = M.document_manifest(docs).collect()
    assert len(got) == n
    assert all(r.leaf == r.subroot == r.root and r.steps == [] for r in got)
