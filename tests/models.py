"""Plain-Python models of the rules, used as brute-force oracles in tests."""

from __future__ import annotations

import hashlib
import json
import re


def rows(spark, root, name):
    return spark.read.parquet(f"{root}/{name}.parquet").collect()


def event(line):
    """The object in a lake line, or None."""
    try:
        found = json.loads(line.strip())
    except ValueError:
        return None
    return found if isinstance(found, dict) else None


def text_of(found, key):
    return found[key] if isinstance(found.get(key), str) else None


def content_hash(text):
    if not text:
        return None
    return hashlib.sha256(text.lower().strip().encode("utf-8")).hexdigest()


def greedy_dedup(rows, ledger_ids=(), ledger_hashes=()):
    """rows: (seq, id, hash) in any order; returns {seq: (kept, reason)} walking by seq."""
    ids, hashes = set(ledger_ids), set(ledger_hashes)
    out = {}
    for seq, id_, h in sorted(rows):
        key = id_ if id_ else None
        if key is not None and key in ids:
            out[seq] = (False, "id")
        elif h is not None and h in hashes:
            out[seq] = (False, "content")
        else:
            out[seq] = (True, None)
            if key is not None:
                ids.add(key)
            if h is not None:
                hashes.add(h)
    return out


EMOTIONS = ["sadness", "joy", "love", "anger", "fear", "unknown"]
CUES = {"sadness": "sad", "joy": "happy", "love": "love", "anger": "angry", "fear": "afraid"}


def lexicon(text):
    if text is None:
        return None
    tokens = re.findall(r"\w+", text)
    weights = [1 + 4 * sum(t == CUES[e] for t in tokens) for e in EMOTIONS[:5]] + [2]
    total = sum(weights)
    scores = [w / total for w in weights]
    best = max(scores)
    return EMOTIONS[scores.index(best)], best, scores


def components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}
