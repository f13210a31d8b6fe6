"""Components, repost groups, pairs and per-id history against brute force."""

from __future__ import annotations

import itertools
from collections import defaultdict

import pandas as pd

from models import components, content_hash
from moodlake.jobs import fetched as J
from moodlake.jobs.dedup import clean_post_text
from moodlake.operators import history
from moodlake.operators.ordered import connected_components


def arrivals(spark, root):
    pdf = spark.read.parquet(f"{root}/fetched_posts.parquet").dropDuplicates(["seq"]).toPandas()
    pdf = pdf.merge(clean_post_text(spark, root).toPandas(), on="seq")
    pdf["hash"] = [content_hash(t) for t in pdf.text]
    pdf["community"] = pdf.subreddit.str.lower()
    return pdf


def test_connected_components_small_graph(spark):
    edges = [("a", "b"), ("c", "b"), ("d", "e"), ("f", "f"), ("g", "h"), ("h", "i"), ("i", "a")]
    df = spark.createDataFrame(edges, "src string, dst string")
    got = {r.node: r.component for r in connected_components(df).collect()}
    expected = components([e for e in edges if e[0] != e[1]])
    assert got == expected


def test_repost_components_job(spark, sf001):
    pdf = arrivals(spark, sf001)
    ok = pdf[(pdf.id.notna()) & (pdf.id != "")]
    edges = [("i:" + i, "h:" + h) for i, h in zip(ok.id, ok.hash) if h is not None]
    comp = components(edges)
    by_comp = defaultdict(set)
    for i in set(ok.id):
        by_comp[comp.get("i:" + i, "i:" + i)].add(i)
    expected = {i: (min(ids), len(ids)) for ids in by_comp.values() for i in ids}
    got = {r.id: (r.component, r.size) for r in J.repost_components(spark, sf001).collect()}
    assert got == expected


def test_crosspost_pairs_job(spark, sf001, monkeypatch):
    monkeypatch.setattr(history, "PAIR_BLOCK", 2)  # so that sets are paired in several blocks
    pdf = arrivals(spark, sf001)
    comms = pdf[pdf.hash.notna()].groupby("hash").community.apply(lambda s: sorted(set(s.dropna())))
    counts = defaultdict(int)
    for cs in comms:
        for a, b in itertools.combinations(cs, 2):
            counts[(a, b)] += 1
    got = {(r.community_a, r.community_b): r.shared for r in J.crosspost_community_pairs(spark, sf001).collect()}
    assert got == dict(counts)


def test_repost_groups_and_edit_history_jobs(spark, sf001):
    pdf = arrivals(spark, sf001)
    ok = pdf[(pdf.id.notna()) & (pdf.id != "")].sort_values("seq")
    groups = {}
    for h, g in ok[ok.hash.notna()].groupby("hash"):
        if g.id.nunique() >= 2:
            groups[h] = (g.id.nunique(), g.community.nunique(), g.id.iloc[0])
    got = {r.hash: (r.ids, r.communities, r.first_id) for r in J.repost_groups(spark, sf001).collect()}
    assert got == groups
    edits = {}
    for i, g in ok.groupby("id"):
        if g.text.nunique() >= 2:
            edits[i] = (g.text.nunique(), g.text.iloc[0], g.text.iloc[-1], g.text.iloc[-1].endswith("[removed]"))
    got = {r.id: (r.versions, r.first_text, r.last_text, r.removed) for r in J.edit_history(spark, sf001).collect()}
    assert got == edits


def test_post_poll_history_job(spark, sf001):
    ok = arrivals(spark, sf001)
    ok = ok[(ok.id.notna()) & (ok.id != "")].sort_values("seq")
    expected = {}
    for i, g in ok.groupby("id"):
        first, last = g.score.iloc[0], g.score.iloc[-1]
        mc = g.num_comments.max()
        expected[i] = (
            len(g),
            None if pd.isna(first) else int(first),
            None if pd.isna(last) else int(last),
            None if pd.isna(mc) else int(mc),
            g.text.nunique(),
        )
    got = {
        r.id: (r.polls, r.first_score, r.last_score, r.max_comments, r.versions)
        for r in J.post_poll_history(spark, sf001).collect()
    }
    assert got == expected


def test_trending_and_heavy_hashtags(spark, sf001):
    import re

    pdf = arrivals(spark, sf001)
    pdf["day"] = pd.to_datetime(pdf.ingest_ts, utc=True).dt.date
    pdf["tags"] = [sorted(set(re.findall(r"#\w+", t or ""))) for t in pdf.text]
    ok = pdf[(pdf.id.notna()) & (pdf.id != "")]
    per = ok.explode("tags").dropna(subset=["tags"]).groupby(["day", "tags"]).id.nunique().reset_index()
    expected = {}
    for day, g in per.groupby("day"):
        top = g.sort_values(["id", "tags"], ascending=[False, True]).head(10)
        for rank, (tag, n) in enumerate(zip(top.tags, top.id), start=1):
            expected[(day, rank)] = (tag, n)
    got = {(r.day, r.rank): (r.hashtag, r.posts) for r in J.trending_hashtags(spark, sf001).collect()}
    assert got == expected
    occ = pdf.explode("tags").dropna(subset=["tags"]).tags.value_counts()
    n = occ.sum()
    heavy = {r.hashtag: r["count"] for r in J.approx_heavy_hashtags(spark, sf001).collect()}
    assert set(occ[occ >= 0.01 * n].index) <= set(heavy)
    for tag, c in heavy.items():
        assert occ[tag] >= 0.009 * n and abs(c - occ[tag]) <= 0.001 * n
