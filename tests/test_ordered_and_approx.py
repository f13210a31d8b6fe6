"""Bucketed order helpers and approximate reports against exact answers."""

from __future__ import annotations

import datetime as dt
import math
import random

from pyspark.sql import functions as F

from moodlake.jobs import fetched as J
from moodlake.operators import ops as O
from moodlake.operators.ordered import exact_quantile_disc, with_previous

T0 = dt.datetime(2024, 3, 1, 12, 0, 0)


def test_trailing_rate_example(spark):
    rows = [(i, "h", T0 + dt.timedelta(seconds=s)) for i, s in enumerate([0, 10, 30, 100, 160])]
    df = spark.createDataFrame(rows, "seq long, host string, ingest_ts timestamp")
    got = [r.rate for r in O.trailing_rate(df).orderBy("seq").collect()]
    assert got == [0.0, 12.0, 6.0, 0.0, 2.0]


def test_trailing_rate_ties_count_only_earlier_seqs(spark):
    rows = [(1, "h", T0), (2, "h", T0 + dt.timedelta(seconds=30)), (3, "h", T0 + dt.timedelta(seconds=30))]
    df = spark.createDataFrame(rows, "seq long, host string, ingest_ts timestamp")
    got = {r.seq: r.rate for r in O.trailing_rate(df).collect()}
    assert got == {1: 0.0, 2: 4.0, 3: 6.0}


def test_with_previous_crosses_buckets(spark):
    rng = random.Random(3)
    rows = [(g, i, T0 + dt.timedelta(minutes=rng.randint(0, 600))) for g in "ab" for i in range(80)]
    df = spark.createDataFrame(rows, "g string, i long, ts timestamp")
    got = {(r.g, r.i): r.prev_i for r in with_previous(df, ["g"], F.date_trunc("hour", "ts"), ["ts", "i"], ["i"]).collect()}
    for g in "ab":
        ordered = sorted((ts, i) for gg, i, ts in rows if gg == g)
        prev = None
        for ts, i in ordered:
            assert got[(g, i)] == prev
            prev = i


def test_exact_lower_median(spark):
    rng = random.Random(5)
    rows = [(g, float(rng.randint(-50, 500))) for g in ["x"] * 301 + ["y"] * 20 + ["z"]]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.m for r in exact_quantile_disc(df, "g", "v", 0.5, "m").collect()}
    for g in "xyz":
        vals = sorted(v for gg, v in rows if gg == g)
        assert got[g] == vals[math.ceil(len(vals) / 2) - 1]


def test_approx_reports_meet_their_bounds(spark, sf001):
    lags = J.ingest_lag_by_community(spark, sf001)
    exact_lags = {}
    from moodlake.operators import history as H
    from moodlake.sources.tables import arrivals, read_table

    for r in H.collection_lags(arrivals(read_table(spark, sf001, "fetched_posts"))).collect():
        exact_lags.setdefault(r.community, []).append(r.lag)
    for r in J.approx_ingest_lag_quantiles(spark, sf001).collect():
        vals = sorted(exact_lags[r.community])
        n = len(vals)
        assert r.posts == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - q * n) <= max(1, 0.01 * n) for k in ranks)
    assert lags.count() == len(exact_lags)
    pdf = spark.read.parquet(f"{sf001}/fetched_posts.parquet").toPandas()
    pdf["day"] = pdf.ingest_ts.dt.date  # the session time zone is UTC
    pdf["community"] = pdf.subreddit.str.lower()
    exact = pdf[pdf.id.notna() & (pdf.id != "")].groupby(["day", "community"]).id.nunique()
    for r in J.approx_distinct_posts_daily(spark, sf001).collect():
        want = exact.get((r.day, r.community), 0)
        assert abs(r.posts - want) <= 0.05 * max(want, 1)
