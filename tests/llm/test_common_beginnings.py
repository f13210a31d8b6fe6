"""Texts and values that begin alike: neither joins nor shards may lump them together."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from moodlake.llm import hilbert_shards, ngram_join


def test_short_texts_with_a_common_beginning_meet_no_others(spark):
    rows = [(i, f"read more about this w{i}") for i in range(300)] + [(300, "Read more about this w7")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in ngram_join.jaccard_components(docs, 4, 85).collect()}
    assert found == {i: 7 if i == 300 else i for i in range(301)}
    named = docs.filter("doc_id < 300").withColumnRenamed("doc_id", "id")
    tokens = ngram_join.prefixes(named, named.select("id"), 4, 85)
    assert tokens.groupBy("token").count().agg(F.max("count")).first()[0] == 1


@pytest.mark.parametrize("dims", [["source"], ["source", "n"]])
def test_sources_with_a_common_beginning_fall_in_different_cells(spark, dims):
    rows = [(i, f"common_crawl_{i % 16:02d}", i // 16, "mine") for i in range(320)] + [(320, None, None, "mine")]
    df = spark.createDataFrame(rows, "doc_id long, source string, n long, curve string").repartition(3)
    got = hilbert_shards.hilbert_shards(df, dims, shards=8, ties=("doc_id",))
    assert got.columns == ["doc_id", "source", "n", "curve", "shard", "slot"] and got.count() == 321
    sizes = [r["count"] for r in got.groupBy("shard").count().collect()]
    assert len(sizes) == 8 and max(sizes) - min(sizes) <= 1
    if dims == ["source"]:
        assert got.groupBy("source").agg(F.count_distinct("shard").alias("n")).agg(F.max("n")).first()[0] <= 2
