"""Memory of tasks that run Python: rows must reach it in small batches, however many there are."""

from __future__ import annotations

from uuid import uuid4

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from moodlake.llm import ngram_join, packing


@pytest.fixture
def batch_sizes(spark, monkeypatch, tmp_path):
    """Collects the bytes of every Arrow batch that a task takes."""
    kind = type(spark.range(0))
    plain = kind.mapInArrow
    folder = str(tmp_path)

    def watched(df, work, schema):
        def noted(batches):
            for batch in batches:
                with open(f"{folder}/{uuid4().hex}", "w") as note:
                    note.write(str(batch.nbytes))
                yield batch

        return plain(df, lambda batches: work(noted(batches)), schema)

    monkeypatch.setattr(kind, "mapInArrow", watched)
    return lambda: [int(note.read_text()) for note in tmp_path.iterdir()]


@pytest.fixture
def near_copies(spark):
    """Made-up texts of 1500 words, each with one word of its own: 12 MB in one partition."""
    words = F.transform(F.sequence(F.lit(0), F.lit(1499)), lambda i: F.concat(F.when(i == F.col("doc_id"), "own").otherwise("word"), i.cast("string")))
    return spark.range(0, 1000, 1, 1).select(F.col("id").alias("doc_id"), F.array_join(words, " ").alias("text"))


def test_near_copies_are_compared_in_small_batches(near_copies, batch_sizes):
    found = ngram_join.jaccard_components(near_copies)
    assert found.groupBy("component_id").count().collect() == [(0, 1000)]
    assert max(batch_sizes()) < 3 * ngram_join.BATCH  # a pair of groups may hold one more megabyte


def test_documents_are_packed_in_small_batches(near_copies, batch_sizes):
    vocabulary = Tokenizer(models.WordLevel({"?": 0}, unk_token="?")).to_str()
    packing.pack_documents(near_copies, vocabulary).count()
    assert max(batch_sizes()) < 1.5 * packing.BLOCK_BYTES
