"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, stored as Parquet.
All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.llm import exact_index, language_id, mixing, ngram_join, packing
from moodlake.llm.blocks import documents
from moodlake.session import checkpoint_root, work_dir


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are in none of the languages that the labelled documents teach."""
    return language_id.keep_identified(docs, language_id.fit_centroids(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    checkpoint_root(spark)
    return exact_index.keep_one_of_each(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group linked by four fifths of its five-word shingles."""
    checkpoint_root(spark)
    return ngram_join.keep_one_of_group(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that forms, languages and sources have their set shares."""
    checkpoint_root(spark)
    return mixing.repeat_rows(mixing.mix_sources(docs, mixing.document_levels()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place every document's tokens in sequences of 4096."""
    checkpoint_root(spark)
    return packing.pack_documents(docs, packing.read_vocabulary())


STAGES = [
    ("language identification", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("source mixture", mix_to_weights),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each stage's output stays in the run's shared folder."""
    docs = documents(spark, sf_dir)
    folder = work_dir(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
