"""Language identification by nearest centroid.

A text is a TF-IDF vector over hashed byte n-grams, scaled to length one.  Each
language has several centroids, clustered from labelled texts, and a text takes
the language of the centroid with the largest cosine.  Texts far from every
centroid are rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.llm.blocks import documents, fold, text_blocks, utf8

UNDETERMINED = "und"
GRAMS = (2, 3)
BINS = 1 << 14
CENTROIDS = 4
#: At most so many labelled texts of each language are fitted on, the first in a hashed order of their ids.
SAMPLE = 600

#: ASCII letters in lower case; every other ASCII byte separates words, bytes above 127 stay.
FOLDED = np.where(np.arange(256) < 128, 32, np.arange(256)).astype(np.uint8)
FOLDED[97:123] = np.arange(97, 123)
FOLDED[65:91] = np.arange(97, 123)


@dataclass(frozen=True)
class Centroids:
    """The fitted model; ``reach`` is the smallest cosine that a text may have to its centroid."""

    languages: list[str]
    language: np.ndarray  # of each centroid
    weight: np.ndarray  # inverse document frequency of each bin
    centroid: np.ndarray  # bins x centroids
    reach: np.ndarray


def gram_counts(data: np.ndarray, at: np.ndarray) -> Iterator[np.ndarray]:
    """Per text, how often each hashed n-gram occurs, capitals and punctuation aside."""
    x = FOLDED[data].astype(np.uint32)
    x[1:][(x[1:] == 32) & (x[:-1] == 32)] = 0  # only the first of a run of separators counts
    begins = at[:-1][at[:-1] < len(x)]
    x[begins] = FOLDED[data[begins]]  # whatever the text before ends with
    codes = []
    for n in GRAMS:
        code = np.zeros(max(len(x) - n + 1, 0), np.uint32)
        holed = np.zeros(len(code), bool)
        for k in range(n):
            part = x[k : len(code) + k]
            code = code * np.uint32(0x9E3779B1) + part
            holed |= part == 0
        code = (code ^ (code >> np.uint32(15))) * np.uint32(0x85EBCA77) >> np.uint32(32 - 14)
        code[holed] = BINS
        codes.append(code)
    for a, b in zip(at[:-1], at[1:]):
        count = np.zeros(BINS + 1, np.int64)
        for n, code in zip(GRAMS, codes):
            count += np.bincount(code[a : max(a, b - n + 1)], minlength=BINS + 1)
        yield count[:BINS]


def scale(x: np.ndarray) -> None:
    """Scale rows to length one, in place."""
    x /= np.maximum(np.sqrt(np.einsum("ij,ij->i", x, x)), 1e-9)[:, None]


def vectors(data: np.ndarray, at: np.ndarray, weight: np.ndarray | None = None) -> np.ndarray:
    """Damped n-gram counts, weighted and scaled to length one; one row per text."""
    out = np.zeros((len(at) - 1, BINS), np.float32)
    for i, count in enumerate(gram_counts(data, at)):
        out[i] = np.sqrt(count)
    if weight is not None:
        out *= weight
        scale(out)
    return out


def cluster(x: np.ndarray, k: int, seed: int = 0, rounds: int = 12) -> np.ndarray:
    """Spherical k-means: up to ``k`` unit centroids of the unit rows ``x``."""
    centre = x[np.random.default_rng(seed).permutation(len(x))[:k]]
    for _ in range(rounds):
        own = np.argmax(x @ centre.T, axis=1)
        centre = np.stack([x[own == j].sum(0) for j in np.unique(own)])
        centre /= np.maximum(np.linalg.norm(centre, axis=1, keepdims=True), 1e-9)
    return centre


def fit_centroids(labelled: DataFrame, centroids: int = CENTROIDS, sample: int = SAMPLE) -> Centroids:
    """Fit on columns ``doc_id``, ``text`` and ``lang``; rows without a text or language are left out.

    A text is rejected when its cosine is below half of what the lowest
    thousandth of its centroid's own sample has.
    """
    usable = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    keys = usable.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).filter(F.col("n") <= sample)
    rows = usable.join(F.broadcast(keys.select("doc_id", "lang").distinct()), ["doc_id", "lang"]).select("lang", "text").toPandas()
    rows = rows.sort_values(["lang", "text"], ignore_index=True)
    languages = sorted(rows["lang"].unique())
    if not languages:
        empty = np.zeros(0)
        return Centroids([], empty, np.ones(BINS, np.float32), np.zeros((BINS, 0), np.float32), empty)

    def blocks(texts: pd.Series, weight: np.ndarray | None = None) -> Iterator[np.ndarray]:
        return (vectors(*utf8(pa.array(texts[i : i + 64])), weight) for i in range(0, len(texts), 64))

    held = sum((x > 0).sum(0) for x in blocks(rows["text"]))
    weight = (np.log((1 + len(rows)) / (1 + held)) + 1).astype(np.float32)
    centre, language, reach = [], [], []
    for i, name in enumerate(languages):  # one at a time, so that memory holds the vectors of one language
        texts = rows["text"][rows["lang"] == name]
        own = np.empty((len(texts), BINS), np.float32)
        for k, x in enumerate(blocks(texts, weight)):
            own[64 * k : 64 * k + len(x)] = x
        found = cluster(own, centroids)
        near = (own @ found.T).max(1)
        centre.append(found)
        language += [i] * len(found)
        reach += [0.5 * float(np.quantile(near, 0.001))] * len(found)
        del own
    return Centroids(languages, np.array(language), weight, np.concatenate(centre).T.copy(), np.array(reach))


def classify(texts: pa.Array, lettered: np.ndarray, m: Centroids) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Language, cosine and rejection of each text."""
    if not m.languages:
        return np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts)), np.ones(len(texts), bool)
    data, at = utf8(texts)
    cosine = np.concatenate(
        [vectors(data[at[i] : at[min(i + 256, len(at) - 1)]], at[i : i + 257] - at[i], m.weight) @ m.centroid for i in range(0, len(at) - 1, 256)]
    )
    best = cosine.argmax(1)
    score = np.where(lettered, np.clip(cosine[np.arange(len(best)), best], 0, 1), 0).astype(np.float64)
    name = np.where(lettered, np.array(m.languages, object)[m.language[best]], UNDETERMINED)
    return name, score, ~lettered | (score < m.reach[best])


def has_letter(text: str) -> Column:
    return F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))


def predict_language(docs: DataFrame, model: Centroids, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` for every row, from its whole text.

    ``score`` is the cosine to the nearest centroid.  ``rejected`` marks texts
    beyond every centroid's reach; they still name the nearest language.  A text
    that is null or has no letter is ``und`` with score 0, and rejected.
    Repeated rows and null ids each keep their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))  # languages x centroids x bins
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"), has_letter(text).alias("lettered"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=1 << 20):
            lettered = block.column("lettered").to_numpy(zero_copy_only=False).astype(bool)
            name, score, rejected = classify(block.column("text"), lettered, Centroids(**shared.value))
            yield pa.RecordBatch.from_pydict(
                {"doc_id": block.column("doc_id"), "lang_pred": pa.array(name, pa.string()), "score": score, "rejected": rejected}
            )

    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(predict, f"doc_id {kind}, lang_pred string, score double, rejected boolean")


def keep_identified(docs: DataFrame, model: Centroids, text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text is not rejected, with all their columns."""
    shared = docs.sparkSession.sparkContext.broadcast(vars(model))
    places = docs.select("*", has_letter(text).alias("_lettered"))
    at, last = docs.columns.index(text), len(docs.columns)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, at, limit=1 << 20):
            lettered = block.column(last).to_numpy(zero_copy_only=False).astype(bool)
            rejected = classify(block.column(at), lettered, Centroids(**shared.value))[2]
            yield block.filter(pa.array(~rejected)).select(range(last))

    return places.mapInArrow(keep, docs.schema)


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Name every document's language; a quarter of the labels is held out of the fit."""
    docs = documents(spark, sf_dir)
    model = fit_centroids(docs.filter(fold("doc_id", 4) != 2))
    return predict_language(docs, model).select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score", "rejected")
