"""Attaching emotion predictions: the lexicon default or any user model.

The lexicon scorer is a set of column expressions and never leaves the JVM.  A
user model runs through ``mapInPandas``: Arrow batches of texts, the model built
once per task, and a failing batch retried row by row so only the rows the
model cannot handle get an ``error`` instead of scores.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from typing import Protocol

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.functions.emotion import LEXICON, cue_hits, lexicon_scores_from_hits, prediction_struct
from moodlake.functions.text import tokens_col
from moodlake.schemas import EMOTIONS, RAW_SCORES


class EmotionModel(Protocol):
    """A model mapping texts to six probabilities in :data:`EMOTIONS` order."""

    def predict(self, texts: Sequence[str]) -> Sequence[Sequence[float]]: ...


class KeywordModel:
    """A small softmax model over cue-word counts, usable offline.

    Each class has a few cue words; its logit is ``gain`` times the number of
    cue tokens in the text, and ``unknown`` has a fixed logit.
    """

    CUES = {
        "sadness": ("sad", "sadly", "lost", "miss", "cry", "lonely"),
        "joy": ("happy", "great", "thanks", "glad", "fun", "awesome"),
        "love": ("love", "loving", "adore", "lovely"),
        "anger": ("angry", "annoyed", "hate", "furious", "mad"),
        "fear": ("afraid", "scared", "fear", "worried", "nervous"),
    }

    def __init__(self, gain: float = 1.5, unknown_logit: float = 0.5):
        self.gain = gain
        self.unknown_logit = unknown_logit
        self.index = {w: i for i, e in enumerate(EMOTIONS[:5]) for w in self.CUES[e]}

    def predict(self, texts: Sequence[str]) -> list[list[float]]:
        out = []
        for text in texts:
            tokens = "".join(ch if ch.isalnum() or ch == "_" else " " for ch in text).split()
            counts = np.zeros(6)
            for tok in tokens:
                i = self.index.get(tok)
                if i is not None:
                    counts[i] += 1
            logits = self.gain * counts
            logits[5] = self.unknown_logit
            p = np.exp(logits - logits.max())
            out.append((p / p.sum()).tolist())
        return out


def with_lexicon_prediction(df: DataFrame, text_col: str = "text", out: str = "emotion_prediction") -> DataFrame:
    """Add the lexicon prediction struct as ``out``; null text gives a null prediction.

    Tokens, hit counts and probabilities are computed in successive projections
    so every intermediate is evaluated once and the generated code stays small.
    """
    hit_cols = {e: f"_hits_{e}" for e in LEXICON}
    tokens = df.select("*", tokens_col(F.col(text_col)).alias("_tokens"))
    hits = tokens.select(
        *df.columns, *[h.alias(hit_cols[e]) for e, h in cue_hits(F.col("_tokens")).items()]
    )
    scores = lexicon_scores_from_hits({e: F.col(c) for e, c in hit_cols.items()})
    probs = hits.select(*df.columns, *[scores[e].alias(f"_p_{e}") for e in EMOTIONS])
    pred = F.when(F.col(text_col).isNotNull(), prediction_struct({e: F.col(f"_p_{e}") for e in EMOTIONS}))
    return probs.select(*[c for c in df.columns if c != out], pred.alias(out))


def enrich_emotion(df: DataFrame, scorer: Callable[[], EmotionModel] | None = None, text_col: str = "text") -> DataFrame:
    """Add ``emotion_prediction`` to every row; rows with null text stay unscored.

    ``scorer`` is a zero-argument factory building a model on the executor; when
    omitted the lexicon baseline is used.
    """
    if scorer is None:
        return with_lexicon_prediction(df, text_col)
    return score_with_model(df, scorer, text_col)


SCORE_COLS = [f"_p_{e}" for e in EMOTIONS]


def _valid(probs) -> bool:
    if len(probs) != 6:
        return False
    vals = [float(x) for x in probs]
    return all(0.0 <= x <= 1.0 and not math.isnan(x) for x in vals) and abs(sum(vals) - 1.0) <= 1e-6


def _score_partition(factory: Callable[[], EmotionModel], text_col: str, batch_size: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        model = factory()
        for pdf in batches:
            texts = pdf[text_col]
            n = len(pdf)
            scores = np.full((n, 6), np.nan)
            errors: list[str | None] = [None] * n
            idx = [i for i in range(n) if isinstance(texts.iat[i], str)]
            for start in range(0, len(idx), batch_size):
                chunk = idx[start : start + batch_size]
                try:
                    preds = list(model.predict([texts.iat[i] for i in chunk]))
                    if len(preds) != len(chunk) or not all(_valid(p) for p in preds):
                        raise ValueError("model returned an invalid batch")
                    for i, p in zip(chunk, preds):
                        scores[i] = p
                except Exception:
                    for i in chunk:
                        try:
                            (p,) = model.predict([texts.iat[i]])
                            if not _valid(p):
                                raise ValueError(f"model returned invalid scores {list(p)!r}")
                            scores[i] = p
                        except Exception as exc:
                            errors[i] = f"{type(exc).__name__}: {exc}"
            out = pdf.copy()
            for j, c in enumerate(SCORE_COLS):
                out[c] = scores[:, j]
            out["_p_error"] = errors
            yield out

    return run


def score_with_model(
    df: DataFrame, factory: Callable[[], EmotionModel], text_col: str = "text", batch_size: int = 256
) -> DataFrame:
    """Score ``text_col`` with a user model; failures become ``{error}`` predictions.

    This module travels to the Python workers by value, so executors need no
    installed copy of the package; a factory defined elsewhere must be
    importable there (or registered by value the same way).
    """
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = T.StructType(
        df.schema.fields
        + [T.StructField(c, T.DoubleType()) for c in SCORE_COLS]
        + [T.StructField("_p_error", T.StringType())]
    )
    scored = df.mapInPandas(_score_partition(factory, text_col, batch_size), schema)
    scores = {e: F.col(c) for e, c in zip(EMOTIONS, SCORE_COLS)}
    has_scores = F.col(SCORE_COLS[0]).isNotNull()
    pred = (
        F.when(has_scores, prediction_struct(scores))
        .when(
            F.col("_p_error").isNotNull(),
            F.struct(
                F.lit(None).cast("string").alias("label"),
                F.lit(None).cast("double").alias("score"),
                F.lit(None).cast(RAW_SCORES).alias("raw_scores"),
                F.col("_p_error").alias("error"),
            ),
        )
    )
    return scored.withColumn("emotion_prediction", pred).drop(*SCORE_COLS, "_p_error")
