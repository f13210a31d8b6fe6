"""Lexicon scoring against a plain-Python model; user-model scoring laws."""

from __future__ import annotations

import math
import sys

from pyspark import cloudpickle

from models import EMOTIONS, lexicon
from moodlake.operators.emotion import KeywordModel, score_with_model, with_lexicon_prediction

# Made-up texts: cue words, near misses, ties and blanks.
TEXTS = [None, "", "sad", "happy happy sad", "loved happiness", "love angry afraid sad happy", "i am so_sad", "afraid afraid"]


def test_lexicon_matches_model(spark):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "i int, text string")
    rows = with_lexicon_prediction(df).collect()
    for r in rows:
        expected = lexicon(TEXTS[r.i])
        if expected is None:
            assert r.emotion_prediction is None
            continue
        label, score, scores = expected
        p = r.emotion_prediction
        assert p.label == label and math.isclose(p.score, score)
        assert [getattr(p.raw_scores, e) for e in EMOTIONS] == scores
        assert math.isclose(sum(scores), 1.0)


def test_empty_text_is_unknown_two_sevenths(spark):
    df = spark.createDataFrame([("",)], "text string")
    (r,) = with_lexicon_prediction(df).collect()
    assert r.emotion_prediction.label == "unknown" and math.isclose(r.emotion_prediction.score, 2 / 7)


def test_score_job_matches_model(spark, sf001):
    from moodlake.jobs.dedup import clean_post_text
    from moodlake.jobs.scoring import score_emotions_lexicon

    raw = {r.seq: r.text for r in clean_post_text(spark, sf001).collect()}
    for r in score_emotions_lexicon(spark, sf001).collect():
        label, score, _ = lexicon(raw[r.seq])
        assert r.label == label and math.isclose(r.score, score)


class FailsOnBoom:
    """A made-up model that refuses texts containing 'boom'."""

    def predict(self, texts):
        if any("boom" in t for t in texts):
            raise ValueError("boom")
        return KeywordModel().predict(texts)


def test_model_failures_become_error_rows(spark):
    # The model class lives in this test module; ship it to the Python workers by value.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    df = spark.createDataFrame([(1, "happy day"), (2, "boom"), (3, None), (4, "")], "seq long, text string")
    got = {r.seq: r.emotion_prediction for r in score_with_model(df, FailsOnBoom).collect()}
    assert got[3] is None
    assert got[2].label is None and got[2].error
    for seq in (1, 4):
        p = got[seq]
        scores = [getattr(p.raw_scores, e) for e in EMOTIONS]
        assert p.error is None and abs(sum(scores) - 1) < 1e-6 and all(0 <= s <= 1 for s in scores)
        assert p.label == EMOTIONS[scores.index(max(scores))] and p.score == max(scores)
    assert df.count() == 4
