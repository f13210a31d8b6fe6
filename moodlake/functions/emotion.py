"""The default emotion scorer: a lexicon baseline written as column expressions.

Each named emotion weighs ``1 + 4 * hits`` where hits counts tokens equal to its
cue word; ``unknown`` weighs 2.  Weights are normalised to probabilities, the
label is the largest class with ties going to the earlier class in
:data:`moodlake.schemas.EMOTIONS`.  It runs offline inside whole-stage codegen
and makes no claim to reproduce any hosted model.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from moodlake.schemas import EMOTIONS

#: Cue word of each named emotion (exact token match on cleaned, lowercased text).
LEXICON = {"sadness": "sad", "joy": "happy", "love": "love", "anger": "angry", "fear": "afraid"}

#: Weight of a named emotion per cue hit, on top of its base weight of 1.
HIT_WEIGHT = 4.0
UNKNOWN_WEIGHT = 2.0


def cue_hits(tokens: Column) -> dict[str, Column]:
    """Number of tokens equal to each named emotion's cue word."""

    def count(word: str) -> Column:
        return F.size(F.filter(tokens, lambda t: t == F.lit(word)))

    return {e: count(word) for e, word in LEXICON.items()}


def lexicon_scores_from_hits(hits: dict[str, Column]) -> dict[str, Column]:
    """The six normalised lexicon probabilities from per-emotion hit counts."""
    weights = {e: F.lit(1.0) + F.lit(HIT_WEIGHT) * hits[e].cast("double") for e in LEXICON}
    total = F.lit(len(LEXICON) + UNKNOWN_WEIGHT) + F.lit(HIT_WEIGHT) * sum(
        (hits[e].cast("double") for e in LEXICON), F.lit(0.0)
    )
    scores = {e: weights[e] / total for e in LEXICON}
    scores["unknown"] = F.lit(UNKNOWN_WEIGHT) / total
    return scores


def argmax_label(scores: dict[str, Column]) -> Column:
    """Name of the largest score; ties go to the class listed first in EMOTIONS.

    ``array_position`` returns the earliest element equal to the maximum, so each
    score is referenced once and the expression stays small.
    """
    arr = F.array(*[scores[e] for e in EMOTIONS])
    classes = F.array(*[F.lit(e) for e in EMOTIONS])
    return F.element_at(classes, F.array_position(arr, F.array_max(arr)).cast("int"))


def prediction_struct(scores: dict[str, Column], error: Column | None = None) -> Column:
    """Build the ``emotion_prediction`` struct from six plain score columns."""
    label = argmax_label(scores)
    top = F.array_max(F.array(*[scores[e] for e in EMOTIONS]))
    raw = F.struct(*[scores[e].alias(e) for e in EMOTIONS])
    return F.struct(
        label.alias("label"),
        top.alias("score"),
        F.when(label.isNotNull(), raw).alias("raw_scores"),
        (error if error is not None else F.lit(None).cast("string")).alias("error"),
    )
