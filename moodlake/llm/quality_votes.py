"""Text quality by weak supervision: noisy rules vote, their accuracies are learned.

Each rule votes good, bad or abstains.  Expectation-maximisation over the vote
patterns of all documents estimates how often each rule is right, without
labels, and gives every pattern a posterior probability of good text.  There
are at most ``3 ** rules`` patterns, so the statistics stay small at any size
of the corpus while every document counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.blocks import IS_SPACE, documents, shingle_hashes, text_blocks, utf8, word_hashes, word_spans

#: Per rule: the measure, the most at which it votes good (None: never) and the least at which it votes bad; else it abstains.
RULES = {
    "other_share": (0.08, 0.25),
    "symbols_per_word": (None, 0.1),
    "marks_per_word": (None, 0.5),
    "upper_share": (None, 0.4),
    "digit_share": (None, 0.3),
    "repeated_word_share": (None, 0.1),
    "repeated_line_share": (None, 0.3),
    "common_word_share": (None, 0.3),
}

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
MARKS = np.isin(np.arange(256), list(b"!?#*$%&|<>{}[]=_~^"))
UPPER = np.isin(np.arange(256), np.arange(65, 91))
LETTER = UPPER | np.isin(np.arange(256), np.arange(97, 123)) | (np.arange(256) >= 0xC0)
DIGIT = np.isin(np.arange(256), np.arange(48, 58))
POINT = (np.arange(256) & 0xC0) != 0x80  # a byte that begins a code point

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
WINDOW = 5


def repeated_words(words: np.ndarray) -> int:
    """Words inside runs of five that occur at least twice, first occurrences included."""
    if len(words) <= WINDOW:
        return 0
    runs = shingle_hashes(words, WINDOW)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    if not same.any():
        return 0
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    edge = np.zeros(len(words) + 1, np.int64)
    edge[: len(runs)] += again
    edge[WINDOW : WINDOW + len(runs)] -= again
    return int((np.cumsum(edge)[:-1] > 0).sum())


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Lines with a word that equal an earlier line, and all lines with a word."""
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines)), len(lines)


def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, the counts and one vote per rule: 1 good, -1 bad, 0 abstains."""
    for block in text_blocks(batches):
        data, at = utf8(block.column("text"))
        start, end, first = word_spans(data, at)
        hashes, n = word_hashes(data, start, end), np.diff(first)

        def total(of: np.ndarray) -> np.ndarray:
            return np.diff(np.concatenate([[0], np.cumsum(of[data])])[at])

        raw, many = data.tobytes(), []
        for i in range(len(n)):
            words = hashes[first[i] : first[i + 1]]
            common = np.unique(words, return_counts=True)[1].max() if len(words) else 0
            many.append((*repeated_lines(raw[at[i] : at[i + 1]]), repeated_words(words), common))
        dup_lines, lines, repeats, common = np.array(many, np.int64).reshape(-1, 4).T
        words, letters = np.maximum(n, 1), np.maximum(total(LETTER), 1)
        chars, symbols = total(POINT & ~IS_SPACE), total(SYMBOLS)
        measures = {
            "other_share": 1 - total(LETTER) / np.maximum(chars, 1),
            "symbols_per_word": symbols / words,
            "marks_per_word": total(MARKS) / words,
            "upper_share": total(UPPER) / letters,
            "digit_share": total(DIGIT) / np.maximum(chars, 1),
            "repeated_word_share": repeats / words,
            "repeated_line_share": dup_lines / np.maximum(lines, 1),
            "common_word_share": np.where(n >= 20, common / words, 0),
        }
        votes = [(measures[r] <= (-1 if good is None else good)) * 1 - (measures[r] >= bad) for r, (good, bad) in RULES.items()]
        columns = dict(zip(COUNTS, (n, chars, symbols, dup_lines, repeats)))
        yield pa.RecordBatch.from_pydict(
            {"doc_id": block.column("doc_id")}
            | {k: v.astype(np.int64) for k, v in columns.items()}
            | {"votes": pa.array(np.stack(votes, 1).astype(np.int32).tolist(), pa.list_(pa.int32()))}
        )


def rule_votes(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the counts and ``votes`` of every whole text. Null counts as empty."""
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    return slim.mapInArrow(measure, f"doc_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", votes array<int>")


def label_model(votes: np.ndarray, n: np.ndarray, good_share: float = 0.7, accuracy: float = 0.8, rounds: int = 200) -> np.ndarray:
    """Posterior probability of good text per vote pattern; ``n`` documents show each.

    A rule that votes is right with its own probability, whatever the class;
    one that abstains says nothing.  Expectation-maximisation starts with all
    rules equally accurate and keeps every accuracy above one half, which
    settles which class is called good; ``good_share`` is the prior of good text.  A rule that votes bad alone, against
    what the others say, loses its weight; rules that agree gain it.
    """
    right = np.full(votes.shape[1], accuracy)
    posterior = np.zeros(len(n))
    for _ in range(rounds):
        odds = np.log(good_share / (1 - good_share)) + votes @ np.log(right / (1 - right))
        now = 1 / (1 + np.exp(-np.clip(odds, -50, 50)))
        if np.abs(now - posterior).max(initial=0) < 1e-9:
            break
        posterior = now
        agreed = n @ np.where(votes > 0, posterior[:, None], np.where(votes < 0, 1 - posterior[:, None], 0))
        right = np.clip((agreed + accuracy) / (n @ (votes != 0) + 1), 0.55, 0.99)
    return posterior


def judge_quality(docs: DataFrame, threshold: float = 0.5, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id``, the counts, ``base_failed``, ``kept`` and ``good`` (the posterior) of every document.

    Texts under 10 words, or with more than a fifth of their words in repeated
    runs of five, fail at once; so do empty and null texts.  The others are kept
    when their posterior reaches ``threshold``.  Repeated rows and null ids each
    keep their own row, and an empty table gives no rows.
    """
    measured = rule_votes(docs, key, text).checkpoint()
    patterns = measured.groupBy("votes").agg(F.count("*").alias("n")).orderBy("votes").collect()  # at most 3 ** rules rows
    votes = np.array([p.votes for p in patterns], int).reshape(-1, len(RULES))
    good = label_model(votes, np.array([p.n for p in patterns], float))
    table = docs.sparkSession.createDataFrame(
        [(p.votes, float(g)) for p, g in zip(patterns, good)], "votes array<int>, good double"
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.join(F.broadcast(table), "votes").withColumn("base_failed", failed)
    return judged.select("doc_id", *COUNTS, "base_failed", (~F.col("base_failed") & (F.col("good") >= threshold)).alias("kept"), "good")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document's quality by voting rules of learned accuracy."""
    return judge_quality(documents(spark, sf_dir))
