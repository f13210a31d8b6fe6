"""Language-model scoring by context-tree weighting over bytes.

A byte is eight binary decisions, and each decision has a tree of contexts: the
bytes before it, nearest first.  Every context estimates the decision from its
own counts (Krichevsky-Trofimov), and the estimates of all depths are mixed
with the weights that the training data give each depth.

Counts come from every training byte.  A context opens once a set number of
decisions was made in it, so more text gives more and longer contexts; what
follows the closed contexts of a node is counted together.  The tree is spread
over tasks by the nearest bytes, and texts look up their bytes by a shuffle:
each chunk of texts asks once for every run of bytes that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.blocks import LOWER, documents, fold, text_blocks, utf8, word_hashes, word_spans
from moodlake.session import shuffle_files_freed

DEPTH = 5
#: Decisions made in a context from which it opens.
OPEN = 4
#: Contexts of fewer bytes than this are weighed on the driver; the trees below them are spread over tasks.
NEAR = 3
#: Distinct runs of bytes in a task's part of the tree, and bytes of text that look them up together.
PART_RUNS = 1 << 17
CHUNK_BYTES = 16 << 20
#: Parts of the tree that a chunk asks in one batch.
ASKED_PARTS = 16
#: Words with at least this share of the training words, at most 524288, are looked up in memory, the others by a join.
FREQUENT_SHARE = 2.0**-19
SMOOTHING = 0.1
END = 0  # stands for the hash of the token after the last word of a text


def padded(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower-cased texts with ``DEPTH`` zero bytes after each, and where each starts; a text's first zero ends it."""
    n = len(at) - 1
    out = np.zeros(len(data) + DEPTH * (n + 1), np.uint8)
    moved = at + DEPTH * np.arange(1, n + 2)
    where = np.ones(len(out), bool)
    where[:DEPTH] = False
    for k in range(DEPTH):
        where[moved[1:] - DEPTH + k] = False
    out[where] = LOWER[data]
    return out, moved


def predicted(moved: np.ndarray, n: int) -> np.ndarray:
    """Positions whose byte is predicted: all text bytes and the end of each text."""
    real = np.ones(n, bool)
    real[:DEPTH] = False
    for k in range(1, DEPTH):
        real[moved[1:] - DEPTH + k] = False
    return np.flatnonzero(real)


def byte_runs(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each predicted byte with the ``DEPTH`` bytes before it as one number, the byte lowest; and the bytes of each text, its end included."""
    data, at = utf8(text)
    x, moved = padded(data, at)
    ends = np.concatenate([np.zeros(8, np.uint8), x])  # the eight bytes up to each place, read as one number
    code = np.ndarray(len(x), ">i8", ends, 1, (1,))[predicted(moved, len(x))].astype(np.int64)
    return code & (1 << 8 * (DEPTH + 1)) - 1, np.diff(at) + 1


def context_counts(docs: DataFrame) -> DataFrame:
    """``code, n``: how often each run of ``DEPTH`` bytes and the byte after it occurs; the last byte is lowest in ``code``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            which, codes = pd.factorize(byte_runs(block.column("text"))[0])
            yield pa.RecordBatch.from_pydict({"code": codes, "n": np.bincount(which, minlength=len(codes))})

    return docs.select("text").mapInArrow(count, "code long, n long").groupBy("code").agg(F.sum("n").alias("n"))


def word_counts(docs: DataFrame) -> DataFrame:
    """``word, n`` over the 64-bit hashes of lower-cased words, and one end per text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            data, at = utf8(block.column("text"))
            start, end, _ = word_spans(data, at)
            which, words = pd.factorize(word_hashes(LOWER[data], start, end).view(np.int64))
            n = np.bincount(which, minlength=len(words))
            yield pa.RecordBatch.from_pydict({"word": np.append(words, END), "n": np.append(n, len(at) - 1)})

    return docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series, after shifting the argument up by eight."""
    shift = np.ones_like(x)
    for k in range(8):
        shift *= x + k
    z = x + 8
    return (z - 0.5) * np.log(z) - z + 0.5 * np.log(2 * np.pi) + 1 / (12 * z) - 1 / (360 * z**3) - np.log(shift)


def estimate(zero: np.ndarray, one: np.ndarray) -> np.ndarray:
    """The log probability that a context gives its own decisions."""
    return log_gamma(zero + 0.5) + log_gamma(one + 0.5) - log_gamma(zero + one + 1) - np.log(np.pi)


class Level(NamedTuple):
    """The contexts of one depth: sorted keys, and per key the columns of ``SUMS``.

    A key is a decision (node 1 to 255 of the binary tree of bytes) and the
    bytes before it, nearest first, so a context's parent is its key without the
    last byte.
    """

    key: np.ndarray
    sums: np.ndarray


#: Decisions for zero and one, those of closed contexts below, and the log probability that the open ones below give theirs.
SUMS = ["zero", "one", "rest_zero", "rest_one", "below"]


def decisions(code: np.ndarray, bit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys at full depth of the decision on one bit of each byte, highest first, and its outcome."""
    key = (256 | (code & 255)) >> (8 - bit)
    for k in range(1, DEPTH + 1):
        key = key << 8 | (code >> 8 * k) & 255
    return key, code >> (7 - bit) & 1


def add_up(key: np.ndarray, sums: np.ndarray) -> Level:
    """One row for each of the sorted keys."""
    start = np.flatnonzero(np.r_[True, key[1:] != key[:-1]][: len(key)])
    return Level(key[start], np.add.reduceat(sums, start) if len(key) else sums)


def leaves(code: np.ndarray, n: np.ndarray, bit: int) -> Level:
    key, one = decisions(code, bit)
    order = np.argsort(key)
    sums = np.zeros((len(key), len(SUMS)))
    sums[np.arange(len(key)), one[order]] = n[order]
    return add_up(key[order], sums)


def opened(level: Level, depth: int) -> Level:
    enough = level.sums[:, 0] + level.sums[:, 1] >= (OPEN if depth else 0)
    return Level(level.key[enough], level.sums[enough])


def weigh(level: Level, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Log probability of each context's decisions, mixed over all depths from its own, and the weight of its own estimate."""
    zero, one, rest_zero, rest_one, below = level.sums.T
    own = estimate(zero, one)
    if depth == DEPTH:
        return own, np.ones(len(own))
    below = below + estimate(rest_zero, rest_one)
    return np.logaddexp(own, below) - np.log(2), 1 / (1 + np.exp(np.clip(below - own, -500, 500)))


def parents(level: Level, depth: int) -> Level:
    sums = np.zeros_like(level.sums)
    sums[:, :2] = sums[:, 2:4] = level.sums[:, :2]
    enough = np.isin(level.key, opened(level, depth).key, assume_unique=True)
    sums[enough, 2:4] = 0
    sums[enough, 4] = weigh(opened(level, depth), depth)[0]
    return add_up(level.key >> 8, sums)


class Mixed(NamedTuple):
    """Open contexts of one depth: the estimate for one mixed so far, the share left for longer contexts, and the estimate if none is open."""

    key: np.ndarray
    mixed: np.ndarray
    share: np.ndarray
    p: np.ndarray


def mix_down(level: Level, depth: int, above: Mixed | None) -> Mixed:
    level = opened(level, depth)
    zero, one, rest_zero, rest_one, _ = level.sums.T
    stay = weigh(level, depth)[1]
    mixed, share = np.zeros(len(stay)), np.ones(len(stay))
    if above is not None and len(stay):
        up = np.searchsorted(above.key, level.key >> 8)
        mixed, share = above.mixed[up], above.share[up]
    mixed = mixed + share * stay * (one + 0.5) / (zero + one + 1)
    share = share * (1 - stay)
    return Mixed(level.key, mixed, share, mixed + share * (rest_one + 0.5) / (rest_zero + rest_one + 1))


def near_tree(sums: Level) -> list[Mixed]:
    """The depths below ``NEAR``, from the sums of the last of them."""
    levels = [sums]
    for depth in range(NEAR - 1, 0, -1):
        levels.append(parents(levels[-1], depth))
    out: list[Mixed] = []
    for depth, level in enumerate(reversed(levels)):
        out.append(mix_down(level, depth, out[-1] if out else None))
    return out


def far_levels(code: np.ndarray, n: np.ndarray, bit: int) -> list[Level]:
    """The depths from ``DEPTH`` up to ``NEAR``."""
    levels = [leaves(code, n, bit)]
    for depth in range(DEPTH, NEAR, -1):
        levels.append(parents(levels[-1], depth))
    return levels


def grow(code: np.ndarray, n: np.ndarray, near: list[Mixed]) -> list[list[Mixed]]:
    """Per bit of a byte, all depths of the tree for the nearest bytes that ``code`` has."""
    trees = []
    for bit in range(8):
        tree = list(near)
        for depth, level in enumerate(reversed(far_levels(code, n, bit)), NEAR):
            tree.append(mix_down(level, depth, tree[-1]))
        trees.append(tree)
    return trees


def log_probability(code: np.ndarray, trees: list[list[Mixed]]) -> np.ndarray:
    """Log10 probability of each byte after the bytes before it, by its longest open context."""
    out = np.zeros(len(code))
    for bit, tree in enumerate(trees):
        key, one = decisions(code, bit)
        p = np.full(len(code), 0.5)
        for depth, level in enumerate(tree):
            if len(level.key):
                own = key >> 8 * (DEPTH - depth)
                at = np.minimum(np.searchsorted(level.key, own), len(level.key) - 1)
                p = np.where(level.key[at] == own, level.p[at], p)
        out += np.log10(np.clip(np.where(one == 1, p, 1 - p), 1e-12, 1))
    return out


def part_of(code, parts: int):
    """The part of the tree that holds a run, by its nearest bytes; ``parts`` is odd, so that all of them count."""
    if isinstance(code, Column):
        return F.shiftright(code, 8).bitwiseAND((1 << 8 * NEAR) - 1) % parts
    return (code >> 8 & (1 << 8 * NEAR) - 1) % parts


def fit_near(counts: DataFrame, parts: int) -> list[Mixed]:
    """The depths below ``NEAR`` of the tree over ``code, n``; at most 65536 contexts reach the driver."""

    def climb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(b.column("code").to_numpy(), b.column("n").to_numpy()) for b in batches]
        if held:
            code, n = map(np.concatenate, zip(*held))
            for bit in range(8):
                key, sums = parents(far_levels(code, n, bit)[-1], NEAR)
                yield pa.RecordBatch.from_pydict({"key": key, **dict(zip(SUMS, sums.T.copy()))})

    sums = counts.repartition(parts, "part").select("code", "n").mapInArrow(climb, "key long, " + ", ".join(f"{c} double" for c in SUMS))
    rows = sums.groupBy("key").agg(*[F.sum(c).alias(c) for c in SUMS]).toPandas().sort_values("key")
    return near_tree(Level(rows["key"].to_numpy(np.int64), rows[SUMS].to_numpy(float)))


def chunk_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The rows of ``batches``, which come sorted by chunk, in slices of one chunk each."""
    for batch in batches:
        own = batch.column("chunk").to_numpy()
        cuts = np.flatnonzero(np.diff(own)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(own)]):
            if b > a:
                yield int(own[a]), batch.slice(a, b - a)


def look_up_runs(texts: DataFrame, training: DataFrame, chunks: int) -> DataFrame:
    """``chunk, codes, logs``: the log10 probability of every run of bytes in the texts of each chunk (columns ``chunk, text``)."""
    counts = context_counts(training).checkpoint()
    parts = counts.count() // PART_RUNS | 1
    counts = counts.withColumn("part", part_of(F.col("code"), parts))
    near = texts.sparkSession.sparkContext.broadcast(fit_near(counts, parts))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, slices in groupby(chunk_slices(batches), itemgetter(0)):
            blocks = text_blocks((rows for _, rows in slices), limit=1 << 20)
            code = np.unique(np.concatenate([pd.unique(byte_runs(block.column("text"))[0]) for block in blocks]))
            part = part_of(code, parts).astype(np.int32)
            order = np.argsort(part, kind="stable")
            which, start = np.unique(part[order], return_index=True)
            for first in range(0, len(which), ASKED_PARTS):
                own = order[start[first] : start[first + ASKED_PARTS] if first + ASKED_PARTS < len(which) else None]
                cuts = start[first + 1 : first + ASKED_PARTS] - start[first]
                codes = [c.tobytes() for c in np.split(code[own], cuts)]
                asked = {"part": which[first : first + ASKED_PARTS].astype(np.int64), "chunk": np.full(len(codes), chunk)}
                yield pa.RecordBatch.from_pydict({**asked, "codes": pa.array(codes, pa.binary())})

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, trees = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], None
        for batch in batches:
            asked = batch.column("codes").is_valid()
            rows = batch.filter(pc.invert(asked))
            held.append((rows.column("code").to_numpy(), rows.column("n").to_numpy()))
            rows = batch.filter(asked)
            if not len(rows):
                continue
            if trees is None:  # the counts come first
                code, n = map(np.concatenate, zip(*held))
                trees = grow(code, n, near.value)
                known = np.sort(code)
                logs = log_probability(known, trees)
            for i in range(len(rows)):  # one chunk's runs at a time
                wanted = np.frombuffer(rows.column("codes")[i].as_buffer(), np.int64)
                at = np.minimum(np.searchsorted(known, wanted), max(len(known) - 1, 0))
                hit = known[at] == wanted if len(known) else np.zeros(len(wanted), bool)
                found = np.zeros(len(wanted), np.float32)
                found[hit] = logs[at[hit]]
                found[~hit] = log_probability(wanted[~hit], trees)
                answered = {"chunk": rows.column("chunk")[i : i + 1], "codes": rows.column("codes")[i : i + 1], "logs": pa.array([found.tobytes()], pa.binary())}
                yield pa.RecordBatch.from_pydict(answered)

    asked = texts.repartition(chunks, "chunk").sortWithinPartitions("chunk").mapInArrow(ask, "part long, chunk long, codes binary")
    both = counts.unionByName(asked, allowMissingColumns=True).repartition(parts, "part").sortWithinPartitions(F.col("codes").isNotNull())
    return both.mapInArrow(answer, "chunk long, codes binary, logs binary")


def score_texts(docs: DataFrame, training: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte``.

    ``score`` is the log10 probability of the lower-cased text and its end;
    ``base_score`` that of its words under smoothed word counts.  Null counts as
    empty: the end alone.  Repeated rows and null ids keep rows of their own,
    and without any training text all bytes are equally likely.
    """
    spark = docs.sparkSession
    training = training.select(F.col(text).cast("string").alias("text"))
    words = word_counts(training).checkpoint()
    n_all, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count_if(F.col("n") > 0)).first()
    common = F.col("n") >= max(1.0, n_all * FREQUENT_SHARE)
    frequent = words.filter(common).orderBy("word").toPandas()  # at most 1 / FREQUENT_SHARE rows
    end_count = words.filter(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy(), np.log10(frequent["n"].to_numpy() + SMOOTHING)))

    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()
    chunks = (slim.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // CHUNK_BYTES + 1
    slim = slim.withColumn("chunk", F.pmod(F.xxhash64("doc_id", "text"), F.lit(chunks)))
    with shuffle_files_freed(spark):
        runs = look_up_runs(slim.select("chunk", "text"), training, chunks).checkpoint()
    slim = slim.withColumn("item", F.monotonically_increasing_id()).unionByName(runs, allowMissingColumns=True)
    slim = slim.repartition(chunks, "chunk").sortWithinPartitions("chunk", F.col("codes").isNull())

    def with_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, pd.Index, np.ndarray]]:
        """Blocks of texts, with the sorted runs of their chunks and the log probabilities of these, which come first."""
        for _, slices in groupby(chunk_slices(batches), itemgetter(0)):
            held, codes, logs = [], None, None
            for _, batch in slices:
                found = batch.column("codes").is_valid()
                rows = batch.filter(found)
                held += zip(rows.column("codes").to_pylist(), rows.column("logs").to_pylist())
                for block in text_blocks([batch.filter(pc.invert(found))], limit=1 << 20):
                    if codes is None:
                        codes, at = np.unique(np.frombuffer(b"".join(c for c, _ in held), np.int64), return_index=True)
                        logs = np.frombuffer(b"".join(p for _, p in held), np.float32)[at]
                        held = []
                        codes = pd.Index(codes)
                    yield block, codes, logs

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, logs = shared.value
        for block, runs, run_logs in with_runs(batches):
            data, at = utf8(block.column("text"))
            code, size = byte_runs(block.column("text"))
            run = np.concatenate([[0], np.cumsum(run_logs[runs.get_indexer(code)], dtype=np.float64)])
            upto = np.concatenate([[0], np.cumsum(size)])
            whole = np.diff(run[upto])

            start, end, first = word_spans(data, at)
            which, found = pd.factorize(word_hashes(LOWER[data], start, end).view(np.int64))
            slot = np.minimum(np.searchsorted(known, found), max(len(known) - 1, 0))
            common = (known[slot] == found if len(known) else np.zeros(len(found), bool))[which]
            slot = slot[which]
            sums = np.concatenate([[0], np.cumsum(np.where(common, logs[slot] if len(known) else 0.0, 0.0))])
            hits = np.concatenate([[0], np.cumsum(common)])
            item = block.column("item").to_numpy(zero_copy_only=False)
            rows = {
                "item": item,
                "doc_id": block.column("doc_id"),
                "word": pa.nulls(len(item), pa.int64()),
                "n": np.diff(first),
                "known": np.diff(hits[first]),
                "logs": np.diff(sums[first]),
                "score": whole,
                "bytes": size,
            }
            yield pa.RecordBatch.from_pydict(rows)
            rare = np.flatnonzero(~common)
            if len(rare):
                owner = np.searchsorted(first, rare, "right") - 1
                zeros = np.zeros(len(rare), np.int64)
                rows = {
                    "item": item[owner],
                    "doc_id": pa.nulls(len(rare), block.schema.field("doc_id").type),
                    "word": found[which[rare]],
                    "n": zeros,
                    "known": zeros,
                    "logs": zeros.astype(float),
                    "score": zeros.astype(float),
                    "bytes": zeros,
                }
                yield pa.RecordBatch.from_pydict(rows)

    scored = slim.mapInArrow(score, f"item long, doc_id {kind}, word long, n long, known long, logs double, score double, bytes long")
    rare_counts = words.filter(~common).select(F.col("word").alias("join_key"), F.col("n").alias("c"))
    spread = F.coalesce("word", F.xxhash64("item"))  # rows of whole texts look nothing up, and must not meet in one task
    joined = scored.withColumn("join_key", spread).join(rare_counts, "join_key", "left")
    rare = F.col("word").isNotNull()
    total = joined.groupBy("item").agg(
        F.max("doc_id").alias("doc_id"),
        F.sum("n").alias("n"),
        F.sum(F.col("known") + (rare & F.col("c").isNotNull()).cast("long")).alias("known"),
        F.sum(F.col("logs") + F.when(rare, F.log10(F.coalesce("c", F.lit(0)) + SMOOTHING)).otherwise(0.0)).alias("logs"),
        F.sum("score").alias("score"),
        F.sum("bytes").alias("bytes"),
    )
    end_log, norm = float(np.log10(end_count + SMOOTHING)), float(np.log10(n_all + SMOOTHING * (distinct + 1)))
    return total.select(
        "doc_id",
        (F.col("n") + 1).alias("n_tokens"),
        (F.col("known") + int(end_count > 0)).alias("n_known"),
        F.lit(int(n_all)).cast("long").alias("train_tokens"),
        (F.col("logs") + end_log - (F.col("n") + 1) * norm).alias("base_score"),
        "score",
        (-F.col("score") / F.col("bytes") / float(np.log10(2))).alias("bits_per_byte"),
    )


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How likely each document's text is; a tenth of the documents is held out of the training."""
    docs = documents(spark, sf_dir)
    scores = score_texts(docs, docs.filter(fold("doc_id", 10) != 0))
    return scores.select("doc_id", (fold("doc_id", 10) == 0).alias("held_out"), *scores.columns[1:])
