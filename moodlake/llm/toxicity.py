"""Toxicity scores from a bidirectional gated recurrent network with attention pooling.

Every word enters as a learned vector of its own, if it is in the vocabulary,
beside the mean of its characters' trigram vectors.  The network reads windows
of words that overlap and cover the whole text, and a text is as toxic as its
worst window.  It is trained in NumPy on documents labelled as a whole: each
step learns from the window that the network finds worst in each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.blocks import LOWER, documents, fold, text_blocks, utf8, word_hashes, word_spans
from moodlake.sources.tables import read_table

#: At most so many labelled texts of each class are trained on, the first in a hashed order of their ids.
SAMPLE = 1500
WINDOW, STRIDE = 64, 48
WORD_DIMS, CHAR_DIMS, HIDDEN = 6, 6, 8
CHAR_BINS = 4096
#: A word needs so many training texts to get a vector of its own.
SEEN = 4
PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?\"'()[]"))

Weights = dict[str, np.ndarray]


class Words:
    """The distinct words of some texts, lower-cased and without punctuation, and where they occur."""

    def __init__(self, data: np.ndarray, at: np.ndarray):
        data = np.where(PUNCTUATION[data], 32, LOWER[data]).astype(np.uint8)
        start, end, self.first = word_spans(data, at)
        self.hash, first, self.id = np.unique(word_hashes(data, start, end), return_index=True, return_inverse=True)
        length = end[first] - start[first]
        self.word = np.repeat(np.arange(len(first)), length)  # the word of each trigram; one trigram is centred on each byte
        centre = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length) + np.repeat(start[first], length)
        around = np.concatenate([[32], data, [32]]).astype(np.uint32)
        self.trigram = (around[centre] * 961 + around[centre + 1] * 31 + around[centre + 2]) * np.uint32(0x9E3779B1) >> np.uint32(20)
        self.size = length

    def only(self, ids: np.ndarray) -> Words:
        """The words ``ids`` alone, without the texts around them."""
        out = object.__new__(Words)
        out.hash, out.size = self.hash[ids], self.size[ids]
        begins = np.cumsum(self.size) - self.size
        out.word = np.repeat(np.arange(len(ids)), out.size)
        out.trigram = self.trigram[np.arange(len(out.word)) - np.repeat(np.cumsum(out.size) - out.size, out.size) + np.repeat(begins[ids], out.size)]
        return out

    def char_means(self, table: np.ndarray) -> np.ndarray:
        sums = [np.bincount(self.word, table[self.trigram, j], len(self.size)) for j in range(table.shape[1])]
        return (np.stack(sums, 1) / self.size[:, None]).astype(np.float32)

    def vocabulary_slots(self, vocabulary: np.ndarray) -> np.ndarray:
        """Each distinct word's row in the word table; the last row is for words outside the vocabulary."""
        slot = np.minimum(np.searchsorted(vocabulary, self.hash), max(len(vocabulary) - 1, 0))
        return np.where(vocabulary[slot] == self.hash, slot, len(vocabulary)) if len(vocabulary) else np.zeros(len(self.hash), np.int64)


def windows(first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and text of every window; a text without words has one empty window."""
    n = np.diff(first)
    many = np.maximum(-(-(n - WINDOW) // STRIDE), 0) + 1
    text = np.repeat(np.arange(len(n)), many)
    start = (np.arange(len(text)) - np.repeat(np.cumsum(many) - many, many)) * STRIDE
    return first[:-1][text] + start, np.minimum(n[text] - start, WINDOW), text


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def read_gru(inputs: np.ndarray, mask: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """States (step, window, unit) of one direction from projected inputs, and what the backward pass needs."""
    steps, n, _ = inputs.shape
    h, states, trace = np.zeros((n, HIDDEN), np.float32), np.zeros((steps, n, HIDDEN), np.float32), []
    for t in range(steps):
        past = h @ u
        gates = sigmoid(inputs[t, :, : 2 * HIDDEN] + past[:, : 2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(inputs[t, :, 2 * HIDDEN :] + reset * past[:, 2 * HIDDEN :])
        after = np.where(mask[t][:, None], new + keep * (h - new), h)
        trace.append((h, keep, reset, new, past[:, 2 * HIDDEN :]))
        states[t] = h = after
    return states, trace


def train_gru(d_states: np.ndarray, trace: list[tuple], mask: np.ndarray, u: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of the projected inputs and of the recurrent weights."""
    d_inputs, d_u = np.zeros((*d_states.shape[:2], 3 * HIDDEN), np.float32), np.zeros_like(u)
    d_h = np.zeros(d_states.shape[1:], np.float32)
    for t in range(len(trace) - 1, -1, -1):
        h, keep, reset, new, past_new = trace[t]
        live = mask[t][:, None]
        d_after = d_h + d_states[t]
        d_out = np.where(live, d_after, 0)
        d_new = d_out * (1 - keep) * (1 - new**2)
        d_keep = d_out * (h - new) * keep * (1 - keep)
        d_reset = d_new * past_new * reset * (1 - reset)
        d_inputs[t] = np.concatenate([d_keep, d_reset, d_new], 1)
        d_past = np.concatenate([d_keep, d_reset, d_new * reset], 1)
        d_u += h.T @ d_past
        d_h = np.where(live, d_out * keep, d_after) + d_past @ u.T
    return d_inputs, d_u


def pool(states: np.ndarray, mask: np.ndarray, w: Weights) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Attention over the steps: the logit of each window, the attention and the pooled state."""
    heed = np.where(mask, states @ w["attend"], -1e9)
    heed = np.exp(heed - heed.max(0)) * mask
    heed /= np.maximum(heed.sum(0), 1e-9)
    pooled = np.einsum("tn,tnh->nh", heed, states)
    return pooled @ w["out"] + w["bias"], heed, pooled


def window_steps(words: Words, start: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct-word ids (step, window) and which steps are real."""
    steps = np.arange(max(int(length.max(initial=0)), 1))[:, None]
    mask = steps < length
    return words.id[np.where(mask, start + steps, 0)] if len(words.id) else np.zeros(mask.shape, np.int64), mask


def window_logits(words: Words, w: Weights, start: np.ndarray, length: np.ndarray, batch: int = 2048) -> np.ndarray:
    vectors = np.concatenate([w["word"][words.vocabulary_slots(w["vocabulary"])], words.char_means(w["char"])], 1)
    projected = [vectors @ w["in" + d] + w["gate" + d] for d in "fb"] if len(vectors) else [np.zeros((1, 3 * HIDDEN), np.float32)] * 2
    logits = np.zeros(len(start), np.float32)
    order = np.argsort(length, kind="stable")  # windows of like length share a batch
    for i in range(0, len(start), batch):
        now = order[i : i + batch]
        ids, mask = window_steps(words, start[now], length[now])
        forward, _ = read_gru(projected[0][ids], mask, w["uf"])
        backward, _ = read_gru(projected[1][ids[::-1]], mask[::-1], w["ub"])
        logits[now] = pool(np.concatenate([forward, backward[::-1]], 2), mask, w)[0]
    return logits


def text_scores(data: np.ndarray, at: np.ndarray, w: Weights) -> np.ndarray:
    """Per text, the largest probability over its windows."""
    words = Words(data, at)
    start, length, text = windows(words.first)
    worst = np.full(len(at) - 1, -np.inf)
    np.maximum.at(worst, text, window_logits(words, w, start, length))
    return sigmoid(worst.astype(np.float64))


def gradients(words: Words, w: Weights, ids: np.ndarray, mask: np.ndarray, label: np.ndarray) -> Weights:
    """Gradients of the mean cross-entropy of some windows, given as word ids (step, window)."""
    slots = words.vocabulary_slots(w["vocabulary"])
    vectors = np.concatenate([w["word"][slots], words.char_means(w["char"])], 1)
    x = vectors[ids]
    forward, trace_f = read_gru(x @ w["inf"] + w["gatef"], mask, w["uf"])
    backward, trace_b = read_gru(x[::-1] @ w["inb"] + w["gateb"], mask[::-1], w["ub"])
    states = np.concatenate([forward, backward[::-1]], 2)
    logit, heed, pooled = pool(states, mask, w)
    d = ((sigmoid(logit) - label) / len(label)).astype(np.float32)
    g = {"out": pooled.T @ d, "bias": np.array(d.sum())}
    d_pooled = d[:, None] * w["out"]
    d_heed = heed * (np.einsum("tnh,nh->tn", states, d_pooled) - np.einsum("nh,nh->n", pooled, d_pooled))
    g["attend"] = np.einsum("tn,tnh->h", d_heed, states)
    d_states = heed[:, :, None] * d_pooled + d_heed[:, :, None] * w["attend"]
    d_f, g["uf"] = train_gru(d_states[:, :, :HIDDEN], trace_f, mask, w["uf"])
    d_b, g["ub"] = train_gru(d_states[::-1, :, HIDDEN:], trace_b, mask[::-1], w["ub"])
    d_b = d_b[::-1]
    g["inf"], g["inb"] = np.einsum("tni,tno->io", x, d_f), np.einsum("tni,tno->io", x, d_b)
    g["gatef"], g["gateb"] = d_f.sum((0, 1)), d_b.sum((0, 1))
    d_x = (d_f @ w["inf"].T + d_b @ w["inb"].T).reshape(-1, WORD_DIMS + CHAR_DIMS)
    d_words = np.zeros_like(vectors)
    np.add.at(d_words, ids.ravel(), d_x)
    g["word"], g["char"] = np.zeros_like(w["word"]), np.zeros_like(w["char"])
    np.add.at(g["word"], slots, d_words[:, :WORD_DIMS])
    np.add.at(g["char"], words.trigram, (d_words[:, WORD_DIMS:] / words.size[:, None])[words.word])
    return g


def first_weights(words: Words, label: np.ndarray, seed: int) -> Weights:
    """Random weights; the first component of each word's vector tells how much more often toxic texts hold it than chance."""
    text = np.repeat(np.arange(len(label)), np.diff(words.first))
    once = np.unique(text * np.int64(len(words.hash) + 1) + words.id)
    held, word = np.divmod(once, len(words.hash) + 1)
    seen, toxic = np.bincount(word, minlength=len(words.hash)), np.bincount(word, label[held], len(words.hash))
    share = label.mean() if len(label) else 0.5
    excess = (toxic - seen * share) / np.sqrt(seen * share * (1 - share) + 1)
    known = np.flatnonzero(seen >= SEEN)
    rng = np.random.default_rng(seed)

    def some(*shape: int, scale: float = 0.3) -> np.ndarray:
        return rng.normal(0, scale, shape).astype(np.float32)

    w: Weights = {"vocabulary": words.hash[known], "word": some(len(known) + 1, WORD_DIMS, scale=0.05), "char": some(CHAR_BINS, CHAR_DIMS, scale=0.05)}
    w["word"][:-1, 0] = excess[known] / 3
    for d in "fb":
        w |= {"in" + d: some(WORD_DIMS + CHAR_DIMS, 3 * HIDDEN), "gate" + d: np.zeros(3 * HIDDEN, np.float32), "u" + d: some(HIDDEN, 3 * HIDDEN)}
    return w | {"attend": some(2 * HIDDEN), "out": some(2 * HIDDEN), "bias": np.zeros((), np.float32)}


def train(texts: list[str | None], label: np.ndarray, epochs: int = 24, batch: int = 64, rate: float = 0.01, seed: int = 0) -> Weights:
    """Fit on whole texts with labels 0 and 1, by Adam; both classes weigh the same."""
    words = Words(*utf8(pa.array(texts, pa.string())))
    w = first_weights(words, label, seed)
    start, length, text = windows(words.first)
    rng, step = np.random.default_rng(seed), 0
    learned = [k for k in w if k != "vocabulary"]
    mean, spread = {k: np.zeros_like(w[k]) for k in learned}, {k: np.zeros_like(w[k]) for k in learned}
    if not 0 < label.sum() < len(label):
        w["out"][:], w["bias"] = 0, np.float32(5 if label.sum() else -5)
        return w
    signal = np.append(w["word"][:-1, 0], 0)[words.vocabulary_slots(w["vocabulary"])]
    ids, mask = window_steps(words, start, length)
    worst = np.where(mask, signal[ids], -9).max(0)  # before anything is learned
    for epoch in range(epochs):
        if epoch % 4 == 3:
            worst = window_logits(words, w, start, length)
        order = np.lexsort((-worst, text))
        top = order[np.unique(text[order], return_index=True)[1]]  # each text's worst window
        ones, zeros = top[label[text[top]] == 1], top[label[text[top]] == 0]
        n = max(len(ones), len(zeros))
        even = np.stack([rng.permutation(np.resize(rng.permutation(k), n)) for k in (ones, zeros)], 1).ravel()
        for i in range(0, len(even), batch):
            now, step = even[i : i + batch], step + 1
            ids, mask = window_steps(words, start[now], length[now])
            used, ids = np.unique(ids, return_inverse=True)
            g = gradients(words.only(used), w, ids.reshape(mask.shape), mask, label[text[now]])
            for k in learned:
                mean[k] = 0.9 * mean[k] + 0.1 * g[k]
                spread[k] = 0.99 * spread[k] + 0.01 * g[k] ** 2
                w[k] = (w[k] - rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-6)).astype(np.float32)
    return w


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, **options: float) -> Weights:
    """Train on the texts of ``docs`` (``doc_id, text``) that ``labels`` (``doc_id, toxic``) marks 0 or 1."""
    picked = [
        labels.filter(F.col("toxic") == c).select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample) for c in (0, 1)
    ]
    chosen = F.broadcast(picked[0].unionByName(picked[1]))  # at most twice the sample
    rows = docs.select("doc_id", "text").join(chosen, "doc_id").select("text", "toxic").toPandas()
    rows = rows.sort_values(["toxic", "text"], ignore_index=True)
    return train(rows["text"].tolist(), rows["toxic"].to_numpy(np.int64), **options)


def score_toxicity(docs: DataFrame, weights: Weights, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``doc_id, score``: the probability that each whole text is toxic.

    A null or empty text is scored as one empty window.  Repeated rows and null
    ids each keep their own row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(weights)  # its size follows the training sample
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches, limit=2 << 20):
            scores = text_scores(*utf8(block.column("text")), shared.value)
            yield pa.RecordBatch.from_pydict({"doc_id": block.column("doc_id"), "score": scores})

    return slim.mapInArrow(score, f"doc_id {slim.schema['doc_id'].dataType.simpleString()}, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document for toxicity; a fifth of the labels is held out of the training."""
    docs, labels = documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    scores = score_toxicity(docs, fit_toxicity(docs, labels.filter(fold("doc_id", 5) != 0)))
    return scores.select("doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
