"""Best-fit packing of tokenized documents into fixed-length training sequences.

Each task packs its own items best-fit and finishes the nearly full bins.  The
underfull bins then travel as items themselves: fewer and larger rounds of
best-fit merge them, as up a tree, until one task can hold what is left.
"""

from __future__ import annotations

import os
import re
import struct
import unicodedata
import zlib
from collections.abc import Iterator
from pathlib import Path

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from moodlake.llm.blocks import BLOCK_BYTES, documents, text_blocks
from moodlake.session import arrow_batches_at_most

SEQUENCE = 4096
END_ID = 1
#: Items packed at a time; bounds a task's memory.
LOT = 200_000
FAN_IN = 8
#: Words after which a worker's newer dictionary counts as full.
KNOWN_WORDS = 400_000

#: Letters whose lower case is the same everywhere, with the marks that often follow a word.
PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,]?)")


def byte_letters() -> dict[int, str]:
    """The character that byte-level vocabularies write for each byte: printable ones stand for themselves, the others follow from 256 on."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    hidden = [b for b in range(256) if b not in shown]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class WordIds:
    """Token ids of words, packed as little-endian 32-bit integers.

    The vocabulary never joins words across white space, so a text's ids are
    those of its words in turn.  ``known`` remembers words in two dictionaries: when
    the newer one is full it becomes the older, from which words in use come back,
    so common words stay and memory is bounded.
    """

    def __init__(self, vocabulary: str, known: list[dict[bytes, bytes]]):
        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.tokenize = self.tokenizer.model.tokenize
        self.letters = byte_letters()
        self.known = known
        self.marks = {mark: self.plain(mark) for mark in (b".", b",")}

    def plain(self, word: bytes) -> bytes:
        """Ids of lower-case letters alone, or of one mark."""
        new, old = self.known
        ids = new.get(word) or old.get(word)
        if ids is None:
            tokens = self.tokenize(word.decode() if word.isascii() else "".join([self.letters[b] for b in word]))
            ids = struct.pack(f"<{len(tokens)}I", *[t.id for t in tokens])
        new[word] = ids
        return ids

    def learn(self, word: bytes) -> bytes:
        new, old = self.known
        ids = old.get(word)
        if ids is None:
            lower = word.lower()
            mark = self.marks.get(lower[-1:], b"")
            letters = lower[:-1] if mark else lower
            if letters.isalpha():  # of bytes, only A to Z are
                ids = self.plain(letters) + mark
            else:
                ids = self.other(word.decode("utf-8", "replace"))
        new[word] = ids
        return ids

    def other(self, word: str) -> bytes:
        simple = PLAIN.fullmatch(word)
        if simple and unicodedata.is_normalized("NFC", word):
            return self.plain(simple[1].lower().encode()) + self.marks.get(simple[2].encode(), b"")
        found = self.tokenizer.encode(word, add_special_tokens=False).ids
        return struct.pack(f"<{len(found)}I", *found)

    def __call__(self, text: bytes) -> bytes:
        if len(self.known[0]) > KNOWN_WORDS:
            self.known[:] = {}, self.known[0]
        get, learn = self.known[0].get, self.learn
        return b"".join([get(w) or learn(w) for w in text.split()])


def token_pieces(
    docs: DataFrame, vocabulary: str, length: int = SEQUENCE, end_id: int = END_ID, keep_ids: bool = False, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if asked for, the ``ids`` as little-endian 32-bit integers.

    A document is its tokens and ``end_id``; only documents longer than
    ``length`` are cut, into full pieces and a last one.  ``vocabulary`` is the
    content of a tokenizer file.  Null text counts as empty: one piece with the
    end alone.  Repeated rows and null ids give pieces of their own.
    """
    shared = docs.sparkSession.sparkContext.broadcast({"vocabulary": vocabulary, "known": [{}, {}]})  # a worker keeps its words from task to task
    slim = docs.select(F.col(key).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = slim.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids_of = WordIds(**shared.value)
        end = struct.pack("<I", end_id)
        for block in text_blocks(batches):
            rows = []
            for row, body in zip(block.column("doc_id").to_pylist(), block.column("text").cast(pa.binary()).to_pylist()):
                ids = ids_of(body or b"") + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    rows.append((row, piece, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "ids"]
            types = [block.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    pieces = slim.mapInArrow(cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, ids binary")
    return pieces if keep_ids else pieces.drop("ids")


def best_fit(sizes: list[int], length: int) -> tuple[list[int], list[int], list[int]]:
    """Per item its bin (named by the bin's first item) and offset there, and per item the fill of its bin; largest items first."""
    order = sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True)
    bins, offsets, fill = [0] * len(sizes), [0] * len(sizes), {}
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set when a bin has room for exactly r more
    for i in order:
        size = sizes[i]
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            own = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, own = length, i
            fill[own] = 0
        bins[i], offsets[i] = own, fill[own]
        fill[own] += size
        if room > size:
            by_room.setdefault(room - size, []).append(own)
            rooms |= 1 << (room - size)
    return bins, offsets, [fill[b] for b in bins]


def pack_locally(items: DataFrame, length: int) -> DataFrame:
    """``item, bin, offset, fill`` of the rows ``item, size``, packed partition by partition."""

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def packed(lot: list[pd.DataFrame]) -> pd.DataFrame:
            rows = pd.concat(lot, ignore_index=True)
            bins, offsets, fill = best_fit(rows["size"].tolist(), length)
            return pd.DataFrame({"item": rows["item"], "bin": rows["item"].to_numpy()[bins], "offset": offsets, "fill": fill})

        lot, n = [], 0
        for batch in batches:
            lot.append(batch)
            n += len(batch)
            if n >= LOT:
                yield packed(lot)
                lot, n = [], 0
        if n:
            yield packed(lot)

    return items.select("item", "size").mapInPandas(pack, "item long, bin long, offset long, fill long")


def pack_best_fit(items: DataFrame, length: int = SEQUENCE, nearly_full: float = 0.995) -> DataFrame:
    """``item, sequence_id, offset`` for rows ``item`` (a unique long) and ``size`` (1 to ``length``).

    Bins filled to ``nearly_full`` are finished where they are made; the others
    are merged in rounds with an eighth of the tasks each.  A round's tasks never
    take more than a lot of bins, and rounds end once a single task, or no
    smaller number of them, has seen all that is left.
    """
    first = pack_locally(items, length).checkpoint()
    parts, level = first.rdd.getNumPartitions(), first
    moved: DataFrame | None = None
    while True:
        open_bins = level.filter((F.col("offset") == 0) & (F.col("fill") < nearly_full * length)).select(F.col("bin").alias("item"), F.col("fill").alias("size"))
        n = open_bins.count()
        fewer = max(-(-parts // FAN_IN), -(-n // LOT), 1)
        if n < 2 or fewer >= parts:
            break
        parts = fewer
        level = pack_locally(open_bins.repartition(parts), length).checkpoint()
        step = level.select(F.col("item").alias("top"), F.col("bin").alias("next"), F.col("offset").alias("shift"))
        if moved is None:
            moved = step.select(F.col("top").alias("bin"), F.col("next").alias("top"), F.col("shift").alias("base"))
        else:
            moved = moved.join(step, "top", "left").select(
                "bin", F.coalesce("next", "top").alias("top"), (F.col("base") + F.coalesce("shift", F.lit(0))).alias("base")
            )
    if moved is None:
        return first.select("item", F.col("bin").alias("sequence_id"), "offset")
    return first.join(moved, "bin", "left").select(
        "item", F.coalesce("top", "bin").alias("sequence_id"), (F.col("offset") + F.coalesce("base", F.lit(0))).alias("offset")
    )


def pack_documents(docs: DataFrame, vocabulary: str, length: int = SEQUENCE, keep_ids: bool = False) -> DataFrame:
    """The pieces of ``docs`` with the sequence that holds each and its offset there."""
    with arrow_batches_at_most(docs.sparkSession, BLOCK_BYTES):
        pieces = token_pieces(docs, vocabulary, length, keep_ids=keep_ids).withColumn("item", F.monotonically_increasing_id()).checkpoint()
    placed = pack_best_fit(pieces.select("item", F.col("length").alias("size")), length)
    return pieces.join(placed, "item").drop("item")


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, length, ids``: the training sequences of pieces packed with their ids; each has one full length of tokens at most."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b"").cast("binary"), lambda done, p: F.concat(done, p.getField("ids")))
    return packed.groupBy("sequence_id").agg(F.sum("length").alias("length"), joined.alias("ids"))


def read_vocabulary(path: str | None = None) -> str:
    """A tokenizer file's content; by default of the lower-casing word vocabulary in the folder that TOKENIZER_DIR names."""
    return Path(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).read_text()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack every document into as few sequences of 4096 tokens as best-fit finds."""
    return pack_documents(documents(spark, sf_dir), read_vocabulary())
