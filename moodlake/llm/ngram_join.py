"""Exact Jaccard join of documents on word shingles, through a token-group matrix.

Similar documents are put into groups.  The matrix holds, per shingle, the
groups whose members need it: a group's entry is the union of its members'
prefixes, the rarest few shingles of which any linked partner must share some.
Two groups whose unions share too few shingles cannot hold a link; only the
others are opened, and their members compared exactly, block against block.
An opened pair reports links that connect its members, not all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.llm.blocks import LOWER, documents, mix, shingle_hashes, text_blocks, utf8, word_hashes, word_spans
from moodlake.operators.ordered import connected_components
from moodlake.session import arrow_batches_at_most, shuffle_files_freed

#: Shingles of a linked pair's prefixes that must meet; one is enough if a set is smaller than ``SHORT``,
#: so that the prefixes of short texts hold their rarest shingles only, not those that many texts begin with.
SHARED = 4
SHORT = 16
#: Shingles of a group's members together; more members make more groups.
GROUP_TOKENS = 1 << 16
#: Counters of how many documents hold a shingle; they only order shingles, so sharing one is harmless.
COUNTERS = 1 << 18
CHUNK = 1 << 12
#: Pairs of members compared at a time; bounds a task's memory however many members a group has.
CELLS = 1 << 20
#: Bytes of texts or shingle sets that a task takes at a time; hashing texts needs dozens of times as much.
BATCH = 1 << 20
#: A shingle that more than one in so many members hold is held often.
OFTEN = 64
#: Bits of the filter that picks the documents to open.
FILTER_BITS = 1 << 26


def shingle_sets(block: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text of a block, with A-Z lower-cased."""
    data, at = utf8(block.column("text"))
    data = LOWER[data]
    start, end, first = word_spans(data, at)
    words = word_hashes(data, start, end)
    for a, b in zip(first[:-1], first[1:]):
        yield np.unique(shingle_hashes(words[a:b], size))


def signed(x: np.ndarray) -> np.ndarray:
    return x.astype(np.uint64).view(np.int64)


def describe_sets(docs: DataFrame, size: int) -> DataFrame:
    """``id, n, print_a, print_b, minimum``: size, fingerprint and smallest shingle of each document's set."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            rows = []
            for s in shingle_sets(block, size):
                spread = (s ^ (s >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
                rows.append((len(s), s.sum(dtype=np.uint64), spread.sum(dtype=np.uint64), s[0] if len(s) else np.uint64(0)))
            n, a, b, low = zip(*rows)
            columns = [signed(np.array(c, np.uint64)) for c in (a, b, low)]
            yield pa.RecordBatch.from_arrays([block.column("id"), pa.array(n, pa.int64()), *map(pa.array, columns)], ["id", "n", "print_a", "print_b", "minimum"])

    return docs.mapInArrow(describe, f"id {docs.schema['id'].dataType.simpleString()}, n long, print_a long, print_b long, minimum long")


def count_shingles(docs: DataFrame, size: int) -> np.ndarray:
    """How many documents hold the shingles of each counter, over all documents; ``COUNTERS`` numbers in all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for block in text_blocks(batches):
            held = np.concatenate(list(shingle_sets(block, size)))
            total += np.bincount((held % np.uint64(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        chunks = total.reshape(-1, CHUNK)
        yield pa.RecordBatch.from_pydict({"chunk": np.arange(len(chunks)), "counts": pa.array(list(chunks), pa.list_(pa.int64()))})

    parts = docs.mapInArrow(count, "chunk long, counts array<long>")
    each = parts.select("chunk", F.posexplode("counts").alias("at", "n")).filter("n > 0")
    sums = each.groupBy((F.col("chunk") * CHUNK + F.col("at")).alias("slot")).agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(COUNTERS, np.int64)
    out[sums["slot"]] = sums["n"]
    return out


def hashed_filter(ids: DataFrame) -> np.ndarray:
    """A bitmap of fixed size over the hashed ids; it may let others through, never lose one."""
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    marks = ids.select((slot + 1).alias("slot")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("bucket"))
    parts = marks.agg(F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).toPandas()
    out = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for bucket, bits in zip(parts["bucket"], parts["bits"]):
        out[bucket - 1] = np.frombuffer(bits, np.uint8)
    return out


def passes(slot: np.ndarray, marks: np.ndarray) -> np.ndarray:
    bucket, bit = slot // 32768, slot % 32768
    return marks[bucket, bit // 8] >> (bit % 8).astype(np.uint8) & 1 == 1


def needed(n: int, percent: int) -> int:
    """The least overlap of a set of ``n`` shingles with any set it links to."""
    return -(-n * percent // 100)


def prefixes(docs: DataFrame, members: DataFrame, size: int, percent: int) -> DataFrame:
    """``id, n, token``: of each member's set, the rarest shingles of which any linked partner shares some (see ``SHARED``)."""
    shared = docs.sparkSession.sparkContext.broadcast((count_shingles(docs, size), hashed_filter(members)))
    slotted = docs.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)))

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, marks = shared.value
        for block in text_blocks(batches):
            block = block.filter(pa.array(passes(block.column("slot").to_numpy(), marks)))
            owner, sizes, tokens = [], [], []
            for i, s in enumerate(shingle_sets(block, size)):
                if len(s):
                    keep = min(len(s), len(s) - needed(len(s), percent) + (SHARED if len(s) >= SHORT else 1))
                    order = np.lexsort((s, counts[(s % np.uint64(COUNTERS)).astype(np.int64)]))
                    tokens.append(s[order[:keep]])
                    owner.append(np.full(keep, i))
                    sizes.append(np.full(keep, len(s)))
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [block.column("id").take(pa.array(np.concatenate(owner))), pa.array(np.concatenate(sizes)), pa.array(signed(np.concatenate(tokens)))],
                    ["id", "n", "token"],
                )

    return slotted.mapInArrow(pick, f"id {docs.schema['id'].dataType.simpleString()}, n long, token long")


def linking_pairs(a: list[np.ndarray], b: list[np.ndarray] | None, percent: int) -> list[tuple[int, int]]:
    """Links that connect whatever is linked among the sets ``a``, or between ``a`` and ``b``: a spanning forest.

    Positions count through ``a`` and then ``b``.  Shingles with the same holders
    count as one with a weight, and those with a single holder not at all.
    """
    sets = a + (b or [])
    split = len(a) if b else 0
    size = np.array([len(s) for s in sets])
    token, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), size)
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    start = np.flatnonzero(np.r_[True, token[1:] != token[:-1]])
    holders = np.diff(np.r_[start, len(token)])
    _, first, weight = np.unique(np.add.reduceat(mix(owner.astype(np.uint64) + np.uint64(1)), start), return_index=True, return_counts=True)
    first, weight = first[holders[first] > 1], weight[holders[first] > 1]

    n = holders[first]
    begin = np.cumsum(n) - n
    column = np.repeat(np.arange(len(n)), n)
    holder = owner[np.repeat(start[first] - begin, n) + np.arange(n.sum())]
    often = n * OFTEN > len(sets)  # counted by a matrix product, the others holder by holder
    dense = often[column]
    held = np.zeros((len(sets), often.sum()), np.float32 if size.max() < 1 << 24 else np.float64)
    held[holder[dense], (np.cumsum(often) - 1)[column[dense]]] = 1
    heavy = weight[often].astype(held.dtype)
    holder_of, column_of = holder[~dense], column[~dense]
    order = np.argsort(holder_of, kind="stable")
    holder_of, column_of = holder_of[order], column_of[order]

    rows, width = split or len(sets), len(sets) - split
    label, forest = np.arange(len(sets)), []
    step = max(1, CELLS // width)
    for low in range(0, rows, step):
        high = min(low + step, rows)
        common = ((held[low:high] * heavy) @ held[split:].T).astype(np.int64)
        mine = slice(*np.searchsorted(holder_of, [low, high]))
        each = n[column_of[mine]]
        other = holder[np.repeat(begin[column_of[mine]] - np.cumsum(each) + each, each) + np.arange(each.sum())]
        across = other >= split
        cell = np.repeat(holder_of[mine] - low, each) * width + other - split
        np.add.at(common.reshape(-1), cell[across], np.repeat(weight[column_of[mine]], each)[across])
        linked = 100 * common >= percent * (size[low:high, None] + size[None, split:] - common)
        if not split:
            linked &= np.arange(len(sets)) > np.arange(low, high)[:, None]
        for i in np.flatnonzero(linked.any(axis=1)) + low:
            partner = np.flatnonzero(linked[i - low]) + split
            other, at = np.unique(label[partner], return_index=True)
            forest += [(int(i), int(j)) for j in partner[at[other != label[i]]]]
            label[np.isin(label, other)] = label[i]
    return forest


def open_groups(docs: DataFrame, members: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """``src, dst``: links found by comparing the members of each pair of groups (``left_group, right_group``) exactly."""
    wanted = pairs.select(F.explode(F.array("left_group", "right_group")).alias("group")).distinct()
    opened = members.join(wanted, "group", "left_semi").select("id", "group").checkpoint()
    marks = docs.sparkSession.sparkContext.broadcast(hashed_filter(opened))
    slotted = docs.withColumn("slot", F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS)))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in text_blocks(batches):
            block = block.filter(pa.array(passes(block.column("slot").to_numpy(), marks.value)))
            sets = pa.array([s.tobytes() for s in shingle_sets(block, size)], pa.binary())
            yield pa.RecordBatch.from_arrays([block.column("id"), sets], ["id", "tokens"])

    kind = docs.schema["id"].dataType.simpleString()
    sets = slotted.mapInArrow(read, f"id {kind}, tokens binary").join(opened, "id")
    groups = sets.groupBy("group").agg(F.collect_list(F.struct("id", "tokens")).alias("sets")).checkpoint()  # GROUP_TOKENS bounds a row
    left = groups.select(F.col("group").alias("left_group"), F.col("sets").alias("left_sets"))
    right = groups.select(F.col("group").alias("right_group"), F.col("sets").alias("right_sets"))
    both = pairs.filter("left_group <> right_group").join(left, "left_group").join(right, "right_group").select("left_sets", "right_sets")
    alone = pairs.filter("left_group = right_group").join(left, "left_group").select("left_sets", F.lit(None).cast(right.schema["right_sets"].dataType).alias("right_sets"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            src, dst = [], []
            for k in range(batch.num_rows):
                a, b = (batch.column(c)[k].as_py() for c in ("left_sets", "right_sets"))
                ids = [s["id"] for s in a + (b or [])]
                sets = [[np.frombuffer(s["tokens"], np.uint64) for s in side] for side in (a, b or [])]
                for i, j in linking_pairs(sets[0], sets[1] or None, percent):
                    src.append(ids[i])
                    dst.append(ids[j])
            yield pa.RecordBatch.from_arrays([pa.array(src, ids_type), pa.array(dst, ids_type)], ["src", "dst"])

    ids_type = pa.int64() if kind == "bigint" else pa.int32() if kind == "int" else pa.string()
    return both.unionByName(alone).mapInArrow(compare, f"src {kind}, dst {kind}")


def jaccard_components(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    Documents link when their sets of ``size``-word shingles overlap by
    ``percent`` of their union or more; ``component_id`` is the smallest id that
    links reach.  A text of fewer words is one shingle.  A text without words,
    or null, links with nothing.  Rows that repeat an id with the same text
    share its result.  A null id starts no links: such a row takes the component
    of an equal set, or null.
    """
    rows = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    with shuffle_files_freed(docs.sparkSession), arrow_batches_at_most(docs.sparkSession, BATCH):
        described = describe_sets(rows, size).checkpoint()
        same = ["n", "print_a", "print_b"]
        distinct = described.filter("n > 0 AND id IS NOT NULL").groupBy(*same, "minimum").agg(F.min("id").alias("id"))

        load = distinct.groupBy("minimum").agg(F.sum("n").alias("load"))
        split = F.ceil(F.col("load") / GROUP_TOKENS)
        group = F.xxhash64("minimum", F.pmod(F.xxhash64("id"), split))
        members = distinct.join(load, "minimum").select("id", *same, group.alias("group")).checkpoint()
        count = members.groupBy("group").agg(F.count("*").alias("members"))

        entries = prefixes(rows.filter("id IS NOT NULL"), members, size, percent).join(members.join(count, "group").select("id", "n", "group", "members"), ["id", "n"])
        many = entries.filter("members > 1").groupBy("token", "group").agg(F.min("n").alias("least"), F.max("n").alias("most"))
        one = entries.filter("members = 1").select("token", "group", F.col("n").alias("least"), F.col("n").alias("most"))
        matrix = many.unionByName(one).checkpoint()
        a, b = matrix.alias("a"), matrix.alias("b")
        near = (F.col("a.group") < F.col("b.group")) & (100 * F.col("a.most") >= percent * F.col("b.least")) & (100 * F.col("b.most") >= percent * F.col("a.least"))
        met = a.join(b, (F.col("a.token") == F.col("b.token")) & near).select(
            F.col("a.group").alias("left_group"), F.col("b.group").alias("right_group"), F.greatest("a.least", "b.least").alias("least"), F.least("a.least", "b.least").alias("smaller")
        )
        meeting = F.when(F.min("smaller") < SHORT, 1).otherwise(SHARED)
        least = F.least(meeting, F.ceil(F.min("least") * percent / 100))
        pairs = met.groupBy("left_group", "right_group").agg(F.count("*").alias("shared"), least.alias("needed")).filter("shared >= needed")
        own = count.filter("members > 1").select(F.col("group").alias("left_group"), F.col("group").alias("right_group"))
        pairs = pairs.select("left_group", "right_group").unionByName(own).checkpoint()

        links = open_groups(rows.filter("id IS NOT NULL"), members, pairs, size, percent).distinct()
        found = connected_components(links)

    classes = members.join(found, members["id"] == found["node"], "left").select(*same, F.coalesce("component", "id").alias("component_id"))
    joined = described.join(classes, same, "left")
    return joined.select(F.col("id").alias(key), F.col("n").alias("n_shingles"), F.when(F.col("n") == 0, F.col("id")).otherwise(F.col("component_id")).alias("component_id"))


def keep_one_of_group(docs: DataFrame, size: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The row of each component's smallest id, with all its columns; rows with a null id stay."""
    found = jaccard_components(docs, size, percent, key, text)
    first = found.filter(F.col(key) == F.col("component_id")).select(F.col(key).alias("_first")).distinct()
    return docs.filter(F.col(key).isNotNull()).join(first, F.col(key) == F.col("_first"), "left_semi").unionByName(docs.filter(F.col(key).isNull()))


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents whose four-word shingles agree by 85 percent or more."""
    return jaccard_components(documents(spark, sf_dir), size=4, percent=85)
