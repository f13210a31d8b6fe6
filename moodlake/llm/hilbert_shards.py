"""Shards cut from a Hilbert curve over several metadata columns.

Each column is quantised into equally full cells, a row's cells are one point
of a grid, and rows are ordered by that point's place on the Hilbert curve.
Neighbours on the curve are neighbours in every column, so each shard covers a
small box: a filter on any of the columns skips most shards by their min/max
statistics.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlake.llm.blocks import documents

SHARDS = 16
BITS = 6


def ordinal(df: DataFrame, name: str) -> Column:
    """A value that orders like the column: a string as it is, others as a number. Null orders first."""
    kind = df.schema[name].dataType
    if isinstance(kind, T.StringType):
        return F.coalesce(name, F.lit(""))
    if isinstance(kind, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return F.coalesce(F.unix_seconds(F.col(name).cast("timestamp")).cast("double"), F.lit(float("-inf")))
    return F.coalesce(F.col(name).cast("double"), F.lit(float("-inf")))


def cell_bounds(df: DataFrame, dims: list[str], bits: int) -> list[np.ndarray]:
    """Per column, the bounds between its cells: at most ``2 ** bits - 1`` values that cut its rows evenly."""
    shares = [i / 2**bits for i in range(1, 2**bits)]
    texts = [d for d in dims if isinstance(df.schema[d].dataType, T.StringType)]
    numbers = [d for d in dims if d not in texts]
    bounds = {}
    if numbers:
        found = df.agg(*[F.percentile_approx(ordinal(df, d), shares, 10_000).alias(str(i)) for i, d in enumerate(numbers)]).first()
        bounds = dict(zip(numbers, found))
    for name in texts:  # whole strings, in their order
        ranked = with_rank(df.select(ordinal(df, name).alias("value")), ["value"])
        rows = ranked.count()
        places = [int(share * rows) for share in shares]
        bounds[name] = sorted({r.value for r in ranked.filter(F.col("rank").isin(places)).collect()})
    return [np.unique(np.array(bounds[d] or [], object if d in texts else float)) for d in dims]


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of grid points ``cells`` (one row per dimension).

    After J. Skilling, "Programming the Hilbert curve", AIP Conf. Proc. 707 (2004).
    """
    x = cells.astype(np.int64).copy()
    n = len(x)
    if n == 1:  # the curve over one dimension is the line itself
        return x[0]
    for level in range(bits - 1, 0, -1):
        top, low = 1 << level, (1 << level) - 1
        for i in range(n):
            flip = (x[i] & top) != 0
            swap = np.where(flip, 0, (x[0] ^ x[i]) & low)
            x[0] = np.where(flip, x[0] ^ low, x[0] ^ swap)
            x[i] ^= swap
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn = np.zeros_like(x[0])
    for level in range(bits - 1, 0, -1):
        turn ^= np.where(x[n - 1] & (1 << level), (1 << level) - 1, 0)
    x ^= turn
    place = np.zeros_like(x[0])
    for level in range(bits - 1, -1, -1):
        for i in range(n):
            place = (place << 1) | ((x[i] >> level) & 1)
    return place


def with_curve(df: DataFrame, dims: list[str], bits: int = BITS, name: str = "curve") -> DataFrame:
    """``df`` plus each row's place on the curve over ``dims``."""
    bounds = cell_bounds(df, dims, bits)

    @F.pandas_udf("long")
    def place(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        for columns in batches:
            columns = (columns,) if isinstance(columns, pd.Series) else columns  # a single column comes alone
            cells = np.stack([np.searchsorted(b, c.to_numpy(), "right") for b, c in zip(bounds, columns)])
            yield pd.Series(hilbert_index(cells, bits))

    return df.withColumn(name, place(*[ordinal(df, d) for d in dims]))


def with_rank(df: DataFrame, order: list[str], name: str = "rank") -> DataFrame:
    """``df`` plus each row's position from 0 in the total order, without one task seeing all rows.

    Rows are range-partitioned and sorted; the few per-partition counts give
    each partition's first position.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    ranged = ranged.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    part, local = F.shiftright("_at", 33), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = ranged.groupBy(part.alias("_part")).agg(F.count("*").alias("_n"))
    first = counts.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_first"))
    placed = ranged.withColumn("_part", part).join(F.broadcast(first), "_part")  # one row per partition
    return placed.withColumn(name, F.col("_first") + local).drop("_part", "_at", "_first")


def hilbert_shards(df: DataFrame, dims: list[str], shards: int = SHARDS, ties: tuple[str, ...] = (), bits: int = BITS) -> DataFrame:
    """``df`` plus ``curve``, ``shard`` (0 to ``shards - 1``) and ``slot`` (gapless from 0 in its shard).

    Shards are runs of the curve whose row counts differ by one at most.
    ``ties`` order rows at one point of the grid, so a value that a third of
    the rows hold is cut between shards like any other run.  Repeated rows take
    separate slots, an empty table gives no rows, and nulls order first.  Columns of
    ``df`` with one of the new names are replaced.
    """
    total = max(df.count(), 1)
    ranked = with_rank(with_curve(df, dims, bits), ["curve", *ties])
    shard = F.expr(f"CAST(rank * {shards} DIV {total} AS INT)")
    first = F.expr(f"(shard * {total} + {shards - 1}) DIV {shards}")  # the smallest rank of the shard
    others = [c for c in df.columns if c not in ("curve", "shard", "slot", "rank")]
    return ranked.withColumn("shard", shard).select(*others, "curve", "shard", (F.col("rank") - first).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard to its own folder under the new ``path``, rows in slot order."""
    sharded.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Place every document in one of 16 shards, so that filters on language, source or length read few of them."""
    text = F.coalesce("text", F.lit(""))
    keys = documents(spark, sf_dir).select(
        "doc_id", "lang", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    sharded = hilbert_shards(keys, ["lang", "source", "size"], ties=("doc_id", "text_crc32"))
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "curve"
    )
