"""Order-dependent building blocks that stay parallel when one group is huge.

A plain ``Window.partitionBy(group)`` puts a whole group in one task, which
fails when one collector or one community holds a third of all rows.  These
helpers cut each group by a bucket (of time, usually) and stitch the buckets
together through small per-bucket summaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.session import checkpoint_root


def in_sequence(df: DataFrame, *order: str) -> DataFrame:
    """Add ``seq``, which increases along ``order`` (nulls first) but leaves gaps.

    A range sort puts later rows in later tasks, so a row's number within its task
    together with the task's own is enough.  The result is checkpointed: numbers are given once.
    """
    checkpoint_root(df.sparkSession)
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ranged.select("*", F.monotonically_increasing_id().alias("seq")).checkpoint()


def with_previous(
    df: DataFrame,
    group: list[str],
    bucket: Column,
    order: list[str],
    carry: list[str],
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the previous row of the group.

    Rows are ordered by ``order`` within ``group``; ``bucket`` must be
    non-decreasing along that order (for example the hour of a timestamp that
    leads the order).  Within a bucket a windowed ``lag`` is used; the first row
    of a bucket takes the last row of the nearest earlier non-empty bucket,
    found through a per-bucket summary that is tiny next to the data.
    """
    b = df.withColumn("_bucket", bucket)
    inner = Window.partitionBy(*group, "_bucket").orderBy(*order)
    keyed = b.select(
        "*",
        *[F.lag(c).over(inner).alias(f"prev_{c}") for c in carry],
        F.row_number().over(inner).alias("_pos"),
    )
    last = F.max_by(F.struct(*carry), F.struct(*order))
    summary = b.groupBy(*group, "_bucket").agg(last.alias("_last"))
    across = Window.partitionBy(*group).orderBy("_bucket")
    links = summary.select(*group, "_bucket", F.lag("_last").over(across).alias("_before"))
    firsts = keyed.filter(F.col("_pos") == 1).drop(*[f"prev_{c}" for c in carry])
    firsts = firsts.join(links, [*group, "_bucket"], "left").select(
        *[c for c in firsts.columns], *[F.col("_before").getField(c).alias(f"prev_{c}") for c in carry]
    )
    rest = keyed.filter(F.col("_pos") > 1)
    return rest.unionByName(firsts).drop("_bucket", "_pos")


def exact_quantile_disc(df: DataFrame, group: str, value: str, q: float, name: str) -> DataFrame:
    """Per group, the value at 1-based position ``ceil(q * n)`` of its ascending order.

    The data is range-partitioned on ``(group, value)`` so a huge group spans
    many partitions; per-partition counts (one row per partition and group) give
    each partition's offset, and only the partition holding the wanted position
    is searched.  No group is ever gathered into one task.
    """
    spark = df.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.select(group, value).filter(F.col(value).isNotNull()).repartitionByRange(parts, group, value)
    ranged = ranged.withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True)
    counts = ranged.groupBy(group, "_pid").agg(F.count("*").alias("_cnt"))
    w = Window.partitionBy(group).orderBy("_pid")
    offsets = counts.select(
        group,
        "_pid",
        "_cnt",
        (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_before"),
        F.sum("_cnt").over(Window.partitionBy(group)).alias("_n"),
    )
    target = offsets.withColumn("_k", F.ceil(F.col("_n") * F.lit(q)).cast("long")).withColumn(
        "_k", F.greatest(F.col("_k"), F.lit(1))
    ).filter((F.col("_k") > F.col("_before")) & (F.col("_k") <= F.col("_before") + F.col("_cnt")))
    picked = ranged.join(target.select(group, "_pid", (F.col("_k") - F.col("_before")).alias("_local")), [group, "_pid"])
    local = Window.partitionBy(group, "_pid").orderBy(value)
    return (
        picked.withColumn("_pos", F.row_number().over(local))
        .filter(F.col("_pos") == F.col("_local"))
        .select(group, F.col(value).alias(name))
    )


def edge_digest(edges: DataFrame) -> tuple:
    """A number that tells one set of edges ``u, v`` from another."""
    parts = [F.sum(F.xxhash64("u", "v", F.lit(salt)).cast("decimal(20,0)")) for salt in (1, 2)]
    return tuple(edges.agg(F.count("*"), *parts).first())


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph with the smallest node of its component.

    ``edges`` has columns ``src`` and ``dst`` of one type that orders.  Alternating large-star
    and small-star steps (Kiveris et al., "Connected Components in MapReduce and
    Beyond", SoCC 2014) converge in a logarithmic number of rounds; each round
    is a few aggregations and joins, and is checkpointed.  Returns
    ``node, component``.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col("src").alias("u"), F.col("dst").alias("v")).filter(F.col("u") != F.col("v"))
    e = e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct().checkpoint(eager=True)
    now = edge_digest(e)
    while True:
        # Large star: link every neighbour larger than u to the smallest of u's neighbourhood.
        m = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = e.join(m, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        large = large.filter(F.col("u") != F.col("v"))
        large = large.unionByName(large.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        # Small star: link u and its smaller neighbours to the smallest of them.
        small_in = large.filter(F.col("v") < F.col("u"))
        m2 = small_in.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        small = small_in.join(m2, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        small = small.unionByName(m2.select("u", F.col("m").alias("v"))).filter(F.col("u") != F.col("v"))
        nxt = small.unionByName(small.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()
        nxt = nxt.checkpoint(eager=True)
        # Converged when the edges stay the same: their number and two sums over their hashes.
        e, before, now = nxt, now, edge_digest(nxt)
        if now == before:
            break
    labels = e.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("component"))
    return labels.select(F.col("u").alias("node"), "component")
