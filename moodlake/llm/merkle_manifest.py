"""A dataset manifest: hash trees over all rows, with a proof for each row.

Every row is a leaf.  The leaves of a group, in order, are hashed in runs of
``FANOUT`` to a subroot; the subroots are hashed likewise to the root.  A row's
proof holds the siblings on its way to the root, so whoever has a row, its proof
and the root can tell whether the row is unchanged, without the other rows.

Proofs are built by pointer jumping: a node first knows the step to its parent.
Each self-join appends the steps of the ancestor that it has reached, which doubles
the distance, so trees of any height take a logarithmic number of joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from moodlake.session import shuffle_files_freed, work_dir

#: Consecutive nodes hashed together.
FANOUT = 3
#: Columns of a document that its leaf covers, in this order.
DOCUMENT_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def hexed(value: Column) -> Column:
    return F.lower(F.hex(value))


def digest(text: Column) -> Column:
    """SHA-256 of a text, as 32 bytes."""
    return F.unhex(F.sha2(text, 256))


def row_digest(*values: Column) -> Column:
    """The leaf of a row: of each value its UTF-8 length, a colon and the value; ``-`` for null."""
    texts = [v.cast("string") for v in values]
    return digest(F.concat(*[F.when(t.isNull(), "-").otherwise(F.concat(F.octet_length(t), F.lit(":"), t)) for t in texts]))


def digits_of(nodes: Column) -> Column:
    """The digests of an array of nodes as one hex text."""
    return F.concat_ws("", F.transform(nodes, lambda n: hexed(n["digest"])))


# --------------------------------------------------------------------------- trees


def numbered(leaves: DataFrame, order: list[str]) -> DataFrame:
    """Add ``at`` (place within ``tree``, from 0) and ``width`` (leaves of the tree).

    A range sort spreads a tree of any size over many tasks; counts per task give
    each task's first place.  Equal rows may swap places, which changes nothing.
    """
    keys = ["tree", *order, "leaf"]
    ranged = leaves.checkpoint().repartitionByRange(*keys).sortWithinPartitions(*keys)
    ranged = ranged.select("*", F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("place")).checkpoint()
    tasks = ranged.groupBy("tree", "task").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    offsets = tasks.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("width"))
    return ranged.join(offsets, ["tree", "task"]).withColumn("at", F.col("place") + F.col("shift")).drop("task", "place", "shift")


def in_runs(nodes: DataFrame) -> DataFrame:
    """Each run of consecutive nodes as one row; trees that have come down to one node are left out."""
    member = F.struct(*[c for c in nodes.columns if c not in ("tree", "width")])
    runs = nodes.filter("width > 1").groupBy("tree", "width", F.expr(f"at div {FANOUT}").alias("run"))
    return runs.agg(F.array_sort(F.collect_list(member)).alias("members"))


def parents(runs: DataFrame) -> DataFrame:
    width = F.expr(f"(width + {FANOUT - 1}) div {FANOUT}")
    return runs.select("tree", width.alias("width"), F.col("run").alias("at"), digest(digits_of(F.col("members"))).alias("digest"))


def first_steps(runs: DataFrame, level: int) -> DataFrame:
    """Every node of a level with the step to its parent: the siblings before and after it."""
    each = runs.select("tree", "members", F.posexplode("members").alias("i", "member"))
    before, after = F.slice("members", F.lit(1), F.col("i")), F.slice("members", F.col("i") + 2, F.lit(FANOUT))
    step = F.struct(F.unhex(digits_of(before)).alias("before"), F.unhex(digits_of(after)).alias("after"))
    return each.select("tree", F.lit(level).alias("level"), "member.*", F.array(step).alias("steps"))


def jumped(nodes: DataFrame, inner: DataFrame, distance: int) -> DataFrame:
    """Nodes whose steps reach ``distance`` levels up, with the steps of the ancestor there appended."""
    far = inner.select("tree", (F.col("level") - distance).alias("level"), F.col("at").alias("ancestor"), F.col("steps").alias("more"))
    near = nodes.withColumn("ancestor", F.expr(f"at div {FANOUT**distance}"))
    joined = near.join(far, ["tree", "level", "ancestor"], "left").drop("ancestor")
    return joined.withColumn("steps", F.when(F.col("more").isNull(), F.col("steps")).otherwise(F.concat("steps", "more"))).drop("more")


def prove(leaves: DataFrame, order: list[str]) -> tuple[DataFrame, DataFrame]:
    """Hash trees over ``leaves(tree, leaf, ...)``: each leaf with its ``steps``, and ``tree, top`` for each tree.

    ``order`` names the columns that order a tree's leaves, nulls first.  A step
    holds the siblings ``before`` and ``after`` the node; a lone leaf has none.
    """
    spark = leaves.sparkSession
    folder = work_dir(spark, "hash-trees")

    def stored(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    with shuffle_files_freed(spark):
        others = F.struct(*[c for c in leaves.columns if c not in ("tree", "leaf")])
        nodes = stored(numbered(leaves, order).select("tree", "width", "at", F.col("leaf").alias("digest"), others.alias("row")), "leaves")
        lone = nodes.filter("width = 1").select("tree", "digest", "row", F.expr("array()").cast("array<struct<before: binary, after: binary>>").alias("steps"))
        width = nodes.agg(F.max("width")).first()[0] or 0
        tops, levels = [nodes.filter("width = 1").select("tree", "digest")], []
        while width > 1:
            levels.append(stored(in_runs(nodes), f"runs-{len(levels)}"))
            nodes = parents(levels[-1])
            tops.append(nodes.filter("width = 1").select("tree", "digest"))
            width = -(-width // FANOUT)
        tops = stored(reduce(DataFrame.union, tops), "tops").withColumnRenamed("digest", "top")
        if not levels:
            return lone.select("tree", F.col("digest").alias("leaf"), "row.*", "steps"), tops
        proofs, distance = first_steps(levels[0], 0), 1
        if len(levels) > 1:
            inner = stored(reduce(DataFrame.union, [first_steps(runs, k) for k, runs in enumerate(levels) if k]), "steps-1")
        while distance < len(levels):
            proofs = jumped(proofs, inner, distance)
            # Only nodes that a later jump lands on go on.
            inner = stored(jumped(inner.filter(F.col("level") % (2 * distance) == 0), inner, distance), f"steps-{2 * distance}")
            distance *= 2
    return proofs.select("tree", "digest", "row", "steps").union(lone).select("tree", F.col("digest").alias("leaf"), "row.*", "steps"), tops


# --------------------------------------------------------------------------- manifests


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.unhex(F.aggregate(steps, hexed(leaf), lambda node, s: F.sha2(F.concat(hexed(s["before"]), node, hexed(s["after"])), 256)))


def siblings_digest(steps: Column) -> Column:
    """One digest over all siblings of a proof, from the leaf up, each level from left to right."""
    return digest(F.concat_ws("", F.transform(steps, lambda s: hexed(F.concat(s["before"], s["after"])))))


def manifest(rows: DataFrame, fields: list[str], group: str, order: str, keep: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of ``rows``: for each row ``order``, ``group``, ``leaf``, ``subroot``, ``root`` and its ``steps``.

    A row's leaf covers ``fields``.  Each ``group`` has a tree over its rows by
    ``order`` (nulls first, ties by leaf); a tree over the groups' subroots, by the
    bytes of their names (null first), gives the root.  ``keep`` adds columns computed
    from the row.  Nulls are values of their own, repeated rows are leaves of their own,
    other columns are ignored, and an empty table gives an empty manifest.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit(""))  # a null group sorts before the empty name
    kept = [c.alias(name) for name, c in (keep or {}).items()]
    leaf = row_digest(*[F.col(f) for f in fields])
    proofs, subroots = prove(rows.select(tree.alias("tree"), leaf.alias("leaf"), F.col(order), F.col(group), *kept), [order])
    upper, roots = prove(subroots.select(F.lit("").alias("tree"), F.col("top").alias("leaf"), F.col("tree").alias("name")), ["name"])
    upper = upper.join(roots, "tree").select(F.col("name").alias("tree"), F.col("leaf").alias("subroot"), F.col("top").alias("root"), F.col("steps").alias("more"))
    whole = proofs.join(upper, "tree")
    return whole.select(order, group, "leaf", "subroot", "root", F.concat("steps", "more").alias("steps"), *(keep or {}))


def document_manifest(docs: DataFrame, keep: dict[str, Column] | None = None) -> DataFrame:
    """The manifest of a table of documents, with a tree for each source."""
    return manifest(docs, DOCUMENT_FIELDS, "source", "doc_id", keep)
