"""Mixing sources to target weights by hierarchical budgets.

A budget of tokens flows down a tree of groups, by default domain, language and
source, in proportion to the weights at each level.  What a group cannot fill
goes to its siblings first and reaches other branches only when the whole
branch is exhausted.  Each leaf then takes whole epochs of its documents and a
prefix of one more, in an order seeded per epoch.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlake.llm.blocks import documents

#: Shares of the named groups among their siblings; groups not named weigh 1.
WEIGHTS = {
    "domain": {"short_form": 3.0, "long_form": 1.0},
    "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0},
}
MAX_EPOCHS = 4
CELL_BITS = 12
#: Leaf tables up to this many rows are broadcast, larger ones are joined by shuffle.
SMALL = 100_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def form(text: Column) -> Column:
    """The domain of a text by its length: long_form from 10,000 characters on."""
    return F.when(F.length(text) >= 10_000, "long_form").otherwise("short_form")


def leaf_budgets(
    leaves: DataFrame, budget: float, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]] = WEIGHTS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """``leaves`` (the levels and ``tokens``) plus ``quota``, the tokens to take from each.

    At each level a parent's budget is poured over its children in proportion to
    their weights; a child holds at most ``max_epochs`` times its tokens.  With
    children in order of capacity per weight, the full ones come first, so the
    level to which the others fill follows from running sums.
    """
    known = leaves.withColumn("room", F.col("tokens").cast("double") * max_epochs)
    poured = None
    for depth, level in enumerate(levels):
        parents, own = list(levels[:depth]), list(levels[: depth + 1])
        named = weights.get(level, {})
        weight = F.lit(1.0)
        for value, w in named.items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        children = known.groupBy(*own).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        if poured is None:
            children = children.withColumn("given", F.lit(float(budget)))
        else:
            on = [F.col(f"p.{c}").eqNullSafe(F.col(f"c.{c}")) for c in parents]
            children = children.alias("c").join(poured.alias("p"), on).select("c.*", "p.given")
        siblings = Window.partitionBy(*parents)
        ordered = siblings.orderBy(F.col("room") / F.col("weight"), level).rowsBetween(Window.unboundedPreceding, -1)
        left = F.col("given") - F.coalesce(F.sum("room").over(ordered), F.lit(0.0))
        onwards = siblings.orderBy(F.col("room") / F.col("weight"), level).rowsBetween(0, Window.unboundedFollowing)
        children = children.withColumn("fills", left / F.sum("weight").over(onwards))
        children = children.withColumn("fills", F.max("fills").over(siblings))
        poured = children.select(*own, F.least("room", F.col("weight") * F.col("fills")).alias("given"))
    on = [F.col(f"k.{c}").eqNullSafe(F.col(f"p.{c}")) for c in levels]
    return known.alias("k").join(poured.alias("p"), on).select(*[f"k.{c}" for c in leaves.columns], F.floor(F.col("p.given") + 1e-6).alias("quota"))


def place(ident: str, epoch: str, seed: int) -> Column:
    """Where a row stands in an epoch's order: a seeded hash from 0 to 2**63 - 1."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(epoch), F.col(ident)), 1)


def epoch_cuts(rows: DataFrame, quotas: DataFrame, levels: Sequence[str], seed: int) -> DataFrame:
    """Per leaf: ``epochs`` to take whole, and ``cut``, the last place to take in the epoch after them.

    ``rows`` has the levels, ``ident`` and ``tokens``.  Places are summed up in
    cells first, so only the cell in which a leaf's quota ends is ordered row by
    row, however large the leaf.
    """
    epochs = F.expr("CASE WHEN tokens > 0 THEN quota DIV tokens ELSE 0 END")
    leaves = quotas.withColumn("epochs", epochs).withColumn("rest", F.col("quota") - F.col("epochs") * F.col("tokens"))
    leaves = leaves.withColumn("leaf", F.monotonically_increasing_id()).checkpoint()
    placed = join_leaves(rows, leaves.drop("tokens"), levels).select("leaf", "rest", "tokens", place("ident", "epochs", seed).alias("place"))
    placed = placed.withColumn("cell", F.shiftright("place", 63 - CELL_BITS))
    cells = placed.groupBy("leaf", "rest", "cell").agg(F.sum("tokens").alias("n"))
    before = F.sum("n").over(Window.partitionBy("leaf").orderBy("cell")) - F.col("n")
    last = cells.withColumn("before", before).filter((F.col("before") <= F.col("rest")) & (F.col("before") + F.col("n") > F.col("rest")))
    inside = placed.join(last.select("leaf", "cell", "before"), ["leaf", "cell"])
    inside = inside.groupBy("leaf", "rest", "before", "place").agg(F.sum("tokens").alias("n"))
    upto = F.col("before") + F.sum("n").over(Window.partitionBy("leaf").orderBy("place"))
    cuts = inside.withColumn("upto", upto).groupBy("leaf").agg(
        F.coalesce(F.max(F.when(F.col("upto") <= F.col("rest"), F.col("place"))), F.min("place") - 1).alias("cut")
    )
    return leaves.join(cuts, "leaf", "left").select(*levels, "epochs", "cut")


def join_leaves(rows: DataFrame, leaves: DataFrame, levels: Sequence[str]) -> DataFrame:
    """``rows`` with the columns of their leaf; null is a group like any other."""
    on = [F.col(f"r.{c}").eqNullSafe(F.col(f"l.{c}")) for c in levels]
    small = leaves.count() <= SMALL
    joined = rows.alias("r").join((F.broadcast(leaves) if small else leaves).alias("l"), on)
    return joined.select("r.*", *[f"l.{c}" for c in leaves.columns if c not in levels])


def mix_sources(
    docs: DataFrame,
    levels: Mapping[str, Column],
    budget: float | None = None,
    weights: Mapping[str, Mapping[str, float]] = WEIGHTS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """``item`` (the row of ``docs``), the levels, ``tokens`` and ``copies``, how often the mixture takes the row.

    ``budget`` is in words, by default as many as ``docs`` has.  Rows with the
    same id and text are taken together.  A null level is a group of its own, a
    null or empty text has no words and comes along with whole epochs only, and
    an empty table gives no rows.
    """
    rows = docs.select(
        F.struct("*").alias("item"),
        *[c.alias(n) for n, c in levels.items()],
        word_count(F.col(text)).alias("tokens"),
        F.xxhash64(key, text).alias("ident"),
    )
    slim = rows.drop("item").checkpoint()
    leaves = slim.groupBy(*levels).agg(F.sum("tokens").alias("tokens")).checkpoint()
    if budget is None:
        budget = leaves.agg(F.sum("tokens")).first()[0] or 0
    cuts = epoch_cuts(slim, leaf_budgets(leaves, budget, list(levels), weights, max_epochs), list(levels), seed).checkpoint()
    extra = F.coalesce(place("ident", "epochs", seed) <= F.col("cut"), F.lit(False)).cast("long")
    return join_leaves(rows, cuts, list(levels)).select("item", *levels, "tokens", (F.col("epochs") + extra).alias("copies"))


def repeat_rows(mixed: DataFrame) -> DataFrame:
    """The mixture itself: each row of the mixed table as often as it is taken."""
    taken = mixed.filter("copies > 0").select("item", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int"))))
    return taken.select("item.*")


def document_levels() -> dict[str, Column]:
    return {"domain": form(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How often each document goes into a mixture of set shares by form, language and source, as large as the corpus."""
    mixed = mix_sources(documents(spark, sf_dir), document_levels())
    return mixed.select("item.doc_id", "domain", "lang", "source", "tokens", "copies")
