"""Deduplication by id, by content, and the collector's combined greedy rule.

The collector walks posts in arrival order and drops a post when an earlier
*kept* post had its id or its content hash; a dropped post records nothing.
Chaining two ``dropDuplicates`` calls gets this wrong (either order), because
which rows block later ones depends on earlier verdicts.

:func:`dedup_verdicts` computes the exact sequential answer in parallel rounds
(greedy maximal matching, see Blelloch, Fineman and Shun, SPAA 2012):

1. Name each id and each hash by the first ``seq`` that has it, so that the rounds
   carry numbers.  Collapse arrivals to distinct pairs of these with their first
   ``seq``; a later arrival of a pair is always a duplicate of the first one.
2. Accept every live pair that has the smallest ``seq`` both for its id and for
   its hash.  Remove accepted pairs and every pair sharing a key with them.
3. Repeat until nothing is live; each round is checkpointed to cut lineage.

Only ``min`` aggregates and key joins are used, so one very common key is
handled by partial aggregation and adaptive skew-join splitting instead of
landing in a single window partition.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions.once import with_columns_once
from moodlake.functions.text import content_hash_col
from moodlake.session import checkpoint_root


def id_key(id_col: Column) -> Column:
    """The id as a dedup key: null and empty ids never match anything."""
    return F.when(id_col != F.lit(""), id_col)


def with_keys(df: DataFrame, id_col: str = "id", text_col: str = "text") -> DataFrame:
    """Add ``id_key`` and ``hash`` (content fingerprint of the cleaned text)."""
    return with_columns_once(df, {"id_key": id_key(F.col(id_col)), "hash": content_hash_col(F.col(text_col))})


# --------------------------------------------------------------------------- single-key dedup


def dedup_by_id(df: DataFrame) -> DataFrame:
    """Keep the first arrival (smallest ``seq``) of each non-empty id; keyless rows all stay.

    A hash aggregate with ``min_by`` keeps exactly one row per id and is
    partially aggregated before the shuffle, so a hot id costs one row per task.
    """
    keyed = df.withColumn("_k", id_key(F.col("id")))
    firsts = (
        keyed.filter(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.min_by(F.struct(*df.columns), F.col("seq")).alias("r"))
        .select("r.*")
    )
    return firsts.unionByName(keyed.filter(F.col("_k").isNull()).drop("_k"))


def dedup_by_content(df: DataFrame) -> DataFrame:
    """Keep the first arrival of each content hash (``df`` has ``hash``); null hashes all stay."""
    firsts = (
        df.filter(F.col("hash").isNotNull())
        .groupBy("hash")
        .agg(F.min_by(F.struct(*df.columns), F.col("seq")).alias("r"))
        .select("r.*")
    )
    return firsts.unionByName(df.filter(F.col("hash").isNull()))


# --------------------------------------------------------------------------- ledger


def ledger_keys(seen: DataFrame, kind: str) -> DataFrame:
    """Distinct keys of one kind (``id`` or ``hash``) recorded in the ledger."""
    return seen.filter(F.col("kind") == kind).select(F.col("key")).distinct()


def drop_seen(df: DataFrame, seen: DataFrame) -> DataFrame:
    """Remove rows whose ``id_key`` or ``hash`` an earlier run recorded; keyless rows stay."""
    ids = ledger_keys(seen, "id").withColumnRenamed("key", "id_key")
    hashes = ledger_keys(seen, "hash").withColumnRenamed("key", "hash")
    return df.join(ids, "id_key", "left_anti").join(hashes, "hash", "left_anti")


def kept_keys(kept: DataFrame) -> DataFrame:
    """The ``(kind, key)`` pairs kept rows contribute to the ledger."""
    return (
        kept.select(
            F.explode(
                F.array_compact(
                    F.array(
                        F.when(F.col("id_key").isNotNull(), F.struct(F.lit("id").alias("kind"), F.col("id_key").alias("key"))),
                        F.when(F.col("hash").isNotNull(), F.struct(F.lit("hash").alias("kind"), F.col("hash").alias("key"))),
                    )
                )
            ).alias("k")
        )
        .select("k.kind", "k.key")
        .distinct()
    )


def next_batch_id(seen: DataFrame) -> int:
    """One more than the largest batch recorded (0 for an empty ledger); a single scalar."""
    top = seen.agg(F.max("batch_id")).first()[0]
    return 0 if top is None else int(top) + 1


def mark_seen(seen: DataFrame, kept: DataFrame, batch_id: int | None = None) -> DataFrame:
    """Ledger rows to append for ``kept`` rows: their keys not yet recorded, as a new batch."""
    batch = next_batch_id(seen) if batch_id is None else batch_id
    new = kept_keys(kept).join(seen.select("kind", "key").distinct(), ["kind", "key"], "left_anti")
    return new.select("kind", "key", F.lit(batch).cast("long").alias("batch_id"))


def seen_stats(seen: DataFrame) -> DataFrame:
    """Distinct ids and hashes in the ledger; other kinds are ignored."""
    keys = seen.filter(F.col("kind").isin("id", "hash")).select("kind", "key").distinct()
    return keys.agg(
        F.count_if(F.col("kind") == "id").cast("long").alias("unique_ids"),
        F.count_if(F.col("kind") == "hash").cast("long").alias("unique_hashes"),
    )


def compact_ledger(seen: DataFrame) -> DataFrame:
    """One row per (kind, key) with the first batch recording it and how often it was recorded."""
    return seen.groupBy("kind", "key").agg(
        F.min("batch_id").alias("first_batch"), F.count("*").cast("long").alias("times")
    )


# --------------------------------------------------------------------------- the greedy rule


def _with_number(rows: DataFrame, key: str, number: str, seen: DataFrame | None, kind: str) -> DataFrame:
    """Add ``number``, the first ``seq`` with the row's ``key``, and whether the ledger has the key.

    A row without the key gets a number of its own (below zero), so it matches no other.
    """
    firsts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("seq").alias("_first"))
    if seen is None:
        firsts = firsts.withColumn("_seen", F.lit(False))
    else:
        firsts = firsts.join(ledger_keys(seen, kind).select(F.col("key").alias(key), F.lit(True).alias("_seen")), key, "left")
    joined = rows.join(firsts, key, "left")
    seen_flag = F.coalesce("_seen", F.lit(False)).alias(f"{number}_seen")
    return joined.select(*rows.columns, F.coalesce("_first", -F.col("seq") - 1).alias(number), seen_flag)


def dedup_verdicts(rows: DataFrame, seen: DataFrame | None = None) -> DataFrame:
    """Verdicts of the greedy rule for ``rows(seq, id_key, hash, ...)`` with ``seq`` unique and not negative.

    Returns the rows with ``kept`` and ``reason``: ``id`` or ``content`` for
    duplicates, null when kept.  Keys recorded in ``seen`` count as kept before every
    row.  ``rows`` is read several times, so pass a stored table or a checkpoint.
    """
    checkpoint_root(rows.sparkSession)
    numbered = _with_number(_with_number(rows, "id_key", "_i", seen, "id"), "hash", "_h", seen, "hash").checkpoint()
    fresh = numbered.filter("NOT _i_seen AND NOT _h_seen")
    live = fresh.groupBy("_i", "_h").agg(F.min("seq").alias("first")).checkpoint()
    accepted = []
    while not live.isEmpty():  # each round settles the earliest live pair at least
        by_id = live.groupBy("_i").agg(F.min("first").alias("of_id"))
        by_hash = live.groupBy("_h").agg(F.min("first").alias("of_hash"))
        firsts = live.join(by_id, "_i").join(by_hash, "_h").filter("first = of_id AND first = of_hash")
        accepted.append(firsts.select("_i", "_h", "first").checkpoint())
        live = live.join(accepted[-1], "_i", "left_anti").join(accepted[-1], "_h", "left_anti").checkpoint()

    # An id is kept once at most, so its number finds the kept row.
    kept_ids = reduce(DataFrame.unionByName, accepted, live).select("_i", F.col("first").alias("_kept"))
    judged = numbered.join(kept_ids, "_i", "left")
    kept = F.coalesce(F.col("seq") == F.col("_kept"), F.lit(False))
    by_id = F.col("_i_seen") | F.coalesce(F.col("_kept") < F.col("seq"), F.lit(False))
    return judged.select(*rows.columns, kept.alias("kept"), F.when(~kept, F.when(by_id, "id").otherwise("content")).alias("reason"))
