"""Loading lake lines into the keyed post table: outcomes, backfill scoring, upsert.

Every line is judged on its own (a projection), so the work is a scan plus one
shuffle on ``post_id`` for the upsert.  "Last line wins" is a ``max_by`` over
``(path, line_no)``, which aggregates partially before the shuffle; no id's
history is ever gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions import jsonfields as J
from moodlake.functions.text import strip_ws_col
from moodlake.operators.emotion import with_lexicon_prediction
from moodlake.schemas import POST_COLUMNS


def _count_field(v: Column, eng_obj: Column, name: str) -> tuple[Column, Column]:
    """(value, bad) of engagement count ``name``: absent or null counts 0, non-integers are bad."""
    t = J.json_type(v, f"$.engagement.{name}")
    value = F.when(t == "integer", F.try_variant_get(v, f"$.engagement.{name}", "bigint")).otherwise(F.lit(0).cast("long"))
    bad = eng_obj & t.isNotNull() & (t != "null") & (t != "integer")
    return value, bad


def line_outcomes(lines: DataFrame) -> DataFrame:
    """Judge each lake line as the loader does, before and after scoring.

    Columns added: ``corrupt``, ``id``, ``text``, ``subreddit``,
    ``engagement_score``, ``num_comments``, ``usable`` (the line's own
    prediction has a label), ``label``/``score`` (the line's own),
    ``early_error`` (found before scoring: not an object, bad id or text, a
    usable prediction with a missing or non-numeric score), ``late_error``
    (found when flattening: engagement not an object or counts not integers)
    and ``stripped`` (the line without surrounding whitespace).
    """
    stripped = strip_ws_col(F.col("line"))
    parsed = J.with_parsed(lines.select("*", stripped.alias("stripped")), J.parse_variant(F.col("line")), "_v")
    v = F.col("_v")
    eng_t = J.json_type(v, "$.engagement")
    eng_obj = eng_t == "object"
    score_v, score_bad = _count_field(v, eng_obj, "score")
    comments_v, comments_bad = _count_field(v, eng_obj, "num_comments")
    pred_obj = J.json_type(v, "$.emotion_prediction") == "object"
    label_t = J.json_type(v, "$.emotion_prediction.label")
    judged = parsed.select(
        *lines.columns,
        "stripped",
        (~J.is_object(v)).alias("corrupt"),
        J.get_string(v, "$.id").alias("id"),
        J.get_string(v, "$.text").alias("text"),
        F.coalesce(J.get_string(v, "$.meta.subreddit"), F.lit("unknown")).alias("subreddit"),
        score_v.alias("engagement_score"),
        comments_v.alias("num_comments"),
        (pred_obj & label_t.isNotNull() & (label_t != "null")).alias("usable"),
        F.try_variant_get(v, "$.emotion_prediction.label", "string").alias("label"),
        J.get_double(v, "$.emotion_prediction.score").alias("score"),
        (score_bad | comments_bad | (eng_t.isNotNull() & (eng_t != "null") & ~eng_obj)).alias("late_error"),
    )
    early = (
        F.col("corrupt")
        | F.col("id").isNull()
        | (F.col("id") == "")
        | F.col("text").isNull()
        | (F.col("usable") & F.col("score").isNull())
    )
    return judged.withColumn("early_error", F.coalesce(early, F.lit(True)))


def backfill_lines(lines: DataFrame) -> DataFrame:
    """Per line: ``status`` ('success'/'error'), ``rescored`` and the post row it yields.

    Lines without a usable prediction are scored with the lexicon model; the
    rebuilt raw event then carries the new prediction.
    """
    judged = line_outcomes(lines)
    to_score = F.col("text").isNotNull() & ~F.col("usable") & ~F.col("early_error")
    scored = with_lexicon_prediction(
        judged.withColumn("_score_text", F.when(to_score, F.col("text"))), "_score_text", "_pred"
    )
    rescored = F.coalesce(to_score, F.lit(False))
    ok = ~F.col("early_error") & ~F.col("late_error")
    new_pred = F.to_variant_object(F.col("_pred"))
    # The event as stored: unchanged unless it was scored here.
    event = F.try_variant_get(J.parse_variant(F.col("line")), "$", "map<string,variant>")
    rebuilt = F.to_json(
        F.map_concat(F.map_filter(event, lambda k, _: k != "emotion_prediction"), F.create_map(F.lit("emotion_prediction"), new_pred))
    )
    return scored.select(
        *lines.columns,
        F.when(ok, "success").otherwise("error").alias("status"),
        rescored.alias("rescored"),
        F.when(ok, F.col("id")).alias("post_id"),
        F.when(ok, F.col("text")).alias("text"),
        F.when(ok, F.col("subreddit")).alias("subreddit"),
        F.when(ok, F.when(rescored, F.col("_pred.label")).otherwise(F.col("label"))).alias("emotion_label"),
        F.when(ok, F.when(rescored, F.col("_pred.score")).otherwise(F.col("score"))).alias("emotion_score"),
        F.when(ok, F.col("engagement_score")).alias("engagement_score"),
        F.when(ok, F.col("num_comments")).alias("num_comments"),
        F.when(ok, F.when(rescored, rebuilt).otherwise(F.col("stripped"))).alias("raw_data"),
    )


def scored_updates(lines: DataFrame) -> DataFrame:
    """Post rows from lines that already carry a label and a numeric score; other lines give nulls.

    Skipped lines are not filtered out here: a filter on these derived flags
    would be pushed below the projection that parses the line and re-parse it
    for every reference.  Their ``post_id`` and ordering columns are null, so
    :func:`upsert` ignores them after its aggregation.
    """
    judged = line_outcomes(lines)
    keep = ~F.col("early_error") & ~F.col("late_error") & F.col("usable")

    def k(c):
        return F.when(keep, c)

    return judged.select(
        *[k(F.col(c)).alias(c) for c in lines.columns if c != "line"],
        k(F.col("id")).alias("post_id"),
        k(F.col("text")).alias("text"),
        k(F.col("subreddit")).alias("subreddit"),
        k(F.col("label")).alias("emotion_label"),
        k(F.col("score")).alias("emotion_score"),
        k(F.col("engagement_score")).alias("engagement_score"),
        k(F.col("num_comments")).alias("num_comments"),
        k(F.col("stripped")).alias("raw_data"),
    )


UPDATE_COLUMNS = [c for c in POST_COLUMNS if c not in ("post_id", "created_at")]


def upsert(posts: DataFrame, updates: DataFrame, order: list[str] = ["path", "line_no"], columns: list[str] = UPDATE_COLUMNS) -> DataFrame:
    """Apply ``updates`` (post rows with ordering columns) to ``posts`` by ``post_id``.

    The update latest in ``order`` wins for each id; an existing row takes every
    column from it except ``created_at``.  A new row takes the update's own
    ``created_at`` when the updates carry one, else the load time.  Rows
    without an update are returned unchanged.  Applying the same updates twice
    gives the same table.  With fewer ``columns``, only these, ``post_id`` and ``created_at``
    are read and returned.  One shuffle on ``post_id``: updates are reduced to
    their winner per id (partially, before the shuffle) and full-outer joined.
    """
    carried = columns + (["created_at"] if "created_at" in updates.columns else [])
    winner = F.max_by(F.struct(*carried), F.struct(*order))
    latest = updates.groupBy("post_id").agg(winner.alias("_u"))
    joined = posts.alias("p").join(latest.alias("u"), "post_id", "full_outer")
    has_update = F.col("u._u").isNotNull()
    cols = [
        F.when(has_update, F.col(f"u._u.{c}")).otherwise(F.col(f"p.{c}")).alias(c) for c in columns
    ]
    new_created = F.col("u._u.created_at") if "created_at" in carried else F.current_timestamp()
    created = F.coalesce(F.col("p.created_at"), new_created).alias("created_at")
    # Update rows without an id form a null-keyed group that matches nothing; it is
    # dropped after the join, where the filter cannot sink into the line parsing.
    return joined.filter(F.col("post_id").isNotNull()).select("post_id", *cols, created).select(*[c for c in POST_COLUMNS if c in ("post_id", "created_at", *columns)])


def last_lake_text(parsed: DataFrame) -> DataFrame:
    """Per non-empty string id of non-corrupt lines: the text of its last line by (path, line_no).

    Other lines fall into a null-id group (their ordering is null, so it stays
    empty); callers drop it after a join rather than filtering here, where the
    filter would sink into the line parsing.
    """
    ok = ~F.col("corrupt") & F.col("id").isNotNull() & (F.col("id") != "")
    keyed = parsed.select(F.when(ok, F.col("id")).alias("id"), "text", F.when(ok, F.struct("path", "line_no")).alias("_order"))
    return keyed.groupBy("id").agg(F.max_by(F.struct("text"), "_order").getField("text").alias("lake_text"))


def reconcile(lake: DataFrame, posts: DataFrame) -> DataFrame:
    """Ids present on one side only, or whose last lake text differs from the table's text."""
    table = posts.select(F.col("post_id").alias("id"), F.col("text").alias("table_text"), F.lit(True).alias("_in_table"))
    both = lake.withColumn("_in_lake", F.lit(True)).join(table, "id", "full_outer")
    side = (
        F.when(F.col("_in_table").isNull(), "lake_only")
        .when(F.col("_in_lake").isNull(), "table_only")
        .when(~F.col("lake_text").eqNullSafe(F.col("table_text")), "text_differs")
    )
    return both.filter(F.col("id").isNotNull()).select("id", side.alias("side")).filter(F.col("side").isNotNull())
