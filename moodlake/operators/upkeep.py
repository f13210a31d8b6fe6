"""Upkeep of stored posts: merging lakes, refreshing engagement, erasing removed posts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions import jsonfields as J
from moodlake.functions.jsoncontent import same_json
from moodlake.functions.once import with_columns_once
from moodlake.functions.text import strip_ws_col
from moodlake.operators.dedup import dedup_verdicts, kept_keys, with_keys
from moodlake.operators.emotion import EmotionModel, enrich_emotion
from moodlake.operators.events import parse_event_lines
from moodlake.operators.ordered import in_sequence
from moodlake.schemas import POST_COLUMNS
from moodlake.sources.lake import day_of_path

# --------------------------------------------------------------------------- merging lakes


def merge_verdicts(lines: DataFrame) -> DataFrame:
    """Which lines of several lakes one merged lake keeps.

    Lines are walked by day, path and line number; one whose id or text an earlier kept line
    has is a duplicate.  Returns the lines with ``corrupt``, ``day``, ``kept`` and ``reason``;
    corrupt lines are not walked and have neither of the last two.
    """
    parsed = parse_event_lines(lines).select("path", "line_no", "line", "corrupt", "id", "text", day_of_path(F.col("path")).alias("day"))
    keyed = with_keys(parsed).select("path", "line_no", "line", "corrupt", "day", "id_key", "hash")
    walked = in_sequence(keyed, "day", "path", "line_no")
    verdicts = dedup_verdicts(walked.filter("NOT corrupt").select("seq", "id_key", "hash")).select("seq", "kept", "reason")
    return walked.join(verdicts, "seq", "left").select("path", "line_no", "line", "corrupt", "day", "kept", "reason")


# --------------------------------------------------------------------------- engagement


def latest_engagement(submissions: DataFrame) -> DataFrame:
    """Per id the newest known score and number of comments, each from the last poll that had one."""

    def newest(c: str) -> Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("seq")))

    return submissions.filter("id IS NOT NULL").groupBy("id").agg(newest("score").alias("score"), newest("num_comments").alias("num_comments"))


def with_entries(event: Column, path: str, entries: Column) -> Column:
    """The object at ``path`` of a parsed event as a map, with ``entries`` in place of its own of the same name."""
    old = F.map_filter(F.try_variant_get(event, path, "map<string,variant>"), lambda k, _: ~F.array_contains(F.map_keys(entries), k))
    return F.coalesce(F.map_concat(old, entries), entries)


def with_counts(raw_data: Column, event: Column, score: Column, comments: Column) -> Column:
    """``raw_data`` with new engagement counts where they are given; all else in it keeps its value."""
    new = {"score": score, "num_comments": comments}
    same = [c.isNull() | J.get_long(event, f"$.engagement.{name}").eqNullSafe(c) for name, c in new.items()]
    counts = F.map_filter(F.create_map(*[x for name, c in new.items() for x in (F.lit(name), c.cast("long").cast("variant"))]), lambda _, v: v.isNotNull())

    engagement = with_entries(event, "$.engagement", counts)
    whole = with_entries(event, "$", F.create_map(F.lit("engagement"), F.to_variant_object(engagement)))
    return F.when(same[0] & same[1], raw_data).otherwise(F.to_json(whole))


def refresh_engagement(posts: DataFrame, submissions: DataFrame) -> DataFrame:
    """The post table with each post's newest counts, and ``changed``: whether they differ from the stored ones.

    A post without a poll that has a count keeps the stored one.  Posts are joined
    with one row per polled id, however often it was polled.
    """
    latest = latest_engagement(submissions).select(F.col("id").alias("post_id"), F.col("score").alias("_s"), F.col("num_comments").alias("_n"))
    joined = J.with_parsed(posts.join(latest, "post_id", "left"), F.try_parse_json("raw_data"), "_v")
    fresh = {
        "engagement_score": F.coalesce("_s", "engagement_score"),
        "num_comments": F.coalesce("_n", "num_comments"),
        "raw_data": with_counts(F.col("raw_data"), F.col("_v"), F.col("_s"), F.col("_n")),
    }
    changed = ~(fresh["engagement_score"].eqNullSafe(F.col("engagement_score")) & fresh["num_comments"].eqNullSafe(F.col("num_comments")))
    return joined.select(*[fresh[c].alias(c) if c in fresh else c for c in POST_COLUMNS], changed.alias("changed"))


# --------------------------------------------------------------------------- scoring anew


def rescore_posts(posts: DataFrame, model: Callable[[], EmotionModel] | None = None) -> DataFrame:
    """The post table with every text scored anew, and ``old_label`` and ``old_score``.

    ``raw_data`` takes the new prediction too.  A post that the model fails on keeps its own.
    """
    old = posts.select("*", F.col("emotion_label").alias("old_label"), F.col("emotion_score").alias("old_score"))
    scored = J.with_parsed(enrich_emotion(old, model), F.try_parse_json("raw_data"), "_v")
    new = F.col("emotion_prediction")
    raw = F.to_json(with_entries(F.col("_v"), "$", F.create_map(F.lit("emotion_prediction"), F.to_variant_object(new))))
    done = new["label"].isNotNull()
    fresh = {
        "emotion_label": F.when(done, new["label"]).otherwise(F.col("old_label")),
        "emotion_score": F.when(done, new["score"]).otherwise(F.col("old_score")),
        "raw_data": F.when(done, raw).otherwise(F.col("raw_data")),
    }
    return scored.select(*[fresh[c].alias(c) if c in fresh else c for c in POST_COLUMNS], "old_label", "old_score")


# --------------------------------------------------------------------------- the ledger


def stored_keys(lines: DataFrame, posts: DataFrame) -> DataFrame:
    """Ids and text hashes of all posts in the lake and the table: ``kind, key, in_lake, in_posts``."""
    lake = with_keys(parse_event_lines(lines).select("id", "text"))
    table = with_keys(posts.select(F.col("post_id").alias("id"), "text"))
    places = [(lake, True), (table, False)]
    found = [kept_keys(rows).select("kind", "key", F.lit(here).alias("lake"), F.lit(not here).alias("posts")) for rows, here in places]
    return found[0].union(found[1]).groupBy("kind", "key").agg(F.bool_or("lake").alias("in_lake"), F.bool_or("posts").alias("in_posts"))


def missing_keys(lines: DataFrame, posts: DataFrame, seen: DataFrame) -> DataFrame:
    """The keys of stored posts that the ledger lacks."""
    return stored_keys(lines, posts).join(seen.select("kind", "key"), ["kind", "key"], "left_anti")


def lost_rows(rows: DataFrame, stored: DataFrame, seen: DataFrame) -> DataFrame:
    """The ``rows(id_key, hash, ...)`` that the ledger drops though neither their id nor their text is stored."""
    keys = seen.select("kind", "key", F.lit(False).alias("stored")).union(stored.select("kind", "key", F.lit(True)))
    known = keys.groupBy("kind", "key").agg(F.bool_or("stored").alias("stored"))
    for kind, column in (("id", "id_key"), ("hash", "hash")):
        flags = known.filter(F.col("kind") == kind).select(F.col("key").alias(column), F.col("stored").alias(f"_{kind}"))
        rows = rows.join(flags, column, "left")
    # Null stands for an unknown key, false for one that only the ledger has.
    return rows.filter("NOT coalesce(_id OR _hash, _id, _hash, true)").drop("_id", "_hash")


# --------------------------------------------------------------------------- changes between two versions


def table_changes(old: DataFrame, new: DataFrame, key: str = "post_id", json_columns: tuple[str, ...] = ("raw_data",)) -> DataFrame:
    """Rows that differ between two versions of a table with one row per ``key``.

    Returns ``key``, ``change`` (``insert``, ``update`` or ``delete``), ``changed`` (the sorted names of
    an update's differing columns) and ``row``, all columns of the new row.  Values compare
    exactly, two nulls are equal, and ``json_columns`` compare by content.
    """
    columns = sorted(c for c in old.columns if c != key)
    before, after = old.select(key, F.struct(*columns).alias("_old")), new.select(key, F.struct(*new.columns).alias("row"))
    both = before.join(after, key, "full_outer")

    def differs(c: str) -> Column:
        a, b = F.col("_old")[c], F.col("row")[c]
        same = a.eqNullSafe(b)
        if c in json_columns:  # only texts that differ go to Python
            same = same | F.coalesce(same_json()(F.when(~same, a), F.when(~same, b)), F.lit(False))
        return ~same

    change = F.when(F.col("_old").isNull(), "insert").when(F.col("row").isNull(), "delete")
    updated = F.array_compact(F.array(*[F.when(differs(c), F.lit(c)) for c in columns]))
    found = both.select(key, change.alias("change"), F.when(change.isNull(), updated).otherwise(F.array().cast("array<string>")).alias("changed"), "row")
    return found.withColumn("change", F.coalesce("change", F.when(F.size("changed") > 0, "update"))).filter("change IS NOT NULL")


# --------------------------------------------------------------------------- removed posts


def removed_ids(submissions: DataFrame) -> DataFrame:
    """Ids whose last poll says that the post was removed; a removal that was undone does not count."""
    gone = F.coalesce(strip_ws_col(F.col("selftext")) == "[removed]", F.lit(False))
    last = submissions.filter("id <> ''").select("id", "seq", gone.alias("gone")).groupBy("id").agg(F.max_by("gone", "seq").alias("gone"))
    return last.filter("gone").select("id")


def with_line_id(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``id``, the id of the event in each line; null for corrupt lines."""
    event = J.with_parsed(lines, J.parse_variant(F.col(line)), "_v")
    return with_columns_once(event, {"id": F.when(J.is_object(F.col("_v")), J.get_string(F.col("_v"), "$.id"))}).drop("_v")


def stored_of(removed: DataFrame, posts: DataFrame, lines: DataFrame) -> DataFrame:
    """Where removed posts are still stored: ``id, in_posts, lake_lines``, for ids in either place.  ``lines`` has ``id``."""
    table = posts.select(F.col("post_id").alias("id")).distinct().withColumn("in_posts", F.lit(True))
    lake = lines.groupBy("id").agg(F.count("*").alias("lake_lines"))
    found = removed.join(table, "id", "left").join(lake, "id", "left").filter("in_posts OR lake_lines > 0")
    return found.select("id", F.coalesce("in_posts", F.lit(False)).alias("in_posts"), F.coalesce("lake_lines", F.lit(0).cast("long")).alias("lake_lines"))


def purge_lake(spark: SparkSession, lake: str, removed: DataFrame) -> int:
    """Erase the lines of ``removed(id)`` from a lake of ``year=/month=/day=`` folders; returns how many folders changed.

    Only folders that hold such a line are written anew, other lines as they were.  A run
    that failed can be repeated.
    """
    lines = spark.read.option("lineSep", "\n").text(lake)
    parts = [c for c in lines.columns if c != "value"]
    named = with_line_id(lines, "value")
    touched = named.join(removed, "id", "left_semi").select(*parts).distinct().collect()  # one row a folder
    if not touched:
        return 0
    folders = ["/".join([lake.rstrip("/"), *[f"{p}={row[p]}" for p in parts]]) for row in touched]
    opened = spark.read.option("lineSep", "\n").option("basePath", lake).text(folders)
    left = with_line_id(opened, "value").join(removed, "id", "left_anti").select("value", *parts).checkpoint()
    left.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*parts).text(lake)
    filled = {tuple(r) for r in left.select(*parts).distinct().collect()}
    for row, folder in zip(touched, folders):
        if tuple(row) not in filled:
            left.limit(0).select("value").write.mode("overwrite").text(folder)
    return len(touched)
