"""Shaping, parsing, validating and flattening events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moodlake.functions import jsonfields as J
from moodlake.functions.text import CleanOptions, clean_text_col, post_text_col, strip_ws_col
from moodlake.functions.time import is_rfc3339, iso_to_timestamp
from moodlake.schemas import EMOTIONS, ENGAGEMENT, META, PREDICTION
from moodlake.sources.lake import EVENT_TS_FORMAT

EVENT_JSON_OPTIONS = {"ignoreNullFields": "false", "timestampFormat": EVENT_TS_FORMAT, "timeZone": "UTC"}


# --------------------------------------------------------------------------- build


def to_events(submissions: DataFrame, opts: CleanOptions | dict | None = None, query: str = "") -> DataFrame:
    """Shape polled submissions into nested events (``seq`` and ``ingest_ts`` travel along).

    The text joins title and body and is cleaned; ``raw_text`` keeps the title
    unchanged; the creation time is converted from epoch seconds, fractions kept.
    """
    s = submissions
    created = F.timestamp_micros(F.round(F.col("created_utc") * F.lit(1_000_000)).cast("long"))
    nulls = F.lit(None).cast("long")
    return s.select(
        "seq",
        "ingest_ts",
        F.col("id"),
        clean_text_col(post_text_col(F.col("title"), F.col("selftext")), opts).alias("text"),
        F.col("title").alias("raw_text"),
        created.alias("timestamp"),
        F.lit("reddit").alias("platform"),
        F.lit(None).cast("string").alias("author"),
        F.lit("en").alias("lang"),
        F.struct(
            F.col("score").cast("long").alias("score"),
            F.col("num_comments").cast("long").alias("num_comments"),
            nulls.alias("likes"),
            nulls.alias("replies"),
            nulls.alias("shares"),
        ).alias("engagement"),
        F.struct(
            F.col("subreddit").alias("subreddit"),
            F.lit(query).alias("query"),
            F.col("id").alias("submission_id"),
        ).alias("meta"),
        F.lit(None).cast(PREDICTION).alias("emotion_prediction"),
    )


def event_json(df: DataFrame) -> Column:
    """The event of each row as one JSON object (nulls kept, non-ASCII unescaped)."""
    fields = [c for c in ("id", "text", "raw_text", "timestamp", "platform", "author", "engagement", "lang", "meta", "emotion_prediction") if c in df.columns]
    return F.to_json(F.struct(*fields), EVENT_JSON_OPTIONS)


# --------------------------------------------------------------------------- parse

PARSED_COLUMNS = [
    "path",
    "line_no",
    "corrupt",
    "id",
    "text",
    "timestamp",
    "platform",
    "lang",
    "subreddit",
    "engagement_score",
    "num_comments",
    "emotion_label",
    "emotion_score",
    "prediction_error",
]


def parse_event_lines(lines: DataFrame, keep_variant: bool = False) -> DataFrame:
    """Parse JSONL lines with strict JSON typing; blank or non-object lines are flagged ``corrupt``.

    A missing key, a JSON null or a value of another JSON type yields null.
    With ``keep_variant`` the parsed object stays available as column ``v``
    for validation and re-serialisation downstream.
    """
    base = J.with_parsed(lines, J.parse_variant(F.col("line"))).withColumn("corrupt", ~J.is_object(F.col("v")))
    vv = F.col("v")

    def ok(c: Column) -> Column:
        return F.when(~F.col("corrupt"), c)

    out = base.select(
        *[c for c in lines.columns],
        "corrupt",
        ok(J.get_string(vv, "$.id")).alias("id"),
        ok(J.get_string(vv, "$.text")).alias("text"),
        ok(iso_to_timestamp(J.get_string(vv, "$.timestamp"))).alias("timestamp"),
        ok(J.get_string(vv, "$.platform")).alias("platform"),
        ok(J.get_string(vv, "$.lang")).alias("lang"),
        ok(J.get_string(vv, "$.meta.subreddit")).alias("subreddit"),
        ok(J.get_long(vv, "$.engagement.score")).alias("engagement_score"),
        ok(J.get_long(vv, "$.engagement.num_comments")).alias("num_comments"),
        ok(J.get_string(vv, "$.emotion_prediction.label")).alias("emotion_label"),
        ok(J.get_double(vv, "$.emotion_prediction.score")).alias("emotion_score"),
        ok(J.get_string(vv, "$.emotion_prediction.error")).alias("prediction_error"),
        *(["v"] if keep_variant else []),
    )
    return out


def parsed_event(v: Column) -> Column:
    """The typed event struct read from a parsed line (``v`` from :func:`parse_event_lines`)."""
    raw = F.struct(*[J.get_double(v, f"$.emotion_prediction.raw_scores.{e}").alias(e) for e in EMOTIONS])
    has_raw = J.json_type(v, "$.emotion_prediction.raw_scores") == "object"
    pred = F.when(
        J.json_type(v, "$.emotion_prediction") == "object",
        F.struct(
            J.get_string(v, "$.emotion_prediction.label").alias("label"),
            J.get_double(v, "$.emotion_prediction.score").alias("score"),
            F.when(has_raw, raw).alias("raw_scores"),
            J.get_string(v, "$.emotion_prediction.error").alias("error"),
        ),
    )
    eng = F.when(
        J.json_type(v, "$.engagement") == "object",
        F.struct(*[J.get_long(v, f"$.engagement.{f.name}").alias(f.name) for f in ENGAGEMENT.fields]),
    )
    meta = F.when(
        J.json_type(v, "$.meta") == "object",
        F.struct(*[J.get_string(v, f"$.meta.{f.name}").alias(f.name) for f in META.fields]),
    )
    return F.struct(
        J.get_string(v, "$.id").alias("id"),
        J.get_string(v, "$.text").alias("text"),
        J.get_string(v, "$.raw_text").alias("raw_text"),
        iso_to_timestamp(J.get_string(v, "$.timestamp")).alias("timestamp"),
        J.get_string(v, "$.platform").alias("platform"),
        J.get_string(v, "$.author").alias("author"),
        J.get_string(v, "$.lang").alias("lang"),
        eng.alias("engagement"),
        meta.alias("meta"),
        pred.alias("emotion_prediction"),
    )


# --------------------------------------------------------------------------- validate

#: Top-level keys the event contract names.
DECLARED_KEYS = ["id", "platform", "text", "timestamp", "raw_text", "author", "lang", "engagement", "meta"]
#: Keys the collector actually writes on top of the declared ones.
COLLECTED_KEYS = DECLARED_KEYS + ["emotion_prediction"]
REQUIRED = ["id", "platform", "text", "timestamp"]
STRING_FIELDS = ["id", "platform", "text", "timestamp", "raw_text", "author", "lang"]
OBJECT_FIELDS = ["engagement", "meta"]
COUNT_FIELDS = ["score", "num_comments", "likes", "replies", "shares"]
PLATFORMS = ["reddit", "twitter", "youtube"]
UUID_PATTERN = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def violations_col(v: Column, keys: Column, profile: str = "collected") -> Column:
    """Sorted distinct names of the contract rules a parsed event breaks.

    ``collected`` is the contract the collector's data meets in practice (any
    non-empty id, the prediction allowed); ``declared`` follows the written
    schema literally (UUID ids, no prediction key).
    """
    if profile not in ("collected", "declared"):
        raise ValueError(f"profile must be 'collected' or 'declared', not {profile!r}")
    t = {f: J.json_type(v, f"$.{f}") for f in STRING_FIELDS + OBJECT_FIELDS}
    rules: list[Column] = []
    for f in REQUIRED:
        rules.append(F.when(t[f].isNull(), F.lit(f"required:{f}")))
    for f in STRING_FIELDS:
        rules.append(F.when(t[f].isNotNull() & (t[f] != "string"), F.lit(f"type:{f}")))
    for f in OBJECT_FIELDS:
        rules.append(F.when(t[f].isNotNull() & (t[f] != "object"), F.lit(f"type:{f}")))
    eng_obj = t["engagement"] == "object"
    for c in COUNT_FIELDS:
        ct = J.json_type(v, f"$.engagement.{c}")
        rules.append(F.when(eng_obj & ct.isNotNull() & (ct != "integer"), F.lit(f"type:{c}")))
        num = F.when(ct.isin("integer", "number"), F.try_variant_get(v, f"$.engagement.{c}", "double"))
        rules.append(F.when(eng_obj & (num < 0), F.lit(f"minimum:{c}")))
    sid = F.when(t["id"] == "string", F.try_variant_get(v, "$.id", "string"))
    if profile == "declared":
        rules.append(F.when(sid.isNotNull() & ~sid.rlike(UUID_PATTERN), F.lit("id_pattern")))
    else:
        rules.append(F.when(sid == "", F.lit("id_pattern")))
    splat = F.when(t["platform"] == "string", F.try_variant_get(v, "$.platform", "string"))
    rules.append(F.when(splat.isNotNull() & ~splat.isin(*PLATFORMS), F.lit("platform_enum")))
    stext = F.when(t["text"] == "string", F.try_variant_get(v, "$.text", "string"))
    rules.append(F.when(stext == "", F.lit("text_min_length")))
    sts = F.when(t["timestamp"] == "string", F.try_variant_get(v, "$.timestamp", "string"))
    rules.append(F.when(sts.isNotNull() & ~is_rfc3339(sts), F.lit("timestamp_format")))
    slang = F.when(t["lang"] == "string", F.try_variant_get(v, "$.lang", "string"))
    rules.append(F.when(slang.isNotNull() & ~slang.rlike(r"^[a-z]{2}\z"), F.lit("lang_pattern")))
    allowed = DECLARED_KEYS if profile == "declared" else COLLECTED_KEYS
    extra = F.transform(
        F.filter(keys, lambda k: ~k.isin(*allowed)), lambda k: F.concat(F.lit("extra_key:"), k)
    )
    named = F.array_compact(F.array(*rules))
    return F.array_sort(F.array_distinct(F.concat(named, F.coalesce(extra, F.array().cast("array<string>")))))


def validate_events(lines: DataFrame, profile: str = "collected") -> DataFrame:
    """Per non-corrupt line: ``violations``, the sorted rule names it breaks (empty when valid)."""
    parsed = parse_event_lines(lines, keep_variant=True).filter(~F.col("corrupt"))
    keys = F.json_object_keys(strip_ws_col(F.col("line")))
    return parsed.select(
        "path", "line_no", violations_col(F.col("v"), keys, profile).alias("violations")
    )


# --------------------------------------------------------------------------- split and flatten


def scored_flag(v: Column) -> Column:
    """True when the line's prediction is an object holding a non-null label of any type."""
    return F.coalesce(
        (J.json_type(v, "$.emotion_prediction") == "object") & (J.json_type(v, "$.emotion_prediction.label") != "null"),
        F.lit(False),
    )


def split_scored(parsed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split parsed lines (with ``v``) into (scored, unscored) sides."""
    flagged = parsed.withColumn("scored", scored_flag(F.col("v")))
    return flagged.filter("scored"), flagged.filter(~F.col("scored"))


def flatten_post_rows(parsed: DataFrame) -> DataFrame:
    """Flatten parsed events into post-table rows, naming the first missing required field.

    ``ok`` is false when id is null or empty, text, label or score is null; the
    reason is the first failing field in that order and the post fields are null.
    """
    reason = (
        F.when(F.col("id").isNull() | (F.col("id") == ""), "id")
        .when(F.col("text").isNull(), "text")
        .when(F.col("emotion_label").isNull(), "label")
        .when(F.col("emotion_score").isNull(), "score")
    )
    ok = reason.isNull()

    def post(c: Column) -> Column:
        return F.when(ok, c)

    return parsed.select(
        "path",
        "line_no",
        ok.alias("ok"),
        reason.alias("reason"),
        post(F.col("id")).alias("post_id"),
        post(F.col("text")).alias("text"),
        post(F.coalesce(F.col("subreddit"), F.lit("unknown"))).alias("subreddit"),
        post(F.col("emotion_label")).alias("emotion_label"),
        post(F.col("emotion_score")).alias("emotion_score"),
        post(F.coalesce(F.col("engagement_score"), F.lit(0).cast("long"))).alias("engagement_score"),
        post(F.coalesce(F.col("num_comments"), F.lit(0).cast("long"))).alias("num_comments"),
    )


def from_post_rows(posts: DataFrame) -> DataFrame:
    """Rebuild events from ``raw_data``; the table's label and score override the stored ones."""
    parsed = J.with_parsed(posts, F.try_parse_json(F.col("raw_data")))
    v = F.col("v")
    return parsed.select(
        "post_id",
        "created_at",
        J.get_string(v, "$.id").alias("id"),
        J.get_string(v, "$.text").alias("text"),
        iso_to_timestamp(J.get_string(v, "$.timestamp")).alias("timestamp"),
        J.get_string(v, "$.meta.subreddit").alias("subreddit"),
        J.get_long(v, "$.engagement.score").alias("engagement_score"),
        J.get_long(v, "$.engagement.num_comments").alias("num_comments"),
        "emotion_label",
        "emotion_score",
        *[J.get_double(v, f"$.emotion_prediction.raw_scores.{e}").alias(e) for e in EMOTIONS],
    )


def read_events(lines: DataFrame) -> DataFrame:
    """Typed events of the non-corrupt lines; blank and malformed lines are left out.

    Count what was left out with ``parse_event_lines(lines).filter("corrupt")``.
    """
    parsed = parse_event_lines(lines, keep_variant=True).filter(~F.col("corrupt"))
    return parsed.select("path", "line_no", parsed_event(F.col("v")).alias("event")).select("path", "line_no", "event.*")
