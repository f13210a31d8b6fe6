"""Dashboard and post-table analytics.

Every figure is a hash aggregate (partial before the shuffle) or a distributed
top-k (``orderBy().limit()`` plans as ``TakeOrderedAndProject``; per-group
``row_number() <= k`` plans a partial ``WindowGroupLimit`` before the shuffle),
so a very large community never has to fit in one task.  Ranks over a global
order are only taken after the result has been cut to ``k`` rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions import jsonfields as J
from moodlake.functions.text import tokens_col
from moodlake.functions.time import iso_to_timestamp, utc_date, utc_hhmm, utc_hour, utc_hour_start
from moodlake.operators.history import top_k_per_group
from moodlake.schemas import COUNTED_EMOTIONS, EMOTIONS


def _rank_small(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``rank`` 1..n to a result already cut to a handful of rows."""
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def emotion_counts(label: Column) -> list[Column]:
    return [F.count_if(label == F.lit(e)).cast("long").alias(e) for e in COUNTED_EMOTIONS]


def raw_subreddit(raw_data: Column) -> Column:
    """``meta.subreddit`` inside the stored event, ``unknown`` when absent."""
    return F.coalesce(J.get_string(F.try_parse_json(raw_data), "$.meta.subreddit"), F.lit("unknown"))


def raw_timestamp(raw_data: Column) -> Column:
    return iso_to_timestamp(J.get_string(F.try_parse_json(raw_data), "$.timestamp"))


# --------------------------------------------------------------------------- slices


def recent_posts(posts: DataFrame, n: int = 500, ascending: bool = False) -> DataFrame:
    """The newest (or oldest) ``n`` posts by ``created_at``, ties by ``post_id``, ranked 1..n."""
    ts = F.col("created_at").asc() if ascending else F.col("created_at").desc()
    top = posts.orderBy(ts, F.col("post_id").asc()).limit(n)
    return _rank_small(top, ts, F.col("post_id").asc())


def post_feed(posts: DataFrame, n: int = 10, ascending: bool = False) -> DataFrame:
    """The ``n`` newest (or oldest) posts as the live feed shows them."""
    top = recent_posts(posts, n, ascending)
    return top.select(
        "rank",
        "post_id",
        raw_subreddit(F.col("raw_data")).alias("subreddit"),
        "emotion_label",
        "text",
        F.coalesce(F.col("engagement_score"), F.lit(0).cast("long")).alias("score"),
        F.coalesce(F.col("num_comments"), F.lit(0).cast("long")).alias("comments"),
        utc_hhmm(raw_timestamp(F.col("raw_data"))).alias("hhmm"),
    )


# --------------------------------------------------------------------------- counts


def emotion_distribution(posts: DataFrame) -> DataFrame:
    """Posts per label, largest first (ties by label); labels without posts do not appear."""
    counts = posts.groupBy("emotion_label").agg(F.count("*").cast("long").alias("posts"))
    return _rank_small(counts, F.col("posts").desc(), F.col("emotion_label").asc()).select(
        "rank", "emotion_label", "posts"
    )


def community_emotions(posts: DataFrame, community: Column | None = None, label: str = "emotion_label") -> DataFrame:
    """Per community: posts and the count of each named emotion (``unknown`` only in the total)."""
    comm = community if community is not None else F.col("subreddit")
    return posts.groupBy(comm.alias("subreddit")).agg(
        F.count("*").cast("long").alias("count"), *emotion_counts(F.col(label))
    )


def headline_stats(posts: DataFrame) -> DataFrame:
    """Total posts, distinct communities and the dominant label (``N/A`` when empty)."""
    communities = posts.select(F.count_distinct("subreddit").cast("long")).scalar()
    per_label = posts.groupBy("emotion_label").agg(F.count("*").alias("n"))
    return per_label.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("total_posts"),
        F.coalesce(communities, F.lit(0)).cast("long").alias("communities"),
        F.coalesce(
            F.min_by("emotion_label", F.struct((-F.col("n")).alias("k"), F.col("emotion_label").alias("l"))),
            F.lit("N/A"),
        ).alias("dominant_emotion"),
    )


def top_communities(posts: DataFrame, k: int = 8) -> DataFrame:
    """The ``k`` communities with most posts; ties to the newer latest post, then by name."""
    stats = posts.groupBy("subreddit").agg(
        F.count("*").cast("long").alias("count"),
        *emotion_counts(F.col("emotion_label")),
        F.max("created_at").alias("_newest"),
    )
    order = [F.col("count").desc(), F.col("_newest").desc(), F.col("subreddit").asc()]
    top = stats.orderBy(*order).limit(k)
    return _rank_small(top, *order).select("rank", "subreddit", "count", *COUNTED_EMOTIONS)


def dashboard_top_communities(posts: DataFrame, n: int = 500, k: int = 8) -> DataFrame:
    """Busiest ``k`` communities among the ``n`` newest posts, with their emotion counts.

    The community comes from the stored event; ties go to the community whose
    first post is nearer the top of the slice.
    """
    ts = F.col("created_at").desc()
    slice_ = posts.orderBy(ts, F.col("post_id").asc()).limit(n)
    ranked = _rank_small(slice_, ts, F.col("post_id").asc()).withColumn("community", raw_subreddit(F.col("raw_data")))
    stats = ranked.groupBy("community").agg(
        F.count("*").cast("long").alias("count"),
        *emotion_counts(F.col("emotion_label")),
        F.min("rank").alias("_first"),
    )
    order = [F.col("count").desc(), F.col("_first").asc()]
    top = stats.orderBy(*order).limit(k)
    return _rank_small(top, *order).select(
        "rank", F.col("community").alias("subreddit"), "count", *COUNTED_EMOTIONS
    )


def dashboard_page(posts: DataFrame, n: int = 500, k: int = 8) -> DataFrame:
    """Every figure of the dashboard, for the newest (``desc``) and for the oldest (``asc``) ``n`` posts.

    Panels are ``headline``, ``emotion`` and ``community``; ties go to the group whose first
    post comes earlier in the slice.
    """
    newest, oldest = (_page(recent_posts(posts, n, ascending), k) for ascending in (False, True))
    return newest.select(F.lit("desc").alias("sort"), "*").unionByName(oldest.select(F.lit("asc").alias("sort"), "*"))


def _page(slice_: DataFrame, k: int) -> DataFrame:
    shown = slice_.select("rank", "emotion_label", raw_subreddit(F.col("raw_data")).alias("community"))
    nothing = [F.lit(None).cast("long").alias(e) for e in COUNTED_EMOTIONS]

    def panel(name: str, group: str, *figures: Column) -> DataFrame:
        groups = shown.groupBy(F.col(group).alias("name")).agg(F.count("*").alias("value"), F.min("rank").alias("_first"), *figures)
        ranked = _rank_small(groups, F.col("value").desc(), F.col("_first"))
        return ranked.select(F.lit(name).alias("panel"), "rank", "name", "value", *(COUNTED_EMOTIONS if figures else nothing))

    emotions = panel("emotion", "emotion_label")
    communities = panel("community", "community", *emotion_counts(F.col("emotion_label"))).filter(F.col("rank") <= k)
    counts = shown.agg(F.count("*").alias("total"), F.count_distinct("community").alias("communities"))
    cards = counts.select(F.stack(F.lit(2), F.lit(1), F.lit("total"), "total", F.lit(2), F.lit("communities"), "communities").alias("rank", "name", "value"))
    first = emotions.agg(F.coalesce(F.min_by("name", "rank"), F.lit("N/A")).alias("name"), F.coalesce(F.min_by("value", "rank"), F.lit(0)).alias("value"))
    headline = cards.unionByName(first.select(F.lit(3).alias("rank"), "name", "value"))
    return emotions.unionByName(communities).unionByName(headline.select(F.lit("headline").alias("panel"), "*", *nothing))


def hourly_emotion_by_community(posts: DataFrame) -> DataFrame:
    """Posts per (lowercased community, UTC hour of arrival, label) and the label's share of that hour."""
    hourly = posts.groupBy(F.lower("subreddit").alias("community"), utc_hour_start(F.col("created_at")).alias("hour"), "emotion_label")
    counts = hourly.agg(F.count("*").alias("posts"))
    return counts.withColumn("share", F.col("posts") / F.sum("posts").over(Window.partitionBy("community", "hour")))


def emotion_keywords(posts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words whose share of a label's posts exceeds their share of all other posts most.

    Words are counted once a post.  Only counts per word and label are compared, so the
    other labels' posts are never gone through again.
    """
    sizes = posts.groupBy("emotion_label").agg(F.count("*").alias("size"))
    sizes = sizes.withColumn("others", F.sum("size").over(Window.partitionBy()) - F.col("size"))  # one row a label
    words = posts.select("emotion_label", F.explode(F.array_distinct(tokens_col(F.lower("text")))).alias("word"))
    counts = words.groupBy("word", "emotion_label").agg(F.count("*").alias("posts"))
    elsewhere = F.sum("posts").over(Window.partitionBy("word")) - F.col("posts")
    shares = counts.withColumn("elsewhere", elsewhere).join(sizes, "emotion_label").select(
        "emotion_label",
        "word",
        "posts",
        (F.col("posts") / F.col("size")).alias("share"),
        F.when(F.col("others") > 0, F.try_divide("elsewhere", "others")).otherwise(0.0).alias("other_share"),
    )
    leading = shares.withColumn("lead", F.round(F.col("share") - F.col("other_share"), 9)).filter("lead > 0")
    top = top_k_per_group(leading, ["emotion_label"], [F.col("lead").desc(), F.col("word")], k)
    return top.select("emotion_label", "rank", "word", "posts", "share", "other_share", "lead")


def top_posts_per_community(posts: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` highest-scoring posts of each community (case variants merged)."""
    scored = posts.filter(F.col("engagement_score").isNotNull()).withColumn("community", F.lower("subreddit"))
    w = Window.partitionBy("community").orderBy(F.col("engagement_score").desc(), F.col("post_id").asc())
    return (
        scored.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= k)
        .select("community", "rank", "post_id", "engagement_score", "emotion_label")
    )


def emotion_trend_daily(posts: DataFrame) -> DataFrame:
    """Posts per (day, label) and the label's share of that day."""
    daily = posts.groupBy(utc_date(F.col("created_at")).alias("day"), "emotion_label").agg(
        F.count("*").cast("long").alias("posts")
    )
    day_total = F.sum("posts").over(Window.partitionBy("day"))
    return daily.withColumn("share", F.col("posts") / day_total)


def emotion_by_hour(posts: DataFrame) -> DataFrame:
    """Posts per emotion label by UTC hour of the stored event time."""
    hour = utc_hour(raw_timestamp(F.col("raw_data")))
    return (
        posts.select(hour.cast("int").alias("hour"), "emotion_label")
        .filter(F.col("hour").isNotNull())
        .groupBy("hour", "emotion_label")
        .agg(F.count("*").cast("long").alias("posts"))
    )


def community_daily_emotions(posts: DataFrame) -> DataFrame:
    """Posts and named-emotion counts per (lowercased community, day)."""
    return posts.groupBy(
        F.lower("subreddit").alias("community"), utc_date(F.col("created_at")).alias("day")
    ).agg(F.count("*").cast("long").alias("count"), *emotion_counts(F.col("emotion_label")))


def label_mismatch(posts: DataFrame) -> DataFrame:
    """Posts whose stored label or score disagrees with the prediction kept in ``raw_data``."""
    v = F.col("v")
    # Extract the raw fields once; the argmax below then reads plain columns.
    extracted = J.with_parsed(posts, F.try_parse_json(F.col("raw_data"))).select(
        "post_id",
        "emotion_label",
        "emotion_score",
        J.get_string(v, "$.emotion_prediction.label").alias("raw_label"),
        J.get_double(v, "$.emotion_prediction.score").alias("raw_score"),
        (J.json_type(v, "$.emotion_prediction.raw_scores") == "object").alias("_has_raw"),
        *[J.get_double(v, f"$.emotion_prediction.raw_scores.{e}").alias(f"_s_{e}") for e in EMOTIONS],
    )
    # First class holding the largest score: array_position returns the earliest match.
    scores = F.array(*[F.col(f"_s_{e}") for e in EMOTIONS])
    classes = F.array(*[F.lit(e) for e in EMOTIONS])
    argmax = F.element_at(classes, F.array_position(scores, F.array_max(scores)).cast("int"))
    with_raw = extracted.select(
        "post_id",
        "emotion_label",
        "emotion_score",
        "raw_label",
        F.when(F.col("_has_raw"), argmax).alias("raw_argmax"),
        "raw_score",
    )
    label_differs = ~F.col("emotion_label").eqNullSafe(F.col("raw_label"))
    argmax_differs = F.col("raw_argmax").isNotNull() & ~F.col("emotion_label").eqNullSafe(F.col("raw_argmax"))
    score_differs = (
        (F.col("emotion_score").isNull() != F.col("raw_score").isNull())
        | F.coalesce(F.abs(F.col("emotion_score") - F.col("raw_score")) > F.lit(1e-9), F.lit(False))
    )
    return with_raw.filter(label_differs | argmax_differs | score_differs).select(
        "post_id", "emotion_label", "raw_label", "raw_argmax", "emotion_score"
    )


def confidence_histogram(posts: DataFrame) -> DataFrame:
    """Posts and mean score per (label, score band of width 0.1); 1.0 falls in band 0.9."""
    band = F.least(F.floor(F.col("emotion_score") * 10), F.lit(9)) / F.lit(10.0)
    return (
        posts.filter(F.col("emotion_score").isNotNull())
        .groupBy("emotion_label", band.cast("double").alias("band"))
        .agg(F.count("*").cast("long").alias("posts"), F.avg("emotion_score").alias("mean_score"))
    )


def raw_score_means_by_community(posts: DataFrame) -> DataFrame:
    """Mean of each stored raw score per community, over posts carrying all six."""
    v = F.col("v")
    scores = [J.get_double(v, f"$.emotion_prediction.raw_scores.{e}").alias(e) for e in EMOTIONS]
    flat = J.with_parsed(posts, F.try_parse_json(F.col("raw_data"))).select("subreddit", *scores)
    complete = F.lit(True)
    for e in EMOTIONS:
        complete = complete & F.col(e).isNotNull()
    return (
        flat.filter(complete)
        .groupBy("subreddit")
        .agg(F.count("*").cast("long").alias("posts"), *[F.avg(e).alias(e) for e in EMOTIONS])
    )


def engagement_by_emotion(posts: DataFrame) -> DataFrame:
    """Posts, mean score, mean comments and total score per emotion label."""
    return posts.groupBy("emotion_label").agg(
        F.count("*").cast("long").alias("posts"),
        F.avg("engagement_score").alias("mean_score"),
        F.avg("num_comments").alias("mean_comments"),
        F.sum("engagement_score").cast("long").alias("total_score"),
    )
