"""Reports over polled submissions (``fetched_posts``) and the watchlist."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlake.functions.time import utc_date
from moodlake.jobs.common import cleaned_arrivals, keyed_arrivals
from moodlake.operators import dedup as D
from moodlake.operators import history as H
from moodlake.operators.ordered import connected_components
from moodlake.session import checkpoint_root
from moodlake.sources.tables import arrivals, read_table


#: What reports that need no post text read of each arrival.
FACTS = ("seq", "ingest_ts", "id", "created_utc", "subreddit", "score", "num_comments")


def _arrivals(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """One row per arrival with only ``columns`` read; copies are identical, so dropping the others first is safe."""
    return arrivals(read_table(spark, root, "fetched_posts").select(*(columns or FACTS)))


def _watchlist(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "watchlist")


def watchlist_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per watched community: rows fetched, distinct posts and the latest arrival."""
    return H.watchlist_coverage(_arrivals(spark, root), _watchlist(spark, root))


def community_share_shift(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Share of newly seen posts per community in the last ``days`` days versus the ``days`` before."""
    polls = read_table(spark, root, "fetched_posts")
    daily = H.first_arrivals(_arrivals(spark, root)).select("community", utc_date(F.col("ingest_ts")).alias("day"), F.lit(1).alias("posts"))
    return H.share_shift(daily, polls.agg(utc_date(F.max("ingest_ts"))).first()[0], days)


def _latest_posts(spark: SparkSession, root: str, cols: list[str]) -> DataFrame:
    return H.latest_per_id(_arrivals(spark, root, *dict.fromkeys((*FACTS, *cols))), cols)


def newest_per_community(spark: SparkSession, root: str) -> DataFrame:
    """Newest posts of each enabled watched community, up to its per-call limit."""
    posts = _latest_posts(spark, root, ["seq", "id", "created_utc", "subreddit"])
    return H.newest_per_community(posts, _watchlist(spark, root))


def search_per_community(spark: SparkSession, root: str) -> DataFrame:
    """Newest posts of each watched community that match its search terms."""
    posts = _latest_posts(spark, root, ["seq", "id", "created_utc", "subreddit", "title", "selftext"])
    return H.newest_per_community(posts, _watchlist(spark, root), use_search=True)


def post_poll_history(spark: SparkSession, root: str) -> DataFrame:
    """Per submission: polls, first and last arrival, score growth, most comments, text versions."""
    return H.post_poll_history(cleaned_arrivals(spark, root))


def edit_history(spark: SparkSession, root: str) -> DataFrame:
    """Submissions whose cleaned text changed between polls."""
    return H.edit_history(cleaned_arrivals(spark, root))


def repost_groups(spark: SparkSession, root: str) -> DataFrame:
    """Texts carried by several ids."""
    return H.repost_groups(keyed_arrivals(spark, root))


def crosspost_community_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of communities sharing content, with the number of shared texts."""
    return H.crosspost_community_pairs(keyed_arrivals(spark, root))


def repost_components(spark: SparkSession, root: str) -> DataFrame:
    """Ids linked through shared content, transitively: component label and size per id."""
    keyed = keyed_arrivals(spark, root)
    ids = keyed.filter(H.non_empty_id()).select(F.concat(F.lit("i:"), "id").alias("node")).distinct()
    labels = connected_components(H.id_hash_edges(keyed))
    # Ids without a hash are components of their own.
    nodes = ids.join(labels, "node", "left").select(
        F.substring("node", 3, 1 << 30).alias("id"), F.coalesce("component", "node").alias("_c")
    )
    # Components are named by their smallest id; hash nodes only link ids.
    smallest = nodes.groupBy("_c").agg(F.min("id").alias("component"), F.count("*").alias("size"))
    return nodes.join(smallest, "_c").select("id", "component", "size")


def duplicate_ratio_by_community(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate verdicts by reason per community (greedy rule, no ledger)."""
    checkpoint_root(spark)
    keyed = keyed_arrivals(spark, root).select("seq", "id_key", "hash", "subreddit").checkpoint()
    per = D.dedup_verdicts(keyed).groupBy(H.community_col().alias("community")).agg(
        F.count("*").alias("rows"),
        F.count_if(F.col("reason") == "id").alias("dup_id"),
        F.count_if(F.col("reason") == "content").alias("dup_content"),
    )
    pct = F.bround(F.lit(100.0) * (F.col("dup_id") + F.col("dup_content")) / F.col("rows"), 2)
    return per.withColumn("dup_pct", pct.cast("double"))


def ingest_lag_by_community(spark: SparkSession, root: str) -> DataFrame:
    """Exact lag from creation to first arrival per community: mean, lower median, max, late."""
    return H.ingest_lag_by_community(H.collection_lags(_arrivals(spark, root)))


def approx_ingest_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 50/90/99th lag percentiles per community from mergeable sketches."""
    return H.approx_lag_quantiles(H.collection_lags(_arrivals(spark, root)))


def approx_distinct_posts_daily(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct submissions per community and day."""
    return H.approx_distinct_posts_daily(_arrivals(spark, root))


def trending_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Top ten hashtags per day by distinct posts."""
    return H.trending_hashtags(cleaned_arrivals(spark, root), 10)


def approx_heavy_hashtags(spark: SparkSession, root: str) -> DataFrame:
    """Hashtags making up at least 1% of all hashtag uses."""
    return H.heavy_hashtags(cleaned_arrivals(spark, root), 0.01)
