"""Dashboard and post-table reports over the stored post table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.operators import analytics as A
from moodlake.operators.events import from_post_rows
from moodlake.session import work_dir
from moodlake.sources.tables import read_table


def _posts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "posts")


def recent_posts(spark: SparkSession, root: str) -> DataFrame:
    """The newest 500 posts: the slice the dashboard figures describe."""
    return A.recent_posts(_posts(spark, root), 500).select("rank", "post_id", "created_at")


def oldest_posts(spark: SparkSession, root: str) -> DataFrame:
    """The oldest 500 posts: the slice when the dashboard's sort is flipped."""
    return A.recent_posts(_posts(spark, root), 500, ascending=True).select("rank", "post_id", "created_at")


def post_feed(spark: SparkSession, root: str) -> DataFrame:
    """The ten newest posts as the live feed shows them."""
    return A.post_feed(_posts(spark, root), 10)


def emotion_distribution(spark: SparkSession, root: str) -> DataFrame:
    return A.emotion_distribution(_posts(spark, root))


def community_emotions(spark: SparkSession, root: str) -> DataFrame:
    return A.community_emotions(_posts(spark, root))


def headline_stats(spark: SparkSession, root: str) -> DataFrame:
    return A.headline_stats(_posts(spark, root))


def top_communities(spark: SparkSession, root: str) -> DataFrame:
    return A.top_communities(_posts(spark, root), 8)


def dashboard_top_communities(spark: SparkSession, root: str) -> DataFrame:
    """Busiest eight communities among the newest 500 posts and how they feel."""
    return A.dashboard_top_communities(_posts(spark, root), 500, 8)


def dashboard_page(spark: SparkSession, root: str) -> DataFrame:
    """All figures of the dashboard for both sort orders; the feed of each is written beside them."""
    posts, out = _posts(spark, root), work_dir(spark, "dashboard-page")
    for sort, ascending in (("desc", False), ("asc", True)):
        A.post_feed(posts, 10, ascending).write.parquet(f"{out}/feed/sort={sort}")
    return A.dashboard_page(posts)


def hourly_emotion_by_community(spark: SparkSession, root: str) -> DataFrame:
    """The emotion mix of each community's posts, hour by hour."""
    return A.hourly_emotion_by_community(_posts(spark, root))


def emotion_keywords(spark: SparkSession, root: str) -> DataFrame:
    """The twenty words that set each emotion's posts apart from all others."""
    return A.emotion_keywords(_posts(spark, root))


def top_posts_per_community(spark: SparkSession, root: str) -> DataFrame:
    return A.top_posts_per_community(_posts(spark, root), 3)


def emotion_trend_daily(spark: SparkSession, root: str) -> DataFrame:
    return A.emotion_trend_daily(_posts(spark, root))


def emotion_by_hour(spark: SparkSession, root: str) -> DataFrame:
    return A.emotion_by_hour(_posts(spark, root))


def community_daily_emotions(spark: SparkSession, root: str) -> DataFrame:
    return A.community_daily_emotions(_posts(spark, root))


def label_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return A.label_mismatch(_posts(spark, root))


def confidence_histogram(spark: SparkSession, root: str) -> DataFrame:
    return A.confidence_histogram(_posts(spark, root))


def raw_score_means_by_community(spark: SparkSession, root: str) -> DataFrame:
    return A.raw_score_means_by_community(_posts(spark, root))


def engagement_by_emotion(spark: SparkSession, root: str) -> DataFrame:
    return A.engagement_by_emotion(_posts(spark, root))


def rebuild_events_from_posts(spark: SparkSession, root: str) -> DataFrame:
    """Events rebuilt from ``raw_data`` with the table's label and score."""
    return from_post_rows(_posts(spark, root))
