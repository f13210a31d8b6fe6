"""Explicit schemas of the data model; nothing is inferred at run time."""

from pyspark.sql import types as T

#: The six classes a scorer returns, in the order used to break ties.
EMOTIONS = ["sadness", "joy", "love", "anger", "fear", "unknown"]

#: The five named emotions the dashboard counts per community, in display order.
COUNTED_EMOTIONS = ["joy", "anger", "sadness", "fear", "love"]

RAW_SCORES = T.StructType([T.StructField(e, T.DoubleType()) for e in EMOTIONS])

PREDICTION = T.StructType(
    [
        T.StructField("label", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("raw_scores", RAW_SCORES),
        T.StructField("error", T.StringType()),
    ]
)

ENGAGEMENT = T.StructType(
    [
        T.StructField("score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("likes", T.LongType()),
        T.StructField("replies", T.LongType()),
        T.StructField("shares", T.LongType()),
    ]
)

META = T.StructType(
    [
        T.StructField("subreddit", T.StringType()),
        T.StructField("query", T.StringType()),
        T.StructField("submission_id", T.StringType()),
    ]
)

EVENT_FIELDS = [
    T.StructField("id", T.StringType()),
    T.StructField("text", T.StringType()),
    T.StructField("raw_text", T.StringType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("platform", T.StringType()),
    T.StructField("author", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("engagement", ENGAGEMENT),
    T.StructField("meta", META),
    T.StructField("emotion_prediction", PREDICTION),
]

EVENT = T.StructType(EVENT_FIELDS)

POST_ROW = T.StructType(
    [
        T.StructField("post_id", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("subreddit", T.StringType()),
        T.StructField("emotion_label", T.StringType()),
        T.StructField("emotion_score", T.DoubleType()),
        T.StructField("engagement_score", T.LongType()),
        T.StructField("num_comments", T.LongType()),
        T.StructField("raw_data", T.StringType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

POST_COLUMNS = [f.name for f in POST_ROW.fields]

LEDGER = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("batch_id", T.LongType()),
    ]
)

