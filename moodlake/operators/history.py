"""What the polls saw: coverage, poll history, edits, reposts, lag and hashtags.

Inputs are polled submissions, one row per arrival (``seq``) with the cleaned
text as ``text`` and, where needed, the content ``hash``.  Per-id and per-hash
figures are hash aggregates with ``min_by``/``max_by`` for "first"/"last", so a
submission polled millions of times is combined partially on every map task
and never gathered into one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moodlake.functions.text import WS, hashtags_col
from moodlake.functions.time import utc_date
from moodlake.operators.ordered import exact_quantile_disc



def non_empty_id() -> Column:
    """Rows whose submission id is present and non-empty."""
    return F.col("id").isNotNull() & (F.col("id") != "")


def community_col(subreddit: Column | str = "subreddit") -> Column:
    """Communities compare case-insensitively: the lowercased name."""
    return F.lower(F.col(subreddit) if isinstance(subreddit, str) else subreddit)


def top_k_per_group(df: DataFrame, group: list[str], order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """Keep the first ``k`` rows of each group in ``order`` and number them from 1.

    With a literal ``k`` the planner inserts a partial group limit before the
    shuffle, so every map task sends at most ``k`` rows per group and a huge
    group costs no more than a small one.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w).cast("int")).filter(F.col(rank) <= F.lit(k))


# --------------------------------------------------------------------------- watchlist


def watched_communities(watchlist: DataFrame) -> DataFrame:
    """One row per lowered community name: enabled if any entry is, and its largest limit."""
    return watchlist.groupBy(community_col("community").alias("community")).agg(
        F.bool_or("enabled").alias("enabled"),
        F.max(F.when(F.col("enabled"), F.col("limit_per_call"))).alias("limit"),
    )


def share_shift(daily: DataFrame, end: dt.date, days: int = 7) -> DataFrame:
    """Each community's share of new posts in the ``days`` days up to ``end``, against the ``days`` before.

    ``daily`` has ``community, day, posts``; a community may have several rows a day.
    """
    age = F.datediff(F.lit(end), F.col("day"))

    def part(first: int) -> Column:
        return F.coalesce(F.sum(F.when(age.between(first, first + days - 1), F.col("posts"))), F.lit(0))

    counts = daily.filter(age.between(0, 2 * days - 1)).groupBy("community").agg(part(0).alias("recent"), part(days).alias("prior"))
    everyone = Window.partitionBy()  # one row a community
    shares = [F.coalesce(F.try_divide(c, F.sum(c).over(everyone)), F.lit(0.0)).alias(f"{c}_share") for c in ("recent", "prior")]
    return counts.select("community", "recent", "prior", *shares).withColumn("shift", F.col("recent_share") - F.col("prior_share"))


def watchlist_coverage(arrivals: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Per watched community: fetched rows, distinct ids and the latest arrival."""
    per = arrivals.groupBy(community_col().alias("community")).agg(
        F.count("*").alias("rows"),
        F.count_distinct(F.when(non_empty_id(), F.col("id"))).alias("posts"),
        F.max("ingest_ts").alias("last_seen"),
    )
    watched = watched_communities(watchlist).select("community", "enabled")
    joined = watched.join(per, "community", "left")
    return joined.select(
        "community",
        "enabled",
        F.coalesce("rows", F.lit(0).cast("long")).alias("rows"),
        F.coalesce("posts", F.lit(0).cast("long")).alias("posts"),
        "last_seen",
    )


def latest_per_id(arrivals: DataFrame, cols: list[str]) -> DataFrame:
    """Per non-empty id its row with the largest ``seq``; rows without an id stand alone."""
    keyed = arrivals.filter(non_empty_id())
    latest = keyed.groupBy("id").agg(F.max_by(F.struct("seq", *[c for c in cols if c not in ("id", "seq")]), "seq").alias("_r"))
    latest = latest.select("id", *[F.col(f"_r.{c}").alias(c) for c in cols if c != "id"])
    loose = arrivals.filter(~F.coalesce(non_empty_id(), F.lit(False))).select("id", *[c for c in cols if c != "id"])
    return latest.unionByName(loose)


def search_terms(query: Column) -> Column:
    """The query lowercased and split on whitespace, empty parts dropped."""
    return F.filter(F.split(F.lower(F.coalesce(query, F.lit(""))), f"[{WS}]+"), lambda t: t != F.lit(""))


def newest_per_community(posts: DataFrame, watchlist: DataFrame, use_search: bool = False) -> DataFrame:
    """Newest posts of each enabled watched community, up to its per-call limit.

    ``posts`` has one row per post (``seq, id, created_utc, subreddit`` and,
    with ``use_search``, ``title`` and ``selftext``).  With ``use_search`` an
    entry's query terms must all occur in the post's lowercased title and body;
    a post matches its community when it matches any entry of that name.

    The watchlist is small but unbounded; the join is a plain equi-join that
    adaptive execution turns into a broadcast after measuring it.  Ranking uses
    the largest limit as a literal group limit, then each community's own.
    """
    entries = watchlist.filter("enabled").select(
        community_col("community").alias("community"), "limit_per_call", search_terms(F.col("query")).alias("terms")
    )
    limits = entries.groupBy("community").agg(F.max("limit_per_call").alias("limit"))
    candidates = posts.withColumn("community", community_col())
    if use_search:
        body = F.lower(F.concat(F.col("title"), F.lit(" "), F.coalesce(F.col("selftext"), F.lit(""))))
        matched = candidates.withColumn("_body", body).join(entries.select("community", "terms"), "community")
        matched = matched.filter(F.forall("terms", lambda t: F.col("_body").contains(t)))
        # A post matching several entries of one community counts once.
        candidates = matched.dropDuplicates(["community", "seq"])
    ranked_in = candidates.join(limits, "community")
    max_limit = limits.agg(F.max("limit")).first()[0]
    if max_limit is None:
        return ranked_in.select("community", F.lit(None).cast("int").alias("rank"), "seq", "id", "created_utc").limit(0)
    order = [F.col("created_utc").desc(), F.col("seq").desc()]
    ranked = top_k_per_group(ranked_in, ["community"], order, int(max_limit))
    return ranked.filter(F.col("rank") <= F.col("limit")).select("community", "rank", "seq", "id", "created_utc")


# --------------------------------------------------------------------------- per submission


def post_poll_history(arrivals: DataFrame) -> DataFrame:
    """Per id: polls, first/last arrival, first/last score, most comments and text versions."""
    return (
        arrivals.filter(non_empty_id())
        .groupBy("id")
        .agg(
            F.count("*").alias("polls"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
            F.min_by(F.struct("score"), "seq").getField("score").alias("first_score"),
            F.max_by(F.struct("score"), "seq").getField("score").alias("last_score"),
            F.max("num_comments").alias("max_comments"),
            F.count_distinct("text").alias("versions"),
        )
    )


def edit_history(arrivals: DataFrame) -> DataFrame:
    """Ids seen with at least two distinct texts: versions, first and last text, removal."""
    per = (
        arrivals.filter(non_empty_id())
        .groupBy("id")
        .agg(
            F.count_distinct("text").alias("versions"),
            F.min_by(F.struct("text"), "seq").getField("text").alias("first_text"),
            F.max_by(F.struct("text"), "seq").getField("text").alias("last_text"),
        )
        .filter(F.col("versions") >= 2)
    )
    return per.withColumn("removed", F.coalesce(F.col("last_text").endswith("[removed]"), F.lit(False)))


# --------------------------------------------------------------------------- reposts


def repost_groups(keyed: DataFrame) -> DataFrame:
    """Hashes carried by at least two ids: ids, communities, and the first id and time.

    Distinct counts are taken as distinct pairs then plain counts, and the
    first row as the smallest ``seq`` joined back by ``seq``: every step is a
    hash aggregate or an equi-join, with no row expansion for several
    distinct aggregates and no sort-based aggregation of string structs.
    """
    rows = keyed.filter(F.col("hash").isNotNull() & non_empty_id())
    per_id = rows.groupBy("hash", "id").agg(F.min("seq").alias("_s"))
    per_hash = per_id.groupBy("hash").agg(F.count("*").alias("ids"), F.min("_s").alias("_first_seq")).filter(F.col("ids") >= 2)
    communities = (
        rows.select("hash", community_col().alias("_c"))
        .filter(F.col("_c").isNotNull())
        .distinct()
        .groupBy("hash")
        .agg(F.count("*").alias("communities"))
    )
    firsts = rows.select(F.col("seq").alias("_first_seq"), F.col("id").alias("first_id"), F.col("ingest_ts").alias("first_seen"))
    return (
        per_hash.join(communities, "hash", "left")
        .join(firsts, "_first_seq")
        .select("hash", "ids", F.coalesce("communities", F.lit(0).cast("long")).alias("communities"), "first_id", "first_seen")
    )


#: First communities of a set that one task pairs with the rest.
PAIR_BLOCK = 1000


def crosspost_community_pairs(keyed: DataFrame) -> DataFrame:
    """Per pair of communities (a < b): the number of distinct hashes seen in both.

    Hashes are first grouped by the exact set of communities they appear in,
    so community pairs are produced once per distinct set (weighted by its
    number of hashes) rather than once per hash.  The per-hash set holds
    distinct communities only, so it is bounded by the number of communities
    however many rows carry the hash.  A large set is paired in blocks of
    ``PAIR_BLOCK`` first communities on different tasks, one pair a row.
    """
    pairs_of_hash = (
        keyed.filter(F.col("hash").isNotNull())
        .select("hash", community_col().alias("community"))
        .filter(F.col("community").isNotNull())
        .groupBy("hash")
        .agg(F.array_sort(F.collect_set("community")).alias("set"))
        .filter(F.size("set") >= 2)
    )
    sets = pairs_of_hash.groupBy("set").agg(F.count("*").alias("hashes"))
    starts = F.sequence(F.lit(1), F.size("set"), F.lit(PAIR_BLOCK))
    blocks = sets.select("set", "hashes", F.explode(starts).alias("start")).repartition("set", "start")
    firsts = blocks.select("set", "hashes", F.explode(F.slice("set", F.col("start"), F.lit(PAIR_BLOCK))).alias("community_a"))
    pairs = firsts.select("hashes", "community_a", F.explode("set").alias("community_b")).filter("community_a < community_b")
    return pairs.groupBy("community_a", "community_b").agg(F.sum("hashes").cast("long").alias("shared"))


def id_hash_edges(keyed: DataFrame) -> DataFrame:
    """Edges of the id-hash graph: one per distinct (non-empty id, non-null hash)."""
    return (
        keyed.filter(non_empty_id() & F.col("hash").isNotNull())
        .select(F.concat(F.lit("i:"), "id").alias("src"), F.concat(F.lit("h:"), "hash").alias("dst"))
        .distinct()
    )


# --------------------------------------------------------------------------- lag


def first_arrivals(arrivals: DataFrame) -> DataFrame:
    """Each non-empty id's first arrival (smallest seq): community, created_utc, ingest_ts."""
    first = F.min_by(F.struct("seq", "subreddit", "created_utc", "ingest_ts"), "seq")
    return (
        arrivals.filter(non_empty_id())
        .groupBy("id")
        .agg(first.alias("_f"))
        .select(
            "id",
            F.col("_f.seq").alias("seq"),
            community_col(F.col("_f.subreddit")).alias("community"),
            F.col("_f.created_utc").alias("created_utc"),
            F.col("_f.ingest_ts").alias("ingest_ts"),
        )
    )


def collection_lags(arrivals: DataFrame) -> DataFrame:
    """Seconds from creation to first arrival per id; ids created at epoch 0 left out."""
    first = first_arrivals(arrivals).filter(F.col("created_utc") != 0)
    lag = F.unix_micros(F.col("ingest_ts")).cast("double") / F.lit(1e6) - F.col("created_utc")
    return first.select("id", "community", lag.alias("lag"))


def ingest_lag_by_community(lags: DataFrame, late_after: float = 86400.0) -> DataFrame:
    """Posts, mean, exact lower median, max lag and late posts per community."""
    stats = lags.groupBy("community").agg(
        F.count("*").alias("posts"),
        F.avg("lag").alias("mean_lag"),
        F.max("lag").alias("max_lag"),
        F.count_if(F.col("lag") > F.lit(late_after)).alias("late"),
    )
    median = exact_quantile_disc(lags, "community", "lag", 0.5, "median_lag")
    return stats.join(median, "community", "left").select(
        "community", "posts", "mean_lag", "median_lag", "max_lag", "late"
    )


def approx_lag_quantiles(lags: DataFrame, accuracy: int = 10000) -> DataFrame:
    """50th, 90th and 99th percentile of lag per community from mergeable sketches.

    ``percentile_approx`` returns observed values whose rank error is at most
    ``n / accuracy``; it aggregates partially on every task.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], accuracy)
    return lags.groupBy("community").agg(F.count("*").alias("posts"), q.alias("_q")).select(
        "community", "posts", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")
    )


def approx_distinct_posts_daily(arrivals: DataFrame, log_entries: int = 14) -> DataFrame:
    """Theta-sketch estimate of distinct ids per (day, community); exact below ``2 ** log_entries`` ids."""
    return arrivals.groupBy(utc_date(F.col("ingest_ts")).alias("day"), community_col().alias("community")).agg(
        F.coalesce(F.theta_sketch_estimate(F.theta_sketch_agg(F.when(non_empty_id(), F.col("id")), log_entries)), F.lit(0))
        .cast("double")
        .alias("posts"),
    )


# --------------------------------------------------------------------------- hashtags


def trending_hashtags(arrivals: DataFrame, k: int = 10) -> DataFrame:
    """Per day the ``k`` hashtags used by the most distinct posts (ties by tag)."""
    tags = arrivals.filter(non_empty_id()).select(
        utc_date(F.col("ingest_ts")).alias("day"), "id", F.explode(F.array_distinct(hashtags_col(F.col("text")))).alias("hashtag")
    )
    counts = tags.groupBy("day", "hashtag").agg(F.count_distinct("id").alias("posts"))
    ranked = top_k_per_group(counts, ["day"], [F.col("posts").desc(), F.col("hashtag").asc()], k)
    return ranked.select("day", "rank", "hashtag", "posts")


def heavy_hashtags(arrivals: DataFrame, support: float = 0.01) -> DataFrame:
    """Hashtags making up at least ``support`` of all (post, tag) occurrences.

    Counts are exact: a partial hash aggregate per tag costs one shuffle of
    per-task tag counts, which is what a mergeable heavy-hitter sketch would
    ship as well, and its error bound is zero.
    """
    occ = arrivals.select(F.explode(F.array_distinct(hashtags_col(F.col("text")))).alias("hashtag"))
    counts = occ.groupBy("hashtag").agg(F.count("*").alias("n"))
    # The threshold needs the total: one number, computed as a global aggregate.
    total = counts.agg(F.sum("n")).first()[0] or 0
    return counts.filter(F.col("n") >= F.lit(support * total)).select(
        "hashtag", F.col("n").cast("double").alias("count")
    )
