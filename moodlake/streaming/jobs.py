"""Structured Streaming versions of the ingest, dedup and monitoring jobs.

Every stream here runs a ``foreachBatch`` handler whose writes are keyed by
the micro-batch id: each output is a Parquet table partitioned by ``batch``
and written with dynamic partition overwrite.  A batch replayed after a
failure therefore replaces what its first attempt wrote, and the source
offsets in the checkpoint folder make a restarted query resume where it
stopped.  State that must never expire (dedup keys, first arrivals) lives in
ledgers of the same shape; a batch reads only partitions of earlier batches,
so its own partial writes never influence it.

Sources must deliver polled submissions in ``seq`` order (each new file holds
later arrivals than the files before it) and keep the copies of one arrival
in one file, as the collector does.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from moodlake.functions import jsonfields as J
from moodlake.functions.text import clean_text_col, post_text_col, strip_ws_col
from moodlake.functions.time import utc_date, utc_hour_start
from moodlake.operators import analytics as A
from moodlake.operators import dedup as D
from moodlake.operators import events as E
from moodlake.operators.backfill import UPDATE_COLUMNS, upsert
from moodlake.operators.history import community_col, non_empty_id, share_shift
from moodlake.plans import ingest as P
from moodlake.session import shuffle_partitions_at_most
from moodlake.sources.lake import JSON_WRITE_OPTIONS, event_columns, number_file_lines, with_folders
from moodlake.sources.tables import arrivals, folder_exists
from moodlake.sources.topic import TopicConfig, deliver

log = logging.getLogger("moodlake.streaming")

BATCH = "batch"


# --------------------------------------------------------------------------- batch-keyed storage


def write_batch(df: DataFrame, root: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write ``df`` as the ``batch=batch_id`` slice of table ``root``, replacing a previous attempt."""
    (
        df.withColumn(BATCH, F.lit(batch_id).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(partition_by or []), BATCH)
        .parquet(root)
    )


def read_batches(spark: SparkSession, root: str, schema: str, before: int | None = None, within: list[str] | None = None) -> DataFrame:
    """Rows of a batch-keyed table, optionally only of batches before ``before``.

    With ``within``, only these folders under ``root`` are listed and read.
    """
    full = f"{schema}, {BATCH} bigint"
    folders = [root] if within is None else [f"{root}/{name}" for name in within]
    written = [folder for folder in folders if folder_exists(spark, folder)]
    if not written:
        return spark.createDataFrame([], full)
    df = spark.read.schema(full).option("basePath", root).parquet(*written)
    return df if before is None else df.filter(F.col(BATCH) < before)


@dataclass(frozen=True)
class StreamPaths:
    """Folders of one streaming job: its checkpoint and its outputs."""

    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"

    def table(self, name: str) -> str:
        return f"{self.root}/{name}"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _exists(spark: SparkSession, path: str) -> bool:
    hpath, fs = _hadoop_path(spark, path)
    return bool(fs.exists(hpath))


def batch_base(spark: SparkSession, paths: StreamPaths) -> int:
    """The number added to micro-batch ids so batch partitions never collide.

    Micro-batch ids restart at 0 with a new checkpoint folder.  When a query
    starts without a checkpoint, numbering continues after the largest batch
    already written under its folder; the base is stored beside the checkpoint
    and reused on every restart.
    """
    base_file = paths.table("_batch_base")
    if _exists(spark, paths.checkpoint) and _exists(spark, base_file):
        return int(spark.read.parquet(base_file).first()["base"])
    top = -1
    root, fs = _hadoop_path(spark, paths.root)
    if fs.exists(root):
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not status.isDirectory() or name.startswith("_"):
                continue
            written = spark.read.parquet(status.getPath().toString()) if name != "lake" else None
            if written is not None and BATCH in written.columns:
                found = written.agg(F.max(BATCH)).first()[0]
                top = max(top, -1 if found is None else int(found))
    base = top + 1
    spark.createDataFrame([(base,)], "base bigint").write.mode("overwrite").parquet(base_file)
    return base


def _start(
    stream: DataFrame, handler: Callable[[DataFrame, int], None], paths: StreamPaths, available_now: bool, output: str = "append"
) -> StreamingQuery:
    base = batch_base(stream.sparkSession, paths)

    def numbered(batch: DataFrame, micro_batch_id: int) -> None:
        handler(batch, base + micro_batch_id)

    writer = stream.writeStream.outputMode(output).foreachBatch(numbered).option("checkpointLocation", paths.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def new_arrivals(batch: DataFrame, paths: StreamPaths, batch_id: int) -> DataFrame:
    """The batch's rows, one per ``seq``, without those that an earlier batch held.

    Records the batch's ``seq`` values in ``arrived``.  As arrivals come in
    order, the range filter lets the scan skip almost all earlier values.
    """
    spark = batch.sparkSession
    low, high = batch.agg(F.min("seq"), F.max("seq")).first()
    earlier = read_batches(spark, paths.table("arrived"), "seq bigint", before=batch_id)
    held = earlier.filter(F.col("seq").between(low, high)).select("seq")

    def fresh(rows: DataFrame) -> DataFrame:
        return arrivals(rows).join(held, "seq", "left_anti")

    write_batch(fresh(batch.select("seq")), paths.table("arrived"), batch_id)  # shuffles numbers, not texts
    return fresh(batch)


LEDGER_SCHEMA = "kind string, key string"


def _prior_ledger(spark: SparkSession, paths: StreamPaths, seed: DataFrame | None, batch_id: int) -> DataFrame:
    earlier = read_batches(spark, paths.table("ledger"), LEDGER_SCHEMA, before=batch_id).select("kind", "key")
    return earlier if seed is None else earlier.unionByName(seed.select("kind", "key"))


# --------------------------------------------------------------------------- ingest


def start_ingest(
    submissions: DataFrame,
    watchlist: DataFrame,
    paths: StreamPaths,
    sink: str = "lake",
    seed_ledger: DataFrame | None = None,
    host: str = "spark-stream",
    available_now: bool = True,
    on_batch: Callable[[SparkSession, int], None] | None = None,
) -> StreamingQuery:
    """Stream polled submissions through the ingest chain into the lake or the post table.

    ``sink='lake'`` appends events under ``lake/year=/month=/day=/batch=`` and a
    ``filed`` report; ``sink='table'`` records the batch's post rows in
    ``updates`` (the post table is ``posts`` merged with them, see
    :func:`current_posts`) and rejects in ``rejects``.  Both record the kept
    keys in ``ledger``, outcomes in ``outcomes`` and log a metrics line.
    """
    if sink not in ("lake", "table"):
        raise ValueError(f"sink must be 'lake' or 'table', not {sink!r}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        subs = new_arrivals(batch, paths, batch_id)
        result = P.ingest(subs, watchlist, _prior_ledger(spark, paths, seed_ledger, batch_id))
        write_batch(P.ledger_batch(result, batch_id).select("kind", "key"), paths.table("ledger"), batch_id)
        write_batch(P.outcomes(result, host, batch_id), paths.table("outcomes"), batch_id)
        kept = result.kept.checkpoint()
        if sink == "lake":
            events = kept.withColumn(BATCH, F.lit(batch_id).cast("long"))
            write_events_batch(events, paths.table("lake"), batch_id)
            write_batch(P.lake_rows(kept), paths.table("filed"), batch_id)
        else:
            rows = P.post_rows(kept)
            write_batch(rows.filter("ok").drop("ok", "reason"), paths.table("updates"), batch_id)
            write_batch(rows.filter("not ok").select("seq", "reason", "raw_data"), paths.table("rejects"), batch_id)
        summary = P.metrics_summary(read_batches(spark, paths.table("outcomes"), OUTCOME_SCHEMA)).first()
        log.info("batch %d %s", batch_id, P.summary_line(summary))
        if on_batch is not None:
            on_batch(spark, batch_id)

    return _start(submissions, handle, paths, available_now)


OUTCOME_SCHEMA = "seq bigint, ingest_ts timestamp, host string, status string, batch_id bigint"


def write_events_batch(events: DataFrame, root: str, batch_id: int) -> None:
    """Lake files of one micro-batch under its arrival-day folders, replacing a previous attempt."""
    filed = with_folders(events, "date")
    writer = (
        filed.select(*event_columns(filed), "year", "month", "day", BATCH)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("year", "month", "day", BATCH)
    )
    for k, v in JSON_WRITE_OPTIONS.items():
        writer = writer.option(k, v)
    writer.json(root)


FILED_SCHEMA = "seq bigint, id string, text string, subreddit string, emotion_label string, emotion_score double, year int, month int, day int"
UPDATE_SCHEMA = (
    "seq bigint, ingest_ts timestamp, post_id string, text string, subreddit string, emotion_label string, "
    "emotion_score double, engagement_score bigint, num_comments bigint, raw_data string"
)


def filed_rows(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Every row the lake stream filed, across all batches."""
    return read_batches(spark, paths.table("filed"), FILED_SCHEMA).drop(BATCH)


def current_posts(
    spark: SparkSession,
    paths: StreamPaths,
    posts: DataFrame,
    upto: int | None = None,
    columns: list[str] = UPDATE_COLUMNS,
    ids: DataFrame | None = None,
) -> DataFrame:
    """The post table as it stands: ``posts`` merged with the stream's updates (merge on read).

    Updates are applied in arrival order; new ids take their arrival time as
    ``created_at``.  A compaction is simply writing this result as the next
    base table.  ``columns`` and ``ids`` (a few rows with ``post_id``) limit what is read.
    """
    updates = read_batches(spark, paths.table("updates"), UPDATE_SCHEMA)
    if upto is not None:
        updates = updates.filter(F.col(BATCH) <= upto)
    ups = updates.withColumn("created_at", F.col("ingest_ts")).drop("ingest_ts", BATCH)
    if ids is not None:
        posts, ups = (df.join(F.broadcast(ids), "post_id", "left_semi") for df in (posts, ups))
    return upsert(posts, ups, order=["seq"], columns=columns)


def dashboard_refresher(paths: StreamPaths, posts: DataFrame) -> Callable[[SparkSession, int], None]:
    """After each batch, rewrite the dashboard tables from the post table as it stands.

    Counts need two short columns of every post; texts and events are read for the newest posts only.
    """

    def refresh(spark: SparkSession, batch_id: int) -> None:
        table = current_posts(spark, paths, posts, batch_id, ["subreddit", "emotion_label"]).persist()
        try:
            ids = A.recent_posts(table, 500).select("post_id").checkpoint()
            newest = current_posts(spark, paths, posts, batch_id, ids=ids).checkpoint()
            figures = {
                "top_communities": A.dashboard_top_communities(newest, 500, 8),
                "emotion_distribution": A.emotion_distribution(table),
                "headline": A.headline_stats(table),
                "feed": A.post_feed(newest, 10),
            }
            for name, df in figures.items():
                df.write.mode("overwrite").parquet(paths.table(f"dashboard/{name}"))
        finally:
            table.unpersist()

    return refresh


# --------------------------------------------------------------------------- dedup


def start_dedup(submissions: DataFrame, paths: StreamPaths, seed_ledger: DataFrame | None = None, available_now: bool = True) -> StreamingQuery:
    """Greedy id-or-content dedup of a submission stream with a ledger that never expires."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        subs = arrivals(batch)
        text = clean_text_col(post_text_col(F.col("title"), F.col("selftext")))
        keyed = D.with_keys(subs.select("seq", "id", text.alias("text"))).select("seq", "id_key", "hash").checkpoint()
        verdicts = D.dedup_verdicts(keyed, _prior_ledger(spark, paths, seed_ledger, batch_id)).checkpoint()
        write_batch(D.kept_keys(verdicts.filter("kept")), paths.table("ledger"), batch_id)
        write_batch(verdicts.select("seq", "kept", "reason"), paths.table("verdicts"), batch_id)

    return _start(submissions, handle, paths, available_now)


def dedup_results(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """One verdict per seq: the one from the first batch that saw it."""
    v = read_batches(spark, paths.table("verdicts"), "seq bigint, kept boolean, reason string")
    first = F.min_by(F.struct("kept", "reason"), BATCH)
    return v.groupBy("seq").agg(first.alias("_v")).select("seq", "_v.kept", "_v.reason")


# --------------------------------------------------------------------------- volume and lateness


def start_hourly_volume(submissions: DataFrame, paths: StreamPaths, available_now: bool = True, delay: str = "0 seconds") -> StreamingQuery:
    """Arrivals per (UTC hour, community) and that hour's distinct post ids.

    An hour is complete when an arrival ``delay`` or more past its end has come;
    its rows then go to ``complete``, once.  Arrivals that come later still count
    in :func:`hourly_volume`.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        subs = new_arrivals(batch, paths, batch_id).select(
            utc_hour_start(F.col("ingest_ts")).alias("window_start"), community_col().alias("community"), "id", "seq", "ingest_ts"
        )
        counts = subs.groupBy("window_start", "community").agg(F.count("*").alias("rows"))
        write_batch(counts, paths.table("rows"), batch_id)
        ids = subs.filter(non_empty_id()).select("window_start", "community", "id").distinct()
        write_batch(ids, paths.table("ids"), batch_id)

        latest = subs.agg(F.unix_micros(F.max("ingest_ts"))).first()[0]
        then = read_batches(spark, paths.table("clock"), "latest bigint", before=batch_id).agg(F.max("latest")).first()[0]
        now = max((t for t in (latest, then) if t is not None), default=None)
        if now is not None:
            write_batch(spark.createDataFrame([(now,)], "latest bigint"), paths.table("clock"), batch_id)
            due = F.unix_micros(F.col("window_start") + F.expr(f"INTERVAL 1 HOUR + INTERVAL {delay}"))
            over = (due <= now) if then is None else (due > then) & (due <= now)
            write_batch(hourly_volume(spark, paths, upto=batch_id).filter(over), paths.table("complete"), batch_id)

    return _start(submissions, handle, paths, available_now)


VOLUME_SCHEMA = "window_start timestamp, community string, rows bigint, posts bigint"


def complete_hours(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """The hours reported so far, each as it stood when it was complete."""
    return read_batches(spark, paths.table("complete"), VOLUME_SCHEMA).drop(BATCH)


def hourly_volume(spark: SparkSession, paths: StreamPaths, upto: int | None = None) -> DataFrame:
    """All hours as they stand after batch ``upto`` or the last one, those still open included."""
    before = None if upto is None else upto + 1
    rows = read_batches(spark, paths.table("rows"), "window_start timestamp, community string, rows bigint", before)
    ids = read_batches(spark, paths.table("ids"), "window_start timestamp, community string, id string", before)
    # One aggregate over both: a join would broadcast every hour of every community. Ids without a time belong to no hour.
    both = rows.unionByName(ids.filter("window_start IS NOT NULL"), allowMissingColumns=True)
    return both.groupBy("window_start", "community").agg(F.sum("rows").cast("long").alias("rows"), F.count_distinct("id").alias("posts"))


FIRST_SCHEMA = "id string, seq bigint, ingest_ts timestamp, community string, lag double"


def start_late_posts(submissions: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Per batch: first arrivals of ids never seen in earlier batches, with their lag."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        subs = arrivals(batch).filter(non_empty_id())
        first = subs.groupBy("id").agg(F.min_by(F.struct("seq", "ingest_ts", "subreddit", "created_utc"), "seq").alias("f"))
        seen = read_batches(spark, paths.table("first"), FIRST_SCHEMA, before=batch_id).select("id")
        new = first.join(seen, "id", "left_anti").select(
            "id",
            F.col("f.seq").alias("seq"),
            F.col("f.ingest_ts").alias("ingest_ts"),
            community_col(F.col("f.subreddit")).alias("community"),
            (F.unix_micros(F.col("f.ingest_ts")).cast("double") / F.lit(1e6) - F.col("f.created_utc")).alias("lag"),
        )
        write_batch(new, paths.table("first"), batch_id)

    return _start(submissions, handle, paths, available_now)


def late_posts(spark: SparkSession, paths: StreamPaths, late_after: float = 86400.0) -> DataFrame:
    first = read_batches(spark, paths.table("first"), FIRST_SCHEMA)
    return first.groupBy(utc_date(F.col("ingest_ts")).alias("day"), "community").agg(
        F.count("*").alias("posts"),
        F.count_if(F.col("lag") > F.lit(late_after)).alias("late"),
        F.count_if(F.col("lag") < 0).alias("negative"),
    )


# --------------------------------------------------------------------------- trending communities


#: Tasks over stored state each report on all its partitions, so what they send to the driver grows with the square of this.
STATE_PARTITIONS = 200


def start_share_shift(submissions: DataFrame, paths: StreamPaths, days: int = 7, available_now: bool = True) -> StreamingQuery:
    """Keep ``shift`` current: each community's share of new posts in the last ``days`` days and in those before.

    Spark's state store holds the first arrival of every id, for ever, and hands each
    batch only the ids that it touched.  As arrivals come in order, an id is new if its first
    arrival lies behind all earlier batches; rows delivered again change nothing.  New
    posts are filed by day, and the shares are taken from the days they need.

    The state keeps the number of partitions it starts with: the session's shuffle
    partitions, ``STATE_PARTITIONS`` at most.
    """
    first = F.min(F.struct("seq", utc_date(F.col("ingest_ts")).alias("day"), community_col().alias("community")))
    ids = submissions.groupBy(F.when(non_empty_id(), F.col("id")).alias("id"))
    state = ids.agg(first.alias("first"), F.max("seq").alias("seq"), F.max("ingest_ts").alias("latest"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        touched = batch.checkpoint()
        clock = read_batches(spark, paths.table("reached"), "seq bigint, day date", before=batch_id).agg(F.max("seq"), F.max("day")).first()
        now = touched.agg(F.max("seq"), utc_date(F.max("latest"))).first()
        seq, end = (max((x for x in pair if x is not None), default=None) for pair in zip(clock, now))
        if seq is None:
            return
        new = touched.filter("id IS NOT NULL").select("first.*")
        new = new if clock[0] is None else new.filter(F.col("seq") > clock[0])
        counts = new.groupBy("community", "day").agg(F.count("*").alias("posts"))
        write_batch(counts.repartition("day"), paths.table("new"), batch_id, ["day"])  # one file a day
        write_batch(spark.createDataFrame([(seq, end)], "seq bigint, day date"), paths.table("reached"), batch_id)
        needed = [] if end is None else [f"day={end - dt.timedelta(days=age)}" for age in range(2 * days)]
        daily = read_batches(spark, paths.table("new"), "community string, posts bigint, day date", batch_id + 1, needed)
        share_shift(daily, end, days).write.mode("overwrite").parquet(paths.table("shift"))

    with shuffle_partitions_at_most(submissions.sparkSession, STATE_PARTITIONS):
        return _start(state, handle, paths, available_now, output="update")


# --------------------------------------------------------------------------- lake files


def lake_file_stream(spark: SparkSession, lake_root: str, max_files: int | None = None) -> DataFrame:
    """New lake files as they land, one row per line with its file path and scan position."""
    reader = spark.readStream.option("recursiveFileLookup", "true").option("lineSep", "\n")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.text(lake_root).select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.col("value").alias("line"),
    )


def number_lines(batch: DataFrame, relative_to: str | None = None) -> DataFrame:
    """A micro-batch's lines, or what was parsed from them, with ``path`` and ``line_no``; whole files arrive in one batch.

    The batch is materialised first so that the scan positions the numbering
    relies on are taken once.  With ``relative_to`` the path is given
    relative to that folder.
    """
    positioned = batch.select("*", F.monotonically_increasing_id().alias("_pos")).checkpoint()
    numbered = number_file_lines(positioned)
    if relative_to:
        root = relative_to.strip("/")
        numbered = numbered.withColumn("path", F.regexp_extract("path", _regex_quote(root) + "/(.*)$", 1))
    return numbered


def _regex_quote(text: str) -> str:
    return "".join(c if c.isalnum() or c in "/_-" else "\\" + c for c in text)


def start_event_stream(lines: DataFrame, paths: StreamPaths, relative_to: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Parse lake lines as files land; parsed rows are written per batch.

    Lines are parsed where they are scanned: numbering them shuffles them by file, which
    would leave the parsing to a few tasks.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        fields = ["corrupt", "id", "text", "timestamp", "platform", "subreddit", "emotion_label", "emotion_score"]
        parsed = E.parse_event_lines(batch).select("path", "_block", *fields)
        write_batch(number_lines(parsed, relative_to), paths.table("events"), batch_id)

    return _start(lines, handle, paths, available_now)


STREAM_EVENT_SCHEMA = (
    "path string, line_no bigint, corrupt boolean, id string, text string, timestamp timestamp, platform string, "
    "subreddit string, emotion_label string, emotion_score double"
)


def streamed_events(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.table("events"), STREAM_EVENT_SCHEMA).drop(BATCH)


def relay_messages(lines: DataFrame) -> DataFrame:
    """Keyed messages of lake lines: stripped object lines, keyed by their string id."""
    stripped = lines.select(strip_ws_col(F.col("line")).alias("s"))
    objects = J.with_parsed(stripped, J.parse_variant(F.col("s"))).filter(J.is_object(F.col("v")))
    key = F.encode(F.coalesce(J.get_string(F.col("v"), "$.id"), F.lit("")), "UTF-8")
    return objects.select(key.alias("key"), F.encode(F.col("s"), "UTF-8").alias("value"))


def start_relay(lines: DataFrame, paths: StreamPaths, topic: TopicConfig | None = None, available_now: bool = True) -> StreamingQuery:
    """Relay every lake line to a topic as a keyed message, each file once across restarts.

    With a Kafka topic a replayed batch may resend its messages (Kafka's sink
    is at-least-once); the folder topic replaces the batch's slice instead.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        messages = relay_messages(batch)
        if topic is not None and topic.servers:
            deliver(messages, topic)
        else:
            write_batch(messages, paths.table("topic"), batch_id)

    return _start(lines, handle, paths, available_now)


def relayed(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_batches(spark, paths.table("topic"), "key binary, value binary").drop(BATCH)


# --------------------------------------------------------------------------- metrics


def start_metrics(outcomes: DataFrame, paths: StreamPaths, available_now: bool = True) -> StreamingQuery:
    """Per micro-batch partial counts per (host, collector batch); logs cumulative totals."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = new_arrivals(batch, paths, batch_id)
        part = rows.groupBy("host", F.col("batch_id").alias("run_batch")).agg(
            F.count("*").alias("processed"),
            F.count_if(F.col("status") == "duplicate").alias("deduplicated"),
            F.count_if(F.col("status") == "error").alias("errors"),
            F.min("ingest_ts").alias("first_ts"),
        )
        write_batch(part, paths.table("partials"), batch_id)
        for row in stream_metrics(spark, paths).groupBy("host").agg(
            F.max_by(F.struct("events_processed", "events_deduplicated", "errors", "dedup_ratio_pct"), "batch_id").alias("m")
        ).collect():
            log.info("host %s [METRICS] Processed: %d | Deduped: %d (%s%%) | Errors: %d", row["host"], *row["m"])

    return _start(outcomes, handle, paths, available_now)


PARTIAL_SCHEMA = "host string, run_batch bigint, processed bigint, deduplicated bigint, errors bigint, first_ts timestamp"


def stream_metrics(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """Cumulative totals per host after each collector batch, in order of the batch's first arrival."""
    parts = read_batches(spark, paths.table("partials"), PARTIAL_SCHEMA)
    per = parts.groupBy("host", "run_batch").agg(
        F.sum("processed").alias("p"), F.sum("deduplicated").alias("d"), F.sum("errors").alias("e"), F.min("first_ts").alias("t")
    )
    w = Window.partitionBy("host").orderBy("t", "run_batch").rowsBetween(Window.unboundedPreceding, 0)
    cum = per.select(
        "host",
        F.col("run_batch").alias("batch_id"),
        F.sum("p").over(w).cast("long").alias("events_processed"),
        F.sum("d").over(w).cast("long").alias("events_deduplicated"),
        F.sum("e").over(w).cast("long").alias("errors"),
    )
    pct = F.when(F.col("events_processed") > 0, F.bround(F.lit(100.0) * F.col("events_deduplicated") / F.col("events_processed"), 2)).otherwise(0.0)
    return cum.withColumn("dedup_ratio_pct", pct)

