"""Session helpers: a tuned builder and the shared working folder.

Jobs that materialise intermediate results (dedup rounds, graph iterations) or
write outputs (lake, ledger, post-table snapshots) put them under the folder the
cluster names in ``spark.checkpoint.dir``.  That folder must be shared storage
on a real cluster; it is read from the session, never invented here.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

SCALE_CONF = {
    # Runtime re-planning: coalesce small shuffle partitions, split skewed ones.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Lake lines may repeat a key; its last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app_name: str = "moodlake", **conf: str) -> SparkSession:
    """Return a session configured for these jobs; extra ``conf`` wins over the defaults."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**SCALE_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session; raises when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    sc_dir = spark.sparkContext.getCheckpointDir()
    if not root and sc_dir:
        # The context appends a random child folder; its parent is the configured root.
        root = sc_dir.rsplit("/", 1)[0]
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage before running jobs"
        )
    if not sc_dir:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/moodlake/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffle_files_freed(spark: SparkSession) -> Iterator[None]:
    """Queries that run in this block delete their shuffle files when they end.

    Otherwise the files stay until the driver collects its garbage.  For chains of
    checkpoints, so that disks hold one link's files at a time; a DataFrame that
    runs twice in the block computes its shuffles again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def arrow_batches_at_most(spark: SparkSession, most: int) -> Iterator[None]:
    """Queries that run in this block hand rows to Python in batches of about ``most`` bytes; a larger row is a batch of its own.

    Spark's default of 64 MB is held several times over by each task, in the executor and in its Python worker.
    """
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, str(most))
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffle_partitions_at_most(spark: SparkSession, most: int) -> Iterator[None]:
    """Streams that start in this block shuffle into ``most`` partitions at most, as long as they run."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)
