"""The dedup ledger: one Parquet folder per batch, each written as a whole."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodlake.schemas import LEDGER
from moodlake.sources.tables import finished_slices


def write_batch(batch: DataFrame, root: str, batch_id: int) -> None:
    """Record the keys of one batch; a repeated attempt replaces the batch, others stay."""
    batch.select("kind", "key").write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """All keys of the batches that were written to their end (no rows when there are none)."""
    folders = [f"{root}/batch_id={n}" for n in finished_slices(spark, root, "batch_id")]
    if not folders:
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).option("basePath", root).parquet(*folders)
