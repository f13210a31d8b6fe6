"""Delivering keyed messages to a topic.

With bootstrap servers configured, messages go to Kafka through Spark's Kafka
sink (the ``spark-sql-kafka`` package must be on the cluster's classpath) with
the configured acknowledgements.  Without servers, the topic is a folder of
Parquet files with the same ``key``/``value`` columns, which is what tests and
offline runs use.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame


@dataclass(frozen=True)
class TopicConfig:
    topic: str
    servers: str | None = None
    acks: str = "all"
    folder: str | None = None


def deliver(messages: DataFrame, cfg: TopicConfig, run: int | None = None) -> None:
    """Send ``key``/``value`` messages to the configured topic.

    In a folder, the messages of a numbered ``run`` replace those of an earlier attempt;
    a broker may get them again.
    """
    payload = messages.select("key", "value")
    if cfg.servers:
        (
            payload.write.format("kafka")
            .option("kafka.bootstrap.servers", cfg.servers)
            .option("kafka.acks", cfg.acks)
            .option("topic", cfg.topic)
            .save()
        )
        return
    if not cfg.folder:
        raise ValueError("a topic needs bootstrap servers or a folder")
    folder = f"{cfg.folder.rstrip('/')}/{cfg.topic}"
    if run is None:
        payload.write.mode("append").parquet(folder)
    else:
        payload.write.mode("overwrite").parquet(f"{folder}/run={run}")
