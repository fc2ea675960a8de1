"""Publishing messages to a Kafka topic. Needs the spark-sql-kafka connector."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def as_kafka_messages(messages: DataFrame, value_col: str = "value",
                      key_col: str | None = None) -> DataFrame:
    """Shape rows as Kafka messages: ``key`` (NULL unless ``key_col``) and UTF-8 ``value``."""
    key = F.col(key_col).cast("binary") if key_col else F.lit(None).cast("binary")
    return messages.select(key.alias("key"), F.col(value_col).cast("binary").alias("value"))


def publish(messages: DataFrame, bootstrap_servers: str, topic: str,
            value_col: str = "value", key_col: str | None = None) -> None:
    """Write a bounded DataFrame's messages to ``topic``."""
    (as_kafka_messages(messages, value_col, key_col).write.format("kafka")
     .option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic)
     .save())


def publish_stream(messages: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str,
                   value_col: str = "value", key_col: str | None = None):
    """Continuously publish a stream's messages to ``topic``; returns the query."""
    return (as_kafka_messages(messages, value_col, key_col).writeStream.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic)
            .option("checkpointLocation", checkpoint)
            .start())
