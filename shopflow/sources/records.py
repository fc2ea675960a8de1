"""Kafka record feeds: live subscriptions and Parquet archives of the same records.

Every feed has Kafka's record columns. Jobs take a DataFrame with these columns, so one
transform serves a live topic, an archived copy read in batch and an archived copy replayed
as a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (BinaryType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from shopflow.sources.tables import spread, table_path

# Kafka's record schema, as the Kafka source produces it.
KAFKA_RECORD_SCHEMA = StructType([
    StructField("key", BinaryType()),
    StructField("value", BinaryType()),
    StructField("topic", StringType()),
    StructField("partition", IntegerType()),
    StructField("offset", LongType()),
    StructField("timestamp", TimestampType()),
    StructField("timestampType", IntegerType()),
])

# Topic names and the archive table that holds each topic's records.
ORDER_TOPIC = "order_events"
AD_VIEW_TOPIC = "ad_views"
AD_CLICK_TOPIC = "ad_clicks"
ARCHIVE_TABLES = {ORDER_TOPIC: "order_feed", AD_VIEW_TOPIC: "ad_view_feed",
                  AD_CLICK_TOPIC: "ad_click_feed"}


def read_archived_topic(spark: SparkSession, base_dir: str, topic: str,
                        min_partitions: int | None = None) -> DataFrame:
    """Read the archived records of ``topic`` as a bounded table.

    Records stay in the splits they are stored in. Where those are too few for the costly
    decoding, ``min_partitions`` spreads them first, at the price of a shuffle.
    """
    records = spark.read.schema(KAFKA_RECORD_SCHEMA).parquet(table_path(base_dir, ARCHIVE_TABLES[topic]))
    return spread(records, min_partitions) if min_partitions else records


def subscribe(spark: SparkSession, bootstrap_servers: str, topic: str,
              starting_offsets: str = "latest", max_offsets_per_trigger: int | None = None,
              options: dict[str, str] | None = None) -> DataFrame:
    """Subscribe to a live topic. Needs the spark-sql-kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for key, value in (options or {}).items():
        reader = reader.option(key, value)
    return reader.load()
