"""Readers for the shop's tables, stored as one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Declared schemas of the shop's tables. Reading with a declared schema skips footer
# inference across files and fails fast when a column changes type.
SHOPPERS_SCHEMA = "shopper_id BIGINT, name STRING, age INT, city STRING, salary DOUBLE"
MEMBER_TIERS_SCHEMA = "user_id STRING, user_name STRING, vip_level STRING"
BROWSE_SESSIONS_SCHEMA = (
    "user_id STRING, session_id STRING, actions ARRAY<STRUCT<time: STRING, type: STRING>>"
)
SESSION_STARTS_SCHEMA = "session_id STRING, started_at TIMESTAMP"
EVENTS_SCHEMA = "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE, props STRING"
TEXT_LINES_SCHEMA = "value STRING"
RATE_TICKS_SCHEMA = "timestamp TIMESTAMP, value BIGINT"
SKEW_FACTS_SCHEMA = "key STRING, value BIGINT"
SKEW_LABELS_SCHEMA = "key STRING, label STRING"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str,
               schema: str | StructType | None = None) -> DataFrame:
    """Read table ``name`` under ``base_dir``; with ``schema``, columns bind by name to it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(base_dir, name))


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Spread a bounded DataFrame over at least ``min_partitions`` tasks (default: the
    cluster's cores) when its input splits are fewer, for example one unsplittable file.

    Large inputs already arrive in many splits and are returned unchanged, so no shuffle
    is added where parallelism is already there. A small input stored in few files on a
    large cluster is spread over every core; that costs task scheduling, not skew, and
    ``min_partitions`` bounds it.
    """
    spark = df.sparkSession
    wanted = int(min_partitions or spark.sparkContext.defaultParallelism)
    if df.isStreaming or df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)
