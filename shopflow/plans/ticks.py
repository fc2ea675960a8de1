"""Batch jobs over rate-source ticks and generated id ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.aggregates import bucket_counts as count_buckets
from shopflow.operators.aggregates import conditional_totals
from shopflow.sources.tables import RATE_TICKS_SCHEMA, read_table

SCALED_EVENS_SQL = """
SELECT value * 10 AS value FROM rate_ticks WHERE value % 2 = 0
"""

TICK_ERROR_TOTALS_SQL = """
SELECT count(*) AS total, count(*) FILTER (WHERE value % 3 = 0) AS error FROM rate_ticks
"""

PREVIEW_TICKS_SQL = """
SELECT "timestamp", value FROM rate_ticks ORDER BY value LIMIT 5
"""


def read_ticks(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "rate_ticks", RATE_TICKS_SCHEMA)


def scale_multiples(df: DataFrame, col: str = "value", divisor: int = 2,
                    factor: int = 10) -> DataFrame:
    """Values divisible by ``divisor`` (zero included), times ``factor``; NULLs dropped."""
    return df.where(F.col(col) % F.lit(divisor) == 0).select(
        (F.col(col) * F.lit(factor)).alias("value"))


def scaled_evens(spark: SparkSession, base_dir: str, divisor: int = 2, factor: int = 10) -> DataFrame:
    """Even tick values, times ten."""
    return scale_multiples(read_ticks(spark, base_dir), "value", divisor, factor)


def is_error_tick(value: Column) -> Column:
    """A tick is an error when its value is divisible by 3 (0 included)."""
    return F.pmod(value, F.lit(3)) == 0


def tick_error_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ticks and error ticks, counted in one pass (``total``, ``error``)."""
    return conditional_totals(read_ticks(spark, base_dir), is_error_tick(F.col("value")),
                              "total", "error")


def preview_ticks(spark: SparkSession, base_dir: str, n: int = 5) -> DataFrame:
    """The n ticks with the smallest values, in value order (a per-task top-n, then a merge)."""
    return read_ticks(spark, base_dir).select("timestamp", "value").orderBy("value").limit(n)


def bucket_counts(spark: SparkSession, n: int = 5_000_000, buckets: int = 10,
                  shuffle_partitions: int = 10) -> DataFrame:
    """Ids 0..n-1 counted by ``id mod buckets``, aggregated at a chosen shuffle width."""
    ids = spark.range(0, n)
    return count_buckets(ids, "id", buckets, shuffle_partitions)
