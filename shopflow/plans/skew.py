"""Lookups on a fact table whose one key dominates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.joins import lookup_join
from shopflow.sources.tables import SKEW_FACTS_SCHEMA, SKEW_LABELS_SCHEMA, read_table

SKEWED_LOOKUP_SQL = """
SELECT f.key, f.value, l.label FROM skew_facts f JOIN skew_labels l ON f.key = l.key
"""

SKEWED_KEY_TOTALS_SQL = """
SELECT f.key, l.label, count(*) AS row_count, CAST(sum(f.value) AS BIGINT) AS value_sum
FROM skew_facts f JOIN skew_labels l ON f.key = l.key GROUP BY f.key, l.label
"""


def read_facts(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "skew_facts", SKEW_FACTS_SCHEMA)


def read_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "skew_labels", SKEW_LABELS_SCHEMA)


def label_facts(facts: DataFrame, labels: DataFrame, strategy: str = "broadcast") -> DataFrame:
    """Inner join of facts to labels on exact key equality (key, value, label)."""
    return lookup_join(facts, labels, ["key"], "inner", strategy).select("key", "value", "label")


def skewed_lookup(spark: SparkSession, base_dir: str, strategy: str = "broadcast",
                  observation: Observation | str = "skewed_lookup") -> DataFrame:
    """Facts with their labels. Every strategy gives the same rows; ``broadcast`` measures
    the labels first and falls back to a shuffled join when they are too large. The
    joined row count is reported as ``rows`` of ``observation`` (by name, to the session's
    listeners) when the result is computed, at no extra run."""
    joined = label_facts(read_facts(spark, base_dir), read_labels(spark, base_dir), strategy)
    return joined.observe(observation, F.count(F.lit(1)).alias("rows"))


def key_totals(facts: DataFrame, labels: DataFrame) -> DataFrame:
    """Row count and value total per labelled key.

    Facts are aggregated per key before the join, so the dominant key is a single row
    by the time anything meets the labels (partial aggregation keeps the hot key from
    reaching one task as raw rows).
    """
    per_key = (facts.where(F.col("key").isNotNull()).groupBy("key")
               .agg(F.count(F.lit(1)).alias("row_count"), F.sum("value").alias("value_sum")))
    return per_key.join(labels, "key").select("key", "label", "row_count", "value_sum")


def skewed_key_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per labelled key: matching fact rows and the sum of their values."""
    return key_totals(read_facts(spark, base_dir), read_labels(spark, base_dir))


def skewed_lookup_sort_merge(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with their labels through a shuffled sort-merge join (adaptive execution
    splits the partition of a dominant key)."""
    return skewed_lookup(spark, base_dir, strategy="merge")


def skewed_lookup_salted(spark: SparkSession, base_dir: str) -> DataFrame:
    """Facts with their labels through a salted shuffled join, which spreads every key,
    the dominant one included, over many tasks."""
    return skewed_lookup(spark, base_dir, strategy="salted")
