"""Batch jobs over the shopper export: ETL to Parquet, ranking and name masking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.text import mask_name
from shopflow.operators.aggregates import count_by, money_sum
from shopflow.operators.ranking import top_k_per_group
from shopflow.session import fresh_dir
from shopflow.sinks.files import replace_table
from shopflow.sources.csv import read_csv_inferred, read_csv_typed
from shopflow.sources.tables import SHOPPERS_SCHEMA, read_table

ADULTS_PER_CITY_SQL = """
SELECT city, count(*) AS count FROM shoppers WHERE age > 18 GROUP BY city
"""

TOP_EARNERS_SQL = """
SELECT city, name, salary, CAST(rank AS INTEGER) AS rank FROM (
  SELECT city, name, salary,
         row_number() OVER (PARTITION BY city ORDER BY salary DESC NULLS LAST, shopper_id) AS rank
  FROM shoppers) WHERE rank <= 2
"""

TOP_EARNERS_WITH_TIES_SQL = """
SELECT city, shopper_id, name, salary, CAST(rank AS INTEGER) AS rank FROM (
  SELECT city, shopper_id, name, salary,
         rank() OVER (PARTITION BY city ORDER BY salary DESC NULLS LAST) AS rank
  FROM shoppers) WHERE rank <= 2
"""

MASKED_SHOPPER_NAMES_SQL = """
SELECT shopper_id,
       CASE WHEN name IS NULL OR name = '' THEN 'Unknown' ELSE substring(name, 1, 1) || '****' END
         AS masked_name
FROM shoppers
"""

# The shopper export read back from CSV: every row, empty names as NULL.
SHOPPERS_FROM_CSV_SQL = """
SELECT shopper_id, nullif(name, '') AS name, age, city, salary FROM shoppers
"""


def read_shoppers(spark: SparkSession, base_dir: str | None,
                  export_path: str | None = None) -> DataFrame:
    """The shoppers, read with their declared schema: from the CSV export at
    ``export_path`` when given, else from the shoppers table under ``base_dir``."""
    if export_path:
        return read_csv_typed(spark, export_path, SHOPPERS_SCHEMA)
    return read_table(spark, base_dir, "shoppers", SHOPPERS_SCHEMA)


def count_adults_per_city(shoppers: DataFrame, older_than: int = 18) -> DataFrame:
    """Shoppers older than ``older_than`` per city, city exactly as stored (NULL its own
    group). NULL ages do not qualify. A processing-time stamp is added to every row, as
    the export job records it; it does not reach the counts."""
    stamped = (shoppers.where(F.col("age") > F.lit(older_than))
               .withColumn("processed_time", F.current_timestamp()))
    return count_by(stamped, "city")


def adults_per_city(spark: SparkSession, export_path: str, output: str | None = None,
                    older_than: int = 18) -> DataFrame:
    """ETL: read the CSV export with inferred types, count adults per city and write the
    counts as the Parquet folder ``output``, replacing an earlier run's. Returns the counts
    as written.

    A missing or unreadable export raises. Without ``output`` a fresh folder under the
    work root is used.
    """
    shoppers = read_csv_inferred(spark, export_path, text_columns=("city",))
    output = output or fresh_dir(spark, "adults_per_city")
    return replace_table(count_adults_per_city(shoppers, older_than), output)


def load_shoppers_csv(spark: SparkSession, export_path: str) -> DataFrame:
    """The CSV export read with a header and the declared shopper schema."""
    return read_csv_typed(spark, export_path, SHOPPERS_SCHEMA)


def top_earners(spark: SparkSession, base_dir: str | None = None, k: int = 2,
                export_path: str | None = None) -> DataFrame:
    """Per city, the k shoppers with the highest salary, numbered 1..k.

    NULL salaries rank last; ties go to the smaller shopper id.
    """
    ranked = top_k_per_group(
        read_shoppers(spark, base_dir, export_path), ["city"],
        [F.col("salary").desc_nulls_last(), F.col("shopper_id").asc()], k)
    return ranked.select("city", "name", "salary", "rank")


def top_earners_with_ties(spark: SparkSession, base_dir: str | None = None, k: int = 2,
                          export_path: str | None = None) -> DataFrame:
    """Per city, every shopper whose salary rank is at most k; ties share a rank."""
    ranked = top_k_per_group(read_shoppers(spark, base_dir, export_path), ["city"],
                             [F.col("salary").desc_nulls_last()], k, method="rank")
    return ranked.select("city", "shopper_id", "name", "salary", "rank")


def masked_shopper_names(spark: SparkSession, base_dir: str | None = None,
                         export_path: str | None = None) -> DataFrame:
    """Each shopper's name masked to its first character and four asterisks."""
    shoppers = read_shoppers(spark, base_dir, export_path)
    return shoppers.select("shopper_id", mask_name(F.col("name")).alias("masked_name"))


def city_statistics(shoppers: DataFrame, older_than: int = 18) -> DataFrame:
    """Per-city statistics of the shopper export, one row per city as stored.

    Columns: city, shoppers, distinct_shoppers, adults (age > ``older_than``),
    unknown_age, average/min/max age, salaried (non-NULL salary), and average, min, max
    and total salary (exact sum).
    """
    return shoppers.groupBy("city").agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count_distinct("shopper_id").alias("distinct_shoppers"),
        F.count_if(F.col("age") > F.lit(older_than)).alias("adults"),
        F.count_if(F.col("age").isNull()).alias("unknown_age"),
        F.avg("age").alias("avg_age"),
        F.min("age").alias("min_age"),
        F.max("age").alias("max_age"),
        F.count("salary").alias("salaried"),
        F.avg("salary").alias("avg_salary"),
        F.min("salary").alias("min_salary"),
        F.max("salary").alias("max_salary"),
        money_sum(F.col("salary")).alias("total_salary"),
    )


def city_stats_etl(spark: SparkSession, base_dir: str, output: str | None = None,
                   older_than: int = 18) -> DataFrame:
    """ETL: per-city statistics of the shoppers, written as the Parquet folder ``output``,
    replacing an earlier run's. Returns the statistics as written."""
    output = output or fresh_dir(spark, "city_stats")
    return replace_table(city_statistics(read_shoppers(spark, base_dir), older_than), output)
