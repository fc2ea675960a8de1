"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from shopflow.session import fresh_dir, scoped_conf

# Documents vary from a few bytes to megabytes, so few rows go to Python at a time.
ROWS_PER_BATCH = 500


def stage(df: DataFrame, label: str, rows_per_batch: int = ROWS_PER_BATCH) -> DataFrame:
    """Write ``df`` once as Parquet under the shared work folder and return it read back.

    This cuts the lineage: what is built on the result never recomputes ``df``, also when
    executors are lost. The folder belongs to the session's work folder and stays there.
    """
    spark = df.sparkSession
    path = fresh_dir(spark, label)
    with scoped_conf(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": rows_per_batch}):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
