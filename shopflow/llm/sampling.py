"""Bounded samples of labelled rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups in which a label's rows are cut down before the last ones meet in one task.
GROUPS = 64


def first_per_label(rows: DataFrame, label: str, order: list[Column], most: int) -> DataFrame:
    """At most ``most`` rows of each ``label``, the first ones in ``order``.

    Every task keeps that many rows of a label, then every group of tasks, then the label.
    The last task of a label so reads at most ``GROUPS`` times ``most`` rows, and that of a
    group ``most`` rows for each of its tasks.
    """
    rows = rows.withColumn("_group", F.spark_partition_id() % GROUPS)
    for keys in ([label, "_group"], [label]):
        rows = (rows.withColumn("_nth", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
                .where(F.col("_nth") <= most).drop("_nth"))
    return rows.drop("_group")
