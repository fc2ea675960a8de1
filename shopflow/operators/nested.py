"""Nested browse sessions: flattening action arrays, counting action types and ordered steps."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flatten_actions(sessions: DataFrame, actions_col: str = "actions") -> DataFrame:
    """One row per array element: user_id, session_id, action_time, action_type.

    Empty and NULL arrays give no rows; NULL fields stay NULL; repeated session rows
    give their actions again.
    """
    exploded = sessions.select("user_id", "session_id", F.explode(actions_col).alias("a"))
    return exploded.select("user_id", "session_id",
                           F.col("a.time").alias("action_time"),
                           F.col("a.type").alias("action_type"))


def action_type_counts(sessions: DataFrame, actions_col: str = "actions") -> DataFrame:
    """Actions per type (``action_type``, ``count``) over every element of every array.

    Exploding only the ``type`` field lets the Parquet scan read just that nested column.
    """
    types = sessions.select(F.explode(F.col(actions_col).getField("type")).alias("action_type"))
    return types.groupBy("action_type").count()


def steps_reached(items: Column, steps: Sequence[str]) -> Column:
    """How many of ``steps`` occur among ``items`` in this order, others between them allowed.

    One pass over the array keeps the number of steps taken so far. NULL arrays take none.
    """
    wanted = F.array(*(F.lit(step) for step in steps))
    taken = F.aggregate(items, F.lit(0), lambda n, item: F.when(item == F.get(wanted, n), n + 1).otherwise(n))
    return F.coalesce(taken, F.lit(0))
