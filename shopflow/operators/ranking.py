"""Per-group ranking and top-k.

A rank filter with a literal bound lets Spark plan a partial ``WindowGroupLimit`` before
the shuffle, so each map task sends at most k rows per group (plus ties for ``rank``).
That keeps a group holding a large share of the rows from flooding one reducer. Spark
does this for k up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000 by
default); raise that setting for larger k.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_RANKERS = {"row_number": F.row_number, "rank": F.rank, "dense_rank": F.dense_rank}


def rank_within(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                method: str = "row_number", rank_col: str = "rank") -> DataFrame:
    """Number rows within each group by ``order_cols``.

    ``row_number`` gives 1..n; ``rank`` lets ties share a rank and skips the next ones
    (1, 2, 2, 4); ``dense_rank`` does not skip. NULL group keys form their own group.
    """
    window = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return df.withColumn(rank_col, _RANKERS[method]().over(window))


def top_k_per_group(df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column],
                    k: int, method: str = "row_number", rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group (more than k per group with ``rank`` ties)."""
    if k < 1:
        raise ValueError("k must be at least 1")
    return rank_within(df, group_cols, order_cols, method, rank_col).where(F.col(rank_col) <= F.lit(int(k)))
