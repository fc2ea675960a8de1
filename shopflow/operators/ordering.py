"""Running maxima over a global time order, computed without a single-partition window.

``max_before`` answers, for every distinct time t, "what is the largest value among rows
with a time strictly before t?". A window ordered over the whole table would move all
rows into one task. Instead the answer is assembled from three bounded levels:

1. rows collapse to one row per distinct time (partial aggregation absorbs hot times);
2. within each second, a window over at most 10^6 distinct microsecond times;
3. within each hour, a window over at most 3,600 seconds;
4. across hours, a window over one row per hour of the data's span.

The answer for t is the greatest of: earlier times in its second, earlier seconds in its
hour, and earlier hours. Each window partition is bounded by the clock, not the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_SECOND_US = 1_000_000
_HOUR_US = 3_600_000_000


def max_before(df: DataFrame, time_col: str, value_col: str,
               out_col: str = "max_before") -> DataFrame:
    """One row per distinct non-NULL ``time_col``: the time and ``out_col``, the maximum of
    ``value_col`` over rows whose time is strictly smaller (NULL when there are none)."""
    per_time = (df.where(F.col(time_col).isNotNull())
                .groupBy(F.col(time_col).alias("_t"))
                .agg(F.max(value_col).alias("_m"))
                .withColumn("_us", F.unix_micros("_t")))
    per_time = (per_time
                .withColumn("_sec", F.floor(F.col("_us") / F.lit(_SECOND_US)).cast("long"))
                .withColumn("_hour", F.floor(F.col("_us") / F.lit(_HOUR_US)).cast("long")))
    earlier = Window.unboundedPreceding

    in_second = per_time.withColumn(
        "_p0", F.max("_m").over(Window.partitionBy("_sec").orderBy("_us").rowsBetween(earlier, -1)))

    per_second = per_time.groupBy("_hour", "_sec").agg(F.max("_m").alias("_m1"))
    in_hour = per_second.withColumn(
        "_p1", F.max("_m1").over(Window.partitionBy("_hour").orderBy("_sec").rowsBetween(earlier, -1)))

    per_hour = per_second.groupBy("_hour").agg(F.max("_m1").alias("_m2"))
    # One row per hour of the span: about 8,800 rows a year, so one task suffices.
    across_hours = per_hour.withColumn(
        "_p2", F.max("_m2").over(Window.orderBy("_hour").rowsBetween(earlier, -1)))

    joined = (in_second.select("_t", "_sec", "_hour", "_p0")
              .join(in_hour.select("_sec", "_p1"), "_sec")
              .join(across_hours.select("_hour", "_p2"), "_hour"))
    return joined.select(F.col("_t").alias(time_col),
                         F.greatest("_p0", "_p1", "_p2").alias(out_col))
