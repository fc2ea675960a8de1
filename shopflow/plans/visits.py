"""Batch jobs over the website's event log: visits and active users."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.operators.aggregates import combine_money, money_exact, money_spill
from shopflow.session import fresh_dir
from shopflow.sinks.files import replace_table
from shopflow.sources.tables import EVENTS_SCHEMA, read_table

GAP_HOURS = 8
WEEK = 7
# Precision of the stored sketches: about 0.8 % standard error of distinct users (as a power
# of two of buckets), and about 1 % of the rows' ranks for quantiles.
USER_BUCKETS, QUANTILE_SIZE = 14, 400
HOUR_US = 3_600_000_000

USER_VISITS_SQL = """
WITH kept AS (SELECT * FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL),
marked AS (SELECT *, coalesce(ts > lag(ts) OVER own + INTERVAL 8 HOUR, true) AS begins FROM kept
           WINDOW own AS (PARTITION BY user_id ORDER BY ts)),
numbered AS (SELECT *, count(*) FILTER (WHERE begins) OVER (PARTITION BY user_id ORDER BY ts) AS visit FROM marked)
SELECT user_id, min(ts) AS visit_start, max(ts) AS visit_end, count(*) AS event_count,
       CAST(sum(CAST(value AS DECIMAL(30, 8))) AS DOUBLE) AS total_value
FROM numbered GROUP BY user_id, visit
"""


def read_events(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "events", EVENTS_SCHEMA)


def visits(events: DataFrame, gap_hours: int = GAP_HOURS) -> DataFrame:
    """One row per visit (user_id, visit_start, visit_end, event_count, total_value) of
    ``events`` (user_id, ts, value).

    A visit goes on as long as each event comes at most ``gap_hours`` after the one before.
    Events of a user within one such stretch of the clock always belong together, so they are
    summed up first: a user with a third of all events brings a few rows a day to the task
    that joins the stretches. Works on streams with a watermark on ``ts`` too, without that step.
    """
    kept = events.where(F.col("user_id").isNotNull() & F.col("ts").isNotNull())
    value = F.col("value")
    sums = {"n": F.lit(1).cast("long"), "exact": money_exact(value), "spill": money_spill(value)}
    if kept.isStreaming:
        parts = kept.select("user_id", "ts", *(column.alias(name) for name, column in sums.items()))
    else:
        stretch = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(gap_hours * HOUR_US))
        summed = kept.groupBy("user_id", stretch.alias("stretch")).agg(
            F.min("ts").alias("first"), F.max("ts").alias("last"), *(F.sum(column).alias(name) for name, column in sums.items()))
        # Both ends of a stretch count as events, and one of them carries its sums.
        ends = F.array(F.struct(F.col("first").alias("ts"), *sums),
                       F.struct(F.col("last").alias("ts"), *(F.lit(None).cast(summed.schema[name].dataType).alias(name) for name in sums)))
        parts = summed.select("user_id", F.inline(ends))
    return (parts.groupBy("user_id", F.session_window("ts", f"{gap_hours} hours"))
            .agg(F.min("ts").alias("visit_start"), F.max("ts").alias("visit_end"), F.sum("n").alias("event_count"),
                 combine_money(F.sum("exact"), F.sum("spill")).alias("total_value"))
            .drop("session_window"))


def user_visits(spark: SparkSession, base_dir: str, gap_hours: int = GAP_HOURS) -> DataFrame:
    """Every user's events grouped into visits that end after eight quiet hours."""
    return visits(read_events(spark, base_dir), gap_hours)


def daily_summaries(events: DataFrame) -> DataFrame:
    """One small row per day of ``events`` (ts, user_id, value): its number of events, and
    sketches of its users and values that can be merged for any set of days."""
    value = F.when(~F.isnan("value"), F.col("value"))
    return events.where("ts IS NOT NULL").groupBy(F.to_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("event_count"), F.hll_sketch_agg("user_id", USER_BUCKETS).alias("users"),
        F.count(value).alias("value_count"), F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("values"))


def merged_activity(summaries: DataFrame, *keys: str) -> DataFrame:
    """Events, distinct users and typical values of all ``summaries`` that share ``keys``;
    without keys, of all. Medians and 95th percentiles are NULL without values."""
    merged = summaries.groupBy(*keys).agg(
        F.sum("event_count").alias("event_count"), F.hll_union_agg("users").alias("users"),
        F.sum("value_count").alias("value_count"), F.kll_merge_agg_double("values").alias("values"))

    def quantile(share: float) -> Column:
        return F.when(F.col("value_count") > 0, F.kll_sketch_get_quantile_double("values", F.lit(share)))

    return merged.select(*keys, "event_count", F.hll_sketch_estimate("users").alias("active_users"),
                         quantile(0.5).alias("median_value"), quantile(0.95).alias("p95_value"))


def trailing_activity(summaries: DataFrame, days: int = WEEK) -> DataFrame:
    """``merged_activity`` of each summarised day and the ``days`` - 1 before it."""
    shared = summaries.withColumn("later", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
    reported = summaries.select("day")
    return merged_activity(shared.withColumn("day", F.date_add("day", F.col("later"))).join(reported, "day", "left_semi"), "day")


def weekly_active_users(spark: SparkSession, base_dir: str, output: str | None = None) -> DataFrame:
    """Active users and typical event values of each day's last seven days, from one stored
    summary a day. ``output`` keeps the summaries; ``merged_activity`` answers other ranges."""
    return trailing_activity(replace_table(daily_summaries(read_events(spark, base_dir)),
                                           output or fresh_dir(spark, "daily_summaries")))
