"""Reports over the order feed: shares, subtotals, retention, trends and shopper profiles.

Orders are summed up per buyer before they meet a lookup or another shuffle, so a buyer who
places a large share of all orders becomes a few rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.operators.aggregates import combine_money, money_exact, money_spill, money_sum
from shopflow.operators.joins import lookup_join
from shopflow.operators.windows import utc_day
from shopflow.plans.orders import DECODED_ORDERS_SQL, EVENT_FIELDS, ORDER_LEDGER_SQL, decode_order_payloads, is_usable
from shopflow.plans.sessions import read_sessions
from shopflow.plans.shoppers import read_shoppers
from shopflow.sinks.files import materialize
from shopflow.sources.tables import MEMBER_TIERS_SCHEMA, read_table

TREND_HOURS = 24

_TIERED_SQL = f"""
WITH o AS (
  SELECT CAST(timezone('UTC', d.event_time) AS DATE) AS day, t.vip_level, CAST(d.amount AS DECIMAL(30, 8)) AS amount,
         coalesce(d.city, s.city) AS city
  FROM ({DECODED_ORDERS_SQL}) d LEFT JOIN member_tiers t ON d.user_id = t.user_id
  LEFT JOIN (SELECT DISTINCT shopper_id, city FROM shoppers) s ON d.user_id = CAST(s.shopper_id AS VARCHAR)
  WHERE d.type = 'order' AND d.event_time IS NOT NULL)
"""

TIER_ORDER_SHARE_SQL = f"""
{_TIERED_SQL}, levels AS (
  SELECT day, vip_level, count(*) AS order_count, CAST(sum(amount) AS DOUBLE) AS order_value FROM o GROUP BY day, vip_level)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY day) AS order_share,
       order_value / nullif(sum(order_value) OVER (PARTITION BY day), 0) AS value_share
FROM levels
"""

ORDER_VALUE_CUBE_SQL = f"""
{_TIERED_SQL}
SELECT grouping(day) = 0 AS by_day, grouping(city) = 0 AS by_city, grouping(vip_level) = 0 AS by_tier,
       day, city, vip_level, count(*) AS order_count, CAST(sum(amount) AS DOUBLE) AS order_value
FROM o GROUP BY CUBE (day, city, vip_level)
"""

ORDER_COHORTS_SQL = f"""
WITH active AS (
  SELECT DISTINCT user_id, CAST(timezone('UTC', event_time) AS DATE) AS day FROM ({ORDER_LEDGER_SQL})
  WHERE type = 'order' AND user_id IN (SELECT CAST(shopper_id AS VARCHAR) FROM shoppers)),
cohorts AS (SELECT *, min(day) OVER (PARTITION BY user_id) AS cohort_day FROM active),
sizes AS (SELECT cohort_day, count(DISTINCT user_id) AS cohort_size FROM cohorts GROUP BY cohort_day)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_later, any_value(cohort_size) AS cohort_size,
       count(*) AS shoppers, count(*) / any_value(cohort_size) AS retention
FROM cohorts JOIN sizes USING (cohort_day) GROUP BY ALL
"""

CITY_REVENUE_TREND_SQL = f"""
WITH hours AS (
  SELECT date_trunc('hour', timezone('UTC', event_time)) AS hour, city,
         coalesce(sum(CAST(amount AS DECIMAL(30, 8))), 0) AS order_value
  FROM ({DECODED_ORDERS_SQL}) WHERE event_time IS NOT NULL GROUP BY ALL),
usual AS (
  SELECT *, CASE WHEN hour >= (SELECT min(hour) FROM hours) + INTERVAL 24 HOUR THEN CAST(coalesce(sum(order_value) OVER (
         PARTITION BY city ORDER BY hour RANGE BETWEEN INTERVAL 24 HOUR PRECEDING AND INTERVAL 1 HOUR PRECEDING), 0)
         AS DOUBLE) / 24 END AS usual_value FROM hours)
SELECT timezone('UTC', hour) AS hour, city, CAST(order_value AS DOUBLE) AS order_value, usual_value,
       CAST(order_value AS DOUBLE) / nullif(usual_value, 0) AS ratio
FROM usual
"""

SHOPPER_PROFILES_SQL = f"""
WITH bought AS (
  SELECT user_id, count(*) AS order_count, CAST(sum(CAST(amount AS DECIMAL(30, 8))) AS DOUBLE) AS order_value,
         max(event_time) AS last_order_time
  FROM ({ORDER_LEDGER_SQL}) WHERE type = 'order' GROUP BY user_id),
browsed AS (SELECT user_id, count(DISTINCT session_id) AS session_count FROM browse_sessions GROUP BY user_id)
SELECT s.shopper_id, s.city, t.vip_level, coalesce(order_count, 0) AS order_count, coalesce(order_value, 0) AS order_value,
       last_order_time, coalesce(session_count, 0) AS session_count
FROM (SELECT DISTINCT shopper_id, city FROM shoppers) s
LEFT JOIN member_tiers t ON t.user_id = CAST(s.shopper_id AS VARCHAR)
LEFT JOIN bought b ON b.user_id = CAST(s.shopper_id AS VARCHAR)
LEFT JOIN browsed w ON w.user_id = CAST(s.shopper_id AS VARCHAR)
"""


def _buyers(shoppers: DataFrame, *columns: str) -> DataFrame:
    """One row per shopper, named ``user_id`` as the feeds name them; copies count once."""
    return shoppers.dropDuplicates(["shopper_id"]).select(F.col("shopper_id").cast("string").alias("user_id"), *columns)


def orders_by_buyer(decoded: DataFrame, tiers: DataFrame, *keys: str) -> DataFrame:
    """Orders with an event time per UTC day, buyer and ``keys``: ``n``, the exact and the
    spilled part of their value, and the buyer's ``vip_level``."""
    kept = decoded.where((F.col("type") == "order") & F.col("event_time").isNotNull())
    summed = kept.groupBy(utc_day(F.col("event_time")).alias("day"), "user_id", *keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum(money_exact(F.col("amount"))).alias("exact"),
        F.sum(money_spill(F.col("amount"))).alias("spill"))
    return lookup_join(summed, tiers.select("user_id", "vip_level"), ["user_id"], how="left")


def _totals() -> tuple[Column, Column]:
    return F.sum("n").alias("order_count"), combine_money(F.sum("exact"), F.sum("spill")).alias("order_value")


def _decoded(spark: SparkSession, base_dir: str, *columns: str) -> DataFrame:
    return decode_order_payloads(spark, base_dir).select(*columns)


def _tiers(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "member_tiers", MEMBER_TIERS_SCHEMA)


def tier_order_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day and membership tier: orders, their value, and the tier's share of both."""
    decoded = _decoded(spark, base_dir, "type", "user_id", "amount", "event_time")
    levels = orders_by_buyer(decoded, _tiers(spark, base_dir)).groupBy("day", "vip_level").agg(*_totals())
    day = Window.partitionBy("day")  # a row per tier
    of_day = F.sum("order_value").over(day)
    return levels.select("*", (F.col("order_count") / F.sum("order_count").over(day)).alias("order_share"),
                         F.when(of_day != 0, F.col("order_value") / of_day).alias("value_share"))


def order_value_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Orders and their value by day, city and tier, with all subtotals and the grand total.

    ``by_day``, ``by_city`` and ``by_tier`` tell by what a row is broken down, which keeps a
    subtotal apart from a group whose city or tier is NULL. An order without a city counts
    for its buyer's.
    """
    decoded = _decoded(spark, base_dir, "type", "user_id", "city", "amount", "event_time")
    homes = _buyers(read_shoppers(spark, base_dir), F.col("city").alias("home"))
    placed = lookup_join(orders_by_buyer(decoded, _tiers(spark, base_dir), "city"), homes, ["user_id"], how="left")
    grouped = placed.withColumn("city", F.coalesce("city", "home")).groupBy("day", "city", "vip_level").agg(
        F.sum("n").alias("n"), F.sum("exact").alias("exact"), F.sum("spill").alias("spill"))
    levels = {"by_day": "day", "by_city": "city", "by_tier": "vip_level"}
    cube = grouped.cube(*levels.values()).agg(
        *_totals(), *((F.grouping(column) == 0).alias(name) for name, column in levels.items()))
    return cube.select(*levels, *levels.values(), "order_count", "order_value")


def order_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the shoppers who first ordered on a day, how many ordered again so many days later."""
    orders = _decoded(spark, base_dir, *EVENT_FIELDS).where(is_usable() & (F.col("type") == "order"))
    active = (orders.select("user_id", utc_day(F.col("event_time")).alias("day")).distinct()
              .join(_buyers(read_shoppers(spark, base_dir)), "user_id", "left_semi"))
    first = F.min("day").over(Window.partitionBy("user_id"))  # a row per day
    later = active.withColumn("cohort_day", first).groupBy(
        "cohort_day", F.date_diff("day", "cohort_day").alias("days_later")).agg(F.count(F.lit(1)).alias("shoppers"))
    # Everyone in a cohort orders on its first day.
    size = F.max(F.when(F.col("days_later") == 0, F.col("shoppers"))).over(Window.partitionBy("cohort_day"))
    return later.select("cohort_day", "days_later", size.alias("cohort_size"), "shoppers",
                        (F.col("shoppers") / size).alias("retention"))


def city_revenue_trend(spark: SparkSession, base_dir: str, hours: int = TREND_HOURS) -> DataFrame:
    """Order value per city and UTC hour, against the city's average over the day before.

    Hours without orders count as 0 in the average, which is NULL until a full day has passed.
    """
    decoded = _decoded(spark, base_dir, "city", "amount", "event_time").where("event_time IS NOT NULL")
    per_hour = materialize(decoded.groupBy(F.floor(F.unix_seconds("event_time") / 3600).alias("h"), "city").agg(
        F.coalesce(money_sum(F.col("amount")), F.lit(0.0)).alias("order_value")), "city-hours")
    earliest = per_hour.agg(F.min("h")).first()[0]
    before = Window.partitionBy("city").orderBy("h").rangeBetween(-hours, -1)  # a row per hour
    usual = F.coalesce(F.sum("order_value").over(before), F.lit(0.0)) / hours
    known = per_hour.withColumn("usual_value", F.when(F.col("h") >= F.lit(earliest) + hours, usual))
    return known.select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "city", "order_value", "usual_value",
                        F.when(F.col("usual_value") != 0, F.col("order_value") / F.col("usual_value")).alias("ratio"))


def shopper_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per shopper: city, tier, distinct orders and their value, latest order, sessions."""
    events = _decoded(spark, base_dir, *EVENT_FIELDS).where(is_usable() & (F.col("type") == "order")).distinct()
    bought = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("order_count"), money_sum(F.col("amount")).alias("order_value"),
        F.max("event_time").alias("last_order_time"))
    browsed = (read_sessions(spark, base_dir).select("user_id", "session_id").distinct()
               .groupBy("user_id").agg(F.count(F.lit(1)).alias("session_count")))
    known = (_buyers(read_shoppers(spark, base_dir), "shopper_id", "city")
             .join(_tiers(spark, base_dir).select("user_id", "vip_level"), "user_id", "left")
             .join(bought, "user_id", "left").join(browsed, "user_id", "left"))
    return known.select(
        "shopper_id", "city", "vip_level", F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        F.coalesce("order_value", F.lit(0.0)).alias("order_value"), "last_order_time",
        F.coalesce("session_count", F.lit(0)).cast("long").alias("session_count"))
