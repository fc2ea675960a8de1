"""Batch jobs over the order feed (records of the ``order_events`` topic).

Every job starts from the decoded records, one row per record, so counts always include
resent copies and undecodable records unless a job states otherwise.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopflow.functions.payloads import (ORDER_FIELDS, RECORD_COLUMNS, decode_orders, decode_records,
                                         encode_order_message, parse_event_time, parse_objects, payload_text,
                                         single_object)
from shopflow.operators.aggregates import combine_money, money_exact, money_spill, money_sum
from shopflow.operators.joins import lookup_join
from shopflow.operators.ordering import max_before
from shopflow.operators.windows import minute_end, windowed_aggregate
from shopflow.session import fresh_dir
from shopflow.sinks.files import materialize, replace_table
from shopflow.sources.records import ORDER_TOPIC, read_archived_topic
from shopflow.sources.tables import MEMBER_TIERS_SCHEMA, read_table

VIP_TIERS = ("VIP", "SuperVIP")

# Decoded order records in DuckDB SQL, over the archived records table ``order_feed``.
DECODED_ORDERS_SQL = r"""
SELECT topic, "partition", "offset", broker_time,
       CASE WHEN ok THEN json_extract_string(j, '$.type') END AS type,
       CASE WHEN ok THEN json_extract_string(j, '$.order_id') END AS order_id,
       CASE WHEN ok THEN json_extract_string(j, '$.user_id') END AS user_id,
       CASE WHEN ok THEN json_extract_string(j, '$.city') END AS city,
       CASE WHEN ok AND json_type(j, '$.amount') IN ('DOUBLE', 'BIGINT', 'UBIGINT', 'HUGEINT')
            THEN CAST(json_extract(j, '$.amount') AS DOUBLE) END AS amount,
       CASE WHEN ok AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                 '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
            THEN timezone('UTC', try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%d %H:%M:%S'))
       END AS event_time
FROM (SELECT topic, "partition", "offset", broker_time, ok, CASE WHEN ok THEN txt END AS j
      FROM (SELECT topic, "partition", "offset", "timestamp" AS broker_time, txt,
                   coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) AS ok
            FROM (SELECT *, decode(value) AS txt FROM order_feed)))
"""

BATCH_CITY_REVENUE_SQL = f"""
WITH decoded AS ({DECODED_ORDERS_SQL})
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', event_time))) AS window_start,
       timezone('UTC', date_trunc('minute', timezone('UTC', event_time)) + INTERVAL 1 MINUTE) AS window_end,
       city, CAST(sum(CAST(amount AS DECIMAL(30, 8))) AS DOUBLE) AS total_gmv
FROM decoded WHERE event_time IS NOT NULL
GROUP BY 1, 2, city
"""

LATE_ORDER_RECORDS_SQL = f"""
WITH decoded AS ({DECODED_ORDERS_SQL}),
per_time AS (SELECT broker_time, max(event_time) AS m FROM decoded GROUP BY broker_time),
seen AS (SELECT broker_time, max(m) OVER (ORDER BY broker_time
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_time FROM per_time)
SELECT d.topic, d."partition", d."offset", d.city, d.amount, d.event_time, s.max_seen_time
FROM decoded d JOIN seen s USING (broker_time)
WHERE d.event_time IS NOT NULL
  AND timezone('UTC', date_trunc('minute', timezone('UTC', d.event_time)) + INTERVAL 1 MINUTE)
      <= s.max_seen_time - INTERVAL 5 MINUTE
"""

ORDER_FEED_VALIDATION_SQL = f"""
WITH decoded AS ({DECODED_ORDERS_SQL}),
flags AS (SELECT topic, "partition", "offset", value,
                 coalesce(json_type(CASE WHEN json_valid(decode(value)) THEN decode(value) END) = 'OBJECT', false) AS ok
          FROM order_feed)
SELECT count(*) AS records,
       count(*) FILTER (WHERE NOT f.ok) AS undecodable,
       count(*) FILTER (WHERE f.ok AND d.event_time IS NULL) AS missing_event_time,
       count(*) FILTER (WHERE f.ok AND d.amount IS NULL) AS missing_amount,
       count(f.value) - count(DISTINCT f.value) AS repeated_values
FROM flags f JOIN decoded d USING (topic, "partition", "offset")
"""

VIP_REVENUE_PER_MINUTE_SQL = f"""
WITH decoded AS ({DECODED_ORDERS_SQL})
SELECT timezone('UTC', date_trunc('minute', timezone('UTC', d.event_time))) AS window_start,
       timezone('UTC', date_trunc('minute', timezone('UTC', d.event_time)) + INTERVAL 1 MINUTE) AS window_end,
       t.vip_level, count(*) AS order_count,
       CAST(sum(CAST(d.amount AS DECIMAL(30, 8))) AS DOUBLE) AS total_amount
FROM decoded d LEFT JOIN member_tiers t ON d.user_id = t.user_id
WHERE d.type = 'order' AND d.event_time IS NOT NULL
GROUP BY 1, 2, t.vip_level
"""

ORDER_LEDGER_SQL = f"""
SELECT type, order_id, user_id, city, amount, event_time, min(broker_time) AS first_seen, count(*) AS copies
FROM ({DECODED_ORDERS_SQL})
WHERE order_id IS NOT NULL AND amount IS NOT NULL AND event_time IS NOT NULL
GROUP BY type, order_id, user_id, city, amount, event_time
"""

EVENT_FIELDS = ("type", "order_id", "user_id", "city", "amount", "event_time")


def order_records(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_archived_topic(spark, base_dir, ORDER_TOPIC)


def decode_order_payloads(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every order record with its payload decoded into typed columns."""
    return decode_orders(order_records(spark, base_dir))


def city_revenue(decoded: DataFrame, window: str = "1 minute") -> DataFrame:
    """Order value (GMV) per event-time window and city; works on batches and streams.

    Records without an event time are left out. ``total_gmv`` is the exact sum of the
    non-NULL amounts, NULL when all are NULL. The type is not checked, so refunds count.
    """
    return windowed_aggregate(decoded, "event_time", ["city"],
                              [money_sum(F.col("amount")).alias("total_gmv")], size=window)


def batch_city_revenue(spark: SparkSession, base_dir: str, window: str = "1 minute") -> DataFrame:
    """City revenue over all archived order records; nothing is dropped as late."""
    decoded = decode_order_payloads(spark, base_dir).select("city", "amount", "event_time")
    return city_revenue(decoded, window)


def late_records(decoded: DataFrame, delay_minutes: int = 5) -> DataFrame:
    """Records a ``delay_minutes`` watermark may reject for their one-minute window.

    M, the largest event time among records with a smaller broker timestamp, comes from
    ``max_before`` (no single-partition window). A record is late when the end of its
    UTC minute is at or before M minus the delay. The decoded columns feed several
    branches of the plan, so they are written once to the work folder first and the
    JSON is parsed a single time.
    """
    needed = decoded.select("topic", "partition", "offset", "city", "amount", "event_time",
                            "broker_time")
    compact = materialize(needed, "late-records-input")
    seen = max_before(compact.select("broker_time", "event_time"), "broker_time", "event_time",
                      "max_seen_time")
    joined = compact.where(F.col("event_time").isNotNull()).join(seen, "broker_time")
    delay = F.expr(f"INTERVAL {int(delay_minutes)} MINUTES")
    late = minute_end(F.col("event_time")) <= F.col("max_seen_time") - delay
    return joined.where(late).select("topic", "partition", "offset", "city", "amount",
                                     "event_time", "max_seen_time")


def late_order_records(spark: SparkSession, base_dir: str, delay_minutes: int = 5) -> DataFrame:
    """Order records that a 5-minute watermark rejects as too late for their window."""
    return late_records(decode_order_payloads(spark, base_dir), delay_minutes)


def order_messages(decoded: DataFrame) -> DataFrame:
    """Orders with an id as JSON messages (``order_id``, ``value``) for the orders topic."""
    return decoded.where(F.col("order_id").isNotNull()).select(
        "order_id",
        encode_order_message(F.col("order_id"), F.col("city"), F.col("amount"),
                             F.col("event_time")).alias("value"))


def publish_order_events(spark: SparkSession, base_dir: str,
                         bootstrap_servers: str | None = None,
                         topic: str = ORDER_TOPIC) -> DataFrame:
    """Serialise decoded orders as JSON messages; publish them, unkeyed, when a broker is
    given. Returns the messages."""
    messages = order_messages(decode_order_payloads(spark, base_dir))
    if bootstrap_servers:
        from shopflow.sinks.kafka import publish
        publish(messages, bootstrap_servers, topic)
    return messages


def feed_health(records: DataFrame) -> DataFrame:
    """Ingest health counts for a record feed, from one aggregation by payload value.

    ``records``; ``undecodable`` (NULL, empty or not one JSON object);
    ``missing_event_time`` and ``missing_amount`` among decodable records; and
    ``repeated_values``, non-NULL values minus distinct non-NULL values.
    """
    # Decoding depends on the value alone, so count records per distinct value first
    # (partial aggregation collapses resent copies) and decode each distinct value once.
    per_value = records.groupBy("value").agg(F.count(F.lit(1)).alias("n"))
    text = payload_text("value")
    parsed = (per_value.select("value", "n", parse_objects(text, "amount DOUBLE, timestamp STRING").alias("p"))
              .select("value", "n", single_object(F.col("p")).alias("p")))
    n = F.col("n")
    ok = F.col("p").isNotNull()
    zero = F.lit(0).cast("long")
    return parsed.agg(
        F.coalesce(F.sum(n), zero).alias("records"),
        F.coalesce(F.sum(F.when(~ok, n)), zero).alias("undecodable"),
        F.coalesce(F.sum(F.when(ok & parse_event_time(F.col("p.timestamp")).isNull(), n)),
                   zero).alias("missing_event_time"),
        F.coalesce(F.sum(F.when(ok & F.col("p.amount").isNull(), n)), zero).alias("missing_amount"),
        (F.coalesce(F.sum(F.when(F.col("value").isNotNull(), n)), zero)
         - F.count("value")).alias("repeated_values"),
    )


def order_feed_validation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ingest health metrics of the order feed (one row)."""
    return feed_health(order_records(spark, base_dir))


def tier_revenue(decoded: DataFrame, tiers: DataFrame, window: str = "1 minute",
                 join_strategy: str = "auto") -> DataFrame:
    """Orders and order value per event-time window and membership tier.

    Orders are first aggregated per window and buyer, so a buyer placing a large share
    of all orders becomes one row per window before the join to the tier lookup.
    """
    orders = decoded.where((F.col("type") == F.lit("order")) & F.col("event_time").isNotNull())
    per_buyer = (orders.groupBy(F.window("event_time", window).alias("w"), "user_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.sum(money_exact(F.col("amount"))).alias("amt"),
                      F.sum(money_spill(F.col("amount"))).alias("spill")))
    with_tier = lookup_join(per_buyer, tiers.select("user_id", "vip_level"), ["user_id"],
                            how="left", strategy=join_strategy)
    return (with_tier.groupBy("w", "vip_level")
            .agg(F.sum("n").alias("order_count"),
                 combine_money(F.sum("amt"), F.sum("spill")).alias("total_amount"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "vip_level", "order_count", "total_amount"))


def vip_revenue_per_minute(spark: SparkSession, base_dir: str, window: str = "1 minute",
                           join_strategy: str = "auto") -> DataFrame:
    """Order count and value per membership tier and minute."""
    decoded = decode_order_payloads(spark, base_dir).select("type", "user_id", "amount", "event_time")
    tiers = read_table(spark, base_dir, "member_tiers", MEMBER_TIERS_SCHEMA)
    return tier_revenue(decoded, tiers, window, join_strategy)


def is_usable() -> Column:
    """Whether a decoded order record says which order, how much and when."""
    return F.col("order_id").isNotNull() & F.col("amount").isNotNull() & F.col("event_time").isNotNull()


def write_ledger(records: DataFrame, ledger: str, quarantine: str) -> DataFrame:
    """Sort raw order ``records`` into two Parquet folders, replacing earlier ones.

    ``ledger`` gets one row per order event: its payload fields, ``first_seen`` (the earliest
    broker time) and ``copies``. Usable records that agree in all six fields, NULL included, are
    copies of one event, so a shop's resent messages count once. ``quarantine`` gets every other
    record with its place in the topic and its raw value. Returns the ledger.

    Records are decoded once, into a table that both outputs read; it holds the raw value of
    quarantined records only. Copies merge in each task before the shuffle.
    """
    decoded = decode_records(records, ORDER_FIELDS, keep=(*RECORD_COLUMNS, "value"))
    sorted_out = materialize(decoded.withColumn("usable", is_usable())
                             .withColumn("value", F.when(~F.col("usable"), F.col("value"))), "order-ledger-input")
    replace_table(sorted_out.where(~F.col("usable")).select(*RECORD_COLUMNS, "broker_time", "value"), quarantine)
    events = sorted_out.where("usable").groupBy(*EVENT_FIELDS).agg(
        F.min("broker_time").alias("first_seen"), F.count(F.lit(1)).alias("copies"))
    return replace_table(events, ledger)


def order_ledger(spark: SparkSession, base_dir: str, output: str | None = None,
                 quarantine: str | None = None) -> DataFrame:
    """ETL: the order feed as a ledger of distinct events, with a quarantine of the records
    that lack an order id, amount or time. Returns the ledger."""
    return write_ledger(order_records(spark, base_dir), output or fresh_dir(spark, "order_ledger"),
                        quarantine or fresh_dir(spark, "order_quarantine"))
