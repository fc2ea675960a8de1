"""Batch jobs over the ad view and ad click feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopflow.functions.payloads import AD_CLICK_FIELDS, AD_VIEW_FIELDS, decode_records
from shopflow.operators.windows import utc_day
from shopflow.sources.records import AD_CLICK_TOPIC, AD_VIEW_TOPIC, read_archived_topic

_AD_FIELDS_SQL = r"""
       CASE WHEN ok THEN json_extract_string(j, '$.type') END AS type,
       CASE WHEN ok THEN json_extract_string(j, '$.ad_id') END AS ad_id,
       {ad_type} AS ad_type,
       CASE WHEN ok AND regexp_full_match(json_extract_string(j, '$.timestamp'),
                 '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}')
            THEN timezone('UTC', try_strptime(json_extract_string(j, '$.timestamp'), '%Y-%m-%d %H:%M:%S'))
       END AS event_time
"""

_AD_SOURCE_SQL = """(SELECT topic, "partition", "offset", broker_time, ok, CASE WHEN ok THEN txt END AS j
      FROM (SELECT topic, "partition", "offset", "timestamp" AS broker_time, txt,
                   coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT', false) AS ok
            FROM (SELECT *, decode(value) AS txt FROM {table})))"""

# Decoded ad view and click records in DuckDB SQL.
DECODED_AD_EVENTS_SQL = (
    'SELECT topic, "partition", "offset", broker_time,'
    + _AD_FIELDS_SQL.format(ad_type="CASE WHEN ok THEN json_extract_string(j, '$.ad_type') END")
    + "FROM " + _AD_SOURCE_SQL.format(table="ad_view_feed")
    + '\nUNION ALL\nSELECT topic, "partition", "offset", broker_time,'
    + _AD_FIELDS_SQL.format(ad_type="CAST(NULL AS VARCHAR)")
    + "FROM " + _AD_SOURCE_SQL.format(table="ad_click_feed")
)

AD_CLICK_THROUGH_SQL = f"""
WITH e AS ({DECODED_AD_EVENTS_SQL}),
v AS (SELECT ad_id, event_time FROM e WHERE topic = 'ad_views' AND ad_id IS NOT NULL),
c AS (SELECT "partition", "offset", ad_id, event_time FROM e WHERE topic = 'ad_clicks' AND ad_id IS NOT NULL),
attributed AS (
  SELECT c.ad_id, count(*) AS attributed_clicks FROM c
  WHERE EXISTS (SELECT 1 FROM v WHERE v.ad_id = c.ad_id
                AND v.event_time <= c.event_time AND c.event_time <= v.event_time + INTERVAL 1 MINUTE)
  GROUP BY c.ad_id),
views AS (SELECT ad_id, count(*) AS views FROM v GROUP BY ad_id),
clicks AS (SELECT ad_id, count(*) AS clicks FROM c GROUP BY ad_id)
SELECT ad_id, coalesce(views.views, 0) AS views, coalesce(clicks.clicks, 0) AS clicks,
       coalesce(attributed.attributed_clicks, 0) AS attributed_clicks
FROM views FULL OUTER JOIN clicks USING (ad_id) LEFT JOIN attributed USING (ad_id)
"""

# Every view/click pair of the same ad with the click at most one minute after the view.
AD_ATTRIBUTION_PAIRS_SQL = f"""
WITH e AS ({DECODED_AD_EVENTS_SQL}),
v AS (SELECT ad_id, event_time FROM e WHERE topic = 'ad_views' AND ad_id IS NOT NULL AND event_time IS NOT NULL),
c AS (SELECT ad_id, event_time FROM e WHERE topic = 'ad_clicks' AND ad_id IS NOT NULL AND event_time IS NOT NULL)
SELECT v.ad_id, v.event_time AS view_time, c.event_time AS click_time
FROM v JOIN c ON v.ad_id = c.ad_id
 AND c.event_time >= v.event_time AND c.event_time <= v.event_time + INTERVAL 1 MINUTE
"""

# Views per day and format, with the clicks whose last view within a minute before they are.
AD_FORMAT_PERFORMANCE_SQL = f"""
WITH e AS (SELECT * FROM ({DECODED_AD_EVENTS_SQL}) WHERE ad_id IS NOT NULL AND event_time IS NOT NULL),
v AS (SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS day FROM e WHERE topic = 'ad_views'),
c AS (SELECT * FROM e WHERE topic = 'ad_clicks'),
credited AS (
  SELECT v.day, v.ad_type FROM c JOIN v ON v.ad_id = c.ad_id
   AND v.event_time <= c.event_time AND c.event_time <= v.event_time + INTERVAL 1 MINUTE
  QUALIFY row_number() OVER (PARTITION BY c."partition", c."offset"
          ORDER BY v.event_time DESC, v.broker_time DESC, v."partition" DESC, v."offset" DESC) = 1),
clicks AS (SELECT day, ad_type, count(*) AS clicks FROM credited GROUP BY ALL),
views AS (SELECT day, ad_type, count(*) AS views FROM v GROUP BY ALL)
SELECT views.day, views.ad_type, views.views, coalesce(clicks.clicks, 0) AS clicks,
       coalesce(clicks.clicks, 0) / views.views AS click_rate
FROM views LEFT JOIN clicks ON views.day = clicks.day AND views.ad_type IS NOT DISTINCT FROM clicks.ad_type
"""

_MINUTE_US = 60_000_000


def decode_views(records: DataFrame) -> DataFrame:
    return decode_records(records, AD_VIEW_FIELDS)


def decode_clicks(records: DataFrame) -> DataFrame:
    """Click records decoded; clicks carry no ad type, so ``ad_type`` is NULL."""
    decoded = decode_records(records, AD_CLICK_FIELDS)
    return decoded.select("topic", "partition", "offset", "broker_time", "type", "ad_id",
                          F.lit(None).cast("string").alias("ad_type"), "event_time")


def decode_ad_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Ad view and click records decoded into typed columns, one row per record."""
    views = decode_views(read_archived_topic(spark, base_dir, AD_VIEW_TOPIC))
    clicks = decode_clicks(read_archived_topic(spark, base_dir, AD_CLICK_TOPIC))
    return views.unionByName(clicks)


def click_through(views: DataFrame, clicks: DataFrame, within_minutes: int = 1) -> DataFrame:
    """Per ad: views, clicks and attributed clicks, in one pass over each feed.

    A click is attributed when some view of the same ad has time v with
    v <= click time <= v + ``within_minutes``. Rather than pairing every view with every
    click, each click only asks for the latest view at or before it:

    1. events are first counted per (ad, kind, instant), so repeated instants of a hot
       ad collapse to one row (partial aggregation absorbs them before the shuffle);
    2. instants are cut into (ad, time bucket) groups one attribution span wide, and each
       view instant is also copied into the following bucket;
    3. a running maximum of view time inside each group answers the question, and the
       counts carried along give views, clicks and attributed clicks per ad.

    A group holds at most the distinct instants of one ad in two spans, a bound set by
    the clock rather than by the data, so an ad drawing most views never lands whole in
    one task. Events without a time only count.
    """
    span_us = int(within_minutes) * _MINUTE_US
    events = (views.select("ad_id", F.col("event_time").alias("t"), F.lit(True).alias("is_view"))
              .unionByName(clicks.select("ad_id", F.col("event_time").alias("t"),
                                         F.lit(False).alias("is_view")))
              .where(F.col("ad_id").isNotNull()))
    instants = (events.groupBy("ad_id", "is_view", F.unix_micros("t").alias("_us"))
                .agg(F.count(F.lit(1)).alias("_n")))
    bucket = F.floor(F.col("_us") / F.lit(span_us)).cast("long")
    buckets = (F.when(F.col("_us").isNull(), F.array(F.lit(None).cast("long")))
               .when(F.col("is_view"), F.array(bucket, bucket + 1))
               .otherwise(F.array(bucket)))
    # ``_copy`` is 1 for the extra copy of a view instant in the following bucket.
    placed = instants.select("ad_id", "is_view", "_us", "_n",
                             F.posexplode(buckets).alias("_copy", "_bucket"))
    # Views sort before clicks at the same instant, so an equal time attributes.
    order = Window.partitionBy("ad_id", "_bucket").orderBy(
        F.col("_us"), F.col("is_view").desc()).rowsBetween(Window.unboundedPreceding, 0)
    latest_view = F.max(F.when(F.col("is_view"), F.col("_us"))).over(order)
    flagged = placed.withColumn("_latest_view", latest_view)
    attributed = (~F.col("is_view") & F.col("_us").isNotNull()
                  & (F.col("_latest_view") >= F.col("_us") - F.lit(span_us)))
    zero = F.lit(0).cast("long")
    return flagged.groupBy("ad_id").agg(
        F.coalesce(F.sum(F.when(F.col("is_view") & (F.col("_copy") == 0), F.col("_n"))), zero).alias("views"),
        F.coalesce(F.sum(F.when(~F.col("is_view"), F.col("_n"))), zero).alias("clicks"),
        F.coalesce(F.sum(F.when(attributed, F.col("_n"))), zero).alias("attributed_clicks"))


def ad_click_through(spark: SparkSession, base_dir: str, within_minutes: int = 1) -> DataFrame:
    """Views, clicks and clicks attributable to a view within the minute before, per ad."""
    views = decode_views(read_archived_topic(spark, base_dir, AD_VIEW_TOPIC))
    clicks = decode_clicks(read_archived_topic(spark, base_dir, AD_CLICK_TOPIC))
    return click_through(views, clicks, within_minutes)


def format_performance(views: DataFrame, clicks: DataFrame, within_minutes: int = 1) -> DataFrame:
    """Per day and ad format: views and the clicks credited to them, as a share too.

    A click is credited to the last view of its ad at or before it, if that is at most
    ``within_minutes`` earlier; of views at one instant, to the one that reached the broker
    last. No view meets a click: as in ``click_through``, equal instants are counted first and
    each view instant stands in the time bucket of its ad and in the next one. There, the last
    view is carried along in order of time, and each click takes it over with its format.
    """
    span_us = int(within_minutes) * _MINUTE_US
    arrived = F.struct("broker_time", "partition", "offset")
    seen = views.select("ad_id", "ad_type", "event_time", F.lit(True).alias("is_view"), arrived.alias("arrived"))
    clicked = clicks.select("ad_id", F.lit(None).cast("string").alias("ad_type"), "event_time",
                            F.lit(False).alias("is_view"), F.lit(None).cast(seen.schema["arrived"].dataType).alias("arrived"))
    instants = (seen.unionByName(clicked).where(F.col("ad_id").isNotNull() & F.col("event_time").isNotNull())
                .groupBy("ad_id", "is_view", "ad_type", F.unix_micros("event_time").alias("us"))
                .agg(F.count(F.lit(1)).alias("n"), F.max("arrived").alias("arrived")))
    bucket = F.floor(F.col("us") / F.lit(span_us)).cast("long")
    placed = instants.select("*", F.posexplode(F.when(F.col("is_view"), F.array(bucket, bucket + 1))
                                               .otherwise(F.array(bucket))).alias("copy", "bucket"))
    order = (Window.partitionBy("ad_id", "bucket").orderBy("us", F.desc("is_view"), "arrived")
             .rowsBetween(Window.unboundedPreceding, 0))
    view = F.when(F.col("is_view"), F.struct("us", "ad_type"))
    credited = placed.withColumn("view", F.last(view, ignorenulls=True).over(order))
    counted = F.when(F.col("is_view"), F.col("copy") == 0).otherwise(F.col("view.us") >= F.col("us") - span_us)
    n_views = F.sum(F.when(F.col("is_view"), F.col("n")).otherwise(0))
    n_clicks = F.sum(F.when(F.col("is_view"), 0).otherwise(F.col("n")))
    return (credited.where(counted)
            .groupBy(utc_day(F.timestamp_micros("view.us")).alias("day"), F.col("view.ad_type").alias("ad_type"))
            .agg(n_views.alias("views"), n_clicks.alias("clicks"), (n_clicks / n_views).alias("click_rate")))


def ad_format_performance(spark: SparkSession, base_dir: str, within_minutes: int = 1) -> DataFrame:
    """Views and earned clicks per day and ad format, each click credited to one view."""
    views = decode_views(read_archived_topic(spark, base_dir, AD_VIEW_TOPIC))
    clicks = decode_clicks(read_archived_topic(spark, base_dir, AD_CLICK_TOPIC))
    return format_performance(views, clicks, within_minutes)
