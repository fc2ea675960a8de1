"""Joining two ad streams in event time: views with their clicks, and views without any."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans.ads import decode_clicks, decode_views
from shopflow.session import fresh_dir
from shopflow.sources.records import AD_CLICK_TOPIC, AD_VIEW_TOPIC
from shopflow.streaming.feeds import DEFAULT_SLICES, drive, topic_feeds
from shopflow.streaming.runner import start_query

PAIR_SCHEMA = "ad_id STRING, view_time TIMESTAMP, click_time TIMESTAMP"
UNCLICKED_SCHEMA = "partition INT, offset BIGINT, ad_id STRING, view_time TIMESTAMP"
# Partitions over which the join state of one hot ad is spread.
SALT_BUCKETS = 32
# An ad is hot from this share of all views on, so there are at most 100 such ads.
HOT_SHARE = 0.01


def _span(time: Column, within: str) -> Column:
    """The number of the time span that ``time`` lies in. Spans are an eighth longer than
    ``within``, as a day can have 25 hours."""
    length = F.expr(f"unix_micros(timestamp_micros(0) + INTERVAL {within})")
    return F.floor(F.unix_micros(time) / F.greatest(length + F.floor(length / 8), F.lit(1)))


def frequent_ads(view_records: DataFrame, share: float = HOT_SHARE, within: str | None = None) -> list[str]:
    """The ads that draw at least ``share`` of the archived views, at most 1 / ``share``. With
    ``within``, an ad must draw them in a single time span of about that length."""
    views = decode_views(view_records).where("ad_id IS NOT NULL")
    span = F.lit(0) if within is None else _span(F.col("event_time"), within)
    counts = views.groupBy("ad_id", span.alias("span")).count()
    total = counts.agg(F.sum("count").alias("total"))
    hot = counts.join(F.broadcast(total), F.col("count") >= F.col("total") * share)
    return sorted({row.ad_id for row in hot.select("ad_id").collect()})


def join_clicks(view_records: DataFrame, click_records: DataFrame, how: str = "inner", within: str = "1 minute",
                delay: str = "1 minute", hot_ads: Sequence[str] = (),
                salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Views (partition, offset, ad_id, view_time) joined to the clicks (click_time) of the
    same ad with view_time <= click_time <= view_time + ``within`` (both bounds inclusive).
    With ``how`` = ``left_outer``, a view that no click reaches comes out once, with a NULL
    click_time, when the watermark has passed its last chance.

    Each side has a watermark of ``delay``; with both time bounds in the condition,
    Spark evicts views once no later click can reach them and clicks once no later view
    can, so state stays bounded by the watermark and the interval.

    Join state is keyed by ad and by a time span a little longer than ``within``. Each click
    is kept for its own span and for the one before, so a view meets only the clicks of about
    two spans, and meets each of them once, however much of the feed one micro-batch holds.

    One ad can still draw many views within one span. Each view of one of the ``hot_ads``
    therefore gets one of ``salt_buckets`` salts at random, and each click on
    it is copied to every salt: a pair still meets exactly once (under the view's salt),
    while the ad's state and work spread over ``salt_buckets`` partitions. Other ads have
    one salt. These settings and ``within`` must stay the same for the life of a checkpoint,
    or clicks miss views kept under other keys.
    """
    hot = F.col("ad_id").isin(list(hot_ads))
    views = (decode_views(view_records)
             .where(F.col("ad_id").isNotNull() & F.col("event_time").isNotNull())
             .select("partition", "offset", "ad_id", F.col("event_time").alias("view_time"),
                     _span(F.col("event_time"), within).alias("view_span"),
                     F.when(hot, F.floor(F.rand() * salt_buckets).cast("int")).otherwise(0).alias("view_salt"))
             .withWatermark("view_time", delay))
    click_span = _span(F.col("event_time"), within)
    clicks = (decode_clicks(click_records)
              .where(F.col("ad_id").isNotNull() & F.col("event_time").isNotNull())
              .withColumn("click_span", F.explode(F.array(click_span, click_span - 1)))
              .select(F.col("ad_id").alias("click_ad_id"), F.col("event_time").alias("click_time"), "click_span",
                      F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(salt_buckets - 1)))
                                .otherwise(F.array(F.lit(0)))).alias("click_salt"))
              .withWatermark("click_time", delay))
    condition = ((F.col("ad_id") == F.col("click_ad_id"))
                 & (F.col("view_span") == F.col("click_span"))
                 & (F.col("view_salt") == F.col("click_salt"))
                 & (F.col("click_time") >= F.col("view_time"))
                 & (F.col("click_time") <= F.col("view_time") + F.expr(f"INTERVAL {within}")))
    return views.join(clicks, condition, how).select("partition", "offset", "ad_id", "view_time", "click_time")


def start_attribution(view_records: DataFrame, click_records: DataFrame, output: str,
                      checkpoint: str, trigger: dict, within: str = "1 minute",
                      delay: str = "1 minute", state_partitions: int | None = None,
                      state_store: str | None = None, hot_ads: Sequence[str] = (),
                      salt_buckets: int = SALT_BUCKETS) -> StreamingQuery:
    """Append each pair once to a Parquet folder."""
    pairs = join_clicks(view_records, click_records, "inner", within, delay, hot_ads, salt_buckets)
    writer = (pairs.select("ad_id", "view_time", "click_time").writeStream.outputMode("append").format("parquet").option("path", output)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    return start_query(writer, view_records.sparkSession, state_partitions, state_store)


def start_unclicked_views(view_records: DataFrame, click_records: DataFrame, output: str,
                          checkpoint: str, trigger: dict, within: str = "1 minute",
                          delay: str = "1 minute", state_partitions: int | None = None,
                          state_store: str | None = None, hot_ads: Sequence[str] = (),
                          salt_buckets: int = SALT_BUCKETS) -> StreamingQuery:
    """Append each view that no click follows in time to a Parquet folder, once."""
    views = join_clicks(view_records, click_records, "left_outer", within, delay, hot_ads, salt_buckets)
    writer = (views.where("click_time IS NULL").drop("click_time").writeStream.outputMode("append")
              .format("parquet").option("path", output).option("checkpointLocation", checkpoint).trigger(**trigger))
    return start_query(writer, view_records.sparkSession, state_partitions, state_store)


def _ad_job(spark: SparkSession, base_dir: str | None, label: str, start_job: Callable[..., StreamingQuery],
            schema: str, bootstrap_servers, output, checkpoint, slices, within, delay, trigger_interval,
            state_partitions, timeout_seconds, state_store, hot_ads, salt_buckets, max_offsets_per_trigger) -> DataFrame:
    output = output or fresh_dir(spark, label)
    checkpoint = checkpoint or fresh_dir(spark, f"{label}-checkpoint")
    feeds = topic_feeds(spark, base_dir, [AD_VIEW_TOPIC, AD_CLICK_TOPIC], bootstrap_servers, slices,
                        label, max_offsets_per_trigger=max_offsets_per_trigger)
    if hot_ads is None:
        hot_ads = frequent_ads(feeds.replays[0].data, within=within) if feeds.replays else ()

    def start(streams: Sequence[DataFrame], trigger: dict) -> StreamingQuery:
        return start_job(streams[0], streams[1], output, checkpoint, trigger, within, delay,
                         state_partitions, state_store, hot_ads, salt_buckets)

    drive(feeds, start, trigger_interval, timeout_seconds)
    return spark.read.schema(schema).parquet(output)


def stream_ad_attribution(spark: SparkSession, base_dir: str | None = None,
                          bootstrap_servers: str | None = None, output: str | None = None,
                          checkpoint: str | None = None, slices: int = DEFAULT_SLICES,
                          within: str = "1 minute", delay: str = "1 minute",
                          trigger_interval: str = "10 seconds",
                          state_partitions: int | None = None,
                          timeout_seconds: float | None = None,
                          state_store: str | None = None, hot_ads: Sequence[str] | None = None,
                          salt_buckets: int = SALT_BUCKETS,
                          max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Every view paired with every click of the same ad within a minute after it, from
    the ad_views and ad_clicks streams. Returns the pairs appended so far.

    ``hot_ads`` names the ads whose state is spread over many partitions. Without it, a
    replay takes those that are frequent in one time span of the archive, and a live run
    takes none.
    """
    return _ad_job(spark, base_dir, "ad_attribution", start_attribution, PAIR_SCHEMA, bootstrap_servers, output,
                   checkpoint, slices, within, delay, trigger_interval, state_partitions, timeout_seconds,
                   state_store, hot_ads, salt_buckets, max_offsets_per_trigger)


def stream_unclicked_views(spark: SparkSession, base_dir: str | None = None,
                           bootstrap_servers: str | None = None, output: str | None = None,
                           checkpoint: str | None = None, slices: int = DEFAULT_SLICES,
                           within: str = "1 minute", delay: str = "1 minute",
                           trigger_interval: str = "10 seconds",
                           state_partitions: int | None = None,
                           timeout_seconds: float | None = None,
                           state_store: str | None = None, hot_ads: Sequence[str] | None = None,
                           salt_buckets: int = SALT_BUCKETS,
                           max_offsets_per_trigger: int | None = None) -> DataFrame:
    """The views that no click of the same ad follows within a minute, from the ad_views and
    ad_clicks streams, each as soon as the watermarks rule a click out. Returns the views
    appended so far; ``hot_ads`` works as in ``stream_ad_attribution``."""
    return _ad_job(spark, base_dir, "unclicked_views", start_unclicked_views, UNCLICKED_SCHEMA, bootstrap_servers, output,
                   checkpoint, slices, within, delay, trigger_interval, state_partitions, timeout_seconds,
                   state_store, hot_ads, salt_buckets, max_offsets_per_trigger)
