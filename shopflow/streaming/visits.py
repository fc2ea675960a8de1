"""Visits of the website's users, each written when it has ended."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans.visits import GAP_HOURS, read_events, visits
from shopflow.session import fresh_dir
from shopflow.streaming.feeds import DEFAULT_SLICES, drive, table_feed
from shopflow.streaming.runner import start_query

VISIT_SCHEMA = "user_id BIGINT, visit_start TIMESTAMP, visit_end TIMESTAMP, event_count BIGINT, total_value DOUBLE"


def start_visits(events: DataFrame, output: str, checkpoint: str, trigger: dict, gap_hours: int = GAP_HOURS,
                 delay: str = "1 hour", state_partitions: int | None = None,
                 state_store: str | None = None) -> StreamingQuery:
    """Append each visit to a Parquet folder once no event in time can prolong it."""
    timed = events.withColumn("ts", F.col("ts").cast("timestamp")).withWatermark("ts", delay)
    writer = (visits(timed, gap_hours).writeStream.outputMode("append").format("parquet")
              .option("path", output).option("checkpointLocation", checkpoint).trigger(**trigger))
    return start_query(writer, events.sparkSession, state_partitions, state_store)


def stream_user_visits(spark: SparkSession, base_dir: str, output: str | None = None, checkpoint: str | None = None,
                       slices: int = DEFAULT_SLICES, gap_hours: int = GAP_HOURS, delay: str = "1 hour",
                       state_partitions: int | None = None, state_store: str | None = None) -> DataFrame:
    """The event log replayed in order of time, as visits. Events more than ``delay`` behind the
    latest one are dropped if their visit has been written. Returns the visits that have ended."""
    output = output or fresh_dir(spark, "visits")
    checkpoint = checkpoint or fresh_dir(spark, "visits-checkpoint")

    def start(streams: Sequence[DataFrame], trigger: dict) -> StreamingQuery:
        return start_visits(streams[0], output, checkpoint, trigger, gap_hours, delay, state_partitions, state_store)

    drive(table_feed(read_events(spark, base_dir), slices, "visits", "ts"), start)
    return spark.read.schema(VISIT_SCHEMA).parquet(output)
