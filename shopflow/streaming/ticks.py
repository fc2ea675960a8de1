"""Streaming jobs over rate-source ticks ``(timestamp, value)``.

* ``stream_error_monitor``  -- pass ticks through, reporting running record/error totals;
* ``stream_batch_delivery`` -- double each value and deliver each micro-batch exactly once;
* ``ticks_to_jdbc_table``   -- the same batches appended to a relational table.

Live, the input is a rate source (5 rows per second); otherwise the rate_ticks table is
replayed in value order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans.ticks import is_error_tick
from shopflow.session import fresh_dir
from shopflow.sinks.batches import (BATCH_ID, BatchFolderWriter, read_batches, read_delivered,
                                    write_batch)
from shopflow.sinks.jdbc import JdbcBatchAppender
from shopflow.sources.tables import RATE_TICKS_SCHEMA, read_table
from shopflow.streaming.feeds import DEFAULT_SLICES, Feeds, drive, table_feed
from shopflow.streaming.metrics import RunningTotals
from shopflow.streaming.runner import start_query

MONITOR_SCHEMA = "timestamp TIMESTAMP, value BIGINT, processed_val STRING"
DOUBLED_SCHEMA = "timestamp TIMESTAMP, value BIGINT, doubled_value BIGINT"
METRICS_NAME = "tick_metrics"
COUNTS_SCHEMA = "total BIGINT, error BIGINT"

# Reference SQL (DuckDB): the monitor passes every tick through with its value as text,
# and delivery hands on every tick with its value doubled.
MONITORED_TICKS_SQL = """
SELECT "timestamp", value, CAST(value AS VARCHAR) AS processed_val FROM rate_ticks
"""
DOUBLED_TICKS_SQL = """
SELECT "timestamp", value, value * 2 AS doubled_value FROM rate_ticks
"""


def rate_source(spark: SparkSession, rows_per_second: int = 5,
                rows_per_batch: int | None = None) -> DataFrame:
    """A live rate source: ``timestamp`` and consecutive ``value`` from 0.

    With ``rows_per_batch`` every micro-batch holds exactly that many rows, whatever the
    wall-clock pace (the ``rate-micro-batch`` source), which makes runs repeatable.
    """
    if rows_per_batch:
        return (spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", str(rows_per_batch)).load())
    return spark.readStream.format("rate").option("rowsPerSecond", str(rows_per_second)).load()


def tick_feeds(spark: SparkSession, base_dir: str | None, live: bool, rows_per_second: int,
               slices: int, label: str, rows_per_batch: int | None = None) -> Feeds:
    if live:
        return Feeds(live=[rate_source(spark, rows_per_second, rows_per_batch)])
    return table_feed(read_table(spark, base_dir, "rate_ticks", RATE_TICKS_SCHEMA), slices, label,
                      order_col="value")


def monitored(ticks: DataFrame) -> DataFrame:
    """Ticks passed through with ``processed_val``, the value as decimal text."""
    return ticks.select("timestamp", "value", F.col("value").cast("string").alias("processed_val"))


class MonitorWriter:
    """``foreachBatch`` writer of the monitor: stores each batch's rows and its counts.

    For batch N it counts ``total`` rows and ``error`` rows (values divisible by 3) in
    one aggregate over the persisted batch, stores the rows and the counts under batch
    id N (a repeated batch replaces its own earlier attempt), and adds the counts to the
    running totals. The counts live next to the output, so totals survive restarts.
    """

    def __init__(self, output: str, counts_path: str, totals: RunningTotals):
        self.output = output
        self.counts_path = counts_path
        self.totals = totals

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts = batch.agg(F.count(F.lit(1)).alias("total"),
                               F.count_if(is_error_tick(F.col("value"))).alias("error")).first()
            if counts["total"]:
                write_batch(batch, batch_id, self.output)
            spark = batch.sparkSession
            write_batch(spark.createDataFrame([(counts["total"], counts["error"])], COUNTS_SCHEMA),
                        batch_id, self.counts_path)
            self.totals.record(batch_id, counts.asDict())
        finally:
            batch.unpersist()


def restore_totals(spark: SparkSession, counts_path: str, totals: RunningTotals) -> None:
    """Seed ``totals`` with the counts stored before a restart: the newest batch on its own
    (it may run again), all earlier ones summed on the cluster into one row."""
    counts = read_batches(spark, counts_path, COUNTS_SCHEMA)
    newest = counts.agg(F.max(BATCH_ID)).first()[0]
    if newest is None:
        return
    earlier = counts.where(F.col(BATCH_ID) < F.lit(newest)).agg(
        F.sum("total").alias("total"), F.sum("error").alias("error")).first()
    totals.seed(earlier.asDict(), newest - 1)
    last = counts.where(F.col(BATCH_ID) == F.lit(newest)).first()
    totals.record(newest, {"total": last["total"], "error": last["error"]})


def start_monitor(ticks: DataFrame, writer: MonitorWriter, checkpoint: str,
                  trigger: dict) -> StreamingQuery:
    stream = (monitored(ticks).writeStream.foreachBatch(writer)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    return start_query(stream, ticks.sparkSession)


def stream_error_monitor(spark: SparkSession, base_dir: str | None = None, live: bool = False,
                         rows_per_second: int = 5, output: str | None = None,
                         checkpoint: str | None = None, slices: int = DEFAULT_SLICES,
                         trigger_interval: str = "3 seconds",
                         timeout_seconds: float | None = None,
                         totals: RunningTotals | None = None,
                         rows_per_batch: int | None = None) -> DataFrame:
    """Pass a tick stream through while reporting running record and error totals after
    each batch. Returns the rows written; ``totals`` (if given) holds the final counts.

    The per-batch counts are stored beside the output (``output + "-counts"``), so a job
    restarted on the same checkpoint and output continues its totals.
    """
    output = output or fresh_dir(spark, "tick_monitor")
    checkpoint = checkpoint or fresh_dir(spark, "tick_monitor-checkpoint")
    counts_path = output.rstrip("/") + "-counts"
    totals = totals if totals is not None else RunningTotals(METRICS_NAME)
    restore_totals(spark, counts_path, totals)
    writer = MonitorWriter(output, counts_path, totals)
    feeds = tick_feeds(spark, base_dir, live, rows_per_second, slices, "tick_monitor",
                       rows_per_batch)

    def start(streams: Sequence[DataFrame], trigger: dict) -> StreamingQuery:
        return start_monitor(streams[0], writer, checkpoint, trigger)

    drive(feeds, start, trigger_interval, timeout_seconds)
    return read_delivered(spark, output, MONITOR_SCHEMA)


def doubled(ticks: DataFrame) -> DataFrame:
    return ticks.select("timestamp", "value", (F.col("value") * F.lit(2)).alias("doubled_value"))


def start_delivery(ticks: DataFrame, writer_fn, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Hand each micro-batch of doubled ticks and its id to ``writer_fn``."""
    writer = (doubled(ticks).writeStream.foreachBatch(writer_fn)
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    return start_query(writer, ticks.sparkSession)


def stream_batch_delivery(spark: SparkSession, base_dir: str | None = None, live: bool = False,
                          rows_per_second: int = 5, output: str | None = None,
                          checkpoint: str | None = None, slices: int = DEFAULT_SLICES,
                          trigger_interval: str = "10 seconds",
                          timeout_seconds: float | None = None,
                          rows_per_batch: int | None = None) -> DataFrame:
    """Double each tick and deliver every micro-batch once, idempotently per batch id.
    Returns everything delivered."""
    output = output or fresh_dir(spark, "tick_delivery")
    checkpoint = checkpoint or fresh_dir(spark, "tick_delivery-checkpoint")
    writer = BatchFolderWriter(output)
    feeds = tick_feeds(spark, base_dir, live, rows_per_second, slices, "tick_delivery",
                       rows_per_batch)

    def start(streams: Sequence[DataFrame], trigger: dict) -> StreamingQuery:
        return start_delivery(streams[0], writer, checkpoint, trigger)

    drive(feeds, start, trigger_interval, timeout_seconds)
    return read_delivered(spark, output, DOUBLED_SCHEMA)


def ticks_to_jdbc_table(spark: SparkSession, url: str, table: str, base_dir: str | None = None,
                        live: bool = False, rows_per_second: int = 5,
                        properties: dict[str, str] | None = None,
                        checkpoint: str | None = None, slices: int = DEFAULT_SLICES,
                        trigger_interval: str = "10 seconds",
                        timeout_seconds: float | None = None) -> DataFrame:
    """Append each micro-batch of doubled ticks to ``table`` at ``url``; a retried batch is
    skipped. Returns the table's contents."""
    checkpoint = checkpoint or fresh_dir(spark, "tick_jdbc-checkpoint")
    writer = JdbcBatchAppender(url, table, properties)
    feeds = tick_feeds(spark, base_dir, live, rows_per_second, slices, "tick_jdbc")

    def start(streams: Sequence[DataFrame], trigger: dict) -> StreamingQuery:
        return start_delivery(streams[0], writer, checkpoint, trigger)

    drive(feeds, start, trigger_interval, timeout_seconds)
    return spark.read.jdbc(url, table, properties=properties or {}).select(
        "timestamp", "value", "doubled_value")
