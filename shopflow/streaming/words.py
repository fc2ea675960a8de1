"""Running word counts over a stream of text lines (update mode, upserted per batch)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shopflow.plans.words import count_words
from shopflow.session import fresh_dir
from shopflow.sinks.batches import ChangeLogWriter, read_latest
from shopflow.sources.tables import TEXT_LINES_SCHEMA, read_table
from shopflow.streaming.feeds import DEFAULT_SLICES, Feeds, drive, table_feed
from shopflow.streaming.runner import start_query

WORD_COUNT_SCHEMA = "word STRING, count BIGINT"


def start_word_counts(lines: DataFrame, output: str, checkpoint: str, trigger: dict,
                      state_partitions: int | None = None,
                      state_store: str | None = "rocksdb") -> StreamingQuery:
    """Keep a count per word across batches; after each batch, store the words whose
    counts changed with their new totals (a change log keyed by word).

    Nothing ever expires from this state (one entry per distinct word), so it lives in
    the RocksDB state store by default rather than on the executors' heaps.
    """
    counts = count_words(lines)
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(ChangeLogWriter(output))
              .option("checkpointLocation", checkpoint).trigger(**trigger))
    return start_query(writer, lines.sparkSession, state_partitions, state_store)


def stream_word_frequencies(spark: SparkSession, base_dir: str | None = None,
                            lines_dir: str | None = None, output: str | None = None,
                            checkpoint: str | None = None, slices: int = DEFAULT_SLICES,
                            trigger_interval: str = "10 seconds",
                            state_partitions: int | None = None,
                            state_store: str | None = "rocksdb",
                            timeout_seconds: float | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Running word counts. Live, lines are text files arriving in ``lines_dir`` (one line
    per row, like a socket source but replayable and parallel), at most
    ``max_files_per_trigger`` files per micro-batch; otherwise the text_lines table is
    replayed. Returns the latest count per word."""
    output = output or fresh_dir(spark, "word_counts")
    checkpoint = checkpoint or fresh_dir(spark, "word_counts-checkpoint")
    if lines_dir:
        reader = spark.readStream.schema(TEXT_LINES_SCHEMA)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        feeds = Feeds(live=[reader.text(lines_dir)])
    else:
        feeds = table_feed(read_table(spark, base_dir, "text_lines", TEXT_LINES_SCHEMA), slices,
                           "word_counts")

    def start(streams: Sequence[DataFrame], trigger: dict) -> StreamingQuery:
        return start_word_counts(streams[0], output, checkpoint, trigger, state_partitions,
                                 state_store)

    drive(feeds, start, trigger_interval, timeout_seconds)
    return read_latest(spark, output, WORD_COUNT_SCHEMA, ["word"])
