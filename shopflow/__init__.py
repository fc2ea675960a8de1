"""Batch and streaming jobs for an online shop's data, written on Spark DataFrames.

The package is split by role:

* ``sources``   -- readers for the shop's tables, Kafka-style record feeds, CSV exports
                  and replays of archived feeds as streams;
* ``functions`` -- column expressions: payload decoding and encoding, word splitting,
                  name masking, event-time parsing;
* ``operators`` -- reusable DataFrame transforms: ranking, joins against lookups,
                  aggregates, event-time windows, running maxima;
* ``sinks``     -- Parquet, per-batch idempotent delivery, change-log upserts, JDBC, Kafka;
* ``plans``     -- the batch jobs, each a function of ``(spark, base_dir, **params)``;
* ``streaming`` -- the Structured Streaming jobs and their runners.

Jobs are started by name through ``python -m shopflow --job NAME``.
"""

__version__ = "0.1.0"
