"""Writers: Parquet, per-batch idempotent delivery, change logs, JDBC and Kafka."""
