"""Appending micro-batches to a relational table without duplicates on retry.

Each row carries its ``batch_id``. Before appending batch N the writer asks the database
whether rows of batch N are already there; a repeated batch (after a failure or restart)
is skipped. The append itself runs as one JDBC transaction (one partition), so a batch
is either wholly present or wholly absent and the check is exact with a single writer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopflow.sinks.batches import BATCH_ID


class JdbcBatchAppender:
    """``foreachBatch`` writer appending each batch to ``table`` at ``url``."""

    def __init__(self, url: str, table: str, properties: dict[str, str] | None = None):
        self.url = url
        self.table = table
        self.properties = dict(properties or {})

    def _already_written(self, batch: DataFrame, batch_id: int) -> bool:
        spark = batch.sparkSession
        try:
            found = spark.read.jdbc(
                self.url,
                f"(SELECT COUNT(*) AS n FROM {self.table} WHERE {BATCH_ID} = {int(batch_id)}) t",
                properties=self.properties).first()
        except Exception as err:  # the table does not exist before the first batch
            if "exist" in str(err).lower() or "not found" in str(err).lower():
                return False
            raise
        return bool(found and found[0])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        if self._already_written(batch, batch_id):
            return
        rows = batch.withColumn(BATCH_ID, F.lit(batch_id).cast("long")).coalesce(1)
        (rows.write.mode("append")
         .option("isolationLevel", "READ_COMMITTED")
         .jdbc(self.url, self.table, properties=self.properties))
