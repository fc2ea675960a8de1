"""Running totals for streaming queries.

Per-batch counts come either from ``DataFrame.observe`` (computed as part of the batch's
own execution and reported in the query progress) or from a job's own writer. Totals
are kept per batch id, so a batch that runs again after a failure replaces its earlier
numbers instead of adding to them, however often the rows are evaluated.
"""

from __future__ import annotations

import contextlib
import logging
from collections.abc import Iterator

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

log = logging.getLogger(__name__)


class RunningTotals:
    """Per-batch metrics of one metric name, summed into running totals.

    Only the newest batches can run again (after a failure, with the same id), so they
    are kept one by one and replaced when repeated; older batches are folded into
    ``base`` so memory stays constant however long the stream runs.
    """

    KEEP_BATCHES = 2

    def __init__(self, name: str):
        self.name = name
        self.base: dict[str, int] = {}
        self.base_upto = -1
        self.per_batch: dict[int, dict[str, int]] = {}

    def record(self, batch_id: int, metrics: dict[str, int]) -> None:
        metrics = {key: int(value or 0) for key, value in dict(metrics).items()}
        if batch_id <= self.base_upto or self.per_batch.get(batch_id) == metrics:
            return
        self.per_batch[batch_id] = metrics
        newest = max(self.per_batch)
        for old in [b for b in self.per_batch if b <= newest - self.KEEP_BATCHES]:
            self._fold(self.per_batch.pop(old))
            self.base_upto = max(self.base_upto, old)
        log.info("[%s] after batch %s: %s", self.name, batch_id, self.totals())

    def _fold(self, metrics: dict[str, int]) -> None:
        for key, value in metrics.items():
            self.base[key] = self.base.get(key, 0) + int(value or 0)

    def seed(self, base: dict[str, int], base_upto: int) -> None:
        """Start from totals already counted for batches up to ``base_upto``."""
        self.base = {key: int(value or 0) for key, value in base.items()}
        self.base_upto = base_upto

    def record_progress(self, progress) -> None:
        observed = progress.observedMetrics if progress is not None else {}
        row = observed.get(self.name) if observed else None
        if row is not None:
            self.record(progress.batchId, row.asDict())

    def collect(self, query: StreamingQuery) -> None:
        """Take the metrics of every batch the query has reported."""
        for progress in query.recentProgress:
            self.record_progress(progress)

    def totals(self) -> dict[str, int]:
        out = dict(self.base)
        for metrics in self.per_batch.values():
            for key, value in metrics.items():
                out[key] = out.get(key, 0) + int(value or 0)
        return out


class TotalsListener(StreamingQueryListener):
    """Report running totals after every micro-batch of a live query."""

    def __init__(self, totals: RunningTotals):
        super().__init__()
        self.totals = totals

    def onQueryStarted(self, event) -> None:
        pass

    def onQueryProgress(self, event) -> None:
        self.totals.record_progress(event.progress)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        pass


@contextlib.contextmanager
def reporting(spark: SparkSession, totals: RunningTotals, live: bool) -> Iterator[None]:
    """While a live query runs, report ``totals`` after every micro-batch via a listener."""
    listener = TotalsListener(totals) if live else None
    if listener:
        spark.streams.addListener(listener)
    try:
        yield
    finally:
        if listener:
            spark.streams.removeListener(listener)
