"""Windows, sessions and timers that are emitted while their stream runs.

Behind the exact lateness gate, every later row has an event time at or after the
watermark: the greatest time so far less the allowed delay.  After each micro-batch
a job's ``step`` splits what it holds into results that no later row can change and
rows that are still open.  Results go to ``out/batch=<id>`` and open rows to
``open/batch=<id>``, both overwritten by a replay, so a restart continues from the
last finished micro-batch.  A micro-batch reads the open rows, never the history.

The end of the input closes nothing for good.  ``read`` works out the results of
open rows at that moment and stores none of them, so rows that arrive for a later
run still reach their windows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession

from rillet.sources.tables import stored_rows
from rillet.streaming.lateness import gate_batch, late_counts, previous_mark

# step(rows, lo, hi): results closed after watermark lo and up to hi, and the open rows.
# lo is None before the first watermark; hi is None when everything has to close.
Step = Callable[[DataFrame, int | None, int | None], tuple[DataFrame, DataFrame]]


class ClosingStream:
    """State and results of one event-time job under the folder ``root``.

    ``enter`` turns gated rows into rows of ``schema``, in which open rows are kept.
    """

    def __init__(self, spark: SparkSession, root: str, delay: int, schema: str,
                 enter: Callable[[DataFrame], DataFrame], step: Step) -> None:
        self.spark, self.root, self.delay = spark, root, delay
        self.schema, self.enter, self.step = schema, enter, step
        self.marks = f"{root}/marks"

    def _watermark(self, before: int) -> int | None:
        mark = previous_mark(self.spark, self.marks, before)
        return None if mark is None else mark - self.delay

    def _open(self, batch_id: int) -> DataFrame:
        return stored_rows(self.spark, f"{self.root}/open/batch={batch_id}", self.schema)

    def add(self, batch: DataFrame, batch_id: int, t: Column, order: str,
            counts_for_mark: Column | None = None, keep: Column | None = None) -> None:
        """Gate one micro-batch and emit what its watermark closes."""
        staging = f"{self.root}/staging"
        gate_batch(batch, batch_id, t, order, self.delay, staging, self.marks,
                   counts_for_mark=counts_for_mark, keep=keep)
        fresh = self.spark.read.schema(batch.schema).parquet(f"{staging}/batch={batch_id}")
        rows = self._open(batch_id - 1).unionByName(self.enter(fresh))
        lo, hi = self._watermark(batch_id), self._watermark(batch_id + 1)
        if hi is not None and hi != lo:
            closed, rows = self.step(rows, lo, hi)
            closed.write.mode("overwrite").parquet(f"{self.root}/out/batch={batch_id}")
        rows.write.mode("overwrite").parquet(f"{self.root}/open/batch={batch_id}")

    def read(self) -> DataFrame:
        """All results so far, with open rows taken as complete."""
        last = stored_rows(self.spark, self.marks, "batch BIGINT").agg({"batch": "max"}).first()[0]
        rest, _ = self.step(self._open(-1 if last is None else last), self._watermark(2 ** 62), None)
        closed = stored_rows(self.spark, f"{self.root}/out", rest.schema)
        return closed.select(*rest.columns).unionByName(rest)

    def late(self) -> int:
        """Rows dropped so far because they came too late."""
        return late_counts(self.spark, self.marks)
