"""Idempotent table sinks for ``foreachBatch``.

Micro-batches can be replayed after a failure.  Each sink here derives what it
writes for batch ``b`` only from the batch and the state after batch ``b - 1``,
and writes it to a folder named after ``b`` with overwrite, so a replay
rewrites the same result.  The folder with the greatest number is current.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.sources.tables import stored_rows


class VersionedTable:
    """A keyed table kept as one parquet folder ``v=<batch>`` per micro-batch.

    Listing and reading go through Spark, so the root may be on any file
    system the cluster uses for checkpoints.
    """

    def __init__(self, spark: SparkSession, root: str, schema: str) -> None:
        self.spark, self.root, self.schema = spark, root.rstrip("/"), schema

    def _latest_version(self, before: int | None = None) -> int | None:
        versions = stored_rows(self.spark, self.root, "v INT").distinct()
        if before is not None:
            versions = versions.where(F.col("v") < before)
        return versions.agg(F.max("v")).first()[0]

    def read(self, before: int | None = None) -> DataFrame:
        """The table as of the latest version (or the latest below ``before``)."""
        v = self._latest_version(before)
        if v is None:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(f"{self.root}/v={v}")

    def upsert(self, batch_id: int, changes: DataFrame, merge) -> None:
        """Write version ``batch_id`` = ``merge(previous, changes)``."""
        previous = self.read(before=batch_id)
        merged = merge(previous, changes)
        merged.write.mode("overwrite").parquet(f"{self.root}/v={batch_id}")
