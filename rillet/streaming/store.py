"""A keyed table that micro-batches change a little at a time.

Rows are dealt to hashed buckets.  Each micro-batch writes one version: the rows it
changed and, for the buckets whose turn it is, all their rows.  Turns go round, so every
bucket is written whole once in ``ROUND`` versions, and the last ``ROUND`` versions hold
the whole table.  A micro-batch so never rewrites more than its changes and a fixed share
of the table.  A replayed micro-batch overwrites its own version with the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUND = 8


class BucketStore:
    """The table under ``root``: one row of ``keys`` and ``values`` per key.

    ``schema`` names all its columns.  The number of buckets must stay the same as long
    as the folder is used; it bounds how many rows one task writes.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str], schema: str,
                 buckets: int = 16) -> None:
        self.spark, self.root, self.keys = spark, root.rstrip("/"), list(keys)
        self.schema, self.buckets = schema, buckets
        self.values = [f.name for f in spark.createDataFrame([], schema).schema
                       if f.name not in self.keys]
        self.written: set[int] = set()

    def _path(self, version: int) -> str:
        return f"{self.root}/v={version}"

    def versions(self) -> list[int]:
        """Numbers of all completely written versions, ascending."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        root = path(self.root)
        fs = root.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(root)]
        found = [int(n[2:]) for n in names if n.startswith("v=")]
        return sorted(v for v in found if fs.exists(path(f"{self._path(v)}/_SUCCESS")))

    def _latest(self, rows: DataFrame) -> DataFrame:
        last = F.max_by(F.struct(*self.values), "v").alias("r")
        return rows.groupBy("bucket", *self.keys).agg(last).select("bucket", *self.keys, "r.*")

    def _stored(self, before: int | None) -> DataFrame | None:
        """Current rows with ``v`` and ``bucket``, possibly several versions per key."""
        known = [v for v in self.versions() if before is None or v < before]
        if not known:
            return None
        last = known[-1]
        paths = [self._path(v) for v in known if v > last - ROUND]
        whole = F.lit(last) - F.pmod(F.lit(last) - F.col("bucket"), F.lit(ROUND))
        return (self.spark.read.option("basePath", self.root)
                .schema(f"{self.schema}, v INT, bucket INT").parquet(*paths)
                .where(F.col("v") >= whole))

    def read(self, before: int | None = None) -> DataFrame:
        """The table after all versions, or after those below ``before``."""
        rows = self._stored(before)
        if rows is None:
            return self.spark.createDataFrame([], self.schema)
        return self._latest(rows).select(*self.keys, *self.values)

    def write(self, version: int, changed: DataFrame, keep: Column | None = None) -> None:
        """Write one version from the changed rows, one per key.

        Rows that did not change and for which ``keep`` is not true leave the table when
        their bucket is written whole.  Versions must follow each other.  Those that the
        table no longer needs are removed if this object wrote them.
        """
        known = [v for v in self.versions() if v < version]
        if known and known[-1] != version - 1:
            raise ValueError(f"version {version} of {self.root} would follow {known[-1]}")
        bucket = F.pmod(F.hash(*self.keys), F.lit(self.buckets)).alias("bucket")
        rows = changed.select(*self.keys, *self.values, F.lit(version).alias("v"), bucket)
        before = self._stored(version)
        if before is not None:
            turn = F.pmod(F.lit(version) - F.col("bucket"), F.lit(ROUND)) == 0
            old = self._latest(before.where(turn)).withColumn("v", F.lit(-1))
            rows = self._latest(rows.unionByName(old if keep is None else old.where(keep)))
        (rows.drop("v").repartition("bucket").write.mode("overwrite").partitionBy("bucket")
         .parquet(self._path(version)))
        self.written.add(version)
        self._remove(version - ROUND)

    def _remove(self, below: int) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        for version in [v for v in self.written if v < below]:
            folder = path(self._path(version))
            folder.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(folder, True)
            self.written.remove(version)
