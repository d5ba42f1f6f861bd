"""An exact, per-row lateness gate for streams.

A row is late when its event time is more than ``delay`` below the greatest
event time of all rows that arrived before it (smaller arrival order).
Spark's own watermark is coarser: it only advances between micro-batches, so
a row that is late relative to an earlier row of the same micro-batch would
be kept.  The gate runs inside ``foreachBatch``:

* the greatest event time of earlier micro-batches is read from a small mark
  file written by the previous batch;
* within the batch, the greatest event time of earlier rows comes from the
  bucketed running maximum (parallel, no single task);
* non-late rows are written to ``<staging>/batch=<id>`` and the batch's mark
  and late count to ``<marks>/<id>.json``.  Both are overwritten if the batch
  is replayed after a restart, so the gate is idempotent.

Downstream queries stream the staging folder with an ordinary watermark, which
can then never drop a row the gate kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.running import Prefix, running, width_bucket
from rillet.sources.tables import stored_rows

MARK_SCHEMA = "batch BIGINT, max_t BIGINT, late BIGINT"


def _marks(spark, marks: str) -> DataFrame:
    return stored_rows(spark, marks, MARK_SCHEMA)


def previous_mark(spark, marks: str, batch_id: int):
    """Greatest event time seen by batches before ``batch_id`` (or None)."""
    row = _marks(spark, marks).where(F.col("batch") < batch_id).agg(F.max("max_t")).first()
    return row[0]


def late_counts(spark, marks: str) -> int:
    """Total number of rows the gate has dropped so far."""
    return int(_marks(spark, marks).agg(F.coalesce(F.sum("late"), F.lit(0))).first()[0])


def gate_batch(batch: DataFrame, batch_id: int, t: Column, order: str, delay: int,
               staging: str, marks: str, bucket_width: int = 1 << 20,
               counts_for_mark: Column | None = None, keep: Column | None = None) -> None:
    """Filter one micro-batch; ``t`` is an integral event time, ``order`` the
    arrival-order column, ``delay`` in the unit of ``t``.

    ``counts_for_mark`` selects the rows whose time advances the mark (for
    example only rows with a valid time); by default every row.  ``keep``
    selects the rows written to staging (and counted when late); by default
    every row.
    """
    spark = batch.sparkSession
    prior = previous_mark(spark, marks, batch_id)
    adv = counts_for_mark if counts_for_mark is not None else F.lit(True)
    tagged = batch.withColumn("__t", t).withColumn("__adv", F.when(adv, F.col("__t")))
    marked = running(tagged, [], [order], width_bucket(F.col(order), bucket_width),
                     [Prefix("__seen", "max", "__adv", inclusive=False)])
    seen = F.greatest(F.col("__seen"), F.lit(prior)) if prior is not None else F.col("__seen")
    late = F.coalesce(F.col("__t") < seen - F.lit(delay), F.lit(False))
    wanted = keep if keep is not None else F.lit(True)
    flagged = (marked.withColumn("__late", late).withColumn("__keep", F.coalesce(wanted, F.lit(False)))
               .cache())
    try:
        kept = (flagged.where(~F.col("__late") & F.col("__keep"))
                .drop("__t", "__adv", "__seen", "__late", "__keep"))
        kept.write.mode("overwrite").parquet(f"{staging}/batch={batch_id}")
        stats = flagged.agg(F.max("__adv").alias("m"),
                            F.count(F.when(F.col("__late") & F.col("__keep"), 1)).alias("late")).first()
    finally:
        flagged.unpersist()
    new_max = stats["m"] if prior is None or (stats["m"] is not None and stats["m"] > prior) \
        else prior
    mark = spark.createDataFrame([(batch_id, new_max, int(stats["late"]))], MARK_SCHEMA)
    mark.write.mode("overwrite").parquet(f"{marks}/batch_id={batch_id}")
