"""Per-key results over a stream that depend on every earlier row of the key.

Spark's streaming ``groupBy().count()`` emits one row per key and micro-batch.  Jobs
that need a result per input row, or windows of a number of rows, work each micro-batch
out with the batch operators instead.  What earlier micro-batches came to is kept per key
in a ``BucketStore`` and carried into the first bucket of the key's order.  So a key with
a third of all rows is spread over as many tasks as its rows have buckets, and only one
row per key is stored.

Results do not depend on how the stream is cut into micro-batches, as long as
micro-batches arrive in order.  Each function returns a micro-batch's results and the
store's changed rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.count_windows import sliding_count_windows
from rillet.operators.running import Prefix, running, running_after
from rillet.streaming.store import BucketStore


def known_before(batch: DataFrame, store: BucketStore, version: int) -> DataFrame:
    """Stored rows of the keys in ``batch``, as they were before ``version``."""
    return store.read(before=version).join(
        batch.select(*store.keys).distinct(), store.keys, "left_semi")


def running_totals(batch: DataFrame, version: int, store: BucketStore,
                   order: Sequence[str | Column], bucket: Column,
                   aggregates: Sequence[Prefix]) -> tuple[DataFrame, DataFrame]:
    """One column per ``Prefix`` with the running aggregate over the whole stream.

    The store has a value of the same name and type for each of them.
    """
    before = known_before(batch, store, version)
    return (running(batch, store.keys, order, bucket, aggregates, before),
            running_after(batch, store.keys, order, aggregates, before))


def count_window_sums(batch: DataFrame, version: int, store: BucketStore, order: str,
                      bucket: Column, value: str, size: int) -> tuple[DataFrame, DataFrame]:
    """Sums over each complete group of ``size`` consecutive rows of a key.

    The store has per key the number of its rows, ``n``, and of its open group the
    ``total`` and the first order value, ``first_id``.
    """
    keys, n = store.keys, F.col("n")
    before = known_before(batch, store, version)
    count = [Prefix("n", "count", F.lit(1))]
    window_no = (F.floor((n - 1) / size) + 1).cast("bigint").alias("window_no")
    rows = running(batch, keys, [order], bucket, count, before).select(
        *keys, window_no, F.lit(1).cast("bigint").alias("rows"), F.col(order).alias("first_id"),
        F.col(order).alias("last_id"), F.col(value).cast("bigint").alias("total"))
    open_rows = before.where(n % size != 0).select(
        *keys, window_no, (n % size).alias("rows"), "first_id", F.col("first_id").alias("last_id"),
        "total")
    groups = rows.unionByName(open_rows).groupBy(*keys, "window_no").agg(
        F.sum("rows").alias("rows"), F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"), F.sum("total").alias("total"))
    unfinished = groups.where(F.col("rows") < size).drop("window_no", "rows", "last_id")
    after = running_after(batch, keys, [order], count, before).join(unfinished, keys, "left")
    return groups.where(F.col("rows") == size).drop("rows"), after


def sliding_count_sums(batch: DataFrame, version: int, store: BucketStore,
                       order: Sequence[str], bucket: Column, value: Column, size: int,
                       slide: int) -> tuple[DataFrame, DataFrame]:
    """At every ``slide``-th row of a key, ``n`` and the sum of its last ``size`` values.

    The store is a ring: besides the keys it is keyed by ``slot``, the row's number
    modulo ``size``, and has the ``n`` and ``value`` of the row that took the slot last.
    """
    keys = [k for k in store.keys if k != "slot"]
    ring = store.read(before=version).join(batch.select(*keys).distinct(), keys, "left_semi")
    before = ring.groupBy(*keys).agg(F.max("n").alias("n"))
    rows = running(batch.withColumn("value", value.cast("bigint")), keys, order, bucket,
                   [Prefix("n", "count", F.lit(1))], before).select(*keys, "n", "value")
    both = rows.withColumn("new", F.lit(1)).unionByName(
        ring.select(*keys, "n", "value", F.lit(None).cast("int").alias("new")))
    windows = sliding_count_windows(both, keys, "n", size, slide, F.col("value"), F.col("new"))
    after = rows.groupBy(*keys, (F.col("n") % size).cast("int").alias("slot")).agg(
        F.max_by("value", "n").alias("value"), F.max("n").alias("n"))
    return windows.drop("carried"), after


def expiring_counts(batch: DataFrame, version: int, store: BucketStore, order: Sequence[str],
                    bucket: Column, t: str, ttl: int) -> tuple[DataFrame, DataFrame]:
    """Add ``count``: rows of the key since one came ``ttl`` or more after the one before.

    The store has per key the time and the ``count`` of its last row, as ``t`` and ``n``.
    """
    keys = store.keys
    before = known_before(batch, store, version).select(*keys, "n", F.col("t").alias("prev_t"))
    first = running(batch, keys, order, bucket, [Prefix("n", "count", F.lit(1)),
                                                 Prefix("prev_t", "prev", t)], before)
    fresh = F.col("prev_t").isNull() | (F.col(t) - F.col("prev_t") >= ttl)
    # A count that goes on from the store began at 1.
    counted = running(first.withColumn("start_n", F.when(fresh, F.col("n"))), keys, order, bucket,
                      [Prefix("start", "max", "start_n")],
                      before.select(*keys, F.lit(1).cast("bigint").alias("start")))
    counted = counted.withColumn("count", F.col("n") - F.col("start") + 1)
    last = F.max_by(F.struct(F.col(t).alias("t"), F.col("count").alias("n")), F.struct(*order))
    return counted, counted.groupBy(*keys).agg(last.alias("r")).select(*keys, "r.*")
