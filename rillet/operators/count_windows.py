"""Count windows: windows of a fixed number of arrivals per key.

Arrival numbers come from the skew-safe running count.  After that every
window is an ordinary grouped aggregate on ``(key, window number)``, so a key
holding a third of all rows is spread over many groups and many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.operators.running import Prefix, running


def arrival_numbers(df: DataFrame, keys: Sequence[str], order_col: str, bucket: Column,
                    name: str = "n") -> DataFrame:
    """Add the 1-based arrival number of each row within its key."""
    return running(df, keys, [order_col], bucket, [Prefix(name, "count", F.lit(1))])


def tumbling_count_windows(numbered: DataFrame, keys: Sequence[str], n_col: str, size: int,
                           aggs: dict[str, Column]) -> DataFrame:
    """Aggregates over rows ``1..size``, ``size+1..2*size`` ... of each key.

    Only complete windows are returned.  Output: keys, ``window_no`` and the
    aggregates.
    """
    wno = (F.floor((F.col(n_col) - 1) / size) + 1).cast("bigint")
    return (numbered.withColumn("window_no", wno)
            .groupBy(*keys, "window_no")
            .agg(F.count(F.lit(1)).alias("__rows"), *[c.alias(k) for k, c in aggs.items()])
            .where(F.col("__rows") == size)
            .select(*keys, "window_no", *aggs.keys()))


def sliding_count_windows(numbered: DataFrame, keys: Sequence[str], n_col: str,
                          size: int, slide: int, value: Column, carry: Column) -> DataFrame:
    """At every ``slide``-th row of a key, the sum of ``value`` over the last
    ``size`` rows (fewer at the start).

    Each row is sent to the evaluation points it belongs to, ``t`` in
    ``[n, n + size - 1]`` with ``t % slide == 0`` (at most
    ``ceil(size / slide)`` copies), and the copies are summed per ``(key, t)``.
    ``carry`` is a column of the row at ``t`` itself (e.g. its id); points past
    the last row of a key have no such row and are dropped.
    Output: keys, ``n``, ``carried`` and ``total``.
    """
    n = F.col(n_col)
    first = (F.floor((n + slide - 1) / slide) * slide).cast("bigint")
    targets = F.sequence(first, (n + size - 1).cast("bigint"), F.lit(slide).cast("bigint"))
    fanned = numbered.select(
        *keys, n.alias("__src"), value.cast("bigint").alias("__v"), carry.alias("__carry"),
        F.explode(F.when(first <= n + size - 1, targets)
                  .otherwise(F.array().cast("array<bigint>"))).alias("__t"))
    return (fanned.groupBy(*keys, "__t")
            .agg(F.sum("__v").alias("total"),
                 F.max(F.when(F.col("__src") == F.col("__t"), F.col("__carry"))).alias("carried"))
            .where(F.col("carried").isNotNull())
            .select(*keys, F.col("__t").alias("n"), "carried", "total"))
