"""1-based positions of rows in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here the data is range-partitioned and sorted by ``orderBy``, written to the
shared checkpoint folder (which freezes the partitioning and cuts lineage),
counted per partition, and each row's position is the number of rows in
earlier partitions plus its index inside its own partition.  Only the table of
per-partition counts (one row per partition) is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rillet.session import checkpoint_root


def with_positions(df: DataFrame, order_by: Sequence[Column], name: str = "pos") -> DataFrame:
    checkpoint_root(df.sparkSession)
    sorted_df = df.orderBy(*order_by).checkpoint(eager=True)
    tagged = sorted_df.select(
        "*", F.spark_partition_id().alias("__part"),
        F.monotonically_increasing_id().alias("__mono"))
    counts = tagged.groupBy("__part").agg(F.count(F.lit(1)).alias("__rows"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__part", F.coalesce(F.sum("__rows").over(before), F.lit(0))
                            .alias("__offset"))
    # monotonically_increasing_id = (partition index << 33) + row index.
    index = F.col("__mono") - F.shiftleft(F.col("__part").cast("bigint"), 33)
    return (tagged.join(F.broadcast(offsets), "__part")
            .withColumn(name, (F.col("__offset") + index + 1).cast("bigint"))
            .drop("__part", "__mono", "__offset"))
