"""Top-N per group and global top-k.

Per-group top-N is ``row_number() <= n`` over a window; Spark plans it with a
``WindowGroupLimit`` that keeps only the n best rows per group on the map side,
before the shuffle, so a group with millions of candidates ships n rows per
task.  Global top-k uses ``orderBy().limit(k)`` (a ``TakeOrderedAndProject``:
each task keeps k rows, the driver merges tasks' k rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
                    n: int, rank_col: str = "rnk") -> DataFrame:
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w))
            .where(F.col(rank_col) <= n))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, rank_col: str = "rnk") -> DataFrame:
    """The k first rows in ``order_by`` with their 1-based rank."""
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w))
