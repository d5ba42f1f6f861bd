"""Parallel, partitioned reads of a relational table over JDBC.

Spark opens one connection per task and reads one slice of a numeric (or
date) column's range per task, so the whole table is read once, in parallel,
without any row passing through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int,
                     upper: int, slices: int, properties: dict[str, str] | None = None,
                     fetch_size: int = 10_000) -> DataFrame:
    """Read ``table`` in ``slices`` ranges of ``column`` between ``lower`` and
    ``upper`` (rows outside the bounds land in the first and last slices, so
    nothing is lost)."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=slices, properties=props)


def read_by_predicates(spark: SparkSession, url: str, table: str, predicates: list[str],
                       properties: dict[str, str] | None = None) -> DataFrame:
    """Read ``table`` with one task per WHERE predicate; the predicates must
    cover every row exactly once (for example ``mod(hash(id), n) = i``)."""
    return spark.read.jdbc(url, table, predicates=predicates, properties=properties or {})
