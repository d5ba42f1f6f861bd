"""Takings per (province, city) from shop receipts: running totals and the
top pairs.

``receipt_id`` is the arrival order; rows repeating it are one record.  Money
is summed as a decimal so that totals do not depend on the order in which
partial sums are combined, then returned as DOUBLE.  One city holds about 12%
of all receipts, so running totals go through the bucketed running operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ranking import top_k
from rillet.operators.running import Prefix, running, width_bucket
from rillet.sources.tables import read_table

MONEY = "decimal(38,10)"
RECEIPT_BUCKET = 1 << 20


def counted_receipts(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "shop_receipts")
            .dropDuplicates(["receipt_id"])
            .where(F.col("money").isNotNull()))


def running_takings(receipts: DataFrame, order_col: str = "receipt_id",
                    bucket_width: int = RECEIPT_BUCKET) -> DataFrame:
    out = running(receipts.withColumn("__m", F.col("money").cast(MONEY)),
                  ["province", "city"], [order_col],
                  width_bucket(F.col(order_col), bucket_width),
                  [Prefix("__total", "sum", "__m")])
    return out.withColumn("total", F.col("__total").cast("double")).drop("__m", "__total")


def running_city_takings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running takings per province and city for every receipt."""
    return running_takings(counted_receipts(spark, base_dir)).select(
        "receipt_id", "province", "city", "total")


def top_city_by_takings(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` (province, city) pairs with the largest total takings."""
    totals = (counted_receipts(spark, base_dir).groupBy("province", "city")
              .agg(F.sum(F.col("money").cast(MONEY)).cast("double").alias("total")))
    ranked = top_k(totals, [F.desc("total"), F.asc("province"), F.asc("city")], k)
    return ranked.select(F.col("rnk").cast("int"), "province", "city", "total")


RUNNING_CITY_TAKINGS_SQL = """
SELECT receipt_id, province, city,
       CAST(sum(CAST(money AS DECIMAL(38,10))) OVER (PARTITION BY province, city
            ORDER BY receipt_id) AS DOUBLE) AS total
FROM (SELECT DISTINCT * FROM shop_receipts) WHERE money IS NOT NULL
"""

TOP_CITY_BY_TAKINGS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, province, city) AS INTEGER) AS rnk,
       province, city, total FROM (
  SELECT province, city, CAST(sum(CAST(money AS DECIMAL(38,10))) AS DOUBLE) AS total
  FROM (SELECT DISTINCT * FROM shop_receipts) WHERE money IS NOT NULL GROUP BY 1, 2)
QUALIFY rnk <= 5
"""
