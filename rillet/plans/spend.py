"""Card spend per account: hourly reports and top spenders.

``txn_id`` is the arrival order; rows repeating it are one record.  Amounts
are summed as decimals (order-independent) and returned as DOUBLE.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.ranking import top_k
from rillet.operators.windows import time_window_aggregates
from rillet.session import scratch_path
from rillet.sources.tables import read_table, replace_partitions

MONEY = "decimal(38,10)"


def counted_txns(spark: SparkSession, base_dir: str) -> DataFrame:
    return (read_table(spark, base_dir, "account_txns")
            .dropDuplicates(["txn_id"])
            .where(F.col("amount").isNotNull()))


def hourly_spend(txns: DataFrame) -> DataFrame:
    """account_id, window_start, amount per account and 1-hour window."""
    out = time_window_aggregates(txns, ["account_id"], F.col("ts"), "1 hour",
                                 {"amount": F.sum(F.col("amount").cast(MONEY))})
    return out.select("account_id", "window_start", F.col("amount").cast("double"))


def hourly_spend_report(spark: SparkSession, base_dir: str, table: str | None = None,
                        path: str | None = None) -> DataFrame:
    """Hourly spend per account, inserted into the named report table and read back.

    Hours that the table has already are replaced, so a report can be run again.  Without
    a name, it gets a table of its own under the checkpoint folder.
    """
    if table is None:
        folder = scratch_path(spark, "hourly_spend")
        table, path = folder.rpartition("/")[2].replace("-", "_"), f"{folder}/report"
    return replace_partitions(hourly_spend(counted_txns(spark, base_dir)), table, "window_start", path)


def top_accounts_by_spend(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` accounts with the largest total spend and their record counts."""
    totals = (counted_txns(spark, base_dir).groupBy("account_id")
              .agg(F.sum(F.col("amount").cast(MONEY)).cast("double").alias("total"),
                   F.count(F.lit(1)).alias("records")))
    ranked = top_k(totals, [F.desc("total"), F.asc("account_id")], k)
    return ranked.select(F.col("rnk").cast("int"), "account_id", "total", "records")


HOURLY_SPEND_REPORT_SQL = """
SELECT account_id, make_timestamp((epoch_us(ts) // 3600000000) * 3600000000) AS window_start,
       CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS amount
FROM (SELECT DISTINCT * FROM account_txns) WHERE amount IS NOT NULL GROUP BY 1, 2
"""

TOP_ACCOUNTS_BY_SPEND_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, account_id) AS INTEGER) AS rnk,
       account_id, total, records FROM (
  SELECT account_id, CAST(sum(CAST(amount AS DECIMAL(38,10))) AS DOUBLE) AS total,
         count(*) AS records
  FROM (SELECT DISTINCT * FROM account_txns) WHERE amount IS NOT NULL GROUP BY 1)
QUALIFY rnk <= 10
"""
