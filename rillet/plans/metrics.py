"""Jobs over keyed integer measurements (``metric_points``): count windows,
gap sessions, running extremes, top keys, event-time stamping and late rows.

Keys compare by exact text.  Arrival order is ``point_id``; event time is
``ts_ms``.  One key holds about a tenth of all rows, so every per-key ordered
computation goes through the bucketed running operator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.operators.count_windows import (arrival_numbers, sliding_count_windows,
                                            tumbling_count_windows)
from rillet.operators.ranking import top_k
from rillet.operators.running import Prefix, running, width_bucket
from rillet.operators.user_aggregate import Mean, UserAggregate, aggregate_by
from rillet.operators.windows import gap_sessions
from rillet.sources.tables import read_table

POINT_BUCKET = 1 << 20
# Event-time buckets of one minute bound how many points of a hot key share a task.
TIME_BUCKET_MS = 60_000
SESSION_GAP_MS = 5_000


def counted_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Points that take part in value computations: NULL values set aside."""
    return read_table(spark, base_dir, "metric_points").where(F.col("value").isNotNull())


def _numbered(points: DataFrame, bucket_width: int) -> DataFrame:
    return arrival_numbers(points, ["key"], "point_id",
                           width_bucket(F.col("point_id"), bucket_width), "n")


def count_window_sum(spark: SparkSession, base_dir: str, size: int = 5,
                     bucket_width: int = POINT_BUCKET) -> DataFrame:
    """Sum of each complete group of ``size`` consecutive points per key."""
    numbered = _numbered(counted_points(spark, base_dir), bucket_width)
    return tumbling_count_windows(numbered, ["key"], "n", size, {
        "first_point_id": F.min("point_id"),
        "last_point_id": F.max("point_id"),
        "total": F.sum(F.col("value").cast("bigint")),
    })


def sliding_count_window_sum(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2,
                             bucket_width: int = POINT_BUCKET) -> DataFrame:
    """At every ``slide``-th point of a key, the sum of its last ``size`` values."""
    numbered = _numbered(counted_points(spark, base_dir), bucket_width)
    out = sliding_count_windows(numbered, ["key"], "n", size, slide,
                                F.col("value"), F.col("point_id"))
    return out.select("key", "n", F.col("carried").alias("point_id"), "total")


def count_window_avg(spark: SparkSession, base_dir: str, size: int = 2,
                     bucket_width: int = POINT_BUCKET) -> DataFrame:
    """Integer mean (truncated toward zero) of each consecutive pair per key."""
    numbered = _numbered(counted_points(spark, base_dir), bucket_width)
    sums = tumbling_count_windows(numbered, ["key"], "n", size,
                                  {"total": F.sum(F.col("value").cast("bigint"))})
    return sums.select("key", "window_no", F.expr(f"total div {size}").alias("avg"))


def session_totals(points: DataFrame, gap_ms: int = SESSION_GAP_MS,
                   bucket_width: int = TIME_BUCKET_MS) -> DataFrame:
    """Gap sessions per key over ``(ts_ms, point_id)`` order."""
    s = gap_sessions(points, ["key"], "ts_ms", "point_id", gap_ms,
                     [F.sum(F.col("value").cast("bigint")).alias("total"),
                      F.count(F.lit(1)).alias("points")], bucket_width)
    return s.select("key", F.timestamp_millis("session_start").alias("session_start"),
                    F.timestamp_millis(F.col("session_last") + gap_ms).alias("session_end"),
                    "total", "points")


def session_sum(spark: SparkSession, base_dir: str, gap_ms: int = SESSION_GAP_MS) -> DataFrame:
    """Sum of values per key in sessions closed by a 5-second gap."""
    return session_totals(counted_points(spark, base_dir), gap_ms)


def running_min_max(spark: SparkSession, base_dir: str,
                    bucket_width: int = POINT_BUCKET) -> DataFrame:
    """Largest and smallest value of the key so far, for every point."""
    points = counted_points(spark, base_dir).select("point_id", "key", "value")
    out = running(points, ["key"], ["point_id"], width_bucket(F.col("point_id"), bucket_width),
                  [Prefix("max", "max", "value"), Prefix("min", "min", "value")])
    return out.select("point_id", "key", "max", "min")


def extreme_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per key, the records with the largest and the smallest value; the newer
    (greater point_id) wins ties.  A partial/final aggregate, safe under skew."""
    points = counted_points(spark, base_dir)
    rec = F.struct("point_id", "ts_ms", "value")
    agg = points.groupBy("key").agg(
        F.max_by(rec, F.struct("value", "point_id")).alias("hi"),
        F.min_by(rec, F.struct("value", (-F.col("point_id")).alias("p"))).alias("lo"))
    return agg.select("key",
                      F.col("hi.point_id").alias("max_point_id"),
                      F.col("hi.ts_ms").alias("max_ts_ms"),
                      F.col("hi.value").alias("max_value"),
                      F.col("lo.point_id").alias("min_point_id"),
                      F.col("lo.ts_ms").alias("min_ts_ms"),
                      F.col("lo.value").alias("min_value"))


def key_totals(points: DataFrame) -> DataFrame:
    return points.groupBy("key").agg(F.sum(F.col("value").cast("bigint")).alias("total"))


def rank_keys(totals: DataFrame, k: int) -> DataFrame:
    ranked = top_k(totals, [F.desc("total"), F.asc("key")], k)
    return ranked.select(F.col("rnk").cast("int"), "key", "total")


def user_aggregate(spark: SparkSession, base_dir: str,
                   aggregate: UserAggregate | None = None,
                   result: str = "points BIGINT, mean DOUBLE") -> DataFrame:
    """A user's own aggregate per key, by default the number and mean of its values."""
    points = read_table(spark, base_dir, "metric_points")
    return aggregate_by(points, ["key"], "value", aggregate or Mean(), result)


USER_AGGREGATE_SQL = """
SELECT key, count(value) AS points, avg(value) AS mean FROM metric_points GROUP BY key
"""


def top_key_by_total(spark: SparkSession, base_dir: str, k: int = 1) -> DataFrame:
    """The ``k`` keys with the largest 64-bit sum of values."""
    return rank_keys(key_totals(counted_points(spark, base_dir)), k)


def event_time_assign(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every point with a typed millisecond event-time column."""
    points = read_table(spark, base_dir, "metric_points")
    return points.select("point_id", "key", "value",
                         F.timestamp_millis("ts_ms").alias("event_ts"))


def late_row_drop(spark: SparkSession, base_dir: str, window_ms: int = SESSION_GAP_MS,
                  bucket_width: int = POINT_BUCKET) -> DataFrame:
    """Tumbling event-time windows per key under a zero-delay watermark.

    The watermark seen by a point is the greatest ``ts_ms`` of the points that
    arrived before it (smaller ``point_id``).  A point whose window has already
    closed (window end at or before that watermark) is dropped.  Output per key
    and window: the points counted, their sum, and how many were dropped as late.
    """
    points = counted_points(spark, base_dir)
    with_mark = running(points, [], ["point_id"], width_bucket(F.col("point_id"), bucket_width),
                        [Prefix("watermark", "max", "ts_ms", inclusive=False)])
    start = F.col("ts_ms") - F.pmod(F.col("ts_ms"), F.lit(window_ms))
    late = F.coalesce(start + window_ms <= F.col("watermark"), F.lit(False))
    marked = with_mark.select("key", "value", start.alias("ws"), late.alias("late"))
    return (marked.groupBy("key", "ws")
            .agg(F.count(F.when(~F.col("late"), 1)).alias("points"),
                 F.sum(F.when(~F.col("late"), F.col("value").cast("bigint"))).alias("total"),
                 F.count(F.when(F.col("late"), 1)).alias("dropped"))
            .select("key", F.timestamp_millis("ws").alias("window_start"),
                    F.timestamp_millis(F.col("ws") + window_ms).alias("window_end"),
                    "points", "total", "dropped"))


COUNT_WINDOW_SUM_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY point_id) AS rn
           FROM metric_points WHERE value IS NOT NULL)
SELECT key, CAST((rn - 1) // 5 + 1 AS BIGINT) AS window_no, min(point_id) AS first_point_id,
       max(point_id) AS last_point_id, CAST(sum(value) AS BIGINT) AS total
FROM n GROUP BY key, (rn - 1) // 5 HAVING count(*) = 5
"""

SLIDING_COUNT_WINDOW_SUM_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY point_id) AS rn
           FROM metric_points WHERE value IS NOT NULL)
SELECT key, CAST(rn AS BIGINT) AS n, point_id, CAST(total AS BIGINT) AS total FROM (
  SELECT key, rn, point_id, sum(value) OVER (PARTITION BY key ORDER BY rn
         ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS total FROM n)
WHERE rn % 2 = 0
"""

COUNT_WINDOW_AVG_SQL = """
WITH n AS (SELECT *, row_number() OVER (PARTITION BY key ORDER BY point_id) AS rn
           FROM metric_points WHERE value IS NOT NULL)
SELECT key, CAST((rn - 1) // 2 + 1 AS BIGINT) AS window_no,
       CAST(trunc(sum(value)::HUGEINT / 2) AS BIGINT) AS avg
FROM n GROUP BY key, (rn - 1) // 2 HAVING count(*) = 2
"""

SESSION_SUM_SQL = """
WITH p AS (SELECT key, ts_ms, point_id, value,
             lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms, point_id) AS prev
           FROM metric_points WHERE value IS NOT NULL),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 5000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY key ORDER BY ts_ms, point_id) AS sid FROM p)
SELECT key, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 5000) * 1000) AS session_end,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS points
FROM s GROUP BY key, sid
"""

RUNNING_MIN_MAX_SQL = """
SELECT point_id, key,
       max(value) OVER (PARTITION BY key ORDER BY point_id) AS max,
       min(value) OVER (PARTITION BY key ORDER BY point_id) AS min
FROM metric_points WHERE value IS NOT NULL
"""

EXTREME_ROWS_SQL = """
WITH hi AS (SELECT key, point_id, ts_ms, value, row_number() OVER (PARTITION BY key
              ORDER BY value DESC, point_id DESC) AS r FROM metric_points WHERE value IS NOT NULL),
lo AS (SELECT key, point_id, ts_ms, value, row_number() OVER (PARTITION BY key
              ORDER BY value ASC, point_id DESC) AS r FROM metric_points WHERE value IS NOT NULL)
SELECT hi.key, hi.point_id AS max_point_id, hi.ts_ms AS max_ts_ms, hi.value AS max_value,
       lo.point_id AS min_point_id, lo.ts_ms AS min_ts_ms, lo.value AS min_value
FROM hi JOIN lo ON hi.key = lo.key AND hi.r = 1 AND lo.r = 1
"""

TOP_KEY_BY_TOTAL_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, key) AS INTEGER) AS rnk, key, total FROM (
  SELECT key, CAST(sum(value) AS BIGINT) AS total FROM metric_points
  WHERE value IS NOT NULL GROUP BY key)
QUALIFY rnk <= 1
"""

EVENT_TIME_ASSIGN_SQL = """
SELECT point_id, key, value, make_timestamp(ts_ms * 1000) AS event_ts FROM metric_points
"""
