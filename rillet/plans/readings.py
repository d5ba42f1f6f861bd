"""Sensor readings from raw text lines: parsing with a quarantine, and the
rising-temperature alert.

Line format: ``sensor,epoch_ms,temperature``.  Readings of a sensor are taken
in ``(ts_ms, line_id)`` order.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rillet.functions.text import DIGITS, PLAIN_DECIMAL, field, parse_double, parse_long
from rillet.operators.running import Prefix, running, width_bucket
from rillet.session import scratch_path
from rillet.sources.tables import read_table

ALERT_INTERVAL_MS = 10_000
TIME_BUCKET_MS = 60_000


def parse_reading_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(readings, quarantine) from ``line_id, line`` rows.

    Readings: line_id, sensor, ts_ms, temperature.  Quarantine: line_id, line
    and the reason the line was set aside.
    """
    f = F.split(F.col("line"), ",", -1)
    sensor, ts_txt, temp_txt = field(f, 1), field(f, 2), field(f, 3)
    ts_ms = parse_long(ts_txt, DIGITS)
    temp = parse_double(temp_txt, PLAIN_DECIMAL)
    reason = (F.when(F.col("line").isNull(), F.lit("null line"))
              .when(F.size(f) < 3, F.lit("fewer than 3 fields"))
              .when(sensor == "", F.lit("empty sensor"))
              .when(ts_ms.isNull(), F.lit("bad time"))
              .when(temp.isNull(), F.lit("bad temperature")))
    parsed = lines.select("line_id", "line", sensor.alias("sensor"), ts_ms.alias("ts_ms"),
                          temp.alias("temperature"), reason.alias("reason"))
    good = parsed.where(F.col("reason").isNull()).select("line_id", "sensor", "ts_ms",
                                                         "temperature")
    bad = parsed.where(F.col("reason").isNotNull()).select("line_id", "line", "reason")
    return good, bad


def parse_readings(spark: SparkSession, base_dir: str,
                   quarantine_path: str | None = None) -> DataFrame:
    """Typed readings; lines that do not parse go to a quarantine table with their reason.

    Without a path, that table is ``parse_readings-<id>/quarantine`` under the checkpoint folder.
    """
    good, bad = parse_reading_lines(read_table(spark, base_dir, "reading_lines"))
    bad.write.parquet(quarantine_path or f"{scratch_path(spark, 'parse_readings')}/quarantine")
    return good


def _alerts_in_run(ts: np.ndarray, rise: np.ndarray, closing: int, interval: int) -> list[int]:
    """Alert times of one run of readings with no strict fall inside.

    ``rise[i]`` marks readings that set a deadline when none is pending.  A
    deadline fires at the first later reading at or after it, and finally if
    it is at or before ``closing`` (the time of the fall that ends the run, or
    the greatest time of the whole input).
    """
    alerts: list[int] = []
    n = len(ts)
    rises = np.flatnonzero(rise)
    pos = 0
    deadline = None
    while True:
        if deadline is None:
            k = np.searchsorted(rises, pos)
            if k >= len(rises):
                break
            r = rises[k]
            deadline = int(ts[r]) + interval
            pos = r + 1
        j = int(np.searchsorted(ts, deadline, side="left"))
        j = max(j, pos)
        if j < n:
            alerts.append(deadline)
            deadline = int(ts[j]) + interval if rise[j] else None
            pos = j + 1
        else:
            if deadline <= closing:
                alerts.append(deadline)
            break
    return alerts


def _alert_batches(interval: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry = None
        for b in batches:
            if carry is not None:
                b = pd.concat([carry, b], ignore_index=True)
            if b.empty:
                continue
            last = (b["sensor"].iloc[-1], b["run"].iloc[-1])
            tail = (b["sensor"] == last[0]) & (b["run"] == last[1])
            carry = b[tail]
            done = b[~tail]
            if len(done):
                yield _alerts_frame(done, interval)
        if carry is not None and len(carry):
            yield _alerts_frame(carry, interval)
    return run


def _alerts_frame(rows: pd.DataFrame, interval: int) -> pd.DataFrame:
    out_sensor, out_ts = [], []
    for (sensor, _), g in rows.groupby(["sensor", "run"], sort=False):
        ts = g["ts_ms"].to_numpy(dtype=np.int64)
        rise = g["rise"].to_numpy(dtype=bool)
        for a in _alerts_in_run(ts, rise, int(g["closing"].iloc[0]), interval):
            out_sensor.append(sensor)
            out_ts.append(a)
    return pd.DataFrame({"sensor": pd.Series(out_sensor, dtype=object),
                         "alert_ms": pd.Series(out_ts, dtype="int64")})


def rising_alerts(readings: DataFrame, interval_ms: int = ALERT_INTERVAL_MS,
                  bucket_width: int = TIME_BUCKET_MS, until_ms: int | None = None) -> DataFrame:
    """sensor, alert_ts for every rise not followed by a fall within the interval.

    A strict fall clears any pending deadline, so the readings between two
    falls of a sensor (a run) are independent of everything before.  Runs are
    numbered with two bucketed running passes (previous value, then a running
    count of falls); each run is then folded sequentially in Python, with many
    runs per Arrow batch.  A run's deadline can still fire at the fall that
    ends it, or at the end of input if at or before the greatest reading time or,
    where given, ``until_ms``.
    """
    order = ["ts_ms", "line_id"]
    bucket = width_bucket(F.col("ts_ms"), bucket_width)
    prev = running(readings, ["sensor"], order, bucket,
                   [Prefix("prev_temp", "prev", "temperature")])
    flagged = prev.select(
        "sensor", "ts_ms", "line_id",
        (F.col("prev_temp").isNull() | (F.col("temperature") > F.col("prev_temp"))).alias("rise"),
        F.coalesce(F.col("temperature") < F.col("prev_temp"), F.lit(False))
        .cast("int").alias("fall"))
    runs = running(flagged, ["sensor"], order, width_bucket(F.col("ts_ms"), bucket_width),
                   [Prefix("run", "sum", "fall")])
    starts = runs.groupBy("sensor", "run").agg(F.min("ts_ms").alias("first_ts"))
    # One row holding the greatest reading time, attached through a constant key.
    end_of_input = readings.agg(
        (F.max("ts_ms") if until_ms is None else F.lit(until_ms)).alias("end_ts")).withColumn("__one", F.lit(1))
    closing = (starts.withColumn("next_start", F.lead("first_ts").over(
        Window.partitionBy("sensor").orderBy("run")))
        .withColumn("__one", F.lit(1))
        .join(F.broadcast(end_of_input), "__one")
        .select("sensor", "run", F.coalesce("next_start", "end_ts").alias("closing")))
    prepared = (runs.join(closing, ["sensor", "run"])
                .repartition("sensor", "run")
                .sortWithinPartitions("sensor", "run", "ts_ms", "line_id")
                .select("sensor", "run", "ts_ms", "rise", "closing"))
    alerts = prepared.mapInPandas(_alert_batches(interval_ms), "sensor STRING, alert_ms BIGINT")
    return alerts.select("sensor", F.timestamp_millis("alert_ms").alias("alert_ts"))


def rising_alert(spark: SparkSession, base_dir: str,
                 interval_ms: int = ALERT_INTERVAL_MS) -> DataFrame:
    """Alerts for sensors whose temperature rose and did not fall within 10 s."""
    readings, _ = parse_reading_lines(read_table(spark, base_dir, "reading_lines"))
    return rising_alerts(readings, interval_ms)


PARSE_READINGS_SQL = r"""
WITH f AS (SELECT line_id, string_split(line, ',') AS p FROM reading_lines)
SELECT line_id, p[1] AS sensor, CAST(p[2] AS BIGINT) AS ts_ms, CAST(p[3] AS DOUBLE) AS temperature
FROM f
WHERE len(p) >= 3 AND p[1] <> '' AND regexp_full_match(p[2], '[0-9]+')
  AND regexp_full_match(p[3], '-?[0-9]+(\.[0-9]+)?')
  AND TRY_CAST(p[2] AS BIGINT) IS NOT NULL
"""
