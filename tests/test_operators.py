"""Operators on small made-up inputs, checked against sequential models."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from rillet.operators.count_windows import (arrival_numbers, sliding_count_windows,
                                            tumbling_count_windows)
from rillet.operators.running import Prefix, running, width_bucket
from rillet.operators.window_apply import apply_per_window
from rillet.plans.readings import rising_alerts


def _keyed(spark, values, key="k"):
    return spark.createDataFrame([(key, i + 1, v) for i, v in enumerate(values)],
                                 "key STRING, id BIGINT, value INT")


def test_running_max_min_across_buckets(spark):
    df = _keyed(spark, [8, 1, 2, 3, 4, 5, 0, -2, 4, 3])
    out = running(df, ["key"], ["id"], width_bucket(F.col("id"), 3),
                  [Prefix("mx", "max", "value"), Prefix("mn", "min", "value")])
    got = [(r.mx, r.mn) for r in out.orderBy("id").collect()]
    assert got == [(8, 8)] + [(8, 1)] * 5 + [(8, 0)] + [(8, -2)] * 3


def test_running_matches_sequential_model(spark):
    rnd = random.Random(7)
    rows = [(rnd.choice("abc"), i, rnd.randint(-5, 5)) for i in range(300)]
    df = spark.createDataFrame(rows, "key STRING, id BIGINT, value INT")
    out = running(df, ["key"], ["id"], width_bucket(F.col("id"), 17),
                  [Prefix("s", "sum", "value"), Prefix("c", "count", F.lit(1)),
                   Prefix("p", "prev", "value"), Prefix("e", "sum", "value", inclusive=False)])
    got = {r.id: (r.s, r.c, r.p, r.e) for r in out.collect()}
    totals, counts, prev = {}, {}, {}
    for k, i, v in rows:
        before = totals.get(k)
        totals[k] = (before or 0) + v
        counts[k] = counts.get(k, 0) + 1
        assert got[i] == (totals[k], counts[k], prev.get(k), before)
        prev[k] = v


def test_count_windows(spark):
    df = arrival_numbers(_keyed(spark, list(range(1, 13))), ["key"], "id",
                         width_bucket(F.col("id"), 4), "n")
    tumbling = tumbling_count_windows(df, ["key"], "n", 5, {"total": F.sum("value")})
    assert [r.total for r in tumbling.orderBy("window_no").collect()] == [15, 40]
    sliding = sliding_count_windows(df, ["key"], "n", 5, 2, F.col("value"), F.col("id"))
    assert [r.total for r in sliding.orderBy("n").collect()] == [3, 10, 20, 30, 40, 50]


@pytest.mark.parametrize("as_table", [True, False])
def test_function_gets_whole_groups_across_batches(spark, as_table):
    data = [(k, s) for k, n in ((None, 9), ("a", 1), ("b", 14), ("c", 2)) for s in range(n)]
    df = spark.createDataFrame(data, "k STRING, s BIGINT").withColumn("ts", F.timestamp_seconds("s"))

    def total(key, rows):
        found = [(key[0], len(rows), int(rows["s"].sum()))]
        return pd.DataFrame(found, columns=["k", "n", "total"]) if as_table else found

    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 4)
    try:
        out = apply_per_window(df, ["k"], F.col("ts"), "20 seconds", total,
                               "k STRING, n BIGINT, total BIGINT").collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)
    assert {tuple(r) for r in out} == {(None, 9, 36), ("a", 1, 0), ("b", 14, 91), ("c", 2, 1)}
    assert len(out) == 4


def test_rising_alert_cases(spark):
    readings = {
        "s1": [(0, 10), (4, 11), (8, 11), (12, 12), (15, 9), (16, 9.5), (30, 9)],
        "s2": [(0, 5), (9, 4)],
        "s3": [(0, -5), (10, -6)],
        "s4": [(25, 1)],
    }
    rows, line = [], 0
    for s, pts in readings.items():
        for sec, v in pts:
            line += 1
            rows.append((line, s, sec * 1000, float(v)))
    df = spark.createDataFrame(rows, "line_id BIGINT, sensor STRING, ts_ms BIGINT, "
                                     "temperature DOUBLE")
    out = rising_alerts(df, 10_000, bucket_width=7000)
    got = sorted((r.sensor, int(r.alert_ts.timestamp())) for r in out.collect())
    assert got == [("s1", 10), ("s1", 26), ("s3", 10)]
