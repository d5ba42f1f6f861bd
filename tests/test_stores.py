"""Tables that micro-batches change, and what they leave behind."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.operators.running import Prefix, width_bucket
from rillet.streaming.folds import running_totals
from rillet.streaming.store import ROUND, BucketStore


def new_store(spark, **options):
    root = f"{tempfile.mkdtemp(prefix='rillet-store-')}/rows"
    return BucketStore(spark, root, ["k"], "k STRING, x INT", **options)


def rows_of(frame):
    return {r.k: r.x for r in frame.collect()}


def test_keeps_the_last_value_of_every_key(spark):
    store, want, states = new_store(spark), {}, {}
    assert store.read().count() == 0
    for version in range(2 * ROUND + 3):
        changed = {f"k{version * i % 7}": version for i in range(1, 4)} | ({None: 1} if version == 3 else {})
        store.write(version, spark.createDataFrame(list(changed.items()), "k STRING, x INT"))
        want = want | changed
        states[version] = want
    assert rows_of(store.read()) == want
    assert rows_of(store.read(before=version)) == states[version - 1]
    # A replay of the last version starts from the one before.
    store.write(version, spark.createDataFrame([("new", 5)], "k STRING, x INT"))
    assert rows_of(store.read()) == states[version - 1] | {"new": 5}
    with pytest.raises(ValueError):
        store.write(version + 2, spark.createDataFrame([("a", 1)], "k STRING, x INT"))


def test_small_changes_rewrite_little_and_old_versions_go(spark):
    store = new_store(spark, buckets=2 * ROUND)
    store.write(0, spark.range(500).select(F.col("id").cast("string").alias("k"), F.lit(0).alias("x")))
    for version in range(1, 2 * ROUND + 4):
        store.write(version, spark.createDataFrame([("7", version)], "k STRING, x INT"))
        written = [f for f in os.listdir(f"{store.root}/v={version}") if f.startswith("bucket=")]
        assert len(written) <= 3
    assert len(store.versions()) == ROUND + 1
    assert rows_of(store.read()) == {str(i): 0 for i in range(500)} | {"7": version}


def test_rows_that_are_not_kept_leave_the_table(spark):
    store, last = new_store(spark), ROUND + 4
    for version in range(last + 1):
        store.write(version, spark.createDataFrame([(str(version), version)], "k STRING, x INT"),
                    F.col("x") > version - 3)
    left = set(rows_of(store.read()).values())
    # At the latest, a row leaves when its bucket's turn comes.
    assert set(range(last - 2, last + 1)) <= left <= set(range(last - ROUND - 1, last + 1))


def test_a_hot_key_is_spread_over_tasks(spark):
    store = BucketStore(spark, f"{tempfile.mkdtemp(prefix='rillet-store-')}/rows", ["k"], "k STRING, n BIGINT")
    key = F.when(F.col("id") % 3 == 0, "hot").otherwise(F.col("id").cast("string"))
    batch = spark.range(0, 6000, 1, 4).select("id", key.alias("k"))
    # As with data that is too large to be sent to every task or to share one.
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        for version in (0, 1):
            rows, changed = running_totals(batch, version, store, ["id"], width_bucket(F.col("id"), 100),
                                           [Prefix("n", "count", F.lit(1))])
            found = rows.withColumn("task", F.spark_partition_id()).toPandas()
            hot = found[found["k"] == "hot"]
            assert hot.groupby("task").size().max() < 1000
            assert sorted(hot["n"]) == list(range(2000 * version + 1, 2000 * version + 2001))
            store.write(version, changed)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
