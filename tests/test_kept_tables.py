"""What jobs write beside their result: reports, current tables and rejected input."""

import tempfile
import threading
import time

import pytest
from pyspark.sql import functions as F

from rillet.operators.async_lookup import async_enrich
from rillet.operators.running import Prefix, running, width_bucket
from rillet.plans import feed, line_jobs, metrics, profiles, readings, spend, text, topics
from rillet.sources.sorted_files import SortedFiles, write_sorted
from tests.oracle import assert_matches, duck, rows


def new_folder() -> str:
    return tempfile.mkdtemp(prefix="rillet-kept-")


def test_rejected_messages_keep_their_position(spark, odd_dir):
    path = f"{new_folder()}/rejected"
    kept = feed.parse_app_messages(spark, odd_dir, path)
    rejected = spark.read.parquet(path)
    assert rejected.columns == ["partition", "offset", "value"]
    total = topics.topic_scan(spark, odd_dir, [feed.APP_MESSAGES]).count()
    assert 0 < rejected.count() == total - kept.count()


def test_bad_readings_keep_their_reason(spark, odd_dir):
    path = f"{new_folder()}/quarantine"
    good = readings.parse_readings(spark, odd_dir, path)
    bad = spark.read.parquet(path)
    total = spark.read.parquet(f"{odd_dir}/reading_lines.parquet").count()
    assert 0 < bad.where("reason is not null").count() == total - good.count()


def test_spend_report_is_inserted_into_the_named_table(spark, sf_small):
    name = f"spend_{time.time_ns()}"
    for _ in range(2):  # a second report replaces the first
        got = spend.hourly_spend_report(spark, sf_small, name, f"{new_folder()}/report")
        assert_matches(got, spend.HOURLY_SPEND_REPORT_SQL, sf_small)
        assert_matches(spark.table(name).select(got.columns), spend.HOURLY_SPEND_REPORT_SQL, sf_small)


def test_tables_and_folders_of_others_stay_as_they_are(spark, sf_small):
    name, folder = f"other_{time.time_ns()}", new_folder()
    spark.range(3).write.saveAsTable(name, path=f"{folder}/other")
    for table, path in ((name, None), (f"{name}_new", folder)):
        with pytest.raises(ValueError):
            spend.hourly_spend_report(spark, sf_small, table, path)
    assert spark.table(name).count() == 3


def test_profiles_merge_into_the_stored_table(spark, sf_small, odd_dir):
    root = f"{new_folder()}/profiles"
    first = rows(profiles.latest_profiles(spark, sf_small, root).toPandas())
    again = rows(profiles.latest_profiles(spark, sf_small, root).toPandas())
    assert first == again == rows(duck(profiles.LATEST_PROFILES_SQL, sf_small))


def test_user_code_gets_every_row_once(spark, sf_small):
    calls = spark.sparkContext.accumulator(0)

    def on_row(row, subtask):
        calls.add(1)
        return {**row, "subtask": subtask}

    got = text.partition_tagged_counts(spark, sf_small, on_row=on_row)
    assert_matches(got.drop("subtask"), text.RUNNING_WORD_COUNT_SQL, sf_small)
    assert got.agg(F.min("subtask")).first()[0] >= 1
    assert calls.value == got.count()


def test_line_jobs_go_on_and_set_bad_lines_aside(spark):
    # Made-up receipts; two lines are no receipts.
    folder, job = new_folder(), f"{new_folder()}/job"
    parts = [["p c 1.5", "p c", "p d 2"], ["p c x", "p c 2.5 more"]]
    for i, lines in enumerate(parts):
        with open(f"{folder}/{i}.txt", "w") as f:
            f.write("\n".join(lines))
        got = line_jobs.city_takings_from_lines(spark, folder, job)
    assert sorted(map(tuple, got.collect())) == [
        (1, "p", "c", 1.5), (3, "p", "d", 2.0), (5, "p", "c", 4.0)]
    rejected = spark.read.parquet(f"{job}/rejected").select("line_no", "line")
    assert sorted(map(tuple, rejected.collect())) == [(2, "p c"), (4, "p c x")]


def test_session_lines_go_on_and_set_bad_lines_aside(spark):
    # Made-up points; the session of the first file is still open when the second one comes.
    folder, job = new_folder(), f"{new_folder()}/job"
    for i, lines in enumerate([["1000,a,1", "1500,a,"], ["5000,a,2", "4000,a,7", "20000,a,3"]]):
        with open(f"{folder}/{i}.txt", "w") as f:
            f.write("\n".join(lines))
        got = line_jobs.session_sums_from_lines(spark, folder, job_dir=job)
    sums = got.select("key", F.unix_millis("session_start"), F.unix_millis("session_end"), "total")
    assert sorted(map(tuple, sums.collect())) == [("a", 1000, 10000, 3), ("a", 20000, 25000, 3)]
    assert [r.line for r in spark.read.parquet(f"{job}/rejected").collect()] == ["1500,a,"]


def test_late_rows_are_counted(spark, sf_small):
    points = duck("SELECT * FROM metric_points WHERE value IS NOT NULL ORDER BY point_id", sf_small)
    want, mark = {}, None
    for p in points.itertuples(index=False):
        start = p.ts_ms - p.ts_ms % 5000
        late = mark is not None and start + 5000 <= mark
        n, total, dropped = want.get((p.key, start), (0, None, 0))
        want[p.key, start] = ((n, total, dropped + 1) if late
                              else (n + 1, (total or 0) + int(p.value), dropped))
        mark = p.ts_ms if mark is None else max(mark, p.ts_ms)
    got = {(r.key, r.start): (r.points, r.total, r.dropped) for r in metrics.late_row_drop(
        spark, sf_small, 5000).withColumn("start", F.unix_millis("window_start")).collect()}
    assert got == want


def test_previous_row_that_holds_null(spark):
    data = spark.createDataFrame([("a", 1, 5), ("a", 2, None), ("a", 3, 7), ("a", 9, None), ("a", 12, 1)],
                                 "k STRING, t INT, v INT")
    got = running(data, ["k"], ["t"], width_bucket(F.col("t"), 3), [Prefix("p", "prev", "v")])
    assert sorted((r.t, r.p) for r in got.collect()) == [(1, None), (2, 5), (3, None), (9, 7), (12, None)]


class Gauge:
    """Made-up lookup service that tells how many requests are in flight."""

    def __init__(self):
        self.lock, self.now = threading.Lock(), 0

    def ask(self, key):
        with self.lock:
            self.now += 1
            seen = self.now
        time.sleep(2.0 if key == "hung" else 0.02)
        with self.lock:
            self.now -= 1
        return seen


def test_lookups_in_flight(spark):
    keys = spark.createDataFrame([(f"k{i}",) for i in range(40)], "id STRING").coalesce(1)
    got = async_enrich(keys, "id", Gauge, Gauge.ask, "id STRING, seen INT", "seen", capacity=3)
    found = got.toPandas()
    assert len(found) == 40 and found["seen"].max() == 3


def test_hung_lookup_fails_while_others_answer(spark):
    keys = [("hung",)] + [(f"k{i}",) for i in range(400)]
    got = async_enrich(spark.createDataFrame(keys, "id STRING").coalesce(1), "id", Gauge, Gauge.ask,
                       "id STRING, seen INT", "seen", capacity=3, timeout_s=0.5)
    with pytest.raises(Exception, match="did not answer within"):
        got.collect()


def test_lookups_open_one_group_of_sorted_files(spark, monkeypatch):
    monkeypatch.setattr("rillet.sources.sorted_files.GROUP_BYTES", 2000)
    rows = spark.range(0, 30_000, 3).select(F.format_string("k%05d", "id").alias("id"), F.col("id").alias("v"))
    path = f"{new_folder()}/rows"
    write_sorted(rows.unionByName(spark.createDataFrame([(None, 1)], "id STRING, v BIGINT")), "id", path)
    files = SortedFiles(path, "id", "v")
    assert len(files.groups) > 4
    asked = ["k00000", "k00003", "k00004", "k29997", "k29998", "", "z", None]
    assert [files.get(k) for k in asked] == [0, 3, None, 29997, None, None, None, None]
    assert files.loaded.cache_info().misses <= 4


def test_async_enrichment_finds_current_names(spark, sf_small):
    got = feed.async_enrichment(spark, sf_small)
    want = feed.profile_enrichment(spark, sf_small).select("partition", "offset", "id", "name")
    assert rows(got.toPandas()) == rows(want.toPandas())
