"""A stream that stops and is called again with its folder gives the batch answer."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.plans import feed, readings, streams, text
from tests.oracle import assert_matches, rows


def resumed(spark, source, job, table, order, others=(), **options):
    """Results of ``job`` after a second call, and the folder of the whole table.

    The first call finds two files, the second one two more.
    """
    base = tempfile.mkdtemp(prefix="rillet-resume-")
    for name in others:
        spark.read.parquet(f"{source}/{name}.parquet").write.parquet(f"{base}/{name}.parquet")
    df = spark.read.parquet(f"{source}/{table}.parquet")
    ordered = df.orderBy(*order).toArrow()
    step = -(-ordered.num_rows // 4)
    folder = os.path.join(tempfile.mkdtemp(prefix="rillet-job-"), "job")
    for part in range(4):
        (spark.createDataFrame(ordered.slice(part * step, step), df.schema).coalesce(1)
         .write.mode("append").parquet(f"{base}/{table}.parquet"))
        if part in (1, 3):
            got = job(spark, base, job_dir=folder, **options)
    return got, base, folder


def test_profile_enrichment_goes_on(spark, sf_small):
    got, base, _ = resumed(spark, sf_small, streams.profile_enrichment_stream, "feed_records",
                           ["ts", "partition", "offset"], ["member_profiles"])
    assert_matches(got, feed.PROFILE_ENRICHMENT_SQL, base)


@pytest.mark.parametrize("job, sql", [
    (streams.restartable_word_count, text.RUNNING_WORD_COUNT_SQL),
    (streams.resumable_line_count, streams.RESUMABLE_LINE_COUNT_SQL),
], ids=lambda v: getattr(v, "__name__", ""))
def test_failure_after_a_finished_micro_batch(spark, job, sql):
    # Made-up lines; the one that makes the job fail is in the third file.
    lines = ["a b", "a", "b a", "a b", "hello a", "a b", "a", "c"]
    source = tempfile.mkdtemp(prefix="rillet-lines-")
    spark.createDataFrame([(i, None, v) for i, v in enumerate(lines)],
                          "line_id BIGINT, arrival_ts TIMESTAMP, line STRING"
                          ).write.parquet(f"{source}/text_lines.parquet")
    got, base, _ = resumed(spark, source, job, "text_lines", ["line_id"], max_files_per_trigger=1)
    assert_matches(got, sql, base)


def test_late_reading_counts_where_it_belongs(spark):
    # Made-up readings; the fall at 5 s arrives in the second file, after later readings,
    # and takes back the alert of sensor a, whose next deadline is pending after the third.
    found = [("a", 1_000, 20.0), ("a", 30_000, 21.0), ("b", 22_000, 10.0),
             ("a", 5_000, 19.0), ("b", 31_000, 10.0), ("c", 45_000, 1.0),
             ("b", 60_000, 9.0), ("a", 61_000, 21.0), ("c", 62_000, 0.5),
             ("a", 90_000, 22.0), ("b", 95_000, 9.5), ("c", 120_000, 3.0)]
    source = tempfile.mkdtemp(prefix="rillet-readings-")
    spark.createDataFrame([(i, None, f"{s},{t},{v}") for i, (s, t, v) in enumerate(found)],
                          "line_id BIGINT, arrival_ts TIMESTAMP, line STRING"
                          ).write.parquet(f"{source}/reading_lines.parquet")
    got, base, folder = resumed(spark, source, streams.rising_alert_stream, "reading_lines",
                                ["line_id"], delay_ms=25_000, max_files_per_trigger=1)
    want = readings.rising_alert(spark, base)
    assert rows(got.toPandas()) == rows(want.toPandas())
    assert want.where((F.col("sensor") == "a") & (F.unix_millis("alert_ts") == 11_000)).isEmpty()
    assert spark.read.parquet(f"{folder}/out").where("batch < 3").count() > 0
