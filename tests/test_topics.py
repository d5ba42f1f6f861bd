"""Topics read over several calls give the batch answer and no record twice."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from rillet.plans import feed, topics
from tests.oracle import assert_matches, rows
from tests.test_resume import resumed


def feed_folder(spark, parts):
    """A folder whose feed_records table gets one more file each time the iterator goes on."""
    base = tempfile.mkdtemp(prefix="rillet-feed-")
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{base}/feed_records.parquet")
        yield base


def test_second_scan_returns_new_records_only(spark, sf_small, monkeypatch):
    records = spark.read.parquet(f"{sf_small}/feed_records.parquet").cache()
    middle = records.approxQuantile("offset", [0.5], 0.1)[0]
    job = tempfile.mkdtemp(prefix="rillet-job-")
    folders = feed_folder(spark, [records.where(F.col("offset") <= middle), records.where(F.col("offset") > middle)])
    columns = ["topic", "partition", "offset", "ts", "value"]

    first = topics.topic_scan(spark, next(folders), [feed.APP_MESSAGES], job)
    assert rows(first.toPandas()) == rows(records.where(
        (F.col("offset") <= middle) & (F.col("topic") == feed.APP_MESSAGES)).select(columns).toPandas())

    # The second call fails after writing its records and before storing the positions.
    base = next(folders)
    write = topics.BucketStore.write
    monkeypatch.setattr(topics.BucketStore, "write", lambda *_: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        topics.topic_scan(spark, base, job_dir=job)
    monkeypatch.setattr(topics.BucketStore, "write", write)
    second = topics.topic_scan(spark, base, job_dir=job)
    assert rows(second.toPandas()) == rows(records.where(
        (F.col("offset") > middle) | (F.col("topic") != feed.APP_MESSAGES)).select(columns).toPandas())
    assert topics.topic_scan(spark, base, job_dir=job).count() == 0


@pytest.mark.parametrize("job, sql", [
    (topics.message_count_window_stream, feed.MESSAGE_COUNT_WINDOW_SQL),
    (topics.rule_filtered_word_count_stream, feed.RULE_FILTERED_WORD_COUNT_SQL),
], ids=["windows", "rules"])
def test_four_micro_batches_in_two_calls(spark, sf_small, job, sql):
    got, base, folder = resumed(spark, sf_small, job, "feed_records", ["ts", "partition", "offset"],
                                max_files_per_trigger=1)
    assert_matches(got, sql, base)
    assert len([f for f in os.listdir(f"{folder}/out") if f.startswith("batch=")]) == 4


@pytest.mark.parametrize("first", [feed.WORD_FEED, feed.LENGTH_RULES])
def test_rules_and_words_in_files_of_their_own(spark, sf_small, first):
    records = spark.read.parquet(f"{sf_small}/feed_records.parquet")
    job = tempfile.mkdtemp(prefix="rillet-job-")
    for base in feed_folder(spark, [records.where(F.col("topic") == first), records.where(F.col("topic") != first)]):
        got = topics.rule_filtered_word_count_stream(spark, base, job_dir=job)
        assert_matches(got, feed.RULE_FILTERED_WORD_COUNT_SQL, base)
