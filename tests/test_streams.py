"""Streams cut into several micro-batches give the batch answer."""

import os
import tempfile

from rillet.plans import metrics, streams
from tests.oracle import assert_matches, rows

TEXT_SQL = """
WITH split_lines AS (
  SELECT line_id, CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
                       ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM text_lines),
occ AS (SELECT line_id, unnest(toks) AS word, CAST(unnest(range(len(toks))) AS INTEGER) AS pos
        FROM split_lines)
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos) AS count
FROM occ
"""


def _write_in_files(spark, df, folder, name, order, files):
    """Write ``df`` as ``files`` parquet files in ``order``, one after another."""
    path = os.path.join(folder, f"{name}.parquet")
    n = df.count()
    step = (n + files - 1) // files
    ordered = df.orderBy(order).collect()
    for i in range(files):
        part = ordered[i * step:(i + 1) * step]
        if part:
            spark.createDataFrame(part, df.schema).coalesce(1).write.mode("append").parquet(path)
    return folder


def test_word_count_stream_in_three_batches(spark):
    # Made-up lines, including an empty one, a line of spaces and a repeated line.
    lines = ["a b a", "", "  ", "b  c ", "a b a", "hello a"]
    df = spark.createDataFrame([(i + 1, None, v) for i, v in enumerate(lines)],
                               "line_id BIGINT, arrival_ts TIMESTAMP, line STRING")
    base = _write_in_files(spark, df, tempfile.mkdtemp(prefix="rillet-t-"), "text_lines",
                           "line_id", 3)
    got = streams.stream_word_count(spark, base, max_files_per_trigger=1)
    assert_matches(got, TEXT_SQL, base)


def test_metric_streams_in_batches_equal_batch(spark, sf_small):
    points = spark.read.parquet(os.path.join(sf_small, "metric_points.parquet"))
    base = _write_in_files(spark, points, tempfile.mkdtemp(prefix="rillet-t-"),
                           "metric_points", "point_id", 4)
    got = streams.count_window_sum_stream(spark, base, max_files_per_trigger=1)
    want = metrics.count_window_sum(spark, base)
    assert rows(got.toPandas()) == rows(want.toPandas())
    sessions = streams.session_sum_stream(spark, base, max_files_per_trigger=1)
    assert_matches(sessions, streams.SESSION_SUM_STREAM_SQL, base)
