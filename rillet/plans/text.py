"""Jobs over lines of text (``text_lines``): tokenising, word counts, running
and expiring word counts, line filters and per-task resources.

Tokens are cut at single spaces only (see ``rillet.functions.text``); words
compare by exact characters.  Occurrences are ordered by ``(line_id, pos)``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import tokens
from rillet.operators.resources import map_with_task_resource
from rillet.operators.running import Prefix, running, width_bucket
from rillet.session import scratch_path
from rillet.sources.tables import read_table

LINE_BUCKET = 1 << 18
MARKER = "------"


def line_tokens(lines: DataFrame) -> DataFrame:
    """line_id, arrival_ts, pos (0-based INT) and token for every token."""
    return lines.select("line_id", "arrival_ts",
                        F.posexplode(tokens(F.col("line"))).alias("pos", "token"))


def tokenize_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per space-separated token with its 0-based position."""
    return line_tokens(read_table(spark, base_dir, "text_lines")).select(
        "line_id", F.col("pos").cast("int"), "token")


def word_totals(lines: DataFrame) -> DataFrame:
    """word, count over all lines (partial counts per task, then merged)."""
    return (line_tokens(lines).groupBy(F.col("token").alias("word"))
            .agg(F.count(F.lit(1)).alias("count")))


def batch_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each word occurs in all lines."""
    return word_totals(read_table(spark, base_dir, "text_lines"))


def running_counts_by_word(occ: DataFrame, bucket_width: int = LINE_BUCKET) -> DataFrame:
    """Add ``count``: occurrences of the word up to this one in (line_id, pos)."""
    return running(occ, ["word"], ["line_id", "pos"],
                   width_bucket(F.col("line_id"), bucket_width),
                   [Prefix("count", "count", F.lit(1))])


def word_running_count(lines: DataFrame, bucket_width: int = LINE_BUCKET) -> DataFrame:
    occ = line_tokens(lines).withColumnRenamed("token", "word")
    return running_counts_by_word(occ, bucket_width).select(
        "line_id", F.col("pos").cast("int"), "word", "count")


def running_word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every word occurrence, the count of that word so far."""
    return word_running_count(read_table(spark, base_dir, "text_lines"))


def expiring_word_count(spark: SparkSession, base_dir: str, ttl_ms: int = 1000,
                        bucket_width: int = LINE_BUCKET) -> DataFrame:
    """Running word count whose state expires ``ttl_ms`` after its last update.

    An occurrence less than ``ttl`` after the word's previous occurrence
    continues that count, otherwise it starts again at 1.  Computed as the
    index within runs of occurrences: pass one finds each occurrence's running
    number and previous arrival time, pass two the number at the latest run
    start; both passes are the bucketed running operator.
    """
    occ = (line_tokens(read_table(spark, base_dir, "text_lines"))
           .withColumnRenamed("token", "word")
           .withColumn("t", F.unix_micros("arrival_ts")))
    bucket = width_bucket(F.col("line_id"), bucket_width)
    order = ["line_id", "pos"]
    first = running(occ, ["word"], order, bucket,
                    [Prefix("n", "count", F.lit(1)), Prefix("prev_t", "prev", "t")])
    starts = first.withColumn(
        "start_n", F.when(F.col("prev_t").isNull()
                          | (F.col("t") - F.col("prev_t") >= ttl_ms * 1000), F.col("n")))
    second = running(starts, ["word"], order, width_bucket(F.col("line_id"), bucket_width),
                     [Prefix("run_start", "max", "start_n")])
    return second.select("line_id", F.col("pos").cast("int"), "word",
                         (F.col("n") - F.col("run_start") + 1).alias("count"))


def long_lines_upper(spark: SparkSession, base_dir: str, min_length: int = 20) -> DataFrame:
    """Lines longer than ``min_length`` code points, upper-cased."""
    lines = read_table(spark, base_dir, "text_lines")
    return (lines.where(F.char_length("line") > min_length)
            .select("line_id", F.upper("line").alias("line_upper")))


class _MarkerResource:
    """Per-task state opened before the first row and closed after the last."""

    def __init__(self) -> None:
        self.rows = 0
        self.closed = False

    def close(self) -> None:
        self.closed = True


def _mark(resource: _MarkerResource, batch: pd.DataFrame) -> pd.DataFrame:
    resource.rows += len(batch)
    return pd.DataFrame({"line_id": batch["line_id"], "out": MARKER})


def map_lines_with_resource(spark: SparkSession, base_dir: str,
                            open_resource: Callable[[], object] = _MarkerResource,
                            fn: Callable = _mark) -> DataFrame:
    """Map every line to a fixed marker through a per-task resource."""
    lines = read_table(spark, base_dir, "text_lines").select("line_id", "line")
    return map_with_task_resource(lines, open_resource, fn, "line_id BIGINT, out STRING")


def with_subtask(row: dict, subtask: int) -> dict:
    return {**row, "subtask": subtask}


def deliver_rows(df: DataFrame, on_row: Callable[[dict, int], dict], schema: str) -> DataFrame:
    """What ``on_row(row, subtask)`` returns for every row.

    ``subtask`` is the 1-based number of the task that handles the row.
    """
    def deliver(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyspark import TaskContext

        subtask = TaskContext.get().partitionId() + 1
        for batch in batches:
            if len(batch):
                yield pd.DataFrame([on_row(row, subtask) for row in batch.to_dict("records")])

    return df.mapInPandas(deliver, schema)


def partition_tagged_counts(spark: SparkSession, base_dir: str, output_path: str | None = None,
                            on_row: Callable[[dict, int], dict] = with_subtask) -> DataFrame:
    """Running word counts, each row handed once to ``on_row`` by the task that writes it.

    The rows are stored at ``output_path`` (by default under the checkpoint folder), so that
    reading the result does not call ``on_row`` again.  A task that is run again after a
    failure does.
    """
    path = output_path or f"{scratch_path(spark, 'partition_tagged_counts')}/rows"
    schema = "line_id BIGINT, pos INT, word STRING, count BIGINT, subtask INT"
    deliver_rows(running_word_count(spark, base_dir), on_row, schema).write.parquet(path)
    return spark.read.parquet(path)


TOKENS_CTE = """
split_lines AS (
  SELECT line_id, arrival_ts,
    CASE WHEN line = '' THEN [''] WHEN rtrim(line, ' ') = '' THEN []
         ELSE string_split(rtrim(line, ' '), ' ') END AS toks
  FROM text_lines),
occ AS (
  SELECT line_id, arrival_ts, unnest(toks) AS word,
         CAST(unnest(range(len(toks))) AS INTEGER) AS pos
  FROM split_lines)
"""

TOKENIZE_LINES_SQL = f"WITH {TOKENS_CTE} SELECT line_id, pos, word AS token FROM occ"

BATCH_WORD_COUNT_SQL = f"WITH {TOKENS_CTE} SELECT word, count(*) AS count FROM occ GROUP BY word"

RUNNING_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE}
SELECT line_id, pos, word, count(*) OVER (PARTITION BY word ORDER BY line_id, pos) AS count
FROM occ
"""

EXPIRING_WORD_COUNT_SQL = f"""
WITH {TOKENS_CTE},
p AS (SELECT *, epoch_us(arrival_ts) AS t,
        lag(epoch_us(arrival_ts)) OVER (PARTITION BY word ORDER BY line_id, pos) AS pt,
        row_number() OVER (PARTITION BY word ORDER BY line_id, pos) AS n FROM occ),
s AS (SELECT *, max(CASE WHEN pt IS NULL OR t - pt >= 1000000 THEN n END)
        OVER (PARTITION BY word ORDER BY line_id, pos) AS rs FROM p)
SELECT line_id, pos, word, CAST(n - rs + 1 AS BIGINT) AS count FROM s
"""

LONG_LINES_UPPER_SQL = """
SELECT line_id, upper(line) AS line_upper FROM text_lines WHERE length(line) > 20
"""

MAP_LINES_WITH_RESOURCE_SQL = "SELECT line_id, '------' AS out FROM text_lines"
