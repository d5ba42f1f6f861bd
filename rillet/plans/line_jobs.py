"""Whole jobs over raw delimited text lines arriving as files: parse, number,
stamp event time and aggregate.

Each line gets its exact position (file path order, then position in the file);
positions continue across micro-batches through a small per-batch count table.
Lines that do not parse are set aside in ``<job folder>/rejected``.  As for other
streams, a later call with the same ``job_dir`` reads only the files that are new.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import DECIMAL_INT, PLAIN_DECIMAL, field, parse_long, split_keep_inner
from rillet.operators.running import Prefix, width_bucket
from rillet.plans import metrics
from rillet.plans.streams import Job, gap_sessions
from rillet.sources.tables import stored_rows
from rillet.sources.text import number_lines, stream_lines, stream_placed_lines
from rillet.streaming.folds import running_totals
from rillet.streaming.runner import drain
from rillet.streaming.store import BucketStore

MONEY = "decimal(38,10)"
COUNT_SCHEMA = "batch BIGINT, lines BIGINT"
LINE_BUCKET = 1 << 20


class LineCounter:
    """Lines seen before each micro-batch, kept as one row per batch."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark, self.root = spark, root

    def before(self, batch_id: int) -> int:
        counts = stored_rows(self.spark, self.root, COUNT_SCHEMA)
        v = counts.where(F.col("batch") < batch_id).agg(F.sum("lines")).first()[0]
        return int(v or 0)

    def record(self, batch_id: int, lines: int) -> None:
        (self.spark.createDataFrame([(batch_id, lines)], COUNT_SCHEMA)
         .write.mode("overwrite").parquet(f"{self.root}/batch_id={batch_id}"))


def arriving_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 64,
                   job_dir: str | None = None) -> DataFrame:
    """Lines of all files that have arrived in ``folder``, each stored exactly once."""
    job = Job(spark, "line_stream", job_dir)
    drain(job.file_sink(stream_lines(spark, folder, max_files_per_trigger)))
    return job.read_out("value STRING")


def _set_aside(job: Job, lines: DataFrame, batch_id: int) -> None:
    """Keep the position and text of lines without a value."""
    (lines.where(~F.col("good")).select("line_no", "line")
     .write.mode("overwrite").parquet(f"{job.root}/rejected/batch={batch_id}"))


def parse_timed_values(lines: DataFrame) -> DataFrame:
    """ts_ms, key and value of ``millis,key,value`` lines.

    ``good`` lines have at least 3 fields, an integer time and a 32-bit integer value.
    """
    f = split_keep_inner(F.col("line"), ",")
    value = F.when(field(f, 3).rlike(DECIMAL_INT), field(f, 3).try_cast("int"))
    ts_ms = parse_long(field(f, 1), DECIMAL_INT)
    return lines.select("line_no", "line", ts_ms.alias("ts_ms"), field(f, 2).alias("key"),
                        value.alias("value"), (ts_ms.isNotNull() & value.isNotNull()).alias("good"))


def session_sums_from_lines(spark: SparkSession, folder: str,
                            gap_ms: int = metrics.SESSION_GAP_MS,
                            job_dir: str | None = None) -> DataFrame:
    """Sessions per key from a folder of ``millis,key,value`` files read as a
    stream; a line earlier in time than any earlier line is dropped."""
    job = Job(spark, "session_sum_lines_job", job_dir)
    counter = LineCounter(spark, f"{job.root}/line_counts")
    sessions = gap_sessions(spark, job.root, 0, gap_ms)

    def sink(placed: DataFrame, batch_id: int) -> None:
        first = counter.before(batch_id) + 1
        lines = parse_timed_values(number_lines(placed, first)).cache()
        try:
            _set_aside(job, lines, batch_id)
            good = lines.where("good").drop("line", "good")
            sessions.add(good, batch_id, F.col("ts_ms"), "line_no")
            counter.record(batch_id, lines.count())
        finally:
            lines.unpersist()

    drain(job.batch_sink(stream_placed_lines(spark, folder), sink))
    return sessions.read().drop("points")


def parse_takings(lines: DataFrame) -> DataFrame:
    """Province, city and money of ``province city money`` lines, split at single spaces.

    ``good`` lines have a plain decimal as money; extra fields are ignored.
    """
    f = split_keep_inner(F.col("line"), " ")
    money = F.when(field(f, 3).rlike(PLAIN_DECIMAL), field(f, 3).try_cast(MONEY))
    return lines.select("line_no", "line", field(f, 1).alias("province"), field(f, 2).alias("city"),
                        money.alias("money"), money.isNotNull().alias("good"))


def city_takings_from_lines(spark: SparkSession, folder: str,
                            job_dir: str | None = None) -> DataFrame:
    """Running takings per (province, city) for every good line of a folder of
    ``province city money`` files read as a stream.

    Lines are numbered after those of earlier micro-batches, and each key's total goes on
    from the stored one.  A replayed micro-batch overwrites what it wrote before.
    """
    job = Job(spark, "city_takings_lines_job", job_dir)
    counter = LineCounter(spark, f"{job.root}/line_counts")
    totals = BucketStore(spark, f"{job.root}/totals", ["province", "city"],
                         f"province STRING, city STRING, total {MONEY}")

    def sink(placed: DataFrame, batch_id: int) -> None:
        first = counter.before(batch_id) + 1
        lines = parse_takings(number_lines(placed, first)).cache()
        try:
            _set_aside(job, lines, batch_id)
            parsed = lines.where("good").drop("line", "good")
            rows, changed = running_totals(
                parsed, batch_id, totals, ["line_no"], width_bucket(F.col("line_no"), LINE_BUCKET),
                [Prefix("total", "sum", "money")])
            (rows.select("line_no", "province", "city", F.col("total").cast("double"))
             .write.mode("overwrite").parquet(f"{job.out}/batch={batch_id}"))
            totals.write(batch_id, changed.withColumn("total", F.col("total").cast(MONEY)))
            counter.record(batch_id, lines.count())
        finally:
            lines.unpersist()

    drain(job.batch_sink(stream_placed_lines(spark, folder), sink))
    return spark.read.parquet(job.out).select("line_no", "province", "city", "total")
