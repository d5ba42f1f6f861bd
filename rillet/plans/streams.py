"""Streaming jobs.  Each reads its table as a stream (file source, replayable),
runs to the end of the available input, and returns its sink read back.

Three shapes recur:

* results per input row or per number of rows (``rillet.streaming.folds``), whose
  state is one stored row per key;
* ``foreachBatch`` jobs that write ``<out>/batch=<id>`` with overwrite or a
  versioned table, so a replayed micro-batch rewrites the same data;
* event-time jobs behind the exact lateness gate, which emit windows, sessions
  and alerts as the watermark closes them (``rillet.streaming.closing``).

Every job takes ``job_dir``, the folder of its checkpoint, state and results.  A later
call with the same folder, also from a new process, reads only what has arrived since
and returns the results of all input.  Without it each call starts anew in a folder
under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from rillet.functions.text import tokens
from rillet.operators.running import Prefix, micros_bucket, width_bucket
from rillet.operators.windows import each_window, sliding_top_n, sliding_window_runs
from rillet.plans import actions, feed, metrics
from rillet.plans.readings import ALERT_INTERVAL_MS, parse_reading_lines, rising_alerts
from rillet.plans.shop import RECEIPT_BUCKET
from rillet.plans.text import LINE_BUCKET
from rillet.session import scratch_path
from rillet.sources.tables import (SCHEMAS, read_table, read_table_stream, replace_partitions,
                                   stored_rows, table_path)
from rillet.streaming.closing import ClosingStream
from rillet.streaming.folds import count_window_sums, expiring_counts, running_totals
from rillet.streaming.runner import drain, drain_with_restarts
from rillet.streaming.store import BucketStore

# step(micro-batch, its number): results and the store's changed rows.
Step = Callable[[DataFrame, int], tuple[DataFrame, DataFrame]]

MONEY = "decimal(38,10)"
HOUR_US = 3_600_000_000


class Job:
    """Folders of one streaming job: checkpoint, output, state."""

    def __init__(self, spark: SparkSession, name: str, folder: str | None = None) -> None:
        self.spark = spark
        self.root = folder.rstrip("/") if folder else scratch_path(spark, name)
        self.out = f"{self.root}/out"

    def ckpt(self, stage: str = "main") -> str:
        return f"{self.root}/checkpoint/{stage}"

    def file_sink(self, df: DataFrame, fmt: str = "parquet", trigger: dict | None = None,
                  stage: str = "main", path: str | None = None,
                  mode: str = "append") -> Callable[[], StreamingQuery]:
        def start() -> StreamingQuery:
            w = (df.writeStream.format(fmt).option("path", path or self.out)
                 .option("checkpointLocation", self.ckpt(stage)).outputMode(mode))
            return w.trigger(**(trigger or {"availableNow": True})).start()
        return start

    def batch_sink(self, df: DataFrame, fn: Callable[[DataFrame, int], None],
                   trigger: dict | None = None, stage: str = "main",
                   mode: str = "append") -> Callable[[], StreamingQuery]:
        def start() -> StreamingQuery:
            w = (df.writeStream.foreachBatch(fn).option("checkpointLocation", self.ckpt(stage))
                 .outputMode(mode))
            return w.trigger(**(trigger or {"availableNow": True})).start()
        return start

    def folded(self, rows: DataFrame, store: BucketStore, step: Step,
               check: Callable[[DataFrame], None] | None = None,
               trigger: dict | None = None) -> Callable[[], StreamingQuery]:
        """Write each micro-batch's results to ``out`` and its changed rows to ``store``.

        Both are named after the micro-batch and overwritten if it is replayed.
        """
        def sink(batch: DataFrame, batch_id: int) -> None:
            batch = batch.persist()
            try:
                if check:
                    check(batch)
                results, changed = step(batch, batch_id)
                results.write.mode("overwrite").parquet(f"{self.out}/batch={batch_id}")
                store.write(batch_id, changed)
            finally:
                batch.unpersist()

        return self.batch_sink(rows, sink, trigger)

    def results(self, schema: str) -> DataFrame:
        """What all micro-batches have written to ``out``."""
        return stored_rows(self.spark, self.out, schema).drop("batch")

    def read_out(self, schema: str | None = None, fmt: str = "parquet") -> DataFrame:
        reader = self.spark.read
        if schema:
            reader = reader.schema(schema)
        return reader.format(fmt).load(self.out)


def _write_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return write


def _read_batches(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path).select(*columns)


# ---------------------------------------------------------------- word counts

def stream_occurrences(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", F.posexplode(tokens(F.col("line"))).alias("pos", "word"))


WORD_COUNT_SCHEMA = "line_id BIGINT, pos INT, word STRING, count BIGINT"


def _count_so_far(job: Job, rows: DataFrame, key: str, order: list[str], bucket: Column,
                  columns: list[str], check: Callable[[DataFrame], None] | None = None,
                  trigger: dict | None = None) -> Callable[[], StreamingQuery]:
    """A query that gives every row the number of rows with its key so far."""
    store = BucketStore(job.spark, f"{job.root}/counts", [key], f"{key} STRING, count BIGINT")

    def step(batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        counted, changed = running_totals(batch, batch_id, store, order, bucket,
                                          [Prefix("count", "count", F.lit(1))])
        return counted.select(*columns), changed

    return job.folded(rows, store, step, check, trigger)


def stream_word_count(spark: SparkSession, base_dir: str,
                      max_files_per_trigger: int | None = None,
                      job_dir: str | None = None,
                      bucket_width: int = LINE_BUCKET) -> DataFrame:
    """One row per word occurrence with the word's count so far, over a stream."""
    job = Job(spark, "stream_word_count", job_dir)
    occ = stream_occurrences(read_table_stream(spark, base_dir, "text_lines",
                                               max_files_per_trigger))
    drain(_count_so_far(job, occ, "word", ["line_id", "pos"],
                        width_bucket(F.col("line_id"), bucket_width),
                        ["line_id", "pos", "word", "count"]))
    return job.results(WORD_COUNT_SCHEMA)


class FailOnce:
    """Fails the first micro-batch holding a row that matches ``predicate``,
    once per job run, to exercise restart from the checkpoint."""

    def __init__(self, predicate: Column) -> None:
        self.predicate = predicate
        self.failed = False

    def check(self, df: DataFrame) -> None:
        if not self.failed and not df.where(self.predicate).isEmpty():
            self.failed = True
            raise RuntimeError("forced failure at a line starting with 'hello'")


def restartable_word_count(spark: SparkSession, base_dir: str,
                           max_files_per_trigger: int | None = None,
                           job_dir: str | None = None) -> DataFrame:
    """Running word count that fails once at the first line starting with
    ``hello``, restarts from its checkpoint and loses or repeats nothing."""
    job = Job(spark, "restartable_word_count", job_dir)
    lines = read_table_stream(spark, base_dir, "text_lines", max_files_per_trigger)
    occ = lines.select("line_id", F.col("line").startswith("hello").alias("fail"),
                       F.posexplode(tokens(F.col("line"))).alias("pos", "word"))
    job.restarts = drain_with_restarts(_count_so_far(
        job, occ, "word", ["line_id", "pos"], width_bucket(F.col("line_id"), LINE_BUCKET),
        ["line_id", "pos", "word", "count"], FailOnce(F.col("fail")).check,
        {"processingTime": "1 second"}))
    return job.results(WORD_COUNT_SCHEMA)


def resumable_line_count(spark: SparkSession, base_dir: str,
                         max_files_per_trigger: int | None = None,
                         job_dir: str | None = None) -> DataFrame:
    """Running count of identical whole lines, surviving a forced failure."""
    job = Job(spark, "resumable_line_count", job_dir)
    lines = read_table_stream(spark, base_dir, "text_lines", max_files_per_trigger)
    job.restarts = drain_with_restarts(_count_so_far(
        job, lines.select("line_id", "line"), "line", ["line_id"],
        width_bucket(F.col("line_id"), LINE_BUCKET), ["line_id", "line", "count"],
        FailOnce(F.col("line").startswith("hello")).check, {"processingTime": "1 second"}))
    return job.results("line_id BIGINT, line STRING, count BIGINT")


def expiring_word_count_stream(spark: SparkSession, base_dir: str, ttl_ms: int = 1000,
                               max_files_per_trigger: int | None = None,
                               job_dir: str | None = None,
                               bucket_width: int = LINE_BUCKET) -> DataFrame:
    """Running word count over a stream, whose state expires ``ttl_ms`` after its last use.

    Arrival times rise with ``line_id``, so a word that is ``ttl_ms`` behind the latest
    line can never go on; it leaves the stored state.
    """
    job = Job(spark, "expiring_word_count_stream", job_dir)
    store = BucketStore(spark, f"{job.root}/counts", ["word"], "word STRING, t BIGINT, n BIGINT")
    lines = read_table_stream(spark, base_dir, "text_lines", max_files_per_trigger)
    occ = lines.select("line_id", F.unix_micros("arrival_ts").alias("t"),
                       F.posexplode(tokens(F.col("line"))).alias("pos", "word"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counted, changed = expiring_counts(
                batch, batch_id, store, ["line_id", "pos"],
                width_bucket(F.col("line_id"), bucket_width), "t", ttl_ms * 1000)
            (counted.select("line_id", "pos", "word", "count")
             .write.mode("overwrite").parquet(f"{job.out}/batch={batch_id}"))
            latest = batch.agg(F.max("t")).first()[0]
            store.write(batch_id, changed,
                        None if latest is None else F.col("t") > latest - ttl_ms * 1000)
        finally:
            batch.unpersist()

    drain(job.batch_sink(occ, sink))
    return job.results(WORD_COUNT_SCHEMA)


def topic_word_count(spark: SparkSession, base_dir: str,
                     job_dir: str | None = None) -> DataFrame:
    """Exactly-once running word count over the word topic, from the earliest
    offset, checkpointed every 2 seconds."""
    job = Job(spark, "topic_word_count", job_dir)
    records = feed.topic_records(read_table_stream(spark, base_dir, "feed_records"),
                                 [feed.WORD_FEED])
    occ = records.select("partition", "offset", "ts",
                         F.posexplode(tokens(F.col("value"))).alias("pos", "word"))
    drain(_count_so_far(job, occ, "word", ["ts", "partition", "offset", "pos"],
                        micros_bucket(F.col("ts"), feed.TIME_BUCKET_SECONDS),
                        ["partition", "offset", "pos", "word", "count"],
                        trigger={"processingTime": "2 seconds"}))
    return job.results("partition INT, offset BIGINT, pos INT, word STRING, count BIGINT")


def word_count_upsert_stream(spark: SparkSession, base_dir: str,
                             job_dir: str | None = None) -> DataFrame:
    """Word-count table kept current by an idempotent upsert per micro-batch."""
    job = Job(spark, "word_count_upsert_stream", job_dir)
    table = BucketStore(spark, f"{job.root}/table", ["word"], "word STRING, count BIGINT")
    occ = stream_occurrences(read_table_stream(spark, base_dir, "text_lines"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("more"))
        had = table.read(before=batch_id)
        table.write(batch_id, counts.join(had, "word", "left").select(
            "word", (F.col("more") + F.coalesce("count", F.lit(0))).alias("count")))

    drain(job.batch_sink(occ, sink))
    return table.read()


def line_relay(spark: SparkSession, base_dir: str,
               job_dir: str | None = None) -> DataFrame:
    """Every incoming line forwarded unchanged to an output folder as one
    JSON record (escaping keeps line breaks inside a record)."""
    job = Job(spark, "line_relay", job_dir)
    lines = read_table_stream(spark, base_dir, "text_lines").select("line_id", "line")
    drain(job.file_sink(lines, fmt="json"))
    return job.read_out("line_id BIGINT, line STRING", fmt="json")


# ------------------------------------------------------------ broker records

def kv_upsert(spark: SparkSession, base_dir: str, value: str = "aaaaa",
              job_dir: str | None = None) -> DataFrame:
    """Every member-id record SET into a key-value table (key = value text,
    constant value), last write winning; replays change nothing."""
    job = Job(spark, "kv_upsert", job_dir)
    store = BucketStore(spark, f"{job.root}/store", ["key"], "key STRING, value STRING")
    records = feed.topic_records(read_table_stream(spark, base_dir, "feed_records"),
                                 [feed.MEMBER_IDS])
    writes = records.select(F.col("value").alias("key"), F.lit(value).alias("value"),
                            F.struct("ts", "partition", "offset").alias("order"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        store.write(batch_id, batch.groupBy("key").agg(
            F.max_by("value", "order").alias("value")))

    drain(job.batch_sink(writes, sink))
    return store.read()


def profile_enrichment_stream(spark: SparkSession, base_dir: str,
                              job_dir: str | None = None) -> DataFrame:
    """Member ids from the broker enriched with the profile table as it is
    when each micro-batch runs (re-read per batch)."""
    job = Job(spark, "profile_enrichment_stream", job_dir)
    records = feed.topic_records(read_table_stream(spark, base_dir, "feed_records"),
                                 [feed.MEMBER_IDS])
    write = _write_batch(job.out)

    def sink(batch: DataFrame, batch_id: int) -> None:
        profiles = read_table(spark, base_dir, "member_profiles")
        write(feed.enrich_member_ids(batch, profiles), batch_id)

    drain(job.batch_sink(records, sink))
    return _read_batches(spark, job.out, ["partition", "offset", "id", "name", "age"])


# ------------------------------------------------------------- metric points

def count_window_sum_stream(spark: SparkSession, base_dir: str, size: int = 5,
                            max_files_per_trigger: int | None = None,
                            job_dir: str | None = None) -> DataFrame:
    """Complete groups of ``size`` points per key, each emitted once when full."""
    job = Job(spark, "count_window_sum_stream", job_dir)
    points = (read_table_stream(spark, base_dir, "metric_points", max_files_per_trigger)
              .where(F.col("value").isNotNull()))
    store = BucketStore(spark, f"{job.root}/open", ["key"],
                        "key STRING, n BIGINT, total BIGINT, first_id BIGINT")

    def step(batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        return count_window_sums(batch, batch_id, store, "point_id",
                                 width_bucket(F.col("point_id"), metrics.POINT_BUCKET), "value", size)

    drain(job.folded(points, store, step))
    return job.results("key STRING, window_no BIGINT, first_id BIGINT, "
                       "last_id BIGINT, total BIGINT").withColumnsRenamed(
                           {"first_id": "first_point_id", "last_id": "last_point_id"})


def top_key_by_total_stream(spark: SparkSession, base_dir: str, k: int = 1,
                            job_dir: str | None = None) -> DataFrame:
    """Top ``k`` keys by running total, rewritten after every micro-batch from
    the checkpointed per-key totals (complete mode)."""
    job = Job(spark, "top_key_by_total_stream", job_dir)
    points = (read_table_stream(spark, base_dir, "metric_points")
              .where(F.col("value").isNotNull()))
    totals = metrics.key_totals(points)

    def sink(batch: DataFrame, batch_id: int) -> None:
        metrics.rank_keys(batch, k).write.mode("overwrite").parquet(job.out)

    drain(job.batch_sink(totals, sink, mode="complete"))
    return job.read_out()


# ---------------------------------------------------------------- receipts

def running_city_takings_stream(spark: SparkSession, base_dir: str,
                                job_dir: str | None = None) -> DataFrame:
    """Running takings per province and city, one row per receipt; repeated
    receipts are remembered and skipped."""
    job = Job(spark, "running_city_takings_stream", job_dir)
    receipts = (read_table_stream(spark, base_dir, "shop_receipts")
                .dropDuplicates(["receipt_id"])
                .where(F.col("money").isNotNull()))
    store = BucketStore(spark, f"{job.root}/totals", ["province", "city"],
                        f"province STRING, city STRING, total {MONEY}")

    def step(batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        rows, changed = running_totals(
            batch, batch_id, store, ["receipt_id"], width_bucket(F.col("receipt_id"), RECEIPT_BUCKET),
            [Prefix("total", "sum", F.col("money").cast(MONEY))])
        return (rows.select("receipt_id", "province", "city", F.col("total").cast("double")),
                changed.withColumn("total", F.col("total").cast(MONEY)))

    drain(job.folded(receipts, store, step))
    return job.results("receipt_id BIGINT, province STRING, city STRING, total DOUBLE")


def stream_table_copy(spark: SparkSession, base_dir: str,
                      job_dir: str | None = None) -> DataFrame:
    """Rows of a named source table, read as a stream, appended to a named
    sink table."""
    job = Job(spark, "stream_table_copy", job_dir)
    suffix = hashlib.sha256(job.root.encode()).hexdigest()[:12]
    source, sink = f"txn_source_{suffix}", f"txn_sink_{suffix}"
    # As a glob, the path may name a file or a folder on any file system.
    places = {source: table_path(base_dir, "account_txns")[:-1] + "[t]", sink: job.out}
    for name, path in places.items():
        if not spark.catalog.tableExists(name):
            spark.catalog.createTable(name, path=path, source="parquet",
                                      schema=SCHEMAS["account_txns"])

    def start() -> StreamingQuery:
        return (spark.readStream.table(source).writeStream
                .option("checkpointLocation", job.ckpt())
                .trigger(availableNow=True).toTable(sink))

    drain(start)
    return spark.read.table(sink)


# ------------------------------------------------------- event-time windows

def _closed_view_windows(spark: SparkSession, base_dir: str, job: Job, delay_s: int, size: int,
                         emit: Callable[[DataFrame, int | None, int | None], DataFrame],
                         max_files_per_trigger: int | None) -> DataFrame:
    """Sliding windows over on-time views, each emitted once when it closes.

    ``emit(views, lo, hi)`` gives the results of the windows that end after ``lo`` and up to
    ``hi`` seconds; None stands for no limit.
    """
    def step(views: DataFrame, lo: int | None, hi: int | None) -> tuple[DataFrame, DataFrame]:
        found = emit(views if hi is None else views.where(F.col("ts_s") < hi), lo, hi)
        return found, views.limit(0) if hi is None else views.where(F.col("ts_s") > hi - size)

    windows = ClosingStream(spark, job.root, delay_s, "item_id BIGINT, ts_s BIGINT",
                            lambda rows: rows.select("item_id", "ts_s"), step)
    valid = F.col("ts_s") < actions.MAX_EPOCH_SECONDS

    def sink(batch: DataFrame, batch_id: int) -> None:
        windows.add(batch, batch_id, F.col("ts_s"), "seq", counts_for_mark=valid,
                    keep=actions.is_view(F.col("behavior")) & valid)

    stream = read_table_stream(spark, base_dir, "user_actions", max_files_per_trigger)
    drain(job.batch_sink(stream.dropDuplicates(["seq"]), sink))
    return windows.read()


def sliding_view_count_stream(spark: SparkSession, base_dir: str, delay_s: int = 4 * 3600,
                              size: int = actions.WINDOW_SECONDS,
                              slide: int = actions.SLIDE_SECONDS,
                              max_files_per_trigger: int | None = None,
                              job_dir: str | None = None) -> DataFrame:
    """Streaming views per item and sliding window, each window appended once
    when closed; late views are dropped and counted.

    Closed windows of an item that follow each other with the same count are stored as one
    row, from ``first_end`` to ``window_end``.
    """
    def emit(views: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
        runs = sliding_window_runs(views, ["item_id"], F.col("ts_s"), size, slide)
        if lo is not None:
            after = F.lit(lo // slide * slide + slide)
            runs = runs.withColumn("first_end", F.greatest("first_end", after))
        if hi is not None:
            runs = runs.withColumn("last_end", F.least("last_end", F.lit(hi // slide * slide)))
        return runs.where("first_end <= last_end").select(
            "item_id", "first_end", F.col("last_end").alias("window_end"),
            F.col("count").alias("view_count"))

    job = Job(spark, "sliding_view_count_stream", job_dir)
    runs = _closed_view_windows(spark, base_dir, job, delay_s, size, emit, max_files_per_trigger)
    # Rows without first_end stand for one window.
    windows = each_window(runs.select(
        "item_id", F.coalesce("first_end", "window_end").alias("first_end"),
        F.col("window_end").alias("last_end"), "view_count"), slide)
    return windows.select("item_id", F.timestamp_seconds("window_end").alias("window_end"),
                          "view_count")


def hot_items_stream(spark: SparkSession, base_dir: str, n: int = 5, delay_s: int = 4 * 3600,
                     size: int = actions.WINDOW_SECONDS, slide: int = actions.SLIDE_SECONDS,
                     max_files_per_trigger: int | None = None,
                     job_dir: str | None = None) -> DataFrame:
    """Streaming top ``n`` items per sliding window, each window emitted once
    when the watermark closes it."""
    def emit(views: DataFrame, lo: int | None, hi: int | None) -> DataFrame:
        top = sliding_top_n(views, "item_id", F.col("ts_s"), size, slide, n)
        if lo is not None:
            top = top.where(F.col("window_end") > lo)
        if hi is not None:
            top = top.where(F.col("window_end") <= hi)
        return top.select("window_end", F.col("rnk").cast("int").alias("rnk"), "item_id",
                          F.col("count").alias("view_count"))

    job = Job(spark, "hot_items_stream", job_dir)
    top = _closed_view_windows(spark, base_dir, job, delay_s, size, emit, max_files_per_trigger)
    return top.withColumn("window_end", F.timestamp_seconds("window_end"))


def hourly_traffic_report(spark: SparkSession, base_dir: str, table: str | None = None,
                          max_files_per_trigger: int | None = None,
                          job_dir: str | None = None) -> DataFrame:
    """Page views and exact distinct visitors per hour, kept current in a named table.

    A view of any age corrects its hour.  The users seen in each hour are stored, so a
    micro-batch only counts those that are new, and replaces the hours that it changes.
    """
    job = Job(spark, "hourly_traffic_report", job_dir)
    table = table or f"traffic_{hashlib.sha256(job.root.encode()).hexdigest()[:12]}"
    seen = BucketStore(spark, f"{job.root}/seen", ["hour", "user_id"],
                       "hour BIGINT, user_id BIGINT, views BIGINT")
    hours = BucketStore(spark, f"{job.root}/hours", ["hour"],
                        "hour BIGINT, views BIGINT, visitors BIGINT", buckets=1)
    valid = F.col("ts_s") < actions.MAX_EPOCH_SECONDS
    views = (read_table_stream(spark, base_dir, "user_actions", max_files_per_trigger)
             .where(actions.is_view(F.col("behavior")) & valid).dropDuplicates(["seq"])
             .select(F.floor(F.col("ts_s") / 3600).alias("hour"), "user_id"))
    report = f"{job.root}/report"

    def sink(batch: DataFrame, batch_id: int) -> None:
        had = seen.read(before=batch_id).withColumnRenamed("views", "had")
        users = (batch.groupBy("hour", "user_id").agg(F.count(F.lit(1)).alias("views"))
                 .join(had, ["hour", "user_id"], "left").persist())
        try:
            more = users.groupBy("hour").agg(
                F.sum("views").alias("more_views"),
                F.count(F.when(F.col("had").isNull(), 1)).alias("more_visitors"))
            hours.write(batch_id, more.join(hours.read(before=batch_id), "hour", "left").select(
                "hour", *[(F.col(f"more_{n}") + F.coalesce(n, F.lit(0))).alias(n)
                          for n in ("views", "visitors")]))
            seen.write(batch_id, users.withColumn(
                "views", F.col("views") + F.coalesce("had", F.lit(0))))
            changed = hours.read(before=batch_id + 1).join(more.select("hour"), "hour", "left_semi")
            replace_partitions(changed.select(
                F.timestamp_seconds(F.col("hour") * 3600).alias("window_start"), "views",
                "visitors"), table, "window_start", report, resume=True)
        finally:
            users.unpersist()

    drain(job.batch_sink(views, sink))
    return stored_rows(spark, report, "window_start TIMESTAMP, views BIGINT, visitors BIGINT").select(
        "window_start", "views", "visitors")


def hourly_spend_stream(spark: SparkSession, base_dir: str, delay_s: int = 2 * 3600,
                        max_files_per_trigger: int | None = None,
                        job_dir: str | None = None) -> DataFrame:
    """Hourly spend per account appended once per closed window; records more
    than ``delay`` behind earlier ones are dropped and counted."""
    def enter(txns: DataFrame) -> DataFrame:
        return txns.select("account_id", F.floor(F.unix_micros("ts") / HOUR_US).alias("hour"),
                           F.col("amount").cast(MONEY).alias("amount"))

    def step(rows: DataFrame, lo: int | None, hi: int | None) -> tuple[DataFrame, DataFrame]:
        hours = rows.groupBy("account_id", "hour").agg(F.sum("amount").cast(MONEY).alias("amount"))
        ended = F.lit(True) if hi is None else (F.col("hour") + 1) * HOUR_US <= hi
        closed = hours.where(ended).select(
            "account_id", F.timestamp_micros(F.col("hour") * HOUR_US).alias("window_start"),
            F.col("amount").cast("double").alias("amount"))
        return closed, hours.where(~ended)

    job = Job(spark, "hourly_spend_stream", job_dir)
    hourly = ClosingStream(spark, job.root, delay_s * 1_000_000,
                           f"account_id BIGINT, hour BIGINT, amount {MONEY}", enter, step)
    txns = (read_table_stream(spark, base_dir, "account_txns", max_files_per_trigger)
            .dropDuplicates(["txn_id"]).where(F.col("amount").isNotNull()))
    drain(job.batch_sink(txns, lambda batch, batch_id: hourly.add(
        batch, batch_id, F.unix_micros("ts"), "txn_id")))
    return hourly.read()


def gap_sessions(spark: SparkSession, root: str, delay_ms: int, gap_ms: int) -> ClosingStream:
    """Sessions per key of rows with ts_ms, key and value; an open session is one row."""
    def enter(points: DataFrame) -> DataFrame:
        return points.select("key", F.col("ts_ms").alias("first_ms"),
                             F.col("ts_ms").alias("last_ms"),
                             F.col("value").cast("bigint").alias("total"),
                             F.lit(1).cast("bigint").alias("points"))

    def step(rows: DataFrame, lo: int | None, hi: int | None) -> tuple[DataFrame, DataFrame]:
        lasts = F.concat((F.col("last_ms") - F.col("first_ms") + gap_ms).cast("string"),
                         F.lit(" milliseconds"))
        merged = (rows.withColumn("ts", F.timestamp_millis("first_ms"))
                  .groupBy("key", F.session_window("ts", lasts).alias("s"))
                  .agg(F.min("first_ms").alias("first_ms"), F.max("last_ms").alias("last_ms"),
                       F.sum("total").alias("total"), F.sum("points").alias("points")).drop("s"))
        # A point exactly at the end would still join the session.  A filter on the window
        # itself would be pushed below the grouping and split sessions.
        end_ms = F.col("last_ms") + gap_ms
        ended = F.lit(True) if hi is None else end_ms < hi
        closed = merged.where(ended).select(
            "key", F.timestamp_millis("first_ms").alias("session_start"),
            F.timestamp_millis(end_ms).alias("session_end"), "total", "points")
        return closed, merged.where(~ended)

    return ClosingStream(spark, root, delay_ms, "key STRING, first_ms BIGINT, last_ms BIGINT, "
                         "total BIGINT, points BIGINT", enter, step)


def session_sum_stream(spark: SparkSession, base_dir: str, delay_ms: int = 0,
                       gap_ms: int = metrics.SESSION_GAP_MS,
                       max_files_per_trigger: int | None = None,
                       job_dir: str | None = None) -> DataFrame:
    """Gap sessions per key behind an exact zero-delay lateness gate, appended once closed."""
    job = Job(spark, "session_sum_stream", job_dir)
    sessions = gap_sessions(spark, job.root, delay_ms, gap_ms)
    points = (read_table_stream(spark, base_dir, "metric_points", max_files_per_trigger)
              .where(F.col("value").isNotNull()))
    drain(job.batch_sink(points, lambda batch, batch_id: sessions.add(
        batch, batch_id, F.col("ts_ms"), "point_id")))
    return sessions.read()


# ----------------------------------------------------------------- readings

def rising_alert_stream(spark: SparkSession, base_dir: str, delay_ms: int = 600_000,
                        interval_ms: int = ALERT_INTERVAL_MS,
                        max_files_per_trigger: int | None = None,
                        job_dir: str | None = None) -> DataFrame:
    """Rising-temperature alerts, emitted once the watermark has passed them.

    Readings wait until the watermark passes them and are then taken in time order, so a
    late one in a later micro-batch counts where it belongs.  What a sensor has to remember
    is kept as readings that lead to the same state: its last temperature at the time that
    set the pending deadline or, without one, that temperature after a fall.
    """
    kept = "sensor STRING, ts_ms BIGINT, line_id BIGINT, temperature DOUBLE"
    columns = ["sensor", "ts_ms", "line_id", "temperature"]

    def step(rows: DataFrame, lo: int | None, hi: int | None) -> tuple[DataFrame, DataFrame]:
        if hi is None:
            return rising_alerts(rows, interval_ms), rows.limit(0)
        passed = rows.where(F.col("ts_ms") < hi)
        # No deadline is further ahead than this, so pending ones are found too.
        alerts = rising_alerts(passed, interval_ms, until_ms=hi + interval_ms)
        due = F.unix_millis("alert_ts") <= hi
        pending = alerts.where(~due).select("sensor", F.unix_millis("alert_ts").alias("deadline"))
        last = passed.groupBy("sensor").agg(
            F.max_by("temperature", F.struct("ts_ms", "line_id")).alias("temperature"),
            F.max("ts_ms").alias("ts_ms")).join(pending, "sensor", "left")

        def reading(ts_ms: Column, line_id: int, temperature: Column) -> Column:
            return F.struct(ts_ms.alias("ts_ms"), F.lit(line_id).cast("bigint").alias("line_id"),
                            temperature.alias("temperature"))

        t, value = F.col("ts_ms"), F.col("temperature")
        state = F.when(F.col("deadline").isNotNull(), F.array(
            reading(F.col("deadline") - interval_ms, -1, value))).otherwise(F.array(
                reading(t, -2, F.lit(float("inf"))), reading(t, -1, value)))
        states = last.select("sensor", F.inline(state))
        return alerts.where(due), rows.where(F.col("ts_ms") >= hi).select(*columns).unionByName(states)

    job = Job(spark, "rising_alert_stream", job_dir)
    alerts = ClosingStream(spark, job.root, delay_ms, kept, lambda rows: rows.select(*columns), step)
    readings, _ = parse_reading_lines(
        read_table_stream(spark, base_dir, "reading_lines", max_files_per_trigger))
    drain(job.batch_sink(readings, lambda batch, batch_id: alerts.add(
        batch, batch_id, F.col("ts_ms"), "line_id")))
    return alerts.read()


SESSION_SUM_STREAM_SQL = """
WITH good AS (SELECT point_id, ts_ms, key, value FROM metric_points WHERE value IS NOT NULL),
marked AS (SELECT *, max(ts_ms) OVER (ORDER BY point_id ROWS BETWEEN UNBOUNDED PRECEDING
                                      AND 1 PRECEDING) AS seen FROM good),
kept AS (SELECT * FROM marked WHERE seen IS NULL OR ts_ms >= seen),
p AS (SELECT *, lag(ts_ms) OVER (PARTITION BY key ORDER BY ts_ms, point_id) AS prev FROM kept),
s AS (SELECT *, sum(CASE WHEN prev IS NULL OR ts_ms - prev > 5000 THEN 1 ELSE 0 END)
             OVER (PARTITION BY key ORDER BY ts_ms, point_id) AS sid FROM p)
SELECT key, make_timestamp(min(ts_ms) * 1000) AS session_start,
       make_timestamp((max(ts_ms) + 5000) * 1000) AS session_end,
       CAST(sum(value) AS BIGINT) AS total, count(*) AS points
FROM s GROUP BY key, sid
"""

KV_UPSERT_SQL = """
SELECT DISTINCT value AS key, 'aaaaa' AS value FROM feed_records WHERE topic = 'member-ids'
"""

STREAM_TABLE_COPY_SQL = "SELECT txn_id, account_id, ts, amount FROM account_txns"

RESUMABLE_LINE_COUNT_SQL = """
SELECT line_id, line, count(*) OVER (PARTITION BY line ORDER BY line_id) AS count FROM text_lines
"""

LINE_RELAY_SQL = "SELECT line_id, line FROM text_lines"
