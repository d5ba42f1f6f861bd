"""Topics of a message broker read as streams: positions, count windows and length rules.

Every job takes ``job_dir``, the folder of its state and results, and goes on where the
last call with that folder stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import tokens
from rillet.operators.running import Prefix, micros_bucket
from rillet.plans import feed
from rillet.plans.streams import Job
from rillet.session import prepare_session
from rillet.sources.tables import read_table, read_table_stream, stored_rows
from rillet.streaming.folds import running_totals, sliding_count_sums
from rillet.streaming.runner import drain
from rillet.streaming.store import BucketStore

RECORDS = "topic STRING, partition INT, offset BIGINT, ts TIMESTAMP, value STRING"
ORDER = ["ts", "partition", "offset"]


def topic_scan(spark: SparkSession, base_dir: str, topics: Sequence[str] = feed.ALL_TOPICS,
               job_dir: str | None = None) -> DataFrame:
    """Records of the chosen topics that earlier calls with ``job_dir`` have not returned.

    The first call starts at the earliest offset.  Each call writes its records and then,
    as the sign that they are complete, the last offset of every topic and partition.  A
    call that fails in between leaves no positions, so the next one reads the same records
    again and overwrites what was left.
    """
    job = Job(spark, "topic_scan", job_dir)
    positions = BucketStore(spark, f"{job.root}/positions", ["topic", "partition"],
                            "topic STRING, partition INT, last BIGINT", buckets=1)
    call = max(positions.versions(), default=-1) + 1
    records = read_table(spark, base_dir, "feed_records").where(F.col("topic").isin(*topics))
    new = records.join(positions.read(), ["topic", "partition"], "left").where(
        F.col("last").isNull() | (F.col("offset") > F.col("last")))
    path = f"{job.out}/call={call}"
    new.select("topic", "partition", "offset", "ts", "value").write.mode("overwrite").parquet(path)
    found = stored_rows(spark, path, RECORDS)
    positions.write(call, found.groupBy("topic", "partition").agg(F.max("offset").alias("last")))
    return found


def message_count_window_stream(spark: SparkSession, base_dir: str, size: int = 5, slide: int = 2,
                         max_files_per_trigger: int | None = None,
                         job_dir: str | None = None) -> DataFrame:
    """Per message text, at every ``slide``-th record the count of the last ``size`` records."""
    prepare_session(spark)
    job = Job(spark, "message_count_window", job_dir)
    ring = BucketStore(spark, f"{job.root}/ring", ["message", "slot"],
                       "message STRING, slot INT, n BIGINT, value BIGINT")
    records = feed.topic_records(
        read_table_stream(spark, base_dir, "feed_records", max_files_per_trigger),
        [feed.APP_MESSAGES])
    messages = feed.parse_messages(records)[0].where(F.col("message").isNotNull())

    def step(batch: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        return sliding_count_sums(batch, batch_id, ring, ORDER,
                                  micros_bucket(F.col("ts"), feed.TIME_BUCKET_SECONDS),
                                  F.lit(1), size, slide)

    drain(job.folded(messages.select("message", *ORDER), ring, step))
    return job.results("message STRING, n BIGINT, total BIGINT")


class RuleFilteredCounts:
    """State of the word count under length rules that arrive on a topic of their own.

    Times never fall within a partition.  So once every partition of both topics has got
    past a word record, all rules that apply to it are known; until then it waits.  The
    rules are kept as they came, so the history of any time can be read again.
    """

    def __init__(self, spark: SparkSession, root: str, default_limit: int) -> None:
        self.spark, self.root, self.default_limit = spark, root, default_limit
        self.marks = BucketStore(spark, f"{root}/marks", ["topic", "partition"],
                                 "topic STRING, partition INT, ts TIMESTAMP", buckets=1)
        self.counts = BucketStore(spark, f"{root}/counts", ["word"], "word STRING, count BIGINT")

    def rules(self) -> DataFrame:
        """All valid rules so far, each with the time from which it holds."""
        return stored_rows(self.spark, f"{self.root}/rules",
                           "partition INT, offset BIGINT, ts TIMESTAMP, limit INT, batch INT")

    def _waiting(self, batch_id: int) -> DataFrame:
        return stored_rows(self.spark, f"{self.root}/waiting/batch={batch_id}", RECORDS)

    def _counted(self, records: DataFrame, batch_id: int) -> tuple[DataFrame, DataFrame]:
        rules = self.rules().where(F.col("batch") <= batch_id)
        limited = feed.apply_rules(records, rules, self.default_limit)
        words = limited.select("partition", "offset", "ts", "limit",
                               F.posexplode(tokens(F.col("value"))).alias("pos", "word"))
        rows, changed = running_totals(
            words.where(F.char_length("word") <= F.col("limit")), batch_id, self.counts,
            [*ORDER, "pos"], micros_bucket(F.col("ts"), feed.TIME_BUCKET_SECONDS),
            [Prefix("count", "count", F.lit(1))])
        return rows.select("partition", "offset", "pos", "word", "count"), changed

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch of both topics and count the words it releases."""
        feed.valid_rules(feed.topic_records(batch, [feed.LENGTH_RULES])).write.mode(
            "overwrite").parquet(f"{self.root}/rules/batch={batch_id}")
        seen = batch.groupBy("topic", "partition").agg(F.max("ts").alias("ts"))
        had = self.marks.read(before=batch_id).withColumnRenamed("ts", "had")
        self.marks.write(batch_id, seen.join(had, ["topic", "partition"], "left").select(
            "topic", "partition", F.greatest("ts", "had").alias("ts")))
        passed, topics = self.marks.read(before=batch_id + 1).agg(
            F.min(F.unix_micros("ts")), F.count_distinct("topic")).first()

        words = self._waiting(batch_id - 1).unionByName(
            feed.topic_records(batch, [feed.WORD_FEED]).select("topic", *ORDER, "value"))
        ready = F.lit(False) if topics < 2 else F.unix_micros("ts") < passed
        rows, changed = self._counted(words.where(ready), batch_id)
        rows.write.mode("overwrite").parquet(f"{self.root}/out/batch={batch_id}")
        self.counts.write(batch_id, changed)
        words.where(~ready).write.mode("overwrite").parquet(f"{self.root}/waiting/batch={batch_id}")

    def read(self) -> DataFrame:
        """All counts so far; words that still wait are counted by the rules known now."""
        schema = "partition INT, offset BIGINT, pos INT, word STRING, count BIGINT"
        last = max(self.counts.versions(), default=-1)
        rest, _ = self._counted(self._waiting(last), last + 1)
        return stored_rows(self.spark, f"{self.root}/out", schema).drop("batch").unionByName(rest)


def rule_filtered_word_count_stream(spark: SparkSession, base_dir: str,
                             default_limit: int = feed.DEFAULT_LENGTH_LIMIT,
                             max_files_per_trigger: int | None = None,
                             job_dir: str | None = None) -> DataFrame:
    """Running count of words no longer than the length rule in force, over both topics."""
    prepare_session(spark)
    job = Job(spark, "rule_filtered_word_count", job_dir)
    counts = RuleFilteredCounts(spark, job.root, default_limit)
    records = feed.topic_records(
        read_table_stream(spark, base_dir, "feed_records", max_files_per_trigger),
        [feed.WORD_FEED, feed.LENGTH_RULES])

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            counts.add(batch, batch_id)
        finally:
            batch.unpersist()

    drain(job.batch_sink(records, sink))
    return counts.read()
