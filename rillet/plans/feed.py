"""Jobs over broker records (``feed_records``): topic scans, JSON app messages,
count and time windows over messages, the word-length rule history and the
rule-filtered running word count, member-id enrichment and key-value upserts.

Records are identified by ``(topic, partition, offset)``; ``ts`` is the broker
append time.  Order-sensitive jobs order records by ``(ts, partition, offset)``.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.json import (bound, integer_field, integer_or_digits_field,
                                   parse_object, string_field)
from rillet.functions.rows import register
from rillet.functions.text import tokens
from rillet.operators.async_lookup import async_enrich
from rillet.operators.count_windows import sliding_count_windows
from rillet.operators.lookup import left_lookup
from rillet.operators.running import Prefix, micros_bucket, running
from rillet.operators.window_apply import Result, apply_per_window
from rillet.operators.windows import time_window_aggregates
from rillet.plans.actions import latest_profiles_by_id
from rillet.session import prepare_session, scratch_path
from rillet.sources.sorted_files import SortedFiles, write_sorted
from rillet.sources.tables import read_table

APP_MESSAGES = "app-messages"
WORD_FEED = "word-feed"
MEMBER_IDS = "member-ids"
LENGTH_RULES = "length-rules"
ALL_TOPICS = (APP_MESSAGES, WORD_FEED, MEMBER_IDS, LENGTH_RULES)
DEFAULT_LENGTH_LIMIT = 5
# Broker-time buckets bounding how many records of one key share a task.
TIME_BUCKET_SECONDS = 60


def topic_records(records: DataFrame, topics: Sequence[str]) -> DataFrame:
    return records.where(F.col("topic").isin(*topics))


def parse_messages(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split app-message records into typed rows and rejected records.

    Typed rows: partition, offset, ts, name, message, time_long.  A record is
    kept only when its value is one JSON object; ``time_long`` is 0 when the
    field is missing, null or neither a JSON integer nor a string of digits.
    """
    def fields(obj: Column) -> Column:
        return F.when(obj.isNotNull(), F.struct(
            string_field(obj, "name").alias("name"), string_field(obj, "message").alias("message"),
            F.coalesce(integer_or_digits_field(obj, "timeLong"), F.lit(0)).alias("time_long")))

    parsed = records.select("partition", "offset", "ts", "value",
                            bound(parse_object(F.col("value")), fields).alias("parsed"))
    good = parsed.where(F.col("parsed").isNotNull()).select("partition", "offset", "ts", "parsed.*")
    bad = parsed.where(F.col("parsed").isNull()).select("partition", "offset", "value")
    return good, bad


def app_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    prepare_session(spark)
    records = topic_records(read_table(spark, base_dir, "feed_records"), [APP_MESSAGES])
    return parse_messages(records)[0]


def parse_app_messages(spark: SparkSession, base_dir: str,
                       rejects_path: str | None = None) -> DataFrame:
    """Typed app messages: partition, offset, name, message, time_long.

    Records that are not one JSON object are set aside at ``rejects_path``, by default
    ``parse_app_messages-<id>/rejected`` under the checkpoint folder.
    """
    prepare_session(spark)
    good, bad = parse_messages(
        topic_records(read_table(spark, base_dir, "feed_records"), [APP_MESSAGES]))
    bad.write.parquet(rejects_path or f"{scratch_path(spark, 'parse_app_messages')}/rejected")
    return good.select("partition", "offset", "name", "message", "time_long")


def message_equals_filter(spark: SparkSession, base_dir: str,
                          target: str = "heartbeat") -> DataFrame:
    """Parsed messages whose message is non-blank and exactly ``target``."""
    m = F.col("message")
    return (app_messages(spark, base_dir)
            .where(m.rlike(r"\S") & (m == F.lit(target)))
            .select("partition", "offset", "name", "message"))


def message_count_window(spark: SparkSession, base_dir: str, size: int = 5,
                         slide: int = 2) -> DataFrame:
    """Per message text, at every ``slide``-th record the count of the last
    ``size`` records (records in ``(ts, partition, offset)`` order)."""
    msgs = app_messages(spark, base_dir).where(F.col("message").isNotNull())
    numbered = running(msgs, ["message"], ["ts", "partition", "offset"],
                       micros_bucket(F.col("ts"), TIME_BUCKET_SECONDS),
                       [Prefix("n", "count", F.lit(1))])
    out = sliding_count_windows(numbered, ["message"], "n", size, slide, F.lit(1),
                                F.col("offset"))
    return out.select("message", "n", "total")


def _message_window_counts(msgs: DataFrame, ts_col, size: str,
                           slide: str | None = None) -> DataFrame:
    return time_window_aggregates(msgs.where(F.col("message").isNotNull()), ["message"], ts_col,
                                  size, {"count": F.count(F.lit(1))}, slide)


def arrival_tumbling_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per text in 20-second tumbling windows of broker time."""
    return _message_window_counts(app_messages(spark, base_dir), F.col("ts"), "20 seconds")


def arrival_sliding_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per text in 20-second windows of broker time sliding by 10 s."""
    return _message_window_counts(app_messages(spark, base_dir), F.col("ts"), "20 seconds",
                                  "10 seconds")


# The end of the year 9999; times beyond it are unusable.
LAST_MILLIS = 253_402_300_799_999


def message_event_time_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Messages per text in 20-second tumbling windows of the carried event
    time (``timeLong`` in epoch ms, 0 when unusable)."""
    msgs = app_messages(spark, base_dir)
    usable = F.when(F.abs("time_long") <= LAST_MILLIS, F.col("time_long")).otherwise(0)
    return _message_window_counts(msgs, F.timestamp_millis(usable), "20 seconds")


def valid_rules(records: DataFrame) -> DataFrame:
    """Length rules whose value is a JSON object with an integer ``length``.

    A length beyond 32 bits counts as the nearest 32-bit number, which holds for
    the same words.
    """
    limit = bound(parse_object(F.col("value")), lambda obj: integer_field(obj, "length"))
    return (records.select("partition", "offset", "ts", limit.alias("limit"))
            .where(F.col("limit").isNotNull())
            .select("partition", "offset", "ts", F.greatest(F.lit(-(1 << 31)), F.least(
                F.lit((1 << 31) - 1), F.col("limit"))).cast("int").alias("limit")))


def rule_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versioned rules: each valid rule holds from its time until the next.

    The rule topic is a small control stream (one partition), so the window
    ordering all rules runs over a handful of rows.
    """
    from pyspark.sql import Window

    rules = valid_rules(topic_records(read_table(spark, base_dir, "feed_records"),
                                      [LENGTH_RULES]))
    w = Window.orderBy("ts", "partition", "offset")
    return rules.select("partition", "offset", "limit", F.col("ts").alias("valid_from"),
                        F.lead("ts").over(w).alias("valid_to"))


def apply_rules(records: DataFrame, rules: DataFrame,
                default_limit: int = DEFAULT_LENGTH_LIMIT) -> DataFrame:
    """As-of join: each record gets the limit of the latest rule at or before
    its time, as a running maximum over one time-ordered union of both inputs.

    Rules sort before records at equal time.  The union is bucketed by time, so
    neither a long rule history nor a busy topic lands in one task.
    """
    rule_rows = rules.select(
        "ts", F.lit(0).alias("__kind"), "partition", "offset",
        F.lit(None).cast("string").alias("value"),
        F.struct(F.col("ts").alias("t"), F.col("partition").alias("p"),
                 F.col("offset").alias("o"), F.col("limit").alias("l")).alias("__rule"))
    record_rows = records.select(
        "ts", F.lit(1).alias("__kind"), "partition", "offset", "value",
        F.lit(None).cast("struct<t:timestamp,p:int,o:bigint,l:int>").alias("__rule"))
    with_rule = running(rule_rows.unionByName(record_rows), [],
                        ["ts", "__kind", "partition", "offset"],
                        micros_bucket(F.col("ts"), TIME_BUCKET_SECONDS),
                        [Prefix("__in_force", "max", "__rule")])
    return (with_rule.where(F.col("__kind") == 1)
            .select("partition", "offset", "ts", "value",
                    F.coalesce(F.col("__in_force.l"), F.lit(default_limit)).alias("limit")))


def rule_filtered_word_count(spark: SparkSession, base_dir: str,
                             default_limit: int = DEFAULT_LENGTH_LIMIT) -> DataFrame:
    """Running count of words no longer than the length rule in force."""
    records = read_table(spark, base_dir, "feed_records")
    rules = valid_rules(topic_records(records, [LENGTH_RULES]))
    limited = apply_rules(topic_records(records, [WORD_FEED]), rules, default_limit)
    words = limited.select("partition", "offset", "ts", "limit",
                           F.posexplode(tokens(F.col("value"))).alias("pos", "word"))
    counted = running(words.where(F.char_length("word") <= F.col("limit")), ["word"],
                      ["ts", "partition", "offset", "pos"],
                      micros_bucket(F.col("ts"), TIME_BUCKET_SECONDS),
                      [Prefix("count", "count", F.lit(1))])
    return counted.select("partition", "offset", F.col("pos").cast("int"), "word", "count")


def enrich_member_ids(records: DataFrame, profiles: DataFrame) -> DataFrame:
    """partition, offset, id, name, age for each member-id record.

    A miss gives NULL name and age -1; a matched profile with NULL age gives 0.
    """
    dim = latest_profiles_by_id(profiles).select("id", "name", "age")
    joined = left_lookup(records.select("partition", "offset", F.col("value").alias("value")),
                         dim, F.col("value"), "id")
    age = F.when(F.col("__matched"), F.coalesce(F.col("age"), F.lit(0))).otherwise(F.lit(-1))
    return joined.select("partition", "offset", F.col("value").alias("id"), "name",
                         age.cast("int").alias("age"))


def profile_enrichment(spark: SparkSession, base_dir: str,
                       profiles: DataFrame | None = None) -> DataFrame:
    """Member-id records enriched from the profile dimension.

    ``profiles`` is the dimension as read from its store (for a relational
    database, ``rillet.sources.jdbc.read_partitioned``); by default the
    ``member_profiles`` table.
    """
    records = topic_records(read_table(spark, base_dir, "feed_records"), [MEMBER_IDS])
    dim = profiles if profiles is not None else read_table(spark, base_dir, "member_profiles")
    return enrich_member_ids(records, dim)


def _first_with_total(key: tuple, rows: pd.DataFrame) -> list[tuple]:
    """The window's first record (by time, partition, offset) with the
    number of records of the window."""
    _, partition, offset = min(zip(*[rows[c].array for c in ("ts", "partition", "offset")],
                                   strict=True))
    return [(*key, partition, offset, len(rows))]


WINDOW_APPLY_SCHEMA = ("message STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                       "first_partition INT, first_offset BIGINT, count BIGINT")


def window_apply(spark: SparkSession, base_dir: str,
                 fn: Callable[[tuple, pd.DataFrame], Result] = _first_with_total,
                 schema: str = WINDOW_APPLY_SCHEMA, size: str = "20 seconds") -> DataFrame:
    """User code over every message text and 20-second window of broker time."""
    msgs = (app_messages(spark, base_dir).where(F.col("message").isNotNull())
            .select("message", "ts", "partition", "offset"))
    return apply_per_window(msgs, ["message"], F.col("ts"), size, fn, schema)


def _lookup_name(client, member_id):
    return client.get(member_id)


def async_enrichment(spark: SparkSession, base_dir: str,
                     open_client: Callable[[], object] | None = None,
                     capacity: int = 3) -> DataFrame:
    """Member-id records enriched by an external lookup, 3 calls in flight per
    task, results in completion order.

    ``open_client`` opens a client with ``get(id)`` in each task.  By default it looks
    names up in a sorted copy of the current profiles under the checkpoint folder.
    """
    records = topic_records(read_table(spark, base_dir, "feed_records"), [MEMBER_IDS])
    rows = records.select("partition", "offset", F.col("value").alias("id"))
    if open_client is None:
        path = f"{scratch_path(spark, 'async_enrichment')}/profiles"
        current = latest_profiles_by_id(read_table(spark, base_dir, "member_profiles"))
        write_sorted(current.select("id", "name"), "id", path)
        open_client = functools.partial(SortedFiles, path, "id", "name")
    return async_enrich(rows, "id", open_client, _lookup_name,
                        "partition INT, offset BIGINT, id STRING, name STRING",
                        result_col="name", capacity=capacity)


def topic_field_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which fields the JSON objects of each topic have, of which type, how often and since when.

    Only an object's own fields count.  Records that are not one JSON object add nothing.
    """
    register(spark)
    return spark.sql("""
        SELECT topic, field, type, count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
        FROM {records}, LATERAL json_fields(value) GROUP BY topic, field, type
    """, records=read_table(spark, base_dir, "feed_records"))


TOPIC_FIELD_REPORT_SQL = """
WITH objects AS (
  SELECT topic, ts, CAST(value AS JSON) AS v FROM feed_records
  WHERE json_valid(value) AND json_type(value) = 'OBJECT')
SELECT topic, key AS field,
       CASE type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
                 WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type,
       count(*) AS records, min(ts) AS first_ts, max(ts) AS last_ts
FROM objects, json_each(v) GROUP BY ALL
"""

TOPIC_SCAN_SQL = "SELECT topic, partition, \"offset\", ts, value FROM feed_records"

APP_MESSAGES_CTE = """
msgs AS (
  SELECT partition, "offset", ts, value FROM feed_records
  WHERE topic = 'app-messages' AND json_valid(value) AND json_type(value) = 'OBJECT'),
typed AS (
  SELECT partition, "offset", ts,
    CASE WHEN json_type(value, '$.name') = 'VARCHAR' THEN value ->> '$.name' END AS name,
    CASE WHEN json_type(value, '$.message') = 'VARCHAR' THEN value ->> '$.message' END AS message,
    coalesce(CASE WHEN json_type(value, '$.timeLong') IN ('BIGINT', 'UBIGINT')
                    THEN TRY_CAST(value ->> '$.timeLong' AS BIGINT)
                  WHEN json_type(value, '$.timeLong') = 'VARCHAR'
                       AND regexp_full_match(value ->> '$.timeLong', '[0-9]+')
                    THEN TRY_CAST(value ->> '$.timeLong' AS BIGINT) END, 0) AS time_long
  FROM msgs)
"""

PARSE_APP_MESSAGES_SQL = f"""
WITH {APP_MESSAGES_CTE}
SELECT partition, "offset", name, message, time_long FROM typed
"""

MESSAGE_EQUALS_FILTER_SQL = f"""
WITH {APP_MESSAGES_CTE}
SELECT partition, "offset", name, message FROM typed
WHERE regexp_matches(message, '\\S') AND message = 'heartbeat'
"""

MESSAGE_COUNT_WINDOW_SQL = f"""
WITH {APP_MESSAGES_CTE},
n AS (SELECT message, row_number() OVER (PARTITION BY message
        ORDER BY ts, partition, "offset") AS rn FROM typed WHERE message IS NOT NULL)
SELECT message, CAST(rn AS BIGINT) AS n, CAST(least(rn, 5) AS BIGINT) AS total
FROM n WHERE rn % 2 = 0
"""

ARRIVAL_TUMBLING_COUNT_SQL = f"""
WITH {APP_MESSAGES_CTE}
SELECT message, make_timestamp((epoch_us(ts) // 20000000) * 20000000) AS window_start,
       make_timestamp((epoch_us(ts) // 20000000 + 1) * 20000000) AS window_end,
       count(*) AS count
FROM typed WHERE message IS NOT NULL GROUP BY 1, 2, 3
"""

ARRIVAL_SLIDING_COUNT_SQL = f"""
WITH {APP_MESSAGES_CTE}
SELECT message, make_timestamp(s * 10000000) AS window_start,
       make_timestamp((s + 2) * 10000000) AS window_end, count(*) AS count
FROM (SELECT message, epoch_us(ts) // 10000000 - j AS s
      FROM typed, range(0, 2) r(j) WHERE message IS NOT NULL)
GROUP BY 1, 2, 3
"""

MESSAGE_EVENT_TIME_COUNT_SQL = f"""
WITH {APP_MESSAGES_CTE}
SELECT message, make_timestamp((time_long // 20000) * 20000000) AS window_start,
       make_timestamp((time_long // 20000 + 1) * 20000000) AS window_end, count(*) AS count
FROM typed WHERE message IS NOT NULL GROUP BY 1, 2, 3
"""

WINDOW_APPLY_SQL = f"""
WITH {APP_MESSAGES_CTE}
SELECT message, make_timestamp((epoch_us(ts) // 20000000) * 20000000) AS window_start,
       make_timestamp((epoch_us(ts) // 20000000 + 1) * 20000000) AS window_end,
       CAST(arg_min(partition, (ts, partition, "offset")) AS INTEGER) AS first_partition,
       arg_min("offset", (ts, partition, "offset")) AS first_offset, count(*) AS count
FROM typed WHERE message IS NOT NULL GROUP BY 1, 2, 3
"""

RULES_CTE = """
rules AS (
  SELECT partition, "offset", ts, CAST(value ->> '$.length' AS INTEGER) AS "limit"
  FROM feed_records
  WHERE topic = 'length-rules' AND json_valid(value) AND json_type(value) = 'OBJECT'
    AND json_type(value, '$.length') IN ('BIGINT', 'UBIGINT'))
"""

RULE_HISTORY_SQL = f"""
WITH {RULES_CTE}
SELECT partition, "offset", "limit", ts AS valid_from,
       lead(ts) OVER (ORDER BY ts, partition, "offset") AS valid_to
FROM rules
"""

WORDS_CTE = """
split_records AS (
  SELECT partition, "offset", ts,
    CASE WHEN value = '' THEN [''] WHEN rtrim(value, ' ') = '' THEN []
         ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM feed_records WHERE topic = 'word-feed'),
words AS (
  SELECT partition, "offset", ts, unnest(toks) AS word,
         CAST(unnest(range(len(toks))) AS INTEGER) AS pos
  FROM split_records)
"""

RULE_FILTERED_WORD_COUNT_SQL = f"""
WITH {RULES_CTE}, {WORDS_CTE},
limited AS (
  SELECT w.*, coalesce((SELECT r."limit" FROM rules r WHERE r.ts <= w.ts
                        ORDER BY r.ts DESC, r.partition DESC, r."offset" DESC LIMIT 1), 5) AS lim
  FROM words w)
SELECT partition, "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY ts, partition, "offset", pos) AS count
FROM limited WHERE length(word) <= lim
"""

TOPIC_WORD_COUNT_SQL = f"""
WITH {WORDS_CTE}
SELECT partition, "offset", pos, word,
       count(*) OVER (PARTITION BY word ORDER BY ts, partition, "offset", pos) AS count
FROM words
"""

PROFILE_ENRICHMENT_SQL = """
WITH latest AS (
  SELECT id, name, age FROM (
    SELECT *, row_number() OVER (PARTITION BY id
      ORDER BY updated_at DESC, name DESC NULLS LAST, age DESC NULLS LAST) AS r
    FROM member_profiles) WHERE r = 1)
SELECT f.partition, f."offset", f.value AS id, l.name,
       CAST(CASE WHEN l.id IS NULL THEN -1 ELSE coalesce(l.age, 0) END AS INTEGER) AS age
FROM feed_records f LEFT JOIN latest l ON l.id = f.value
WHERE f.topic = 'member-ids'
"""
