"""Aggregates and row functions that a user writes in Python."""

import pytest
from pyspark.sql import functions as F

from rillet.functions import rows as row_functions
from rillet.operators import user_aggregate as ua
from rillet.plans import feed, metrics, text
from tests.oracle import assert_matches, rows


class Distinct:
    """Distinct values, as a state of any size."""

    def start(self):
        return set()

    def add(self, state, value):
        return state | {value}

    def merge(self, left, right):
        return left | right

    def result(self, state):
        return len(state), sorted(state)[:2]


@pytest.mark.parametrize("held", [100_000, 1])
def test_states_merge_to_the_result_of_all_values(spark, monkeypatch, held):
    monkeypatch.setattr(ua, "HELD_STATES", held)
    # Made-up values with a key that has most of them, a missing key and one without values.
    data = [("hot", i % 5, i % 7) for i in range(300)] + [(None, 1, 4), (None, 1, 4), ("a", None, None), ("a", 2, 1)]
    df = spark.createDataFrame(data, "k STRING, j INT, x INT").repartition(5)
    got = {(r.k, r.j): (r.n, r.first) for r in ua.aggregate_by(
        df, ["k", "j"], "x", Distinct(), "n BIGINT, first ARRAY<INT>").collect()}
    want = {}
    for k, j, x in data:
        want.setdefault((k, j), set()).update([] if x is None else [x])
    assert got == {key: (len(v), sorted(v)[:2]) for key, v in want.items()}
    assert ua.aggregate_by(df.limit(0), ["k"], "x", Distinct(), "n BIGINT, first ARRAY<INT>").count() == 0


def test_a_hot_key_ships_one_state_per_task(spark):
    df = spark.range(0, 10_000, 1, 4).select(F.lit("hot").alias("k"), F.col("id").alias("x"))
    assert ua.partial_states(df, ["k"], "x", ua.Mean()).count() == 4


def test_default_is_the_ordinary_mean(spark, sf_small, odd_dir):
    for base in (sf_small, odd_dir):
        assert_matches(metrics.user_aggregate(spark, base), metrics.USER_AGGREGATE_SQL, base)


def test_sql_splits_lines_with_a_python_function(spark, sf_small):
    row_functions.register(spark)
    lines = spark.read.parquet(f"{sf_small}/text_lines.parquet")
    got = spark.sql("SELECT line_id, pos, token FROM {lines}, LATERAL split_words(line)", lines=lines)
    want = text.tokenize_lines(spark, sf_small).toPandas()
    assert rows(got.toPandas()) == rows(want.set_axis(["line_id", "pos", "token"], axis=1))


def test_field_report(spark, sf_small):
    assert_matches(feed.topic_field_report(spark, sf_small), feed.TOPIC_FIELD_REPORT_SQL, sf_small)


def test_fields_of_odd_objects(spark):
    # Made-up records: repeated, escaped and empty names, nested objects and texts that are not JSON.
    values = ['{"a":1,"a":"x"}', '{"\\u0061 ":null,"":[{"b":1}],"c":{"d":2}}', '{"n":NaN}', '{"a":1} x', "", None, "[1]",
              '{"big":' + "9" * 5000 + ',"t":true}', '{"\\ud800":1.5}', '{"e":' * 100_000]
    row_functions.register(spark)
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = {tuple(r) for r in spark.sql("SELECT field, type FROM {df}, LATERAL json_fields(v)", df=df).collect()}
    assert got == {("a", "string"), ("a ", "null"), ("", "array"), ("c", "object"), ("big", "number"),
                   ("t", "boolean"), ("?", "number")}
