"""Splitting and JSON expressions on small made-up rows."""

import pytest
from pyspark.sql import functions as F

from rillet.functions import json as J
from rillet.functions.text import parse_double, parse_long, split_keep_inner, tokens
from rillet.plans.feed import valid_rules
from rillet.sources.tables import stored_rows


def test_tokens_follow_split_rule(spark):
    lines = ["a  b  ", " a", "", "  ", "a\tb \r", "x y"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i INT, line STRING")
    got = {r.i: r.t for r in df.select("i", tokens(F.col("line")).alias("t")).collect()}
    assert got == {0: ["a", "", "b"], 1: ["", "a"], 2: [""], 3: [], 4: ["a\tb", "\r"],
                   5: ["x", "y"]}


def test_semicolon_split_drops_trailing_empties(spark):
    rows = ["bo;21", "cy;20;", "dee;", "e;1;2", ";"]
    df = spark.createDataFrame([(v,) for v in rows], "v STRING")
    got = [r.f for r in df.select(split_keep_inner(F.col("v"), ";").alias("f")).collect()]
    assert got == [["bo", "21"], ["cy", "20"], ["dee"], ["e", "1", "2"], []]


def test_json_objects_and_field_types(spark):
    # Made-up broker values: valid, empty, junk, JSON null, wrong types.
    vals = ['{"message":"x"}', '{}', 'bad', 'null', '', '{"message":5,"timeLong":"123"}',
            '{"timeLong":12}', '{"timeLong":1.5}', '[1]', '{"message":"a"} x']
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "i INT, value STRING")
    o = J.parse_object(F.col("value"))
    rows = {r.i: (r.ok, r.m, r.t) for r in df.select(
        "i", o.isNotNull().alias("ok"), J.string_field(o, "message").alias("m"),
        J.integer_or_digits_field(o, "timeLong").alias("t")).collect()}
    assert rows[0] == (True, "x", None)
    assert rows[1] == (True, None, None)
    assert not rows[2][0] and not rows[3][0] and not rows[4][0] and not rows[8][0]
    assert not rows[9][0]
    assert rows[5] == (True, None, 123)
    assert rows[6] == (True, None, 12)
    assert rows[7] == (True, None, None)


def test_only_one_whole_json_object_counts(spark):
    # Made-up broker values with something after, or besides, the object.
    vals = ['{"a":1} x}', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1}]', '{"a":1}, 2, {}',
            '{"a":1}, "after the record"] x', '{"a":1}, "' + "x" * 40 + '"] x', ' {"a":{"b":[1]}} ', '{"a":1,"a":2}']
    df = spark.createDataFrame([(v,) for v in vals], "value STRING")
    got = [r[0] for r in df.select(J.parse_object(F.col("value")).isNotNull()).collect()]
    assert got == [False] * 7 + [True] * 2


def test_numbers_with_a_trailing_line_break_do_not_parse(spark):
    df = spark.createDataFrame([("29.0\r",), ("29\n",), ("29",)], "v STRING")
    got = df.select(parse_double(F.col("v")), parse_long(F.col("v"))).collect()
    assert [tuple(r) for r in got] == [(None, None), (None, None), (29.0, 29)]


def test_rules_and_state_at_the_limits(spark, tmp_path):
    rules = valid_rules(spark.createDataFrame(
        [(0, 1, None, '{"length":3000000000}'), (0, 2, None, '{"length":7}')],
        "partition INT, offset BIGINT, ts TIMESTAMP, value STRING"))
    assert sorted(r.limit for r in rules.collect()) == [7, 2**31 - 1]
    assert stored_rows(spark, f"{tmp_path}/none", "v INT").count() == 0
    (tmp_path / "state").mkdir()
    (tmp_path / "state" / "part-0.parquet").write_text("made up: not a Parquet file")
    with pytest.raises(Exception, match="part-0|Parquet|parquet"):
        stored_rows(spark, f"{tmp_path}/state", "v INT").count()
