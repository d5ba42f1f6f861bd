"""The member dimension: SQL listing by age, merging profile versions into a
current-profile table, and parsing ``name;age`` lines for SQL.

Profile ids compare by exact text (a leading space makes another id).  Of
several versions the newest ``updated_at`` wins, then the greatest name, then
the greatest age, NULL lowest.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rillet.functions.text import DECIMAL_INT, field, parse_int, split_keep_inner
from rillet.operators.lookup import latest_per_key
from rillet.operators.positions import with_positions
from rillet.session import scratch_path
from rillet.sources.tables import read_table

PROFILE_COLUMNS = ["id", "name", "age", "updated_at"]


def _view_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:8]}"


def members_by_age_sql(members: DataFrame, view: str | None = None) -> DataFrame:
    """Register ``members`` as a named view and list name, age by ascending
    age (NULL first), then name by code point, through SQL; ``pos`` numbers
    the rows in that order."""
    view = view or _view_name("members")
    members.createOrReplaceTempView(view)
    ordered = members.sparkSession.sql(f"SELECT name, age FROM {view}")
    return with_positions(ordered, [F.asc_nulls_first("age"), F.asc_nulls_first("name")]).select(
        "pos", "name", "age")


def members_by_age(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every member row (all versions) as pos, name, age by ascending age."""
    return members_by_age_sql(read_table(spark, base_dir, "member_profiles"), "member_profiles")


def merge_profiles(current: DataFrame | None, changes: DataFrame) -> DataFrame:
    """The current-profile table after merging a batch of changes.

    Newest version per id wins; merging is idempotent, commutative and
    associative, so replays, reorderings and re-batching cannot let an older
    version overwrite a newer one.
    """
    rows = changes.select(*PROFILE_COLUMNS)
    if current is not None:
        rows = current.select(*PROFILE_COLUMNS).unionByName(rows)
    return latest_per_key(rows, "id", ["updated_at", "name", "age"], ["name", "age", "updated_at"])


def upsert_profiles(spark: SparkSession, changes: DataFrame, table_root: str) -> DataFrame:
    """Upsert ``changes`` into the current-profile table kept under
    ``table_root`` as versioned folders; a new version is derived from the
    previous one and becomes current only once completely written."""
    from rillet.streaming.sinks import VersionedTable

    table = VersionedTable(spark, table_root,
                           "id STRING, name STRING, age INT, updated_at TIMESTAMP")
    latest = table._latest_version()
    version = 0 if latest is None else latest + 1
    table.upsert(version, changes, merge_profiles)
    return table.read()


def latest_profiles(spark: SparkSession, base_dir: str, table_root: str | None = None) -> DataFrame:
    """The current-profile table after merging all changes: one row per id, newest version winning.

    The table is kept under ``table_root``; without it, a new one is made under the
    checkpoint folder.
    """
    changes = read_table(spark, base_dir, "member_profiles")
    root = table_root or scratch_path(spark, "latest_profiles")
    return upsert_profiles(spark, changes, root).select(*PROFILE_COLUMNS)


def parse_student_lines(lines: DataFrame) -> DataFrame:
    """``name;age`` lines with exactly two fields (after dropping empty
    trailing fields) and a decimal integer age; other lines are dropped."""
    f = split_keep_inner(F.col("value"), ";")
    age = parse_int(field(f, 2), DECIMAL_INT)
    return (lines.select(F.size(f).alias("__n"), field(f, 1).alias("name"), age.alias("age"))
            .where((F.col("__n") == 2) & F.col("age").isNotNull())
            .select("name", "age"))


def students_sql_from_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Whole SQL job over a folder of ``name;age`` text files."""
    lines = spark.read.schema("value STRING").option("lineSep", "\n").text(folder)
    view = _view_name("students")
    parse_student_lines(lines).createOrReplaceTempView(view)
    ordered = spark.sql(f"SELECT name, age FROM {view}")
    return with_positions(ordered, [F.asc("age"), F.asc("name")]).select("pos", "name", "age")


MEMBERS_BY_AGE_SQL = """
SELECT row_number() OVER (ORDER BY age ASC NULLS FIRST, name ASC NULLS FIRST) AS pos, name, age
FROM member_profiles
"""

LATEST_PROFILES_SQL = """
SELECT id, name, age, updated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY id
    ORDER BY updated_at DESC, name DESC NULLS LAST, age DESC NULLS LAST) AS r
  FROM member_profiles) WHERE r = 1
"""
