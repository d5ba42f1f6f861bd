"""Running (prefix) aggregates per key that stay parallel under heavy skew.

A plain ``Window.partitionBy(key).orderBy(order)`` sends every row of a key to
one task; with one key holding a third of the data that task is the whole job.
Here each key's order axis is cut into buckets (``bucket`` must never decrease
along the order within a key):

1. inside a ``(key, bucket)`` partition a window computes the local prefix;
2. a compact summary, one row per ``(key, bucket)``, is reduced by a window over
   the buckets of the key (small: one row per non-empty bucket) into the total
   carried in from earlier buckets;
3. the carry is joined back on ``(key, bucket)`` (the large side is already
   partitioned on exactly those columns, so only the summary moves) and merged.

Supported kinds are the mergeable ones: ``sum``, ``count``, ``max``, ``min``,
plus ``prev`` (the value on the previous row of the key, across buckets).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_KINDS = {"sum", "count", "max", "min", "prev"}


@dataclass(frozen=True)
class Prefix:
    """One running aggregate: ``name = kind(column)`` over earlier rows.

    ``inclusive`` counts the current row; ``prev`` is always exclusive.
    """

    name: str
    kind: str
    column: str | Column
    inclusive: bool = True

    def col(self) -> Column:
        return F.col(self.column) if isinstance(self.column, str) else self.column


def _local(p: Prefix, frame: Window, ordered: Window) -> Column:
    c = p.col()
    if p.kind == "sum":
        return F.sum(c).over(frame)
    if p.kind == "count":
        return F.count(c).over(frame)
    if p.kind == "max":
        return F.max(c).over(frame)
    if p.kind == "min":
        return F.min(c).over(frame)
    # As a struct, a previous row that holds NULL differs from none.
    return F.lag(F.struct(c.alias("v"))).over(ordered)


def _summary(p: Prefix, order_struct: Column) -> Column:
    c = p.col()
    if p.kind == "sum":
        return F.sum(c)
    if p.kind == "count":
        return F.count(c)
    if p.kind == "max":
        return F.max(c)
    if p.kind == "min":
        return F.min(c)
    return F.max_by(F.struct(c.alias("v")), order_struct)


def _carried(p: Prefix) -> Column:
    return F.struct(F.col(p.name).alias("v")) if p.kind == "prev" else F.col(p.name)


def running(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
            bucket: Column, aggregates: Sequence[Prefix],
            before: DataFrame | None = None) -> DataFrame:
    """Add one column per ``Prefix`` holding the running aggregate per key.

    ``order_by`` must be unique within a key for the result to be
    deterministic.  Rows with the same ``(key, bucket)`` land in one task, so
    the bucket width bounds the largest task.

    ``before`` has the keys and one column per ``Prefix``, with what rows before
    those of ``df`` came to.  It enters where earlier buckets are carried in, so it
    moves no rows of ``df``.
    """
    for p in aggregates:
        if p.kind not in _KINDS:
            raise ValueError(f"unsupported running aggregate {p.kind!r}")
    keys = list(keys)
    order = [F.col(o) if isinstance(o, str) else o for o in order_by]
    b = "__bucket"
    data = df.withColumn(b, bucket)
    ordered = Window.partitionBy(*keys, b).orderBy(*order)
    incl = ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    excl = ordered.rowsBetween(Window.unboundedPreceding, -1)

    local_names = {p.name: f"__local_{i}" for i, p in enumerate(aggregates)}
    carry_names = {p.name: f"__carry_{i}" for i, p in enumerate(aggregates)}
    part_names = {p.name: f"__part_{i}" for i, p in enumerate(aggregates)}

    with_local = data.select(
        "*", *[_local(p, incl if p.inclusive else excl, ordered).alias(local_names[p.name])
               for p in aggregates])

    order_struct = F.struct(*order)
    summary = data.groupBy(*keys, b).agg(
        *[_summary(p, order_struct).alias(part_names[p.name]) for p in aggregates])
    if before is not None:
        # Without a bucket, it sorts before all others.
        summary = summary.unionByName(before.select(
            *keys, F.lit(None).cast("bigint").alias(b),
            *[_carried(p).alias(part_names[p.name]) for p in aggregates]))
    over_buckets = Window.partitionBy(*keys).orderBy(b)
    before = over_buckets.rowsBetween(Window.unboundedPreceding, -1)
    carry_cols = []
    for p in aggregates:
        part = F.col(part_names[p.name])
        if p.kind in ("sum", "count"):
            c = F.sum(part).over(before)
        elif p.kind == "max":
            c = F.max(part).over(before)
        elif p.kind == "min":
            c = F.min(part).over(before)
        else:
            c = F.lag(part).over(over_buckets)
        carry_cols.append(c.alias(carry_names[p.name]))
    carry = summary.select(*keys, b, *carry_cols)

    joined = with_local.join(carry, on=[*keys, b], how="inner")
    out = []
    for p in aggregates:
        loc, car = F.col(local_names[p.name]), F.col(carry_names[p.name])
        if p.kind == "sum":
            # A key's first bucket has no carry; an all-NULL prefix stays NULL.
            v = F.when(car.isNull(), loc).when(loc.isNull(), car).otherwise(loc + car)
        elif p.kind == "count":
            v = loc + F.coalesce(car, F.lit(0))
        elif p.kind == "max":
            v = F.greatest(loc, car)
        elif p.kind == "min":
            v = F.least(loc, car)
        else:
            v = F.coalesce(loc, car)["v"]
        out.append(v.alias(p.name))
    drop = [b, *local_names.values(), *carry_names.values()]
    return joined.select(*[c for c in joined.columns if c not in drop], *out)


def running_after(df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column],
                  aggregates: Sequence[Prefix], before: DataFrame) -> DataFrame:
    """What ``before`` has come to after the rows of ``df``, for the keys in ``df``."""
    order = F.struct(*[F.col(o) if isinstance(o, str) else o for o in order_by])
    parts = df.groupBy(*keys).agg(*[_summary(p, order).alias(p.name) for p in aggregates])
    old = before.select(*keys, *[_carried(p).alias(f"__{p.name}") for p in aggregates])
    out = []
    for p in aggregates:
        new, had = F.col(p.name), F.col(f"__{p.name}")
        if p.kind in ("sum", "count"):
            v = F.when(new.isNull(), had).when(had.isNull(), new).otherwise(new + had)
        elif p.kind == "prev":
            v = new["v"]
        else:
            v = F.greatest(new, had) if p.kind == "max" else F.least(new, had)
        out.append(v.alias(p.name))
    return parts.join(old, list(keys), "left").select(*keys, *out)


def width_bucket(order_value: Column, width: int) -> Column:
    """Bucket of a non-decreasing numeric order column: floor(value / width)."""
    return F.floor(order_value / F.lit(width)).cast("bigint")


def micros_bucket(ts: Column, width_seconds: int) -> Column:
    """Bucket of a TIMESTAMP order column by fixed spans of event time."""
    return F.floor(F.unix_micros(ts) / F.lit(width_seconds * 1_000_000)).cast("bigint")
