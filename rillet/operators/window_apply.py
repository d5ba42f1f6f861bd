"""User code over all rows of one key and time window.

Rows are partitioned by (key, window) and sorted, then each task walks its
Arrow batches and calls the function once per group; a group that spans several
batches is put together first.  Groups are slices of a batch, found for all of it
at once, which avoids Spark's and pandas' overhead per group while still handing the
function every row of its group at once.
One group must fit in a task's memory, which the window length bounds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What a function gives for one group: a table, or plain rows in the order of the schema.
Result = pd.DataFrame | list[tuple] | None


def apply_per_window(df: DataFrame, keys: Sequence[str], ts: Column, size: str,
                     fn: Callable[[tuple, pd.DataFrame], Result], schema: str,
                     slide: str | None = None) -> DataFrame:
    """Run ``fn(key_tuple, rows)`` per key and window.

    ``rows`` carries the input columns plus ``window_start`` and
    ``window_end``; ``key_tuple`` is ``(*keys, window_start, window_end)``.
    ``fn`` returns a DataFrame, or a list of tuples in the order of ``schema``, which is
    many times faster where groups are small.
    """
    w = F.window(ts, size, slide) if slide else F.window(ts, size)
    group = [*keys, "window_start", "window_end"]
    framed = (df.withColumn("__w", w)
              .select("*", F.col("__w.start").alias("window_start"),
                      F.col("__w.end").alias("window_end")).drop("__w")
              .repartition(*group).sortWithinPartitions(*group))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the last group so far
        for b in batches:
            if b.empty:
                continue
            cut = _group_starts(b, group)[-1]
            if held and cut == 0:
                border = pd.concat([held[-1].iloc[-1:], b.iloc[:1]])
                if len(_group_starts(border, group)) == 1:
                    held.append(b)
                    continue
            yield from _apply_groups([*held, b.iloc[:cut]], group, fn)
            held = [b.iloc[cut:]]
        yield from _apply_groups(held, group, fn)

    return framed.mapInPandas(run, schema)


def _group_starts(rows: pd.DataFrame, group: list[str]) -> np.ndarray:
    """Positions where a new group begins in sorted rows; missing values are equal."""
    new = np.zeros(len(rows), dtype=bool)
    new[0] = True
    for c in group:
        here, before = rows[c].iloc[1:].array, rows[c].iloc[:-1].array
        differ = np.asarray(here != before, dtype=bool)
        new[1:] |= differ & ~(pd.isna(here) & pd.isna(before))
    return np.flatnonzero(new)


def _apply_groups(parts: list[pd.DataFrame], group: list[str], fn) -> Iterator[pd.DataFrame]:
    parts = [p for p in parts if len(p)]
    if not parts:
        return
    rows = parts[0] if len(parts) == 1 else pd.concat(parts, ignore_index=True)
    starts = _group_starts(rows, group)
    keys = zip(*[rows[c].iloc[starts] for c in group], strict=True)
    tables, plain = [], []
    for key, start, end in zip(keys, starts, [*starts[1:], len(rows)], strict=True):
        found = fn(key, rows.iloc[start:end])
        if isinstance(found, pd.DataFrame):
            if len(found):
                tables.append(found)
        elif found:
            plain.extend(found)
    if tables:
        yield pd.concat(tables, ignore_index=True)
    if plain:
        yield pd.DataFrame(plain)
