"""Aggregates that a user writes in Python and that still combine before the shuffle.

A grouped Pandas function gets all rows of a key at once, so they have to meet in one
task.  Here the user's code also says how two states merge.  Each task adds its rows to
one state per key and ships only the states; a key with a third of all rows costs no more
than one state per task.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator, Sequence
from typing import Any, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HELD_STATES = 100_000


class UserAggregate(Protocol):
    """What a user writes.  States may be any values that can be pickled."""

    def start(self) -> Any:
        """The state of no values."""

    def add(self, state: Any, value: Any) -> Any:
        """The state after one more value."""

    def merge(self, left: Any, right: Any) -> Any:
        """One state for the values of both."""

    def result(self, state: Any) -> tuple:
        """The columns of the result."""


def partial_states(df: DataFrame, keys: Sequence[str], value: str,
                   aggregate: UserAggregate) -> DataFrame:
    """The keys and ``state``: at least one row per key and task, few more if keys are many."""
    fields = [df.schema[k] for k in keys]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in fields)

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        states: dict[tuple, Any] = {}
        types = None

        def packed() -> pa.RecordBatch:
            columns = list(zip(*states, strict=True)) or [[] for _ in keys]
            return pa.RecordBatch.from_arrays(
                [*[pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                 pa.array([pickle.dumps(s, 5) for s in states.values()], pa.binary())], [*keys, "state"])

        for batch in batches:
            types = batch.schema.types[:-1]
            columns = [c.to_pylist() for c in batch.columns]
            for key, v in zip(zip(*columns[:-1], strict=True), columns[-1], strict=True):
                state = states[key] if key in states else aggregate.start()
                states[key] = state if v is None else aggregate.add(state, v)
            if len(states) > HELD_STATES:
                yield packed()
                states.clear()
        if states:
            yield packed()

    return df.select(*keys, value).mapInArrow(fold, f"{schema}, state BINARY")


def aggregate_by(df: DataFrame, keys: Sequence[str], value: str, aggregate: UserAggregate,
                 result: str) -> DataFrame:
    """One row per key: the keys and the columns ``result`` of the user's aggregate.

    NULL values are not added, so a key without any other gives the result of the
    starting state.  NULL keys are a group of their own.
    """
    keys = list(keys)
    states = partial_states(df, keys, value, aggregate)
    out = df.sparkSession.createDataFrame([], result).schema
    schema = ", ".join([*[f"`{k}` {df.schema[k].dataType.simpleString()}" for k in keys], result])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in out]
        key, state = None, None

        def rows(done: list[tuple], key_types: list[pa.DataType]) -> pa.RecordBatch:
            columns = zip(*[(*k, *aggregate.result(s)) for k, s in done], strict=True)
            return pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, [*key_types, *types], strict=True)],
                [*keys, *out.names])

        key_types = None
        for batch in batches:
            key_types, done = batch.schema.types[:-1], []
            columns = [c.to_pylist() for c in batch.columns]
            for k, packed in zip(zip(*columns[:-1], strict=True), columns[-1], strict=True):
                part = pickle.loads(packed)
                if k == key:
                    state = aggregate.merge(state, part)
                else:
                    if key is not None:
                        done.append((key, state))
                    key, state = k, part
            if done:
                yield rows(done, key_types)
        if key is not None:
            yield rows([(key, state)], key_types)

    # Equal keys follow each other, so a task holds one state at a time.
    return (states.repartition(*[F.col(k) for k in keys]).sortWithinPartitions(*keys)
            .mapInArrow(merge, schema))


class Mean:
    """Number and mean of the values; integers are summed exactly."""

    def start(self) -> tuple[int, float]:
        return 0, 0

    def add(self, state: tuple[int, float], value: float) -> tuple[int, float]:
        return state[0] + 1, state[1] + value

    def merge(self, left: tuple[int, float], right: tuple[int, float]) -> tuple[int, float]:
        return left[0] + right[0], left[1] + right[1]

    def result(self, state: tuple[int, float]) -> tuple[int, float | None]:
        return state[0], state[1] / state[0] if state[0] else None
