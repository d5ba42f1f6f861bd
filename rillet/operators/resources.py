"""Per-task user code: a resource opened once per task around a row mapping.

``mapInPandas`` hands each task an iterator over Arrow batches of its
partition.  The resource is opened before the first batch and closed in a
``finally`` after the last one, so it is closed on failure as well.  Rows
cross into Python in Arrow batches, never one by one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame


def map_with_task_resource(df: DataFrame, open_resource: Callable[[], object],
                           fn: Callable[[object, pd.DataFrame], pd.DataFrame],
                           schema: str) -> DataFrame:
    """Apply ``fn(resource, batch)`` to every batch of a task with one resource.

    ``open_resource`` is called once per task before the first row; the
    resource's ``close()`` (if it has one) is called after the last row or when
    the task fails.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        resource = open_resource()
        try:
            for batch in batches:
                yield fn(resource, batch)
        finally:
            close = getattr(resource, "close", None)
            if close is not None:
                close()

    return df.mapInPandas(run, schema)
