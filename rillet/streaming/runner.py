"""Run a streaming query until its source is drained, with restarts.

A query is described by a function that starts it from a checkpoint folder.
Restarting with the same folder resumes after the last committed micro-batch:
offsets, state and (for file sinks) the output log all live there.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery


def drain(start: Callable[[], StreamingQuery]) -> None:
    """Start the query and block until everything available is processed."""
    q = start()
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    if q.exception() is not None:
        raise q.exception()


def drain_with_restarts(start: Callable[[], StreamingQuery], max_restarts: int = 3) -> int:
    """Drain the query, restarting it from its checkpoint after a failure.

    Returns the number of restarts that were needed.
    """
    for attempt in range(max_restarts + 1):
        try:
            drain(start)
            return attempt
        except StreamingQueryException:
            if attempt == max_restarts:
                raise
    return max_restarts
