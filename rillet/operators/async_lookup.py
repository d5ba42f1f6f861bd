"""Calls to an external lookup service with bounded concurrency per task.

Each task keeps at most ``capacity`` requests in flight on a thread pool and
emits results in completion order (unordered), as an asynchronous I/O operator
does.  A request that does not finish within ``timeout_s`` fails the task, so
Spark retries it; the service must therefore be idempotent for reads.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, wait

import pandas as pd
from pyspark.sql import DataFrame


def async_enrich(df: DataFrame, key_col: str, open_client: Callable[[], object],
                 request: Callable[[object, object], object], schema: str,
                 result_col: str = "result", capacity: int = 3,
                 timeout_s: float = 30.0) -> DataFrame:
    """Add ``result_col = request(client, row[key_col])`` for every row.

    ``open_client`` builds one client per task (connections are reused across
    its rows).  Output rows follow completion order within a task.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = open_client()
        pool = ThreadPoolExecutor(max_workers=capacity)
        try:
            for batch in batches:
                records = batch.to_dict("records")
                pending: dict = {}
                done_rows: list[dict] = []
                it = iter(records)
                exhausted = False
                while pending or not exhausted:
                    while not exhausted and len(pending) < capacity:
                        try:
                            rec = next(it)
                        except StopIteration:
                            exhausted = True
                            break
                        call = pool.submit(request, client, rec[key_col])
                        pending[call] = rec, time.monotonic() + timeout_s
                    if not pending:
                        break
                    first = min(deadline for _, deadline in pending.values())
                    done, _ = wait(list(pending), timeout=max(0.0, first - time.monotonic()),
                                   return_when=FIRST_COMPLETED)
                    now = time.monotonic()
                    if any(deadline <= now for call, (_, deadline) in pending.items()
                           if call not in done):
                        raise TimeoutError(f"lookup did not answer within {timeout_s} s")
                    for fut in done:
                        rec, _ = pending.pop(fut)
                        rec[result_col] = fut.result()
                        done_rows.append(rec)
                if done_rows:
                    yield pd.DataFrame(done_rows)
        finally:
            pool.shutdown(wait=False, cancel_futures=True)
            close = getattr(client, "close", None)
            if close is not None:
                close()

    return df.mapInPandas(run, schema)
