"""Run object store requests from Spark tasks, with one client per task and bounded concurrency."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import FIRST_COMPLETED, ThreadPoolExecutor, as_completed, wait
from functools import cache, partial
from itertools import batched, chain
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from bucketframe.sources.bucket import FAILED
from bucketframe.sources.store_client import StoreError

BYTES_PER_BATCH = 32 * 2**20
ROWS_PER_BATCH = 10_000
REQUESTS_PER_THREAD = 2

Row = dict[str, Any]
RequestFn = Callable[[Any, Any], Iterable[Row]]


def capture_errors(
    request_fn: Callable[[Any, Row], Row],
    redact: Callable[[str], str],
    keep: Sequence[str] = ("object_key",),
) -> RequestFn:
    """Wrap a request function to return exceptions as error rows, so one bad object does not fail the task.

    The columns in `keep` are copied from the input row to the result.
    """

    def wrapper(client: Any, row: Row) -> list[Row]:
        try:
            result = request_fn(client, row)
        except StoreError as store_error:
            result = {"status": FAILED, "error_text": store_error.error_text}
        except Exception as error:
            result = {
                "status": FAILED,
                "error_text": redact(f"{type(error).__name__}: {error}"),
            }
        return [{name: row[name] for name in keep} | result]

    return wrapper


def run_requests_on_executors(
    df: DataFrame,
    schema: str,
    connect: Callable[[], Any],
    request_fn: RequestFn,
    threads: int,
    group_size: int = 0,
) -> DataFrame:
    """Run one request per row, or per group of rows, on the executors, with one client per task."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Row]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        get_client = cache(connect)
        requests = (
            partial(request_fn, get_client(), item)
            for item in (batched(rows, group_size) if group_size else rows)
        )
        return chain.from_iterable(_run_concurrently(requests, threads))

    return df.mapInArrow(
        lambda batches: _to_record_batches(process_partition(batches), arrow_schema),
        schema,
    )


def _run_concurrently(
    requests: Iterable[Callable[[], Iterable[Row]]], threads: int
) -> Iterator[Iterable[Row]]:
    """Yield results in completion order, so a slow request does not block others. Pending requests are bounded."""
    if threads == 1:
        yield from (request() for request in requests)
        return
    with ThreadPoolExecutor(threads) as pool:
        pending = set()
        for request in requests:
            pending.add(pool.submit(request))
            if len(pending) >= threads * REQUESTS_PER_THREAD:
                done, pending = wait(pending, return_when=FIRST_COMPLETED)
                yield from (future.result() for future in done)
        yield from (future.result() for future in as_completed(pending))


def _to_record_batches(
    rows: Iterable[Row], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, bounded by both row count and total body size."""
    buffer, buffered_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffered_bytes += len(row.get("body", b""))
        if len(buffer) >= ROWS_PER_BATCH or buffered_bytes >= BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)
