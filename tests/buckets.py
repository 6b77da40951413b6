"""Helpers to create and inspect small buckets of each backend in the job tests. All objects are synthetic."""

from __future__ import annotations

import io
import json
import uuid
from collections.abc import Callable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark import TaskContext

from bucketframe.sources.bucket import Bucket
from bucketframe.sources.endpoints import Endpoint
from bucketframe.sources.store_bucket import StoreBucket
from bucketframe.sources.table_bucket import TableBucket
from bucketframe.sources.tables import OBJECTS_SCHEMA
from tests.stand_ins import HttpError, FakeObjectStore, get_store_path, stand_in_bucket
from tests.support import make_arrow_table, at, collect_rows

ENDPOINTS = {
    "s3": Endpoint("s3", cloud_region="north"),
    "grid": Endpoint("grid", endpoint_url="https://grid.test:8082"),
    "azure": Endpoint("azure", account_name="account"),
}

Contents = dict[str, tuple[bytes, dict]]


def plain(**bodies: bytes) -> Contents:
    """Build bucket contents with empty metadata."""
    return {key: (body, {}) for key, body in bodies.items()}


def make_objects_table(contents: Contents):
    return make_arrow_table(
        [(key, len(body), body, meta, at(0)) for key, (body, meta) in contents.items()],
        OBJECTS_SCHEMA,
    )


def make_bucket(
    spark, folder: Path, kind: str, contents: Contents, **table_settings
) -> Bucket:
    """Create a `table`, `s3`, `grid` or `azure` bucket. Object stores list three keys per page."""
    name = uuid.uuid4().hex
    if kind == "table":
        base_path = str(folder / f"{name}.parquet")
        pq.write_table(make_objects_table(contents), base_path, row_group_size=4)
        return TableBucket.create(
            spark, str(folder / name), base_path, **table_settings
        )
    FakeObjectStore(get_store_path(str(folder), name)).create().put_all(
        (key, *stored) for key, stored in contents.items()
    )
    return stand_in_bucket(
        str(folder), spark, ENDPOINTS[kind], name, page_size=3, threads=3
    )


def inject_failures(
    bucket: StoreBucket, log_dir: Path, failures: dict[tuple, int]
) -> Callable[[], list[dict]]:
    """Make selected client calls fail a given number of times. A call is named by its method, key and integer arguments.

    Returns a function that lists the calls recorded so far, each with its `name` and the `task` that made it.
    """
    connect = bucket._connect
    log_path = str(log_dir / f"{uuid.uuid4().hex}.calls")
    Path(log_path).touch()

    def read_calls() -> list[dict]:
        with open(log_path) as log_file:
            return [json.loads(line) for line in log_file if line.endswith("\n")]

    class FaultInjectingClient:
        def __init__(self):
            self._client = connect()

        def __getattr__(self, method):
            def wrapper(*args):
                keys = [value for value in args[:1] if isinstance(value, str)]
                name = [
                    method,
                    *keys,
                    *(value for value in args if isinstance(value, int)),
                ]
                with open(log_path, "a") as log_file:
                    task_id = TaskContext.get() and TaskContext.get().taskAttemptId()
                    log_file.write(json.dumps({"name": name, "task": task_id}) + "\n")
                if (
                    tuple(name) in failures
                    and sum(call["name"] == name for call in read_calls())
                    <= failures[tuple(name)]
                ):
                    raise HttpError(503)
                return getattr(self._client, method)(*args)

            return wrapper

    bucket._connect = FaultInjectingClient
    return read_calls


def read_bucket_contents(bucket: Bucket) -> Contents:
    rows = collect_rows(bucket.scan("body", "user_metadata"))
    contents = {key: (body, dict(metadata or ())) for key, body, metadata in rows}
    assert len(contents) == len(rows), "a key is held twice"
    return contents


def collect_ledger_entries(ledger) -> set[tuple[str, str, str]]:
    """Return the key, action and status of every entry, asserting that each (key, action) pair is unique."""
    rows = collect_rows(ledger.select("object_key", "action_type", "status"))
    assert len({row[:2] for row in rows}) == len(rows)
    return set(rows)


def put_objects_directly(bucket: StoreBucket, contents: Contents) -> None:
    """Write objects through the store client to simulate an external writer."""
    client = bucket._connect()
    for key, (body, metadata) in contents.items():
        client.put(key, io.BytesIO(body), metadata)
