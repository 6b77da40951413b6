"""Fake S3 and Azure SDK clients for testing the real storage clients without network access.

Each fake implements only the calls that the real client makes and mirrors the SDK's response format.
State is stored in one SQLite file per bucket, shared by all Spark tasks.
"""

from __future__ import annotations

import io
import json
import os
import sqlite3
import sys
import threading
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from types import SimpleNamespace

from pyspark import cloudpickle

from bucketframe.sources.azure import AzureClient
from bucketframe.sources.endpoints import Endpoint
from bucketframe.sources.s3 import S3Client
from bucketframe.sources.store_bucket import StoreBucket

cloudpickle.register_pickle_by_value(sys.modules[__name__])

IF_NOT_MODIFIED = "if not modified"


class FakeObjectStore:
    """SQLite-backed object store that lists objects in key order."""

    def __init__(self, path: str):
        self.exists = os.path.exists(path)
        self._path = path
        self._lock = threading.Lock()
        self._connection = None

    def create(self) -> FakeObjectStore:
        self._execute("PRAGMA journal_mode = WAL")
        self._execute(
            "CREATE TABLE IF NOT EXISTS objects (key BLOB PRIMARY KEY, body BLOB, metadata TEXT, etag TEXT)"
        )
        self._execute(
            "CREATE TABLE IF NOT EXISTS staged (name TEXT PRIMARY KEY, content BLOB)"
        )
        self.exists = True
        return self

    def put_all(self, objects: Iterable[tuple[str, bytes, dict]]) -> None:
        rows = [
            (key.encode(), body, json.dumps(metadata), uuid.uuid4().hex)
            for key, body, metadata in objects
        ]
        with self._lock, self._connect() as connection:
            connection.executemany(
                "INSERT OR REPLACE INTO objects VALUES (?, ?, ?, ?)", rows
            )

    def get(self, key: str) -> tuple[bytes, dict, str] | None:
        rows = self._execute(
            "SELECT body, metadata, etag FROM objects WHERE key = ?", key.encode()
        )
        return (rows[0][0], json.loads(rows[0][1]), rows[0][2]) if rows else None

    def delete(self, key: str) -> None:
        self._execute("DELETE FROM objects WHERE key = ?", key.encode())

    def stage(self, name: str, content: bytes | None) -> None:
        """Stage an uncommitted part or upload, hidden from listings. Pass `None` to discard it."""
        self._execute("INSERT OR REPLACE INTO staged VALUES (?, ?)", name, content)

    def staged(self, name: str) -> bytes:
        rows = self._execute(
            "SELECT content FROM staged WHERE name = ? AND content IS NOT NULL", name
        )
        if not rows:
            raise HttpError(404)
        return rows[0][0]

    def page(
        self, prefix: str, start_after: str | None, limit: int
    ) -> list[tuple[str, int, str]]:
        lower_bound = max(
            prefix.encode(),
            start_after.encode() + b"\0" if start_after is not None else b"",
        )
        rows = self._execute(
            "SELECT key, length(body), etag FROM objects WHERE key >= ? AND key < ? ORDER BY key LIMIT ?",
            lower_bound,
            prefix.encode() + b"\xff",
            limit,
        )
        return [(key.decode(), size, etag) for key, size, etag in rows]

    def contents(self) -> dict[str, tuple[bytes, dict]]:
        rows = self._execute("SELECT key, body, metadata FROM objects")
        return {
            key.decode(): (body, json.loads(metadata)) for key, body, metadata in rows
        }

    def _connect(self) -> sqlite3.Connection:
        if self._connection is None:
            self._connection = sqlite3.connect(
                self._path, timeout=600, check_same_thread=False
            )
            self._connection.execute("PRAGMA synchronous = OFF")
        return self._connection

    def _execute(self, sql: str, *parameters) -> list[tuple]:
        with self._lock, self._connect() as connection:
            return connection.execute(sql, parameters).fetchall()


class HttpError(Exception):
    """HTTP error that exposes its status code in both the S3 and Azure SDK formats."""

    def __init__(self, status: int):
        super().__init__(f"HTTP {status}")
        self.status_code = status
        self.response = {"ResponseMetadata": {"HTTPStatusCode": status}}


def _get_object_or_raise(
    store: FakeObjectStore, key: str, etag: str | None = None
) -> tuple[bytes, dict, str]:
    stored_object = store.get(key)
    if stored_object is None:
        raise HttpError(404)
    if etag not in (None, stored_object[2]):
        raise HttpError(412)
    return stored_object


def _make_version_fields(size: int, etag: str) -> dict:
    return {
        "ETag": str(size),
        "LastModified": datetime.fromtimestamp(int(etag[:8], 16), UTC),
    }


class FakeS3Client:
    """Fake S3 SDK client that, like some S3-compatible stores, ignores `IfMatch` on deletes.

    Bulk deletes are sent as XML, so their keys cannot contain NUL. As on S3, the ETag depends only on
    the body (here, only on its size), and every write gets its own `LastModified` timestamp.
    """

    exceptions = SimpleNamespace(ClientError=HttpError)

    def __init__(self, store: FakeObjectStore, page_size: int = 1000):
        self._shelf = store
        self._page_size = page_size

    def head_bucket(self, Bucket):
        if not self._shelf.exists:
            raise HttpError(404)

    def list_objects_v2(self, Bucket, Prefix, StartAfter=None, ContinuationToken=None):
        rows = self._shelf.page(
            Prefix, ContinuationToken or StartAfter, self._page_size + 1
        )
        items = [
            {"Key": key, "Size": size, **_make_version_fields(size, etag)}
            for key, size, etag in rows[: self._page_size]
        ]
        page = {"IsTruncated": len(rows) > self._page_size} | (
            {"Contents": items} if items else {}
        )
        return page | (
            {"NextContinuationToken": items[-1]["Key"]} if page["IsTruncated"] else {}
        )

    def get_object(self, Bucket, Key, Range=None):
        body, metadata, etag = _get_object_or_raise(self._shelf, Key)
        first_byte, last_byte = (
            map(int, Range.removeprefix("bytes=").split("-"))
            if Range
            else (0, len(body))
        )
        if Range and first_byte >= len(body):
            raise HttpError(416)
        return {
            "Body": io.BytesIO(body[first_byte : last_byte + 1]),
            "Metadata": metadata,
            **_make_version_fields(len(body), etag),
        }

    def head_object(self, Bucket, Key):
        body, metadata, etag = _get_object_or_raise(self._shelf, Key)
        return {
            "ContentLength": len(body),
            "Metadata": metadata,
            **_make_version_fields(len(body), etag),
        }

    def put_object(self, Bucket, Key, Body, Metadata, IfNoneMatch):
        if IfNoneMatch and self._shelf.get(Key):
            raise HttpError(412)
        self._shelf.put_all([(Key, Body, Metadata)])

    def create_multipart_upload(self, Bucket, Key, Metadata):
        self._shelf.stage(upload_id := uuid.uuid4().hex, json.dumps(Metadata).encode())
        return {"UploadId": upload_id}

    def upload_part(self, Bucket, Key, UploadId, PartNumber, Body):
        self._shelf.staged(UploadId)
        self._shelf.stage(etag := f"{UploadId}/{PartNumber}", Body)
        return {"ETag": etag}

    def complete_multipart_upload(
        self, Bucket, Key, UploadId, MultipartUpload, IfNoneMatch=None
    ):
        metadata = json.loads(self._shelf.staged(UploadId))
        body = b"".join(
            self._shelf.staged(part["ETag"]) for part in MultipartUpload["Parts"]
        )
        self.put_object(Bucket, Key, body, metadata, IfNoneMatch)
        self._shelf.stage(UploadId, None)

    def abort_multipart_upload(self, Bucket, Key, UploadId):
        self._shelf.staged(UploadId)
        self._shelf.stage(UploadId, None)

    def upload_fileobj(self, Fileobj, Bucket, Key, ExtraArgs):
        self._shelf.put_all([(Key, Fileobj.read(), ExtraArgs["Metadata"])])

    def delete_object(self, Bucket, Key, IfMatch=None):
        self._shelf.delete(Key)

    def delete_objects(self, Bucket, Delete):
        if any("\0" in item["Key"] for item in Delete["Objects"]):
            raise HttpError(400)
        for item in Delete["Objects"]:
            self._shelf.delete(item["Key"])
        return {"Deleted": Delete["Objects"]}


class FakeContainerClient:
    def __init__(self, store: FakeObjectStore, page_size: int = 5000):
        self._shelf = store
        self._page_size = page_size

    def exists(self):
        return self._shelf.exists

    def list_blobs(
        self, name_starts_with, start_from=None
    ) -> Iterator[SimpleNamespace]:
        start_after = start_from
        if (
            start_from
            and start_from.startswith(name_starts_with)
            and (stored_object := self._shelf.get(start_from))
        ):
            yield SimpleNamespace(
                name=start_from, size=len(stored_object[0]), etag=stored_object[2]
            )
        while page := self._shelf.page(name_starts_with, start_after, self._page_size):
            yield from (
                SimpleNamespace(name=key, size=size, etag=etag)
                for key, size, etag in page
            )
            start_after = page[-1][0]

    def download_blob(
        self, blob, decompress, offset=0, length=None, etag=None, match_condition=None
    ):
        body, metadata, _ = _get_object_or_raise(
            self._shelf, blob, etag if match_condition == IF_NOT_MODIFIED else None
        )
        body = body[offset:][:length]
        return SimpleNamespace(
            read=io.BytesIO(body).read, properties=SimpleNamespace(metadata=metadata)
        )

    def upload_blob(self, name, data, metadata, overwrite):
        if not overwrite and self._shelf.get(name):
            raise HttpError(409)
        self._shelf.put_all([(name, data.read(), metadata)])

    def delete_blob(self, blob, etag=None, match_condition=None):
        _get_object_or_raise(
            self._shelf, blob, etag if match_condition == IF_NOT_MODIFIED else None
        )
        self._shelf.delete(blob)

    def delete_blobs(self, *blobs, raise_on_any_failure):
        for blob in blobs:
            status = 202 if self._shelf.get(blob) else 404
            self._shelf.delete(blob)
            yield SimpleNamespace(status_code=status)

    def get_blob_client(self, blob):
        return FakeBlobClient(self._shelf, blob)


class FakeBlobClient:
    def __init__(self, store: FakeObjectStore, name: str):
        self._shelf = store
        self._name = name

    def get_blob_properties(self):
        body, metadata, etag = _get_object_or_raise(self._shelf, self._name)
        return SimpleNamespace(
            name=self._name, size=len(body), etag=f'"{etag}"', metadata=metadata
        )

    def stage_block(self, block_id, data):
        if not data:
            raise HttpError(400)
        self._shelf.stage(block_id, data)

    def commit_block_list(self, block_list, metadata, if_none_match=None):
        if if_none_match and self._shelf.get(self._name):
            raise HttpError(409)
        self._shelf.put_all(
            [(self._name, b"".join(map(self._shelf.staged, block_list)), metadata)]
        )


def get_store_path(folder: str, bucket_name: str) -> str:
    return os.path.join(folder, f"{bucket_name.encode().hex()}.sqlite")


def stand_in_bucket(
    folder: str,
    spark,
    endpoint: Endpoint,
    bucket_name: str,
    page_size: int = 1000,
    threads: int = 1,
) -> StoreBucket:
    """Return a bucket whose real storage client wraps a fake SDK client. Each shard holds about two pages."""
    path = get_store_path(folder, bucket_name)

    def connect():
        if endpoint.provider == "azure":
            return AzureClient(
                FakeContainerClient(FakeObjectStore(path), page_size),
                IF_NOT_MODIFIED,
                2 * page_size,
            )
        return S3Client(
            FakeS3Client(FakeObjectStore(path), page_size), bucket_name, 2 * page_size
        )

    return StoreBucket(
        spark,
        endpoint.location_of(bucket_name),
        connect,
        threads=threads,
        redact=endpoint.redact,
    )
