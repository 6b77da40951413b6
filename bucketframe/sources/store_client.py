"""The client interface that each storage provider implements for `StoreBucket`."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from typing import BinaryIO, NamedTuple, Protocol

from bucketframe.sources.bucket import (
    CHANGED_SINCE_LISTING,
    NO_SUCH_KEY,
    NO_SUCH_UPLOAD,
)

CHUNK_BYTES = 2**20
KEYS_PER_DELETE = 256


class Entry(NamedTuple):
    """A listed object. `version` changes whenever the object is overwritten.

    A listing may return only the key, in which case other tasks fetch the size and version.
    """

    object_key: str
    size_bytes: int | None = None
    version: str | None = None


class Shard(NamedTuple):
    """A key range: keys that start with `prefix`, from `after` (exclusive) to `until` (inclusive)."""

    prefix: str
    after: str | None = None
    until: str | None = None


class StoreError(Exception):
    """Base class for errors that are recorded in the ledger with a provider-independent `error_text`."""

    error_text: str


class NoSuchKeyError(StoreError):
    """No object exists with the given key."""

    error_text = NO_SUCH_KEY


class ObjectChangedError(StoreError):
    """The object no longer matches the requested version."""

    error_text = CHANGED_SINCE_LISTING


class NoSuchUploadError(StoreError):
    """The multipart upload no longer exists in the store."""

    error_text = NO_SUCH_UPLOAD


class StoreClient(Protocol):
    """A connection to a single bucket. Implementations must be thread-safe."""

    def exists(self) -> bool:
        """Return whether the bucket exists."""

    def list(self, shard: Shard) -> Iterator[Entry | Shard]:
        """Yield a shard's entries. Ranges too large for one task are yielded as smaller shards."""

    def stat(self, key: str) -> Entry:
        """Return an object's entry, including its size and version. Raises `NoSuchKeyError`."""

    def metadata(self, key: str) -> dict[str, str]:
        """Return an object's user metadata."""

    def open(self, key: str) -> tuple[BinaryIO, dict[str, str]]:
        """Return an object's body stream and user metadata. Raises `NoSuchKeyError`."""

    def read_range(
        self, key: str, version: str, first_byte: int, n_bytes: int
    ) -> bytes:
        """Read a non-empty byte range of an object. Raises `ObjectChangedError` on a version mismatch."""

    def put(self, key: str, body: BinaryIO, metadata: dict[str, str]) -> None:
        """Write an object atomically, so its key only becomes visible with the complete body and metadata."""

    def create(self, key: str, body: BinaryIO, metadata: dict[str, str]) -> bool:
        """Like `put`, but only if the key does not exist. Return whether the object was written."""

    def begin_upload(self, key: str, metadata: dict[str, str]) -> str:
        """Start a multipart upload and return its ID. Any client of the bucket can add parts to it."""

    def put_part(self, key: str, upload_id: str, part_no: int, body: bytes) -> str:
        """Upload a part and return its receipt (e.g. an ETag). It is not visible until the upload completes."""

    def complete_upload(
        self,
        key: str,
        upload_id: str,
        receipts: Sequence[str],
        metadata: dict[str, str],
    ) -> bool:
        """Like `create`, but assemble the object from the parts identified by `receipts`."""

    def replace_with_upload(
        self,
        key: str,
        upload_id: str,
        receipts: Sequence[str],
        metadata: dict[str, str],
    ) -> bool:
        """Like `complete_upload`, but overwrite any existing object. Return whether the object was written."""

    def abort_upload(self, key: str, upload_id: str) -> None:
        """Abort a multipart upload so the store can discard its parts. Does nothing if it no longer exists."""

    def delete(self, key: str, version: str | None) -> bool:
        """Delete an object, unless `version` is given and does not match. Return whether the key is now absent."""

    def delete_many(self, keys: Sequence[str]) -> set[str]:
        """Delete up to `KEYS_PER_DELETE` objects in one request and return the keys confirmed to be absent."""


def digest_stream(stream: BinaryIO, *callbacks: Callable[[bytes], None]) -> bytes:
    """Return the SHA-256 of a stream's remaining bytes. Each chunk is also passed to `callbacks`, e.g. other hashes."""
    digest = hashlib.sha256()
    while chunk := stream.read(CHUNK_BYTES):
        for update in (digest.update, *callbacks):
            update(chunk)
    return digest.digest()


def read_fully(stream: BinaryIO, size: int) -> bytes:
    """Read `size` bytes or until EOF, looping because a single read may return fewer bytes."""
    chunks = []
    while size and (chunk := stream.read(size)):
        chunks.append(chunk)
        size -= len(chunk)
    return b"".join(chunks)
