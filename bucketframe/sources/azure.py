"""Azure Blob Storage client. Requires `azure-storage-blob` on the driver and all executors."""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any, BinaryIO

from bucketframe.sources.bucket import BucketError, PartLimits
from bucketframe.sources.endpoints import Endpoint
from bucketframe.sources.key_ranges import list_or_split
from bucketframe.sources.store_client import (
    Entry,
    NoSuchKeyError,
    ObjectChangedError,
    Shard,
)

ENTRIES_PER_SHARD = 20_000
PART_LIMITS = PartLimits(max_parts=50_000)
ACCEPTED = 202
NOT_FOUND = 404
ALREADY_EXISTS = 409
PRECONDITION_FAILED = 412


class AzureClient:
    """Object store client for an Azure Blob Storage container.

    `container` is the SDK's `ContainerClient`, and `if_not_modified` is `MatchConditions.IfNotModified`.
    """

    def __init__(
        self,
        container: Any,
        if_not_modified: Any,
        entries_per_shard: int = ENTRIES_PER_SHARD,
    ):
        self._container = container
        self._if_not_modified = if_not_modified
        self._entries_per_shard = entries_per_shard

    @classmethod
    def connect(cls, endpoint: Endpoint, bucket_name: str) -> AzureClient:
        """Create an HTTPS client that uses the account key if set, otherwise `DefaultAzureCredential`."""
        try:
            from azure.core import MatchConditions
            from azure.storage.blob import ContainerClient

            if secret := endpoint.secret():
                credential = {
                    "account_name": endpoint.account_name,
                    "account_key": secret,
                }
            else:
                from azure.identity import DefaultAzureCredential

                credential = DefaultAzureCredential()
        except ImportError as error:
            raise BucketError(
                f"azure buckets need the package that provides {error.name}"
            ) from error
        url = (
            endpoint.endpoint_url
            or f"https://{endpoint.account_name}.blob.core.windows.net"
        )
        return cls(
            ContainerClient(url, bucket_name, credential=credential),
            MatchConditions.IfNotModified,
        )

    def exists(self) -> bool:
        return self._container.exists()

    def stat(self, key: str) -> Entry:
        with _translate_read_errors(key):
            return _blob_to_entry(
                self._container.get_blob_client(key).get_blob_properties()
            )

    def metadata(self, key: str) -> dict[str, str]:
        with _translate_read_errors(key):
            return (
                self._container.get_blob_client(key).get_blob_properties().metadata
                or {}
            )

    def list(self, shard: Shard) -> Iterator[Entry | Shard]:
        list_kwargs = {"start_from": shard.after} if shard.after else {}
        blobs = self._container.list_blobs(name_starts_with=shard.prefix, **list_kwargs)
        return list_or_split(shard, map(_blob_to_entry, blobs), self._entries_per_shard)

    def open(self, key: str) -> tuple[BinaryIO, dict[str, str]]:
        with _translate_read_errors(key):
            download = self._container.download_blob(key, decompress=False)
        return _DownloadStream(download), download.properties.metadata or {}

    def read_range(
        self, key: str, version: str, first_byte: int, n_bytes: int
    ) -> bytes:
        range_kwargs = {
            "offset": first_byte,
            "length": n_bytes,
            "etag": version,
            "match_condition": self._if_not_modified,
        }
        with _translate_read_errors(key):
            return self._container.download_blob(
                key, decompress=False, **range_kwargs
            ).read()

    def put(self, key: str, body: BinaryIO, metadata: dict[str, str]) -> None:
        self._container.upload_blob(key, body, metadata=metadata, overwrite=True)

    def create(self, key: str, body: BinaryIO, metadata: dict[str, str]) -> bool:
        try:
            self._container.upload_blob(key, body, metadata=metadata, overwrite=False)
        except Exception as error:
            if _http_status(error) not in (ALREADY_EXISTS, PRECONDITION_FAILED):
                raise
            return False
        return True

    def begin_upload(self, key: str, metadata: dict[str, str]) -> str:
        """Generate an upload ID. Azure has no upload session, so it only prevents block ID collisions between writers."""
        return uuid.uuid4().hex

    def put_part(self, key: str, upload_id: str, part_no: int, body: bytes) -> str:
        """Stage a block and return its ID. Azure rejects empty blocks, so an empty part returns an empty ID."""
        block_id = f"{upload_id}{part_no:06d}" if body else ""
        if block_id:
            self._container.get_blob_client(key).stage_block(block_id, body)
        return block_id

    def complete_upload(
        self,
        key: str,
        upload_id: str,
        block_ids: Sequence[str],
        metadata: dict[str, str],
    ) -> bool:
        return self._commit(key, block_ids, metadata, if_none_match="*")

    def replace_with_upload(
        self,
        key: str,
        upload_id: str,
        block_ids: Sequence[str],
        metadata: dict[str, str],
    ) -> bool:
        return self._commit(key, block_ids, metadata)

    def _commit(
        self,
        key: str,
        block_ids: Sequence[str],
        metadata: dict[str, str],
        **preconditions: str,
    ) -> bool:
        staged_block_ids = [block_id for block_id in block_ids if block_id]
        try:
            self._container.get_blob_client(key).commit_block_list(
                staged_block_ids, metadata=metadata, **preconditions
            )
        except Exception as error:
            if _http_status(error) not in (ALREADY_EXISTS, PRECONDITION_FAILED):
                raise
            return False
        return True

    def abort_upload(self, key: str, upload_id: str) -> None:
        """No-op: Azure has no abort API and garbage-collects uncommitted blocks automatically."""

    def delete(self, key: str, version: str | None) -> bool:
        preconditions = (
            {"etag": version, "match_condition": self._if_not_modified}
            if version
            else {}
        )
        try:
            self._container.delete_blob(key, **preconditions)
        except Exception as error:
            if _http_status(error) not in (NOT_FOUND, PRECONDITION_FAILED):
                raise
            return _http_status(error) == NOT_FOUND
        return True

    def delete_many(self, keys: Sequence[str]) -> set[str]:
        responses = self._container.delete_blobs(*keys, raise_on_any_failure=False)
        return {
            key
            for key, response in zip(keys, responses)
            if response.status_code in (ACCEPTED, NOT_FOUND)
        }


class _DownloadStream:
    """Adapter that exposes an SDK download as a closable stream."""

    def __init__(self, download: Any):
        self.read = download.read

    def close(self) -> None:
        """No-op: a download holds no connection between reads."""


@contextmanager
def _translate_read_errors(key: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        if error_cls := {
            NOT_FOUND: NoSuchKeyError,
            PRECONDITION_FAILED: ObjectChangedError,
        }.get(_http_status(error)):
            raise error_cls(key) from error
        raise


def _blob_to_entry(blob: Any) -> Entry:
    """Convert a blob to an `Entry`, normalizing the ETag, which is quoted in blob properties but not in listings."""
    return Entry(blob.name, blob.size, blob.etag.strip('"'))


def _http_status(error: Exception) -> int | None:
    return getattr(error, "status_code", None)
