"""Client for Amazon S3 and S3-compatible storage grids. Requires `boto3` on the driver and all executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import closing, suppress
from itertools import count
from typing import Any, BinaryIO

from bucketframe.sources.bucket import BucketError, PartLimits
from bucketframe.sources.endpoints import Endpoint
from bucketframe.sources.key_ranges import list_or_split
from bucketframe.sources.store_client import (
    Entry,
    NoSuchKeyError,
    NoSuchUploadError,
    ObjectChangedError,
    StoreError,
    Shard,
    read_fully,
)

ENTRIES_PER_SHARD = 20_000
MAX_CONNECTIONS = 64
MAX_ATTEMPTS = 10

PART_LIMITS = PartLimits(min_part_bytes=5 * 2**20, max_parts=10_000)

# For streams of unknown length, the part size doubles every 1,000 parts to stay within PART_LIMITS.
FIRST_PART_BYTES = 8 * 2**20
PARTS_PER_DOUBLING = 1_000

# Storage grids have no regions, but request signing requires one.
GRID_REGION = "us-east-1"

NOT_FOUND = 404
PRECONDITION_FAILED = 412
RANGE_NOT_SATISFIABLE = 416


class S3Client:
    """`StoreClient` implementation for S3. `sdk` is a boto3 S3 client."""

    def __init__(
        self, sdk: Any, bucket_name: str, entries_per_shard: int = ENTRIES_PER_SHARD
    ):
        self._sdk = sdk
        self._bucket = bucket_name
        self._entries_per_shard = entries_per_shard

    @classmethod
    def connect(cls, endpoint: Endpoint, bucket_name: str) -> S3Client:
        """Create a client that retries server errors and backs off when throttled."""
        try:
            import boto3
            from botocore.config import Config
        except ImportError as error:
            raise BucketError(
                f"{endpoint.provider} buckets need the boto3 package"
            ) from error
        secret = endpoint.secret()
        sdk = boto3.session.Session().client(
            "s3",
            region_name=endpoint.cloud_region or GRID_REGION,
            endpoint_url=endpoint.endpoint_url or None,
            aws_access_key_id=secret and endpoint.account_name,
            aws_secret_access_key=secret,
            config=Config(
                retries={"mode": "adaptive", "max_attempts": MAX_ATTEMPTS},
                max_pool_connections=MAX_CONNECTIONS,
                s3={
                    "addressing_style": (
                        "path" if endpoint.provider == "grid" else "auto"
                    )
                },
            ),
        )
        return cls(sdk, bucket_name)

    def exists(self) -> bool:
        try:
            self._ask(self._sdk.head_bucket)
        except NoSuchKeyError:
            return False
        return True

    def stat(self, key: str) -> Entry:
        head = self._ask(self._sdk.head_object, Key=key)
        return Entry(key, head["ContentLength"], _object_version(head))

    def metadata(self, key: str) -> dict[str, str]:
        return self._ask(self._sdk.head_object, Key=key)["Metadata"]

    def list(self, shard: Shard) -> Iterator[Entry | Shard]:
        return list_or_split(shard, self._entries_from(shard), self._entries_per_shard)

    def _entries_from(self, shard: Shard) -> Iterator[Entry]:
        """Paginate from the start of the shard.

        Any number of consecutive pages may be empty, e.g. where a versioned bucket has only delete markers.
        """
        pagination_args = {"StartAfter": shard.after} if shard.after else {}
        while True:
            page = self._sdk.list_objects_v2(
                Bucket=self._bucket, Prefix=shard.prefix, **pagination_args
            )
            yield from (
                Entry(item["Key"], item["Size"], _object_version(item))
                for item in page.get("Contents", ())
            )
            if not page["IsTruncated"]:
                return
            pagination_args = {"ContinuationToken": page["NextContinuationToken"]}

    def open(self, key: str) -> tuple[BinaryIO, dict[str, str]]:
        response = self._ask(self._sdk.get_object, Key=key)
        return response["Body"], response["Metadata"]

    def read_range(
        self, key: str, version: str, first_byte: int, n_bytes: int
    ) -> bytes:
        response = self._ask(
            self._sdk.get_object,
            Key=key,
            Range=f"bytes={first_byte}-{first_byte + n_bytes - 1}",
        )
        with closing(response["Body"]) as body:
            if _object_version(response) != version:
                raise ObjectChangedError(key)
            return read_fully(body, n_bytes)

    def put(self, key: str, body: BinaryIO, metadata: dict[str, str]) -> None:
        self._sdk.upload_fileobj(
            body, self._bucket, key, ExtraArgs={"Metadata": metadata}
        )

    def create(self, key: str, body: BinaryIO, metadata: dict[str, str]) -> bool:
        part = read_fully(body, FIRST_PART_BYTES)
        if len(part) == FIRST_PART_BYTES:
            return self._create_in_parts(key, part, body, metadata)
        try:
            self._sdk.put_object(
                Bucket=self._bucket,
                Key=key,
                Body=part,
                Metadata=metadata,
                IfNoneMatch="*",
            )
        except self._sdk.exceptions.ClientError as error:
            if _http_status(error) != PRECONDITION_FAILED:
                raise
            return False
        return True

    def _create_in_parts(
        self, key: str, part: bytes, stream: BinaryIO, metadata: dict[str, str]
    ) -> bool:
        """Run a multipart upload manually, because the SDK's managed upload does not support conditional writes."""
        upload_id = self.begin_upload(key, metadata)
        etags = []
        try:
            for part_no in count(1):
                etags.append(self.put_part(key, upload_id, part_no, part))
                if not (
                    part := read_fully(
                        stream, FIRST_PART_BYTES << part_no // PARTS_PER_DOUBLING
                    )
                ):
                    return self.complete_upload(key, upload_id, etags, metadata)
        except Exception:
            self.abort_upload(key, upload_id)
            raise

    def begin_upload(self, key: str, metadata: dict[str, str]) -> str:
        return self._sdk.create_multipart_upload(
            Bucket=self._bucket, Key=key, Metadata=metadata
        )["UploadId"]

    def put_part(self, key: str, upload_id: str, part_no: int, body: bytes) -> str:
        params = {
            "Key": key,
            "UploadId": upload_id,
            "PartNumber": part_no,
            "Body": body,
        }
        return self._ask(self._sdk.upload_part, NoSuchUploadError, **params)["ETag"]

    def complete_upload(
        self,
        key: str,
        upload_id: str,
        receipts: Sequence[str],
        metadata: dict[str, str],
    ) -> bool:
        return self._complete(key, upload_id, receipts, IfNoneMatch="*")

    def replace_with_upload(
        self,
        key: str,
        upload_id: str,
        receipts: Sequence[str],
        metadata: dict[str, str],
    ) -> bool:
        return self._complete(key, upload_id, receipts)

    def _complete(
        self, key: str, upload_id: str, receipts: Sequence[str], **preconditions: str
    ) -> bool:
        parts = [
            {"PartNumber": part_no, "ETag": etag}
            for part_no, etag in enumerate(receipts, start=1)
        ]
        params = {
            "Key": key,
            "UploadId": upload_id,
            "MultipartUpload": {"Parts": parts},
            **preconditions,
        }
        try:
            self._ask(self._sdk.complete_multipart_upload, NoSuchUploadError, **params)
        except NoSuchUploadError:
            # An already completed upload also returns 404, but in that case the object exists.
            self._ask(self._sdk.head_object, NoSuchUploadError, Key=key)
            return False
        except self._sdk.exceptions.ClientError as error:
            if _http_status(error) != PRECONDITION_FAILED:
                raise
            self.abort_upload(key, upload_id)
            return False
        return True

    def abort_upload(self, key: str, upload_id: str) -> None:
        with suppress(NoSuchUploadError):
            self._ask(
                self._sdk.abort_multipart_upload,
                NoSuchUploadError,
                Key=key,
                UploadId=upload_id,
            )

    def delete(self, key: str, version: str | None) -> bool:
        params = {"Bucket": self._bucket, "Key": key}
        try:
            if version:
                # Check the version first: some stores ignore IfMatch on deletes, and it does not cover LastModified.
                head = self._sdk.head_object(**params)
                if _object_version(head) != version:
                    return False
                params["IfMatch"] = head["ETag"]
            self._sdk.delete_object(**params)
        except self._sdk.exceptions.ClientError as error:
            if _http_status(error) not in (NOT_FOUND, PRECONDITION_FAILED):
                raise
            return _http_status(error) == NOT_FOUND
        return True

    def delete_many(self, keys: Sequence[str]) -> set[str]:
        response = self._sdk.delete_objects(
            Bucket=self._bucket, Delete={"Objects": [{"Key": key} for key in keys]}
        )
        return {item["Key"] for item in response.get("Deleted", ())}.intersection(keys)

    def _ask(
        self,
        operation: Callable[..., Any],
        not_found_error: type[StoreError] = NoSuchKeyError,
        **params: Any,
    ) -> Any:
        try:
            return operation(Bucket=self._bucket, **params)
        except self._sdk.exceptions.ClientError as error:
            if error_class := {
                NOT_FOUND: not_found_error,
                RANGE_NOT_SATISFIABLE: ObjectChangedError,
            }.get(_http_status(error)):
                raise error_class(params.get("Key")) from error
            raise


def _object_version(item: dict[str, Any]) -> str:
    """Build a version string from the ETag and last-modified time.

    The ETag only reflects body changes, while the timestamp also reflects metadata changes. The timestamp
    is truncated to whole seconds to match the precision of HEAD responses.
    """
    return f"{item['ETag']} {int(item['LastModified'].timestamp())}"


def _http_status(error: Any) -> int:
    return error.response["ResponseMetadata"]["HTTPStatusCode"]
