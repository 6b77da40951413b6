"""Open buckets by address or from saved settings."""

from __future__ import annotations

from functools import partial
from urllib.parse import parse_qsl, quote, urlsplit

from pyspark.sql import SparkSession

from bucketframe.sources import azure, paths, s3
from bucketframe.sources.bucket import Bucket, BucketError
from bucketframe.sources.endpoints import Endpoint
from bucketframe.sources.folder import FolderClient
from bucketframe.sources.store_bucket import StoreBucket
from bucketframe.sources.table_bucket import TableBucket

# Maps the query parameters allowed in an address to `Endpoint` fields.
ADDRESS_SETTINGS = {
    "region": "cloud_region",
    "endpoint": "endpoint_url",
    "account": "account_name",
    "secret_env": "secret_env",
}


def open_bucket(spark: SparkSession, address: str) -> Bucket:
    """Open the bucket at `address`, which must have one of these forms:

    * `s3://NAME?region=REGION`
    * `grid://NAME?endpoint=URL`
    * `azure://CONTAINER?account=ACCOUNT`
    * `table:PATH`
    * `folder:PATH`

    The first three also accept `account=ACCOUNT&secret_env=VARIABLE`.
    """
    scheme, _, path = address.partition(":")
    if scheme.lower() == "table" and path:
        return TableBucket(spark, path)
    if scheme.lower() == "folder" and path:
        return open_folder_bucket(spark, path)
    url = urlsplit(address)
    settings = dict(parse_qsl(url.query))
    # Keep the address out of error messages in case it contains a secret.
    if not url.netloc or "@" in url.netloc or url.path.strip("/"):
        raise BucketError(
            "an address is CLOUD://BUCKET?SETTINGS, table:PATH or folder:PATH"
        )
    if not settings.keys() <= ADDRESS_SETTINGS.keys():
        raise BucketError(
            f"an address takes only these settings: {', '.join(ADDRESS_SETTINGS)}"
        )
    endpoint = Endpoint(
        url.scheme,
        **{ADDRESS_SETTINGS[name]: value for name, value in settings.items()},
    )
    return cloud_bucket(spark, endpoint, url.netloc)


def cloud_bucket(
    spark: SparkSession, endpoint: Endpoint, bucket_name: str
) -> StoreBucket:
    """Open an S3-compatible bucket or Azure container at the given endpoint."""
    endpoint.validate()
    is_azure = endpoint.provider == "azure"
    client_cls, limits = (
        (azure.AzureClient, azure.PART_LIMITS)
        if is_azure
        else (s3.S3Client, s3.PART_LIMITS)
    )
    connect = partial(client_cls.connect, endpoint, bucket_name)
    return StoreBucket(
        spark,
        endpoint.location_of(bucket_name),
        connect,
        part_limits=limits,
        redact=endpoint.redact,
    )


def open_folder_bucket(
    spark: SparkSession, path: str, create: bool = False
) -> StoreBucket:
    """Open a directory tree as a bucket. With `create`, create the root directory if it does not exist."""
    root = paths.qualify_path(spark, path)
    connect = partial(FolderClient, quote(root, safe=":/@"))
    if create:
        connect().create_root()
    return StoreBucket(
        spark, root, connect, threads=1, lists_by_prefix=False, can_delete=False
    )
