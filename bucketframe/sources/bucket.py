"""The storage-agnostic bucket interface used by jobs.

The interface works with four kinds of DataFrame:

* entries: `object_key`, `size_bytes` and `version`, which is opaque to callers;
* objects: `object_key`, `size_bytes`, `body`, `user_metadata`, and `error_text` if a read failed;
* parts: byte ranges of entries or uploads, as produced by `PartLayout.cut`;
* outcomes: `object_key`, `status`, `size_bytes` and `error_text`, one row per modified object or part.

Evaluating outcomes can modify the bucket as a side effect, so they must be evaluated exactly once. The jobs
in `bucketframe.plans` ensure this by writing them to a ledger; prefer those jobs to calling these methods.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    expr,
    isnull,
    raise_error,
    sha2,
    sort_array,
    struct,
    when,
)

from bucketframe.functions.objects import body_digest, metadata_digest
from bucketframe.functions.styles import DEFAULT_STYLE
from bucketframe.operators.keyspace import filter_by_first_char
from bucketframe.operators.parts import MAX_PARTS, PartLayout
from bucketframe.sources.scratch import conform_to_schema, materialize, no_rows

STATUSES = OK, FAILED, PLANNED, CONFLICT = "ok", "failed", "planned", "conflict"
NO_SUCH_KEY = "no such key"
NO_BODY = "the object has no body"
CHANGED_SINCE_LISTING = "changed since it was listed"
KEY_CONFLICT = "another object arrived under this key"
NO_SUCH_UPLOAD = "the upload has expired"
NOT_REPLACED = "the upload could not replace the object under this key"
TOO_LARGE = "the bucket takes no object over"

# Message prefixes of permanent errors. All other errors are treated as transient.
NON_RETRYABLE_ERRORS = (
    NO_SUCH_KEY,
    NO_BODY,
    CHANGED_SINCE_LISTING,
    NO_SUCH_UPLOAD,
    NOT_REPLACED,
    TOO_LARGE,
    "FileExistsError",
    "PermissionError",
    "ValueError",
)

OUTCOME_SCHEMA = "object_key string, status string, size_bytes long, error_text string"
READ_SCHEMA = "object_key string, size_bytes long, body binary, user_metadata map<string,string>, error_text string"

FingerprintFn = Callable[[DataFrame, int, int], DataFrame]


class BucketError(ValueError):
    """Raised when a bucket is missing, misconfigured or does not support the requested operation."""


class PartLimits(NamedTuple):
    """A store's multipart upload limits. The last part may be smaller than `min_part_bytes`."""

    min_part_bytes: int = 1
    max_parts: int = MAX_PARTS


class ListingPass(NamedTuple):
    """The result of one pass of an incremental listing.

    `begun` holds the leading key characters for which listing has started so far. `open_prefixes` has
    one `key_prefix` row for each unit of work under those characters that is deferred to a later pass.
    """

    entries: DataFrame
    begun: str
    open_prefixes: DataFrame


class Bucket(ABC):
    """A collection of objects identified by unique keys."""

    spark: SparkSession

    part_limits = PartLimits()

    # Whether listed sizes always equal the body length, so that a size mismatch implies different content.
    lists_true_sizes = True

    @property
    @abstractmethod
    def location(self) -> str:
        """The bucket's canonical location. Never contains credentials."""

    @abstractmethod
    def check(self, write: bool = False, delete: bool = False) -> None:
        """Raise `BucketError` unless the bucket exists and permits the requested operations."""

    @abstractmethod
    def list(
        self, style: str | None = DEFAULT_STYLE, tasks: int | None = None
    ) -> DataFrame:
        """List the entries covered by `style` without reading object bodies."""

    def list_in_passes(
        self, style: str | None, tasks: int | None, waves: Sequence[str]
    ) -> Iterator[ListingPass]:
        """List entries incrementally. Each wave gives the leading key characters that the next pass starts on."""
        entries = self.list(style, tasks)
        empty_prefixes = no_rows(self.spark, "key_prefix string")
        for pass_no, first_chars in enumerate(waves, start=1):
            yield ListingPass(
                filter_by_first_char(entries, first_chars),
                "".join(waves[:pass_no]),
                empty_prefixes,
            )

    @abstractmethod
    def locate(self, keys: DataFrame) -> DataFrame:
        """Return entries for distinct keys that did not come from a listing and may not exist."""

    def measure(self, keys: DataFrame) -> DataFrame:
        """Like `locate`, but include object sizes, even if that takes one request per object."""
        return self.locate(keys)

    @abstractmethod
    def holding(self, keys: DataFrame, tasks: int) -> DataFrame:
        """Look up distinct keys and return entries for those that exist. Faster than listing for a few keys."""

    @abstractmethod
    def fingerprints(self, keys: DataFrame, key_bytes: int, tasks: int) -> DataFrame:
        """Return `body_digest`, `body_md5` and `user_metadata`, or `error_text`, for each key that exists.

        `keys` must be distinct, and `key_bytes` is their in-memory size.
        """

    def watch(self, keys: DataFrame, key_bytes: int) -> FingerprintFn:
        """Return a `fingerprints` function for repeated lookups on subsets of these distinct keys.

        Results are never stale. Buckets that do not support point lookups do their setup here.
        """
        return self.fingerprints

    @abstractmethod
    def describe(self, entries: DataFrame, tasks: int) -> DataFrame:
        """Return the entries with their actual body `size_bytes`, plus `user_metadata` or `error_text`."""

    @abstractmethod
    def read(self, entries: DataFrame, tasks: int) -> DataFrame:
        """Read the objects for the given entries. Missing or unreadable objects have `error_text` and no body."""

    @abstractmethod
    def read_parts(self, parts: DataFrame, layout: PartLayout, tasks: int) -> DataFrame:
        """Read parts of entries from `describe` in parallel, returning a `body` or `error_text` for each.

        Reads are pinned to the entry's version, so parts from different versions are never mixed.
        """

    @abstractmethod
    def put(self, objects: DataFrame) -> DataFrame:
        """Write each object's body and metadata atomically, overwriting any existing object."""

    @abstractmethod
    def delete(
        self, entries: DataFrame, tasks: int, if_unchanged: bool = False
    ) -> DataFrame:
        """Delete objects. Deleting a missing object counts as a success.

        With `if_unchanged`, an object that was overwritten since it was listed is kept and reported
        as a conflict. Otherwise only the entries' keys are required.
        """

    @abstractmethod
    def copy_from(
        self, origin: Bucket, entries: DataFrame, tasks: int, only_new: bool = False
    ) -> DataFrame:
        """Copy the objects for the given entries from `origin` into this bucket.

        `only_new` means the keys did not exist when this bucket was listed. An object created under
        one of them since then is kept and reported as a conflict.
        """

    @abstractmethod
    def begin_uploads(self, objects: DataFrame, tasks: int) -> DataFrame:
        """Start a multipart upload for each row of `object_key`, `size_bytes` and `user_metadata`.

        The outcomes include the `upload_id`. No object is visible yet.
        """

    @abstractmethod
    def put_parts(self, parts: DataFrame, layout: PartLayout) -> DataFrame:
        """Upload parts independently. The outcomes include each stored part's `part_md5` and `receipt`."""

    @abstractmethod
    def complete_uploads(
        self, uploads: DataFrame, tasks: int, only_new: bool = True
    ) -> DataFrame:
        """Complete multipart uploads from the ordered part outcomes in `parts`. See `copy_from` for `only_new`."""

    @abstractmethod
    def abort_uploads(self, uploads: DataFrame, tasks: int) -> DataFrame:
        """Abort the multipart uploads identified by `object_key` and `upload_id`. No objects are modified."""

    def layout_for(self, part_bytes: int) -> PartLayout:
        """Return the multipart upload layout for this bucket. Raises `BucketError` if `part_bytes` is too small."""
        if part_bytes < self.part_limits.min_part_bytes:
            raise BucketError(
                f"{self.location} takes no parts under {self.part_limits.min_part_bytes} bytes"
            )
        return PartLayout(part_bytes, self.part_limits.max_parts)

    def digests(self, entries: DataFrame, tasks: int) -> DataFrame:
        """Return `object_key`, `body_digest`, `metadata_digest` and `error_text` for each entry's object."""
        return self.read(entries, tasks).select(
            "object_key",
            body_digest().alias("body_digest"),
            metadata_digest().alias("metadata_digest"),
            "error_text",
        )

    def digests_by(
        self, layout: PartLayout | None, entries: DataFrame, tasks: int
    ) -> DataFrame:
        """Like `digests`, but with a layout, read parts in parallel and hash their concatenated digests."""
        if layout is None:
            return self.digests(entries, tasks)
        objects = materialize(self.describe(entries, tasks), "described")
        readable_df = objects.where("error_text IS NULL").select(
            "object_key", "size_bytes", "version"
        )
        parts = self.read_parts(layout.cut(readable_df), layout, tasks)
        ordered = sort_array(
            collect_list(struct("part_no", sha2("body", 256).alias("digest")))
        )
        object_digests = parts.groupBy("object_key").agg(
            body_digest(array_join(ordered["digest"], "")).alias("digest"),
            F.min("error_text").alias("part_error"),
        )
        error = coalesce("error_text", "part_error")
        return objects.join(object_digests, "object_key", "left").select(
            "object_key",
            when(error.isNull(), col("digest")).alias("body_digest"),
            metadata_digest().alias("metadata_digest"),
            error.alias("error_text"),
        )

    def scan(self, *columns: Column | str) -> DataFrame:
        """Select `object_key` and the given expressions from every object, evaluated in the task that reads it.

        Objects deleted during the scan are skipped. Unreadable objects raise an error.
        """
        objects = self.read(
            self.list(style=None), self.spark.sparkContext.defaultParallelism
        )
        error = col("error_text")
        raise_read_error = raise_error(concat_ws(": ", "object_key", error))
        exists = (
            when(error.isNull(), True)
            .when(error == NO_SUCH_KEY, False)
            .otherwise(raise_read_error)
        )
        return objects.where(exists).select("object_key", *columns)


def prepare_put(objects: DataFrame) -> DataFrame:
    """Conform objects to `READ_SCHEMA`. Metadata is optional, and a null body sets that row's `error_text`."""
    conformed_df = conform_to_schema(objects, READ_SCHEMA)
    return conformed_df.withColumn(
        "error_text", coalesce("error_text", when(isnull("body"), NO_BODY))
    )


def with_status(outcomes: DataFrame) -> DataFrame:
    """Add a `status` column: `FAILED` if `error_text` is set, otherwise `OK`."""
    return outcomes.withColumn(
        "status", when(isnull("error_text"), OK).otherwise(FAILED)
    )


def is_retryable_failure() -> Column:
    """Return a predicate that matches outcomes that failed with a retryable error."""
    return expr(
        f"status = '{FAILED}' AND NOT ifnull(error_text, '') RLIKE '^({'|'.join(NON_RETRYABLE_ERRORS)})'"
    )
