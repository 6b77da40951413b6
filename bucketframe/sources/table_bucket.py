"""A Parquet-backed bucket with one row per object, suited to the many small objects of a staging area.

The bucket starts either empty or as a copy-on-write clone of an objects table. Puts and deletes are
appended as batches under the bucket's folder, and the latest row per key wins. An entry's version is
its row location, so jobs can shuffle locations while bodies move between files without a shuffle.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    broadcast,
    coalesce,
    col,
    count,
    current_timestamp,
    isnull,
    lit,
    max_by,
    md5,
    rank,
    struct,
    substring_index,
    when,
)

from bucketframe.functions.objects import body_digest, body_length, metadata_digest
from bucketframe.functions.styles import DEFAULT_STYLE
from bucketframe.operators.keyspace import filter_scope
from bucketframe.operators.parts import PartLayout, concat_part_bodies
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import (
    CHANGED_SINCE_LISTING,
    CONFLICT,
    KEY_CONFLICT,
    NO_SUCH_KEY,
    OK,
    TOO_LARGE,
    Bucket,
    BucketError,
    FingerprintFn,
    prepare_put,
    with_status,
)
from bucketframe.sources.places import (
    BODY_WRITE_OPTIONS,
    ROW_LOCATION_TYPE,
    row_location,
    fetch_rows_by_location,
)
from bucketframe.sources.scratch import (
    materialize,
    materialize_with_metrics,
    new_folder_path,
    no_rows,
)
from bucketframe.sources.tables import OBJECTS_SCHEMA

DESCRIPTOR_FILE = "bucket.json"

# A body must fit in a single binary column value.
MAX_BODY_BYTES = 2**31 - 2**20

MAX_KEY_BYTES_BROADCAST = 64 * 2**20

# A row with `error_text` records a rejected put. It is kept for the ledger and is not an object.
# A tombstone with `hides` set sorts just after the version it deletes, so any later put still wins.
_CHANGES_SCHEMA = (
    f"{OBJECTS_SCHEMA}, deleted boolean, hides {ROW_LOCATION_TYPE}, error_text string"
)
_PARTS_SCHEMA = "object_key string, upload_id string, part_no int, first_byte long, body binary, error_text string"
_FINGERPRINTS_SCHEMA = (
    "object_key string, body_digest binary, body_md5 string, user_metadata map<string,string>, error_text string, "
    f"deleted boolean, version {ROW_LOCATION_TYPE}, hides {ROW_LOCATION_TYPE}"
)


class TableBucket(Bucket):
    """A Parquet-backed bucket at a given path. A plain Parquet objects table opens as a read-only bucket."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = paths.qualify_path(spark, path)
        descriptor_path = paths.join(self._path, DESCRIPTOR_FILE)
        self._writable = paths.exists(spark, descriptor_path)
        settings = (
            paths.read_json(spark, descriptor_path)
            if self._writable
            else {"base": self._path}
        )
        self._base = settings.get("base")
        self.lists_true_sizes = not self._base
        size_limit = settings.get("max_object_bytes")
        self._max_object_bytes = MAX_BODY_BYTES if size_limit is None else size_limit
        self._changes, self._snapshots, self._parts = (
            BatchTable(
                spark, paths.join(self._path, name), schema, options=BODY_WRITE_OPTIONS
            )
            for name, schema in (
                ("changes", _CHANGES_SCHEMA),
                ("snapshots", OBJECTS_SCHEMA),
                ("parts", _PARTS_SCHEMA),
            )
        )

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        base: str | None = None,
        max_object_bytes: int | None = None,
    ) -> TableBucket:
        """Create a new bucket.

        `base` is a Parquet objects table with unique keys that provides the initial contents. It is
        read in place and never modified. Puts with bodies larger than `max_object_bytes` are rejected.
        """
        if paths.exists(spark, path):
            raise BucketError(f"{path} already exists")
        if base and not paths.exists(spark, base):
            raise BucketError(f"there is no table at {base}")
        settings = {
            "base": base and paths.qualify_path(spark, base),
            "max_object_bytes": max_object_bytes,
        }
        paths.write_json(spark, paths.join(path, DESCRIPTOR_FILE), settings)
        return cls(spark, path)

    @property
    def location(self) -> str:
        return self._path

    def check(self, write: bool = False, delete: bool = False) -> None:
        if not paths.exists(self.spark, self._path):
            raise BucketError(f"there is no bucket at {self._path}")
        if (write or delete) and not self._writable:
            raise BucketError(
                f"{self._path} is a plain table; create a bucket with it as the base to change it"
            )

    def list(
        self, style: str | None = DEFAULT_STYLE, tasks: int | None = None
    ) -> DataFrame:
        return filter_scope(self.scan("size_bytes", "version"), style)

    def scan(self, *columns: Column | str) -> DataFrame:
        return _current_objects(*self._layers(), *columns)

    def locate(self, keys: DataFrame) -> DataFrame:
        return keys.select("object_key").join(self.holding(keys), "object_key", "left")

    def holding(self, keys: DataFrame, tasks: int | None = None) -> DataFrame:
        return self._scan_keys(keys, "size_bytes", "version")

    def fingerprints(
        self,
        keys: DataFrame,
        key_bytes: int,
        tasks: int | None = None,
        with_version: bool = False,
    ) -> DataFrame:
        """Compute fingerprints, broadcasting small key sets and looking up row locations first for large ones."""
        columns = (
            [*_fingerprint_columns(), "version"]
            if with_version
            else _fingerprint_columns()
        )
        if key_bytes <= MAX_KEY_BYTES_BROADCAST:
            matched = self._scan_keys(broadcast(keys.select("object_key")), *columns)
            return matched.withColumn("error_text", lit(None).cast("string"))
        entries = materialize(self.holding(keys), "held-keys")
        return self._objects_at(entries).select("object_key", *columns, "error_text")

    def watch(self, keys: DataFrame, key_bytes: int) -> FingerprintFn:
        """Return a function that looks up current fingerprints in an incrementally updated cache.

        Stored rows are immutable, so the table is scanned once and each later batch is read once.
        """
        snapshot_batch = self._snapshots.last_batch()
        seen_writes = self._changes.writes()
        cache = BatchTable(
            self.spark,
            new_folder_path(self.spark, "fingerprints"),
            _FINGERPRINTS_SCHEMA,
        )
        cache.append(
            self.fingerprints(keys, key_bytes, with_version=True).withColumn(
                "deleted", lit(False)
            )
        )

        def get_fingerprints(
            lookup_keys: DataFrame, lookup_key_bytes: int, tasks: int
        ) -> DataFrame:
            # Bypass the cache after a compaction, since batches may have expired before they were read.
            if self._snapshots.last_batch() != snapshot_batch:
                return self.fingerprints(lookup_keys, lookup_key_bytes, tasks)
            if new_writes := self._changes.writes() - seen_writes:
                changes = self._changes.rows_in(new_writes).where("error_text IS NULL")
                changes = changes.withColumn("version", row_location("batch"))
                cache.append(
                    changes.select(
                        "object_key",
                        *_fingerprint_columns(),
                        "deleted",
                        "version",
                        "hides",
                    )
                )
                seen_writes.update(new_writes)
            lookup_keys = lookup_keys.select("object_key")
            if lookup_key_bytes <= MAX_KEY_BYTES_BROADCAST:
                lookup_keys = broadcast(lookup_keys)
            return _current_fingerprints(
                cache.rows().join(lookup_keys, "object_key", "left_semi"),
                snapshot_batch or 0,
            )

        return get_fingerprints

    def describe(self, entries: DataFrame, tasks: int) -> DataFrame:
        objects = self._objects_at(entries).withColumn("size_bytes", body_length())
        return objects.select(
            "object_key", "size_bytes", "version", "user_metadata", "error_text"
        )

    def read(self, entries: DataFrame, tasks: int) -> DataFrame:
        """Read the entries' objects. Parallelism follows the input file splits, so `tasks` is ignored."""
        return self._objects_at(entries).drop("version")

    def read_parts(self, parts: DataFrame, layout: PartLayout, tasks: int) -> DataFrame:
        """Read object parts. Rows can only be read whole, so bodies are split on read and then repartitioned."""
        objects = fetch_rows_by_location(self._all_rows(), parts).found
        part_bodies = layout.cut_bodies(objects.select("object_key", "body")).select(
            "object_key", "part_no", "body"
        )
        requested_parts, part_bodies = (
            df.repartition(tasks, "object_key", "part_no")
            for df in (parts, part_bodies)
        )
        joined = requested_parts.join(
            part_bodies.hint("merge"), ["object_key", "part_no"], "left"
        )
        return joined.withColumn("error_text", when(isnull("body"), NO_SUCH_KEY))

    def put(self, objects: DataFrame) -> DataFrame:
        error = coalesce("error_text", self._refusal(body_length()))
        changes = prepare_put(objects).select(
            "object_key",
            body_length().alias("size_bytes"),
            when(error.isNull(), col("body")).alias("body"),
            when(error.isNull(), col("user_metadata")).alias("user_metadata"),
            current_timestamp().alias("modified_at"),
            lit(False).alias("deleted"),
            error.alias("error_text"),
        )
        return with_status(
            self._changes.append(changes).select(
                "object_key", "size_bytes", "error_text"
            )
        )

    def copy_from(
        self, origin: Bucket, entries: DataFrame, tasks: int, only_new: bool = False
    ) -> DataFrame:
        """Copy the entries' objects from `origin`.

        `only_new` checks for existing keys just before the copy. A concurrent put wins if it finishes later.
        """
        if only_new:
            return self._create(entries, lambda selected: origin.read(selected, tasks))
        return self.put(origin.read(entries, tasks))

    def begin_uploads(self, objects: DataFrame, tasks: int) -> DataFrame:
        upload_columns = {
            "upload_id": lit(uuid.uuid4().hex),
            "error_text": self._refusal(col("size_bytes")),
        }
        return with_status(
            objects.withColumns(upload_columns).select("object_key", *upload_columns)
        )

    def put_parts(self, parts: DataFrame, layout: PartLayout) -> DataFrame:
        stored = self._parts.append(parts)
        part_columns = {
            "size_bytes": body_length(),
            "part_md5": md5("body"),
            "receipt": col("batch").cast("string"),
        }
        return with_status(stored.withColumns(part_columns).drop("body", "batch"))

    def complete_uploads(
        self, uploads: DataFrame, tasks: int, only_new: bool = True
    ) -> DataFrame:
        def assemble_objects(selected: DataFrame) -> DataFrame:
            (first_batch,) = selected.agg(
                F.min(array_min(col("parts.receipt").cast("array<long>")))
            ).first()
            join_keys = ["object_key", "upload_id"]
            parts = (
                self._parts.rows(since=first_batch)
                .where("error_text IS NULL")
                .join(selected, join_keys, "left_semi")
            )
            bodies = parts.groupBy(*join_keys).agg(concat_part_bodies().alias("body"))
            objects = selected.drop("parts").join(
                bodies.hint("merge"), join_keys, "left"
            )
            return objects.withColumn(
                "body", when(body_length() == col("size_bytes"), col("body"))
            )

        return (
            self._create(uploads, assemble_objects)
            if only_new
            else self.put(assemble_objects(uploads))
        )

    def abort_uploads(self, uploads: DataFrame, tasks: int) -> DataFrame:
        """Report the uploads as aborted. Their parts stay in storage, where only `complete_uploads` reads them."""
        return uploads.select("object_key", lit(OK).alias("status"))

    def delete(
        self, entries: DataFrame, tasks: int, if_unchanged: bool = False
    ) -> DataFrame:
        tombstones = entries.select(
            "object_key",
            current_timestamp().alias("modified_at"),
            lit(True).alias("deleted"),
            (
                col("version") if if_unchanged else lit(None).cast(ROW_LOCATION_TYPE)
            ).alias("hides"),
        )
        stored = self._changes.append(tombstones)
        still_exists = lit(False)
        if if_unchanged:
            stored = stored.join(
                _latest_non_deleted(self._layers()[1], lit(True).alias("survived")),
                "object_key",
                "left",
            )
            still_exists = col("survived")
        return stored.select(
            "object_key",
            when(still_exists, CONFLICT).otherwise(OK).alias("status"),
            "size_bytes",
            when(still_exists, CHANGED_SINCE_LISTING).alias("error_text"),
        )

    def compact(self) -> None:
        """Rewrite the current objects as a single snapshot. Concurrent writes to the bucket are not allowed.

        The base and the earlier batches are no longer read afterwards, and may be expired.
        """
        self.check(write=True)
        objects = self._objects_at(self.list(style=None)).withColumn(
            "modified_at", current_timestamp()
        )
        self._snapshots.append(objects, self._changes.last_batch() or 0)

    def _layers(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the rows of the base or latest snapshot, and the later puts and deletes (None if there are none)."""
        snapshot_batch = self._snapshots.last_batch()
        if snapshot_batch is not None:
            base = (
                self._snapshots.rows(since=snapshot_batch)
                .withColumn("version", row_location("batch"))
                .drop("batch")
            )
        elif self._base:
            base = (
                self.spark.read.schema(OBJECTS_SCHEMA)
                .parquet(self._base)
                .withColumn("version", row_location())
            )
        else:
            base = no_rows(self.spark, f"{OBJECTS_SCHEMA}, version {ROW_LOCATION_TYPE}")
        columns = "object_key", "size_bytes", "body", "user_metadata", "modified_at"
        base = base.select(*columns, lit(False).alias("deleted"), "version")
        if self._changes.last_batch() in (None, snapshot_batch):
            return base, None
        changes = self._changes.rows(since=(snapshot_batch or 0) + 1).where(
            "error_text IS NULL"
        )
        return base, changes.select(
            *columns, "deleted", row_location("batch").alias("version"), "hides"
        )

    def _scan_keys(self, keys: DataFrame, *columns: Column | str) -> DataFrame:
        filtered_layers = (
            None if df is None else df.join(keys, "object_key", "left_semi")
            for df in self._layers()
        )
        return _current_objects(*filtered_layers, *columns)

    def _all_rows(self) -> DataFrame:
        base, changes = self._layers()
        return base if changes is None else base.unionByName(changes.drop("hides"))

    def _objects_at(self, entries: DataFrame) -> DataFrame:
        found, missing = fetch_rows_by_location(self._all_rows(), entries)
        found = found.select(
            "object_key", "size_bytes", "body", "user_metadata", "version"
        )
        missing = missing.select("object_key", lit(NO_SUCH_KEY).alias("error_text"))
        return found.unionByName(missing, allowMissingColumns=True)

    def _refusal(self, size: Column) -> Column:
        return when(
            size > self._max_object_bytes, f"{TOO_LARGE} {self._max_object_bytes} bytes"
        )

    def _create(
        self, entries: DataFrame, load_objects: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Put the entries' objects if their keys are absent.

        An identical existing object is assumed to come from an earlier attempt and counts as a success.
        """
        _, changes = self._layers()
        if changes is None:
            return self.put(load_objects(entries))
        existing = _latest_non_deleted(
            changes.join(entries.select("object_key"), "object_key", "left_semi"),
            "version",
        )
        existing, metrics = materialize_with_metrics(
            existing, "taken-keys", n=count("*")
        )
        if not metrics["n"]:
            return self.put(load_objects(entries))

        new_entries, matched_entries = (
            entries.join(existing, "object_key", how)
            for how in ("left_anti", "left_semi")
        )
        digests = struct(
            body_digest().alias("body"), metadata_digest().alias("metadata")
        )
        incoming_digests = load_objects(matched_entries).select(
            "object_key", body_length().alias("size_bytes"), digests.alias("ours")
        )
        existing_digests = self._objects_at(existing).select(
            "object_key", digests.alias("theirs")
        )
        is_identical = col("ours") == col("theirs")
        matched_results = incoming_digests.join(existing_digests, "object_key").select(
            "object_key",
            when(is_identical, OK).otherwise(CONFLICT).alias("status"),
            when(is_identical, col("size_bytes")).alias("size_bytes"),
            when(~is_identical, KEY_CONFLICT).alias("error_text"),
        )
        return self.put(load_objects(new_entries)).unionByName(matched_results)


def _fingerprint_columns() -> list[Column | str]:
    return [
        body_digest().alias("body_digest"),
        md5("body").alias("body_md5"),
        "user_metadata",
    ]


def _current_fingerprints(fingerprints: DataFrame, base_batch: int) -> DataFrame:
    """Return the current fingerprint per key.

    Like `_current_objects`, but with base and change rows in one table. Base rows tie and sort before all changes.
    """
    location = when(col("version.batch") > base_batch, coalesce("hides", "version"))
    sort_key = struct(
        location["batch"],
        substring_index(location["file"], "/", -1),
        location["row"],
        "deleted",
    )
    # Break ties by batch: a write that finishes during the initial scan can appear in two fingerprint batches.
    ranked = fingerprints.withColumn(
        "rank",
        rank().over(Window.partitionBy("object_key").orderBy(sort_key.desc(), "batch")),
    )
    return ranked.where("rank = 1 AND NOT deleted").drop(
        "deleted", "version", "hides", "batch", "rank"
    )


def _current_objects(
    base: DataFrame, changes: DataFrame | None, *columns: Column | str
) -> DataFrame:
    """Return the key and the given columns of every current object. Only the changes are aggregated."""
    objects = base.select("object_key", *columns)
    if changes is None:
        return objects
    return objects.join(
        changes.select("object_key"), "object_key", "left_anti"
    ).unionByName(_latest_non_deleted(changes, *columns))


def _latest_non_deleted(changes: DataFrame, *columns: Column | str) -> DataFrame:
    # Sort by file name rather than full path, so the order is stable if the bucket is moved.
    location = coalesce("hides", "version")
    sort_key = struct(
        location["batch"],
        substring_index(location["file"], "/", -1),
        location["row"],
        "deleted",
    ).alias("age")
    # Project the requested columns before picking the latest row per key, to avoid shuffling bodies needlessly.
    projected = changes.select(
        "object_key", sort_key, struct("deleted", *columns).alias("row")
    )
    latest = projected.groupBy("object_key").agg(max_by("row", "age").alias("row"))
    return latest.select("object_key", "row.*").where("NOT deleted").drop("deleted")
