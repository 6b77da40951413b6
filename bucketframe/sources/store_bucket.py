"""`Bucket` implementation for stores accessed through per-object requests, such as S3, Azure or a directory tree.

Spark distributes shards and keys across tasks. Each task opens one client and runs several requests
concurrently, since requests are I/O-bound. Every request is safe to repeat, so failed tasks can
be retried.
"""

from __future__ import annotations

import hashlib
import io
import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import closing, suppress
from functools import partial, reduce
from itertools import chain, count, islice
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    desc,
    equal_null,
    isnull,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
)

from bucketframe.functions.objects import metadata_digest
from bucketframe.functions.styles import DEFAULT_STYLE, key_prefix
from bucketframe.operators.keyspace import (
    filter_by_first_char,
    filter_scope,
    prefix_table,
)
from bucketframe.operators.parts import PartLayout
from bucketframe.sources.bucket import (
    CHANGED_SINCE_LISTING,
    CONFLICT,
    FAILED,
    KEY_CONFLICT,
    NO_SUCH_KEY,
    NOT_REPLACED,
    OK,
    OUTCOME_SCHEMA,
    READ_SCHEMA,
    Bucket,
    BucketError,
    ListingPass,
    PartLimits,
    prepare_put,
)
from bucketframe.sources.requests import (
    RequestFn,
    Row,
    run_requests_on_executors,
    capture_errors,
)
from bucketframe.sources.scratch import (
    conform_to_schema,
    materialize_with_metrics,
    no_rows,
)
from bucketframe.sources.store_client import (
    CHUNK_BYTES,
    KEYS_PER_DELETE,
    Entry,
    NoSuchKeyError,
    Shard,
    StoreClient,
    digest_stream,
    read_fully,
)

log = logging.getLogger(__name__)

MAX_PREFETCHED_ENTRIES = 25_000

# Each task uses only as many threads as it needs to keep this many bytes of part data in flight.
PART_BYTES_IN_FLIGHT = 64 * 2**20

_LISTED_SCHEMA = "object_key string, size_bytes long, version string, prefix string, after string, until string"
_ENTRY_SCHEMA = "object_key string, size_bytes long, version string"
_DIGEST_SCHEMA = "object_key string, body_digest binary, user_metadata map<string,string>, error_text string"
_PART_SCHEMA = f"{OUTCOME_SCHEMA}, upload_id string, part_no int, first_byte long, part_md5 string, receipt string"


class StoreBucket(Bucket):
    """A bucket accessed through a `StoreClient`.

    `connect` is the client factory. It is serialized to the executors, so it must not capture secrets.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        connect: Callable[[], StoreClient],
        *,
        threads: int = 16,
        lists_by_prefix: bool = True,
        can_delete: bool = True,
        part_limits: PartLimits = PartLimits(),
        redact: Callable[[str], str] = str,
    ):
        self.spark = spark
        self._location = location
        self._connect = connect
        self._threads = threads
        self._lists_by_prefix = lists_by_prefix
        self.part_limits = part_limits
        self._can_delete = can_delete
        self._redact = redact

    @property
    def location(self) -> str:
        return self._location

    def check(self, write: bool = False, delete: bool = False) -> None:
        if delete and not self._can_delete:
            raise BucketError(f"objects cannot be deleted from {self._location}")
        if not self._connect().exists():
            raise BucketError(f"there is no bucket at {self._location}")

    def list(
        self, style: str | None = DEFAULT_STYLE, tasks: int | None = None
    ) -> DataFrame:
        return reduce(
            DataFrame.union,
            (
                listing_pass.entries
                for listing_pass in self.list_in_passes(style, tasks, [""])
            ),
        )

    def list_in_passes(
        self, style: str | None, tasks: int | None, waves: Sequence[str]
    ) -> Iterator[ListingPass]:
        """List prefixes in parallel, deferring oversized shards and keys listed without a size to the next pass.

        Each pass is materialized, so every page is requested only once regardless of how the listing is used.
        """

        def list_or_stat(client: StoreClient, row: Row) -> Iterable[Row]:
            if row["prefix"] is None:
                return _stat_if_exists(client, row)
            items = (
                item._asdict()
                for item in client.list(Shard(*map(row.get, Shard._fields)))
            )
            # Prefetch on the worker thread. The remainder of an unsplittable shard is streamed.
            return chain(list(islice(items, MAX_PREFETCHED_ENTRIES)), items)

        tasks = tasks or self.spark.sparkContext.defaultParallelism
        waves = waves if style and self._lists_by_prefix else ["".join(waves)]
        pending_df = no_rows(self.spark, _LISTED_SCHEMA)
        for pass_no in count(1):
            if pass_no <= len(waves):
                pending_df = pending_df.union(
                    self._first_shards(style, waves[pass_no - 1])
                )
            listed_df = self._request(
                pending_df.repartition(tasks, *pending_df.columns),
                _LISTED_SCHEMA,
                list_or_stat,
            )
            metric_exprs = {
                "n_keys": F.count("size_bytes"),
                "n_open": count_if(isnull("size_bytes")),
            }
            listed_df, metrics = materialize_with_metrics(
                listed_df, "listing", **metric_exprs
            )
            log.info(
                "%s: pass %d, %d keys, %d shards and names open",
                self._location,
                pass_no,
                *map(metrics.get, metric_exprs),
            )

            entries = filter_scope(listed_df.where("object_key IS NOT NULL"), style)
            pending_df = listed_df.where("prefix IS NOT NULL").union(
                entries.where("size_bytes IS NULL")
            )
            pending_prefixes = pending_df.select(
                key_prefix(coalesce("prefix", "object_key")).alias("key_prefix")
            )
            entries = entries.where("size_bytes IS NOT NULL").select(*Entry._fields)
            yield ListingPass(entries, "".join(waves[:pass_no]), pending_prefixes)
            if pass_no >= len(waves) and not metrics["n_open"]:
                return

    def _first_shards(self, style: str | None, first_chars: str) -> DataFrame:
        if style and self._lists_by_prefix:
            prefixes = filter_by_first_char(
                prefix_table(self.spark, style).selectExpr("key_prefix AS object_key"),
                first_chars,
            )
        else:
            prefixes = self.spark.range(1).select(lit(""))
        return conform_to_schema(prefixes.toDF("prefix"), _LISTED_SCHEMA)

    def locate(self, keys: DataFrame) -> DataFrame:
        null_columns = {
            "size_bytes": lit(None).cast("long"),
            "version": lit(None).cast("string"),
        }
        return keys.select("object_key").withColumns(null_columns)

    def measure(self, keys: DataFrame) -> DataFrame:
        """Look up each key's size and version. A failed lookup leaves them null; the error resurfaces on read."""

        def stat_object(client: StoreClient, row: Row) -> Row:
            return client.stat(row["object_key"])._asdict()

        repartitioned_df = _repartition_by_hash(
            keys, self.spark.sparkContext.defaultParallelism
        )
        return self._per_object(
            repartitioned_df, f"{_ENTRY_SCHEMA}, error_text string", stat_object
        ).drop("error_text")

    def holding(self, keys: DataFrame, tasks: int) -> DataFrame:
        return self._request(
            _repartition_by_hash(keys, tasks), _ENTRY_SCHEMA, _stat_if_exists
        )

    def fingerprints(self, keys: DataFrame, key_bytes: int, tasks: int) -> DataFrame:
        def fingerprint_object(client: StoreClient, entry: Row) -> Row:
            (stream, metadata), md5 = client.open(entry["object_key"]), hashlib.md5(
                usedforsecurity=False
            )
            with closing(stream):
                digest = digest_stream(stream, md5.update)
            return {
                "body_digest": digest,
                "body_md5": md5.hexdigest(),
                "user_metadata": metadata,
            }

        fingerprints_df = self._per_object(
            _repartition_by_hash(keys, tasks),
            f"{_DIGEST_SCHEMA}, body_md5 string",
            fingerprint_object,
        )
        return fingerprints_df.where(~equal_null("error_text", lit(NO_SUCH_KEY)))

    def describe(self, entries: DataFrame, tasks: int) -> DataFrame:
        def describe_object(client: StoreClient, entry: Row) -> Row:
            current_entry = client.stat(entry["object_key"])
            metadata = client.metadata(entry["object_key"])
            return current_entry._asdict() | {"user_metadata": metadata}

        schema = f"{_ENTRY_SCHEMA}, user_metadata map<string,string>, error_text string"
        return self._per_object(
            _repartition_by_hash(entries, tasks), schema, describe_object
        )

    def read(self, entries: DataFrame, tasks: int) -> DataFrame:
        """Read objects. Worker threads prefetch only the first chunk, so a task holds one large body at a time."""

        def fetch_first_chunk(client: StoreClient, entry: Row) -> Row:
            stream, metadata = client.open(entry["object_key"])
            return {
                "stream": stream,
                "head": stream.read(CHUNK_BYTES),
                "user_metadata": metadata,
            }

        def fetch_remainder(client: StoreClient, prefetched: Row) -> Row:
            if "error_text" in prefetched:
                return prefetched
            with closing(prefetched["stream"]) as stream:
                body = prefetched["head"] + stream.read()
            return {
                "size_bytes": len(body),
                "body": body,
                "user_metadata": prefetched["user_metadata"],
            }

        start_read, finish_read = (
            capture_errors(step, self._redact)
            for step in (fetch_first_chunk, fetch_remainder)
        )

        def read_object(client: StoreClient, entry: Row) -> Iterable[Row]:
            return chain.from_iterable(
                map(partial(finish_read, client), start_read(client, entry))
            )

        return self._request(
            _repartition_by_hash(entries, tasks), READ_SCHEMA, read_object
        )

    def read_parts(self, parts: DataFrame, layout: PartLayout, tasks: int) -> DataFrame:
        def read_part(client: StoreClient, part: Row) -> Row:
            range_args = (
                part[name]
                for name in ("object_key", "version", "first_byte", "size_bytes")
            )
            body = client.read_range(*range_args) if part["size_bytes"] else b""
            if len(body) != part["size_bytes"]:
                raise EOFError(f"{len(body)} of {part['size_bytes']} bytes arrived")
            return {"body": body}

        request_fn = capture_errors(read_part, self._redact, keep=parts.columns)
        schema = f"{parts.schema.toDDL()}, body binary, error_text string"
        repartitioned_df = parts.repartition(tasks, "object_key", "part_no")
        return run_requests_on_executors(
            repartitioned_df,
            schema,
            self._connect,
            request_fn,
            self._threads_for(layout),
        )

    def digests(self, entries: DataFrame, tasks: int) -> DataFrame:
        def digest_object(client: StoreClient, entry: Row) -> Row:
            stream, metadata = client.open(entry["object_key"])
            with closing(stream):
                return {"body_digest": digest_stream(stream), "user_metadata": metadata}

        digests_df = self._per_object(
            _repartition_by_hash(entries, tasks), _DIGEST_SCHEMA, digest_object
        )
        return digests_df.select(
            "object_key",
            "body_digest",
            metadata_digest().alias("metadata_digest"),
            "error_text",
        )

    def put(self, objects: DataFrame, only_new: bool = False) -> DataFrame:
        def put_object(client: StoreClient, row: Row) -> Row:
            if row["error_text"]:
                return {"status": FAILED, "error_text": row["error_text"]}
            return _store(
                client,
                row["object_key"],
                lambda: (io.BytesIO(row["body"]), _get_user_metadata(row)),
                only_new,
            )

        return self._per_object(prepare_put(objects), OUTCOME_SCHEMA, put_object)

    def copy_from(
        self, source: Bucket, entries: DataFrame, tasks: int, only_new: bool = False
    ) -> DataFrame:
        """Copy objects from `source`. Between two `StoreBucket`s, bodies are streamed to keep memory use low."""
        if not isinstance(source, StoreBucket):
            return self.put(source.read(entries, tasks).coalesce(tasks), only_new)

        def copy_object(clients: tuple[StoreClient, StoreClient], entry: Row) -> Row:
            source_client, dest_client = clients
            return _store(
                dest_client,
                entry["object_key"],
                partial(source_client.open, entry["object_key"]),
                only_new,
            )

        connect_source = source._connect
        connect_dest = self._connect
        redact_source = source._redact
        redact_dest = self._redact
        return run_requests_on_executors(
            _repartition_by_size(entries, tasks),
            OUTCOME_SCHEMA,
            lambda: (connect_source(), connect_dest()),
            capture_errors(copy_object, lambda text: redact_dest(redact_source(text))),
            max(self._threads, source._threads),
        )

    def begin_uploads(self, objects: DataFrame, tasks: int) -> DataFrame:
        def begin_upload(client: StoreClient, row: Row) -> Row:
            return {
                "status": OK,
                "upload_id": client.begin_upload(
                    row["object_key"], _get_user_metadata(row)
                ),
            }

        return self._per_object(
            _repartition_by_hash(objects, tasks, "user_metadata"),
            f"{OUTCOME_SCHEMA}, upload_id string",
            begin_upload,
        )

    def put_parts(self, parts: DataFrame, layout: PartLayout) -> DataFrame:
        def put_part(client: StoreClient, part: Row) -> Row:
            if part["error_text"]:
                return {"status": FAILED, "error_text": part["error_text"]}
            body = part["body"]
            receipt = client.put_part(
                part["object_key"], part["upload_id"], part["part_no"], body
            )
            return {
                "status": OK,
                "size_bytes": len(body),
                "part_md5": _md5(body),
                "receipt": receipt,
            }

        id_columns = ["object_key", "upload_id", "part_no", "first_byte"]
        request_fn = capture_errors(put_part, self._redact, id_columns)
        input_df = parts.select(*id_columns, "body", "error_text")
        return run_requests_on_executors(
            input_df, _PART_SCHEMA, self._connect, request_fn, self._threads_for(layout)
        )

    def complete_uploads(
        self, uploads: DataFrame, tasks: int, only_new: bool = True
    ) -> DataFrame:
        def complete_upload(client: StoreClient, upload: Row) -> Row:
            receipts = [part["receipt"] for part in upload["parts"]]
            complete_fn = (
                client.complete_upload if only_new else client.replace_with_upload
            )
            stored = complete_fn(
                upload["object_key"],
                upload["upload_id"],
                receipts,
                _get_user_metadata(upload),
            )
            if stored or _is_upload_completed(client, upload):
                return {"status": OK, "size_bytes": upload["size_bytes"]}
            if only_new:
                return {"status": CONFLICT, "error_text": KEY_CONFLICT}
            return {"status": FAILED, "error_text": NOT_REPLACED}

        repartitioned_df = _repartition_by_hash(
            uploads, tasks, "upload_id", "size_bytes", "user_metadata", "parts"
        )
        return self._per_object(repartitioned_df, OUTCOME_SCHEMA, complete_upload)

    def abort_uploads(self, uploads: DataFrame, tasks: int) -> DataFrame:
        def abort_upload(client: StoreClient, upload: Row) -> Row:
            client.abort_upload(upload["object_key"], upload["upload_id"])
            return {"status": OK}

        return self._per_object(
            _repartition_by_hash(uploads, tasks, "upload_id"),
            OUTCOME_SCHEMA,
            abort_upload,
        )

    def delete(
        self, entries: DataFrame, tasks: int, if_unchanged: bool = False
    ) -> DataFrame:
        def delete_object(client: StoreClient, entry: Row) -> Row:
            if client.delete(entry["object_key"], entry.get("version")):
                return {"status": OK}
            return {"status": CONFLICT, "error_text": CHANGED_SINCE_LISTING}

        delete_one = capture_errors(delete_object, self._redact)
        if if_unchanged:
            return self._request(
                _repartition_by_hash(entries, tasks, "version"),
                OUTCOME_SCHEMA,
                delete_one,
            )

        def delete_batch(client: StoreClient, batch: Sequence[Row]) -> list[Row]:
            """Bulk delete a batch, then retry any remaining keys individually so each reports its own error."""
            deleted_keys = set()
            with suppress(Exception):
                deleted_keys = client.delete_many(
                    [entry["object_key"] for entry in batch]
                )
            retry_results = (
                delete_one(client, entry)
                for entry in batch
                if entry["object_key"] not in deleted_keys
            )
            return [{"object_key": key, "status": OK} for key in deleted_keys] + list(
                chain.from_iterable(retry_results)
            )

        keys = _repartition_by_hash(entries, tasks)
        return run_requests_on_executors(
            keys,
            OUTCOME_SCHEMA,
            self._connect,
            delete_batch,
            self._threads,
            KEYS_PER_DELETE,
        )

    def _per_object(
        self, df: DataFrame, schema: str, request_fn: Callable[[StoreClient, Row], Row]
    ) -> DataFrame:
        return self._request(df, schema, capture_errors(request_fn, self._redact))

    def _request(self, df: DataFrame, schema: str, request_fn: RequestFn) -> DataFrame:
        return run_requests_on_executors(
            df, schema, self._connect, request_fn, self._threads
        )

    def _threads_for(self, layout: PartLayout) -> int:
        return max(1, min(self._threads, PART_BYTES_IN_FLIGHT // layout.part_bytes))


class _CountingStream:
    """Stream wrapper that counts the bytes read."""

    def __init__(self, stream: BinaryIO):
        self._stream, self.n_bytes = stream, 0

    def read(self, size: int | None = -1) -> bytes:
        chunk = (
            self._stream.read() if size is None or size < 0 else self._stream.read(size)
        )
        self.n_bytes += len(chunk)
        return chunk


def _store(
    client: StoreClient,
    key: str,
    open_source: Callable[[], tuple[BinaryIO, dict]],
    only_new: bool,
) -> Row:
    """Stream an object to the store and return an outcome row, including the object's size on success."""
    stream, metadata = open_source()
    with closing(stream):
        body = _CountingStream(stream)
        if not only_new:
            client.put(key, body, metadata)
        if not only_new or client.create(key, body, metadata):
            return {"status": OK, "size_bytes": body.n_bytes}
    # The key already exists, but an earlier attempt of this task may have written it, so compare the objects.
    source_fingerprint = _digest_object(*open_source())
    if source_fingerprint == _digest_object(*client.open(key)):
        return {"status": OK, "size_bytes": source_fingerprint[0]}
    return {"status": CONFLICT, "error_text": KEY_CONFLICT}


def _digest_object(
    stream: BinaryIO, metadata: dict[str, str]
) -> tuple[int, bytes, dict[str, str]]:
    """Return an object's size, body digest and normalized metadata."""
    with closing(stream):
        body = _CountingStream(stream)
        digest = digest_stream(body)
    return body.n_bytes, digest, _normalize_metadata_case(metadata)


def _is_upload_completed(client: StoreClient, upload: Row) -> bool:
    """Check whether the stored object matches the upload's parts and metadata, e.g. after an earlier task attempt."""
    stream, metadata = client.open(upload["object_key"])
    with closing(stream):
        parts_match = all(
            _md5(read_fully(stream, part["size_bytes"])) == part["part_md5"]
            for part in upload["parts"]
        )
        return (
            parts_match
            and not stream.read(1)
            and _normalize_metadata_case(metadata)
            == _normalize_metadata_case(_get_user_metadata(upload))
        )


def _stat_if_exists(client: StoreClient, row: Row) -> list[Row]:
    try:
        return [client.stat(row["object_key"])._asdict()]
    except NoSuchKeyError:
        return []


def _get_user_metadata(row: Row) -> dict[str, str]:
    return {name: value or "" for name, value in row["user_metadata"] or ()}


def _normalize_metadata_case(metadata: dict[str, str]) -> dict[str, str]:
    """Lowercase metadata keys, because some stores do not preserve their case."""
    return {name.lower(): value for name, value in metadata.items()}


def _md5(data: bytes) -> str:
    return hashlib.md5(data, usedforsecurity=False).hexdigest()


def _repartition_by_size(entries: DataFrame, tasks: int) -> DataFrame:
    """Distribute keys round-robin by descending size, so the largest objects start first and in different tasks."""
    largest_first = [desc("size_bytes"), "object_key"]
    sorted_df = _repartition_by_hash(entries, tasks, "size_bytes").sortWithinPartitions(
        *largest_first
    )
    target_partition = pmod(
        monotonically_increasing_id() + spark_partition_id(), lit(tasks)
    ).cast("int")
    return (
        sorted_df.withColumn("turn", target_partition)
        .repartitionById(tasks, "turn")
        .sortWithinPartitions(*largest_first)
    )


def _repartition_by_hash(entries: DataFrame, tasks: int, *columns: str) -> DataFrame:
    """Hash-partition by object key explicitly, because Spark sizes partitions by data volume, not request latency."""
    return entries.select("object_key", *columns).repartition(tasks, "object_key")
