"""Store client for a directory tree shared by all executors, with one file per key.

Spark's file source is unsuitable here because it skips empty files and names that start with `_` or
`.`. User metadata and staged files live in a sidecar directory next to the root, outside the key space.
Files are never deleted or overwritten, so a folder supports writes, exports and copies, but not deletes.
"""

from __future__ import annotations

import hashlib
import io
import json
import os
import shutil
import uuid
from collections.abc import Iterable, Iterator, Sequence
from typing import BinaryIO

from pyarrow.fs import FileInfo, FileSelector, FileType, LocalFileSystem

from bucketframe.sources import paths
from bucketframe.sources.store_client import (
    CHUNK_BYTES,
    Entry,
    NoSuchKeyError,
    ObjectChangedError,
    Shard,
    digest_stream,
)

SIDECAR_SUFFIX = ".sidecar"
ENTRIES_PER_SHARD = 10_000


class FolderClient:
    """A file system store client. `root` is a local path or a URI on a file system that supports renames."""

    def __init__(self, root: str, entries_per_shard: int = ENTRIES_PER_SHARD):
        self._files, self._root = paths.arrow_filesystem(root)
        self._sidecar = self._root + SIDECAR_SUFFIX
        self._staging = f"{self._sidecar}/staging/{uuid.uuid4().hex}"
        self._entries_per_shard = entries_per_shard

    def create_root(self) -> None:
        """Create the root directory if it does not exist."""
        self._files.create_dir(self._root)

    def exists(self) -> bool:
        return self._files.get_file_info(self._root).type == FileType.Directory

    def list(self, shard: Shard) -> Iterator[Entry | Shard]:
        """List the shard recursively. Past `entries_per_shard`, yield the unvisited directories as new shards."""
        pending_dirs, n_seen = [shard], 0
        while pending_dirs and n_seen < self._entries_per_shard:
            for item in self._children(pending_dirs.pop().prefix):
                n_seen += 1
                if isinstance(item, Shard) and n_seen < self._entries_per_shard:
                    pending_dirs.append(item)
                else:
                    yield item
        yield from pending_dirs

    def _children(self, prefix: str) -> Iterator[Entry | Shard]:
        """Yield a directory's files as entries and its subdirectories as shards.

        On locally mounted file systems, names are streamed without sizes to avoid one stat call per file.
        Other file systems return sizes as part of the listing.
        """
        if isinstance(self._files, LocalFileSystem):
            with os.scandir(f"{self._root}/{prefix}") as children:
                for child in children:
                    if child.is_dir():
                        yield Shard(f"{prefix}{child.name}/")
                    elif child.is_file():
                        yield Entry(prefix + child.name)
            return
        for info in self._files.get_file_info(FileSelector(f"{self._root}/{prefix}")):
            if info.type == FileType.Directory:
                yield Shard(f"{prefix}{info.base_name}/")
            elif info.is_file:
                yield _file_info_to_entry(prefix + info.base_name, info)

    def stat(self, key: str) -> Entry:
        if (
            not _is_valid_path(key)
            or not (info := self._files.get_file_info(self._path_of(key))).is_file
        ):
            raise NoSuchKeyError(key)
        return _file_info_to_entry(key, info)

    def metadata(self, key: str) -> dict[str, str]:
        try:
            with self._files.open_input_file(self._metadata_path(key)) as source:
                return json.loads(source.read())
        except FileNotFoundError:
            return {}

    def open(self, key: str) -> tuple[BinaryIO, dict[str, str]]:
        self.stat(key)
        return self._files.open_input_file(self._path_of(key)), self.metadata(key)

    def read_range(
        self, key: str, version: str, first_byte: int, n_bytes: int
    ) -> bytes:
        self.stat(key)
        with self._files.open_input_file(self._path_of(key)) as source:
            body = source.read_at(n_bytes, first_byte)
        if self.stat(key).version != version:
            raise ObjectChangedError(key)
        return body

    def put(self, key: str, body: BinaryIO, metadata: dict[str, str]) -> None:
        if self.create(key, body, metadata):
            return
        # Accept an identical existing file so that task retries are idempotent.
        existing_body, existing_metadata = self.open(key)
        with existing_body:
            if (digest_stream(existing_body), existing_metadata) != (
                digest_stream(body),
                metadata,
            ):
                raise FileExistsError(
                    "the folder holds a different file under this key"
                )

    def create(self, key: str, body: BinaryIO, metadata: dict[str, str]) -> bool:
        return self._create(key, [body], metadata)

    def begin_upload(self, key: str, metadata: dict[str, str]) -> str:
        self._path_of(key)
        return uuid.uuid4().hex

    def put_part(self, key: str, upload_id: str, part_no: int, body: bytes) -> str:
        receipt = f"{part_no}-{uuid.uuid4().hex}"
        self._write([io.BytesIO(body)], self._part_path(upload_id, receipt))
        return receipt

    def complete_upload(
        self,
        key: str,
        upload_id: str,
        receipts: Sequence[str],
        metadata: dict[str, str],
    ) -> bool:
        """Copy the parts into the final file, since files cannot be concatenated in place."""

        def open_parts() -> Iterator[BinaryIO]:
            for receipt in receipts:
                with self._files.open_input_file(
                    self._part_path(upload_id, receipt)
                ) as part:
                    yield part

        return self._create(key, open_parts(), metadata)

    def replace_with_upload(
        self,
        key: str,
        upload_id: str,
        receipts: Sequence[str],
        metadata: dict[str, str],
    ) -> bool:
        """Delegate to `complete_upload`, since existing files are never overwritten."""
        return self.complete_upload(key, upload_id, receipts, metadata)

    def abort_upload(self, key: str, upload_id: str) -> None:
        """Do nothing. Files are never deleted, so the staged parts remain outside the key space."""

    def delete(self, key: str, version: str | None) -> bool:
        raise PermissionError("files are never removed from a folder")

    def delete_many(self, keys: Sequence[str]) -> set[str]:
        return set()

    def _create(
        self, key: str, streams: Iterable[BinaryIO], metadata: dict[str, str]
    ) -> bool:
        path = self._path_of(key)
        if self._files.get_file_info(path).is_file:
            return False
        staging_path = f"{self._staging}/{uuid.uuid4().hex}"
        metadata_path = self._metadata_path(key)
        self._write(streams, staging_path)
        if metadata or self._files.get_file_info(metadata_path).is_file:
            self._write([io.BytesIO(json.dumps(metadata).encode())], metadata_path)
        self._files.create_dir(path.rpartition("/")[0])
        self._files.move(staging_path, path)
        return True

    def _part_path(self, upload_id: str, receipt: str) -> str:
        return f"{self._sidecar}/staging/{upload_id}/{receipt}"

    def _path_of(self, key: str) -> str:
        if not _is_valid_path(key):
            raise ValueError("the key cannot be a path below the root")
        return f"{self._root}/{key}"

    def _metadata_path(self, key: str) -> str:
        key_hash = hashlib.sha256(key.encode()).hexdigest()
        return f"{self._sidecar}/metadata/{key_hash[:2]}/{key_hash}.json"

    def _write(self, streams: Iterable[BinaryIO], path: str) -> None:
        self._files.create_dir(path.rpartition("/")[0])
        with self._files.open_output_stream(path, compression=None) as sink:
            for stream in streams:
                shutil.copyfileobj(stream, sink, CHUNK_BYTES)


def _file_info_to_entry(key: str, info: FileInfo) -> Entry:
    return Entry(key, info.size, f"{info.mtime_ns}-{info.size}")


def _is_valid_path(key: str) -> bool:
    return "\0" not in key and {"", ".", ".."}.isdisjoint(key.split("/"))
