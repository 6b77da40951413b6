"""File utilities built on the Hadoop FileSystem API, so paths resolve the same way as in `spark.read`.

This library never deletes files or directories: every write goes to a new path.
"""

from __future__ import annotations

import json
import re
from string import punctuation
from typing import Any
from urllib.parse import quote

import pyarrow.fs
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def join(base_dir: str, *segments: str) -> str:
    """Join path segments onto a base directory."""
    return "/".join([base_dir.rstrip("/"), *segments])


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, with local symlinks resolved."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    qualified = filesystem.makeQualified(hadoop_path)
    if qualified.toUri().getScheme() == "file":
        return "file:" + filesystem.pathToFile(qualified).getCanonicalPath()
    return qualified.toString()


def overlap(path_a: str, path_b: str) -> bool:
    """Return whether two qualified paths are equal or one contains the other."""
    path_a = path_a.rstrip("/") + "/"
    path_b = path_b.rstrip("/") + "/"
    return path_a.startswith(path_b) or path_b.startswith(path_a)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at `path`."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether `path` exists and is a file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.isFile(hadoop_path)


def list_completed_writes(
    spark: SparkSession, base_dir: str, pattern: str = "*"
) -> list[str]:
    """List the subdirectories that match a glob pattern and have a `_SUCCESS` marker, relative to `base_dir`."""
    filesystem, marker_glob = _resolve_hadoop_path(
        spark, join(base_dir, pattern, SUCCESS_MARKER)
    )
    split_paths = (
        marker.getPath().toString().split("/")
        for marker in filesystem.globStatus(marker_glob) or []
    )
    return sorted(
        "/".join(segments[-2 - pattern.count("/") : -1]) for segments in split_paths
    )


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Create a `_SUCCESS` marker in a directory, as Spark does when it commits a write."""
    filesystem, marker = _resolve_hadoop_path(spark, join(directory, SUCCESS_MARKER))
    filesystem.create(marker, False).close()


def rename(spark: SparkSession, src_path: str, dst_path: str) -> None:
    """Move a newly written directory to its final path, which must not already exist."""
    (filesystem, src), (_, dst) = _resolve_hadoop_path(
        spark, src_path
    ), _resolve_hadoop_path(spark, dst_path)
    if not (filesystem.mkdirs(dst.getParent()) and filesystem.rename(src, dst)):
        raise OSError(f"{src_path} could not be renamed to {dst_path}")


def write_json(spark: SparkSession, path: str, document: dict[str, Any]) -> None:
    """Write a small JSON file. Fails if the file already exists."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.create(hadoop_path, False)
    try:
        stream.write(json.dumps(document, indent=2).encode())
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict[str, Any]:
    """Read and parse a small JSON file."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


def arrow_filesystem(uri: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a URI to a PyArrow file system and path, for tasks that run outside the JVM."""
    # Hadoop uses the s3a and s3n schemes for S3, and leaves non-ASCII characters in URIs unescaped.
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", uri), safe=punctuation)
    )


def _resolve_hadoop_path(spark: SparkSession, path: str) -> tuple[Any, Any]:
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
