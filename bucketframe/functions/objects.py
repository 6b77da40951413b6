"""Column expressions for compact digests and summaries of an object's body and user metadata.

Jobs compare and report these values instead of the full objects, so bodies are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat_ws,
    create_map,
    length,
    lit,
    map_entries,
    md5,
    sha2,
    sort_array,
    to_json,
    transform,
    transform_values,
    unhex,
)


def body_length(body: Column | str = "body") -> Column:
    """Return the body length in bytes, which may differ from the size reported by the object store."""
    return length(body).cast("long")


def body_digest(body: Column | str = "body") -> Column:
    """Return the SHA-256 of a body. MD5 is unsafe here: matching digests allow deletes, and collisions are easy."""
    return unhex(sha2(body, 256))


def normalize_metadata(metadata: Column | str = "user_metadata") -> Column:
    """Replace a null metadata map with an empty map, and null values with empty strings."""
    non_null_metadata = coalesce(metadata, create_map().cast("map<string,string>"))
    return transform_values(
        non_null_metadata, lambda _, value: coalesce(value, lit(""))
    )


def sorted_metadata_entries(metadata: Column | str = "user_metadata") -> Column:
    """Return the metadata entries sorted by key. Unlike maps, the resulting arrays can be compared."""
    return sort_array(map_entries(normalize_metadata(metadata)))


def metadata_digest(metadata: Column | str = "user_metadata") -> Column:
    """Return a digest for testing metadata equality, independent of entry order."""
    return body_digest(to_json(sorted_metadata_entries(metadata)))


def format_metadata(metadata: Column | str = "user_metadata") -> Column:
    """Format metadata for display as semicolon-separated `key=value` pairs, sorted by key."""
    pairs = transform(
        sorted_metadata_entries(metadata),
        lambda entry: concat_ws("=", entry.key, entry.value),
    )
    return array_join(pairs, ";")


def object_summary_columns() -> list[Column]:
    """Return the `n_bytes`, `body_md5` and `meta` columns that identify an object in a report."""
    return [
        body_length().alias("n_bytes"),
        md5("body").alias("body_md5"),
        format_metadata().alias("meta"),
    ]
