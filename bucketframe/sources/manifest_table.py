"""A persistent multi-bucket manifest, updated incrementally from change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from bucketframe.operators.listings import OBJECT_KEY_COLUMNS, max_row_per_key
from bucketframe.sources.batch_table import BatchTable

_SCHEMA = (
    "bucket_name string, object_key string, modified_at timestamp, event_id long, size_bytes long, "
    "content_md5 string, deleted boolean"
)


class ManifestTable:
    """Tracks the latest record for each key across listings and put and delete events.

    Deletes are stored as timestamped tombstones, so applying events is order-independent and idempotent:
    a late-arriving put never restores a deleted key, and duplicate events have no effect.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = BatchTable(spark, path, _SCHEMA)

    def add_listings(self, listings: DataFrame) -> None:
        """Append listing entries to the manifest."""
        entries = listings.select(
            *OBJECT_KEY_COLUMNS, "modified_at", "size_bytes", "content_md5"
        )
        event_defaults = {"event_id": lit(None).cast("long"), "deleted": lit(False)}
        self._table.append(entries.withColumns(event_defaults))

    def apply_events(self, events: DataFrame, batch_id: int | None = None) -> None:
        """Apply put events as upserts and delete events as tombstones. Other event types are ignored."""
        changes = events.where(col("event_type").isin("put", "delete")).select(
            *OBJECT_KEY_COLUMNS,
            col("event_time").alias("modified_at"),
            "event_id",
            "size_bytes",
            "content_md5",
            (col("event_type") == "delete").alias("deleted"),
        )
        self._table.append(_latest_per_key(changes), batch_id)

    def objects(self) -> DataFrame:
        """Return the objects that currently exist, each with the `event_id` of its latest put, if any."""
        return (
            _latest_per_key(self._table.rows().drop("batch"))
            .where("NOT deleted")
            .drop("deleted")
        )


def _latest_per_key(df: DataFrame) -> DataFrame:
    """Return the latest record per key. Listing entries have a null `event_id`, so events win timestamp ties."""
    return max_row_per_key(
        df, OBJECT_KEY_COLUMNS, ["modified_at", "event_id", "size_bytes", "content_md5"]
    )
