"""Maintain a current manifest of every bucket using only change events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from bucketframe.sources import paths
from bucketframe.sources.manifest_table import ManifestTable
from bucketframe.streaming.runner import start_stream


class LiveManifest:
    """Applies each micro-batch to a `ManifestTable`, which handles out-of-order and duplicate events."""

    def __init__(self, spark: SparkSession, folder: str):
        self._folder = folder
        self._manifest = ManifestTable(spark, paths.join(folder, "manifest"))

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream of change events."""
        return start_stream(
            events, self._folder, self._manifest.apply_events, trigger_interval
        )

    def objects(self) -> DataFrame:
        """Return the objects that currently exist, each with the put event that wrote it."""
        return self._manifest.objects().selectExpr(
            "bucket_name",
            "object_key",
            "event_id",
            "size_bytes",
            "content_md5",
            "modified_at AS event_time",
        )
