"""Jobs that build manifests from listing responses, CSV files and change events."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, isnotnull

from bucketframe.operators import pages
from bucketframe.sources import paths
from bucketframe.sources.csv_manifests import export_manifest, import_manifest
from bucketframe.sources.manifest_table import ManifestTable
from bucketframe.sources.scratch import new_folder_path, save, save_with_metrics
from bucketframe.sources.tables import SCHEMAS, read_table

log = logging.getLogger(__name__)


def list_objects_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the raw listing responses of all providers into one manifest of full, decoded keys.

    Failed fetches, malformed payloads and invalid entries are quarantined with their error reason
    under `entries/quarantined=true` in the job's folder.
    """
    folder = new_folder_path(spark, "pages")
    entries = pages.parse_page_entries(read_table(spark, data_dir, "list_pages"))
    entries, metrics = save_with_metrics(
        entries.withColumn("quarantined", isnotnull("problem")),
        paths.join(folder, "entries"),
        "quarantined",
        n_quarantined=count("problem"),
    )
    log.info(
        "quarantined %d fetches and entries in %s", metrics["n_quarantined"], folder
    )
    return save(
        pages.manifest_from_entries(entries.where("NOT quarantined")),
        paths.join(folder, "manifest"),
    )


def listing_page_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each paginated listing is complete, and return its resume marker if not."""
    return pages.trace_page_chains(read_table(spark, data_dir, "list_pages"))


def manifest_export_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the listings through CSV files and validate the row count."""
    folder = new_folder_path(spark, "handover")
    csv_path = paths.join(folder, "csv")
    n_written = export_manifest(read_table(spark, data_dir, "listings"), csv_path)
    return import_manifest(
        spark, csv_path, SCHEMAS["listings"], paths.join(folder, "loaded"), n_written
    ).rows


def merge_events_into_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge change events into the saved listings to update them without relisting any bucket."""
    manifest = ManifestTable(spark, new_folder_path(spark, "manifest"))
    manifest.add_listings(read_table(spark, data_dir, "listings"))
    manifest.apply_events(read_table(spark, data_dir, "object_events"))
    return manifest.objects().select(
        "bucket_name", "object_key", "size_bytes", "content_md5", "modified_at"
    )
