"""Manifests that are hash-partitioned and sorted by key on write, so they can be compared without a shuffle.

Manifests are stored as Spark bucketed tables. Table buckets are called shards here to avoid confusion with
object storage buckets. Spark keeps the bucketing spec in its catalog; it is also saved next to the data
files so that any session can open a manifest by path.
"""

from __future__ import annotations

import uuid
from math import ceil, log2

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from bucketframe.sources import paths

ENTRIES_PER_SHARD = 2_000_000

_DESCRIPTOR_FILE = "manifest.json"


def choose_shard_count(spark: SparkSession, n_entries: int) -> int:
    """Return a power-of-two shard count that uses every core and keeps each shard (one comparison task) small."""
    return 2 ** ceil(
        log2(max(spark.sparkContext.defaultParallelism, n_entries / ENTRIES_PER_SHARD))
    )


def save_bucketed_manifest(entries: DataFrame, path: str, n_shards: int) -> DataFrame:
    """Write entries to a new path, one sorted file per shard, and reopen them with `open_bucketed_manifest`.

    Manifests that will be compared must use the same `n_shards`. Identical entries are deduplicated and
    counted in `n_entries`, so a heavily duplicated entry does not skew its shard.
    """
    spark = entries.sparkSession
    table = f"manifest_{uuid.uuid4().hex}"
    if paths.exists(spark, path):
        raise ValueError(f"{path} already exists")
    counts_df = entries.groupBy(*entries.columns).agg(count("*").alias("n_entries"))
    writer = (
        counts_df.repartition(n_shards, "object_key")
        .write.bucketBy(n_shards, "object_key")
        .sortBy("object_key")
    )
    writer.saveAsTable(table, "parquet", path=_files(spark, path))
    descriptor = {
        "table": table,
        "n_shards": n_shards,
        "columns": spark.table(table).schema.toDDL(),
    }
    paths.write_json(spark, paths.join(path, _DESCRIPTOR_FILE), descriptor)
    return open_bucketed_manifest(spark, path)


def open_bucketed_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Return a saved manifest's distinct entries with their `n_entries` counts.

    Joins and aggregations on `object_key` do not require a shuffle.
    """
    descriptor_path = paths.join(path, _DESCRIPTOR_FILE)
    if not paths.exists(spark, descriptor_path):
        raise ValueError(f"there is no finished manifest at {path}")
    spec = paths.read_json(spark, descriptor_path)
    data_path = _files(spark, path)
    table = f"manifest_{uuid.uuid5(uuid.NAMESPACE_URL, data_path + spec['table']).hex}"
    bucketing = f"CLUSTERED BY (object_key) SORTED BY (object_key) INTO {int(spec['n_shards'])} BUCKETS"
    location = data_path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {table} ({spec['columns']}) USING parquet {bucketing} LOCATION '{location}'"
    )
    return spark.table(table)


def _files(spark: SparkSession, path: str) -> str:
    return paths.join(paths.qualify_path(spark, path), "entries")
