"""A persistent cache of object digests, so that each object version is read only once across runs."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnull, lit, struct, to_json

from bucketframe.functions.objects import body_digest
from bucketframe.operators.parts import PartLayout
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import Bucket
from bucketframe.sources.scratch import materialize_with_metrics

_VERSION_COLUMNS = ["object_key", "stamp"]
_SCHEMA = "object_key string, stamp binary, body_digest binary, metadata_digest binary, error_text string"


class DigestStore:
    """A digest cache with one table per bucket, in a directory that any number of jobs and bucket pairs can share.

    Digests are keyed by object key and listed version. An overwrite changes the version even if the size
    is the same, so the object is read again. Objects whose last read failed are also read again.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark, self._folder = spark, folder

    def digests(
        self,
        bucket: Bucket,
        entries: DataFrame,
        tasks: int,
        layout: PartLayout | None = None,
    ) -> DataFrame:
        """Like `Bucket.digests_by` for listed entries, with a `was_read` column that is true for cache misses."""
        table_name = hashlib.sha256(bucket.location.encode()).hexdigest()
        table_name += f"-{layout.part_bytes}-{layout.max_parts}" if layout else ""
        table = BatchTable(self._spark, paths.join(self._folder, table_name), _SCHEMA)
        keyed_df = entries.withColumn(
            "stamp", body_digest(to_json(struct("size_bytes", "version")))
        )
        cache_df = (
            table.rows()
            .where("error_text IS NULL")
            .drop("batch")
            .dropDuplicates(_VERSION_COLUMNS)
        )
        joined_df, metrics = materialize_with_metrics(
            keyed_df.join(cache_df, _VERSION_COLUMNS, "left"),
            "known-digests",
            n_new=count_if(isnull("body_digest")),
        )

        result_df = joined_df.where("body_digest IS NOT NULL").withColumn(
            "was_read", lit(False)
        )
        if metrics["n_new"]:
            misses = joined_df.where("body_digest IS NULL").select(*keyed_df.columns)
            new_df = table.append(
                bucket.digests_by(layout, misses, tasks).join(
                    misses.select(*_VERSION_COLUMNS), "object_key"
                )
            )
            result_df = result_df.unionByName(
                new_df.withColumn("was_read", lit(True)), allowMissingColumns=True
            )
        return result_df.select(
            "object_key", "body_digest", "metadata_digest", "error_text", "was_read"
        )
