"""Keep a destination in sync with its origin by consuming the origin's change events."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from bucketframe.plans.ledger import read_ledger
from bucketframe.plans.run import JobOptions, validate_bucket_pair, claim_state_folder
from bucketframe.plans.sync import mirror_keys
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import OK, Bucket
from bucketframe.streaming.runner import start_stream

_CHANGES_SCHEMA = "object_key string, action_type string, size_bytes long"


class ContinuousMirror:
    """Mirrors the keys in each micro-batch of events, including overwrites and deletes, without listing a bucket.

    Events need no body, type or timestamp, because the current state is read from the origin. Late, duplicate or
    out-of-order events therefore cannot restore an old version or delete a new one, and a key costs the same
    however often it appears in a batch. Use `mirror_bucket` to backfill changes from before the first event.

    Each batch's runs are stored under `folder`, overriding `options.work_dir`.
    """

    def __init__(
        self,
        origin: Bucket,
        dest: Bucket,
        folder: str,
        options: JobOptions = JobOptions(),
    ):
        self._origin = origin
        self._dest = dest
        self._folder = folder
        self._options = options
        self._changes = BatchTable(
            dest.spark, paths.join(folder, "changes"), _CHANGES_SCHEMA
        )

    def start(
        self, events: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start the query on a stream with an `object_key` column. A failure stops it; a restart retries the batch."""
        if self._options.dry_run or self._options.resume:
            raise ValueError(
                "a continuous mirror has no dry run, and resumes by itself"
            )
        validate_bucket_pair(self._origin, self._dest)
        self._origin.check()
        self._dest.check(write=True, delete=True)
        claim_state_folder(self._folder, self._origin, self._dest, self._options.style)
        return start_stream(
            events.select("object_key"), self._folder, self._handle, trigger_interval
        )

    def changes(self) -> DataFrame:
        """Return the copies and deletes of each completed `batch`, one row per key and `action_type`.

        A replayed batch skips objects it has already copied, so those copies are read from the ledgers of its
        earlier runs. Only copies from a wave that was never written to its ledger are omitted.
        """
        return self._changes.rows()

    def _handle(self, events: DataFrame, batch_id: int) -> None:
        if self._changes.last_batch() == batch_id:
            return
        spark = self._dest.spark
        runs_dir = paths.join(self._folder, "runs", str(batch_id))
        mirror_keys(
            events, self._origin, self._dest, replace(self._options, work_dir=runs_dir)
        )

        run_names = (
            listing.partition("/")[0]
            for listing in paths.list_completed_writes(spark, runs_dir, "*/listing")
        )
        ledger = reduce(
            DataFrame.union,
            (read_ledger(spark, paths.join(runs_dir, name)) for name in run_names),
        )
        successful_actions = ledger.where(col("status") == OK).groupBy(
            "object_key", "action_type"
        )
        self._changes.append(
            successful_actions.agg(F.max("size_bytes").alias("size_bytes")), batch_id
        )
