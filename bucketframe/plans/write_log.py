"""Incrementally sync a replica from the origin's write log, without re-listing either bucket."""

from __future__ import annotations

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    ifnull,
    isnotnull,
    isnull,
    lit,
    max_by,
    octet_length,
    struct,
    timestamp_micros,
    when,
)

from bucketframe.functions.numbers import DAY, epoch_period_index, sum_or_zero
from bucketframe.functions.objects import (
    body_digest,
    body_length,
    metadata_digest,
    format_metadata,
)
from bucketframe.operators.keyspace import filter_scope
from bucketframe.plans.ledger import COPY, DELETE, LEDGER_SCHEMA
from bucketframe.plans.run import (
    JobOptions,
    Progress,
    Report,
    Run,
    Workload,
    validate_bucket_pair,
    claim_state_folder,
)
from bucketframe.plans.sync import COPIED_COUNTER, sync_buckets
from bucketframe.sources import paths
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import NO_SUCH_KEY, Bucket, FingerprintFn, with_status
from bucketframe.sources.digest_store import DigestStore
from bucketframe.sources.places import (
    BODY_WRITE_OPTIONS,
    ROW_LOCATION_TYPE,
    row_location,
    fetch_rows_by_location,
    with_row_locations,
)
from bucketframe.sources.scratch import materialize, create_local_table

CREATED = "created"
REPLACED = "replaced"
DELETED = "deleted"
UNCHANGED = "unchanged"

# The action recorded when a pass finds an object already up to date.
SKIP = "skip"

# Hash table overhead per key, excluding the key's own bytes.
_BYTES_PER_KEY = 64

_EPOCH = date(1970, 1, 1)
_WRITE_SCHEMA = "object_key string, write_id long, written_at timestamp, n_writes long, deleted boolean, size_bytes long"
_LATEST_WRITE_SCHEMA = (
    f"number long, {_WRITE_SCHEMA}, body binary, user_metadata map<string,string>"
)
_DECISION_SCHEMA = f"{_WRITE_SCHEMA}, change string, version {ROW_LOCATION_TYPE}"
_RECOUNT_SCHEMA = "day long, n_writes long"
_PASS_SCHEMA = f"pass_date date, {LEDGER_SCHEMA}, write_id long, n_writes long, change string, body_md5 string, meta string"


class _StagedPass(NamedTuple):
    """A pass whose writes have been staged, with upper bounds on its workload."""

    number: int
    n_writes: int
    n_keys: int
    n_deletes: int
    key_bytes: int
    body_bytes: int


class _PassTables:
    """State tables for numbered passes: each one's staged writes, planned changes and, once finished, results."""

    def __init__(self, spark: SparkSession, folder: str, job: str):
        self.job = job
        self.newest = BatchTable(
            spark,
            paths.join(folder, "newest"),
            _LATEST_WRITE_SCHEMA,
            col("number"),
            BODY_WRITE_OPTIONS,
        )
        self.decisions = BatchTable(
            spark, paths.join(folder, "decisions"), _DECISION_SCHEMA
        )
        self.finished = BatchTable(spark, paths.join(folder, "finished"), _PASS_SCHEMA)

    def take(
        self, contents_df: DataFrame, counts_df: DataFrame, pass_number: Column
    ) -> None:
        """Stage the latest writes partitioned by pass number, so that each pass reads only its own partition.

        A write's content and its key's count are stored as two rows, since joining them would shuffle bodies.
        """
        staged_df = contents_df.withColumn("size_bytes", body_length()).unionByName(
            counts_df, allowMissingColumns=True
        )
        self.newest.append(staged_df.withColumn("number", pass_number))

    def taken(self) -> list[_StagedPass]:
        """Return all staged passes in order."""
        key_bytes = when(
            isnotnull("n_writes"), octet_length("object_key") + _BYTES_PER_KEY
        )
        count_aggs = F.sum("n_writes"), count("n_writes"), count_if("deleted")
        totals_df = (
            self.newest.rows()
            .groupBy("period")
            .agg(*count_aggs, F.sum(key_bytes), sum_or_zero("size_bytes"))
        )
        return sorted(_StagedPass(*row) for row in totals_df.collect())

    def unfinished(self) -> list[_StagedPass]:
        """Return the pending passes in order."""
        last_finished = self.finished.last_batch()
        return [
            staged_pass
            for staged_pass in self.taken()
            if last_finished is None or staged_pass.number > last_finished
        ]


class WriteLogSync:
    """Run one full sync, then one incremental pass per UTC date that applies each written key's latest version.

    The job's state is stored in `folder`. When reopened with the same folder, it resumes after the last
    finished date. Daily passes are numbered by their date, and passes for late-arriving writes from 1.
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
        self._first_sync = BatchTable(
            dest.spark, paths.join(folder, "first-sync"), LEDGER_SCHEMA
        )
        self._daily = _PassTables(
            dest.spark, paths.join(folder, "daily"), "write-log-pass"
        )
        self._late = _PassTables(
            dest.spark, paths.join(folder, "late"), "late-writes-pass"
        )
        self._recounts = BatchTable(
            dest.spark, paths.join(folder, "recounts"), _RECOUNT_SCHEMA
        )

    def catch_up(self, writes: DataFrame, before: date | None = None) -> list[Report]:
        """Run the initial full sync if needed, then a pass for each new date in the log, and return their reports.

        The log has `write_id`, `object_key`, `body`, `user_metadata` and `written_at`, in any order, and
        optionally `deleted`, which is true where the object was deleted. For each key and date, the latest
        write by timestamp and then id replaces the whole destination object, unless that object is
        already identical. Dates on or after `before` are deferred.

        Writes that arrive after their date was staged get an extra pass, which skips those superseded by a
        newer write. They are detected by a change in their date's row count, so expire the log by whole dates.

        Raises `JobFailed` if a write fails. Its pass then stays unfinished, and the next call retries it.
        """
        self._check()
        reports = []
        if self._first_sync.last_batch() is None:
            reports.append(sync_buckets(self._origin, self._dest, self._options))
            self._first_sync.append(reports[0].ledger, 0)

        # Late writes were only checked against the dates staged before them, so apply them before any newer date.
        reports += self._make(self._late, self._late.unfinished())
        end_day = ((before or date.max) - _EPOCH).days
        dated_writes = self._dated(writes).where(_written_before(end_day))
        self._take_new_dates(dated_writes)
        reports += self._make(
            self._daily,
            [
                daily_pass
                for daily_pass in self._daily.unfinished()
                if daily_pass.number < end_day
            ],
        )
        self._take_late_writes(dated_writes)
        return reports + self._make(self._late, self._late.unfinished())

    def cut_over(
        self, writes: DataFrame, digests: DigestStore | None = None
    ) -> list[Report]:
        """Finish a live migration once writers have stopped: catch up with the whole log, then empty the origin.

        Deletion does not rely on the log. The last report comes from a migration, which copies any keys the
        log missed and leaves objects whose contents differ in the origin as conflicts.
        """
        self._origin.check(delete=True)
        reports = self.catch_up(writes)
        return [
            *reports,
            sync_buckets(
                self._origin, self._dest, self._options, delete=True, digests=digests
            ),
        ]

    def last_date(self) -> date | None:
        """Return the date of the last finished daily pass."""
        day = self._daily.finished.last_batch()
        return None if day is None else _EPOCH + timedelta(day)

    def ledger(self) -> DataFrame:
        """Return one row per pass, object and action. Rows from the full sync have no `pass_date`.

        The other rows also have the winning `write_id` and its date, whether it arrived `late`, the key's
        `n_writes` on the dates the pass covered, the `change` (`created`, `replaced`, `deleted` or
        `unchanged`), and `body_md5` and `meta` as read back after the pass.
        """
        on_time_df = self._daily.finished.rows().unionByName(
            self._first_sync.rows(), allowMissingColumns=True
        )
        late_df = self._late.finished.rows().withColumn("late", lit(True))
        return (
            on_time_df.withColumn("late", lit(False)).unionByName(late_df).drop("batch")
        )

    def _check(self) -> None:
        if self._options.dry_run or self._options.resume:
            raise ValueError(
                "a sync from a write log has no dry run, and resumes by itself"
            )
        validate_bucket_pair(self._origin, self._dest)
        self._origin.check()
        self._dest.check(write=True)
        claim_state_folder(self._folder, self._origin, self._dest, self._options.style)

    def _dated(self, writes: DataFrame) -> DataFrame:
        is_deleted = (
            ifnull("deleted", lit(False)) if "deleted" in writes.columns else lit(False)
        )
        columns = (
            "write_id",
            "object_key",
            "body",
            "user_metadata",
            "written_at",
            is_deleted.alias("deleted"),
        )
        dated_writes = writes.select(
            *columns, epoch_period_index("written_at", DAY).alias("day")
        )
        return filter_scope(
            dated_writes.where("written_at IS NOT NULL AND object_key IS NOT NULL"),
            self._options.style,
        )

    def _take_new_dates(self, dated_writes: DataFrame) -> None:
        if staged_passes := self._daily.taken():
            dated_writes = dated_writes.where(
                ~_written_before(staged_passes[-1].number + 1)
            )
        self._daily.take(
            *newest_writes(dated_writes, ["day", "object_key"], self._folder),
            col("day"),
        )

    def _take_late_writes(self, dated_writes: DataFrame) -> None:
        """Rescan finished dates whose row count has changed, and stage writes newer than any staged for their key."""
        if (last_finished_day := self._daily.finished.last_batch()) is None:
            return
        seen_counts = {
            daily_pass.number: daily_pass.n_writes for daily_pass in self._daily.taken()
        }
        seen_counts |= dict(
            self._recounts.rows()
            .groupBy("day")
            .agg(max_by("n_writes", "batch"))
            .collect()
        )
        log_counts = (
            dated_writes.where(_written_before(last_finished_day + 1))
            .groupBy("day")
            .count()
            .collect()
        )
        if not (
            changed_counts := {
                day: n_writes
                for day, n_writes in log_counts
                if n_writes != seen_counts.get(day)
            }
        ):
            return

        since_first_change = ~_written_before(min(changed_counts))
        staged_df = (
            self._daily.newest.rows()
            .where(col("period") >= min(changed_counts))
            .union(self._late.newest.rows())
        )
        candidates_df = dated_writes.where(
            since_first_change & col("day").isin(list(changed_counts))
        )
        latest_writes = newest_writes(
            candidates_df,
            ["object_key"],
            self._folder,
            staged_df.where(since_first_change),
        )
        self._late.take(
            *latest_writes, lit((self._late.finished.last_batch() or 0) + 1)
        )
        self._recounts.append(
            create_local_table(
                self._dest.spark, list(changed_counts.items()), _RECOUNT_SCHEMA
            )
        )

    def _make(self, tables: _PassTables, passes: list[_StagedPass]) -> list[Report]:
        if not passes:
            return []
        counts_df = tables.newest.rows(
            periods=[staged_pass.number for staged_pass in passes]
        ).where("n_writes IS NOT NULL")
        get_fingerprints = self._dest.watch(
            counts_df.select("object_key").distinct(),
            sum(staged_pass.key_bytes for staged_pass in passes),
        )
        reports = []
        for staged_pass in passes:
            run = Run(tables.job, self._options, self._origin, self._dest)
            self._carry_over(run, tables, staged_pass, get_fingerprints)
            reports.append(run.finish(COPIED_COUNTER))
            run.notify(Progress(run.folder, "pass", len(reports), len(passes)))
        return reports

    def _carry_over(
        self,
        run: Run,
        tables: _PassTables,
        staged_pass: _StagedPass,
        get_fingerprints: FingerprintFn,
    ) -> None:
        """Apply one pass. Planned changes are persisted first, so a retry does not classify its own writes as unchanged."""
        staged_df = tables.newest.rows(periods=[staged_pass.number])
        change = col("change")
        contents_df = staged_df.where("n_writes IS NULL").withColumn(
            "version", row_location()
        )
        counts_df = staged_df.where("n_writes IS NOT NULL").select(
            "object_key", "write_id", "written_at", "n_writes"
        )

        def read_dest_state() -> DataFrame:
            return get_fingerprints(
                counts_df,
                staged_pass.key_bytes,
                run.tasks_for(staged_pass.n_keys, staged_pass.body_bytes),
            )

        def put_objects(changes_df: DataFrame, n_tasks: int) -> DataFrame:
            return self._dest.put(
                fetch_rows_by_location(contents_df, changes_df).found.coalesce(n_tasks)
            )

        decisions_df = tables.decisions.append(
            _decide(counts_df, contents_df, read_dest_state()), staged_pass.number
        )
        upserts_df = decisions_df.where(change.isin(CREATED, REPLACED)).select(
            "object_key", "size_bytes", "version"
        )
        deletes_df = decisions_df.where(change == DELETED).select("object_key")
        run.counts.update(n_writes=staged_pass.n_writes, n_keys=staged_pass.n_keys)
        run.apply(
            COPY,
            Workload(
                upserts_df,
                staged_pass.n_keys - staged_pass.n_deletes,
                staged_pass.body_bytes,
            ),
            put_objects,
        )
        run.raise_on_failures(COPIED_COUNTER)
        run.apply(
            DELETE, Workload(deletes_df, staged_pass.n_deletes), self._dest.delete
        )
        run.raise_on_failures(COPIED_COUNTER)

        ledger_cols = {
            "pass_date": date_from_unix_date(
                epoch_period_index("written_at", DAY).cast("int")
            ),
            "action_type": when(change == UNCHANGED, SKIP)
            .when(change == DELETED, DELETE)
            .otherwise(COPY),
            "error_text": when(
                isnull("body_md5") & ~col("deleted"),
                ifnull("error_text", lit(NO_SUCH_KEY)),
            ),
            "meta": when(isnotnull("body_md5"), format_metadata()),
        }
        read_back_df = decisions_df.join(
            read_dest_state(), "object_key", "left"
        ).withColumns(ledger_cols)
        tables.finished.append(with_status(read_back_df), staged_pass.number)


def newest_writes(
    writes: DataFrame,
    group_cols: list[str],
    folder: str,
    known_writes: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each group's latest write by timestamp and id, and a narrow table of groups with `write_id` and `n_writes`.

    Only timestamps, ids and row locations are aggregated, so neither bodies nor a hot key's writes are
    shuffled. Writes that are not read from Parquet are first persisted under `folder`. A group is dropped
    if `known_writes` has a write for it that is at least as recent.
    """
    located_df = with_row_locations(writes, folder)
    sort_key = struct("written_at", "write_id")
    latest_write = F.max(struct("written_at", "write_id", "version")).alias("newest")
    counts_df = (
        located_df.groupBy(*group_cols)
        .agg(latest_write, count("*").alias("n_writes"))
        .select(*group_cols, "n_writes", "newest.*")
    )
    if known_writes is not None:
        counts_df = counts_df.join(
            known_writes.groupBy(*group_cols).agg(F.max(sort_key).alias("known")),
            group_cols,
            "left",
        )
        counts_df = counts_df.where(isnull("known") | (sort_key > col("known"))).drop(
            "known"
        )
    counts_df = materialize(counts_df, "newest-writes")
    return fetch_rows_by_location(located_df, counts_df).found.drop(
        "version"
    ), counts_df.drop("version")


def _written_before(day: int) -> Column:
    """Build a predicate on the raw timestamp column, so that it can be pushed down to the scan."""
    return col("written_at") < timestamp_micros(lit(day * DAY))


def _decide(
    counts_df: DataFrame, contents_df: DataFrame, dest_state_df: DataFrame
) -> DataFrame:
    """Classify each written key's `change` by comparing the digests of its latest write and the destination object."""
    digest_cols = body_digest().alias("new_body"), metadata_digest().alias(
        "new_metadata"
    )
    writes_df = counts_df.join(
        contents_df.select(
            "object_key", "version", "size_bytes", "deleted", *digest_cols
        ),
        "object_key",
    )
    is_absent = isnull("body_digest") & isnull("error_text")
    is_same = (col("new_body") == col("body_digest")) & (
        col("new_metadata") == metadata_digest()
    )
    change = when(col("deleted"), when(is_absent, UNCHANGED).otherwise(DELETED))
    change = (
        change.when(is_absent, CREATED).when(is_same, UNCHANGED).otherwise(REPLACED)
    )
    return writes_df.join(dest_state_df, "object_key", "left").withColumn(
        "change", change
    )
