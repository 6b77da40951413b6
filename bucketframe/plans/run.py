"""Shared job infrastructure: options, preflight checks, wave execution, the ledger and reporting.

Each run writes its listing, ledger and report to its own new folder. Work is processed in waves (batches),
each persisted before the next starts, so an interrupted run loses at most one wave. Retryable failures
are read from the ledger and retried. A stopped or failed job can be rerun, which lists the buckets
again and processes the remaining work, or resumed from its folder, which skips the listing.
"""

from __future__ import annotations

import logging
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import asdict, dataclass, replace
from itertools import count
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    ifnull,
    lit,
    spark_partition_id,
    when,
)

from bucketframe.functions.numbers import floor_div
from bucketframe.functions.styles import DEFAULT_STYLE, get_alphabet
from bucketframe.operators.ordered import running_sum
from bucketframe.operators.parts import Splitting
from bucketframe.operators.skew import get_shuffle_partitions
from bucketframe.plans.ledger import (
    ATTEMPT_SCHEMA,
    COPY,
    DELETE,
    PUT,
    attempt_path,
    read_ledger,
    read_latest_attempts,
)
from bucketframe.sources import paths
from bucketframe.sources.bucket import (
    CONFLICT,
    FAILED,
    OK,
    PLANNED,
    STATUSES,
    Bucket,
    BucketError,
    is_retryable_failure,
)
from bucketframe.sources.scratch import (
    conform_to_schema,
    new_folder_path,
    save,
    save_with_metrics,
)

log = logging.getLogger(__name__)

# An interruption can leave one wave out of the ledger, so waves are just large enough to saturate a big cluster.
OBJECTS_PER_WAVE = 5 * 10**7
BYTES_PER_WAVE = 2 * 2**40
MAX_RUNS_PER_WAVE = 64
MIN_OBJECTS_PER_TASK = 500
MIN_BYTES_PER_TASK = 64 * 2**20
MAX_OBJECTS_PER_TASK = 10**6
MAX_BYTES_PER_TASK = 2**30
MAX_BACKOFF_SECONDS = 300

ActionFn = Callable[[DataFrame, int], DataFrame]


@dataclass(frozen=True)
class Progress:
    """A completed and persisted step of a run: its listing, or one wave of an action."""

    folder: str
    step: str
    wave: int = 1
    n_waves: int = 1


@dataclass(frozen=True)
class JobOptions:
    """Options shared by all jobs. Only `style` and `dry_run` affect the changes made to a bucket.

    `style` is the prefix style, or `None` for all keys. `tasks` and `waves` are derived from the
    workload size unless set. The run folder is created in `work_dir`, which defaults to the shared
    checkpoint folder. `on_progress` is called after every step and may raise to stop the run.

    Retryable failures in a wave are retried up to `retries` times, halving the task count each time
    and backing off exponentially from `pause_seconds`. `resume` is the folder of an earlier run of
    the same job: its listing is reused and its completed operations are skipped.

    `split` controls which objects a copy or compare job splits across tasks; `None` disables splitting.
    """

    style: str | None = DEFAULT_STYLE
    dry_run: bool = False
    tasks: int | None = None
    waves: int | None = None
    work_dir: str | None = None
    on_progress: Callable[[Progress], None] | None = None
    retries: int = 3
    pause_seconds: float = 1.0
    resume: str | None = None
    split: Splitting | None = Splitting()

    def __post_init__(self) -> None:
        if self.style is not None:
            get_alphabet(self.style)
        for name in ("tasks", "waves"):
            if getattr(self, name) is not None and getattr(self, name) < 1:
                raise ValueError(f"{name} must be at least 1")
        if min(self.retries, self.pause_seconds) < 0:
            raise ValueError("retries and pause_seconds must not be negative")


@dataclass(frozen=True)
class Report:
    """The result of a run.

    `counts` holds the listing totals and the outcome counts of this run's own operations, such as `copy_ok`.
    The ledger also includes operations completed by the run it resumed. `tables` holds the other tables
    in the run folder, such as the input listing.
    """

    job: str
    folder: str
    counts: Counter[str]
    seconds: float
    objects_per_sec: int
    ledger: DataFrame
    tables: dict[str, DataFrame]

    @property
    def n_failed(self) -> int:
        """The number of failed operations."""
        return _count_failures(self.counts)

    def __str__(self) -> str:
        counts = ", ".join(f"{name}={count}" for name, count in self.counts.items())
        return f"{self.job}: {counts}; {self.seconds:.1f} s, {self.objects_per_sec} objects/s; see {self.folder}"


class JobFailed(RuntimeError):
    """Raised when a run aborts because operations failed. The report's ledger lists the failures."""

    def __init__(self, report: Report):
        super().__init__(f"{report.n_failed} operations failed in {report}")
        self.report = report


class JobStopped(Exception):
    """Raised when a run is intentionally stopped after the step in `progress`."""

    def __init__(self, progress: Progress):
        super().__init__(
            f"stopped after {progress.step} wave {progress.wave} of {progress.n_waves}"
        )
        self.progress = progress


def stop_after(step: str, wave: int = 1) -> Callable[[Progress], None]:
    """Return an `on_progress` callback that stops a run after the given wave, e.g. to fit a maintenance window."""

    def stop_if_reached(progress: Progress) -> None:
        if (progress.step, progress.wave) == (step, wave):
            raise JobStopped(progress)

    return stop_if_reached


@dataclass(frozen=True)
class Workload:
    """Persisted rows to process, one per object or part, with their total count and size.

    If `consecutive` is set, waves are contiguous ranges ordered by `version`, each sized to the byte budget.
    """

    rows: DataFrame
    n_objects: int
    n_bytes: int = 0
    consecutive: bool = False


def _count_failures(counts: Counter[str]) -> int:
    return sum(counts[f"{action}_{FAILED}"] for action in (COPY, PUT, DELETE))


def validate_bucket_pair(origin: Bucket, dest: Bucket) -> None:
    """Reject identical or nested buckets, where a delete could remove the only copy of an object."""
    if paths.overlap(origin.location, dest.location):
        raise BucketError(
            f"{origin.location} and {dest.location} are the same bucket, or one holds the other"
        )


def claim_state_folder(
    folder: str, origin: Bucket, dest: Bucket, style: str | None
) -> None:
    """Bind a long-running job's state folder to its buckets and style, raising if it belongs to another job."""
    spark = dest.spark
    config_path = paths.join(folder, "job.json")
    for bucket in (origin, dest):
        if paths.overlap(paths.qualify_path(spark, folder), bucket.location):
            raise BucketError(f"the folder {folder} overlaps {bucket.location}")
    job_config = {"origin": origin.location, "dest": dest.location, "style": style}
    if not paths.exists(spark, config_path):
        paths.write_json(spark, config_path, job_config)
    elif paths.read_json(spark, config_path) != job_config:
        raise ValueError(
            f"{folder} holds the state of a sync of other buckets or another style"
        )


def _identity_columns(rows: DataFrame) -> list[str]:
    """Return the key columns that uniquely identify a workload row."""
    return [name for name in ("object_key", "part_no") if name in rows.columns]


class Run:
    """A single execution of a job over one or more buckets. Resuming it requires the same `job_args`.

    Jobs that expect concurrent writers list the resulting errors in `races`. These count as conflicts, not failures.
    """

    def __init__(
        self, job: str, options: JobOptions, *buckets: Bucket, **job_args: int | str
    ):
        self.job = job
        self.options = options
        self.spark = buckets[0].spark
        self.folder = new_folder_path(self.spark, job, options.work_dir)
        self.counts: Counter[str] = Counter()
        self.tables: dict[str, DataFrame] = {}
        self.races: tuple[str, ...] = ()
        self._started = time.monotonic()
        self._n_parts = 0
        self._resumed: list[str] = []
        self._settled: DataFrame | None = None
        qualified_folder = paths.qualify_path(self.spark, self.folder)
        for bucket in buckets:
            if paths.overlap(qualified_folder, bucket.location):
                raise BucketError(
                    f"the work folder {self.folder} lies inside {bucket.location}"
                )

        task = {
            "job": job,
            "buckets": [bucket.location for bucket in buckets],
            "style": options.style,
            **job_args,
        }
        task["split"] = options.split and asdict(options.split)
        if options.resume:
            self._resume(options.resume, task)
        paths.write_json(
            self.spark,
            paths.join(self.folder, "run.json"),
            {"task": task, "resumed": self._resumed},
        )

    def snapshot(self, name: str, rows: DataFrame, **counts: Column) -> DataFrame:
        """Persist rows in the run folder so later steps see stable data, and add their metrics to `counts`."""
        self.tables[name], metrics = save_with_metrics(
            rows, paths.join(self.folder, name), **counts
        )
        self.counts.update(metrics)
        self.notify(Progress(self.folder, name))
        return self.tables[name]

    def snapshot_once(
        self, name: str, compute_rows: Callable[[], DataFrame], **counts: Column
    ) -> DataFrame:
        """Like `snapshot`, but reuse a resumed run's snapshot, if there is one, instead of recomputing it."""
        inherited_df = self.inherited(name)
        return self.snapshot(
            name, compute_rows() if inherited_df is None else inherited_df, **counts
        )

    def inherited(self, name: str) -> DataFrame | None:
        """Return the latest snapshot with this name from the resumed runs, or `None` if there is none."""
        folder = next(
            (
                run_folder
                for run_folder in self._resumed
                if name in paths.list_completed_writes(self.spark, run_folder)
            ),
            None,
        )
        return folder and self.spark.read.parquet(paths.join(folder, name))

    def unsettled(self, action: str, rows: DataFrame) -> DataFrame:
        """Return the rows for which no resumed run has completed the action."""
        if self._settled is None:
            return rows
        return rows.join(
            self._settled.where(col("action_type") == action),
            _identity_columns(rows),
            "left_anti",
        )

    def apply(self, action: str, workload: Workload, action_fn: ActionFn) -> None:
        """Call `action_fn(rows, tasks)` for each wave and record the outcomes. A dry run only records the plan."""
        if self._settled is not None:
            remaining_df = self.unsettled(action, workload.rows)
            folder = new_folder_path(self.spark, f"{action}-left", self.folder)
            remaining_df, metrics = save_with_metrics(
                remaining_df,
                folder,
                n_objects=F.count("*"),
                n_bytes=F.sum("size_bytes"),
            )
            workload = replace(
                workload,
                rows=remaining_df,
                n_objects=metrics["n_objects"],
                n_bytes=min(metrics["n_bytes"], workload.n_bytes),
            )
        if self.options.dry_run:
            self.record(action, workload.rows.withColumn("status", lit(PLANNED)))
            return
        waves = self._waves(action, workload)
        for wave_no, wave_df in enumerate(waves, start=1):
            self._attempt(
                action,
                wave_df,
                action_fn,
                self.tasks_for(
                    workload.n_objects / len(waves), workload.n_bytes / len(waves)
                ),
            )
            self.notify(Progress(self.folder, action, wave_no, len(waves)))

    def record(self, action: str, outcomes: DataFrame) -> None:
        """Append outcomes to the ledger without retrying failures."""
        self._n_parts += 1
        self._store(action, outcomes, 1, None)

    def outcomes(self, action: str) -> DataFrame:
        """Return the latest outcome of an action for each object or part."""
        return read_latest_attempts(self.spark, self.folder).where(
            col("action_type") == action
        )

    def waves_for(self, n_objects: int, n_bytes: int) -> int:
        """Return the number of waves needed for a workload of this size."""
        return min(
            self.options.waves
            or ceil(max(n_objects / OBJECTS_PER_WAVE, n_bytes / BYTES_PER_WAVE)),
            n_objects,
        )

    def tasks_for(self, n_objects: float, n_bytes: float = 0) -> int:
        """Return a task count that uses every core given enough work, raised as needed to keep task retries cheap."""
        max_useful_tasks = max(
            n_objects / MIN_OBJECTS_PER_TASK, n_bytes / MIN_BYTES_PER_TASK
        )
        parallelism = min(max_useful_tasks, self.spark.sparkContext.defaultParallelism)
        required_tasks = max(
            1,
            parallelism,
            n_objects / MAX_OBJECTS_PER_TASK,
            n_bytes / MAX_BYTES_PER_TASK,
        )
        return self.options.tasks or ceil(required_tasks)

    def raise_on_failures(self, counter_name: str) -> None:
        """Finish the run and raise `JobFailed` if any operation has failed so far."""
        if _count_failures(self.counts):
            raise JobFailed(self.finish(counter_name))

    def finish(self, counter_name: str) -> Report:
        """Save, log and return the report. Throughput is computed from the count named by `counter_name`."""
        seconds = time.monotonic() - self._started
        ledger = read_ledger(self.spark, self.folder)
        throughput = int(self.counts[counter_name] / seconds)
        report = Report(
            self.job, self.folder, self.counts, seconds, throughput, ledger, self.tables
        )
        metrics = {
            "counts": self.counts,
            "seconds": seconds,
            "objects_per_sec": throughput,
        }
        summary = {"job": self.job, "succeeded": not report.n_failed, **metrics}
        paths.write_json(self.spark, paths.join(self.folder, "report.json"), summary)
        log.log(logging.ERROR if report.n_failed else logging.INFO, "%s", report)
        return report

    def notify(self, progress: Progress) -> None:
        """Log a completed and persisted step, and call the `on_progress` callback if set."""
        log.debug(
            "%s: finished %s, wave %d of %d",
            self.job,
            progress.step,
            progress.wave,
            progress.n_waves,
        )
        if self.options.on_progress:
            self.options.on_progress(progress)

    def _resume(self, folder: str, task: dict) -> None:
        """Initialize the ledger with an earlier run's completed operations (successes and conflicts)."""
        path = paths.join(folder, "run.json")
        previous_run = (
            paths.read_json(self.spark, path) if paths.exists(self.spark, path) else {}
        )
        if previous_run.get("task") != task:
            raise ValueError(
                f"{folder} is not the folder of a run of this job with these buckets and arguments"
            )
        self._resumed = [folder, *previous_run["resumed"]]
        completed_df = read_latest_attempts(self.spark, folder).where(
            col("status").isin(OK, CONFLICT)
        )
        self._settled, metrics = save_with_metrics(
            completed_df,
            attempt_path(self.folder, 0, "resumed", 1),
            n_resumed=F.count("*"),
        )
        self.counts.update(metrics)

    def _attempt(
        self, action: str, rows: DataFrame, action_fn: ActionFn, tasks: int
    ) -> None:
        """Process a wave, then retry its retryable failures with exponential backoff and reduced parallelism."""
        self._n_parts += 1
        pending_df = rows
        for attempt in count(1):
            outcomes, n_retryable = self._store(
                action, action_fn(pending_df, tasks), attempt, tasks
            )
            if not n_retryable or attempt > self.options.retries:
                return
            self.counts.update(
                {f"{action}_{FAILED}": -n_retryable, f"{action}_retried": n_retryable}
            )
            # Cap at the core count before halving: extra tasks only queue, so they add no load on the store.
            tasks = ceil(min(tasks, self.spark.sparkContext.defaultParallelism) / 2)
            log.warning(
                "%s: %d attempts to %s failed; retrying with %d tasks",
                self.job,
                n_retryable,
                action,
                tasks,
            )
            time.sleep(
                min(
                    self.options.pause_seconds * 2 ** (attempt - 1), MAX_BACKOFF_SECONDS
                )
            )
            pending_df = rows.join(
                outcomes.where(is_retryable_failure()),
                _identity_columns(rows),
                "left_semi",
            )

    def _store(
        self, action: str, outcomes: DataFrame, attempt: int, tasks: int | None
    ) -> tuple[DataFrame, int]:
        """Write outcomes to the ledger and return the saved rows and the number of retryable failures.

        This is the only evaluation of `outcomes`, and it is what executes their requests.
        """
        attempt_columns = {
            "action_type": lit(action),
            "attempt": lit(attempt),
            "n_tasks": lit(tasks).cast("int"),
        }
        entries_df = conform_to_schema(
            outcomes.withColumns(attempt_columns), ATTEMPT_SCHEMA
        )
        if self.races:
            is_race_error = col("error_text").isin(*self.races)
            entries_df = entries_df.withColumn(
                "status", when(is_race_error, CONFLICT).otherwise(col("status"))
            )
        status_count_exprs = {
            f"{action}_{status}": expr(f"count_if(status = '{status}')")
            for status in STATUSES
        }
        path = attempt_path(self.folder, self._n_parts, action, attempt)
        saved_df, metrics = save_with_metrics(
            entries_df,
            path,
            n_passing=count_if(is_retryable_failure()),
            **status_count_exprs,
        )
        n_retryable = metrics.pop("n_passing")
        self.counts.update(+Counter(metrics))
        return saved_df, n_retryable

    def _waves(self, action: str, workload: Workload) -> list[DataFrame]:
        n_waves = self.waves_for(workload.n_objects, workload.n_bytes)
        if n_waves <= 1:
            return [workload.rows] if n_waves else []
        assigned_df = (
            _assign_waves_by_range(workload, n_waves)
            if workload.consecutive
            else _assign_waves_round_robin(workload.rows, n_waves)
        )
        saved_df = save(
            assigned_df,
            new_folder_path(self.spark, f"{action}-waves", self.folder),
            "wave",
        )
        wave_numbers = sorted(
            row.wave for row in saved_df.select("wave").distinct().collect()
        )
        return [
            saved_df.where(col("wave") == wave_no).drop("wave")
            for wave_no in wave_numbers
        ]


def _assign_waves_round_robin(rows: DataFrame, n_waves: int) -> DataFrame:
    """Assign whole range partitions to waves round-robin, so each region of a table is read by few waves."""
    version_columns = ["version"] if "version" in rows.columns else []
    n_partitions = n_waves * min(
        get_shuffle_partitions(rows.sparkSession), MAX_RUNS_PER_WAVE
    )
    partitioned_df = rows.repartitionByRange(
        n_partitions, *version_columns, *_identity_columns(rows)
    )
    return partitioned_df.withColumn("wave", spark_partition_id() % n_waves)


def _assign_waves_by_range(workload: Workload, n_waves: int) -> DataFrame:
    """Assign consecutive rows to waves by byte budget and object limit, exceeding the budget by less than one object."""
    df = workload.rows.withColumns(
        {"all": lit(0), "one": lit(1), "bytes": ifnull("size_bytes", lit(0))}
    )
    df = running_sum(df, ["all"], ["version"], "bytes", "bytes_so_far")
    wave = floor_div(
        col("bytes_so_far") - col("bytes"), ceil(workload.n_bytes / n_waves) or 1
    )
    if workload.n_objects > OBJECTS_PER_WAVE:
        df = running_sum(df, ["all"], ["version"], "one", "objects_so_far")
        wave += floor_div(col("objects_so_far") - 1, OBJECTS_PER_WAVE)
    return df.select(*workload.rows.columns, wave.alias("wave"))
