"""The command line: `python -m bucketframe JOB ...`, or the same through `spark-submit`."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import SparkSession
from pyspark.sql.functions import count

from bucketframe.functions.styles import ALPHABETS, DEFAULT_STYLE
from bucketframe.operators.diff import missing_in_manifests
from bucketframe.operators.parts import DEFAULT_PART_BYTES, Splitting
from bucketframe.plans.audit import audit_bucket
from bucketframe.plans.empty import empty_bucket
from bucketframe.plans.export import export_bucket
from bucketframe.plans.fill import fill_bucket
from bucketframe.plans.listing import list_bucket, list_to_shards, list_with_progress
from bucketframe.plans.parts import copy_in_parts
from bucketframe.plans.run import JobFailed, JobOptions, Report
from bucketframe.plans.saved_syncs import run_saved_syncs
from bucketframe.plans.sync import (
    MigrationUnfinished,
    migrate_live_bucket,
    mirror_bucket,
    mirror_keys,
    sync_buckets,
)
from bucketframe.plans.write_log import WriteLogSync
from bucketframe.queries import all_queries
from bucketframe.sources.bucketed_manifests import open_bucketed_manifest
from bucketframe.sources.catalog import open_folder_bucket, open_bucket
from bucketframe.sources.digest_store import DigestStore
from bucketframe.sources.scratch import save_with_metrics
from bucketframe.sources.table_bucket import TableBucket
from bucketframe.sources.tables import stream_parquet
from bucketframe.streaming.mirror import ContinuousMirror

ALL_KEYS_STYLE = "none"
SUCCESS, SOME_FAILED, REFUSED = 0, 1, 2

_ADDRESS_HELP = "s3://NAME?region=R, grid://NAME?endpoint=URL, azure://NAME?account=A, table:PATH or folder:PATH"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if some operations failed and 2 if the job was refused."""
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("bucketframe").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(
        f"bucketframe {arguments.command}"
    ).getOrCreate()
    try:
        return arguments.run(spark, arguments)
    except JobFailed as failure:
        return _print_report(failure.report)
    except ValueError as refusal:
        print(f"error: {refusal}", file=sys.stderr)
        return REFUSED


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="bucketframe", description="Manage object-store buckets with Spark."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    def command(
        run, *buckets: str, style: str | None = DEFAULT_STYLE, changes: bool = True
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        added = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        added.set_defaults(
            run=run,
            style=None,
            dry_run=False,
            waves=None,
            retries=JobOptions.retries,
            resume=None,
        )
        for bucket in buckets:
            added.add_argument(
                f"--{bucket}", required=True, metavar="ADDRESS", help=_ADDRESS_HELP
            )
        if style:
            styles = [*ALPHABETS, ALL_KEYS_STYLE]
            added.add_argument(
                "--style",
                default=style,
                type=str.lower,
                choices=styles,
                help=f"default: {style}",
            )
        added.add_argument(
            "--tasks",
            type=int,
            help="parallel tasks (default: from the amount of work)",
        )
        added.add_argument(
            "--work-dir",
            help="where to make the run's folder (default: spark.checkpoint.dir)",
        )
        if changes:
            added.add_argument(
                "--dry-run",
                action="store_true",
                help="record what would be done and change nothing",
            )
            added.add_argument(
                "--waves", type=int, help="store the work in this many steps"
            )
            added.add_argument(
                "--retries", type=int, help="further attempts at failures that may pass"
            )
            added.add_argument(
                "--resume",
                metavar="RUN_FOLDER",
                help="go on from an earlier run without listing again",
            )
        return added

    def in_parts(added: argparse.ArgumentParser) -> None:
        added.add_argument(
            "--part-bytes",
            type=int,
            default=DEFAULT_PART_BYTES,
            help="default: %(default)s",
        )

    def comparing(added: argparse.ArgumentParser) -> None:
        added.add_argument(
            "--digests",
            metavar="PATH",
            help="keep digests here, to read unchanged objects only once",
        )

    listing = command(_list, "bucket", changes=False)
    manner = listing.add_mutually_exclusive_group()
    manner.add_argument("--summary", action="store_true", help="only count the objects")
    manner.add_argument(
        "--progress",
        action="store_true",
        help="store each prefix's count while listing",
    )

    sync = command(_sync, "origin", "dest")
    sync.add_argument(
        "--delete",
        action="store_true",
        help="then delete the origin's objects: a migration",
    )
    sync.add_argument(
        "--verify",
        choices=["content", "key"],
        default="content",
        help="what must match to delete",
    )
    sync.add_argument(
        "--verbose", action="store_true", help="also store the missing keys as a table"
    )

    live = command(_migrate_live, "origin", "dest")
    live.add_argument(
        "--max-passes",
        type=int,
        help="fail if objects are left after this many (default: no limit)",
    )
    mirror = command(_mirror, "origin", "dest")
    for added in (sync, live, mirror):
        comparing(added)

    keyed = command(_mirror_keys, "origin", "dest")
    keyed.add_argument(
        "--keys",
        required=True,
        metavar="PATH",
        help="Parquet table with a column object_key",
    )
    follow = command(_follow, "origin", "dest", changes=False)
    follow.add_argument(
        "--notices",
        required=True,
        metavar="PATH",
        help="folder of Parquet files with an object_key",
    )
    follow.add_argument(
        "--state",
        required=True,
        metavar="PATH",
        help="folder that records the handled notices",
    )
    follow.add_argument(
        "--every",
        help="go on at this interval, such as '5 minutes' (default: stop when caught up)",
    )

    logged = command(_sync_log, "origin", "dest", changes=False)
    logged.add_argument(
        "--writes",
        required=True,
        metavar="PATH",
        help="Parquet table of the origin's writes",
    )
    logged.add_argument(
        "--state",
        required=True,
        metavar="PATH",
        help="folder that records the finished dates",
    )
    extent = logged.add_mutually_exclusive_group()
    extent.add_argument(
        "--before",
        type=date.fromisoformat,
        help="the first date to leave out (default: today in UTC)",
    )
    extent.add_argument(
        "--cut-over",
        action="store_true",
        help="take the whole log, then delete the origin's objects",
    )
    comparing(logged)
    export = command(_export, "bucket", style=ALL_KEYS_STYLE)
    export.add_argument("--folder", required=True, metavar="PATH")
    for added in (sync, live, mirror, keyed, follow, logged, export):
        over = "copy and compare objects of more bytes in parts (default: %(default)s)"
        added.add_argument(
            "--split-over", type=int, default=Splitting.over_bytes, help=over
        )
        in_parts(added)

    manifest = command(_manifest, "bucket", changes=False)
    manifest.add_argument("--output", required=True, metavar="PATH")
    manifest.add_argument(
        "--shards",
        type=int,
        required=True,
        help="the same for all manifests that are compared",
    )
    diff = commands.add_parser("diff", help=_diff.__doc__)
    diff.set_defaults(run=_diff)
    for name in ("origin", "dest", "output"):
        diff.add_argument(f"--{name}", required=True, metavar="PATH")

    command(_empty, "bucket")

    fill = command(_fill, "bucket")
    fill.add_argument(
        "--size", type=int, required=True, help="bytes per object, at least 4"
    )
    fill.add_argument(
        "--count", type=int, required=True, help="objects wanted; rounded up per prefix"
    )
    for added in (
        fill,
        command(_copy_in_parts, "origin", "dest"),
        command(_audit, "bucket", changes=False),
    ):
        in_parts(added)

    saved = command(_saved_syncs, style=None)
    saved.add_argument(
        "--rules", required=True, metavar="PATH", help="Parquet table of sync rules"
    )
    saved.add_argument(
        "--configs",
        required=True,
        metavar="PATH",
        help="Parquet table of bucket settings",
    )

    create = commands.add_parser("create", help=_create.__doc__)
    create.set_defaults(run=_create)
    create.add_argument("path")
    create.add_argument(
        "--base", metavar="PATH", help="Parquet table of objects to start from"
    )

    query = commands.add_parser("query", help=_query.__doc__)
    query.set_defaults(run=_query)
    query.add_argument("name", choices=sorted(all_queries()), metavar="NAME")
    query.add_argument(
        "--data", required=True, metavar="PATH", help="folder of saved tables"
    )
    query.add_argument(
        "--output",
        metavar="PATH",
        help="new Parquet folder for the result (default: show some rows)",
    )
    return parser


def _options(arguments: argparse.Namespace) -> JobOptions:
    style = None if arguments.style == ALL_KEYS_STYLE else arguments.style
    settings = ("dry_run", "tasks", "waves", "work_dir", "retries", "resume")
    split = (
        Splitting(arguments.split_over, arguments.part_bytes)
        if "split_over" in arguments
        else Splitting()
    )
    return JobOptions(
        style, split=split, **{name: getattr(arguments, name) for name in settings}
    )


def _digests(spark: SparkSession, arguments: argparse.Namespace) -> DigestStore | None:
    return DigestStore(spark, arguments.digests) if arguments.digests else None


def _print_report(*reports: Report) -> int:
    print(*reports, sep="\n")
    return SOME_FAILED if any(report.n_failed for report in reports) else SUCCESS


def _list(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Save a bucket's listing as a manifest."""
    bucket = open_bucket(spark, arguments.bucket)
    if arguments.progress:
        return _print_report(list_with_progress(bucket, _options(arguments)))
    return _print_report(
        list_bucket(bucket, _options(arguments), summary=arguments.summary)
    )


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Copy the objects that the destination lacks."""
    buckets = open_bucket(spark, arguments.origin), open_bucket(spark, arguments.dest)
    flags = {
        "delete": arguments.delete,
        "verify": arguments.verify,
        "verbose": arguments.verbose,
    }
    return _print_report(
        sync_buckets(
            *buckets, _options(arguments), **flags, digests=_digests(spark, arguments)
        )
    )


def _sync_log(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Sync once, and from then on carry over the writes that the origin has logged."""
    buckets = open_bucket(spark, arguments.origin), open_bucket(spark, arguments.dest)
    replica = WriteLogSync(*buckets, arguments.state, _options(arguments))
    writes = spark.read.parquet(arguments.writes)
    if arguments.cut_over:
        reports = replica.cut_over(writes, _digests(spark, arguments))
    else:
        reports = replica.catch_up(writes, arguments.before or datetime.now(UTC).date())
    print(f"last finished date: {replica.last_date()}")
    return _print_report(*reports)


def _copy_in_parts(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Copy the objects that the destination lacks as byte ranges, many at once."""
    buckets = open_bucket(spark, arguments.origin), open_bucket(spark, arguments.dest)
    return _print_report(
        copy_in_parts(*buckets, arguments.part_bytes, _options(arguments))
    )


def _manifest(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Save a bucket's listing in sorted shards, for comparisons without a shuffle."""
    bucket = open_bucket(spark, arguments.bucket)
    return _print_report(
        list_to_shards(bucket, arguments.output, arguments.shards, _options(arguments))
    )


def _diff(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Save the entries of one sharded manifest whose key another lacks."""
    manifests = (
        open_bucketed_manifest(spark, path)
        for path in (arguments.origin, arguments.dest)
    )
    _, totals = save_with_metrics(
        missing_in_manifests(*manifests), arguments.output, n_missing=count("*")
    )
    print(f"n_missing={totals['n_missing']}; see {arguments.output}")
    return SUCCESS


def _migrate_live(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Migrate a bucket that is still being written to, in repeated passes."""
    buckets = open_bucket(spark, arguments.origin), open_bucket(spark, arguments.dest)
    settings = _options(arguments), arguments.max_passes, _digests(spark, arguments)
    try:
        return _print_report(*migrate_live_bucket(*buckets, *settings))
    except MigrationUnfinished as unfinished:
        _print_report(*unfinished.reports)
        print(unfinished, file=sys.stderr)
        return SOME_FAILED


def _mirror(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Make the destination equal the origin."""
    buckets = open_bucket(spark, arguments.origin), open_bucket(spark, arguments.dest)
    return _print_report(
        mirror_bucket(*buckets, _options(arguments), _digests(spark, arguments))
    )


def _mirror_keys(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Make the destination equal the origin under some keys, without listing."""
    buckets = open_bucket(spark, arguments.origin), open_bucket(spark, arguments.dest)
    return _print_report(
        mirror_keys(spark.read.parquet(arguments.keys), *buckets, _options(arguments))
    )


def _follow(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Mirror the keys that the origin's change notices name, as they arrive."""
    buckets = open_bucket(spark, arguments.origin), open_bucket(spark, arguments.dest)
    mirror = ContinuousMirror(*buckets, arguments.state, _options(arguments))
    try:
        mirror.start(
            stream_parquet(spark, arguments.notices, "object_key string"),
            arguments.every,
        ).awaitTermination()
    except StreamingQueryException as failure:
        print(failure, file=sys.stderr)
        return SOME_FAILED
    print(f"n_changes={mirror.changes().count()}; see {arguments.state}")
    return SUCCESS


def _empty(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Delete a bucket's objects."""
    return _print_report(
        empty_bucket(open_bucket(spark, arguments.bucket), _options(arguments))
    )


def _fill(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Top a bucket up with checksummed test objects."""
    bucket = open_bucket(spark, arguments.bucket)
    report = fill_bucket(
        bucket,
        arguments.size,
        arguments.count,
        _options(arguments),
        part_bytes=arguments.part_bytes,
    )
    return _print_report(report)


def _audit(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Check every object against the checksum in its last four bytes."""
    report = audit_bucket(
        open_bucket(spark, arguments.bucket),
        _options(arguments),
        part_bytes=arguments.part_bytes,
    )
    print(report)
    return SOME_FAILED if report.counts["n_invalid"] else SUCCESS


def _export(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Copy a bucket into a plain folder tree."""
    bucket = open_bucket(spark, arguments.bucket)
    folder = open_folder_bucket(spark, arguments.folder, create=not arguments.dry_run)
    return _print_report(export_bucket(bucket, folder, _options(arguments)))


def _saved_syncs(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a table of sync rules."""
    rules = spark.read.parquet(arguments.rules)
    configs = spark.read.parquet(arguments.configs)
    outcomes = run_saved_syncs(rules, configs, _options(arguments))
    outcomes.orderBy("rule_id").show(outcomes.count(), truncate=False)
    return SUCCESS if outcomes.where("outcome != 'done'").isEmpty() else SOME_FAILED


def _create(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Make a new table bucket."""
    print(f"table:{TableBucket.create(spark, arguments.path, arguments.base).location}")
    return SUCCESS


def _query(spark: SparkSession, arguments: argparse.Namespace) -> int:
    """Run a named report or drill over a folder of saved tables."""
    result = all_queries()[arguments.name](spark, arguments.data)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(truncate=60)
    return SUCCESS
