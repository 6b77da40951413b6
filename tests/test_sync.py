"""Test sync, migrate and mirror jobs, with a focus on the safeguards against unsafe deletes."""

import json
import os
import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from bucketframe.plans import run
from bucketframe.plans.ledger import ledger_totals, read_ledger
from bucketframe.plans.objects import write_objects
from bucketframe.plans.run import JobFailed, JobOptions, JobStopped, stop_after
from bucketframe.plans.sync import (
    MigrationUnfinished,
    migrate_live_bucket,
    mirror_bucket,
    sync_buckets,
)
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import BucketError
from bucketframe.sources.catalog import open_folder_bucket
from bucketframe.sources.table_bucket import TableBucket
from tests.buckets import (
    read_bucket_contents,
    collect_ledger_entries,
    make_bucket,
    make_objects_table,
    plain,
)
from tests.support import assert_same_rows

ORIGIN = {
    "new": (b"\xff\x00 not text", {"owner": "é", "note": ""}),
    "_empty": (b"", {}),
    "ab/c%20 d": (b"nested", {"a": "1"}),
    "same": (b"equal", {"only": "here"}),
    "stale": (b"newer", {}),
    "z": (b"too short for a prefix", {}),
}
DEST = plain(
    same=b"equal", stale=b"older", extra=b"not in the origin", NEW=b"another key"
)
MISSING_KEYS = ["new", "_empty", "ab/c%20 d"]
EXPECTED_DEST = DEST | {key: ORIGIN[key] for key in MISSING_KEYS}

BUCKET_KIND_PAIRS = [
    ("table", "table"),
    ("s3", "azure"),
    ("azure", "table"),
    ("table", "grid"),
]


@pytest.fixture
def buckets(spark, tmp_path):
    def make_buckets(
        origin_kind="table",
        dest_kind="table",
        origin=ORIGIN,
        dest=DEST,
        **dest_settings,
    ):
        return (
            make_bucket(spark, tmp_path, origin_kind, origin),
            make_bucket(spark, tmp_path, dest_kind, dest, **dest_settings),
        )

    return make_buckets


def make_write_callback(spark, bucket, step, contents):
    """Return a progress callback that writes the contents to the bucket once, right after the given step."""
    pending = [contents]

    def write_once(progress):
        if progress.step == step and pending:
            write_objects(
                spark.createDataFrame(make_objects_table(pending.pop())), bucket
            )

    return write_once


@pytest.mark.parametrize("kinds", BUCKET_KIND_PAIRS, ids="-to-".join)
def test_migration_moves_verified_objects_and_keeps_conflicts(buckets, kinds):
    origin, dest = buckets(*kinds)
    report = sync_buckets(origin, dest, delete=True)

    assert read_bucket_contents(dest) == EXPECTED_DEST
    assert read_bucket_contents(origin) == {key: ORIGIN[key] for key in ("stale", "z")}
    assert collect_ledger_entries(report.ledger) == {
        *((key, "copy", "ok") for key in MISSING_KEYS),
        *((key, "delete", "ok") for key in [*MISSING_KEYS, "same"]),
        ("stale", "delete", "conflict"),
    }


def test_sync_reports_counts_and_is_idempotent(buckets, tmp_path):
    origin, dest = buckets()
    first_report = sync_buckets(
        origin, dest, JobOptions(work_dir=str(tmp_path / "work"), tasks=3), verbose=True
    )
    second_report = sync_buckets(origin, dest)

    assert [
        first_report.counts[name]
        for name in ("n_origin", "n_dest", "n_missing", "copy_ok")
    ] == [5, 4, 3, 3]
    assert_same_rows(
        first_report.tables["missing"],
        [(key, len(ORIGIN[key][0])) for key in MISSING_KEYS],
    )
    assert_same_rows(ledger_totals(first_report.ledger), [("copy", "ok", 3, 17)])
    saved_report = json.loads(Path(first_report.folder, "report.json").read_text())
    assert (
        saved_report["succeeded"]
        and saved_report["counts"] == first_report.counts
        and saved_report["seconds"] > 0
    )
    assert second_report.ledger.isEmpty()
    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == (
        ORIGIN,
        EXPECTED_DEST,
    )


def test_dry_run_changes_nothing_even_with_delete(buckets):
    origin, dest = buckets()
    report = sync_buckets(origin, dest, JobOptions(dry_run=True), delete=True)

    assert collect_ledger_entries(report.ledger) == {
        (key, "copy", "planned") for key in MISSING_KEYS
    }
    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == (ORIGIN, DEST)


def test_key_only_verification_deletes_conflicts_and_style_none_includes_all_keys(
    buckets,
):
    origin, dest = buckets()
    sync_buckets(origin, dest, JobOptions(style=None), delete=True, verify="key")

    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == (
        {},
        ORIGIN | DEST,
    )


def test_failed_copy_is_recorded_and_blocks_all_deletes(buckets):
    origin, dest = buckets(max_object_bytes=6)
    with pytest.raises(JobFailed) as exc_info:
        sync_buckets(origin, dest, delete=True)

    ledger_df = exc_info.value.report.ledger
    assert collect_ledger_entries(ledger_df) == {
        ("new", "copy", "failed"),
        ("_empty", "copy", "ok"),
        ("ab/c%20 d", "copy", "ok"),
    }
    assert "6 bytes" in ledger_df.where("status = 'failed'").first().error_text
    assert read_bucket_contents(origin) == ORIGIN
    assert "new" not in read_bucket_contents(dest)


def test_object_without_recorded_copy_is_not_deleted(buckets, monkeypatch):
    origin, dest = buckets()
    original_put = dest.put
    monkeypatch.setattr(
        dest, "put", lambda objects: original_put(objects.where("object_key != 'new'"))
    )
    sync_buckets(origin, dest, delete=True, verify="key")

    assert read_bucket_contents(origin) == {key: ORIGIN[key] for key in ("new", "z")}


@pytest.mark.parametrize("kind", ["table", "grid", "azure"])
def test_objects_written_during_migration_are_not_deleted(spark, buckets, kind):
    origin, dest = buckets(kind)
    concurrent_writes = plain(
        late=b"arrived after the listing", new=b"overwritten after its copy"
    )
    report = sync_buckets(
        origin,
        dest,
        JobOptions(
            on_progress=make_write_callback(
                spark, origin, "comparison", concurrent_writes
            )
        ),
        delete=True,
    )

    assert read_bucket_contents(origin) == concurrent_writes | {
        key: ORIGIN[key] for key in ("stale", "z")
    }
    assert ("new", "delete", "conflict") in collect_ledger_entries(report.ledger)


def test_live_migration_propagates_overwrites_but_preserves_conflicting_dest_objects(
    spark, buckets
):
    origin, dest = buckets()
    concurrent_writes = plain(
        new=b"second version", same=b"second version", stale=b"second version"
    )
    reports = migrate_live_bucket(
        origin,
        dest,
        JobOptions(
            on_progress=make_write_callback(
                spark, origin, "comparison", concurrent_writes
            )
        ),
    )

    assert [report.counts["copy_ok"] for report in reports] == [3, 2, 0]
    assert read_bucket_contents(dest) == EXPECTED_DEST | {
        key: concurrent_writes[key] for key in ("new", "same")
    }
    assert read_bucket_contents(origin) == {
        "stale": concurrent_writes["stale"],
        "z": ORIGIN["z"],
    }


def test_live_migration_converges_or_reports_remaining_objects(spark, buckets):
    origin, dest = buckets(origin=plain(busy=b"0"), dest={})
    versions = iter(range(1, 14))

    def overwrite(progress):
        if progress.step == "listing" and (version := next(versions, None)):
            write_objects(
                spark.createDataFrame(make_objects_table(plain(busy=b"%d" % version))),
                origin,
            )

    with pytest.raises(
        MigrationUnfinished, match="1 objects are left in the origin after 2 passes"
    ):
        migrate_live_bucket(
            origin, buckets(dest={})[1], JobOptions(on_progress=overwrite), max_passes=2
        )
    reports = migrate_live_bucket(origin, dest, JobOptions(on_progress=overwrite))

    assert (len(reports), read_bucket_contents(origin), read_bucket_contents(dest)) == (
        13,
        {},
        plain(busy=b"13"),
    )


def test_migration_preserves_in_flight_put_committed_after_listing(
    spark, buckets, monkeypatch
):
    origin, dest = buckets(origin={}, dest={})
    original_next_batch = BatchTable._next_batch
    slow_put_staged = threading.Event()
    listing_done = threading.Event()

    def delayed_next_batch(batch_table):
        if threading.current_thread() is not threading.main_thread():
            slow_put_staged.set()
            listing_done.wait(120)
        return original_next_batch(batch_table)

    def finish_slow_put(progress):
        if progress.step == "listing":
            listing_done.set()
            slow_put.result()

    monkeypatch.setattr(BatchTable, "_next_batch", delayed_next_batch)
    with ThreadPoolExecutor(1) as pool:
        slow_put = pool.submit(
            write_objects,
            spark.createDataFrame(make_objects_table(plain(key=b"later"))),
            origin,
        )
        assert slow_put_staged.wait(120)
        write_objects(
            spark.createDataFrame(make_objects_table(plain(key=b"earlier"))), origin
        )
        report = sync_buckets(
            origin, dest, JobOptions(on_progress=finish_slow_put), delete=True
        )

    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == (
        plain(key=b"later"),
        plain(key=b"earlier"),
    )
    assert collect_ledger_entries(report.ledger) == {
        ("key", "copy", "ok"),
        ("key", "delete", "conflict"),
    }


@pytest.mark.parametrize("kinds", BUCKET_KIND_PAIRS)
def test_object_written_to_destination_after_listing_is_not_overwritten(
    spark, buckets, kinds
):
    origin, dest = buckets(*kinds, origin=plain(raced=b"ours", calm=b"ours"), dest={})
    options = JobOptions(
        on_progress=make_write_callback(spark, dest, "listing", plain(raced=b"theirs"))
    )
    report = sync_buckets(origin, dest, options, delete=True)

    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == (
        plain(raced=b"ours"),
        plain(raced=b"theirs", calm=b"ours"),
    )
    assert collect_ledger_entries(report.ledger) == {
        ("raced", "copy", "conflict"),
        ("calm", "copy", "ok"),
        ("calm", "delete", "ok"),
    }


def test_migration_from_s3_preserves_metadata_only_overwrite(spark, buckets):
    origin, dest = buckets("s3", origin=plain(key=b"body"), dest={})
    concurrent_writes = {"key": (b"body", {"reviewed": "yes"})}
    report = sync_buckets(
        origin,
        dest,
        JobOptions(
            on_progress=make_write_callback(spark, origin, "copy", concurrent_writes)
        ),
        delete=True,
    )

    assert (read_bucket_contents(origin), report.counts["delete_conflict"]) == (
        concurrent_writes,
        1,
    )


def test_digest_comparison_is_skipped_when_sizes_differ(buckets, monkeypatch):
    origin, dest = buckets(
        "s3",
        "azure",
        origin=plain(cut=b"whole", same=b"1"),
        dest=plain(cut=b"wh", same=b"1"),
    )
    original_digests = origin.digests
    digest_requests = []
    monkeypatch.setattr(
        origin,
        "digests",
        lambda entries, tasks: digest_requests.append(entries)
        or original_digests(entries, tasks),
    )
    report = sync_buckets(origin, dest, delete=True)

    assert_same_rows(digest_requests[0].select("object_key"), [("same",)])
    assert collect_ledger_entries(report.ledger) == {
        ("cut", "delete", "conflict"),
        ("same", "delete", "ok"),
    }


def test_migration_stopped_twice_has_no_data_loss_or_duplicate_copies(spark, buckets):
    objects = plain(**{f"key{number}": bytes([number]) for number in range(12)})
    origin, dest = buckets(origin=objects, dest={})
    copied_keys = []
    for step in ("copy", "delete"):
        with pytest.raises(JobStopped) as exc_info:
            sync_buckets(
                origin,
                dest,
                JobOptions(waves=3, on_progress=stop_after(step)),
                delete=True,
            )
        origin_contents = read_bucket_contents(origin)
        dest_contents = read_bucket_contents(dest)
        assert origin_contents | dest_contents == objects
        assert (
            0 < len(dest_contents if step == "copy" else origin_contents) < len(objects)
        )
        copied_keys += [
            key
            for key, action, _ in collect_ledger_entries(
                read_ledger(spark, exc_info.value.progress.folder)
            )
            if action == "copy"
        ]

    assert sync_buckets(origin, dest, delete=True).counts["copy_ok"] == 0
    assert sorted(copied_keys) == sorted(objects)
    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == ({}, objects)


@pytest.mark.parametrize(
    ("limit", "value"), [("OBJECTS_PER_WAVE", 4), ("BYTES_PER_WAVE", 40)]
)
def test_large_job_is_split_into_waves_each_recorded_in_ledger(
    spark, buckets, monkeypatch, limit, value
):
    monkeypatch.setattr(run, limit, value)
    monkeypatch.setattr(run, "MAX_RUNS_PER_WAVE", 2)
    origin, dest = buckets(
        origin=plain(**{f"key{number}": bytes(10) for number in range(12)}), dest={}
    )

    with pytest.raises(JobStopped) as exc_info:
        sync_buckets(origin, dest, JobOptions(on_progress=stop_after("copy")))

    dest_contents = read_bucket_contents(dest)
    assert (exc_info.value.progress.n_waves, len(dest_contents)) == (3, 4)
    assert collect_ledger_entries(
        read_ledger(spark, exc_info.value.progress.folder)
    ) == {(key, "copy", "ok") for key in dest_contents}


@pytest.mark.parametrize(
    "kinds", [("table", "table"), ("azure", "s3")], ids="-to-".join
)
def test_mirror_replaces_and_deletes_only_differing_objects(buckets, kinds):
    origin, dest = buckets(
        *kinds,
        origin=ORIGIN | plain(twin=b"equal"),
        dest=DEST | plain(twin=b"equal", y=b"skipped"),
    )
    report = mirror_bucket(origin, dest)

    assert collect_ledger_entries(report.ledger) == {
        *((key, "copy", "ok") for key in [*MISSING_KEYS, "same", "stale"]),
        *((key, "delete", "ok") for key in ("extra", "NEW")),
    }
    assert read_bucket_contents(dest) == {
        key: ORIGIN[key] for key in ORIGIN if key != "z"
    } | plain(twin=b"equal", y=b"skipped")
    assert mirror_bucket(origin, dest).ledger.isEmpty()


def test_invalid_buckets_are_rejected_before_any_write(spark, buckets, tmp_path):
    origin, dest = buckets()
    os.symlink(origin.location.removeprefix("file:"), tmp_path / "alias")
    options = JobOptions(work_dir=str(tmp_path / "work"))
    invalid_pairs = {
        "same bucket": (origin, TableBucket(spark, str(tmp_path / "alias"))),
        "one holds the other": (
            origin,
            TableBucket.create(spark, f"{origin.location}/inner"),
        ),
        "no bucket": (origin, TableBucket(spark, str(tmp_path / "absent"))),
        "plain table": (
            origin,
            TableBucket(spark, str(next(tmp_path.glob("*.parquet")))),
        ),
        "cannot be deleted": (
            open_folder_bucket(spark, str(tmp_path / "files"), create=True),
            dest,
        ),
    }
    for message, pair in invalid_pairs.items():
        with pytest.raises(BucketError, match=message):
            sync_buckets(*pair, options, delete=True)
    with pytest.raises(BucketError, match="work folder"):
        sync_buckets(origin, dest, JobOptions(work_dir=dest.location))
    assert not (tmp_path / "work").exists()


@pytest.mark.parametrize(
    "settings",
    [{"style": "octal"}, {"style": ""}, {"style": " all"}, {"tasks": 0}, {"waves": -1}],
)
def test_invalid_options_are_rejected(settings):
    with pytest.raises(ValueError):
        JobOptions(**settings)
