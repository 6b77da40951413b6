"""Test retries, resumed runs and writes batched into waves. All objects and failures are synthetic."""

import re

import pyarrow.parquet as pq
import pytest

from bucketframe.plans import run
from bucketframe.plans.empty import empty_bucket
from bucketframe.plans.ledger import read_attempts, read_ledger
from bucketframe.plans.objects import copy_objects, delete_objects, write_objects
from bucketframe.plans.run import JobFailed, JobOptions, JobStopped, stop_after
from bucketframe.plans.sync import sync_buckets
from tests.buckets import (
    read_bucket_contents,
    collect_ledger_entries,
    make_bucket,
    make_objects_table,
    plain,
    inject_failures,
)
from tests.support import assert_same_rows, get_physical_plan, spark_settings

OBJECTS = plain(calm=b"1", shaky=b"2", stubborn=b"3")


def options(**overrides):
    return JobOptions(style=None, pause_seconds=0, **overrides)


def count_list_calls(*call_logs):
    return sum(
        call["name"] == ["list"] for get_calls in call_logs for call in get_calls()
    )


def test_transient_failures_are_retried_in_smaller_waves_without_relisting(
    spark, tmp_path
):
    origin = make_bucket(spark, tmp_path, "s3", OBJECTS)
    dest = make_bucket(spark, tmp_path, "azure", {})
    get_origin_calls = inject_failures(
        origin, tmp_path, {("open", "shaky"): 1, ("delete", "calm"): 1}
    )
    get_dest_calls = inject_failures(dest, tmp_path, {("create", "stubborn"): 2})
    report = sync_buckets(origin, dest, options(tasks=2), delete=True)

    assert (
        read_bucket_contents(dest),
        count_list_calls(get_origin_calls),
        report.n_failed,
    ) == (OBJECTS, 1, 0)
    assert sum(call["name"] == ["create", "calm"] for call in get_dest_calls()) == 1
    assert collect_ledger_entries(report.ledger) == {
        (key, action, "ok") for key in OBJECTS for action in ("copy", "delete")
    }
    assert [
        report.counts[name] for name in ("copy_ok", "copy_retried", "delete_retried")
    ] == [3, 3, 1]
    retries_df = read_attempts(spark, report.folder).where("attempt > 1")
    assert_same_rows(
        retries_df.select("object_key", "action_type", "attempt", "n_tasks", "status"),
        [
            ("shaky", "copy", 2, 1, "ok"),
            ("stubborn", "copy", 2, 1, "failed"),
            ("stubborn", "copy", 3, 1, "ok"),
            ("calm", "delete", 2, 1, "ok"),
        ],
    )


def test_persistent_copy_failure_blocks_deletes_until_copy_succeeds_on_resume(
    spark, tmp_path
):
    origin = make_bucket(spark, tmp_path, "s3", OBJECTS)
    dest = make_bucket(spark, tmp_path, "azure", {})
    failures = {("create", "stubborn"): 2, ("delete", "shaky"): 2}
    call_logs = [
        inject_failures(bucket, tmp_path, failures) for bucket in (origin, dest)
    ]

    def run_failing_migration(resume):
        with pytest.raises(JobFailed) as exc_info:
            sync_buckets(origin, dest, options(retries=1, resume=resume), delete=True)
        return exc_info.value.report

    first_report = run_failing_migration(None)
    assert collect_ledger_entries(first_report.ledger) == {
        ("calm", "copy", "ok"),
        ("shaky", "copy", "ok"),
        ("stubborn", "copy", "failed"),
    }
    # If a copy is removed from the destination between runs, the origin object must not be deleted.
    delete_objects(spark.sql("SELECT 'calm' AS object_key"), dest)
    second_report = run_failing_migration(first_report.folder)
    third_report = sync_buckets(
        origin, dest, options(resume=second_report.folder), delete=True
    )

    assert [
        (report.counts["copy_ok"], report.counts["delete_ok"])
        for report in (second_report, third_report)
    ] == [(1, 1), (0, 1)]
    unsuccessful_entries = {
        entry
        for entry in collect_ledger_entries(third_report.ledger)
        if entry[2] != "ok"
    }
    assert (
        third_report.ledger.count(),
        unsuccessful_entries,
        count_list_calls(*call_logs),
    ) == (6, {("calm", "delete", "conflict")}, 2)
    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == (
        plain(calm=b"1"),
        plain(shaky=b"2", stubborn=b"3"),
    )
    with pytest.raises(ValueError, match="not the folder of a run of this job"):
        empty_bucket(origin, options(resume=third_report.folder))


def test_resumed_migration_does_not_rely_on_stale_destination_listing(spark, tmp_path):
    origin, dest = (
        make_bucket(spark, tmp_path, "table", plain(kept=b"1", lost=b"2")) for _ in "od"
    )
    dry_run_report = sync_buckets(origin, dest, options(dry_run=True), delete=True)
    delete_objects(spark.sql("SELECT 'lost' AS object_key"), dest)
    report = sync_buckets(
        origin, dest, options(resume=dry_run_report.folder), delete=True
    )

    assert collect_ledger_entries(report.ledger) == {
        ("kept", "delete", "ok"),
        ("lost", "delete", "conflict"),
    }
    assert read_bucket_contents(origin) == plain(lost=b"2")


def test_retries_failed_deletes_but_not_missing_keys(spark, tmp_path):
    bucket = make_bucket(spark, tmp_path, "s3", OBJECTS)
    dest = make_bucket(spark, tmp_path, "azure", {})
    get_calls = inject_failures(
        bucket, tmp_path, {("delete_many",): 9, ("delete", "stubborn"): 2}
    )
    delete_report = empty_bucket(bucket, options())
    copy_report = copy_objects(
        spark.sql("SELECT 'calm' AS object_key"), bucket, dest, options()
    )

    assert (
        collect_ledger_entries(delete_report.ledger),
        count_list_calls(get_calls),
    ) == ({(key, "delete", "ok") for key in OBJECTS}, 1)
    assert_same_rows(
        read_attempts(spark, copy_report.folder).select("attempt", "error_text"),
        [(1, "no such key")],
    )


@pytest.mark.parametrize("source", ["parquet", "joined"])
def test_stopped_write_keeps_completed_size_limited_waves_without_shuffling_bodies(
    spark, tmp_path, monkeypatch, source
):
    files = [
        plain(a1=bytes(30), a2=bytes(5)),
        plain(b1=bytes(5), b2=bytes(39), b3=bytes(1)),
        plain(c1=bytes(40)),
    ]
    (tmp_path / "input").mkdir()
    for number, objects in enumerate(files):
        pq.write_table(
            make_objects_table(objects), tmp_path / "input" / f"{number}.parquet"
        )
    input_df = spark.read.parquet(str(tmp_path / "input"))
    expected = files[0] | files[1] | files[2]
    if source == "joined":
        extra_df = spark.sql("SELECT 'd1' AS object_key")
        input_df = input_df.join(extra_df, "object_key", "full").selectExpr(
            "object_key", "ifnull(body, X'') AS body"
        )
        expected |= plain(d1=b"")

    bucket = make_bucket(spark, tmp_path, "table", {})
    plans = []
    original_put = bucket.put
    monkeypatch.setattr(
        bucket,
        "put",
        lambda objects: plans.append(get_physical_plan(objects))
        or original_put(objects),
    )
    monkeypatch.setattr(run, "BYTES_PER_WAVE", 40)
    with spark_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), pytest.raises(JobStopped) as exc_info:
        write_objects(input_df, bucket, JobOptions(on_progress=stop_after("put")))

    written = read_bucket_contents(bucket)
    folder = exc_info.value.progress.folder
    assert (
        sorted(written) == ["a1", "a2", "b1"]
        if source == "parquet"
        else 0 < len(written) < len(expected)
    )
    assert collect_ledger_entries(read_ledger(spark, folder)) == {
        (key, "put", "ok") for key in written
    }
    assert not any(
        "body#" in columns
        for columns in re.findall(r"\) Exchange\nInput \[\d+\]: (.*)", plans[0])
    )

    report = write_objects(input_df, bucket, JobOptions(resume=folder))
    assert (report.counts["put_ok"], read_bucket_contents(bucket)) == (
        len(expected) - len(written),
        expected,
    )
