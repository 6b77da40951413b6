"""Tests for mirroring specific keys, in batch or from a stream of change notifications. All data is synthetic."""

from collections import Counter
from dataclasses import replace

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bucketframe import JobFailed, JobOptions, mirror_keys
from bucketframe.cli import main
from bucketframe.plans.run import stop_after
from bucketframe.sources.tables import stream_parquet
from bucketframe.streaming.mirror import ContinuousMirror
from tests.buckets import (
    read_bucket_contents,
    collect_ledger_entries,
    make_bucket,
    plain,
    put_objects_directly,
    inject_failures,
)
from tests.support import make_arrow_table, assert_same_rows

SCHEMA = "object_key string"
OPTIONS = JobOptions(retries=0)


def make_key_table(*keys):
    return make_arrow_table(zip(keys), SCHEMA)


def test_mirror_keys_changes_only_requested_keys_and_deduplicates_lookups(
    spark, tmp_path
):
    tagged = {"tagged": (b"1", {"owner": "é"})}
    origin = make_bucket(
        spark,
        tmp_path,
        "s3",
        plain(new=b"1", hot=b"2", same=b"1", unasked=b"2", z=b"1") | tagged,
    )
    unchanged = plain(same=b"1", unasked=b"1", foreign=b"1", y=b"1")
    dest = make_bucket(
        spark, tmp_path, "azure", unchanged | plain(hot=b"1", tagged=b"1", gone=b"1")
    )
    covered_keys = ["new", "hot", "same", "tagged", "gone", "nowhere"]
    keys_df = spark.createDataFrame(
        make_key_table(*covered_keys, *["hot"] * 500, "y", "z", "", None)
    )
    call_logs = [inject_failures(bucket, tmp_path, {}) for bucket in (origin, dest)]

    dry_run_report = mirror_keys(keys_df, origin, dest, replace(OPTIONS, dry_run=True))
    report = mirror_keys(keys_df, origin, dest, OPTIONS)

    for calls in call_logs:
        lookup_counts = Counter(
            tuple(call["name"])
            for call in calls()
            if call["name"][0] in ("stat", "list")
        )
        assert lookup_counts == {("stat", key): 2 for key in covered_keys}
    changes = {("new", "copy"), ("hot", "copy"), ("tagged", "copy"), ("gone", "delete")}
    assert collect_ledger_entries(dry_run_report.ledger) == {
        (*change, "planned") for change in changes
    }
    assert collect_ledger_entries(report.ledger) == {
        (*change, "ok") for change in changes
    }
    assert read_bucket_contents(dest) == unchanged | plain(new=b"1", hot=b"2") | tagged


def test_concurrent_delete_is_a_conflict_but_failed_copy_blocks_deletes(
    spark, tmp_path
):
    origin = make_bucket(spark, tmp_path, "azure", plain(brief=b"1", unlucky=b"1"))
    dest = make_bucket(spark, tmp_path, "s3", plain(gone=b"1"))
    keys_df = spark.createDataFrame(make_key_table("brief", "unlucky", "gone"))
    dest_calls = inject_failures(dest, tmp_path, {("put", "unlucky"): 1})

    def delete_after_lookup(progress):
        if progress.step == "listing":
            origin._connect().delete("brief", None)

    with pytest.raises(JobFailed, match="1 operations failed") as exc_info:
        mirror_keys(
            keys_df, origin, dest, replace(OPTIONS, on_progress=delete_after_lookup)
        )
    assert not any(call["name"][0] == "delete" for call in dest_calls())
    report = mirror_keys(
        keys_df, origin, dest, replace(OPTIONS, resume=exc_info.value.report.folder)
    )

    expected = {
        ("brief", "copy", "conflict"),
        ("unlucky", "copy", "ok"),
        ("gone", "delete", "ok"),
    }
    assert (collect_ledger_entries(report.ledger), read_bucket_contents(dest)) == (
        expected,
        plain(unlucky=b"1"),
    )


def test_continuous_mirror_handles_restart_and_stale_notifications(spark, tmp_path):
    origin = make_bucket(spark, tmp_path, "s3", plain(kept=b"1", brief=b"1"))
    dest = make_bucket(spark, tmp_path, "table", plain(back=b"old"))
    notifications_dir = tmp_path / "notices"
    state_dir = str(tmp_path / "job")
    notifications_dir.mkdir()

    def run_mirror(target=dest, **overrides):
        mirror = ContinuousMirror(
            origin, target, state_dir, replace(OPTIONS, **overrides)
        )
        mirror.start(
            stream_parquet(spark, str(notifications_dir), SCHEMA)
        ).awaitTermination()
        return mirror.changes().select("batch", "object_key", "action_type")

    pq.write_table(
        make_key_table("kept", "brief", "back"), notifications_dir / "0.parquet"
    )
    with pytest.raises(StreamingQueryException, match="stopped after copy"):
        run_mirror(on_progress=stop_after("copy"))
    run_mirror()
    put_objects_directly(origin, plain(back=b"new"))
    origin._connect().delete("brief", None)
    pq.write_table(
        make_key_table("back", "brief", "kept", "back"), notifications_dir / "1.parquet"
    )

    first_batch = [(0, "kept", "copy"), (0, "brief", "copy"), (0, "back", "delete")]
    assert_same_rows(
        run_mirror(), [*first_batch, (1, "back", "copy"), (1, "brief", "delete")]
    )
    assert read_bucket_contents(dest) == plain(kept=b"1", back=b"new")
    with pytest.raises(ValueError, match="other buckets"):
        run_mirror(make_bucket(spark, tmp_path, "azure", {}))


def test_mirror_keys_and_follow_cli_commands(spark, tmp_path, capsys):
    origin = make_bucket(spark, tmp_path, "table", plain(new=b"1"))
    dest = make_bucket(spark, tmp_path, "table", plain(gone=b"1"))
    bucket_args = (
        "--origin",
        f"table:{origin.location}",
        "--dest",
        f"table:{dest.location}",
    )
    keys_path = str(tmp_path / "keys.parquet")
    pq.write_table(make_key_table("new", "gone"), keys_path)

    assert main(["mirror-keys", *bucket_args, "--keys", keys_path, "--dry-run"]) == 0
    assert (
        main(
            [
                "follow",
                *bucket_args,
                "--notices",
                keys_path,
                "--state",
                str(tmp_path / "job"),
            ]
        )
        == 0
    )

    stdout = capsys.readouterr().out
    assert "copy_planned=1, delete_planned=1" in stdout and "n_changes=2" in stdout
    assert read_bucket_contents(dest) == plain(new=b"1")
