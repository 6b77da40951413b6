"""End-to-end CLI tests, from creating a bucket to emptying it."""

import re

import pytest

from bucketframe.cli import main
from tests.support import at, write_tables


@pytest.fixture
def run(spark, capsys):
    def run_command(*arguments, status=0):
        assert main([str(argument) for argument in arguments]) == status
        captured = capsys.readouterr()
        return captured.out + captured.err

    return run_command


def test_fill_migrate_export_and_empty(run, tmp_path):
    origin, dest = (
        run("create", tmp_path / name).strip() for name in ("origin", "dest")
    )

    assert "put_ok=100" in run(
        "fill", "--bucket", origin, "--size", 8, "--count", 1, "--style", "NUMERIC"
    )
    assert "copy_planned=100" in run(
        "sync", "--origin", origin, "--dest", dest, "--delete", "--dry-run", "--verbose"
    )
    assert re.search(
        "copy_ok=100.*delete_ok=100.*objects/s",
        run("sync", "--origin", origin, "--dest", dest, "--delete", "--tasks", 2),
    )
    assert "copy_ok=100" in run(
        "export", "--bucket", dest, "--folder", tmp_path / "files"
    )
    assert "n_objects=100, total_bytes=800" in run(
        "list", "--bucket", f"folder:{tmp_path / 'files'}", "--summary"
    )
    assert "delete_ok=100" in run("empty", "--bucket", dest)
    assert "n_objects=0" in run("list", "--bucket", dest, "--style", "none")


def test_validation_errors_exit_with_status_2(run, tmp_path):
    bucket = run("create", tmp_path / "bucket").strip()

    assert "same bucket" in run(
        "mirror", "--origin", bucket, "--dest", bucket, status=2
    )
    assert "size must be" in run(
        "fill", "--bucket", bucket, "--size", 3, "--count", 1, status=2
    )
    assert "cloud_region" in run("empty", "--bucket", "s3://logs", status=2)


def test_query_writes_result_to_new_folder(spark, run, awkward_dir, tmp_path):
    run(
        "query",
        "list_bucket_summary",
        "--data",
        awkward_dir,
        "--output",
        tmp_path / "summary",
    )
    assert spark.read.parquet(str(tmp_path / "summary")).count() == 6


def test_manifest_diff_multipart_copy_sync_log_and_audit(spark, run, tmp_path):
    origin, dest = (
        run("create", tmp_path / name).strip() for name in ("origin", "dest")
    )
    bucket_args = "--origin", origin, "--dest", dest
    run("fill", "--bucket", origin, "--size", 8, "--count", 1, "--style", "numeric")

    for name, bucket in (("full", origin), ("none", dest)):
        run("manifest", "--bucket", bucket, "--output", tmp_path / name, "--shards", 2)
    manifest_args = "--origin", tmp_path / "full", "--dest", tmp_path / "none"
    assert "n_missing=100" in run(
        "diff", *manifest_args, "--output", tmp_path / "missing"
    )
    assert re.search(
        "part_ok=300.*copy_ok=100",
        run("copy-in-parts", *bucket_args, "--part-bytes", 3, "--retries", 0),
    )

    tables_dir = write_tables(
        tmp_path / "tables",
        origin_writes=[(1, "no checksum", 5, b"plain", None, at(0))],
    )
    log_args = (
        "--writes",
        f"{tables_dir}/origin_writes.parquet",
        "--state",
        tmp_path / "state",
    )
    assert "last finished date: 2025-03-01" in run("sync-log", *bucket_args, *log_args)
    assert re.search(
        "n_objects=101.*n_invalid=1",
        run("audit", "--bucket", dest, "--part-bytes", 5, status=1),
    )
    assert "delete_ok=100" in run(
        "sync-log",
        *bucket_args,
        *log_args,
        "--cut-over",
        "--split-over",
        4,
        "--part-bytes",
        5,
    )
