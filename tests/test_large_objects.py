"""Tests for jobs that copy and compare large objects in parts and small objects whole. All data is synthetic."""

from collections import Counter
from dataclasses import replace
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from bucketframe import (
    DigestStore,
    JobFailed,
    JobOptions,
    Splitting,
    copy_objects,
    export_bucket,
)
from bucketframe.plans.run import stop_after
from bucketframe.plans.sync import (
    CHANGED_WHILE_COMPARED,
    migrate_live_bucket,
    mirror_bucket,
    sync_buckets,
)
from bucketframe.sources.bucket import NO_SUCH_KEY, NOT_REPLACED
from bucketframe.sources.catalog import open_folder_bucket
from bucketframe.sources.store_client import NoSuchUploadError
from bucketframe.streaming.sync import ContinuousSync
from tests.buckets import (
    read_bucket_contents,
    collect_ledger_entries,
    make_bucket,
    make_objects_table,
    plain,
    put_objects_directly,
    inject_failures,
)
from tests.support import make_arrow_table, assert_same_rows

LARGE_BODY = Random(1).randbytes(200)
SWAPPED_PARTS_BODY = LARGE_BODY[50:100] + LARGE_BODY[:50] + LARGE_BODY[100:]
OPTIONS = JobOptions(
    style=None, tasks=4, retries=0, split=Splitting(over_bytes=100, part_bytes=50)
)


def count_calls_by_key(calls, method):
    return Counter(call["name"][1] for call in calls if call["name"][0] == method)


def keys(spark, *object_keys):
    return spark.createDataFrame(
        make_arrow_table(zip(object_keys), "object_key string")
    )


def test_migration_defers_deletes_after_failed_part_and_resumes_only_that_part(
    spark, tmp_path
):
    objects = plain(small=LARGE_BODY[:100], held=LARGE_BODY, swapped=LARGE_BODY) | {
        "large": (LARGE_BODY, {"owner": "é"})
    }
    origin = make_bucket(spark, tmp_path, "azure", objects)
    dest = make_bucket(
        spark, tmp_path, "s3", plain(held=LARGE_BODY, swapped=SWAPPED_PARTS_BODY)
    )
    origin_calls = inject_failures(origin, tmp_path, {})
    dest_calls = inject_failures(dest, tmp_path, {("put_part", "large", 3): 1})

    with pytest.raises(JobFailed) as exc_info:
        sync_buckets(origin, dest, OPTIONS, delete=True)
    assert not count_calls_by_key(origin_calls(), "delete")
    resume_options = replace(OPTIONS, resume=exc_info.value.report.folder)
    with pytest.raises(ValueError, match="these buckets and arguments"):
        sync_buckets(
            origin, dest, replace(resume_options, split=Splitting(100, 60)), delete=True
        )
    sync_buckets(origin, dest, resume_options, delete=True)

    assert (
        count_calls_by_key(origin_calls(), "open"),
        count_calls_by_key(dest_calls(), "put_part"),
    ) == ({"small": 1}, {"large": 5})
    assert (
        len(
            {
                call["task"]
                for call in origin_calls()
                if call["name"][:2] == ["read_range", "large"]
            }
        )
        > 2
    )
    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == (
        plain(swapped=LARGE_BODY),
        objects | plain(swapped=SWAPPED_PARTS_BODY),
    )


def test_mirror_overwrites_large_objects_and_skips_reads_on_rerun(spark, tmp_path):
    objects = plain(stale=LARGE_BODY, same=LARGE_BODY, small=b"new") | {
        "tagged": (LARGE_BODY, {"a": "1"})
    }
    origin = make_bucket(spark, tmp_path, "s3", objects)
    dest = make_bucket(
        spark,
        tmp_path,
        "azure",
        plain(
            stale=SWAPPED_PARTS_BODY, same=LARGE_BODY, small=b"old", tagged=LARGE_BODY
        ),
    )
    dest_calls = inject_failures(dest, tmp_path, {})
    digest_store = DigestStore(spark, str(tmp_path / "digests"))

    first_report, second_report = (
        mirror_bucket(origin, dest, OPTIONS, digest_store) for _ in range(2)
    )

    assert collect_ledger_entries(first_report.ledger) == {
        (key, "copy", "ok") for key in ("stale", "small", "tagged")
    }
    assert (second_report.counts["n_read"], second_report.counts["n_different"]) == (
        0,
        0,
    )
    assert (
        count_calls_by_key(dest_calls(), "put_part"),
        read_bucket_contents(dest),
    ) == ({"stale": 4, "tagged": 4}, objects)


def test_copy_objects_looks_up_sizes_and_overwrites_existing_objects(spark, tmp_path):
    origin = make_bucket(
        spark, tmp_path, "azure", plain(large=LARGE_BODY, small=b"new")
    )
    dest = make_bucket(spark, tmp_path, "s3", plain(large=b"old"))
    dest_calls = inject_failures(dest, tmp_path, {})
    report = copy_objects(
        keys(spark, "large", "small", "absent", "large", None), origin, dest, OPTIONS
    )

    expected_errors = [("large", None), ("small", None), ("absent", NO_SUCH_KEY)]
    assert_same_rows(report.ledger.select("object_key", "error_text"), expected_errors)
    assert (
        count_calls_by_key(dest_calls(), "put_part"),
        read_bucket_contents(dest),
    ) == ({"large": 4}, plain(large=LARGE_BODY, small=b"new"))


def test_multipart_copy_does_not_overwrite_existing_file(spark, tmp_path):
    origin = make_bucket(spark, tmp_path, "s3", plain(large=LARGE_BODY))
    folder = open_folder_bucket(spark, str(tmp_path / "files"), create=True)
    (tmp_path / "files" / "large").write_bytes(b"old")
    report = copy_objects(keys(spark, "large"), origin, folder, OPTIONS)

    assert_same_rows(
        report.ledger.select("status", "error_text"), [("failed", NOT_REPLACED)]
    )
    assert (tmp_path / "files" / "large").read_bytes() == b"old"


@pytest.mark.parametrize("kinds", [("azure", "s3"), ("s3", "table")], ids="-to-".join)
def test_live_migration_falls_back_to_streaming_when_object_changes_between_parts(
    spark, tmp_path, kinds
):
    origin = make_bucket(spark, tmp_path, kinds[0], plain(busy=LARGE_BODY))
    dest = make_bucket(spark, tmp_path, kinds[1], {})
    origin_calls = inject_failures(origin, tmp_path, {})
    updated_objects = {"busy": (LARGE_BODY[::-1], {"take": "2"})}
    dest_snapshots = []

    def overwrite_between_parts(progress):
        if (progress.step, progress.wave) == ("part", 1) and not dest_snapshots:
            assert progress.n_waves == 2
            put_objects_directly(origin, updated_objects)
        if progress.step == "copy":
            dest_snapshots.append(read_bucket_contents(dest))

    first_report, second_report, _ = migrate_live_bucket(
        origin, dest, replace(OPTIONS, waves=2, on_progress=overwrite_between_parts)
    )

    assert collect_ledger_entries(first_report.ledger) == {
        ("busy", "copy", "ok"),
        ("busy", "delete", "conflict"),
    }
    assert (
        first_report.counts["abort_ok"],
        second_report.counts["part_ok"],
        count_calls_by_key(origin_calls(), "open"),
    ) == (1, 4, {"busy": 1})
    assert (dest_snapshots, read_bucket_contents(origin)) == (
        [updated_objects, updated_objects],
        {},
    )
    if kinds[1] == "s3":
        with pytest.raises(NoSuchUploadError):
            dest._connect().put_part(
                "busy", first_report.tables["uploads"].first().upload_id, 1, b"late"
            )


def test_resumed_sync_falls_back_to_streaming_when_upload_has_expired(spark, tmp_path):
    origin = make_bucket(spark, tmp_path, "azure", plain(large=LARGE_BODY))
    dest = make_bucket(spark, tmp_path, "s3", {})
    inject_failures(dest, tmp_path, {("put_part", "large", 2): 1})
    with pytest.raises(JobFailed) as exc_info:
        sync_buckets(origin, dest, OPTIONS)
    assert not exc_info.value.report.counts["n_aborted"]
    dest._connect().abort_upload(
        "large", exc_info.value.report.tables["uploads"].first().upload_id
    )
    report = sync_buckets(
        origin, dest, replace(OPTIONS, resume=exc_info.value.report.folder)
    )

    assert (collect_ledger_entries(report.ledger), read_bucket_contents(dest)) == (
        {("large", "copy", "ok")},
        plain(large=LARGE_BODY),
    )


def test_origin_overwrite_during_comparison_preserves_preexisting_dest_object(
    spark, tmp_path, monkeypatch
):
    origin = make_bucket(spark, tmp_path, "s3", plain(busy=LARGE_BODY, small=b"new"))
    dest = make_bucket(spark, tmp_path, "azure", plain(busy=SWAPPED_PARTS_BODY))
    read_parts = origin.read_parts

    def overwrite_then_read_parts(*args):
        put_objects_directly(origin, plain(busy=LARGE_BODY + b"more"))
        return read_parts(*args)

    monkeypatch.setattr(origin, "read_parts", overwrite_then_read_parts)
    first_report, _ = migrate_live_bucket(origin, dest, OPTIONS)

    conflict_df = first_report.ledger.where("object_key = 'busy'").select(
        "status", "error_text"
    )
    assert_same_rows(conflict_df, [("conflict", CHANGED_WHILE_COMPARED)])
    assert (read_bucket_contents(origin), read_bucket_contents(dest)) == (
        plain(busy=LARGE_BODY + b"more"),
        plain(busy=SWAPPED_PARTS_BODY, small=b"new"),
    )


def test_export_uses_range_reads_for_large_objects(spark, tmp_path):
    objects = {"films/large": (LARGE_BODY, {"owner": "é"}), "small": (b"new", {})}
    origin = make_bucket(
        spark, tmp_path, "s3", objects | {"../outside": (LARGE_BODY, {})}
    )
    origin_calls = inject_failures(origin, tmp_path, {})
    folder = open_folder_bucket(spark, str(tmp_path / "files"), create=True)
    report = export_bucket(origin, folder, OPTIONS)

    assert (
        count_calls_by_key(origin_calls(), "open"),
        count_calls_by_key(origin_calls(), "read_range"),
    ) == ({"small": 1}, {"films/large": 4})
    assert (read_bucket_contents(folder), report.n_failed) == (objects, 1)


def test_continuous_sync_uploads_in_parts_and_records_object_as_copied_on_replay(
    spark, tmp_path
):
    (tmp_path / "arrivals").mkdir()
    pq.write_table(
        make_objects_table(plain(large=LARGE_BODY)), tmp_path / "arrivals" / "0.parquet"
    )
    dest = make_bucket(spark, tmp_path, "s3", {})
    dest_calls = inject_failures(dest, tmp_path, {})

    def make_job(**overrides):
        return ContinuousSync(
            str(tmp_path / "arrivals"),
            dest,
            str(tmp_path / "job"),
            replace(OPTIONS, **overrides),
        )

    with pytest.raises(StreamingQueryException, match="stopped after copy"):
        make_job(on_progress=stop_after("copy")).start().awaitTermination()
    assert count_calls_by_key(dest_calls(), "put_part") == {"large": 4}
    make_job().start().awaitTermination()

    assert read_bucket_contents(dest) == plain(large=LARGE_BODY)
    assert_same_rows(
        make_job().ledger().select("object_key", "outcome"), [("large", "copied")]
    )
