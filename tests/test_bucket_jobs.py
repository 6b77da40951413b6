"""Tests for the list, empty, fill and export jobs, and for jobs that take explicit object keys."""

import re
from collections import Counter

import pytest

from bucketframe.plans.empty import empty_bucket
from bucketframe.plans.export import export_bucket
from bucketframe.plans.fill import fill_bucket
from bucketframe.plans.listing import list_bucket, list_with_progress
from bucketframe.plans.objects import (
    copy_objects,
    delete_objects,
    read_objects,
    write_objects,
)
from bucketframe.plans.rehearsal import benchmark_store
from bucketframe.plans.run import JobOptions, JobStopped, stop_after
from bucketframe.plans.sync import sync_buckets
from bucketframe.queries import transfers
from bucketframe.sources.catalog import open_folder_bucket
from tests.awkward import SKEWED_KEYS, EDGE_CASE_KEYS
from tests.buckets import (
    read_bucket_contents,
    collect_ledger_entries,
    make_bucket,
    make_objects_table,
    plain,
)
from tests.support import assert_same_rows, read_rows, collect_rows, make_valid_body

COVERED_PREFIX_PATTERN = re.compile(r"[0-9a-zA-Z!_.*'()-]{2}")
EDGE_CASE_OBJECTS = {
    key: (key.encode(), {"n": str(len(key))})
    for key in EDGE_CASE_KEYS + SKEWED_KEYS
    if key
}


def keys(spark, *object_keys):
    return spark.createDataFrame([(key,) for key in object_keys], "object_key string")


@pytest.mark.parametrize("kind", ["table", "s3"])
def test_listing_saves_progress_incrementally(spark, tmp_path, kind):
    bucket = make_bucket(
        spark,
        tmp_path,
        kind,
        plain(**dict.fromkeys(["00", "00x", "7f", "f0", "F0", "f"], b"")),
    )
    steps = []
    report = list_with_progress(
        bucket,
        JobOptions(
            "hex", waves=2, on_progress=lambda progress: steps.append(progress.step)
        ),
    )

    progress_df = report.tables["progress"]
    assert steps == ["manifest/1", "progress/1", "manifest/2", "progress/2"]
    assert_same_rows(
        progress_df.where("n_objects > 0"),
        [("00", 2, 1, 3, 128), ("7f", 1, 1, 3, 128), ("f0", 1, 2, 4, 0)],
    )
    assert (
        progress_df.count()
        == progress_df.select("key_prefix").distinct().count()
        == 256
    )
    assert_same_rows(
        report.tables["manifest"].select("object_key"),
        [("00",), ("00x",), ("7f",), ("f0",)],
    )


def test_progress_totals_match_listing(spark, any_dir):
    prefix_counts = Counter(
        key[:2]
        for (key,) in read_rows(any_dir, "origin_objects", "object_key")
        if COVERED_PREFIX_PATTERN.match(key)
    )
    progress_df = transfers.listing_progress(spark, any_dir)
    rows = collect_rows(progress_df)

    assert [dtype for _, dtype in progress_df.dtypes] == [
        "string",
        "bigint",
        "int",
        "bigint",
        "bigint",
    ]
    assert len({row[0] for row in rows}) == len(rows) == 4900 and all(
        prefix_counts[row[0]] == row[1] for row in rows
    )
    expected = {
        (n, sum(row[1] for row in rows if row[2] <= n), sum(row[2] > n for row in rows))
        for n in (1, 2, 3, 4)
    }
    assert {row[2:] for row in rows} == expected


@pytest.mark.parametrize(
    ("kind", "tasks"), [("table", None), ("s3", 1), ("s3", 5), ("azure", 5)]
)
def test_listing_returns_each_covered_key_once(spark, tmp_path, kind, tasks):
    report = list_bucket(
        make_bucket(spark, tmp_path, kind, EDGE_CASE_OBJECTS), JobOptions(tasks=tasks)
    )

    expected = [
        (key, key[:2], len(key.encode()))
        for key in EDGE_CASE_OBJECTS
        if COVERED_PREFIX_PATTERN.match(key)
    ]
    assert_same_rows(report.tables["manifest"], expected)
    assert report.counts["n_objects"] == len(expected)


def test_summary_returns_only_counts(spark, tmp_path):
    bucket = make_bucket(spark, tmp_path, "table", plain(ab=b"12", AB=b"345", x=b"6"))
    report = list_bucket(bucket, JobOptions(style="HEX"), summary=True)

    assert (dict(report.counts), report.tables) == (
        {"n_objects": 1, "total_bytes": 2},
        {},
    )


@pytest.mark.parametrize("kind", ["table", "s3"])
def test_empty_bucket_resumes_after_stop_and_leaves_only_uncovered_keys(
    spark, tmp_path, kind
):
    objects = {key: EDGE_CASE_OBJECTS[key] for key in EDGE_CASE_KEYS[1:30]}
    bucket = make_bucket(spark, tmp_path, kind, objects)
    with pytest.raises(JobStopped):
        empty_bucket(bucket, JobOptions(waves=2, on_progress=stop_after("delete")))
    resumed_report = empty_bucket(bucket)

    uncovered_objects = {
        key: obj
        for key, obj in objects.items()
        if not COVERED_PREFIX_PATTERN.match(key)
    }
    assert (
        0 < resumed_report.counts["delete_ok"] < len(objects) - len(uncovered_objects)
    )
    assert read_bucket_contents(bucket) == uncovered_objects
    assert empty_bucket(bucket).ledger.isEmpty()


@pytest.mark.parametrize("kind", ["table", "azure"])
def test_fill_reaches_target_count_per_prefix_and_keeps_extra_objects(
    spark, tmp_path, kind
):
    before = {
        key: (b"old", {}) for key in ["00", "00-a", "00-b", "01-a", "0a-not-numeric"]
    }
    bucket = make_bucket(spark, tmp_path, kind, before)
    report = fill_bucket(bucket, 261, 200, JobOptions(style="numeric"))

    after = read_bucket_contents(bucket)
    new_keys = after.keys() - before.keys()
    assert report.counts["put_ok"] == len(new_keys) == 197
    assert all(after[key] == (make_valid_body(261), {}) for key in new_keys)
    assert all(
        re.fullmatch(r"\d\d[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", key)
        for key in new_keys
    )
    assert Counter(key[:2] for key in after) == {
        f"{number:02d}": 2 for number in range(100)
    } | {"00": 3, "0a": 1}
    assert fill_bucket(bucket, 261, 200, JobOptions(style="numeric")).ledger.isEmpty()


@pytest.mark.parametrize(
    ("style", "count", "planned"),
    [("hex", 1000, 1024), ("all", 1000, 4900), ("numeric", -1, 0)],
)
def test_fill_rounds_up_per_prefix(spark, tmp_path, style, count, planned):
    bucket = make_bucket(spark, tmp_path, "table", {})
    report = fill_bucket(bucket, 4, count, JobOptions(style, dry_run=True))

    assert (report.counts["put_planned"], read_bucket_contents(bucket)) == (planned, {})


@pytest.mark.parametrize(
    ("size", "count", "style"),
    [(3, 1, "hex"), (None, 1, "hex"), (4, None, "hex"), (4, 1, None)],
)
def test_fill_rejects_invalid_arguments(spark, tmp_path, size, count, style):
    with pytest.raises(ValueError):
        fill_bucket(
            make_bucket(spark, tmp_path, "table", {}), size, count, JobOptions(style)
        )


@pytest.mark.parametrize("kind", ["table", "s3", "azure"])
def test_object_jobs_match_keys_exactly(spark, tmp_path, kind):
    origin = make_bucket(spark, tmp_path, kind, plain(ab=b"replaced"))
    dest = make_bucket(
        spark,
        tmp_path,
        kind,
        {"ab": (b"old", {"old": "1"}), "ab/c": (b"below", {}), "a*": (b"", {})},
    )
    new_objects = {"ab": (b"new", {"new": "2"}), "z": (b"", {})}
    write_objects(spark.createDataFrame(make_objects_table(new_objects)), origin)

    objects_df = read_objects(keys(spark, "z", "z", "AB", None), origin).select(
        "object_key", "body", "error_text"
    )
    assert_same_rows(objects_df, [("z", b"", None), ("AB", None, "no such key")])

    copy_report = copy_objects(keys(spark, "ab", "ab", "a*", None), origin, dest)
    assert collect_ledger_entries(copy_report.ledger) == {
        ("ab", "copy", "ok"),
        ("a*", "copy", "failed"),
    }
    assert read_bucket_contents(dest) == {
        "ab": new_objects["ab"],
        "ab/c": (b"below", {}),
        "a*": (b"", {}),
    }

    delete_report = delete_objects(keys(spark, "ab", "a*", "absent"), dest)
    assert collect_ledger_entries(delete_report.ledger) == {
        (key, "delete", "ok") for key in ("ab", "a*", "absent")
    }
    assert read_bucket_contents(dest) == {"ab/c": (b"below", {})}


@pytest.mark.parametrize("kind", ["table", "s3"])
def test_write_objects_requires_body_but_not_metadata(spark, tmp_path, kind):
    bucket = make_bucket(spark, tmp_path, kind, {})
    objects_df = spark.createDataFrame(
        [("ab", b"1"), ("cd", None), (None, b"2")], "object_key string, body binary"
    )
    report = write_objects(objects_df, bucket)

    assert collect_ledger_entries(report.ledger) == {
        ("ab", "put", "ok"),
        ("cd", "put", "failed"),
    }
    assert read_bucket_contents(bucket) == plain(ab=b"1")


def test_rereading_ledger_does_not_repeat_requests(spark, tmp_path):
    bucket = make_bucket(spark, tmp_path, "s3", plain(ab=b"first"))
    report = empty_bucket(bucket)
    write_objects(
        spark.createDataFrame(make_objects_table(plain(ab=b"second"))), bucket
    )

    assert (
        collect_ledger_entries(report.ledger)
        == collect_ledger_entries(report.ledger)
        == {("ab", "delete", "ok")}
    )
    assert read_bucket_contents(bucket) == plain(ab=b"second")


def test_export_writes_exact_paths_and_can_be_synced_back(spark, tmp_path):
    valid_objects = {
        key: EDGE_CASE_OBJECTS[key]
        for key in ["_t", ".a1", "cd.gz", "ab/c/d", "ab c%20+", "ab\nline", "📁/a", "z"]
    }
    valid_objects["empty"] = (b"", {})
    expected_errors = {
        "../x": "bad_segment",
        "ab/": "bad_segment",
        "ab/c": "is_folder",
        "lo/" + "é" * 128: "too_long",
    }
    bucket = make_bucket(
        spark,
        tmp_path,
        "table",
        valid_objects | {key: EDGE_CASE_OBJECTS[key] for key in expected_errors},
    )
    root = tmp_path / "out" / "the root"
    folder = open_folder_bucket(spark, str(root), create=True)
    report = export_bucket(bucket, folder)

    files = {
        str(path.relative_to(root)): path.read_bytes()
        for path in root.rglob("*")
        if path.is_file()
    }
    assert files == {key: body for key, (body, _) in valid_objects.items()}
    assert sorted(path.name for path in root.parent.iterdir()) == [
        "the root",
        "the root.sidecar",
    ]
    assert (
        dict(
            collect_rows(
                report.ledger.where("status = 'failed'").select(
                    "object_key", "error_text"
                )
            )
        )
        == expected_errors
    )

    restored_bucket = make_bucket(spark, tmp_path, "table", {})
    sync_buckets(folder, restored_bucket, JobOptions(style=None))
    assert read_bucket_contents(restored_bucket) == valid_objects


def test_folder_bucket_rejects_overwrites_and_path_traversal(spark, tmp_path):
    folder = open_folder_bucket(spark, str(tmp_path / "root"), create=True)
    first_batch = {
        key: (b"first", {"a": "1"}) for key in ("again", "other body", "other metadata")
    }
    second_batch = first_batch | {
        "other body": (b"second", {"a": "1"}),
        "other metadata": (b"first", {}),
        "../x": (b"out", {}),
    }
    write_objects(spark.createDataFrame(make_objects_table(first_batch)), folder)
    report = write_objects(
        spark.createDataFrame(make_objects_table(second_batch)), folder
    )

    assert collect_ledger_entries(report.ledger) == {
        (key, "put", "ok" if key == "again" else "failed") for key in second_batch
    }
    assert read_bucket_contents(folder) == first_batch
    assert not (tmp_path / "x").exists()


def test_benchmark_times_every_job_and_leaves_the_store_empty(spark, tmp_path):
    created_buckets = []

    def create_bucket():
        created_buckets.append(make_bucket(spark, tmp_path, "s3", {}))
        return created_buckets[-1]

    timings_df = benchmark_store(create_bucket, [8], [2], count=256)

    timed_jobs_df = timings_df.where("seconds > 0").select(
        "job_name", "object_size", "n_tasks", "n_objects"
    )
    assert_same_rows(
        timed_jobs_df, [(job, 8, 2, 256) for job in ("fill", "list", "sync", "empty")]
    )
    assert [read_bucket_contents(bucket) for bucket in created_buckets] == [{}, {}]
