"""Invariant tests for drills whose stopping point or error messages are unspecified."""

import re
from collections import Counter

import pytest

from bucketframe.queries import drills
from tests.support import (
    assert_same_rows,
    at,
    append_crc32,
    read_rows,
    collect_rows,
    write_tables,
)

COVERED_PREFIX_PATTERN = re.compile(r"[0-9a-zA-Z!_.*'()-]{2}")


def read_bodies_by_key(data_dir, table_name):
    return dict(read_rows(data_dir, table_name, "object_key", "body"))


@pytest.mark.parametrize("stored_by", [[1], [1, 2]])
def test_sync_splits_copies_across_runs_with_as_few_as_two_objects(
    spark, tmp_path, stored_by
):
    objects = [(f"key{run_number}", 1, b"x", None, at(0)) for run_number in stored_by]
    result = drills.sync_resume_after_stop(
        spark, write_tables(tmp_path, origin_objects=objects)
    )

    assert_same_rows(
        result.select("stored_by"), [(run_number,) for run_number in stored_by]
    )


def test_migration_deletes_from_origin_when_no_copy_fails(spark, tmp_path):
    origin = [
        ("fits", 512, b"x" * 512, None, at(0)),
        ("stale", 513, b"x" * 513, None, at(0)),
    ]
    tables = write_tables(
        tmp_path, origin_objects=origin, dest_objects=[("stale", 1, b"y", None, at(0))]
    )

    expected = [
        ("fits", "ok", None, False, True),
        ("stale", "not_needed", None, True, True),
    ]
    assert_same_rows(drills.migrate_with_failed_copies(spark, tables), expected)


def test_resumed_fill_meets_each_prefix_quota_exactly(spark, any_dir):
    keys = read_bodies_by_key(any_dir, "test_objects")
    initial_counts = Counter(key[:2] for key in keys)
    quota = -(-len(keys) // 100)
    rows = collect_rows(drills.fill_resume_after_stop(spark, any_dir))

    prefixes = [f"{i:02d}" for i in range(100)]
    expected = [
        (
            prefix,
            initial_counts[prefix],
            max(initial_counts[prefix], quota),
            max(quota - initial_counts[prefix], 0),
        )
        for prefix in prefixes
    ]
    assert sorted(row[:4] for row in rows) == expected
    assert 0 < sum(row[4] for row in rows) < sum(row[3] for row in rows)


def test_migration_deletes_nothing_when_copies_fail(spark, any_dir):
    origin = read_bodies_by_key(any_dir, "origin_objects")
    dest = read_bodies_by_key(any_dir, "dest_objects")
    statuses = {
        key: "not_needed" if key in dest else "failed" if len(body) > 512 else "ok"
        for key, body in origin.items()
        if COVERED_PREFIX_PATTERN.match(key)
    }
    result = drills.migrate_with_failed_copies(spark, any_dir)

    assert "failed" in statuses.values()
    assert_same_rows(
        result.withColumn("error_text", result.error_text.isNotNull()),
        [
            (key, status, status == "failed", True, status != "failed")
            for key, status in statuses.items()
        ],
    )


def test_end_to_end_drill_reports_bucket_stats_after_each_stage(spark, any_dir):
    objects = read_bodies_by_key(any_dir, "test_objects")
    initial_counts = Counter(key[:2] for key in objects)
    quota = -(-len(objects) // 256)
    n_new = sum(max(quota - initial_counts[f"{i:02x}"], 0) for i in range(256))
    copied_bodies = [
        body for key, body in objects.items() if COVERED_PREFIX_PATTERN.match(key)
    ]
    n_valid = sum(
        len(body) >= 4 and body == append_crc32(body[:-4]) for body in copied_bodies
    )
    dest_stats = (
        len(copied_bodies) + n_new,
        n_valid + n_new,
        sum(map(len, copied_bodies)) + 64 * n_new,
    )

    assert_same_rows(
        drills.fill_sync_verify_empty(spark, any_dir),
        [
            ("start", len(objects), 0, 0, 0),
            ("fill", len(objects) + n_new, 0, 0, 0),
            ("sync", len(objects) + n_new, *dest_stats),
            ("empty", len(objects) - len(copied_bodies), *dest_stats),
        ],
    )
