"""Tests for caching object digests between runs. All objects are synthetic."""

from bucketframe.plans.objects import write_objects
from bucketframe.plans.run import JobOptions
from bucketframe.plans.sync import migrate_live_bucket, mirror_bucket
from bucketframe.sources.digest_store import DigestStore
from tests.buckets import (
    read_bucket_contents,
    collect_ledger_entries,
    make_bucket,
    make_objects_table,
    plain,
    inject_failures,
)
from tests.support import assert_same_rows

ALL_KEYS_OPTIONS = JobOptions(style=None)


def get_call_args(get_calls, method):
    return [call["name"][1:] for call in get_calls() if call["name"][0] == method]


def test_second_mirror_reads_only_overwritten_objects(spark, tmp_path):
    objects = plain(
        same=b"1", stale=b"2", new=b"3", rewritten=b"4", retagged=b"5", tampered=b"6"
    )
    origin = make_bucket(spark, tmp_path, "s3", objects)
    dest = make_bucket(
        spark,
        tmp_path,
        "azure",
        plain(same=b"1", stale=b"x", rewritten=b"4", tampered=b"6"),
    )
    assert (
        mirror_bucket(
            origin,
            dest,
            ALL_KEYS_OPTIONS,
            DigestStore(spark, str(tmp_path / "digests")),
        ).counts["n_read"]
        == 8
    )

    updated_objects = plain(rewritten=b"x") | {"retagged": (b"5", {"a": "1"})}
    write_objects(spark.createDataFrame(make_objects_table(updated_objects)), origin)
    write_objects(spark.createDataFrame(make_objects_table(plain(tampered=b"x"))), dest)
    call_log_readers = inject_failures(origin, tmp_path, {}), inject_failures(
        dest, tmp_path, {}
    )
    report = mirror_bucket(
        origin, dest, ALL_KEYS_OPTIONS, DigestStore(spark, str(tmp_path / "digests"))
    )

    changed_keys = {"rewritten", "retagged", "tampered"}
    assert {
        key
        for get_calls in call_log_readers
        for (key,) in get_call_args(get_calls, "open")
    } == changed_keys
    assert (report.counts["n_read"], collect_ledger_entries(report.ledger)) == (
        3,
        {(key, "copy", "ok") for key in changed_keys},
    )
    assert read_bucket_contents(dest) == objects | updated_objects


def test_failed_read_is_not_cached(spark, tmp_path):
    bucket = make_bucket(spark, tmp_path, "s3", plain(calm=b"1", shaky=b"2"))
    store = DigestStore(spark, str(tmp_path))
    inject_failures(bucket, tmp_path, {("open", "shaky"): 1})
    listing_df = bucket.list(style=None)
    first_run_df, second_run_df = (
        store.digests(bucket, listing_df, 1).select(
            "object_key", "error_text", "was_read"
        )
        for _ in "12"
    )

    assert_same_rows(
        first_run_df, [("calm", None, True), ("shaky", "HttpError: HTTP 503", True)]
    )
    assert_same_rows(second_run_df, [("calm", None, False), ("shaky", None, True)])


def test_live_migration_lists_destination_once_and_reads_unresolved_conflict_once(
    spark, tmp_path
):
    origin = make_bucket(spark, tmp_path, "azure", plain(moved=b"1", conflict=b"2"))
    dest = make_bucket(spark, tmp_path, "s3", plain(conflict=b"x"))
    get_calls = inject_failures(dest, tmp_path, {})
    reports = migrate_live_bucket(
        origin,
        dest,
        ALL_KEYS_OPTIONS,
        digests=DigestStore(spark, str(tmp_path / "digests")),
    )

    assert [report.counts["delete_conflict"] for report in reports] == [1, 1]
    assert (
        len(get_call_args(get_calls, "list")),
        get_call_args(get_calls, "open"),
    ) == (1, [["conflict"]])
