"""Tests for incremental replication from a write log. All objects and writes are synthetic."""

import re
from collections import Counter
from datetime import date

import pyarrow.parquet as pq
import pytest

from bucketframe.plans.objects import delete_objects, write_objects
from bucketframe.plans.run import JobFailed, JobOptions, JobStopped, stop_after
from bucketframe.plans.write_log import WriteLogSync, newest_writes
from bucketframe.sources import table_bucket
from bucketframe.sources.batch_table import BatchTable
from bucketframe.sources.bucket import BucketError
from bucketframe.sources.tables import OBJECTS_SCHEMA, SCHEMAS
from tests.buckets import (
    read_bucket_contents,
    make_bucket,
    make_objects_table,
    plain,
    inject_failures,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    get_physical_plan,
    collect_rows,
    spark_settings,
    table,
)

SECONDS_PER_DAY = 86_400
FIRST, SECOND = date(2025, 3, 1), date(2025, 3, 2)

ORIGIN = plain(quiet=b"never written", tied=b"old") | {
    "same": (b"body", {"a": "1", "b": ""})
}
DEST = plain(foreign=b"only here")
WRITES = [
    (9, "tied", 0, b"began last, ended first", None, at(10)),
    (3, "tied", 0, b"loses the tie", None, at(SECONDS_PER_DAY - 1e-6)),
    (4, "tied", 0, b"wins the tie", None, at(SECONDS_PER_DAY - 1e-6)),
    (5, "same", 0, b"body", {"b": None, "a": "1"}, at(20)),
    (6, "new", 0, b"", None, at(30)),
    (7, "z", 0, b"out of scope", None, at(40)),
    (1, "same", 0, b"body", {"a": "2"}, at(SECONDS_PER_DAY)),
    (2, "foreign", 0, b"taken over", None, at(SECONDS_PER_DAY + 1)),
    (8, "new", 0, b"", {}, at(SECONDS_PER_DAY + 2)),
]
EXPECTED_PASSES = [
    (FIRST, "tied", 4, 3, "replaced", "copy"),
    (FIRST, "same", 5, 1, "unchanged", "skip"),
    (FIRST, "new", 6, 1, "created", "copy"),
    (SECOND, "same", 1, 1, "replaced", "copy"),
    (SECOND, "foreign", 2, 1, "replaced", "copy"),
    (SECOND, "new", 8, 1, "unchanged", "skip"),
    *((None, key, None, None, None, "copy") for key in ORIGIN),
]
EXPECTED_CONTENTS = (
    ORIGIN
    | plain(tied=b"wins the tie", new=b"", foreign=b"taken over")
    | {"same": (b"body", {"a": "2"})}
)


def select_replication_passes(replica):
    return replica.ledger().select(
        "pass_date", "object_key", "write_id", "n_writes", "change", "action_type"
    )


def test_daily_passes_skip_listing_and_access_only_written_keys(spark, tmp_path):
    origin = make_bucket(spark, tmp_path, "azure", ORIGIN)
    dest = make_bucket(spark, tmp_path, "s3", DEST)
    get_origin_calls = inject_failures(origin, tmp_path, {})
    get_dest_calls = inject_failures(dest, tmp_path, {("put", "foreign"): 1})
    replica = WriteLogSync(
        origin, dest, str(tmp_path / "job"), JobOptions("letters", retries=0)
    )
    writes_df = table(spark, "origin_writes", WRITES)

    assert [report.job for report in replica.catch_up(writes_df, before=SECOND)] == [
        "sync",
        "write-log-pass",
    ]
    n_origin_calls = len(get_origin_calls())
    n_dest_calls = len(get_dest_calls())
    with pytest.raises(JobFailed):
        replica.catch_up(writes_df)
    assert replica.last_date() == FIRST
    replica.catch_up(
        table(spark, "origin_writes", [*WRITES, (10, "late", 0, b"", None, at(50))])
    )

    new_dest_calls = [
        call["name"]
        for call in get_dest_calls()[n_dest_calls:]
        if call["name"] != ["exists"]
    ]
    assert {call["name"][0] for call in get_origin_calls()[n_origin_calls:]} == {
        "exists"
    }
    assert {key for _, key in new_dest_calls} == {"same", "foreign", "new", "late"}
    assert {key for method, key in new_dest_calls if method != "open"} == {
        "same",
        "foreign",
        "late",
    }
    assert (read_bucket_contents(dest), replica.last_date()) == (
        EXPECTED_CONTENTS | plain(late=b""),
        SECOND,
    )
    assert_same_rows(
        select_replication_passes(replica),
        [*EXPECTED_PASSES, (FIRST, "late", 10, 1, "created", "copy")],
    )

    # Apply the same writes to the origin, plus two that are missing from the log.
    unlogged_objects = plain(unlogged=b"new", quiet=b"overwritten")
    write_objects(
        spark.createDataFrame(make_objects_table(EXPECTED_CONTENTS | unlogged_objects)),
        origin,
    )
    (cutover_report,) = replica.cut_over(writes_df.limit(0))
    assert (cutover_report.counts["copy_ok"], cutover_report.counts["delete_ok"]) == (
        1,
        len(EXPECTED_CONTENTS),
    )
    assert read_bucket_contents(origin) == plain(quiet=b"overwritten")


def test_late_writes_and_deletes_apply_unless_superseded_by_newer_write(
    spark, tmp_path
):
    def make_write_log(*writes):
        rows = [
            (write_id, key, 0, body, None, at(seconds), body is None)
            for write_id, key, body, seconds in writes
        ]
        return spark.createDataFrame(
            make_arrow_table(rows, f"{SCHEMAS['origin_writes']}, deleted boolean")
        )

    on_time_writes = [
        (2, "tied", b"2", SECONDS_PER_DAY),
        (3, "overtaken", b"3", SECONDS_PER_DAY),
        (4, "gone", None, SECONDS_PER_DAY),
        (5, "never", None, SECONDS_PER_DAY),
    ]
    late_writes = [
        (6, "tied", b"6", SECONDS_PER_DAY),
        (7, "overtaken", b"7", 0),
        (1, "gone", b"1", SECONDS_PER_DAY),
        (8, "dropped", None, 0),
    ]
    late_writes += [(9, "raced", b"9", 0), on_time_writes[1]]
    origin = make_bucket(spark, tmp_path, "table", plain(gone=b"", dropped=b""))
    dest = make_bucket(spark, tmp_path, "table", {})
    job_dir = str(tmp_path / "job")
    replica = WriteLogSync(origin, dest, job_dir)
    replica.catch_up(make_write_log(*on_time_writes))
    with pytest.raises(JobStopped):
        WriteLogSync(
            origin, dest, job_dir, JobOptions(on_progress=stop_after("copy"))
        ).catch_up(make_write_log(*on_time_writes, *late_writes))

    all_writes_df = make_write_log(
        *on_time_writes, *late_writes, (10, "raced", b"10", 2 * SECONDS_PER_DAY)
    )
    assert [report.job for report in replica.catch_up(all_writes_df)] == [
        "late-writes-pass",
        "write-log-pass",
    ]
    assert (
        replica.catch_up(
            make_write_log(
                *on_time_writes,
                (5, "tied", b"older than the last late one", SECONDS_PER_DAY),
            )
        )
        == []
    )
    assert read_bucket_contents(dest) == plain(tied=b"6", overtaken=b"3", raced=b"10")
    assert_same_rows(
        replica.ledger()
        .where("write_id > 3 AND status = 'ok'")
        .select("write_id", "late", "change", "action_type"),
        [
            (4, False, "deleted", "delete"),
            (5, False, "unchanged", "skip"),
            (6, True, "replaced", "copy"),
            (8, True, "deleted", "delete"),
            (9, True, "created", "copy"),
            (10, False, "replaced", "copy"),
        ],
    )


def test_pass_interrupted_after_copy_reports_its_changes_on_resume(
    spark, tmp_path, monkeypatch
):
    origin = make_bucket(spark, tmp_path, "table", ORIGIN)
    dest = make_bucket(spark, tmp_path, "table", DEST)
    writes_df = table(spark, "origin_writes", WRITES)
    job_dir = str(tmp_path / "job")
    WriteLogSync(origin, dest, job_dir).catch_up(writes_df, before=FIRST)
    with pytest.raises(JobStopped):
        WriteLogSync(
            origin, dest, job_dir, JobOptions(on_progress=stop_after("copy"))
        ).catch_up(writes_df)

    monkeypatch.setattr(table_bucket, "MAX_KEY_BYTES_BROADCAST", 0)
    replica = WriteLogSync(origin, dest, job_dir)
    assert [report.counts["copy_ok"] for report in replica.catch_up(writes_df)] == [
        2,
        2,
    ]
    assert replica.catch_up(writes_df) == []
    assert read_bucket_contents(dest) == EXPECTED_CONTENTS
    assert_same_rows(select_replication_passes(replica), EXPECTED_PASSES)

    with pytest.raises(ValueError, match="other buckets"):
        WriteLogSync(dest, origin, job_dir).catch_up(writes_df)
    with pytest.raises(BucketError, match="same bucket"):
        WriteLogSync(dest, dest, str(tmp_path / "unused")).catch_up(writes_df)
    assert not (tmp_path / "unused").exists()


def test_each_dest_table_file_is_read_once_across_all_passes(
    spark, tmp_path, monkeypatch
):
    (tmp_path / "replica").mkdir()
    origin = make_bucket(spark, tmp_path, "table", ORIGIN)
    dest = make_bucket(spark, tmp_path / "replica", "table", DEST)
    replica = WriteLogSync(origin, dest, str(tmp_path / "job"))
    writes_df = table(spark, "origin_writes", WRITES)
    read_counts = Counter()
    original_append = BatchTable.append

    def append_and_count_reads(self, rows, batch_id=None):
        read_counts.update(file for file in rows.inputFiles() if "/replica/" in file)
        return original_append(self, rows, batch_id)

    monkeypatch.setattr(BatchTable, "append", append_and_count_reads)
    replica.catch_up(writes_df)

    assert set(read_counts.values()) == {1}
    assert read_bucket_contents(dest) == EXPECTED_CONTENTS
    assert_same_rows(select_replication_passes(replica), EXPECTED_PASSES)


@pytest.mark.parametrize("key_bytes", [1, table_bucket.MAX_KEY_BYTES_BROADCAST + 1])
def test_watched_fingerprints_match_fresh_scan_after_writes_and_compaction(
    spark, tmp_path, key_bytes
):
    base_rows = [
        ("twice", 1, b"1"),
        ("twice", 1, b"2"),
        ("put", 1, b"1"),
        ("put", 1, b"1"),
        (None, 1, b"no key"),
    ]
    base_rows += [
        ("no body", None, None),
        ("gone", 0, b""),
        ("refused", 0, b"", {"a": None}),
        ("raced", 1, b"1"),
    ]
    pq.write_table(
        make_arrow_table(base_rows, OBJECTS_SCHEMA), tmp_path / "base.parquet"
    )
    bucket = table_bucket.TableBucket.create(
        spark, str(tmp_path / "bucket"), str(tmp_path / "base.parquet"), 4
    )
    watched_keys = {key for key, *_ in base_rows} | {"new", "absent"}
    keys_df = spark.createDataFrame(
        make_arrow_table(zip(watched_keys), "object_key string")
    )
    stale_entries_df = spark.createDataFrame(
        bucket.list(style=None).where("object_key = 'raced'").toArrow()
    )

    def put_objects(**bodies):
        bucket.put(spark.createDataFrame(make_objects_table(plain(**bodies))))

    def assert_matches_fresh_scan(lookup):
        actual, expected = (
            collect_rows(get_fingerprints(keys_df, key_bytes, 1))
            for get_fingerprints in (lookup, bucket.fingerprints)
        )
        assert sorted(actual, key=str) == sorted(expected, key=str)

    put_objects(raced=b"2")
    initial_lookup = bucket.watch(keys_df, key_bytes)
    put_objects(put=b"3", new=b"", refused=b"too large", unwatched=b"")
    delete_objects(keys_df.where("object_key = 'gone'"), bucket)
    bucket.delete(stale_entries_df, 1, if_unchanged=True)
    assert_matches_fresh_scan(initial_lookup)
    assert initial_lookup(keys_df.limit(0), key_bytes, 1).isEmpty()

    bucket.compact()
    post_compaction_lookup = bucket.watch(keys_df, key_bytes)
    put_objects(gone=b"back", raced=b"3")
    assert_matches_fresh_scan(initial_lookup)
    assert_matches_fresh_scan(post_compaction_lookup)


def test_latest_write_for_hot_key_is_fetched_without_shuffling_bodies(spark, tmp_path):
    rows = [
        (n, "hot" if n % 3 else f"key{n % 2}", 0, b"%d" % n, None, at(0))
        for n in range(90)
    ]
    pq.write_table(
        make_arrow_table(rows, SCHEMAS["origin_writes"]), tmp_path / "writes.parquet"
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        latest_df, counts_df = newest_writes(
            spark.read.parquet(str(tmp_path)), ["object_key"], str(tmp_path / "unused")
        )
        shuffle_inputs = re.findall(
            r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(latest_df)
        )

    assert sorted(collect_rows(latest_df.select("object_key", "body"))) == [
        ("hot", b"89"),
        ("key0", b"84"),
        ("key1", b"87"),
    ]
    assert_same_rows(
        counts_df.select("object_key", "n_writes"),
        [("hot", 60), ("key0", 15), ("key1", 15)],
    )
    assert (
        not any("body#" in columns for columns in shuffle_inputs)
        and not (tmp_path / "unused").exists()
    )
