"""Tests for multipart copy, generation and audit of objects by byte range. All data is synthetic."""

import zlib
from collections import Counter
from hashlib import md5
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit

from bucketframe.functions.crc import combine_crcs
from bucketframe.operators.chunked_payloads import (
    generate_parts,
    compute_payload_checksums,
    verify_parts,
)
from bucketframe.operators.parts import PartLayout, concat_part_bodies
from bucketframe.plans.audit import audit_bucket
from bucketframe.plans.fill import fill_bucket
from bucketframe.plans.objects import write_objects
from bucketframe.plans.parts import copy_in_parts
from bucketframe.plans.run import JobFailed, JobOptions, JobStopped, stop_after
from bucketframe.queries import payloads
from bucketframe.sources.bucket import BucketError
from bucketframe.sources.catalog import open_folder_bucket, open_bucket
from tests.buckets import (
    read_bucket_contents,
    collect_ledger_entries,
    make_bucket,
    make_objects_table,
    plain,
    inject_failures,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_byte_sequence,
    read_rows,
    collect_rows,
    make_valid_body,
)

LARGE_BODY = Random(1).randbytes(200)
OBJECTS = {
    "large": (LARGE_BODY, {"owner": "é"}),
    "exact": (b"\xff" * 16, {}),
    "empty": (b"", {"a": ""}),
}


def make_test_bucket(spark, tmp_path, kind, contents):
    if kind != "folder":
        return make_bucket(spark, tmp_path, kind, contents)
    bucket = open_folder_bucket(spark, str(tmp_path / "files"), create=True)
    write_objects(spark.createDataFrame(make_objects_table(contents)), bucket)
    return bucket


def sizes(spark, values):
    return spark.createDataFrame(
        make_arrow_table(
            zip(map(str, values), values), "object_key string, size_bytes long"
        )
    )


@pytest.mark.parametrize(
    "kinds",
    [("s3", "azure"), ("azure", "folder"), ("folder", "table")],
    ids="-to-".join,
)
def test_copies_missing_objects_and_skips_existing_ones(spark, tmp_path, kinds):
    origin = make_test_bucket(spark, tmp_path, kinds[0], OBJECTS | plain(held=b"newer"))
    dest = make_test_bucket(spark, tmp_path, kinds[1], plain(held=b"older"))
    report = copy_in_parts(origin, dest, 8, JobOptions(style=None))

    assert read_bucket_contents(dest) == OBJECTS | plain(held=b"older")
    assert collect_ledger_entries(report.ledger) == {
        (key, "copy", "ok") for key in OBJECTS
    }
    assert_same_rows(
        report.tables["parts"].select(
            "object_key", "part_no", "first_byte", "part_md5"
        ),
        [
            (key, offset // 8 + 1, offset, md5(body[offset : offset + 8]).hexdigest())
            for key, (body, _) in OBJECTS.items()
            for offset in range(0, len(body) or 1, 8)
        ],
    )


def test_parts_are_distributed_across_tasks_and_not_reuploaded_on_retry_or_resume(
    spark, tmp_path
):
    origin = make_bucket(spark, tmp_path, "table", plain(large=LARGE_BODY))
    dest = make_bucket(spark, tmp_path, "s3", {})
    calls = inject_failures(
        dest, tmp_path, {("put_part", "large", 7): 2, ("complete_upload", "large"): 1}
    )
    settings = {"style": None, "tasks": 4, "pause_seconds": 0}

    with pytest.raises(JobStopped) as exc_info:
        copy_in_parts(
            origin,
            dest,
            8,
            JobOptions(**settings, waves=2, on_progress=stop_after("part")),
        )
    first_run_puts = [call for call in calls() if call["name"][0] == "put_part"]
    assert (
        0 < len({call["name"][2] for call in first_run_puts}) < 25
        and len({call["task"] for call in first_run_puts}) >= 3
    )
    assert read_bucket_contents(dest) == {}

    n_calls = len(calls())
    options = JobOptions(**settings, resume=exc_info.value.progress.folder)
    with pytest.raises(ValueError, match="these buckets and arguments"):
        copy_in_parts(origin, dest, 9, options)
    report = copy_in_parts(origin, dest, 8, options)

    assert {call["name"][0] for call in calls()[n_calls:]} == {
        "exists",
        "put_part",
        "complete_upload",
    }
    attempts_by_part = Counter(
        call["name"][2] for call in calls() if call["name"][0] == "put_part"
    )
    assert attempts_by_part == dict.fromkeys(range(1, 26), 1) | {7: 3}
    assert (report.tables["parts"].count(), read_bucket_contents(dest)) == (
        25,
        plain(large=LARGE_BODY),
    )

    # Completion must be idempotent: a task lost after completing the upload is retried and must recognize its object.
    assert collect_rows(
        dest.complete_uploads(report.tables["uploads"], 1).select("status")
    ) == [("ok",)]


@pytest.mark.parametrize("kinds", [("s3", "table"), ("azure", "s3")], ids="-to-".join)
def test_concurrent_writes_do_not_cause_mixed_versions_or_overwrites(
    spark, tmp_path, kinds
):
    origin = make_bucket(
        spark,
        tmp_path,
        kinds[0],
        plain(rewritten=LARGE_BODY, raced=LARGE_BODY, calm=LARGE_BODY),
    )
    dest = make_bucket(spark, tmp_path, kinds[1], {})

    def simulate_concurrent_writes(progress):
        if progress.step == "planned_parts":
            write_objects(
                spark.createDataFrame(
                    make_objects_table(plain(rewritten=LARGE_BODY[::-1]))
                ),
                origin,
            )
            write_objects(
                spark.createDataFrame(
                    make_objects_table(plain(raced=LARGE_BODY + b"!"))
                ),
                dest,
            )

    with pytest.raises(JobFailed) as exc_info:
        copy_in_parts(
            origin,
            dest,
            64,
            JobOptions(style=None, on_progress=simulate_concurrent_writes),
        )

    assert read_bucket_contents(dest) == plain(raced=LARGE_BODY + b"!", calm=LARGE_BODY)
    assert_same_rows(
        exc_info.value.report.ledger.select("object_key", "status", "error_text"),
        [
            ("rewritten", "failed", "changed since it was listed"),
            ("raced", "conflict", "another object arrived under this key"),
            ("calm", "ok", None),
        ],
    )


def test_resume_retries_object_after_failed_stat(spark, tmp_path):
    origin = make_bucket(spark, tmp_path, "s3", OBJECTS)
    dest = make_bucket(spark, tmp_path, "azure", {})
    inject_failures(origin, tmp_path, {("stat", "large"): 1})
    with pytest.raises(JobFailed) as exc_info:
        copy_in_parts(origin, dest, 100, JobOptions(style=None))
    report = copy_in_parts(
        origin, dest, 100, JobOptions(style=None, resume=exc_info.value.report.folder)
    )

    assert (report.counts["part_ok"], read_bucket_contents(dest)) == (2, OBJECTS)
    assert collect_ledger_entries(report.ledger) == {
        (key, "copy", "ok") for key in OBJECTS
    }


def test_invalid_part_sizes_are_rejected_and_dry_run_writes_nothing(spark, tmp_path):
    origin = make_bucket(spark, tmp_path, "table", OBJECTS)
    dest = make_bucket(spark, tmp_path, "table", {})
    with pytest.raises(BucketError, match="no parts under 5242880 bytes"):
        copy_in_parts(origin, open_bucket(spark, "s3://archive?region=north"), 2**20)
    with pytest.raises(ValueError, match="a part must have"):
        copy_in_parts(origin, dest, 2**31)

    report = copy_in_parts(origin, dest, 8, JobOptions(dry_run=True))
    assert (collect_ledger_entries(report.ledger), read_bucket_contents(dest)) == (
        {(key, "copy", "planned") for key in OBJECTS},
        {},
    )


def test_part_size_grows_to_stay_within_max_parts(spark):
    size = 200 * 2**30 + 1
    parts = PartLayout(max_parts=10_000).cut(sizes(spark, [size]))
    end_offset = col("first_byte") + col("size_bytes")

    assert collect_rows(
        parts.agg(F.max("part_no"), F.sum("size_bytes"), F.max(end_offset))
    ) == [(10_000, size, size)]


def test_combined_chunk_crcs_match_full_body_crc_in_any_order(spark):
    rng, chunks = Random(2), []
    bodies = [rng.randbytes(size) for size in (0, 1, 255, 256, 70_000)]
    for body_id, body in enumerate(bodies):
        offsets = sorted(rng.choices(range(len(body) + 1), k=6))
        chunks += [
            (body_id, body[start:end], len(body) - end)
            for start, end in zip([0, *offsets], [*offsets, len(body)])
        ]
    chunks_df = spark.createDataFrame(
        make_arrow_table(
            rng.sample(chunks, len(chunks)), "number int, data binary, after long"
        )
    )

    combined = chunks_df.groupBy("number").agg(
        combine_crcs(crc32("data"), col("after"))
    )
    assert_same_rows(combined, enumerate(map(zlib.crc32, bodies)))


@pytest.mark.parametrize("part_bytes", [1, 3, 300])
def test_generated_parts_reassemble_payload_when_checksum_spans_parts(
    spark, part_bytes
):
    layout = PartLayout(part_bytes)
    valid_sizes = [4, 5, 6, 7, 300, 301, 303, 304, 305, 700]
    objects = sizes(spark, [3, *valid_sizes])
    parts = generate_parts(
        layout.cut(
            objects.join(compute_payload_checksums(objects, layout), "size_bytes")
        )
    )

    reassembled = parts.union(parts).groupBy("object_bytes").agg(concat_part_bodies())
    assert_same_rows(
        reassembled, [(size, make_valid_body(size)) for size in valid_sizes]
    )
    fetched_parts = parts.where("object_bytes != 700 OR part_no != 2").withColumn(
        "error_text", lit(None).cast("string")
    )
    crcs = {size: zlib.crc32(make_byte_sequence(size - 4)) for size in valid_sizes} | {
        700: None
    }
    assert_same_rows(
        verify_parts(fetched_parts),
        [(str(size), crc, crc, size != 700, None) for size, crc in crcs.items()],
    )


def test_computes_checksum_for_payload_exceeding_binary_size_limit(spark):
    block, crc = make_byte_sequence(2**24), 0
    for _ in range(2**7 + 1):
        crc = zlib.crc32(block, crc)
    size = 2**31 + 2**24 + 4

    assert collect_rows(
        compute_payload_checksums(sizes(spark, [size]), PartLayout(5_000_001))
    ) == [(size, crc)]


def test_audit_accepts_multipart_fill_and_flags_corrupt_and_unreadable_objects(
    spark, tmp_path
):
    corrupt_body = bytes(
        byte ^ (offset == 150) for offset, byte in enumerate(make_valid_body(261))
    )
    bucket = make_bucket(
        spark,
        tmp_path,
        "azure",
        plain(damaged=corrupt_body, denied=make_valid_body(261), short=b"abc"),
    )
    report = fill_bucket(bucket, 261, 100, JobOptions("numeric"), part_bytes=130)
    assert (report.counts["put_ok"], report.counts["part_ok"]) == (100, 300)
    assert (
        sum(
            stored == (make_valid_body(261), {})
            for stored in read_bucket_contents(bucket).values()
        )
        == 101
    )

    inject_failures(bucket, tmp_path, {("read_range", "denied", 100, 100): 9})
    audit = audit_bucket(bucket, JobOptions(style=None), part_bytes=100)
    assert [
        audit.counts[name] for name in ("n_objects", "n_invalid", "n_unreadable")
    ] == [103, 3, 1]
    assert_same_rows(
        audit.tables["checksums"]
        .where("NOT valid")
        .select("object_key", "actual_crc", "error_text"),
        [
            ("damaged", zlib.crc32(corrupt_body[:-4]), None),
            ("denied", None, "HttpError: HTTP 503"),
            ("short", None, None),
        ],
    )


def test_multipart_payload_queries_match_python_reference(spark, any_dir):
    expected_bodies = {
        key: make_valid_body(n)
        for key, n in read_rows(any_dir, "origin_objects", "object_key", "size_bytes")
        if n >= 4
    }
    assert_same_rows(
        payloads.generate_payloads_in_parts(spark, any_dir),
        [
            (
                key,
                len(body),
                md5(body).hexdigest(),
                zlib.crc32(body[:-4]),
                len(body[::256]),
            )
            for key, body in expected_bodies.items()
        ],
    )

    bodies = dict(read_rows(any_dir, "test_objects", "object_key", "body"))
    crcs = {
        key: (int.from_bytes(body[-4:]), zlib.crc32(body[:-4]))
        for key, body in bodies.items()
        if len(body) >= 4
    }
    assert_same_rows(
        payloads.verify_payloads_in_parts(spark, any_dir),
        [
            (key, *crcs.get(key, (None, None)), len(set(crcs.get(key, ()))) == 1)
            for key in bodies
        ],
    )
