"""Test payload and key queries against expected results computed in plain Python."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from bucketframe.functions.payloads import payload
from bucketframe.operators import fill
from bucketframe.queries import payloads
from tests.support import (
    assert_same_rows,
    append_crc32,
    make_byte_sequence,
    read_rows,
    collect_rows,
    make_valid_body,
)

HEX_PREFIXES = [f"{number:02x}" for number in range(256)]


@pytest.mark.parametrize(
    ("size", "trailer"),
    [(4, "00000000"), (5, "d202ef8d"), (8, "8bb98613"), (2**20, "0a66fcec")],
)
def test_known_checksums(spark, size, trailer):
    body = bytes(spark.range(1).select(payload(lit(size))).first()[0])
    assert (body[:-4], body[-4:].hex()) == (make_byte_sequence(size - 4), trailer)


def test_generate_payloads(spark, any_dir):
    bodies = {
        key: make_valid_body(size)
        for key, size in read_rows(
            any_dir, "origin_objects", "object_key", "size_bytes"
        )
        if size >= 4
    }
    expected = [
        (key, len(body), hashlib.md5(body).hexdigest(), int.from_bytes(body[-4:]))
        for key, body in bodies.items()
    ]
    assert_same_rows(payloads.generate_payloads(spark, any_dir), expected)


def test_verify_payloads(spark, any_dir):
    def verify_checksum(body):
        if len(body) < 4:
            return None, None, False
        return (
            int.from_bytes(body[-4:]),
            zlib.crc32(body[:-4]),
            body == append_crc32(body[:-4]),
        )

    expected = [
        (key, *verify_checksum(body))
        for key, body in read_rows(any_dir, "test_objects", "object_key", "body")
    ]
    assert_same_rows(payloads.verify_payloads(spark, any_dir), expected)


def test_diagnose_payload_damage(spark, any_dir):
    def diagnose(body):
        if len(body) < 4:
            return "too_short", None, None
        bad_offsets = [
            offset
            for offset, (actual, expected) in enumerate(
                zip(body, make_valid_body(len(body)))
            )
            if actual != expected
        ]
        if not bad_offsets:
            return None
        damage_checks = {
            "foreign": body == append_crc32(body[:-4]),
            "truncated": body == make_byte_sequence(len(body)),
            "trailer": bad_offsets[0] >= len(body) - 4,
        }
        return (
            next((kind for kind, matches in damage_checks.items() if matches), "data"),
            bad_offsets[0],
            len(bad_offsets),
        )

    diagnoses = {
        key: diagnose(body)
        for key, body in read_rows(any_dir, "test_objects", "object_key", "body")
    }
    assert_same_rows(
        payloads.diagnose_payload_damage(spark, any_dir),
        [(key, *diagnosis) for key, diagnosis in diagnoses.items() if diagnosis],
    )


def test_generate_keys_fills_prefix_quotas_with_unused_keys(spark, any_dir):
    keys_by_bucket = defaultdict(set)
    for bucket, key in read_rows(any_dir, "listings", "bucket_name", "object_key"):
        keys_by_bucket[bucket].add(key)
    expected = []
    for bucket, keys in keys_by_bucket.items():
        prefix_counts, quota = Counter(key[:2] for key in keys), -(-len(keys) // 256)
        expected += [
            (bucket, prefix, ordinal)
            for prefix in HEX_PREFIXES
            for ordinal in range(prefix_counts[prefix] + 1, quota + 1)
        ]

    generated_df = payloads.generate_keys(spark, any_dir)
    rows = collect_rows(generated_df)
    assert sorted(row[:3] for row in rows) == sorted(expected)
    assert all(
        re.fullmatch(prefix + "[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}", key)
        for _, prefix, _, key in rows
    )
    assert len(
        {
            (bucket, key)
            for bucket, _, _, key in rows
            if key not in keys_by_bucket[bucket]
        }
    ) == len(rows)
    assert_same_rows(generated_df.repartition(3), rows)


def test_refill_after_delete_does_not_reuse_existing_key(spark):
    def generate_new_keys(existing_keys):
        keys_df = spark.createDataFrame(
            [("b", key) for key in existing_keys],
            "bucket_name string, object_key string",
        )
        request_df = spark.createDataFrame(
            [("b", "numeric", 200)],
            "bucket_name string, prefix_style string, object_count long",
        )
        plan_df = fill.fill_plan(request_df, fill.summarize_prefix_keys(keys_df)).where(
            "key_prefix = '00'"
        )
        return [
            row.object_key
            for row in fill.generate_keys(plan_df).orderBy("ordinal").collect()
        ]

    _, second_key = generate_new_keys([])
    assert generate_new_keys([second_key]) != [second_key]
