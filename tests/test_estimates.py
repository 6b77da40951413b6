"""Tests that approximate queries stay within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path
from random import Random

import pytest

from bucketframe.operators.estimates import estimate_bucket_overlap, estimate_key_ranges
from bucketframe.operators.key_filters import save_bloom_filters
from bucketframe.queries import estimates, expand_sql, sql_specifications
from bucketframe.sources.tables import read_table
from tests.support import at, read_rows, collect_rows, run_sql, table, write_tables


@pytest.fixture(scope="module")
def large_dir(tmp_path_factory):
    """Write a dataset large enough that no sketch is exact, skewed so one key and one event make up a third."""
    rng = Random(5)
    keys = [
        f"{rng.choice(['lo', 'lo', 'ab', '_x'])}/{'deep/' * 8}{rng.getrandbits(48):x}"
        for _ in range(60_000)
    ]
    keys_by_bucket = {
        "all": keys,
        "twin": keys[::-1],
        "half": keys[::2],
        "some": keys[:9000],
        "sixteen": keys[:16],
        "few": keys[:15],
    }
    listings = [
        (bucket, key, 1, key[-4:])
        for bucket, bucket_keys in keys_by_bucket.items()
        for key in bucket_keys
    ]
    prefixes = rng.choices(
        [f"{i:02d}" for i in range(100)], [0.9**i for i in range(100)], k=150_000
    )
    events = [
        (event_id, "all", prefix + "/x", "put", None, None, at(0), at(0))
        for event_id, prefix in enumerate(prefixes)
    ]
    log = [
        (
            entry_id,
            1,
            "k",
            "copy",
            "ok",
            1,
            1,
            None,
            at(0),
            int(rng.lognormvariate(5, 2)),
        )
        for entry_id in range(60_000)
    ]
    return write_tables(
        tmp_path_factory.mktemp("large"),
        listings=listings + [("some", keys[0])] * 80_000,
        sync_rules=[
            (1, "all", "half"),
            (2, "all", "some", "letters"),
            (3, "half", "all"),
            (4, "some", "unlisted"),
        ],
        object_events=events
        + [(-1, "all", "zz", "put", None, None, at(0), at(0))] * 75_000,
        transfer_log=log + log[:1] * 30_000,
        job_runs=[(1, "sync", "all", "half", None, None, None, None, at(0))],
    )


@pytest.fixture(params=["data_dir", "awkward_dir", "large_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


def group_by_key(pairs):
    groups = defaultdict(set)
    for key, value in pairs:
        groups[key].add(value)
    return groups


def test_object_counts(spark, tables):
    entries = read_rows(tables, "listings", "bucket_name", "object_key", "content_md5")
    groups = defaultdict(list, {("total", ""): entries})
    for entry in entries:
        groups["bucket", entry[0]].append(entry)

    rows = collect_rows(estimates.approx_object_counts(spark, tables))
    assert sorted(row[:2] for row in rows) == sorted(groups)
    for level, bucket, n_entries, n_keys, n_contents in rows:
        group = groups[level, bucket]
        assert n_entries == len(group)
        assert n_keys == pytest.approx(
            len({entry[1] for entry in group}), rel=0.05, abs=2
        )
        assert n_contents == pytest.approx(
            len({entry[2] for entry in group} - {None}), rel=0.05, abs=2
        )


def test_bucket_overlap(spark, tables):
    keys = group_by_key(read_rows(tables, "listings", "bucket_name", "object_key"))

    rows = collect_rows(estimates.approx_bucket_overlap(spark, tables))
    assert sorted(row[:2] for row in rows) == list(combinations(sorted(keys), 2))
    for left, right, overlap in rows:
        jaccard = len(keys[left] & keys[right]) / len(keys[left] | keys[right])
        assert (
            overlap == 1
            if jaccard == 1
            else 0 <= overlap <= 1 and abs(overlap - jaccard) <= 0.05
        )


def test_key_ranges(spark, tables):
    keys = {
        bucket: sorted(bucket_keys)
        for bucket, bucket_keys in group_by_key(
            read_rows(tables, "listings", "bucket_name", "object_key")
        ).items()
    }

    rows = sorted(collect_rows(estimates.approx_key_ranges(spark, tables)))
    assert [row[:2] for row in rows] == [
        (bucket, split)
        for bucket in sorted(keys)
        if len(keys[bucket]) >= 16
        for split in range(1, 16)
    ]
    assert rows == sorted(rows, key=lambda row: (row[0], row[2], row[1]))
    for bucket, split, key in rows:
        rank = bisect_right(keys[bucket], key)
        n_keys = len(keys[bucket])
        assert keys[bucket][rank - 1] == key
        assert abs(rank - split * n_keys / 16) <= 0.005 * n_keys + 1


def test_key_ranges_for_bucket_larger_than_sample(spark):
    numbers = spark.range(600_000).selectExpr("if(id < 400000, id, id % 10) AS number")
    listings = numbers.selectExpr(
        "'b' AS bucket_name", "format_string('%07d', number) AS object_key"
    )

    splits = sorted(collect_rows(estimate_key_ranges(listings)))
    assert [split for _, split, _ in splits] == list(range(1, 16))
    assert all(abs(int(key) + 1 - split * 25_000) <= 4_001 for _, split, key in splits)


def test_bucket_overlap_emits_each_pair_once_across_blocks(spark):
    overlaps = collect_rows(
        estimate_bucket_overlap(
            table(spark, "listings", [(f"b{i:03}", str(i % 3)) for i in range(100)])
        )
    )
    expected = [
        (f"b{left:03}", f"b{right:03}", float(left % 3 == right % 3))
        for left, right in combinations(range(100), 2)
    ]
    assert sorted(overlaps) == expected


def test_missing_objects(spark, tables):
    missing = group_by_key(
        row[:2]
        for row in collect_rows(
            run_sql(tables, sql_specifications()["missing_objects"])
        )
    )

    rows = collect_rows(estimates.approx_missing_objects(spark, tables))
    reported = group_by_key(rows)
    assert len(set(rows)) == len(rows)
    for rule_id in missing.keys() | reported.keys():
        assert reported[rule_id] <= missing[rule_id]
        assert len(missing[rule_id] - reported[rule_id]) <= max(
            3, 0.002 * len(missing[rule_id])
        )


def test_bloom_filters_are_less_than_half_the_size_of_listings(
    spark, large_dir, tmp_path
):
    listings = read_table(spark, large_dir, "listings")
    save_bloom_filters(
        listings, read_table(spark, large_dir, "sync_rules"), str(tmp_path / "filters")
    )
    listings.where("bucket_name IN ('all', 'half', 'some')").distinct().write.parquet(
        str(tmp_path / "listings")
    )

    filter_bytes, listing_bytes = (
        sum(file.stat().st_size for file in Path(tmp_path, name).rglob("*.parquet"))
        for name in ("filters", "listings")
    )
    assert filter_bytes < listing_bytes / 2


def test_request_latency(spark, tables):
    sql = (
        "SELECT target_bucket, action_type, list_sort(list(duration_ms)) FROM $entries"
    )
    sql += " WHERE known_run AND status = 'ok' AND duration_ms IS NOT NULL GROUP BY ALL"
    durations = {
        row[:2]: row[2] for row in collect_rows(run_sql(tables, expand_sql(sql)))
    }

    rows = collect_rows(estimates.approx_request_latency(spark, tables))
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(values)) for group, values in durations.items()
    )
    for target, action, n_requests, *quantiles in rows:
        values = durations[target, action]
        for probability, value in zip((0.5, 0.95, 0.99), quantiles):
            assert value in values
            assert bisect_left(values, value) / n_requests <= probability + 0.005
            assert bisect_right(values, value) / n_requests >= probability - 0.005


def test_hot_prefixes(spark, tables):
    events = set(
        read_rows(tables, "object_events", "event_id", "bucket_name", "object_key")
    )
    counts = Counter((bucket, key[:2]) for _, bucket, key in events)

    reported = {
        row[:2]: row[2]
        for row in collect_rows(estimates.approx_hot_prefixes(spark, tables))
    }
    assert {
        prefix for prefix, count in counts.items() if count > 0.01 * len(events)
    } <= reported.keys()
    for prefix, estimate in reported.items():
        assert counts[prefix] >= 0.005 * len(events)
        assert abs(estimate - counts[prefix]) <= 0.005 * len(events)
