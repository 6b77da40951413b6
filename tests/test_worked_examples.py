"""Test reports on small inputs against expected results computed by hand from the report definitions."""

import json
from datetime import date

import pytest

from bucketframe.queries import all_queries
from tests.support import assert_same_rows, at, write_tables

QUERIES = all_queries()
GIB = 2**30


@pytest.fixture
def report(spark, tmp_path):
    return lambda name, **tables: QUERIES[name](
        spark, write_tables(tmp_path / name, **tables)
    )


def make_sync_run_row(run_id, origin, dest, dry_run=None, seconds=None):
    return (
        run_id,
        "sync",
        origin,
        dest,
        None,
        dry_run,
        None,
        None,
        at(0),
        None if seconds is None else at(seconds),
    )


def entry(
    entry_id,
    run_id,
    key,
    action,
    status,
    start_seconds,
    duration_ms=None,
    size=None,
    error=None,
):
    return (
        entry_id,
        run_id,
        key,
        action,
        status,
        1,
        size,
        error,
        at(start_seconds),
        duration_ms,
    )


def make_object_row(key, body, metadata=None):
    """Build an object row with a deliberately wrong listed size, since comparisons must use the body."""
    return key, 99, body, metadata, at(0)


def make_listing_page_row(
    listing_id, marker, next_marker, status=200, payload=None, seconds=0
):
    return listing_id, "a", "", marker, next_marker, status, payload, at(seconds)


def test_missing_objects_keeps_duplicates_and_compares_keys_exactly(report):
    listings = [
        ("a", "ab", 1),
        ("a", "ab", 1),
        ("a", "cd", 2),
        ("a", "cd", 3),
        ("a", "zz", None),
        ("a", "z", 9),
    ]
    listings += [("b", "AB"), ("b", "ab "), ("b", "cd"), ("b", "cd")]
    rules = [
        (1, "a", "b"),
        (2, "a", "none", "HEX"),
        (3, "a", "a"),
        (4, "a", "b", " hex"),
        (5, "none", "b", "numeric"),
    ]
    tables = {"listings": listings, "sync_rules": rules}

    expected_missing = [
        (1, "ab", 1),
        (1, "ab", 1),
        (1, "zz", None),
        (2, "ab", 1),
        (2, "ab", 1),
        (2, "cd", 2),
        (2, "cd", 3),
    ]
    assert_same_rows(report("missing_objects", **tables), expected_missing)
    assert_same_rows(
        report("sync_summary", **tables),
        [(1, 5, 4, 3, 2), (2, 4, 0, 4, 2), (5, 0, 0, 0, 0)],
    )


def test_copy_batches_skips_batch_numbers_after_oversized_object(report):
    listings = [
        ("a", "aa", GIB - 1),
        ("a", "aa", None),
        ("a", "ab", 3 * GIB),
        ("a", "ac", None),
        ("a", "ad", 1),
        ("a", "ae", 5),
    ]
    batches_df = report("copy_batches", listings=listings, sync_rules=[(1, "a", "b")])
    assert_same_rows(
        batches_df,
        [
            (1, 0, "aa", "ab", 2, 4 * GIB - 1),
            (1, 3, "ac", "ad", 2, 1),
            (1, 4, "ae", "ae", 1, 5),
        ],
    )


def test_fan_in_conflicts_compares_only_latest_digests_of_in_scope_keys(report):
    listings = [
        ("a", "k1", 1, "x"),
        ("b", "k1", 1, "y"),
        ("c", "k1", 1, "z"),
        ("d", "k1"),
    ]
    listings += [
        ("a", "k2", 1, "old", at(0)),
        ("a", "k2", 1, "y", at(1)),
        ("b", "k2", 1, "y"),
        ("a", "k3", 1, "x"),
        ("b", "k3"),
    ]
    rules = [(1, "a", "d"), (2, "a", "d"), (3, "b", "d"), (4, "c", "d", "hex")]
    assert_same_rows(
        report("fan_in_conflicts", listings=listings, sync_rules=rules),
        [("d", "k1", 2, 2, True)],
    )


def test_sole_copies_treats_null_digests_as_unconfirmed(report):
    listings = [
        ("a", "safe", 1, "x"),
        ("b", "safe", 1, "x"),
        ("a", "vague", 2),
        ("b", "vague", 4),
        ("a", "sole", 8, "y"),
    ]
    listings += [("a", "sole", 16, "y"), ("c", "safe", None, "other")]
    assert_same_rows(
        report("sole_copies", listings=listings),
        [("a", 1, 1, 1, 18), ("b", 1, 1, 0, 4), ("c", 0, 1, 0, 0)],
    )


def test_narrowest_style_ignores_unreachable_keys(report):
    listings = [
        ("digits", "12"),
        ("digits", "12"),
        ("digits", "é1"),
        ("hex", "1f"),
        ("marks", "_a"),
        ("mixed", "1_"),
        ("none", "z"),
    ]
    expected = [
        ("digits", "numeric", 100, 1, 1),
        ("hex", "hex", 256, 1, 0),
        ("marks", "nonnumeric", 3600, 1, 0),
    ]
    expected += [("mixed", "all", 4900, 1, 0), ("none", "numeric", 100, 0, 1)]
    assert_same_rows(report("narrowest_style", listings=listings), expected)


def test_prefix_counts_matches_literally_and_includes_empty_prefixes(report):
    counts_df = report(
        "prefix_counts",
        listings=[
            ("a", "_x1"),
            ("a", "_x1"),
            ("a", "_x2"),
            ("a", "*x"),
            ("a", "aX"),
            ("b", "/x"),
        ],
    )
    assert counts_df.count() == 2 * 4900
    assert_same_rows(
        counts_df.where("n_objects > 0"),
        [("a", "_x", 2), ("a", "*x", 1), ("a", "aX", 1)],
    )


def test_folder_usage_does_not_normalize_paths(report):
    usage_df = report(
        "folder_usage",
        listings=[("b", "a//b", 1), ("b", "a//b", 4), ("b", "a/", 2), ("b", "A", None)],
    )
    assert_same_rows(
        usage_df,
        [("b", "", 0, 3, 6, 1), ("b", "a/", 1, 2, 6, 1), ("b", "a//", 2, 1, 4, 1)],
    )


def test_keys_collide_by_ascii_case_unicode_form_and_last_segment(report):
    keys = ["Ab", "aB", "aB", "É", "é", "é", "x/k", "k", "x/", "y/"]
    expected = [
        ("b", "case", "ab", 2, "Ab", "aB"),
        ("b", "unicode", "é", 2, "é", "é"),
        ("b", "last_segment", "k", 2, "k", "x/k"),
    ]
    assert_same_rows(
        report("key_collisions", listings=[("b", key) for key in keys]), expected
    )


def test_run_summary_throughput_requires_positive_duration(report):
    log = [entry(1, 1, "a", "copy", "ok", 0, size=5)] * 2 + [
        entry(2, 1, "a", "copy", "ok", 0),
        entry(3, 1, "b", "copy", "ok", 0, size=1),
    ]
    log += [entry(4, 2, "a", "copy", "failed", 0), entry(5, 9, "a", "put", "ok", 0)]
    runs = [
        make_sync_run_row(1, "a", "b", seconds=0.75),
        make_sync_run_row(2, "a", "b", seconds=0),
    ]
    expected = [
        (1, "copy", "ok", 3, 2, 6, 2),
        (2, "copy", "failed", 1, 1, 0, None),
        (9, "put", "ok", 1, 1, 0, None),
    ]
    assert_same_rows(report("run_summary", transfer_log=log, job_runs=runs), expected)


def test_retry_list_excludes_failures_resolved_by_later_run(report):
    log = [
        entry(1, 1, "mended", "copy", "failed", 0),
        entry(2, 2, "mended", "copy", "ok", 0),
    ]
    log += [
        entry(3, 1, "open", "copy", "failed", 0),
        entry(4, 1, "open", "copy", "ok", 1),
        entry(5, 2, "open", "copy", "failed", 2),
    ]
    log += [entry(6, 1, "open", "copy", "failed", 3, error="503")] * 2
    log += [
        entry(7, 2, "open", "copy", "planned", 4),
        entry(8, 3, "open", "copy", "ok", 5),
        entry(9, 9, "lost", "copy", "failed", 0),
    ]
    runs = [
        make_sync_run_row(1, "a", "b"),
        make_sync_run_row(2, "a", "b"),
        make_sync_run_row(3, "a", "c"),
    ]
    assert_same_rows(
        report("retry_list", transfer_log=log, job_runs=runs),
        [(6, "a", "b", "copy", "open", 2, "503")],
    )


def test_delete_is_safe_at_or_after_copy_end_time(report):
    log = [
        entry(1, 1, "k", "copy", "ok", 0, 2000),
        entry(2, 1, "k", "delete", "ok", 2),
        entry(3, 1, "k", "delete", "ok", 1.999999),
    ]
    log += [
        entry(4, 2, "k", "delete", "ok", 9),
        entry(5, 3, "k", "delete", "ok", 9),
        entry(6, 1, "other", "delete", "failed", 9),
    ]
    runs = [
        make_sync_run_row(1, "a", "b"),
        make_sync_run_row(2, "a", "b", dry_run=True),
        make_sync_run_row(3, "a", "c"),
    ]
    expected = [
        (3, 1, "a", "k", "no_copy"),
        (4, 2, "a", "k", "dry_run"),
        (5, 3, "a", "k", "no_copy"),
    ]
    assert_same_rows(
        report("unsafe_deletes", transfer_log=log, job_runs=runs), expected
    )


def test_replication_lag_matches_one_copy_to_all_preceding_puts(report):
    events = [
        (event_id, "a", "k", "put", 1, None, at(seconds), at(seconds))
        for event_id, seconds in [(1, 0), (1, 0), (2, 5.0019), (3, 6)]
    ]
    log = [
        entry(1, 1, "k", "copy", "failed", 1),
        entry(2, 1, "k", "copy", "ok", 5.0019),
    ]
    lag_df = report(
        "replication_lag",
        object_events=events,
        transfer_log=log,
        job_runs=[make_sync_run_row(1, "a", "b")],
        sync_rules=[(1, "a", "b", "odd")],
    )
    assert_same_rows(
        lag_df,
        [(1, "b", at(5.0019), 5001), (2, "b", at(5.0019), 0), (3, "b", None, None)],
    )


def test_peak_concurrency_treats_requests_as_half_open_intervals(report):
    intervals = [(0, 1000), (1, 2000), (2, 5000), (3, 1000), (2, 0)]
    log = [
        entry(entry_id, 1, "k", "copy", "ok", *interval)
        for entry_id, interval in enumerate(intervals)
    ] + [entry(9, 1, "k", "delete", "failed", 2, 1)]
    peaks_df = report(
        "peak_concurrency",
        transfer_log=log * 2,
        job_runs=[make_sync_run_row(1, "a", "b")],
    )
    assert_same_rows(peaks_df, [("b", 4, 2, at(2)), ("a", 1, 1, at(2))])


def test_copy_lineage_follows_only_strictly_earlier_copies(report):
    runs = [
        make_sync_run_row(1, "a", "b"),
        make_sync_run_row(2, "b", "c"),
        make_sync_run_row(3, "c", "d"),
        make_sync_run_row(4, "x", "b"),
    ]
    log = [
        entry(run_id, run_id, "k", "copy", "ok", start_seconds)
        for run_id, start_seconds in [(1, 0), (2, 1), (3, 1), (4, 0)]
    ]
    expected = [
        ("b", "k", at(0), "a", 1),
        ("c", "k", at(1), "a", 2),
        ("d", "k", at(1), "c", 1),
    ]
    assert_same_rows(report("copy_lineage", transfer_log=log, job_runs=runs), expected)


def test_provider_traffic_groups_by_utc_day_and_lowercase_provider(report):
    log = [
        entry(1, 1, "k", "copy", "ok", 86_399, size=7),
        entry(2, 1, "k", "copy", "failed", 0, size=9),
        entry(3, 9, "k", "copy", "failed", 86_400),
    ]
    traffic_df = report(
        "provider_traffic",
        transfer_log=log,
        job_runs=[make_sync_run_row(1, "a", "b")],
        bucket_configs=[("a", "S3"), ("b", None)],
    )
    expected = [
        (date(2025, 3, 1), "s3", "unknown", 1, 1, 7, 0.5),
        (date(2025, 3, 2), "unknown", "unknown", 0, 1, 0, 1.0),
    ]
    assert_same_rows(traffic_df, expected)


def test_size_mismatch_takes_precedence_over_content_and_metadata(report):
    origin = [
        make_object_row("_", b""),
        make_object_row("size", b"ab", {"a": "1"}),
        make_object_row("content", b"ab", {"a": "1"}),
    ]
    origin += [
        make_object_row("meta", b"x", {"a": "1"}),
        make_object_row("order", b"x", {"a": "", "b": "2"}),
        make_object_row("bare", b""),
    ]
    dest = [
        make_object_row("_ ", b"x"),
        make_object_row("size", b"abc"),
        make_object_row("content", b"ba"),
    ]
    dest += [
        make_object_row("meta", b"x", {"A": "1"}),
        make_object_row("order", b"x", {"b": "2", "a": None}),
        make_object_row("bare", b"", {}),
    ]

    expected = [
        ("_", "origin_only", 0, None),
        ("_ ", "dest_only", None, 1),
        ("size", "size_differs", 2, 3),
    ]
    expected += [
        ("content", "content_differs", 2, 2),
        ("meta", "metadata_differs", 1, 1),
    ]
    expected += [("order", "same", 1, 1), ("bare", "same", 0, 0)]
    assert_same_rows(
        report("reconcile_buckets", origin_objects=origin, dest_objects=dest), expected
    )


def test_metadata_drift_treats_null_value_as_empty_rather_than_missing(report):
    origin = [
        make_object_row("k", b"x", {"blank": None, "gone": None, "tier": "hot"}),
        make_object_row("bare", b"x"),
    ]
    origin += [make_object_row("alone", b"x", {"a": "1"})]
    dest = [
        make_object_row("k", b"y", {"blank": "", "tier": "hot "}),
        make_object_row("bare", b"x", {"new": "1"}),
    ]

    expected = [
        ("k", "gone", "lost", "", None),
        ("k", "tier", "changed", "hot", "hot "),
    ]
    expected += [("bare", "new", "added", None, "1")]
    assert_same_rows(
        report("metadata_drift", origin_objects=origin, dest_objects=dest), expected
    )


def test_only_non_empty_missing_objects_count_as_renamed(report):
    origin = [
        make_object_row("one", b"abc"),
        make_object_row("two", b"abc"),
        make_object_row("held", b"abc"),
        make_object_row("blank", b""),
    ]
    origin += [make_object_row("other", b"abd")]
    dest = [
        make_object_row("held", b"abc"),
        make_object_row("Z", b"abc", {"a": "1"}),
        make_object_row("é", b"abc"),
        make_object_row("void", b""),
    ]

    renamed_df = report("renamed_objects", origin_objects=origin, dest_objects=dest)
    assert_same_rows(renamed_df, [("one", 3, 3, "Z"), ("two", 3, 3, "Z")])


def test_listing_page_chains_follow_latest_successful_fetches(report):
    pages = [
        make_listing_page_row(1, None, "old"),
        make_listing_page_row(1, None, "m", seconds=1),
        make_listing_page_row(1, "m", None),
        make_listing_page_row(1, "old", None),
    ]
    pages += [
        make_listing_page_row(2, None, "m"),
        make_listing_page_row(2, "m", None, status=503),
        make_listing_page_row(2, "M", None),
    ]
    pages += [
        make_listing_page_row(3, None, "m"),
        make_listing_page_row(3, "m", "n"),
        make_listing_page_row(3, "n", "m"),
        make_listing_page_row(3, "n", None),
    ]
    pages += [
        make_listing_page_row(4, None, "m", status=None),
        make_listing_page_row(4, "m", None),
        make_listing_page_row(5, None, None, status=500),
    ]

    expected = [
        (1, "complete", 2, 1, None),
        (2, "broken", 1, 1, "m"),
        (3, "loop", 3, 0, None),
    ]
    expected += [(4, "no_first_page", 0, 1, None), (5, "no_first_page", 0, 0, None)]
    assert_same_rows(report("listing_page_chains", list_pages=pages), expected)


def test_only_keys_from_uris_are_percent_decoded_and_only_once(report):
    uri_paths = ["d/e+f%2520g", "%C3%A9", "bad%2", "%FF", ""]
    entries = [
        {"key": "a%20b", "size": 1},
        {"key": "a%20b", "size": 7},
        {"key": "", "size": 1},
        {"size": 1},
    ]
    entries += [{"uri": f"https://store.test/a/{path}"} for path in uri_paths]
    ignored_payload = json.dumps({"entries": [{"key": "lost", "size": 1}]})
    pages = [
        make_listing_page_row(1, None, "m", payload=json.dumps({"entries": entries})),
        make_listing_page_row(1, "m", None, payload=ignored_payload[:-1]),
    ]
    pages += [make_listing_page_row(2, None, None, status=500, payload=ignored_payload)]

    expected = [("a", "a%20b", 7), ("a", "d/e+f%20g", None), ("a", "é", None)]
    assert_same_rows(report("list_objects_from_pages", list_pages=pages), expected)


def test_manifest_merge_ignores_events_older_than_listing(report):
    listings = [
        ("a", key, 1, "x", at(5)) for key in ("newer", "tied", "deleted", "tagged")
    ] + [("a", "undated", 1)]
    events = [
        (1, "newer", "delete", 4),
        (2, "tied", "put", 5),
        (3, "deleted", "put", 6),
        (4, "deleted", "delete", 6),
    ]
    events += [
        (5, "tagged", "tag", 9),
        (6, "undated", "delete", 0),
        (7, "new", "put", 1),
        (8, "new", "delete", 0),
    ]
    event_rows = [
        (event_id, "a", key, event_type, None, None, at(seconds), at(10))
        for event_id, key, event_type, seconds in events * 2
    ]

    expected = [("a", "newer", 1, "x", at(5)), ("a", "tagged", 1, "x", at(5))]
    expected += [("a", "tied", None, None, at(5)), ("a", "new", None, None, at(1))]
    assert_same_rows(
        report(
            "merge_events_into_manifest", listings=listings, object_events=event_rows
        ),
        expected,
    )


def test_keys_propagate_through_cyclic_rules_only_where_prefix_styles_match(report):
    listings = [("a", "12"), ("a", "12"), ("a", "zz"), ("c", "zz"), ("a", "z")]
    rules = [
        (5, "a", "b"),
        (1, "a", "b", "NUMERIC"),
        (2, "b", "c", "hex"),
        (3, "c", "a"),
        (4, "c", "d", None, True),
    ]
    rules += [(6, "a", "d", "unknown"), (7, "d", "d")]

    expected = [
        ("b", "12", 1, 1),
        ("c", "12", 2, 2),
        ("d", "12", 3, 4),
        ("b", "zz", 1, 5),
        ("d", "zz", 1, 4),
    ]
    assert_same_rows(
        report("chained_sync_rounds", listings=listings, sync_rules=rules), expected
    )


def test_prefix_skew_breaks_ties_by_code_point(report):
    listings = [
        ("a", "zz1", 2),
        ("a", "zz1", 5),
        ("a", "zz2", None),
        ("a", "z", 9),
        ("a", "é1", 9),
    ]
    listings += [("a", key, 1) for key in ("ac", "ab", "aa", "_a", "Aa", "0a")]

    expected = [("a", 1, "zz", 2, 5, 0.25, 7)]
    expected += [
        ("a", rank, prefix, 1, 1, 0.125, 7)
        for rank, prefix in enumerate(["0a", "Aa", "_a", "aa"], 2)
    ]
    assert_same_rows(report("prefix_skew", listings=listings), expected)


def test_fill_plan_computes_shortfall_independently_per_prefix(report):
    listings = [("a", key) for key in ("00a", "00b", "00c", "01", "01", "0")]
    requests = [
        (1, "a", "Numeric", 101, 4),
        (2, "a", "numeric", 100, 3),
        (3, "a", "numeric", None, 4),
    ]
    requests += [(4, "a", "digits", 1, 4), (5, "none", "numeric", 2**40, 4)]

    expected = [
        (1, "00", 2, 3, 0),
        (1, "01", 2, 1, 1),
        *((1, f"{n:02}", 2, 0, 2) for n in range(2, 100)),
    ]
    expected += [(5, f"{n:02}", 10_995_116_278, 0, 10_995_116_278) for n in range(100)]
    assert_same_rows(
        report("fill_plan", listings=listings, fill_requests=requests), expected
    )


def test_validate_sync_rules_reports_first_error_and_checks_origin_before_dest(report):
    configs = [
        ("s3", "S3", "north", None, ""),
        ("blank", "s3", "", None, None),
        ("grid", "grid", "north", "", "me"),
    ]
    configs += [("spaced", "azure ", None, None, "me"), ("nobody", "azure")]
    rules = [
        (1, "x", "x", "bad"),
        (2, "x", "s3", "hex "),
        (3, "S3", "blank"),
        (4, "blank", "x"),
        (5, "s3", "grid"),
    ]
    rules += [
        (6, "s3", "spaced", "HEX"),
        (7, "nobody", "grid"),
        (8, "s3", "fine", "ALL"),
    ]

    expected = [
        (1, "same_bucket", None),
        (2, "unknown_style", None),
        (3, "no_config", "origin"),
    ]
    expected += [
        (4, "no_region", "origin"),
        (5, "no_endpoint", "dest"),
        (6, "unknown_cloud", "dest"),
    ]
    expected += [(7, "no_account", "origin"), (8, None, None)]
    configs += [("fine", "Azure", None, None, "me")]
    assert_same_rows(
        report("validate_sync_rules", sync_rules=rules, bucket_configs=configs),
        expected,
    )


def test_stale_copies_compares_latest_origin_and_dest_digests(report):
    listings = [
        ("a", "k1", 1, "x", at(2)),
        ("b", "k1", 1, "y", at(1)),
        ("a", "k2", 1, "x"),
        ("b", "k2"),
    ]
    listings += [
        ("a", "k3", 1, "old", at(0)),
        ("a", "k3", 1, "y", at(1)),
        ("b", "k3", 1, "y", at(0)),
    ]
    rules = [(1, "a", "b"), (2, "b", "a"), (3, "a", "b", "hex")]

    expected = [(1, "k1", "x", "y", True), (2, "k1", "y", "x", False)]
    assert_same_rows(
        report("stale_copies", listings=listings, sync_rules=rules), expected
    )


def test_differing_prefixes_detects_mismatch_despite_equal_counts(report):
    listings = [
        ("a", "aa1"),
        ("a", "aa1"),
        ("b", "aa1"),
        ("a", "bb1"),
        ("b", "bb2"),
        ("a", "cc1"),
        ("b", "dd1"),
    ]
    differing_df = report(
        "differing_prefixes",
        listings=listings,
        sync_rules=[(1, "a", "b"), (2, "a", "b")],
    )
    assert_same_rows(
        differing_df,
        [("a", "b", "bb", 1, 1), ("a", "b", "cc", 1, 0), ("a", "b", "dd", 0, 1)],
    )
