"""Tests for parsing raw listing pages, CSV manifest export and import, and applying change events."""

from random import Random

import pytest

from bucketframe.operators.pages import parse_page_entries
from bucketframe.sources.csv_manifests import (
    IncompleteManifestError,
    export_manifest,
    import_manifest,
)
from bucketframe.sources.manifest_table import ManifestTable
from bucketframe.sources.tables import SCHEMAS, read_table
from tests.support import assert_same_rows, at, collect_rows, table


def test_invalid_pages_and_entries_report_error_reason(spark):
    # The malformed payloads are synthetic.
    responses = [
        (503, '{"entries": [{"key": "ignored"}]}'),
        (None, None),
        (200, '{"entries": [{"key": "cut"}'),
        (200, "{'entries': []}"),
        (200, '{"entries": []},{"seal":"0"}]'),
        (200, '{"entries": []}'),
        (
            200,
            '{"entries": [{"key": 7}, {"key": ""}, {"uri": "https://h/b/%zz"}, {"key": "ok", "size": 1.5}]}',
        ),
    ]
    pages = table(
        spark,
        "list_pages",
        [
            (i, "b", "ab", None, None, *response, at(0))
            for i, response in enumerate(responses)
        ],
    )

    assert_same_rows(
        parse_page_entries(pages).select(
            "listing_id", "problem", "raw_text", "size_bytes"
        ),
        [
            *((i, "failed_fetch", responses[i][1], None) for i in (0, 1)),
            *((i, "bad_payload", responses[i][1], None) for i in (2, 3, 4)),
            (6, "no_key", '{"key":7}', None),
            (6, "empty_key", '{"key":""}', None),
            (6, "bad_encoding", '{"uri":"https://h/b/%zz"}', None),
            (6, None, None, None),
        ],
    )


def test_csv_round_trip_preserves_arbitrary_text(spark, tmp_path):
    rng = Random(2)
    tokens = [
        '"',
        '""',
        ",",
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "\0",
        "#",
        "\ufeff",
        "\x1a",
        " ",
        "é",
        "📁",
        "a",
        "null",
    ]

    def random_text():
        return "".join(rng.choices(tokens, k=rng.randint(0, 5)))

    rows = [
        (
            random_text(),
            random_text(),
            rng.choice([None, -(2**63), 2**63 - 1]),
            rng.choice([None, random_text()]),
            at(rng.uniform(-3e9, 3e9)),
        )
        for _ in range(5000)
    ]
    rows += [
        ("bucket_name", "object_key", None, "content_md5", None),
        ("", "", None, None, None),
        ("b", "k" * 100_000, 1, "", None),
    ]
    n_written = export_manifest(table(spark, "listings", rows), str(tmp_path / "csv"))
    loaded = import_manifest(
        spark,
        str(tmp_path / "csv"),
        SCHEMAS["listings"],
        str(tmp_path / "table"),
        n_written,
    )

    assert_same_rows(loaded.rows, rows)
    assert (loaded.n_rows, loaded.n_unreadable) == (len(rows), 0)


def test_corrupt_records_are_reported_and_fail_row_count_check(spark, tmp_path):
    (tmp_path / "csv").mkdir()
    (tmp_path / "csv" / "part.csv").write_text(
        "object_key,size_bytes\ngood,1\nbad,made-up damage\n"
    )
    schema = "object_key string, size_bytes long"
    loaded = import_manifest(
        spark, str(tmp_path / "csv"), schema, str(tmp_path / "unchecked")
    )

    assert_same_rows(loaded.rows, [("good", 1)])
    assert [text.strip() for (text,) in collect_rows(loaded.unreadable)] == [
        "bad,made-up damage"
    ]
    with pytest.raises(IncompleteManifestError):
        import_manifest(
            spark,
            str(tmp_path / "csv"),
            schema,
            str(tmp_path / "checked"),
            expected_rows=2,
        )


def test_apply_events_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    listings, events = (
        read_table(spark, awkward_dir, name) for name in ("listings", "object_events")
    )
    single_pass = ManifestTable(spark, str(tmp_path / "once"))
    incremental = ManifestTable(spark, str(tmp_path / "piecemeal"))
    single_pass.add_listings(listings)
    single_pass.apply_events(events)
    incremental.apply_events(events.where("event_type = 'delete'"))
    incremental.add_listings(listings)
    incremental.apply_events(events)
    incremental.apply_events(events.where("event_type = 'put'"))

    assert_same_rows(incremental.objects(), single_pass.objects())
