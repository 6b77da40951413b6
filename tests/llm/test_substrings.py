"""Tests for super-k-mers and the removal of repeated word windows (n-grams)."""

import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bucketframe.llm import queries
from bucketframe.llm.substrings import remove_repeated_windows
from bucketframe.llm.super_kmers import MinimiserWindows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    get_texts_by_id,
    documents,
    generate_text,
    run_sql,
    words,
)
from tests.support import assert_same_rows, collect_rows


def brute_force_substring_dedup(docs, window_size, keep_first):
    tokens_by_id = {
        doc_id: re.findall(r"[^\x20\x09-\x0D]+", text)
        for doc_id, text in sorted(get_texts_by_id(docs).items())
    }
    windows_by_id = {
        doc_id: list(zip(*(tokens[i:] for i in range(window_size))))
        for doc_id, tokens in tokens_by_id.items()
    }
    counts = Counter(window for windows in windows_by_id.values() for window in windows)
    seen = set()
    for doc_id, tokens in tokens_by_id.items():
        removed_mask = bytearray(len(tokens))
        for i, window in enumerate(windows_by_id[doc_id]):
            if window in seen if keep_first else counts[window] > 1:
                removed_mask[i : i + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removed_mask)
        ]
        yield doc_id, len(tokens), spans, " ".join(
            token for token, is_removed in zip(tokens, removed_mask) if not is_removed
        )


@settings(deadline=None)
@given(
    st.lists(st.sampled_from([b"a", b"bb"]), min_size=7, max_size=80),
    st.integers(1, 7),
    st.integers(1, 4),
)
def test_each_window_is_packed_once_and_duplicates_share_a_bucket(
    tokens, minimiser_length, offsets_per_part
):
    windows = MinimiserWindows(7, minimiser_length)
    window_by_start = {}
    bucket_by_window = {}
    for bucket, first, end, minimiser_offset in zip(
        *(values.tolist() for values in windows.cut(tokens))
    ):
        for part, _, packed, skipped in windows.divide(
            windows.pack(tokens, first, end), minimiser_offset, offsets_per_part
        ):
            for start, window in enumerate(windows.unpack(packed), first + skipped):
                assert start not in window_by_start and bucket_by_window.setdefault(
                    window, (bucket, part)
                ) == (bucket, part)
                window_by_start[start] = window
    assert window_by_start == {
        i: b" ".join(tokens[i : i + 7]) for i in range(len(tokens) - 6)
    }


def test_average_windows_per_super_kmer_is_in_expected_range():
    buckets, *_ = MinimiserWindows(35, 8).cut(
        generate_text(random.Random(1), 20_000).encode().split()
    )
    assert 12 < 20_000 / len(buckets) < 17


@pytest.mark.parametrize(
    ("length", "keep_first", "bucket_strings"),
    [(12, False, 1000), (12, False, 2), (12, True, 2), (1, True, 1000)],
)
def test_removal_matches_brute_force(spark, length, keep_first, bucket_strings):
    rng = random.Random(1)
    passage = words(rng, 30)
    line = generate_text(rng, 6)
    unicode_text = generate_text(rng, 12, "éß𝔘\u00a0\x1c\x85")
    texts = [
        " ".join(
            words(rng, rng.randint(0, 9))
            + passage[rng.randint(0, 22) :]
            + words(rng, 5)
        )
        for _ in range(40)
    ]
    texts += [
        f"{generate_text(rng, 9)} {line} {generate_text(rng, 9)}" for _ in range(20)
    ]
    texts += [
        f"É {unicode_text}",
        unicode_text.replace(" ", "\t\v\f\r\n"),
        " ".join(passage).upper(),
        texts[0],
        texts[0],
    ]
    texts += [
        "z " * 12,
        "y " * 13,
        "a b " * 500,
        "q " * 11,
        "q " * 11,
        " ".join(words(rng, 60_000) + passage),
    ]
    docs = [*enumerate(texts), (3, texts[3]), *EDGE_CASE_TEXTS]

    result_df = remove_repeated_windows(
        documents(spark, docs), length, keep_first, 3, bucket_strings
    )
    assert sorted(collect_rows(result_df)) == list(
        brute_force_substring_dedup(docs, length, keep_first)
    )


def test_keep_spacing_preserves_line_and_paragraph_breaks(spark):
    texts = [
        " Title\n\nx y\tz\né\u00a0b  c\r\n",
        "x\ny z",
        "end: x y z\n",
        "  left\n alone ",
        " \n",
        None,
    ]
    expected = [" Title\n\né\u00a0b  c\r\n", "", "end: ", "  left\n alone ", " \n", ""]
    result_df = remove_repeated_windows(
        documents(spark, enumerate(texts)), 3, keep_spacing=True
    )
    assert_same_rows(result_df.select("doc_id", "kept"), enumerate(expected))


def test_report_matches_reference_sql(spark, data_dir):
    expected = run_sql(data_dir, queries.get_reference_sql("repeated_windows"))
    assert 0 < sum(expected["has_repeats"].to_pylist()) < expected.num_rows
    assert_same_rows(queries.repeated_windows(spark, data_dir), expected)
