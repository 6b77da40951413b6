"""Tests for longest previous factors (LPF) and repeated passage removal."""

import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from bucketframe.llm import queries
from bucketframe.llm.repeats import remove_repeats
from bucketframe.llm.suffixes import longest_previous_factors, build_suffix_array
from tests.llm.corpora import EDGE_CASE_TEXTS, get_texts_by_id, documents, generate_text
from tests.support import assert_same_rows, read_rows, collect_rows


def brute_force_remove_repeats(docs, window_size, keep_first):
    """Yield the ID, size in bytes, removed spans and remaining bytes of each document."""
    texts = {
        doc_id: text.encode() for doc_id, text in sorted(get_texts_by_id(docs).items())
    }
    counts = Counter(
        hash(data[i : i + window_size])
        for data in texts.values()
        for i in range(len(data) - window_size + 1)
    )
    seen = set()
    for doc_id, data in texts.items():
        removed_mask = np.zeros(len(data), bool)
        for i in range(len(data) - window_size + 1):
            window_hash = hash(data[i : i + window_size])
            if window_hash in seen if keep_first else counts[window_hash] > 1:
                removed_mask[i : i + window_size] = True
            seen.add(window_hash)
        spans = [match.span() for match in re.finditer(b"\1+", removed_mask.tobytes())]
        yield doc_id, len(data), spans, np.frombuffer(data, np.uint8)[
            ~removed_mask
        ].tobytes()


@settings(deadline=None)
@given(
    st.lists(
        st.binary(min_size=5, max_size=5).map(
            lambda row: bytes(b % 3 * 127 for b in row)
        ),
        min_size=1,
    )
)
def test_longest_previous_factors_match_brute_force(rows):
    lengths, sources = longest_previous_factors(
        *build_suffix_array(np.array([list(row) for row in rows], np.uint8))
    )
    for i, row in enumerate(rows):
        assert lengths[i] == max(
            (len(commonprefix([row, previous_row])) for previous_row in rows[:i]),
            default=0,
        )
        assert not lengths[i] or (
            sources[i] < i and rows[sources[i]][: lengths[i]] == row[: lengths[i]]
        )


@pytest.mark.parametrize(
    ("keep_first", "shard_suffixes"),
    [(True, 40_000), (False, 40_000), (True, 20), (False, 20)],
)
def test_removal_matches_brute_force(spark, keep_first, shard_suffixes):
    rng = random.Random(1)
    passage = generate_text(rng, 20)
    unicode_text = generate_text(rng, 15, "éèêß𝔘")
    texts = [
        f"{generate_text(rng, rng.randint(0, 9))}{passage[rng.randint(0, 50) :]}{generate_text(rng, 5)}"
        for _ in range(40)
    ]
    texts += [
        f"é{unicode_text}è",
        f"è{unicode_text}é",
        "z" * 30,
        "y" * 31,
        "ab" * 3000,
        "q" * 29,
        "q" * 29,
        texts[0],
        texts[0],
    ]
    texts += [
        generate_text(rng, 25_000) + passage,
        "0123456789abcde",
        "fghijklmnopqrst",
        "0123456789abcdefghijklmnopqrst",
    ]
    docs = [*enumerate(texts), (3, texts[3]), *EDGE_CASE_TEXTS]

    rows = collect_rows(
        remove_repeats(documents(spark, docs), 30, keep_first, shard_suffixes)
    )
    actual = [
        (doc_id, size, [(span["start"], span["end"]) for span in spans], remaining)
        for doc_id, size, spans, remaining in rows
    ]
    assert sorted(actual) == list(brute_force_remove_repeats(docs, 30, keep_first))


def test_report_matches_brute_force(spark, data_dir):
    deduplicated = brute_force_remove_repeats(
        read_rows(data_dir, "documents", "doc_id", "text"), 400, keep_first=False
    )
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in deduplicated
    ]
    expected = [(*row, row[2] / max(row[1], 1), row[2] > 0) for row in expected]
    assert any(row[2] for row in expected)
    assert_same_rows(queries.repeated_passages(spark, data_dir), expected)
