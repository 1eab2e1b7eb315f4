"""Tests for suffix arrays and substring deduplication against brute-force implementations."""

import hashlib
import os
import random
import re
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf.llm import queries
from coldshelf.llm.repeats import remove_duplicate_substrings
from coldshelf.llm.suffix_array import build_plcp_array, build_suffix_array
from coldshelf.session import session_settings
from tests.llm.corpus import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import fetch_rows, in_order, rows_of

SMALL_ALPHABET_STRATEGY = st.lists(
    st.sampled_from([b"\0", b"a", b"ab", b"\xff", b"a" * 30]), max_size=150
)
NO_COALESCE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def brute_force_repeat_removal(rows, min_length):
    """Return the document ID, removed byte spans and remaining bytes for each row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removal_mask[start : start + min_length] = b"\1" * min_length
            seen.add(window)
        spans = [
            {"start": match.start(), "end": match.end()}
            for match in re.finditer(b"\1+", removal_mask)
        ]
        remaining = bytes(
            byte
            for byte, is_removed in zip(data, removal_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = doc_id, spans, remaining
    return in_order(results[row] for row in rows)


@settings(max_examples=200, deadline=None)
@given(
    st.binary(max_size=300) | SMALL_ALPHABET_STRATEGY.map(b"".join), st.integers(1, 3)
)
def test_suffix_and_plcp_arrays_match_brute_force(pattern, repeat_count):
    text = pattern * repeat_count
    data = np.frombuffer(text, np.uint8)
    expected_order = sorted(range(len(text)), key=lambda n: text[n:])
    assert build_suffix_array(data).tolist() == expected_order
    expected_lcp = [
        len(os.path.commonprefix([text[a:], text[b:]]))
        for a, b in pairwise(expected_order)
    ]
    assert (
        build_plcp_array(data, build_suffix_array(data))[expected_order][1:].tolist()
        == expected_lcp
    )


def test_builds_suffix_array_for_large_shard():
    text = (
        generate_text(1, 9000) + generate_text(1, 7000) + generate_text(2, 9000, "de")
    ).encode()
    suffix_array = build_suffix_array(np.frombuffer(text, np.uint8)).tolist()
    assert sorted(suffix_array) == list(range(len(text)))
    assert all(text[a:] < text[b:] for a, b in pairwise(suffix_array))


def test_handles_edge_case_rows_and_repeats_near_min_length(spark):
    base_text = generate_text(10, 600, "de")
    passage = generate_text(11, 30)
    rows = [
        *make_edge_case_rows(),
        (200, base_text),
        (201, apply_random_edits(base_text, 1, 6)),
        (199, "first " + base_text[700:2500]),
    ]
    rows += [
        (300, f"({passage[:99]})"),
        (301, f"[{passage[:100]}]"),
        (302, f"<{passage[:101]}>"),
    ]
    rows += [
        (310, generate_text(12, 30)[:60]),
        (311, generate_text(12, 30)[60:120]),
        (312, generate_text(12, 30)[:120]),
    ]
    rows += [
        (320, "ab" * 51),
        (321, "q" * 101),
        (322, generate_text(13, 20) * 3),
        (None, base_text[:400]),
    ]
    docs_df = make_documents_df(spark, rows)
    result_df = remove_duplicate_substrings(docs_df)
    assert sorted(result_df.columns) == sorted(docs_df.columns)
    assert rows_of(
        result_df, "doc_id", "removed", "kept"
    ) == brute_force_repeat_removal(rows, 100)


@pytest.mark.parametrize("length", [12, 100])
def test_frequent_passages_are_deduplicated_across_shards(spark, length):
    rng = random.Random(length)
    passage = generate_text(1, 40)
    line = generate_text(2, 9)
    fragments = [passage, line, apply_random_edits(passage, 1, 1), "=" * 130]
    rows = [
        (
            doc_id,
            generate_text(100 + doc_id, 8)
            + rng.choice(fragments)
            + generate_text(200 + doc_id % 9, 12),
        )
        for doc_id in rng.sample(range(90), 90)
    ]
    rows += [(95, passage)] * 40
    with session_settings(spark, NO_COALESCE_SETTINGS):
        result_df = remove_duplicate_substrings(
            make_documents_df(spark, rows), min_length=length, copies_per_shard=12
        )
    assert rows_of(
        result_df, "doc_id", "removed", "kept"
    ) == brute_force_repeat_removal(rows, length)


def test_whole_characters_option_preserves_utf8_boundaries(spark):
    passage = generate_text(1, 30)
    docs_df = make_documents_df(spark, [(1, f"ä{passage}😀"), (2, f"Ĥ{passage}😁 end")])
    result_df = remove_duplicate_substrings(docs_df, whole_characters=True)
    assert rows_of(result_df, "doc_id", "kept")[1] == (2, "Ĥ😁 end".encode())


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_documents_df(spark, [])).collect() == []


def test_repeat_removal_query_matches_brute_force(spark, sample_dir):
    rows = fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    sizes = {doc_id: len(text.encode()) for doc_id, text in rows}
    assert rows_of(queries.repeats_removed(spark, sample_dir)) == [
        (
            doc_id,
            sizes[doc_id],
            sizes[doc_id] - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, spans, remaining in brute_force_repeat_removal(rows, 100)
    ]
