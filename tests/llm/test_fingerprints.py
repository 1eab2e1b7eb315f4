"""Test chunking against a byte-by-byte reference, and fingerprint containment on edited texts."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import splitmix64
from coldshelf.llm.fingerprints import (
    ChunkSizes,
    chunk_bounds,
    containment,
    with_fingerprints,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import in_order, rows_of

GEAR_TABLE = splitmix64(np.arange(256)).tolist()


def plain_chunks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    chunks = []
    rolling_hash = 0
    start = 0
    for end, byte in enumerate(data, 1):
        rolling_hash = (2 * rolling_hash + GEAR_TABLE[byte]) % 2**16
        size = end - start
        zero_bits = 7 if size < 32 else 3
        if (
            (size >= 16 and rolling_hash >> (16 - zero_bits) == 0)
            or size == 128
            or end == len(data)
        ):
            chunks.append(data[start:end])
            start = end
    return chunks


def reference_containment(text: str | None, other_text: str | None) -> float:
    chunks = set(plain_chunks(text))
    other_chunks = set(plain_chunks(other_text))
    return (
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
        if chunks
        else float(not other_chunks)
    )


def test_chunk_boundaries_match_reference_gear_hash():
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, n, "de") for n in range(120))]
    data = "".join(text or "" for text in texts).encode()
    bounds = chunk_bounds(pa.array(texts), ChunkSizes())
    assert [[data[start:end] for start, end in pairwise(x)] for x in bounds] == list(
        map(plain_chunks, texts)
    )


def test_chunk_boundaries_are_independent_of_preceding_texts():
    texts = [generate_text(n, n % 7) for n in range(200)]
    sizes = ChunkSizes(1, 8, 20)
    unbatched_lengths = [
        np.diff(chunk_bounds(pa.array([text]), sizes)[0]).tolist() for text in texts
    ]
    assert [
        np.diff(x).tolist() for x in chunk_bounds(pa.array(texts), sizes)
    ] == unbatched_lengths


def test_containment_is_shift_resistant_and_length_weighted(spark):
    text = generate_text(1, 1500)
    cases = [
        (text, text, 1, 1),
        (text, "x" + text, 0.98, 1),
        (text, text[5000:] + text[:5000], 0.97, 1),
        (text, generate_text(2, 500) + text + generate_text(3, 500), 0.97, 1),
        (text, text[: len(text) // 2], 0.47, 0.5),
        (text, generate_text(4, 1500), 0, 0),
        (text, None, 0, 0),
        ("", text, 0, 0),
        (None, "", 1, 1),
    ]
    rows = [(n, *case[:2]) for n, case in enumerate(cases)]
    pairs_df = make_documents_df(spark, rows, "n int, text string, b string")
    containment_col = containment("fingerprint", "b_fingerprint")
    actual = rows_of(with_fingerprints(pairs_df, b="b"), "n", "near_b", containment_col)
    for (_, score, recomputed_score), (text_a, text_b, min_score, max_score) in zip(
        actual, cases, strict=True
    ):
        assert min_score <= score <= max_score
        assert (
            score
            == recomputed_score
            == pytest.approx(reference_containment(text_a, text_b))
        )


def test_edge_case_fingerprints_are_equal_iff_texts_are_equal(spark):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    result_df = with_fingerprints(docs_df)
    assert result_df.columns == [*docs_df.columns, "fingerprint"]
    rows = rows_of(result_df, "doc_id", "text", "fingerprint")
    assert [row[:2] for row in rows] == in_order(make_edge_case_rows())
    pairs = {(text or "", fingerprint) for _, text, fingerprint in rows}
    assert (
        len(pairs) == len(dict(pairs)) == len(set(dict(pairs).values()))
        and ("", "") in pairs
    )
    assert with_fingerprints(make_documents_df(spark, [])).collect() == []


def test_rejects_non_ascending_chunk_sizes():
    with pytest.raises(OptionError):
        ChunkSizes(64, 32, 128)
