"""Tests for token chunking and sequence packing against reference logic and packing invariants."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from coldshelf.errors import OptionError
from coldshelf.llm import queries
from coldshelf.llm.packing import (
    tokenize_and_split,
    assemble_sequences,
    pack_pieces,
    pack_sum_of_squares,
)
from coldshelf.llm.queries import WORD_TOKENIZER
from coldshelf.llm.tokens import ID_TYPE, resolve_tokenizer_path
from tests.llm.corpus import (
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
)
from tests.support import fetch_rows, in_order, rows_of


def iter_token_chunks(rows, capacity):
    for doc_id, text in rows:
        ids = np.array([*get_reference_token_ids(WORD_TOKENIZER, text), 0], ID_TYPE)
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), chunk.tobytes()


def validate_sequence_lengths(packed_df, capacity) -> list[int]:
    """Assert that every sequence is contiguous and within capacity, and return their lengths."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in rows_of(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


@pytest.mark.parametrize("seed", range(5))
def test_each_placement_minimizes_sum_of_squares(seed):
    capacity, gaps = 20, []
    lengths = random.Random(seed).choices(range(1, capacity + 1), k=150)

    def compute_placement_cost(sequence_id, length):
        updated_gaps = [gap - length * (n == sequence_id) for n, gap in enumerate(gaps)]
        return sum(count**2 for gap, count in Counter(updated_gaps).items() if gap)

    for length, sequence_id, offset in zip(
        lengths, *pack_sum_of_squares(np.array(lengths), capacity), strict=True
    ):
        candidates = [
            (compute_placement_cost(n, length), gap)
            for n, gap in enumerate(gaps)
            if gap >= length
        ]
        if candidates:
            assert (
                compute_placement_cost(sequence_id, length),
                gaps[sequence_id],
            ) == min(candidates)
        else:
            assert sequence_id == len(gaps)
            gaps.append(capacity)
        assert offset == capacity - gaps[sequence_id]
        gaps[sequence_id] -= length


def test_splits_and_packs_edge_case_rows_without_token_loss(spark):
    rows, capacity = make_edge_case_rows(), 64
    pieces_df = tokenize_and_split(
        make_documents_df(spark, rows),
        resolve_tokenizer_path(WORD_TOKENIZER),
        end_id=0,
        capacity=capacity,
    )
    packed_df = pack_pieces(pieces_df, capacity=capacity, pieces_per_shard=500)
    assert rows_of(packed_df, *pieces_df.columns) == in_order(
        iter_token_chunks(rows, capacity)
    )
    validate_sequence_lengths(packed_df, capacity)

    expected_sequences = defaultdict(bytes)
    for sequence_id, _, ids in rows_of(packed_df, "sequence_id", "offset", "ids"):
        expected_sequences[sequence_id] += ids
    assert rows_of(assemble_sequences(packed_df), "sequence_id", "ids") == sorted(
        expected_sequences.items()
    )


def test_sharded_packing_is_efficient_when_all_pieces_share_a_doc_id(spark):
    lengths = (
        np.random.default_rng(1)
        .lognormal(6, 1, 12_000)
        .clip(1, 2048)
        .astype(int)
        .tolist()
    )
    pieces_df = make_documents_df(
        spark, [(1, length) for length in lengths], "doc_id long, length int"
    )
    packed_df = pack_pieces(pieces_df, pieces_per_shard=3000)
    assert sorted(packed_df.columns) == sorted(pieces_df.columns)
    sequence_lengths = validate_sequence_lengths(packed_df, 2048)
    assert sum(sequence_lengths) == sum(lengths)
    assert len(sequence_lengths) <= sum(lengths) / 2048 * 1.005


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(OptionError, match="length"):
        pack_pieces(spark.createDataFrame([(5,), (length,)], "length long"))


def test_empty_input_returns_no_pieces(spark):
    pieces_df = tokenize_and_split(
        make_documents_df(spark, []), resolve_tokenizer_path(WORD_TOKENIZER), end_id=0
    )
    assert pack_pieces(pieces_df).collect() == []


def test_packing_query(spark, sample_dir):
    packed_df = queries.packed_pieces(spark, sample_dir)
    pieces = iter_token_chunks(
        fetch_rows(sample_dir, "SELECT doc_id, text FROM documents"), 2048
    )
    expected = in_order((*metadata, zlib.crc32(ids)) for *metadata, ids in pieces)
    assert (
        rows_of(packed_df, "doc_id", "piece", "start", "length", "ids_crc32")
        == expected
    )
    sequence_lengths = validate_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) <= sum(sequence_lengths) // 2048 + 2
