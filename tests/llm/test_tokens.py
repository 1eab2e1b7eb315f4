"""Tests for the BPE codec and the text encoder against the `tokenizers` library."""

import hashlib
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf.errors import OptionError
from coldshelf.llm import queries
from coldshelf.llm.bpe import BpeCodec, Vocabulary
from coldshelf.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from coldshelf.llm.tokens import (
    ID_TYPE,
    TextEncoder,
    flatten_ids,
    resolve_tokenizer_path,
    unpack_ids,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    library,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import fetch_rows, in_order, rows_of

TEXT_FRAGMENTS = [
    *" \n\t'sStT1.é\u0301\u00a0\u3000日",
    "  ",
    "re",
    "'ll",
    "the",
    "<|endoftext|>",
    "<|",
]
TEXTS_STRATEGY = st.lists(
    st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=14).map("".join),
    max_size=6,
)


@cache
def vocabulary() -> Vocabulary:
    return Vocabulary(library(BYTE_TOKENIZER).to_str())


@cache
def encoder(name: str) -> TextEncoder:
    return TextEncoder(library(name).to_str())


def split_ids_by_text(ids: np.ndarray, offsets: np.ndarray) -> list[list[int]]:
    return [ids[start:end].tolist() for start, end in pairwise(offsets)]


@settings(max_examples=400, deadline=None)
@given(TEXTS_STRATEGY)
def test_per_fragment_encoding_matches_full_text_encoding(texts):
    packed_ids = vocabulary().encode(pa.array(texts, pa.string()))
    assert split_ids_by_text(*flatten_ids(packed_ids)) == [
        get_reference_token_ids(BYTE_TOKENIZER, text) for text in texts
    ]
    assert vocabulary().decode(packed_ids).to_pylist() == texts


@settings(max_examples=400, deadline=None)
@given(TEXTS_STRATEGY)
def test_per_word_encoding_matches_full_text_encoding(texts):
    actual = split_ids_by_text(
        *encoder(WORD_TOKENIZER).encode(pa.array(texts, pa.string()), end_id=2)
    )
    assert actual == [
        [*get_reference_token_ids(WORD_TOKENIZER, text), 2] for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_full_word_cache_does_not_affect_encoding(name, monkeypatch):
    monkeypatch.setattr("coldshelf.llm.tokens.CACHED_WORDS", 20)
    for texts in (
        EDGE_CASE_TEXTS,
        [generate_text(1, 50)],
        [generate_text(1, 80), *EDGE_CASE_TEXTS],
    ):
        actual = split_ids_by_text(*encoder(name).encode(pa.array(texts), end_id=0))
        assert actual == [[*get_reference_token_ids(name, text), 0] for text in texts]


def test_word_split_by_lowercasing_does_not_misalign_ids():
    fresh_encoder = TextEncoder(library(WORD_TOKENIZER).to_str())
    for texts in (
        generate_text(5, 40).split(),
        ["İstanbul", *generate_text(6, 40).split(), "one\n\nTwo"],
    ):
        actual = split_ids_by_text(*fresh_encoder.encode(pa.array(texts), end_id=0))
        assert actual == [
            [*get_reference_token_ids(WORD_TOKENIZER, text), 0] for text in texts
        ]


def test_forced_splits_align_with_token_boundaries():
    text = "xqzjXQ" * 30 + generate_text(1, 300).title().replace(" ", "")
    split_offsets = np.flatnonzero(
        vocabulary().forced_cuts(np.frombuffer(text.encode(), np.uint8))
    )
    assert len(split_offsets) > 30
    assert set(split_offsets) <= {
        start for start, _ in library(BYTE_TOKENIZER).encode(text).offsets
    }


def test_edge_case_rows_round_trip(spark):
    rows = [*make_edge_case_rows(), (7, generate_text(5, 3000).replace(" ", ""))]
    codec = BpeCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    ids_col = codec.encode("text")
    result_df = make_documents_df(spark, rows).select(
        "doc_id", unpack_ids(ids_col), codec.decode(ids_col)
    )
    assert rows_of(result_df) == in_order(
        (doc_id, get_reference_token_ids(BYTE_TOKENIZER, text), text or "")
        for doc_id, text in rows
    )
    assert make_documents_df(spark, []).select(codec.decode(ids_col)).collect() == []


def test_decoding_arbitrary_ids_matches_reference_tokenizer(spark):
    rng = np.random.default_rng(1)
    id_lists = [[], [50256, 60000, 2**32 - 1], *rng.integers(0, 400, (50, 12)).tolist()]
    packed_rows = [
        (n, np.array(ids, ID_TYPE).tobytes()) for n, ids in enumerate(id_lists)
    ] + [(-1, None)]
    codec = BpeCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    result_df = spark.createDataFrame(packed_rows, "n int, ids binary").select(
        "n", codec.decode("ids")
    )
    expected_texts = library(BYTE_TOKENIZER).decode_batch(
        id_lists, skip_special_tokens=False
    )
    assert rows_of(result_df) == [(-1, ""), *enumerate(expected_texts)]


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(OptionError, match="byte-level"):
        BpeCodec(spark, resolve_tokenizer_path(WORD_TOKENIZER))


def test_round_trip_query(spark, sample_dir):
    def build_expected_row(doc_id, text):
        ids = np.array(get_reference_token_ids(BYTE_TOKENIZER, text), ID_TYPE)
        return (
            doc_id,
            len(ids),
            *(hashlib.sha256(x).hexdigest() for x in (ids, text.encode())),
        )

    expected = [
        build_expected_row(*row)
        for row in fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    ]
    assert rows_of(queries.bpe_round_trip(spark, sample_dir)) == in_order(expected)
