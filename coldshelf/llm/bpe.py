"""Byte-level BPE encoding and decoding by forced-boundary splitting.

Two adjacent bytes can be merged into one token only if that pair occurs inside some vocabulary
token. Every other pair is a guaranteed token boundary. Together with the boundaries from the
pre-tokenizer regex, these split a text into short fragments that no merge can span. Each distinct
fragment in a batch is encoded once, independently of the others, and the token IDs are concatenated.
"""

from __future__ import annotations

import heapq
import json
import re
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import (
    to_binary_array,
    expand_ranges,
    flatten_bytes,
    map_slices,
    lengths_to_offsets,
)
from coldshelf.llm.frames import share, sanitize_text
from coldshelf.llm.tokens import (
    ID_TYPE,
    encode_fragments,
    flatten_ids,
    read_tokenizer_json,
)

# Contraction suffixes that the pre-tokenizer regex keeps attached to their apostrophe.
CONTRACTIONS = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")
# Fragments up to this many bytes use vectorized merging; longer ones each use a heap.
SHORT_FRAGMENT_LENGTH = 64

_UNKNOWN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_MERGED_SENTINEL = -1


class BpeCodec:
    """Column functions for BPE encoding and decoding that match the ``tokenizers`` library.

    ``path`` is the JSON file of a byte-level BPE tokenizer without a normalizer. The functions
    run row by row without a shuffle, so duplicate rows are preserved, other columns do not affect
    the result, and texts are never truncated.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._vocabulary = share(spark, Vocabulary(read_tokenizer_json(spark, path)))

    def encode(self, text: Column | str) -> Column:
        """Encode text as packed token IDs (see `coldshelf.llm.tokens`).

        Null or empty text produces no tokens. Special tokens are not added, but any that appear
        literally in the text are mapped to their IDs.
        """
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def bpe_encode(texts: pa.Array) -> pa.Array:
            return map_slices(vocabulary.value.encode, texts, pa.binary())

        return bpe_encode(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode packed token IDs to text, including special tokens.

        Null decodes to an empty string, unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD.
        """
        vocabulary = self._vocabulary

        @arrow_udf("string")
        def bpe_decode(packed_ids: pa.Array) -> pa.Array:
            return map_slices(vocabulary.value.decode, packed_ids, pa.string())

        return bpe_decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one pass, returning a struct of ``ids`` and decoded ``text``."""
        vocabulary = self._vocabulary

        @arrow_udf("ids binary, text string")
        def bpe_round_trip(texts: pa.Array) -> pa.Array:
            ids = map_slices(vocabulary.value.encode, texts, pa.binary())
            decoded = map_slices(vocabulary.value.decode, ids, pa.string())
            return pa.StructArray.from_arrays([ids, decoded], ["ids", "text"])

        return bpe_round_trip(sanitize_text(text))


class Vocabulary:
    """A tokenizer's tokens and merge rules, and the byte pairs that occur inside its tokens."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        _check_supported(config)
        vocab = config["model"]["vocab"]
        byte_decoder = _byte_alphabet()
        tokens = {
            token_id: token.translate(byte_decoder).encode("latin-1")
            for token, token_id in vocab.items()
        }
        self._byte_ids = np.array(
            [vocab[chr(code)] for code in sorted(byte_decoder, key=byte_decoder.get)]
        )

        data, offsets = flatten_bytes(pa.array(list(tokens.values())))
        self._is_joinable = np.zeros(1 << 16, bool)
        self._is_joinable[np.delete(_byte_pairs(data), offsets[1:-1] - 1)] = True

        pairs = [
            m.split(" ") if isinstance(m, str) else m for m in config["model"]["merges"]
        ]
        self._pairs = pd.Index(
            [vocab[left] << 32 | vocab[right] for left, right in pairs], np.int64
        )
        self._merged = np.array(
            [vocab[left + right] for left, right in pairs], np.int64
        )

        self._added = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        tokens |= {token_id: content for content, token_id in self._added.items()}
        tokens_by_id = [
            tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)
        ]
        self._tokens = pa.array(tokens_by_id, pa.large_binary())

    def forced_cuts(self, data: np.ndarray) -> np.ndarray:
        """Return a mask of the bytes that cannot share a token with the preceding byte."""
        is_boundary = np.ones(len(data), bool)
        is_boundary[1:] = ~self._is_joinable.take(_byte_pairs(data))
        return is_boundary

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(texts)
        starts, ends = self._added_token_spans(data, offsets)
        segment_edges = np.concatenate([offsets, starts, ends])
        is_boundary = self.forced_cuts(data) | self._pattern_cuts(data, segment_edges)
        is_boundary[expand_ranges(starts + 1, ends - starts - 1)] = False
        return to_binary_array(
            *encode_fragments(data, offsets, is_boundary, self._encode_distinct)
        )

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        ids, offsets = flatten_ids(packed_ids)
        data, token_offsets = flatten_bytes(
            self._tokens.take(np.minimum(ids, len(self._tokens) - 1))
        )
        texts = to_binary_array(data, token_offsets[offsets]).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _added_token_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        longest_first = sorted(self._added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)))
        text_bounds = zip(offsets[:-1], offsets[1:], strict=True) if self._added else ()
        spans = [
            match.span()
            for bounds in text_bounds
            for match in pattern.finditer(data.data, *bounds)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _pattern_cuts(self, data: np.ndarray, segment_edges: np.ndarray) -> np.ndarray:
        """Mark where pre-tokenizer regex matches start, in text split at ``segment_edges``.

        A match is a contraction or a run of one character class. The last whitespace character
        before another class is split off and, if it is a space, attached to the next match.
        """
        char_classes = self._character_kinds(data)
        is_segment_edge = np.zeros(len(data) + 1, bool)
        is_segment_edge[segment_edges] = True
        is_boundary = is_segment_edge.copy()
        is_boundary[1:-1] |= char_classes[1:] != char_classes[:-1]

        is_space = char_classes == _SPACE
        last_space = np.flatnonzero(
            is_space[:-1] & ~is_space[1:] & ~is_segment_edge[1:-1]
        )
        is_boundary[last_space[data[last_space] == ord(" ")] + 1] = False
        while (is_continuation_byte := data[last_space] & 0xC0 == 0x80).any():
            last_space -= is_continuation_byte
        is_boundary[last_space] = True

        for start, end in (match.span() for match in CONTRACTIONS.finditer(data.data)):
            if is_boundary[start] and not is_segment_edge[start + 1 : end].any():
                is_boundary[start + 1], is_boundary[end] = False, True
        return is_boundary[:-1]

    @cached_property
    def _kind_of_code(self) -> np.ndarray:
        char_classes = np.full(0x110000, _UNKNOWN, np.uint8)
        char_classes[:0x80] = [_classify_character(chr(code)) for code in range(0x80)]
        return char_classes

    def _character_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each UTF-8 byte, the class of the character it belongs to."""
        class_cache = self._kind_of_code
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code in np.unique(code_points[class_cache[code_points] == _UNKNOWN]):
            class_cache[code] = _classify_character(chr(code))
        char_classes = class_cache.take(data)
        char_classes[non_ascii] = np.repeat(
            class_cache[code_points],
            2 + (code_points >= 0x800) + (code_points >= 0x10000),
        )
        return char_classes

    def _encode_distinct(self, fragments: pa.Array) -> pa.Array:
        data, offsets = flatten_bytes(fragments)
        ids = self._byte_ids[data]
        starts = offsets[:-1]
        lengths = np.diff(offsets)
        is_short = lengths <= SHORT_FRAGMENT_LENGTH
        self._merge_side_by_side(ids, starts[is_short], lengths[is_short])
        for fragment_idx in np.flatnonzero(~is_short):
            span = slice(offsets[fragment_idx], offsets[fragment_idx + 1])
            ids[span] = self._merge_by_heap(ids[span].tolist())
        for content, token_id in self._added.items():
            if (fragment_idx := fragments.index(content).as_py()) >= 0:
                ids[offsets[fragment_idx] : offsets[fragment_idx + 1]] = (
                    _MERGED_SENTINEL
                )
                ids[offsets[fragment_idx]] = token_id
        is_token = ids != _MERGED_SENTINEL
        return to_binary_array(
            ids[is_token].astype(ID_TYPE), lengths_to_offsets(is_token)[offsets]
        )

    def _merge_side_by_side(
        self, ids: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Merge ``ids`` in place, applying each fragment's lowest-ranked merge per iteration."""
        positions = expand_ranges(starts, lengths)
        no_merge_rank = len(self._merged)
        while len(positions):
            tokens = ids[positions]
            offsets = lengths_to_offsets(lengths)
            ranks = self._pairs.get_indexer(tokens << 32 | np.roll(tokens, -1))
            ranks[ranks < 0] = ranks[offsets[1:] - 1] = no_merge_rank
            best_merges = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), offsets[:-1]
            )
            has_merge = best_merges >> 32 < no_merge_rank
            left = best_merges[has_merge] & 0xFFFFFFFF
            ids[positions[left]], ids[positions[left + 1]] = (
                self._merged[ranks[left]],
                _MERGED_SENTINEL,
            )
            is_active = np.repeat(has_merge, lengths)
            is_active[left + 1] = False
            positions = positions[is_active]
            lengths = lengths[has_merge] - 1

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return {pair: rank for rank, pair in enumerate(self._pairs.tolist())}

    def _merge_by_heap(self, ids: list[int]) -> list[int]:
        ids.append(_MERGED_SENTINEL)
        next_pos = list(range(1, len(ids) + 1))
        prev_pos = list(range(-1, len(ids) - 1))

        def get_rank(left: int) -> int | None:
            return (
                self._rank_of_pair.get(ids[left] << 32 | ids[next_pos[left]])
                if left >= 0
                else None
            )

        heap = [
            (rank, pos)
            for pos in range(len(ids) - 1)
            if (rank := get_rank(pos)) is not None
        ]
        heapq.heapify(heap)
        while heap:
            rank, left = heapq.heappop(heap)
            if get_rank(left) != rank:
                continue
            right = next_pos[left]
            ids[left], ids[right] = int(self._merged[rank]), _MERGED_SENTINEL
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if (rank := get_rank(pos)) is not None:
                    heapq.heappush(heap, (rank, pos))
        return ids[:-1]


def _check_supported(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    if (
        config["normalizer"]
        or model.get("type", "BPE") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(map(model.get, model_options))
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in token_options
        )
    ):
        raise OptionError(
            "the tokenizer is not plain byte-level BPE with the usual split pattern"
        )


def _byte_alphabet() -> dict[int, int]:
    """Map vocabulary code points to bytes. Non-printable bytes use code points from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    non_printable = sorted(set(range(256)) - set(printable))
    return {byte: byte for byte in printable} | dict(enumerate(non_printable, 0x100))


def _byte_pairs(data: np.ndarray) -> np.ndarray:
    return data[:-1].astype(np.uint16) << 8 | data[1:]


def _classify_character(character: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode tables may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
    return next(
        (
            char_class
            for char_class, x in examples.items()
            if len(pre_tokenize(x + character)) == 1
        ),
        _SPACE,
    )
