"""Tokenize whole texts using a vocabulary file from the ``tokenizers`` library.

Token ids are packed into one binary value per text, as little-endian unsigned 32-bit integers.
Spark can shuffle, measure and hash the value without decoding it; `unpack_ids` converts it to an
array.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import to_binary_array, flatten_bytes, slice_bounds
from coldshelf.llm.frames import share
from coldshelf.sources.storage import Location

ID_TYPE = np.dtype("<u4")

# Limits of each worker's LRU cache of token ids: number of words, and bytes per word.
CACHED_WORDS = 1_000_000
CACHED_WORD_BYTES = 32
# Keep tokenizer calls small: each input byte needs on the order of a hundred bytes of memory.
LIBRARY_CALL_BYTES = 1 << 12

# Config of a tokenizer that encodes each lowercased word independently and drops whitespace.
WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise OptionError(
            "set TOKENIZER_DIR to the folder that holds the vocabulary files"
        )
    return f"{folder.rstrip('/')}/{name}"


def read_tokenizer_json(spark: SparkSession, path: str) -> str:
    """Read a vocabulary file's JSON text. A path without a scheme is local to the driver."""
    uri = path if re.match(r"\w+:/", path) else f"file://{os.path.abspath(path)}"
    return Location(spark, uri).read_text()


def broadcast_encoder(spark: SparkSession, path: str) -> Broadcast[TextEncoder]:
    """Broadcast an encoder for a vocabulary file, so that workers reuse it across tasks."""
    return share(spark, TextEncoder(read_tokenizer_json(spark, path)))


def token_count(ids: Column | str) -> Column:
    return (octet_length(ids) / ID_TYPE.itemsize).cast("long")


def unpack_ids(ids: Column | str) -> Column:
    """Convert packed token ids to an ``array<int>``. Null becomes an empty array."""

    @arrow_udf("array<int>")
    def unpack(packed: pa.Array) -> pa.Array:
        values, offsets = flatten_ids(packed)
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), values.astype(np.int32)
        )

    return unpack(ids)


def flatten_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the packed values, and the offset of each value."""
    data, offsets = flatten_bytes(packed)
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def encode_fragments(
    data: np.ndarray,
    offsets: np.ndarray,
    is_boundary: np.ndarray,
    encode: Callable[[pa.Array], pa.Array],
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts before boundary bytes, encode each distinct fragment once, and join the ids."""
    is_boundary = np.append(is_boundary, True)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    fragments = to_binary_array(data, boundaries).dictionary_encode()
    ids, id_offsets = flatten_ids(encode(fragments.dictionary).take(fragments.indices))
    return ids, id_offsets[np.searchsorted(boundaries, offsets)]


class TextEncoder:
    """Encoder equivalent to ``Tokenizer.encode(text, add_special_tokens=False)``, untruncated.

    If the tokenizer encodes words independently, each distinct word is tokenized only once.
    Otherwise, whole texts are passed to the tokenizer.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizers = (config["pre_tokenizer"] or {}).get("pretokenizers", [])
        added_tokens = config["added_tokens"]
        self._definition = definition
        self._added_tokens = [
            token["content"].encode().lower() for token in added_tokens
        ]
        self._is_word_wise = (
            (config["normalizer"] or {}).get("normalizers") == WORD_NORMALIZERS
            and pre_tokenizers[:1] == [WORD_SPLIT]
            and all(step["type"] == "ByteLevel" for step in pre_tokenizers[1:])
            and not any(token["normalized"] for token in added_tokens)
        )
        is_byte_level = self._is_word_wise and len(pre_tokenizers) > 1
        self._word_end = (
            config["model"].get("end_of_word_suffix") if is_byte_level else None
        )
        empty = pa.array([], pa.large_binary())
        self._known = pa.record_batch({"word": empty, "ids": empty})

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def highest_id(self) -> int:
        return max(self.tokenizer.get_vocab().values())

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated ids, with ``end_id`` after each text, and each text's offset."""
        data, offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data), bool)
        if self._is_word_wise:
            data, is_boundary = self._cut_words(data, offsets)
        ids, offsets = encode_fragments(
            data, offsets, is_boundary, self._encode_distinct
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _cut_words(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Lowercase ASCII letters and mark word boundaries.

        Boundaries fall before spaces, and before ASCII non-letters that follow an ASCII letter.
        An uppercase letter before a non-ASCII byte is preserved, as a combining accent may follow.
        Newlines count as spaces. Texts that may contain an added token stay unsplit and unchanged.
        """
        is_letter = (data | 0x20) - np.uint8(ord("a")) < 26
        is_letter_before_ascii = is_letter[:-1] & (data[1:] < 0x80)
        normalized = np.where(data == ord("\n"), np.uint8(ord(" ")), data)
        is_boundary = normalized == ord(" ")
        is_boundary[1:] |= is_letter_before_ascii & ~is_letter[1:]
        normalized[:-1] |= is_letter_before_ascii * np.uint8(0x20)

        lowercased = data.tobytes().lower()
        match_offsets = [
            match.start()
            for token in self._added_tokens
            for match in re.finditer(re.escape(token), lowercased)
        ]
        for text_idx in np.unique(np.searchsorted(offsets, match_offsets, "right") - 1):
            span = slice(offsets[text_idx], offsets[text_idx + 1])
            normalized[span], is_boundary[span] = data[span], False
        return normalized, is_boundary

    def _encode_distinct(self, fragments: pa.Array) -> pa.Array:
        """Encode cache misses, and move all short fragments to the front of the LRU cache."""
        indices = pc.index_in(self._known["word"], fragments)
        hits = indices.drop_null().to_numpy()
        sizes = pc.binary_length(fragments).to_numpy()
        misses = np.delete(np.arange(len(fragments)), hits)
        uncached = fragments.take(misses).cast(pa.large_string())
        is_word = pc.utf8_is_alpha(pc.ascii_ltrim(uncached, " ")).to_numpy(
            zero_copy_only=False
        )

        order = [hits]
        parts = [self._known["ids"].filter(indices.is_valid())]
        for mask, encode in (
            (is_word, self._encode_words),
            (~is_word, self._encode_each),
        ):
            texts = uncached.filter(mask).to_numpy(zero_copy_only=False).tolist()
            bounds = slice_bounds(sizes[misses[mask]], LIBRARY_CALL_BYTES)
            order.append(misses[mask])
            parts.extend(encode(texts[start:end]) for start, end in bounds)
        packed = pa.concat_arrays(parts).take(np.concatenate(order).argsort())

        recent = pa.record_batch({"word": fragments, "ids": packed})
        batches = [
            recent.filter(sizes <= CACHED_WORD_BYTES),
            self._known.filter(indices.is_null()),
        ]
        self._known = pa.concat_batches(batches)[:CACHED_WORDS]
        return packed

    def _encode_words(self, words: list[str]) -> pa.Array:
        """Encode words as one text, then split the ids after each end-of-word token.

        Falls back to encoding words separately unless each has exactly one such token.
        """
        [encoding] = self.tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        end_offsets = np.flatnonzero(self._ends_word.take(ids)) + 1
        if len(end_offsets) != len(words):
            return self._encode_each(words)
        return to_binary_array(ids, np.append(0, end_offsets))

    def _encode_each(self, texts: list[str]) -> pa.Array:
        encodings = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ids = pa.array(
            [encoding.ids for encoding in encodings], pa.large_list(pa.uint32())
        )
        return to_binary_array(ids.values.to_numpy(), ids.offsets.to_numpy())

    @cached_property
    def _ends_word(self) -> np.ndarray:
        """Mask of end-of-word ids; all false unless every word is guaranteed to end in one."""
        is_word_end = np.zeros(self.highest_id + 1, bool)
        vocab = self.tokenizer.get_vocab()
        suffix = self._word_end
        if suffix and all(byte + suffix in vocab for byte in ByteLevel.alphabet()):
            is_word_end[
                [idx for token, idx in vocab.items() if token.endswith(suffix)]
            ] = True
        return is_word_end
