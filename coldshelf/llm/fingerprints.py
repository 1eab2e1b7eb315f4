"""Document fingerprinting with content-defined chunking.

A rolling Gear hash over the UTF-8 bytes selects chunk boundaries, so an insertion only affects
nearby boundaries. Chunk sizes are normalized as in FastCDC (Xia et al., 2016): a boundary requires
more zero bits before the target size and fewer after it. A fingerprint is the set of a text's
chunks, each stored as a digest and a length. Similarity is measured by containment: the fraction
of bytes whose chunks also appear in another fingerprint.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import from_arrow_type
from xxhash import xxh3_64_intdigest

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import flatten_bytes, run_bounds, splitmix64, split_batches
from coldshelf.llm.frames import sanitize_text

# Each chunk is packed into 64 bits: this many low bits hold its length, and the rest its digest.
LENGTH_BITS = 12
# A boundary requires this many more zero bits before the target size, and this many fewer after.
NORMALIZATION = 2

_STEP_BYTES = 1 << 20
_HASH_BITS = 16
_LENGTH_MASK = np.uint64((1 << LENGTH_BITS) - 1)
_GEAR_TABLE = splitmix64(np.arange(256)).astype(np.uint16)


@dataclass(frozen=True)
class ChunkSizes:
    """Minimum, target and maximum chunk sizes in bytes; only a text's last chunk can be smaller."""

    smallest: int = 16
    usual: int = 32
    largest: int = 128

    def __post_init__(self) -> None:
        if not 1 <= self.smallest <= self.usual <= self.largest < 1 << LENGTH_BITS:
            raise OptionError(
                f"chunk sizes must ascend from 1 to below {1 << LENGTH_BITS}"
            )


def with_fingerprints(
    docs_df: DataFrame, sizes: ChunkSizes = ChunkSizes(), /, **other_texts: Column | str
) -> DataFrame:
    """Add a ``fingerprint`` of ``text`` and compare it with other text columns in the same row.

    Each keyword argument ``x`` specifies a text column and adds ``x_fingerprint`` and ``near_x``,
    the `containment` of ``text`` in that column. A fingerprint is the Base64 encoding of the full
    text's sorted chunks, so identical texts have identical fingerprints. Null or empty text yields
    an empty string. No shuffle is needed. All rows and columns are preserved, except that output
    columns overwrite existing columns of the same name.
    """
    fields = {"fingerprint": pa.string()} | {
        f"{name}_fingerprint": pa.string() for name in other_texts
    }
    result_type = pa.struct(
        fields | {f"near_{name}": pa.float64() for name in other_texts}
    )

    @arrow_udf(from_arrow_type(result_type))
    def fingerprint_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in split_batches(
            map(pa.RecordBatch.from_struct_array, batches), "0", _STEP_BYTES
        ):
            encoded_texts = pa.concat_arrays(batch.columns).dictionary_encode()
            chunk_sets = _chunk_sets(encoded_texts.dictionary, sizes)
            text_indices, *other_indices = indices = (
                encoded_texts.indices.to_numpy().reshape(batch.num_columns, -1)
            )
            fingerprints = pa.array(map(base64.b64encode, chunk_sets), pa.string())
            index_pairs = (
                zip(text_indices, other, strict=True) for other in other_indices
            )
            ratios = (
                [_containment_ratio(chunk_sets[i], chunk_sets[j]) for i, j in pairs]
                for pairs in index_pairs
            )
            yield pa.StructArray.from_arrays(
                [*map(fingerprints.take, indices), *ratios], type=result_type
            )

    text_columns = (
        sanitize_text(column).alias(str(i))
        for i, column in enumerate(["text", *other_texts.values()])
    )
    result = fingerprint_texts(struct(*text_columns))
    return docs_df.withColumns({name: result[name] for name in result_type.names})


def containment(fingerprint: Column | str, other: Column | str) -> Column:
    """Return the fraction of ``fingerprint`` contained in ``other``, weighted by chunk length.

    An empty fingerprint scores 1 against another empty one and 0 otherwise. Null counts as empty.
    """

    @arrow_udf("double")
    def compute_containment(left: pa.Array, right: pa.Array) -> pa.Array:
        pairs = zip(
            map(_decode_fingerprint, left), map(_decode_fingerprint, right), strict=True
        )
        return pa.array([_containment_ratio(*pair) for pair in pairs], pa.float64())

    return compute_containment(fingerprint, other)


def chunk_bounds(texts: pa.Array, sizes: ChunkSizes) -> list[list[int]]:
    """Return each text's chunk start offsets and final end offset in the flattened byte buffer."""
    data, offsets = flatten_bytes(texts)
    hashes = _gear_hashes(data, offsets)
    threshold_bits = _HASH_BITS - (sizes.usual.bit_length() - 1)
    find_strict_boundary = (
        (hashes < 1 << (threshold_bits - NORMALIZATION)).tobytes().find
    )
    find_loose_boundary = (
        (hashes < 1 << (threshold_bits + NORMALIZATION)).tobytes().find
    )
    min_offset = sizes.smallest - 1
    target_offset = sizes.usual - 1
    max_size = sizes.largest

    bounds_per_text = []
    for pos, end in pairwise(offsets.tolist()):
        bounds = []
        while pos < end:
            bounds.append(pos)
            pos = (
                find_strict_boundary(1, pos + min_offset, pos + target_offset) + 1
                or find_loose_boundary(1, pos + target_offset, pos + max_size) + 1
                or pos + max_size
            )
        bounds_per_text.append([*bounds, end])
    return bounds_per_text


def _gear_hashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute ``hash = 2 * hash + gear[byte]`` at each byte, resetting to 0 for each text."""
    hashes, window_size = _GEAR_TABLE.take(data), 1
    while window_size < _HASH_BITS:
        hashes[window_size:] += hashes[:-window_size] << window_size
        window_size *= 2
    starts = offsets[:-1][offsets[:-1] > 0]
    ends = offsets[1:][offsets[:-1] > 0]
    previous_hashes = hashes[starts - 1]
    for step in range(_HASH_BITS - 1):
        in_bounds = starts + step < ends
        hashes[starts[in_bounds] + step] -= previous_hashes[in_bounds] << (step + 1)
    return hashes


def _chunk_sets(texts: pa.Array, sizes: ChunkSizes) -> list[np.ndarray]:
    data = flatten_bytes(texts)[0].tobytes()
    chunk_sets = []
    for bounds in chunk_bounds(texts, sizes):
        digests = [
            xxh3_64_intdigest(data[start:end]) for start, end in pairwise(bounds)
        ]
        chunks = np.array(digests, "<u8") << LENGTH_BITS | np.diff(
            np.array(bounds, "<u8")
        )
        chunks.sort()
        chunk_sets.append(chunks[run_bounds(chunks)[:-1]])
    return chunk_sets


def _decode_fingerprint(fingerprint: pa.StringScalar) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint.as_py() or ""), "<u8")


def _containment_ratio(chunks: np.ndarray, other_chunks: np.ndarray) -> float:
    if not len(chunks) or not len(other_chunks):
        return float(len(chunks) == len(other_chunks))
    lengths = chunks & _LENGTH_MASK
    is_shared = (
        other_chunks.take(other_chunks.searchsorted(chunks), mode="clip") == chunks
    )
    return float(lengths[is_shared].sum() / lengths.sum())
