"""Word shingle hashing, MinHash sketches and pairwise Jaccard similarity."""

from __future__ import annotations

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from coldshelf.llm.arrays import lengths_to_offsets, run_bounds, splitmix64

SKETCH_SIZE = 128
SKETCH_TYPE = np.dtype("<u2")

_PERMUTATIONS = splitmix64(np.arange(SKETCH_SIZE)).astype(np.uint32) | 1
_SHINGLES_PER_BATCH = 2048
# Shingles in more than this fraction of the compared sets are counted by matrix multiplication.
_DENSE_FRACTION = 1 / 32


def compute_shingle_sets(
    texts: pa.Array | pa.ChunkedArray, width: int
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct ``width``-word shingles.

    Text is lowercased and split on whitespace. A text with fewer than ``width`` words produces a
    single shingle of all its words, and a text with no words produces none.
    """
    texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
    tokens = pc.utf8_split_whitespace(pc.utf8_lower(texts))
    is_word = pc.not_equal(tokens.flatten(), "")
    words = tokens.flatten().filter(is_word).cast(pa.binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64).take(
        words.indices
    )
    offsets = lengths_to_offsets(is_word.to_numpy(zero_copy_only=False)).take(
        tokens.offsets
    )
    return [
        _hash_shingles(hashes[start:end], width)
        for start, end in pairwise(offsets.tolist())
    ]


def sketch(shingles: np.ndarray) -> bytes:
    """Compute the MinHash sketch of a shingle set.

    Two sketches match at each position with probability equal to the sets' Jaccard similarity.
    """
    hashes = (shingles >> 32).astype(np.uint32) | 1
    min_hashes = np.full(SKETCH_SIZE, np.iinfo(np.uint32).max, np.uint32)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        permuted = hashes[start : start + _SHINGLES_PER_BATCH, None] * _PERMUTATIONS
        min_hashes = np.minimum(min_hashes, permuted.min(axis=0))
    return (min_hashes >> 1).astype(SKETCH_TYPE).tobytes()


def compute_similarity_mask(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Return the pairwise ``Jaccard >= threshold`` mask for a bounded number of non-empty sets."""
    sizes = np.array([len(shingles) for shingles in sets])
    overlaps = _count_intersections(sets, sizes)
    min_ratio = Fraction(threshold).limit_denominator(10**6)
    return (
        overlaps * min_ratio.denominator
        >= (sizes[:, None] + sizes - overlaps) * min_ratio.numerator
    )


def _hash_shingles(words: np.ndarray, width: int) -> np.ndarray:
    hashes = words
    for step in range(1, min(width, len(words))):
        hashes = hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[step:]
    hashes = np.sort(splitmix64(hashes))
    return hashes[run_bounds(hashes)[:-1]]


def _count_intersections(sets: list[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    n_sets, shingles = len(sets), np.concatenate(sets)
    order = shingles.argsort()
    set_ids = np.repeat(np.arange(n_sets), sizes)[order]
    doc_freqs = np.diff(run_bounds(shingles[order]))
    is_dense = doc_freqs > max(1, n_sets * _DENSE_FRACTION)
    overlaps = np.zeros((n_sets, n_sets), np.int64)

    def get_coo_indices(is_selected: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        columns = np.repeat(np.arange(is_selected.sum()), doc_freqs[is_selected])
        return set_ids[np.repeat(is_selected, doc_freqs)], columns

    rows, columns = get_coo_indices(~is_dense & (doc_freqs > 1))
    indices, columns, step = np.arange(len(rows)), np.append(columns, -1), 1
    while len(indices := indices[columns[indices] == columns[indices + step]]):
        np.add.at(overlaps.ravel(), rows[indices] * n_sets + rows[indices + step], 1)
        step += 1
    overlaps += overlaps.T.copy()

    rows, columns = get_coo_indices(is_dense)
    block_starts = np.searchsorted(
        columns, np.arange(0, is_dense.sum(), _SHINGLES_PER_BATCH)
    )
    for start, end in pairwise([*block_starts, len(columns)]):
        block = np.zeros((n_sets, columns[end - 1] - columns[start] + 1), np.float32)
        block[rows[start:end], columns[start:end] - columns[start]] = 1
        overlaps += (block @ block.T).astype(np.int64)
    np.fill_diagonal(overlaps, sizes)
    return overlaps
