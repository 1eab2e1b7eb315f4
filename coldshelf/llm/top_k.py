"""Exact top-k inner-product search using the threshold algorithm.

Each vector shard keeps one sorted list per dimension. Queries scan each list from its
highest-scoring end and compute the full score of every vector encountered. The current list values
give an upper bound on the score of all unseen vectors, and a query stops once that bound falls
below its kth score
(Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware", 2001).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import expand_ranges
from coldshelf.llm.frames import store_measured

# Number of queries batched into one scan, so that scoring is a single matrix product.
QUERIES_PER_SCAN = 64

_LONG = np.iinfo(np.int64)
_NO_RESULT = _LONG.min


def quantize(vector: Column | str, scale: float) -> Column:
    """Return ``floor(scale * x)`` for each component, or null if any is null or not finite."""

    def is_finite(x: Column) -> Column:
        return F.abs(x.cast("double")) < float("inf")

    quantized = transform(vector, lambda x: floor(x.cast("double") * scale))
    return when(forall(vector, is_finite), quantized)


def top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    vectors_per_shard: int = 16_384,
    queries_per_block: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` inner products: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both DataFrames need a ``vec_id`` and an integer ``vector``; other columns are ignored. Ties go
    to the smaller id, and a query with fewer than ``k`` candidates returns them all. Rows with a
    null id, vector or component are dropped. Shorter vectors are zero-padded, and scores saturate
    at 64 bits. Duplicate candidates each get a rank. Identical queries are deduplicated, while
    queries that share only an id are ranked separately. If either input is empty, so is the result.

    Each pair of query block and vector shard is searched in its own task. Both are assigned by
    hashing a row id, so identical vectors cause no skew. A task emits at most ``k`` rows per query.
    """
    if min(k, vectors_per_shard, queries_per_block) < 1:
        raise OptionError("k and the sizes of shards and blocks must be positive")
    queries, num_blocks = _assign_groups(
        _filter_valid_vectors(queries).distinct(), queries_per_block, "block"
    )
    vectors, num_shards = _assign_groups(
        _filter_valid_vectors(vectors), vectors_per_shard, "shard"
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("vec_id")
        query_idx, vector_idx, scores = _search_shard(block, shard, k, exclude_own_id)
        return pa.table(
            {
                "query": block["row"].take(query_idx),
                "query_id": block["vec_id"].take(query_idx),
                "vec_id": shard["vec_id"].take(vector_idx),
                "score": scores,
            }
        )

    def replicate_and_group(df: DataFrame, col_name: str, count: int):
        replicated = df.withColumn(col_name, explode(sequence(lit(0), lit(count - 1))))
        return replicated.groupBy("block", "shard")

    top_k_per_shard = (
        replicate_and_group(queries, "shard", num_shards)
        .cogroup(replicate_and_group(vectors, "block", num_blocks))
        .applyInArrow(search, "query long, query_id long, vec_id long, score long")
    )
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    ranked = top_k_per_shard.withColumn("rank", rank).filter(col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


class SortedLists:
    """An index over the rows of a matrix, with one sorted list per dimension."""

    def __init__(self, vectors: np.ndarray):
        self._vectors = vectors
        self._rows = np.argsort(vectors, axis=0)
        self._values = np.take_along_axis(vectors, self._rows, axis=0)
        self.scored = 0

    def search(self, queries: np.ndarray, k: int, is_excluded: np.ndarray) -> tuple:
        """Return each query's top-k row indices and scores. Ties go to the lower index."""
        rows = np.zeros((len(queries), k), np.int64)
        scores = np.full((len(queries), k), _NO_RESULT)
        pos_weights = np.maximum(queries, 0)
        neg_weights = np.minimum(queries, 0)
        is_seen = np.zeros(len(self._vectors), bool)
        active, depth = np.arange(len(queries)), 0
        while len(active) and not is_seen.all():
            scan_range = slice(depth, depth := min(2 * depth + 1, len(self._vectors)))
            from_top = self._rows[::-1][scan_range, (queries[active] >= 0).any(axis=0)]
            from_bottom = self._rows[scan_range, (queries[active] < 0).any(axis=0)]
            candidates = np.concatenate([from_top.ravel(), from_bottom.ravel()])
            new_rows = np.unique(candidates[~is_seen[candidates]])
            is_seen[new_rows] = True

            new_scores = _as_long(queries[active] @ self._vectors[new_rows].T)
            new_scores[is_excluded[active][:, new_rows]] = _NO_RESULT
            self.scored += new_scores.size
            rows[active], scores[active] = _merge_top_k(
                rows[active], scores[active], new_rows, new_scores
            )

            highest = self._values[-depth]
            lowest = self._values[depth - 1]
            upper_bound = _as_long(
                pos_weights[active] @ highest + neg_weights[active] @ lowest
            )
            # An unseen row that equals the kth score could still win the tie-break.
            active = active[upper_bound >= scores[active, -1]]
        return rows, scores


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(col("vec_id").cast("long"), col("vector").cast("array<long>"))
    return df.filter(
        col("vec_id").isNotNull() & forall("vector", lambda x: x.isNotNull())
    )


def _assign_groups(df: DataFrame, size: int, col_name: str) -> tuple[DataFrame, int]:
    """Add row ids and hash them into groups of about ``size`` rows; also return the group count."""
    with_row_ids = df.withColumn("row", monotonically_increasing_id())
    stored, metrics = store_measured(with_row_ids, lasting=True)
    num_groups = max(1, -(-metrics["count"] // size))
    return (
        stored.withColumn(col_name, pmod(xxhash64("row"), num_groups).cast("int")),
        num_groups,
    )


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int, exclude_own_id: bool
) -> np.ndarray:
    """Return a block's top-k matches in a shard as rows of query index, vector index and score."""
    results = [np.empty((3, 0), np.int64)]
    if len(block) and len(shard):
        queries, vectors = _to_exact_matrices(block["vector"], shard["vector"])
        query_ids = block["vec_id"].to_numpy()
        vector_ids = shard["vec_id"].to_numpy()
        sorted_lists = SortedLists(vectors)
        for start in range(0, len(queries), QUERIES_PER_SCAN):
            batch = slice(start, start + QUERIES_PER_SCAN)
            is_excluded = (query_ids[batch, None] == vector_ids) & exclude_own_id
            rows, scores = sorted_lists.search(
                queries[batch], min(k, len(vectors)), is_excluded
            )
            query_idx, rank = np.nonzero(scores != _NO_RESULT)
            results.append(
                np.array(
                    [query_idx + start, rows[query_idx, rank], scores[query_idx, rank]]
                )
            )
    return np.concatenate(results, axis=1)


def _to_exact_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert list columns to matrices, zero-padded to the same width.

    Uses doubles if every inner product is guaranteed to be exact, and Python integers otherwise.
    """
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices, score_bound = [], width
    for column, row_lengths in zip(columns, lengths, strict=True):
        matrix = np.zeros((len(row_lengths), width), np.int64)
        flat_idx = expand_ranges(np.arange(len(row_lengths)) * width, row_lengths)
        matrix.ravel()[flat_idx] = pc.list_flatten(column).to_numpy()
        matrices.append(matrix)
        score_bound *= max(int(matrix.max()), -int(matrix.min()))
    return [
        matrix.astype(float if score_bound < 2**53 else object) for matrix in matrices
    ]


def _as_long(scores: np.ndarray) -> np.ndarray:
    if scores.dtype == object:
        scores = np.clip(scores, _LONG.min + 1, _LONG.max)
    return scores.astype(np.int64)


def _merge_top_k(
    rows: np.ndarray, scores: np.ndarray, new_rows: np.ndarray, new_scores: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge newly scored rows into each query's sorted results."""
    num_queries, k = scores.shape
    scores = np.hstack([scores, new_scores])
    rows = np.hstack([rows, np.broadcast_to(new_rows, new_scores.shape)])
    query_idx, col_idx = np.nonzero(scores >= np.partition(scores, -k, axis=1)[:, [-k]])
    rows = rows[query_idx, col_idx]
    scores = scores[query_idx, col_idx]
    order = np.lexsort((rows, ~scores, query_idx))
    top_idx = order[
        np.searchsorted(query_idx, np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return rows[top_idx], scores[top_idx]
