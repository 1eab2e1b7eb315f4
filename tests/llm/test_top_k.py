"""Tests for top-k search with the threshold algorithm against brute-force scoring of all pairs."""

import numpy as np
import pytest

from coldshelf.llm import queries
from coldshelf.llm.top_k import SortedLists, top_k
from tests.llm.corpus import make_documents_df
from tests.support import assert_matches_sql, in_order, rows_of, write_table

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, vector_rows, k):
    def filter_valid_rows(rows):
        return [
            (vec_id, tuple(x))
            for vec_id, x in rows
            if None not in (vec_id, x) and None not in x
        ]

    for query_id, query in set(filter_valid_rows(query_rows)):
        scores = [
            (
                max(1 - 2**63, min(2**63 - 1, sum(map(int.__mul__, query, vector)))),
                vec_id,
            )
            for vec_id, vector in filter_valid_rows(vector_rows)
            if vec_id != query_id
        ]
        for rank, (score, vec_id) in enumerate(
            sorted(scores, key=lambda x: (-x[0], x[1]))[:k], 1
        ):
            yield query_id, rank, vec_id, score


@pytest.mark.parametrize(("dimensions", "largest"), [(2, 2), (3, 1000), (24, 50)])
def test_top_k_matches_brute_force_across_shards_and_blocks(spark, dimensions, largest):
    rng = np.random.default_rng(dimensions)
    vectors = rng.integers(-largest, largest + 1, (600, dimensions))
    vectors[::3] = vectors[0]
    rows = list(zip(rng.permutation(600).tolist(), vectors.tolist(), strict=True))
    queries_df = make_documents_df(spark, rows[:150], VECTOR_SCHEMA)
    vectors_df = make_documents_df(spark, rows, VECTOR_SCHEMA)
    result_df = top_k(
        queries_df, vectors_df, 5, vectors_per_shard=250, queries_per_block=100
    )
    assert rows_of(result_df) == in_order(brute_force_top_k(rows[:150], rows, 5))


def test_handles_edge_case_vectors(spark):
    rows = [
        (1, None),
        (None, [9, 9]),
        (2, [1, None]),
        (3, []),
        (4, [0, 0]),
        (5, [3]),
        (5, [1, 2]),
    ]
    rows += [(6, [1, 2, -3]), (6, [1, 2, -3]), (7, [2**31 + 1, 1]), (8, [2**31 + 1, 2])]
    rows += [(9, [2**62, 0]), (10, [-(2**63), 0])]
    vectors_df = make_documents_df(spark, rows, VECTOR_SCHEMA)
    for k in (2, 20):
        result_df = top_k(vectors_df, vectors_df, k, vectors_per_shard=3)
        assert rows_of(result_df) == in_order(brute_force_top_k(rows, rows, k))
    empty_df = make_documents_df(spark, [], VECTOR_SCHEMA)
    assert (
        top_k(vectors_df, empty_df, 3).collect()
        == top_k(empty_df, vectors_df, 3).collect()
        == []
    )


def test_search_terminates_early_when_scores_exceed_threshold():
    vectors = np.random.default_rng(1).integers(-1000, 1000, (20_000, 3)).astype(float)
    index = SortedLists(vectors)
    query = np.array([[5.0, -3.0, 2.0]])
    _, scores = index.search(query, 5, np.zeros((1, len(vectors)), bool))
    assert scores[0].tolist() == sorted(vectors @ query[0], reverse=True)[:5]
    assert index.scored < len(vectors) / 3


def test_nearest_neighbor_query_matches_reference_sql(spark, sample_dir, tmp_path):
    invalid_vectors = [None, [1.0, None], [float("nan"), 1.0], [float("-inf"), 1.0]]
    vectors = [
        *invalid_vectors,
        *np.random.default_rng(2).normal(0, 0.01, (40, 2)).tolist(),
    ]
    rows = [(25 * (n - 8), vector) for n, vector in enumerate(vectors)]
    write_table(tmp_path, "embeddings", "vec_id long, embedding array<float>", rows)
    for data_dir in (sample_dir, str(tmp_path)):
        result_df = queries.find_nearest_neighbors(spark, data_dir)
        assert_matches_sql(result_df, data_dir, queries.NEAREST_VECTORS_SQL)
