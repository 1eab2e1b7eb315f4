"""Tests for the Chosen Path similarity join against a brute-force all-pairs comparison."""

from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from coldshelf.errors import OptionError
from coldshelf.llm import queries
from coldshelf.llm.arrays import splitmix64
from coldshelf.llm.chosen_path import find_candidate_groups, required_repetitions
from coldshelf.llm.near_duplicates import (
    SimilarityJoinOptions,
    drop_near_duplicates,
    find_similarity_classes,
)
from coldshelf.llm.shingles import compute_similarity_mask, sketch
from tests.llm.corpus import (
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import fetch_rows, in_order, rows_of

SMALL_JOIN_OPTIONS = SimilarityJoinOptions(
    small_bucket=6, nodes_per_block=16, recall=0.99999
)


def brute_force_clusters(rows):
    """Return the document ID, cluster ID, cluster size and neighbor count for each row."""

    def get_shingles(text):
        words = (text or "").lower().split()
        return {tuple(words[n : n + 5]) for n in range(max(1, len(words) - 4)) if words}

    shingle_sets = [get_shingles(text) for _, text in rows]
    degrees = [0] * len(rows)
    clusters = [{n} for n in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and Fraction(
            overlap, len(shingle_sets[a] | shingle_sets[b])
        ) >= Fraction(4, 5):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            for member in (merged := clusters[a] | clusters[b]):
                clusters[member] = merged
    cluster_ids = [
        min({rows[n][0] for n in members} - {None}, default=None)
        for members in clusters
    ]
    return in_order(
        zip(
            [doc_id for doc_id, _ in rows],
            cluster_ids,
            map(len, clusters),
            degrees,
            strict=True,
        )
    )


def make_near_duplicate_rows():
    """Build a large cluster with a dense core, exact duplicates, a long chain and shared boilerplate."""
    base_text = generate_text(1, 220)
    chain_words = generate_text(2, 700).split()
    texts = [base_text] * 30 + [
        apply_random_edits(base_text, n, 1 + n % 6) for n in range(110)
    ]
    texts += [" ".join(chain_words[start : start + 104]) for start in range(0, 500, 10)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(100 + n, 25)}" for n in range(60)
    ] + texts[40:44]
    return [((7 * n) % len(texts), text) for n, text in enumerate(texts)]


def test_similarity_mask_handles_rare_and_frequent_shingles():
    rng = np.random.default_rng(1)
    shingle_arrays = [
        np.unique(rng.zipf(1.2, rng.integers(1, 300))).astype(np.uint64)
        for _ in range(150)
    ]
    shingle_arrays += [
        np.arange(n, 5000 + n, dtype=np.uint64) for n in range(0, 6000, 500)
    ]
    shingle_sets = [set(values.tolist()) for values in shingle_arrays]
    expected = [
        [5 * len(a & b) >= len(a | b) for a in shingle_sets] for b in shingle_sets
    ]
    assert compute_similarity_mask(shingle_arrays, 0.2).tolist() == expected


def test_pairs_at_the_threshold_are_found_with_the_target_recall(spark):
    num_pairs, recall = 1500, 0.9
    starts = [1000 * (node // 2) + 10 * (node % 2) for node in range(2 * num_pairs)]
    rows = [
        (node, sketch(splitmix64(np.arange(start, start + 90))))
        for node, start in enumerate(starts)
    ]
    sketches_df = spark.createDataFrame(rows, "node long, sketch binary")
    groups = {}
    for group, node in rows_of(
        find_candidate_groups(sketches_df, len(rows), 0.8, recall, small_bucket=64)
    ):
        groups.setdefault(group, set()).add(node // 2)
    assert all(len(pair_ids) == 1 for pair_ids in groups.values())
    assert len(set().union(*groups.values())) >= recall * num_pairs
    assert (
        required_repetitions(0.8, 0.9, 8)
        < required_repetitions(0.8, 0.999, 8)
        < required_repetitions(0.8, 0.999, 32)
    )


def test_clusters_edge_case_rows_and_pairs_near_threshold(spark):
    words = generate_text(20, 104).split()
    rows = [
        *make_edge_case_rows(),
        (200, "Two  Words"),
        (201, "two\nwords"),
        (202, "words two"),
        (203, " "),
    ]
    rows += [
        (210, " ".join(words)),
        (211, " ".join(words[:84])),
        (212, " ".join(words[21:])),
    ]
    rows += [
        (220, apply_random_edits(generate_text(1, 30_000), 1, 200)),
        (None, generate_text(2, 40)),
        (230, generate_text(3, 40)),
    ]
    assert rows_of(
        find_similarity_classes(make_documents_df(spark, rows))
    ) == brute_force_clusters(rows)


def test_large_clusters_preserve_all_edges(spark):
    rows = make_near_duplicate_rows()
    assert rows_of(
        find_similarity_classes(make_documents_df(spark, rows), SMALL_JOIN_OPTIONS)
    ) == brute_force_clusters(rows)


def test_deduplication_keeps_one_complete_row_per_cluster(spark):
    rows = make_near_duplicate_rows()
    docs_df = make_documents_df(
        spark, [*rows, *rows[:50], (None, rows[0][1]), (900, None), (901, None)]
    )
    deduplicated_df = drop_near_duplicates(docs_df, SMALL_JOIN_OPTIONS)
    representative_ids = {
        cluster_id for _, cluster_id, _, _ in brute_force_clusters(rows)
    }
    expected = [row for row in rows if row[0] in representative_ids] + [
        (900, None),
        (901, None),
    ]
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == in_order(expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similarity_classes(make_documents_df(spark, [])).collect() == []


def test_rejects_thresholds_requiring_too_many_repetitions():
    assert (
        1
        == required_repetitions(1.0, 0.999, 12)
        < required_repetitions(0.5, 0.999, 12)
        < 500
    )
    with pytest.raises(OptionError, match="threshold"):
        SimilarityJoinOptions(threshold=0.3)


def test_near_duplicate_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_clusters(
        fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    )
    assert rows_of(queries.cluster_near_duplicates(spark, sample_dir)) == expected
