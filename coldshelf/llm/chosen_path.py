"""Candidate generation for a Jaccard self-join using the Chosen Path algorithm (CPSJoin).

Each repetition starts with all sets in one bucket. Each bucket samples about ``1 / threshold``
sketch positions and, for each position, partitions its sets by the token there. A similar pair
therefore shares one bucket on average at every depth, while dissimilar pairs separate quickly.
Small buckets are compared by brute force, and the process is repeated enough times to reach the
target recall. See Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    max_by,
    min_by,
    sequence,
    size,
    substring,
    xxhash64,
)

from coldshelf.llm.arrays import (
    flatten_bytes,
    splitmix64,
    split_batches,
    split_batches_by_group,
)
from coldshelf.llm.frames import repartition_if_small, store, store_measured
from coldshelf.llm.shingles import SKETCH_SIZE, SKETCH_TYPE
from coldshelf.operators.graphs import label_components
from coldshelf.relational import skew_aware_join, aggregate_by_keys, union_all

# Recursion levels between shuffles. A set's buckets are independent of other sets, so one pass
# can descend several levels.
LEVELS_PER_PASS = 4
# Fraction of the false-negative budget allowed for comparing sketches instead of full sets.
SKETCH_MISS_FRACTION = 0.1

_SKETCH_BYTES_PER_STEP = 1 << 20


def find_candidate_groups(
    sketches_df: DataFrame,
    num_sets: int,
    threshold: float,
    recall: float,
    small_bucket: int,
) -> DataFrame:
    """Return candidate ``(group, node)`` rows from ``num_sets`` rows of ``(node, sketch)``.

    A pair at the similarity threshold shares a group with probability at least ``recall``, and
    more similar pairs with higher probability. No bucket is dropped: a large bucket is emitted as
    one group when its members are too similar to split or the maximum depth is reached.
    """
    num_passes = max(
        2, math.ceil(math.log2(max(1, num_sets / small_bucket)) / LEVELS_PER_PASS)
    )
    min_matches = min_sketch_matches(threshold, recall)
    repetitions = required_repetitions(threshold, recall, num_passes * LEVELS_PER_PASS)
    extend_paths = partial(_extend_paths, threshold=threshold)
    brute_force = partial(_brute_force_buckets, least=min_matches)

    group_dfs = []
    frontier_df = sketches_df.withColumn("paths", sequence(lit(1), lit(repetitions)))
    for passes_left in reversed(range(num_passes)):
        paths_df = store(
            repartition_if_small(frontier_df).mapInArrow(
                extend_paths, "path long, node long"
            )
        )
        bucket_sizes_df = aggregate_by_keys(
            paths_df, ["path"], count("node").alias("size")
        ).filter(col("size") > 1)
        is_large = col("size") > small_bucket
        members_df, metrics = store_measured(
            skew_aware_join(paths_df, bucket_sizes_df, ["path"]).join(
                sketches_df, "node"
            ),
            large=count_if(is_large),
        )
        small_buckets_df = members_df.filter(~is_large).drop("size").repartition("path")
        group_dfs.append(
            small_buckets_df.sortWithinPartitions("path").mapInArrow(
                brute_force, "group long, node long"
            )
        )
        if not metrics["large"]:
            break

        large_buckets_df = members_df.filter(is_large)
        is_final = (_sampled_match_count() >= min_matches) | lit(not passes_left)
        large_buckets_df, metrics = store_measured(
            skew_aware_join(
                large_buckets_df.select("path", "node"),
                aggregate_by_keys(
                    large_buckets_df, ["path"], is_final.alias("is_final")
                ),
                ["path"],
            ),
            final=count_if("is_final"),
        )
        group_dfs.append(
            large_buckets_df.filter("is_final").select(
                col("path").alias("group"), "node"
            )
        )
        if metrics["final"] == metrics["count"]:
            break
        pending_by_node = large_buckets_df.filter(~col("is_final")).groupBy("node")
        frontier_df = pending_by_node.agg(collect_list("path").alias("paths")).join(
            sketches_df, "node"
        )
    return union_all(group_dfs).distinct()


def min_sketch_matches(threshold: float, recall: float) -> int:
    """Return the sketch match count that a pair at the threshold reaches with high probability."""
    cdf = np.cumsum(_match_probabilities(threshold))
    return int(np.searchsorted(cdf, (1 - recall) * SKETCH_MISS_FRACTION, "right"))


def required_repetitions(threshold: float, recall: float, depth: int) -> int:
    """Return the repetitions needed to find a pair at the threshold with probability ``recall``."""
    match_fraction = np.arange(SKETCH_SIZE + 1) / SKETCH_SIZE
    min_children, extra_child_prob = divmod(1 / threshold, 1)
    survival_prob = np.ones(SKETCH_SIZE + 1)
    for _ in range(depth):
        child_survival = match_fraction * survival_prob
        survival_prob = 1 - (1 - child_survival) ** min_children * (
            1 - extra_child_prob * child_survival
        )
    survival_prob[: min_sketch_matches(threshold, recall)] = 0
    repetitions = 1
    match_probs = _match_probabilities(threshold)
    while match_probs @ (1 - (1 - survival_prob) ** repetitions) < recall:
        repetitions += 1
    return repetitions


def _match_probabilities(similarity: float) -> np.ndarray:
    match_counts = np.arange(SKETCH_SIZE + 1)
    binomial_coeffs = np.array([math.comb(SKETCH_SIZE, n) for n in match_counts], float)
    return (
        binomial_coeffs
        * similarity**match_counts
        * (1 - similarity) ** (SKETCH_SIZE - match_counts)
    )


def _sketch_matrix(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return flatten_bytes(batch["sketch"])[0].view(SKETCH_TYPE).reshape(-1, SKETCH_SIZE)


def _extend_paths(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """Extend each set's ``paths`` by one pass. A path is a hash of its branching choices."""
    for batch in split_batches(batches, "sketch", _SKETCH_BYTES_PER_STEP):
        sketches = _sketch_matrix(batch)
        rows = np.repeat(np.arange(len(batch)), pc.list_value_length(batch["paths"]))
        paths = batch["paths"].flatten().to_numpy()
        for _ in range(LEVELS_PER_PASS):
            seeds = splitmix64(paths)
            child_counts = (1 / threshold + seeds / 2.0**64).astype(np.int64)
            parent, child = np.nonzero(
                child_counts[:, None] > np.arange(child_counts.max())
            )
            choices = splitmix64(seeds[parent] + child.astype(np.uint64))
            rows = rows[parent]
            paths = splitmix64(choices) ^ sketches[rows, choices % SKETCH_SIZE]
        yield pa.record_batch(
            {"path": paths.view(np.int64), "node": batch["node"].take(rows)}
        )


def _brute_force_buckets(
    batches: Iterator[pa.RecordBatch], least: int
) -> Iterator[pa.RecordBatch]:
    """Compare all sketch pairs per bucket and emit each connected component of matches as a group.

    A group's ID is a hash of its members, so groups found in several buckets can be deduplicated.
    """
    for buckets in split_batches_by_group(
        batches, "path", "sketch", _SKETCH_BYTES_PER_STEP
    ):
        sketches = _sketch_matrix(buckets)
        paths = buckets["path"].to_numpy()
        bucket_ends = np.searchsorted(paths, paths, "right")
        rows = np.arange(len(paths))
        offset = 1
        edges = [np.empty((2, 0), np.int64)]
        while len(rows := rows[rows + offset < bucket_ends[rows]]):
            match_bits = np.packbits(
                sketches[rows] == sketches[rows + offset], axis=1
            ).view(np.uint64)
            matched_rows = rows[np.bitwise_count(match_bits).sum(axis=1) >= least]
            edges.append(np.array([matched_rows, matched_rows + offset]))
            offset += 1
        components = label_components(len(paths), *np.concatenate(edges, axis=1))
        nodes = buckets["node"].to_numpy()
        component_hashes = np.zeros(len(paths), np.uint64)
        np.add.at(component_hashes, components, splitmix64(nodes))
        has_match = np.bincount(components)[components] > 1
        group_ids = component_hashes[components[has_match]].view(np.int64)
        yield pa.record_batch({"group": group_ids, "node": nodes[has_match]})


def _sampled_match_count() -> Column:
    """Return an aggregate that counts matching sketch tokens between two random bucket members."""
    sample_key = xxhash64("path", "node")
    token_size = SKETCH_TYPE.itemsize
    left = min_by("sketch", sample_key)
    right = max_by("sketch", sample_key)
    starts = sequence(lit(1), lit(SKETCH_SIZE * token_size), lit(token_size))
    matches = F.filter(
        starts,
        lambda pos: substring(left, pos, token_size)
        == substring(right, pos, token_size),
    )
    return size(matches)
