"""Cluster near duplicates with a Jaccard self-join on word shingles, without materializing pairs.

1. Documents with identical shingle sets are collapsed into one *node*.
2. `coldshelf.llm.chosen_path` finds candidate groups of nodes that may be similar.
3. Nodes connected by groups are partitioned into *blocks* of bounded size. Each pair of blocks that
   share a group is a *tile*, in which one task compares the exact sets. A pair of nodes belongs to
   only one tile, so each tile can count its links and emit just a spanning forest of them.
4. The connected components of those forests are the similarity classes.

Very large components skip most of step 3. Their *core* consists of nodes so similar to the most
central node that comparing them is unnecessary, so tiles within the core are skipped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftleft,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh3_128_hexdigest

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import run_bounds, split_batches, split_batches_by_group
from coldshelf.llm.chosen_path import find_candidate_groups
from coldshelf.llm.frames import (
    limit_arrow_batch_size,
    doc_id,
    map_batches,
    repartition_if_small,
    store,
    store_measured,
    select_texts,
    sanitize_text,
)
from coldshelf.llm.shingles import compute_similarity_mask, compute_shingle_sets, sketch
from coldshelf.operators.graphs import connected_components, label_components
from coldshelf.relational import (
    deduplicate_by_key,
    skew_aware_join,
    aggregate_by_keys,
    clear_partitioning,
)
from coldshelf.workspace import temporary_results

# Approximate upper bound on the bytes of text per block, regardless of its node count.
BLOCK_BYTES = 4 << 20

_ROW_COLUMN = "shelf_row"


@dataclass(frozen=True)
class SimilarityJoinOptions:
    """Similarity criteria and target recall; the bucket and block sizes only tune performance.

    Thresholds below 0.5 are rejected because the number of paths per set would grow too fast.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    recall: float = 0.999
    small_bucket: int = 64
    nodes_per_block: int = 512

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall <= 1 - 1e-9):
            raise OptionError(
                "the threshold must be 0.5 to 1, and the recall between 0 and 1"
            )
        if min(self.shingle_words, self.small_bucket, self.nodes_per_block) < 1:
            raise OptionError("shingles, buckets and blocks must not be empty")


def find_similarity_classes(
    docs: DataFrame, options: SimilarityJoinOptions = SimilarityJoinOptions()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and ``n_links`` for each row.

    Two rows are linked if the Jaccard similarity of their full texts' shingle sets (see
    `compute_shingle_sets`) meets the threshold. Every link is verified on the sets, so there are no
    false positives. A class is a connected component of the links, identified by its smallest id.
    ``n_links`` counts the other rows that a row is linked to, including exact duplicates.

    Each row is a separate document, even with a null or duplicate id. A text that is null or has
    no words gets no links. Other columns are ignored, and empty input produces empty output.
    """
    return _cluster_documents(docs, options, count_links=True).drop(
        "row_key", "first_row"
    )


def drop_near_duplicates(
    docs: DataFrame, options: SimilarityJoinOptions = SimilarityJoinOptions()
) -> DataFrame:
    """Keep one row, with all its columns, per class from `find_similarity_classes`.

    The row with the smallest id is kept. Null ids sort last, and a hash of the text breaks ties.
    """
    join_key = struct("doc_id", "row_key").alias(_ROW_COLUMN)
    canonical = _cluster_documents(docs, options, count_links=False).filter(
        col("row_key") == col("first_row")
    )
    docs = docs.withColumn(_ROW_COLUMN, struct(doc_id(), _row_key()))
    return (
        deduplicate_by_key(docs, [_ROW_COLUMN])
        .join(canonical.select(join_key).distinct(), _ROW_COLUMN, "left_semi")
        .drop(_ROW_COLUMN)
    )


def _row_key() -> Column:
    return xxhash64(doc_id(), sanitize_text()).alias("row_key")


def _cluster_documents(
    docs: DataFrame, options: SimilarityJoinOptions, count_links: bool
) -> DataFrame:
    texts = select_texts(docs).withColumn("row_key", _row_key())
    with temporary_results(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        schema = "doc_id long, row_key long, n_bytes long, digest string, sketch binary"
        sketches = store(
            map_batches(
                repartition_if_small(texts),
                partial(_sketch_texts, options=options),
                schema,
            )
        )
        has_words = col("digest").isNotNull()

        first_row = F.min(
            struct(isnull("doc_id"), "doc_id", "row_key", "n_bytes", "sketch")
        )
        nodes, metrics = store_measured(
            sketches.filter(has_words)
            .groupBy("digest")
            .agg(count("row_key").alias("copies"), first_row.alias("first"))
            .select(
                monotonically_increasing_id().alias("node"),
                "digest",
                "copies",
                "first.*",
            )
        )
        groups = find_candidate_groups(
            nodes.select("node", "sketch"),
            metrics["count"],
            options.threshold,
            options.recall,
            options.small_bucket,
        )
        links = _verify_candidates(store(groups), nodes, texts, options, count_links)
        classes = skew_aware_join(
            sketches.filter(has_words).select("digest", "doc_id", "row_key"),
            _assign_classes(nodes, links),
            ["digest"],
        ).select("doc_id", "row_key", "class_id", "first_row", "class_size", "n_links")
        singletons = sketches.filter(~has_words).select(
            *["doc_id", "row_key"] * 2, lit(1), lit(0)
        )
        return store(classes.union(singletons), lasting=True)


def _sketch_texts(
    batches: Iterator[pa.RecordBatch], options: SimilarityJoinOptions
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        sets = compute_shingle_sets(batch["text"], options.shingle_words)
        digests = [
            xxh3_128_hexdigest(shingles) if len(shingles) else None for shingles in sets
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "row_key": batch["row_key"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "digest": pa.array(digests, pa.string()),
                "sketch": pa.array(map(sketch, sets), pa.binary()),
            }
        )


def _assign_classes(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Return the class, its canonical row and the link count for each ``digest``."""
    link_counts = aggregate_by_keys(links, ["node"], F.sum("linked").alias("linked"))
    nodes = _with_component(nodes.drop("sketch"), links.select("node", "root"))
    nodes = store(nodes.join(link_counts, "node", "left"))
    classes = aggregate_by_keys(
        nodes,
        ["component"],
        F.min("doc_id").alias("class_id"),
        F.min(struct(isnull("doc_id"), "doc_id", "row_key"))["row_key"].alias(
            "first_row"
        ),
        F.sum("copies").alias("class_size"),
    )
    n_links = col("copies") - 1 + coalesce("linked", lit(0))
    nodes = nodes.select("component", "digest", n_links.alias("n_links"))
    return skew_aware_join(nodes, classes, ["component"])


def _with_component(nodes: DataFrame, links: DataFrame) -> DataFrame:
    joined = nodes.join(connected_components(links), "node", "left")
    return joined.withColumn("component", coalesce("group", "node")).drop("group")


def _verify_candidates(
    groups: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    options: SimilarityJoinOptions,
    count_links: bool,
) -> DataFrame:
    """Verify candidates and return edges from each linked ``node`` to a ``root`` in its class.

    ``linked`` is a partial count of the rows linked to the node, to be summed per node.
    """
    candidates = _candidate_texts(groups, nodes, texts)
    # By the triangle inequality, two nodes within half the allowed Jaccard distance of the root are
    # linked to each other. If only classes are needed, a link to the root is enough.
    core_threshold = (1 + options.threshold) / 2 if count_links else options.threshold
    core = _find_core_nodes(candidates, core_threshold, options)

    keys = ["component", "is_core"]
    flagged = candidates.drop("text").join(core.select("node", "root"), "node", "left")
    flagged = flagged.withColumn("is_core", isnotnull("root").cast("long"))
    flagged = skew_aware_join(
        flagged, aggregate_by_keys(flagged, keys, _required_block_count(options)), keys
    )
    block_hash = xxhash64("component", pmod(xxhash64("node"), "blocks"))
    blocks = store(
        flagged.select(
            "node", (shiftleft(block_hash, 1) + col("is_core")).alias("block")
        )
    )

    tile_nodes = _assign_tiles(groups, blocks).join(
        candidates.select("node", "copies", "text"), "node"
    )
    tile_links = map_batches(
        tile_nodes.repartition("tile").sortWithinPartitions("tile"),
        partial(_compare_tiles, options=options),
        "node long, root long, linked long",
    )
    core = skew_aware_join(
        core, aggregate_by_keys(core, ["root"], F.sum("copies").alias("rows")), ["root"]
    )
    return store(
        tile_links.union(core.select("node", "root", col("rows") - col("copies")))
    )


def _candidate_texts(
    groups: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return each candidate node with one text, its ``component`` and centrality (``central``)."""
    group_stats = aggregate_by_keys(
        groups, ["group"], F.min("node").alias("least"), count("node").alias("n")
    )
    members = store(skew_aware_join(groups, group_stats, ["group"]))
    candidates = members.groupBy("node").agg(F.sum("n").alias("central"))
    candidates = _with_component(candidates, members.select("node", "least")).join(
        nodes.select(
            "node", "copies", "n_bytes", struct("doc_id", "row_key").alias(_ROW_COLUMN)
        ),
        "node",
    )
    texts = texts.select(struct("doc_id", "row_key").alias(_ROW_COLUMN), "text")
    joined = texts.join(store(candidates).hint("shuffle_hash"), _ROW_COLUMN).drop(
        _ROW_COLUMN
    )
    return store(deduplicate_by_key(joined, ["node"]))


def _required_block_count(options: SimilarityJoinOptions) -> Column:
    effective_bytes = greatest(
        col("n_bytes"), lit(BLOCK_BYTES // options.nodes_per_block)
    )
    return ceil(F.sum(effective_bytes) / BLOCK_BYTES).alias("blocks")


def _find_core_nodes(
    candidates: DataFrame, threshold: float, options: SimilarityJoinOptions
) -> DataFrame:
    """Find the nodes similar to the most central node (``root``) of each multi-block component."""
    root = F.max(struct("central", "copies", "node"))["node"].alias("root")
    roots = aggregate_by_keys(
        candidates, ["component"], root, _required_block_count(options)
    ).filter("blocks > 1")
    roots = roots.join(
        candidates.select("node", "text").toDF("root", "root_text"), "root"
    )

    def filter_similar_to_root(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            root_texts = batch["root_text"].dictionary_encode()
            root_sets = compute_shingle_sets(
                root_texts.dictionary, options.shingle_words
            )
            sets = compute_shingle_sets(batch["text"], options.shingle_words)
            pairs = zip(sets, root_texts.indices.to_pylist(), strict=True)
            is_similar = [
                compute_similarity_mask([shingles, root_sets[i]], threshold)[0, 1]
                for shingles, i in pairs
            ]
            yield batch.select(["node", "root", "copies"]).filter(is_similar)

    with_roots = skew_aware_join(candidates, store(roots), ["component"])
    return store(
        map_batches(
            with_roots, filter_similar_to_root, "node long, root long, copies long"
        )
    )


def _assign_tiles(groups: DataFrame, blocks: DataFrame) -> DataFrame:
    """Assign each node one ``tile`` per block it shares a group with, skipping core-core tiles.

    Core blocks have odd ids. Groups spanning the same blocks are merged first, so that repeated
    candidate search runs cost no more than one.
    """
    group_blocks = groups.join(blocks, "node").select("group", "block").distinct()
    signatures = aggregate_by_keys(
        group_blocks, ["group"], bit_xor(xxhash64("block")).alias("reach")
    )
    other_blocks = skew_aware_join(group_blocks, signatures, ["group"]).select(
        "reach", col("block").alias("other")
    )
    members = skew_aware_join(groups, signatures, ["group"]).select("reach", "node")
    node_blocks = skew_aware_join(
        members.distinct(),
        clear_partitioning(other_blocks.distinct(), ["reach"]),
        ["reach"],
    )
    block, other = col("block"), col("other")
    return (
        node_blocks.select("node", "other")
        .distinct()
        .join(blocks, "node")
        .filter(block.bitwiseAND(other) % 2 == 0)
        .select(
            "node",
            xxhash64(least(block, other), greatest(block, other)).alias("tile"),
            when(block < other, -1).when(block > other, 1).otherwise(0).alias("side"),
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], options: SimilarityJoinOptions
) -> Iterator[pa.RecordBatch]:
    for tiles in split_batches_by_group(batches, "tile", "text"):
        sets = compute_shingle_sets(tiles["text"], options.shingle_words)
        nodes, copies, sides = (
            tiles[name].to_numpy() for name in ("node", "copies", "side")
        )
        roots = nodes.copy()
        link_counts = np.zeros(len(tiles), np.int64)
        for start, end in pairwise(run_bounds(tiles["tile"].to_numpy())):
            tile = slice(start, end)
            pair_mask = sides[tile, None] == -sides[tile]
            adjacency = pair_mask & compute_similarity_mask(
                sets[tile], options.threshold
            )
            np.fill_diagonal(adjacency, False)
            link_counts[tile] = adjacency @ copies[tile]
            roots[tile] = nodes[tile][
                label_components(end - start, *np.nonzero(np.triu(adjacency)))
            ]
        yield pa.record_batch(
            {"node": nodes, "root": roots, "linked": link_counts}
        ).filter(link_counts > 0)
