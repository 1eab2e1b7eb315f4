"""Graph traversal to any depth, in a number of iterations logarithmic in that depth.

Every iteration is materialized in the shared workspace, so query plans stay short and a lost
executor costs one task, not the whole computation.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    greatest,
    least,
    lit,
    when,
    xxhash64,
)

from coldshelf.relational import (
    skew_aware_join,
    add_running_totals,
    aggregate_by_keys,
    union_all,
)
from coldshelf.workspace import materialize, materialize_measured

# Each iteration multiplies the traversed distance by this factor.
REACH_FACTOR = 4
# Maximum number of rows a task holds in memory, plus one Arrow batch.
ROWS_PER_CHUNK = 250_000


def find_ancestors(tree: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Return every ``node`` on the ancestor path of each distinct ``start``, with its ``depth``.

    ``tree`` has one row per ``node`` with its ``parent``. The start node has depth 0. A path ends
    at a null or unknown parent, or when it forms a cycle.
    """
    nodes = tree.select("node")
    ancestors = nodes.join(
        start_nodes.select(col("start").alias("node")).distinct(), "node", "left_semi"
    )
    ancestors = ancestors.select(
        col("node").alias("start"), "node", lit(0).alias("depth")
    )
    jumps = tree.join(nodes.toDF("parent"), "parent", "left_semi")
    jump_length = 1
    while True:
        jumps = materialize(jumps)
        frontiers = [ancestors]
        for _ in range(REACH_FACTOR - 1):
            depth = (col("depth") + jump_length).alias("depth")
            expanded = frontiers[-1].join(jumps, "node")
            frontiers.append(
                expanded.select("start", col("parent").alias("node"), depth)
            )
        ancestors, metrics = materialize_measured(
            union_all(frontiers)
            .groupBy("start", "node")
            .agg(F.min("depth").alias("depth")),
            deepest=F.max("depth"),
        )
        jump_length *= REACH_FACTOR
        if metrics["deepest"] != jump_length - 1:
            return ancestors
        next_jumps = jumps.select(
            col("node").alias("parent"), col("parent").alias("next")
        )
        for _ in range(REACH_FACTOR - 1):
            jumps = jumps.join(next_jumps, "parent").select(
                "node", col("next").alias("parent")
            )


def find_nearest_roots(tree: DataFrame) -> DataFrame:
    """Return the nearest ``root`` and the ``hops`` to it for each ``node`` that can reach a root.

    ``tree`` has one row per ``node`` with its ``parent`` and ``is_root``. A root is its own root.
    """
    is_root = col("is_root")
    has_arrived = col("has_arrived")
    pointers = materialize(
        tree.select(
            "node",
            when(is_root, col("node")).otherwise(col("parent")).alias("target"),
            when(is_root, 0).otherwise(1).alias("hops"),
            is_root.alias("has_arrived"),
        ).dropna()
    )
    hop_limit = 1
    while True:
        next_pointers = pointers.toDF("target", "next", "more_hops", "arrives")
        unresolved = pointers.filter(~has_arrived)
        for _ in range(REACH_FACTOR - 1):
            unresolved = (
                unresolved.join(next_pointers, "target")
                .select("node", "next", col("hops") + col("more_hops"), "arrives")
                .toDF(*pointers.columns)
            )
        pointers, metrics = materialize_measured(
            pointers.filter(has_arrived).union(unresolved),
            farthest=F.max(when(has_arrived, col("hops"))),
        )
        hop_limit *= REACH_FACTOR
        # If no node is at the maximum distance searched, none is beyond it; the rest lead to cycles.
        if metrics["farthest"] != hop_limit - 1:
            return pointers.filter(has_arrived).select(
                "node", col("target").alias("root"), "hops"
            )


def transitive_closure(links: DataFrame) -> DataFrame:
    """Return every (``node``, ``target``) pair connected by a path of one or more edges.

    ``links`` is an edge list with the same two columns.
    """
    closure = materialize(links.withColumn("steps", lit(1)))
    hop_limit = 1
    while True:
        next_paths = closure.toDF("target", "next", "more_steps")
        expanded = skew_aware_join(
            closure.filter(col("steps") == hop_limit), next_paths, ["target"]
        )
        closure, metrics = materialize_measured(
            closure.union(
                expanded.select("node", "next", col("more_steps") + hop_limit)
            )
            .groupBy("node", "target")
            .agg(F.min("steps").alias("steps")),
            farthest=F.max("steps"),
        )
        hop_limit *= 2
        if metrics["farthest"] != hop_limit:
            return closure.drop("steps")


def connected_components(links: DataFrame) -> DataFrame:
    """Map each linked ``node`` to ``group``, the smallest node in its connected component.

    The smallest node itself is omitted. ``links`` is a two-column edge list. Each task contracts
    its edges into stars centred on the smallest node. Stars from different tasks are merged by the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014), which never collect all of a node's neighbours in one task.
    """
    links = _orient_edges(links.dropna())
    while True:
        links = materialize(
            links.distinct().mapInArrow(_contract_to_stars, links.schema)
        )
        if _is_star_forest(links):
            return links.distinct()
        links = _small_star(materialize(_large_star(links)))


def partition_connected_rows(
    rows: DataFrame,
    links: DataFrame,
    with_sort_key: Callable[[DataFrame], tuple[DataFrame, Column]],
) -> DataFrame:
    """Assign each row a ``part`` of at most `ROWS_PER_CHUNK` rows, keeping connected rows together.

    ``rows`` must be materialized, with a numeric ``node`` and a numeric ``group``. No edge in
    ``links`` may cross groups. An oversized group is split into its connected components. Only a
    component that is still oversized is split further, by the key that ``with_sort_key`` returns.
    """
    output_columns = [name for name in rows.columns if name not in ("node", "group")]
    parts = []
    is_large = col("group_size") > ROWS_PER_CHUNK
    for use_components in (False, True):
        if use_components:
            labelled = skew_aware_join(
                rows.drop("group"), connected_components(links), ["node"], "left"
            )
            rows = labelled.withColumn("group", coalesce("group", "node"))
        sizes = rows.groupBy("group").agg(F.count("*").alias("group_size"))
        large_groups, metrics = materialize_measured(
            sizes.filter(is_large), count=F.count("*")
        )
        small_group_rows = (
            skew_aware_join(rows, large_groups, ["group"], "left_anti")
            if metrics["count"]
            else rows
        )
        parts.append(
            small_group_rows.select(*output_columns, col("group").alias("part"))
        )
        if not metrics["count"]:
            return union_all(parts)
        rows = skew_aware_join(rows, large_groups, ["group"], "left_semi")
    rows, sort_key = with_sort_key(rows)
    ranked = add_running_totals(rows, [sort_key, col("node")], within=["group"])
    part = xxhash64("group", ceil(col("position") / ROWS_PER_CHUNK))
    return union_all([*parts, ranked.select(*output_columns, part.alias("part"))])


def label_components(count: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node from 0 to ``count - 1`` with the smallest node in its connected component."""
    labels = np.arange(count)
    while (labels[src] != labels[dst]).any():
        a, b = labels[src], labels[dst]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Combine a task's Arrow batches into tables of about `ROWS_PER_CHUNK` rows."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += batch.num_rows
        if row_count >= ROWS_PER_CHUNK:
            yield pa.Table.from_batches(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pa.Table.from_batches(buffer)


def _orient_edges(links: DataFrame) -> DataFrame:
    """Direct each edge from its larger ``node`` to its smaller ``group``, dropping self-loops."""
    edges = links.toDF("a", "b").filter(col("a") != col("b"))
    return edges.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("group")
    )


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether every node points to a single centre and no centre has an outgoing edge."""
    pointers = links.union(links.select("group", "group"))
    has_multiple_centres = (F.min("group") != F.max("group")).alias("is_torn")
    return (
        pointers.groupBy("node").agg(has_multiple_centres).filter("is_torn").isEmpty()
    )


def _large_star(links: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate_by_keys(links, ["node"], F.min("group")).toDF(
        "group", "lowest"
    )
    return links.join(min_neighbours, "group", "left").select(
        "node", coalesce("lowest", "group").alias("group")
    )


def _small_star(links: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = aggregate_by_keys(links, ["node"], F.min("group").alias("lowest"))
    return _orient_edges(
        links.join(min_neighbours, "node")
        .select("group", "lowest")
        .union(min_neighbours)
    )


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for links in chunks(batches):
        nodes = (
            pa.chunked_array(links["node"].chunks + links["group"].chunks)
            .unique()
            .sort()
        )
        src, dst = (
            pc.index_in(endpoints, nodes).to_numpy() for endpoints in links.columns
        )
        labels = label_components(len(nodes), src, dst)
        leaves = np.flatnonzero(labels != np.arange(len(nodes)))
        yield pa.record_batch(
            [nodes.take(leaves), nodes.take(labels[leaves])], schema=links.schema
        )
