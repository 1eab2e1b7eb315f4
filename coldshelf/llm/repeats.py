"""Exact substring deduplication using one suffix array per shard.

A *window* is a substring of ``min_length`` bytes, and its *anchor* (minimizer) is the minimum hash
of the shorter substrings inside it. Identical windows have the same anchor, so the corpus can be
sharded by anchor without missing a match, and windows with a unique anchor can be skipped. An
anchor's shard key is derived from one of the blocks it occurs in. The anchors of a duplicate
passage usually select the same block, so it is shuffled as one span instead of window by window.

Hashes are only used for partitioning. Duplicates are detected within each shard from its suffix
array and longest common prefixes. Hot anchors are salted across several shards, and the windows
that each shard retains are compared in another pass, where each window is its own anchor.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    floor,
    length,
    lit,
    log2,
    pmod,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import (
    expand_ranges,
    flatten_bytes,
    run_bounds,
    splitmix64,
    split_batches,
    find_true_runs,
    split_batches_by_group,
)
from coldshelf.llm.frames import (
    limit_arrow_batch_size,
    doc_id,
    map_batches,
    repartition_if_small,
    store,
    store_measured,
    evaluate_once,
)
from coldshelf.llm.suffix_array import build_plcp_array, build_suffix_array
from coldshelf.relational import aggregate_by_keys, union_all
from coldshelf.workspace import temporary_results

ANCHOR_BYTES = 32
# A block consists of this many consecutive windows of one document.
WINDOWS_PER_BLOCK = 1024
# Small shards are indexed together, up to about this many bytes.
INDEX_BYTES = 1 << 20

_HASH_CHUNK_BYTES = 1 << 17
_BYTE_HASHES = splitmix64(np.arange(256))
_SPAN_SCHEMA = "doc_id long, row_key long, start long, end long, data binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    *,
    min_length: int = 100,
    whole_characters: bool = False,
    copies_per_shard: int = 2048,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that has an earlier occurrence.

    Occurrences are ordered by ``doc_id``, then by offset in ``text``. Substrings are matched
    against the original input, may overlap, and never cross documents. Adds ``removed``, the merged
    ranges of removed UTF-8 bytes (``start``, exclusive ``end``), and ``kept``, the remaining bytes.
    With ``whole_characters``, characters that would be only partly removed are preserved.

    All rows and columns are preserved, except that existing ``removed`` and ``kept`` columns are
    overwritten. Null text is treated as empty. Rows with the same id and text count as one document
    and get the same result. Null ids sort last, and different texts with the same id are ordered by
    hash. ``copies_per_shard`` roughly caps the occurrences of an anchor in one shard, which bounds
    memory usage without affecting the result.
    """
    if min_length < 2 or copies_per_shard < 4:
        raise OptionError(
            "a repeat has at least two bytes, and a shard at least four copies"
        )
    data = coalesce(col("text").cast("binary"), lit(b""))
    row_key = xxhash64(doc_id(), data)
    spans = docs.select(doc_id(), row_key, lit(0).cast("long"), data)
    with temporary_results(docs.sparkSession), limit_arrow_batch_size(
        docs.sparkSession
    ):
        duplicate_ranges = _find_duplicate_ranges(
            spans.toDF("doc_id", "row_key", "start", "data"),
            min_length,
            copies_per_shard,
        )
        doc_ranges = store(_merge_ranges(duplicate_ranges), lasting=True)

    doc_ranges = doc_ranges.select(struct("doc_id", "row_key").alias("kept"), "removed")
    docs = docs.drop("kept", "removed").withColumn(
        "kept", struct(doc_id(), row_key.alias("row_key"))
    )
    removed_ranges = coalesce("removed", array())
    if whole_characters:
        removed_ranges = evaluate_once(
            data, partial(_align_to_char_boundaries, removed_ranges)
        )
    return (
        docs.join(
            doc_ranges.hint("shuffle_hash"), docs["kept"] == doc_ranges["kept"], "left"
        )
        .drop("kept")
        .withColumn("removed", removed_ranges)
        .withColumn(
            "kept", evaluate_once(data, partial(_remove_ranges, col("removed")))
        )
    )


def _find_duplicate_ranges(
    spans: DataFrame, min_length: int, copies_per_shard: int
) -> DataFrame:
    """Find the byte ranges to remove, which may overlap. Each pass leaves far fewer duplicates."""
    range_dfs = []
    anchor_bytes = min(ANCHOR_BYTES, min_length)
    while True:
        sharded_spans = _assign_shards(
            spans, min_length, anchor_bytes, copies_per_shard
        )
        shards = sharded_spans.repartition("shard").sortWithinPartitions("shard")
        results, metrics = store_measured(
            map_batches(
                shards,
                partial(_find_shard_duplicates, min_length=min_length),
                _SPAN_SCHEMA,
            ),
            undecided=count("data"),
        )
        range_dfs.append(results.filter(col("data").isNull()).drop("data"))
        if not metrics["undecided"]:
            return union_all(range_dfs)
        spans = results.filter(col("data").isNotNull()).drop("end")
        anchor_bytes = min_length


def _assign_shards(
    spans: DataFrame, min_length: int, anchor_bytes: int, max_copies: int
) -> DataFrame:
    """Extract the sub-spans with recurring anchors and assign each one a ``shard``.

    An odd shard id means that its anchors are salted across multiple shards.
    """
    spans = spans.filter(length("data") >= min_length)
    spans = spans.withColumn("span", xxhash64("row_key", "start"))
    find_anchors = partial(
        _find_anchors, min_length=min_length, anchor_bytes=anchor_bytes
    )
    anchors = map_batches(
        repartition_if_small(spans.select("span", "data")),
        find_anchors,
        "anchor long, span long, first int, windows int",
    )
    anchors = store(anchors)

    block_id = shiftright("span", 1) + floor(col("first") / WINDOWS_PER_BLOCK)
    recurring_anchors = aggregate_by_keys(
        anchors,
        ["anchor"],
        count("span").alias("copies"),
        F.min(block_id).alias("home"),
    )
    recurring_anchors = store(recurring_anchors.filter(col("copies") > 1))
    # Round up to a power of two so adjacent anchors of similar frequency stay co-located.
    n_salts = F.pow(2, ceil(log2(ceil(col("copies") / max_copies)))).cast("long")
    shard_id = shiftleft(xxhash64("home", pmod(xxhash64(block_id), n_salts)), 1)
    route = struct(
        "first", "windows", (shard_id + (n_salts > 1).cast("long")).alias("shard")
    )
    routes = store(
        anchors.join(recurring_anchors.hint("shuffle_hash"), "anchor")
        .groupBy("span")
        .agg(sort_array(collect_set(route)).alias("routes"))
    )
    routed_spans = spans.join(routes.hint("shuffle_hash"), "span")
    extract_spans = partial(_extract_spans, min_length=min_length)
    return map_batches(routed_spans, extract_spans, f"{_SPAN_SCHEMA}, shard long")


def _find_anchors(
    batches: Iterator[pa.RecordBatch], min_length: int, anchor_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows that share an anchor within a block."""
    for batch in split_batches(batches, "data", _HASH_CHUNK_BYTES):
        data, offsets = flatten_bytes(batch["data"])
        hashes = _rolling_reduce(_BYTE_HASHES.take(data), anchor_bytes, _combine_hashes)
        n_candidates = min_length - anchor_bytes + 1
        anchors = _rolling_reduce(
            hashes, n_candidates, lambda left, right, _: np.minimum(left, right)
        )

        ends = offsets[1:] - min_length + 1
        block_counts = -(-(ends - offsets[:-1]) // WINDOWS_PER_BLOCK)
        block_starts = (
            expand_ranges(np.zeros_like(block_counts), block_counts) * WINDOWS_PER_BLOCK
        )
        block_starts += np.repeat(offsets[:-1], block_counts)
        bounds = np.sort(np.concatenate([run_bounds(anchors), ends, block_starts]))
        bounds = bounds[run_bounds(bounds)[:-1]]
        span_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        # A run can contain identical windows if its anchor hash re-enters the sliding window. Emit
        # such runs twice so the anchor counts as recurring.
        anchor_hits = np.flatnonzero(hashes[n_candidates - 1 :] == anchors)
        hit_runs = np.searchsorted(bounds, anchor_hits, "right") - 1
        runs = np.append(
            np.arange(len(span_idx)),
            np.unique(hit_runs[anchor_hits > bounds[hit_runs]]),
        )
        runs = runs[bounds[runs] < ends[span_idx[runs]]]
        yield pa.record_batch(
            {
                "anchor": anchors[bounds[runs]].view(np.int64),
                "span": batch["span"].take(span_idx[runs]),
                "first": (bounds[runs] - offsets[span_idx[runs]]).astype(np.int32),
                "windows": np.diff(bounds)[runs].astype(np.int32),
            }
        )


def _rolling_reduce(values: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by repeatedly doubling the covered width."""
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        covered += step
        values = combine(values[:-step], values[step:], covered)
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray, covered: int) -> np.ndarray:
    combined = left * (_BYTE_HASHES[covered % 256] | np.uint64(1))
    combined += right
    return combined


def _extract_spans(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Extract the bytes of each run of consecutive windows assigned to the same shard."""
    deduplicated = (
        x.take(np.unique(x["span"].to_numpy(), return_index=True)[1]) for x in batches
    )
    for batch in split_batches(deduplicated, "data", INDEX_BYTES):
        row_idx = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["routes"])
        )
        starts, n_windows, shard_ids = (
            x.to_numpy() for x in batch["routes"].flatten().flatten()
        )
        is_boundary = (
            (np.diff(row_idx) != 0)
            | (np.diff(starts) != n_windows[:-1])
            | (np.diff(shard_ids) != 0)
        )
        run_starts = np.flatnonzero(np.append(True, is_boundary))
        lengths = np.add.reduceat(n_windows, run_starts) + min_length - 1
        subspans = _slice_spans(
            batch, row_idx[run_starts], starts[run_starts], lengths, with_data=True
        )
        yield subspans.append_column("shard", pa.array(shard_ids[run_starts]))


def _find_shard_duplicates(
    batches: Iterator[pa.RecordBatch], min_length: int
) -> Iterator[pa.RecordBatch]:
    """Yield duplicate ranges with null ``data``, and undecided ranges with ``data`` populated."""
    sort_keys = [(name, "ascending") for name in ("doc_id", "row_key", "start")]
    for shards in split_batches_by_group(batches, "shard", "data", INDEX_BYTES):
        (spans,) = shards.sort_by(sort_keys).combine_chunks().to_batches()
        spans, duplicates = _split_duplicate_spans(spans)
        yield duplicates
        data, offsets = flatten_bytes(spans["data"])
        sizes = np.diff(offsets)
        is_window = np.repeat(offsets[1:] - min_length, sizes) >= np.arange(len(data))
        is_duplicate = _flag_duplicate_windows(data, is_window, min_length)
        is_undecided = (
            is_window
            & ~is_duplicate
            & np.repeat(spans["shard"].to_numpy() % 2 == 1, sizes)
        )
        for mask in (is_duplicate, is_undecided):
            starts, ends = find_true_runs(mask)
            row_idx = np.searchsorted(offsets, starts, "right") - 1
            local_starts = starts - offsets[row_idx]
            lengths = ends - starts + min_length - 1
            yield _slice_spans(
                spans, row_idx, local_starts, lengths, with_data=mask is is_undecided
            )


def _split_duplicate_spans(
    spans: pa.RecordBatch,
) -> tuple[pa.RecordBatch, pa.RecordBatch]:
    """Split spans into first occurrences to index and exact duplicates at other positions."""
    first_idx = pc.index_in(spans["data"], spans["data"]).to_numpy()
    positions = np.column_stack([spans["row_key"], spans["start"]])
    dup_idx = np.flatnonzero((positions != positions[first_idx]).any(axis=1))
    lengths = pc.binary_length(spans["data"]).to_numpy()[dup_idx]
    duplicates = _slice_spans(
        spans, dup_idx, np.zeros_like(dup_idx), lengths, with_data=False
    )
    return spans.filter(first_idx == np.arange(len(spans))), duplicates


def _slice_spans(
    spans: pa.RecordBatch,
    row_idx: np.ndarray,
    offsets: np.ndarray,
    lengths: np.ndarray,
    with_data: bool,
) -> pa.RecordBatch:
    """Slice the spans at ``row_idx`` into sub-spans with the given byte offsets and lengths."""
    starts = spans["start"].to_numpy()[row_idx] + offsets
    slices = [None] * len(row_idx)
    if with_data:
        span_bytes = spans["data"].to_pylist()
        bounds = np.column_stack([row_idx, offsets, offsets + lengths])
        slices = [
            span_bytes[span_idx][start:end] for span_idx, start, end in bounds.tolist()
        ]
    return pa.record_batch(
        {
            "doc_id": spans["doc_id"].take(row_idx),
            "row_key": spans["row_key"].take(row_idx),
            "start": starts,
            "end": starts + lengths,
            "data": pa.array(slices, pa.binary()),
        }
    )


def _flag_duplicate_windows(
    data: np.ndarray, is_window: np.ndarray, min_length: int
) -> np.ndarray:
    """Group identical windows by suffix array adjacency and flag all but the earliest of each."""
    suffixes = build_suffix_array(data)
    is_new_group = build_plcp_array(data, suffixes) < min_length
    group_ids = np.cumsum(is_new_group.take(suffixes), dtype=np.int32)
    is_window = is_window.take(suffixes)
    window_starts = suffixes.compress(is_window)
    bounds = run_bounds(group_ids.compress(is_window))
    is_duplicate = np.zeros(len(data), bool)
    is_duplicate[window_starts] = True
    is_duplicate[np.minimum.reduceat(window_starts, bounds[:-1])] = False
    return is_duplicate


def _merge_ranges(runs: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent ranges into one sorted array per document."""
    doc_keys = ["doc_id", "row_key"]
    window_spec = Window.partitionBy(*doc_keys).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("is_apart", col("start") > prev_max_end)
        .withColumn("run", count_if("is_apart").over(window_spec))
        .groupBy(*doc_keys, "run")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"))
        .groupBy(*doc_keys)
        .agg(sort_array(collect_list(struct("start", "end"))).alias("removed"))
    )


def _align_to_char_boundaries(runs: Column, data: Column) -> Column:
    """Shrink each range so that both ends fall on UTF-8 character boundaries."""

    def find_boundary(position: Column, step: int) -> Column:
        candidates = (position + step * n for n in range(4))
        boundaries = (
            when(~_slice_bytes(data, pos, pos + 1).between(b"\x80", b"\xbf"), pos)
            for pos in candidates
        )
        return coalesce(*boundaries, position)

    def shrink_range(run: Column) -> Column:
        return struct(
            find_boundary(run["start"], 1).alias("start"),
            find_boundary(run["end"], -1).alias("end"),
        )

    return F.filter(
        transform(runs, shrink_range), lambda run: run["start"] < run["end"]
    )


def _remove_ranges(runs: Column, data: Column) -> Column:
    starts = array_prepend(runs["end"], lit(0).cast("long"))
    ends = array_append(runs["start"], length(data).cast("long"))
    slices = zip_with(
        starts, ends, lambda start, end: _slice_bytes(data, start, end).cast("string")
    )
    return array_join(slices, "").cast("binary")


def _slice_bytes(data: Column, start: Column, end: Column) -> Column:
    return substring(data, (start + 1).cast("int"), (end - start).cast("int"))
