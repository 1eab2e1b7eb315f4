"""Pack documents into training sequences using sum-of-squares bin packing.

If ``N(g)`` open sequences have room for exactly ``g`` more tokens, each piece is placed to minimize
the sum of all ``N(g)**2`` (Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing",
2006). This keeps many different gap sizes available, so later pieces tend to find an exact fit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import to_binary_array, expand_ranges, split_batches
from coldshelf.llm.frames import (
    limit_arrow_batch_size,
    map_batches,
    repartition_if_small,
    store_measured,
    select_texts,
)
from coldshelf.llm.tokens import broadcast_encoder

_PIECE_NUMBER_COLUMN = "shelf_piece_number"


def tokenize_and_split(
    docs: DataFrame, tokenizer: str, *, end_id: int, capacity: int = 2048
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split it only if it exceeds ``capacity``.

    Returns one row per piece: ``doc_id``, zero-based ``piece``, ``start`` within the document,
    ``length`` and the packed ``ids``. All pieces except a document's last are full. Each row is a
    separate document, even with a null or duplicate id; a null or empty text yields only the end
    id. Other columns are ignored, and empty input produces empty output.
    """
    if capacity < 1:
        raise OptionError("a sequence must hold at least one token")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "text"):
            token_ids, offsets = encoder.value.encode(batch["text"], end_id)
            # Encoding rebuilds the word cache; release the memory Arrow retains for old copies.
            pa.default_memory_pool().release_unused()
            piece_counts = -(-np.diff(offsets) // capacity)
            doc_indices = np.repeat(np.arange(len(piece_counts)), piece_counts)
            piece_indices = expand_ranges(np.zeros_like(piece_counts), piece_counts)
            bounds = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * capacity,
                    "length": np.diff(bounds),
                    "ids": to_binary_array(token_ids, bounds).cast(pa.binary()),
                }
            )

    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        repartition_if_small(select_texts(docs)), tokenize_batches, schema
    )


def pack_pieces(
    pieces: DataFrame, *, capacity: int = 2048, pieces_per_shard: int = 50_000
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset`` in that sequence, contiguous from 0.

    Placement depends only on ``length``; a null or a value outside 1 to ``capacity`` raises
    `OptionError`. Other columns are passed through, but existing ``sequence_id`` and ``offset``
    columns are overwritten. Every row is placed, including duplicates, and pieces of equal length
    are placed in input order.

    Pieces are distributed evenly across shards of about ``pieces_per_shard``, regardless of id or
    source, and each shard is packed by one task that reads only lengths. Sharding adds about one
    partially filled sequence per shard.
    """
    length = col("length")
    pieces = pieces.drop("sequence_id", "offset", _PIECE_NUMBER_COLUMN)
    with limit_arrow_batch_size(pieces.sparkSession):
        numbered, metrics = store_measured(
            pieces.withColumn(_PIECE_NUMBER_COLUMN, monotonically_increasing_id()),
            lasting=True,
            fitting=count_if(length.between(1, capacity)),
        )
    if metrics["fitting"] != metrics["count"]:
        raise OptionError(f"every piece must have a length from 1 to {capacity}")
    num_shards = max(1, -(-metrics["count"] // pieces_per_shard))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by(
            [("length", "descending"), (_PIECE_NUMBER_COLUMN, "ascending")]
        )
        sequence_ids, offsets = pack_sum_of_squares(
            shard["length"].to_numpy(), capacity
        )
        sequence_ids = sequence_ids * num_shards + shard["shard"].to_numpy()
        piece_numbers = shard[_PIECE_NUMBER_COLUMN]
        return pa.table(
            {
                _PIECE_NUMBER_COLUMN: piece_numbers,
                "sequence_id": sequence_ids,
                "offset": offsets,
            }
        )

    shard = pmod(xxhash64(_PIECE_NUMBER_COLUMN), num_shards).alias("shard")
    assignments = (
        numbered.select(
            _PIECE_NUMBER_COLUMN, length.cast("long").alias("length"), shard
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            pack_shard, f"{_PIECE_NUMBER_COLUMN} long, sequence_id long, offset long"
        )
    )
    return numbered.join(assignments, _PIECE_NUMBER_COLUMN).drop(_PIECE_NUMBER_COLUMN)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate `pack_pieces` output into ``doc_ids``, ``offsets`` and ``ids`` per sequence."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack the lengths in the given order and return the sequence id and offset of each.

    A new sequence is opened only if no open one has room. Ties go to the smallest gap.
    """
    sequences_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares from adding or removing a sequence with each gap size.
    # Gap sizes with no open sequence get a prohibitive removal penalty.
    penalty = 4 * len(lengths) + 4
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost = np.full(capacity + 1, penalty, np.int32)
    add_cost[0], remove_cost[capacity] = 0, penalty // 2

    assignments = np.empty((2, len(lengths)), np.int64)
    num_sequences = 0
    for i, length in enumerate(lengths.tolist()):
        remaining = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = remaining + length
        if gap == capacity:
            sequence_id = num_sequences
            num_sequences = num_sequences + 1
        else:
            sequence_id = sequences_by_gap[gap].pop()
        sequences_by_gap[remaining].append(sequence_id)
        for size in {gap, remaining} - {0, capacity}:
            count = len(sequences_by_gap[size])
            add_cost[size], remove_cost[size] = 2 * count + 1, (
                1 - 2 * count if count else penalty
            )
        assignments[:, i] = sequence_id, capacity - gap
    return assignments[0], assignments[1]
