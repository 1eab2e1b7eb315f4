"""Read and write token ids as Arrow IPC stream files of fixed-size lists.

Documents are concatenated in ascending id order and split into fixed-length sequences. Each
sequence is one row of a file:

- ``input_ids``: a fixed-size list of 16-bit ids, or of 32-bit ids for a larger vocabulary;
- ``attention_mask``: a fixed-size list of booleans, false for the padding at the end of a file;
- ``doc_ids`` and ``doc_offsets``: the ids and offsets of documents that start in the sequence.

Files are uncompressed and all batches in a file except the last have the same row count, so any
sequence can be memory-mapped for zero-copy reads. Documents never span files. The ``manifest``
Parquet table records the file order and the byte offset of each batch.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    least,
    lit,
    posexplode,
    shiftright,
    xxhash64,
)

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import (
    SLICE_BYTES,
    to_binary_array,
    lengths_to_offsets,
    slice_bounds,
    split_batches,
)
from coldshelf.llm.frames import store, select_texts
from coldshelf.llm.tokens import ID_TYPE, TextEncoder, broadcast_encoder
from coldshelf.relational import add_running_totals
from coldshelf.sources.storage import Location, get_executor_filesystem
from coldshelf.workspace import temporary_results

MANIFEST = "manifest"
TOKENS_PER_RESULT_BATCH = 1 << 21
# Bin size for the range join of sequence numbers to batches: the join key drops this many low bits.
_RANGE_BITS = 8


@dataclass(frozen=True)
class TokenFileLayout:
    """Token file layout options. Files roll over at ``tokens_per_file`` to bound task memory."""

    sequence_length: int = 2048
    sequences_per_batch: int = 256
    tokens_per_file: int = 1 << 25
    pad_id: int = 0

    def __post_init__(self) -> None:
        if (
            min(self.sequence_length, self.sequences_per_batch, self.tokens_per_file)
            < 1
        ):
            raise OptionError("sequences, batches and files must not be empty")


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int,
    layout: TokenFileLayout = TokenFileLayout(),
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and write to a new ``folder`` accessible to executors.

    Each row is a separate document. Null ids sort first, and rows with the same id are ordered by a
    hash of the text. Null or empty text produces only the end id, and long text spans as many
    sequences as needed. Other columns are ignored. Empty input produces an empty manifest.

    Each task attempt writes to unique file names. The manifest is written last and lists only files
    from attempts that Spark accepted, so executor loss does not affect the result.
    """
    spark = docs.sparkSession
    target = Location(spark, folder)
    if target.names():
        raise OptionError(f"{folder} is not empty")
    uri = target.qualified()
    encoder = broadcast_encoder(spark, tokenizer)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        for file_idx, rows in enumerate(
            _encode_file_batches(batches, encoder.value, end_id, layout)
        ):
            file_name = (
                f"tokens-{partition_id:06d}-{file_idx:04d}-{uuid.uuid4().hex}.arrows"
            )
            entry = {
                "part": partition_id,
                "number": file_idx,
                "file": file_name,
                "n_sequences": len(rows),
            }
            entry["n_tokens"] = rows["attention_mask"].flatten().true_count
            entry["batch_offsets"] = _write_stream(
                uri, file_name, rows, layout.sequences_per_batch
            )
            yield pa.RecordBatch.from_pylist([entry])

    entry_schema = (
        "part long, number long, file string, n_sequences long, n_tokens long"
    )
    with temporary_results(spark):
        files = store(
            select_texts(docs)
            .repartitionByRange("doc_id", xxhash64("text"))
            .sortWithinPartitions("doc_id", xxhash64("text"))
            .mapInArrow(write_partition, f"{entry_schema}, batch_offsets array<long>")
        )
        totals = {"tokens_so_far": "n_tokens", "sequences_so_far": "n_sequences"}
        add_running_totals(files, [col("part"), col("number")], totals).select(
            "file",
            (col("tokens_so_far") - col("n_tokens")).alias("first_token"),
            "n_tokens",
            (col("sequences_so_far") - col("n_sequences")).alias("first_sequence"),
            "n_sequences",
            lit(layout.sequences_per_batch).alias("sequences_per_batch"),
            "batch_offsets",
        ).write.parquet((target / MANIFEST).uri)
    return TokenFiles(spark, folder)


class TokenFiles:
    """Reader for a completed `write_token_files` output directory."""

    def __init__(self, spark: SparkSession, folder: str):
        location = Location(spark, folder)
        self.uri = location.qualified()
        self.manifest = spark.read.parquet((location / MANIFEST).uri)

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (global token offset) and ``ids``."""
        uri = self.uri

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with _open(uri, entry["file"]) as source:
                    rows = pa.ipc.open_stream(source).read_all()
                    yield from _iter_document_batches(rows, entry["first_token"])

        files = self.manifest.select("file", "first_token")
        partitioned_files = files.repartitionByRange(
            max(1, files.count()), "first_token"
        )
        return partitioned_files.mapInArrow(
            read_partition, "doc_id long, start long, ids binary"
        )

    def sequences(self, requests: DataFrame) -> DataFrame:
        """Look up ``input_ids`` and ``attention_mask`` for each ``number`` in ``requests``.

        Tasks seek directly to the matching batches and read each once. Sequence numbers are
        deduplicated, and null or out-of-range numbers are dropped. Other columns are ignored.
        """
        uri = self.uri
        seq_number = col("number").cast("long")

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for entry in (
                entry for batch in batches for entry in batch.to_struct_array()
            ):
                file_name, offset, first_seq, seq_numbers = entry.as_py().values()
                rows = _read_batch(uri, file_name, offset).take(
                    np.array(seq_numbers) - first_seq
                )
                yield pa.record_batch(
                    {
                        "number": seq_numbers,
                        "input_ids": rows["input_ids"].cast(pa.list_(pa.int32())),
                        "attention_mask": rows["attention_mask"].cast(
                            pa.list_(pa.bool_())
                        ),
                    }
                )

        return (
            requests.select(
                seq_number, shiftright(seq_number, _RANGE_BITS).alias("stretch")
            )
            .distinct()
            .join(self._batches_by_stretch(), "stretch")
            .filter(seq_number.between(col("first"), col("last")))
            .repartition(max(1, self.manifest.count()), "file", "offset")
            .groupBy("file", "offset", "first")
            .agg(collect_list("number"))
            .mapInArrow(
                read_partition,
                "number long, input_ids array<int>, attention_mask array<boolean>",
            )
        )

    def sequence(self, seq_number: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return a sequence's token ids and attention mask by its zero-based global index."""
        local_idx = seq_number - col("first_sequence")
        entry = self.manifest.filter(
            local_idx.between(0, col("n_sequences") - 1)
        ).first()
        if entry is None:
            raise IndexError(f"there is no sequence {seq_number}")
        batch_idx, row_idx = divmod(
            seq_number - entry.first_sequence, entry.sequences_per_batch
        )
        return read_sequence(
            self.uri, entry.file, entry.batch_offsets[batch_idx], row_idx
        )

    def _batches_by_stretch(self) -> DataFrame:
        """Return each batch's sequence number range, once per range-join bin that it overlaps."""
        batches = self.manifest.select(
            "*", posexplode("batch_offsets").alias("batch", "offset")
        )
        file_start = col("first_sequence")
        batch_size = col("sequences_per_batch")
        first_seq = file_start + col("batch") * batch_size
        last_seq = least(first_seq + batch_size, file_start + col("n_sequences")) - 1
        bin_id = explode(
            F.sequence(*(shiftright(x, _RANGE_BITS) for x in (first_seq, last_seq)))
        )
        columns = (
            first_seq.alias("first"),
            last_seq.alias("last"),
            bin_id.alias("stretch"),
        )
        return batches.select("file", "offset", *columns)


def read_sequence(
    uri: str, file_name: str, batch_offset: int, row_idx: int
) -> tuple[np.ndarray, pa.BooleanArray]:
    """Read one sequence's ids and mask. Both are zero-copy views on a mounted file system."""
    batch = _read_batch(uri, file_name, batch_offset)
    return (
        batch["input_ids"][row_idx].values.to_numpy(),
        batch["attention_mask"][row_idx].values,
    )


def _read_batch(uri: str, file_name: str, batch_offset: int) -> pa.RecordBatch:
    with _open(uri, file_name) as source:
        schema = pa.ipc.read_schema(source)
        source.seek(batch_offset)
        return pa.ipc.read_record_batch(pa.ipc.read_message(source), schema)


def _encode_file_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: TextEncoder,
    end_id: int,
    layout: TokenFileLayout,
) -> Iterator[pa.RecordBatch]:
    """Tokenize documents and yield one record batch of sequences per output file."""
    doc_ids, token_chunks, lengths = [], [], []
    for batch in split_batches(
        batches, "text", min(layout.tokens_per_file, SLICE_BYTES)
    ):
        max_token_id = max(encoder.highest_id, end_id, layout.pad_id)
        encoded, offsets = encoder.encode(batch["text"], end_id)
        doc_ids.extend(batch["doc_id"].to_pylist())
        token_chunks.append(
            encoded.astype(np.uint16 if max_token_id < 1 << 16 else np.uint32)
        )
        lengths.append(np.diff(offsets))
        if sum(map(len, token_chunks)) >= layout.tokens_per_file:
            yield _build_sequence_batch(
                doc_ids, token_chunks, np.concatenate(lengths), layout
            )
            doc_ids, token_chunks, lengths = [], [], []
    if token_chunks:
        yield _build_sequence_batch(
            doc_ids, token_chunks, np.concatenate(lengths), layout
        )


def _build_sequence_batch(
    doc_ids: list[int | None],
    token_chunks: list[np.ndarray],
    lengths: np.ndarray,
    layout: TokenFileLayout,
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    offsets = lengths_to_offsets(lengths)
    padded = np.concatenate(
        [
            *token_chunks,
            np.full(-offsets[-1] % seq_len, layout.pad_id, token_chunks[0].dtype),
        ]
    )
    mask = np.ones(len(padded), bool)
    mask[offsets[-1] :] = False
    starts = offsets[:-1]
    list_offsets = np.searchsorted(
        starts, np.arange(0, len(padded) + 1, seq_len)
    ).astype(np.int32)
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(pa.array(padded), seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(
                pa.array(mask), seq_len
            ),
            "doc_ids": pa.ListArray.from_arrays(
                list_offsets, pa.array(doc_ids, pa.int64())
            ),
            "doc_offsets": pa.ListArray.from_arrays(
                list_offsets, (starts % seq_len).astype(np.int32)
            ),
        }
    )


def _iter_document_batches(
    rows: pa.Table, first_token: int
) -> Iterator[pa.RecordBatch]:
    token_ids = np.concatenate(
        [batch.flatten().to_numpy() for batch in rows["input_ids"].chunks]
    )
    n_tokens = sum(
        batch.flatten().true_count for batch in rows["attention_mask"].chunks
    )
    doc_ids = rows["doc_ids"].combine_chunks()
    doc_offsets = rows["doc_offsets"].combine_chunks()
    seq_len = rows["input_ids"].type.list_size
    starts = (
        doc_offsets.value_parent_indices().to_numpy() * seq_len
        + doc_offsets.flatten().to_numpy()
    )
    offsets = np.append(starts, n_tokens)
    for start, end in slice_bounds(np.diff(offsets), TOKENS_PER_RESULT_BATCH):
        bounds = offsets[start : end + 1]
        packed = to_binary_array(
            token_ids[bounds[0] : bounds[-1]].astype(ID_TYPE), bounds - bounds[0]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids.flatten()[start:end],
                "start": bounds[:-1] + first_token,
                "ids": packed.cast(pa.binary()),
            }
        )


def _write_stream(
    uri: str, file_name: str, rows: pa.RecordBatch, rows_per_batch: int
) -> list[int]:
    """Write one Arrow IPC stream file and return the byte offset of each batch."""
    file_system, folder = get_executor_filesystem(uri)
    file_system.create_dir(folder)
    offsets = [rows.schema.serialize().size]
    with file_system.open_output_stream(f"{folder}/{file_name}") as sink:
        with pa.ipc.new_stream(sink, rows.schema) as stream:
            for start in range(0, len(rows), rows_per_batch):
                stream.write_batch(rows.slice(start, rows_per_batch))
                offsets.append(sink.tell())
    return offsets[:-1]


def _open(uri: str, file_name: str) -> pa.NativeFile:
    file_system, folder = get_executor_filesystem(uri)
    return file_system.open_input_file(f"{folder}/{file_name}")
