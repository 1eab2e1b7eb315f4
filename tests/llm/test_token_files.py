"""Tests for token files: lossless round trips and compatibility with the Arrow IPC reader."""

import shutil
import zlib

import numpy as np
import pyarrow as pa
import pytest

from coldshelf.errors import OptionError
from coldshelf.llm import queries
from coldshelf.llm.queries import WORD_TOKENIZER
from coldshelf.llm.token_files import (
    TokenFileLayout,
    TokenFiles,
    read_sequence,
    write_token_files,
)
from coldshelf.llm.tokens import ID_TYPE, resolve_tokenizer_path, unpack_ids
from coldshelf.session import session_settings
from tests.llm.corpus import (
    make_documents_df,
    get_reference_token_ids,
    make_edge_case_rows,
    generate_text,
)
from tests.support import fetch_rows, in_order, rows_of

SMALL_LAYOUT = TokenFileLayout(
    sequence_length=50, sequences_per_batch=3, tokens_per_file=2000, pad_id=7
)
ROWS = make_edge_case_rows() + [(1000 - n, generate_text(n, 5 * n)) for n in range(60)]


def write(spark, rows, output_dir, end_id=2) -> TokenFiles:
    tokenizer_path = resolve_tokenizer_path(WORD_TOKENIZER)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        docs_df = make_documents_df(spark, rows)
        return write_token_files(
            docs_df, str(output_dir), tokenizer_path, end_id=end_id, layout=SMALL_LAYOUT
        )


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tokens") / "with blank and 100%"
    write(spark, ROWS, output_dir)
    return output_dir


def test_documents_round_trip_in_id_order(spark, folder):
    # Simulate an orphan file left by a failed task attempt.
    shutil.copy(
        next(folder.glob("*.arrows")), folder / "tokens-000000-0000-lost.arrows"
    )
    docs_df = TokenFiles(spark, str(folder)).documents()
    actual = rows_of(docs_df, "start", "doc_id", unpack_ids("ids"))
    assert in_order(row[1:] for row in actual) == in_order(
        (doc_id, [*get_reference_token_ids(WORD_TOKENIZER, text), 2])
        for doc_id, text in ROWS
    )
    assert [(doc_id,) for _, doc_id, _ in actual] == in_order(
        (doc_id,) for doc_id, _ in ROWS
    )
    assert [row[0] for row in actual] == [
        0,
        *np.cumsum([len(row[2]) for row in actual])[:-1],
    ]


def test_random_access_reads_are_zero_copy(spark, folder):
    files = TokenFiles(spark, str(folder))
    entries = files.manifest.orderBy("first_sequence").collect()
    assert len(entries) > 8
    for entry in entries:
        arrow_table = pa.ipc.open_stream(folder / entry.file).read_all()
        assert arrow_table.schema.types[:2] == [
            pa.list_(pa.uint16(), 50),
            pa.list_(pa.bool_(), 50),
        ]
        ids, mask = (np.array(column.to_pylist()) for column in arrow_table.columns[:2])
        assert mask.ravel().tolist() == [n < entry.n_tokens for n in range(ids.size)]
        assert (ids[~mask] == SMALL_LAYOUT.pad_id).all()
        for sequence_index in {0, len(ids) // 2, len(ids) - 1}:
            batch_index, row_index = divmod(
                sequence_index, SMALL_LAYOUT.sequences_per_batch
            )
            allocated_before = pa.total_allocated_bytes()
            actual = read_sequence(
                files.uri, entry.file, entry.batch_offsets[batch_index], row_index
            )
            assert (
                pa.total_allocated_bytes() <= allocated_before
                and not actual[0].flags.owndata
            )
            assert [x.tolist() for x in actual] == [
                ids[sequence_index].tolist(),
                mask[sequence_index].tolist(),
            ]

    last_sequence_id = entries[-1].first_sequence + entries[-1].n_sequences - 1
    assert files.sequence(last_sequence_id)[0].tolist() == ids[-1].tolist()
    with pytest.raises(IndexError):
        files.sequence(last_sequence_id + 1)


def test_reads_sequences_in_bulk(spark, folder):
    files = TokenFiles(spark, str(folder))
    file_names = [name for _, name in rows_of(files.manifest, "first_sequence", "file")]
    arrow_rows = pa.concat_tables(
        pa.ipc.open_stream(folder / name).read_all() for name in file_names
    ).to_pylist()
    sequence_ids = [n for n in range(len(arrow_rows)) if n % 5 != 2]
    request_rows = [
        (n,) for n in [*reversed(sequence_ids), 0, 0, None, -1, len(arrow_rows)]
    ]
    assert rows_of(
        files.sequences(make_documents_df(spark, request_rows, "number int"))
    ) == [
        (n, arrow_rows[n]["input_ids"], arrow_rows[n]["attention_mask"])
        for n in sequence_ids
    ]
    assert files.sequences(make_documents_df(spark, [], "number long")).collect() == []


def test_rejects_non_empty_output_directory(spark, folder):
    with pytest.raises(OptionError, match="not empty"):
        write(spark, ROWS, folder)


def test_token_ids_above_uint16_range_round_trip(spark, tmp_path):
    files = write(spark, [(1, "")], tmp_path / "wide", end_id=70_000)
    assert rows_of(files.documents(), unpack_ids("ids")) == [([70_000],)]


def test_empty_input_writes_no_token_files(spark, tmp_path):
    files = write(spark, [], tmp_path / "none")
    assert files.manifest.collect() == files.documents().collect() == []
    assert files.sequences(spark.range(3).toDF("number")).collect() == []


def test_round_trip_query(spark, sample_dir):
    expected, start = [], 0
    for doc_id, text in fetch_rows(
        sample_dir, "SELECT doc_id, text FROM documents ORDER BY 1"
    ):
        ids = np.array([*get_reference_token_ids(WORD_TOKENIZER, text), 2], ID_TYPE)
        expected.append((doc_id, start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows_of(queries.token_file_round_trip(spark, sample_dir)) == expected
