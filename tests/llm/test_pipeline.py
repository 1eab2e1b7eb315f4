"""Tests for the corpus pipeline and its stages on injected dirty data and edge-case rows."""

from pyspark.sql.functions import col, length

import corpus_pipeline
from coldshelf.llm.frames import store
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    apply_random_edits,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.llm.test_packing import validate_sequence_lengths, iter_token_chunks
from tests.support import in_order, rows_of, write_table

LANGUAGES = list(SYLLABLES)
CLEAN_ROWS = [
    (n, generate_text(n, 20 + 5 * n, LANGUAGES[n % 3]), LANGUAGES[n % 3])
    for n in range(60)
]
PASSAGE = generate_text(100, 60)
DIRTY_ROWS = [
    (70, "это текст на совсем другом языке " * 5, None),
    (71, "1234 5678", "en"),
    (72, None, "en"),
    (73, CLEAN_ROWS[30][1], "en"),
    (74, apply_random_edits(CLEAN_ROWS[57][1], 1, 2), "en"),
    CLEAN_ROWS[5],
    (80, f"{generate_text(80, 90)}({PASSAGE})", None),
    (81, f"{generate_text(81, 90)}[{PASSAGE}]", "en"),
]


def documents(rows):
    return [
        (doc_id, text, lang, None, text and len(text) or None)
        for doc_id, text, lang in rows
    ]


def test_removes_dirty_data_and_preserves_clean_documents(spark, tmp_path):
    write_table(
        tmp_path, "documents", DOCUMENT_SCHEMA, documents(CLEAN_ROWS + DIRTY_ROWS)
    )
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    expected_docs = [row[:2] for row in CLEAN_ROWS] + [
        DIRTY_ROWS[-2][:2],
        (81, f"{generate_text(81, 90)}[]"),
    ]
    actual = rows_of(packed_df, "doc_id", "piece", "start", "length", "ids")
    assert actual == in_order(iter_token_chunks(expected_docs, 2048))
    validate_sequence_lengths(packed_df, 2048)


def test_stages_handle_edge_case_rows_and_preserve_columns(spark, tmp_path):
    rows = [(doc_id, text, None) for doc_id, text in make_edge_case_rows()]
    docs_df = make_documents_df(spark, documents(rows), DOCUMENT_SCHEMA)
    *cleaned_dfs, packed_df = (
        stage(spark, docs_df, str(tmp_path)) for _, stage in corpus_pipeline.STAGES
    )
    language_filtered_df, deduplicated_df, repeats_removed_df = map(store, cleaned_dfs)
    for result_df in (language_filtered_df, deduplicated_df, repeats_removed_df):
        assert result_df.dtypes == docs_df.dtypes
        assert set(rows_of(result_df, "kept", "score", "row")) == {("extra",) * 3}
    assert language_filtered_df.count() == sum(
        any(map(str.isalpha, text or "")) for _, text, _ in rows
    )
    assert deduplicated_df.count() == len(set(rows))
    assert repeats_removed_df.filter(col("n_chars") == length("text")).count() == len(
        rows
    )
    assert packed_df.filter("piece = 0").count() == len(rows)


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_table(tmp_path, "documents", DOCUMENT_SCHEMA, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
