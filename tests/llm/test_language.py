"""Tests for language identification: held-out accuracy and rejection of unknown text."""

import random
import string
import zlib

import numpy as np
import pytest

from coldshelf.errors import OptionError
from coldshelf.llm import queries
from coldshelf.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    SYLLABLES,
    make_documents_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import fetch_rows, in_order, rows_of, write_table

LABELLED_SCHEMA = "text string, lang string"
PREDICTION_COLUMNS = ("lang_pred", "score", "rejected")
# Gives one language a synthetic second script, which a single centroid would model poorly.
LATIN_TO_GREEK = str.maketrans("abcdefghijklmnopqrstuvwxy", "αβγδεζηθικλμνξοπρστυφχψωϊ")
TRAINING_ROWS = [
    (generate_text(n, 3 + 4 * n, lang), lang) for lang in SYLLABLES for n in range(60)
]
TRAINING_ROWS += [
    (generate_text(n, 10 + 8 * n).translate(LATIN_TO_GREEK), "en") for n in range(30)
]
TRAINING_ROWS += [
    (None, "xx"),
    ("123", "xx"),
    (generate_text(1, 50), None),
    *TRAINING_ROWS[:1] * 200,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        make_documents_df(spark, TRAINING_ROWS, LABELLED_SCHEMA), texts_per_language=80
    )


def test_identifies_and_accepts_unseen_texts(spark, model):
    rows = [
        (generate_text(1000 + n, 4 + n * n, lang), lang)
        for lang in SYLLABLES
        for n in range(40)
    ]
    rows += [
        (generate_text(2000, 60).translate(LATIN_TO_GREEK), "en"),
        (generate_text(2001, 60, "es").upper(), "es"),
    ]
    predictions = rows_of(
        identify_languages(make_documents_df(spark, rows, LABELLED_SCHEMA), model),
        "lang",
        *PREDICTION_COLUMNS,
    )
    assert all(
        lang == lang_pred and 0 < score <= 1 and not rejected
        for lang, lang_pred, score, rejected in predictions
    )


def test_each_language_has_multiple_unit_norm_centroids(model):
    assert set(model.languages) == set(SYLLABLES)
    assert min(map(model.languages.count, SYLLABLES)) > 1
    assert np.allclose(np.linalg.norm(model.centroids, axis=0), 1, atol=1e-4)


def test_out_of_distribution_texts_are_rejected_but_report_nearest_language(
    spark, model
):
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + "    ", k=2000))
    rows = enumerate(
        [noise, "это текст на совсем другом языке " * 5, "日本語のテキスト" * 9]
    )
    for lang, _, rejected in rows_of(
        identify_languages(make_documents_df(spark, rows), model), *PREDICTION_COLUMNS
    ):
        assert rejected and lang in SYLLABLES


def test_every_edge_case_row_gets_a_prediction(spark, model):
    docs_df = make_documents_df(spark, make_edge_case_rows())
    result_df = identify_languages(docs_df, model)
    assert set(result_df.columns) == {*docs_df.columns, *PREDICTION_COLUMNS}
    rows = rows_of(result_df, "doc_id", "text", *PREDICTION_COLUMNS)
    assert [row[:2] for row in rows] == in_order(make_edge_case_rows())
    for _, text, *prediction in rows:
        assert (prediction == ["und", 0, True]) == (
            not any(map(str.isalpha, text or ""))
        )


def test_model_is_invariant_to_row_order_and_duplicates(spark, model):
    training_df = make_documents_df(
        spark, reversed(dict.fromkeys(TRAINING_ROWS)), LABELLED_SCHEMA
    ).repartition(5)
    refitted_model = fit_language_model(training_df, texts_per_language=80)
    assert np.array_equal(refitted_model.centroids, model.centroids)


def test_empty_training_set_predicts_undetermined_language(spark):
    model = fit_language_model(make_documents_df(spark, [], LABELLED_SCHEMA))
    result_df = identify_languages(make_documents_df(spark, [(1, "some text")]), model)
    assert rows_of(result_df, *PREDICTION_COLUMNS) == [("und", 0, True)]
    assert identify_languages(make_documents_df(spark, []), model).collect() == []


def test_breaks_ties_alphabetically_by_language(spark):
    docs_df = make_documents_df(
        spark, [("same text", "b"), ("same text", "a")], LABELLED_SCHEMA
    )
    result_df = identify_languages(docs_df, fit_language_model(docs_df))
    assert rows_of(result_df, "lang_pred", "rejected") == [("a", False)] * 2


def test_rejects_model_too_large_to_broadcast(spark):
    with pytest.raises(OptionError, match="at most 256 languages"):
        fit_language_model(
            make_documents_df(
                spark, [("text", f"l{n}") for n in range(300)], LABELLED_SCHEMA
            )
        )


def test_language_query_excludes_held_out_documents_from_training(
    spark, sample_dir, tmp_path
):
    rows = fetch_rows(sample_dir, "SELECT * FROM documents ORDER BY doc_id")
    held_out_mask = [zlib.crc32(str(row[0]).encode()) % 5 == 0 for row in rows]
    mislabelled_rows = [
        (*row[:2], "xx" if is_held_out else row[2], *row[3:])
        for row, is_held_out in zip(rows, held_out_mask, strict=True)
    ]
    write_table(tmp_path, "documents", DOCUMENT_SCHEMA, mislabelled_rows)
    predictions = rows_of(queries.document_languages(spark, str(tmp_path)))
    assert [row[1] for row in predictions] == held_out_mask
    is_correct = [
        pred[2] == row[2]
        for pred, row in zip(predictions, rows, strict=True)
        if pred[1]
    ]
    assert np.mean(is_correct) >= 0.95
