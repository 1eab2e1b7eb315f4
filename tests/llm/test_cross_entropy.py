"""Test the distributed models against an in-memory Kneser-Ney reference implementation."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from coldshelf.llm import queries
from coldshelf.llm.cross_entropy import fit_matched_models, score_documents
from tests.llm.corpus import make_documents_df, make_edge_case_rows, generate_text
from tests.support import fetch_rows, in_order, rows_of


def tokens(text):
    lowered = "".join(character.lower()[0] for character in text or "")
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+|[!-/:-@\[-`{-\x7f]+", lowered)


def brute_force_scores(rows, target, background, discount=1.0):
    word_counts = [
        Counter(x for text in texts for x in tokens(text))
        for texts in (target, background)
    ]
    vocabulary = {
        word for counts in word_counts for word, count in counts.items() if count >= 2
    }

    def get_bigrams(text):
        return list(
            pairwise(["", *(x if x in vocabulary else " " for x in tokens(text)), ""])
        )

    def fit_model(texts):
        bigram_counts = Counter(
            bigram for text in texts for bigram in get_bigrams(text)
        )
        context_counts = Counter(context for context, _ in bigram_counts.elements())
        successor_counts, continuation_counts = (
            Counter(bigram[n] for bigram in bigram_counts) for n in (0, 1)
        )

        def compute_loss(context, word):
            probability = (continuation_counts[word] + 1) / (
                len(bigram_counts) + len(vocabulary) + 2
            )
            if context_counts[context]:
                discounted_count = max(bigram_counts[context, word] - discount, 0)
                probability = (
                    discounted_count
                    + discount * successor_counts[context] * probability
                ) / context_counts[context]
            return -math.log(probability)

        return lambda text: sum(
            compute_loss(*bigram) for bigram in get_bigrams(text)
        ) / len(get_bigrams(text))

    target_model = fit_model(target)
    background_model = fit_model(background)
    losses = (
        (doc_id, len(get_bigrams(text)), target_model(text), background_model(text))
        for doc_id, text in rows
    )
    return in_order((*row, row[2] - row[3]) for row in losses)


def assert_close(actual, expected):
    assert actual == [pytest.approx(row, abs=1e-6) for row in expected]


@pytest.mark.parametrize(("size", "discount"), [(100_000, 1.0), (150, 0.7)])
def test_edge_case_scores_match_reference_regardless_of_broadcast_limits(
    spark, size, discount
):
    target = [(n, generate_text(n, 300)) for n in range(20)] + make_edge_case_rows()[
        :12
    ] * 2
    background = (
        target
        + make_edge_case_rows()
        + [(n, generate_text(n, 200, "de")) for n in range(20)]
    )
    rows_to_score = [
        *make_edge_case_rows(),
        (500, generate_text(500, 200)),
        (501, generate_text(501, 200, "es")),
    ]
    models = fit_matched_models(
        make_documents_df(spark, target),
        make_documents_df(spark, background),
        broadcast_words=size,
        discount=discount,
    )
    texts = ([text for _, text in rows] for rows in (target, background))
    docs_df = make_documents_df(spark, rows_to_score)
    actual = rows_of(score_documents(docs_df, models))
    assert_close(actual, brute_force_scores(rows_to_score, *texts, discount))
    for broadcast_limit in (0, 40):
        assert (
            rows_of(score_documents(docs_df, models, broadcast_bigrams=broadcast_limit))
            == actual
        )
        assert (
            rows_of(score_documents(docs_df, models, broadcast_words=broadcast_limit))
            == actual
        )


def test_vocabulary_includes_every_repeated_word_from_either_corpus(spark):
    large_vocab_texts = [" ".join(f"w{n}x{m}" for m in range(1000)) for n in range(101)]
    target = [*large_vocab_texts, f"{'a' * 65} {'b' * 65}"] * 2 + ["once"]
    background = ["only in the background"] * 2 + ["once", large_vocab_texts[0]]
    rows_to_score = list(
        enumerate([*target[99:102], "b" * 65, "in the background", "once", "never"])
    )
    corpora = [
        make_documents_df(spark, enumerate(texts)) for texts in (target, background)
    ]
    docs_df = make_documents_df(spark, rows_to_score)
    models = fit_matched_models(*corpora)
    actual = rows_of(score_documents(docs_df, models))
    assert_close(actual, brute_force_scores(rows_to_score, target, background))
    assert models.words.dropna(subset="word").count() == 101_006
    no_broadcast_models = fit_matched_models(*corpora, broadcast_words=0)
    assert (
        rows_of(score_documents(docs_df, no_broadcast_models, broadcast_words=0))
        == actual
    )


def test_unseen_documents_similar_to_target_score_lower(spark):
    target_df = make_documents_df(
        spark, [(n, generate_text(n, 1500)) for n in range(30)]
    )
    background_df = make_documents_df(
        spark,
        [(n, generate_text(50 + n, 1500, ("en", "de")[n % 2])) for n in range(30)],
    )
    docs_df = make_documents_df(
        spark,
        [(n, generate_text(900 + n, 300, ("en", "de")[n // 10])) for n in range(20)],
    )
    scores_df = score_documents(docs_df, fit_matched_models(target_df, background_df))
    ranked_ids = [doc_id for _, doc_id in sorted(rows_of(scores_df, "score", "doc_id"))]
    assert sorted(ranked_ids[:10]) == list(range(10))


def test_empty_corpora_produce_uniform_models(spark):
    empty_df = make_documents_df(spark, [])
    models = fit_matched_models(empty_df, empty_df)
    actual = rows_of(
        score_documents(make_documents_df(spark, [(1, "two words")]), models)
    )
    assert_close(actual, [(1, 3, math.log(2), math.log(2), 0)])
    assert score_documents(empty_df, models).collect() == []


def test_quality_query_matches_reference(spark, sample_dir):
    rows = fetch_rows(sample_dir, "SELECT doc_id, text FROM documents")
    target_ids = fetch_rows(
        sample_dir, "SELECT doc_id FROM labels WHERE quality = 1 AND toxic = 0"
    )
    target = [text for doc_id, text in rows if (doc_id,) in target_ids]
    expected = brute_force_scores(rows, target, [text for _, text in rows])
    assert_close(rows_of(queries.compute_quality_scores(spark, sample_dir)), expected)
