"""Nearest-centroid language identification.

Each text is represented as a unit vector of TF-IDF weights over its hashed character n-grams.
Spherical k-means fits several centroids per language to cover different registers and spellings.
The centroid with the highest cosine similarity determines the language, and the prediction is
rejected if that similarity is too low.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    approx_count_distinct,
    arrow_udf,
    broadcast,
    col,
    length,
    row_number,
    shiftrightunsigned,
    xxhash64,
)

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import run_bounds, split_batches
from coldshelf.llm.frames import (
    limit_arrow_batch_size,
    map_batches,
    share,
    repartition_if_small,
    store,
    store_measured,
    sanitize_text,
)
from coldshelf.workspace import temporary_results

UNDETERMINED = "und"
LONGEST_NGRAM = 4
FEATURE_BITS = 16
# Caps the size of the broadcast model; each centroid takes 256 KiB.
MAX_CENTROIDS = 1024
TEXTS_PER_CENTROID = 10
CLUSTERING_STEPS = 8
# Short texts have noisy cosines, so the threshold for n features is lowered by this over sqrt(n).
SHORT_TEXT_TOLERANCE = 0.4

_UNSEEN, _LETTER, _MARK, _GAP = range(4)
# Short texts are farther from every centroid, so typical cosines are bucketed by feature count.
_SIZE_CLASSES = 2 ** (np.arange(FEATURE_BITS + 1) / 2)


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier.

    Each column of ``centroids`` corresponds to an entry in ``languages`` and a row of
    ``typical_cosines``, which holds the typical cosine similarity for each size class.
    """

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    typical_cosines: np.ndarray

    def classify(
        self, features: np.ndarray, counts: np.ndarray, closeness: float
    ) -> tuple:
        if not len(features) or not self.languages:
            return UNDETERMINED, 0.0, True
        cosines = _normalized_tfidf(features, counts, self.idf) @ self.centroids.take(
            features, axis=0
        )
        nearest = cosines.argmax()
        cosine = min(float(cosines[nearest]), 1.0)
        size = len(features) ** 0.5
        typical_cosine = np.interp(size, _SIZE_CLASSES, self.typical_cosines[nearest])
        threshold = max(0, closeness * typical_cosine - SHORT_TEXT_TOLERANCE / size)
        return self.languages[nearest], cosine, bool(cosine <= threshold)


def fit_language_model(
    labelled_df: DataFrame,
    *,
    texts_per_language: int = 1000,
    centroids_per_language: int = 4,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns; other columns are ignored.

    Training uses a bounded sample: for each language, the ``texts_per_language`` distinct full
    texts with the lowest hashes. The sample is independent of row order, and duplicates count once.
    Rows with a null language or no letters are skipped; if none remain, the model has no languages.
    """
    if min(texts_per_language, centroids_per_language) < 1:
        raise OptionError("a language needs at least one text and one centroid")

    with temporary_results(labelled_df.sparkSession), limit_arrow_batch_size(
        labelled_df.sparkSession
    ):
        sample = _sample_per_language(
            labelled_df, texts_per_language, MAX_CENTROIDS // centroids_per_language
        )
        ngram_counts = map_batches(
            sample, _count_ngrams, "lang string, draw long, ngrams binary"
        )
        by_language = store(ngram_counts.filter(length("ngrams") > 0)).groupBy("lang")
        idf = _compute_idf(
            sorted(
                by_language.applyInArrow(
                    _compute_document_frequencies, "n long, share binary"
                ).collect()
            )
        )
        clusters = by_language.applyInArrow(
            lambda texts: _centroid_rows(texts, idf, centroids_per_language),
            "lang string, typical array<double>, centroid binary",
        )
        rows = sorted(clusters.collect())
    centroids = np.array([np.frombuffer(row.centroid, np.float32) for row in rows])
    typical_cosines = np.array([row.typical for row in rows])
    return LanguageModel(
        idf, centroids.T.copy(), [row.lang for row in rows], typical_cosines
    )


def identify_languages(
    docs: DataFrame, model: LanguageModel, *, closeness: float = 0.4
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` based on the full ``text``, without a shuffle.

    ``lang_pred`` is the language of the nearest centroid, with ties broken alphabetically, and
    ``score`` is the cosine similarity to it. A text is ``rejected`` unless its score exceeds
    ``closeness`` times the median for training texts of that language and size, minus a tolerance
    for short texts. If the text is null or has no letters, or the model has no languages, the text
    is rejected as ``und`` with score 0.

    Rows are classified independently, so duplicates are preserved. Other columns are passed through
    unread; existing columns with the three output names are overwritten.
    """
    broadcast_model = share(docs.sparkSession, model)

    @arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(texts: pa.Array) -> pa.Array:
        counter = NgramCounter()
        model = broadcast_model.value
        predictions = [
            model.classify(*counter.count(text.as_py()), closeness) for text in texts
        ]
        fields = {
            "lang_pred": pa.string(),
            "score": pa.float64(),
            "rejected": pa.bool_(),
        }
        return pa.array(predictions, pa.struct(fields))

    # Spark would inline a deterministic UDF into each filter on its result and evaluate it twice.
    scored_df = repartition_if_small(docs).withColumn(
        "score", predict_language.asNondeterministic()(sanitize_text())
    )
    output_columns = ("lang_pred", "score", "rejected")
    return scored_df.withColumns({name: col("score")[name] for name in output_columns})


class NgramCounter:
    """Counts lowercase character n-grams, collapsing everything between words to one space."""

    def __init__(self) -> None:
        self._kinds = np.full(0x110000, _UNSEEN, np.uint8)

    def count(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return sorted feature indices and their counts, both empty if the text has no letters."""
        codepoints = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
        kinds = self._kinds_of(codepoints)
        if kinds.min() != _LETTER:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        in_word = kinds != _GAP
        keep_mask = np.ones(len(codepoints), bool)
        keep_mask[1:] = in_word[1:] | in_word[:-1]
        codepoints = (codepoints * in_word)[keep_mask] + np.uint32(1)

        hashes = [codepoints * np.uint32(0x9E3779B1)]
        for order in range(1, LONGEST_NGRAM):
            hashes.append(
                (hashes[-1][:-1] ^ codepoints[order:]) * np.uint32(0x9E3779B1)
            )
        hashes[0] = hashes[0][codepoints != 1]
        features = np.concatenate(hashes) >> (32 - FEATURE_BITS)
        features.sort()
        bounds = run_bounds(features)
        return features[bounds[:-1]].astype(np.int64), bounds[1:] - bounds[:-1]

    def _kinds_of(self, codepoints: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(codepoints)
        if kinds.all():
            return kinds
        for codepoint in np.unique(codepoints[kinds == _UNSEEN]):
            category = unicodedata.category(chr(codepoint))[0]
            self._kinds[codepoint] = {"L": _LETTER, "M": _MARK}.get(category, _GAP)
        return self._kinds.take(codepoints)


def _sample_per_language(
    labelled_df: DataFrame, size: int, max_languages: int
) -> DataFrame:
    """Sample up to ``size`` distinct texts per language by lowest hash.

    Prefilters using approximate counts, so that little more than the sample is shuffled.
    """
    texts = (
        labelled_df.select(
            col("lang").cast("string").alias("lang"), sanitize_text().alias("text")
        )
        .filter(col("lang").isNotNull() & col("text").rlike(r"\p{L}"))
        .select("lang", shiftrightunsigned(xxhash64("text"), 1).alias("draw"), "text")
    )
    approx_counts, metrics = store_measured(
        texts.groupBy("lang").agg(approx_count_distinct("draw").alias("texts"))
    )
    if metrics["count"] > max_languages:
        raise OptionError(
            f"a model holds at most {max_languages} languages of so many centroids"
        )
    has_low_hash = col("draw") / 2.0**63 * col("texts") <= 1.5 * size + 30
    candidates = (
        texts.join(broadcast(approx_counts), "lang")
        .filter(has_low_hash)
        .drop("texts")
        .distinct()
    )
    rank = row_number().over(Window.partitionBy("lang").orderBy("draw"))
    return candidates.withColumn("rank", rank).filter(col("rank") <= size).drop("rank")


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counter = NgramCounter()
    for batch in split_batches(batches, "text"):
        ngram_counts = (counter.count(text) for text in batch["text"].to_pylist())
        ngrams = pa.array([np.array(pair, np.int32).tobytes() for pair in ngram_counts])
        yield batch.drop_columns("text").append_column("ngrams", ngrams)


def _compute_document_frequencies(texts: pa.Table) -> pa.Table:
    """Return one language's text count and the fraction of its texts containing each feature."""
    features = np.concatenate([features for features, _ in _unpack_ngrams(texts)])
    doc_frequencies = np.bincount(features, minlength=1 << FEATURE_BITS) / len(texts)
    return pa.table(
        {"n": [len(texts)], "share": [doc_frequencies.astype(np.float32).tobytes()]}
    )


def _centroid_rows(texts: pa.Table, idf: np.ndarray, max_clusters: int) -> pa.Table:
    vectors = [
        (idx, _normalized_tfidf(idx, counts, idf))
        for idx, counts in _unpack_ngrams(texts.sort_by("draw"))
    ]
    centroids, typical_cosines = _spherical_kmeans(vectors, max_clusters)
    common_fields = {
        "lang": texts["lang"][0].as_py(),
        "typical": typical_cosines.tolist(),
    }
    return pa.Table.from_pylist(
        [common_fields | {"centroid": row.tobytes()} for row in centroids]
    )


def _unpack_ngrams(texts: pa.Table) -> list[np.ndarray]:
    return [
        np.frombuffer(x.as_buffer(), np.int32).reshape(2, -1) for x in texts["ngrams"]
    ]


def _compute_idf(lang_stats: list) -> np.ndarray:
    """Compute smoothed IDF, weighting all languages equally regardless of their text counts."""
    doc_frequencies = sum(
        np.frombuffer(row.share, np.float32) / len(lang_stats) for row in lang_stats
    )
    num_texts = sum(row.n for row in lang_stats)
    idf = np.log((num_texts + 1) / (doc_frequencies * num_texts + 1)) + 1
    return np.broadcast_to(idf, 1 << FEATURE_BITS).astype(np.float32)


def _normalized_tfidf(
    features: np.ndarray, counts: np.ndarray, idf: np.ndarray
) -> np.ndarray:
    weights = (1 + np.log(counts.astype(np.float32))) * idf.take(features)
    return weights / np.sqrt(weights @ weights)


def _spherical_kmeans(
    vectors: list[tuple], max_clusters: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fitted centroids and the median cosine to the nearest one per size class."""
    k = min(max_clusters, max(1, len(vectors) // TEXTS_PER_CENTROID))
    sizes = np.array([len(features) for features, _ in vectors])
    assignments = sizes.argsort(kind="stable").argsort() * k // len(vectors)
    for _ in range(CLUSTERING_STEPS):
        sums = np.zeros((k, 1 << FEATURE_BITS), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors, strict=True):
            sums[cluster][features] += weights
        by_feature = sums.T.copy()
        dots = np.array(
            [weights @ by_feature.take(idx, axis=0) for idx, weights in vectors]
        )
        squared_norms = np.square(sums).sum(axis=1)
        one_hot = np.eye(k)[assignments]
        assignments = (dots / np.sqrt(np.maximum(squared_norms, 1))).argmax(axis=1)
        if (assignments == one_hot.argmax(axis=1)).all():
            break

    # Leave-one-out: subtract each text from its own centroid so that it scores like unseen text.
    squared_norms = squared_norms - one_hot * (2 * dots - 1)
    cosines = np.maximum(dots - one_hot, 0) / np.sqrt(np.maximum(squared_norms, 1))
    size_classes = np.log2(sizes).astype(int)
    points = np.column_stack([np.sqrt(sizes), cosines.max(axis=1)])
    medians = [
        np.median(points[size_classes == size], axis=0)
        for size in np.unique(size_classes)
    ]
    typical_cosines = np.interp(_SIZE_CLASSES, *np.array([(0, 0), *medians]).T)
    sums = sums[sums.any(axis=1)]
    return sums / np.linalg.norm(sums, axis=1, keepdims=True), typical_cosines
