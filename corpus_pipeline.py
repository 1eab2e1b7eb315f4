"""Pipeline that turns raw documents into packed training sequences using `coldshelf.llm`.

Each stage takes a SparkSession, the previous stage's output, and the input table directory.
Every stage except the last preserves its input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, struct

from coldshelf.llm.frames import (
    limit_arrow_batch_size,
    read_table,
    store,
    sanitize_text,
)
from coldshelf.llm.language import fit_language_model, identify_languages
from coldshelf.llm.near_duplicates import drop_near_duplicates
from coldshelf.llm.packing import tokenize_and_split, pack_pieces
from coldshelf.llm.queries import WORD_TOKENIZER
from coldshelf.llm.repeats import remove_duplicate_substrings
from coldshelf.llm.tokens import resolve_tokenizer_path
from coldshelf.relational import anti_join


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language ID model on labelled documents and drop documents that match no language.

    Null texts and texts without letters are always dropped; unlabelled documents can be kept.
    If no document is labelled, the model has no languages, and only null or letterless texts are dropped.
    """
    model = fit_language_model(docs)
    predictions_df = identify_languages(docs.select("text"), model)
    is_dropped = (
        col("rejected") if model.languages else ~sanitize_text().rlike(r"\p{L}")
    )
    digest = sha2(sanitize_text(), 256).alias("digest")
    # Materialize the predictions here, since the caller's job would not limit the Arrow batch size.
    with limit_arrow_batch_size(spark):
        dropped_df = store(
            predictions_df.filter(is_dropped).select(digest), lasting=True
        )
    hashed_df = docs.select(digest, struct("*").alias("row"))
    return anti_join(hashed_df, dropped_df, "digest").select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop duplicate rows and exact or near-duplicate texts, keeping the lowest id per cluster."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate substrings of at least 100 bytes, keeping the first occurrence.

    Characters are never split, and ``n_chars`` is recomputed. No rows are dropped; null or fully
    removed texts become empty strings.
    """
    deduplicated_df = remove_duplicate_substrings(
        _wrap_input_columns(docs), whole_characters=True
    )
    row = col("row").withField("text", sanitize_text("kept"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", length(sanitize_text("kept")).cast("long"))
    return deduplicated_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and position in a 2048-token sequence."""
    pieces_df = tokenize_and_split(
        docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0
    )
    return pack_pieces(pieces_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_class),
    ("suffix_array_dedup", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    An empty input table passes through every stage and produces an empty result.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), lasting=True)
    return docs


def _wrap_input_columns(docs: DataFrame) -> DataFrame:
    """Nest the input columns in a struct to avoid name collisions with operator columns."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
