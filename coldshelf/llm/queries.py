"""Table-level queries for the corpus operators, with outputs that are easy to compare.

Each function takes a SparkSession and the directory containing ``documents``, ``labels``, ``pages``
and ``embeddings``. Texts and token ids are reported as digests; the operators return them in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha2,
    size,
)

from coldshelf.llm.bpe import BpeCodec
from coldshelf.llm.cross_entropy import fit_matched_models, score_documents
from coldshelf.llm.frames import read_table, repartition_if_small
from coldshelf.llm.html_text import extract_main_text
from coldshelf.llm.language import fit_language_model, identify_languages
from coldshelf.llm.near_duplicates import find_similarity_classes
from coldshelf.llm.packing import tokenize_and_split, pack_pieces
from coldshelf.llm.repeats import remove_duplicate_substrings
from coldshelf.llm.token_files import write_token_files
from coldshelf.llm.tokens import token_count, resolve_tokenizer_path
from coldshelf.llm.top_k import quantize, top_k
from coldshelf.relational import semi_join
from coldshelf.workspace import new_temp_location

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_dot_product(q.vector, v.vector)::BIGINT AS score
    FROM (SELECT DISTINCT * FROM vectors WHERE vec_id % 50 = 0) q
    JOIN vectors v ON v.vec_id <> q.vec_id
)
SELECT query_id,
       (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank,
       vec_id, score
FROM scores
QUALIFY rank <= 5
"""


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, holding out 20% of the documents from training."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", crc32(col("doc_id").cast("string")) % 5 == 0)
    model = fit_language_model(docs.filter(~col("held_out")))
    predictions = identify_languages(docs.drop("lang"), model)
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return the position of each piece."""
    docs = read_table(spark, data_dir, "documents")
    pieces = tokenize_and_split(docs, resolve_tokenizer_path(WORD_TOKENIZER), end_id=0)
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate substrings of at least 100 bytes and return removal statistics per document."""
    docs = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return docs.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of the token ids and decoded text."""
    codec = BpeCodec(spark, resolve_tokenizer_path(BYTE_TOKENIZER))
    docs = repartition_if_small(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", codec.round_trip("text").alias("coded")).select(
        "doc_id",
        token_count("coded.ids").alias("n_tokens"),
        sha2("coded.ids", 256).alias("ids_sha256"),
        sha2("coded.text", 256).alias("decoded_sha256"),
    )


def compute_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's fit to the high-quality, non-toxic subset versus the full corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels")
    target_labels = labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1))
    target_docs = semi_join(docs, target_labels, "doc_id", measure=True)
    return score_documents(docs, fit_matched_models(target_docs, docs))


def extract_page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).withColumn("n_chars", length("text").cast("long"))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to token files in the shared workspace and read them back."""
    docs = read_table(spark, data_dir, "documents")
    output_dir = new_temp_location(spark, "token-files")
    files = write_token_files(
        docs, output_dir.uri, resolve_tokenizer_path(WORD_TOKENIZER), end_id=2
    )
    output_dir.remove_on_exit()
    return files.documents().select(
        "doc_id",
        "start",
        token_count("ids").alias("n_tokens"),
        crc32("ids").alias("ids_crc32"),
    )


def cluster_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and links at a Jaccard threshold of 0.8 on 5-word shingles."""
    return find_similarity_classes(read_table(spark, data_dir, "documents"))


def find_nearest_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, return the top 5 other embeddings by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select("vec_id", quantize("embedding", 256).alias("vector"))
    return top_k(vectors.filter(col("vec_id") % 50 == 0), vectors, k=5)
