"""Score documents by their cross-entropy difference under two language models.

One model is trained on a target corpus and the other on a background corpus. Both are interpolated
Kneser-Ney bigram models with the same discount and a shared vocabulary built from both corpora, so
their per-token losses are directly comparable. A lower score means that a document is more similar
to the target and less similar to the background (Moore and Lewis, "Intelligent Selection of
Language Model Training Data", 2010).

The word and bigram tables grow with the corpus and stay distributed. Only a bounded number of their
most frequent rows are broadcast; the remaining words and bigrams are looked up with joins. Words
get sequential IDs rather than hashes, so collisions cannot merge their counts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextvars import copy_context
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    greatest,
    isnull,
    length,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    posexplode,
    rint,
    shiftleft,
    when,
)

from coldshelf.errors import OptionError
from coldshelf.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    lengths_to_offsets,
    run_bounds,
    splitmix64,
    split_batches,
    split_batches_by_group,
)
from coldshelf.llm.frames import (
    share,
    repartition_if_small,
    store,
    store_measured,
    select_texts,
    sanitize_text,
)
from coldshelf.relational import skew_aware_join, add_running_totals, union_all
from coldshelf.session import session_settings
from coldshelf.workspace import temporary_results

MODEL_NAMES = ("target", "background")
MAX_BROADCAST_WORDS = 500_000
# Longer words always go through a join, so the word limit also bounds the broadcast size.
MAX_BROADCAST_WORD_BYTES = 64

_UNKNOWN, _BOUNDARY, _FIRST_WORD = range(3)
_ID_TYPE = np.dtype("<u4")
_ID_BITS = 8 * _ID_TYPE.itemsize
_SCORING_ID_BYTES = 1 << 20
_TOKENS_PER_SHARD = 500_000
_SHARDS_PER_TASK = 8
_FIT_SPARK_CONF = {
    # The default codec compresses token IDs and bigrams poorly.
    "spark.sql.parquet.compression.codec": "zstd",
    # Packed rows are wide, so a row limit alone does not keep batches small.
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
}
_COUNT_BATCH_BYTES = 16 << 20
# Losses are rounded to multiples of this value so that sums are exact and order-independent.
_LOSS_RESOLUTION = 2.0**-24
_SPACE, _MARK, _LETTER = range(3)
_BYTE_CLASSES = np.array(
    [
        (
            _SPACE
            if byte <= 0x20
            else _LETTER if byte >= 0x80 or chr(byte).isalnum() else _MARK
        )
        for byte in range(256)
    ],
    np.uint8,
)


@dataclass(frozen=True)
class MatchedModels:
    """Target and background models over a shared vocabulary of ``size`` token IDs.

    ``words`` holds each ``word``, its ``id`` and its loss per model: the cost of ending one unseen
    bigram and starting the next. The unknown and boundary tokens have a null ``word``. ``bigrams``
    holds each ``bigram``, its ``count`` and its loss reduction per model.
    """

    words: DataFrame
    size: int
    bigrams: DataFrame


def fit_matched_models(
    target_df: DataFrame,
    background_df: DataFrame,
    *,
    min_count: int = 2,
    discount: float = 1.0,
    broadcast_words: int = MAX_BROADCAST_WORDS,
) -> MatchedModels:
    """Fit both bigram models on the full ``text`` of every row, including duplicate rows.

    Tokens are lowercased words and runs of ASCII punctuation. The vocabulary contains every token
    that occurs at least ``min_count`` times in either corpus, with no limit on vocabulary size or
    token length. All other tokens map to a single unknown token in both models. An empty corpus
    produces a uniform model. ``broadcast_words`` does not affect the result.

    With the default ``discount`` of 1, singleton bigrams are fully discounted, so training
    documents can be scored without benefiting from their own counts.
    """
    if not 0 < discount <= 1:
        raise OptionError("the discount must be above 0 and at most 1")
    spark = target_df.sparkSession
    target_df, background_df = (
        df.select(sanitize_text().alias("text")) for df in (target_df, background_df)
    )
    with temporary_results(spark), session_settings(spark, _FIT_SPARK_CONF):
        corpora = store(target_df), background_df
        words, size = _vocabulary(corpora, min_count)
        counts_df, distinct_counts = store_measured(
            _bigram_counts(
                corpora, words, _collect_top_words(words, broadcast_words), size
            ),
            **{model: count_if(col(model) > 0) for model in MODEL_NAMES},
        )
        marginals_df = store(
            _compute_marginals(words, counts_df, size, distinct_counts, discount)
        )
        bigrams = store(_savings(counts_df, marginals_df, size, discount), lasting=True)
        words = store(marginals_df.select("id", "word", *MODEL_NAMES), lasting=True)
        return MatchedModels(words, size, bigrams)


def score_documents(
    docs_df: DataFrame,
    models: MatchedModels,
    *,
    broadcast_words: int = MAX_BROADCAST_WORDS,
    broadcast_bigrams: int = 1_000_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score`` per row.

    Losses are in nats per token over the full text, including an end-of-text token, and ``score``
    is the target loss minus the background loss. Null or empty text has only the end-of-text token.
    Rows are scored independently, even with null or duplicate IDs, and identical texts get
    identical scores. Other columns are ignored, and empty input produces empty output.
    ``broadcast_words`` and ``broadcast_bigrams`` do not affect the result.
    """
    spark = docs_df.sparkSession
    bigrams = models.bigrams
    top_words = _collect_top_words(models.words, broadcast_words)
    is_frequent = col("count") >= _min_count_threshold(bigrams, broadcast_bigrams)
    top_bigrams = bigrams.where(is_frequent).drop("count").toArrow()
    scorer = share(spark, _Scorer(top_words, top_bigrams, models.size))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(scorer.value.score, split_batches(batches, "ids", _SCORING_ID_BYTES))

    schema = (
        "doc_id long, n_tokens long, target double, background double, rare array<long>"
    )
    tail_losses = (F.sum(model).alias(model) for model in MODEL_NAMES)
    with temporary_results(spark):
        encoded_df = _with_token_ids(
            select_texts(docs_df), models.words, top_words, *tail_losses
        )
        scored_df = encoded_df.mapInArrow(score_batches, schema)
        scored_df = store(
            scored_df.withColumn("row", monotonically_increasing_id()), lasting=True
        )
    rare_bigrams_df = scored_df.select("row", explode("rare").alias("bigram"))
    loss_reductions_df = (
        skew_aware_join(
            rare_bigrams_df,
            bigrams.where(~is_frequent).hint("shuffle_hash"),
            ["bigram"],
        )
        .groupBy("row")
        .agg(*(F.sum(model).alias(f"{model}_saved") for model in MODEL_NAMES))
    )
    target_loss, background_loss = (
        (col(model) - coalesce(f"{model}_saved", lit(0))) / col("n_tokens")
        for model in MODEL_NAMES
    )
    return scored_df.join(loss_reductions_df, "row", "left").select(
        "doc_id",
        "n_tokens",
        target_loss.alias("target_loss"),
        background_loss.alias("background_loss"),
        (target_loss - background_loss).alias("score"),
    )


class _Scorer:
    """Sums word losses, subtracts broadcast bigram loss reductions and lists unmatched bigrams."""

    def __init__(self, top_words: pa.Table, top_bigrams: pa.Table, size: int):
        self._size = size
        self._losses = [
            np.append(top_words[model].to_numpy(), 0) for model in MODEL_NAMES
        ]
        self._bigrams = top_bigrams["bigram"].to_numpy()
        self._savings = [
            np.append(top_bigrams[model].to_numpy(), 0) for model in MODEL_NAMES
        ]

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self._bigrams)

    def score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        bigrams, offsets = _bigrams(batch, self._size)
        word_ids = bigrams % self._size
        bigram_indices = self._index.get_indexer(bigrams)
        columns = {"doc_id": batch["doc_id"], "n_tokens": np.diff(offsets)}
        for i, model in enumerate(MODEL_NAMES):
            losses = self._losses[i].take(word_ids, mode="clip") - self._savings[
                i
            ].take(bigram_indices)
            tail_losses = batch[model].fill_null(0).to_numpy()
            columns[model] = np.add.reduceat(losses, offsets[:-1]) + tail_losses
        rare_indices = np.flatnonzero(bigram_indices < 0)
        rare_offsets = np.searchsorted(rare_indices, offsets).astype(np.int32)
        columns["rare"] = pa.ListArray.from_arrays(rare_offsets, bigrams[rare_indices])
        return pa.record_batch(columns)


def _tokens(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize texts and return a flat token array with per-text offsets."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    byte_classes = _BYTE_CLASSES.take(data)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    token_runs = np.flatnonzero(byte_classes.take(bounds[:-1]) != _SPACE)
    tokens = to_binary_array(
        data.compress(byte_classes != _SPACE),
        lengths_to_offsets(np.diff(bounds).take(token_runs)),
    )
    return tokens, np.searchsorted(bounds.take(token_runs), offsets)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text", _COUNT_BATCH_BYTES):
        token_arrays = [
            _tokens(sub_batch["text"])[0]
            for sub_batch in split_batches([batch], "text")
        ]
        words, counts = pa.chunked_array(token_arrays).value_counts().flatten()
        yield pa.record_batch({"word": words.cast(pa.binary()), "count": counts})


def _vocabulary(corpora: Sequence[DataFrame], min_count: int) -> tuple[DataFrame, int]:
    """Return the vocabulary and its size, with IDs assigned in order of broadcast priority."""
    partial_counts_df = union_all(
        repartition_if_small(texts_df)
        .mapInArrow(_count_words, "word binary, count long")
        .toDF("word", model)
        for model, texts_df in zip(MODEL_NAMES, corpora, strict=True)
    )
    counts_df = (
        partial_counts_df.fillna(0)
        .groupBy("word")
        .sum(*MODEL_NAMES)
        .toDF("word", *MODEL_NAMES)
    )
    words, metrics = store_measured(
        counts_df.where(greatest(*MODEL_NAMES) >= min_count)
    )
    size = _FIRST_WORD + metrics["count"]
    if size**2 > np.iinfo(np.int64).max:
        raise OptionError(f"the bigrams of {size} words cannot be numbered in 64 bits")
    total_count = col("target") + col("background")
    sort_keys = [
        length("word") > MAX_BROADCAST_WORD_BYTES,
        total_count.desc(),
        col("word"),
    ]
    word_id = col("position") + (_FIRST_WORD - 1)
    indexed_df = add_running_totals(words, sort_keys).select(
        word_id.alias("id"), "word"
    )
    special_tokens_df = words.sparkSession.range(0, _FIRST_WORD, numPartitions=1)
    return store(union_all([indexed_df, special_tokens_df])), size


def _collect_top_words(words: DataFrame, max_words: int) -> pa.Table:
    """Collect the special tokens and first ``max_words`` words in ID order, excluding long ones."""
    is_short = isnull("word") | (length("word") <= MAX_BROADCAST_WORD_BYTES)
    return (
        words.where((col("id") < _FIRST_WORD + max_words) & is_short)
        .toArrow()
        .sort_by("id")
    )


def _with_token_ids(
    texts_df: DataFrame, words: DataFrame, top_words: pa.Table, *tail_aggs: Column
) -> DataFrame:
    """Replace ``text`` with token ``ids``, using placeholders for tokens not in ``top_words``.

    ``found`` lists the placeholders resolved by joining to the rest of ``words``. Each entry packs
    the placeholder index into the high bits and the word ID into the low bits. ``tail_aggs`` are
    computed per row over the joined words. Unresolved placeholders are out-of-vocabulary tokens.
    """
    broadcast_vocab = (
        top_words["word"][_FIRST_WORD:].combine_chunks().cast(pa.large_binary())
    )
    encode = partial(
        _encode_top_words, words=share(texts_df.sparkSession, broadcast_vocab)
    )
    column_defs = [" ".join(column) for column in texts_df.drop("text").dtypes]
    encoded_df = repartition_if_small(texts_df).mapInArrow(
        encode, ", ".join([*column_defs, "ids binary, gaps array<binary>"])
    )
    encoded_df = store(encoded_df.withColumn("row", monotonically_increasing_id()))
    unmatched_df = encoded_df.select("row", posexplode("gaps").alias("gap", "word"))
    tail_words_df = words.where(col("id") >= len(top_words)).hint("shuffle_hash")
    packed_match = shiftleft(col("gap").cast("long"), _ID_BITS) + col("id")
    resolved_df = (
        skew_aware_join(unmatched_df, tail_words_df, ["word"])
        .groupBy("row")
        .agg(collect_list(packed_match).alias("found"), *tail_aggs)
    )
    return encoded_df.drop("gaps").join(resolved_df, "row", "left").drop("row")


def _materialize_token_ids(
    texts_df: DataFrame, words: DataFrame, top_words: pa.Table
) -> tuple[DataFrame, int]:
    """Materialize the output of `_with_token_ids` and return it with its token count.

    The result belongs to the caller's temporary scope. Intermediate files are deleted immediately.
    """
    caller_context = copy_context()
    token_count = F.sum(length("ids") / _ID_TYPE.itemsize)
    with temporary_results(texts_df.sparkSession):
        encoded_df, metrics = caller_context.run(
            store_measured,
            _with_token_ids(texts_df, words, top_words),
            tokens=token_count,
        )
    return encoded_df, int(metrics["tokens"] or 0)


def _encode_top_words(
    batches: Iterator[pa.RecordBatch], words: Broadcast[pa.Array]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "text"):
        tokens, offsets = _tokens(batch["text"])
        # Each lookup builds a hash table, so build it on the smaller side: the batch's own words.
        encoded_tokens = tokens.dictionary_encode()
        matches = pc.index_in(words.value, encoded_tokens.dictionary)
        ids = np.full(len(encoded_tokens.dictionary), _UNKNOWN, _ID_TYPE)
        ids[matches.drop_null().to_numpy()] = _FIRST_WORD + np.flatnonzero(
            matches.is_valid()
        )
        ids = ids.take(encoded_tokens.indices)
        unmatched_indices = np.flatnonzero(ids == _UNKNOWN)
        unmatched_offsets = np.searchsorted(unmatched_indices, offsets).astype(np.int32)
        unmatched_tokens = pa.ListArray.from_arrays(
            unmatched_offsets, tokens.take(unmatched_indices).cast(pa.binary())
        )
        packed_ids = to_binary_array(ids, offsets).cast(pa.binary())
        yield batch.drop_columns("text").append_column("ids", packed_ids).append_column(
            "gaps", unmatched_tokens
        )


def _bigrams(batch: pa.RecordBatch, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of bigram IDs and per-row offsets for a `_with_token_ids` batch."""
    data, offsets = flatten_bytes(batch["ids"])
    ids = data.view(_ID_TYPE).astype(np.int64)
    offsets = offsets // _ID_TYPE.itemsize
    unmatched_indices = np.flatnonzero(ids == _UNKNOWN)
    placeholder_indices, word_ids = np.divmod(
        batch["found"].flatten().to_numpy(), 1 << _ID_BITS
    )
    lengths = pc.list_value_length(batch["found"]).fill_null(0).to_numpy()
    ids[
        unmatched_indices[
            np.searchsorted(unmatched_indices, offsets[:-1]).repeat(lengths)
            + placeholder_indices
        ]
    ] = word_ids
    ids = np.insert(ids, offsets, _BOUNDARY)
    return ids[:-1] * size + ids[1:], offsets + np.arange(len(offsets))


def _bigram_counts(
    corpora: Sequence[DataFrame], words: DataFrame, top_words: pa.Table, size: int
) -> DataFrame:
    """Count the occurrences of each ``bigram`` in each corpus.

    Most bigrams are rare, so map-side aggregation saves little. They are shuffled as packed arrays
    instead of individual rows, and the number of shards scales with the corpus size.
    """
    encoded_dfs, token_counts = zip(
        *(_materialize_token_ids(texts_df, words, top_words) for texts_df in corpora),
        strict=True,
    )
    parallelism = words.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        parallelism, sum(token_counts) // (_TOKENS_PER_SHARD * _SHARDS_PER_TASK) + 1
    )
    count_bigrams = partial(
        _count_bigrams, size=size, shards=num_partitions * _SHARDS_PER_TASK
    )
    schema = "shard long, bigrams binary, counts binary"
    partial_counts_df = union_all(
        df.mapInArrow(count_bigrams, schema).withColumn("model", lit(i))
        for i, df in enumerate(encoded_dfs)
    )
    partitioned_df = partial_counts_df.repartition(
        num_partitions, "shard"
    ).sortWithinPartitions("shard")
    return partitioned_df.mapInArrow(
        _sum_shards, "bigram long, target long, background long"
    )


def _count_bigrams(
    batches: Iterator[pa.RecordBatch], size: int, shards: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        bigrams = np.sort(_bigrams(batch, size)[0])
        bounds = run_bounds(bigrams)
        bigrams = bigrams[bounds[:-1]]
        counts = np.diff(bounds).astype(_ID_TYPE)
        shard_ids = (splitmix64(bigrams) % np.uint64(shards)).astype(
            np.min_scalar_type(shards)
        )
        order = shard_ids.argsort(kind="stable")
        bounds = run_bounds(shard_ids[order])
        yield pa.record_batch(
            {
                "shard": shard_ids[order[bounds[:-1]]].astype(np.int64),
                "bigrams": to_binary_array(bigrams[order], bounds).cast(pa.binary()),
                "counts": to_binary_array(counts[order], bounds).cast(pa.binary()),
            }
        )


def _sum_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_group(batches, "shard", "bigrams"):
        bigrams = flatten_bytes(batch["bigrams"])[0].view(np.int64)
        counts, offsets = flatten_bytes(batch["counts"])
        model_ids = (
            batch["model"].to_numpy().repeat(np.diff(offsets) // _ID_TYPE.itemsize)
        )
        order = bigrams.argsort()
        bigrams, counts, model_ids = (
            bigrams[order],
            counts.view(_ID_TYPE)[order],
            model_ids[order],
        )
        starts = run_bounds(bigrams)[:-1]
        totals = {
            model: np.add.reduceat(counts * (model_ids == i), starts, dtype=np.int64)
            for i, model in enumerate(MODEL_NAMES)
        }
        yield pa.record_batch({"bigram": bigrams[starts]} | totals)


def _min_count_threshold(df: DataFrame, max_rows: int) -> int:
    """Return the lowest inclusive ``count`` threshold that selects at most ``max_rows`` rows.

    Counts that sum to n have fewer than sqrt(2 n) distinct values, so the histogram is small.
    """
    histogram = df.groupBy("count").agg(F.count(lit(1))).collect()
    for count, num_rows in sorted(histogram, reverse=True):
        max_rows -= num_rows
        if max_rows < 0:
            return count + 1
    return 0


def _with_bigram_word_ids(counts_df: DataFrame, size: int) -> DataFrame:
    word_id_columns = {
        "first": expr(f"bigram div {size}"),
        "second": col("bigram") % size,
    }
    return counts_df.withColumns(word_id_columns)


def _compute_marginals(
    words: DataFrame,
    counts_df: DataFrame,
    size: int,
    distinct_counts: dict[str, int],
    discount: float,
) -> DataFrame:
    """Compute the backoff mass, continuation probability and loss for each word and model.

    ``distinct_counts`` holds the number of distinct bigrams in each model.
    """
    counts_df = _with_bigram_word_ids(counts_df, size)

    def count_distinct_bigrams(suffix: str) -> list[Column]:
        return [
            count_if(col(model) > 0).alias(f"{model}_{suffix}") for model in MODEL_NAMES
        ]

    totals = [F.sum(model).alias(f"{model}_total") for model in MODEL_NAMES]
    follower_counts_df = counts_df.groupBy(col("first").alias("id")).agg(
        *totals, *count_distinct_bigrams("followers")
    )
    context_counts_df = counts_df.groupBy(col("second").alias("id")).agg(
        *count_distinct_bigrams("contexts")
    )
    columns = []
    for model in MODEL_NAMES:
        total = col(f"{model}_total")
        backoff_mass = when(total > 0, discount * col(f"{model}_followers")).otherwise(
            1.0
        )
        continuation_prob = (col(f"{model}_contexts") + 1) / (
            distinct_counts[model] + size
        )
        loss = _round_loss(log(greatest(total, lit(1)) / backoff_mass)) + _round_loss(
            -log(continuation_prob)
        )
        columns += [
            backoff_mass.alias(f"{model}_held"),
            continuation_prob.alias(f"{model}_chance"),
            loss.alias(model),
        ]
    joined_df = words.join(follower_counts_df, "id", "left").join(
        context_counts_df, "id", "left"
    )
    return joined_df.fillna(0).select("id", "word", *columns)


def _savings(
    counts_df: DataFrame, marginals_df: DataFrame, size: int, discount: float
) -> DataFrame:
    bigrams = _with_bigram_word_ids(
        counts_df.where(greatest(*MODEL_NAMES) > discount), size
    )
    for join_key, suffix in (("first", "held"), ("second", "chance")):
        lookup_df = marginals_df.select(
            col("id").alias(join_key), *(f"{model}_{suffix}" for model in MODEL_NAMES)
        )
        bigrams = skew_aware_join(bigrams, lookup_df.hint("shuffle_hash"), [join_key])

    def compute_loss_reduction(model: str) -> Column:
        discounted_count = greatest(col(model) - discount, lit(0))
        gain = discounted_count / col(f"{model}_held") / col(f"{model}_chance")
        return _round_loss(log1p(gain)).alias(model)

    total_count = col("target") + col("background")
    return bigrams.select(
        "bigram", total_count.alias("count"), *map(compute_loss_reduction, MODEL_NAMES)
    )


def _round_loss(loss: Column) -> Column:
    return rint(loss / _LOSS_RESOLUTION) * _LOSS_RESOLUTION
