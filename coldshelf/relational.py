"""Skew-resistant joins, rankings and running totals."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    count,
    equal_null,
    explode,
    first,
    isnotnull,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from coldshelf.functions.columns import (
    column,
    to_comparable,
    quote_name,
    row_digest,
    row_struct,
)
from coldshelf.workspace import materialize, materialize_keys_if_large

_RANK = "shelf_rank"
_RANGE = "shelf_range"
_BATCH_SIZE = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def clear_partitioning(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hide the partitioning on ``keys`` from the optimizer without changing the data.

    Adaptive execution splits a skewed join partition only if both sides come directly from a
    shuffle and nothing downstream relies on the join's partitioning. Next to an aggregate, a window
    or another join on the same keys, one task would process all rows of a hot key. Wrapping the
    keys in a no-op function prevents that, and costs nothing if the join ends up as a broadcast.
    """
    return df.withColumns({key: least(column(key), column(key)) for key in keys})


def skew_aware_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on potentially skewed keys, preserving column order. See `clear_partitioning`."""
    joined_df = left_df.join(right_df, list(keys), how)
    column_order = dict.fromkeys([*left_df.columns, *joined_df.columns])
    return clear_partitioning(joined_df.select(*map(quote_name, column_order)), keys)


def aggregate_by_keys(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Aggregate by ``keys`` for use as the lookup side of a join on the same keys."""
    return clear_partitioning(df.groupBy(*map(quote_name, keys)).agg(*aggregates), keys)


def distinct_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct values of ``keys`` for use as the lookup side of a join on them."""
    return clear_partitioning(df.select(*map(quote_name, keys)).distinct(), keys)


def semi_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, measure: bool = False
) -> DataFrame:
    """Keep the rows whose keys occur in ``lookup_df``. Either side may be skewed.

    Set ``measure`` to apply `materialize_keys_if_large` when rows are wide and keys may be few.
    """
    lookup_df = distinct_keys(lookup_df, *keys)
    return skew_aware_join(
        df,
        materialize_keys_if_large(lookup_df) if measure else lookup_df,
        keys,
        "left_semi",
    )


def anti_join(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Keep the rows whose keys do not occur in ``lookup_df``. Either side may be skewed."""
    return skew_aware_join(df, distinct_keys(lookup_df, *keys), keys, "left_anti")


def flag_matching_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether the row's keys occur in ``lookup_df``."""
    flags_df = distinct_keys(lookup_df, *keys).withColumn(flag_column, lit(True))
    return skew_aware_join(df, flags_df, keys, "left").withColumn(
        flag_column, isnotnull(flag_column)
    )


def count_per_key(
    keys_df: DataFrame, on: Sequence[str], **named_dfs: DataFrame
) -> DataFrame:
    """Add a column per keyword argument with that DataFrame's matching row count, 0 if none."""
    tagged_df = union_all(
        df.select(*on, lit(1).alias(name)) for name, df in named_dfs.items()
    )
    counts_df = aggregate_by_keys(
        tagged_df, on, *(count(name).alias(name) for name in named_dfs)
    )
    return keys_df.join(counts_df, list(on), "left").fillna(0, list(named_dfs))


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], *order_by: Column | str
) -> DataFrame:
    """Return the first row for each key in the given order.

    Spark applies the rank limit before the shuffle too, so a hot key sends one row per map task.
    """
    rank = row_number().over(Window.partitionBy(*map(column, keys)).orderBy(*order_by))
    return df.withColumn(_RANK, rank).filter(col(_RANK) == 1).drop(_RANK)


def deduplicate_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one arbitrary row per key. Outperforms ``dropDuplicates`` on wide rows."""
    return get_first_per_key(df, keys, *map(column, keys))


def except_all(df: DataFrame, other_df: DataFrame) -> DataFrame:
    """Return the multiset difference of ``df`` minus ``other_df``, for any column types."""
    digest = row_digest(df.columns).alias("digest")
    signed_dfs = [
        df.select(digest, row_struct(df.columns).alias("row"), lit(1).alias("sign")),
        other_df.select(digest, lit(-1).alias("sign")),
    ]
    aggregates = first("row", ignorenulls=True).alias("row"), F.sum("sign").alias(
        "copies"
    )
    # Replicate rows in batches to bound the array size for heavily duplicated rows.
    batch_size = least(col("copies") - col("made"), lit(_BATCH_SIZE)).cast("int")
    return (
        union_all(signed_dfs)
        .groupBy("digest")
        .agg(*aggregates)
        .filter(col("copies") > 0)
        .withColumn(
            "made", explode(sequence(lit(0), col("copies") - 1, lit(_BATCH_SIZE)))
        )
        .withColumn("copy", explode(array_repeat(lit(0), batch_size)))
        .select("row.*")
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sum_columns: Mapping[str, str] | None = None,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add each row's 1-based ``position`` in a total order, globally or ``within`` non-null groups.

    ``sum_columns`` maps additional running total columns to their source columns. Rows are
    range-partitioned, so a large group spans many tasks and only one subtotal per partition and
    group is carried forward. Range boundaries come from sampling, so the partitioned data is
    materialized before it is read twice.
    """
    amounts = {"position": lit(1)} | {
        name: col(source) for name, source in (sum_columns or {}).items()
    }
    partition_keys = [*within, _RANGE]
    partitioned_df = materialize(
        df.repartitionByRange(*within, *order_by).withColumn(
            _RANGE, spark_partition_id()
        )
    )
    start = Window.unboundedPreceding
    offset_window = Window.partitionBy(*within).orderBy(_RANGE).rowsBetween(start, -1)
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(start, Window.currentRow)
    )
    offsets_df = (
        partitioned_df.groupBy(*partition_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns({name: F.sum(name).over(offset_window) for name in amounts})
        .filter(col("position").isNotNull())
    )
    totals = {
        name: coalesce(name, lit(0)) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    return (
        partitioned_df.join(offsets_df, partition_keys, "left")
        .withColumns(totals)
        .drop(_RANGE)
    )


def compare_by_key(
    old_df: DataFrame, new_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compare two versions of a table with a full outer join on ``keys``.

    Returns the keys, the structs ``old`` and ``new`` with the other columns (null where that side
    lacks the key), and ``is_same``, a null-safe comparison that includes nested fields.
    """
    value_columns = [name for name in old_df.columns if name not in keys] or list(keys)

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*map(column, keys), row_struct(value_columns).alias(name))

    joined_df = pack_values(old_df, "old").join(
        pack_values(new_df, "new"), list(keys), "full"
    )
    comparable_structs = (
        to_comparable(col(name), joined_df.schema[name].dataType)
        for name in ("old", "new")
    )
    return joined_df.withColumn("is_same", equal_null(*comparable_structs))


def classify_upsert_actions(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the upsert action for each key: 'inserted', 'updated', 'unchanged' or 'kept'."""
    action = (
        when(col("old").isNull(), "inserted")
        .when(col("new").isNull(), "kept")
        .when(col("is_same"), "unchanged")
        .otherwise("updated")
    )
    return compare_by_key(target_df, updates_df, keys).select(
        *map(column, keys), action.alias("action")
    )
