"""Capacity planning: storage usage by owner, space freed by a cutoff, and log growth forecasts."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    desc,
    greatest,
    lit,
    row_number,
)

from coldshelf.functions.columns import OWNER_COLUMN, column
from coldshelf.functions.sizes import total
from coldshelf.functions.times import month_start, timestamp_literal
from coldshelf.operators.inspection import (
    sizes_by_owner_group,
    size_aggregates,
    sizes_by_id,
)
from coldshelf.operators.ownership import rows_by_id
from coldshelf.plans.book import Ownership
from coldshelf.relational import add_running_totals, union_all
from coldshelf.sources.database import Database

MONTHS = 12


def find_largest_owners(
    source: Database, rules: Mapping[str, Ownership], ids: DataFrame, limit: int
) -> DataFrame:
    """Return the top ``limit`` ids by ``bytes`` owned, with their ``position``; break ties by id.

    Each key of ``rules`` becomes a column with the number of rows owned under that rule.
    """
    rule_sizes = (
        rows_by_id(source, rule, ids, sizes_by_owner_group(source, rule)).select(
            OWNER_COLUMN, col("row_count").alias(name), "bytes"
        )
        for name, rule in rules.items()
    )
    sums = [total(name).alias(name) for name in [*rules, "bytes"]]
    order_by = [desc("bytes"), asc(OWNER_COLUMN)]
    top_owners = (
        union_all([ids, *rule_sizes])
        .groupBy(OWNER_COLUMN)
        .agg(*sums)
        .orderBy(*order_by)
        .limit(limit)
    )
    position = row_number().over(Window.orderBy(*order_by)).alias("position")
    return top_owners.select(col(OWNER_COLUMN).alias("id"), position, *rules, "bytes")


def sizes_by_cutoff(
    source: Database, rules: Sequence[Ownership], index: DataFrame
) -> DataFrame:
    """Compute how much data a clean would delete with each creation ``month`` as the cutoff.

    ``index`` has one row per ``id`` with its ``created_at``. A shared row is attributed to its
    earliest owner. Returns ``id_count``, ``row_count``, ``bytes`` and ``running_bytes`` per month.
    """
    owner_months = index.select(
        col("id").alias(OWNER_COLUMN), month_start(col("created_at")).alias("month")
    ).dropna()
    dfs = [owner_months.select("month", lit(1).alias("id_count"))]
    for rule in rules:
        sizes = rows_by_id(
            source,
            rule,
            owner_months.select(OWNER_COLUMN),
            sizes_by_owner_group(source, rule),
        )
        dfs.append(
            sizes.join(owner_months, OWNER_COLUMN)
            .groupBy(*map(column, rule.deciding_columns), "row_count", "bytes")
            .agg(F.min("month").alias("month"))
            .select("month", "row_count", "bytes")
        )
    id_count = total("id_count").alias("id_count")
    monthly_totals = union_all(dfs).groupBy("month").agg(id_count, *size_aggregates())
    return monthly_totals.withColumn(
        "running_bytes", F.sum("bytes").over(Window.orderBy("month"))
    )


def plan_space_reclamation(
    source: Database,
    rule: Ownership,
    index: DataFrame,
    size: Column,
    fraction: Fraction,
) -> DataFrame:
    """Select the oldest ids whose rows make up ``fraction`` of the total ``size`` across all ids.

    ``index`` has one row per ``id`` with its ``created_at``; null timestamps sort last. Returns
    ``id``, ``position``, ``bytes`` and ``running_bytes``.
    """
    owners = index.select(col("id").alias(OWNER_COLUMN), "created_at")
    sizes = owners.join(
        sizes_by_id(source, rule, owners.select(OWNER_COLUMN), size), OWNER_COLUMN
    )
    order_by = [asc_nulls_last("created_at"), asc(OWNER_COLUMN)]
    ranked = add_running_totals(sizes, order_by, {"running_bytes": "bytes"})
    total_bytes = ranked.agg(F.sum("bytes")).scalar().cast("decimal(25,0)")
    preceding_bytes = (col("running_bytes") - col("bytes")).cast("decimal(25,0)")
    return ranked.filter(
        preceding_bytes * fraction.denominator < total_bytes * fraction.numerator
    ).select(col(OWNER_COLUMN).alias("id"), "position", "bytes", "running_bytes")


def forecast_growth(
    events: DataFrame,
    owners: DataFrame,
    join_key: str,
    event_time: Column,
    size: Column,
    year: int,
) -> DataFrame:
    """Fit a linear trend to each owner's monthly volumes in ``year`` and forecast the next month.

    ``owners`` maps the ``join_key`` column of ``events`` to its other columns. Since the twelve
    months are fixed, the least-squares fit needs only two integer sums, so events are aggregated
    before the join and empty months need no rows. Returns ``year_bytes``, ``monthly_growth`` and
    ``forecast_bytes``.
    """
    start, end = (timestamp_literal(datetime(y, 1, 1)) for y in (year, year + 1))
    # The month's offset from mid-year, doubled to keep it an integer.
    offset = 2 * F.month(event_time) - (MONTHS + 1)
    sum_squared_offsets = sum(
        (2 * month - MONTHS - 1) ** 2 for month in range(1, MONTHS + 1)
    )
    size = size.cast("long")
    owner_totals = (
        events.filter((event_time >= start) & (event_time < end))
        .groupBy(join_key)
        .agg(total(size).alias("year_bytes"), total(size * offset).alias("moment"))
        .join(owners, join_key)
        .groupBy(*(name for name in owners.columns if name != join_key))
        .agg(F.sum("year_bytes").alias("year_bytes"), F.sum("moment").alias("moment"))
    )
    slope = col("moment") * 2 / sum_squared_offsets
    forecast = col("year_bytes") / MONTHS + slope * ((MONTHS + 1) / 2)
    return owner_totals.withColumns(
        {"monthly_growth": slope, "forecast_bytes": greatest(forecast, lit(0.0))}
    ).drop("moment")
