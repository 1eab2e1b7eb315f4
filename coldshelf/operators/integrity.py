"""Referential integrity checks: find rows that a clean would break or that no book can select."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from coldshelf.functions.columns import column
from coldshelf.operators.ownership import (
    read_candidate_rows,
    matches,
    rows_by_id,
    rows_together,
)
from coldshelf.plans.book import Ownership
from coldshelf.relational import flag_matching_keys, semi_join
from coldshelf.sources.database import Database, Deletion, surviving_rows


def find_shared_rows(
    source: Database, rule: Ownership, ids: DataFrame, other_ids: DataFrame
) -> DataFrame:
    """Return rows owned by both ``ids`` and ``other_ids``, with the other id as the owner."""
    return rows_by_id(source, rule, other_ids, rows_together(source, rule, ids))


def find_dangling_rows(
    source: Database, rule: Ownership, ids: DataFrame, pointer: str
) -> DataFrame:
    """Return rows left after a clean whose foreign key ``pointer`` references a deleted row."""
    [key] = source.required_key(rule.table)
    deleted_keys = rows_together(source, rule, ids).select(column(key).alias(pointer))
    referencing_rows = semi_join(source.read(rule.table), deleted_keys, pointer)
    return surviving_rows(
        referencing_rows, [Deletion(rule.table, matches(source, rule, ids), rule.where)]
    )


def find_unowned_rows(source: Database, rule: Ownership, ids: DataFrame) -> DataFrame:
    """Return rows not owned by any of the ids, with a ``reason``.

    The reason is 'no_parent' if all owner and parent references are null, 'parent_unreachable' if
    the parent row exists but is also unowned, and 'unknown_parent' otherwise.
    """
    owned_deletion = Deletion(rule.table, matches(source, rule, ids))
    rows = surviving_rows(read_candidate_rows(source, rule), [owned_deletion])
    columns = [column(name) for name in rows.columns]
    all_references_null = reduce(
        and_, (column(name).isNull() for name in rule.deciding_columns)
    )
    reason = when(all_references_null, "no_parent")
    for i, link in enumerate(rule.links):
        parent_keys = source.read(link.parent.table).select(column(link.parent_column))
        rows = flag_matching_keys(
            rows, parent_keys.toDF(link.column), [link.column], f"has_parent_{i}"
        )
        reason = reason.when(col(f"has_parent_{i}"), "parent_unreachable")
    return rows.select(*columns, reason.otherwise("unknown_parent").alias("reason"))
