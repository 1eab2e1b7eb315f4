"""Find the rows owned by a set of ids, using one join per table for any number of ids.

``ids`` is always a DataFrame of distinct ids in `OWNER_COLUMN`. No join hints are used: Spark
broadcasts the ids if their measured size allows, and otherwise shuffles and splits skewed partitions.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_distinct, col, explode, isnotnull

from coldshelf.errors import BookError
from coldshelf.functions.columns import OWNER_COLUMN, column, quote_name
from coldshelf.plans.book import Link, Ownership, Rule, SqlRows, Step
from coldshelf.plans.templates import Fragment, run_template
from coldshelf.relational import skew_aware_join, distinct_keys, union_all
from coldshelf.sources.database import (
    MATCH_VALUE_COLUMN,
    TABLE_NAME_COLUMN,
    Database,
    ColumnMatch,
)

_OTHER_OWNER = "shelf_other_id"
_IN_ID_LIST = r"(?i)(\bNOT\s+)?\bIN\s*\(\s*\{\{\s*ID_LIST\s*\}\}\s*\)"


def select_distinct_ids(rows: DataFrame, id_column: str = "id") -> DataFrame:
    """Return a column's distinct non-null values as string ids."""
    return distinct_keys(
        rows.select(column(id_column).cast("string").alias(OWNER_COLUMN)).dropna(),
        OWNER_COLUMN,
    )


def read_candidate_rows(
    source: Database, rule: Ownership, predicates: Sequence[ColumnMatch] = ()
) -> DataFrame:
    """Read a rule's candidate rows. Rows that match none of the ``predicates`` may be pruned."""
    rows = (
        source.read_near(rule.table, predicates)
        if predicates
        else source.read(rule.table)
    )
    return rows.filter(rule.where) if rule.where else rows


def rows_together(
    source: Database, rule: Rule, ids: DataFrame, rows: DataFrame | None = None
) -> DataFrame:
    """Return the rows owned by any of the ids, without adding or removing duplicates.

    If given, ``rows`` replaces the rule's table, for example with a pre-aggregated version.
    """
    if isinstance(rule, SqlRows):
        return run_template(source, rule.sql, ID_LIST=ids)
    predicates = matches(source, rule, ids, measure=rows is None)
    rows = read_candidate_rows(source, rule, predicates) if rows is None else rows
    parts = []
    for i, match in enumerate(predicates):
        part = match.join(rows, "left_semi")
        for previous in predicates[:i]:
            part = previous.join(part, "left_anti")
        parts.append(part)
    return union_all(parts)


def rows_by_id(
    source: Database, rule: Rule, ids: DataFrame, rows: DataFrame | None = None
) -> DataFrame:
    """Like `rows_together`, but return each row once per owning id, given in `OWNER_COLUMN`."""
    if isinstance(rule, SqlRows):
        return _run_sql_by_id(source, rule, ids)
    link_matches = [
        _build_link_match(source, link, rows_by_id(source, link.parent, ids))
        for link in rule.links
    ]
    if rows is None:
        link_matches = [match.measured() for match in link_matches]
        rows = read_candidate_rows(
            source, rule, _build_owner_matches(rule, ids) + link_matches
        )
    owners = [column(name).cast("string") for name in rule.owners]
    parts = []
    if owners:
        exploded = rows.select(_explode_owners(owners).alias(OWNER_COLUMN), "*")
        parts.append(skew_aware_join(exploded, ids, [OWNER_COLUMN], "left_semi"))
    for i, match in enumerate(link_matches):
        part = match.join(rows, "inner").select(
            OWNER_COLUMN, *map(quote_name, rows.columns)
        )
        for owner in owners:
            part = part.filter(~owner.eqNullSafe(col(OWNER_COLUMN)))
        for previous in link_matches[:i]:
            exclusion = ColumnMatch(
                previous.column,
                previous.values.withColumnRenamed(OWNER_COLUMN, _OTHER_OWNER),
            )
            part = exclusion.join(
                part, "left_anti", col(OWNER_COLUMN) == col(_OTHER_OWNER)
            )
        parts.append(part)
    return union_all(parts)


def matches(
    source: Database, rule: Ownership, ids: DataFrame, *, measure: bool = False
) -> list[ColumnMatch]:
    """Build predicates for the owner columns, then the links. An owned row matches at least one."""
    link_matches = (
        _build_link_match(source, x, rows_together(source, x.parent, ids))
        for x in rule.links
    )
    return _build_owner_matches(rule, ids) + [
        match.measured() if measure else match for match in link_matches
    ]


def tables_by_id(source: Database, step: Step, ids: DataFrame) -> DataFrame:
    """Return a table step's distinct (`OWNER_COLUMN`, ``table_name``) pairs.

    The tables are not guaranteed to exist.
    """
    owned_rows = rows_by_id(source, step.rows, ids)
    table_name = column(step.names_column or owned_rows.columns[1]).cast("string")
    return (
        owned_rows.select(OWNER_COLUMN, table_name.alias(TABLE_NAME_COLUMN))
        .dropna()
        .distinct()
    )


def _explode_owners(owners: list[Column]) -> Column:
    if len(owners) == 1:
        return owners[0]
    return explode(array_distinct(array(*owners)))


def _build_owner_matches(rule: Ownership, ids: DataFrame) -> list[ColumnMatch]:
    # Spark adds this filter for semi joins only; applying it to all joins enables exchange reuse.
    join_keys = ids.withColumnRenamed(OWNER_COLUMN, MATCH_VALUE_COLUMN).filter(
        isnotnull(MATCH_VALUE_COLUMN)
    )
    return [ColumnMatch(name, join_keys) for name in rule.owners]


def _build_link_match(source: Database, link: Link, parents: DataFrame) -> ColumnMatch:
    """Build a match on the join keys of owned parent rows, per id if ``parents`` includes owners."""
    owner_columns = [OWNER_COLUMN] if OWNER_COLUMN in parents.columns else []
    join_keys = parents.select(
        *owner_columns, column(link.parent_column).alias(MATCH_VALUE_COLUMN)
    )
    if source.key(link.parent.table) != [link.parent_column]:
        join_keys = distinct_keys(join_keys, *join_keys.columns)
    return ColumnMatch(link.column, join_keys)


def _run_sql_by_id(source: Database, rule: SqlRows, ids: DataFrame) -> DataFrame:
    """Run custom SQL per id as a lateral subquery, provided Spark can plan it as an equi-join."""
    sql = re.sub(
        _IN_ID_LIST, lambda match: match[0] if match[1] else "= {{ID}}", rule.sql
    )
    lateral_sql = f"SELECT ids.{OWNER_COLUMN}, owned.* FROM ({{{{ALL_IDS}}}}) ids, LATERAL ({sql}\n) owned"
    correlated_id = Fragment(f"ids.{OWNER_COLUMN}")
    error_hint = f"state its owner columns or links in the manifest: {rule.sql}"
    try:
        rows = run_template(
            source, lateral_sql, ALL_IDS=ids, ID_LIST=correlated_id, ID=correlated_id
        )
    except AnalysisException as error:
        raise BookError(f"a template cannot be run id by id; {error_hint}") from error
    if re.search(
        "NestedLoopJoin|CartesianProduct", rows._jdf.queryExecution().simpleString()
    ):
        raise BookError(
            f"a template would compare every row with every id; {error_hint}"
        )
    return rows
