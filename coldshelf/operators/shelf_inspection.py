"""Dry-run many stored books at once, each using its own index and size templates.

Thousands of books share only a few distinct templates and date ranges. These are deduplicated in
Spark and planned once each, and the resulting metrics are joined back to the books.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_prepend,
    bool_and,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    inline,
    isnotnull,
    isnull,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    struct,
    transform,
    when,
)

from coldshelf.errors import ColdshelfError
from coldshelf.functions.columns import OWNER_COLUMN, row_digest
from coldshelf.functions.sizes import total
from coldshelf.functions.sql_text import COMMENT, QUOTED_IDENTIFIER, TEXT_LITERAL
from coldshelf.operators.book_audit import get_valid_chapters
from coldshelf.operators.index import run_index
from coldshelf.operators.inspection import (
    parse_simple_size_rule,
    sizes_by_owner_group,
    inspect_step,
)
from coldshelf.operators.ownership import rows_by_id
from coldshelf.plans import manifest as m
from coldshelf.plans.book import Chapter, SqlRows, Step
from coldshelf.plans.selection import TimeLike, Selection
from coldshelf.plans.stored_book import normalize_template, rule_from_template
from coldshelf.relational import skew_aware_join, distinct_keys, union_all
from coldshelf.session import run_concurrently
from coldshelf.sources.database import Database
from coldshelf.workspace import materialize

_INDEX = "index"
_CHAPTER_KEY_COLUMNS = ["book", "chapter"]
_TEMPLATE_COLUMNS = ["sql", "name", "type", "is_by_id"]
# SQLSTATE classes for errors caused by the template itself: semantic, data and syntax errors.
_TEMPLATE_SQLSTATE_CLASSES = ("0A", "21", "22", "42")


def inspect_books(
    files_df: DataFrame, source: Database, db: str, now: TimeLike = None
) -> DataFrame:
    """Return ``id_count`` and ``bytes`` for each valid ``book`` and ``chapter`` on database ``db``.

    The metrics match `inspect_book`, with open-ended date ranges ending at ``now``. Both are null if
    any of the chapter's index, size or select templates is missing or cannot run on ``source``.
    """
    usages_df = materialize(_list_template_usages(files_df, db))
    is_query = col("sql").rlike(r"(?i)\A[\s(]*(?:SELECT|WITH|VALUES)\b")
    invalid_df = usages_df.filter(
        ~is_query | isnull("sql") | _reads_unknown_table(source.table_names())
    )
    valid_df = usages_df.join(invalid_df, _CHAPTER_KEY_COLUMNS, "left_anti")

    indexes_df = valid_df.filter(col("type") == _INDEX).select(
        "selection", "sql", "start", "end"
    )
    plans = {
        row.selection: partial(_select_index_ids, source, row, now)
        for row in indexes_df.distinct().collect()
    }
    empty_df = usages_df.select("selection", col("sql").alias(OWNER_COLUMN)).limit(0)
    ids_df, valid_selections = _run_plans(plans, empty_df)
    counts_df = ids_df.groupBy("selection").agg(count("*").alias("id_count"))

    steps_df = valid_df.filter(
        (col("type") != _INDEX) & col("selection").isin(valid_selections)
    )
    templates_df = steps_df.groupBy("template", *_TEMPLATE_COLUMNS).agg(
        collect_set("selection").alias("users")
    )
    plans = {
        row.template: partial(_measure_template_bytes, source, row, ids_df)
        for row in templates_df.collect()
    }
    empty_df = usages_df.select(
        "selection", lit(0).cast("long").alias("bytes"), "template"
    ).limit(0)
    sizes_df, valid_templates = _run_plans(plans, empty_df)

    succeeded = col("selection").isin(valid_selections) & (
        (col("type") == _INDEX) | col("template").isin(valid_templates)
    )
    metrics = {"id_count": coalesce(F.max("id_count"), lit(0)), "bytes": total("bytes")}
    return (
        usages_df.join(counts_df, "selection", "left")
        .join(sizes_df, ["selection", "template"], "left")
        .groupBy(_CHAPTER_KEY_COLUMNS)
        .agg(
            *(
                when(bool_and(succeeded), metric).alias(name)
                for name, metric in metrics.items()
            )
        )
    )


def _list_template_usages(files_df: DataFrame, db: str) -> DataFrame:
    """Return one row per chapter and template, with digests of the template and the id selection."""
    chapter_dir = concat(lit("chapters/"), "chapter")
    step_type = col("type")
    index = struct(lit("").alias("name"), lit(_INDEX).alias("type"))
    steps = transform(
        concat("steps", "hooks"), lambda step: step.dropFields("is_inline")
    )
    parent_dir = when(step_type == m.HOOK, "hook").otherwise(chapter_dir)
    file_name = when(step_type == m.TABLE, m.SELECT_FILE).otherwise(m.SIZE_FILE)
    index_path = when(
        step_type == _INDEX, concat_ws("/", chapter_dir, lit(m.INDEX_FILE))
    )
    sql = regexp_replace(
        "content", f"(?s)({TEXT_LITERAL}|{QUOTED_IDENTIFIER})|{COMMENT}", "$1"
    )
    usages_df = (
        get_valid_chapters(files_df)
        .filter(col("db") == db)
        .select("*", inline(array_prepend(array_distinct(steps), index)))
        .withColumn(
            "path", index_path.otherwise(concat_ws("/", parent_dir, "name", file_name))
        )
        .join(files_df, ["book", "path"], "left")
        .select(
            *_CHAPTER_KEY_COLUMNS,
            "start",
            when(isnotnull("start"), col("end")).alias("end"),
            sql.alias("sql"),
            when(sql.contains("CURRENT_DIR"), col("name")).otherwise("").alias("name"),
            "type",
            ((step_type == m.HOOK) & (col("api_version") == m.BY_ID)).alias("is_by_id"),
        )
    )
    selection_digest = F.max(
        when(step_type == _INDEX, F.hex(row_digest(["sql", "start", "end"])))
    )
    return usages_df.withColumns(
        {
            "selection": selection_digest.over(
                Window.partitionBy(_CHAPTER_KEY_COLUMNS)
            ),
            "template": F.hex(row_digest(_TEMPLATE_COLUMNS)),
        }
    )


def _reads_unknown_table(known_tables: Sequence[str]) -> Column:
    """Check whether a template is a simple SELECT from an unknown table, so planning can be skipped."""
    simple_select_pattern = (
        r"(?i)\A\s*SELECT\s+\w+(?:\(\w+\([\w.*]*\)\))?\s+FROM\s+(\w+)\s+\w"
    )
    first_table = lower(regexp_extract("sql", simple_select_pattern, 1))
    return ~first_table.isin("", *(table.lower() for table in known_tables))


def _select_index_ids(source: Database, index: Row, now: TimeLike) -> DataFrame:
    selection = Selection.of(index.start, index.end).at(now)
    ids_df = run_index(source, Chapter("", "", index.sql, ()), selection)
    return ids_df.select(
        lit(index.selection).alias("selection"), col("id").alias(OWNER_COLUMN)
    )


def _measure_template_bytes(
    source: Database, template: Row, ids: DataFrame
) -> DataFrame:
    """Return the total bytes that a template reports for each id selection that uses it."""
    ids = ids.filter(col("selection").isin(template.users))
    distinct_ids_df = distinct_keys(ids, OWNER_COLUMN)
    sql = normalize_template(template.sql, template.name)
    rule, names = (
        rule_from_template(sql, "")
        if template.type == m.TABLE
        else (SqlRows(sql), None)
    )
    step = Step(template.name, template.type, rule, None, names, size=sql)
    if template.type == m.TABLE or template.is_by_id:
        sizes_df = skew_aware_join(
            inspect_step(source, step, distinct_ids_df, by_id=True), ids, [OWNER_COLUMN]
        )
    elif rule := parse_simple_size_rule(sql):
        # Count a row once per selection, even if several of its owners are in that selection.
        groups_df = rows_by_id(
            source, rule, distinct_ids_df, sizes_by_owner_group(source, rule)
        )
        sizes_df = skew_aware_join(
            groups_df, ids.toDF("shelf_selection", OWNER_COLUMN), [OWNER_COLUMN]
        ).drop(OWNER_COLUMN)
        sizes_df = sizes_df.distinct().select(
            col("shelf_selection").alias("selection"), "bytes"
        )
    else:
        ids_by_selection = {
            x: ids.filter(col("selection") == x).select(OWNER_COLUMN)
            for x in template.users
        }
        sizes_df = union_all(
            inspect_step(source, step, selection_ids_df, by_id=False)
            .filter(selection_ids_df.exists())
            .withColumn("selection", lit(selection))
            for selection, selection_ids_df in ids_by_selection.items()
        )
    totals_df = sizes_df.groupBy("selection").agg(total("bytes").alias("bytes"))
    return totals_df.withColumn("template", lit(template.template))


def _run_plans(
    plans: dict[str, Callable[[], DataFrame]], empty_df: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return the distinct rows and the names of the plans that succeed, using one job if possible."""

    def get_successful_results(
        actions: dict[str, Callable[[], DataFrame]],
    ) -> dict[str, DataFrame]:
        results = run_concurrently(
            empty_df.sparkSession, (partial(_try_action, x) for x in actions.values())
        )
        return {
            name: df
            for name, df in zip(actions, results, strict=True)
            if df is not None
        }

    plan_dfs = get_successful_results(plans)
    result_df = _try_action(
        lambda: materialize(union_all([empty_df, *plan_dfs.values()]).distinct())
    )
    if result_df is None:
        plan_dfs = get_successful_results(
            {name: partial(materialize, df) for name, df in plan_dfs.items()}
        )
        result_df = materialize(union_all([empty_df, *plan_dfs.values()]).distinct())
    return result_df, list(plan_dfs)


def _try_action(action: Callable[[], DataFrame]) -> DataFrame | None:
    """Run ``action``, returning None on errors caused by a book.

    Other errors, such as cluster failures, are propagated.
    """
    try:
        return action()
    except ColdshelfError:
        return None
    except PySparkException as error:
        if not (error.getSqlState() or "").startswith(_TEMPLATE_SQLSTATE_CLASSES):
            raise
        return None
