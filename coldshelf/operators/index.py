"""Select a chapter's ids and convert them to catalog entries."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit

from coldshelf.errors import BookError, OptionError
from coldshelf.functions.columns import column, quote_name
from coldshelf.functions.sql_text import (
    quote_standard_identifier,
    text_literal,
    strip_comments,
)
from coldshelf.plans.book import Chapter
from coldshelf.plans.selection import Selection
from coldshelf.plans.templates import (
    PLACEHOLDER,
    Fragment,
    find_placeholders,
    run_template,
)
from coldshelf.sources.archive import CATALOG_COLUMNS
from coldshelf.sources.database import Database


def select_index(rows: DataFrame, selection: Selection) -> DataFrame:
    """Filter an index by ``selection`` and drop null ids.

    The first column of ``rows`` is the id and the second, if present, is its timestamp. Custom
    options may reference any column. Returns ``id`` as a string, ``created_at``, and any extra
    columns as strings.
    """
    if selection.start and len(rows.columns) < 2:
        raise OptionError("dates were given, but the index returns no time")
    id_ = column(rows.columns[0]).cast("string")
    timestamp = column(rows.columns[1]) if len(rows.columns) > 1 else lit(None)
    created_at = timestamp.cast("timestamp_ntz")
    extra_columns = [name for name in rows.columns[2:] if name not in CATALOG_COLUMNS]
    is_selected = selection.condition(rows, rows.columns[0], created_at)
    return rows.filter(id_.isNotNull() & is_selected).select(
        id_.alias("id"),
        created_at.alias("created_at"),
        *(column(name).cast("string").alias(name) for name in extra_columns),
    )


def run_index(source: Database, chapter: Chapter, selection: Selection) -> DataFrame:
    """Run a chapter's index query and filter the result with `select_index`.

    A template may apply the date and custom filters itself, through {{IS_WHERE_DATE}},
    {{START_DATE}}, {{END_DATE}} and {{CUSTOM_WHERE}}. Any remaining filters are applied to its
    result. A query that fails Spark analysis is sent to the source database, if it supports SQL.
    """
    selection = selection.at()
    options = selection.as_options()
    try:
        rows = run_template(
            source,
            chapter.index,
            IS_WHERE_DATE=Fragment("" if selection.start else "--"),
            START_DATE=options["start"],
            END_DATE=options["end"],
            CUSTOM_WHERE=_build_custom_where(selection.custom),
        )
    except AnalysisException as error:
        rows = source.read_query(_render_native_sql(chapter.index, selection))
        if rows is None:
            raise BookError(
                f"the index of {chapter.name!r} fails: {error.getMessage()}"
            ) from error
    placeholders = find_placeholders(chapter.index)
    if placeholders & {"START_DATE", "END_DATE"}:
        selection = replace(selection, start=None, end=None)
    if "CUSTOM_WHERE" in placeholders:
        selection = replace(selection, custom={})
    return select_index(rows, selection)


def deduplicate_index(index: DataFrame) -> DataFrame:
    """Return one row per ``id``, with its earliest timestamp and each extra column's minimum."""
    return index.groupBy("id").agg(
        *(F.min(column(x)).alias(x) for x in index.columns if x != "id")
    )


def build_catalog_entries(
    index: DataFrame, backup_name: str, chapter: str, custom_options: Mapping[str, str]
) -> DataFrame:
    """Build one catalog entry per id in an index.

    The custom options and the index's extra columns are kept so that a restore can filter on them.
    """
    if conflicts := set(custom_options) & set(CATALOG_COLUMNS):
        raise OptionError(f"the catalog already has columns named {sorted(conflicts)}")
    prefix = concat(lit(f"{backup_name}/chapters/{chapter}/"), "id")
    constants = {
        key: lit(value)
        for key, value in {"chapters": chapter, **custom_options}.items()
    }
    return deduplicate_index(index).withColumns({"prefix": prefix, **constants})


def _render_native_sql(template: str, selection: Selection) -> str:
    """Render an index query with quoted literals, as Spark's JDBC reader cannot bind parameters."""
    if any("\\" in key + value for key, value in selection.custom.items()):
        raise OptionError(
            "engines disagree on what a backslash in a custom option means"
        )
    options = selection.as_options()
    predicates = [
        f"{quote_standard_identifier(key)} = {text_literal(x)}"
        for key, x in selection.custom.items()
    ]
    substitutions = {
        "IS_WHERE_DATE": "" if selection.start else "--",
        "START_DATE": options["start"],
        "END_DATE": options["end"],
    }
    custom_where = f"WHERE {' AND '.join(predicates)}" if predicates else ""
    sql = PLACEHOLDER.sub(
        lambda match: substitutions.get(match[1], match[0]) or "", template
    )
    # Strip comments before inserting custom values, so a newline in a value cannot end a comment.
    sql = strip_comments(sql).strip().removesuffix(";")
    return PLACEHOLDER.sub(
        lambda match: custom_where if match[1] == "CUSTOM_WHERE" else match[0], sql
    )


def _build_custom_where(custom_options: Mapping[str, str]) -> Fragment:
    params = {f"VALUE_{i}": value for i, value in enumerate(custom_options.values())}
    predicates = [
        f"CAST({quote_name(key)} AS STRING) = {{{{{name}}}}}"
        for key, name in zip(custom_options, params, strict=True)
    ]
    return Fragment(f"WHERE {' AND '.join(predicates)}" if predicates else "", params)
