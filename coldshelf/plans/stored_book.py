"""Load a book from its manifest, using SQL template files for anything not defined inline.

A template such as ``... WHERE account_id IN ({{ID_LIST}})`` is written for small batches of ids.
To archive millions of ids with one join per step, common forms of that predicate are parsed into
an `Ownership` rule. Any other template is kept as SQL.
"""

from __future__ import annotations

import re
from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldshelf.errors import BookError
from coldshelf.functions import sql_text
from coldshelf.functions.paths import file_name
from coldshelf.plans import manifest as m
from coldshelf.plans.book import Book, Link, Ownership, Rule, SqlRows, serialize_rule
from coldshelf.plans.templates import (
    ROW_BYTES,
    ROW_SIZE,
    find_placeholders,
    strip_schema,
)
from coldshelf.sources.storage import Location

_NAME = sql_text.IDENTIFIER
# Ids and join keys are compared as strings where it matters, so a cast to text can be ignored.
_COLUMN = rf"(?:{_NAME}\.)?({_NAME})(?:\s*::\s*(?i:text|varchar)\b)?"
_ID_PLACEHOLDER = r"'\{\{\s*ID\s*\}\}'"

_SELECT = (
    rf"SELECT\s+(?:(?:{_NAME}\.)?\*|(?:DISTINCT\s+)?{_COLUMN})\s+FROM\s+({_NAME})"
    rf"(?:\s+(?:AS\s+)?({_NAME}))??\s+WHERE\b(.*)"
)
_ID_PREDICATE = rf"{_COLUMN}(?:\s+IN\s*\(\s*\{{\{{\s*ID_LIST\s*\}}\}}\s*\)|\s*=\s*{_ID_PLACEHOLDER})"
_MULTI_COLUMN_ID_PREDICATE = (
    rf"{_ID_PLACEHOLDER}\s+IN\s*\(((?:\s*{_COLUMN}\s*,)*\s*{_COLUMN}\s*)\)"
)
_IN_SUBQUERY = rf"{_COLUMN}\s+IN\s*(\(.*\))"
_AGGREGATE = r"\b(?:sum|count|avg|min|max)\s*\("
_COMPLEX_SQL_KEYWORDS = (
    r"\b(?:CASE|SELECT|GROUP|HAVING|ORDER|LIMIT|OFFSET|FETCH|UNION|EXCEPT|INTERSECT)\b"
)


def load_book(spark: SparkSession, path: str) -> Book:
    """Load a book from a folder or a single self-contained manifest file."""
    location = Location(spark, path)
    if not location.exists():
        raise BookError(f"there is no book at {path}")
    if location.is_file():
        return book_from_files({m.MANIFEST_FILE: location.read_text()})
    file_names = (
        name for name in location.walk() if name.endswith((".sql", m.MANIFEST_FILE))
    )
    return book_from_files({name: (location / name).read_text() for name in file_names})


def book_from_table(files_df: DataFrame, name: str) -> Book:
    """Load one book from a DataFrame with ``book``, ``path`` and ``content`` columns.

    Only the manifest and the templates it references are collected to the driver.
    """
    path = col("path")
    book_files_df = files_df.filter(col("book") == name).select("path", "content")
    manifest_files = dict(
        book_files_df.filter(file_name(path) == m.MANIFEST_FILE).orderBy(path).take(1)
    )
    manifest = _manifest(manifest_files)
    folders = [f"hook/{hook['name']}" for hook in manifest.get("hook") or ()]
    for chapter, entry in manifest["chapters"].items():
        folders += [f"chapters/{chapter}/{step['name']}" for step in entry["queries"]]
        folders.append(f"chapters/{chapter}")
    template_names = (
        m.INDEX_FILE,
        m.SIZE_FILE,
        m.SELECT_FILE,
        m.BACKUP_FILE,
        m.DELETE_FILE,
    )
    templates_df = book_files_df.filter(
        path.isin([f"{folder}/{file}" for folder in folders for file in template_names])
    )
    return book_from_files(manifest_files | dict(templates_df.collect()))


def book_from_files(files: Mapping[str, str]) -> Book:
    """Build a book from file contents keyed by path relative to the book's folder."""
    manifest = _manifest(files)
    chapters = {
        name: {
            "db": chapter["db"],
            "index": chapter.get("index")
            or _get_required_file(files, f"chapters/{name}/{m.INDEX_FILE}"),
            "queries": [
                _resolve_step(step, files, f"chapters/{name}")
                for step in chapter["queries"]
            ],
        }
        for name, chapter in manifest["chapters"].items()
    }
    hooks = [_resolve_step(hook, files, "hook") for hook in manifest.get("hook") or ()]
    return Book.from_manifest({**manifest, "chapters": chapters, "hook": hooks})


def rule_from_template(template: str, step_name: str) -> tuple[Rule, str | None]:
    """Parse a SELECT, CREATE TABLE AS or DELETE template.

    Return the row selection rule and the selected column. The column is None unless the rule is an
    `Ownership` and the template selects a single column.
    """
    sql = normalize_template(template, step_name)
    sql = re.sub(
        r"\ACREATE\s+(?:\w+\s+)?TABLE\s+.*?\s+AS\b\s*", "", sql, flags=re.I | re.S
    )
    sql = _delete_to_select(sql)
    return _parse_ownership(sql) or (SqlRows(sql), None)


def measure_from_template(sql: str) -> tuple[Ownership, str] | None:
    """Parse a size template into its ownership rule and first aggregate, or None if unsupported."""
    select_clause, *from_parts = _split_condition(sql, "FROM")
    select_all_sql = f"SELECT * FROM {' FROM '.join(from_parts)}"
    parsed_ownership = _parse_ownership(select_all_sql)
    select_match = _match_sql(r"SELECT\s+(.*)", select_clause)
    if not parsed_ownership or not select_match or find_placeholders(select_clause):
        return None
    first_expr = sql_text.split_top_level(select_match[1], ",")[0]
    masked_expr = sql_text.mask_quoted(first_expr)
    if not re.search(_AGGREGATE, masked_expr, re.I) or re.search(
        r"\b(?:SELECT|OVER)\b", masked_expr, re.I
    ):
        return None
    _, table, alias, _ = _match_sql(_SELECT, select_all_sql).groups()
    aggregate_expr = sql_text.replace_in_code(ROW_SIZE, lambda _: ROW_BYTES, first_expr)
    return parsed_ownership[0], _strip_table_qualifier(aggregate_expr, alias or table)


def normalize_template(template: str, step_name: str) -> str:
    """Strip comments and schema qualifiers, and replace {{CURRENT_DIR}} with the step name."""
    sql = strip_schema(sql_text.strip_comments(template)).strip().removesuffix(";")
    current_dir_pattern = r"""(?<!['\w])"?\{\{\s*CURRENT_DIR\s*\}\}"?(?!['\w])"""
    return re.sub(
        current_dir_pattern,
        lambda _: sql_text.quote_standard_identifier(step_name),
        sql,
    ).strip()


def _manifest(files: Mapping[str, str]) -> dict[str, Any]:
    manifest_paths = [
        path for path in files if path.rsplit("/", 1)[-1] == m.MANIFEST_FILE
    ]
    if not manifest_paths:
        raise BookError(m.PROBLEMS["no_manifest"])
    manifest = m.parse_manifest(files[min(manifest_paths)])
    m.require_valid(manifest)
    return manifest


def _get_required_file(files: Mapping[str, str], path: str) -> str:
    if path not in files:
        raise BookError(f"the book lacks {path}")
    return files[path]


def _resolve_step(
    step: dict[str, Any], files: Mapping[str, str], parent_dir: str
) -> dict[str, Any]:
    """Complete a manifest step using the SQL templates in its folder."""
    if "rows" in step:
        return step
    name = step["name"]
    if step["type"] == m.TABLE:
        rule, names_column = rule_from_template(
            _get_required_file(files, f"{parent_dir}/{name}/{m.SELECT_FILE}"), name
        )
        return {**step, "rows": serialize_rule(rule), "names_column": names_column}
    rule, selected_column = rule_from_template(
        _get_required_file(files, f"{parent_dir}/{name}/{m.BACKUP_FILE}"), name
    )
    if selected_column:
        raise BookError(
            f"{parent_dir}/{name}/{m.BACKUP_FILE} selects one column, not whole rows"
        )
    delete_sql, size_sql = (
        normalize_template(files.get(f"{parent_dir}/{name}/{file}", ""), name)
        for file in (m.DELETE_FILE, m.SIZE_FILE)
    )
    deletes = (
        serialize_rule(rule_from_template(delete_sql, name)[0]) if delete_sql else None
    )
    return {
        "size": size_sql or None,
        **step,
        "rows": serialize_rule(rule),
        "deletes": deletes,
    }


def _delete_to_select(sql: str) -> str:
    """Rewrite ``[WITH ...] DELETE FROM table [USING ...] WHERE ...`` as a SELECT of those rows."""
    *prefix_parts, body = _split_condition(sql, r"DELETE\s+FROM")
    if not prefix_parts:
        return sql
    target, *using_parts = _split_condition(body, "USING")
    if using_parts:
        body = f"{target} WHERE EXISTS (SELECT 1 FROM {' USING '.join(using_parts)})"
    return f"{prefix_parts[0]} SELECT * FROM {body}".strip()


def _parse_ownership(sql: str) -> tuple[Ownership, str | None] | None:
    """Parse ``SELECT ... FROM table WHERE (id_predicate OR ...) AND simple_filters``."""
    select_match = _match_sql(_SELECT, sql)
    if not select_match:
        return None
    selected_column, table, alias, condition = select_match.groups()
    conjuncts = (
        [condition]
        if len(_split_condition(condition, "OR")) > 1
        else _split_condition(condition, "AND")
    )
    id_conjuncts = [conjunct for conjunct in conjuncts if find_placeholders(conjunct)]
    where = " AND ".join(
        conjunct.strip() for conjunct in conjuncts if conjunct not in id_conjuncts
    )
    if len(id_conjuncts) != 1 or re.search(
        _COMPLEX_SQL_KEYWORDS, sql_text.mask_quoted(where), re.I
    ):
        return None

    owners, links = [], []
    for predicate in _split_condition(id_conjuncts[0], "OR"):
        if match := _match_sql(_ID_PREDICATE, predicate):
            owners.append(match.group(1))
        elif match := _match_sql(_MULTI_COLUMN_ID_PREDICATE, predicate):
            owners += re.findall(_COLUMN, match.group(1))
        elif link := _parse_link(predicate):
            links.append(link)
        else:
            return None

    where = _strip_table_qualifier(where, alias or table)
    rule = Ownership(
        _unquote_identifier(table),
        tuple(map(_unquote_identifier, owners)),
        tuple(links),
        where or None,
    )
    return rule, selected_column and _unquote_identifier(selected_column)


def _strip_table_qualifier(sql: str, table: str) -> str:
    """Remove the table qualifier from a single-table expression and convert it to Spark SQL."""
    qualifier = rf"(?<![\w.]){re.escape(table)}\."
    return sql_text.to_spark_sql(sql_text.replace_in_code(qualifier, lambda _: "", sql))


def _parse_link(predicate: str) -> Link | None:
    """Parse ``column IN (SELECT parent_column FROM ...)`` into a `Link`."""
    match = _match_sql(_IN_SUBQUERY, predicate)
    parent, parent_column = (match and _parse_ownership(match.group(2))) or (None, None)
    return (
        Link(_unquote_identifier(match.group(1)), parent, parent_column)
        if parent_column
        else None
    )


def _match_sql(pattern: str, sql: str) -> re.Match | None:
    return re.fullmatch(pattern, sql_text.strip_outer_parentheses(sql), re.I | re.S)


def _split_condition(condition: str, keyword: str) -> list[str]:
    return sql_text.split_top_level(condition, rf"\b{keyword}\b")


def _unquote_identifier(name: str) -> str:
    return sql_text.unquote(name) if name.startswith('"') else name
