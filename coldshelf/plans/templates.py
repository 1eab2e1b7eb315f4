"""Run a book's SQL templates on Spark, with {{NAME}} parameters bound rather than interpolated."""

from __future__ import annotations

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame

from coldshelf.errors import BookError
from coldshelf.functions.columns import quote_name
from coldshelf.functions.sizes import row_bytes
from coldshelf.functions.sql_text import (
    COMMENT,
    IDENTIFIER,
    QUOTED_IDENTIFIER,
    TEXT_LITERAL,
    replace_in_code,
    to_spark_sql,
    unquote,
    to_spark_cast_types,
    strip_comments,
)
from coldshelf.sources.database import Database

# Parameters that represent table identifiers rather than values.
NAME_PARAMETERS = ("CURRENT_DIR", "BACKUP_TABLE_NAME")

PLACEHOLDER = re.compile(r"\{\{\s*(\w+)\s*\}\}")
# Matches whole-row pg_column_size calls. If a template has one, each table gets a ROW_BYTES column.
ROW_SIZE = rf"\bpg_column_size\s*\(\s*({IDENTIFIER})\s*(?:\.\s*\*\s*)?\)"
ROW_BYTES = "shelf_row_bytes"

_SQL_TOKEN = re.compile(
    "|".join(
        [
            TEXT_LITERAL,
            QUOTED_IDENTIFIER,
            "`[^`]*`",
            COMMENT,
            PLACEHOLDER.pattern,
            "[{}]",
        ]
    ),
    re.S,
)
_TABLE_NAME = re.compile(r"(?:\bFROM|\bJOIN|,)\s*(?:(\w+)|`((?:[^`]|``)*)`)", re.I)


@dataclass(frozen=True)
class Fragment:
    """A nested SQL template passed as a parameter, with its own parameters."""

    sql: str
    parameters: Mapping[str, Any] = field(default_factory=dict)


def run_template(database: Database, sql: str, **parameters: Any) -> DataFrame:
    """Run a SELECT template against the tables of ``database``.

    A DataFrame or list parameter, as in ``IN ({{ID_LIST}})``, becomes a subquery that runs as a
    join, so it has no size limit. `NAME_PARAMETERS` become identifiers. All other parameters are
    bound as values, even inside string literals, which prevents SQL injection. As in standard SQL,
    double quotes delimit identifiers and backslashes are literal characters.

    Supported PostgreSQL syntax: type names in casts, tables qualified with the database's schema,
    and ``pg_column_size`` on a whole row, which returns the logical size computed by `row_bytes`.
    """
    sql = strip_schema(to_spark_cast_types(sql), database.schema)
    rewritten_sql = replace_in_code(
        ROW_SIZE, lambda match: f"{match[1]}.{ROW_BYTES}", sql
    )
    binder = _ParameterBinder(database)
    body = binder.bind(re.sub(rf";(?:\s|{COMMENT})*\Z", "", rewritten_sql), parameters)

    def read_table(name: str) -> DataFrame:
        df = database.read(name)
        return (
            df
            if rewritten_sql == sql
            else df.withColumn(ROW_BYTES, row_bytes(df.schema))
        )

    ctes = [
        f"{_escape_braces(quote_name(name))} AS ({binder.subquery(read_table(name))})"
        for name in _find_referenced_tables(body, database.table_names())
    ]
    with_clause = f"WITH {', '.join(ctes)} " if ctes else ""
    return database.spark.sql(
        f"{with_clause}({body}\n)", args=binder.values, **binder.frames
    )


def strip_schema(sql: str, schema: str = Database.schema) -> str:
    """Remove the given schema qualifier from table references."""
    qualifier = rf'(?<![\w."])(?:{re.escape(schema)}|"{re.escape(schema)}")\s*\.\s*'
    return replace_in_code(qualifier, lambda _: "", sql)


def find_placeholders(sql: str) -> set[str]:
    """Return the parameter names that a template uses outside of comments."""
    return set(PLACEHOLDER.findall(strip_comments(sql)))


class _ParameterBinder:
    """Collects the bound values and DataFrames that `SparkSession.sql` needs for one template."""

    def __init__(self, database: Database):
        self.spark = database.spark
        self.values: dict[str, Any] = {}
        # Spark only unescapes doubled braces when it receives at least one format argument.
        self.frames: dict[str, Any] = {"unused": 0}

    def bind(self, sql: str, parameters: Mapping[str, Any]) -> str:
        return _SQL_TOKEN.sub(lambda token: self._piece(token, parameters), sql)

    def subquery(self, df: DataFrame) -> str:
        name = f"frame{len(self.frames)}"
        self.frames[name] = df
        return f"SELECT * FROM {{{name}}}"

    def _piece(self, token: re.Match, parameters: Mapping[str, Any]) -> str:
        def get_parameter(placeholder: re.Match) -> Any:
            if placeholder.group(1) not in parameters:
                raise BookError(
                    f"the template needs the parameter {placeholder.group(1)}"
                )
            return parameters[placeholder.group(1)]

        text = token.group()
        if token.group(1):
            return self._parameter(token.group(1), get_parameter(token))
        if text.startswith('"') and PLACEHOLDER.search(text):
            identifier = PLACEHOLDER.sub(
                lambda match: str(get_parameter(match)), unquote(text)
            )
            return _escape_braces(quote_name(identifier))
        if text.startswith("'") and PLACEHOLDER.search(text):
            full_match = PLACEHOLDER.fullmatch(unquote(text))
            if full_match and (
                get_parameter(full_match) is None
                or isinstance(get_parameter(full_match), Fragment)
            ):
                return self._parameter(full_match.group(1), get_parameter(full_match))
            return self._marker(
                PLACEHOLDER.sub(lambda match: str(get_parameter(match)), unquote(text))
            )
        return _escape_braces(to_spark_sql(text) if text[0] in "'\"" else text)

    def _parameter(self, name: str, value: Any) -> str:
        if isinstance(value, Fragment):
            return self.bind(value.sql, value.parameters)
        if isinstance(value, list | tuple | set):
            string_array = pa.array(map(str, value), pa.string())
            value = self.spark.createDataFrame(pa.table({"id": string_array}))
        if isinstance(value, DataFrame):
            return self.subquery(value)
        if name in NAME_PARAMETERS:
            return _escape_braces(quote_name(value))
        if isinstance(value, datetime):
            return f"CAST({self._marker(value.isoformat(sep=' '))} AS TIMESTAMP_NTZ)"
        return self._marker(value)

    def _marker(self, value: Any) -> str:
        name = f"value{len(self.values)}"
        self.values[name] = value
        return f":{name}"


def _find_referenced_tables(sql: str, known_tables: list[str]) -> list[str]:
    """Find the known tables a query may read, preferring exact over case-insensitive matches."""
    table_lookup = {name.lower(): name for name in known_tables} | {
        name: name for name in known_tables
    }
    identifiers = (
        unquoted or quoted.replace("``", "`")
        for unquoted, quoted in _TABLE_NAME.findall(sql)
    )
    resolved_tables = (
        table_lookup.get(name) or table_lookup.get(name.lower()) for name in identifiers
    )
    return list(dict.fromkeys(filter(None, resolved_tables)))


def _escape_braces(sql: str) -> str:
    return sql.replace("{", "{{").replace("}", "}}")
