"""Exports for other systems: lossless CSV files and SQL INSERT scripts."""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    raise_error,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from coldshelf.functions.columns import column
from coldshelf.functions.literals import (
    from_text,
    build_insert_prefix,
    text_as_literal,
    to_text,
)
from coldshelf.sources.storage import validate_destination

log = logging.getLogger(__name__)

# Multiline CSV files cannot be split across read tasks, so keep them small.
ROWS_PER_CSV_FILE = 500_000

_CSV_FORMAT = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> bool:
    """Write CSV files with a header to a new folder. Empty input is logged and skipped.

    Nulls are written as empty fields and empty strings as quoted empty fields. Single-column data
    gets an empty padding column, because a null would otherwise be a blank line, which Spark skips.
    Returns whether any rows were written.
    """
    if not _has_rows(df, folder):
        return False
    string_df = df.select(
        [to_text(column(f.name), f.dataType).alias(f.name) for f in df.schema]
    )
    string_df.to(_to_string_schema(df.schema)).write.options(
        **_CSV_FORMAT,
        nullValue="",
        emptyValue='""',
        maxRecordsPerFile=ROWS_PER_CSV_FILE,
    ).csv(folder)
    return True


def read_csv(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Read the output of `write_csv`. A header mismatch or a malformed value fails the job."""
    string_schema = _to_string_schema(schema)
    # Spark replaces empty fields with nullValue, then reads any string equal to it as null. Only a
    # sentinel that never occurs in the data keeps nulls and empty strings distinct.
    reader = spark.read.schema(string_schema).options(
        **_CSV_FORMAT, nullValue=uuid.uuid4().hex
    )
    df = reader.csv(folder, multiLine=True, enforceSchema=False, mode="FAILFAST")
    return df.select([_cast_strict(field) for field in schema])


def build_insert_statement(
    schema: StructType, table: str, *, empty_as_null: bool = False
) -> Column:
    """Build an expression that renders a row as an INSERT into ``table``, quoting every value."""
    string_columns = (to_text(column(field.name), field.dataType) for field in schema)
    if empty_as_null:
        string_columns = (
            nullif(string_column, lit("")) for string_column in string_columns
        )
    values = concat_ws(", ", *map(text_as_literal, string_columns))
    return concat(lit(build_insert_prefix(table, schema.names)), values, lit(");"))


def write_insert_script(
    df: DataFrame, table: str, folder: str, *, empty_as_null: bool = False
) -> bool:
    """Write one INSERT per row to a new folder. Empty input is handled as in `write_csv`."""
    if not _has_rows(df, folder):
        return False
    statement = build_insert_statement(df.schema, table, empty_as_null=empty_as_null)
    df.select(statement).write.text(folder, lineSep="\n")
    return True


def _has_rows(df: DataFrame, folder: str) -> bool:
    validate_destination(folder)
    if df.isEmpty():
        log.warning("the result is empty, so nothing was written to %s", folder)
        return False
    return True


def _to_string_schema(schema: StructType) -> StructType:
    names = (
        schema.names
        if len(schema) > 1
        else [*schema.names, f"{schema.names[0]}_padding"]
    )
    return StructType([StructField(name, StringType()) for name in names])


def _cast_strict(field: StructField) -> Column:
    string_column = column(field.name)
    if isinstance(field.dataType, StringType):
        return string_column
    parse_error = raise_error(f"a value of {field.simpleString()} cannot be read")
    value = coalesce(
        from_text(string_column, field.dataType),
        when(string_column.isNotNull(), parse_error),
    )
    return value.alias(field.name)
