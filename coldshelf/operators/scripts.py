"""Split plain SQL scripts into statements and load the rows from their INSERT statements.

``lines_df`` has the columns ``file``, ``line_no`` and ``line``. Use
`coldshelf.sources.files.read_lines` to read script files into this schema.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    floor,
    get,
    isnull,
    lag,
    lit,
    regexp_extract,
    regexp_extract_all,
    row_number,
    rtrim,
    sort_array,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructField, StructType

from coldshelf.functions.literals import (
    LITERAL,
    from_text,
    build_insert_prefix,
    literal_text,
)
from coldshelf.functions.values import ASCII_WHITESPACE, is_full_match
from coldshelf.sources.database import Database
from coldshelf.sources.files import read_lines
from coldshelf.workspace import materialize

# Statements containing any of these (case-insensitive) would drop, create or switch a database.
DATABASE_COMMANDS = ("DROP DATABASE", "CREATE DATABASE", "\\connect")

LEADING_COMMENTS = r"(?:(?:--[^\n]*+)?\n)*+"
LINES_PER_BLOCK = 4096


def ends_statement(line: Column) -> Column:
    """Check whether a line ends in ';', which ends a statement even inside quotes or a comment."""
    return line.endswith(";") | rtrim(line, lit(ASCII_WHITESPACE)).endswith(";")


def with_file_aggregates(
    lines_df: DataFrame, value: Column, agg_fn: Callable[..., Column]
) -> DataFrame:
    """Add ``value`` and its aggregates over preceding lines (``earlier``) and the file (``in_file``).

    ``agg_fn`` must be ``sum``, ``min`` or ``max``. So that no task processes a whole file, lines are
    aggregated within blocks and the file-level window runs over one partial result per block.
    """
    frame_start = Window.unboundedPreceding
    block_keys = ["file", "block"]
    block_no = floor(col("line_no") / LINES_PER_BLOCK)
    annotated_df = lines_df.withColumns({"block": block_no, "value": value})
    file_window = Window.partitionBy("file")
    blocks_df = (
        annotated_df.groupBy(block_keys)
        .agg(agg_fn("value").alias("value"))
        .select(
            *block_keys,
            agg_fn("value")
            .over(file_window.orderBy("block").rowsBetween(frame_start, -1))
            .alias("carried"),
            agg_fn("value").over(file_window).alias("in_file"),
        )
    )
    block_window = Window.partitionBy(block_keys).orderBy("line_no")
    is_first = row_number().over(block_window) == 1
    previous = when(is_first, col("carried")).otherwise(lag("value").over(block_window))
    return (
        annotated_df.join(blocks_df, block_keys)
        .withColumn("previous", previous)
        .withColumn(
            "earlier", agg_fn("previous").over(block_window.rowsBetween(frame_start, 0))
        )
        .drop("block", "carried", "previous")
    )


def split_statements(lines_df: DataFrame, is_end: Column | None = None) -> DataFrame:
    """Group lines into statements, numbered from 0 per file. Unterminated statements are dropped.

    Returns ``file``, ``stmt_no``, ``first_line_no``, ``last_line_no``, ``statement`` and
    ``is_skipped``, which flags `DATABASE_COMMANDS`. ``is_end`` overrides `ends_statement`.
    """
    is_end = ends_statement(col("line")) if is_end is None else is_end
    statement_text = array_join(
        sort_array(collect_list(struct("line_no", "line")))["line"], "\n"
    )
    command_pattern = "(?i)" + "|".join(
        rf"\Q{command}\E" for command in DATABASE_COMMANDS
    )
    return (
        with_file_aggregates(lines_df, is_end.cast("long"), F.sum)
        .withColumn("stmt_no", coalesce("earlier", lit(0)))
        .filter(col("stmt_no") < col("in_file"))
        .groupBy("file", "stmt_no")
        .agg(
            F.min("line_no").alias("first_line_no"),
            F.max("line_no").alias("last_line_no"),
            statement_text.alias("statement"),
        )
        .withColumn("is_skipped", col("statement").rlike(command_pattern))
    )


def split_runnable_statements(lines_df: DataFrame) -> DataFrame:
    """Run `split_statements` and filter out statements that drop, create or switch a database."""
    return split_statements(lines_df).filter(~col("is_skipped")).drop("is_skipped")


def read_statements(spark: SparkSession, path: str) -> DataFrame:
    """Run `split_runnable_statements` on a script file or on all files under a directory."""
    return split_runnable_statements(read_lines(spark, path))


def parse_inserts(
    statements_df: DataFrame,
    table: str,
    schema: StructType,
    column_patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Parse single-row INSERT statements for ``table``, in the format written by exports.

    Returns ``file``, ``line_no`` and either the typed ``row`` or a ``problem``: 'other_statement'
    or 'bad_value'. A value is invalid if it is null in a non-nullable column, cannot be parsed as
    its type, or does not match its column's regex in ``column_patterns``.
    """
    escaped_prefix = build_insert_prefix(table, schema.names).replace(r"\E", r"\E\\E\Q")
    values_pattern = ", ".join([LITERAL] * len(schema))
    insert_pattern = (
        rf"\A{LEADING_COMMENTS}\Q{escaped_prefix}\E({values_pattern})\);\s*+\z"
    )
    literals = regexp_extract_all(
        regexp_extract("statement", insert_pattern, 1), lit(LITERAL), 0
    )
    raw_values = {field.name: get("texts", i) for i, field in enumerate(schema)}
    row = struct(
        *(from_text(raw_values[f.name], f.dataType).alias(f.name) for f in schema)
    )

    def is_valid_field(field: StructField) -> Column:
        raw_value = raw_values[field.name]
        is_valid = col("row")[field.name].isNotNull()
        if column_patterns and field.name in column_patterns:
            is_valid &= is_full_match(raw_value, column_patterns[field.name])
        return when(raw_value.isNull(), field.nullable).otherwise(is_valid)

    error_reason = when(array_size("texts") == 0, "other_statement").when(
        ~reduce(and_, map(is_valid_field, schema)), "bad_value"
    )
    return (
        statements_df.withColumn("texts", transform(literals, literal_text))
        .withColumn("row", row)
        .select(
            "file",
            col("last_line_no").alias("line_no"),
            error_reason.alias("problem"),
            "row",
        )
        .withColumn("row", when(isnull("problem"), col("row")))
    )


def load_inserts(
    statements_df: DataFrame,
    target: Database,
    table: str,
    schema: StructType,
    column_patterns: Mapping[str, str] | None = None,
) -> DataFrame:
    """Append the valid rows from `parse_inserts` to ``table`` and return the full parse result."""
    parsed_df = materialize(
        parse_inserts(statements_df, table, schema, column_patterns)
    )
    target.append(table, parsed_df.filter(col("problem").isNull()).select("row.*"))
    return parsed_df
