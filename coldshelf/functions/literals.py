"""Format and parse the literals in plain SQL scripts: NULL or single-quoted strings."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    from_json,
    length,
    lit,
    lower,
    replace,
    split,
    substr,
    transform,
    unhex,
    upper,
    when,
)
from pyspark.sql.types import BinaryType, DataType

from coldshelf.functions.columns import NESTED_TYPES, to_lossless_json
from coldshelf.functions.sql_text import TEXT_LITERAL, quote_standard_identifier

LITERAL = f"(?:NULL|{TEXT_LITERAL})"

# Escape sequences and null marker used in the fields of a COPY block.
COPY_ESCAPES = {
    r"\b": "\b",
    r"\f": "\f",
    r"\n": "\n",
    r"\r": "\r",
    r"\t": "\t",
    r"\v": "\v",
}
COPY_NULL = r"\N"

_HEX_PREFIX = "\\x"


def build_insert_prefix(table: str, columns: Sequence[str]) -> str:
    """Build an INSERT statement up to its first value, quoting column names only as needed."""
    identifiers = (
        c if re.fullmatch("[a-z_][a-z0-9_]*", c) else quote_standard_identifier(c)
        for c in columns
    )
    return f"INSERT INTO {quote_standard_identifier(table)} ({', '.join(identifiers)}) VALUES ("


def to_text(value: Column, data_type: DataType) -> Column:
    """Serialize a value to a string, using hex for binary values and JSON for nested ones."""
    if isinstance(data_type, BinaryType):
        return concat(lit(_HEX_PREFIX), lower(F.hex(value)))
    return (
        to_lossless_json(value)
        if isinstance(data_type, NESTED_TYPES)
        else value.cast("string")
    )


def from_text(text: Column, data_type: DataType) -> Column:
    """Parse the output of `to_text`, returning null if it is not valid for ``data_type``."""
    if isinstance(data_type, BinaryType):
        return when(text.startswith(_HEX_PREFIX), unhex(substr(text, lit(3))))
    return (
        from_json(text, data_type)
        if isinstance(data_type, NESTED_TYPES)
        else text.try_cast(data_type)
    )


def text_as_literal(text: Column) -> Column:
    """Format a string as a SQL literal, doubling single quotes. Nothing else is escaped."""
    quoted = concat(lit("'"), replace(text, lit("'"), lit("''")), lit("'"))
    return coalesce(quoted, lit("NULL"))


def literal_text(literal: Column) -> Column:
    """Unquote a literal, reversing `text_as_literal`. Bare numbers and booleans are unchanged."""
    unquoted = substr(literal, lit(2), length(literal) - 2)
    text = when(literal.startswith("'"), replace(unquoted, lit("''"), lit("'")))
    return text.when(upper(literal) != "NULL", literal)


def parse_copy_fields(line: Column) -> Column:
    """Split a tab-separated line of a COPY block into unescaped fields."""

    def unescape(segment: Column) -> Column:
        for escape, character in COPY_ESCAPES.items():
            segment = replace(segment, lit(escape), lit(character))
        return segment

    def parse_field(field: Column) -> Column:
        segments = transform(split(field, r"\\\\"), unescape)
        plain_field = when(~field.contains("\\"), field)
        return plain_field.when(field != COPY_NULL, array_join(segments, "\\"))

    return transform(split(line, "\t"), parse_field)
