"""Column helpers for tables whose schema is not known in advance."""

from __future__ import annotations

import re
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, sha2, struct, to_json, unhex, xxhash64
from pyspark.sql.types import ArrayType, DataType, MapType, StructType, VariantType

# Stores the owner id of each archived row. Named to avoid colliding with the "id" column that
# source tables often have.
OWNER_COLUMN = "shelf_id"

NESTED_TYPES = (ArrayType, MapType, StructType, VariantType)

_LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timeZone": "UTC",
}


def quote_name(name: str) -> str:
    """Quote an identifier for Spark SQL."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote a string literal for Spark SQL, escaping ${...} to prevent variable substitution."""
    return "'" + re.sub(r"([\\'])", r"\\\1", text).replace("${", r"$\{") + "'"


def column(name: str) -> Column:
    """Reference a column by its exact name, which may contain dots or spaces."""
    return col(quote_name(name))


def is_one_of(name: str, values: Collection[str]) -> Column:
    """Check if a column, cast to string, is in ``values``. Faster than ``isin`` for long lists."""
    in_list = ", ".join(map(quote_text, values))
    return expr(
        f"CAST({quote_name(name)} AS STRING) IN ({in_list})" if values else "false"
    )


def row_struct(columns: Sequence[str]) -> Column:
    """Pack columns into a struct, whose fields are compared with null-safe equality."""
    return struct(*map(quote_name, columns))


def to_lossless_json(value: Column) -> Column:
    """Serialize a nested value to JSON, preserving nulls and microsecond precision."""
    return to_json(value, _LOSSLESS_JSON_OPTIONS)


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Return the value, as JSON if it contains a map or variant, which Spark cannot compare."""
    has_map_or_variant = re.search(
        r"(?:\A|[<:,])(?:map<|variant\b(?!:))", data_type.simpleString()
    )
    return to_lossless_json(value) if has_map_or_variant else value


def comparable_row_struct(df: DataFrame, columns: Sequence[str]) -> Column:
    """Build a struct like `row_struct`, applying `to_comparable` to each column."""
    return struct(
        *(to_comparable(column(c), df.schema[c].dataType).alias(c) for c in columns)
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Compute a 32-byte SHA-256 digest that identifies a row by its content."""
    return unhex(sha2(to_lossless_json(row_struct(columns)), 256))


def row_checksum(df: DataFrame) -> Column:
    """Compute a 64-bit hash of the entire row.

    Spark's hash functions skip nulls, so (1, null) and (null, 1) would collide. To prevent this,
    each column gets a null flag and nested values are hashed as JSON.
    """
    hash_inputs = []
    for field in sorted(df.schema, key=lambda field: field.name):
        value = column(field.name)
        hash_inputs.append(
            to_lossless_json(value)
            if isinstance(field.dataType, NESTED_TYPES)
            else value
        )
        hash_inputs.append(value.isNull())
    return xxhash64(*hash_inputs)
