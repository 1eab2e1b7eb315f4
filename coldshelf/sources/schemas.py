"""Align dump rows to a target table schema by column position."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    NullType,
    ShortType,
    StructType,
    TimestampNTZType,
)

from coldshelf.errors import TableError
from coldshelf.functions.columns import column

# Within each chain, a type can be widened to any later type without loss.
TYPE_WIDENING_CHAINS = (
    (ByteType(), ShortType(), IntegerType(), LongType()),
    (ByteType(), ShortType(), IntegerType(), DoubleType()),
    (FloatType(), DoubleType()),
    (DateType(), TimestampNTZType()),
)


def align_by_position(
    df: DataFrame, target_schema: StructType, carry: Sequence[str] = ()
) -> DataFrame:
    """Rename and cast columns to the leading fields of ``target_schema``, like INSERT ... SELECT.

    Columns are matched by position, so a dump stays compatible after column renames. Raises
    `TableError` if ``df`` has more columns than the target or a type that cannot be cast without
    loss. Columns in ``carry`` are excluded from matching and passed through unchanged.
    """
    source_fields = [field for field in df.schema if field.name not in carry]
    if len(source_fields) > len(target_schema):
        raise TableError(
            f"{len(source_fields)} columns do not fit a table of {len(target_schema)}"
        )
    field_pairs = list(zip(source_fields, target_schema.toNullable(), strict=False))
    for source, target in field_pairs:
        if not holds(target.dataType, source.dataType):
            raise TableError(
                f"{source.simpleString()} does not fit {target.simpleString()}"
            )
    if all(
        source.simpleString() == target.simpleString() for source, target in field_pairs
    ):
        return df
    aligned_columns = (
        column(source.name).cast(target.dataType).alias(target.name)
        for source, target in field_pairs
    )
    return df.select(*carry, *aligned_columns)


def align_and_pad_by_position(df: DataFrame, target_schema: StructType) -> DataFrame:
    """Apply `align_by_position` and fill missing trailing columns with nulls."""
    missing_fields = target_schema.fields[len(df.columns) :]
    null_columns = {
        field.name: lit(None).cast(field.dataType) for field in missing_fields
    }
    return align_by_position(df, target_schema).withColumns(null_columns)


def holds(target: DataType, source: DataType) -> bool:
    """Return whether the ``target`` type can represent every value of the ``source`` type."""
    if source == target or isinstance(source, NullType):
        return True
    match target, source:
        case DecimalType(), DecimalType():
            integer_digits_fit = (
                target.precision - target.scale >= source.precision - source.scale
            )
            return integer_digits_fit and target.scale >= source.scale
        case ArrayType(), ArrayType():
            return holds(target.elementType, source.elementType)
        case MapType(), MapType():
            return holds(target.keyType, source.keyType) and holds(
                target.valueType, source.valueType
            )
        case StructType(), StructType():
            return len(target) == len(source) and all(
                holds(a.dataType, b.dataType)
                for a, b in zip(target, source, strict=True)
            )
    return any(
        source in chain and target in chain[chain.index(source) :]
        for chain in TYPE_WIDENING_CHAINS
    )
