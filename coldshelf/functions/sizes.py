"""Compute row sizes and format byte counts for display."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    call_function,
    coalesce,
    concat,
    get,
    lit,
    lpad,
    rtrim,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    ShortType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from coldshelf.functions.columns import quote_name

# Units for archive reports and database listings, in increasing powers of 1024.
REPORT_UNITS = ("B", "KB", "MB", "GB", "TB", "PB")
LISTING_UNITS = ("bytes", "kB", "MB", "GB", "TB", "PB")
# Threshold at which a database listing switches to the next unit.
LISTING_LIMIT = 10240

FIXED_WIDTHS = {
    BooleanType: 1,
    ByteType: 1,
    ShortType: 2,
    IntegerType: 4,
    FloatType: 4,
    DateType: 4,
    LongType: 8,
    DoubleType: 8,
    DecimalType: 8,
    TimestampType: 8,
    TimestampNTZType: 8,
}


def row_bytes(fields: Iterable[StructField]) -> Column:
    """Compute the logical size of a row in bytes, independent of file format and compression.

    Nulls count as 0, strings and binary values as their byte length, and nested values as the
    total size of their contents.
    """
    return F.expr(_row_bytes_sql("", fields))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def pretty_size(size: Column) -> Column:
    """Format bytes in the largest unit that fits, with up to two decimals: '0 B', '1.12 KB'.

    Rounds half to even, using integer arithmetic to stay exact for every 64-bit size.
    """
    magnitude = F.abs(size)
    unit, unit_name = _select_unit(
        magnitude, REPORT_UNITS, first_too_large=lambda unit: unit * 1024
    )
    scaled_remainder = magnitude % unit * 100
    truncated = _div(magnitude, unit) * 100 + _div(scaled_remainder, unit)
    hundredths = truncated + (scaled_remainder % unit * 2 + truncated % 2 > unit).cast(
        "long"
    )
    decimals = concat(lit("."), lpad((hundredths % 100).cast("string"), 2, "0"))
    integer_part = _div(hundredths, lit(100)).cast("string")
    return concat(
        _sign(size), integer_part, rtrim(decimals, lit("0.")), lit(" "), unit_name
    )


def listing_size(size: Column) -> Column:
    """Format bytes as a database server does, in whole units: '8192 bytes', '16 kB'."""
    magnitude = F.abs(size)
    unit, unit_name = _select_unit(
        magnitude,
        LISTING_UNITS,
        first_too_large=lambda unit: unit * LISTING_LIMIT - unit // 2,
    )
    rounded = _div(magnitude, unit) + (magnitude % unit * 2 >= unit).cast("long")
    return concat(_sign(size), rounded.cast("string"), lit(" "), unit_name)


def gigabytes(size: Column) -> Column:
    """Convert bytes to GB with two decimals, rounding half to even."""
    size_gb = size.cast("decimal(19,0)") / lit(1024**3).cast("decimal(18,0)")
    return bround(size_gb, 2).cast("double")


def _row_bytes_sql(qualifier: str, fields: Iterable[StructField]) -> str:
    size_exprs = (
        _value_bytes_sql(qualifier + quote_name(field.name), field.dataType)
        for field in fields
    )
    return " + ".join(["0L", *size_exprs])


def _value_bytes_sql(expr: str, data_type: DataType) -> str:
    if type(data_type) in FIXED_WIDTHS:
        return f"if({expr} IS NULL, 0, {FIXED_WIDTHS[type(data_type)]})"
    match data_type:
        case StructType():
            return _row_bytes_sql(f"{expr}.", data_type)
        case MapType():
            entry_type = (
                StructType()
                .add("key", data_type.keyType)
                .add("value", data_type.valueType)
            )
            return _value_bytes_sql(f"map_entries({expr})", ArrayType(entry_type))
        case ArrayType():
            merge_lambda = f"(size, item) -> size + {_value_bytes_sql('item', data_type.elementType)}"
            return f"coalesce(aggregate({expr}, 0L, {merge_lambda}), 0)"
    return f"coalesce(octet_length(CAST({expr} AS STRING)), 0)"


def _select_unit(
    size: Column, unit_names: tuple[str, ...], first_too_large: Callable[[int], int]
) -> tuple[Column, Column]:
    """Return the byte size and name of the smallest unit whose threshold exceeds ``size``."""
    units = [1024**power for power in range(len(unit_names))]
    unit_index = reduce(
        add, ((size >= first_too_large(unit)).cast("int") for unit in units[:-1])
    )
    return get(lit(units), unit_index), get(lit(list(unit_names)), unit_index)


def _div(dividend: Column, divisor: Column) -> Column:
    return call_function("div", dividend, divisor)


def _sign(size: Column) -> Column:
    return when(size < 0, "-").otherwise("")
