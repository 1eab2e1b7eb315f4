"""Summarize the contents of a stored backup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    explode,
    lit,
    when,
)

from coldshelf.functions.columns import OWNER_COLUMN, column
from coldshelf.functions.sizes import total
from coldshelf.plans.manifest import HOOK, PARTIAL
from coldshelf.relational import union_all
from coldshelf.sources.archive import Archive, Dump


def row_key(df: DataFrame) -> Column:
    """Return the row key: the first column other than the owner column, cast to string."""
    return column(next(name for name in df.columns if name != OWNER_COLUMN)).cast(
        "string"
    )


def list_row_dumps(archive: Archive) -> list[Dump]:
    """Return the dumps of steps and hooks that select rows rather than whole tables."""
    return [dump for dump in archive.dumps() if dump.kind in (PARTIAL, HOOK)]


def count_archived_keys(archive: Archive) -> DataFrame:
    """Count the ``copies`` of each `row_key` per ``area``, ``chapter``, ``step`` and ``id``.

    The id is null in a combined backup.
    """

    def read_keys(dump: Dump) -> DataFrame:
        df = archive.read(dump)
        owner_id = (
            col(OWNER_COLUMN)
            if OWNER_COLUMN in df.columns
            else lit(None).cast("string")
        )
        return df.select(
            lit(dump.area).alias("area"),
            *_label_columns(dump),
            owner_id.alias("id"),
            row_key(df).alias("row_key"),
        )

    archived_keys = union_all(map(read_keys, list_row_dumps(archive)))
    return archived_keys.groupBy(archived_keys.columns).agg(count("*").alias("copies"))


def count_dump_rows(archive: Archive) -> DataFrame:
    """Return ``row_count`` and ``created_at`` per catalogued ``chapter``, ``id`` and ``step``.

    An id with no archived rows in a step gets a count of 0.
    """
    dumps = list_row_dumps(archive)
    steps = array(*(when(col("chapters") == dump.chapter, dump.step) for dump in dumps))
    catalog_entries = archive.catalog().select(
        col("chapters").alias("chapter"),
        explode(array_compact(steps)).alias("step"),
        col("id").alias(OWNER_COLUMN),
        "created_at",
        lit(True).alias("is_catalogued"),
    )
    dump_rows = (
        archive.read(d).select(*_label_columns(d), OWNER_COLUMN, lit(1).alias("rows"))
        for d in dumps
    )
    return (
        union_all([catalog_entries, *dump_rows])
        .groupBy("chapter", col(OWNER_COLUMN).alias("id"), "step")
        .agg(
            total("rows").alias("row_count"),
            F.min("created_at").alias("created_at"),
            bool_or("is_catalogued").alias("is_catalogued"),
        )
        .filter("is_catalogued")
        .drop("is_catalogued")
    )


def _label_columns(dump: Dump) -> list[Column]:
    return [lit(dump.chapter).alias("chapter"), lit(dump.step).alias("step")]
