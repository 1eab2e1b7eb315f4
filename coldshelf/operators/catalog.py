"""Query and merge the catalogs of multiple backups as one table.

A ``catalog`` has ``backup_name``, ``chapters``, ``id``, ``prefix``, ``created_at`` and one column
per custom option. Catalogs of older backups store timestamps as strings and may contain duplicates.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, explode, when
from pyspark.sql.types import StringType

from coldshelf.functions.columns import column
from coldshelf.functions.times import parse_catalog_timestamp
from coldshelf.plans.selection import SELECT_ALL, Selection
from coldshelf.relational import anti_join, aggregate_by_keys, union_all
from coldshelf.sources.tables import StoredTable

ENTRY_KEY_COLUMNS = ["backup_name", "chapters", "id"]


def select_entries(
    catalog: DataFrame, chapter: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return a chapter's entries that match the highest-precedence restore option."""
    return catalog.filter(
        (col("chapters") == chapter) & _selection_condition(catalog, selection)
    )


def select_entries_for_requests(
    catalog: DataFrame, chapter: str, requests: Mapping[str, Selection]
) -> DataFrame:
    """Apply `select_entries` for multiple requests in one scan.

    Returns distinct rows of ``request``, ``backup_name`` and ``id``.
    """
    matches = [
        when(_selection_condition(catalog, selection), name)
        for name, selection in requests.items()
    ]
    return (
        select_entries(catalog, chapter)
        .select(explode(array(*matches)).alias("request"), "backup_name", "id")
        .filter(col("request").isNotNull())
        .distinct()
    )


def get_latest_backups(entries: DataFrame) -> DataFrame:
    """Return the maximum ``backup_name`` for each ``id``."""
    return aggregate_by_keys(entries, ["id"], F.max("backup_name").alias("backup_name"))


def normalize_catalog(catalog: DataFrame) -> DataFrame:
    """Parse a text catalog's timestamps and deduplicate it to one row per entry.

    Each entry keeps its earliest timestamp and the minimum of every other column. ``source_rows``
    counts the merged rows, and ``bad_times`` counts those with a null or unparseable timestamp.
    """
    value_columns = [name for name in catalog.columns if name not in ENTRY_KEY_COLUMNS]
    return (
        catalog.withColumn("created_at", _created_at(catalog))
        .groupBy(*ENTRY_KEY_COLUMNS)
        .agg(
            *(F.min(column(name)).alias(name) for name in value_columns),
            count("*").alias("source_rows"),
            count_if(col("created_at").isNull()).alias("bad_times"),
        )
    )


def import_catalogs(catalog: DataFrame, table: StoredTable) -> None:
    """Merge text catalogs into ``table`` via `normalize_catalog`, replacing matching backups."""
    normalized = normalize_catalog(catalog)
    if table.exists():
        normalized = union_all(
            [normalized, anti_join(table.read(), catalog, "backup_name")]
        )
    table.overwrite(normalized)


def _created_at(catalog: DataFrame) -> Column:
    is_string = isinstance(catalog.schema["created_at"].dataType, StringType)
    return (
        parse_catalog_timestamp(col("created_at")) if is_string else col("created_at")
    )


def _selection_condition(catalog: DataFrame, selection: Selection) -> Column:
    return selection.strongest().condition(catalog, "id", _created_at(catalog))
