"""Incremental backup of ids that are new or have changed since their last backup."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_if, least, lit, when

from coldshelf.errors import BookError
from coldshelf.functions.columns import OWNER_COLUMN, column
from coldshelf.operators.backup import backup
from coldshelf.operators.catalog import (
    ENTRY_KEY_COLUMNS,
    get_latest_backups,
    select_entries,
)
from coldshelf.operators.history import (
    HOLDER,
    stored_archives,
    stored_catalogs,
    stored_dumps,
)
from coldshelf.operators.index import deduplicate_index, run_index
from coldshelf.operators.ownership import rows_by_id
from coldshelf.plans.book import Book
from coldshelf.relational import semi_join, anti_join, union_all
from coldshelf.sources.archive import Archive
from coldshelf.sources.database import Database
from coldshelf.sources.tables import StoredTable
from coldshelf.workspace import materialize, materialize_measured


def backup_changes(
    book: Book,
    source: Database,
    destination: str,
    backup_name: str,
    catalog: StoredTable,
    version_columns: Sequence[str],
    older_dumps: DataFrame | None = None,
) -> DataFrame:
    """Archive new and changed ids in full as ``backup_name`` and add them to the global catalog.

    The book must have one chapter. An id has changed if the first step's current rows and its last
    dump have different sets of ``version_columns`` values. Previous dumps are read from under
    ``destination`` and from ``older_dumps``. Backup names must sort chronologically.

    Returns each ``id`` with its ``reason`` ('new', 'changed' or 'unchanged'), its latest
    ``backup_name`` after this run, and the first step's ``row_count`` in that backup.
    """
    if len(book.chapters) != 1 or not book.chapters[0].steps or not book.by_id:
        raise BookError(
            "an incremental backup needs a book by id with one chapter that has steps"
        )
    [chapter] = book.chapters
    step = chapter.steps[0]
    index = deduplicate_index(run_index(source, chapter, book.dates))
    index_columns = [column(name) for name in index.columns]
    if catalog.exists():
        index = index.join(
            get_latest_backups(select_entries(catalog.read(), chapter.name)),
            "id",
            "left",
        )
    else:
        index = index.withColumn("backup_name", lit(None).cast("string"))
    index = materialize(index.withColumnRenamed("id", OWNER_COLUMN))

    current_rows = rows_by_id(source, step.rows, index.select(OWNER_COLUMN))
    previous_dumps = [] if older_dumps is None else [older_dumps]
    if archives := stored_archives(source.spark, destination):
        previous_dumps.append(stored_dumps(archives, chapter.name, step.name))
    previous_rows = (
        semi_join(union_all(previous_dumps), index, *HOLDER)
        if previous_dumps
        else current_rows.limit(0)
    )

    needs_backup = col("reason") != "unchanged"
    plan, metrics = materialize_measured(
        _classify_changes(index, current_rows, previous_rows, version_columns),
        due=count_if(needs_backup),
    )
    if metrics["due"]:
        indexes = {chapter.name: plan.filter(needs_backup).select(index_columns)}
        _add_to_catalog(
            catalog,
            backup(
                book, source, destination, backup_name, extend=True, indexes=indexes
            ),
        )
    return plan.select(
        "id",
        "reason",
        when(needs_backup, backup_name)
        .otherwise(col("backup_name"))
        .alias("backup_name"),
        when(needs_backup, col("live_rows"))
        .otherwise(col("last_rows"))
        .alias("row_count"),
    )


def _classify_changes(
    index: DataFrame,
    current_rows: DataFrame,
    previous_rows: DataFrame,
    version_columns: Sequence[str],
) -> DataFrame:
    version_key = [OWNER_COLUMN, *map(column, version_columns)]
    combined = current_rows.select(*version_key, lit(True).alias("is_live")).union(
        previous_rows.select(*version_key, lit(False))
    )
    comparison = (
        combined.groupBy(*version_key)
        .agg(count_if("is_live").alias("live"), count_if(~col("is_live")).alias("last"))
        .groupBy(OWNER_COLUMN)
        .agg(
            F.sum("live").alias("live_rows"),
            F.sum("last").alias("last_rows"),
            bool_or(least("live", "last") == 0).alias("differs"),
        )
    )
    reason = when(col("backup_name").isNull(), "new").when(col("differs"), "changed")
    return (
        index.join(comparison, OWNER_COLUMN, "left")
        .fillna(0, ["live_rows", "last_rows"])
        .withColumn("reason", reason.otherwise("unchanged"))
        .withColumnRenamed(OWNER_COLUMN, "id")
    )


def _add_to_catalog(catalog: StoredTable, archive: Archive) -> None:
    entries = stored_catalogs([archive])
    if catalog.exists():
        catalog_df = catalog.read()
        created_at = col("created_at").cast(catalog_df.schema["created_at"].dataType)
        existing = catalog_df.filter(col("backup_name") == archive.name)
        entries = anti_join(
            entries.withColumn("created_at", created_at), existing, *ENTRY_KEY_COLUMNS
        )
    catalog.append(entries)
