"""Erase ids from backups, for example to fulfill data deletion requests.

Erased rows are no longer readable, but physically remain in the superseded files.
`Archive.purge` deletes the ones this run wrote, and lists older ones for their owner to handle.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coldshelf.errors import ArchiveError
from coldshelf.functions.columns import OWNER_COLUMN, column, quote_text
from coldshelf.plans.book import Link, Ownership, Step
from coldshelf.plans.manifest import HOOK, MANIFEST_FILE, PARTIAL, TABLE
from coldshelf.relational import skew_aware_join, semi_join, clear_partitioning
from coldshelf.sources.archive import (
    LISTING,
    MEMBERS,
    NAMES,
    RUN_COLUMN,
    WHOLE,
    Archive,
    Dump,
)
from coldshelf.sources.database import (
    MATCH_VALUE_COLUMN,
    TABLE_NAME_COLUMN,
    Database,
    Deletion,
    ColumnMatch,
    surviving_rows,
)
from coldshelf.workspace import temporary_results, materialize_keys_if_large


def erase_from_tables(
    store: Database,
    chapter: str,
    ids: DataFrame,
    catalog_table: str,
    dumps_table: str,
    id_columns: Sequence[str],
) -> None:
    """Erase ids from the catalog table and the dumps table shared by all backups.

    An archived row is deleted if any of its ``id_columns`` contains an erased id, regardless of
    which id owns the dump. The catalog is updated first, so it never references deleted rows.
    """
    store.delete(
        [
            _build_entry_deletion(catalog_table, chapter, ids),
            _rows(dumps_table, id_columns, ids),
        ]
    )


def erase_from_archive(
    archive: Archive, chapter: str, ids: DataFrame, id_columns: Sequence[str] = ()
) -> None:
    """Erase ids from one chapter of a per-id backup, as `erase_from_tables` does.

    Deletes cascade along the book's links to any depth, regardless of which id owns the dump.
    A whole table is erased once no remaining id references it. Children are deleted before their
    parents, so an interrupted erasure can be completed by rerunning it.
    """
    if not archive.book().by_id:
        raise ArchiveError(f"{archive.name!r} does not record which id owns which row")
    if chapter not in {c.name for c in archive.book().chapters}:
        raise ArchiveError(f"{archive.name!r} has no chapter {chapter!r}")
    if not archive.has_mark(archive.last_run(), MANIFEST_FILE):
        raise ArchiveError(f"finish the open run of {archive.name!r} first")

    book = archive.book()
    dumps = archive.dumps(chapter=chapter)
    [steps] = [book.steps_and_hooks(c) for c in book.chapters if c.name == chapter]
    rows_by_dump = {dump: archive.table(dump).read() for dump in dumps}

    def get_parents(dump: Dump) -> list[tuple[Link, Dump]]:
        links = (
            link
            for step in steps
            if step.name == dump.step
            for link in _get_parent_links(step)
        )
        row_dumps = [
            other for other in dumps if other.kind in (PARTIAL, HOOK) and other != dump
        ]
        return [
            (link, x)
            for link in links
            for x in row_dumps
            if x.table == link.parent.table
        ]

    def drop_erased_rows(
        dump: Dump, rows: DataFrame, visited: tuple[Dump, ...] = ()
    ) -> DataFrame:
        match_columns = [
            name for name in (OWNER_COLUMN, *id_columns) if name in rows.columns
        ]
        rows = surviving_rows(rows, [_rows(chapter, match_columns, ids)])
        for link, parent in get_parents(dump):
            if parent not in visited:
                erased_keys = get_erased_parent_keys(link, parent, (*visited, dump))
                rows = skew_aware_join(
                    rows, erased_keys, erased_keys.columns, "left_anti"
                )
        return rows

    @cache
    def get_erased_parent_keys(
        link: Link, parent: Dump, visited: tuple[Dump, ...]
    ) -> DataFrame:
        join_keys = [
            OWNER_COLUMN,
            RUN_COLUMN,
            column(link.parent_column).alias(link.column),
        ]
        remaining_keys = drop_erased_rows(parent, rows_by_dump[parent], visited).select(
            join_keys
        )
        erased_keys = rows_by_dump[parent].select(join_keys).subtract(remaining_keys)
        return materialize_keys_if_large(
            clear_partitioning(erased_keys, erased_keys.columns)
        )

    def get_depth(dump: Dump) -> int:
        return max(
            (link.parent.distance + 1 for link, _ in get_parents(dump)), default=0
        )

    archive.rewrite_catalog(
        partial(
            surviving_rows, deletions=[_build_entry_deletion("catalog", chapter, ids)]
        )
    )
    for dump in sorted(
        dumps, key=lambda dump: (dump.kind in (MEMBERS, WHOLE), -get_depth(dump))
    ):
        row_filter = partial(drop_erased_rows, dump)
        if dump.kind in (MEMBERS, WHOLE):
            names_kind = LISTING if dump.kind == MEMBERS else NAMES
            [names_dump] = archive.dumps(
                chapter=chapter, step=dump.step, kind=names_kind
            )
            row_filter = partial(
                _filter_referenced_rows, archive.read(names_dump), dump.kind, dump.table
            )
        with temporary_results(archive.spark):
            archive.rewrite(dump, row_filter)


def _get_parent_links(step: Step) -> tuple[Link, ...]:
    """Return a step's links to its parent rows. A whole table links to the row that names it."""
    if not isinstance(step.rows, Ownership):
        return ()
    if step.type != TABLE:
        return step.rows.links
    return (
        (Link(TABLE_NAME_COLUMN, step.rows, step.names_column),)
        if step.names_column
        else ()
    )


def _filter_referenced_rows(
    names: DataFrame, kind: str, table: str, rows: DataFrame
) -> DataFrame:
    if kind == MEMBERS:
        return semi_join(rows, names, TABLE_NAME_COLUMN, RUN_COLUMN)
    return semi_join(rows, names.filter(col(TABLE_NAME_COLUMN) == table), RUN_COLUMN)


def _rows(table: str, id_columns: Sequence[str], ids: DataFrame) -> Deletion:
    erased_ids = ids.select(col(OWNER_COLUMN).alias(MATCH_VALUE_COLUMN))
    return Deletion(table, [ColumnMatch(name, erased_ids) for name in id_columns])


def _build_entry_deletion(table: str, chapter: str, ids: DataFrame) -> Deletion:
    chapter_filter = f"chapters = {quote_text(chapter)}"
    return Deletion(table, _rows(table, ["id"], ids).matches, chapter_filter)
