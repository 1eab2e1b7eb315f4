"""The backup command."""

from __future__ import annotations

import hashlib
import json
import logging
from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldshelf.errors import ArchiveError
from coldshelf.functions.columns import OWNER_COLUMN, column
from coldshelf.operators.clean import clean_sources, require_cleanable
from coldshelf.operators.index import build_catalog_entries, run_index, select_index
from coldshelf.operators.ownership import rows_by_id, rows_together, tables_by_id
from coldshelf.plans.book import Book, Chapter, Step
from coldshelf.plans.manifest import MANIFEST_FILE, TABLE
from coldshelf.plans.selection import SELECT_ALL, Selection
from coldshelf.relational import semi_join, union_all
from coldshelf.session import run_concurrently
from coldshelf.sources.archive import (
    CLEANED,
    CLEANING,
    LISTING,
    MEMBERS,
    NAMES,
    WHOLE,
    Archive,
    Dump,
    RunMetadata,
)
from coldshelf.sources.database import (
    TABLE_NAME_COLUMN,
    Database,
    Databases,
    resolve_database,
)
from coldshelf.sources.storage import Location, validate_destination
from coldshelf.sources.tables import StoredTable
from coldshelf.workspace import UNKNOWN_BYTES, estimate_size_bytes, temporary_results

log = logging.getLogger(__name__)


def backup(
    book: Book,
    sources: Databases,
    destination: str,
    name: str,
    selection: Selection = SELECT_ALL,
    *,
    clean: bool = False,
    extend: bool = False,
    indexes: Mapping[str, DataFrame] | None = None,
    batch: str | None = None,
) -> Archive:
    """Archive the data owned by the selected ids as the backup ``name`` under ``destination``.

    The ids are snapshotted first, then all dumps are written concurrently, followed by the catalog
    and the manifest. To resume an interrupted run, call again with the same arguments. A new run
    under an existing name overwrites the dumps for its own ids and starts a new catalog.

    :param selection: dates, ids and custom options. Its dates override the book's.
    :param clean: afterwards, verify every dump against its source and delete the archived rows.
    :param extend: append to the catalog of earlier runs instead of replacing it.
    :param indexes: DataFrames that override chapter indexes, keyed by chapter name.
    :param batch: an idempotency key. Repeating the last completed call with its key is a no-op.
    """
    spark = resolve_database(sources, book.chapters[0].db).spark
    archive = Archive(spark, destination, name)
    selection = selection.with_default_dates(book.dates)
    if selection.end and not selection.start:
        log.warning("an end date without a start date filters nothing")
    if clean:
        require_cleanable(book, sources)
    if extend:
        _require_extendable(book, archive)

    request_hash = _hash_request(
        book.to_manifest(), selection.as_options(), clean, extend, batch
    )
    can_resume = batch is not None or not indexes
    run = _find_resumable_run(
        archive, request_hash if can_resume else None, is_labelled=batch is not None
    )
    if run is None:
        selection = selection.at()
        entries = _build_catalog_entries(book, sources, name, selection, indexes or {})
        run = archive.begin_run(
            request_hash, selection, entries, extend, _max_table_size(book, sources)
        )

    with temporary_results(spark):
        dumps = select_dumps(book, sources, archive, run)
        log.info(
            "%s: %d dumps for %d ids", archive.folder, len(dumps), run.entries.row_count
        )
        run_concurrently(
            spark, (partial(archive.write, run, *item) for item in dumps.items())
        )
        _store_definitions(book, sources, archive, run, list(dumps))
        archive.finish_run(run, book, list(dumps))
        if clean:
            clean_sources(book, sources, archive, run, dumps)
    return archive


def select_dumps(
    book: Book, sources: Databases, archive: Archive, run: RunMetadata
) -> dict[Dump, DataFrame]:
    """Build the DataFrame to write for each dump in a run."""
    dumps = {}
    select_owned_rows = rows_by_id if book.by_id else rows_together
    for chapter in book.chapters:
        source = resolve_database(sources, chapter.db)
        ids = archive.ids(run, chapter.name)
        for step in book.steps_and_hooks(chapter):
            if step.type == TABLE:
                dumps |= _plan_table_dumps(source, chapter, step, ids)
            else:
                dump = Dump(chapter.name, step.name, step.type, step.name)
                dumps[dump] = select_owned_rows(source, step.rows, ids)
    return dumps


def backup_table(df: DataFrame, destination: str, name: str) -> int:
    """Write a full table to the dump ``name``, overwriting it, and return the row count."""
    return _get_dump_table(df.sparkSession, destination, name).overwrite(df)


def read_table_dump(spark: SparkSession, destination: str, name: str) -> DataFrame:
    """Read a dump written by `backup_table`, using the schema stored with it."""
    return _get_dump_table(spark, destination, name).read()


def _get_dump_table(spark: SparkSession, destination: str, name: str) -> StoredTable:
    validate_destination(destination)
    return StoredTable(Location(spark, destination).named(name))


def _hash_request(*request: object) -> str:
    return hashlib.sha256(json.dumps(request).encode()).hexdigest()


def _require_extendable(book: Book, archive: Archive) -> None:
    if not book.by_id:
        raise ArchiveError("only a backup by id can be extended")
    if archive.exists() and replace(archive.book(), dates=book.dates) != book:
        raise ArchiveError(f"{archive.name!r} was made with another book")


def _find_resumable_run(
    archive: Archive, request_hash: str | None, is_labelled: bool
) -> RunMetadata | None:
    last_run = archive.last_run()
    if last_run is None:
        return None
    clean_started = archive.has_mark(last_run, CLEANING)
    is_complete = archive.has_mark(
        last_run, CLEANED if clean_started else MANIFEST_FILE
    )
    if last_run.request == request_hash and (is_labelled or not is_complete):
        return last_run
    if clean_started:
        raise ArchiveError(
            f"{archive.name!r} holds the only copy of cleaned rows; use a new name"
        )
    return None


def _max_table_size(book: Book, sources: Databases) -> int:
    """Return the largest known size of any step's source table, an upper bound on its dump size."""
    sizes = [0]
    for chapter in book.chapters if book.by_id else ():
        source = resolve_database(sources, chapter.db)
        tables = filter(
            source.has_table, (step.name for step in book.steps_and_hooks(chapter))
        )
        sizes += [estimate_size_bytes(source.read(table)) for table in tables]
    return max(size for size in sizes if size < UNKNOWN_BYTES)


def _store_definitions(
    book: Book,
    sources: Databases,
    archive: Archive,
    run: RunMetadata,
    dumps: list[Dump],
) -> None:
    databases = {
        chapter.name: resolve_database(sources, chapter.db) for chapter in book.chapters
    }
    for dump in dumps:
        if dump.kind == WHOLE:
            archive.define(dump, run, databases[dump.chapter].definition(dump.table))


def _build_catalog_entries(
    book: Book,
    sources: Databases,
    backup_name: str,
    selection: Selection,
    indexes: Mapping[str, DataFrame],
) -> DataFrame:
    def get_index(chapter: Chapter) -> DataFrame:
        if chapter.name in indexes:
            return select_index(indexes[chapter.name], selection)
        return run_index(resolve_database(sources, chapter.db), chapter, selection)

    return union_all(
        build_catalog_entries(
            get_index(chapter), backup_name, chapter.name, selection.custom
        )
        for chapter in book.chapters
    )


def _plan_table_dumps(
    source: Database, chapter: Chapter, step: Step, ids: DataFrame
) -> dict[Dump, DataFrame]:
    """Plan a table step's dumps. Tables shared by ids are stored once; unknown ones are skipped."""
    make_dump = partial(Dump, chapter.name, step.name)
    table_refs = tables_by_id(source, step, ids)
    dumps = {}
    is_stored = col(TABLE_NAME_COLUMN).isin(
        [] if step.members_only else source.table_names()
    )
    if not step.members_only:
        dumps[make_dump(NAMES, None)] = table_refs.filter(is_stored)
        for (table,) in sorted(
            table_refs.filter(is_stored).select(TABLE_NAME_COLUMN).distinct().collect()
        ):
            dumps[make_dump(WHOLE, table)] = source.read(table)
    if family := source.family:
        members = source.members()
        member_refs = table_refs.filter(~is_stored).join(members, TABLE_NAME_COLUMN)
        dumps[make_dump(LISTING, family.listing)] = member_refs.select(
            OWNER_COLUMN, *map(column, members.columns)
        )
        member_rows = semi_join(
            source.read(family.rows), member_refs, TABLE_NAME_COLUMN, measure=True
        )
        dumps[make_dump(MEMBERS, family.rows)] = member_rows
    return dumps
