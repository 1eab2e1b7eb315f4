"""Delete archived rows from the source database after verifying the archive contains them."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coldshelf.errors import BookError, OptionError, VerificationError
from coldshelf.functions.columns import OWNER_COLUMN, column, row_checksum
from coldshelf.operators.ownership import matches, rows_together
from coldshelf.plans.book import Book, Link, Ownership, SqlRows, Step
from coldshelf.plans.manifest import HOOK, TABLE
from coldshelf.plans.templates import find_placeholders
from coldshelf.relational import distinct_keys, anti_join, union_all
from coldshelf.session import run_concurrently
from coldshelf.sources.archive import (
    CLEANED,
    CLEANING,
    LISTING,
    WHOLE,
    Archive,
    Dump,
    RunMetadata,
)
from coldshelf.sources.database import (
    MATCH_VALUE_COLUMN,
    TABLE_NAME_COLUMN,
    Database,
    Databases,
    Deletion,
    ColumnMatch,
    RowMatch,
    resolve_database,
    surviving_rows,
)

log = logging.getLogger(__name__)

StepForIds = tuple[Step, DataFrame]


def require_cleanable(book: Book, sources: Databases) -> None:
    """Raise if a source database is append-only or a delete template cannot be executed."""
    for chapter in book.chapters:
        source = resolve_database(sources, chapter.db)
        if not source.can_remove_rows:
            raise OptionError(f"the database {chapter.db!r} cannot be cleaned")
        for step in book.steps_and_hooks(chapter):
            if step.type == TABLE or not isinstance(step.deletes, SqlRows):
                continue
            if "ID_LIST" not in find_placeholders(step.deletes.sql):
                raise BookError(
                    f"what {step.name!r} deletes does not depend on the list of ids"
                )
            if len(source.key(step.name)) != 1 and not source.can_match_whole_rows:
                raise BookError(
                    f"to clean {step.name!r}, state its 'deletes' in the manifest"
                )


def verify_rows(
    stored: DataFrame, selected: DataFrame, what: str, *, allow_surplus: bool = False
) -> None:
    """Raise `VerificationError` unless ``stored`` matches ``selected``, including duplicates.

    Compares row counts and sums of row hashes, which avoids a shuffle. With ``allow_surplus``,
    ``stored`` may contain extra rows, so counts are compared per hash instead.
    """

    def weighted_hashes(df: DataFrame, weight: int) -> DataFrame:
        return df.select(row_checksum(df).alias("hash"), lit(weight).alias("weight"))

    hashes = weighted_hashes(stored, 1).union(weighted_hashes(selected, -1))
    if allow_surplus:
        count_diffs = hashes.groupBy("hash").agg(F.sum("weight").alias("rows"))
        is_verified = count_diffs.filter(col("rows") < 0).count() == 0
    else:
        signed_hash = col("hash").cast("decimal(26,0)") * col("weight").cast(
            "decimal(1,0)"
        )
        is_verified = not any(hashes.agg(F.sum("weight"), F.sum(signed_hash)).first())
    if not is_verified:
        raise VerificationError(
            f"the archive does not match the rows selected for {what}"
        )


def clean_sources(
    book: Book,
    sources: Databases,
    archive: Archive,
    run: RunMetadata,
    selected: Mapping[Dump, DataFrame],
) -> None:
    """Verify a finished run against ``selected``, then delete those rows and drop whole tables.

    An interrupted cleanup has already deleted some rows, so on resume the archive may contain
    more rows than are currently selected.
    """
    is_resumed = archive.has_mark(run, CLEANING)
    dumps = [dump for dump in archive.dumps() if dump in selected]
    checks = [
        partial(
            verify_rows,
            archive.written(run, dump),
            selected[dump],
            "/".join(dump.path),
            allow_surplus=is_resumed,
        )
        for dump in dumps
    ]
    run_concurrently(
        archive.spark, checks + _build_delete_checks(book, sources, archive, run)
    )

    log.info("%s: all dumps match their source, which is now cleaned", archive.folder)
    archive.set_mark(run, CLEANING)
    for source in dict.fromkeys(
        resolve_database(sources, chapter.db) for chapter in book.chapters
    ):
        chapters = [
            c for c in book.chapters if resolve_database(sources, c.db) is source
        ]
        _clean_database(
            replace(book, chapters=tuple(chapters)), source, archive, run, dumps
        )
    archive.set_mark(run, CLEANED)


def plan_deletions(
    source: Database, steps: Sequence[StepForIds], hooks: Sequence[StepForIds]
) -> list[Deletion]:
    """Plan deletions in child-first order, excluding parent rows that are still referenced."""

    def build_step_deletion(step: Step, ids: DataFrame) -> Deletion:
        rule = step.deletes
        if isinstance(rule, Ownership):
            return Deletion(
                rule.table, matches(source, rule, ids, measure=True), rule.where
            )
        return _build_deletion(source, step.name, rows_together(source, rule, ids))

    def get_referenced_keys(link: Link, alias: str) -> DataFrame:
        table = link.parent.table
        remaining = surviving_rows(
            source.read(table), (d for d in deletions if d.table == table)
        )
        return remaining.select(column(link.parent_column).alias(alias))

    deletions = [
        build_step_deletion(*step)
        for step in sorted(steps, key=lambda step: -_link_depth(step[0]))
    ]
    for hook, ids in sorted(hooks, key=lambda hook: _link_depth(hook[0])):
        rule = hook.deletes
        if isinstance(rule, SqlRows):
            rows = rows_together(source, rule, ids)
            for link in hook.rows.links if isinstance(hook.rows, Ownership) else ():
                rows = anti_join(
                    rows, get_referenced_keys(link, link.column), link.column
                )
            deletions.append(_build_deletion(source, hook.name, rows))
            continue
        conditions = matches(source, rule, ids)
        for i, link in enumerate(rule.links, start=len(rule.owners)):
            unreferenced = anti_join(
                conditions[i].values,
                get_referenced_keys(link, MATCH_VALUE_COLUMN),
                MATCH_VALUE_COLUMN,
            )
            conditions[i] = ColumnMatch(link.column, unreferenced).measured()
        deletions.append(Deletion(rule.table, conditions, rule.where))
    return deletions


def _link_depth(step: Step) -> int:
    """Count the links from the id to a step's rows. Custom SQL, usually a join, counts as one."""
    rules = [rule for rule in (step.deletes, step.rows) if isinstance(rule, Ownership)]
    return rules[0].distance if rules else 1


def _build_deletion(source: Database, table: str, rows: DataFrame) -> Deletion:
    """Build a deletion that matches on the table's single-column key, or else on the full row."""
    key = source.key(table)
    if len(key) != 1:
        return Deletion(table, [RowMatch(rows)])
    return Deletion(
        table,
        [
            ColumnMatch(
                *key, rows.select(column(*key).alias(MATCH_VALUE_COLUMN))
            ).measured()
        ],
    )


def _build_delete_checks(
    book: Book, sources: Databases, archive: Archive, run: RunMetadata
) -> list[partial]:
    """Build checks that steps with a separate delete rule only delete rows they have archived."""
    return [
        partial(
            verify_rows,
            archive.written(
                run, Dump(chapter.name, step.name, step.type, step.name)
            ).drop(OWNER_COLUMN),
            rows_together(
                resolve_database(sources, chapter.db),
                step.deletes,
                archive.ids(run, chapter.name),
            ),
            f"deletion by {chapter.name}/{step.name}",
            allow_surplus=True,
        )
        for chapter in book.chapters
        for step in book.steps_and_hooks(chapter)
        if step.type != TABLE and step.deletes not in (None, step.rows)
    ]


def _clean_database(
    book: Book,
    source: Database,
    archive: Archive,
    run: RunMetadata,
    verified_dumps: list[Dump],
) -> None:
    """Clean one database. A step shared by several chapters runs once for their combined ids."""
    steps = defaultdict(list)
    hooks = defaultdict(list)
    listings = []
    for chapter in book.chapters:
        for step in filter(lambda step: step.deletes, book.steps_and_hooks(chapter)):
            if step.type != TABLE:
                (hooks if step.type == HOOK else steps)[step].append(chapter.name)
                continue
            for dump in (
                d
                for d in verified_dumps
                if (d.chapter, d.step) == (chapter.name, step.name)
            ):
                if dump.kind == WHOLE:
                    source.drop(dump.table)
                elif dump.kind == LISTING:
                    listings.append(archive.written(run, dump))

    def with_ids(chapters_by_step: dict[Step, list[str]]) -> list[StepForIds]:
        return [
            (step, archive.ids(run, *chapters))
            for step, chapters in chapters_by_step.items()
        ]

    member_deletions = (
        _build_member_deletions(source, union_all(listings)) if listings else []
    )
    source.delete(
        member_deletions + plan_deletions(source, with_ids(steps), with_ids(hooks))
    )


def _build_member_deletions(source: Database, table_names: DataFrame) -> list[Deletion]:
    values = distinct_keys(
        table_names.select(col(TABLE_NAME_COLUMN).alias(MATCH_VALUE_COLUMN)),
        MATCH_VALUE_COLUMN,
    )
    conditions = [ColumnMatch(TABLE_NAME_COLUMN, values)]
    family = source.family
    return [
        Deletion(family.rows, conditions),
        Deletion(family.listing, conditions, family.listed_where),
    ]
