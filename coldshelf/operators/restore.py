"""The restore command."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from coldshelf.errors import OptionError
from coldshelf.operators.backup import read_table_dump
from coldshelf.operators.conflicts import OnConflict
from coldshelf.operators.ownership import select_distinct_ids
from coldshelf.operators.receipts import Receipt, register_ids
from coldshelf.operators.restore_tasks import (
    RestoreReport,
    RowRestoreTask,
    TableRestoreTask,
    TableWrite,
)
from coldshelf.plans.book import Book, Ownership, Step
from coldshelf.plans.manifest import HOOK, PARTIAL, TABLE
from coldshelf.plans.selection import SELECT_ALL, Selection
from coldshelf.session import run_concurrently
from coldshelf.sources.archive import Archive, Dump
from coldshelf.sources.database import Database, Databases, resolve_database
from coldshelf.workspace import temporary_results


class RestoreUnit(NamedTuple):
    """A table restored from all chapters at once. An empty name represents all full-table dumps."""

    db: str
    name: str


def restore(
    destination: str,
    name: str,
    targets: Databases,
    selection: Selection | DataFrame = SELECT_ALL,
    *,
    on_conflict: OnConflict | str = OnConflict.SKIP_DUMP,
    waves: int = 1,
    again: bool = False,
) -> RestoreReport:
    """Restore the selected ids from the backup ``name`` under ``destination``.

    Before anything is written, all tables are checked for conflicts and all dumps for missing
    files. The file check is skipped for an explicit id list, where only those ids' directories are
    read. Parent tables are restored before their children, and rows shared by several ids are
    restored once. Each table records the dumps it has received, so an interrupted restore can be
    resumed and overlapping restores create no duplicates, even in tables without a key.

    :param selection: selection options, of which only the highest-precedence one applies, or a
        DataFrame with any number of ids in its first column. Ignored for combined backups.
    :param on_conflict: the conflict policy for tables with a key. Hook rows and rows retained by a
        clean never cause a dump to be skipped. Skipping a dump also skips the dumps of the same id
        that link to it. A table without a key receives the multiset difference between the
        archived rows and its existing rows.
    :param waves: the number of append batches per table, which limits the work lost on
        interruption. It does not affect the result.
    :param again: ignore the tables' restore history, for example after rows were lost again.
    """
    if waves < 1:
        raise OptionError("a restore needs at least one wave")
    any_target = (
        targets if isinstance(targets, Database) else next(iter(targets.values()))
    )
    archive = Archive(any_target.spark, destination, name)
    book = archive.book()
    policy = OnConflict(on_conflict)
    report = RestoreReport()
    if not book.by_id and selection != SELECT_ALL:
        report.note(
            f"{name!r} holds all ids together; dates, ids and custom options are ignored"
        )
        selection = SELECT_ALL
    id_lists = {}
    if isinstance(selection, DataFrame):
        ids_df = select_distinct_ids(selection, selection.columns[0])
        selection = SELECT_ALL
        id_lists = {
            x.db: register_ids(resolve_database(targets, x.db), ids_df)
            for x in book.chapters
        }
    runs = archive.runs()
    options = selection.strongest().as_options()
    waves = waves if book.by_id else 1
    units = plan_restore_order(book)
    parents = {
        unit: _get_parent_units(book, unit, units[:i]) for i, unit in enumerate(units)
    }

    def plan_writes(unit: RestoreUnit) -> list[TableWrite]:
        chapters = {chapter.name for chapter in book.chapters if chapter.db == unit.db}
        dumps = [
            d
            for d in archive.dumps()
            if d.chapter in chapters and _unit_name(d) == unit.name
        ]
        receipt = Receipt(
            archive.identity(),
            max(runs),
            options,
            policy,
            unit.name,
            id_list=id_lists.get(unit.db),
        )
        task_args = (
            archive,
            dumps,
            resolve_database(targets, unit.db),
            receipt,
            again,
            report,
        )
        if not unit.name:
            return list(TableRestoreTask(*task_args).writes())
        return list(
            RowRestoreTask(*task_args).writes(
                waves, [parent.name for parent in parents[unit]]
            )
        )

    def may_skip_dumps(unit: RestoreUnit) -> bool:
        table_exists = bool(unit.name) and resolve_database(targets, unit.db).has_table(
            unit.name
        )
        policy_may_skip = policy == OnConflict.IN_ORDER or (
            policy == OnConflict.SKIP_DUMP and table_exists
        )
        return policy_may_skip or any(map(may_skip_dumps, parents[unit]))

    with temporary_results(archive.spark):
        if options["ids"] is None:
            run_concurrently(
                archive.spark,
                (partial(archive.check, dump) for dump in archive.dumps()),
            )
        plans: dict[RestoreUnit, list[TableWrite]] = {}
        while pending := [unit for unit in units if unit not in plans]:
            blocking = set(filter(may_skip_dumps, pending))
            ready = [unit for unit in pending if blocking.isdisjoint(parents[unit])]
            planned = run_concurrently(
                archive.spark, (partial(plan_writes, unit) for unit in ready)
            )
            plans.update(zip(ready, planned, strict=True))
        for unit in units:
            _apply_writes(
                plans[unit], resolve_database(targets, unit.db), again, report
            )
    return report


def _apply_writes(
    writes: list[TableWrite], target: Database, again: bool, report: RestoreReport
) -> None:
    """Run the appends in order, then create all new tables concurrently."""
    appends, creates = (
        [x for x in writes if bool(x.definition) == is_new] for is_new in (False, True)
    )
    counts = [write.apply(target, again) for write in appends]
    counts += run_concurrently(
        target.spark, (partial(write.apply, target, again) for write in creates)
    )
    for write, count in zip(appends + creates, counts, strict=True):
        report.rows_written[write.table] = (
            report.rows_written.get(write.table, 0) + count
        )


def restore_table(destination: str, name: str, target: Database, table: str) -> int:
    """Append a single-table dump to ``table`` by column position; return the number of rows."""
    return target.append(table, read_table_dump(target.spark, destination, name))


def plan_restore_order(book: Book) -> list[RestoreUnit]:
    """Return the units in restore order: hooks in reverse, then steps.

    By-id backups restore their table steps last. A step never precedes a step it links to. A table
    populated by several chapters appears once, so their shared rows are not duplicated.
    """
    order: list[RestoreUnit] = []
    for chapter in book.chapters:
        steps = [
            x
            for step in chapter.steps
            for x in _order_parents_first(step, chapter.steps)
        ]
        steps.sort(key=lambda step: book.by_id and step.type == TABLE)
        names = (
            "" if step.type == TABLE else step.name
            for step in [*book.hooks[::-1], *steps]
        )
        units = [RestoreUnit(chapter.db, name) for name in dict.fromkeys(names)]
        for i, unit in enumerate(units):
            if unit not in order:
                successor_positions = [
                    order.index(later) for later in units[i:] if later in order
                ]
                order.insert(min(successor_positions, default=len(order)), unit)
    return order


def _order_parents_first(step: Step, steps: Sequence[Step]) -> list[Step]:
    links = step.rows.links if isinstance(step.rows, Ownership) else ()
    other_steps = [other for other in steps if other != step]
    parents = (
        other
        for other in other_steps
        if any(other.name == x.parent.table for x in links)
    )
    return [
        *(
            ancestor
            for parent in parents
            for ancestor in _order_parents_first(parent, other_steps)
        ),
        step,
    ]


def _get_parent_units(
    book: Book, unit: RestoreUnit, preceding: Sequence[RestoreUnit]
) -> list[RestoreUnit]:
    """Return the ``preceding`` units that any step of ``unit`` links to."""
    steps = (
        step
        for chapter in book.chapters
        if chapter.db == unit.db
        for step in chapter.steps
    )
    rules = [
        x.rows for x in steps if x.name == unit.name and isinstance(x.rows, Ownership)
    ]
    linked_units = {
        RestoreUnit(unit.db, link.parent.table) for rule in rules for link in rule.links
    }
    return [other for other in preceding if other in linked_units]


def _unit_name(dump: Dump) -> str:
    return dump.table if dump.kind in (PARTIAL, HOOK) else ""
