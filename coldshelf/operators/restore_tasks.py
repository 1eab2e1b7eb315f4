"""Plan which archived rows a restore writes to each table."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc, lit

from coldshelf.errors import KeyConflictError, TableError
from coldshelf.functions.columns import OWNER_COLUMN, column, comparable_row_struct
from coldshelf.operators.conflicts import OnConflict, Resolution, resolve
from coldshelf.operators.receipts import Receipt
from coldshelf.plans.book import Ownership, Step
from coldshelf.plans.manifest import HOOK
from coldshelf.relational import (
    skew_aware_join,
    distinct_keys,
    get_first_per_key,
    semi_join,
    anti_join,
    except_all,
    union_all,
)
from coldshelf.sources.archive import (
    CLEANING,
    LISTING,
    MEMBERS,
    NAMES,
    RUN_COLUMN,
    WHOLE,
    Archive,
    Dump,
    HashShard,
)
from coldshelf.sources.database import TABLE_NAME_COLUMN, Database, TableDefinition
from coldshelf.sources.schemas import align_by_position
from coldshelf.workspace import (
    materialize,
    materialize_keys,
    materialize_measured,
    shuffle_unless_small,
)

log = logging.getLogger(__name__)

_CHAPTER = "shelf_chapter"
_ROW_IDENTITY = "shelf_row"
_IS_RESTORED = "shelf_is_back"
_DUMP_KEY_COLUMNS = [OWNER_COLUMN, _CHAPTER]
_STEP = "shelf_step"
_TABLE_COPY_COLUMNS = [TABLE_NAME_COLUMN, RUN_COLUMN, _CHAPTER, _STEP]


@dataclass
class RestoreReport:
    """Summary of a restore.

    ``rows_written`` holds the row count per table, in restore order. For tables where dumps may
    have been skipped, ``skipped`` holds the ``id`` and ``reason`` of each skipped dump.
    """

    rows_written: dict[str, int] = field(default_factory=dict)
    skipped: dict[str, DataFrame] = field(default_factory=dict)
    notes: list[str] = field(default_factory=list)

    def note(self, message: str) -> None:
        log.warning(message)
        self.notes.append(message)


class TableWrite(NamedTuple):
    """A batch of rows written to a table in one operation, together with its receipt.

    If ``definition`` is set, a new table is created. Newly ``skipped`` dumps are recorded before
    the rows are written.
    """

    table: str
    rows: DataFrame
    receipt: Receipt
    replaces: bool = False
    definition: TableDefinition | None = None
    skipped: DataFrame | None = None

    def apply(self, target: Database, ignore_history: bool) -> int:
        if self.definition:
            return target.create(self.table, self.definition, self.rows)
        if self.skipped is not None and not ignore_history:
            self.receipt.note_skipped(target, self.skipped)
        write_fn = target.upsert if self.replaces else target.append
        return write_fn(
            self.table, self.rows, None if ignore_history else self.receipt.label()
        )


@dataclass(frozen=True)
class _RestoreTask:
    """The dumps of one `RestoreUnit`, with their target database and restore options."""

    archive: Archive
    dumps: list[Dump]
    target: Database
    receipt: Receipt
    again: bool
    report: RestoreReport

    def _covered(self, catalog_df: DataFrame, *receipts: Receipt) -> Column:
        """Build a predicate matching the catalog rows covered by any of the receipts."""
        return reduce(
            or_,
            (receipt.covers(catalog_df, self.target) for receipt in receipts),
            lit(False),
        )


class RowRestoreTask(_RestoreTask):
    """Plans the restore of a step or hook.

    Deduplication and conflict resolution run on claims: pairs of a row identity and a dump that
    contains the row. The full rows are then filtered by a single semi join on the selected claims.
    """

    def writes(
        self, num_batches: int, parent_tables: Sequence[str]
    ) -> Iterator[TableWrite]:
        """Yield the pending writes. The ``parent_tables`` must already have been planned."""
        table = self.receipt.table
        key_columns = self.target.key(table)
        by_id = self.archive.book().by_id
        is_upsert = bool(key_columns) and self.receipt.policy == OnConflict.OVERWRITE
        num_batches = 1 if is_upsert else num_batches
        prior_receipts = self._received()
        prior_skips = [] if self.again else self.receipt.noted_skips(self.target)
        self._report_skipped(prior_skips)
        shard_receipts = (
            replace(self.receipt, share=HashShard(i, num_batches))
            for i in range(num_batches)
        )
        pending_receipts = [
            receipt for receipt in shard_receipts if receipt not in prior_receipts
        ]
        if not pending_receipts or (prior_receipts and not by_id):
            self.report.note(f"table {table!r} has received these dumps before")
            return

        target_df = self.target.read(table) if self.target.has_table(table) else None
        partition_filter = self._reach([self.receipt, *prior_receipts])
        archived_df = self._read(target_df, partition_filter)
        identity = self._identity(archived_df, key_columns)
        selected_df = None
        new_skips = self._orphaned(parent_tables, prior_skips)
        if (
            by_id
            or prior_skips
            or new_skips
            or len(self.dumps) > 1
            or _has_overlapping_keys(archived_df, target_df, key_columns)
        ):
            claims_df = archived_df.select(
                identity.alias(_ROW_IDENTITY), *_DUMP_KEY_COLUMNS
            )
            claims_df = self._claims(
                claims_df if key_columns else _count_duplicates(claims_df),
                prior_receipts,
            )
            if all_skips := prior_skips + new_skips:
                claims_df = anti_join(claims_df, union_all(all_skips), OWNER_COLUMN)
            if key_columns:
                target_keys_df = (
                    None
                    if target_df is None
                    else target_df.select(identity.alias(_ROW_IDENTITY))
                )
                resolution = self._choose_by_key(
                    claims_df, target_keys_df, is_resumed=bool(prior_receipts)
                )
                selected_df = resolution.rows.select(_ROW_IDENTITY, *_DUMP_KEY_COLUMNS)
                new_skips.append(resolution.skipped)
            else:
                selected_df = _choose_dumps_without_key(claims_df)
            selected_df = materialize_keys(selected_df)
        self._report_skipped(prior_skips + new_skips)
        new_skips_df = (
            union_all(new_skips)
            if new_skips and not union_all(new_skips).isEmpty()
            else None
        )
        existing_df = (
            None
            if key_columns or target_df is None
            else _find_existing_rows(target_df, archived_df, selected_df, identity)
        )

        for receipt in pending_receipts:
            batch_df = (
                archived_df
                if num_batches == 1
                else self._read(target_df, partition_filter, receipt.share)
            )
            if selected_df is not None:
                batch_df = batch_df.withColumn(_ROW_IDENTITY, identity).join(
                    selected_df, [_ROW_IDENTITY, *_DUMP_KEY_COLUMNS], "left_semi"
                )
            batch_df = batch_df.drop(_ROW_IDENTITY, *_DUMP_KEY_COLUMNS)
            if existing_df is not None:
                batch_df = except_all(batch_df, existing_df)
            yield TableWrite(table, batch_df, receipt, is_upsert, skipped=new_skips_df)
            new_skips_df = None

    def _received(self) -> list[Receipt]:
        """Return this backup's earlier receipts. Changing the policy retries skipped dumps."""
        current = self.receipt
        labels = () if self.again else self.target.batches(self.receipt.table)
        return [
            prior
            for prior in Receipt.from_labels(labels)
            if (prior.backup, prior.table, prior.policy)
            == (current.backup, current.table, current.policy)
        ]

    def _orphaned(
        self, parent_tables: Sequence[str], prior_skips: list[DataFrame]
    ) -> list[DataFrame]:
        """Return any dumps that are newly skipped because a parent dump was skipped."""
        parent_skips = [
            self.report.skipped[table]
            for table in parent_tables
            if table in self.report.skipped
        ]
        if not parent_skips or union_all(parent_skips).isEmpty():
            return []
        ids_df = (
            union_all(parent_skips).select(col("id").alias(OWNER_COLUMN)).distinct()
        )
        ids_df = (
            anti_join(ids_df, *prior_skips, OWNER_COLUMN) if prior_skips else ids_df
        )
        return [ids_df.withColumn("reason", lit("parent_skipped"))]

    def _report_skipped(self, skips: list[DataFrame]) -> None:
        if skips:
            self.report.skipped[self.receipt.table] = union_all(skips).toDF(
                "id", "reason"
            )

    def _reach(self, receipts: list[Receipt]) -> dict[str, set[str] | None]:
        """Build a partition pruning filter: the ids if all are explicit, otherwise their buckets."""
        id_lists = [receipt.options["ids"] for receipt in receipts]
        if None not in id_lists:
            return {"ids": set().union(*id_lists)}
        catalog_df = self.archive.catalog()
        entries_df = catalog_df.filter(self._covered(catalog_df, *receipts))
        return {"buckets": self.archive.buckets_of(entries_df)}

    def _read(
        self,
        target_df: DataFrame | None,
        partition_filter: dict,
        shard: HashShard | None = None,
    ) -> DataFrame:
        """Read the dumps, aligned to the target schema and tagged with their owner and chapter."""
        dump_dfs = []
        for dump in self.dumps:
            df = self.archive.read(dump, share=shard, **partition_filter).drop(
                RUN_COLUMN
            )
            if OWNER_COLUMN not in df.columns:
                df = df.withColumn(OWNER_COLUMN, lit(dump.chapter))
            if target_df is not None:
                df = align_by_position(df, target_df.schema, carry=[OWNER_COLUMN])
            dump_dfs.append(df.withColumn(_CHAPTER, lit(dump.chapter)))
        return union_all(dump_dfs)

    def _steps(self) -> list[Step]:
        book = self.archive.book()
        steps = (
            step for chapter in book.chapters for step in book.steps_and_hooks(chapter)
        )
        return [step for step in steps if step.name == self.receipt.table]

    def _policy(self) -> OnConflict:
        """Return the effective conflict policy.

        Parent rows and rows retained by a clean are expected to exist in the target, so a conflict
        on them skips only the row rather than the whole dump.
        """
        policy = OnConflict(self.receipt.policy)
        steps = self._steps()
        expects_existing_rows = any(step.type == HOOK for step in steps) or (
            any(step.deletes != step.rows for step in steps)
            and self.archive.has_mark(self.archive.last_run(), CLEANING)
        )
        skips_dumps = policy in (OnConflict.SKIP_DUMP, OnConflict.IN_ORDER)
        return OnConflict.SKIP_ROWS if skips_dumps and expects_existing_rows else policy

    def _identity(self, df: DataFrame, key_columns: list[str]) -> Column:
        """Build the expression that identifies an archived row across dumps.

        Without a key, the whole row is used. Within a single run, however, rows with equal
        ownership columns are in the same dumps, so they can be selected as a group.
        """
        columns = [name for name in df.columns if name not in _DUMP_KEY_COLUMNS]
        if not set(key_columns) <= set(columns):
            raise TableError(
                f"the dumps of {self.receipt.table!r} lack its key {key_columns}"
            )
        if key_columns or len(self.archive.runs()) > 1:
            return comparable_row_struct(df, key_columns or columns)
        rule, *other_rules = {step.rows for step in self._steps()}
        archived_columns = (
            self.archive.read(self.dumps[0]).drop(OWNER_COLUMN, RUN_COLUMN).columns
        )
        has_single_ownership_rule = isinstance(rule, Ownership) and not other_rules
        if has_single_ownership_rule and set(rule.deciding_columns) <= set(
            archived_columns
        ):
            columns = [
                columns[archived_columns.index(name)] for name in rule.deciding_columns
            ]
        return comparable_row_struct(df, columns)

    def _claims(self, claims_df: DataFrame, prior_receipts: list[Receipt]) -> DataFrame:
        """Filter claims to selected or already restored dumps, and flag the restored ones."""
        if not self.archive.book().by_id:
            return claims_df.withColumn(_IS_RESTORED, lit(False))
        catalog_df = self.archive.catalog()
        is_restored = self._covered(catalog_df, *prior_receipts)
        entries_df = catalog_df.filter(
            self._covered(catalog_df, self.receipt) | is_restored
        )
        dump_keys_df = entries_df.select("id", "chapters", is_restored).toDF(
            *_DUMP_KEY_COLUMNS, _IS_RESTORED
        )
        return skew_aware_join(
            claims_df, shuffle_unless_small(dump_keys_df), _DUMP_KEY_COLUMNS
        )

    def _choose_by_key(
        self, claims_df: DataFrame, target_keys_df: DataFrame | None, is_resumed: bool
    ) -> Resolution:
        table, policy = self.receipt.table, self._policy()
        if len(self.dumps) > 1:
            claims_df = get_first_per_key(
                claims_df, [_ROW_IDENTITY, OWNER_COLUMN], desc(_IS_RESTORED), _CHAPTER
            )
        pending_df = claims_df.filter(~col(_IS_RESTORED))
        if is_resumed and policy != OnConflict.IN_ORDER:
            # A shared row that was already restored for another id is not a conflict.
            restored_df = skew_aware_join(
                claims_df.filter(col(_IS_RESTORED)),
                target_keys_df,
                [_ROW_IDENTITY],
                "left_semi",
            )
            pending_df = anti_join(pending_df, restored_df, _ROW_IDENTITY)
        try:
            return resolve(pending_df, target_keys_df, [_ROW_IDENTITY], policy, table)
        except KeyConflictError as error:
            conflicts_df = error.conflicts.select(f"{_ROW_IDENTITY}.*", "*").drop(
                _ROW_IDENTITY
            )
            raise KeyConflictError(table, conflicts_df) from None


class TableRestoreTask(_RestoreTask):
    """Plans the restore of tables that selected ids reference and the target is missing."""

    def writes(self) -> Iterator[TableWrite]:
        name_dumps, listing_dumps, member_dumps = (
            [dump for dump in self.dumps if dump.kind == kind]
            for kind in (NAMES, LISTING, MEMBERS)
        )
        if listing_dumps:
            missing_df = self._newest_copies(listing_dumps)
            if self.target.has_table(listing_dumps[0].table):
                missing_df = anti_join(
                    missing_df, self.target.members(), TABLE_NAME_COLUMN
                )
            missing_df = materialize(missing_df)
            df = semi_join(self._stack(member_dumps), missing_df, *_TABLE_COPY_COLUMNS)
            # Add a member to the listing only after its rows have been written.
            yield TableWrite(
                member_dumps[0].table,
                df.drop(RUN_COLUMN, _CHAPTER, _STEP),
                self.receipt,
            )
            yield TableWrite(
                listing_dumps[0].table,
                missing_df.drop(RUN_COLUMN, *_DUMP_KEY_COLUMNS, _STEP),
                self.receipt,
            )

        latest_copies = (
            self._newest_copies(name_dumps).select(_TABLE_COPY_COLUMNS).collect()
            if name_dumps
            else []
        )
        for table, run, chapter, step in sorted(latest_copies):
            if self.target.has_table(table):
                self.report.note(f"table {table!r} exists and is left as it is")
                continue
            dump = Dump(chapter, step, WHOLE, table)
            df = self.archive.read(dump).filter(col(RUN_COLUMN) == run).drop(RUN_COLUMN)
            definition = self.archive.definition(dump, run) or TableDefinition(
                df.schema
            )
            yield TableWrite(table, df, self.receipt, definition=definition)

    def _newest_copies(self, dumps: list[Dump]) -> DataFrame:
        """Return the latest run's entry for each table referenced by a selected id."""
        catalog_df = self.archive.catalog()
        entries_df = catalog_df.filter(self._covered(catalog_df, self.receipt)).select(
            "id", "chapters"
        )
        references_df = self._stack(dumps).join(
            entries_df.toDF(*_DUMP_KEY_COLUMNS), _DUMP_KEY_COLUMNS, "left_semi"
        )
        return get_first_per_key(
            references_df,
            [TABLE_NAME_COLUMN],
            desc(RUN_COLUMN),
            *_DUMP_KEY_COLUMNS,
            _STEP,
        )

    def _stack(self, dumps: list[Dump]) -> DataFrame:
        return union_all(
            self.archive.read(d).withColumns(
                {_CHAPTER: lit(d.chapter), _STEP: lit(d.step)}
            )
            for d in dumps
        )


def _find_existing_rows(
    target_df: DataFrame,
    archived_df: DataFrame,
    selected_df: DataFrame | None,
    identity: Column,
) -> DataFrame | None:
    """Return the rows of a keyless table that a restore could duplicate, or None if there are none.

    Identities are compared first, so full rows are only looked up for those present on both sides.
    """
    incoming_df = (
        shuffle_unless_small(archived_df.select(identity.alias(_ROW_IDENTITY)))
        if selected_df is None
        else selected_df
    )
    keyed_df = target_df.withColumn(_ROW_IDENTITY, identity)
    matched_keys_df = semi_join(
        distinct_keys(keyed_df, _ROW_IDENTITY), incoming_df, _ROW_IDENTITY
    )
    existing_df = semi_join(
        keyed_df, matched_keys_df, _ROW_IDENTITY, measure=True
    ).drop(_ROW_IDENTITY)
    existing_df, metrics = materialize_measured(existing_df, count=count("*"))
    return existing_df if metrics["count"] else None


def _has_overlapping_keys(
    df: DataFrame, target_df: DataFrame | None, key_columns: list[str]
) -> bool:
    if not key_columns or target_df is None:
        return False
    target_keys_df = shuffle_unless_small(target_df.select(*map(column, key_columns)))
    return not df.join(target_keys_df, key_columns, "left_semi").isEmpty()


def _count_duplicates(claims_df: DataFrame) -> DataFrame:
    return claims_df.groupBy(_ROW_IDENTITY, *_DUMP_KEY_COLUMNS).count()


def _choose_dumps_without_key(claims_df: DataFrame) -> DataFrame:
    """Select one source dump for each row and its duplicates: the pending one with the most copies."""
    pending_df = claims_df.filter(~col(_IS_RESTORED))
    return get_first_per_key(
        pending_df, [_ROW_IDENTITY], desc("count"), *_DUMP_KEY_COLUMNS
    ).select(_ROW_IDENTITY, *_DUMP_KEY_COLUMNS)
