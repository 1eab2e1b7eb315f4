"""A database backed by a folder of Parquet tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    lit,
    regexp_extract,
    struct,
    substr,
    when,
)

from coldshelf.errors import TableError
from coldshelf.functions.columns import column
from coldshelf.functions.sizes import total
from coldshelf.session import run_concurrently
from coldshelf.sources.commits import Commit, Segment
from coldshelf.sources.database import (
    TABLE_NAME_COLUMN,
    Database,
    Deletion,
    TableDefinition,
    TableFamily,
    surviving_rows,
)
from coldshelf.sources.files import decode_file_uri, file_sizes
from coldshelf.sources.schemas import align_and_pad_by_position
from coldshelf.sources.storage import Location
from coldshelf.sources.tables import SEGMENT_COLUMN, StoredTable, scan_active_files

PARQUET_SUFFIX = ".parquet"


class ParquetDatabase(Database):
    """Tables based on plain ``<name>.parquet`` data, with changes tracked by `StoredTable`.

    Changes are written to ``folder``. The base data is read from ``origin``, which defaults to
    ``folder``, and is never modified, so using a separate folder gives a writable copy. Parquet has
    no primary keys, so they are declared in ``keys``. ``partitions`` lists each table's trailing
    columns by which new files are partitioned. ``schemas`` avoids schema inference on the base data.

    A table built with `create` stores its own definition and rejects rows that violate it.
    """

    can_remove_rows = True
    can_match_whole_rows = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        *,
        origin: str | None = None,
        keys: Mapping[str, Sequence[str]] | None = None,
        partitions: Mapping[str, Sequence[str]] | None = None,
        schemas: Mapping[str, str] | None = None,
        family: TableFamily | None = None,
    ):
        super().__init__(spark, family)
        self.folder = Location(spark, folder)
        self._origin = Location(spark, origin or folder)
        self._keys = keys or {}
        self._partitions = partitions or {}
        self._schemas = schemas or {}
        self._tables: dict[str, StoredTable] = {}

    def stored(self, table: str) -> StoredTable:
        if table not in self._tables:
            origin_path = self._origin / f"{table}{PARQUET_SUFFIX}"
            origin = (
                origin_path.qualified()
                if "/" not in table and origin_path.exists()
                else None
            )
            self._tables[table] = StoredTable(
                self.folder.named(table),
                origin=origin,
                origin_schema=self._schemas.get(table),
                partition_by=self._partitions.get(table, ()),
            )
        return self._tables[table]

    def table_names(self) -> list[str]:
        modified_tables = {
            name for name in self.folder.names() if not name.endswith(PARQUET_SUFFIX)
        }
        origin_tables = {
            name.removesuffix(PARQUET_SUFFIX)
            for name in self._origin.names()
            if name.endswith(PARQUET_SUFFIX)
        }
        return sorted(
            (origin_tables - modified_tables)
            | set(filter(self.has_table, modified_tables))
        )

    def has_table(self, table: str) -> bool:
        return self.stored(table).exists()

    def read(self, table: str) -> DataFrame:
        return self.stored(table).read()

    def key(self, table: str) -> list[str]:
        definition = _get_table_definition(self.stored(table).state())
        return list(
            definition.key
            if definition and definition.key
            else self._keys.get(table, ())
        )

    def definition(self, table: str) -> TableDefinition:
        return _get_table_definition(self.stored(table).state()) or super().definition(
            table
        )

    def batches(self, table: str) -> Sequence[str]:
        return self.stored(table).batches()

    def create(self, table: str, definition: TableDefinition, df: DataFrame) -> int:
        target = self.stored(table)
        if target.exists():
            raise TableError(f"table {table!r} exists already")
        staged = target.stage(align_and_pad_by_position(df, definition.schema))
        _enforce_constraints(definition, target, staged)
        return target.commit(
            staged, onto=replace(target.state(), definition=definition.to_json())
        )

    def append(self, table: str, df: DataFrame, batch: str | None = None) -> int:
        target = self.stored(table)
        if not target.exists() or batch in target.batches():
            return target.append(df, batch)
        existing_df = target.read()
        staged = target.stage(align_and_pad_by_position(df, existing_df.schema))
        _enforce_constraints(
            _get_table_definition(target.state()), target, staged, beside=existing_df
        )
        return target.commit(staged, batch=batch)

    def upsert(self, table: str, df: DataFrame, batch: str | None = None) -> int:
        """Stage the new rows, rewrite files that contain matching keys, and commit both atomically."""
        key_columns = self.required_key(table)
        target = self.stored(table)
        if not target.exists() or batch in target.batches():
            return self.append(table, df, batch)
        staged = target.stage(align_and_pad_by_position(df, target.read().schema))
        _enforce_constraints(_get_table_definition(target.state()), target, staged)
        pending_state = target.stage_removal(
            lambda x: x.join(target.read_staged(staged), key_columns, "left_anti")
        )
        return target.commit(staged, batch=batch, onto=pending_state)

    def delete(self, deletions: Sequence[Deletion]) -> None:
        """Delete rows by rewriting the affected files. All rewrites are staged before any is committed."""

        def stage_deletions(table: str) -> Commit:
            table_deletions = [
                deletion for deletion in deletions if deletion.table == table
            ]
            return self.stored(table).stage_removal(
                partial(surviving_rows, deletions=table_deletions)
            )

        tables = list(dict.fromkeys(deletion.table for deletion in deletions))
        pending_states = run_concurrently(
            self.spark, (partial(stage_deletions, table) for table in tables)
        )
        for table, state in zip(tables, pending_states, strict=True):
            self.stored(table).commit(onto=state)

    def truncate(self, table: str) -> None:
        self.stored(table).overwrite(self.read(table).limit(0))

    def drop(self, table: str) -> None:
        self.stored(table).drop()

    def unused_folders(self) -> list[str]:
        """Return the unreferenced paths under ``folder``, which can be deleted to reclaim space."""
        modified_tables = (
            name for name in self.folder.names() if not name.endswith(PARQUET_SUFFIX)
        )
        unused_paths = (
            folder
            for table in modified_tables
            for folder in self.stored(table).unused_folders()
        )
        prefix = self.folder.qualified() + "/"
        return [
            path
            for path in unused_paths
            if Location(self.spark, path).qualified().startswith(prefix)
        ]

    def table_sizes(self) -> DataFrame:
        """Return each table's total file size in bytes, using a single listing for all tables."""
        return self._over_files(partial(file_sizes, self.spark), "total_bytes")

    def row_counts(self) -> DataFrame:
        """Return each table's row count, using a single scan that reads no data columns."""

        def scan_for_count(folders: list[str]) -> DataFrame:
            reader = self.spark.read.schema("shelf_absent int").option(
                "recursiveFileLookup", True
            )
            return reader.parquet(*folders).select(lit(1).alias("one"))

        return self._over_files(scan_for_count, "row_count")

    def _over_files(
        self, scan: Callable[[list[str]], DataFrame], metric: str
    ) -> DataFrame:
        """Run ``scan`` over all table folders and sum its single output column per table."""
        tables = {table: self.stored(table) for table in self.table_names()}
        names = pa.table({TABLE_NAME_COLUMN: pa.array(list(tables), pa.string())})
        metrics_df = self.spark.createDataFrame(names).withColumn(
            metric, lit(0).cast("long")
        )
        if tables:
            scan_df = scan(
                [folder for table in tables.values() for folder in table.folders()]
            )
            replaced_files = [
                file for table in tables.values() for file in table.replaced_files()
            ]
            by_file = scan_active_files(scan_df, replaced_files).groupBy(
                col("_metadata.file_path").alias("uri")
            )
            per_file_df = by_file.agg(F.sum(*scan_df.columns).alias(metric))
            metrics_df = metrics_df.union(
                per_file_df.select(self._table_of(col("uri")), metric)
            )
        return metrics_df.groupBy(TABLE_NAME_COLUMN).agg(total(metric).alias(metric))

    def _table_of(self, uri: Column) -> Column:
        path = decode_file_uri(uri)
        segment_table = regexp_extract(path, f"([^/]+)/data/{SEGMENT_COLUMN}=", 1)
        relative_path = substr(path, lit(len(self._origin.qualified().rstrip("/")) + 2))
        origin_table = regexp_extract(
            relative_path, rf"\A([^/]*)\Q{PARQUET_SUFFIX}\E", 1
        )
        return when(segment_table != "", decode_file_uri(segment_table)).otherwise(
            origin_table
        )


def _get_table_definition(state: Commit) -> TableDefinition | None:
    return TableDefinition.from_json(state.definition) if state.definition else None


def _enforce_constraints(
    rules: TableDefinition | None,
    table: StoredTable,
    staged: Segment,
    beside: DataFrame | None = None,
) -> None:
    """Raise `TableError` if the staged rows violate a NOT NULL or primary key constraint.

    Keys must be unique across the staged rows and the existing rows in ``beside``, if given.
    """
    if rules is None:
        return
    staged_df = table.read_staged(staged)
    null_checks = [
        column(field.name).isNull() for field in rules.schema if not field.nullable
    ]
    if (
        null_checks
        and not staged_df.filter(array_contains(array(*null_checks), True)).isEmpty()
    ):
        raise TableError(f"{table.folder} forbids a null that the new rows have")
    if key := list(map(column, rules.key)):
        keys_df = (
            staged_df.select(key)
            if beside is None
            else staged_df.select(key).union(beside.select(key))
        )
        if not keys_df.groupBy(struct(key)).count().filter("count > 1").isEmpty():
            raise TableError(
                f"the new rows would repeat a primary key of {table.folder}"
            )
