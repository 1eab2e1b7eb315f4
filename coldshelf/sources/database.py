"""Abstractions for the live databases that are backed up, cleaned and restored into."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, explode, expr, lit
from pyspark.sql.types import StringType, StructType

from coldshelf.errors import OptionError, TableError
from coldshelf.functions.columns import column, row_digest
from coldshelf.functions.sizes import row_bytes, total
from coldshelf.relational import distinct_keys, union_all, clear_partitioning
from coldshelf.workspace import materialize_keys, materialize_keys_if_large

TABLE_NAME_COLUMN = "table_name"
MATCH_VALUE_COLUMN = "shelf_value"

_DIGEST_COLUMN = "shelf_digest"


@dataclass(frozen=True)
class TableFamily:
    """Tables that share a schema, stored together so a single job can process millions of them.

    The ``rows`` table holds the data of all members. The ``listing`` table, filtered by
    ``listed_where``, has one row per member, including empty members. Both identify the member in
    a ``table_name`` column.
    """

    rows: str
    listing: str
    listed_where: str | None = None
    size_column: str = "total_bytes"


@dataclass(frozen=True)
class TableDefinition:
    """A table's schema, including nullability, and its ordered primary key columns.

    Relational databases also provide their ``engine`` name and ``declared`` column types.
    """

    schema: StructType
    key: tuple[str, ...] = ()
    engine: str | None = None
    declared: tuple[str, ...] = ()

    def to_json(self) -> str:
        return json.dumps({**vars(self), "schema": self.schema.jsonValue()})

    @classmethod
    def from_json(cls, text: str) -> TableDefinition:
        payload = json.loads(text)
        schema = StructType.fromJson(payload["schema"])
        return cls(
            schema, tuple(payload["key"]), payload["engine"], tuple(payload["declared"])
        )


@dataclass(frozen=True)
class ColumnMatch:
    """Matches rows whose ``column`` is in ``values``, a DataFrame with `MATCH_VALUE_COLUMN`."""

    column: str
    values: DataFrame

    @property
    def is_text(self) -> bool:
        return isinstance(self.values.schema[MATCH_VALUE_COLUMN].dataType, StringType)

    def measured(self) -> ColumnMatch:
        """Return a copy prepared by `materialize_keys_if_large` for a join with wide rows."""
        return ColumnMatch(self.column, materialize_keys_if_large(self.values))

    def join(
        self, rows: DataFrame, how: str, extra_condition: Column | None = None
    ) -> DataFrame:
        """Join rows to the values. Ids are compared as strings regardless of the column's type."""
        join_key = column(self.column)
        value = col(MATCH_VALUE_COLUMN)
        if self.is_text or (self.column, "string") in rows.dtypes:
            join_key = join_key.cast("string")
            value = value.cast("string")
        condition = join_key == value
        joined_df = rows.join(
            self.values,
            condition if extra_condition is None else condition & extra_condition,
            how,
        )
        return clear_partitioning(joined_df, [self.column])


@dataclass(frozen=True)
class RowMatch:
    """Matches on all columns of ``rows``, for tables without a simple key."""

    rows: DataFrame

    def join(self, rows: DataFrame, how: str, extra_condition: Column) -> DataFrame:
        # Spark would inline a plain expression into the join and recompute each digest for the
        # shuffle, sort and comparison. Wrapping it in a generator prevents inlining.
        hashed_df = rows.withColumn(
            _DIGEST_COLUMN, explode(array(row_digest(self.rows.columns)))
        )
        digest_matches = col(_DIGEST_COLUMN) == col(MATCH_VALUE_COLUMN)
        return hashed_df.join(
            self._digests, digest_matches & extra_condition, how
        ).drop(_DIGEST_COLUMN)

    @cached_property
    def _digests(self) -> DataFrame:
        """Distinct row digests, materialized so ``rows`` is evaluated once across all joins."""
        digests_df = self.rows.select(
            row_digest(self.rows.columns).alias(MATCH_VALUE_COLUMN)
        )
        return materialize_keys(distinct_keys(digests_df, MATCH_VALUE_COLUMN))


@dataclass(frozen=True)
class Deletion:
    """A request to delete the rows of ``table`` that satisfy ``where`` and any of ``matches``."""

    table: str
    matches: Sequence[ColumnMatch | RowMatch]
    where: str | None = None


def surviving_rows(rows: DataFrame, deletions: Iterable[Deletion]) -> DataFrame:
    """Return the rows that remain after applying the given deletions."""
    for deletion in deletions:
        predicate = expr(deletion.where or "true")
        for match in deletion.matches:
            rows = match.join(rows, "left_anti", predicate)
    return rows


class Database(ABC):
    """A collection of named tables. Each change to a table is atomic."""

    can_remove_rows = False
    can_match_whole_rows = False
    # The schema name that templates may use to qualify tables.
    schema = "public"

    def __init__(self, spark: SparkSession, family: TableFamily | None = None):
        self.spark = spark
        self.family = family

    @abstractmethod
    def table_names(self) -> list[str]:
        """List the stored tables, excluding table family members."""

    @abstractmethod
    def read(self, table: str) -> DataFrame:
        """Read all rows of a table."""

    @abstractmethod
    def key(self, table: str) -> list[str]:
        """Return the table's primary key columns, or an empty list if it has no key."""

    @abstractmethod
    def batches(self, table: str) -> Sequence[str]:
        """Return the batch ids recorded by writes to the table."""

    @abstractmethod
    def append(self, table: str, rows: DataFrame, batch: str | None = None) -> int:
        """Append rows by column position, creating the table if needed, and return their count.

        The ``batch`` id is recorded atomically with the write; repeating a batch is a no-op.
        """

    def definition(self, table: str) -> TableDefinition:
        """Return the table's schema and the constraints that the database enforces."""
        return TableDefinition(self.read(table).schema)

    def create(self, table: str, definition: TableDefinition, rows: DataFrame) -> int:
        """Create a table from ``rows``, applying the supported parts of ``definition``."""
        return self.append(table, rows)

    def upsert(self, table: str, rows: DataFrame, batch: str | None = None) -> int:
        """Like `append`, but replace existing rows with the same key. Input keys must be unique."""
        raise self._only_appends()

    def delete(self, deletions: Sequence[Deletion]) -> None:
        """Delete rows in the given order. All matches are evaluated before anything changes."""
        raise self._only_appends()

    def truncate(self, table: str) -> None:
        """Delete all rows of a table."""
        raise self._only_appends()

    def drop(self, table: str) -> None:
        """Drop a table if it exists."""
        raise self._only_appends()

    def table_sizes(self) -> DataFrame:
        """Return ``table_name`` and ``total_bytes`` (logical size by default) per stored table."""
        return self._per_table(
            "total_bytes", lambda rows: total(row_bytes(rows.schema))
        )

    def row_counts(self) -> DataFrame:
        """Return ``table_name`` and ``row_count`` per stored table."""
        return self._per_table("row_count", lambda rows: count("*"))

    def read_near(self, table: str, matches: Sequence[ColumnMatch]) -> DataFrame:
        """Read a superset of the rows that satisfy any match. Indexes may avoid a full scan."""
        return self.read(table)

    def read_query(self, sql: str) -> DataFrame | None:
        """Run a SELECT in the database's native dialect, or return None if unsupported."""
        return None

    def has_table(self, table: str) -> bool:
        return table in self.table_names()

    def members(self) -> DataFrame:
        """Return the listing rows for the table family's members."""
        family = self._required_family()
        return self.read(family.listing).filter(family.listed_where or "true")

    def read_member(self, table: str) -> DataFrame:
        """Read one table family member by its exact name."""
        df = self.read(self._required_family().rows)
        return df.filter(col(TABLE_NAME_COLUMN) == table).drop(TABLE_NAME_COLUMN)

    def required_key(self, table: str) -> list[str]:
        key = self.key(table)
        if not key:
            raise TableError(f"table {table!r} has no key")
        return key

    def _per_table(
        self, metric_name: str, aggregate: Callable[[DataFrame], Column]
    ) -> DataFrame:
        empty_df = self.spark.sql(
            f"SELECT '' AS {TABLE_NAME_COLUMN}, 0L AS {metric_name} LIMIT 0"
        )
        tables = ((table, self.read(table)) for table in self.table_names())
        metric_dfs = (df.agg(lit(table), aggregate(df)) for table, df in tables)
        return union_all(
            [empty_df, *(metric_df.toDF(*empty_df.columns) for metric_df in metric_dfs)]
        )

    def _only_appends(self) -> TableError:
        return TableError(f"a {type(self).__name__} cannot remove or replace rows")

    def _required_family(self) -> TableFamily:
        if self.family is None:
            raise TableError("the database has no table family")
        return self.family


class RestrictedDatabaseView(Database):
    """A read-only view of a database that exposes only the given tables to templates."""

    def __init__(self, database: Database, tables: Iterable[str]):
        super().__init__(database.spark, database.family)
        self._whole = database
        self.schema = database.schema
        self._tables = {table: database.read(table) for table in sorted(tables)}

    def table_names(self) -> list[str]:
        return list(self._tables)

    def read(self, table: str) -> DataFrame:
        if table not in self._tables:
            raise TableError(f"table {table!r} is none of {self.table_names()}")
        return self._tables[table]

    def key(self, table: str) -> list[str]:
        return self._whole.key(table)

    def members(self) -> DataFrame:
        return self._whole.members()

    def batches(self, table: str) -> Sequence[str]:
        return ()

    def append(self, table: str, rows: DataFrame, batch: str | None = None) -> int:
        raise TableError("a view of a database cannot be written to")


Databases = Database | Mapping[str, Database]


def resolve_database(databases: Databases, name: str) -> Database:
    """Resolve a chapter's ``db`` name. A single `Database` is returned regardless of the name."""
    if isinstance(databases, Database):
        return databases
    if name not in databases:
        raise OptionError(f"{name!r} is none of the databases {sorted(databases)}")
    return databases[name]
