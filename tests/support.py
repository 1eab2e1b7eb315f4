"""Helpers to write test tables, simulate crashes, and compare results with DuckDB or literals."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coldshelf.sources.tables import StoredTable


class SimulatedCrashError(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def crash_before_commit(table: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` commits to a table, then fail later commits once their files are written."""
    original_commit = StoredTable.commit
    call_counter = count()

    def commit_or_crash(self: StoredTable, *args, **kwargs) -> int:
        if self.folder.uri.endswith(f"/{table}") and next(call_counter) >= after:
            raise SimulatedCrashError
        return original_commit(self, *args, **kwargs)

    with mock.patch.object(StoredTable, "commit", commit_or_crash):
        yield


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with one view per Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def write_table(folder: Path, name: str, schema: str, rows: Iterable[tuple]) -> None:
    """Write rows to a single Parquet file."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, arrow_schema), folder / f"{name}.parquet"
    )


def fetch_rows(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.execute(sql).fetchall()


def rows_of(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    frame = frame.select(*columns) if columns else frame
    return in_order(
        zip(*(values.to_pylist() for values in frame.toArrow().columns), strict=True)
    )


def get_physical_plan(frame: DataFrame) -> str:
    """Return the physical plan. After an action, it reflects adaptive query execution."""
    return frame._jdf.queryExecution().executedPlan().toString()


def in_order(rows: Iterable[Iterable]) -> list[tuple]:
    """Sort rows by their non-float values, then by their floats, with nulls first."""

    def row_sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [(x is not None, type(x).__name__, _to_sort_key(x)) for x in values]

    return sorted(map(tuple, rows), key=row_sort_key)


def assert_same_rows(actual: Iterable[Iterable], expected: Iterable[Iterable]) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual = in_order(actual)
    expected = in_order(expected)
    if len(actual) == len(expected) and all(map(_rows_match, actual, expected)):
        return
    actual_counts = Counter(map(repr, actual))
    expected_counts = Counter(map(repr, expected))
    raise AssertionError(
        f"{len(actual)} rows for {len(expected)} expected;"
        f" surplus: {list(actual_counts - expected_counts)[:3]}; missing: {list(expected_counts - actual_counts)[:3]}"
    )


def assert_matches_sql(frame: DataFrame, data_dir: str, sql: str) -> None:
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        assert sorted(expected.columns) == sorted(frame.columns)
        aligned_expected = expected.select(*(f'"{name}"' for name in frame.columns))
        assert_same_rows(rows_of(frame), aligned_expected.fetchall())


def _to_sort_key(value: object) -> object:
    return repr(value) if value is None or isinstance(value, list | dict) else value


def _rows_match(actual: tuple, expected: tuple) -> bool:
    return actual == expected or all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-7) or (a != a and b != b)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(actual, expected, strict=True)
    )
