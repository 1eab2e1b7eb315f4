"""Test stored books against a DuckDB reference that runs their SQL templates with inlined IDs."""

import re
from collections import Counter, defaultdict
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from coldshelf import inspect_book
from coldshelf.functions.sql_text import text_literal
from coldshelf.jobs import stored_books
from coldshelf.operators.shelf_inspection import inspect_books
from coldshelf.plans.stored_book import book_from_files
from coldshelf.sources.database import RestrictedDatabaseView
from tests.support import assert_same_rows, fetch_rows, rows_of
from tests.test_jobs_by_brute_force import iter_valid_chapters

TABLE_SIZES_SQL = """SELECT table_name, coalesce(total_bytes, 0) FROM db_tables
            WHERE database_name = 'appdb' AND schema_name = 'public'"""
OWNER_PREDICATE = "buyer IN ({{ID_LIST}})"
# Each case: (size template for the shop, result for all closed users, sum of per-user results).
SIZE_QUERY_CASES = [
    (
        f"SELECT sum(pg_column_size(o.*)) FROM orders o WHERE {OWNER_PREDICATE} AND order_id > 2",
        28,
        28,
    ),
    (f"SELECT count(*) * 10 + 1, 0 FROM public.orders WHERE {OWNER_PREDICATE}", 41, 44),
    (
        'SELECT sum(pg_column_size(o) + 24)::int8 FROM "{{CURRENT_DIR}}" o WHERE '
        + OWNER_PREDICATE,
        154,
        154,
    ),
    (
        f"SELECT max(length(item)) FROM items JOIN orders USING (order_id) WHERE {OWNER_PREDICATE}",
        3,
        6,
    ),
]


def logical_size(value: pa.Scalar) -> int:
    if not value.is_valid:
        return 0
    if pa.types.is_nested(value.type):
        return sum(
            map(
                logical_size,
                value.values() if pa.types.is_struct(value.type) else value,
            )
        )
    if hasattr(value, "as_buffer"):
        return value.as_buffer().size
    return min(8, max(1, value.type.bit_width // 8))


def load_files_by_book(data_dir, table):
    books = defaultdict(dict)
    for book, path, content in fetch_rows(
        data_dir, f"SELECT book, path, content FROM {table}"
    ):
        books[book][path] = content
    return books


class ReferenceChapter:
    """DuckDB reference implementation that runs a book chapter one ID at a time."""

    def __init__(self, connection, files, manifest, name):
        self.duck = connection
        self.files = files
        self.by_id = manifest["apiVersion"] == "v2"
        queries = manifest["chapters"][name]["queries"]
        steps = [(step["name"], step["type"], f"chapters/{name}") for step in queries]
        self.steps = dict.fromkeys(
            steps + [(x["name"], "hook", "hook") for x in manifest["hook"]]
        )
        date_range = manifest.get("date") or {}
        index_rows = self.run(
            f"chapters/{name}/index.sql",
            CUSTOM_WHERE="",
            IS_WHERE_DATE="" if date_range.get("start") else "--",
            START_DATE=date_range.get("start"),
            END_DATE=date_range.get("end") or "2025-01-01",
        )
        self.ids = sorted({row[0] for row in index_rows} - {None})

    def run(self, path, ids=(), **params):
        params |= {
            "CURRENT_DIR": path.split("/")[-2],
            "ID": text_literal("".join(ids))[1:-1],
        }
        params["ID_LIST"] = ", ".join(map(text_literal, ids)) or "NULL"
        sql = re.sub(r"\ACREATE TABLE .*? AS\b", "", self.files[path]).rstrip("; \n")
        sql = re.sub(r"\{\{\s*(\w+)\s*\}\}", lambda match: str(params[match[1]]), sql)
        sql = sql.replace("pg_column_size(t.*)", "t.size").replace("public.", "")
        sql = sql.replace("octet_length", "strlen")
        self.duck.begin()
        try:
            query = f"{sql} RETURNING *" if "DELETE" in sql else f"FROM ({sql}\n)"
            return self.duck.execute(query).fetchall()
        finally:
            self.duck.rollback()

    def named_tables(self, folder):
        self.run(f"{folder}/select.sql")
        return [
            name
            for x in self.ids
            for (name,) in set(self.run(f"{folder}/select.sql", [x]))
        ]

    def size(self, step, step_type, parent, table_sizes):
        if step_type == "table":
            return sum(
                table_sizes.get(x, 0) for x in self.named_tables(f"{parent}/{step}")
            )
        path = f"{parent}/{step}/size.sql"
        self.run(path)
        id_batches = (
            [[x] for x in self.ids]
            if self.by_id and step_type == "hook"
            else [self.ids]
        )
        return sum(self.run(path, ids)[0][0] or 0 for ids in id_batches if ids)


@pytest.fixture
def duck(sample_dir):
    with duckdb.connect(config={"threads": 1}) as connection:
        for name in stored_books.LIVE_TABLES:
            arrow_table = pq.read_table(Path(sample_dir) / f"{name}.parquet")
            row_sizes = pa.array(
                map(logical_size, arrow_table.to_struct_array()), pa.int64()
            )
            connection.from_arrow(arrow_table.append_column("size", row_sizes)).create(
                name
            )
        yield connection


def test_stored_book_run_matches_duckdb_reference(spark, sample_dir, duck):
    books = load_files_by_book(sample_dir, "live_book_files")
    table_sizes = dict(fetch_rows(sample_dir, TABLE_SIZES_SQL))
    member_row_counts = Counter(
        name
        for (name,) in fetch_rows(sample_dir, "SELECT table_name FROM audience_rows")
    )
    metrics, deleted = {}, defaultdict(Counter)
    for book, manifest, _, name, _ in iter_valid_chapters(books):
        chapter = ReferenceChapter(duck, books[book], manifest, name)
        for step, step_type, parent in chapter.steps:
            folder = f"{parent}/{step}"
            if step_type == "table":
                selected_tables = table_sizes.keys() & chapter.named_tables(folder)
                step_deletes = Counter(
                    {table: member_row_counts[table] for table in selected_tables}
                )
                archived_count = step_deletes.total()
            else:
                step_deletes = Counter(
                    row[0] for row in chapter.run(f"{folder}/delete.sql", chapter.ids)
                )
                archived_count = sum(
                    len(chapter.run(f"{folder}/backup.sql", [x])) for x in chapter.ids
                )
            deleted[step] |= step_deletes
            metrics[name, step] = (
                chapter.size(step, step_type, parent, table_sizes),
                archived_count,
            )

    # An archived org is not deleted while a remaining account still references it.
    for account_id, org_id in duck.execute(
        "SELECT account_id, org_id FROM accounts"
    ).fetchall():
        if account_id not in deleted["accounts"]:
            del deleted["orgs"][org_id]
    initial_counts = {
        table: len(duck.table(table)) for table in stored_books.LIVE_TABLES
    }
    expected = [
        (
            name,
            step,
            *step_metrics,
            initial_counts.get(step, member_row_counts.total()) - deleted[step].total(),
        )
        for (name, step), step_metrics in metrics.items()
    ]
    report_df = stored_books.run_stored_book(spark, sample_dir).drop(
        "book", "inspected_size"
    )
    assert_same_rows(rows_of(report_df), expected)


def test_report_is_empty_without_stored_book(spark, odd_dir):
    assert stored_books.run_stored_book(spark, odd_dir).isEmpty()


def test_all_book_sizes_match_duckdb_reference(spark, sample_dir, duck):
    books = load_files_by_book(sample_dir, "book_files")
    table_sizes = dict(fetch_rows(sample_dir, TABLE_SIZES_SQL))
    expected = []
    for book, manifest, _, name, entry in iter_valid_chapters(books):
        try:
            chapter = ReferenceChapter(duck, books[book], manifest, name)
            metrics = len(chapter.ids), sum(
                chapter.size(*x, table_sizes) for x in chapter.steps
            )
        except (KeyError, duckdb.Error):
            metrics = None, None
        expected += [(book, name, *metrics)] if entry["db"] == "appdb" else []
    assert_same_rows(
        rows_of(stored_books.inspect_all_books(spark, sample_dir)), expected
    )


def make_shop_book(
    version, size, index_sql="SELECT id::text FROM users WHERE status = 'closed'"
):
    manifest = (
        "chapters: {c: {db: shop, queries: []}}\nhook: [{name: orders, type: partial}]"
    )
    return {
        "appendix.yaml": f"apiVersion: {version}\n{manifest}",
        "chapters/c/index.sql": index_sql,
        "hook/orders/backup.sql": f"SELECT * FROM orders WHERE {OWNER_PREDICATE}",
        "hook/orders/size.sql": size,
    }


@pytest.mark.parametrize(("size", "together", "one_by_one"), SIZE_QUERY_CASES)
def test_inspect_book_computes_bytes_from_size_template(
    live, size, together, one_by_one
):
    for version, expected in (("v1", together), ("v2", one_by_one)):
        report = inspect_book(book_from_files(make_shop_book(version, size)), live)
        assert report.totals().first().bytes == expected


def test_invalid_book_does_not_block_other_books(spark, live):
    books = {
        f"{n}{v}": make_shop_book(v, case[0])
        for n, case in enumerate(SIZE_QUERY_CASES)
        for v in ("v1", "v2")
    }
    expected = {
        f"{n}v{v}": (4, case[v])
        for n, case in enumerate(SIZE_QUERY_CASES)
        for v in (1, 2)
    }
    books["nobody"] = make_shop_book(
        "v1", SIZE_QUERY_CASES[1][0], "SELECT id FROM users WHERE false"
    )
    # Synthetic templates that are intentionally invalid.
    invalid_templates = [
        "-- none",
        "SELECT (",
        "SELECT 1 FROM teams t",
        "SELECT max(item::int) FROM items",
    ]
    books |= {
        size_sql: make_shop_book("v1", size_sql) for size_sql in invalid_templates
    }
    books["no index"] = make_shop_book(
        "v1", SIZE_QUERY_CASES[0][0], "SELECT nothing FROM users"
    )
    books["bad date"] = make_shop_book(
        "v1\ndate: {start: soon}", SIZE_QUERY_CASES[0][0]
    )
    rows = [(book, *file) for book, files in books.items() for file in files.items()]
    files_df = spark.createDataFrame(rows, ["book", "path", "content"])
    report_df = inspect_books(
        files_df, RestrictedDatabaseView(live, ["users", "orders", "items"]), "shop"
    )
    expected = dict.fromkeys(books, (None, None)) | expected | {"nobody": (0, 0)}
    assert_same_rows(
        rows_of(report_df),
        [(book, "c", *metrics) for book, metrics in expected.items()],
    )
