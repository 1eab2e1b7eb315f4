"""Tests for SQL templates and for books defined as folders of SQL templates."""

from datetime import datetime

import pytest

from coldshelf import Selection, backup, inspect_book, load_book, run_template
from coldshelf.errors import BookError
from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.operators import book_audit
from coldshelf.operators.index import run_index, select_index
from coldshelf.operators.ownership import rows_by_id, rows_together
from coldshelf.plans.book import Ownership, SqlRows
from coldshelf.plans.stored_book import book_from_files, rule_from_template
from coldshelf.sources.files import read_book_folders
from tests import shop
from tests.support import assert_same_rows, rows_of

ORDERS_PREDICATE = "buyer IN ({{ID_LIST}}) OR payer IN ({{ ID_LIST }})"
ITEMS_PREDICATE = f"order_id IN (SELECT order_id FROM orders WHERE {ORDERS_PREDICATE})"
BOOK_FILES = {
    "appendix/appendix.yaml": """
        apiVersion: v2
        chapters:
          users:
            db: shop
            queries: [{name: items, type: partial}, {name: extras, type: table}]
        hook: [{name: orders, type: partial}]
        date: {start: 2023-01-01, end: "2024-01-01 00:00:00"}
    """,
    "drafts/appendix.yaml": "apiVersion: v0",
    "chapters/users/index.sql": """
        SELECT id, joined FROM (SELECT * FROM users {{CUSTOM_WHERE}}) u
        WHERE status = 'closed'
        {{IS_WHERE_DATE}} AND joined BETWEEN '{{START_DATE}}' AND '{{END_DATE}}'
    """,
    "chapters/users/items/backup.sql": (
        "CREATE TABLE {{BACKUP_TABLE_NAME}} AS\nSELECT * FROM {{CURRENT_DIR}} WHERE "
        + ITEMS_PREDICATE
    ),
    "chapters/users/items/delete.sql": f"-- children first\nDELETE FROM items i WHERE {ITEMS_PREDICATE};",
    "chapters/users/extras/select.sql": (
        "SELECT extra_table FROM orders WHERE '{{ID}}' IN (buyer, payer);"
    ),
    "hook/orders/backup.sql": f"SELECT * FROM orders WHERE {ORDERS_PREDICATE}",
}


@pytest.fixture
def book_folder(tmp_path):
    folder = tmp_path / "my books" / "shop"
    for path, text in {
        **BOOK_FILES,
        "hook/orders/size.sql": "",
        "hook/orders/_a.sql": "x",
    }.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(text)
    return folder


@pytest.mark.parametrize(
    "value", ["x' OR '1' = '1", "back\\", "{{ID}} {a} ${b} :c", "--\n;", ""]
)
def test_template_values_are_treated_as_literals(live, value):
    result_df = run_template(
        live, "SELECT {{V}} AS a, '{{V}}' AS b, '<{{V}}>''' AS c;", V=value
    )
    assert rows_of(result_df) == [(value, value, f"<{value}>'")]


@pytest.mark.parametrize(
    "id_", ["' OR '' = '", "back\\", "${spark.app.name}", "\\u0041\n", ""]
)
def test_selected_ids_are_treated_as_literals(spark, id_):
    index_df = spark.createDataFrame([(id_,), ("other",)], ["an.id"])
    assert rows_of(select_index(index_df, Selection.of(ids=[id_])), "id") == [(id_,)]


def test_templates_support_standard_sql_syntax(live):
    sql = """WITH n AS (SELECT * FROM "Notes") -- it's {{NOT_GIVEN}}
             SELECT count("note"), 'a\\b''{c}' FROM n, (SELECT 1) ORDER BY 1; -- done"""
    assert rows_of(run_template(live, sql)) == [(2, "a\\b'{c}")]


def test_templates_support_postgresql_syntax(spark, live):
    original_conf = spark.conf.getAll
    sql = """SELECT team_id::text, CAST(team_id AS int8), '{{DAY}}'::timestamp, 'public.a::text',
                    pg_column_size(t.*), 1.5::numeric::double precision
             FROM "public"."{{CURRENT_DIR}}" t WHERE team_id = 2"""
    result_df = run_template(live, sql, CURRENT_DIR="teams", DAY="2024-03-10 02:30")
    assert rows_of(result_df) == [
        ("2", 2, datetime(2024, 3, 10, 2, 30), "public.a::text", 9, 1.5)
    ]
    assert spark.conf.getAll == original_conf


def test_binds_list_identifier_and_timestamp_parameters(live):
    result_df = run_template(
        live,
        "SELECT id FROM {{CURRENT_DIR}} WHERE id IN ({{ID_LIST}}) AND joined < {{END_DATE}}",
        CURRENT_DIR="users",
        ID_LIST=["1", "001", "o'b/%"],
        END_DATE=datetime(2023, 1, 1, 0, 0, 0, 1),
    )
    assert rows_of(result_df) == [("1",)]
    with pytest.raises(BookError, match="ID_LIST"):
        run_template(live, "SELECT {{ID_LIST}}")


@pytest.mark.parametrize(
    ("sql", "kind"),
    [
        (f"SELECT * FROM items WHERE {ITEMS_PREDICATE}", Ownership),
        (
            f"select o.* from orders as o where (({ORDERS_PREDICATE})) and o.order_id <> 2",
            Ownership,
        ),
        (
            'SELECT * FROM "orders" WHERE order_id BETWEEN 2 AND 6 AND "buyer" IN ({{ID_LIST}})',
            Ownership,
        ),
        (
            f"SELECT * FROM items WHERE item <> ') or ''items.x' AND {ITEMS_PREDICATE}",
            Ownership,
        ),
        (
            "SELECT i.* FROM items i JOIN orders o ON i.order_id = o.order_id"
            " WHERE buyer IN ({{ID_LIST}})",
            SqlRows,
        ),
        ("SELECT order_id, payer FROM orders WHERE buyer IN ({{ID_LIST}})", SqlRows),
    ],
)
def test_rule_matches_template_results_per_id_and_in_batch(spark, live, sql, kind):
    rule, _ = rule_from_template(sql, "step")
    assert isinstance(rule, kind)
    ids = ["1", "001", "o'b/%"]
    ids_df = spark.createDataFrame([(id_,) for id_ in ids], [OWNER_COLUMN])
    expected_by_id = [
        (x, *row) for x in ids for row in rows_of(run_template(live, sql, ID_LIST=x))
    ]
    assert_same_rows(rows_of(rows_by_id(live, rule, ids_df)), expected_by_id)
    expected_batch = rows_of(run_template(live, sql, ID_LIST=ids))
    assert_same_rows(rows_of(rows_together(live, rule, ids_df)), expected_batch)


@pytest.mark.parametrize(
    "condition",
    [
        "buyer NOT IN ({{ID_LIST}})",
        "NOT buyer IN ({{ID_LIST}})",
        "buyer IN ({{ID_LIST}}) OR order_id = 7",
        "order_id = 7 AND buyer IN ({{ID_LIST}}) OR payer IN ({{ID_LIST}})",
        "buyer IN ({{ID_LIST}}) AND payer IN ({{ID_LIST}})",
        "buyer IN ({{ID_LIST}}) AND order_id > 1 LIMIT 1",
        "CASE WHEN true AND buyer IN ({{ID_LIST}}) AND true THEN false END",
        "order_id = 1",
    ],
)
def test_non_ownership_predicates_fall_back_to_sql_rows(condition):
    rule, _ = rule_from_template(f"DELETE FROM orders WHERE {condition}", "orders")
    assert isinstance(rule, SqlRows)


def test_rejects_sql_requiring_cross_join_with_ids(spark, live):
    rule = SqlRows("SELECT * FROM orders WHERE buyer NOT IN ({{ID_LIST}})")
    with pytest.raises(BookError, match="every row"):
        rows_by_id(live, rule, spark.createDataFrame([("1",)], [OWNER_COLUMN]))


def test_index_template_applies_date_and_custom_filters(live):
    chapter = book_from_files(BOOK_FILES).chapters[0]

    def select_ids(**options):
        return [
            x
            for (x,) in rows_of(run_index(live, chapter, Selection.of(**options)), "id")
        ]

    assert select_ids(end="2023-01-01") == ["001", "1", "idle", "o'b/%"]
    assert select_ids(start="2023-01-01", end="2024-01-01") == ["001", "1"]
    assert select_ids(start="2023-01-01", custom=["team_id=1", "region=north"]) == ["1"]
    assert (
        select_ids(custom=["team_id=01"])
        == select_ids(custom=["region=' OR '' = '"])
        == []
    )
    with pytest.raises(BookError, match="colour"):
        select_ids(custom=["colour=red"])


def test_inspects_and_backs_up_book_loaded_from_folder(spark, live, shelf, book_folder):
    book = load_book(spark, str(book_folder))
    assert inspect_book(book, live).totals().first().row_count == 10
    backup(book, live, shelf, "b", clean=True)
    assert_same_rows(
        rows_of(live.read("items")),
        shop.filter_rows_by_first_column("items", 4, 5, None),
    )
    assert live.table_names() == sorted(shop.MAIN_TABLES)
    assert live.read("orders").count() == 7


@pytest.mark.parametrize("path", ["chapters/users/index.sql", "hook/orders/backup.sql"])
def test_rejects_book_with_missing_template(path):
    with pytest.raises(BookError, match=path):
        book_from_files(
            {name: text for name, text in BOOK_FILES.items() if name != path}
        )


def test_audit_validates_manifests_and_reports_missing_templates(spark, book_folder):
    files_df = read_book_folders(spark, str(book_folder.parent))
    expected_row = ("shop", "appendix/appendix.yaml", "ok", "v2", 1, 2, 1)
    assert rows_of(book_audit.validate_manifests(files_df)) == [expected_row]
    expected_missing = [("chapters/users/items/size.sql",), ("hook/orders/delete.sql",)]
    assert (
        rows_of(book_audit.find_missing_templates(files_df), "path") == expected_missing
    )
