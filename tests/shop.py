"""Small, hand-verifiable shop dataset: teams have users, who buy or pay for orders with items."""

from __future__ import annotations

from datetime import datetime
from pathlib import Path

from coldshelf.plans.book import Book, Chapter, Link, Ownership, Step
from coldshelf.plans.manifest import BY_ID, HOOK, PARTIAL, TABLE
from coldshelf.sources.database import Database
from tests.support import assert_same_rows, rows_of, write_table

SCHEMAS = {
    "teams": "team_id int, name string",
    "users": "id string, joined timestamp_ntz, status string, region string, team_id int",
    "orders": "order_id bigint, buyer string, payer string, extra_table string",
    "items": "order_id bigint, item string",
    "Notes": "note string",
    "scores": "player int, points map<string,int>",
}
PRIMARY_KEYS = {"teams": ["team_id"], "users": ["id"], "orders": ["order_id"]}
ROWS = {
    "teams": [(1, "only closed users"), (2, "mixed"), (3, "no users")],
    "users": [
        ("1", datetime(2023, 1, 1), "closed", "north", 1),
        ("10", datetime(2023, 6, 1), "open", "north", 2),
        ("001", datetime(2024, 1, 1), "closed", "south", 2),
        ("o'b/%", None, "closed", "north", 1),
        ("idle", datetime(2024, 1, 1, 0, 0, 0, 1), "closed", None, None),
    ],
    "orders": [
        (1, "1", None, "Notes"),
        (2, "1", "1", "scores"),
        (3, "1", "001", "Notes"),
        (4, "10", None, None),
        (5, "10", "o'b/%", "gone"),
        (6, "001", None, None),
        (7, None, None, None),
    ],
    "items": [
        (1, "pen"),
        (3, "ink"),
        (3, "ink"),
        (3, None),
        (4, "pad"),
        (5, ""),
        (6, "nib"),
        (None, "lost"),
    ],
    "Notes": [("first",), ("first",), (None,)],
    "scores": [(1, [("a", 1)]), (2, None)],
}

USERS = Ownership("users", ("id",))
TEAMS = Ownership("teams", links=(Link("team_id", USERS, "team_id"),))
ORDERS = Ownership("orders", ("buyer", "payer"))
ITEMS = Ownership("items", links=(Link("order_id", ORDERS, "order_id"),))

CLOSED_USERS_SQL = "SELECT id, joined, region FROM users WHERE status = 'closed'"
STEPS = (Step("orders", PARTIAL, ORDERS, ORDERS), Step("items", PARTIAL, ITEMS, ITEMS))
HOOKS = (Step("users", HOOK, USERS, USERS), Step("teams", HOOK, TEAMS, TEAMS))
EXTRA_TABLES = Step("extras", TABLE, ORDERS, ORDERS, names_column="extra_table")
MAIN_TABLES = ("teams", "users", "orders", "items")
ORDERS_BY_ID = [("001", 3), ("001", 6), ("1", 1), ("1", 2), ("1", 3), ("o'b/%", 5)]


def book(
    version: str = BY_ID, index: str = CLOSED_USERS_SQL, steps: tuple[Step, ...] = STEPS
) -> Book:
    return Book(version, (Chapter("users", "shop", index, steps),), HOOKS)


def filter_rows_by_first_column(table: str, *values: object) -> list[tuple]:
    """Return the table's rows whose first column is in ``values``."""
    return [row for row in ROWS[table] if row[0] in values]


def assert_untouched(database: Database) -> None:
    for table in MAIN_TABLES:
        assert_same_rows(rows_of(database.read(table)), ROWS[table])


def assert_cleaned(database: Database) -> None:
    assert rows_of(database.read("users"), "id") == [("10",)]
    assert rows_of(database.read("teams"), "team_id") == [(2,), (3,)]
    assert rows_of(database.read("orders"), "order_id") == [(4,), (7,)]
    assert_same_rows(
        rows_of(database.read("items")), filter_rows_by_first_column("items", 4, None)
    )


def write_tables(folder: Path) -> None:
    for name, rows in ROWS.items():
        write_table(folder, name, SCHEMAS[name], rows)
