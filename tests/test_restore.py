"""Restore tests on the shop dataset: selection, ordering, conflicts, restarts and whole tables."""

from dataclasses import replace
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from coldshelf import Archive, ParquetDatabase, Selection, backup, restore
from coldshelf.errors import (
    ArchiveError,
    BookError,
    KeyConflictError,
    OptionError,
    VerificationError,
)
from coldshelf.jobs import application as app
from coldshelf.operators.restore import plan_restore_order
from coldshelf.plans.book import Chapter, Link, Ownership, SqlRows, Step
from coldshelf.plans.manifest import COMBINED, PARTIAL
from coldshelf.workspace import get_checkpoint_root
from tests import shop
from tests.support import (
    SimulatedCrashError,
    assert_same_rows,
    crash_before_commit,
    rows_of,
    write_table,
)

ALL_ITEMS = shop.filter_rows_by_first_column("items", 1, 3, 5, 6)


@pytest.fixture(scope="module")
def backups(spark, shop_dir, tmp_path_factory):
    """Return a directory with the backups 'full', 'rows' (no hooks), 'orders' and 'combined'."""
    backup_dir = str(tmp_path_factory.mktemp("backups"))
    source = ParquetDatabase(spark, shop_dir, keys=shop.PRIMARY_KEYS)
    backup(shop.book(), source, backup_dir, "full")
    backup(shop.book().only("orders", "items"), source, backup_dir, "rows")
    backup(shop.book().only("orders"), source, backup_dir, "orders")
    backup(shop.book(COMBINED).only("orders", "items"), source, backup_dir, "combined")
    return backup_dir


@pytest.fixture
def with_changed_order(spark, empty):
    """Return a database whose only order is a modified copy of order 1."""
    empty.append(
        "orders", spark.createDataFrame([(1, "x", None, None)], shop.SCHEMAS["orders"])
    )
    return empty


def get_order_ids(database):
    return [order_id for (order_id,) in rows_of(database.read("orders"), "order_id")]


def test_steps_are_ordered_after_their_dependencies():
    children_first = shop.book(steps=(shop.EXTRA_TABLES, *shop.STEPS[::-1]))
    assert [unit.name for unit in plan_restore_order(children_first)] == [
        *shop.MAIN_TABLES,
        "",
    ]


def test_restores_parents_first_and_deduplicates_shared_rows(spark, backups, empty):
    checkpoint_dirs = get_checkpoint_root(spark).names()
    report = restore(backups, "full", empty)
    assert get_checkpoint_root(spark).names() == checkpoint_dirs
    expected_counts = [("teams", 2), ("users", 4), ("orders", 5), ("items", 6)]
    assert list(report.rows_written.items()) == expected_counts
    assert_same_rows(rows_of(empty.read("items")), ALL_ITEMS)
    assert empty.table_names() == sorted(shop.MAIN_TABLES)
    assert empty.unused_folders() == []


@pytest.mark.parametrize(
    ("selection", "expected"),
    [
        (Selection.of("2024-01-01", "2024-01-01", "1", ["region=north"]), [3, 6]),
        (Selection.of(None, "2024-01-01", "1,01,10", ["region=south"]), [1, 2, 3]),
        (Selection.of(custom=["region=south", "region=north"]), [1, 2, 3, 5]),
        (Selection.of(ids=[]), []),
    ],
)
def test_only_highest_precedence_selection_option_applies(
    backups, empty, selection, expected
):
    restore(backups, "orders", empty, selection)
    assert get_order_ids(empty) == expected


def test_rejects_unknown_backups_versions_and_custom_keys(backups, live, empty, shelf):
    with pytest.raises(OptionError):
        restore(backups, "full", empty, Selection.of(custom=["colour=red"]))
    with pytest.raises(ArchiveError):
        restore(backups, "absent", empty)
    backup(shop.book().only(), live, shelf, "future")
    Path(shelf, "future/runs/00000002").mkdir()
    Path(shelf, "future/runs/00000002/appendix.yaml").write_text("apiVersion: v3")
    with pytest.raises(BookError):
        restore(shelf, "future", empty)
    assert empty.table_names() == []


@pytest.mark.parametrize(
    ("policy", "expected", "first_buyer", "skipped"),
    [
        ("skip_dump", [1, 3, 5, 6], "x", [("1", "live_conflict")]),
        ("skip_rows", [1, 2, 3, 5, 6], "x", []),
        ("overwrite", [1, 2, 3, 5, 6], "1", []),
    ],
)
def test_conflict_policies(
    backups, with_changed_order, policy, expected, first_buyer, skipped
):
    report = restore(backups, "orders", with_changed_order, on_conflict=policy)
    assert get_order_ids(with_changed_order) == expected
    assert rows_of(with_changed_order.read("orders"))[0][1] == first_buyer
    assert rows_of(report.skipped["orders"]) == skipped


def test_backup_with_missing_rows_fails_verification(live, empty, shelf):
    backup(shop.book().only("orders", "items"), live, shelf, "b")
    # Simulate data loss: truncate an items file to one row and delete its checksum.
    file = next(Path(shelf).glob("b/chapters/users/items/data/*/*/*.parquet"))
    pq.write_table(pq.ParquetFile(file).read().slice(0, 1), file)
    file.with_name(f".{file.name}.crc").unlink()
    with pytest.raises(VerificationError, match="of its 9 rows"):
        restore(shelf, "b", empty)
    assert empty.table_names() == []


def test_in_order_policy_skips_later_conflicting_dumps(backups, empty):
    report = restore(backups, "orders", empty, on_conflict="in_order")
    assert get_order_ids(empty) == [3, 5, 6]
    assert rows_of(report.skipped["orders"]) == [("1", "dump_conflict")]


def test_fail_policy_reports_conflicting_keys_without_writing(
    backups, with_changed_order
):
    with pytest.raises(KeyConflictError) as exc_info:
        restore(
            backups,
            "full",
            with_changed_order,
            Selection.of(ids="1,001"),
            on_conflict="fail",
        )
    conflicts = rows_of(
        exc_info.value.conflicts, "order_id", "in_target", "dump_count", "first_id"
    )
    assert conflicts == [(1, True, 1, "1"), (3, False, 2, "001")]
    assert (with_changed_order.table_names(), get_order_ids(with_changed_order)) == (
        ["orders"],
        [1],
    )
    restore(
        backups, "full", with_changed_order, Selection.of(ids="001"), on_conflict="fail"
    )
    assert get_order_ids(with_changed_order) == [1, 3, 6]


def test_skipped_dump_is_retried_under_different_policy(backups, with_changed_order):
    report = restore(backups, "rows", with_changed_order)
    assert rows_of(report.skipped["items"]) == [("1", "parent_skipped")]
    assert_same_rows(
        rows_of(with_changed_order.read("items")),
        shop.filter_rows_by_first_column("items", 3, 5, 6),
    )
    report = restore(backups, "rows", with_changed_order, on_conflict="skip_rows")
    assert report.rows_written == {"orders": 1, "items": 1}


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_default_restore_reverts_partial_clean(live, shelf, version):
    orders_step = replace(
        shop.STEPS[0], deletes=replace(shop.ORDERS, where="order_id <> 3")
    )
    sql = "SELECT i.* FROM items i JOIN orders o ON i.order_id = o.order_id"
    sql += " WHERE item > '' AND buyer IN ({{ID_LIST}})"
    items_step = replace(shop.STEPS[1], deletes=SqlRows(sql))
    backup(
        shop.book(version, steps=(orders_step, items_step)),
        live,
        shelf,
        "b",
        clean=True,
    )
    assert (live.read("orders").count(), live.read("items").count()) == (3, 4)
    restore(shelf, "b", live)
    shop.assert_untouched(live)


def test_restore_into_uncleaned_tables_creates_no_duplicates(backups, live):
    assert set(restore(backups, "full", live).rows_written.values()) == {0}
    shop.assert_untouched(live)


def test_skip_rows_inserts_only_missing_rows_into_keyless_table(backups, live):
    live.stored("items").overwrite(
        live.read("items").distinct().filter("order_id <=> 3")
    )
    report = restore(backups, "rows", live, on_conflict="skip_rows")
    assert report.rows_written == {"orders": 0, "items": 4}
    assert_same_rows(rows_of(live.read("items")), ALL_ITEMS)


@pytest.mark.parametrize("as_frame", [False, True])
def test_overlapping_restores_create_no_duplicates(spark, backups, empty, as_frame):
    selection = spark.range(100_000) if as_frame else Selection.of(ids="1")
    assert restore(backups, "rows", empty, selection).rows_written == {
        "orders": 3,
        "items": 4,
    }
    assert restore(backups, "rows", empty, selection).rows_written == {}
    assert max(map(len, empty.batches("orders"))) < 500
    assert restore(backups, "rows", empty).rows_written == {"orders": 2, "items": 2}
    assert get_order_ids(empty) == [1, 2, 3, 5, 6]
    assert_same_rows(rows_of(empty.read("items")), ALL_ITEMS)


@pytest.mark.parametrize(
    ("table", "after"), [("orders", 1), ("items", 1), ("items", 2)]
)
def test_restore_resumes_after_crash(spark, backups, empty, table, after):
    with crash_before_commit(table, after), pytest.raises(SimulatedCrashError):
        restore(backups, "rows", empty, waves=3)
    reopened = ParquetDatabase(spark, empty.folder.uri, keys=shop.PRIMARY_KEYS)
    restore(backups, "rows", reopened, waves=2)
    assert restore(backups, "rows", reopened, waves=2).rows_written == {}
    assert get_order_ids(empty) == [1, 2, 3, 5, 6]
    assert_same_rows(rows_of(empty.read("items")), ALL_ITEMS)


@pytest.fixture(scope="module")
def chained(spark, tmp_path_factory):
    """Create two backups of 20 IDs: consecutive IDs share orders in 'shared' but not in 'apart'."""
    data_dir = tmp_path_factory.mktemp("chained")
    orders = [(n, f"{n // 2:02d}", f"{(n + 1) // 2:02d}", None) for n in range(39)]
    write_table(data_dir, "orders", shop.SCHEMAS["orders"], orders)
    write_table(
        data_dir, "items", shop.SCHEMAS["items"], [(n, "x") for n in range(39)] * 2
    )
    buyer_rule = Ownership("orders", ("buyer",))
    rules = (
        buyer_rule,
        Ownership("items", links=(Link("order_id", buyer_rule, "order_id"),)),
    )
    disjoint_steps = tuple(Step(rule.table, PARTIAL, rule, rule) for rule in rules)
    source = ParquetDatabase(spark, str(data_dir), keys=shop.PRIMARY_KEYS)
    for name, steps in (("shared", shop.STEPS), ("apart", disjoint_steps)):
        book = shop.book(index="SELECT buyer FROM orders", steps=steps).only(
            "orders", "items"
        )
        backup(book, source, str(data_dir / "shelf"), name)
    return str(data_dir / "shelf")


def test_restore_by_date_reads_only_matching_buckets(live, empty, shelf, monkeypatch):
    monkeypatch.setattr("coldshelf.sources.archive.BYTES_PER_BUCKET", 1)
    archive = backup(shop.book().only("users"), live, shelf, "b")
    [expected_bucket] = archive.buckets_of(archive.catalog().filter("id = '001'"))
    with mock.patch.object(
        Archive, "read", autospec=True, side_effect=Archive.read
    ) as mock_read:
        restore(shelf, "b", empty, Selection.of("2024-01-01", "2024-01-01"))
    assert archive.runs() == {1: 4} and mock_read.call_args.kwargs["buckets"] == {
        expected_bucket
    }
    assert rows_of(empty.read("users"), "id") == [("001",)]


def test_again_option_restores_rows_after_truncate(backups, empty):
    restore(backups, "orders", empty)
    empty.truncate("orders")
    assert restore(backups, "orders", empty, again=True).rows_written == {"orders": 5}


def test_columns_renamed_since_backup_are_matched_by_position(spark, backups, tmp_path):
    target = ParquetDatabase(spark, str(tmp_path), keys={"orders": ["number"]})
    orders_schema = "number bigint, payer string, buyer string, x string, added int"
    target.append(
        "orders", spark.createDataFrame([(5, None, None, None, 0)], orders_schema)
    )
    target.append("items", spark.createDataFrame([], "item bigint, order_id string"))
    restore(backups, "rows", target)
    assert rows_of(target.read("orders"), "number", "payer", "added")[-2:] == [
        (5, None, 0),
        (6, "001", None),
    ]
    assert_same_rows(
        rows_of(target.read("items")),
        shop.filter_rows_by_first_column("items", 1, 3, 6),
    )


def test_combined_restore_reports_ignored_selection(backups, with_changed_order):
    report = restore(
        backups, "combined", with_changed_order, Selection.of(start="2030-01-01")
    )
    assert "ignored" in report.notes[0]
    assert report.rows_written == {"orders": 0, "items": 0}
    report = restore(backups, "combined", with_changed_order, on_conflict="skip_rows")
    assert report.rows_written == {"orders": 4, "items": 6}


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_deduplicates_rows_across_chapters(live, empty, shelf, version):
    chapters = (
        Chapter(
            "north",
            "shop",
            f"{shop.CLOSED_USERS_SQL} AND region = 'north'",
            shop.STEPS[1:],
        ),
        Chapter(
            "dated",
            "shop",
            f"{shop.CLOSED_USERS_SQL} AND joined IS NOT NULL",
            shop.STEPS,
        ),
    )
    book = replace(shop.book(version), chapters=chapters, hooks=())
    assert [unit.name for unit in plan_restore_order(book)] == ["orders", "items"]
    backup(book, live, shelf, "b")
    restore(shelf, "b", empty)
    assert_same_rows(rows_of(empty.read("items")), ALL_ITEMS)


def test_restores_all_rows_when_source_changes_between_runs(spark, live, empty, shelf):
    book = shop.book().only("items")
    backup(book, live, shelf, "b", Selection.of(ids="001"))
    restore(shelf, "b", empty)
    live.stored("items").overwrite(
        spark.createDataFrame([(3, "new")], shop.SCHEMAS["items"])
    )
    backup(book, live, shelf, "b", Selection.of(ids="1"), extend=True)
    restore(shelf, "b", empty)
    assert_same_rows(
        rows_of(empty.read("items")),
        [*shop.filter_rows_by_first_column("items", 3, 6), (3, "new")],
    )


def test_whole_tables_are_archived_dropped_and_restored_by_name(live, shelf):
    backup(
        shop.book(steps=(shop.EXTRA_TABLES,)).only("extras"),
        live,
        shelf,
        "b",
        clean=True,
    )
    assert live.table_names() == sorted(shop.MAIN_TABLES)
    assert restore(shelf, "b", live, Selection.of(ids="001")).rows_written == {
        "Notes": 3
    }
    report = restore(shelf, "b", live)
    assert report.rows_written == {"scores": 2} and "Notes" in report.notes[0]
    for table in ("Notes", "scores"):
        assert_same_rows(rows_of(live.read(table)), shop.ROWS[table])


def test_table_family_members_round_trip(spark, odd_dir, shelf):
    live = app.create_live_database(spark, odd_dir)
    snapshots = {table: live.read(table) for table in ("audience_rows", "db_tables")}
    backup(app.book("audience_tables"), live, shelf, "b", clean=True)
    assert live.read_member("Aud_1").isEmpty() and live.has_table("orgs")
    restore(shelf, "b", live, Selection.of(custom=["tier=2"]))
    restore(shelf, "b", live)
    for table, snapshot_df in snapshots.items():
        assert_same_rows(rows_of(live.read(table)), rows_of(snapshot_df))
    expected = snapshots["audience_rows"].filter(col("table_name") == "Aud_1").count()
    assert live.read_member("Aud_1").count() == expected > 0
