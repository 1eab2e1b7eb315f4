"""Tests for backing up the sample shop database: archive contents, reruns, resuming and source cleanup."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest

from coldshelf import (
    Archive,
    Book,
    Selection,
    backup,
    backup_table,
    inspect_archive,
    inspect_book,
    read_table_dump,
)
from coldshelf.errors import ArchiveError, BookError, OptionError, VerificationError
from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.operators.clean import verify_rows
from coldshelf.operators.contents import count_dump_rows
from coldshelf.operators.ownership import rows_by_id, rows_together
from coldshelf.plans.book import Chapter, Link, Ownership, SqlRows
from coldshelf.plans.manifest import COMBINED
from coldshelf.sources import archive as archive_module
from coldshelf.sources.archive import RUN_COLUMN, HashShard
from tests import shop
from tests.support import (
    SimulatedCrashError,
    assert_same_rows,
    crash_before_commit,
    get_physical_plan,
    rows_of,
)


def stored(archive, step, **selection):
    return archive.read(archive.dumps(step=step)[0], **selection).drop(RUN_COLUMN)


def test_backup_by_id_stores_shared_rows_per_owner(live, shelf):
    archive = backup(shop.book(), live, shelf, "b")
    assert (
        rows_of(stored(archive, "orders"), OWNER_COLUMN, "order_id")
        == shop.ORDERS_BY_ID
    )
    items_df = stored(archive, "items", ids=["001"]).drop(OWNER_COLUMN)
    assert_same_rows(rows_of(items_df), shop.filter_rows_by_first_column("items", 3, 6))
    counts = rows_of(
        count_dump_rows(archive).filter("id = 'idle'"), "step", "row_count"
    )
    assert counts == [("items", 0), ("orders", 0), ("teams", 0), ("users", 1)]
    shop.assert_untouched(live)


def test_combined_backup_stores_shared_rows_once(live, shelf):
    archive = backup(shop.book(COMBINED), live, shelf, "b")
    assert_same_rows(
        rows_of(stored(archive, "items")),
        shop.filter_rows_by_first_column("items", 1, 3, 5, 6),
    )
    assert_same_rows(
        rows_of(stored(archive, "teams")),
        shop.filter_rows_by_first_column("teams", 1, 2),
    )


def test_read_by_id_prunes_partitions(spark, live, shelf, monkeypatch):
    monkeypatch.setattr(archive_module, "IDS_PER_BUCKET", 1)
    archive = backup(shop.book().only("orders"), live, shelf, "b")
    assert (
        len(list(Path(shelf).glob("b/chapters/users/orders/data/*/shelf_bucket=*"))) > 1
    )
    single_id_df = stored(archive, "orders", ids=["o'b/%"])
    assert rows_of(single_id_df, "order_id") == [(5,)]
    assert (
        "shelf_bucket" in get_physical_plan(single_id_df).split("PartitionFilters")[1]
    )
    for num_shards in (2, 3):
        shard_dfs = [
            stored(archive, "orders", share=HashShard(index, num_shards))
            for index in range(num_shards)
        ]
        assert (
            sorted(
                row for df in shard_dfs for row in rows_of(df, OWNER_COLUMN, "order_id")
            )
            == shop.ORDERS_BY_ID
        )


def test_archive_persists_book_and_effective_date_range(spark, live, shelf):
    book = replace(shop.book().only(), dates=Selection.of("2020-01-01", "2024-01-01"))
    backup(
        book,
        live,
        shelf,
        "5% b",
        Selection.of(start="2023-06-01", custom=["region=south"]),
    )
    archive = Archive.find(spark, shelf)
    assert archive.book() == replace(
        book, dates=Selection.of("2023-06-01", "2024-01-01")
    )
    expected_entry = (
        "001",
        "5% b/chapters/users/001",
        datetime(2024, 1, 1),
        "users",
        "south",
    )
    assert rows_of(archive.catalog().drop(RUN_COLUMN)) == [expected_entry]


def test_end_date_defaults_to_run_timestamp(live, shelf):
    archive = backup(
        shop.book().only(), live, shelf, "b", Selection.of(start="2024-01-01")
    )
    assert archive.book().dates.end > datetime(2025, 1, 1)
    assert rows_of(archive.catalog(), "id") == [("001",), ("idle",)]


def test_empty_id_list_creates_empty_backup_with_schema(live, shelf):
    archive = backup(shop.book(), live, shelf, "b", Selection.of(ids=[]), clean=True)
    assert (
        stored(archive, "items").drop(OWNER_COLUMN).dtypes == live.read("items").dtypes
    )
    assert rows_of(inspect_archive(archive), "row_count") == [(0,)] * 4
    shop.assert_untouched(live)


@pytest.mark.parametrize("custom", [["region"], ["=x"], ["unknown=1"], ["id=1"]])
def test_rejects_invalid_custom_options(live, shelf, custom):
    with pytest.raises(OptionError):
        backup(shop.book(), live, shelf, "b", Selection.of(custom=custom))


def test_rejects_invalid_books_and_destinations(live, shelf):
    manifest = shop.book().to_manifest()
    assert Book.from_manifest(manifest) == shop.book()
    with pytest.raises(OptionError):
        backup(shop.book(), live, "s3a://Not_A_Bucket/x", "b")
    with pytest.raises(OptionError):
        backup(shop.book(), {"another": live}, shelf, "b")
    with pytest.raises(BookError, match="neither"):
        Book.from_manifest({**manifest, "apiVersion": "v3"})
    with pytest.raises(BookError, match="no apiVersion"):
        Book.from_manifest({"chapters": manifest["chapters"]})
    manifest["hook"][0]["rows"]["wehre"] = "status = 'closed'"
    with pytest.raises(BookError, match="wehre"):
        Book.from_manifest(manifest)


def test_rerun_overwrites_selected_ids_and_catalog(live, shelf):
    book = shop.book().only("orders")
    backup(book, live, shelf, "b")
    live.stored("orders").overwrite(live.read("orders").filter("order_id = 2"))
    archive = backup(book, live, shelf, "b", Selection.of(ids="1,001"))
    assert rows_of(stored(archive, "orders"), OWNER_COLUMN, "order_id") == [
        ("1", 2),
        ("o'b/%", 5),
    ]
    assert rows_of(archive.catalog(), "id") == [("001",), ("1",)]


def test_extend_requires_same_per_id_book(live, shelf):
    backup(shop.book().only(), live, shelf, "b")
    for incompatible_book in (shop.book(), shop.book(COMBINED).only()):
        with pytest.raises(ArchiveError):
            backup(incompatible_book, live, shelf, "b", extend=True)


def test_interrupted_backup_is_unpublished_and_resumes_with_same_ids(
    spark, live, shelf
):
    with crash_before_commit("items"), pytest.raises(SimulatedCrashError):
        backup(shop.book(), live, shelf, "b")
    with pytest.raises(ArchiveError):
        Archive(spark, shelf, "b").catalog()
    committed_paths = set(Path(shelf).glob("b/chapters/users/orders/data/*"))
    live.append("users", spark.sql("SELECT 'late', NULL, 'closed'"))

    archive = backup(shop.book(), live, shelf, "b")
    assert set(Path(shelf).glob("b/chapters/users/orders/data/*")) == committed_paths
    assert (archive.catalog().count(), stored(archive, "items").count()) == (4, 9)
    assert len(archive.unused_folders()) == 1


@pytest.mark.parametrize("version", ["v1", "v2"])
def test_clean_preserves_referenced_parent_rows(live, shelf, version):
    backup(shop.book(version), live, shelf, "b", clean=True)
    shop.assert_cleaned(live)
    with pytest.raises(ArchiveError, match="only copy"):
        backup(shop.book(version), live, shelf, "b", clean=True)


def test_interrupted_clean_resumes_without_overwriting_archive(live, shelf):
    with crash_before_commit("live/orders"), pytest.raises(SimulatedCrashError):
        backup(shop.book(), live, shelf, "b", clean=True)
    assert (live.read("items").count(), live.read("orders").count()) == (2, 7)
    archive = backup(shop.book(), live, shelf, "b", clean=True)
    assert stored(archive, "items").count() == 9
    shop.assert_cleaned(live)


def test_clean_deletes_nothing_when_dump_fails_or_is_stale(spark, live, shelf):
    with crash_before_commit("teams"), pytest.raises(SimulatedCrashError):
        backup(shop.book(), live, shelf, "b", clean=True)
    shop.assert_untouched(live)
    live.append("items", spark.sql("SELECT 1, 'added after its dump'"))
    with pytest.raises(VerificationError):
        backup(shop.book(), live, shelf, "b", clean=True)
    assert (live.read("items").count(), live.read("users").count()) == (9, 5)

    archive = backup(shop.book(), live, shelf, "b", clean=True)
    assert stored(archive, "items").count() == 10
    shop.assert_cleaned(live)


def test_step_deletes_must_be_subset_of_archived_rows(live, shelf):
    buyer_ownership, [orders_step, _] = Ownership("orders", ("buyer",)), shop.STEPS

    def clean(name, **changes):
        book = shop.book(steps=(replace(orders_step, **changes),)).only("orders")
        backup(book, live, shelf, name, clean=True)

    with pytest.raises(VerificationError):
        clean("more", rows=buyer_ownership)
    with pytest.raises(BookError):
        clean("unknown", deletes=SqlRows("SELECT * FROM orders"))
    clean("nothing", deletes=None)
    shop.assert_untouched(live)
    clean("less", deletes=replace(buyer_ownership, where="extra_table <> 'scores'"))
    assert rows_of(live.read("orders"), "order_id") == [(2,), (4,), (5,), (6,), (7,)]


def test_chapters_use_their_own_databases_and_are_cleaned_together(live, empty, shelf):
    for table in shop.MAIN_TABLES:
        empty.append(table, live.read(table))
    chapters = (
        Chapter(
            "north", "shop", f"{shop.CLOSED_USERS_SQL} AND region = 'north'", shop.STEPS
        ),
        Chapter(
            "dated",
            "shop",
            f"{shop.CLOSED_USERS_SQL} AND joined IS NOT NULL",
            shop.STEPS,
        ),
        Chapter("open", "copy", "SELECT '10'", shop.STEPS),
    )
    book = replace(shop.book(), chapters=chapters)
    backup(book, {"shop": live, "copy": empty}, shelf, "b", clean=True)
    shop.assert_cleaned(live)
    assert rows_of(empty.read("orders"), "order_id") == [(1,), (2,), (3,), (6,), (7,)]


@pytest.mark.parametrize(
    "wrong", [[(1, None)], [(None, 1), (1, None)], [(1, None)] * 3, []]
)
def test_verify_rows_detects_null_position_and_duplicate_count_mismatches(spark, wrong):
    selected_df = spark.createDataFrame([(1, None)] * 2, "a int, b int")
    verify_rows(selected_df.select("b", "a"), selected_df, "the same rows")
    with pytest.raises(VerificationError):
        verify_rows(
            spark.createDataFrame(wrong, selected_df.schema), selected_df, "other rows"
        )


def test_rows_matching_multiple_join_paths_are_deduplicated_per_owner(spark, live):
    team_link = Link("team_id", shop.USERS, "team_id")
    ownership = Ownership(
        "users", ("id",), (team_link, Link("region", shop.USERS, "region"))
    )
    ids_df = spark.createDataFrame([("1",), ("idle",)], [OWNER_COLUMN])
    expected_by_id = [("1", "1"), ("1", "10"), ("1", "o'b/%"), ("idle", "idle")]
    assert (
        rows_of(rows_by_id(live, ownership, ids_df), OWNER_COLUMN, "id")
        == expected_by_id
    )
    assert rows_of(rows_together(live, ownership, ids_df), "id") == sorted(
        (row[1],) for row in expected_by_id
    )


def test_ids_are_compared_to_numeric_columns_as_strings(spark, live):
    ids_df = spark.createDataFrame([("1",), ("002",), ("x",)], [OWNER_COLUMN])
    for select_rows in (rows_by_id, rows_together):
        assert rows_of(
            select_rows(live, Ownership("teams", ("team_id",)), ids_df), "team_id"
        ) == [(1,)]


def test_backup_table_overwrites_existing_dump(spark, live, shelf):
    backup_table(live.read("users"), shelf, "dump")
    assert backup_table(live.read("scores"), shelf, "dump") == 2
    assert_same_rows(
        rows_of(read_table_dump(spark, shelf, "dump")), shop.ROWS["scores"]
    )


def test_inspect_book_reports_sizes_of_steps_hooks_and_full_tables(live, shop_dir):
    book = shop.book(steps=(shop.STEPS[1], shop.EXTRA_TABLES)).only(
        "items", "extras", "teams"
    )
    report = inspect_book(book, live, Selection.of(ids="001,o'b/%"))
    notes_bytes = (Path(shop_dir) / "Notes.parquet").stat().st_size
    assert rows_of(report.lines, "type", "table_name", "id", "is_listed", "bytes") == [
        ("hook/partial", "teams", "001", True, 9),
        ("hook/partial", "teams", "o'b/%", True, 21),
        ("partial", "items", "", True, 49),
        ("table", "Notes", "001", True, notes_bytes),
        ("table", "gone", "o'b/%", False, 0),
    ]
    assert rows_of(report.totals(), "line_count", "row_count", "bytes") == [
        (5, 7, 79 + notes_bytes)
    ]


def test_inspect_book_with_empty_id_list(live):
    empty_selection = Selection.of(ids=[])
    assert inspect_book(shop.book(), live, empty_selection).lines.isEmpty()
    table_sizes_df = inspect_book(shop.book(COMBINED), live, empty_selection).by_table()
    assert rows_of(table_sizes_df) == [
        (name, 0, 0, "0 B") for name in sorted([*shop.MAIN_TABLES, "total"])
    ]
