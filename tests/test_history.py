"""Tests for operations across backups: incremental runs, compaction, retention and erasure."""

import pytest

from coldshelf import Archive, Selection, backup, restore
from coldshelf.errors import ArchiveError
from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.jobs import application as app
from coldshelf.operators import store
from coldshelf.operators.catalog import import_catalogs
from coldshelf.operators.erasure import erase_from_archive
from coldshelf.plans.manifest import COMBINED
from coldshelf.sources.archive import LISTING, MEMBERS
from tests import shop
from tests.support import assert_same_rows, rows_of


def test_catalog_import_is_idempotent(spark, odd_dir, empty):
    catalog_df = app.table(spark, odd_dir, "archive_catalog")
    target_table = empty.stored("catalog")
    import_catalogs(catalog_df, target_table)
    initial_rows = rows_of(target_table.read())
    import_catalogs(catalog_df.filter("backup_name = 'bk-2024-12'"), target_table)
    assert rows_of(target_table.read()) == initial_rows


def test_retention_preserves_objects_referenced_by_retained_entries(spark):
    catalog_df = spark.createDataFrame(
        [
            ("b1", "c", "1", "b1/1"),
            ("b2", "c", "1", "b2/1"),
            ("b1", "c", "2", "b1/1/2"),
        ],
        ["backup_name", "chapters", "id", "prefix"],
    )
    keys = ["b1/1/a.dump", "b1/10/a.dump", "b1/1/2/a.dump", "b2/1/a.dump", "b1/1"]
    objects_df = spark.createDataFrame(
        [(key, 1) for key in keys], ["object_key", "size_bytes"]
    )
    plan = store.plan_retention(catalog_df, objects_df, keep=1)
    assert rows_of(plan.keys_to_delete) == [("b1/1/a.dump",)]
    assert rows_of(plan.kept_catalog, "prefix") == [("b1/1/2",), ("b2/1",)]


def test_size_model_requires_two_distinct_row_counts(spark):
    sizes_df = spark.createDataFrame(
        [(1, 10), (100, 1000), (10, 24)], ["row_count", "size_bytes"]
    )
    training_df = sizes_df.filter("row_count <> 10")
    scoring_df = sizes_df.filter("row_count = 10")
    assert_same_rows(
        rows_of(store.flag_undersized_dumps(training_df, scoring_df)),
        [(10, 24, 100.0, True)],
    )
    assert rows_of(store.flag_undersized_dumps(scoring_df, scoring_df)) == [
        (10, 24, None, None)
    ]


def test_erased_id_cannot_be_restored(spark, live, empty, shelf):
    book = shop.book(steps=(shop.STEPS[0], shop.EXTRA_TABLES)).only("orders", "extras")
    backup(book, live, shelf, "b", Selection.of(ids="1"))
    archive = backup(book, live, shelf, "b", Selection.of(ids="001"), extend=True)
    old_folders = archive.table(archive.dumps(table="orders")[0]).folders()

    erase_from_archive(
        archive, "users", spark.createDataFrame([("1",)], [OWNER_COLUMN])
    )
    assert rows_of(archive.catalog(), "id") == [("001",)]
    assert archive.read(archive.dumps(table="scores")[0]).isEmpty()
    assert restore(shelf, "b", empty).rows_written == {"orders": 2, "Notes": 3}
    assert [folder in archive.unused_folders() for folder in old_folders] == [
        True,
        False,
    ]


def test_erasure_cascades_and_purges_only_its_own_files(spark, live, shelf):
    book = shop.book(steps=(*shop.STEPS, shop.EXTRA_TABLES))
    archive = backup(book, live, shelf, "b")
    erase_from_archive(
        archive, "users", spark.createDataFrame([("1",)], [OWNER_COLUMN]), ["buyer"]
    )

    def get_remaining_rows(step, column):
        return rows_of(archive.read(archive.dumps(step=step)[0]), OWNER_COLUMN, column)

    assert (
        get_remaining_rows("orders", "order_id")
        == get_remaining_rows("items", "order_id")
        == [("001", 6), ("o'b/%", 5)]
    )
    assert get_remaining_rows("teams", "team_id") == [("001", 2), ("o'b/%", 1)]
    assert get_remaining_rows("extras", "table_name") == []
    unused_folders = archive.unused_folders()
    assert (
        Archive(spark, shelf, "b").purge()
        == unused_folders
        == archive.unused_folders()
        != []
    )
    assert archive.purge() == archive.unused_folders() == []
    assert get_remaining_rows("users", "id") == [
        (id_, id_) for id_ in ("001", "idle", "o'b/%")
    ]


def test_erasure_removes_unreferenced_members(spark, odd_dir, shelf):
    archive = backup(
        app.book("audience_tables"),
        app.create_live_database(spark, odd_dir),
        shelf,
        "b",
    )
    [listing_dump], [members_dump] = archive.dumps(kind=LISTING), archive.dumps(
        kind=MEMBERS
    )
    initial_rows = rows_of(archive.read(members_dump))
    erase_from_archive(
        archive, app.CHAPTER, archive.read(listing_dump).filter("table_name = 'aud_1'")
    )
    referenced_tables = {
        name for (name,) in rows_of(archive.read(listing_dump), "table_name")
    }
    assert referenced_tables and "aud_1" not in referenced_tables
    assert rows_of(archive.read(members_dump)) == [
        row for row in initial_rows if row[0] in referenced_tables
    ]


def test_erasure_rejects_combined_backup(spark, live, shelf):
    archive = backup(shop.book(COMBINED).only(), live, shelf, "b")
    with pytest.raises(ArchiveError):
        erase_from_archive(
            archive, "users", spark.createDataFrame([("1",)], [OWNER_COLUMN])
        )
