"""Tests for using Spark catalog tables as a backup source and restore target."""

import uuid

import pytest

from coldshelf import CatalogDatabase, Selection, backup, restore
from coldshelf.errors import OptionError
from tests import shop
from tests.support import assert_same_rows, rows_of


@pytest.fixture
def catalog(spark):
    namespace = f"shop_{uuid.uuid4().hex}"
    spark.sql(f"CREATE DATABASE {namespace}")
    return CatalogDatabase(spark, namespace, keys=shop.PRIMARY_KEYS)


def test_rows_round_trip_through_catalog(live, catalog, shelf):
    book = shop.book().only("orders", "items")
    backup(book, live, shelf, "first")
    restore(shelf, "first", catalog, Selection.of(ids="1,secret"))
    assert restore(shelf, "first", catalog).rows_written == {"orders": 2, "items": 2}
    assert_same_rows(
        rows_of(catalog.read("items")),
        shop.filter_rows_by_first_column("items", 1, 3, 5, 6),
    )
    assert dict(rows_of(catalog.table_sizes()))["items"] == 60

    archive = backup(
        shop.book(index="SELECT buyer FROM orders").only("items"), catalog, shelf, "b"
    )
    assert archive.read(archive.dumps()[0]).count() == 9


def test_clean_option_is_rejected_before_writing(spark, catalog, shelf, tmp_path):
    with pytest.raises(OptionError):
        backup(shop.book(), catalog, shelf, "b", clean=True)
    assert not list(tmp_path.iterdir())
