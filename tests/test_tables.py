"""Test that writes to stored tables are atomic and rewrite only the affected data."""

import shutil
from dataclasses import replace
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when
from pyspark.sql.types import StructType

from coldshelf import ParquetDatabase
from coldshelf.errors import OptionError, TableError
from coldshelf.sources import tables
from coldshelf.sources.database import (
    MATCH_VALUE_COLUMN,
    Deletion,
    ColumnMatch,
    TableDefinition,
)
from coldshelf.sources.storage import Location, validate_destination
from coldshelf.sources.tables import KeyedTable, StoredTable
from coldshelf.workspace import CHECKPOINT_SETTING, materialize
from tests import shop
from tests.support import assert_same_rows, get_physical_plan, rows_of


@pytest.fixture
def folder(spark, tmp_path):
    return Location(spark, str(tmp_path / "table"))


def test_batch_append_is_idempotent_across_instances(spark, folder):
    assert StoredTable(folder).append(spark.range(2), batch="first") == 2
    assert StoredTable(folder).append(spark.range(2), batch="first") == 0
    StoredTable(folder).append(spark.range(1))
    assert rows_of(StoredTable(folder).read()) == [(0,), (0,), (1,)]
    assert rows_of(StoredTable(folder).read(["first"])) == [(0,), (1,)]


def test_snapshot_remains_readable_after_overwrite(spark, folder):
    table = StoredTable(folder)
    table.append(spark.range(3))
    snapshot_df = table.read()
    replaced_folders = table.folders()
    table.overwrite(snapshot_df.filter("id > 1"))
    assert rows_of(table.read()) == [(2,)]
    assert snapshot_df.count() == 3
    assert table.unused_folders() == replaced_folders


def test_compaction_merges_only_small_segments_of_similar_size(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "SEGMENTS_PER_MERGE", 3)
    monkeypatch.setattr(tables, "FULL_SEGMENT_ROWS", 50)
    table = StoredTable(folder)
    sizes = [50, 50, 20, 2, 0, 2]
    for batch_id, size in enumerate(sizes):
        table.append(spark.range(size), f"batch {batch_id}")
        table.merge_small_segments(lambda df: df)
    reopened = StoredTable(folder)
    assert [segment.row_count for segment in reopened.segments()] == [50, 50, 20, 4]
    assert rows_of(reopened.read()) == sorted(
        (n,) for size in sizes for n in range(size)
    )
    assert len(reopened.unused_folders()) == 3
    assert reopened.append(spark.range(2), "batch 3") == 0


def test_failed_write_leaves_table_unchanged(live):
    orders_df = live.read("orders")
    failing_df = orders_df.withColumn(
        "buyer", when(col("order_id") == 6, raise_error("disk full"))
    )
    with pytest.raises((PySparkException, Py4JJavaError), match="disk full"):
        live.upsert("orders", failing_df)
    assert_same_rows(rows_of(live.read("orders")), shop.ROWS["orders"])


def test_read_merges_schemas_across_segments(spark, folder):
    table = StoredTable(folder)
    table.append(spark.range(1))
    table.append(spark.range(1, 2).withColumn("a.b c", lit("new")))
    assert rows_of(table.read()) == [(0, None), (1, "new")]


def test_upsert_keeps_latest_row_per_key_and_compacts_segments(
    spark, folder, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_UPSERT_SEGMENTS", 3)
    table = KeyedTable(folder, ["key"])
    for rows in ([("a", 1), ("b", 1)], [("a", None)], [("c", 3)], [("b", 4)]):
        table.upsert(spark.createDataFrame(rows, "key string, value int"))
    assert rows_of(table.read()) == [("a", None), ("b", 4), ("c", 3)]
    assert len(table.segments()) == 2


def test_writable_copy_does_not_modify_source(live, shop_dir):
    original_contents = {path: path.read_bytes() for path in Path(shop_dir).iterdir()}
    live.append("teams", live.read("teams"))
    live.truncate("items")
    live.drop("Notes")
    assert live.table_names() == ["items", "orders", "scores", "teams", "users"]
    assert (live.read("teams").count(), live.read("items").count()) == (6, 0)
    assert {
        path: path.read_bytes() for path in Path(shop_dir).iterdir()
    } == original_contents
    assert live.unused_folders() == []
    with pytest.raises(TableError):
        live.read("Notes")


def test_upsert_rewrites_only_affected_files(spark, tmp_path):
    df = spark.sql("VALUES (1, 'a'), (2, 'b c'), (3, 'b c') AS t(n, day)").coalesce(1)
    df.write.partitionBy("day").parquet(str(tmp_path / "logs.parquet"))
    database = ParquetDatabase(
        spark, str(tmp_path), keys={"logs": ["n"]}, partitions={"logs": ["day"]}
    )
    database.upsert("logs", spark.sql("SELECT 2, '007'"))
    assert rows_of(database.read("logs")) == [(1, "a"), (2, "007"), (3, "b c")]
    assert {path.name for path in tmp_path.glob("logs/data/*/day=*")} == {
        "day=b c",
        "day=007",
    }
    [replaced_file] = tmp_path.glob("logs.parquet/day=b c/*.parquet")
    assert database.unused_folders() == [f"file:{replaced_file}"]
    active_bytes = sum(
        x.stat().st_size
        for x in tmp_path.glob("**/part-*.parquet")
        if x != replaced_file
    )
    stats_df = database.table_sizes().join(database.row_counts(), "table_name")
    assert rows_of(stats_df) == [("logs", active_bytes, 3)]
    replaced_file.unlink()
    assert database.read("logs").count() == 3 and database.unused_folders() == []


def test_table_with_replaced_files_can_be_moved(spark, tmp_path):
    database = ParquetDatabase(spark, str(tmp_path / "here"))
    database.append("t", spark.range(40, numPartitions=4))
    for row_id in (5, 6, 99):
        database.delete(
            [
                Deletion(
                    "t",
                    [
                        ColumnMatch(
                            "id", spark.sql(f"SELECT {row_id} {MATCH_VALUE_COLUMN}")
                        )
                    ],
                )
            ]
        )
    assert [segment.row_count for segment in database.stored("t").segments()] == [30, 8]
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    moved_df = ParquetDatabase(spark, str(tmp_path / "there")).read("t")
    assert rows_of(moved_df) == [(n,) for n in range(40) if n not in (5, 6)]


@pytest.mark.parametrize(
    ("above", "named"),
    [
        ("table/data/", f"{tables.SEGMENT_COLUMN}=1/day=2"),
        (f"{tables.SEGMENT_COLUMN}=0/", f"{tables.SEGMENT_COLUMN}=1"),
    ],
)
def test_scan_derives_file_paths_without_per_row_regex(spark, tmp_path, above, named):
    data_dir = tmp_path / above / named
    spark.range(2, numPartitions=2).write.parquet(str(data_dir))
    replaced_file, active_file = (
        f"{named}/{file.name}" for file in sorted(data_dir.glob("*.parquet"))
    )
    df = tables.scan_active_files(
        spark.read.parquet(str(data_dir)), replaced=[replaced_file]
    )
    assert rows_of(df) == [(1, active_file)]
    assert "regexp" not in get_physical_plan(df)


def test_average_commit_size_stays_small_as_log_grows(spark, folder):
    table = StoredTable(folder)
    staged = table.stage(spark.range(1))
    for n in range(1, 101):
        table.commit(replace(staged, row_count=n), batch=str(n))
    sizes = [
        file.stat().st_size for file in sorted(Path(folder.uri).glob("commits/*.json"))
    ]
    assert sum(sizes) < 5 * len(sizes) * sizes[0]
    reopened = StoredTable(folder)
    assert [segment.row_count for segment in reopened.segments()] == list(range(1, 101))
    assert reopened.batches() == tuple(map(str, range(1, 101)))


@pytest.mark.parametrize(
    "rows", ["(1, 'x')", "(2, 'x'), (2, 'y')", "(NULL, 'x')", "(3, NULL)"]
)
def test_append_enforces_primary_key_and_not_null_constraints(spark, empty, rows):
    definition = TableDefinition(
        StructType.fromDDL("n int NOT NULL, x string NOT NULL"), ("n",)
    )
    empty.create("t", definition, spark.sql("VALUES (1, 'a')"))
    with pytest.raises(TableError):
        ParquetDatabase(spark, empty.folder.uri).append(
            "t", spark.sql(f"VALUES {rows}")
        )
    assert rows_of(empty.read("t")) == [(1, "a")]


def test_table_sizes_match_file_sizes(live, shop_dir):
    file_sizes = [(path.stem, path.stat().st_size) for path in Path(shop_dir).iterdir()]
    assert_same_rows(rows_of(live.table_sizes()), file_sizes)


def test_append_matches_columns_by_position_and_widens_to_table_schema(spark, live):
    live.append(
        "orders", spark.createDataFrame([(8, "z")], "payer int, order_id string")
    )
    assert rows_of(live.read("orders").filter("order_id = 8")) == [(8, "z", None, None)]


@pytest.mark.parametrize(
    "schema", ["a int, b string, c int", "a bigint, b string", "a int, b int"]
)
def test_append_rejects_incompatible_schema(spark, live, schema):
    with pytest.raises(TableError):
        live.append("teams", spark.createDataFrame([], schema))


@pytest.mark.parametrize("name", ["..", "_hidden", "a/b", "x*{y}", "5% é:"])
def test_name_is_escaped_to_single_visible_folder(spark, folder, name):
    StoredTable(folder.named(name)).append(spark.range(1))
    assert folder.names() == [name]
    assert StoredTable(folder.named(name)).read().count() == 1


def test_published_file_cannot_be_overwritten(folder):
    (folder / "note").publish_text("é")
    with pytest.raises(FileExistsError):
        (folder / "note").publish_text("other")
    assert (folder / "note").read_text() == "é"


@pytest.mark.parametrize(
    "bucket", ["Upper", "ab", "192.0.2.1", "under_score", "a" * 64, ""]
)
def test_rejects_invalid_s3_bucket_name(bucket):
    validate_destination("s3a://sound.bucket-1/backups")
    with pytest.raises(OptionError):
        validate_destination(f"s3a://{bucket}/backups")


def test_materialize_writes_to_checkpoint_directory(spark):
    files = materialize(spark.range(1)).inputFiles()
    assert files and all(spark.conf.get(CHECKPOINT_SETTING) in file for file in files)
