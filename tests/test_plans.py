"""Tests for the physical plan properties that jobs need to scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lpad, sha1, when

from coldshelf import ParquetDatabase
from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.jobs.registry import discover_jobs
from coldshelf.operators.clean import verify_rows
from coldshelf.operators.ownership import rows_by_id, rows_together
from coldshelf.relational import semi_join, add_running_totals
from coldshelf.session import FORCE_SKEW_JOIN_SETTING, session_settings
from coldshelf.sources.database import Deletion, RowMatch, surviving_rows
from tests import shop
from tests.support import get_physical_plan, rows_of


@pytest.fixture
def as_if_huge(spark):
    """Simulate large tables by disabling auto-broadcast and lowering the skew threshold."""
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "4k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4k",
        FORCE_SKEW_JOIN_SETTING: "false",
    }
    with session_settings(spark, settings):
        yield


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000).alias("key")
    return spark.range(30_000, numPartitions=8).select(
        key, sha1(F.hex("id")).alias("text")
    )


@pytest.fixture
def counted(spark):
    """Return a DataFrame of IDs 0 to 2 and an accumulator counting the rows Spark evaluates."""
    row_counter = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            row_counter.add(batch.num_rows)
            yield batch

    return spark.range(3).mapInArrow(count_rows, "id long"), row_counter


@pytest.mark.usefixtures("as_if_huge")
def test_skew_join_applies_between_aggregations_on_join_key(skewed):
    result = semi_join(skewed, skewed, "key").groupBy("key").agg(F.max("text"))
    assert len(result.collect()) == 1000
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.usefixtures("as_if_huge")
def test_skewed_parent_key_uses_skew_join(spark, skewed, tmp_path):
    source = ParquetDatabase(spark, str(tmp_path))
    source.append("items", skewed.toDF("order_id", "item"))
    source.append(
        "orders", spark.sql("SELECT id order_id, 'a' buyer, 'b' payer FROM range(1000)")
    )
    owned_df = rows_by_id(
        source, shop.ITEMS, spark.sql(f"SELECT 'a' AS {OWNER_COLUMN}")
    )
    assert len(owned_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(owned_df)


@pytest.mark.parametrize("owned_rows", [rows_by_id, rows_together])
def test_small_id_set_avoids_shuffling_child_table(spark, skewed, tmp_path, owned_rows):
    source = ParquetDatabase(spark, str(tmp_path))
    source.append("items", skewed.toDF("order_id", "item"))
    orders_sql = "SELECT id order_id, hex(id) buyer, '' payer FROM range(200000)"
    source.append("orders", spark.sql(orders_sql))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "50k"}):
        owned_df = owned_rows(
            source, shop.ITEMS, spark.sql(f"SELECT '1' AS {OWNER_COLUMN}")
        )
        assert len(owned_df.collect()) == 20
    assert "hashpartitioning" not in get_physical_plan(owned_df)


@pytest.mark.parametrize(("count", "is_broadcast"), [(50, True), (5000, False)])
def test_keys_are_broadcast_only_if_they_fit_uncompressed(spark, count, is_broadcast):
    key = lpad(F.hex("id"), 200, "0").alias("key")
    df = spark.range(6000).select(key)
    keys_df = spark.range(count).select(key)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "200k"}):
        matched_df = semi_join(df, keys_df, "key", measure=True)
        assert len(matched_df.collect()) == count
    assert ("Broadcast" in get_physical_plan(matched_df)) == is_broadcast


@pytest.mark.usefixtures("as_if_huge")
def test_row_hash_is_not_recomputed_for_shuffle_or_sort(live):
    items_df = live.read("items")
    to_delete_df = items_df.filter("order_id = 3 OR order_id IS NULL")
    remaining_df = surviving_rows(
        items_df, [Deletion("items", [RowMatch(to_delete_df)])]
    )
    assert rows_of(remaining_df) == shop.filter_rows_by_first_column(
        "items", 1, 4, 5, 6
    )
    assert not re.search("(Exchange|Sort).*sha2", get_physical_plan(remaining_df))


def test_delete_by_row_match_evaluates_input_once(spark, empty, counted):
    to_delete_df, row_counter = counted
    empty.append("numbers", spark.range(8, numPartitions=2))
    empty.delete([Deletion("numbers", [RowMatch(to_delete_df)])])
    assert rows_of(empty.read("numbers")) == [(3,), (4,), (5,), (6,), (7,)]
    assert row_counter.value == 3


def test_archive_with_surplus_rows_is_verified_in_one_pass(spark, counted):
    selected_df, row_counter = counted
    verify_rows(spark.range(5), selected_df, "numbers", allow_surplus=True)
    assert row_counter.value == 3


@pytest.mark.usefixtures("as_if_huge")
def test_running_totals_accumulate_across_range_partitions(spark):
    df = spark.range(6000).withColumn("group", col("id") % 3 == 0)
    totals_df = add_running_totals(df, [col("id")], {"so_far": "id"}, within=["group"])
    expected = [(3 * n, n + 1, 3 * n * (n + 1) // 2) for n in range(2000)]
    assert rows_of(totals_df.filter("group"), "id", "position", "so_far") == expected


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        ("index_by_custom", r"PushedFilters: .*EqualTo\(tier,2\)"),
        ("index_by_date", r"PushedFilters: .*GreaterThanOrEqual\(created_at"),
        (
            "restore_by_date",
            r"PushedFilters: .*EqualTo\(backup_name,bk-2024-12\).*campaign_id",
        ),
        ("restore_by_date", r"WindowGroupLimit .*Partial"),
        ("bucket_name_check", r"PushedFilters: .*EqualTo\(key,Aws.Bucket\)"),
        ("unreachable_rows", r"ReadSchema: struct<log_id:bigint,campaign_id:bigint>"),
    ],
)
def test_jobs_apply_pushdown_and_column_pruning(spark, sample_dir, job, expected):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        assert re.search(
            expected, get_physical_plan(discover_jobs()[job](spark, sample_dir))
        )


def test_manifest_is_parsed_once(spark, sample_dir):
    plan = get_physical_plan(discover_jobs()["book_backup_order"](spark, sample_dir))
    assert plan.count("ArrowEvalPython") == 1
