"""Maintenance jobs that verify, diff, compact and erase archived campaigns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from coldshelf.jobs import application as app
from coldshelf.operators import history
from coldshelf.operators.backup import backup
from coldshelf.operators.catalog import select_entries
from coldshelf.operators.contents import count_dump_rows
from coldshelf.operators.erasure import erase_from_archive, erase_from_tables
from coldshelf.operators.ownership import select_distinct_ids, rows_by_id
from coldshelf.relational import count_per_key
from coldshelf.workspace import new_temp_location

KEY_COLUMNS = ["campaign_id"]


def archive_verify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the latest backup with the live table to find accounts safe to clean up."""
    entries_df = app.get_account_catalog_entries(spark, data_dir)
    ids_df = select_distinct_ids(
        entries_df.filter(col("backup_name") == app.LATEST_BACKUP)
    )
    archived_df = history.dumps_in(
        app.read_campaign_dumps(spark, data_dir), entries_df, app.LATEST_BACKUP
    )
    rule = app.book("closed_accounts").rule("campaigns")
    live_df = rows_by_id(app.create_live_database(spark, data_dir), rule, ids_df)
    return history.compare_with_live(archived_df, live_df, ids_df, KEY_COLUMNS)


def archive_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows and columns that changed between the September backup and the latest one."""
    dumps_df = app.read_campaign_dumps(spark, data_dir)
    entries_df = app.get_account_catalog_entries(spark, data_dir)
    changes_df = history.diff_backups(
        dumps_df, entries_df, KEY_COLUMNS, "bk-2024-09", app.LATEST_BACKUP
    )
    return changes_df.toDF("id", *changes_df.columns[1:])


def archive_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact all backups into a store of deduplicated campaign versions and list them."""
    compact_store = history.CompactStore(new_temp_location(spark, "compact"))
    compact_store.write(app.read_campaign_dumps(spark, data_dir))
    return compact_store.summary().select(
        *KEY_COLUMNS,
        "first_backup",
        "first_id",
        "last_backup",
        "state",
        "updated_at",
        "copies",
    )


def archive_erase_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply account erasure requests to every backup and count the rows removed per dump."""
    database = app.create_live_database(spark, data_dir)
    before_df = database.read("archived_campaigns")
    erase_from_tables(
        database,
        app.CHAPTER,
        app.get_account_ids(spark, data_dir, "erase"),
        catalog_table="archive_catalog",
        dumps_table="archived_campaigns",
        id_columns=["id", "account_id"],
    )
    dump_keys = ["backup_name", "id"]
    counts_df = count_per_key(
        before_df.groupBy(dump_keys).agg(count("*").alias("rows_before")),
        dump_keys,
        rows_left=database.read("archived_campaigns"),
        entries=select_entries(database.read("archive_catalog"), app.CHAPTER),
    )
    return counts_df.select(
        *dump_keys,
        (col("rows_before") - col("rows_left")).alias("rows_removed"),
        "rows_left",
        (col("entries") > 0).alias("in_catalog"),
    )


def archive_erase_drill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up all accounts, apply erasure requests, purge the archive, and count remaining rows."""
    source_db = app.create_live_database(spark, data_dir)
    book = app.book("closed_accounts")
    indexes = {
        app.CHAPTER: source_db.read("accounts").select("account_id", "created_at")
    }
    archive = backup(
        book, source_db, app.create_backup_destination(spark), "drill", indexes=indexes
    )
    erasure_ids_df = app.get_account_ids(spark, data_dir, "erase")
    erase_from_archive(archive, app.CHAPTER, erasure_ids_df, id_columns=["account_id"])
    archive.purge()
    return count_dump_rows(archive).select("id", "step", "row_count")


def archived_rows_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct campaign counts per backup and cumulatively across backups."""
    estimates_df = history.distinct_row_estimates(
        app.read_campaign_dumps(spark, data_dir), KEY_COLUMNS
    )
    return estimates_df.toDF(
        "backup_name", "stored_rows", "est_campaigns", "est_campaigns_so_far"
    )
