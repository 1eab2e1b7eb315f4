"""Audit jobs for the bucket that stores existing backups."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldshelf.jobs import application as app
from coldshelf.operators import store
from coldshelf.operators.restore import plan_restore_order
from coldshelf.session import run_concurrently


def inspect_stored_backups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the layout, completeness and size of each backup in the bucket."""
    return store.summarize_backups(_read_store_objects(spark, data_dir))


def store_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the dumps and templates in the bucket by backup, chapter, id and step."""
    return store.build_inventory(_read_store_objects(spark, data_dir))


def store_folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recursive object count and total bytes for each folder in the bucket."""
    return store.folder_sizes(_read_store_objects(spark, data_dir))


def catalog_dump_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each cataloged account's dumps with their restore order and load mode."""
    entries_df = app.get_account_catalog_entries(spark, data_dir)
    return store.list_entry_dumps(
        entries_df, _read_store_objects(spark, data_dir), _account_tables()
    )


def archive_missing_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing or empty dumps that are required to fully restore a cataloged account."""
    entries_df = app.get_account_catalog_entries(spark, data_dir)
    return store.find_missing_dumps(
        entries_df, _read_store_objects(spark, data_dir), _account_tables()
    )


def archive_orphan_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List folders orphaned by failed or repeated backups, with their sizes."""
    catalog_df = app.table(spark, data_dir, "archive_catalog")
    return store.find_orphan_folders(catalog_df, _read_store_objects(spark, data_dir))


def archive_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retain two backups per id and return the expired ones.

    Writes the pruned catalog and the object keys to delete.
    """
    live_db = app.create_live_database(spark, data_dir)
    plan = store.plan_retention(
        live_db.read("archive_catalog"), _read_store_objects(spark, data_dir), keep=2
    )
    write_tasks = [
        partial(live_db.stored("archive_catalog").overwrite, plan.kept_catalog),
        partial(live_db.stored("keys_to_delete").overwrite, plan.keys_to_delete),
    ]
    run_concurrently(spark, write_tasks)
    return plan.expired


def archive_duplicate_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the storage wasted by dumps with identical content."""
    return store.find_duplicate_dumps(_read_store_objects(spark, data_dir))


def dump_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dump size quantiles by month and step to spot small-file issues and account skew."""
    return store.size_quantiles(_read_store_objects(spark, data_dir), _account_tables())


def dump_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the latest campaign dumps that are much smaller than earlier backups predict."""
    dumps_df = app.read_campaign_dumps(spark, data_dir)
    objects_df = _read_store_objects(spark, data_dir)
    sizes_df = store.get_dump_sizes(dumps_df, objects_df, app.CHAPTER, "campaigns")
    is_latest = col("backup_name") == app.LATEST_BACKUP
    flagged_df = store.flag_undersized_dumps(
        sizes_df.filter(~is_latest), sizes_df.filter(is_latest)
    )
    return flagged_df.drop("backup_name")


def _read_store_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return app.table(spark, data_dir, "store_objects")


def _account_tables() -> list[str]:
    """Return the table names in an account's backup in restore order, parents first."""
    return [unit.name for unit in plan_restore_order(app.book("closed_accounts"))]
