"""Jobs for selecting ids and for building, merging and querying catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coldshelf.jobs import application as app
from coldshelf.operators.backup import backup
from coldshelf.operators.catalog import select_entries_for_requests, import_catalogs
from coldshelf.operators.index import select_index
from coldshelf.plans.selection import Selection
from coldshelf.relational import union_all
from coldshelf.sources.archive import CATALOG_COLUMNS


def index_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select closed accounts using a bounded date range, a start date only and an end date only."""
    closed_accounts_df = app.get_accounts_by_status(spark, data_dir, "closed")
    selections_by_mode = {
        "range": Selection.of(app.DUE_FROM, app.DUE_UNTIL),
        "open_end": Selection.of(start="2024-01-01").at(now="2024-12-01 01:00:00"),
        "off": Selection.of(end=app.DUE_UNTIL),
    }
    return union_all(
        select_index(closed_accounts_df, selection).select(lit(mode).alias("mode"), "*")
        for mode, selection in selections_by_mode.items()
    )


def index_by_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select accounts using key=value filters. For a repeated key, the last value is used."""
    selection = Selection.of(custom=["tier=1", "referrer=src=friend's link", "tier=2"])
    accounts_df = app.table(spark, data_dir, "accounts")
    index_df = accounts_df.selectExpr(
        "account_id", "created_at", "* EXCEPT (account_id, created_at)"
    )
    return select_index(index_df, selection).select("id", "created_at")


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a catalog with one entry per owner of failed campaigns, dated by the first failure."""
    source_db = app.create_live_database(spark, data_dir)
    selection = Selection.of(custom=["state=failed"])
    archive = backup(
        app.book("campaign_owners"),
        source_db,
        app.create_backup_destination(spark),
        "nightly",
        selection,
    )
    return archive.catalog().select(*CATALOG_COLUMNS, "state")


def catalog_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the text catalogs of all existing backups into a single typed catalog table."""
    catalog_table = app.create_empty_database(spark).stored("catalog")
    import_catalogs(app.table(spark, data_dir, "archive_catalog"), catalog_table)
    return catalog_table.read()


def catalog_select_precedence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select catalog entries for four restore requests with progressively fewer filters."""
    ids, custom_filters = "1,11", ["market=north"]
    requests = {
        "dates": Selection.of(app.DUE_FROM, app.DUE_UNTIL, ids, custom_filters),
        "ids": Selection.of(ids=ids, custom=custom_filters),
        "custom": Selection.of(custom=custom_filters),
        "all": Selection.of(),
    }
    return select_entries_for_requests(
        app.table(spark, data_dir, "archive_catalog"), app.CHAPTER, requests
    )
