"""Application backup jobs. Each job writes an archive and reports on the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, array_size, col, count, lit, when

from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.jobs import application as app
from coldshelf.operators.backup import backup, backup_table, read_table_dump
from coldshelf.operators.contents import count_archived_keys, count_dump_rows, row_key
from coldshelf.operators.incremental import backup_changes
from coldshelf.operators.ownership import tables_by_id
from coldshelf.plans.selection import Selection
from coldshelf.relational import count_per_key, flag_matching_keys, union_all
from coldshelf.sources.archive import LISTING, MEMBERS
from coldshelf.sources.database import TABLE_NAME_COLUMN


def backup_book_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive eligible closed accounts in the north market by id and list the archived row keys."""
    book = app.book("closed_accounts")
    source_db = app.create_live_database(spark, data_dir)
    selection = Selection.of(app.DUE_FROM, app.DUE_UNTIL, custom=["market=north"])
    archive = backup(
        book, source_db, app.create_backup_destination(spark), "nightly", selection
    )
    key_counts_df = count_archived_keys(archive).join(archive.catalog(), "id")
    return key_counts_df.select("id", "step", "row_key", "copies", "prefix")


def backup_book_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive eligible closed accounts in a combined backup and list the archived row keys."""
    book = app.book("closed_accounts_combined")
    source_db = app.create_live_database(spark, data_dir)
    selection = Selection.of(app.DUE_FROM, app.DUE_UNTIL)
    archive = backup(
        book, source_db, app.create_backup_destination(spark), "nightly", selection
    )
    return count_archived_keys(archive).select("step", "row_key", "area", "copies")


def backup_book_chapters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive closed, failing and frozen accounts as chapters and return row counts per dump."""
    source_db = app.create_live_database(spark, data_dir)
    archive = backup(
        app.book("account_chapters"),
        source_db,
        app.create_backup_destination(spark),
        "nightly",
    )
    return count_dump_rows(archive).select("chapter", "id", "step", "row_count")


def backup_book_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive one segment's customers with their orders and return row counts per dump."""
    source_db = app.create_live_database(spark, data_dir)
    archive = backup(
        app.book("building_customers"),
        source_db,
        app.create_backup_destination(spark),
        "building",
    )
    return count_dump_rows(archive).select("id", "step", "row_count", "created_at")


def backup_and_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and purge closed accounts, then count the remaining live rows by table and key."""
    source_db = app.create_live_database(spark, data_dir)
    archive = backup(
        app.book("closed_accounts"),
        source_db,
        app.create_backup_destination(spark),
        "purge",
        clean=True,
    )
    purged_tables = {dump.table: source_db.read(dump.table) for dump in archive.dumps()}
    remaining_df = union_all(
        df.select(
            lit(table_name).alias(TABLE_NAME_COLUMN), row_key(df).alias("row_key")
        )
        for table_name, df in purged_tables.items()
    )
    return remaining_df.groupBy(TABLE_NAME_COLUMN, "row_key").agg(
        count("*").alias("copies")
    )


def backup_and_drop_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive and drop the closed accounts' audience tables and report the outcome per table."""
    book = app.book("audience_tables")
    source_db = app.create_live_database(spark, data_dir)
    archive = backup(
        book, source_db, app.create_backup_destination(spark), "audiences", clean=True
    )
    [listing_dump], [members_dump] = archive.dumps(kind=LISTING), archive.dumps(
        kind=MEMBERS
    )

    ids_df = archive.catalog().select(col("id").alias(OWNER_COLUMN))
    owned_tables_df = tables_by_id(source_db, book.chapters[0].steps[0], ids_df)
    counts_df = count_per_key(
        flag_matching_keys(
            owned_tables_df,
            archive.read(listing_dump),
            [OWNER_COLUMN, TABLE_NAME_COLUMN],
            "is_archived",
        ),
        [TABLE_NAME_COLUMN],
        archived_rows=archive.read(members_dump),
        rows_left=source_db.read(members_dump.table),
    )
    return counts_df.select(
        col(OWNER_COLUMN).alias("id"),
        TABLE_NAME_COLUMN,
        when(col("is_archived"), "archived").otherwise("missing").alias("outcome"),
        when(col("is_archived"), col("archived_rows")).alias("archived_rows"),
        "rows_left",
    )


def backup_single_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dump the full campaigns table and read it back to show that all data types round-trip."""
    destination = app.create_backup_destination(spark)
    backup_table(app.table(spark, data_dir, "campaigns"), destination, "all-campaigns")
    return read_table_dump(spark, destination, "all-campaigns").select(
        "campaign_id",
        "account_id",
        "title",
        "budget",
        "starts_on",
        "updated_at",
        "options",
        array_size("tags").alias("tag_count"),
        array_join("tags", "|", "?").alias("tag_text"),
        col("pacing").isNotNull().alias("has_pacing"),
        "pacing.daily_cap",
        "pacing.weight",
        F.hex("icon").alias("icon_hex"),
    )


def backup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the closed accounts whose campaigns are new or changed since their last backup."""
    source_db = app.create_live_database(spark, data_dir)
    return backup_changes(
        app.book("closed_accounts").only("campaigns"),
        source_db,
        app.create_backup_destination(spark),
        "bk-2025-01",
        catalog=source_db.stored("archive_catalog"),
        version_columns=["campaign_id", "updated_at"],
        older_dumps=app.read_campaign_dumps(spark, data_dir),
    )
