"""Jobs that restore existing backups, and restore drills that back up and restore in one run."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    octet_length,
    when,
)

from coldshelf.errors import KeyConflictError
from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.functions.sizes import total
from coldshelf.jobs import application as app
from coldshelf.operators.backup import backup
from coldshelf.operators.conflicts import OnConflict, key_conflicts, load_dumps
from coldshelf.operators.contents import row_key
from coldshelf.operators.history import dumps_in, dumps_of, state_as_of
from coldshelf.operators.restore import restore
from coldshelf.plans.selection import SELECT_ALL, Selection
from coldshelf.relational import (
    skew_aware_join,
    count_per_key,
    get_first_per_key,
    flag_matching_keys,
    classify_upsert_actions,
    union_all,
)
from coldshelf.session import run_concurrently
from coldshelf.sources.database import TABLE_NAME_COLUMN, Database
from coldshelf.sources.tables import StoredTable
from coldshelf.workspace import new_temp_location

KEY_COLUMNS = ["campaign_id"]
REPORT_COLUMNS = ["state", "budget", "updated_at"]
TEXT_COLUMNS = {
    "orgs": "name",
    "accounts": "name",
    "campaigns": "title",
    "app_logs": "message",
}


def restore_book_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up closed accounts, restore those due into empty tables, and list the restored rows."""
    destination = app.create_backup_destination(spark)
    target_db = app.create_empty_database(spark)
    backup(
        app.book("closed_accounts"),
        app.create_live_database(spark, data_dir),
        destination,
        "drill",
    )
    restore(destination, "drill", target_db, Selection.of(app.DUE_FROM, app.DUE_UNTIL))

    def list_table_rows(table: str) -> DataFrame:
        df = target_db.read(table)
        projected_df = df.select(lit(table), row_key(df), TEXT_COLUMNS[table])
        return projected_df.toDF(TABLE_NAME_COLUMN, "row_key", "text_value")

    restored_df = union_all(map(list_table_rows, TEXT_COLUMNS))
    counts_df = restored_df.groupBy(restored_df.columns).agg(count("*").alias("copies"))
    return counts_df.select(TABLE_NAME_COLUMN, "row_key", "copies", "text_value")


def restore_book_combined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and delete closed accounts, restore the combined backup, and count rows per table."""
    destination = app.create_backup_destination(spark)
    live_db = app.create_live_database(spark, data_dir)
    tables = ["accounts", "campaigns", "app_logs"]
    backup(
        app.book("closed_accounts_combined").only(*tables),
        live_db,
        destination,
        "drill",
        clean=True,
    )
    cleaned_dfs = {table: live_db.read(table) for table in tables}
    report = restore(destination, "drill", live_db, Selection.of(start="2024-01-01"))

    def count_table_rows(table: str) -> DataFrame:
        df = live_db.read(table)
        after_counts_df = df.agg(
            count("*").alias("rows_after"),
            count_distinct(df.columns[0]).alias("keys_after"),
        )
        return after_counts_df.select(
            lit(table).alias(TABLE_NAME_COLUMN),
            cleaned_dfs[table].agg(count("*")).scalar().alias("rows_before"),
            lit(report.rows_written[table]).cast("long").alias("rows_restored"),
            *after_counts_df.columns,
        )

    return union_all(map(count_table_rows, tables))


def restore_after_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up and delete closed accounts, then restore with default options, in both layouts.

    The backup is also restored into a copy of the database that was never cleaned. Returns each
    row's count after cleanup and in each restore target; both targets must match the source.
    """

    def run_drill(book_name: str) -> DataFrame:
        book = app.book(book_name)
        destination = app.create_backup_destination(spark)
        live_db, uncleaned_db = (
            app.create_live_database(spark, data_dir) for _ in range(2)
        )
        backup(book, live_db, destination, "drill", clean=True)
        cleaned_keys_df = _snapshot_row_keys(live_db)
        run_concurrently(
            spark,
            (
                partial(restore, destination, "drill", db)
                for db in (live_db, uncleaned_db)
            ),
        )
        counts_df = _count_rows_by_state(
            cleaned_copies=cleaned_keys_df,
            restored_copies=_snapshot_row_keys(live_db),
            uncleaned_copies=_snapshot_row_keys(uncleaned_db),
        )
        return counts_df.select(lit(book.version).alias("version"), "*")

    book_names = ("closed_accounts_combined", "closed_accounts")
    return union_all(
        run_concurrently(spark, (partial(run_drill, name) for name in book_names))
    )


def restore_overlapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up, restore two overlapping date ranges into one target, and count rows after each."""
    destination = app.create_backup_destination(spark)
    target_db = app.create_empty_database(spark)
    backup(
        app.book("closed_accounts"),
        app.create_live_database(spark, data_dir),
        destination,
        "drill",
    )
    restore(destination, "drill", target_db, Selection.of(app.DUE_FROM, "2023-12-31"))
    first_keys_df = _snapshot_row_keys(target_db)
    restore(destination, "drill", target_db, Selection.of("2023-07-01", app.DUE_UNTIL))
    return _count_rows_by_state(
        first_copies=first_keys_df, copies=_snapshot_row_keys(target_db)
    )


def restore_whole_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the audience tables, restore those with ``market=north``, and profile each one."""
    destination = app.create_backup_destination(spark)
    target_db = app.create_empty_database(spark)
    backup(
        app.book("audience_tables"),
        app.create_live_database(spark, data_dir),
        destination,
        "drill",
    )
    restore(destination, "drill", target_db, Selection.of(custom=["market=north"]))
    audience_df = target_db.read(app.AUDIENCE_TABLES.rows).withColumn("rows", lit(1))
    return (
        union_all([target_db.members().select(TABLE_NAME_COLUMN), audience_df])
        .groupBy(TABLE_NAME_COLUMN)
        .agg(
            total("rows").alias("row_count"),
            total(octet_length("contact")).alias("contact_bytes"),
            F.max("added_at").alias("last_added_at"),
        )
    )


def restore_by_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore accounts cataloged in the due period from the latest backup into an empty table."""
    dumps_df = _get_latest_dumps(
        spark, data_dir, Selection.of(app.DUE_FROM, app.DUE_UNTIL)
    )
    inserted_df = load_dumps(
        dumps_df, app.create_empty_database(spark), "campaigns", OnConflict.SKIP_DUMP
    ).rows
    return inserted_df.select(
        *KEY_COLUMNS, col(OWNER_COLUMN).alias("id"), *REPORT_COLUMNS
    )


def restore_by_custom(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore rows archived with ``tier=2`` and ``market=north``, partitioned by backup."""
    selection = Selection.of(custom=["market=south", "tier=2", "market=north"])
    entries_df = app.get_account_catalog_entries(spark, data_dir, selection)
    dumps_df = dumps_of(app.read_campaign_dumps(spark, data_dir), entries_df)
    deduped_df = get_first_per_key(
        dumps_df, ["backup_name", *KEY_COLUMNS], OWNER_COLUMN
    )
    target_table = StoredTable(
        new_temp_location(spark, "campaigns"), partition_by=["backup_name"]
    )
    target_table.append(deduped_df.drop(OWNER_COLUMN))
    return deduped_df.select(
        "backup_name",
        *KEY_COLUMNS,
        col(OWNER_COLUMN).alias("id"),
        "state",
        "updated_at",
    )


def restore_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore reopened accounts into the live table and report the outcome per account."""
    requested_df = app.get_account_ids(spark, data_dir, "reopened")
    dumps_df = skew_aware_join(
        _get_latest_dumps(spark, data_dir), requested_df, [OWNER_COLUMN], "left_semi"
    )
    live_db = app.create_live_database(spark, data_dir)
    load_result = load_dumps(dumps_df, live_db, "campaigns", OnConflict.SKIP_DUMP)

    flagged_df = flag_matching_keys(
        requested_df,
        _get_latest_backup_ids(spark, data_dir),
        [OWNER_COLUMN],
        "is_catalogued",
    )
    outcome = (
        when(~col("is_catalogued"), "not_catalogued")
        .when(col("reason").isNotNull(), "conflict")
        .otherwise("restored")
    )
    return (
        count_per_key(
            flagged_df, [OWNER_COLUMN], dump_rows=dumps_df, rows_added=load_result.rows
        )
        .join(load_result.skipped, OWNER_COLUMN, "left")
        .select(
            col(OWNER_COLUMN).alias("id"),
            outcome.alias("outcome"),
            "dump_rows",
            "rows_added",
        )
    )


def restore_dumps_in_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest backup's dumps to the live table in order and report on each account."""
    live_db = app.create_live_database(spark, data_dir)
    load_result = load_dumps(
        _get_latest_dumps(spark, data_dir), live_db, "campaigns", OnConflict.IN_ORDER
    )
    outcome = coalesce("reason", lit("restored")).alias("outcome")
    return (
        count_per_key(
            _get_latest_backup_ids(spark, data_dir),
            [OWNER_COLUMN],
            rows_added=load_result.rows,
        )
        .join(load_result.skipped, OWNER_COLUMN, "left")
        .select(col(OWNER_COLUMN).alias("id"), outcome, "rows_added")
    )


def restore_conflict_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest backup only if no keys conflict, and return any conflicting keys."""
    live_db = app.create_live_database(spark, data_dir)
    dumps_df = _get_latest_dumps(spark, data_dir)
    try:
        load_dumps(dumps_df, live_db, "campaigns", OnConflict.FAIL)
    except KeyConflictError as error:
        return error.conflicts
    return key_conflicts(dumps_df, dumps_df, KEY_COLUMNS).limit(0)


def restore_skip_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert missing campaigns and return the live table with each restored row's source."""
    live_db = app.create_live_database(spark, data_dir)
    inserted_df = load_dumps(
        _get_latest_dumps(spark, data_dir), live_db, "campaigns", OnConflict.SKIP_ROWS
    ).rows
    lineage_df = inserted_df.select(
        *KEY_COLUMNS, col(OWNER_COLUMN).alias("restored_from")
    )
    return (
        live_db.read("campaigns")
        .select(*KEY_COLUMNS, *REPORT_COLUMNS)
        .join(lineage_df, KEY_COLUMNS, "left")
    )


def restore_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the latest backup into the live table and report the action taken per campaign."""
    live_db = app.create_live_database(spark, data_dir)
    before_df = live_db.read("campaigns")
    load_result = load_dumps(
        _get_latest_dumps(spark, data_dir), live_db, "campaigns", OnConflict.OVERWRITE
    )
    actions_df = classify_upsert_actions(
        before_df, load_result.rows.drop(OWNER_COLUMN), KEY_COLUMNS
    )
    return (
        live_db.read("campaigns")
        .select(*KEY_COLUMNS, *REPORT_COLUMNS)
        .join(actions_df, KEY_COLUMNS)
    )


def restore_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore archived campaigns as of the October backup and report each row's source."""
    dumps_df = app.read_campaign_dumps(spark, data_dir)
    entries_df = app.get_account_catalog_entries(spark, data_dir)
    snapshot_df = state_as_of(dumps_df, entries_df, KEY_COLUMNS, "bk-2024-10")
    app.create_empty_database(spark).append(
        "campaigns", snapshot_df.drop("backup_name", OWNER_COLUMN)
    )
    return snapshot_df.select(
        *KEY_COLUMNS,
        "backup_name",
        col(OWNER_COLUMN).alias("id"),
        "state",
        "updated_at",
    )


def _snapshot_row_keys(database: Database) -> DataFrame:
    """Return the ``table_name`` and ``row_key`` of every row currently in the four main tables."""
    table_dfs = {table: database.read(table) for table in TEXT_COLUMNS}
    key_dfs = (df.select(lit(table), row_key(df)) for table, df in table_dfs.items())
    return union_all(df.toDF(TABLE_NAME_COLUMN, "row_key") for df in key_dfs)


def _count_rows_by_state(**snapshots: DataFrame) -> DataFrame:
    tagged_df = union_all(
        keys_df.withColumn(name, lit(1)) for name, keys_df in snapshots.items()
    )
    return tagged_df.groupBy(TABLE_NAME_COLUMN, "row_key").agg(
        *(count(name).alias(name) for name in snapshots)
    )


def _get_latest_dumps(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    entries_df = app.get_account_catalog_entries(spark, data_dir, selection)
    return dumps_in(
        app.read_campaign_dumps(spark, data_dir), entries_df, app.LATEST_BACKUP
    )


def _get_latest_backup_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    entries_df = app.get_account_catalog_entries(spark, data_dir).filter(
        col("backup_name") == app.LATEST_BACKUP
    )
    return entries_df.select(col("id").alias(OWNER_COLUMN)).distinct()
