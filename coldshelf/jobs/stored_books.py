"""Jobs that validate, plan and run books whose files are stored as table rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from coldshelf.functions.sizes import pretty_size, total
from coldshelf.jobs import application as app
from coldshelf.operators import book_audit
from coldshelf.operators.backup import backup
from coldshelf.operators.inspection import inspect_book
from coldshelf.operators.shelf_inspection import inspect_books
from coldshelf.plans.stored_book import book_from_table
from coldshelf.plans.templates import run_template
from coldshelf.relational import union_all
from coldshelf.sources.archive import LISTING, NAMES
from coldshelf.sources.database import RestrictedDatabaseView

LIVE_TABLES = ["orgs", "accounts", "campaigns", "app_logs"]
RUN_REPORT_SCHEMA = """
    book string, chapter string, step string, inspected_bytes bigint, inspected_size string,
    archived_rows bigint, rows_left bigint"""


def manifest_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate and validate each book's manifest without running the book."""
    return book_audit.validate_manifests(_read_book_files(spark, data_dir))


def book_backup_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the steps and hooks of each valid book in backup execution order."""
    return book_audit.get_backup_order(_read_book_files(spark, data_dir))


def book_restore_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables of each valid book in restore order."""
    return book_audit.get_restore_order(_read_book_files(spark, data_dir))


def book_missing_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List templates that are required by a manifest but missing from its book."""
    return book_audit.find_missing_templates(_read_book_files(spark, data_dir))


def book_runnable_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each book's runnable files in execution order within each directory."""
    return book_audit.list_runnable_files(_read_book_files(spark, data_dir))


def book_unknown_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List steps and hooks of valid books whose database or table does not exist on the server."""
    tables_df = app.table(spark, data_dir, "db_tables")
    return book_audit.find_unknown_tables(
        _read_book_files(spark, data_dir), tables_df, app.SCHEMA
    )


def template_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a SQL template that aggregates due campaigns for accounts referred by a friend's link."""
    source_db = app.create_live_database(spark, data_dir)
    referred_df = source_db.read("accounts").filter(
        col("referrer") == "src=friend's link"
    )
    return run_template(
        source_db,
        """
        SELECT account_id, count(*) AS campaign_count, sum(budget) AS budget_total,
               max(created_at) AS last_created_at
        FROM {{CURRENT_DIR}}
        WHERE account_id IN ({{ID_LIST}})
          AND created_at BETWEEN '{{START_DATE}}' AND '{{END_DATE}}'
        GROUP BY account_id;
        """,
        CURRENT_DIR="campaigns",
        ID_LIST=referred_df.select("account_id"),
        START_DATE=app.DUE_FROM,
        END_DATE=app.DUE_UNTIL,
    )


def inspect_all_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each stored book's templates as of 2025-01-01; report IDs and bytes per chapter."""
    source_db = RestrictedDatabaseView(
        app.create_live_database(spark, data_dir), LIVE_TABLES
    )
    return inspect_books(
        _read_book_files(spark, data_dir), source_db, app.DATABASE, now="2025-01-01"
    )


def run_stored_book(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Run inspection, backup and cleanup using the templates of a book in ``live_book_files``.

    ``name`` defaults to the first book by name; the result is empty if there are no books. Returns
    one row per step with the size reported by its template, the number of rows archived, and the
    number of rows remaining in its table.
    """
    files_df = app.table(spark, data_dir, "live_book_files")
    name = name or files_df.agg(F.min("book")).first()[0]
    if name is None:
        return spark.createDataFrame([], RUN_REPORT_SCHEMA)
    book = book_from_table(files_df, name)
    source_db = app.create_live_database(spark, data_dir)

    metric_dfs = [
        inspect_book(book, source_db).lines.select("chapter", "step", "bytes")
    ]
    archive = backup(
        book, source_db, app.create_backup_destination(spark), name, clean=True
    )
    for dump in (dump for dump in archive.dumps() if dump.kind not in (NAMES, LISTING)):
        step_columns = [
            lit(dump.chapter).alias("chapter"),
            lit(dump.step).alias("step"),
        ]
        metric_dfs.append(
            archive.read(dump).select(*step_columns, lit(1).alias("archived"))
        )
        if source_db.has_table(dump.table):
            metric_dfs.append(
                source_db.read(dump.table).select(*step_columns, lit(1).alias("left"))
            )
    return (
        union_all(metric_dfs)
        .groupBy(lit(name).alias("book"), "chapter", "step")
        .agg(
            total("bytes").alias("inspected_bytes"),
            pretty_size(total("bytes")).alias("inspected_size"),
            total("archived").alias("archived_rows"),
            total("left").alias("rows_left"),
        )
    )


def _read_book_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return app.table(spark, data_dir, "book_files")
