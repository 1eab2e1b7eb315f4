"""Jobs for importing and exporting logs as CSV files and plain SQL scripts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from coldshelf.functions.times import TIME_PATTERN, DATE_PATTERN
from coldshelf.jobs import application as app
from coldshelf.operators.dump_loading import parse_table_definition
from coldshelf.operators.dump_tables import read_tables
from coldshelf.operators.scripts import load_inserts, split_runnable_statements
from coldshelf.sources import exports
from coldshelf.workspace import new_temp_location

LOG_SCRIPT_SCHEMA = (
    "log_id bigint not null, logged_at timestamp_ntz, level string, message string"
)
LOG_SCRIPT_PATTERNS = {
    "log_id": "[0-9]{1,18}",
    "logged_at": f"{DATE_PATTERN} {TIME_PATTERN}",
}
LEGACY_LOGS_DDL = (
    "(log_id bigint PRIMARY KEY, logged_at timestamp, level text, message text)"
)


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logs with their account id to CSV and return the rows read back from the files."""
    owners_df = app.table(spark, data_dir, "campaigns").select(
        "campaign_id", "account_id"
    )
    logs_df = app.table(spark, data_dir, "app_logs").join(
        owners_df, "campaign_id", "left"
    )
    export_df = logs_df.select(
        "log_id",
        "campaign_id",
        "account_id",
        "logged_at",
        "level",
        "message",
        "elapsed_ms",
    )
    output_uri = new_temp_location(spark, "csv").uri
    return (
        exports.read_csv(spark, output_uri, export_df.schema)
        if exports.write_csv(export_df, output_uri)
        else export_df
    )


def export_insert_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all logs as a SQL script and return the INSERT statement for each row."""
    logs_df = app.table(spark, data_dir, "app_logs")
    export_df = logs_df.select("log_id", "campaign_id", "logged_at", "level", "message")
    exports.write_insert_script(
        export_df, "app_logs", new_temp_location(spark, "sql").uri, empty_as_null=True
    )
    statement = exports.build_insert_statement(
        export_df.schema, "app_logs", empty_as_null=True
    )
    return export_df.select("log_id", statement.alias("statement"))


def script_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all scripts into statements, excluding those that drop, create or switch a database."""
    return split_runnable_statements(app.table(spark, data_dir, "script_lines"))


def restore_table_from_script(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load logs from SQL scripts into a typed table and return them with source file and line.

    Statements that load no rows are written to the ``rejected_statements`` table.
    """
    target_db = app.create_empty_database(spark)
    schema = StructType.fromDDL(LOG_SCRIPT_SCHEMA)
    statements_df = script_statements(spark, data_dir)
    parsed_df = load_inserts(
        statements_df, target_db, "app_logs", schema, LOG_SCRIPT_PATTERNS
    )
    is_loaded = col("problem").isNull()
    target_db.append("rejected_statements", parsed_df.filter(~is_loaded).drop("row"))
    return parsed_df.filter(is_loaded).select("file", "line_no", "row.*")


def restore_table_from_dump(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each table in the plain SQL dumps and return its row counts or rejection reason.

    Rows are written to ``dump_rows``, table definitions to ``dump_tables``, and invalid rows and
    statements to ``dump_problems``. The application's ``old_logs`` is also restored as its own
    table with a primary key.
    """
    target_db = app.create_empty_database(spark)
    lines_df = app.table(spark, data_dir, "dump_lines")
    parsed_dump = read_tables(lines_df, definitions={"old_logs": LEGACY_LOGS_DDL})
    logs_definition = parse_table_definition(LEGACY_LOGS_DDL)
    target_db.append("dump_rows", parsed_dump.rows)
    target_db.append("dump_problems", parsed_dump.problems)
    target_db.append("dump_tables", parsed_dump.tables)
    target_db.create(
        "old_logs",
        logs_definition,
        parsed_dump.typed("old_logs", logs_definition.schema),
    )
    return target_db.read("dump_tables").drop("definition")
