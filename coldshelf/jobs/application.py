"""Tables and books used by the built-in jobs.

Orgs have accounts, accounts own or sponsor campaigns, and campaigns have logs and audience tables.
The other tables describe the database server, existing backups, books, scripts and settings.
"""

from __future__ import annotations

from functools import cache
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.operators.catalog import select_entries
from coldshelf.plans.book import Book
from coldshelf.plans.manifest import MANIFEST_FILE
from coldshelf.plans.selection import SELECT_ALL, Selection
from coldshelf.plans.stored_book import book_from_files
from coldshelf.sources.database import TableFamily
from coldshelf.sources.parquet import PARQUET_SUFFIX, ParquetDatabase
from coldshelf.workspace import new_temp_location

_CAMPAIGN_COLUMNS = """
    campaign_id bigint, account_id string, sponsor_id string, cloned_from bigint, title string,
    state string, budget decimal(12,2), starts_on date, created_at timestamp_ntz,
    updated_at timestamp_ntz, tags array<string>, pacing struct<daily_cap: int, weight: double>,
    options string, icon binary, audience_table string"""

SCHEMAS = {
    "orgs": """
        org_id bigint, parent_org_id bigint, name string, notes string, created_at timestamp_ntz""",
    "accounts": """
        account_id string, org_id bigint, name string, email string, status string, market string,
        tier int, referrer string, is_trial boolean, created_at timestamp_ntz""",
    "campaigns": _CAMPAIGN_COLUMNS,
    "app_logs": """
        log_id bigint, campaign_id bigint, logged_at timestamp_ntz, received_at timestamp_ntz,
        level string, message string, elapsed_ms int, trace_id string""",
    "audience_rows": """
        table_name string, member_id bigint, contact string, score double,
        added_at timestamp_ntz""",
    "db_tables": """
        database_name string, is_template boolean, schema_name string, table_name string,
        total_bytes bigint, refers_to array<string>""",
    "archive_catalog": """
        id string, prefix string, created_at string, chapters string, market string, tier string,
        backup_name string""",
    "archived_campaigns": f"backup_name string, id string, {_CAMPAIGN_COLUMNS}",
    "store_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz, etag string",
    "book_files": "book string, path string, content string",
    "script_lines": "file string, line_no bigint, line string",
    "live_book_files": "book string, path string, content string",
    "dump_lines": "file string, line_no bigint, line string",
    "config_entries": "site string, source string, priority int, key string, value string",
}

KEYS = {
    "orgs": ["org_id"],
    "accounts": ["account_id"],
    "campaigns": ["campaign_id"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "settings": ["site", "key"],
}

DATABASE = "appdb"
SCHEMA = "public"
CHAPTER = "accounts"
AUDIENCE_TABLES = TableFamily(
    rows="audience_rows",
    listing="db_tables",
    listed_where=f"database_name = '{DATABASE}' AND schema_name = '{SCHEMA}'",
)

# Accounts created in this date range are due for archiving.
DUE_FROM, DUE_UNTIL = "2023-01-01", "2024-06-30"
LATEST_BACKUP = "bk-2024-12"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        f"{data_dir}/{name}{PARQUET_SUFFIX}"
    )


def create_live_database(spark: SparkSession, data_dir: str) -> ParquetDatabase:
    """Create a copy-on-write database over the input tables."""
    database_uri = new_temp_location(spark, "database").uri
    return ParquetDatabase(
        spark,
        database_uri,
        origin=data_dir,
        keys=KEYS,
        schemas=SCHEMAS,
        family=AUDIENCE_TABLES,
    )


def create_empty_database(spark: SparkSession) -> ParquetDatabase:
    return ParquetDatabase(
        spark,
        new_temp_location(spark, "database").uri,
        keys=KEYS,
        family=AUDIENCE_TABLES,
    )


def create_backup_destination(spark: SparkSession) -> str:
    """Return the URI of a new temporary location for backups."""
    return new_temp_location(spark, "backups").uri


@cache
def book(name: str) -> Book:
    """Load a book from its manifest in the bundled ``books`` directory."""
    manifest = resources.files(__package__) / "books" / f"{name}.yaml"
    return book_from_files({MANIFEST_FILE: manifest.read_text(encoding="utf-8")})


def get_accounts_by_status(
    spark: SparkSession, data_dir: str, status: str
) -> DataFrame:
    """Return ``id`` and ``created_at`` for accounts whose status matches exactly."""
    accounts_df = table(spark, data_dir, "accounts").filter(col("status") == status)
    return accounts_df.select(col("account_id").alias("id"), "created_at")


def get_account_ids(
    spark: SparkSession, data_dir: str, status: str | None = None
) -> DataFrame:
    """Return account ids in the operators' owner column, optionally filtered by exact status."""
    accounts_df = table(spark, data_dir, "accounts")
    if status is not None:
        accounts_df = accounts_df.filter(col("status") == status)
    return accounts_df.select(col("account_id").alias(OWNER_COLUMN))


def get_account_catalog_entries(
    spark: SparkSession, data_dir: str, selection: Selection = SELECT_ALL
) -> DataFrame:
    """Return the account catalog entries matching the selection across all existing backups."""
    return select_entries(table(spark, data_dir, "archive_catalog"), CHAPTER, selection)


def read_campaign_dumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the campaigns from all existing backups, including those with no catalog entry."""
    return table(spark, data_dir, "archived_campaigns").withColumnRenamed(
        "id", OWNER_COLUMN
    )
