"""Discover the databases, schemas and tables of a live source."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from coldshelf.relational import union_all
from coldshelf.sources.database import TABLE_NAME_COLUMN, Database
from coldshelf.sources.jdbc import JdbcDatabase
from coldshelf.sources.parquet import ParquetDatabase
from coldshelf.sources.storage import Location

# Marker file that identifies a database folder as a template.
TEMPLATE_MARKER_FILE = "_TEMPLATE"
# Present on every PostgreSQL server; queried to list the other databases.
MAINTENANCE_DATABASE = "postgres"


class _DiscoveredDatabase(NamedTuple):
    name: str
    is_template: bool
    schemas: dict[str, Database]


def list_server_tables(
    spark: SparkSession,
    source_uri: str,
    database: str | None = None,
    schema: str | None = None,
    *,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the table inventory used by `coldshelf.operators.server` directly from the source.

    ``source_uri`` is a JDBC URL with a ``{database}`` placeholder, or a folder with the tables of a
    `ParquetDatabase` under each ``<database>/<schema>`` subfolder. Returns ``database_name``,
    ``is_template``, ``schema_name``, ``table_name``, ``row_count`` and ``total_bytes``. A database
    without tables gets one row with empty names and zeros, as does a template, which is not opened.
    """
    if source_uri.startswith("jdbc:"):
        databases = list(
            _discover_jdbc_databases(spark, source_uri, database, properties)
        )
    else:
        databases = list(
            _discover_folder_databases(Location(spark, source_uri), database)
        )
    names = pa.array([db.name for db in databases], pa.string())
    template_flags = pa.array([db.is_template for db in databases], pa.bool_())
    databases_df = spark.createDataFrame(
        pa.table({"database_name": names, "is_template": template_flags})
    )

    defaults = {
        "schema_name": "",
        TABLE_NAME_COLUMN: "",
        "row_count": 0,
        "total_bytes": 0,
    }
    placeholder_df = spark.sql(
        f"SELECT '' database_name, '' schema_name, '' {TABLE_NAME_COLUMN}, 0L row_count, 0L total_bytes"
    )
    stats_dfs = (
        source.table_sizes()
        .join(source.row_counts(), TABLE_NAME_COLUMN)
        .withColumns({"database_name": lit(db.name), "schema_name": lit(schema_name)})
        for db in databases
        for schema_name, source in db.schemas.items()
        if schema in (None, schema_name)
    )
    tables_df = union_all([placeholder_df.limit(0), *stats_dfs])
    return databases_df.join(tables_df, "database_name", "left").fillna(defaults)


def _discover_folder_databases(
    root: Location, database_filter: str | None
) -> Iterator[_DiscoveredDatabase]:
    for name, folder in _list_visible_folders(root).items():
        if database_filter in (None, name):
            is_template = (folder / TEMPLATE_MARKER_FILE).exists()
            schema_folders = {} if is_template else _list_visible_folders(folder)
            sources = {
                schema: ParquetDatabase(root.spark, x.uri)
                for schema, x in schema_folders.items()
            }
            yield _DiscoveredDatabase(name, is_template, sources)


def _list_visible_folders(parent: Location) -> dict[str, Location]:
    folders_by_name = {
        folder.uri.rsplit("/", 1)[1]: folder for folder in parent.folders()
    }
    return {
        name: folder for name, folder in folders_by_name.items() if name[0] not in "._"
    }


def _discover_jdbc_databases(
    spark: SparkSession,
    url: str,
    database_filter: str | None,
    properties: Mapping[str, str] | None,
) -> Iterator[_DiscoveredDatabase]:
    def connect(database: str, schema: str = Database.schema) -> JdbcDatabase:
        return JdbcDatabase(spark, url, database, schema, properties=properties)

    initial_db = database_filter or MAINTENANCE_DATABASE
    for name, is_template in sorted(
        (connect(initial_db).server_databases() or {initial_db: False}).items()
    ):
        if database_filter in (None, name):
            schemas = [] if is_template else connect(name).schema_names()
            yield _DiscoveredDatabase(
                name, is_template, {x: connect(name, x) for x in schemas}
            )
