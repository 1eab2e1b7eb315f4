"""Open databases from a path, a JDBC URL or a YAML config file."""

from __future__ import annotations

import os
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from coldshelf.errors import OptionError
from coldshelf.functions.documents import parse_yaml
from coldshelf.sources.database import Database, Databases, TableFamily
from coldshelf.sources.jdbc import JdbcDatabase
from coldshelf.sources.metastore import CatalogDatabase
from coldshelf.sources.parquet import ParquetDatabase
from coldshelf.sources.storage import Location


def open_databases(spark: SparkSession, uri: str) -> Databases:
    """Open a Parquet folder, a JDBC URL, or all databases configured in a YAML file.

    The file maps each name that books use as ``db`` to the arguments of a `ParquetDatabase`, of a
    `CatalogDatabase` if there is a ``namespace``, or of a `JdbcDatabase` if there is a ``url``.
    ``$NAME`` in ``properties`` is expanded from the environment to keep passwords out of the file.
    """
    if uri.startswith("jdbc:"):
        return JdbcDatabase(spark, uri)
    if not uri.endswith((".yaml", ".yml")):
        return ParquetDatabase(spark, uri)
    config_file = Location(spark, uri)
    if not config_file.exists():
        raise OptionError(f"there is no file {uri}")
    try:
        configs = parse_yaml(config_file.read_text())
        return {name: _open(spark, name, config) for name, config in configs.items()}
    except (AttributeError, TypeError, ValueError) as error:
        raise OptionError(f"{uri} does not describe databases: {error}") from error


def _open(spark: SparkSession, name: str, config: Mapping[str, Any]) -> Database:
    kwargs = dict(config)
    if "family" in config:
        kwargs["family"] = TableFamily(**config["family"])
    if "namespace" in config:
        return CatalogDatabase(spark, **kwargs)
    if "url" not in config:
        return ParquetDatabase(spark, **kwargs)
    properties = config.get("properties", {}).items()
    kwargs["properties"] = {
        key: os.path.expandvars(str(value)) for key, value in properties
    }
    return JdbcDatabase(spark, **{"database": name, **kwargs})
