"""Selective backup, restore, inspection and pruning of related tables on Apache Spark."""

import sys

from pyspark import cloudpickle

from coldshelf.operators.backup import backup, backup_table, read_table_dump
from coldshelf.operators.inspection import inspect_archive, inspect_book
from coldshelf.operators.restore import restore, restore_table
from coldshelf.plans.book import Book
from coldshelf.plans.selection import Selection
from coldshelf.plans.stored_book import load_book
from coldshelf.plans.templates import run_template
from coldshelf.session import get_spark
from coldshelf.sources.archive import Archive
from coldshelf.sources.database import TableFamily
from coldshelf.sources.metastore import CatalogDatabase
from coldshelf.sources.parquet import ParquetDatabase

__all__ = [
    "Archive",
    "Book",
    "CatalogDatabase",
    "ParquetDatabase",
    "Selection",
    "TableFamily",
    "backup",
    "backup_table",
    "get_spark",
    "inspect_archive",
    "inspect_book",
    "load_book",
    "read_table_dump",
    "restore",
    "restore_table",
    "run_template",
]

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
