"""Command-line interface. Run ``python -m coldshelf <command>`` or spark-submit ``__main__.py``."""

from __future__ import annotations

import csv
import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from coldshelf.errors import ColdshelfError, DumpError, KeyConflictError, OptionError
from coldshelf.functions.sizes import listing_size, total
from coldshelf.jobs.registry import discover_jobs
from coldshelf.operators import book_audit, server
from coldshelf.operators.backup import backup, backup_table
from coldshelf.operators.conflicts import OnConflict
from coldshelf.operators.dump_loading import load_table
from coldshelf.operators.erasure import erase_from_archive
from coldshelf.operators.inspection import inspect_archive, inspect_book
from coldshelf.operators.ownership import select_distinct_ids
from coldshelf.operators.restore import restore, restore_table
from coldshelf.plans.manifest import OK
from coldshelf.plans.selection import Selection
from coldshelf.plans.stored_book import load_book
from coldshelf.plans.templates import run_template
from coldshelf.relational import union_all
from coldshelf.session import get_spark
from coldshelf.sources import exports
from coldshelf.sources.archive import Archive
from coldshelf.sources.connections import open_databases
from coldshelf.sources.database import Database, resolve_database
from coldshelf.sources.files import read_book_folders, read_lines
from coldshelf.sources.parquet import ParquetDatabase
from coldshelf.sources.servers import list_server_tables
from coldshelf.sources.storage import Location
from coldshelf.workspace import materialize

Command = Callable[[SparkSession, Namespace], None]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 on a `ColdshelfError`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("coldshelf").setLevel(logging.INFO)
    try:
        options.run(SparkSession.getActiveSession() or get_spark(), options)
    except ColdshelfError as error:
        if isinstance(error, KeyConflictError):
            _write_report(options, "conflicts", error.conflicts)
        if isinstance(error, DumpError):
            _write_report(options, "problems", error.problems)
        print(f"error: {error}", file=sys.stderr)
        return 1
    return 0


def _run_backup(spark: SparkSession, options: Namespace) -> None:
    """Archive the rows belonging to the ids selected by a book."""
    if options.clean and not options.yes:
        raise OptionError(
            "--clean deletes the archived rows from the source; confirm with --yes"
        )
    book = load_book(spark, options.book)
    sources = open_databases(spark, options.database)
    location = (options.destination, options.name)
    archive = backup(
        book, sources, *location, _parse_selection(options), clean=options.clean
    )
    _write_report(options, "dumps", inspect_archive(archive))


def _run_restore(spark: SparkSession, options: Namespace) -> None:
    """Restore the selected ids from a backup."""
    report = restore(
        options.destination,
        options.name,
        open_databases(spark, options.database),
        (
            spark.read.text(options.select_file)
            if options.select_file
            else _parse_selection(options)
        ),
        on_conflict=options.on_conflict,
        waves=options.waves,
        again=options.again,
    )
    for table, row_count in report.rows_written.items():
        print(f"{table}: {row_count} rows")
    for table, skipped_df in report.skipped.items():
        if not skipped_df.isEmpty():
            _write_report(options, f"skipped-{table}", skipped_df)


def _run_inspect(spark: SparkSession, options: Namespace) -> None:
    """Report how much data a book would archive, or table sizes if no book is given."""
    databases = open_databases(spark, options.database)
    if options.book:
        book = load_book(spark, options.book)
        report = inspect_book(book, databases, _parse_selection(options)).computed()
        _write_report(options, "lines", report.lines.orderBy(desc("bytes")))
        _write_report(options, "totals", report.totals())
        return
    dbs_by_name = (
        {"database": databases} if isinstance(databases, Database) else databases
    )
    tables_df = union_all(
        db.table_sizes().withColumn("db", lit(name)) for name, db in dbs_by_name.items()
    )
    sizes_df = tables_df.rollup("db", "table_name").agg(
        total("total_bytes").alias("bytes")
    )
    report_df = sizes_df.withColumn("size", listing_size(col("bytes"))).orderBy(
        "db", "table_name"
    )
    _write_report(options, "tables", report_df.fillna("(all)"))


def _inspect_server(spark: SparkSession, options: Namespace) -> None:
    """List the databases and tables on a server, with their sizes."""
    tables_df = materialize(
        list_server_tables(spark, options.server, options.db, options.schema)
    )
    _write_report(
        options,
        "tables",
        server.table_sizes(tables_df).orderBy(*server.SCHEMA, "table_name"),
    )
    _write_report(
        options, "databases", server.database_sizes(tables_df).orderBy("database_name")
    )


def _inspect_backup(spark: SparkSession, options: Namespace) -> None:
    """Report a backup's row, file and byte counts, and check for missing data."""
    archive = Archive(spark, options.destination, options.name)
    _write_report(options, "dumps", inspect_archive(archive))
    for dump in archive.dumps():
        archive.check(dump)


def _run_erase(spark: SparkSession, options: Namespace) -> None:
    """Erase ids from a backup and list the folders to delete to make the erasure permanent."""
    if not options.yes:
        raise OptionError("erased ids can no longer be restored; confirm with --yes")
    archive = Archive(spark, options.destination, options.name)
    ids_df = select_distinct_ids(spark.read.text(options.ids), "value")
    erase_from_archive(archive, options.chapter, ids_df, options.id_column)
    print(*archive.unused_folders(), sep="\n")


def _list_unused_folders(spark: SparkSession, options: Namespace) -> None:
    """List the unused folders left in a Parquet database by cleanups and rewrites."""
    database = _open_database(spark, options)
    if isinstance(database, ParquetDatabase):
        print(*database.unused_folders(), sep="\n")


def _backup_table(spark: SparkSession, options: Namespace) -> None:
    """Back up an entire table."""
    table_df = _open_database(spark, options).read(options.table)
    print(
        f"{options.table}: {backup_table(table_df, options.destination, options.name)} rows"
    )


def _restore_table(spark: SparkSession, options: Namespace) -> None:
    """Append the rows of a table dump to the target table."""
    target_db = _open_database(spark, options)
    row_count = restore_table(
        options.destination, options.name, target_db, options.table
    )
    print(f"{options.table}: {row_count} rows")


def _run_export(spark: SparkSession, options: Namespace) -> None:
    """Export the result of a query as CSV or INSERT statements."""
    result_df = run_template(
        _open_database(spark, options), Location(spark, options.query).read_text()
    )
    if options.insert_into:
        exports.write_insert_script(result_df, options.insert_into, options.output)
    else:
        exports.write_csv(result_df, options.output)


def _load_table(spark: SparkSession, options: Namespace) -> None:
    """Load the rows of one table from plain SQL dumps."""
    skipped_df = load_table(
        read_lines(spark, options.scripts),
        _open_database(spark, options),
        options.table,
        dumped_as=options.dumped_as,
        skip_bad_rows=options.skip_bad_rows,
    )
    _write_report(options, "problems", skipped_df)


def _validate_books(spark: SparkSession, options: Namespace) -> None:
    """List the invalid manifests and missing templates in a folder of books."""
    files_df = read_book_folders(spark, options.folder)
    invalid_df = book_audit.validate_manifests(files_df).filter(col("verdict") != OK)
    _write_report(
        options,
        "faulty",
        invalid_df.select("book", "manifest_path", "verdict").orderBy("book"),
    )
    _write_report(
        options,
        "missing",
        book_audit.find_missing_templates(files_df).orderBy("book", "path"),
    )


def _run_job(spark: SparkSession, options: Namespace) -> None:
    """Run one of the built-in jobs."""
    result_df = discover_jobs()[options.job](spark, options.data_dir)
    if options.output:
        result_df.write.parquet(options.output)
    else:
        _write_report(options, options.job, result_df)


def _build_parser() -> ArgumentParser:
    db_args, db_name_args, archive_args, selection_args = (
        ArgumentParser(add_help=False) for _ in range(4)
    )
    db_args.add_argument(
        "--database",
        required=True,
        help="Parquet folder, JDBC URL, or YAML file of databases",
    )
    db_name_args.add_argument("--db", help="which database of the YAML file to use")
    archive_args.add_argument(
        "--destination", required=True, help="folder or bucket URI of the backups"
    )
    archive_args.add_argument("--name", required=True, help="name of the backup")
    selection_args.add_argument(
        "--start-date", help="earliest time of an id; switches dates on"
    )
    selection_args.add_argument(
        "--end-date", help="latest time of an id; by default now"
    )
    selection_args.add_argument("--select", metavar="ID,ID", help="only these ids")
    selection_args.add_argument(
        "--custom", metavar="KEY=VALUE", action="append", default=[]
    )

    parser = ArgumentParser(
        "coldshelf", description="Archive related rows with Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Command, *parents: ArgumentParser
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--reports", help="new folder for the reports, as Parquet; else printed"
        )
        subparser.set_defaults(run=handler)
        return subparser

    subparser = add_command(
        "backup", _run_backup, db_args, archive_args, selection_args
    )
    subparser.add_argument("--book", required=True, help="book folder or manifest file")
    subparser.add_argument(
        "--clean", action="store_true", help="then delete the rows from the source"
    )
    subparser.add_argument("--yes", action="store_true", help="confirm --clean")

    subparser = add_command(
        "restore", _run_restore, db_args, archive_args, selection_args
    )
    subparser.add_argument(
        "--on-conflict", choices=list(OnConflict), default=OnConflict.SKIP_DUMP
    )
    subparser.add_argument(
        "--select-file", help="text with one id per line; replaces all other options"
    )
    subparser.add_argument(
        "--waves", type=int, default=1, help="appends per table; a stop loses one"
    )
    subparser.add_argument(
        "--again", action="store_true", help="also dumps that were restored before"
    )

    subparser = add_command("inspect", _run_inspect, db_args, selection_args)
    subparser.add_argument("--book", help="book folder or manifest file")

    subparser = add_command("erase", _run_erase, archive_args)
    subparser.add_argument("chapter")
    subparser.add_argument("ids", help="text file with one id per line")
    subparser.add_argument(
        "--id-column", action="append", default=[], help="also in others' dumps"
    )
    subparser.add_argument("--yes", action="store_true", help="confirm the erasure")

    add_command("unused-folders", _list_unused_folders, db_args, db_name_args)
    add_command("inspect-backup", _inspect_backup, archive_args)
    add_command(
        "backup-table", _backup_table, db_args, db_name_args, archive_args
    ).add_argument("table")
    add_command(
        "restore-table", _restore_table, db_args, db_name_args, archive_args
    ).add_argument("table")

    subparser = add_command("export", _run_export, db_args, db_name_args)
    subparser.add_argument("query", help="file with a SELECT statement")
    subparser.add_argument("output", help="new folder for the files")
    subparser.add_argument(
        "--insert-into", metavar="TABLE", help="write INSERT statements, not CSV"
    )

    subparser = add_command("load-table", _load_table, db_args, db_name_args)
    subparser.add_argument("table")
    subparser.add_argument("scripts", help="file or folder of plain SQL dumps")
    subparser.add_argument(
        "--dumped-as", metavar="NAME", help="the table's name in the dumps"
    )
    subparser.add_argument(
        "--skip-bad-rows", action="store_true", help="report them and load the rest"
    )

    subparser = add_command("inspect-server", _inspect_server)
    subparser.add_argument(
        "server", help="folder of databases, or JDBC URL with {database} in it"
    )
    subparser.add_argument("--db", help="only this database")
    subparser.add_argument("--schema", help="only this schema")

    add_command("check-books", _validate_books).add_argument("folder")

    subparser = add_command("job", _run_job)
    subparser.add_argument(
        "job", choices=sorted(discover_jobs()), metavar="job", help="%(choices)s"
    )
    subparser.add_argument("data_dir", help="folder of the application's tables")
    subparser.add_argument(
        "--output", help="new folder for the whole result, as Parquet"
    )
    return parser


def _parse_selection(options: Namespace) -> Selection:
    return Selection.of(
        options.start_date, options.end_date, options.select, options.custom
    )


def _open_database(spark: SparkSession, options: Namespace) -> Database:
    return resolve_database(open_databases(spark, options.database), options.db)


def _write_report(options: Namespace, name: str, df: DataFrame) -> None:
    """Write the full report as Parquet, or print it by fetching one partition at a time."""
    if options.reports:
        df.write.parquet(Location(df.sparkSession, options.reports).named(name).uri)
        return
    print(f"{name}:")
    writer = csv.writer(sys.stdout, delimiter="\t", lineterminator="\n")
    writer.writerow(df.columns)
    writer.writerows(df.toLocalIterator())
