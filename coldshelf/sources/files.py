"""Read storage into DataFrames: file listings, small file contents and numbered lines of large files."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count_if,
    instr,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    row_number,
    substr,
    timestamp_add,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from coldshelf.functions.paths import file_name, top_folder
from coldshelf.relational import union_all
from coldshelf.sources.storage import Location, get_executor_filesystem
from coldshelf.workspace import materialize_measured

_FILE_ENTRY_SCHEMA = pa.schema(
    {"object_key": pa.string(), "size_bytes": pa.int64(), "micros": pa.int64()}
)


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively as ``object_key``, ``size_bytes`` and ``modified_at`` (UTC).

    Keys are relative to ``folder``. Executors list one directory level at a time using
    `get_executor_filesystem`, so the full listing is never collected on one node. No file is opened.
    """
    uri = Location(spark, folder).qualified()

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = get_executor_filesystem(uri)
        for prefix in (key for batch in batches for key in batch[0].to_pylist()):
            file_infos = file_system.get_file_info(FileSelector(f"{root}/{prefix}"))
            keys = [
                prefix + info.base_name + ("" if info.is_file else "/")
                for info in file_infos
            ]
            mtimes = [info.mtime_ns and info.mtime_ns // 1000 for info in file_infos]
            yield pa.record_batch(
                [keys, [info.size for info in file_infos], mtimes],
                schema=_FILE_ENTRY_SCHEMA,
            )

    is_folder = col("object_key").endswith("/")
    level_dfs = []
    folders_df = spark.sql("SELECT '' AS object_key")
    num_partitions = 1
    while num_partitions:
        entries_df = folders_df.repartition(num_partitions).mapInArrow(
            list_folders, from_arrow_schema(_FILE_ENTRY_SCHEMA)
        )
        entries_df, metrics = materialize_measured(
            entries_df, folders=count_if(is_folder)
        )
        level_dfs.append(entries_df.where(~is_folder))
        folders_df = entries_df.where(is_folder)
        num_partitions = min(metrics["folders"], spark.sparkContext.defaultParallelism)
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    modified_at = timestamp_add("MICROSECOND", "micros", epoch).alias("modified_at")
    return union_all(level_dfs).select("object_key", "size_bytes", modified_at)


def find_files(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Return the rows of `list_files` whose file name equals ``name``."""
    return list_files(spark, folder).where(file_name(col("object_key")) == name)


def file_sizes(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return one ``size_bytes`` row for each non-hidden file at or under ``paths``."""
    files_df = spark.read.load(list(paths), "binaryFile", recursiveFileLookup=True)
    return files_df.select(col("length").alias("size_bytes"))


def read_book_folders(spark: SparkSession, books_path: str) -> DataFrame:
    """Read a folder with one subfolder per book as ``book``, ``path`` and ``content``."""
    uri = Location(spark, books_path).qualified()
    key = col("object_key")

    @arrow_udf("binary")
    def read_contents(keys: pa.Array) -> pa.Array:
        file_system, root = get_executor_filesystem(uri)

        def read_file(key: str) -> bytes:
            with file_system.open_input_file(f"{root}/{key}") as file:
                return file.read()

        return pa.array(map(read_file, keys.to_pylist()), pa.binary())

    return (
        list_files(spark, books_path)
        .where(key.contains("/"))
        .select(
            top_folder(key).alias("book"),
            substr(key, instr(key, "/") + 1).alias("path"),
            make_valid_utf8(read_contents(key).cast("string")).alias("content"),
        )
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read text files as ``file``, ``line_no`` (1-based) and ``line`` (without the trailing LF).

    Large files are read in parallel splits. Lines are numbered within each split, then offset by
    the total line count of the preceding splits.
    """
    lines_df = spark.read.text(path, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("uri"),
        col("_metadata.file_block_start").alias("split"),
        col("value").alias("line"),
    )
    preceding_window = (
        Window.partitionBy("uri")
        .orderBy("split")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_offsets_df = (
        lines_df.groupBy("uri", "split")
        .count()
        .select(
            "uri",
            "split",
            _relative_path(decode_file_uri(col("uri")), Location(spark, path)).alias(
                "file"
            ),
            coalesce(F.sum("count").over(preceding_window), lit(0)).alias(
                "lines_before"
            ),
        )
    )
    split_line_no = row_number().over(
        Window.partitionBy("uri", "split").orderBy("arrival")
    )
    return (
        lines_df.withColumn("arrival", monotonically_increasing_id())
        .join(split_offsets_df, ["uri", "split"])
        .select("file", (col("lines_before") + split_line_no).alias("line_no"), "line")
    )


def decode_file_uri(uri: Column) -> Column:
    """Percent-decode a file URI, preserving ``+``, and normalize ``scheme:///`` to ``scheme:/``."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, r"\A(\w+):///", "$1:/")


def _relative_path(path: Column, folder: Location) -> Column:
    root = folder.qualified().rstrip("/") + "/"
    return when(path.startswith(root), substr(path, lit(len(root) + 1))).otherwise(path)
