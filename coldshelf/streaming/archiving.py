"""Archive ids and log rows from streaming sources."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, lit, pmod
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegralType

from coldshelf.errors import BookError
from coldshelf.functions.columns import OWNER_COLUMN, column, is_one_of
from coldshelf.operators.backup import backup
from coldshelf.plans.book import Book
from coldshelf.relational import deduplicate_by_key
from coldshelf.sources.database import Database
from coldshelf.sources.storage import Location
from coldshelf.sources.tables import StoredTable
from coldshelf.streaming.batches import StreamOptions, for_each_batch

# Key ranges are assigned round-robin to this many partitions.
NUM_KEY_PARTITIONS = 1024

_HAS_OWNER_COLUMN = "shelf_has_owner"
_KEY_RANGE_COLUMN = "shelf_key_range"


def start_streaming_backup(
    index_df: DataFrame,
    book: Book,
    source: Database,
    destination: str,
    backup_name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Back up each id in the streaming ``index_df``, which overrides the index of the book's chapter.

    Each micro-batch is one run of the named backup: it writes its dumps and then extends the
    catalog. An interrupted micro-batch resumes like any other run.
    """
    if len(book.chapters) != 1 or not book.by_id:
        raise BookError("a stream of ids needs a book by id with one chapter")

    def write_batch(ids_df: DataFrame, batch_label: str) -> None:
        indexes = {book.chapters[0].name: ids_df}
        backup(
            book,
            source,
            destination,
            backup_name,
            extend=True,
            indexes=indexes,
            batch=batch_label,
        )

    return for_each_batch(index_df, options, write_batch)


class RowArchive:
    """A deduplicated archive of streamed rows by owner. Rows with no owner are stored separately.

    ``owners`` is a lookup table that maps the columns it shares with the rows to one `OWNER_COLUMN`
    value. A ``key`` can be redelivered arbitrarily late, so no watermark could bound the streaming
    state. Rows are deduplicated against the archive itself instead.

    The table is partitioned by key ranges of size ``keys_per_range``. A micro-batch reads only the
    partitions its keys fall in, so one old key adds just one partition to the scan. Non-integer
    keys share a single partition and rely on Parquet statistics for data skipping. Small files are
    compacted as they accumulate to keep the file count low in long-running streams.
    """

    def __init__(
        self, folder: Location, key: str, owners: DataFrame, keys_per_range: int = 2**24
    ):
        self.table = StoredTable(
            folder, partition_by=[_HAS_OWNER_COLUMN, _KEY_RANGE_COLUMN]
        )
        self.keys_per_range = keys_per_range
        self.key = key
        self.owners = owners

    def follow(self, stream_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        return for_each_batch(stream_df, options, self.add)

    def add(self, df: DataFrame, batch_label: str | None = None) -> None:
        """Deduplicate ``df`` by key and append the rows whose key is not already archived."""
        key = column(self.key)
        new_df = deduplicate_by_key(df, [self.key])
        is_integer = isinstance(df.schema[self.key].dataType, IntegralType)
        range_index = (
            call_function("div", key, lit(self.keys_per_range))
            if is_integer
            else lit(0)
        )
        key_partition = (
            pmod(range_index, NUM_KEY_PARTITIONS).cast("int").alias(_KEY_RANGE_COLUMN)
        )
        if self.table.exists():
            partitions = [
                str(partition)
                for (partition,) in df.select(key_partition).distinct().collect()
            ]
            min_key, max_key = (
                df.agg(agg_func(key)).scalar() for agg_func in (F.min, F.max)
            )
            pruning_filter = is_one_of(_KEY_RANGE_COLUMN, partitions) & key.between(
                min_key, max_key
            )
            new_df = new_df.join(
                self.table.read().filter(pruning_filter), self.key, "left_anti"
            )
        join_keys = [name for name in self.owners.columns if name != OWNER_COLUMN]
        enriched_df = new_df.join(self.owners, join_keys, "left").select(
            OWNER_COLUMN,
            *map(column, df.columns),
            col(OWNER_COLUMN).isNotNull().alias(_HAS_OWNER_COLUMN),
            key_partition,
        )
        self.table.append(_sort_for_write(enriched_df), batch_label)
        self.table.merge_small_segments(
            lambda stored_df: _sort_for_write(
                stored_df.hint("rebalance", _HAS_OWNER_COLUMN, _KEY_RANGE_COLUMN)
            )
        )

    def owned(self) -> DataFrame:
        return (
            self.table.read()
            .filter(col(_HAS_OWNER_COLUMN))
            .drop(_HAS_OWNER_COLUMN, _KEY_RANGE_COLUMN)
        )

    def set_aside(self) -> DataFrame:
        return (
            self.table.read()
            .filter(~col(_HAS_OWNER_COLUMN))
            .drop(_HAS_OWNER_COLUMN, _KEY_RANGE_COLUMN, OWNER_COLUMN)
        )


def _sort_for_write(df: DataFrame) -> DataFrame:
    return df.sortWithinPartitions(_HAS_OWNER_COLUMN, _KEY_RANGE_COLUMN, OWNER_COLUMN)
