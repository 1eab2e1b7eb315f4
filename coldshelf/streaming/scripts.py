"""Assemble SQL statements from a stream of out-of-order script lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when
from pyspark.sql.streaming import StreamingQuery

from coldshelf.operators.scripts import split_statements
from coldshelf.relational import (
    deduplicate_by_key,
    skew_aware_join,
    semi_join,
    aggregate_by_keys,
)
from coldshelf.sources.storage import Location
from coldshelf.sources.tables import KeyedTable, StoredTable
from coldshelf.streaming.batches import StreamOptions, for_each_batch

_LINE_COLUMNS = ["file", "line_no", "line"]
_PROGRESS_COLUMNS = ["lines_done", "statements_done"]
_FEWEST_TO_CLEAR = 8


class StatementAssembler:
    """Emits a statement once all lines of its file, from 1 to the statement's end, have arrived.

    Spark's keyed state would hold all pending lines of a file in one task, and a single late line
    can block most of a huge file. Pending lines are instead buffered in the ``waiting`` table, and
    ``state`` tracks per-file progress. Each batch runs a few joins over the files with new lines.
    Whenever ``waiting`` has doubled in size, it is compacted to remove processed lines.
    """

    def __init__(self, folder: Location):
        self.statements = StoredTable(folder / "statements")
        self.waiting = StoredTable(folder / "waiting")
        self.state = KeyedTable(folder / "state", ["file"])

    def follow(self, lines_df: DataFrame, options: StreamOptions) -> StreamingQuery:
        return for_each_batch(lines_df, options, self.add)

    def read(self) -> DataFrame:
        """Return the emitted statements, with the same schema as `split_statements`."""
        return self.statements.read()

    def add(self, batch_df: DataFrame, batch_label: str) -> None:
        """Process one micro-batch of lines, ignoring lines that were already received.

        The state is committed after the statements. If the job stops between the two commits, the
        replay starts from the same state and skips the already committed statements.
        """
        if batch_label in self.state.batches():
            return
        batch_df = batch_df.select(_LINE_COLUMNS)
        zero_cols = (lit(0).cast("long").alias(name) for name in _PROGRESS_COLUMNS)
        lines_df = batch_df
        progress_df = batch_df.select("file", *zero_cols).limit(0)
        if self.state.exists():
            progress_df = self.state.read()
        if self.waiting.exists():
            lines_df = lines_df.union(semi_join(self.waiting.read(), batch_df, "file"))
        gaps_df = _find_first_gaps(
            _filter_unprocessed_lines(lines_df, progress_df)
        ).persist()
        try:
            self.statements.append(
                _assemble_complete_statements(lines_df, gaps_df), batch_label
            )
        finally:
            gaps_df.unpersist()
        new_progress_df = _compute_progress(self.statements.read([batch_label]))
        pending_df = _filter_unprocessed_lines(
            _filter_unprocessed_lines(batch_df, progress_df).select(_LINE_COLUMNS),
            new_progress_df,
        )
        self.waiting.append(
            pending_df.select(_LINE_COLUMNS).sortWithinPartitions("file"), batch_label
        )
        self.state.upsert(new_progress_df, batch_label)

        oldest_row_count, *newer_row_counts = (
            segment.row_count for segment in self.waiting.segments()
        )
        if (
            len(newer_row_counts) >= _FEWEST_TO_CLEAR
            and sum(newer_row_counts) >= oldest_row_count
        ):
            self.waiting.overwrite(
                _filter_unprocessed_lines(
                    self.waiting.read(), self.state.read()
                ).select(_LINE_COLUMNS)
            )


def _filter_unprocessed_lines(lines_df: DataFrame, progress_df: DataFrame) -> DataFrame:
    joined_df = skew_aware_join(lines_df, progress_df, ["file"], "left").fillna(
        0, _PROGRESS_COLUMNS
    )
    return joined_df.filter(col("line_no") > col("lines_done"))


def _find_first_gaps(lines_df: DataFrame) -> DataFrame:
    """Find the first missing line number (``gap``) for each file whose next line has arrived."""
    line_no = col("number")
    is_missing = col("ahead") == 1
    return (
        lines_df.withColumn("ahead", explode(lit([0, 1])))
        .groupBy(
            "file", *_PROGRESS_COLUMNS, (col("line_no") + col("ahead")).alias("number")
        )
        .agg(F.min("ahead").alias("ahead"))
        .groupBy("file", *_PROGRESS_COLUMNS)
        .agg(
            F.min(line_no).alias("first"), F.min(when(is_missing, line_no)).alias("gap")
        )
        .filter(col("first") == col("lines_done") + 1)
    )


def _assemble_complete_statements(lines_df: DataFrame, gaps_df: DataFrame) -> DataFrame:
    contiguous_df = skew_aware_join(lines_df, gaps_df, ["file"]).filter(
        "line_no >= first AND line_no < gap"
    )
    statements_df = split_statements(
        deduplicate_by_key(contiguous_df.select(_LINE_COLUMNS), ["file", "line_no"])
    )
    stmt_no = col("stmt_no") + col("statements_done")
    return (
        statements_df.join(gaps_df, "file")
        .withColumn("stmt_no", stmt_no)
        .select(statements_df.columns)
    )


def _compute_progress(statements_df: DataFrame) -> DataFrame:
    progress_df = aggregate_by_keys(
        statements_df, ["file"], F.max("last_line_no"), F.max("stmt_no") + 1
    )
    return progress_df.toDF("file", *_PROGRESS_COLUMNS)
