"""The inspect command: report how much data a book would archive or a stored backup contains."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    expr,
    first,
    inline,
    isnull,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from coldshelf.functions.columns import OWNER_COLUMN, column
from coldshelf.functions.sizes import FIXED_WIDTHS, pretty_size, row_bytes, total
from coldshelf.operators.index import run_index
from coldshelf.operators.ownership import (
    select_distinct_ids,
    read_candidate_rows,
    rows_by_id,
    rows_together,
    tables_by_id,
)
from coldshelf.plans.book import Book, Ownership, Rule, SqlRows, Step
from coldshelf.plans.manifest import HOOK, TABLE
from coldshelf.plans.selection import SELECT_ALL, Selection
from coldshelf.plans.stored_book import measure_from_template
from coldshelf.plans.templates import ROW_BYTES
from coldshelf.relational import flag_matching_keys, aggregate_by_keys, union_all
from coldshelf.sources.archive import Archive
from coldshelf.sources.database import (
    TABLE_NAME_COLUMN,
    Database,
    Databases,
    resolve_database,
)
from coldshelf.workspace import materialize, materialize_measured

log = logging.getLogger(__name__)

_DEFAULT_SIZE_AGGREGATE = f"sum({ROW_BYTES})"
# If at least this many rows share a hash, all are measured, as sampling would take all or none.
_MANY_COPIES = 3


@dataclass(frozen=True)
class SizeReport:
    """A size report.

    ``lines`` has ``chapter``, ``step``, ``type``, ``table_name``, ``id``, ``is_listed``,
    ``row_count``, ``bytes`` and ``size``. The id is empty where a line covers all ids.
    """

    lines: DataFrame

    def computed(self) -> SizeReport:
        """Materialize the report to avoid recomputation, and log its line count and total size."""
        lines, metrics = materialize_measured(
            self.lines, count=count("*"), size=pretty_size(total("bytes"))
        )
        log.info(
            "the inspection has %d lines and a total of %s",
            metrics["count"],
            metrics["size"],
        )
        return SizeReport(lines)

    def totals(self) -> DataFrame:
        """Return one row with ``line_count`` and the total ``row_count``, ``bytes`` and ``size``."""
        summary = self.lines.agg(count("*").alias("line_count"), *size_aggregates())
        return summary.withColumn("size", pretty_size(col("bytes")))

    def by_table(self, total_label: str = "total") -> DataFrame:
        """Return ``row_count``, ``bytes`` and ``size`` per ``table_name``, plus a grand total."""
        return (
            self.lines.rollup(TABLE_NAME_COLUMN)
            .agg(*size_aggregates())
            .fillna({TABLE_NAME_COLUMN: total_label})
            .withColumn("size", pretty_size(col("bytes")))
        )


def inspect_book(
    book: Book, sources: Databases, selection: Selection = SELECT_ALL
) -> SizeReport:
    """Measure what a backup would archive using each step's size template, without modifying data.

    The report has one line per step covering all ids, or one per id and table for a table step.
    A hook also has one line, unless ``book.by_id`` is set: then it has one per id, and a chapter
    without ids produces no lines.
    """
    selection = selection.with_default_dates(book.dates).at()
    parts = []
    for chapter in book.chapters:
        source = resolve_database(sources, chapter.db)
        ids = materialize(select_distinct_ids(run_index(source, chapter, selection)))
        for step in book.steps_and_hooks(chapter):
            lines = inspect_step(source, step, ids, book.by_id)
            parts.append(
                _with_labels(
                    lines, chapter=chapter.name, step=step.name, type=step.type
                )
            )
    return SizeReport(
        union_all(parts).select(
            "chapter",
            "step",
            "type",
            TABLE_NAME_COLUMN,
            col(OWNER_COLUMN).alias("id"),
            "is_listed",
            "row_count",
            "bytes",
            pretty_size(col("bytes")).alias("size"),
        )
    )


def inspect_archive(archive: Archive) -> DataFrame:
    """Return the row count, file count and total file size of each dump in a stored backup."""
    parts = []
    for dump in filter(lambda dump: dump.table, archive.dumps()):
        row_stats = archive.read(dump).agg(count("*").alias("row_count"))
        file_stats = archive.file_sizes(dump).select(
            lit(1).alias("file_count"), col("size_bytes").alias("stored_bytes")
        )
        labels = {
            "chapter": dump.chapter,
            "step": dump.step,
            TABLE_NAME_COLUMN: dump.table,
        }
        parts += [_with_labels(row_stats, **labels), _with_labels(file_stats, **labels)]
    sums = (
        total(name).alias(name) for name in ("row_count", "file_count", "stored_bytes")
    )
    return union_all(parts).groupBy("chapter", "step", TABLE_NAME_COLUMN).agg(*sums)


def describe_tables(source: Database) -> DataFrame:
    """Return the database definition, row count and non-null count of every table's columns."""

    def describe_table(table: str) -> DataFrame:
        definition = source.definition(table)
        key_positions = {
            name: position for position, name in enumerate(definition.key, 1)
        }
        columns = (
            struct(
                lit(table).alias(TABLE_NAME_COLUMN),
                lit(field.name).alias("column_name"),
                lit(position).alias("position"),
                lit(field.dataType.simpleString().removesuffix("_ntz")).alias(
                    "data_type"
                ),
                lit(field.nullable).alias("is_nullable"),
                lit(key_positions.get(field.name)).cast("int").alias("key_position"),
                count("*").alias("row_count"),
                count(column(field.name)).alias("value_count"),
            )
            for position, field in enumerate(definition.schema, 1)
        )
        return (
            source.read(table).agg(array(*columns).alias("all")).select(inline("all"))
        )

    return union_all(map(describe_table, source.table_names()))


def estimate_sizes(
    source: Database,
    rules: Sequence[Ownership],
    ids: DataFrame,
    sampling_factor: int = 10,
) -> DataFrame:
    """Estimate each rule's owned rows and bytes from a sample of one row in ``sampling_factor``.

    Returns ``table_name``, the exact ``id_count``, ``est_rows`` and ``est_bytes``. Sampling is
    based on a content hash, so the estimate does not depend on file layout.
    """
    estimates = []
    for rule in rules:
        estimates.append(
            rows_together(
                source, rule, ids, _sample_rows(source, rule, sampling_factor)
            ).agg(
                lit(rule.table).alias(TABLE_NAME_COLUMN),
                total("weight").alias("est_rows"),
                total(col("bytes") * col("weight")).alias("est_bytes"),
            )
        )
    id_count = ids.agg(count("*")).scalar().alias("id_count")
    return union_all(estimates).select(
        TABLE_NAME_COLUMN, id_count, "est_rows", "est_bytes"
    )


def sizes_by_owner_group(
    source: Database, rule: Ownership, size: Column | None = None
) -> DataFrame:
    """Pre-aggregate ``row_count`` and ``bytes`` for each group of rows with the same owners.

    Ownership joins then shuffle two numbers per group instead of the rows, regardless of skew.
    ``size`` is the per-row size expression and defaults to the size of the whole row.
    """
    rows = read_candidate_rows(source, rule)
    size = row_bytes(rows.schema) if size is None else size
    row_sizes = rows.select(
        *map(column, rule.deciding_columns),
        lit(1).cast("long").alias("row_count"),
        size.cast("long").alias("bytes"),
    )
    key = source.key(rule.table)
    if key and set(key) <= set(rule.deciding_columns):
        return row_sizes
    return aggregate_by_keys(row_sizes, rule.deciding_columns, *size_aggregates())


def sizes_by_id(
    source: Database, rule: Rule, ids: DataFrame, size: Column | None = None
) -> DataFrame:
    """Return the ``row_count`` and ``bytes`` owned by each id, or 0 if it owns no rows."""
    owned = _owned_sizes(rows_by_id, source, rule, ids, size).select(
        OWNER_COLUMN, "row_count", "bytes"
    )
    return union_all([ids, owned]).groupBy(OWNER_COLUMN).agg(*size_aggregates())


def inspect_step(
    source: Database, step: Step, ids: DataFrame, by_id: bool
) -> DataFrame:
    """Return the `inspect_book` report lines for one step or hook."""
    if step.type == TABLE:
        return _inspect_table_step(source, step, ids)
    per_id = by_id and step.type == HOOK
    if step.size:
        lines = run_size_template(source, step.size, ids, per_id)
    else:
        lines = _rule_sizes(source, step.rows, ids, per_id)
    if by_id and not per_id:
        lines = lines.filter(ids.exists())
    return lines.withColumns(
        {TABLE_NAME_COLUMN: lit(step.name), "is_listed": lit(True)}
    )


def run_size_template(
    source: Database, sql: str, ids: DataFrame, per_id: bool
) -> DataFrame:
    """Run a size template and return its first value as ``bytes``, per id or for all ids.

    `OWNER_COLUMN` is empty when the result covers all ids. ``row_count`` is only available if the
    template is a simple selection of rows from one table.
    """
    if rule := parse_simple_size_rule(sql):
        return _rule_sizes(source, rule, ids, per_id)
    get_owned_rows = rows_by_id if per_id else rows_together
    empty_owner = lit("").alias(OWNER_COLUMN)
    if parsed := measure_from_template(sql):
        rows = get_owned_rows(source, parsed[0], ids)
        rows = rows.withColumn(ROW_BYTES, row_bytes(rows.drop(OWNER_COLUMN).schema))
        aggregates = count("*").alias("row_count"), expr(parsed[1]).alias("bytes")
        if per_id:
            empty_input_size = rows.limit(0).agg(aggregates[1]).scalar()
            size = when(isnull("row_count"), empty_input_size).otherwise(col("bytes"))
            lines = ids.join(
                rows.groupBy(OWNER_COLUMN).agg(*aggregates), OWNER_COLUMN, "left"
            )
            lines = lines.withColumn("bytes", size).fillna(0, ["row_count"])
        else:
            lines = rows.agg(empty_owner, *aggregates)
    else:
        query_result = get_owned_rows(source, SqlRows(sql), ids)
        size = first(query_result[int(per_id)]).alias("bytes")
        if per_id:
            lines = ids.join(
                query_result.groupBy(OWNER_COLUMN).agg(size), OWNER_COLUMN, "left"
            )
        else:
            lines = query_result.limit(1).agg(empty_owner, size)
        lines = lines.withColumn("row_count", lit(None).cast("long"))
    return lines.withColumn("bytes", coalesce(col("bytes").cast("long"), lit(0)))


def parse_simple_size_rule(sql: str) -> Ownership | None:
    """Return a size template's ownership rule if it only sums logical row sizes, else None."""
    rule, aggregate_sql = measure_from_template(sql) or (None, "")
    return (
        rule
        if "".join(aggregate_sql.lower().split()) == _DEFAULT_SIZE_AGGREGATE
        else None
    )


def size_aggregates() -> list[Column]:
    return [total("row_count").alias("row_count"), total("bytes").alias("bytes")]


def _with_labels(rows: DataFrame, **labels: str) -> DataFrame:
    return rows.withColumns({name: lit(value) for name, value in labels.items()})


def _rule_sizes(
    source: Database, rule: Rule, ids: DataFrame, per_id: bool
) -> DataFrame:
    if per_id:
        return sizes_by_id(source, rule, ids)
    owned = _owned_sizes(rows_together, source, rule, ids)
    return owned.agg(lit("").alias(OWNER_COLUMN), *size_aggregates())


def _inspect_table_step(source: Database, step: Step, ids: DataFrame) -> DataFrame:
    if source.family:
        listed_tables = source.members().select(
            TABLE_NAME_COLUMN, column(source.family.size_column)
        )
    else:
        listed_tables = source.table_sizes()
    sizes = listed_tables.toDF("listed_name", "bytes")
    return (
        tables_by_id(source, step, ids)
        .join(sizes, col(TABLE_NAME_COLUMN) == col("listed_name"), "left")
        .select(
            OWNER_COLUMN,
            TABLE_NAME_COLUMN,
            col("listed_name").isNotNull().alias("is_listed"),
            lit(None).cast("long").alias("row_count"),
            coalesce("bytes", lit(0)).alias("bytes"),
        )
    )


def _owned_sizes(
    get_owned_rows: Callable[..., DataFrame],
    source: Database,
    rule: Rule,
    ids: DataFrame,
    size: Column | None = None,
) -> DataFrame:
    if not isinstance(rule, SqlRows):
        return get_owned_rows(
            source, rule, ids, sizes_by_owner_group(source, rule, size)
        )
    rows = get_owned_rows(source, rule, ids)
    size = row_bytes(rows.drop(OWNER_COLUMN).schema) if size is None else size
    return rows.withColumns({"row_count": lit(1), "bytes": size})


def _sample_rows(source: Database, rule: Ownership, sampling_factor: int) -> DataFrame:
    """Sample rows by hashing their key, ownership and fixed-width columns, which are cheap to read.

    Each sampled row represents ``weight`` rows of the same size.
    """
    rows = read_candidate_rows(source, rule)
    key = source.key(rule.table)
    fixed_width_columns = [
        field.name for field in rows.schema if type(field.dataType) in FIXED_WIDTHS
    ]
    row_hash = xxhash64(
        *map(column, [*key, *rule.deciding_columns, *fixed_width_columns])
    )
    candidates = rows
    weight = when(pmod(row_hash, lit(sampling_factor)) == 0, sampling_factor)
    if not key:
        frequent_hashes = (
            rows.groupBy(row_hash.alias("shelf_lot"))
            .count()
            .filter(col("count") >= _MANY_COPIES)
        )
        frequent_hashes = materialize(frequent_hashes)
        candidates = flag_matching_keys(
            rows.withColumn("shelf_lot", row_hash),
            frequent_hashes,
            ["shelf_lot"],
            "shelf_common",
        )
        weight = when(col("shelf_common"), 1).otherwise(weight)
    size_columns = row_bytes(rows.schema).alias("bytes"), weight.alias("weight")
    return candidates.filter(weight.isNotNull()).select(
        *map(column, rule.deciding_columns), *size_columns
    )
