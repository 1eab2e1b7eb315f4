"""Read all tables from plain SQL dumps at once, without executing any statements.

Table definitions are joined to the rows as data, so neither the query plan nor the number of jobs
grows with the number of tables.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    array_join,
    array_position,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    create_map,
    explode,
    forall,
    get,
    isnotnull,
    isnull,
    lit,
    map_from_arrays,
    size,
    sort_array,
    struct,
    transform,
    udf,
    when,
)
from pyspark.sql.types import DataType, StructType

from coldshelf.functions.literals import from_text
from coldshelf.operators.dump_loading import (
    parse_column_definitions,
    parse_dump_items,
    has_defaults,
    flag_duplicate_keys,
)
from coldshelf.relational import (
    skew_aware_join,
    distinct_keys,
    aggregate_by_keys,
    union_all,
)
from coldshelf.workspace import materialize

_TABLE_KEY_COLUMNS = ["schema", "table"]
_LAYOUT_SCHEMA = """fields array<struct<name: string, type: string, nullable: boolean>>,
    key array<string>, may_omit boolean"""


@dataclass(frozen=True)
class DumpedTables:
    """Parsed dump contents, keyed by ``schema`` and ``table``.

    - ``tables``: each table's ``definition``, its ``rows_dumped`` and ``rows_loaded`` counts, and
      ``refusal``, a sorted, comma-separated list of rejection reasons;
    - ``rows``: each loaded row's position and ``values``, a map of column to type-checked string;
    - ``problems``: ``file``, ``line_no`` and ``problem``. File-level problems have no table.
    """

    tables: DataFrame
    rows: DataFrame
    problems: DataFrame

    def typed(
        self, table: str, columns: StructType, schema: str = "public"
    ) -> DataFrame:
        """Return one table's rows, cast to the given column types."""
        table_rows = self.rows.filter(
            (col("schema") == schema) & (col("table") == table)
        )
        values = col("values")
        return table_rows.select(
            *(from_text(values[f.name], f.dataType).alias(f.name) for f in columns)
        )


def read_tables(
    lines: DataFrame,
    *,
    schema: str = "public",
    definitions: Mapping[str, str] | None = None,
) -> DumpedTables:
    """Parse and validate all tables, treating the files, in name order, as a dump of one database.

    Unqualified table names resolve to ``schema``. For tables in that schema, ``definitions`` may
    supply a CREATE TABLE column list that overrides the one in the dumps.

    Reports the same problems as `coldshelf.operators.dump_loading.load_table` and skips bad rows.
    A table is rejected, and none of its rows are loaded, for these reasons:

    - 'unsupported': it is created, dropped or truncated after its first row, dropped and never
      recreated, or referenced in a file with an unrecognized statement;
    - 'cut_off': it is referenced in a file that ends inside a COPY block or a statement;
    - 'undefined': it does not have exactly one valid definition.
    """
    kind = col("kind")
    position = struct("file", "line_no")
    resolved_schema = when(col("schema") == "", schema).otherwise(col("schema"))
    items = materialize(parse_dump_items(lines).withColumn("schema", resolved_schema))
    table_items = items.filter(~kind.isin("other", "cut_off"))
    tables, types = _tables(table_items, schema, definitions or {})

    ddl_items = table_items.filter(kind.isin("create", "drop", "empty")).drop(
        "definition"
    )
    is_dropped = (kind == "drop") & ~coalesce(position < col("last_create"), lit(False))
    ddl_errors = (
        skew_aware_join(ddl_items, tables, _TABLE_KEY_COLUMNS)
        .filter((position > col("first_row")) | is_dropped)
        .select(
            *_TABLE_KEY_COLUMNS, "file", "line_no", lit("unsupported").alias("problem")
        )
    )
    file_errors = items.filter(kind.isin("other", "cut_off")).select(
        "file",
        "line_no",
        when(kind == "cut_off", kind).otherwise("unsupported").alias("problem"),
    )
    file_tables = distinct_keys(table_items, "file", *_TABLE_KEY_COLUMNS)
    affected_tables = skew_aware_join(
        file_tables, distinct_keys(file_errors, "file", "problem"), ["file"]
    )
    undefined = tables.filter(isnull("layout")).withColumn("problem", lit("undefined"))
    table_errors = union_all(
        x.select(*_TABLE_KEY_COLUMNS, "problem")
        for x in (ddl_errors, affected_tables, undefined)
    )
    reasons = array_join(sort_array(collect_set("problem")), ",")
    rejected_tables = materialize(
        aggregate_by_keys(table_errors, _TABLE_KEY_COLUMNS, reasons.alias("refusal"))
    )

    layouts = tables.dropna(subset="layout").select(*_TABLE_KEY_COLUMNS, "layout.*")
    rows = _validate_rows(
        skew_aware_join(table_items.filter(kind == "row"), layouts, _TABLE_KEY_COLUMNS),
        types,
    )
    loaded = skew_aware_join(
        rows.filter(isnull("problem")), rejected_tables, _TABLE_KEY_COLUMNS, "left_anti"
    )
    counts = aggregate_by_keys(
        loaded, _TABLE_KEY_COLUMNS, count(lit(1)).alias("rows_loaded")
    )
    report = tables.select(*_TABLE_KEY_COLUMNS, "definition", "rows_dumped").join(
        counts, _TABLE_KEY_COLUMNS, "left"
    )
    bad_rows = rows.dropna(subset="problem").select(ddl_errors.columns)
    return DumpedTables(
        report.fillna(0, "rows_loaded").join(
            rejected_tables, _TABLE_KEY_COLUMNS, "left"
        ),
        loaded.drop("problem"),
        union_all([bad_rows, ddl_errors, file_errors]),
    )


def _tables(
    items: DataFrame, schema: str, definitions: Mapping[str, str]
) -> tuple[DataFrame, list[str]]:
    """Return one row per table and the distinct column types, which are few enough to collect."""
    kind = col("kind")
    position = struct("file", "line_no")
    overrides = create_map(
        *(lit(text) for pair in definitions.items() for text in pair)
    )
    override = when(
        col("schema") == schema, overrides.cast("map<string,string>")[col("table")]
    )
    min_ddl = F.min("definition")
    max_ddl = F.max("definition")
    tables = items.groupBy(*_TABLE_KEY_COLUMNS).agg(
        coalesce(override, when(min_ddl == max_ddl, min_ddl)).alias("definition"),
        count_if(kind == "row").alias("rows_dumped"),
        F.min(when(kind == "row", position)).alias("first_row"),
        F.max(when(kind == "create", position)).alias("last_create"),
    )
    parse_layout_udf = udf(_parse_layout, _LAYOUT_SCHEMA, useArrow=False)
    tables = materialize(tables.withColumn("layout", parse_layout_udf("definition")))
    types = tables.select(explode("layout.fields.type")).distinct().collect()
    return tables, sorted({"string", *(name for (name,) in types)})


def _parse_layout(definition: str | None) -> tuple | None:
    fields, primary_key = parse_column_definitions(definition or "")
    names = {name for name, _, _ in fields}
    is_valid = fields and len(names) == len(fields) and names.issuperset(primary_key)
    return (fields, primary_key, not has_defaults(definition)) if is_valid else None


def _validate_rows(rows: DataFrame, types: list[str]) -> DataFrame:
    """Validate rows against their joined table layout, returning ``values`` and any ``problem``."""
    fields = col("fields")
    values = col("values")
    value_count = array_size("texts")
    table_columns = fields["name"]

    def get_raw_value(name: Column) -> Column:
        return get("texts", array_position("given", name).cast("int") - 1)

    def cast_by_type(field: Column) -> list[Column]:
        """Return one cast of the value per type; all but the field's declared type yield null."""
        value = values[field["name"]]
        return [
            when(field["type"] == x, from_text(value, DataType.fromDDL(x)))
            for x in types
        ]

    def is_valid_field(field: Column) -> Column:
        is_parsable = reduce(or_, map(isnotnull, cast_by_type(field)))
        return is_parsable | (values[field["name"]].isNull() & field["nullable"])

    is_valid = (
        (array_size("given") == value_count)
        & (array_size(array_intersect("given", table_columns)) == value_count)
        & (col("may_omit") | (value_count == array_size(table_columns)))
        & forall(fields, is_valid_field)
    )
    key_fields = F.filter(fields, lambda field: array_contains("key", field["name"]))
    key = transform(key_fields, lambda field: struct(*cast_by_type(field)))
    rows = materialize(
        rows.withColumn(
            "given", when(size("columns") > 0, col("columns")).otherwise(table_columns)
        )
        .withColumn(
            "values",
            map_from_arrays(table_columns, transform(table_columns, get_raw_value)),
        )
        .withColumn("row", struct(*_TABLE_KEY_COLUMNS, "values", key.alias("key")))
        .select(
            "file",
            "line_no",
            "row_no",
            "row",
            when(~is_valid, "bad_value").alias("problem"),
        )
    )
    has_key = array_size("row.key") > 0
    keyed_rows = flag_duplicate_keys(
        rows.filter(has_key), [*_TABLE_KEY_COLUMNS, "key"], None
    )
    columns = [
        "row.schema",
        "row.table",
        "file",
        "line_no",
        "row_no",
        "row.values",
        "problem",
    ]
    return materialize(union_all([keyed_rows, rows.filter(~has_key)]).select(columns))
