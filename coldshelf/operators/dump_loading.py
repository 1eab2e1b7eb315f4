"""Bulk load one table from the COPY blocks and INSERT statements in plain SQL dumps.

No statements are executed. Rows are parsed directly from the dumps, and the load fails before
writing if a dump contains anything that could change the resulting table, such as an UPDATE,
TRUNCATE or ROLLBACK. Run such scripts with the database's native client instead.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    get,
    isnull,
    length,
    lit,
    lower,
    max_by,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    struct,
    substr,
    transform,
    when,
)
from pyspark.sql.types import DataType, StructType

from coldshelf.errors import DumpError, TableError
from coldshelf.functions.columns import row_struct
from coldshelf.functions.literals import parse_copy_fields, from_text, literal_text
from coldshelf.functions.sql_text import (
    IDENTIFIER,
    QUOTED_IDENTIFIER,
    TEXT_LITERAL,
    mask_quoted,
    split_top_level,
    unquote,
    strip_comments,
)
from coldshelf.functions.values import ASCII_WHITESPACE, FLOAT_PATTERN
from coldshelf.operators.scripts import (
    with_file_aggregates,
    ends_statement,
    split_statements,
)
from coldshelf.relational import skew_aware_join, aggregate_by_keys, union_all
from coldshelf.sources.database import Database, TableDefinition
from coldshelf.workspace import materialize

# Maps SQL column type patterns to Spark types. Any other type is loaded as a string.
COLUMN_TYPES = {
    "smallint|int2": "smallint",
    "integer|int4?|serial": "int",
    "bigint|int8|bigserial": "bigint",
    "real|float4": "float",
    "double precision|float8": "double",
    r"(?:numeric|decimal)\s*(\((?:[12]?\d|3[0-8])(?:,\s*\d+)?\))": r"decimal\1",
    "boolean|bool": "boolean",
    "date": "date",
    r"timestamptz|timestamp(?:\(\d\))? with time zone": "timestamp_ltz",
    "timestamp": "timestamp_ntz",
    "bytea": "binary",
}

# Row-level problems, as opposed to those that affect an entire dump.
ROW_PROBLEMS = ("bad_value", "repeated_key")

_POSITION_COLUMNS = ["file", "line_no", "row_no"]
_STATEMENT_START = r"(?is)\A(?:\s|--[^\n]*+)*+"
_TABLE = rf"(?:({IDENTIFIER})\.)?({IDENTIFIER})"
_COLUMNS = rf"(?:\(((?:\s*+{IDENTIFIER}\s*+,?)++)\))?"
_VALUE = rf"(?:{TEXT_LITERAL}|(?i:NULL|TRUE|FALSE)|{FLOAT_PATTERN})"
_ROW = rf"\(\s*+{_VALUE}(?:\s*+,\s*+{_VALUE})*+\s*+\)"
_COPY = rf"(?i)\ACOPY\s+{_TABLE}\s*{_COLUMNS}\s*FROM stdin;\s*\z"
# (header, body) patterns for each statement kind. The header captures the schema and table.
_STATEMENT_PATTERNS = {
    "row": (
        rf"INSERT\s+INTO\s+{_TABLE}\s*{_COLUMNS}\s*VALUES",
        rf"{_ROW}(?:\s*+,\s*+{_ROW})*+",
    ),
    "create": (
        rf"CREATE\s+(?:UNLOGGED\s+)?TABLE\s+(?:IF\s+NOT\s+EXISTS\s+)?{_TABLE}",
        r"\(.+\)",
    ),
    "drop": (rf"DROP\s+TABLE(?:\s+IF\s+EXISTS)?\s+{_TABLE}", ""),
    "empty": (rf"TRUNCATE(?:\s+TABLE)?\s+{_TABLE}", ""),
    "harmless": (
        r"()()(?:SET|COMMENT|GRANT|CREATE\s+INDEX|SELECT\s+\S*set_config)\b",
        "[^;]*",
    ),
}
_CLOSED_LINE = rf"(?s)\A(?:--.*|{QUOTED_IDENTIFIER}|{TEXT_LITERAL}|[^'])*+\z"
_CONSTRAINT = r"(?:CONSTRAINT|PRIMARY|FOREIGN|UNIQUE|CHECK|EXCLUDE|LIKE)\b"


def load_table(
    lines: DataFrame,
    target: Database,
    table: str,
    *,
    dumped_as: str | None = None,
    skip_bad_rows: bool = False,
) -> DataFrame:
    """Append a table's dumped rows in a single write, creating the table from its DDL if needed.

    ``dumped_as`` is the table's name in the dumps, matched only within the target's schema.
    Problems are reported by ``file``, ``line_no`` and ``problem``:

    - 'unsupported': an unrecognized statement in a file containing the table's rows, or a
      statement that creates, drops or truncates the table after its first row;
    - 'cut_off': a file containing the table's rows ends inside a COPY block or a statement;
    - 'bad_value': a row with unknown columns, a type mismatch or a NOT NULL violation. Columns
      may be omitted only if the dumps define the table without any defaults;
    - 'repeated_key': a row whose key already exists in the table or in an earlier valid row.

    Any problem raises `DumpError` before anything is written. With ``skip_bad_rows``, rows with
    one of the `ROW_PROBLEMS` are skipped instead, and their problems are returned.
    """
    items = _parse_table_items(lines, target.schema, dumped_as or table)
    ddl_min_max = (
        items.filter("is_own").agg(F.min("definition"), F.max("definition")).first()
    )
    is_new = not target.has_table(table)
    is_defined = ddl_min_max[0] and ddl_min_max[0] == ddl_min_max[1]
    if is_new and not is_defined:
        raise TableError(
            f"there is no table {table!r}, nor one definition of it in the dumps"
        )
    definition = (
        parse_table_definition(ddl_min_max[0]) if is_new else target.definition(table)
    )
    allow_missing_columns = bool(is_defined) and not has_defaults(ddl_min_max[0])

    rows = _typed(
        items.filter("is_own AND kind = 'row'"),
        definition.schema,
        allow_missing_columns,
    )
    if key_columns := list(definition.key if is_new else target.key(table)):
        rows = flag_duplicate_keys(
            rows, key_columns, None if is_new else target.read(table)
        )
    rows = materialize(rows)
    problems = (
        union_all([rows.drop("row"), _find_dump_errors(items)])
        .dropna(subset="problem")
        .drop("row_no")
    )
    is_fatal = ~col("problem").isin(*ROW_PROBLEMS) | lit(not skip_bad_rows)
    if not problems.filter(is_fatal).isEmpty():
        raise DumpError(table, problems)
    valid_rows = rows.filter(isnull("problem")).select("row.*")
    if is_new:
        target.create(table, definition, valid_rows)
    else:
        target.append(table, valid_rows)
    return problems


def parse_table_definition(ddl: str) -> TableDefinition:
    """Parse the column list of a CREATE TABLE statement into types, nullability and primary key."""
    fields, primary_key = parse_column_definitions(ddl)
    schema = StructType()
    for name, spark_type, is_nullable in fields:
        schema.add(name, DataType.fromDDL(spark_type), is_nullable)
    return TableDefinition(schema, tuple(primary_key))


def has_defaults(ddl: str) -> bool:
    """Return whether an omitted column could default to a non-null value."""
    return bool(re.search(r"(?i)DEFAULT|SERIAL", mask_quoted(ddl)))


def parse_column_definitions(ddl: str) -> tuple[list[tuple[str, str, bool]], list[str]]:
    """Return (name, type, nullable) tuples and the primary key columns.

    Like `parse_table_definition`, but returns plain Python values for use on executors.
    """
    fields, primary_key = [], []
    for clause in split_top_level(strip_comments(ddl), ","):
        key_match = re.search(r"(?i)\bPRIMARY\s+KEY\b", mask_quoted(clause))
        if re.match(_CONSTRAINT, clause, re.I):
            column_list = (
                re.match(rf"\s*{_COLUMNS}", clause[key_match.end() :])[1]
                if key_match
                else ""
            )
            primary_key += map(
                _normalize_identifier, re.findall(IDENTIFIER, column_list or "")
            )
        elif match := re.match(rf"({IDENTIFIER})\s*(.*)", clause, re.S):
            fields.append((_normalize_identifier(match[1]), mask_quoted(match[2])))
            primary_key += [fields[-1][0]] if key_match else []
    required = {
        *primary_key,
        *(name for name, spec in fields if re.search(r"(?i)\bNOT\s+NULL\b", spec)),
    }
    return [
        (name, _to_spark_type(spec), name not in required) for name, spec in fields
    ], primary_key


def _normalize_identifier(written: str) -> str:
    return unquote(written) if written.startswith('"') else written.lower()


def _to_spark_type(sql_type: str) -> str:
    for pattern, spark_type in COLUMN_TYPES.items():
        if match := re.match(rf"(?:{pattern})(?!\w|[\w ()]*\[)", sql_type, re.I):
            return match.expand(spark_type)
    return "string"


def _parse_table_items(lines: DataFrame, schema: str, table: str) -> DataFrame:
    """Return the table's rows, all non-row statements, and markers for truncated files."""
    items = parse_dump_items(lines).filter("kind <> 'copy'")
    is_target_table = col("schema").isin("", schema) & (col("table") == table)
    return materialize(
        items.withColumn("is_own", is_target_table).filter("is_own OR kind <> 'row'")
    )


def parse_dump_items(lines: DataFrame) -> DataFrame:
    """Parse dumps into rows and statements with their position, ``kind``, ``schema`` and ``table``.

    A 'row' has ``columns`` and ``texts``, and a 'create' has a ``definition``. The remaining kinds
    are 'copy', 'drop' and 'empty', plus 'other' and 'cut_off', which have no table.
    """
    line = col("line")
    is_copy_start = line.startswith("COPY") & line.rlike(_COPY)
    is_copy_end = line.isin("\\.", "\\.\r")
    # Data lines can look like COPY commands, so only the first match in each block is a header.
    blocks = with_file_aggregates(lines, is_copy_end.cast("long"), F.sum).select(
        *lines.columns, coalesce("earlier", lit(0)).alias("block")
    )
    first_line = F.min(struct("line_no", "line")).alias("copy")
    headers = aggregate_by_keys(
        blocks.filter(is_copy_start), ["file", "block"], first_line
    )
    tagged_lines = materialize(
        skew_aware_join(blocks, headers, ["file", "block"], "left")
    )

    header = col("copy.line")
    in_block = col("line_no") >= col("copy.line_no")
    identifiers = _extract_identifiers(
        lambda group: regexp_extract(header, _COPY, group)
    )
    copy_rows = tagged_lines.filter(
        (col("line_no") > col("copy.line_no")) & ~is_copy_end
    ).select(
        "file",
        "line_no",
        lit(0).alias("row_no"),
        lit("row").alias("kind"),
        *identifiers,
        parse_copy_fields(line).alias("texts"),
    )
    sql_lines = _with_quote_state(
        tagged_lines.filter(~coalesce(in_block, lit(False))).select(lines.columns)
    )
    is_end = ends_statement(line) & ~col("ends_open")
    is_blank = line.rlike(r"(?s)\A\s*+(?:--.*)?\z") & ~col("starts_open")
    content_lines = [
        sql_lines.filter(~is_blank).withColumns(
            {"is_end": is_end, "code_no": col("line_no")}
        ),
        tagged_lines.filter(in_block).withColumn("is_end", is_copy_end),
    ]
    is_complete = max_by("is_end", "line_no") & ~max_by(
        "ends_open", "code_no"
    ).eqNullSafe(True)
    truncated_files = (
        union_all(content_lines)
        .groupBy("file")
        .agg(F.max("line_no").alias("line_no"), is_complete.alias("is_whole"))
        .filter("NOT is_whole")
        .select("file", "line_no", lit("cut_off").alias("kind"))
    )
    copy_commands = tagged_lines.filter(col("line_no") == col("copy.line_no")).select(
        "file", "line_no", lit("copy").alias("kind"), *identifiers
    )
    return union_all(
        [
            copy_rows,
            copy_commands,
            _parse_statement_items(split_statements(sql_lines, is_end)),
            truncated_files,
        ]
    )


def _with_quote_state(sql_lines: DataFrame) -> DataFrame:
    """Add ``starts_open`` and ``ends_open``: whether a line starts or ends in a string literal.

    Each line preserves the quote state, toggles it, or resets it to a fixed value (for example,
    a quote in a comment). The state is derived from the last reset and the toggles since then.
    """
    line = col("line")
    running_agg = coalesce("earlier", lit(0))
    variants = {"if_closed": line, "if_open": concat(lit("' "), line)}
    flagged = sql_lines.withColumns(
        {name: ~text.rlike(_CLOSED_LINE) for name, text in variants.items()}
    )
    if_closed = col("if_closed")
    if_open = col("if_open")
    toggles = col("flips")
    with_toggles = with_file_aggregates(
        flagged, (if_closed & ~if_open).cast("long"), F.sum
    )
    with_toggles = materialize(
        with_toggles.select(*flagged.columns, running_agg.alias("flips"))
    )
    reset_marker = 2 * col("line_no") + (toggles + if_closed.cast("long")) % 2
    starts_open = pmod(running_agg + toggles, 2) == 1
    ends_open = when(starts_open, if_open).otherwise(if_closed)
    state_columns = [starts_open.alias("starts_open"), ends_open.alias("ends_open")]
    with_resets = with_file_aggregates(
        with_toggles, when(if_closed == if_open, reset_marker), F.max
    )
    return materialize(with_resets.select(*sql_lines.columns, *state_columns))


def _parse_statement_items(statements: DataFrame) -> DataFrame:
    statement = col("statement")
    kind = lit("other")
    for name, (header, body) in _STATEMENT_PATTERNS.items():
        kind = when(
            statement.rlike(rf"{_STATEMENT_START}{header}\s*+{body}\s*;\s*\z"), name
        ).otherwise(kind)

    def extract_header_group(group: int) -> Column:
        patterns = (
            _STATEMENT_PATTERNS.items()
            if group < 3
            else [("row", _STATEMENT_PATTERNS["row"])]
        )
        captures = {
            name: regexp_extract(statement, _STATEMENT_START + x[0], group)
            for name, x in patterns
        }
        return coalesce(
            *(when(col("kind") == name, text) for name, text in captures.items())
        )

    def extract_body(name: str) -> Column:
        return when(
            col("kind") == name,
            split(statement, _STATEMENT_START + _STATEMENT_PATTERNS[name][0], 2)[1],
        )

    rows = regexp_extract_all(extract_body("row"), lit(_ROW), 0)
    literals = regexp_extract_all("row", lit(_VALUE), 0)
    return (
        statements.withColumn("kind", kind)
        .filter(
            (col("kind") != "harmless")
            & ~(col("is_skipped") & (col("kind") == "other"))
        )
        .select(
            "file",
            col("last_line_no").alias("line_no"),
            "kind",
            *_extract_identifiers(extract_header_group),
            rtrim(extract_body("create"), lit(f";{ASCII_WHITESPACE}")).alias(
                "definition"
            ),
            posexplode_outer(rows).alias("row_no", "row"),
        )
        .withColumn("texts", transform(literals, literal_text))
        .drop("row")
    )


def _extract_identifiers(extract_group: Callable[[int], Column]) -> list[Column]:
    """Extract ``schema``, ``table`` and ``columns`` from a statement header's capture groups."""
    columns = transform(regexp_extract_all(extract_group(3), lit(IDENTIFIER), 0), _name)
    schema = _name(extract_group(1))
    table = _name(extract_group(2))
    return [schema.alias("schema"), table.alias("table"), columns.alias("columns")]


def _name(written: Column) -> Column:
    """Normalize an identifier as the database does: unquote it if quoted, else lowercase it."""
    unquoted = replace(
        substr(written, lit(2), length(written) - 2), lit('""'), lit('"')
    )
    return when(written.startswith('"'), unquoted).otherwise(lower(written))


def _find_dump_errors(items: DataFrame) -> DataFrame:
    kind = col("kind")
    position = struct("file", "line_no")
    rows = items.filter(kind == "row")
    is_ddl_after_data = (
        col("is_own")
        & (kind != "row")
        & (position > rows.agg(F.min(position)).scalar())
    )
    file_has_rows = col("file").isin(rows.select("file").distinct())
    errors = items.filter(is_ddl_after_data).union(
        items.filter(kind.isin("other", "cut_off") & file_has_rows)
    )
    problem = when(kind == "cut_off", kind).otherwise("unsupported")
    return errors.select(*_POSITION_COLUMNS, problem.alias("problem"))


def _typed(
    items: DataFrame, schema: StructType, allow_missing_columns: bool
) -> DataFrame:
    """Cast each ``row`` to the table schema and set ``problem`` if it fails validation."""
    table_columns = lit(schema.names).cast("array<string>")
    value_count = array_size("texts")
    row_columns = when(array_size("columns") > 0, col("columns")).otherwise(
        table_columns
    )
    indexes = (array_position("given", name).cast("int") - 1 for name in schema.names)
    raw_fields = [(col("in_order")[index], field) for index, field in enumerate(schema)]
    checks = [
        array_size("given") == value_count,
        array_size(array_intersect("given", table_columns)) == value_count,
    ]
    checks += [] if allow_missing_columns else [value_count == len(schema)]
    checks += [
        col("row")[f.name].isNotNull() | (x.isNull() & lit(f.nullable))
        for x, f in raw_fields
    ]
    return (
        items.withColumn("given", row_columns)
        .withColumn("in_order", array(*(get("texts", index) for index in indexes)))
        .withColumn(
            "row",
            struct(*(from_text(x, f.dataType).alias(f.name) for x, f in raw_fields)),
        )
        .select(
            *_POSITION_COLUMNS,
            "row",
            when(~reduce(and_, checks), "bad_value").alias("problem"),
        )
    )


def flag_duplicate_keys(
    rows: DataFrame, key_columns: list[str], existing_rows: DataFrame | None
) -> DataFrame:
    """Set ``problem`` for each ``row`` whose key is in ``existing_rows`` or an earlier valid row."""
    position = struct(lit(True).alias("is_new"), *_POSITION_COLUMNS)
    rows = rows.withColumn(
        "key", struct(*(col("row")[name].alias(name) for name in key_columns))
    )
    key_positions = rows.filter(isnull("problem")).select(
        "key", position.alias("place")
    )
    if existing_rows is not None:
        min_position = struct(lit(False), lit(""), lit(0), lit(0))
        existing_keys = existing_rows.select(
            row_struct(key_columns),
            min_position.cast(key_positions.schema["place"].dataType),
        )
        key_positions = key_positions.union(existing_keys)
    first_positions = aggregate_by_keys(
        key_positions, ["key"], F.min("place").alias("first")
    )
    problem = coalesce("problem", when(position != col("first"), "repeated_key"))
    joined = skew_aware_join(rows, first_positions, ["key"], "left")
    return joined.select(*_POSITION_COLUMNS, "row", problem.alias("problem"))
