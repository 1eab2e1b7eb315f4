"""Round-trip tests for CSV files and SQL scripts."""

import os
from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from coldshelf.errors import DumpError
from coldshelf.jobs.exchange import restore_table_from_dump
from coldshelf.operators import scripts
from coldshelf.operators.dump_loading import load_table, parse_table_definition
from coldshelf.session import session_settings
from coldshelf.sources import exports
from coldshelf.sources.files import find_files, list_files, read_lines
from tests import shop
from tests.support import assert_same_rows, rows_of

ALL_TYPES_SCHEMA = """
    n bigint, `Odd name` string, x double, d decimal(12,2), day date, at timestamp_ntz,
    ok boolean, raw binary, tags array<string>, pair struct<a: int, b: timestamp_ntz>"""
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 120)
TYPED_ROWS = [
    (
        -1,
        "it's\n\\",
        1e-9,
        Decimal("0.10"),
        date.max,
        SAMPLE_TIMESTAMP,
        True,
        b"\0",
        [None, ""],
        (1, SAMPLE_TIMESTAMP),
    ),
    (0, "", float("inf"), None, None, None, False, b"", [], (None, None)),
    (None,) * 10,
]

# Synthetic dump with some intentionally invalid rows.
DUMP = """\
SET client_encoding = 'UTF8';
DROP TABLE IF EXISTS public.pets;
-- the pets
CREATE TABLE public.Pets (
    id integer,
    "Name" character varying(20),
    weight numeric(5,2),
    CONSTRAINT pets_key PRIMARY KEY (id)
);
insert into pets ("Name", id) values ('Rex, (the) ''1st''', 1), (NULL, 2), ('again', 2);
INSERT INTO pets VALUES ('three', 'bad number', NULL);
INSERT INTO pets (id, colour) VALUES (3, 'unknown column');
COPY public.pets (id, "Name", weight) FROM stdin;
4\ttab\\there;\t1.50
COPY teams FROM stdin;
5\t\\\\N\\\\n\t\\N
\\.
DROP DATABASE shop;
INSERT INTO attic.pets VALUES (6, 'of another schema', NULL);
DROP TABLE attic.pets;
INSERT INTO teams VALUES (7, 'new'), (1, 'known');
-- the end
"""


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "export")


def test_csv_round_trip_preserves_edge_case_strings(spark, folder):
    fragments = ["", '"', ",", "\\", "\n", "\r", " ", "#", "\0", "\ufeff", "é", "\\N"]
    texts = [None, "x" * 100_000, *map("".join, product(fragments, repeat=3))]
    df = spark.createDataFrame([(text, text) for text in texts], "a string, b string")
    assert exports.write_csv(df, folder)
    assert_same_rows(rows_of(exports.read_csv(spark, folder, df.schema)), rows_of(df))


@pytest.mark.parametrize(
    ("rows", "schema"),
    [(TYPED_ROWS, ALL_TYPES_SCHEMA), ([("a",), (None,), ("",), (" ",)], "a string")],
)
def test_csv_round_trip_preserves_all_types_and_rows(spark, folder, rows, schema):
    rows = spark.createDataFrame(rows, schema)
    exports.write_csv(rows, folder)
    assert_same_rows(
        rows_of(exports.read_csv(spark, folder, rows.schema)), rows_of(rows)
    )


def test_csv_uses_minimal_quoting(spark, folder):
    df = spark.sql("""SELECT 1 AS a, NULL AS b, '' AS c, 'say "x"' AS d, 'NULL' AS e""")
    exports.write_csv(df, folder)
    [file] = Path(folder).glob("*.csv")
    assert file.read_text() == 'a,b,c,d,e\n1,,"","say ""x""",NULL\n'
    mismatched_schema = StructType.fromDDL("a int, b int, c string, d int, e string")
    with pytest.raises(PySparkException, match="d:int"):
        exports.read_csv(spark, folder, mismatched_schema).collect()


def test_empty_result_is_logged_and_not_written(spark, folder, caplog):
    assert not exports.write_csv(spark.range(0), folder)
    assert not exports.write_insert_script(spark.range(0), "t", folder)
    assert "empty" in caplog.text and not Path(folder).exists()


def test_insert_script_round_trip_preserves_all_types(spark, empty, folder):
    df = spark.createDataFrame(TYPED_ROWS, ALL_TYPES_SCHEMA)
    exports.write_insert_script(df, 'odd "table"', folder)
    statements_df = scripts.read_statements(spark, folder)
    report_df = scripts.load_inserts(statements_df, empty, 'odd "table"', df.schema)
    assert rows_of(report_df, "problem") == [(None,)] * len(TYPED_ROWS)
    assert_same_rows(rows_of(empty.read('odd "table"')), rows_of(df))


def test_read_lines_preserves_line_numbers_across_splits(spark, tmp_path):
    lines = [f"line {line_no}\r" * (line_no % 3) for line_no in range(1, 500)]
    (tmp_path / "a b").mkdir()
    (tmp_path / "a b" / "c+%.sql").write_bytes("\n".join(lines).encode())
    (tmp_path / "one.sql").write_text("only\n")
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "300"}):
        actual = rows_of(read_lines(spark, str(tmp_path)))
    assert actual == [
        *(("a b/c+%.sql", *x) for x in enumerate(lines, 1)),
        ("one.sql", 1, "only"),
    ]


def test_file_listing_includes_empty_files(spark, tmp_path):
    (tmp_path / "5% é").mkdir()
    (tmp_path / "5% é" / "empty.dump").touch()
    (tmp_path / "a+b.dump").write_text("abc")
    modified_at = datetime(1970, 1, 1, 0, 1)
    expected = [("5% é/empty.dump", 0, modified_at), ("a+b.dump", 3, modified_at)]
    for key, _, _ in expected:
        os.utime(tmp_path / key, (60, 60))
    assert rows_of(list_files(spark, str(tmp_path))) == expected
    assert rows_of(find_files(spark, str(tmp_path), "empty.dump")) == expected[:1]


def test_statements_span_blocks(spark, monkeypatch):
    monkeypatch.setattr(scripts, "LINES_PER_BLOCK", 2)
    lines = [
        "a",
        "",
        "b",
        "c",
        "d; \r",
        "\\Connect x;",
        ";",
        "e; -- no end",
        "f;",
        "tail",
    ]
    reversed_rows = [("s", *line) for line in enumerate(lines, 1)][::-1]
    lines_df = spark.createDataFrame(
        reversed_rows, "file string, line_no long, line string"
    )
    assert rows_of(scripts.split_runnable_statements(lines_df).drop("file")) == [
        (0, 1, 5, "a\n\nb\nc\nd; \r"),
        (2, 7, 7, ";"),
        (3, 8, 9, "e; -- no end\nf;"),
    ]


def test_load_table_uses_table_definition_from_dump(spark, live, tmp_path):
    (tmp_path / "dump.sql").write_text(DUMP)
    lines_df = read_lines(spark, str(tmp_path / "dump.sql"))
    problems_df = load_table(lines_df, live, "pets", skip_bad_rows=True)
    bad_values = [(line_no, "bad_value") for line_no in (11, 12, 15)]
    assert rows_of(problems_df, "line_no", "problem") == [
        (10, "repeated_key"),
        *bad_values,
    ]
    assert rows_of(live.read("pets"), "id", "Name", "weight") == [
        (1, "Rex, (the) '1st'", None),
        (2, None, None),
        (4, "tab\there;", Decimal("1.50")),
        (5, "\\N\\n", None),
    ]
    assert live.key("pets") == ["id"]
    with pytest.raises(DumpError) as exc_info:
        load_table(lines_df, live, "teams")
    assert rows_of(exc_info.value.problems, "line_no", "problem") == [
        (21, "repeated_key")
    ]
    shop.assert_untouched(live)


def test_invalid_dump_is_rejected_before_writing(spark, live):
    expected_problems = {
        "ROLLBACK;": "unsupported",
        "UPDATE t_teams SET name = '';": "unsupported",
        "DELETE FROM t_teams WHERE team_id = 9;": "unsupported",
        "TRUNCATE t_teams;": "unsupported",
        "INSERT INTO t_teams (team_id) VALUES (8);": "bad_value",
        "INSERT INTO t_teams VALUES (8, 'unfinished'": "cut_off",
        "COPY t_teams FROM stdin;": "cut_off",
    }
    rows = [
        (sql, 1, f"INSERT INTO t_teams VALUES ({n}, '');")
        for n, sql in enumerate(expected_problems, 10)
    ]
    rows += [(sql, 2, sql) for sql in expected_problems]
    lines_df = spark.createDataFrame(rows, "file string, line_no long, line string")
    with pytest.raises(DumpError) as exc_info:
        load_table(lines_df, live, "teams", dumped_as="t_teams", skip_bad_rows=True)
    assert (
        dict(rows_of(exc_info.value.problems, "file", "problem")) == expected_problems
    )
    shop.assert_untouched(live)


def test_every_dumped_table_is_loaded_or_rejected(spark, tmp_path):
    # Synthetic dumps, some of them intentionally malformed.
    trailing_sql = {
        "keyed": "INSERT INTO keyed VALUES ('01'), (2), (NULL);",
        "emptied": "TRUNCATE emptied;",
        "updated": "UPDATE updated SET id = 2;",
        "quoted": "-- it's two rows\nINSERT INTO quoted VALUES ('a;\n-- b;\n'), (2);",
        "open": "INSERT INTO open VALUES ('2);\nCOPY open FROM stdin;\n\\.",
        "cut": "COPY cut FROM stdin;\n2",
    }
    dumps = {
        table: f"CREATE TABLE {table} (id int PRIMARY KEY);\nINSERT INTO {table} VALUES (1);\n{sql}"
        for table, sql in trailing_sql.items()
    }
    dumps["rowless"] = (
        "CREATE TABLE bare (a text);\nCREATE TABLE gone (a text);\nDROP TABLE gone;"
    )
    dumps["unkeyed"] = (
        "CREATE TABLE n (a text);\nTRUNCATE n;\nINSERT INTO n VALUES ('x'), ('x');"
    )
    dumps |= {"pets": DUMP, "missing": "COPY missing FROM stdin;\n\\."}
    rows = [
        (file, *x)
        for file, text in dumps.items()
        for x in enumerate(text.splitlines(), 1)
    ]
    lines_df = spark.createDataFrame(rows, "file string, line_no long, line string")
    lines_df.write.parquet(str(tmp_path / "dump_lines.parquet"))
    assert rows_of(restore_table_from_dump(spark, str(tmp_path))) == [
        ("attic", "pets", 1, 0, "undefined,unsupported"),
        ("public", "bare", 0, 0, None),
        ("public", "cut", 2, 0, "cut_off"),
        ("public", "emptied", 1, 0, "unsupported"),
        ("public", "gone", 0, 0, "unsupported"),
        ("public", "keyed", 4, 2, None),
        ("public", "missing", 0, 0, "undefined"),
        ("public", "n", 2, 2, None),
        ("public", "open", 1, 0, "cut_off"),
        ("public", "pets", 8, 4, None),
        ("public", "quoted", 3, 2, None),
        ("public", "teams", 2, 0, "undefined"),
        ("public", "updated", 1, 0, "unsupported"),
    ]


def test_dump_column_types_map_to_spark_types(spark):
    ddl = """(a int8, b interval, c int[], d timestamp(3) without time zone, e numeric,
                   f timestamp with time zone, "check" bool, CHECK (a > 0))"""
    expected_types = [
        "bigint",
        "string",
        "string",
        "timestamp_ntz",
        "string",
        "timestamp",
        "boolean",
    ]
    assert [
        field.dataType.simpleString() for field in parse_table_definition(ddl).schema
    ] == expected_types
