"""Edge-case tests for column functions. All passwords are dummy test values."""

import base64
from decimal import ROUND_HALF_EVEN, Decimal, localcontext
from random import Random

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from coldshelf.functions import paths, sizes, values
from coldshelf.functions.documents import flatten_document


@pytest.fixture
def apply(spark):
    def apply_to_column(func, inputs, data_type="string"):
        df = spark.createDataFrame([(value,) for value in inputs], f"x {data_type}")
        return [row[0] for row in df.select(func(F.col("x"))).collect()]

    return apply_to_column


@pytest.fixture
def check(apply):
    def check_cases(func, cases, data_type="string"):
        assert dict(zip(cases, apply(func, cases, data_type), strict=True)) == cases

    return check_cases


def test_pretty_size_matches_exact_decimal_arithmetic(check):
    def format_exact_size(size):
        unit = min(max(size.bit_length() - 1, 0) // 10, 5)
        with localcontext(prec=80):
            scaled = (Decimal(size) / 1024**unit).quantize(
                Decimal("0.01"), ROUND_HALF_EVEN
            )
        return f"{scaled.normalize():f} {sizes.REPORT_UNITS[unit]}"

    rng = Random(3)
    boundaries = [
        n * 1024**unit // 8 for n in (8, 9, 11, 80, 8191) for unit in range(6)
    ]
    edge_cases = [size + offset for size in boundaries for offset in (-1, 0, 1)]
    cases = [
        2**63 - 1,
        *edge_cases,
        *(rng.getrandbits(rng.randrange(1, 63)) for _ in range(2000)),
    ]
    check(sizes.pretty_size, {size: format_exact_size(size) for size in cases}, "long")
    check(
        sizes.pretty_size,
        {0: "0 B", 1152: "1.12 KB", -1408: "-1.38 KB", None: None},
        "long",
    )


def test_listing_size_and_gigabytes(check):
    cases = {0: "0 bytes", 10239: "10239 bytes", 10752: "11 kB", 10485248: "10 MB"}
    check(
        sizes.listing_size,
        {**cases, 10485247: "10239 kB", 2**63 - 1: "8192 PB"},
        "long",
    )
    check(sizes.gigabytes, {2**27: 0.12, 2**27 + 1: 0.13, 3 * 2**27: 0.38}, "long")


def test_row_bytes_sums_nested_value_sizes(spark):
    df = spark.sql(
        "SELECT 'é', NULL, array(struct(1, true), NULL), map('ab', 1L), X'00', 1.5"
    )
    assert df.select(sizes.row_bytes(df.schema)).first()[0] == 2 + 0 + 5 + 10 + 1 + 8


def test_parses_strings_as_typed_values(check):
    check(
        values.as_bool,
        {" YeS\n": True, "0": False, "": False, None: False, "yeſ": None},
    )
    check(
        values.as_int,
        {"-09": -9, str(-(2**63)): -(2**63), str(2**63): None, "1.0": None},
    )
    check(
        values.as_float,
        {".5": 0.5, "5.E-1": 0.5, "1e999": None, "NaN": None, "5f": None},
    )
    check(values.as_list, {'["a", 1, null]': ["a", "1", None], '"a"': None, "[": None})
    check(values.as_map, {'{"a": [1]}': {"a": "[1]"}, "[]": None, "": None})


def test_base64_encodes_without_line_breaks_and_decodes_strictly(check):
    long_text = "é" * 100
    check(
        values.to_base64,
        {long_text: base64.b64encode(long_text.encode()).decode(), "": "", None: None},
    )
    check(
        values.from_base64,
        {"QR==": b"A", "": b"", "QQ": None, "Q Q=": None, "QQ==QQ==": None},
    )


def test_masking_hides_only_the_password_and_is_idempotent(check):
    cases = {
        "db://u:p@ss@Host:5432/a:b@c": "db://u:******@Host:5432/a:b@c",
        "db://u:@h": "db://u:******@h",
        "http://h:80?a@b": "http://h:80?a@b",
        " db://u:p@h": " db://u:p@h",
    }
    check(
        lambda value: values.mask_value(lit("Url"), value),
        cases | {x: x for x in cases.values()},
    )
    check(
        lambda key: values.mask_value(key, lit(None)),
        {"Db.PgPassWd": "******", "Pass": None},
    )


def test_enclosing_folders_and_parent_folder(check):
    check(
        paths.enclosing_folders, {"a": [], "/a": ["/"], "é//b/": ["é/", "é//", "é//b/"]}
    )
    check(paths.parent_folder, {"a": "", "é/b/c": "é/b/", "a/": "a/"})


def test_yaml_preserves_keys_and_dates_as_strings(apply):
    text = "on: yes\n1: 0x10\nday: 2024-01-31\nq: '1'\nm: {a: ~, b: [x]}"
    [leaves] = apply(lambda col: flatten_document(col, lit("yaml")), [text])
    assert sorted(map(tuple, leaves)) == [
        ("1", "number", None, 16.0),
        ("day", "text", "2024-01-31", None),
        ("m.a", "null", None, None),
        ("m.b", "list", None, 1.0),
        ("on", "boolean", "true", None),
        ("q", "text", "1", None),
    ]


@pytest.mark.parametrize("syntax", ["toml", "ini"])
def test_sections_become_dotted_keys(apply, syntax):
    texts = ["[Db]\nSince = 2024-01-31", "[Db"]
    [leaf], malformed = apply(lambda col: flatten_document(col, lit(syntax)), texts)
    assert (tuple(leaf), malformed) == (("Db.Since", "text", "2024-01-31", None), None)


def test_malformed_documents_do_not_fail_the_job(apply):
    # Synthetic, intentionally malformed documents.
    texts = [
        "a: \x00",
        "a: !!int x",
        "a: !!bool x",
        "? [a]\n: 1",
        "a: 1\n---\nb: 2",
        "a: *b",
    ]
    texts += ["a: !!python/name:os.system", "a: " + "[" * 100_000, "a: !!map x"]
    assert apply(lambda col: flatten_document(col, lit("yaml")), texts) == [None] * len(
        texts
    )
    nested_json = '{"A": ' * 3000 + '"\\ud800"' + "}" * 3000
    [[leaf]] = apply(
        lambda col: flatten_document(col, lit("json"), lower_keys=True), [nested_json]
    )
    assert (leaf.key, leaf.text_value) == (".".join("a" * 3000), "\ufffd")
