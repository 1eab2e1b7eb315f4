"""Test that parsing is independent of document size and depth. Malformed inputs are synthetic."""

import json
import math
from unittest import mock

import pytest
import yaml
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, inline, length, lit

from coldshelf.functions.documents import flatten_document, parse_json, parse_yaml
from coldshelf.operators import settings_files
from coldshelf.operators.book_audit import validate_manifests
from coldshelf.operators.settings_files import flatten_json, load_settings
from tests.odd_application import MANIFESTS, OPTIONS, YAML_SETTINGS
from tests.support import get_physical_plan, rows_of

BOOK_FILES_SCHEMA = "book string, path string, content string"
NAME_STRATEGY = st.text('ab. "\\[]{}:,#é', max_size=4)
VALUE_STRATEGY = st.recursive(
    st.none() | st.booleans() | st.integers(-99, 99) | NAME_STRATEGY,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(NAME_STRATEGY, inner, max_size=3),
)
EDGE_CASE_JSON = [
    *OPTIONS,
    '{"a": 1}, {"b": 2}',
    '{"a": 1}, "x"] ',
    '{"a": 01}',
    '{"a": 1,}',
    "{'a': 1}",
    '{"a": "tab\there"}',
    r'{"\ud800": "\udc00 \ud83d\ude00 \\ud800 \\\ud800", "A.b": 1, "a": {"B": 2}}',
    '{"tiny": 1e-400, "huge": -1e999, "long": 12345678901234567890123, "tenth": 0.1}',
    '{"{": "}", "text": "true", "flag": true, "none": [], "": {"": {}}}',
]


@settings(database=None, derandomize=True, deadline=None, max_examples=40)
@given(VALUE_STRATEGY)
def test_values_round_trip_through_yaml_and_deeply_nested_json(value):
    assert parse_yaml(yaml.safe_dump(value)) == value
    nested = parse_json("[" * 12_000 + json.dumps(value) + "]" * 12_000)
    for _ in range(12_000):
        [nested] = nested
    assert nested == value


@pytest.mark.parametrize(
    "middle", ["1 2", "[}", "[", "]", '"', "NaN", "{[1]: 2}", "[1][2]"]
)
def test_rejects_malformed_deeply_nested_json(middle):
    with pytest.raises(ValueError):
        parse_json("[" * 20_000 + middle + "]" * 20_000)


def test_comment_padding_does_not_change_results(spark):
    manifests = [*MANIFESTS, MANIFESTS[0].replace("apiVersion: ", "apiVersion:\t")]
    documents = {
        "appendix.yaml": manifests,
        "localConfig.yaml": [*YAML_SETTINGS, "a:\t1"],
    }

    def parse_with_padding(padding):
        rows = [
            (str(i), path, text + padding)
            for path in documents
            for i, text in enumerate(documents[path])
        ]
        files_df = spark.createDataFrame(rows, BOOK_FILES_SCHEMA)
        loaded = load_settings(files_df)
        return list(
            map(
                rows_of,
                (validate_manifests(files_df), loaded.settings, loaded.rejected),
            )
        )

    assert parse_with_padding("") == parse_with_padding("\n# " + "x" * 50_000)


def test_load_settings_handles_deep_nesting_and_long_numbers(spark):
    rows = [
        (
            "block",
            "localConfig.yaml",
            "".join(f"\n{' ' * n}k:" for n in range(2000)) + " 1",
        ),
        ("flow", "localConfig.yaml", "{k: " * 2000 + "9" * 4400 + "}" * 2000),
        ("json", "localConfig.json", '{"k": ' * 20_000 + "9" * 4400 + "}" * 20_000),
    ]
    loaded = load_settings(spark.createDataFrame(rows, BOOK_FILES_SCHEMA))
    actual = rows_of(loaded.settings, "book", length("key"), "number_value")
    assert actual == [
        ("block", 3999, 1),
        ("flow", 3999, math.inf),
        ("json", 39_999, math.inf),
    ]


@pytest.mark.parametrize("lower_keys", [False, True])
def test_flatten_json_runs_in_jvm_and_matches_python(spark, lower_keys):
    input_df = spark.createDataFrame(
        enumerate(EDGE_CASE_JSON), "text int, leaves string"
    )
    materialize = settings_files.materialize_measured
    with mock.patch.object(
        settings_files, "materialize_measured", wraps=materialize
    ) as materialize_spy:
        actual_df = flatten_json(
            input_df, ["text"], col("leaves"), lower_keys=lower_keys
        )
    plans = get_physical_plan(materialize_spy.call_args.args[0]) + get_physical_plan(
        actual_df
    )
    assert "EvalPython" not in plans and "Exchange" not in plans
    leaves = flatten_document(col("leaves"), lit("json"), lower_keys=lower_keys)
    expected_df = input_df.withColumn("leaves", leaves).select("text", inline("leaves"))
    assert rows_of(actual_df) == rows_of(expected_df)


def test_flatten_json_handles_documents_exceeding_spark_parser_limits(spark):
    depths = [500, 990, 999, 1000, 20_000]
    documents = ['{"k": 0, "k": ' * depth + "1" + "}" * depth for depth in depths]
    documents += ['{"k": 0.' + "0" * 4400 + "}", '{"' + "k" * 60_000 + '": 2}']
    input_df = spark.createDataFrame(enumerate(documents), "n int, text string")
    actual = rows_of(
        flatten_json(input_df, ["n"], col("text")), "n", length("key"), "number_value"
    )
    expected = [*((2 * depth - 1, 1) for depth in depths), (1, 0), (60_000, 2)]
    assert [row[1:] for row in actual] == expected
