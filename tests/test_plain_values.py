"""Property-based tests for code that needs no Spark job: quoting, options and manifests."""

from dataclasses import replace
from datetime import datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coldshelf import Selection
from coldshelf.errors import OptionError
from coldshelf.functions import sql_text
from coldshelf.functions.documents import format_yaml
from coldshelf.plans.book import Ownership
from coldshelf.plans.stored_book import book_from_files
from tests import shop

deterministic_settings = settings(database=None, derandomize=True, deadline=None)
edge_case_text = st.text("ab'\"`\\,()-;${} \n", min_size=1)


@deterministic_settings
@given(edge_case_text, edge_case_text)
def test_quoting_round_trips_through_spark_sql(name, text):
    sql = f"{sql_text.quote_standard_identifier(name)} = {sql_text.text_literal(text)}"
    assert sql_text.to_standard_sql(sql_text.to_spark_sql(sql)) == sql
    assert sql_text.strip_comments(f"{sql}-- it's").strip() == sql


@deterministic_settings
@given(st.lists(edge_case_text, min_size=2))
def test_split_top_level_ignores_delimiters_in_quotes_and_parentheses(texts):
    parts = [f"f({sql_text.text_literal(text)}, (1, 2))" for text in texts]
    assert sql_text.split_top_level(f"(({', '.join(parts)}))", ",") == parts


@deterministic_settings
@given(
    st.none() | st.datetimes(),
    st.none() | st.lists(edge_case_text),
    st.dictionaries(edge_case_text, edge_case_text),
)
def test_selection_round_trips_through_options(start, ids, custom):
    selection = Selection.of(start, None, ids, custom)
    assert Selection.of(**selection.as_options()) == selection


@deterministic_settings
@given(edge_case_text | st.sampled_from(["on", "001", "1e3", "null", "2024-01-01"]))
def test_book_round_trips_through_manifest(name):
    rule = Ownership(name, (name,), where=name)
    book = shop.book(
        index=name, steps=(replace(shop.STEPS[1], name=name, deletes=rule),)
    )
    assert book_from_files({"appendix.yaml": format_yaml(book.to_manifest())}) == book


def test_timestamps_are_normalized_to_utc():
    assert Selection.of("2024-01-01T01:30:00+02:00").start == datetime(
        2023, 12, 31, 23, 30
    )
    with pytest.raises(OptionError):
        Selection.of("yesterday")
