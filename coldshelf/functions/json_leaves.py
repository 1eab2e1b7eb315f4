"""Flatten JSON objects with unknown schemas using column expressions on Spark's variant type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_repeat,
    array_size,
    concat,
    flatten,
    get,
    is_variant_null,
    length,
    lit,
    lower,
    map_entries,
    regexp_count,
    regexp_replace,
    replace,
    schema_of_variant,
    sha2,
    size,
    sort_array,
    struct,
    substr,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

# `parse_strict_json` must be planned with this config so that duplicate keys keep their last value.
ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}

# Conservative limits for Spark's parser: nesting depth, digits per number and characters per key.
_MAX_DEPTH = _MOST_DIGITS = 990
_MAX_KEY_LENGTH = 24_000

_HIGH = r"\\u[dD][89abAB]\p{XDigit}{2}"
_LOW = r"\\u[dD][c-fC-F]\p{XDigit}{2}"
_LONE_SURROGATE = f"{_HIGH}(?!{_LOW})|(?<!{_HIGH}){_LOW}"
_ENTRIES_SCHEMA = "array<struct<key: string, name_lengths: array<int>, value: variant>>"


def parse_strict_json(text: Column) -> Column:
    """Parse JSON into a variant, returning null if it is malformed.

    Valid JSON flagged by `may_exceed_parser_limits` may also return null.

    Spark's parser ignores anything after the first value. To detect trailing content, the text is
    wrapped in an array with a sentinel that must parse as the second element. The sentinel is the
    text's own digest, so it cannot occur in the text.
    """
    sentinel = sha2(text, 256)
    normalized = replace(text, lit("\\\\"), lit(r"\u005c"))
    sanitized = regexp_replace(normalized, _LONE_SURROGATE, r"\\ufffd")
    wrapped = try_parse_json(
        concat(lit("["), sanitized, lit(',"'), sentinel, lit('"]'))
    )

    def unwrap(pair: Column) -> Column:
        has_sentinel = try_variant_get(pair, "$[1]", "string") == sentinel
        return when(has_sentinel, try_variant_get(pair, "$[0]", "variant"))

    return transform(array(wrapped), unwrap)[0]


def may_exceed_parser_limits(text: Column) -> Column:
    """Check whether the text, even if valid JSON, may exceed the limits of `parse_strict_json`."""
    return (
        (length(text) > _MAX_KEY_LENGTH)
        | (regexp_count(text, lit(r"[\[{]")) > _MAX_DEPTH)
        | text.rlike(f"(?<![-+.eE0-9])[-+.eE0-9]{{{_MOST_DIGITS}}}")
    )


def flatten_variant(document: Column, *, lower_keys: bool = False) -> Column:
    """Flatten a variant the way `coldshelf.functions.documents.flatten_document` flattens text.

    Nested maps are expanded within the row, one level at a time, until only leaves remain.
    """
    root = array(struct(lit(""), array(), document)).cast(_ENTRIES_SCHEMA)

    def make_state(leaves: Column, maps: Column) -> Column:
        return struct(leaves.alias("leaves"), maps.alias("maps"))

    def expand_level(acc: Column, _: Column) -> Column:
        def classify_entries(entries: Column) -> Column:
            leaves = F.filter(entries, lambda entry: _as_map(entry["value"]).isNull())
            maps = F.filter(entries, lambda entry: _as_map(entry["value"]).isNotNull())
            return make_state(concat(acc["leaves"], leaves), maps)

        entries = flatten(transform(acc["maps"], _child_entries))
        next_state = transform(array(entries), classify_entries)[0]
        return when(size(acc["maps"]) > 0, next_state).otherwise(acc)

    max_depth = regexp_count(to_json(document), lit(r"\{"))
    levels = array_repeat(lit(0), max_depth)
    leaves = aggregate(levels, make_state(F.slice(root, 1, 0), root), expand_level)[
        "leaves"
    ]
    if lower_keys:
        leaves = transform(
            leaves, lambda leaf: leaf.withField("key", lower(leaf["key"]))
        )
    ranked = sort_array(transform(leaves, _entry_to_leaf), asc=False)
    return when(
        _as_map(document).isNotNull(), transform(array(ranked), _first_per_key)[0]
    )


def _as_map(value: Column) -> Column:
    return try_variant_get(value, "$", "map<string, variant>")


def _child_entries(parent: Column) -> Column:
    def make_entry(pair: Column) -> Column:
        return struct(
            concat(parent["key"], lit("."), pair["key"]).alias("key"),
            array_append(parent["name_lengths"], length(pair["key"])).alias(
                "name_lengths"
            ),
            pair["value"].alias("value"),
        )

    return transform(map_entries(_as_map(parent["value"])), make_entry)


def _entry_to_leaf(entry: Column) -> Column:
    value = entry["value"]
    array_length = array_size(try_variant_get(value, "$", "array<variant>"))
    text, number = (
        try_variant_get(value, "$", data_type) for data_type in ("string", "double")
    )

    def make_leaf(
        kind: str, text: Column | None = None, number: Column | None = None
    ) -> Column:
        return struct(
            substr(entry["key"], lit(2)).alias("key"),
            entry["name_lengths"].alias("name_lengths"),
            lit(kind).alias("kind"),
            lit(text).cast("string").alias("text_value"),
            lit(number).cast("double").alias("number_value"),
        )

    return (
        when(array_length.isNotNull(), make_leaf("list", number=array_length))
        .when(is_variant_null(value), make_leaf("null"))
        .when(schema_of_variant(value) == "STRING", make_leaf("text", text))
        .when(schema_of_variant(value) == "BOOLEAN", make_leaf("boolean", text))
        .otherwise(make_leaf("number", number=number))
    )


def _first_per_key(ranked: Column) -> Column:
    deduplicated = F.filter(
        ranked, lambda x, i: ~x["key"].eqNullSafe(get(ranked, i - 1)["key"])
    )
    return transform(deduplicated, lambda leaf: leaf.dropFields("name_lengths"))
