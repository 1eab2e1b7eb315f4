"""Handle quotes, comments and parentheses in standard SQL, and convert to and from Spark SQL."""

from __future__ import annotations

import re
from collections.abc import Callable

from coldshelf.functions.columns import quote_name, quote_text

# These patterns are used in both Python and Spark. Possessive quantifiers keep Java's regex engine
# from recursing, so input of any length can be matched.
TEXT_LITERAL = r"'[^']*+(?:''[^']*+)*+'"
QUOTED_IDENTIFIER = r'"[^"]*+(?:""[^"]*+)*+"'
IDENTIFIER = rf"(?:\w+|{QUOTED_IDENTIFIER})"
COMMENT = r"--[^\n]*|/\*.*?\*/"

# Maps Spark cast types to their PostgreSQL names. The first is used when converting from Spark.
CAST_TYPES = {
    "string": ("text", "character varying", "varchar"),
    "smallint": ("smallint", "int2"),
    "int": ("int", "int4"),
    "bigint": ("bigint", "int8"),
    "float": ("real", "float4"),
    "double": ("double precision", "float8"),
    "decimal(38,18)": ("numeric", "decimal"),
    "boolean": ("boolean", "bool"),
    "binary": ("bytea",),
    "timestamp_ltz": ("timestamptz", "timestamp with time zone"),
    "timestamp_ntz": ("timestamp without time zone", "timestamp"),
}


def strip_comments(sql: str) -> str:
    pattern = rf"({TEXT_LITERAL}|{QUOTED_IDENTIFIER})|{COMMENT}"
    return re.sub(pattern, lambda match: match.group(1) or " ", sql, flags=re.S)


def text_literal(text: str) -> str:
    """Quote a string literal for standard SQL."""
    return "'" + text.replace("'", "''") + "'"


def quote_standard_identifier(name: str) -> str:
    """Quote an identifier for standard SQL."""
    return '"' + name.replace('"', '""') + '"'


def unquote(quoted: str) -> str:
    """Reverse the quoting applied by `text_literal` or `quote_standard_identifier`."""
    return quoted[1:-1].replace(quoted[0] * 2, quoted[0])


def to_spark_sql(sql: str) -> str:
    """Convert quoted identifiers, string literals and casts from standard SQL to Spark SQL."""

    def requote(match: re.Match) -> str:
        quote = quote_name if match.group().startswith('"') else quote_text
        return quote(unquote(match.group()))

    return re.sub(
        f"{TEXT_LITERAL}|{QUOTED_IDENTIFIER}", requote, to_spark_cast_types(sql)
    )


def to_spark_cast_types(sql: str) -> str:
    """Map the types in ``x::type`` and ``CAST(x AS type)`` to Spark types using `CAST_TYPES`."""
    return _rename_cast_types(
        sql,
        {
            name: spark_type
            for spark_type, names in CAST_TYPES.items()
            for name in names
        },
    )


def replace_in_code(
    pattern: str, replacement: Callable[[re.Match], str], sql: str
) -> str:
    """Replace case-insensitive matches, except those starting inside quotes or a comment."""

    def replace(match: re.Match) -> str:
        return match["other"] or replacement(match)

    skip_pattern = f"{TEXT_LITERAL}|{QUOTED_IDENTIFIER}|`[^`]*`|{COMMENT}"
    return re.sub(
        f"{pattern}|(?P<other>{skip_pattern})", replace, sql, flags=re.I | re.S
    )


def to_standard_sql(sql: str) -> str:
    """Convert Spark SQL quoting and casts to standard SQL, reversing `to_spark_sql`."""

    def requote(match: re.Match) -> str:
        if match.group().startswith("`"):
            return quote_standard_identifier(unquote(match.group()))
        return text_literal(re.sub(r"""\\([\\'"{])""", r"\1", match.group()[1:-1]))

    requoted = re.sub(
        r"""`(?:[^`]|``)*`|(['"])(?:\\.|(?!\1).)*\1""", requote, sql, flags=re.S
    )
    return _rename_cast_types(
        requoted, {spark_type: names[0] for spark_type, names in CAST_TYPES.items()}
    )


def split_top_level(sql: str, separator: str) -> list[str]:
    """Split on a regex, ignoring matches inside quotes or nested parentheses."""
    sql = strip_outer_parentheses(sql)
    spans = [match.span() for match in re.finditer(separator, _mask_nested(sql), re.I)]
    starts = [0, *(end for _, end in spans)]
    ends = [*(start for start, _ in spans), None]
    return [sql[start:end].strip() for start, end in zip(starts, ends, strict=True)]


def strip_outer_parentheses(sql: str) -> str:
    """Remove parentheses that enclose the entire expression."""
    sql = sql.strip()
    while re.fullmatch(r"<_*>", _mask_nested(sql)):
        sql = sql[1:-1].strip()
    return sql


def mask_quoted(sql: str) -> str:
    """Mask string literals and quoted identifiers, preserving character offsets."""
    return re.sub(f"{TEXT_LITERAL}|{QUOTED_IDENTIFIER}", _make_masker("''"), sql)


def _rename_cast_types(sql: str, type_mapping: dict[str, str]) -> str:
    type_pattern = "|".join(
        re.escape(name) for name in sorted(type_mapping, key=len, reverse=True)
    )
    cast_pattern = (
        rf"(::\s*|\bAS\s+(?=(?:{type_pattern})\s*\)))((?>{type_pattern}))(?![\w(])"
    )
    return replace_in_code(
        cast_pattern, lambda match: match[1] + type_mapping[match[2].lower()], sql
    )


def _mask_nested(sql: str) -> str:
    sql, num_replaced = mask_quoted(sql), 1
    while num_replaced:
        sql, num_replaced = re.subn(r"\([^()]*\)", _make_masker("<>"), sql)
    return sql


def _make_masker(delimiters: str) -> Callable[[re.Match], str]:
    return lambda match: delimiters[0] + "_" * (len(match.group()) - 2) + delimiters[1]
