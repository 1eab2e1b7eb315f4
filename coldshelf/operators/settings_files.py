"""Load settings files and JSON columns, and flatten them into dotted keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    btrim,
    col,
    count,
    desc,
    inline,
    instr,
    isnotnull,
    isnull,
    lit,
    posexplode,
    replace,
    split,
    struct,
    substr,
    substring_index,
    when,
)

from coldshelf.functions.columns import column
from coldshelf.functions.documents import flatten_document
from coldshelf.functions.json_leaves import (
    ALLOW_DUPLICATE_KEYS_CONF,
    flatten_variant,
    may_exceed_parser_limits,
    parse_strict_json,
)
from coldshelf.functions.values import trim_whitespace
from coldshelf.relational import get_first_per_key
from coldshelf.session import session_settings
from coldshelf.workspace import materialize, materialize_measured

# The names of a book's settings files.
SETTINGS_FILES = ("localConfig.json", "localConfig.yaml")
ENV_FILE = ".env"

# Prevents one thread from resetting the session config while another is still parsing with it.
_PARSER_CONFIG_LOCK = Lock()


@dataclass(frozen=True)
class SettingsLoadResult:
    """The parsed ``settings`` and the ``rejected`` files or lines."""

    settings: DataFrame
    rejected: DataFrame


def flatten_json(
    rows: DataFrame, keep: Sequence[str], text: Column, *, lower_keys: bool = False
) -> DataFrame:
    """Return one row per JSON leaf, with ``key``, ``kind``, ``text_value`` and ``number_value``.

    Null, malformed or non-object input produces no rows. An array is a leaf holding its length.
    Parsing runs in the JVM without a shuffle. Only documents that exceed Spark's parser limits
    (1,000 nesting levels or digits) fall back to Python, which applies the same rules.
    """
    fallback_text = when(
        isnull("document") & may_exceed_parser_limits(col("text")), col("text")
    )
    leaves = flatten_variant(col("document"), lower_keys=lower_keys)
    with _PARSER_CONFIG_LOCK, session_settings(
        rows.sparkSession, ALLOW_DUPLICATE_KEYS_CONF
    ):
        parsed_df = rows.filter(text.contains("{")).select(
            struct(*map(column, keep)).alias("kept"),
            text.alias("text"),
            parse_strict_json(text).alias("document"),
        )
        materialized_df, metrics = materialize_measured(
            parsed_df.select(
                "kept", leaves.alias("leaves"), fallback_text.alias("unread")
            ),
            unread=count("unread"),
        )
    leaves_df = materialized_df.select("kept", "leaves")
    if metrics["unread"]:
        leaves = flatten_document(col("unread"), lit("json"), lower_keys=lower_keys)
        leaves_df = leaves_df.union(
            materialized_df.filter(isnotnull("unread")).select("kept", leaves)
        )
    return leaves_df.select("kept.*", inline("leaves"))


def load_settings(
    files_df: DataFrame,
    paths: Sequence[str] = SETTINGS_FILES,
    *,
    lower_keys: bool = False,
) -> SettingsLoadResult:
    """Flatten the first of ``paths`` found in each book, inferring the format from its extension.

    A file that is malformed or not a mapping is rejected, with no fallback to the next path.
    """
    path = col("path")
    priority = array_position(lit(list(paths)), path)
    selected_df = get_first_per_key(
        files_df.filter(path.isin(*paths)), ["book"], priority
    )
    file_format = substring_index(path, ".", -1)
    leaves = flatten_document(col("content"), file_format, lower_keys=lower_keys)
    parsed_df = materialize(selected_df.select("book", "path", leaves.alias("leaves")))
    return SettingsLoadResult(
        settings=parsed_df.select("book", "path", inline("leaves")).select(
            "book", "key", "path", "kind", "text_value", "number_value"
        ),
        rejected=parsed_df.filter(col("leaves").isNull()).select("book", "path"),
    )


def load_env(
    files_df: DataFrame, prefix: str, separator: str = "__"
) -> SettingsLoadResult:
    """Parse each book's NAME=value lines and convert names starting with ``prefix`` to dotted keys.

    The last assignment to a key takes precedence. Empty lines and comments are skipped, and other
    lines without '=' are rejected. Only their line numbers are reported, as they may contain secrets.
    """

    def is_content(line: Column) -> Column:
        return (line != "") & ~line.startswith("#")

    def is_malformed(line: Column) -> Column:
        return is_content(line) & ~line.contains("=")

    line = col("line")
    lines_df = (
        files_df.filter(col("path") == ENV_FILE)
        .select("book", split("content", r"\r\n|\r|\n").alias("lines"))
        .withColumn("bad_lines", array_size(F.filter("lines", is_malformed)))
        .select("book", "bad_lines", posexplode("lines").alias("place", "line"))
        .withColumn("line_no", col("place") + 1)
    )
    name = trim_whitespace(substring_index(line, "=", 1))
    dotted_key = replace(substr(name, lit(len(prefix) + 1)), lit(separator), lit("."))
    assignments_df = lines_df.filter(
        is_content(line) & line.contains("=") & name.startswith(prefix)
    )
    settings_df = assignments_df.select(
        "book",
        btrim(dotted_key, lit(".")).alias("key"),
        trim_whitespace(substr(line, instr(line, "=") + 1)).alias("value"),
        "line_no",
        "bad_lines",
    )
    return SettingsLoadResult(
        settings=get_first_per_key(settings_df, ["book", "key"], desc("line_no")),
        rejected=lines_df.filter(is_malformed(line)).select("book", "line_no"),
    )
