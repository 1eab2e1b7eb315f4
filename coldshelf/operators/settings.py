"""Operations on the layered settings of many installations, stored in one table.

``entries_df`` has the columns ``site``, ``priority``, ``source``, a dotted ``key`` and ``value``.
A layer is identified by site and priority and has one value per key; duplicate rows are allowed.
No operation collects a site's settings into one partition, so the data may be skewed by site.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    explode,
    isnull,
    lit,
    regexp_extract_all,
    struct,
    substr,
    when,
)

from coldshelf.operators.dependencies import evaluate_in_order
from coldshelf.relational import flag_matching_keys, compare_by_key

LAYER_KEY_COLUMNS = ["site", "priority"]
SETTING_KEY_COLUMNS = ["site", "key"]

PLACEHOLDER = r"\{([A-Za-z0-9_]+)\}"


def deduplicate_entries(entries_df: DataFrame) -> DataFrame:
    """Return one row per layer and ``key``, with its ``value``."""
    return entries_df.select(*LAYER_KEY_COLUMNS, "key", "value").distinct()


def select_layer(entries_df: DataFrame, priority: int) -> DataFrame:
    """Return the layer at ``priority``: one row per ``site`` and ``key``, with its ``value``."""
    return (
        entries_df.filter(col("priority") == priority)
        .select(*SETTING_KEY_COLUMNS, "value")
        .distinct()
    )


def merge_layers(entries_df: DataFrame) -> DataFrame:
    """Return each site's effective settings.

    The lowest priority number takes precedence, even if its value is null.
    """
    effective_entry = F.min(struct("priority", "source", "value"))
    return entries_df.groupBy(*SETTING_KEY_COLUMNS).agg(
        *(
            effective_entry[name].alias(name)
            for name in ("value", "source", "priority")
        ),
        count_distinct("priority").alias("layer_count"),
    )


def diff_layers(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Return the differences between two layers, labeled 'only_left', 'only_right' or 'value'.

    A key with a null value counts as present.
    """
    presence_diff = when(isnull("new"), "only_left").when(isnull("old"), "only_right")
    return (
        compare_by_key(left_df, right_df, SETTING_KEY_COLUMNS)
        .filter(~col("is_same"))
        .select(
            *SETTING_KEY_COLUMNS,
            presence_diff.otherwise("value").alias("difference"),
            col("old.value").alias("left_value"),
            col("new.value").alias("right_value"),
        )
    )


def split_at_prefix(entries_df: DataFrame, prefix: str) -> DataFrame:
    """Flag the keys in a section: those equal to ``prefix`` or starting with it and a dot.

    ``sub_key`` is the key relative to the section, ``is_left`` is true for keys outside the
    section, and ``layer_has_prefix`` is true if any key in the same layer is inside it.
    """
    key = col("key")
    is_nested = key.startswith(f"{prefix}.")
    in_section = is_nested | (key == prefix)
    flagged_df = flag_matching_keys(
        deduplicate_entries(entries_df),
        entries_df.filter(in_section),
        LAYER_KEY_COLUMNS,
        "has_prefix",
    )
    return flagged_df.select(
        *LAYER_KEY_COLUMNS,
        "key",
        "value",
        when(is_nested, substr(key, lit(len(prefix) + 2))).alias("sub_key"),
        (~in_section).alias("is_left"),
        col("has_prefix").alias("layer_has_prefix"),
    )


def sections(entries_df: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Count each site's distinct keys per section, truncating keys to each depth in ``levels``."""
    section = call_function("substring_index", col("key"), lit("."), col("levels"))
    return (
        entries_df.select(*SETTING_KEY_COLUMNS)
        .distinct()
        .withColumn("levels", explode(lit(list(levels))))
        .groupBy("site", "levels", section.alias("section"))
        .agg(count("*").alias("key_count"))
    )


def interpolate(entries_df: DataFrame) -> DataFrame:
    """Resolve the {name} placeholders in each site's effective settings from its other settings.

    Returns the settings that have placeholders, with ``raw_value`` and ``resolved``. ``resolved`` is
    null if any direct or transitive dependency is missing, null or circular.
    """
    effective_df = merge_layers(entries_df).select(
        "site", col("key").alias("name"), "value"
    )
    has_placeholder = coalesce(col("value").rlike(PLACEHOLDER), lit(False))
    dependencies = array_distinct(regexp_extract_all("value", lit(PLACEHOLDER)))
    pending_df = effective_df.filter(has_placeholder).select(
        "site", "name", col("value").alias("formula"), dependencies.alias("needs")
    )
    resolved_df = evaluate_in_order(
        pending_df, effective_df.filter(~has_placeholder), ["site"], _fill_placeholders
    )
    return resolved_df.toDF("site", "key", "raw_value", "resolved")


def _fill_placeholders(template: str, values: dict[str, str]) -> str | None:
    try:
        return re.sub(PLACEHOLDER, lambda match: values[match.group(1)], template)
    except KeyError:
        return None
