"""Interpolate placeholders across a site's layers, so that a setting can extend its default.

A placeholder's value depends on its resolution path, so resolved values cannot be shared between
settings. Instead, joins collect each setting's transitive dependencies, and the setting is resolved
from those entries alone. Row size does not grow with the number of settings that reference a key.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Generator

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    regexp_extract_all,
    sort_array,
    struct,
)

from coldshelf.functions.documents import make_document_udf
from coldshelf.operators.graphs import transitive_closure
from coldshelf.operators.settings import PLACEHOLDER, SETTING_KEY_COLUMNS
from coldshelf.relational import skew_aware_join
from coldshelf.workspace import materialize


def interpolate_layers(entries: DataFrame) -> DataFrame:
    """Interpolate the effective value of each ``site`` and ``key`` that contains placeholders.

    A placeholder resolves to the highest-precedence entry for its key that is not already on the
    resolution path, so '{stage}-2' overriding 'live' is ``resolved`` as 'live-2'. In
    ``resolved_no_backtrack``, a substituted entry can only reference its own and lower-precedence
    layers. Either result is null if a placeholder has no matching entry or resolves to null.
    ``raw_value`` is the value before interpolation.
    """
    layers = sort_array(collect_set(struct("priority", "value"))).alias("layers")
    settings = materialize(
        entries.groupBy(struct(*SETTING_KEY_COLUMNS).alias("node")).agg(layers)
    )
    combined_values = array_join("layers.value", " ")
    referenced_keys = explode(
        array_distinct(regexp_extract_all(combined_values, lit(PLACEHOLDER)))
    )
    links = settings.select("node", "node.site", referenced_keys.alias("key"))
    dependencies = skew_aware_join(
        transitive_closure(
            links.select("node", struct(*SETTING_KEY_COLUMNS).alias("target"))
        ),
        settings.withColumnRenamed("node", "target"),
        ["target"],
    )
    dependency_layers = collect_list(struct("target.key", "layers")).alias("others")
    raw_value = col("layers")[0]["value"]
    interpolate_udf = make_document_udf(
        _interpolate_both_modes,
        "struct<resolved: string, resolved_no_backtrack: string>",
    )
    return (
        settings.filter(raw_value.rlike(PLACEHOLDER))
        .join(dependencies.groupBy("node").agg(dependency_layers), "node", "left")
        .withColumn("filled", interpolate_udf("node.key", "layers", "others"))
        .select("node.*", raw_value.alias("raw_value"), "filled.*")
    )


def _interpolate_both_modes(
    key: str, own: list[dict], others: list[dict] | None
) -> tuple:
    layers = defaultdict(
        list, {dependency["key"]: dependency["layers"] for dependency in others or ()}
    )
    return _interpolate_entry(key, own[0], layers, True), _interpolate_entry(
        key, own[0], layers, False
    )


def _interpolate_entry(
    key: str, entry: dict, layers: dict[str, list[dict]], allow_backtrack: bool
) -> str | None:
    """Interpolate one entry, using an explicit stack to avoid the recursion limit."""
    in_progress = set()

    def resolve(
        key: str, entry: dict, min_priority: float
    ) -> Generator[Generator, str, str | None]:
        in_progress.add((key, entry["priority"]))
        tokens = re.split(PLACEHOLDER, entry["value"])
        resolved = {}
        for name in dict.fromkeys(tokens[1::2]):
            candidates = (x for x in layers[name] if x["priority"] >= min_priority)
            selected = next(
                (x for x in candidates if (name, x["priority"]) not in in_progress),
                None,
            )
            if selected is None or selected["value"] is None:
                return None
            next_min_priority = (
                min_priority if allow_backtrack else selected["priority"]
            )
            resolved[name] = yield resolve(name, selected, next_min_priority)
        in_progress.remove((key, entry["priority"]))
        tokens[1::2] = map(resolved.get, tokens[1::2])
        return "".join(tokens)

    stack = [resolve(key, entry, -math.inf)]
    result = None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            if (result := stop.value) is None:
                return None
            stack.pop()
    return result
