"""Evaluate formulas over dependency graphs of any depth, tolerating cycles."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    isnull,
    lit,
    struct,
    transform,
    xxhash64,
)

from coldshelf.operators.graphs import partition_connected_rows, find_nearest_roots
from coldshelf.relational import union_all
from coldshelf.workspace import materialize, materialize_measured

Evaluate = Callable[[str, dict[str, Any]], Any]


def evaluate_in_order(
    pending: DataFrame, known: DataFrame, scope: Sequence[str], evaluate: Evaluate
) -> DataFrame:
    """Compute a ``value`` for each pending row in topological order.

    Rows are keyed by the ``scope`` columns and ``name``. ``known`` rows have a ``value``.
    ``pending`` rows have a ``formula`` and ``needs``, an array of dependency names in the same
    scope. ``evaluate`` receives the formula and the values of the dependencies that exist. A row's
    value is null if it depends, directly or transitively, on a null value or on itself.

    Each connected component is evaluated in one task, which resolves chains of any length in a
    single pass. Only components too large for a task are split by depth, taking one pass per split.
    """
    scope = list(scope)
    null_value = lit(None).cast(known.schema["value"].dataType).alias("value")
    states = union_all(
        df.select(*scope, "name", value, lit(is_known).alias("is_known"))
        for df, value, is_known in (
            (known, "value", True),
            (pending, null_value, False),
        )
    )
    nodes = _attach_inputs(
        pending.select(*scope, "name", "formula", "needs"), states, scope
    )
    nodes = _partition_by_component(materialize(nodes), scope)
    resolved = []
    while True:
        schema = nodes.select(
            "*", lit(None).cast("boolean").alias("is_known"), null_value
        ).schema
        result, metrics = materialize_measured(
            nodes.groupBy("part").applyInArrow(
                lambda partition: _evaluate_partition(partition, scope, evaluate),
                schema,
            ),
            count=count("*"),
            known=count_if("is_known"),
        )
        # If a pass makes no progress, all remaining rows are blocked by cycles.
        if metrics["known"] in (0, metrics["count"]):
            return union_all([*resolved, result]).select(
                *scope, "name", "formula", "value"
            )
        resolved.append(result.filter("is_known"))
        known_inputs = F.filter("inputs", lambda x: x["is_known"]).alias("given")
        unresolved = result.filter("NOT is_known").select(
            *scope,
            "name",
            "formula",
            "part",
            known_inputs,
            _unresolved_dependencies().alias("needs"),
        )
        nodes = _attach_inputs(unresolved, result, scope)
        nodes = nodes.withColumn("inputs", concat("given", "inputs")).drop("given")


def _attach_inputs(
    pending: DataFrame, states: DataFrame, scope: list[str]
) -> DataFrame:
    """Replace ``needs`` with ``inputs``: the dependencies that exist, with any known values."""
    group_columns = [name for name in pending.columns if name != "needs"]
    states = states.select(
        *scope,
        col("name").alias("need"),
        struct("name", "is_known", "value").alias("input"),
    )
    return (
        pending.select(*group_columns, explode_outer("needs").alias("need"))
        .join(states, [*scope, "need"], "left")
        .groupBy(group_columns)
        .agg(collect_list("input").alias("inputs"))
    )


def _unresolved_dependencies() -> Column:
    return F.filter("inputs", lambda dep: ~dep["is_known"])["name"]


def _partition_by_component(df: DataFrame, scope: list[str]) -> DataFrame:
    nodes = df.withColumns(
        {"node": xxhash64(*scope, "name"), "group": xxhash64(*scope)}
    )
    parents = transform(_unresolved_dependencies(), lambda name: xxhash64(*scope, name))

    def order_by_depth(oversized: DataFrame) -> tuple[DataFrame, Column]:
        tree = oversized.groupBy("node").agg(F.min(array_min(parents)).alias("parent"))
        depths = find_nearest_roots(tree.withColumn("is_root", isnull("parent")))
        return oversized.join(depths, "node", "left"), asc_nulls_last("hops")

    return partition_connected_rows(
        nodes, nodes.select("node", explode(parents)), order_by_depth
    )


def _evaluate_partition(
    partition: pa.Table, scope: list[str], evaluate: Evaluate
) -> pa.Table:
    rows = {
        (*(row[name] for name in scope), row["name"]): row
        for row in partition.to_pylist()
    }
    values, blocked = _evaluate_rows(rows, evaluate)
    value_type = partition["inputs"].type.value_type.field("value").type
    partition = partition.append_column(
        "is_known", pa.array(key not in blocked for key in rows)
    )
    return partition.append_column("value", pa.array(map(values.get, rows), value_type))


def _evaluate_rows(rows: dict[tuple, dict], evaluate: Evaluate) -> tuple[dict, set]:
    """Return the computed values and the keys blocked by a dependency outside this partition.

    Rows in or downstream of a cycle never become ready, so they appear in neither result.
    """
    dependencies = {
        key: [(*key[:-1], dep["name"]) for dep in row["inputs"] if not dep["is_known"]]
        for key, row in rows.items()
    }
    sorter = TopologicalSorter(dependencies)
    with suppress(CycleError):
        sorter.prepare()
    values, blocked = {}, set()
    while ready := sorter.get_ready():
        for key in ready:
            if key not in rows or not blocked.isdisjoint(dependencies[key]):
                blocked.add(key)
                continue
            inputs = {dep["name"]: dep["value"] for dep in rows[key]["inputs"]}
            inputs.update(
                (dep_key[-1], values[dep_key]) for dep_key in dependencies[key]
            )
            has_all_inputs = None not in inputs.values()
            values[key] = (
                evaluate(rows[key]["formula"], inputs) if has_all_inputs else None
            )
        sorter.done(*ready)
    return values, blocked
