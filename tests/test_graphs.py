"""Compare iterative operators with brute-force results, with input split across many tasks."""

from random import Random

import pytest
from coldshelf.operators import graphs, settings
from coldshelf.operators.layered_values import interpolate_layers
from coldshelf.session import session_settings
from tests import brute_force
from tests.support import assert_same_rows, rows_of

TABLES_SCHEMA = "database_name string, schema_name string, table_name string, refers_to array<string>"


@pytest.fixture(autouse=True)
def scattered(spark, monkeypatch):
    """Keep partitions and chunks small so that no single one can compute the full result."""
    monkeypatch.setattr(graphs, "ROWS_PER_CHUNK", 20)
    conf_overrides = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
    }
    with session_settings(spark, conf_overrides):
        yield


@pytest.fixture(params=[15, 16, 17, 300])
def parent(request):
    """Return a parent map with a chain, a cycle with a tail, a self-loop and a dangling reference."""
    chain = {node: node - 1 or None for node in range(1, request.param + 1)}
    return chain | {-1: -2, -2: -3, -3: -4, -4: -2, -5: -5, -6: 999, -7: -6}


def test_find_ancestors(spark, parent):
    start_nodes = [max(parent), 2, -1, -3, -5, -7, 999, None, 2]
    result_df = graphs.find_ancestors(
        spark.createDataFrame(parent.items(), "node long, parent long"),
        spark.createDataFrame([(start,) for start in start_nodes], "start long"),
    )
    paths = {
        start: brute_force.get_ancestor_path(parent, start) for start in start_nodes
    }
    expected = [
        (start, node, n) for start, path in paths.items() for n, node in enumerate(path)
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_find_nearest_roots(spark, parent):
    roots = {1, -6}
    tree = [(node, parent_node, node in roots) for node, parent_node in parent.items()]
    result_df = graphs.find_nearest_roots(
        spark.createDataFrame(tree, ["node", "parent", "is_root"])
    )
    paths = {node: brute_force.get_ancestor_path(parent, node) for node in parent}
    expected = [
        (node, path[-1], len(path) - 1)
        for node, path in paths.items()
        if path[-1] in roots
    ]
    assert_same_rows(rows_of(result_df), expected)


def test_connected_components(spark):
    rng = Random(5)
    path = [f"p{i:03d}" for i in range(200)]
    edges = [
        *zip(path, path[1:], strict=False),
        *(("😀", f"ｚ{i}") for i in range(100)),
    ]
    edges += [(str(rng.randrange(150)), str(rng.randrange(150))) for _ in range(90)]
    result_df = graphs.connected_components(
        spark.createDataFrame([*edges, ("x", None)], ["a", "b"])
    )
    components = brute_force.find_connected_components(edges)
    assert_same_rows(
        rows_of(result_df), [pair for pair in components.items() if pair[0] != pair[1]]
    )


def test_interpolation(spark):
    config = {f"k{n}": f"{{k{n - 1}}}." for n in range(1, 12)} | {
        "k0": "{",
        "close": "k0}",
    }
    config |= {f"leaf{n}": f"{{k{n % 12}}}{{k0}}" for n in range(30)}
    config |= {
        "a": "{z}",
        "z": "{a}",
        "hole": "{none}",
        "after": "{hole}",
        "text": "{k0}{close}",
    }
    entries_df = spark.createDataFrame(
        [("s", 0, "file", *setting) for setting in config.items()],
        "site string, priority int, source string, key string, value string",
    )
    actual = rows_of(settings.interpolate(entries_df), "key", "resolved")
    assert_same_rows(
        actual,
        [
            (k, brute_force.resolve_placeholders(config, k))
            for k in config.keys() - {"k0", "close"}
        ],
    )


def test_layered_interpolation_resolves_at_any_depth(spark):
    chain = [(0, f"k{n}", f"{{k{n - 1}}}") for n in range(1, 70)]
    rows = [
        *chain,
        (0, "k0", "{k0}-2"),
        (3, "k0", "{top}"),
        (0, "top", "new"),
        (3, "top", "old"),
    ]
    columns = ["site", "priority", "key", "value"]
    entries_df = spark.createDataFrame([("s", *row) for row in rows], columns)
    actual = rows_of(
        interpolate_layers(entries_df), "resolved", "resolved_no_backtrack"
    )
    assert actual == [("new-2", "old-2")] * 70
