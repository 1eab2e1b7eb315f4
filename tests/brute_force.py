"""Brute-force reference implementations of the library's distributed algorithms."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator


def iter_leaves(
    document: dict, path: tuple[str, ...] = ()
) -> Iterator[tuple[tuple[str, ...], object]]:
    for name, value in document.items():
        if isinstance(value, dict):
            yield from iter_leaves(value, (*path, name))
        else:
            yield (*path, name), value


def flatten(document: object) -> list[tuple]:
    """Return (key, kind, text, number) per leaf; on key collisions, prefer longer path segments."""
    if not isinstance(document, dict):
        return []
    sorted_leaves = sorted(
        iter_leaves(document), key=lambda leaf: [len(name) for name in leaf[0]]
    )
    flattened = {".".join(path): value for path, value in sorted_leaves}
    return [(key, *_describe_value(value)) for key, value in flattened.items()]


def _describe_value(value: object) -> tuple:
    match value:
        case None:
            return "null", None, None
        case bool():
            return "boolean", str(value).lower(), None
        case str():
            return "text", value, None
        case list():
            return "list", None, float(len(value))
    return "number", None, float(value)


def resolve_placeholders(
    settings: dict[str, str | None], key: str, visited: tuple[str, ...] = ()
) -> str | None:
    """Return a setting's value with its placeholders resolved recursively."""
    if key in visited or settings.get(key) is None:
        return None
    parts = re.split(r"\{(\w+)\}", settings[key], flags=re.ASCII)
    parts[1::2] = [
        resolve_placeholders(settings, name, (*visited, key)) for name in parts[1::2]
    ]
    return None if None in parts else "".join(parts)


def resolve_layered_placeholders(
    entries: dict, entry: tuple, backtrack: bool, visited: tuple = ()
) -> str | None:
    """Resolve the placeholders of a (key, priority) entry, falling back to lower-priority layers."""
    if entries.get(entry) is None:
        return None
    priority_cutoff, visited = entry[1] if visited and not backtrack else -1, (
        *visited,
        entry,
    )
    candidates = [x for x in entries if x not in visited and x[1] >= priority_cutoff]
    parts = re.split(r"\{(\w+)\}", entries[entry], flags=re.ASCII)
    matches = (
        min((x for x in candidates if x[0] == name), default=None)
        for name in parts[1::2]
    )
    parts[1::2] = [
        resolve_layered_placeholders(entries, x, backtrack, visited) for x in matches
    ]
    return None if None in parts else "".join(parts)


def compute_node_levels(parents: dict) -> dict:
    """Return the topological level of each node that is not in or downstream of a cycle."""
    levels, level = {}, 0
    while ready := [
        x for x in parents if x not in levels and all(p in levels for p in parents[x])
    ]:
        levels |= dict.fromkeys(ready, level)
        level += 1
    return levels


def apply_in_order(dumps: dict[str, set], live_keys: set) -> dict[str, str]:
    """Return the restore outcome of each dump when dumps are applied sequentially by id."""
    existing_keys, outcomes = set(live_keys), {}
    for dump_id, keys in sorted(dumps.items()):
        if keys & existing_keys:
            outcomes[dump_id] = "live_conflict" if keys & live_keys else "dump_conflict"
        else:
            outcomes[dump_id] = "restored"
            existing_keys |= keys
    return outcomes


def get_ancestor_path(parent_by_node: dict, node: object) -> list:
    path = []
    while node in parent_by_node and node not in path:
        path.append(node)
        node = parent_by_node[node]
    return path


def find_connected_components(edges: Iterable[tuple]) -> dict:
    components: dict = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
