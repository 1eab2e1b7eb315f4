"""Check jobs with no SQL equivalent against Python reference implementations or error bounds."""

import json
import math
import re
from collections import defaultdict

import pytest
import yaml

from coldshelf.functions.sizes import row_bytes
from coldshelf.jobs import (
    bucket,
    configuration,
    relations,
    restores,
    stored_books,
    upkeep,
)
from tests import brute_force
from tests.support import assert_same_rows, fetch_rows, rows_of


@pytest.fixture
def books(data_dir):
    files_by_book = defaultdict(dict)
    for book, path, content in fetch_rows(
        data_dir, "SELECT book, path, content FROM book_files"
    ):
        files_by_book[book][path] = content
    return files_by_book


def parse_json(text):
    try:
        return json.loads(text, parse_constant=int)
    except (TypeError, ValueError):
        return None


def parse_settings_yaml(text):
    """Parse YAML, treating mapping keys and dates as strings."""
    try:
        root, seen = yaml.compose(text), set()
        nodes = [root] if root else []
        while nodes:
            node = nodes.pop()
            if isinstance(node, yaml.MappingNode) and node not in seen:
                seen.add(node)
                for key, value in node.value:
                    key.tag = key.tag if key.value == "<<" else "tag:yaml.org,2002:str"
                    value.tag = value.tag.replace("timestamp", "str")
                    nodes.append(value)
        document = root and yaml.SafeLoader("").construct_document(root)
        json.dumps(document, default=str)
        return document
    except (yaml.YAMLError, ValueError):
        return None


def inspect_manifest(files):
    """Return a book's manifest path, validation status and parsed manifest (None if invalid)."""
    path = min(
        (path for path in files if f"/{path}".endswith("/appendix.yaml")), default=None
    )
    status = "no_manifest"
    try:
        text, status = files[path], "unreadable"
        manifest = {**yaml.safe_load(text)}
        status = "no_version"
        version, status = manifest["apiVersion"], "unsupported_version"
        assert version in ["v1", "v2"]
        status = "bad_chapters"
        assert manifest["chapters"]
        for chapter in manifest["chapters"].values():
            assert chapter["db"] and isinstance(chapter["queries"], list)
            assert all(
                q["name"] and q["type"] in ("partial", "table")
                for q in chapter["queries"]
            )
        status = "bad_hook"
        manifest["hook"] = [] if manifest.get("hook") is None else manifest["hook"]
        assert all(
            hook["name"] and hook["type"] == "partial" for hook in manifest["hook"]
        )
    except (AssertionError, AttributeError, KeyError, TypeError, yaml.YAMLError):
        return path, status, None
    return path, "ok", manifest


def iter_valid_chapters(books):
    for book, files in books.items():
        if manifest := inspect_manifest(files)[2]:
            for chapter_no, (name, chapter) in enumerate(
                manifest["chapters"].items(), 1
            ):
                yield book, manifest, chapter_no, name, chapter


def test_manifest_validation(spark, data_dir, books):
    expected = []
    for book, files in books.items():
        path, status, manifest = inspect_manifest(files)
        summary = [None] * 4
        if manifest:
            chapters = manifest["chapters"].values()
            step_count = sum(len(chapter["queries"]) for chapter in chapters)
            summary = [
                manifest["apiVersion"],
                len(chapters),
                step_count,
                len(manifest["hook"]),
            ]
        expected.append((book, path, status, *summary))
    assert_same_rows(rows_of(stored_books.manifest_validate(spark, data_dir)), expected)


def test_backup_order(spark, data_dir, books):
    expected = []
    for book, manifest, chapter_no, name, chapter in iter_valid_chapters(books):
        steps = [(step["name"], step["type"]) for step in chapter["queries"]]
        steps += [(hook["name"], "hook/partial") for hook in manifest["hook"]]
        expected += [
            (book, name, n, chapter_no, chapter["db"], *s)
            for n, s in enumerate(steps, 1)
        ]
    assert_same_rows(rows_of(stored_books.book_backup_order(spark, data_dir)), expected)


def test_restore_order(spark, data_dir, books):
    expected = []
    for book, manifest, _, name, chapter in iter_valid_chapters(books):
        queries = chapter["queries"]
        if manifest["apiVersion"] == "v2":
            queries = sorted(queries, key=lambda step: step["type"])
        steps = [(hook, True) for hook in manifest["hook"][::-1]] + [
            (q, False) for q in queries
        ]
        for position, (step, is_hook) in enumerate(steps, 1):
            staging_table = "t_" + step["name"] if step["type"] == "partial" else None
            expected.append(
                (book, name, position, step["name"], is_hook, staging_table)
            )
    assert_same_rows(
        rows_of(stored_books.book_restore_order(spark, data_dir)), expected
    )


def test_missing_templates(spark, data_dir, books):
    templates = {"partial": ["size", "backup", "delete"], "table": ["select"]}
    required_files = set()
    for book, manifest, _, name, chapter in iter_valid_chapters(books):
        required_files.add((book, f"chapters/{name}/index.sql"))
        for folder, steps in (
            (f"chapters/{name}", chapter["queries"]),
            ("hook", manifest["hook"]),
        ):
            for step in steps:
                names = templates[step["type"]]
                required_files |= {
                    (book, f"{folder}/{step['name']}/{file}.sql") for file in names
                }
    expected = [
        (book, path) for book, path in required_files if path not in books[book]
    ]
    assert_same_rows(
        rows_of(stored_books.book_missing_templates(spark, data_dir)), expected
    )


def test_unknown_tables(spark, data_dir, books):
    known_tables = set(
        fetch_rows(
            data_dir, "SELECT database_name, schema_name, table_name FROM db_tables"
        )
    )
    expected = []
    for book, manifest, _, name, chapter in iter_valid_chapters(books):
        db = chapter["db"]
        problem = (
            "no_table"
            if any(table[0] == db for table in known_tables)
            else "no_database"
        )
        for position, step in enumerate(chapter["queries"] + manifest["hook"], 1):
            if (
                step["type"] == "partial"
                and (db, "public", step["name"]) not in known_tables
            ):
                expected.append((book, name, position, db, step["name"], problem))
    assert_same_rows(
        rows_of(stored_books.book_unknown_tables(spark, data_dir)), expected
    )


def test_settings_files(spark, data_dir, books):
    expected = []
    parsers = {"localConfig.json": parse_json, "localConfig.yaml": parse_settings_yaml}
    for book, files in books.items():
        for path in sorted(files.keys() & parsers.keys())[:1]:
            leaves = brute_force.flatten(parsers[path](files[path]))
            expected += [(book, key, path, *rest) for key, *rest in leaves]
    assert_same_rows(rows_of(configuration.config_load(spark, data_dir)), expected)


def test_flattened_options(spark, data_dir):
    campaigns = fetch_rows(data_dir, "SELECT campaign_id, options FROM campaigns")
    expected = [
        (key, *leaf)
        for key, text in campaigns
        for leaf in brute_force.flatten(parse_json(text))
    ]
    assert_same_rows(
        rows_of(configuration.config_flatten_json(spark, data_dir)), expected
    )


def test_interpolation(spark, data_dir):
    settings_by_site = defaultdict(dict)
    lowest_precedence_first_sql = (
        "SELECT site, key, value FROM config_entries ORDER BY priority DESC"
    )
    for site, key, value in fetch_rows(data_dir, lowest_precedence_first_sql):
        settings_by_site[site][key] = value
    expected = [
        (site, key, value, brute_force.resolve_placeholders(settings, key))
        for site, settings in settings_by_site.items()
        for key, value in settings.items()
        if re.search(r"\{\w+\}", value or "", re.ASCII)
    ]
    assert_same_rows(
        rows_of(configuration.config_interpolate(spark, data_dir)), expected
    )


def test_layered_interpolation(spark, data_dir):
    entries_by_site, expected = defaultdict(dict), []
    for site, _, priority, key, value in fetch_rows(data_dir, "FROM config_entries"):
        entries_by_site[site][key, priority] = value
    for site, entries in entries_by_site.items():
        for entry in dict(sorted(entries, reverse=True)).items():
            if re.search(r"\{\w+\}", entries[entry] or "", re.ASCII):
                resolved = (
                    brute_force.resolve_layered_placeholders(entries, entry, backtrack)
                    for backtrack in (True, False)
                )
                expected.append((site, entry[0], entries[entry], *resolved))
    assert_same_rows(
        rows_of(configuration.config_interpolate_layers(spark, data_dir)), expected
    )


def test_table_dependency_levels(spark, data_dir):
    table_rows = fetch_rows(
        data_dir, "SELECT * EXCLUDE (is_template, total_bytes) FROM db_tables"
    )
    dependencies = {
        row[:3]: {(*row[:2], name) for name in row[3] or ()} for row in table_rows
    }
    levels = brute_force.compute_node_levels(
        {x: (dependencies[x] & dependencies.keys()) - {x} for x in dependencies}
    )
    expected = [
        (*table, levels.get(table), table not in levels) for table in dependencies
    ]
    assert_same_rows(rows_of(relations.restore_table_levels(spark, data_dir)), expected)


def test_dumps_applied_in_order(spark, data_dir):
    dumps = fetch_rows(
        data_dir,
        """SELECT id, list(campaign_id) FROM archive_catalog
           LEFT JOIN archived_campaigns USING (backup_name, id)
           WHERE backup_name = 'bk-2024-12' AND chapters = 'accounts' GROUP BY id""",
    )
    keys_by_id = {id_: set(campaign_ids) - {None} for id_, campaign_ids in dumps}
    existing_keys = {
        key for (key,) in fetch_rows(data_dir, "SELECT campaign_id FROM campaigns")
    }
    expected = [
        (id_, outcome, len(keys_by_id[id_]) * (outcome == "restored"))
        for id_, outcome in brute_force.apply_in_order(
            keys_by_id, existing_keys
        ).items()
    ]
    assert_same_rows(
        rows_of(restores.restore_dumps_in_order(spark, data_dir)), expected
    )


def test_size_quantiles_are_within_rank_error_bounds(spark, data_dir):
    sizes_by_group = defaultdict(list)
    objects_sql = "SELECT object_key, modified_at, size_bytes FROM store_objects ORDER BY size_bytes"
    for key, modified_at, size in fetch_rows(data_dir, objects_sql):
        if key.endswith(".dump"):
            name = key.rsplit("/", 1)[-1].removesuffix(".dump")
            step = name if name in stored_books.LIVE_TABLES else "other"
            sizes_by_group[modified_at.date().replace(day=1), step].append(size)
    actual = rows_of(bucket.dump_size_quantiles(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(sizes_by_group)
    for month, step, count, max_size, *quantiles in actual:
        sizes = sizes_by_group[month, step]
        assert (count, max_size) == (len(sizes), sizes[-1])
        for q, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = math.floor((q - 0.005) * count)
            max_rank = math.ceil((q + 0.005) * count)
            assert estimate in sizes[max(min_rank, 1) - 1 : max_rank]


def test_distinct_row_estimates_are_within_tolerance(spark, data_dir):
    keys_by_backup_sql = (
        "SELECT backup_name, list(campaign_id) FROM archived_campaigns GROUP BY 1"
    )
    actual = rows_of(upkeep.archived_rows_estimate(spark, data_dir))
    cumulative_keys = set()
    for (name, keys), row in zip(
        sorted(fetch_rows(data_dir, keys_by_backup_sql)), actual, strict=True
    ):
        cumulative_keys.update(keys)
        assert row[:2] == (name, len(keys))
        assert row[2:] == pytest.approx(
            (len(set(keys)), len(cumulative_keys)), rel=0.05, abs=3
        )
