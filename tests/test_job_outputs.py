"""Verify job side outputs by reading them back from storage with all their columns."""

from pathlib import Path

import pytest

from coldshelf import Archive, ParquetDatabase
from coldshelf.jobs.registry import discover_jobs
from coldshelf.sources.tables import StoredTable
from coldshelf.workspace import get_checkpoint_root
from tests.support import assert_same_rows, fetch_rows, rows_of

LATEST_BACKUP = "bk-2024-12"


@pytest.fixture
def run(spark, odd_dir):
    """Provide a runner that returns a job's result and the output it created with a given prefix."""

    def run_job(job, prefix="database"):
        root = get_checkpoint_root(spark)
        existing_names = set(root.names())
        result_df = discover_jobs()[job](spark, odd_dir)
        [name] = (
            name
            for name in set(root.names()) - existing_names
            if name.startswith(prefix)
        )
        folder = root / name
        return result_df, (
            ParquetDatabase(spark, folder.uri) if prefix == "database" else folder
        )

    return run_job


@pytest.fixture
def archived(odd_dir):
    """Return archived campaign rows keyed by (backup_name, id, campaign_id)."""
    return {row[:3]: row[2:] for row in fetch_rows(odd_dir, "FROM archived_campaigns")}


def test_restore_by_custom_partitions_output_by_backup(run, archived):
    result_df, folder = run("restore_by_custom", "campaigns")
    restored_keys = rows_of(result_df, "backup_name", "id", "campaign_id")
    assert_same_rows(
        rows_of(StoredTable(folder).read()),
        [(*archived[key], key[0]) for key in restored_keys],
    )
    partition_dirs = list(Path(folder.uri).glob("data/*/backup_name=*"))
    assert len(partition_dirs) == len({backup for backup, _, _ in restored_keys}) > 1


def test_restore_point_in_time_writes_target_table(run, archived):
    result_df, target = run("restore_point_in_time")
    restored_keys = rows_of(result_df, "backup_name", "id", "campaign_id")
    assert_same_rows(
        rows_of(target.read("campaigns")), map(archived.get, restored_keys)
    )


def test_restore_by_date_writes_target_table(run, archived):
    result_df, target = run("restore_by_date")
    expected = [
        archived[LATEST_BACKUP, *row] for row in rows_of(result_df, "id", "campaign_id")
    ]
    assert_same_rows(rows_of(target.read("campaigns")), expected)


def test_restore_dumps_in_order_writes_final_table(run, archived, odd_dir):
    result_df, target = run("restore_dumps_in_order")
    restored_dumps = {
        (LATEST_BACKUP, id_)
        for (id_,) in rows_of(result_df.filter("outcome = 'restored'"), "id")
    }
    inserted_rows = [row for key, row in archived.items() if key[:2] in restored_dumps]
    assert_same_rows(
        rows_of(target.read("campaigns")),
        fetch_rows(odd_dir, "FROM campaigns") + inserted_rows,
    )


def test_insert_script_contains_all_statements(run):
    result_df, folder = run("export_insert_script", "sql")
    actual = b"".join(
        file.read_bytes() for file in Path(folder.uri).glob("part-*")
    ).decode()
    expected = "".join(
        f"{statement}\n" for (statement,) in rows_of(result_df, "statement")
    )
    assert expected and sorted(actual.split("\n")) == sorted(expected.split("\n"))


def test_loaded_rows_and_rejected_statements_are_written(spark, run, odd_dir):
    result_df, target = run("restore_table_from_script")
    assert rows_of(target.read("app_logs")) == rows_of(
        result_df.drop("file", "line_no")
    )
    statements = rows_of(
        discover_jobs()["script_statements"](spark, odd_dir), "file", "last_line_no"
    )
    rejected = rows_of(target.read("rejected_statements"))
    loaded = rows_of(result_df, "file", "line_no")
    assert [row[:2] for row in rejected] == [
        location for location in statements if location not in loaded
    ]
    assert {row[2] for row in rejected} == {"other_statement", "bad_value"}


def test_dump_is_loaded_and_bad_rows_are_recorded(run):
    result_df, target = run("restore_table_from_dump")
    assert rows_of(result_df) == [("public", "old_logs", 5, 2, None)]
    assert rows_of(target.read("old_logs"), "log_id", "message") == [
        (1, "a\tb;"),
        (3, None),
    ]
    stored_rows = rows_of(target.read("dump_rows"), "values.log_id", "values.message")
    assert stored_rows == [("1", "a\tb;"), ("3", None)]
    problems = [
        ("d.sql", 4, "repeated_key"),
        ("d.sql", 5, "bad_value"),
        ("d.sql", 6, "bad_value"),
    ]
    assert rows_of(target.read("dump_problems")) == [
        ("public", "old_logs", *x) for x in problems
    ]


def test_unreadable_settings_are_written(run):
    _, target = run("config_load")
    expected = [(f"book {n}", "localConfig.yaml") for n in (2, 3, 4)]
    expected += [(f"book {n}", "localConfig.json") for n in (5, 6, 8, 9, 10)]
    assert_same_rows(rows_of(target.read("unreadable_settings")), expected)


def test_bad_env_lines_are_written(run, odd_dir):
    _, target = run("config_env_load")
    expected = [
        (book, line_no)
        for book, text in fetch_rows(
            odd_dir, "SELECT book, content FROM book_files WHERE path = '.env'"
        )
        for line_no, line in enumerate(text.splitlines(), 1)
        if line and line[0] != "#" and "=" not in line
    ]
    assert expected
    assert_same_rows(rows_of(target.read("bad_env_lines")), expected)


def test_retention_writes_retained_catalog_and_keys_to_delete(run, odd_dir):
    result_df, target = run("archive_retention")
    expired = set(rows_of(result_df, "chapters", "id", "backup_name"))
    catalog = fetch_rows(odd_dir, "FROM archive_catalog")
    retained = [row for row in catalog if (row[3], row[0], row[6]) not in expired]
    assert_same_rows(rows_of(target.read("archive_catalog")), retained)
    retained_prefixes, all_prefixes = (
        tuple(f"{row[1]}/" for row in rows) for rows in (retained, catalog)
    )
    keys = fetch_rows(odd_dir, "SELECT object_key FROM store_objects")
    keys_to_delete = [
        (key,)
        for (key,) in keys
        if key.startswith(all_prefixes) and not key.startswith(retained_prefixes)
    ]
    assert keys_to_delete
    assert_same_rows(rows_of(target.read("keys_to_delete")), keys_to_delete)


def test_erase_drill_leaves_no_erased_rows_on_disk(spark, run, odd_dir):
    _, backup_root = run("archive_erase_drill", "backups")
    erased_ids_sql = "(SELECT account_id FROM accounts WHERE status = 'erase')"
    campaign_ids_sql = (
        f"(SELECT campaign_id FROM campaigns WHERE account_id IN {erased_ids_sql})"
    )
    assert fetch_rows(odd_dir, f"FROM app_logs WHERE campaign_id IN {campaign_ids_sql}")
    scan_sql = f"read_parquet('{backup_root}/**/*.parquet', union_by_name = true, hive_partitioning = false)"
    erased_predicate = " OR ".join(
        f"{column} IN {erased_ids_sql}" for column in ("id", "shelf_id", "account_id")
    )
    assert (
        fetch_rows(
            odd_dir,
            f"FROM {scan_sql} WHERE {erased_predicate} OR campaign_id IN {campaign_ids_sql}",
        )
        == []
    )
    archive = Archive(spark, backup_root.uri, "drill")
    for dump in archive.dumps():
        archive.check(dump)
