"""End-to-end tests for the command-line interface."""

import pytest

from coldshelf import backup
from coldshelf.cli import main
from coldshelf.functions.documents import format_yaml
from coldshelf.sources.connections import open_databases
from tests import shop
from tests.support import assert_same_rows, rows_of, write_table


@pytest.fixture
def database(live, shop_dir, tmp_path):
    config_path = tmp_path / "databases.yaml"
    db_config = {
        "folder": live.folder.uri,
        "origin": shop_dir,
        "keys": shop.PRIMARY_KEYS,
    }
    config_path.write_text(format_yaml({"shop": db_config}))
    return ["--database", str(config_path)]


@pytest.fixture
def book(tmp_path):
    manifest_path = tmp_path / "books" / "shop" / "appendix.yaml"
    manifest_path.parent.mkdir(parents=True)
    manifest_path.write_text(format_yaml(shop.book().to_manifest()))
    return ["--book", str(manifest_path)]


def test_inspect_clean_and_restore(live, database, book, shelf, capsys):
    archive_args = ["--destination", shelf, "--name", "b"]
    assert main(["inspect", *database, *book, "--custom", "region=south"]) == 0
    assert "hook/partial" in capsys.readouterr().out
    assert main(["backup", *database, *book, *archive_args, "--clean"]) == 1
    assert "--yes" in capsys.readouterr().err
    assert main(["backup", *database, *book, *archive_args, "--clean", "--yes"]) == 0
    shop.assert_cleaned(live)
    assert main(["restore", *database, *archive_args, "--on-conflict", "fail"]) == 1
    assert main(["restore", *database, *archive_args]) == 0
    assert "items: 6 rows" in capsys.readouterr().out
    shop.assert_untouched(live)


def test_erase_lists_folders_to_delete(spark, live, shelf, tmp_path, capsys):
    archive = backup(shop.book().only("users"), live, shelf, "b")
    (tmp_path / "ids.txt").write_text("1\no'b/%\n")
    archive_args = ["--destination", shelf, "--name", "b"]
    assert (
        main(["erase", *archive_args, "userz", str(tmp_path / "ids.txt"), "--yes"]) == 1
    )
    assert (
        main(["erase", *archive_args, "users", str(tmp_path / "ids.txt"), "--yes"]) == 0
    )
    assert capsys.readouterr().out.split() == archive.unused_folders() != []
    assert rows_of(archive.catalog(), "id") == [("001",), ("idle",)]
    assert main(["inspect-backup", *archive_args]) == 0


def test_single_table_backup_export_restore_and_load(live, database, shelf, tmp_path):
    db_args = [*database, "--db", "shop"]
    archive_args = ["--destination", shelf, "--name", "notes"]
    query_path = tmp_path / "query.sql"
    script_path = str(tmp_path / "script")
    query_path.write_text('SELECT * FROM "Notes";')
    assert main(["backup-table", *db_args, *archive_args, "Notes"]) == 0
    assert (
        main(
            ["export", *db_args, str(query_path), script_path, "--insert-into", "Notes"]
        )
        == 0
    )
    assert main(["restore-table", *db_args, *archive_args, "Notes"]) == 0
    assert main(["load-table", *db_args, "Notes", script_path]) == 0
    assert_same_rows(rows_of(live.read("Notes")), shop.ROWS["Notes"] * 3)
    assert main(["unused-folders", *db_args]) == 0


def test_listing_and_job_commands(spark, book, shop_dir, sample_dir, tmp_path, capsys):
    assert main(["inspect", "--database", shop_dir]) == 0
    assert "scores" in capsys.readouterr().out
    assert main(["check-books", str(tmp_path / "books")]) == 0
    assert "shop" not in capsys.readouterr().out
    assert (
        main(["job", "index_by_date", sample_dir, "--output", str(tmp_path / "result")])
        == 0
    )
    assert spark.read.parquet(str(tmp_path / "result")).columns == [
        "mode",
        "id",
        "created_at",
    ]


def test_long_report_is_not_truncated(spark, tmp_path, capsys):
    schema_dir = tmp_path / "server" / "shop" / "public"
    schema_dir.mkdir(parents=True)
    for index in range(120):
        write_table(schema_dir, f"table{index}", "n int", [(index,)])
    command = ["inspect-server", str(tmp_path / "server")]
    assert main(command) == 0
    assert capsys.readouterr().out.count("shop\tpublic\ttable") == 120
    assert main([*command, "--reports", str(tmp_path / "reports")]) == 0
    assert spark.read.parquet(str(tmp_path / "reports/tables")).count() == 120
    assert (
        spark.read.parquet(str(tmp_path / "reports/databases")).first().table_count
        == 120
    )


def test_database_name_is_substituted_into_jdbc_url(spark, tmp_path):
    config_path = tmp_path / "databases.yaml"
    config_path.write_text(
        "billing: {url: 'jdbc:postgresql://db.example/{database}', schema: s}"
    )
    assert (
        open_databases(spark, str(config_path))["billing"].url
        == "jdbc:postgresql://db.example/billing"
    )
