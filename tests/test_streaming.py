"""Streaming tests covering mid-batch crashes, checkpoint recovery and late-arriving data."""

from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from coldshelf import Archive
from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.sources.storage import Location
from coldshelf.streaming.archiving import RowArchive, start_streaming_backup
from coldshelf.streaming.batches import StreamOptions
from coldshelf.streaming.monitoring import LatestBackups, UploadProgress
from coldshelf.streaming.scripts import StatementAssembler
from tests import shop
from tests.support import SimulatedCrashError, crash_before_commit, rows_of, write_table


@contextmanager
def crash_after_batch():
    """Crash after a micro-batch is written but before its checkpoint commit, forcing a replay."""
    original_foreach_batch = DataStreamWriter.foreachBatch

    def foreach_batch_with_crash(writer, write_batch):
        def write_and_crash(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            raise SimulatedCrashError

        return original_foreach_batch(writer, write_and_crash)

    with mock.patch.object(DataStreamWriter, "foreachBatch", foreach_batch_with_crash):
        yield


@pytest.fixture
def output(spark, tmp_path):
    return Location(spark, str(tmp_path / "output"))


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that feeds a stream micro-batches, with crashes, restarts and late data."""
    landing_dir = tmp_path / "landing"
    checkpoint_dir = tmp_path / "checkpoint"
    landing_dir.mkdir()

    def run_with_failures(start_query, schema, batches, crashing_table):
        def run_query():
            reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            start_query(
                reader.parquet(str(landing_dir)), StreamOptions(str(checkpoint_dir))
            ).awaitTermination()

        for batch_id, rows in enumerate(batches[:-1]):
            write_table(landing_dir, f"delivery{batch_id}", schema, rows)
        with crash_before_commit(crashing_table, after=1), pytest.raises(
            StreamingQueryException
        ):
            run_query()
        with crash_after_batch(), pytest.raises(StreamingQueryException):
            run_query()
        run_query()
        write_table(landing_dir, "late", schema, batches[-1])
        run_query()

    return run_with_failures


def test_incoming_ids_are_backed_up(spark, live, shelf, deliver):
    def start_query(ids_df, options):
        return start_streaming_backup(
            ids_df, shop.book().only("orders"), live, shelf, "b", options
        )

    batches = [[("1",), ("idle",)], [("001",), (None,)], [], [("o'b/%",), ("1",)]]
    deliver(start_query, "id string", batches, "catalog")
    archive = Archive(spark, shelf, "b")
    assert rows_of(archive.catalog(), "id") == [("001",), ("1",), ("idle",), ("o'b/%",)]
    assert (
        rows_of(archive.read(archive.dumps()[0]), OWNER_COLUMN, "order_id")
        == shop.ORDERS_BY_ID
    )
    assert len(archive.runs()) == len(batches)


def test_rows_are_deduplicated_and_archived_by_owner(spark, output, deliver):
    owners_df = spark.createDataFrame(
        [(1, "a"), (2, None)], f"parent int, {OWNER_COLUMN} string"
    )
    batches = [
        [(1, 1), (1, 1), (2, 2)],
        [(3, None), (4, 1), (1, 1)],
        [(4, 1), (2, 2), (5, 9)],
    ]
    archive = RowArchive(output, "key", owners_df)
    deliver(archive.follow, "key int, parent int", batches, "output")
    assert rows_of(archive.owned()) == [("a", 1, 1), ("a", 4, 1)]
    assert rows_of(archive.set_aside()) == [(2, 2), (3, None), (5, 9)]


def test_new_checkpoint_is_not_treated_as_replay(spark, output, tmp_path):
    archive = RowArchive(
        output, "key", spark.sql(f"SELECT 1 AS parent, 'a' AS {OWNER_COLUMN}")
    )
    (tmp_path / "landing").mkdir()
    for key in (1, 2):
        write_table(
            tmp_path / "landing", f"delivery{key}", "key int, parent int", [(key, 1)]
        )
        df = spark.readStream.schema("key int, parent int").parquet(
            str(tmp_path / "landing")
        )
        archive.follow(
            df, StreamOptions(str(tmp_path / f"checkpoint{key}"))
        ).awaitTermination()
    assert rows_of(archive.owned(), "key") == [(1,), (2,)]


def test_older_backup_never_replaces_latest(output, deliver):
    batches = [
        [("c", "1", "b2", "y"), ("c", "01", "b1", "p")],
        [("c", "1", "b2", "x"), ("d", "1", "b1", "p")],
        [("c", "1", "b1", "a"), ("c", "1", "b2", "z"), ("c", "01", "b3", "q")],
    ]
    schema = "chapters string, id string, backup_name string, prefix string"
    deliver(
        lambda *args: LatestBackups(output).follow(*args), schema, batches, "output"
    )
    assert rows_of(LatestBackups(output).read()) == [
        ("c", "01", "b3", "q", 2),
        ("c", "1", "b2", "x", 2),
        ("d", "1", "b1", "p", 1),
    ]


def test_late_uploads_are_counted_once(output, deliver):
    march_ts = datetime(2024, 3, 10, 2)
    december_ts = datetime(2024, 12, 1)
    batches = [
        [("b/a.dump", 0, march_ts), ("loose", 1, march_ts)],
        [("b/b.dump", 5, december_ts), ("b/c.DUMP", 0, march_ts.replace(minute=59))],
        [("b/d.dump", 7, march_ts)],
    ]
    schema = "object_key string, size_bytes long, modified_at timestamp_ntz"
    deliver(
        lambda *args: UploadProgress(output).follow(*args), schema, batches, "output"
    )
    hourly_totals = [("b", march_ts, 3, 7, 1), ("b", december_ts, 1, 5, 0)]
    assert rows_of(UploadProgress(output).read()) == hourly_totals


def test_statements_are_buffered_until_missing_lines_arrive(output, deliver):
    batches = [
        [
            ("f", 1, "a;"),
            ("f", 2, "b"),
            ("f", 5, "drop database"),
            ("headless", 2, "x;"),
        ],
        [
            ("f", 3, "c;"),
            ("f", 6, ";"),
            ("f", 7, "tail"),
            ("f", 9, "past gap;"),
            ("g", 2, "h;"),
        ],
        [("f", 4, "d;"), ("f", 1, "a;"), ("f", 6, ";"), ("g", 1, "")],
    ]
    schema = "file string, line_no long, line string"
    deliver(
        lambda *args: StatementAssembler(output).follow(*args), schema, batches, "state"
    )
    statements_df = StatementAssembler(output).read()
    assert rows_of(statements_df, "file", "stmt_no", "statement", "is_skipped") == [
        ("f", 0, "a;", False),
        ("f", 1, "b\nc;", False),
        ("f", 2, "d;", False),
        ("f", 3, "drop database\n;", True),
        ("g", 0, "\nh;", False),
    ]


def test_small_batch_does_not_rewrite_buffered_lines(spark, output):
    assembler = StatementAssembler(output)
    lines_sql = "SELECT '{}' AS file, id AS line_no, 'x;' AS line FROM range({})"
    assembler.add(spark.sql(lines_sql.format("huge", "2, 500")), "first")
    [existing_segment] = assembler.waiting.segments()
    assembler.add(spark.sql(lines_sql.format("small", "1, 4, 2")), "second")
    assert [
        x.row_count for x in assembler.waiting.segments() if x != existing_segment
    ] == [1]


def test_emitted_lines_are_evicted_from_buffer(spark, output, monkeypatch):
    monkeypatch.setattr("coldshelf.streaming.scripts._FEWEST_TO_CLEAR", 1)
    assembler = StatementAssembler(output)
    schema = "file string, line_no long, line string"
    assembler.add(spark.createDataFrame([("f", 2, "b;")], schema), "first")
    assembler.add(
        spark.createDataFrame([("f", 1, "a"), ("f", 4, "d;")], schema), "second"
    )
    assert rows_of(assembler.waiting.read()) == [("f", 4, "d;")]


def test_deduplication_reads_only_matching_key_ranges(spark, output):
    archive = RowArchive(
        output, "id", spark.sql(f"SELECT 1L id, 'a' {OWNER_COLUMN}"), keys_per_range=10
    )
    archive.add(spark.range(30, numPartitions=1))
    # Corrupt the middle key range so that the test fails unless its partition is pruned.
    [middle_file] = Path(output.uri).glob("data/*/*/shelf_key_range=1/*.parquet")
    middle_file.write_text("no Parquet")
    archive.add(spark.createDataFrame([(0,), (29,), (30,)], "id long"))
    assert [segment.row_count for segment in archive.table.segments()] == [30, 1]


def test_crash_during_compaction_causes_no_data_loss_or_duplicates(
    spark, output, monkeypatch
):
    monkeypatch.setattr("coldshelf.sources.tables.SEGMENTS_PER_MERGE", 2)
    archive = RowArchive(
        output, "id", spark.sql(f"SELECT 1L id, 'a' {OWNER_COLUMN}"), keys_per_range=3
    )
    archive.add(spark.range(2), "first")
    with crash_before_commit("output", after=1), pytest.raises(SimulatedCrashError):
        archive.add(spark.range(4), "second")
    archive.add(spark.range(4), "second")
    archive.add(spark.range(5), "third")
    assert [segment.row_count for segment in archive.table.segments()] == [4, 1]
    assert rows_of(archive.owned()) == [("a", 1)]
    assert rows_of(archive.set_aside()) == [(0,), (2,), (3,), (4,)]
