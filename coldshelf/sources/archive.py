"""Read and write named backups.

::

    <name>/chapters/<chapter>/<step>/    one table per step
    <name>/hook/<chapter>/<hook>/        one table per hook
    <name>/catalog/                      one row per chapter and id
    <name>/runs/<number>/appendix.yaml   the manifest, written last

A backup by id does not create a file per id. Rows include their id and are hash-partitioned and
sorted by it, so lookups can use pruning without producing small files. Runs are append-only, and
a run's output is not visible until its manifest exists.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial
from typing import Any, NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, desc, explode, lit, pmod, xxhash64

from coldshelf.errors import ArchiveError, VerificationError
from coldshelf.functions.columns import OWNER_COLUMN, column, is_one_of
from coldshelf.functions.documents import format_yaml, parse_yaml
from coldshelf.plans.book import Book
from coldshelf.plans.manifest import HOOK, MANIFEST_FILE, PARTIAL, require_valid
from coldshelf.plans.selection import Selection
from coldshelf.relational import distinct_keys, get_first_per_key, aggregate_by_keys
from coldshelf.sources.commits import Segment
from coldshelf.sources.database import TABLE_NAME_COLUMN, TableDefinition
from coldshelf.sources.storage import Location, validate_destination
from coldshelf.sources.tables import Transform, StoredTable

RUN_COLUMN = "shelf_run"
BUCKET_COLUMN = "shelf_bucket"
CATALOG_COLUMNS = ("id", "prefix", "created_at", "chapters")

IDS_PER_BUCKET = 8192
BYTES_PER_BUCKET = 1 << 30
MAX_BUCKETS = 4096

# A table step stores the id-to-table mapping (NAMES) and a separate dump per table (WHOLE). For a
# table family, it stores the members' LISTING rows by id and all their data in one dump (MEMBERS).
NAMES = "names"
WHOLE = "whole"
LISTING = "listing"
MEMBERS = "members"

# Marker files written when a run starts and finishes deleting from the source.
CLEANING = "cleaning"
CLEANED = "cleaned"

_RUN_FILE = "run.json"


@dataclass(frozen=True)
class Dump:
    """One table in an archive. ``table`` is the restore target, if any."""

    chapter: str
    step: str
    kind: str
    table: str | None

    @property
    def area(self) -> str:
        return "hook" if self.kind == HOOK else "chapters"

    @property
    def path(self) -> tuple[str, ...]:
        subpath = {PARTIAL: (), HOOK: (), WHOLE: (WHOLE, self.table)}.get(
            self.kind, (self.kind,)
        )
        return (self.area, self.chapter, self.step, *subpath)


@dataclass(frozen=True)
class RunMetadata:
    """State recorded at the start of a run, so a restart resumes with the same ids and dates."""

    number: int
    request: str
    options: dict[str, Any]
    extends: bool
    entries: Segment
    source_bytes: int = 0

    @property
    def buckets(self) -> int:
        """The bucket count, a power of two.

        Scales with the id count and, up to one bucket per id, with the size of the largest table.
        """
        id_count = self.entries.row_count
        target_buckets = max(
            id_count // IDS_PER_BUCKET,
            min(self.source_bytes // BYTES_PER_BUCKET, id_count // 2),
        )
        return min(1 << target_buckets.bit_length(), MAX_BUCKETS)


class HashShard(NamedTuple):
    """Shard ``number`` (0-based) of ``count`` shards that split the ids evenly by hash."""

    number: int
    count: int

    def holds(self, id_column: Column) -> Column:
        return _hash_bucket(id_column, self.count) == self.number


class Archive:
    """The backup ``name`` under ``destination``, which may be any Hadoop URI."""

    def __init__(self, spark: SparkSession, destination: str, name: str):
        validate_destination(destination)
        self.spark = spark
        self.name = name
        self.folder = Location(spark, destination).named(name)
        self._catalog = StoredTable(self.folder / "catalog")
        self._tables: dict[Dump, StoredTable] = {}
        self._manifest: dict[str, Any] | None = None

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> Archive:
        """Open the first backup at or under ``folder``, without listing any backup's data files."""
        stack = [Location(spark, folder)]
        while stack:
            location = stack.pop()
            if any(
                (run / MANIFEST_FILE).exists() for run in (location / "runs").folders()
            ):
                destination, name = location.qualified().rsplit("/", 1)
                return cls(spark, destination, unquote(name))
            stack += reversed(location.folders())
        raise ArchiveError(f"there is no finished backup below {folder}")

    def manifest(self) -> dict[str, Any]:
        """Return the manifest of the latest completed run, cached on first access."""
        manifest = self._newest_manifest()
        if manifest is None:
            raise ArchiveError(f"there is no finished backup at {self.folder}")
        return manifest

    def exists(self) -> bool:
        return self._newest_manifest() is not None

    def book(self) -> Book:
        """Return the book that was run, with its effective dates."""
        return Book.from_manifest(self.manifest())

    def identity(self) -> str:
        """Return the backup's unique identifier, which is preserved when the backup is copied."""
        return self.manifest()["archive"]["identity"]

    def runs(self) -> dict[int, int]:
        """Map each completed run whose dumps are still active to its bucket count."""
        run_ranges = self.manifest()["archive"]["runs"]
        return {
            number: run_range["buckets"]
            for run_range in run_ranges
            for number in _numbers([run_range])
        }

    def dumps(self, **filters: str) -> list[Dump]:
        """Return the dumps in book order, optionally filtered by field values."""
        dump_entries = self.manifest()["archive"]["dumps"]
        return [
            Dump(**dump) for dump in dump_entries if filters.items() <= dump.items()
        ]

    def catalog(self) -> DataFrame:
        """Return one row per chapter and id: `CATALOG_COLUMNS`, custom columns and `RUN_COLUMN`."""
        runs = _numbers(self.manifest()["archive"]["catalog"])
        entries = self._catalog.read([str(number) for number in runs])
        if len(runs) > 1:
            entries = get_first_per_key(entries, ["chapters", "id"], desc(RUN_COLUMN))
        custom_columns = [
            column(name)
            for name in entries.columns
            if name not in (*CATALOG_COLUMNS, RUN_COLUMN)
        ]
        return entries.select(*CATALOG_COLUMNS, *custom_columns, RUN_COLUMN)

    def read(
        self,
        dump: Dump,
        ids: Collection[str] | None = None,
        share: HashShard | None = None,
        buckets: Collection[str] | None = None,
    ) -> DataFrame:
        """Read a dump, including `RUN_COLUMN` and, if it is keyed by id, `OWNER_COLUMN`.

        Filtering by ``ids``, a hash shard (``share``) or ``buckets`` (see `buckets_of`) prunes
        partitions. If several runs selected an id, only the latest run's rows are returned.
        """
        runs, batches = self.runs(), self._batches()
        df = self.table(dump).read(batches)
        if OWNER_COLUMN not in df.columns:
            return df
        if ids is not None:
            ids_df = self.spark.createDataFrame(
                pa.table({"id": pa.array(ids, pa.string())})
            )
            df = df.filter(is_one_of(OWNER_COLUMN, ids))
            buckets = self.buckets_of(ids_df)
        if buckets is not None:
            df = df.filter(is_one_of(BUCKET_COLUMN, buckets))
        if share and share.count > 1:
            is_aligned = all(count % share.count == 0 for count in runs.values())
            partition_filter = col(BUCKET_COLUMN) % share.count == share.number
            df = df.filter(
                partition_filter if is_aligned else share.holds(col(OWNER_COLUMN))
            )
        if len(runs) > 1:
            entries = self._catalog.read(batches).filter(
                col("chapters") == dump.chapter
            )
            latest_runs_df = aggregate_by_keys(
                entries.withColumnRenamed("id", OWNER_COLUMN),
                [OWNER_COLUMN],
                F.max(RUN_COLUMN).alias(RUN_COLUMN),
            )
            df = df.join(latest_runs_df, [OWNER_COLUMN, RUN_COLUMN], "left_semi")
        return df.drop(BUCKET_COLUMN)

    def check(self, dump: Dump) -> None:
        """Raise `VerificationError` on a row count mismatch. Reads only Parquet footers."""
        table, batches = self.table(dump), self._batches()
        expected_count = sum(segment.row_count for segment in table.segments(batches))
        if (actual_count := table.read(batches).count()) != expected_count:
            raise VerificationError(
                f"{table.folder} holds {actual_count} of its {expected_count} rows"
            )

    def buckets_of(self, entries: DataFrame) -> set[str] | None:
        """Return the buckets (at most `MAX_BUCKETS`) that may contain any ``id`` in ``entries``."""
        bucket_counts = set(self.runs().values())
        if bucket_counts == {1}:
            return None
        bucket_expr = explode(
            array(*(_hash_bucket(col("id"), count) for count in bucket_counts))
        )
        return {
            str(bucket)
            for (bucket,) in entries.select(bucket_expr).distinct().collect()
        }

    def file_sizes(self, dump: Dump) -> DataFrame:
        """Return one row with ``size_bytes`` for each file that `read` uses for a dump."""
        return self.table(dump).file_sizes(self._batches())

    def definition(self, dump: Dump, run: int) -> TableDefinition | None:
        """Return the source table definition that a run recorded for a full-table dump."""
        file = self._definition_file(dump, run)
        return TableDefinition.from_json(file.read_text()) if file.exists() else None

    def define(self, dump: Dump, run: RunMetadata, definition: TableDefinition) -> None:
        if not (file := self._definition_file(dump, run.number)).exists():
            file.publish_text(definition.to_json())

    def table(self, dump: Dump) -> StoredTable:
        folder = self.folder.named(*dump.path)
        return self._tables.setdefault(
            dump, StoredTable(folder, partition_by=[BUCKET_COLUMN])
        )

    def last_run(self) -> RunMetadata | None:
        """Return the latest run, whether or not it completed."""
        run_file = self._newest(_RUN_FILE)
        if run_file is None:
            return None
        payload = json.loads(run_file.read_text())
        return RunMetadata(
            **{**payload, "entries": Segment.from_stored(payload["entries"])}
        )

    def begin_run(
        self,
        request: str,
        selection: Selection,
        entries: DataFrame,
        extends: bool,
        source_bytes: int,
    ) -> RunMetadata:
        """Start a run and stage its catalog entries, which are not visible until it completes."""
        number = max(map(int, (self.folder / "runs").names()), default=0) + 1
        staged = self._catalog.stage(entries.withColumn(RUN_COLUMN, lit(number)))
        run = RunMetadata(
            number, request, selection.as_options(), extends, staged, source_bytes
        )
        self._run_file(run, _RUN_FILE).publish_text(json.dumps(asdict(run)))
        return run

    def ids(self, run: RunMetadata, *chapters: str) -> DataFrame:
        """Return the distinct ids a run selected for the given chapters, as `OWNER_COLUMN`."""
        entries = self._catalog.read_staged(run.entries).filter(
            col("chapters").isin(*chapters)
        )
        ids_df = entries.select("id").toDF(OWNER_COLUMN)
        return ids_df if len(chapters) == 1 else distinct_keys(ids_df, OWNER_COLUMN)

    def write(self, run: RunMetadata, dump: Dump, rows: DataFrame) -> None:
        """Write a dump, unless an earlier attempt at this run already wrote it."""
        rows = rows.withColumn(RUN_COLUMN, lit(run.number))
        if OWNER_COLUMN in rows.columns:
            rows = rows.withColumn(
                BUCKET_COLUMN, _hash_bucket(col(OWNER_COLUMN), run.buckets)
            )
        self.table(dump).append(
            _apply_storage_layout(dump, rows, run.buckets), str(run.number)
        )

    def written(self, run: RunMetadata, dump: Dump) -> DataFrame:
        """Read back exactly the rows passed to `write`."""
        return self.table(dump).read([str(run.number)]).drop(RUN_COLUMN, BUCKET_COLUMN)

    def finish_run(self, run: RunMetadata, book: Book, dumps: Sequence[Dump]) -> None:
        """Publish the catalog and then the manifest. All dumps must have been written."""
        if self.has_mark(run, MANIFEST_FILE):
            return
        if str(run.number) not in self._catalog.batches():
            self._catalog.commit(run.entries, batch=str(run.number))
        previous_manifest = self._newest_manifest()
        retain_dumps = (
            previous_manifest is not None
            and book.by_id
            and previous_manifest["apiVersion"] == book.version
        )
        retained_state = previous_manifest["archive"] if retain_dumps else {}
        catalog_state = retained_state if run.extends else {}
        all_dumps = [
            *dumps,
            *(Dump(**dump) for dump in retained_state.get("dumps", [])),
        ]
        state = {
            "identity": retained_state.get("identity", run.entries.name),
            "runs": _append_run_to_series(
                retained_state.get("runs", []), run.number, buckets=run.buckets
            ),
            "catalog": _append_run_to_series(
                catalog_state.get("catalog", []), run.number
            ),
            "dumps": [asdict(dump) for dump in dict.fromkeys(all_dumps)],
        }
        effective_book = replace(book, dates=Selection.of(**run.options))
        manifest = {**effective_book.to_manifest(), "archive": state}
        self._run_file(run, MANIFEST_FILE).publish_text(format_yaml(manifest))
        self._manifest = manifest

    def rewrite(self, dump: Dump, keep: Transform) -> None:
        """Rewrite a dump across all its runs, retaining only the rows that ``keep`` returns."""
        table = self.table(dump)
        buckets = max(self.runs().values())
        apply_layout = partial(_apply_storage_layout, dump, buckets=buckets)
        table.commit(
            onto=table.stage_removal(keep, by_batch=True, lay_out=apply_layout)
        )

    def rewrite_catalog(self, keep: Transform) -> None:
        self._catalog.commit(onto=self._catalog.stage_removal(keep, by_batch=True))

    def unused_folders(self) -> list[str]:
        """List folders orphaned by partial writes or rewrites. Call only while no run is active."""
        return [
            folder for table in self._all_tables() for folder in table.unused_folders()
        ]

    def purge(self) -> list[str]:
        """Delete the `unused_folders` written by this instance.

        Returns the remaining ones, which the library never deletes and their owner must remove.
        """
        return [folder for table in self._all_tables() for folder in table.purge()]

    def has_mark(self, run: RunMetadata, marker: str) -> bool:
        return self._run_file(run, marker).exists()

    def set_mark(self, run: RunMetadata, marker: str) -> None:
        if not self.has_mark(run, marker):
            self._run_file(run, marker).publish_text(f"{marker}\n")

    def _batches(self) -> list[str]:
        return [str(number) for number in self.runs()]

    def _all_tables(self) -> list[StoredTable]:
        return [self._catalog, *map(self.table, self.dumps())]

    def _definition_file(self, dump: Dump, run: int) -> Location:
        return self.table(dump).folder / f"definitions/{run:08d}.json"

    def _run_file(self, run: RunMetadata, name: str) -> Location:
        return self.folder / f"runs/{run.number:08d}/{name}"

    def _newest(self, name: str) -> Location | None:
        runs_folder = self.folder / "runs"
        candidates = (
            runs_folder / f"{number}/{name}" for number in reversed(runs_folder.names())
        )
        return next((file for file in candidates if file.exists()), None)

    def _newest_manifest(self) -> dict[str, Any] | None:
        if self._manifest is None and (manifest_file := self._newest(MANIFEST_FILE)):
            manifest = parse_yaml(manifest_file.read_text())
            require_valid(manifest)
            for name in ("runs", "catalog"):
                manifest["archive"][name] = list(
                    map(_normalize_legacy_entry, manifest["archive"][name])
                )
            self._manifest = manifest
        return self._manifest


def _append_run_to_series(
    run_ranges: list[dict], number: int, **attributes: int
) -> list[dict]:
    """Append a run, merging consecutive runs with equal attributes into one range."""
    if run_ranges and run_ranges[-1] == {
        **run_ranges[-1],
        **attributes,
        "last": number - 1,
    }:
        return [*run_ranges[:-1], {**run_ranges[-1], "last": number}]
    return [*run_ranges, {"first": number, "last": number, **attributes}]


def _numbers(run_ranges: list[dict]) -> list[int]:
    return [
        number
        for run_range in run_ranges
        for number in range(run_range["first"], run_range["last"] + 1)
    ]


def _normalize_legacy_entry(entry: int | dict) -> dict:
    """Convert a legacy single-run manifest entry to the run range format."""
    entry = {"number": entry} if isinstance(entry, int) else dict(entry)
    number = entry.pop("number", None)
    return {"first": number, "last": number, **entry}


def _apply_storage_layout(dump: Dump, rows: DataFrame, buckets: int) -> DataFrame:
    """Cluster rows by id or member table for partition pruning and Parquet data skipping."""
    if OWNER_COLUMN not in rows.columns:
        return (
            rows.sortWithinPartitions(TABLE_NAME_COLUMN)
            if dump.kind == MEMBERS
            else rows
        )
    if buckets > 1:
        # Unlike a repartition, a rebalance spreads a skewed id over many tasks and files.
        rows = rows.hint("rebalance", BUCKET_COLUMN)
    return rows.sortWithinPartitions(BUCKET_COLUMN, OWNER_COLUMN)


def _hash_bucket(id_column: Column, buckets: int) -> Column:
    return pmod(xxhash64(id_column), lit(buckets)).cast("int")
