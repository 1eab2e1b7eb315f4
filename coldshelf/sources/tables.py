"""Parquet tables with atomic appends and rewrites.

Spark's built-in ``overwrite`` deletes before it writes, and its ``append`` is not idempotent. Here
each write goes to a new folder under ``data/`` and becomes visible only once a small numbered file
under ``commits/`` references it. That commit file also records a batch label, so retried writes are
detected and skipped. Deletes are copy-on-write and replace only the affected files. Files written
by earlier runs are never deleted; `StoredTable.unused_folders` lists what can be cleaned up. A
table supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from dataclasses import replace
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count_if,
    desc,
    lit,
    regexp_extract,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from coldshelf.errors import TableError
from coldshelf.functions.columns import column, is_one_of
from coldshelf.relational import get_first_per_key, union_all
from coldshelf.session import run_concurrently
from coldshelf.sources.commits import Commit, CommitLog, Segment
from coldshelf.sources.files import file_sizes
from coldshelf.sources.storage import Location

SEGMENT_COLUMN = "shelf_segment"
FILE_COLUMN = "shelf_file"
MAX_UPSERT_SEGMENTS = 16
# Minimum number of segments per compaction, and the row count at which a segment is no longer compacted.
SEGMENTS_PER_MERGE = 16
FULL_SEGMENT_ROWS = 10_000_000

Transform = Callable[[DataFrame], DataFrame]


def scan_active_files(scan_df: DataFrame, replaced: Collection[str]) -> DataFrame:
    """Add `FILE_COLUMN` with each row's path in commit log format, and prune ``replaced`` files.

    Paths within a segment start at the segment folder so that the table can be relocated. Spark
    evaluates the path per row, so this uses a substring search: a regex costs more than the scan.
    """
    path = col("_metadata.file_path")
    delimiter = f"/{SEGMENT_COLUMN}="
    relative_path = concat(
        lit(f"{SEGMENT_COLUMN}="), substring_index(path, delimiter, -1)
    )
    df = scan_df.withColumn(
        FILE_COLUMN, when(path.contains(delimiter), relative_path).otherwise(path)
    )
    return df.filter(~is_one_of(FILE_COLUMN, replaced)) if replaced else df


class StoredTable:
    """A Parquet table stored in a folder and tracked by a commit log.

    With ``origin``, the table starts as a shallow clone of the plain Parquet data at that URI. The
    origin is never copied or modified, so even a very large table is free to clone. Writes are
    partitioned by whichever ``partition_by`` columns are present in the data.
    """

    def __init__(
        self,
        folder: Location,
        *,
        origin: str | None = None,
        origin_schema: StructType | str | None = None,
        partition_by: Sequence[str] = (),
    ):
        self.folder = folder
        self._origin = origin
        self._origin_schema = origin_schema
        self._partition_by = partition_by
        self._log = CommitLog(folder / "commits", Commit(origin=origin))
        self._written_here: list[Location] = []

    def exists(self) -> bool:
        state = self.state()
        return bool(state.origin or state.segments)

    def state(self) -> Commit:
        return self._log.latest()

    def batches(self) -> tuple[str, ...]:
        """Return all committed batch labels."""
        return self.state().batches

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        """Return a snapshot of the whole table or the given batches, isolated from later writes."""
        return self._rows(self.segments(batches), with_origin=batches is None)

    def append(self, rows: DataFrame, batch: str | None = None) -> int:
        """Append rows and return the number written. An already committed batch is skipped."""
        if batch in self.batches():
            return 0
        return self.commit(self.stage(rows), batch=batch)

    def overwrite(self, rows: DataFrame, batch: str | None = None) -> int:
        """Replace the table's rows; ``rows`` may be derived from the table itself."""
        if batch in self.batches():
            return 0
        empty_state = replace(self.state(), origin=None, replaced=(), segments=())
        return self.commit(self.stage(rows), batch=batch, onto=empty_state)

    def merge_small_segments(self, lay_out: Transform) -> None:
        """Compact small segments into one once enough have accumulated. The data is unchanged.

        Each row moves to a segment at least twice as large, so write amplification is logarithmic.
        Compacted batches remain recorded as committed but can no longer be read individually.
        """
        state = self.state()
        candidates = [
            segment
            for segment in state.segments
            if segment.row_count < FULL_SEGMENT_ROWS
        ]
        candidates.sort(key=lambda segment: segment.row_count)
        while candidates and 2 * candidates[-1].row_count > sum(
            segment.row_count for segment in candidates
        ):
            candidates.pop()
        if len(candidates) >= SEGMENTS_PER_MERGE:
            compacted = self.stage(lay_out(self._rows(candidates, with_origin=False)))
            superseded = set(candidates)
            retained = tuple(
                segment for segment in state.segments if segment not in superseded
            )
            self.commit(compacted, onto=replace(state, segments=retained))

    def drop(self) -> None:
        self._log.publish(Commit(self.state().number))

    def stage(self, rows: DataFrame) -> Segment:
        """Write rows to a new segment without committing it."""
        name = f"{self.state().number + 1:08d}-{uuid.uuid4().hex[:12]}"
        observation = Observation()
        observed_df = rows.observe(observation, F.count(lit(1)).alias("rows"))
        partition_columns = [
            col_name for col_name in self._partition_by if col_name in rows.columns
        ]
        observed_df.write.partitionBy(partition_columns).parquet(
            self._segment_folder(name).uri
        )
        self._written_here.append(self._segment_folder(name))
        return Segment(name, rows.schema.json(), observation.get["rows"])

    def stage_removal(
        self,
        keep: Transform,
        *,
        by_batch: bool = False,
        lay_out: Transform = lambda rows: rows,
    ) -> Commit:
        """Rewrite the files affected by a delete and return the pending state to pass to `commit`.

        ``keep`` must filter out the rows to delete and pass any extra columns through. With
        ``by_batch``, the retained rows preserve their batch labels.
        """
        state, affected = self.state(), self._losing_files(keep)
        segments_by_batch = defaultdict(list, {None: []} if "" in affected else {})
        for segment in state.segments:
            if segment.name in affected:
                segments_by_batch[segment.batch if by_batch else None].append(segment)
        unchanged_files = [
            file
            for files in affected.values()
            for file, count in files.items()
            if not count
        ]

        def rewrite_batch(batch: str | None) -> Segment:
            with_origin = batch is None and "" in affected
            affected_df = self._rows(
                segments_by_batch[batch], with_origin, unchanged_files
            )
            retained_df = keep(affected_df).select(*map(column, affected_df.columns))
            return replace(self.stage(lay_out(retained_df)), batch=batch)

        def get_replaced_files(segment_name: str) -> tuple[str, ...]:
            return tuple(
                file for file, count in affected.get(segment_name, {}).items() if count
            )

        def has_active_files(segment_name: str) -> bool:
            return segment_name not in affected or not all(
                affected[segment_name].values()
            )

        rewritten = run_concurrently(
            self.folder.spark,
            (partial(rewrite_batch, batch) for batch in segments_by_batch),
        )
        segments = [
            replace(
                segment,
                row_count=segment.row_count
                - sum(affected.get(segment.name, {}).values()),
                replaced=segment.replaced + get_replaced_files(segment.name),
            )
            for segment in state.segments
            if has_active_files(segment.name)
        ]
        state = replace(state, segments=(*segments, *rewritten))
        if has_active_files(""):
            return replace(state, replaced=state.replaced + get_replaced_files(""))
        return replace(state, origin=None, replaced=())

    def read_staged(self, segment: Segment) -> DataFrame:
        return self._rows([segment], with_origin=False)

    def commit(
        self, *staged: Segment, batch: str | None = None, onto: Commit | None = None
    ) -> int:
        """Commit staged segments on top of ``onto`` or the current state; return their row count."""
        state = onto or self.state()
        segments = (
            *state.segments,
            *(replace(segment, batch=batch) for segment in staged),
        )
        batches = (*state.batches, batch) if batch else state.batches
        self._log.publish(replace(state, segments=segments, batches=batches))
        return sum(segment.row_count for segment in staged)

    def segments(self, batches: Collection[str] | None = None) -> list[Segment]:
        batch_filter = None if batches is None else set(batches)
        return [
            s
            for s in self.state().segments
            if batch_filter is None or s.batch in batch_filter
        ]

    def folders(self, batches: Collection[str] | None = None) -> list[str]:
        """Return the folders that `read` scans."""
        origin = self.state().origin if batches is None else None
        segment_uris = [
            self._segment_folder(segment.name).uri for segment in self.segments(batches)
        ]
        return [origin, *segment_uris] if origin else segment_uris

    def replaced_files(self) -> list[str]:
        """Return the superseded files within `folders`, in the path format of `scan_active_files`."""
        return [
            file
            for metadata in (self.state(), *self.segments())
            for file in metadata.replaced
        ]

    def file_sizes(self, batches: Collection[str] | None = None) -> DataFrame:
        """Return one ``size_bytes`` row for each file that `read` scans."""
        sizes_df = file_sizes(self.folder.spark, self.folders(batches))
        return scan_active_files(sizes_df, self.replaced_files()).drop(FILE_COLUMN)

    def unused_folders(self) -> list[str]:
        """Return superseded or partially written folders and files that the table does not read."""
        data_folder = self.folder / "data"
        candidates = [
            self._origin,
            *((data_folder / name).uri for name in data_folder.names()),
        ]
        active_folders = set(self.folders())
        files = (
            (
                data_folder / file
                if file.startswith(SEGMENT_COLUMN)
                else Location(data_folder.spark, file)
            )
            for file in map(unquote, self.replaced_files())
        )
        folders = [
            folder for folder in candidates if folder and folder not in active_folders
        ]
        return folders + [file.uri for file in files if file.exists()]

    def purge(self) -> list[str]:
        """Delete unused data written by this instance and return the unused paths it skipped.

        Earlier snapshots of the table may not be readable afterwards.
        """
        skipped_paths = []
        owned_prefixes = tuple(f"{folder.uri}/" for folder in self._written_here)
        for path in self.unused_folders():
            if f"{path}/".startswith(owned_prefixes) and ".." not in path.removeprefix(
                self.folder.uri
            ):
                Location(self.folder.spark, path).remove()
            else:
                skipped_paths.append(path)
        return skipped_paths

    def _losing_files(self, keep: Transform) -> dict[str, dict[str, int]]:
        """Return ``{segment: {file: row_count}}`` for the segments affected by a delete.

        The origin has the key ''. A file maps to its total row count if ``keep`` drops any of its
        rows, and to 0 otherwise. A single-file table is not scanned: its only segment or origin
        maps to an empty dict, which marks it for a full rewrite.
        """
        df = self._rows(self.segments(), with_origin=True, with_files=True)
        if len(self.folders()) == 1 and len(df.inputFiles()) == 1:
            return {"".join(segment.name for segment in self.segments()): {}}
        combined_df = df.select(FILE_COLUMN, lit(True).alias("is_old")).union(
            keep(df).select(FILE_COLUMN, lit(False))
        )
        count_before = count_if("is_old")
        count_after = count_if(~col("is_old"))
        segment_name = regexp_extract(FILE_COLUMN, rf"\A{SEGMENT_COLUMN}=([^/]*)", 1)
        counts_by_segment = defaultdict(dict)
        counts_df = combined_df.groupBy(FILE_COLUMN).agg(
            when(count_before > count_after, count_before).otherwise(0)
        )
        for name, file, count in sorted(counts_df.select(segment_name, "*").collect()):
            counts_by_segment[name][file] = count
        return {
            name: files
            for name, files in counts_by_segment.items()
            if any(files.values())
        }

    def _rows(
        self,
        segments: Sequence[Segment],
        with_origin: bool,
        skip_files: Sequence[str] = (),
        with_files: bool = False,
    ) -> DataFrame:
        scans = self._scan(segments)
        if with_origin and (origin := self.state().origin):
            reader = self.folder.spark.read
            if self._origin_schema:
                reader = reader.schema(self._origin_schema)
            scans.insert(0, reader.parquet(origin))
        if not scans:
            raise TableError(f"there is no table at {self.folder}")
        if (excluded_files := [*self.replaced_files(), *skip_files]) or with_files:
            scans = [scan_active_files(scan, excluded_files) for scan in scans]
        return union_all(scans).drop(
            SEGMENT_COLUMN, *(() if with_files else (FILE_COLUMN,))
        )

    def _scan(self, segments: Sequence[Segment]) -> list[DataFrame]:
        """Build one scan per distinct schema, regardless of the number of segments."""
        folders_by_schema = defaultdict(list)
        for segment in segments:
            folders_by_schema[segment.schema].append(
                self._segment_folder(segment.name).uri
            )
        return [
            self.folder.spark.read.option("basePath", (self.folder / "data").uri)
            .schema(
                StructType.fromJson(json.loads(schema)).add(SEGMENT_COLUMN, "string")
            )
            .parquet(*folders)
            for schema, folders in folders_by_schema.items()
        ]

    def _segment_folder(self, name: str) -> Location:
        return self.folder / f"data/{SEGMENT_COLUMN}={name}"


class KeyedTable(StoredTable):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows, and reads return the latest row for each key. Segments
    are compacted into one when their count reaches `MAX_UPSERT_SEGMENTS`.
    """

    def __init__(self, folder: Location, key: Sequence[str]):
        super().__init__(folder)
        self.key = list(key)

    def read(self, batches: Collection[str] | None = None) -> DataFrame:
        segments = self.segments(batches)
        if len(segments) < 2:
            return super().read(batches)
        versions_df = union_all(self._scan(segments))
        return get_first_per_key(versions_df, self.key, desc(SEGMENT_COLUMN)).drop(
            SEGMENT_COLUMN
        )

    def upsert(self, rows: DataFrame, batch: str | None = None) -> None:
        """Insert or replace the given rows, which must have unique keys."""
        self.append(rows, batch)
        if len(self.segments()) >= MAX_UPSERT_SEGMENTS:
            self.overwrite(self.read())
