"""Live views of the backups: each id's latest backup, and the progress of uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    explode,
    max_by,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from coldshelf.functions.paths import top_folder
from coldshelf.functions.times import hour_start
from coldshelf.operators.store import is_dump
from coldshelf.relational import semi_join
from coldshelf.sources.storage import Location
from coldshelf.sources.tables import KeyedTable
from coldshelf.streaming.batches import StreamOptions, for_each_batch


class LatestBackups:
    """One row per chapter and id, with its latest backup."""

    def __init__(self, folder: Location):
        self.table = KeyedTable(folder, ["chapters", "id"])

    def follow(self, catalog: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Merge a stream of catalog rows, which may come in any order and repeatedly."""
        return for_each_batch(catalog, options, self.merge)

    def merge(self, entries: DataFrame, label: str | None = None) -> None:
        """Upsert the ids of some catalog rows.

        Each id keeps the names of its backups, so that one seen again is not counted twice.
        """
        key = self.table.key
        sightings = entries.select(*key, "backup_name", "prefix")
        if self.table.exists():
            stored = semi_join(self.table.read(), entries, *key)
            stored = stored.withColumn("backup_name", explode("backups"))
            prefix = when(col("backup_name") == col("latest_backup"), col("prefix"))
            sightings = sightings.union(stored.select(*key, "backup_name", prefix))
        per_backup = sightings.groupBy(*key, "backup_name").agg(
            F.min("prefix").alias("prefix")
        )
        merged = per_backup.groupBy(*key).agg(
            F.max("backup_name").alias("latest_backup"),
            max_by("prefix", "backup_name").alias("prefix"),
            count("*").alias("backup_count"),
            collect_list("backup_name").alias("backups"),
        )
        self.table.upsert(merged, label)

    def read(self) -> DataFrame:
        """``chapters``, ``id``, ``latest_backup``, its ``prefix``, and the ``backup_count``."""
        return self.table.read().drop("backups")


class UploadProgress:
    """One row per backup and hour, with what was uploaded in it."""

    def __init__(self, folder: Location):
        self.table = KeyedTable(folder, ["backup_name", "hour_start"])

    def follow(self, objects: DataFrame, options: StreamOptions) -> StreamingQuery:
        """Count a stream of new objects, and store the hours that each batch changes.

        Uploads can be reported weeks late, so there is no watermark. The state is one small row
        per backup and hour, however many objects there are.
        """
        key = col("object_key")
        hours = (
            objects.filter(key.contains("/"))
            .groupBy(
                top_folder(key).alias("backup_name"),
                hour_start(col("modified_at")).alias("hour_start"),
            )
            .agg(
                count("*").alias("object_count"),
                F.sum("size_bytes").alias("bytes"),
                count_if(is_dump() & (col("size_bytes") == 0)).alias("empty_dumps"),
            )
        )
        return for_each_batch(hours, options, self._store, "update")

    def read(self) -> DataFrame:
        """``backup_name``, ``hour_start``, ``object_count``, ``bytes`` and ``empty_dumps``."""
        return self.table.read()

    def _store(self, hours: DataFrame, label: str) -> None:
        if label in self.table.batches():
            # A replayed batch must still run, because the stream saves its state only then.
            hours.write.format("noop").mode("append").save()
        else:
            self.table.upsert(hours, label)
