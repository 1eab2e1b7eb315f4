"""Track which dumps have been restored into each target table."""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, xxhash64

from coldshelf.functions.columns import OWNER_COLUMN
from coldshelf.plans.selection import Selection
from coldshelf.sources.archive import RUN_COLUMN, HashShard
from coldshelf.sources.database import Database
from coldshelf.workspace import materialize

# Metadata tables in the target that record the dumps skipped by restores and the id DataFrames
# passed to them. Each is created on first use.
SKIPPED_TABLE = "coldshelf_skipped"
SELECTIONS_TABLE = "coldshelf_selections"

_LABEL_PREFIX = "restore "


def register_ids(target: Database, ids: DataFrame) -> str:
    """Idempotently store distinct ids in the target and return their content-based fingerprint."""
    checksums = (
        F.sum(xxhash64(OWNER_COLUMN, lit(seed)).cast("decimal(38,0)"))
        for seed in range(2)
    )
    fingerprint = "/".join(map(str, ids.agg(*checksums).first()))
    target.append(
        SELECTIONS_TABLE,
        ids.select(lit(fingerprint).alias("id_list"), OWNER_COLUMN),
        batch=fingerprint,
    )
    return fingerprint


@dataclass(frozen=True)
class Receipt:
    """A record of the dumps restored into a table, stored as the batch label of their append.

    A receipt identifies dumps by the options and id shard that selected them from the catalog as
    of ``last_run``, so it stays small for any number of ids. Ids passed as a DataFrame are
    referenced by the ``id_list`` fingerprint that `register_ids` returned.
    """

    backup: str
    last_run: int
    options: dict[str, Any]
    policy: str
    table: str
    share: HashShard = HashShard(0, 1)
    id_list: str | None = None

    @classmethod
    def from_labels(cls, labels: Iterable[str]) -> list[Receipt]:
        payloads = (
            json.loads(x.removeprefix(_LABEL_PREFIX))
            for x in labels
            if x.startswith(_LABEL_PREFIX)
        )
        return [
            cls(**{**fields, "share": HashShard(*fields["share"])})
            for fields in payloads
        ]

    def label(self) -> str:
        return _LABEL_PREFIX + json.dumps(asdict(self))

    def covers(self, catalog: DataFrame, target: Database) -> Column:
        """Return a predicate matching the backup's catalog rows that this receipt covers."""
        is_selected = Selection.of(**self.options).condition(
            catalog, "id", col("created_at")
        )
        if self.id_list:
            registered_ids = target.read(SELECTIONS_TABLE).filter(
                col("id_list") == self.id_list
            )
            is_selected &= col("id").isin(registered_ids.select(OWNER_COLUMN))
        is_covered = (
            is_selected
            & self.share.holds(col("id"))
            & (col(RUN_COLUMN) <= self.last_run)
        )
        return coalesce(is_covered, lit(False))

    def note_skipped(self, target: Database, skipped: DataFrame) -> None:
        """Record the `OWNER_COLUMN` and ``reason`` of skipped dumps for use after a restart.

        After a partial restore, the table no longer shows which conflicts existed beforehand.
        """
        key_columns = (
            lit(value).alias(name) for name, value in self._subject().items()
        )
        target.append(
            SKIPPED_TABLE, skipped.select(*key_columns, OWNER_COLUMN, "reason")
        )

    def noted_skips(self, target: Database) -> list[DataFrame]:
        """Return the skips recorded by `note_skipped` for this backup, table and policy, if any."""
        if not target.has_table(SKIPPED_TABLE):
            return []
        skipped = target.read(SKIPPED_TABLE)
        for name, value in self._subject().items():
            skipped = skipped.filter(col(name) == value)
        return [
            materialize(skipped.select(OWNER_COLUMN, "reason").distinct(), lasting=True)
        ]

    def _subject(self) -> dict[str, str]:
        return {
            "backup": self.backup,
            "table_name": self.table,
            "policy": str(self.policy),
        }
