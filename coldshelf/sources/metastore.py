"""Format-independent access to the tables in one Spark catalog namespace."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count

from coldshelf.functions.columns import quote_name
from coldshelf.sources.database import Database, TableFamily
from coldshelf.sources.schemas import align_and_pad_by_position

BATCH_PROPERTY = "coldshelf.batch."


class CatalogDatabase(Database):
    """Catalog tables that support inspection, backup and append-only restore.

    Cleaning and overwriting are unsupported: Spark can only delete rows from plain catalog tables
    by overwriting their files, which is not atomic. A batch label is recorded in the table
    properties just after its rows are written. To avoid duplicates if a run stops between those
    two steps, restore tables that have no key with the 'skip_rows' policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        *,
        keys: Mapping[str, Sequence[str]] | None = None,
        family: TableFamily | None = None,
    ):
        super().__init__(spark, family)
        self.namespace = namespace
        self._keys = keys or {}

    def table_names(self) -> list[str]:
        tables_df = self.spark.sql(f"SHOW TABLES IN {self.namespace}").filter(
            "NOT isTemporary"
        )
        return sorted(row.tableName for row in tables_df.collect())

    def has_table(self, table: str) -> bool:
        return self.spark.catalog.tableExists(self._name(table))

    def read(self, table: str) -> DataFrame:
        return self.spark.table(self._name(table))

    def key(self, table: str) -> list[str]:
        return list(self._keys.get(table, ()))

    def batches(self, table: str) -> Sequence[str]:
        if not self.has_table(table):
            return ()
        properties_df = self.spark.sql(f"SHOW TBLPROPERTIES {self._name(table)}")
        labels_df = properties_df.filter(col("key").startswith(BATCH_PROPERTY))
        return [bytes.fromhex(row.value).decode() for row in labels_df.collect()]

    def append(self, table: str, df: DataFrame, batch: str | None = None) -> int:
        if batch and batch in self.batches(table):
            return 0
        if not self.has_table(table):
            df.limit(0).write.saveAsTable(self._name(table))
        observation = Observation()
        aligned_df = align_and_pad_by_position(df, self.read(table).schema)
        aligned_df.observe(observation, count("*").alias("rows")).write.insertInto(
            self._name(table)
        )
        if batch:
            # Hex-encode the label because Spark redacts properties that look like secrets.
            property_key = BATCH_PROPERTY + hashlib.sha256(batch.encode()).hexdigest()
            property_sql = f"'{property_key}' = '{batch.encode().hex()}'"
            self.spark.sql(
                f"ALTER TABLE {self._name(table)} SET TBLPROPERTIES ({property_sql})"
            )
        return observation.get["rows"]

    def _name(self, table: str) -> str:
        return f"{self.namespace}.{quote_name(table)}"
