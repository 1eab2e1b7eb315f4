"""Helpers for reading corpus operator inputs and materializing intermediate results."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager
from typing import Any, TypeVar

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    transform,
)

from coldshelf.llm.arrays import release_memory
from coldshelf.session import session_settings
from coldshelf.workspace import estimate_size_bytes, materialize_measured

T = TypeVar("T")

# An input below this size may be a single Parquet row group, which only one task can read.
SMALL_INPUT_BYTES = 32 << 20
# Batch size limit applied by `limit_arrow_batch_size`. A batch can exceed it by at most one row.
BATCH_BYTES = 2 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: Column | str = "text") -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def select_texts(docs_df: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and sanitized ``text`` to avoid collisions with internal columns."""
    return docs_df.select(doc_id(), sanitize_text().alias("text"))


def evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Pass ``expr`` to ``func``, evaluating it once per row rather than once per array element."""
    return transform(array(expr), lambda value: func(value))[0]


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a small input across all cores before expensive work; leave large ones as is."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        rows.repartition(parallelism)
        if estimate_size_bytes(rows) < SMALL_INPUT_BYTES
        else rows
    )


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit Arrow batches to `BATCH_BYTES` for jobs run inside the ``with`` block.

    Spark's default of 10,000 rows can mean tens of megabytes of text. Each task holds several
    copies of its batch in Python and off-heap memory, which Spark neither tracks nor spills.
    """
    max_bytes = min(BATCH_BYTES, spark._jconf.arrowMaxBytesPerBatch())
    return session_settings(
        spark, {"spark.sql.execution.arrow.maxBytesPerBatch": str(max_bytes)}
    )


def map_batches(rows: DataFrame, func: Callable, schema: str) -> DataFrame:
    """Run ``mapInArrow``, releasing memory after each task so reused workers do not retain it."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return rows.mapInArrow(process_partition, schema)


def store(rows: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Materialize ``rows`` in the shared workspace and clean up upstream shuffle files."""
    return store_measured(rows, lasting=lasting)[0]


def store_measured(
    rows: DataFrame, *, lasting: bool = False, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `store`, but also return the row ``count`` and the aggregates in ``measures``."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_measured(
            rows, lasting=lasting, count=count(lit(1)), **measures
        )


def share(spark: SparkSession, model: T) -> Broadcast[T]:
    """Broadcast a bounded-size object with its class, which need not be installed on executors."""
    return spark.sparkContext.broadcast(_SelfUnpackingPickle(cloudpickle.dumps(model)))


class _SelfUnpackingPickle(bytes):
    """A pickled payload that is deserialized automatically when the broadcast is unpickled."""

    def __reduce__(self) -> tuple:
        return pickle.loads, (bytes(self),)
