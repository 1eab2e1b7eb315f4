"""Working directories on storage shared by all executors.

Intermediate results are materialized there as Parquet. This truncates the lineage of iterative jobs,
survives executor loss, and gives the optimiser accurate size statistics for downstream joins.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from coldshelf.errors import OptionError
from coldshelf.functions.sizes import row_bytes, total
from coldshelf.sources.storage import Location

CHECKPOINT_SETTING = "spark.checkpoint.dir"
UNKNOWN_BYTES = 1 << 60
# Spark estimates key size as a fraction of compressed file size; in memory it is several times that.
ESTIMATE_MARGIN = 8

_NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_temporary_folder: ContextVar[Location | None] = ContextVar(
    "temporary_folder", default=None
)


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the checkpoint directory; only local sessions fall back to a temporary one."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return Location(spark, root)
    if not sc.master.startswith("local"):
        raise OptionError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
        )
    temp_dir = Location(spark, tempfile.mkdtemp(prefix="coldshelf-"))
    temp_dir.remove_on_exit()
    sc.setCheckpointDir(temp_dir.uri)
    return Location(spark, sc.getCheckpointDir())


def new_temp_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path under the checkpoint root."""
    return get_checkpoint_root(spark) / f"{prefix}-{uuid.uuid4().hex}"


@contextmanager
def temporary_results(spark: SparkSession) -> Iterator[None]:
    """Write results materialized in the ``with`` block to a temp directory, deleted on exit."""
    temp_dir = new_temp_location(spark, "work")
    token = _temporary_folder.set(temp_dir)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        temp_dir.remove()


def materialize(rows: DataFrame, *, lasting: bool = False) -> DataFrame:
    """Write ``rows`` to Parquet and return a DataFrame backed by those files.

    They are deleted when the application ends or, unless ``lasting``, when `temporary_results` exits.
    """
    temp_dir = None if lasting else _temporary_folder.get()
    output_dir = (
        temp_dir / uuid.uuid4().hex
        if temp_dir
        else new_temp_location(rows.sparkSession, "work")
    )
    rows.write.options(**_NO_SUCCESS_FILE).parquet(output_dir.uri)
    if not temp_dir:
        output_dir.remove_on_exit()
    return rows.sparkSession.read.schema(rows.schema).parquet(output_dir.uri)


def materialize_measured(
    rows: DataFrame, *, lasting: bool = False, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return (
        materialize(rows.observe(observation, *metric_cols), lasting=lasting),
        observation.get,
    )


def materialize_keys_if_large(keys_df: DataFrame) -> DataFrame:
    """Apply `materialize_keys` to a join's lookup side if it may exceed the broadcast threshold.

    Spark estimates a filtered table at its unfiltered size, and starts shuffling the wide side
    before runtime statistics are available. With an accurate size, it broadcasts a small key set
    and avoids shuffling the wide side; a large key set still uses a shuffle join.
    """
    return (
        materialize_keys(keys_df)
        if _may_exceed_broadcast_threshold(keys_df)
        else keys_df
    )


def materialize_keys(keys_df: DataFrame) -> DataFrame:
    """Materialize join keys, allowing a broadcast only if they fit the threshold uncompressed."""
    keys_df, metrics = materialize_measured(
        keys_df, size=total(row_bytes(keys_df.schema))
    )
    return (
        keys_df.hint("merge")
        if 0 < _get_broadcast_threshold(keys_df) < metrics["size"]
        else keys_df
    )


def shuffle_unless_small(keys_df: DataFrame) -> DataFrame:
    """Hint a sort-merge join if the lookup side may exceed the broadcast threshold.

    Use this when the other side is cheap to shuffle or is shuffled anyway. Based on its own
    estimate, Spark would collect millions of keys from a wide table to broadcast them.
    """
    return (
        keys_df.hint("merge") if _may_exceed_broadcast_threshold(keys_df) else keys_df
    )


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimiser's size estimate, which is at least `UNKNOWN_BYTES` if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _may_exceed_broadcast_threshold(keys_df: DataFrame) -> bool:
    return (
        0
        < _get_broadcast_threshold(keys_df)
        < estimate_size_bytes(keys_df) * ESTIMATE_MARGIN
    )


def _get_broadcast_threshold(keys_df: DataFrame) -> int:
    return keys_df.sparkSession._jconf.autoBroadcastJoinThreshold()
