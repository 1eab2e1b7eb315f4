"""Helpers for starting streaming queries with exactly-once micro-batch writes."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


@dataclass(frozen=True)
class StreamOptions:
    """Checkpoint location and trigger interval for a streaming query.

    With an ``interval`` such as '1 minute', the query runs until stopped. Without one, it processes
    all available data and terminates; a restart resumes from the checkpoint.
    """

    checkpoint: str
    interval: str | None = None


def for_each_batch(
    stream_df: DataFrame,
    options: StreamOptions,
    write_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``write_batch`` with each micro-batch and a label that is stable across replays.

    Stored tables skip writes whose label is already committed, which makes delivery exactly-once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        write_batch(batch_df, f"stream {query_id} batch {batch_id}")

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", options.checkpoint)
        .trigger(**trigger)
        .start()
    )
