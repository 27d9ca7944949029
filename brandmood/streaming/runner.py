"""Run streaming queries against idempotent sinks, so each micro-batch is written exactly once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from brandmood.config import TriggerSettings
from brandmood.sources.files import Folder


def run_stream(
    source: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    checkpoint_dir: str,
    trigger_settings: TriggerSettings,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_name)`` for each micro-batch.

    Blocks until the query terminates if ``trigger_settings.drain`` is set. After a restart, Spark replays the
    uncommitted batch. Its name stays the same, which lets the sinks skip writes they have already committed.
    """
    stream_name = _get_stream_name(source.sparkSession, checkpoint_dir)
    query = (
        source.writeStream.foreachBatch(
            lambda batch_df, batch_id: write_batch(
                batch_df, f"{stream_name}-{batch_id:010d}"
            )
        )
        .outputMode(output_mode)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger_settings.trigger)
        .start()
    )
    if trigger_settings.drain:
        query.awaitTermination()
    return query


def _get_stream_name(spark: SparkSession, checkpoint_dir: str) -> str:
    """Get or create a stream name unique to the checkpoint, since a new checkpoint restarts batch IDs at 0."""
    name_dir = Folder(spark, f"{checkpoint_dir}/name")
    if not name_dir.names():
        name_dir.create(uuid.uuid4().hex[:12])
    return name_dir.names()[0]
