"""Collector job that filters the raw platform feed and publishes it to the message channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from brandmood.config import DEFAULT_LANGUAGE, TriggerSettings
from brandmood.operators.brands import BrandList, filter_tracked_lines
from brandmood.sources.channels import Channel
from brandmood.streaming.runner import run_stream


def start_collector(
    feed: DataFrame,
    brands: BrandList,
    channel: Channel,
    checkpoint: str,
    language: str = DEFAULT_LANGUAGE,
    pace: TriggerSettings = TriggerSettings(),
) -> StreamingQuery:
    """Start a streaming query that publishes the raw feed lines of posts in ``language`` mentioning a tracked brand."""

    def publish_batch(batch_df: DataFrame, batch_name: str) -> None:
        messages = filter_tracked_lines(batch_df, brands, language).selectExpr(
            "line_id AS msg_id",
            "string(NULL) AS msg_key",
            "body AS msg_value",
            "received_ts AS ingest_ts",
        )
        channel.publish(messages, batch_name)

    return run_stream(feed, publish_batch, checkpoint, pace)
