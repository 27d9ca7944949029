"""Per-minute traffic metrics for the message stream.

These streaming aggregations have no watermark, because messages must be counted however late they arrive. The state
is one small row per minute, so it grows with elapsed time rather than message volume.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, max_by, when
from pyspark.sql.streaming import StreamingQuery

from brandmood import schemas
from brandmood.config import TriggerSettings
from brandmood.functions.dates import MINUTE, millis_between, period_start
from brandmood.operators.parsing import parse_messages, parse_valid_posts
from brandmood.sources.tables import UpsertTable
from brandmood.streaming.runner import run_stream


class MinuteTable(ABC):
    """Base class for per-minute metrics tables. Each micro-batch upserts the minutes it updated.

    ``schema`` must start with ``minute_start`` followed by a message count. The count increases with every update
    to a minute, so it serves as the version column for deduplication.
    """

    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self.schema, self._newest_rows)

    @staticmethod
    @abstractmethod
    def summarise(messages: DataFrame) -> DataFrame:
        """Aggregate a batch or stream of messages into per-minute metrics."""

    def start(
        self,
        messages: DataFrame,
        checkpoint_dir: str,
        trigger_settings: TriggerSettings = TriggerSettings(),
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from ``messages``."""
        return run_stream(
            self.summarise(messages),
            self._upsert,
            checkpoint_dir,
            trigger_settings,
            output_mode="update",
        )

    def read(self) -> DataFrame:
        """Return the metrics as of the last committed batch."""
        return self._table.read()

    def _upsert(self, batch_df: DataFrame, batch_name: str) -> None:
        if self._table.has_batch(batch_name):
            # The batch was written but not checkpointed. Spark only saves its state if the batch is evaluated.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._table.append(batch_df, batch_name)

    def _newest_rows(self, df: DataFrame) -> DataFrame:
        minute_col, *metric_cols = schemas.column_names(self.schema)
        return df.groupBy(minute_col).agg(
            *(max_by(name, metric_cols[0]).alias(name) for name in metric_cols)
        )


class PostsPerMinute(MinuteTable):
    """Valid message counts per event-time minute, including how many arrived more than a minute ``late``."""

    schema = "minute_start timestamp, deliveries bigint, late bigint"

    @staticmethod
    def summarise(messages: DataFrame) -> DataFrame:
        is_late = col("ingest_ts") > col("created_at") + expr("INTERVAL 60 SECONDS")
        return (
            parse_valid_posts(messages)
            .groupBy(period_start("created_at", MINUTE).alias("minute_start"))
            .agg(count("*").alias("deliveries"), count_if(is_late).alias("late"))
        )


class ArrivalLatency(MinuteTable):
    """Message counts per ingestion-time minute, with creation-to-ingestion latency for valid messages."""

    schema = "minute_start timestamp, received bigint, valid bigint, min_ms bigint, max_ms bigint, avg_ms double"

    @staticmethod
    def summarise(messages: DataFrame) -> DataFrame:
        latency = when(
            col("reason").isNull(), millis_between("created_at", "ingest_ts")
        )
        return (
            parse_messages(messages)
            .groupBy(period_start("ingest_ts", MINUTE).alias("minute_start"))
            .agg(
                count("*").alias("received"),
                count(latency).alias("valid"),
                F.min(latency).alias("min_ms"),
                F.max(latency).alias("max_ms"),
                avg(latency).alias("avg_ms"),
            )
        )
