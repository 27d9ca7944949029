"""Two incrementally updated summary tables that serve report form requests without scanning the post store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from brandmood.config import TriggerSettings
from brandmood.functions.labels import LABELS, sums, total
from brandmood.operators.classifier import Classifier
from brandmood.operators.leaders import latest_posts, rank_by_recency
from brandmood.operators.parsing import parse_valid_posts
from brandmood.operators.range_reports import ReportSummaries
from brandmood.scaling.frames import cached
from brandmood.sources.tables import UpsertTable
from brandmood.streaming.live_tables import DailySentiment
from brandmood.streaming.runner import run_stream

LATEST_POSTS_SCHEMA = "brand string, result string, recency int, post_id bigint, text string, created_date date"


class LiveDashboard:
    """Daily counts and latest posts under ``path``, consistent with a post store that doesn't deduplicate."""

    def __init__(self, spark: SparkSession, path: str):
        self._daily = DailySentiment(spark, f"{path}/daily")
        self._latest = UpsertTable(
            spark, f"{path}/latest", LATEST_POSTS_SCHEMA, rank_by_recency
        )

    def start_with(self, posts: DataFrame) -> None:
        """Initialize both summaries from the stored posts. Subsequent calls have no effect."""
        self._daily.start_with(posts)
        if self._latest.is_new():
            self._latest.start_with(latest_posts(posts))

    def start(
        self,
        messages: DataFrame,
        classifier: Classifier,
        checkpoint: str,
        trigger: TriggerSettings = TriggerSettings(),
    ) -> StreamingQuery:
        """Start a streaming query that classifies each micro-batch once and updates both summaries."""

        def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
            with cached(classifier.classify(parse_valid_posts(batch_df))) as posts:
                self._daily.add(posts, batch_name)
                self._latest.append(posts, batch_name)

        return run_stream(messages, upsert_batch, checkpoint, trigger)

    def summaries(self) -> ReportSummaries:
        """Return both summaries as of the last committed batch, with daily streamed post counts in ``from_stream``."""
        label_counts = (
            total(when(col("result") == label, col("num_posts"))).alias(label)
            for label in LABELS
        )
        daily_counts = (
            self._daily.read()
            .groupBy("brand", "created_date")
            .agg(*label_counts, *sums("from_stream"))
        )
        return ReportSummaries(daily_counts, self._latest.read())
