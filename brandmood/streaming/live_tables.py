"""Dashboard tables that are updated incrementally from the message stream.

Post and term keys are unbounded and can never be evicted, so they don't fit in the streaming state store. Instead, each
micro-batch is reduced to partial aggregates that merge in any order and grouping, and the table is the only state.
"""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct, try_divide
from pyspark.sql.streaming import StreamingQuery

from brandmood.config import TriggerSettings
from brandmood.functions.dates import HOUR, MINUTE, period_start
from brandmood.functions.labels import has_valid_label, sums
from brandmood.functions.text import topic_tokens
from brandmood.operators.classifier import Classifier
from brandmood.operators.parsing import parse_valid_posts
from brandmood.operators.terms import explode_tokens
from brandmood.operators.versions import ENGAGEMENT_COLUMNS
from brandmood.scaling.ranking import top_n_per_group
from brandmood.sources.tables import UpsertTable
from brandmood.streaming.runner import run_stream


class LiveTable(ABC):
    """Base class for summaries of branded posts that are independent of arrival order, batching and restarts."""

    schema: str

    def __init__(self, spark: SparkSession, path: str):
        self._table = UpsertTable(spark, path, self.schema, self._merge)

    def start(
        self,
        messages: DataFrame,
        classifier: Classifier,
        checkpoint: str,
        trigger: TriggerSettings = TriggerSettings(),
    ) -> StreamingQuery:
        """Start a streaming query that updates the table from each micro-batch of messages."""

        def upsert_batch(batch_df: DataFrame, batch_name: str) -> None:
            self._table.append(
                self._rows(parse_valid_posts(batch_df), classifier), batch_name
            )

        return run_stream(messages, upsert_batch, checkpoint, trigger)

    def read(self) -> DataFrame:
        """Return the summary as of the last committed batch."""
        return self._table.read()

    @abstractmethod
    def _rows(self, posts: DataFrame, classifier: Classifier) -> DataFrame:
        """Convert valid posts to the rows to upsert, matching ``schema``."""

    @abstractmethod
    def _merge(self, df: DataFrame) -> DataFrame:
        """Reduce rows matching ``schema`` to one row per key."""


class Engagement(LiveTable):
    """One row per post, with the brand and engagement counts from its latest delivery."""

    schema = (
        "post_id bigint, deliveries bigint, first_seen timestamp, "
        "last_seen timestamp, msg_id bigint, brand string, retweet_count bigint, fav_count bigint"
    )
    _of_newest = ("last_seen", "msg_id", "brand", *ENGAGEMENT_COLUMNS)

    def read(self) -> DataFrame:
        return (
            super()
            .read()
            .select(
                "post_id",
                "brand",
                *ENGAGEMENT_COLUMNS,
                "deliveries",
                "first_seen",
                "last_seen",
            )
        )

    def _rows(self, posts: DataFrame, classifier: Classifier) -> DataFrame:
        branded_posts = classifier.brands.branded(posts).withColumnRenamed(
            "ingest_ts", "last_seen"
        )
        return branded_posts.selectExpr(
            "post_id", "1L AS deliveries", "last_seen AS first_seen", *self._of_newest
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        latest_record = F.max(struct(*self._of_newest)).alias("newest")
        merged = df.groupBy("post_id").agg(
            *sums("deliveries"), F.min("first_seen").alias("first_seen"), latest_record
        )
        return merged.select("post_id", "deliveries", "first_seen", "newest.*")


class DailySentiment(LiveTable):
    """Post count and mean score per brand, day and label. Late-arriving posts count toward their creation date."""

    schema = (
        "brand string, created_date date, result string, "
        "num_posts bigint, from_stream bigint, scored bigint, score double"
    )
    _key = ("brand", "created_date", "result")

    def start_with(self, posts: DataFrame) -> None:
        """Initialize a new table by aggregating the stored posts. Subsequent calls have no effect."""
        counts = (
            "1L AS num_posts",
            "0L AS from_stream",
            "bigint(sentiment_score IS NOT NULL) AS scored",
        )
        self._table.start_with(
            posts.filter(has_valid_label()).selectExpr(
                *self._key, *counts, "sentiment_score AS score"
            )
        )

    def add(self, classified_posts: DataFrame, batch_name: str) -> None:
        """Update the aggregates with a batch of posts already classified by another stream."""
        self._table.append(
            self._streamed(
                classified_posts.withColumnRenamed("sentiment_score", "score")
            ),
            batch_name,
        )

    def read(self) -> DataFrame:
        avg_score = try_divide("score", "scored").alias("avg_score")
        return super().read().select(*self._key, "num_posts", "from_stream", avg_score)

    def _rows(self, posts: DataFrame, classifier: Classifier) -> DataFrame:
        return self._streamed(classifier.label(posts))

    def _streamed(self, labelled_posts: DataFrame) -> DataFrame:
        return labelled_posts.selectExpr(
            *self._key, "1L AS num_posts", "1L AS from_stream", "1L AS scored", "score"
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*self._key).agg(
            *sums("num_posts", "from_stream", "scored", "score")
        )


class SlidingSentiment(LiveTable):
    """Sentiment per brand over one-hour event-time windows that slide every ten minutes.

    Each post is counted once, in a ten-minute bucket. On read, each bucket is summed into the six windows covering it.
    """

    schema = "brand string, step timestamp, num_posts bigint, neg bigint, pos bigint, score double"
    window_seconds = HOUR
    step_seconds = 10 * MINUTE
    _figures = ("num_posts", "neg", "pos", "score")

    def read(self) -> DataFrame:
        window = F.window(
            "step", f"{self.window_seconds} seconds", f"{self.step_seconds} seconds"
        )
        window_totals = (
            super().read().groupBy("brand", window).agg(*sums(*self._figures))
        )
        ratios = ("neg / num_posts AS neg_share", "score / num_posts AS avg_score")
        return window_totals.selectExpr(
            "brand", "window.start AS window_start", "num_posts", "neg", "pos", *ratios
        )

    def _rows(self, posts: DataFrame, classifier: Classifier) -> DataFrame:
        bucketed_posts = classifier.label(posts).withColumn(
            "step", period_start("created_at", self.step_seconds)
        )
        counts = (
            "1L AS num_posts",
            "bigint(result = 'neg') AS neg",
            "bigint(result = 'pos') AS pos",
        )
        return bucketed_posts.selectExpr("brand", "step", *counts, "score")

    def _merge(self, df: DataFrame) -> DataFrame:
        return df.groupBy("brand", "step").agg(*sums(*self._figures))


class LatestPosts(LiveTable):
    """The three distinct posts with the highest IDs per brand and label, each with the text of its first delivery."""

    schema = "brand string, result string, recency int, post_id bigint, text string, msg_id bigint"
    places = 3

    def read(self) -> DataFrame:
        return super().read().drop("msg_id")

    def _rows(self, posts: DataFrame, classifier: Classifier) -> DataFrame:
        return classifier.label(posts).selectExpr(
            "brand", "result", "1 AS recency", "post_id", "text", "msg_id"
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        deduped_posts = df.groupBy("brand", "result", "post_id").agg(
            expr("min(struct(msg_id, text)) AS first")
        )
        latest_posts = top_n_per_group(
            deduped_posts,
            ["brand", "result"],
            [desc("post_id")],
            self.places,
            "recency",
        )
        return latest_posts.select(
            "brand", "result", "recency", "post_id", "first.text", "first.msg_id"
        )


class TermCounts(LiveTable):
    """Counts and first-seen timestamp per brand, label and term, computed from the stored (ASCII) post text."""

    schema = "brand string, result string, term string, occurrences bigint, num_posts bigint, first_seen timestamp"

    def _rows(self, posts: DataFrame, classifier: Classifier) -> DataFrame:
        documents = classifier.classify(posts).withColumn(
            "tokens", topic_tokens("text")
        )
        counts = ("1L AS occurrences", "bigint(is_first_in_post) AS num_posts")
        return explode_tokens(documents).selectExpr(
            "brand", "result", "term", *counts, "ingest_ts AS first_seen"
        )

    def _merge(self, df: DataFrame) -> DataFrame:
        first_seen = F.min("first_seen").alias("first_seen")
        return df.groupBy("brand", "result", "term").agg(
            *sums("occurrences", "num_posts"), first_seen
        )
