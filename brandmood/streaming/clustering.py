"""Streaming assignment of posts to existing topics."""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.streaming import StreamingQuery

from brandmood import schemas
from brandmood.config import TriggerSettings
from brandmood.functions.labels import LABELS
from brandmood.functions.topic_words import parse_topic_number
from brandmood.operators.classifier import Classifier
from brandmood.operators.cluster_words import TopicMatcher
from brandmood.operators.parsing import parse_valid_posts
from brandmood.scaling.frames import cached, union_all
from brandmood.sources.tables import Table, TopicWords
from brandmood.streaming.runner import run_stream


class LiveClusters:
    """The negative, neutral and positive cluster tables and topic words under ``path``, in the layout profiles read."""

    # msg_id and hits are null for posts from the initial load.
    schema = f"{schemas.CLUSTER_POSTS}, msg_id bigint, hits int"

    def __init__(self, spark: SparkSession, path: str):
        self.tables = {
            label: Table(spark, f"{path}/{label}_posts", self.schema)
            for label in LABELS
        }
        self._words = TopicWords(spark, f"{path}/cluster_topics")

    def is_new(self) -> bool:
        """Return True if the topic words have not been initialized yet."""
        return self._words.is_new()

    def start_with(
        self,
        cluster_topics: DataFrame,
        posts_by_label: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Initialize new tables with topic words and, optionally, posts already assigned to those topics."""
        for label, posts in (posts_by_label or {}).items():
            self.tables[label].start_with(posts)
        self._words.start_with(cluster_topics)

    def start(
        self,
        messages: DataFrame,
        classifier: Classifier,
        checkpoint: str,
        trigger: TriggerSettings = TriggerSettings(),
    ) -> StreamingQuery:
        """Start a streaming query that classifies incoming posts and appends them to the cluster tables."""

        def classify_and_append(batch_df: DataFrame, batch_name: str) -> None:
            self.append(classifier.classify(parse_valid_posts(batch_df)), batch_name)

        return run_stream(messages, classify_and_append, checkpoint, trigger)

    def append(self, classified_posts: DataFrame, batch_name: str) -> None:
        """Assign each post to the topic with the most word matches and append it to the table for its label."""
        assigned_posts = self._matcher.assign(classified_posts).withColumn(
            "topic", col("topic").cast("string")
        )
        with cached(
            assigned_posts.select("result", *schemas.column_names(self.schema))
        ) as df:
            for label, table in self.tables.items():
                table.append(
                    df.filter(col("result") == label).drop("result"), batch_name
                )

    def cluster_tables(self) -> dict[str, DataFrame]:
        """Return a snapshot of each cluster table, keyed by label."""
        return {label: table.read() for label, table in self.tables.items()}

    def topic_words(self) -> DataFrame:
        """Return the word list of each topic."""
        return self._words.read()

    def read(self) -> DataFrame:
        """Union the three cluster tables, adding the label as ``result`` and parsing ``topic`` as a number."""
        df = union_all(
            posts.withColumn("result", lit(label))
            for label, posts in self.cluster_tables().items()
        )
        return df.withColumn("topic", parse_topic_number("topic"))

    def streamed_counts(self) -> DataFrame:
        """Count streamed posts per brand, in total (``from_stream``) and without a topic (``unclustered``)."""
        count_exprs = count("*").alias("from_stream"), count_if(isnull("topic")).alias(
            "unclustered"
        )
        return (
            self.read().filter("msg_id IS NOT NULL").groupBy("brand").agg(*count_exprs)
        )

    @cached_property
    def _matcher(self) -> TopicMatcher:
        return TopicMatcher(self.topic_words())
