"""Periodic jobs that train topic models and publish the input tables for brand profiles."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_distinct,
    count_if,
    lit,
    struct,
    when,
)

from brandmood.config import TopicSettings
from brandmood.functions.labels import LABELS, sentiment_to_label, total
from brandmood.functions.topic_words import join_topic_words
from brandmood.operators.clusters import (
    CLUSTER_KEYS,
    compute_cluster_metrics,
    deduplicate_topics,
    parse_stored_topics,
    union_cluster_tables,
)
from brandmood.plans.reporting import read_profiles
from brandmood.scaling.frames import materialize
from brandmood.scaling.ranking import collect_ordered_list
from brandmood.sources.catalog import Catalog
from brandmood.sources.editions import (
    current_version_path,
    create_version,
    publish_table,
)
from brandmood.sources.tables import TopicWords
from brandmood.topics.corpus import GROUP_KEYS, Corpus
from brandmood.topics.model import TopicModels
from brandmood.topics.report import build_report_lines, write_report

COPIED_COLUMNS = ("post_id", "user_id", "retweet_count", "fav_count", "sentiment_score")


@dataclass(frozen=True)
class TopicRun:
    """A training run on the stored posts, whose topics can be published in several formats.

    Each output is replaced atomically, so an interrupted job never leaves a mix of topics from two runs.
    """

    models: TopicModels
    words_per_topic: int

    @classmethod
    def train(
        cls, posts: DataFrame, settings: TopicSettings = TopicSettings()
    ) -> TopicRun:
        """Train a topic model for each group, skipping small brands and groups with an empty vocabulary."""
        return cls(TopicModels.train(Corpus(posts, settings)), settings.words_per_topic)

    def publish_terms(self, path: str) -> DataFrame:
        """Write each topic's top terms and their weights, with the size of its group, and return the table."""
        terms = self.models.top_terms(self.words_per_topic)
        return publish_table(
            terms.join(self.models.groups.drop("num_topics"), list(GROUP_KEYS)), path
        )

    def publish_report(self, path: str) -> DataFrame:
        """Write the plain-text report, and return its lines."""
        lines = materialize(build_report_lines(self.models, self.words_per_topic))
        write_report(lines, path)
        return lines

    def merge_words(self, table: TopicWords) -> DataFrame:
        """Replace the trained groups' topic words in ``table``, and return it with new rows flagged ``refreshed``."""
        trained_groups = self.models.groups.select("brand", sentiment_to_label())
        new_topics = _format_topic_words(self.models, self.words_per_topic).withColumn(
            "refreshed", lit(True)
        )

        def merge(stored: DataFrame) -> DataFrame:
            unchanged_topics = deduplicate_topics(stored).join(
                trained_groups, ["brand", "result"], "anti"
            )
            return new_topics.unionByName(
                unchanged_topics.withColumn("refreshed", lit(False))
            )

        return table.rewrite(merge)


def publish_clusters(
    posts: DataFrame,
    path: str,
    settings: TopicSettings = TopicSettings(),
    with_profiles: bool = False,
) -> DataFrame:
    """Train models, write the three cluster tables and their topic words, and return each post with its dominant topic.

    ``with_profiles`` also writes ``brand_profiles``, built from those tables. All tables are published as one version,
    so the current tables always come from the same models, even if the job is interrupted.
    """
    corpus = Corpus(posts, settings, carry=COPIED_COLUMNS)
    models = TopicModels.train(corpus)
    inferred = models.assign(corpus)
    assignments = materialize(
        inferred.select(
            "brand", sentiment_to_label(), "topic", "topic_share", *COPIED_COLUMNS
        )
    )
    with create_version(posts.sparkSession, path) as version_dir:
        tables = Catalog(posts.sparkSession, version_dir)
        cluster_posts = assignments.withColumn("topic", col("topic").cast("string"))
        for label in LABELS:
            tables.write(f"{label}_posts", cluster_posts.filter(col("result") == label))
        tables.write(
            "cluster_topics", _format_topic_words(models, settings.words_per_topic)
        )
        if with_profiles:
            read_profiles(posts, tables).write.parquet(tables.path("brand_profiles"))
    return assignments


def refresh_profiles(
    posts: DataFrame, path: str, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Run the full periodic pipeline: train, publish the cluster tables and profiles, and summarise the clusters."""
    publish_clusters(posts, path, settings, with_profiles=True)
    return summarise_clusters(
        Catalog(posts.sparkSession, current_version_path(posts.sparkSession, path))
    )


def summarise_clusters(tables: Catalog) -> DataFrame:
    """Return assigned and unassigned post counts per brand and label, with each cluster's metrics and topic words."""
    cluster_posts = union_cluster_tables(tables.cluster_tables())
    cluster_struct = struct(
        "topic", "num_posts", "num_users", "retweets", "favs", "words"
    )
    clusters = (
        compute_cluster_metrics(cluster_posts)
        .join(
            parse_stored_topics(tables.read("cluster_topics")),
            list(CLUSTER_KEYS),
            "left",
        )
        .groupBy("brand", "result")
        .agg(collect_ordered_list("topic", cluster_struct).alias("clusters"))
    )
    has_topic = col("topic").isNotNull()
    group_totals = cluster_posts.groupBy("brand", "result").agg(
        count_if(has_topic).alias("assigned"),
        count_if(~has_topic).alias("unassigned"),
        count_distinct(when(has_topic, col("user_id"))).alias("num_users"),
        total(when(has_topic, col("retweet_count"))).alias("retweets"),
        total(when(has_topic, col("fav_count"))).alias("favs"),
    )
    return group_totals.join(clusters, ["brand", "result"], "left").withColumn(
        "clusters", coalesce("clusters", array())
    )


def _format_topic_words(models: TopicModels, words_per_topic: int) -> DataFrame:
    return models.topic_words(words_per_topic).select(
        *CLUSTER_KEYS, join_topic_words("words").alias("topic_words")
    )
