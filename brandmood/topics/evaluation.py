"""Evaluate topic models on held-out posts and compare them with previously published topics."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    array_size,
    array_union,
    col,
    exp,
    greatest,
    lit,
    row_number,
    size,
    zeroifnull,
)

from brandmood.config import TopicSettings
from brandmood.functions.holdout import is_held_out
from brandmood.functions.labels import sums
from brandmood.functions.topic_words import best_topic
from brandmood.operators.clusters import CLUSTER_KEYS, topics_by_group
from brandmood.topics import lda, tasks
from brandmood.topics.corpus import GROUP_KEYS, Corpus

_BLOCK_METRICS_SCHEMA = (
    "brand string, sentiment string, num_topics bigint, "
    "train_docs bigint, test_docs bigint, test_tokens bigint, log_likelihood double"
)


def compare_topic_counts(
    posts: DataFrame,
    settings: TopicSettings = TopicSettings(),
    topic_counts: Sequence[int] = (2, 3, 4, 5),
) -> DataFrame:
    """Compute held-out ``perplexity`` per group and number of topics, flagging each group's lowest as ``is_best``.

    Documents with no vocabulary terms are ignored. Groups left with an empty train or test split are dropped.
    """
    corpus = Corpus(posts, settings, carry=["post_id"])
    train_filter = ~is_held_out()
    terms = lda.fit(corpus, topic_counts, train_filter).drop("counts")
    evaluate = partial(tasks.evaluate, topic_counts=topic_counts)
    # Clamp to 1, since floating-point error can put the perplexity of a single-term vocabulary just below it.
    perplexity = greatest(exp(-col("log_likelihood") / col("test_tokens")), lit(1.0))
    is_best = (
        row_number().over(
            Window.partitionBy(*GROUP_KEYS).orderBy("perplexity", "num_topics")
        )
        == 1
    )
    return (
        corpus.blocks.apply(
            evaluate, [train_filter.alias("trains")], terms, _BLOCK_METRICS_SCHEMA
        )
        .groupBy(*GROUP_KEYS, col("num_topics").cast("int").alias("num_topics"))
        .agg(*sums("train_docs", "test_docs", "test_tokens", "log_likelihood"))
        .filter("train_docs > 0 AND test_docs > 0")
        .withColumn("perplexity", perplexity)
        .withColumn("is_best", is_best)
        .drop("log_likelihood")
    )


def match_stored_topics(topic_words: DataFrame, cluster_topics: DataFrame) -> DataFrame:
    """Match each new topic to the ``old_topic`` in its group whose words have the highest Jaccard ``similarity``."""

    def jaccard_similarity(stored_words: Column) -> Column:
        old_words = array_remove(stored_words, "")
        return size(array_intersect("words", old_words)) / size(
            array_union("words", old_words)
        )

    return (
        topic_words.join(topics_by_group(cluster_topics), ["brand", "result"], "left")
        .withColumn("closest", best_topic("topics", jaccard_similarity))
        .select(
            *CLUSTER_KEYS,
            "words",
            size("words").alias("num_words"),
            zeroifnull(array_size("topics")).alias("old_topics"),
            col("closest.topic").alias("old_topic"),
            zeroifnull("closest.score").alias("similarity"),
        )
    )
