"""Compare stored topic words with post text for word usage, topic coherence and topic assignment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_union,
    col,
    count,
    explode,
    lit,
    ln,
    posexplode,
    size,
    transform,
    when,
    zeroifnull,
)

from brandmood.functions.text import topic_tokens
from brandmood.functions.topic_words import best_topic
from brandmood.operators.clusters import (
    CLUSTER_KEYS,
    members,
    parse_stored_topics,
    topics_by_group,
)
from brandmood.scaling.frames import compute_once, materialize
from brandmood.scaling.lookup import LookupDictionary, LookupTable


def word_usage(
    cluster_posts: DataFrame, cluster_topics: DataFrame, posts: DataFrame
) -> DataFrame:
    """For each cluster and topic word, count the cluster's stored ``members`` and those containing that token."""
    topic_words = parse_stored_topics(cluster_topics).select(
        *CLUSTER_KEYS, posexplode("words").alias("place", "word")
    )
    vocabulary = LookupDictionary(
        topic_words.select("word", "word").toDF("key", "value").distinct()
    )
    # Only topic words are shuffled. Each post also emits one null word, which is used to count cluster members.
    post_words = (
        vocabulary.look_up(
            posts.select("post_id", "text"), topic_tokens("text"), "found"
        )
        .select(
            "post_id", explode(array_union("found", array(lit(None)))).alias("word")
        )
        .distinct()
        .withColumn("is_stored", lit(True))
    )
    joined = members(cluster_posts).join(post_words, "post_id", "left")
    counts = materialize(
        joined.groupBy(*CLUSTER_KEYS, "word").agg(count("is_stored").alias("uses"))
    )
    cluster_sizes = counts.filter("word IS NULL").select(
        *CLUSTER_KEYS, col("uses").alias("members")
    )
    return (
        topic_words.join(cluster_sizes, list(CLUSTER_KEYS))
        .join(counts, [*CLUSTER_KEYS, "word"], "left")
        .select(
            *CLUSTER_KEYS,
            (col("place") + 1).alias("word_pos"),
            "word",
            "members",
            zeroifnull("uses").alias("uses"),
        )
    )


def coherence(cluster_topics: DataFrame, posts: DataFrame) -> DataFrame:
    """Compute each stored topic's UMass coherence (Mimno et al., 2011) over the posts with its brand and label.

    With D as document frequency, the score is the sum of ln((D(a, b) + 1) / D(a)) over each word a that occurs and each
    word b ranked after it. Pairs that never co-occur add ln 1 = 0 to the numerators, so only co-occurring pairs are
    generated, once per distinct set of topic words found in the posts.
    """
    topics = parse_stored_topics(cluster_topics).withColumn(
        "words", array_distinct(array_remove("words", ""))
    )
    topics = LookupTable(
        topics.withColumn("num_words", size("words")), ["brand", "result"]
    )
    documents = compute_once(
        posts.select("brand", "result", "text"), tokens=topic_tokens("text")
    )
    word_sets = (
        topics.join(documents)
        .groupBy(*CLUSTER_KEYS, array_intersect("words", "tokens").alias("held"))
        .agg(count("*").alias("posts"))
        .join(topics.rows, list(CLUSTER_KEYS))
        .withColumn(
            "places", transform("held", lambda word: array_position("words", word))
        )
    )
    a = col("a")
    b = col("b")
    cooccurrence_count = col("posts")
    num_later_words = col("num_words") - a
    scores = (
        word_sets.withColumn("a", explode("places"))
        .withColumn("b", explode(F.filter("places", lambda position: position >= a)))
        .groupBy(*CLUSTER_KEYS, "num_words", a, b)
        .agg(F.sum("posts").alias("posts"))
        .groupBy(*CLUSTER_KEYS)
        .agg(
            F.sum(when(a == b, num_later_words)).cast("int").alias("num_pairs"),
            F.sum(when(a < b, ln(cooccurrence_count + 1)).otherwise(0)).alias(
                "numerators"
            ),
            F.sum(when(a == b, num_later_words * ln(cooccurrence_count))).alias(
                "denominators"
            ),
        )
    )
    return topics.rows.join(scores, list(CLUSTER_KEYS), "left").select(
        *CLUSTER_KEYS,
        "num_words",
        zeroifnull("num_pairs").alias("num_pairs"),
        when(col("num_pairs") > 0, col("numerators") - col("denominators")).alias(
            "coherence"
        ),
    )


class TopicMatcher:
    """Assigns posts to stored topics by keyword matching, without a trained model."""

    def __init__(self, cluster_topics: DataFrame):
        self._groups = LookupTable(topics_by_group(cluster_topics), ["brand", "result"])

    def assign(self, posts: DataFrame) -> DataFrame:
        """Add the ``topic`` with the most token matches (``hits``), or null if none. Ties go to the lowest topic."""

        def count_hits(topic_words: Column) -> Column:
            return size(
                F.filter("tokens", lambda token: array_contains(topic_words, token))
            )

        documents = compute_once(
            self._groups.join(posts, "left"), tokens=topic_tokens("text")
        )
        matched = compute_once(documents, best=best_topic("topics", count_hits))
        return matched.select(
            *posts.columns, "best.topic", zeroifnull("best.score").alias("hits")
        )
