"""Reports on published clusters. A cluster is the set of posts that share a brand, label and topic.

``cluster_posts`` is the output of ``union_cluster_tables``, and ``cluster_topics`` is the table of topic words.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from brandmood.functions.dates import week_start
from brandmood.functions.labels import sums, total
from brandmood.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_sketches,
)
from brandmood.functions.topic_words import split_topic_words, parse_topic_number
from brandmood.scaling.frames import union_all
from brandmood.scaling.lookup import LookupTable

CLUSTER_KEYS = ("brand", "result", "topic")
METRIC_COLUMNS = ("num_posts", "num_users", "retweets", "favs", "avg_score")
# The dashboard uses different label orders for numbering and for listing a brand's clusters.
NUMBERING_ORDER = ("neg", "pos", "neu")
LISTING_ORDER = ("neg", "neu", "pos")


def union_cluster_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the per-label tables, adding the label as ``result`` and parsing ``topic`` to an integer or null."""
    return union_all(
        table.withColumn("result", lit(label)) for label, table in tables.items()
    ).select(
        "post_id",
        "brand",
        "result",
        parse_topic_number("topic").alias("topic"),
        "user_id",
        "retweet_count",
        "fav_count",
        "sentiment_score",
    )


def deduplicate_topics(cluster_topics: DataFrame) -> DataFrame:
    """Deduplicate topics by cluster key, keeping the minimum ``topic_words`` value."""
    return cluster_topics.groupBy(*CLUSTER_KEYS).agg(
        F.min("topic_words").alias("topic_words")
    )


def parse_stored_topics(cluster_topics: DataFrame) -> DataFrame:
    """Return each stored topic with its ``words`` parsed into an array."""
    return deduplicate_topics(cluster_topics).select(
        *CLUSTER_KEYS, split_topic_words("topic_words").alias("words")
    )


def topics_by_group(cluster_topics: DataFrame) -> DataFrame:
    """Collect the stored ``topics`` of each brand and label into a small array of (``topic``, ``words``)."""
    topics = collect_list(struct("topic", "words"))
    return (
        parse_stored_topics(cluster_topics)
        .groupBy("brand", "result")
        .agg(topics.alias("topics"))
    )


def members(cluster_posts: DataFrame) -> DataFrame:
    """Return the distinct posts in each cluster."""
    return (
        cluster_posts.filter("topic IS NOT NULL")
        .select(*CLUSTER_KEYS, "post_id")
        .distinct()
    )


def compute_cluster_metrics(cluster_posts: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute each cluster's row count, exact author count, shares, likes, mean score and any ``extra_aggs``."""
    return (
        cluster_posts.filter("topic IS NOT NULL")
        .groupBy(*CLUSTER_KEYS)
        .agg(
            count("*").alias("num_posts"),
            count_distinct("user_id").alias("num_users"),
            total("retweet_count").alias("retweets"),
            total("fav_count").alias("favs"),
            avg("sentiment_score").alias("avg_score"),
            *extra_aggs,
        )
    )


def list_clusters(cluster_posts: DataFrame, cluster_topics: DataFrame) -> DataFrame:
    """Return each cluster's metrics, id and position in its brand's profile, topic words and sample posts.

    The samples are the cluster's oldest post and its two newest, found by aggregation to avoid shuffling posts.
    """
    id_bounds = F.min("post_id").alias("oldest"), F.max("post_id").alias("newest")
    metrics = LookupTable(
        compute_cluster_metrics(cluster_posts, *id_bounds), CLUSTER_KEYS
    )
    second_newest = (
        metrics.join(cluster_posts.select(*CLUSTER_KEYS, "post_id"))
        .filter("oldest < post_id AND post_id < newest")
        .groupBy(*CLUSTER_KEYS)
        .agg(F.max("post_id").alias("second_newest"))
    )
    return (
        metrics.rows.join(second_newest, list(CLUSTER_KEYS), "left")
        .join(parse_stored_topics(cluster_topics), list(CLUSTER_KEYS), "left")
        .select(
            *CLUSTER_KEYS,
            _cluster_position(NUMBERING_ORDER).alias("cluster_id"),
            _cluster_position(LISTING_ORDER).alias("list_pos"),
            *METRIC_COLUMNS,
            coalesce("words", array()).alias("words"),
            array_distinct(
                array_compact(array("oldest", "second_newest", "newest"))
            ).alias("sample_ids"),
        )
    )


def _cluster_position(label_order: tuple[str, ...]) -> Column:
    label_position = array_position(lit(list(label_order)), col("result"))
    return row_number().over(
        Window.partitionBy("brand").orderBy(label_position, "topic")
    )


def estimate_distinct_authors(cluster_posts: DataFrame) -> DataFrame:
    """Count each cluster's rows and estimate distinct authors per cluster, per brand and label, and per brand.

    The posts are scanned once: the higher-level estimates come from merging the per-cluster sketches.
    """
    merged_sketch = merge_sketches("users")
    return (
        cluster_posts.filter("topic IS NOT NULL")
        .groupBy(*CLUSTER_KEYS)
        .agg(count("*").alias("num_posts"), distinct_sketch("user_id").alias("users"))
        .withColumn(
            "brand_users",
            distinct_estimate(merged_sketch.over(Window.partitionBy("brand"))),
        )
        .withColumn(
            "result_users",
            distinct_estimate(
                merged_sketch.over(Window.partitionBy("brand", "result"))
            ),
        )
        .select(
            *CLUSTER_KEYS,
            "num_posts",
            distinct_estimate("users").alias("cluster_users"),
            "result_users",
            "brand_users",
        )
    )


def weekly_cluster_sizes(cluster_posts: DataFrame, posts: DataFrame) -> DataFrame:
    """Count distinct stored posts per cluster and week, with their share of the brand and label and the prior week's count."""
    first_dates = posts.groupBy("post_id").agg(F.min("created_date").alias("day"))
    weekly_counts = (
        members(cluster_posts)
        .join(first_dates, "post_id")
        .groupBy(*CLUSTER_KEYS, week_start("day").alias("week_start"))
        .agg(count("*").alias("num_posts"))
    )
    week_window = Window.partitionBy("brand", "result", "week_start")
    previous_week_window = (
        Window.partitionBy(*CLUSTER_KEYS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    return weekly_counts.withColumns(
        {
            "share": col("num_posts") / F.sum("num_posts").over(week_window),
            "previous_posts": zeroifnull(F.sum("num_posts").over(previous_week_window)),
        }
    )


def audit_cluster_assignments(cluster_posts: DataFrame, posts: DataFrame) -> DataFrame:
    """Return one row per post and ``problem``, with the post's ``store_rows`` and ``cluster_rows`` counts.

    A post is ``unassigned`` if it has no cluster row, an ``orphan`` if it has no stored row, ``misfiled`` if it is
    clustered under a brand and label it isn't stored with, and ``repeated`` if it has multiple cluster rows. The inputs
    are unioned and aggregated because a join would explode on heavily duplicated posts.
    """
    assignment_keys = ("post_id", "brand", "result")
    store_rows = col("store_rows")
    cluster_rows = col("cluster_rows")
    problems = array(
        when(cluster_rows == 0, "unassigned"),
        when(store_rows == 0, "orphan"),
        when((store_rows > 0) & col("has_unmatched_filing"), "misfiled"),
        when(cluster_rows > 1, "repeated"),
    )
    return (
        posts.select(*assignment_keys, lit(True).alias("is_stored"))
        .unionByName(
            cluster_posts.select(*assignment_keys, lit(False).alias("is_stored"))
        )
        .groupBy(*assignment_keys)
        .agg(
            count_if("is_stored").alias("store_rows"),
            count_if(~col("is_stored")).alias("cluster_rows"),
        )
        .withColumn("is_unmatched", store_rows == 0)
        .groupBy("post_id")
        .agg(
            *sums("store_rows", "cluster_rows"),
            bool_or("is_unmatched").alias("has_unmatched_filing"),
        )
        .select("post_id", explode(problems).alias("problem"), store_rows, cluster_rows)
        .filter("problem IS NOT NULL")
    )
