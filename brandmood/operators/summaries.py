"""Per-brand aggregates over the stored posts. Rows are not deduplicated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_diff,
    greatest,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
    zeroifnull,
)

from brandmood.functions.labels import LABELS, label_counts, total
from brandmood.functions.text import normalize_location

THRESHOLD_PERCENTAGES = range(5, 55, 5)


def compute_label_shares(posts: DataFrame) -> DataFrame:
    """Compute label counts and shares per brand. Invalid labels count as ``other`` and are excluded from the shares."""
    labelled_count = col("neg") + col("neu") + col("pos")
    shares = [
        try_divide(label, labelled_count).alias(f"{label}_share") for label in LABELS
    ]
    return (
        posts.groupBy("brand")
        .agg(*label_counts(), count("*").alias("num_posts"))
        .select(
            "brand",
            *LABELS,
            (col("num_posts") - labelled_count).alias("other"),
            *shares,
        )
    )


def compute_brand_totals(posts: DataFrame) -> DataFrame:
    """Aggregate posts with text, retweets, likes, mean score, and each label's count and mean (0 if none) by brand."""
    label_aggs = []
    for label in LABELS:
        has_label = col("result") == label
        label_aggs.append(count_if(has_label).alias(f"{label}_count"))
        label_aggs.append(
            zeroifnull(avg(when(has_label, col("sentiment_score")))).alias(
                f"{label}_avg"
            )
        )
    return posts.groupBy("brand").agg(
        count("text").alias("total_posts"),
        total("retweet_count").alias("total_retweets"),
        total("fav_count").alias("total_favs"),
        avg("sentiment_score").alias("avg_score"),
        *label_aggs,
    )


def sweep_thresholds(
    posts: DataFrame, percentages: Sequence[int] = THRESHOLD_PERCENTAGES
) -> DataFrame:
    """Count scored posts per brand and label at each threshold (given in hundredths) in a single pass."""
    score = col("sentiment_score")
    threshold_counts = [
        struct(
            lit(percentage).alias("threshold_pct"),
            count_if(score < -percentage / 100).alias("neg"),
            count_if(score > percentage / 100).alias("pos"),
        )
        for percentage in percentages
    ]
    return (
        posts.filter(score.isNotNull())
        .groupBy("brand")
        .agg(count("*").alias("scored"), array(*threshold_counts).alias("splits"))
        .select("brand", "scored", inline("splits"))
        .selectExpr("brand", "threshold_pct", "neg", "scored - neg - pos AS neu", "pos")
    )


def aggregate_by_location(posts: DataFrame) -> DataFrame:
    """Compute post, author and label counts and the mean score per brand and normalised author location."""
    return posts.groupBy(
        "brand", normalize_location("user_location").alias("location")
    ).agg(
        count("*").alias("num_posts"),
        count_distinct("user_id").alias("num_users"),
        *label_counts(),
        avg("sentiment_score").alias("avg_score"),
    )


def compute_weighted_scores(posts: DataFrame) -> DataFrame:
    """Compute each brand's post-, author- and reach-weighted mean score, and its top author's share of posts."""
    score, zero = col("sentiment_score"), lit(0)
    reach = 1.0 + greatest("retweet_count", zero) + greatest("fav_count", zero)
    author_totals = (
        posts.filter(isnotnull("user_id") & score.isNotNull())
        .groupBy("brand", "user_id")
        .agg(
            count("*").alias("posts"),
            F.sum(score).alias("score"),
            F.sum(reach).alias("reach"),
            F.sum(reach * score).alias("reached_score"),
        )
    )
    return author_totals.groupBy("brand").agg(
        F.sum("posts").alias("num_posts"),
        count("*").alias("num_users"),
        (F.sum("score") / F.sum("posts")).alias("post_avg"),
        avg(col("score") / col("posts")).alias("author_avg"),
        (F.sum("reached_score") / F.sum("reach")).alias("reach_avg"),
        (F.max("posts") / F.sum("posts")).alias("top_author_share"),
    )


def compute_brand_coverage(posts: DataFrame, brands: DataFrame) -> DataFrame:
    """Return the post count and date coverage of every tracked or stored brand.

    ``list_rank`` is null for a brand that is no longer tracked. ``silent_days`` is the number of days with no posts
    between the brand's first and last post.
    """
    brand_stats = posts.groupBy("brand").agg(
        count("*").alias("num_posts"),
        F.min("created_date").alias("first_date"),
        F.max("created_date").alias("last_date"),
        count_distinct("created_date").alias("active_days"),
    )
    inactive_days = date_diff("last_date", "first_date") + 1 - col("active_days")
    all_brands = brands.join(
        brand_stats.withColumn("silent_days", inactive_days), "brand", "full"
    )
    return all_brands.fillna(0, ["num_posts", "active_days", "silent_days"])
