"""Sentiment time series. Posts are pre-aggregated by day or week, so window functions never run over raw posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    asc,
    col,
    count,
    count_if,
    date_add,
    date_diff,
    date_sub,
    desc,
    explode,
    isnotnull,
    lag,
    lead,
    lit,
    rank,
    sequence,
    struct,
    try_divide,
    unix_date,
    when,
    zeroifnull,
)

from brandmood.functions.dates import week_start
from brandmood.functions.labels import LABELS, has_valid_label, label_counts
from brandmood.functions.text import topic_tokens
from brandmood.scaling.lookup import join_lookup
from brandmood.scaling.ranking import top_n_per_group

DAYS_PER_WEEK = 7


def compute_daily_trend(posts: DataFrame) -> DataFrame:
    """Compute daily label counts, mean score and 7-day rolling mean per brand, from its first post to its last."""
    daily = posts.groupBy("brand", col("created_date").alias("day")).agg(
        *label_counts(),
        F.sum("sentiment_score").alias("score"),
        count("sentiment_score").alias("scored"),
    )
    next_day = lead("day").over(Window.partitionBy("brand").orderBy("day"))
    # Fill date gaps: each day with posts also generates zero-filled rows up to the next day with posts.
    day_offset = col("days_on")
    metrics = [
        when(day_offset == 0, col(name)).otherwise(0).alias(name)
        for name in (*LABELS, "score", "scored")
    ]
    gap_filled = (
        daily.withColumn("empty_days", zeroifnull(date_diff(next_day, "day") - 1))
        .withColumn("days_on", explode(sequence(lit(0), "empty_days")))
        .select("brand", date_add("day", day_offset).alias("created_date"), *metrics)
    )
    window_7d = (
        Window.partitionBy("brand")
        .orderBy("created_date")
        .rowsBetween(1 - DAYS_PER_WEEK, 0)
    )
    return gap_filled.select(
        "brand",
        "created_date",
        *LABELS,
        try_divide("score", "scored").alias("avg_score"),
        try_divide(
            F.sum("score").over(window_7d), F.sum("scored").over(window_7d)
        ).alias("avg_score_7d"),
    )


def compute_weekly_share_of_voice(posts: DataFrame) -> DataFrame:
    """Compute each brand's weekly share of all posts, net sentiment ((pos - neg) / posts) and rank by post count."""
    week_window = Window.partitionBy("week_start")
    return (
        posts.groupBy(week_start("created_date").alias("week_start"), "brand")
        .agg(count("*").alias("num_posts"), *label_counts())
        .select(
            "week_start",
            "brand",
            "num_posts",
            (col("num_posts") / F.sum("num_posts").over(week_window)).alias(
                "voice_share"
            ),
            ((col("pos") - col("neg")) / col("num_posts")).alias("net_sentiment"),
            rank().over(week_window.orderBy(desc("num_posts"))).alias("voice_rank"),
        )
    )


def detect_negative_spikes(
    posts: DataFrame, min_posts: int = 5, factor: int = 2
) -> DataFrame:
    """Return days whose negative post count reaches ``min_posts`` and ``factor`` times the prior week's daily mean.

    Each brand's first week is excluded. ``top_post_id`` is the day's most retweeted negative post.
    """
    is_negative = col("result") == "neg"
    sort_key = struct(zeroifnull("retweet_count"), "post_id")
    daily = posts.groupBy("brand", "created_date").agg(
        count_if(is_negative).alias("neg"),
        F.max(when(is_negative, sort_key))["post_id"].alias("top_post_id"),
    )
    brand_window = Window.partitionBy("brand").orderBy(unix_date("created_date"))
    previous_neg = zeroifnull(
        F.sum("neg").over(brand_window.rangeBetween(-DAYS_PER_WEEK, -1))
    )
    days_since_first_post = date_diff(
        "created_date", F.min("created_date").over(brand_window)
    )
    neg = col("neg")
    return (
        daily.withColumns({"previous_neg": previous_neg, "age": days_since_first_post})
        .filter(
            (col("age") >= DAYS_PER_WEEK)
            & (neg >= min_posts)
            & (DAYS_PER_WEEK * neg >= factor * col("previous_neg"))
        )
        .select("brand", "created_date", "neg", "previous_neg", "top_post_id")
    )


def rank_spike_terms(posts: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most over-represented terms, with their ``term_rank``, for each day from ``detect_negative_spikes``.

    A term's ``excess`` is the number of that day's negative posts containing it, minus the number expected from its
    rate in the previous week's negative posts. Only negative posts from those eight days are tokenised.
    """
    spike_keys = ("brand", "surge_date")
    days_back = col("days_back")
    lookback_dates = (
        detect_negative_spikes(posts)
        .withColumnRenamed("created_date", "surge_date")
        .withColumn("days_back", explode(sequence(lit(0), lit(DAYS_PER_WEEK))))
        .withColumn("created_date", date_sub("surge_date", days_back))
    )
    expected_posts = zeroifnull(try_divide("previous_posts", "previous_neg")) * col(
        "neg"
    )
    terms = (
        join_lookup(
            posts.filter("result = 'neg'"),
            lookback_dates.drop("top_post_id"),
            ["brand", "created_date"],
        )
        .withColumn("term", explode(array_distinct(topic_tokens("text"))))
        .groupBy(*spike_keys, "neg", "previous_neg", "term")
        .agg(
            count_if(days_back == 0).alias("num_posts"),
            count_if(days_back > 0).alias("previous_posts"),
        )
        .withColumn("excess", col("num_posts") - expected_posts)
    )
    top_terms = top_n_per_group(
        terms.filter("excess > 0"),
        spike_keys,
        [desc("excess"), asc("term")],
        top_n,
        "term_rank",
    )
    return top_terms.select(
        *spike_keys, "term_rank", "term", "num_posts", "previous_posts", "excess"
    )


def count_mood_transitions(posts: DataFrame) -> DataFrame:
    """Count authors per brand and week for each transition from ``previous_mood`` to ``mood``.

    An author's mood is whichever of ``pos`` and ``neg`` labels more of their posts that week, or ``neu`` on a tie.
    The previous mood comes from the last week in which they posted about the brand, or is ``new`` if there is none.
    """
    mood = (
        when(col("pos") > col("neg"), "pos")
        .when(col("pos") < col("neg"), "neg")
        .otherwise("neu")
    )
    previous_mood = lag(mood, default="new").over(
        Window.partitionBy("brand", "user_id").orderBy("week_start")
    )
    return (
        posts.filter(has_valid_label() & isnotnull("user_id"))
        .groupBy("brand", "user_id", week_start("created_date").alias("week_start"))
        .agg(*label_counts())
        .withColumns({"previous_mood": previous_mood, "mood": mood})
        .groupBy("brand", "week_start", "previous_mood", "mood")
        .agg(count("*").alias("authors"))
    )
