"""Top posts and authors per brand and label. Rows whose ``result`` is not a valid label are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    greatest,
    when,
    zeroifnull,
)

from brandmood.functions.labels import has_valid_label
from brandmood.scaling.frames import materialize
from brandmood.scaling.lookup import LookupTable, collect_if_small
from brandmood.scaling.pruning import IdRange, covering_filter
from brandmood.scaling.ranking import top_n_per_group

GROUP_KEYS = ("brand", "result")
MAX_FETCHED_IDS = 10_000


def daily_id_ranges(posts: DataFrame) -> DataFrame:
    """Return ``num_posts`` and the min and max post id (``low``, ``high``) per brand, label and day."""
    grouped = posts.filter(has_valid_label()).groupBy(*GROUP_KEYS, "created_date")
    return grouped.agg(
        F.count("*").alias("num_posts"),
        F.min("post_id").alias("low"),
        F.max("post_id").alias("high"),
    )


def latest_posts(
    posts: DataFrame, count: int = 3, days: DataFrame | None = None
) -> DataFrame:
    """Return each group's rows with the highest post ids, ranked by ``recency``. Duplicates are ranked separately.

    Only posts in the id ranges of each group's latest days are sorted. Pass ``days`` to reuse ``daily_id_ranges`` output.
    """
    labelled = posts.filter(has_valid_label()).select(
        *GROUP_KEYS, "post_id", "text", "created_date"
    )
    ranges = _latest_id_ranges(daily_id_ranges(posts) if days is None else days, count)
    return rank_by_recency(_filter_by_id_ranges(ranges, labelled), count)


def rank_by_recency(labelled: DataFrame, count: int = 3) -> DataFrame:
    """Compute ``latest_posts`` in a single pass that reads every text, for small or already loaded inputs."""
    order = [desc("post_id"), asc_nulls_last("text"), asc("created_date")]
    latest = top_n_per_group(labelled, GROUP_KEYS, order, count, "recency")
    return latest.select(*GROUP_KEYS, "recency", "post_id", "text", "created_date")


def most_engaging_posts(posts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top distinct posts by engagement (shares plus likes), using each post's highest-engagement row."""
    engagement = zeroifnull("retweet_count") + zeroifnull("fav_count")
    labelled = posts.filter(has_valid_label()).select(
        *GROUP_KEYS, "post_id", engagement.alias("engagement"), "text"
    )
    max_per_post = labelled.groupBy(*GROUP_KEYS, "post_id").agg(
        F.max("engagement").alias("engagement")
    )
    ranked = top_n_per_group(
        max_per_post,
        GROUP_KEYS,
        [desc("engagement"), desc("post_id")],
        count,
        "post_rank",
    )
    top_posts = LookupTable(ranked, [*GROUP_KEYS, "post_id", "engagement"])
    return (
        top_posts.join(
            _filter_by_id_ranges(
                top_posts.rows.selectExpr("post_id AS low", "post_id AS high"), labelled
            )
        )
        .groupBy(*GROUP_KEYS, "post_rank", "post_id", "engagement")
        .agg(F.min("text").alias("text"))
    )


def most_active_authors(posts: DataFrame, count: int = 10) -> DataFrame:
    """Return the top authors by distinct posts, with their ``share`` of the group and first and last post dates."""
    authors = materialize(
        posts.filter(has_valid_label() & col("user_id").isNotNull())
        .groupBy(*GROUP_KEYS, "user_id")
        .agg(
            count_distinct("post_id").alias("num_posts"),
            F.min("created_date").alias("first_date"),
            F.max("created_date").alias("last_date"),
        )
    )
    totals = authors.groupBy(*GROUP_KEYS).agg(F.sum("num_posts").alias("group_posts"))
    top_authors = top_n_per_group(
        authors, GROUP_KEYS, [desc("num_posts"), asc("user_id")], count, "author_rank"
    )
    share = col("num_posts") / col("group_posts")
    return top_authors.join(totals, list(GROUP_KEYS)).select(
        *GROUP_KEYS,
        "author_rank",
        "user_id",
        "num_posts",
        share.alias("share"),
        "first_date",
        "last_date",
    )


def _latest_id_ranges(days: DataFrame, count: int) -> DataFrame:
    """Return up to ``count`` id ranges per group that cover its ``count`` highest ids.

    Those ids are bounded below by the min id of any day with at least ``count`` posts, and by the ``count``-th
    highest daily max id.
    """
    latest_days = top_n_per_group(days, GROUP_KEYS, [desc("high")], count, "place")
    bounds = when(col("num_posts") >= count, col("low")), when(
        col("place") == count, col("high")
    )
    lower_bound = F.max(greatest(*bounds)).over(Window.partitionBy(*GROUP_KEYS))
    return latest_days.select(greatest("low", lower_bound).alias("low"), "high").filter(
        col("low") <= col("high")
    )


def _filter_by_id_ranges(ranges: DataFrame, posts: DataFrame) -> DataFrame:
    """Filter posts to ids in or near the ``low`` to ``high`` ranges, unless there are too many ranges to collect.

    Ranking needs only numeric columns. Pushing down the selected ids then lets the scan skip most of the text data.
    """
    rows = collect_if_small(ranges.select("low", "high"), MAX_FETCHED_IDS)
    return (
        posts
        if rows is None
        else posts.filter(covering_filter("post_id", [IdRange(*row) for row in rows]))
    )
