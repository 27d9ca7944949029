"""Date range reports. ``requests`` is the output of ``filter_valid_requests``; brands match exactly, as literal values."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, count, when

from brandmood.functions.labels import LABELS, label_counts, sums, total
from brandmood.functions.sketches import (
    distinct_estimate,
    distinct_sketch,
    merge_sketches,
)
from brandmood.operators.leaders import daily_id_ranges, latest_posts
from brandmood.operators.requests import RANGE_KEYS, aggregate_date_ranges
from brandmood.scaling.frames import materialize
from brandmood.scaling.lookup import join_lookup
from brandmood.scaling.ranking import collect_ordered_list


class ReportSummaries(NamedTuple):
    """The summary tables needed to answer report requests.

    Attributes:
        daily: the ``neg``, ``neu``, ``pos`` and any additional counts per ``brand`` and ``created_date``.
        latest: the ``text`` of the latest posts per ``brand`` and ``result``, ranked by ``recency``.
    """

    daily: DataFrame
    latest: DataFrame

    @classmethod
    def of(cls, posts: DataFrame) -> ReportSummaries:
        """Summarize stored posts. A single scan that skips ``text`` computes the counts and locates the latest posts."""
        days = materialize(daily_id_ranges(posts))
        counts = (
            total(when(col("result") == label, col("num_posts"))).alias(label)
            for label in LABELS
        )
        return cls(
            days.groupBy("brand", "created_date").agg(*counts),
            latest_posts(posts, days=days),
        )

    def answer(self, requests: DataFrame) -> DataFrame:
        """Return each request with its counts and the brand's latest texts per label. The texts ignore the date range."""
        counts = _sum_counts_in_range(requests, self.daily)
        text = col("text")
        text_aggs = {
            f"latest_{label}": collect_ordered_list(
                "recency", text, col("result") == label
            )
            for label in LABELS
        }
        latest = self.latest.groupBy("brand").agg(
            *(texts.alias(name) for name, texts in text_aggs.items())
        )
        with_texts = join_lookup(counts, latest, ["brand"], "left")
        return with_texts.select(
            *counts.columns,
            *(coalesce(name, array()).alias(name) for name in text_aggs),
        )


def count_labels_in_range(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Count the ``neg``, ``neu`` and ``pos`` posts for each request's brand and date range."""
    return _sum_counts_in_range(requests, _count_daily_labels(posts))


def estimate_range_audience(requests: DataFrame, posts: DataFrame) -> DataFrame:
    """Return each request's post count and approximate distinct counts of ``authors`` and ``critics``."""
    daily = posts.groupBy("brand", "created_date").agg(
        count("*").alias("num_posts"),
        distinct_sketch("user_id").alias("authors"),
        distinct_sketch(when(col("result") == "neg", col("user_id"))).alias("critics"),
    )
    sketch_columns = ("authors", "critics")
    audience = aggregate_date_ranges(
        requests,
        daily,
        combine=[
            *sums("num_posts"),
            *(merge_sketches(name).alias(name) for name in sketch_columns),
        ],
        finish=[
            "num_posts",
            *(distinct_estimate(name).alias(name) for name in sketch_columns),
        ],
    )
    return audience.select("request_id", "num_posts", *sketch_columns).fillna(0)


def _count_daily_labels(posts: DataFrame) -> DataFrame:
    return posts.groupBy("brand", "created_date").agg(*label_counts())


def _sum_counts_in_range(requests: DataFrame, daily: DataFrame) -> DataFrame:
    counts = daily.drop("brand", "created_date").columns
    return (
        aggregate_date_ranges(requests, daily, sums(*counts), counts)
        .select("request_id", *RANGE_KEYS, *counts)
        .fillna(0, counts)
    )
