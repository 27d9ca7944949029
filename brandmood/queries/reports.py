"""Reports on the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandmood.operators import leaders, summaries, trends
from brandmood.operators.range_reports import estimate_range_audience
from brandmood.operators.requests import validate_requests, filter_valid_requests
from brandmood.operators.sentiment import (
    Lexicon,
    find_lexicon_candidates,
    aggregate_word_contributions,
)
from brandmood.plans.reporting import answer_forms
from brandmood.session import new_work_dir
from brandmood.sources.catalog import Catalog


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report request's parsed date range and validation status."""
    return validate_requests(Catalog(spark, data_dir).read("report_requests"))


def range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each valid request, return the brand's in-range label counts and three latest posts overall per label."""
    catalog = Catalog(spark, data_dir)
    return answer_forms(
        catalog.read("report_requests"),
        catalog.read("posts"),
        new_work_dir(spark, "answers"),
    )


def approx_range_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct author counts, overall and for negative posts, in each valid request's date range."""
    catalog = Catalog(spark, data_dir)
    return estimate_range_audience(
        filter_valid_requests(catalog.read("report_requests")), catalog.read("posts")
    )


def brand_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile tracked and stored brands to show which have no posts, have date gaps, or are no longer tracked."""
    catalog = Catalog(spark, data_dir)
    return summaries.compute_brand_coverage(
        catalog.read("posts"), catalog.read("brands")
    )


def sentiment_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's sentiment label counts and shares for the dashboard pie chart."""
    return summaries.compute_label_shares(Catalog(spark, data_dir).read("posts"))


def label_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's label distribution at thresholds from 0.05 to 0.5."""
    return summaries.sweep_thresholds(Catalog(spark, data_dir).read("posts"))


def sentiment_by_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sentiment by brand and self-reported author location."""
    return summaries.aggregate_by_location(Catalog(spark, data_dir).read("posts"))


def author_balanced_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's mean sentiment score weighted by post, by author and by reach."""
    return summaries.compute_weighted_scores(Catalog(spark, data_dir).read("posts"))


def sentiment_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each lexicon word's sentiment contribution per brand."""
    catalog = Catalog(spark, data_dir)
    return aggregate_word_contributions(
        catalog.read("posts"), Lexicon(catalog.read("lexicon"))
    )


def lexicon_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find words missing from the lexicon that carry sentiment according to the stored scores."""
    catalog = Catalog(spark, data_dir)
    return find_lexicon_candidates(
        catalog.read("posts"), Lexicon(catalog.read("lexicon"))
    )


def latest_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three latest posts per brand and label."""
    return leaders.latest_posts(Catalog(spark, data_dir).read("posts"))


def top_engaged_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten posts by engagement (retweets plus likes) per brand and label."""
    return leaders.most_engaging_posts(Catalog(spark, data_dir).read("posts"))


def top_authors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten authors by post count per brand and label."""
    return leaders.most_active_authors(Catalog(spark, data_dir).read("posts"))


def daily_sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's daily sentiment with a seven-day rolling average."""
    return trends.compute_daily_trend(Catalog(spark, data_dir).read("posts"))


def share_of_voice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each brand's weekly share of all posts, net sentiment and rank by post count."""
    return trends.compute_weekly_share_of_voice(Catalog(spark, data_dir).read("posts"))


def negative_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect daily spikes in negative posts per brand, with the most retweeted negative post of each spike."""
    return trends.detect_negative_spikes(Catalog(spark, data_dir).read("posts"))


def spike_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most overrepresented terms in each spike of negative posts."""
    return trends.rank_spike_terms(Catalog(spark, data_dir).read("posts"))


def author_mood_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count authors by sentiment transition (e.g. positive to negative) per brand and week."""
    return trends.count_mood_transitions(Catalog(spark, data_dir).read("posts"))
