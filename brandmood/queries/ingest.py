"""Queries on the incoming messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandmood.operators import deliveries, mentions
from brandmood.operators.brands import count_missed_matches
from brandmood.operators.classifier import Classifier
from brandmood.operators.outages import find_outages
from brandmood.operators.parsing import parse_messages, parse_valid_posts
from brandmood.plans.store_upkeep import quarantine_messages
from brandmood.session import new_work_dir
from brandmood.sources.catalog import Catalog
from brandmood.sources.tables import Quarantine


def _load_posts_and_classifier(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Classifier]:
    catalog = Catalog(spark, data_dir)
    return parse_valid_posts(catalog.read("messages")), Classifier(catalog)


def parse_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message that contains a valid post into a typed row."""
    return parse_valid_posts(Catalog(spark, data_dir).read("messages")).drop(
        "ingest_ts", "quoted_id"
    )


def rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages and return them with their rejection reasons."""
    quarantine = Quarantine(spark, new_work_dir(spark, "quarantine"))
    quarantine_messages(
        parse_messages(Catalog(spark, data_dir).read("messages")), quarantine
    )
    return quarantine.read()


def brand_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each post to at most one brand and report whether it matched the post text or the quoted text."""
    posts, classifier = _load_posts_and_classifier(spark, data_dir)
    return classifier.brands.match(posts).select(
        "msg_id", "post_id", "brand", "matched_in"
    )


def brand_match_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the posts not attributed to each brand because of list precedence or case-sensitive matching."""
    posts, classifier = _load_posts_and_classifier(spark, data_dir)
    return count_missed_matches(posts, classifier.brands)


def ascii_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transliterate each post's text to its stored ASCII form, with counts of replaced and dropped characters."""
    posts, classifier = _load_posts_and_classifier(spark, data_dir)
    return classifier.ascii_map.transliterate(posts).select(
        "msg_id", "ascii_text", "replaced", "dropped"
    )


def post_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each post using the lexicon, including boosters and negations."""
    posts, classifier = _load_posts_and_classifier(spark, data_dir)
    return classifier.lexicon.score(posts).select(
        "msg_id", "post_id", "hits", "score", "result"
    )


def sentiment_full_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and label each post with added rules for capitals, punctuation, "but", idioms, emoticons and emoji."""
    catalog = Catalog(spark, data_dir)
    scored = Classifier(catalog, social_rules=True).lexicon.score(
        parse_valid_posts(catalog.read("messages"))
    )
    return scored.select("msg_id", "post_id", "hits", "score", "result")


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rejected, unbranded, accepted and duplicate messages per hour."""
    catalog = Catalog(spark, data_dir)
    return deliveries.hourly_outcomes(
        parse_messages(catalog.read("messages")), Classifier(catalog).brands
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hourly median and tail latency from post creation to ingestion."""
    return deliveries.hourly_latency_percentiles(
        parse_valid_posts(Catalog(spark, data_dir).read("messages"))
    )


def channel_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ingestion gaps of over a minute between new posts, with the backlog size and latency after each."""
    return find_outages(parse_messages(Catalog(spark, data_dir).read("messages")))


def brand_comentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count co-mentions and summarize sentiment for each pair of brands."""
    posts, classifier = _load_posts_and_classifier(spark, data_dir)
    return mentions.count_comentions(posts, classifier.brands, classifier.lexicon)


def quote_chain_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each post's brand by traversing its quote chain."""
    posts, classifier = _load_posts_and_classifier(spark, data_dir)
    return mentions.resolve_quote_chain_brands(posts, classifier.brands)
