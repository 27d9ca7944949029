"""Queries that train models on the stored posts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandmood.config import TopicSettings
from brandmood.operators.classifier import Classifier
from brandmood.operators.parsing import parse_valid_posts
from brandmood.plans.classifier_training import train_and_test
from brandmood.plans.topic_jobs import TopicRun, publish_clusters, refresh_profiles
from brandmood.session import new_work_dir
from brandmood.sources.catalog import Catalog
from brandmood.sources.tables import TopicWords
from brandmood.topics.corpus import Corpus
from brandmood.topics.evaluation import compare_topic_counts, match_stored_topics
from brandmood.topics.model import TopicModels


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).read("posts")


def brand_topic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit three topics per brand and sentiment and return each topic's top ten terms by weight."""
    return TopicRun.train(_posts(spark, data_dir)).publish_terms(
        new_work_dir(spark, "topic-terms")
    )


def reproducible_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all topic-term weights. Deterministic initialization makes them reproducible on any cluster."""
    return TopicModels.train(Corpus(_posts(spark, data_dir))).weights()


def topic_report_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the plain-text topic report and return its lines."""
    return TopicRun.train(_posts(spark, data_dir)).publish_report(
        new_work_dir(spark, "topic-report")
    )


def publish_post_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three cluster tables and return each post in a fitted group with its dominant topic."""
    assignments = publish_clusters(
        _posts(spark, data_dir), new_work_dir(spark, "clusters")
    )
    topic_exprs = ("topic IS NOT NULL AS has_terms", "topic", "topic_share")
    return assignments.selectExpr(
        "post_id",
        "brand",
        "result",
        *topic_exprs,
        "user_id",
        "retweet_count",
        "fav_count",
        "sentiment_score",
    )


def publish_topic_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newly trained topics into a copy of the topic-word table and return the result."""
    table = TopicWords(spark, new_work_dir(spark, "topic-words"))
    table.start_with(Catalog(spark, data_dir).read("cluster_topics"))
    merged = TopicRun.train(_posts(spark, data_dir)).merge_words(table)
    num_words_expr = "coalesce(regexp_count(topic_words, '[|]'), 0) AS num_words"
    return merged.selectExpr(
        "brand", "result", "topic", "topic_words", num_words_expr, "refreshed"
    )


def refresh_brand_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain the topic models, publish the cluster tables and profiles, and return each group's clusters."""
    return refresh_profiles(_posts(spark, data_dir), new_work_dir(spark, "clusters"))


def new_post_topic_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the topic models, then infer the topic mixture of each incoming post."""
    catalog = Catalog(spark, data_dir)
    model_dir = new_work_dir(spark, "topic-models")
    TopicModels.train(Corpus(_posts(spark, data_dir))).save(model_dir)
    new_posts = Classifier(catalog).classify(
        parse_valid_posts(catalog.read("messages"))
    )
    predictions = TopicModels.load(spark, model_dir).infer(
        new_posts, carry=["msg_id", "post_id"]
    )
    return predictions.select(
        "msg_id", "post_id", "brand", "sentiment", "known_tokens", "mixture", "topic"
    )


def topic_count_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate models with two to five topics on each group's held-out posts."""
    return compare_topic_counts(_posts(spark, data_dir))


def topic_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each newly trained topic to the most similar stored topic."""
    catalog = Catalog(spark, data_dir)
    settings = TopicSettings()
    words = TopicModels.train(Corpus(_posts(spark, data_dir), settings)).topic_words(
        settings.words_per_topic
    )
    return match_stored_topics(words, catalog.read("cluster_topics"))


def typical_topic_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most representative posts per newly trained topic, to display alongside its top words."""
    corpus = Corpus(_posts(spark, data_dir), carry=["post_id"])
    return TopicModels.train(corpus).typical_posts(corpus)


def sentiment_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a sentiment classifier on labelled posts and return its predictions for the held-out set."""
    return train_and_test(
        _posts(spark, data_dir), new_work_dir(spark, "sentiment-model")
    )
