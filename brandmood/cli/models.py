"""Commands that train and apply the topic models and the sentiment classifier."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import SparkSession

from brandmood import schemas
from brandmood.cli.options import (
    OUT_OPTION,
    POSTS_OPTION,
    TOPIC_OPTIONS,
    Commands,
    optional,
    load_posts,
    print_row,
    required,
    build_topic_settings,
)
from brandmood.operators.learned_sentiment import SentimentModel
from brandmood.plans.classifier_training import train_and_test
from brandmood.plans.corpus_staging import stage_documents
from brandmood.plans.topic_jobs import TopicRun, refresh_profiles
from brandmood.sources.editions import publish_table
from brandmood.sources.reading import read_table
from brandmood.sources.tables import TopicWords
from brandmood.topics.model import TopicModels

PREVIOUS_WORDS_OPTION = optional(
    "--words", "earlier topic words to begin the word table with"
)

commands = Commands()


@commands.add("topics", POSTS_OPTION, OUT_OPTION, PREVIOUS_WORDS_OPTION, *TOPIC_OPTIONS)
def topics(spark: SparkSession, args: Namespace) -> None:
    """Train a topic model per brand and sentiment; write the terms, word lists, text report and models."""
    topic_run = TopicRun.train(load_posts(spark, args), build_topic_settings(args))
    topic_run.publish_terms(f"{args.out}/terms")
    topic_run.publish_report(f"{args.out}/report")
    topic_run.models.save(f"{args.out}/models")
    topic_words = TopicWords(spark, f"{args.out}/words")
    if args.words:
        topic_words.start_with(read_table(spark, args.words, schemas.CLUSTER_TOPICS))
    topic_run.merge_words(topic_words)


@commands.add(
    "infer-topics",
    POSTS_OPTION,
    required("--models", "folder of the models that the topics job saved"),
    OUT_OPTION,
)
def infer_topics(spark: SparkSession, args: Namespace) -> None:
    """Infer and write each post's topic distribution using saved models."""
    publish_table(
        TopicModels.load(spark, args.models).infer(
            load_posts(spark, args), carry=["post_id"]
        ),
        args.out,
    )


@commands.add("refresh-profiles", POSTS_OPTION, OUT_OPTION, *TOPIC_OPTIONS)
def refresh(spark: SparkSession, args: Namespace) -> None:
    """Train topic models, publish the cluster tables and topic words, and build the brand profiles from them."""
    refresh_profiles(load_posts(spark, args), args.out, build_topic_settings(args))


@commands.add(
    "stage-corpus",
    POSTS_OPTION,
    OUT_OPTION,
    optional("--max-file-bytes", "split days that are larger", type=int),
)
def stage_corpus(spark: SparkSession, args: Namespace) -> None:
    """Write the posts as text files, one per brand, sentiment and day."""
    stage_documents(
        load_posts(spark, args), args.out, max_file_bytes=args.max_file_bytes
    )


@commands.add("train-classifier", POSTS_OPTION, OUT_OPTION)
def train_classifier(spark: SparkSession, args: Namespace) -> None:
    """Train a sentiment classifier on the stored labels, save it and print its accuracy on held-out posts."""
    predictions = train_and_test(load_posts(spark, args), args.out)
    print_row(
        predictions.selectExpr(
            "count(*) AS held_out", "avg(int(predicted = result)) AS accuracy"
        )
    )


@commands.add(
    "predict-sentiment",
    POSTS_OPTION,
    required("--model", "folder of the model that train-classifier saved"),
    OUT_OPTION,
)
def predict_sentiment(spark: SparkSession, args: Namespace) -> None:
    """Predict and write each post's sentiment label using a trained classifier."""
    posts = load_posts(spark, args).select("post_id", "brand", "result", "text")
    publish_table(
        SentimentModel.load(spark, args.model).predict(posts).drop("text"), args.out
    )
