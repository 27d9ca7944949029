"""A sentiment classifier trained on the stored labels, so that words outside the lexicon also contribute."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import NaiveBayes, NaiveBayesModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_position,
    coalesce,
    col,
    concat,
    element_at,
    explode,
    get,
    lit,
    transform,
    when,
)

from brandmood.functions.labels import LABELS
from brandmood.functions.text import sentiment_words
from brandmood.scaling.frames import compute_once
from brandmood.sources.editions import current_version_path, create_version

# Feature hashing keeps the model size fixed regardless of vocabulary size.
NUM_FEATURES = 2**17
# Cap the number of training tasks, since each one sends its sums for all features to a single task per label.
MAX_TRAINING_TASKS = 10_000
NEGATIONS = ("no", "not", "never", "nor", "hardly", "without", "cannot")


@dataclass(frozen=True)
class SentimentModel:
    """A naive Bayes model that predicts ``result`` from ``text`` alone. Training is one aggregation over the posts."""

    model: NaiveBayesModel

    @classmethod
    def train(cls, posts: DataFrame) -> SentimentModel:
        """Train on posts whose ``result`` is one of the three labels."""
        # One empty text per label smooths the priors and keeps all three classes even if the training data lacks some.
        empty_examples = posts.sparkSession.range(1, numPartitions=1).select(
            lit("").alias("text"), explode(lit(list(LABELS))).alias("result")
        )
        label = array_position(lit(list(LABELS)), col("result")) - 1.0
        examples = _with_features(
            posts.select("text", "result").unionByName(empty_examples)
        ).withColumn("label", label)
        return cls(NaiveBayes(smoothing=0.5).fit(examples.coalesce(MAX_TRAINING_TASKS)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SentimentModel:
        """Load the latest model version saved under ``path``."""
        return cls(NaiveBayesModel.load(current_version_path(spark, path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model, replacing any previous version."""
        with create_version(spark, path) as version_path:
            self.model.save(version_path)

    def predict(self, posts: DataFrame) -> DataFrame:
        """Add the most probable label as ``predicted``, and its probability as ``confidence``."""
        scored = self.model.transform(_with_features(posts))
        scored = compute_once(scored, _chances=vector_to_array(col("probability")))
        confidence = array_max("_chances")
        predicted = element_at(
            lit(list(LABELS)), array_position("_chances", confidence).cast("int")
        )
        return scored.select(
            *posts.columns, predicted.alias("predicted"), confidence.alias("confidence")
        )


def _with_features(posts: DataFrame) -> DataFrame:
    """Hash each text's distinct words into ``features``. The three words after a negation get separate features."""

    def mark_negated(word: Column, index: Column) -> Column:
        is_negated = (
            get("_negates", index - 1)
            | get("_negates", index - 2)
            | get("_negates", index - 3)
        )
        return when(is_negated, concat(lit("!"), word)).otherwise(word)

    df = compute_once(posts, _words=coalesce(sentiment_words("text"), array()))
    df = compute_once(
        df,
        _negates=transform(
            "_words", lambda word: word.isin(*NEGATIONS) | word.endswith("n't")
        ),
    )
    df = df.withColumn("_terms", array_distinct(transform("_words", mark_negated)))
    return HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=NUM_FEATURES
    ).transform(df)
