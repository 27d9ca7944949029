"""Job that trains a sentiment classifier on the stored posts and tests it on a holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from brandmood.functions.holdout import is_held_out
from brandmood.functions.labels import has_valid_label
from brandmood.operators.learned_sentiment import SentimentModel


def train_and_test(posts: DataFrame, path: str) -> DataFrame:
    """Train on the labelled posts outside the holdout set, save the model, and return its holdout predictions.

    If the training set is empty, no model is saved and the predictions are null.
    """
    labelled = posts.filter(has_valid_label() & col("text").isNotNull()).select(
        "post_id", "brand", "result", "text"
    )
    training = labelled.filter(~is_held_out())
    holdout = labelled.filter(is_held_out())
    if training.isEmpty():
        return holdout.selectExpr(
            "*", "string(NULL) AS predicted", "double(NULL) AS confidence"
        ).drop("text")
    model = SentimentModel.train(training)
    model.save(posts.sparkSession, path)
    return model.predict(holdout).drop("text")
