"""Score documents for toxicity with a recurrent network trained on a bounded sample of labelled documents.

The fixed-size model is broadcast to the executors, which score every window of every text without a shuffle.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, length, xxhash64

from brandmood.llm.batches import select_id_and_bytes, map_texts, cache_per_worker
from brandmood.llm.storage import stored
from brandmood.llm.toxicity_model import ToxicityModel, ToxicitySettings, fit


def train_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Train on documents whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``. Text is the only feature.

    Null ids and other label values are ignored, and an id with both labels is treated as toxic. Unless both classes
    are present, the model predicts the toxic base rate for every text with words (near 0 if no label is toxic).
    """
    texts = select_id_and_bytes(docs)
    valid_labels = labels.select(
        "doc_id", col("toxic").cast("int").alias("toxic")
    ).filter(col("toxic").isin(0, 1))
    doc_labels = valid_labels.groupBy("doc_id").agg(
        (F.max("toxic") == 1).alias("is_toxic")
    )
    doc_labels = stored(doc_labels.join(texts, "doc_id", "left_semi"))
    toxic_rate = doc_labels.agg(avg(col("is_toxic").cast("int"))).first()[0] or 0.0

    toxic = (
        doc_labels.filter("is_toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_toxic_examples)
    )
    clean = (
        doc_labels.filter("NOT is_toxic")
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_clean_examples)
    )
    sample = texts.join(broadcast(toxic.union(clean)), "doc_id").filter(
        length("text") <= settings.max_example_bytes
    )
    # Deduplicate by doc_id so that repeated ids can't push the sample over its size limits.
    examples = (
        sample.groupBy("doc_id", "is_toxic")
        .agg(F.max("text").alias("text"))
        .toArrow()
        .sort_by("doc_id")
    )
    is_toxic = examples["is_toxic"].to_numpy().astype(bool)
    return fit(examples["text"].combine_chunks(), is_toxic, toxic_rate, settings)


def toxicity_score(
    spark: SparkSession, model: ToxicityModel, text_col: Column | str = "text"
) -> Column:
    """Return a column with the maximum toxicity probability (0 to 1) over a text's windows, or 0 if it has no words."""
    get_model = cache_per_worker(spark, ToxicityModel, *vars(model).values())
    return map_texts(
        lambda texts: pa.array(get_model().score(texts)), "double", text_col
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a toxicity ``score`` for each full text. Null and empty texts score 0; no other column affects the score."""
    return docs.withColumn("score", toxicity_score(docs.sparkSession, model))


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep only the rows that score below ``threshold``, with all columns unchanged."""
    return docs.filter(toxicity_score(docs.sparkSession, model) < threshold)
