"""Text queries on the stored posts, from tokenization to the term vectors used for topic modelling."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandmood.functions.text import topic_tokens
from brandmood.operators import terms
from brandmood.plans.corpus_staging import (
    compute_document_stats,
    read_staged_files,
    stage_documents,
)
from brandmood.session import new_work_dir
from brandmood.sources.catalog import Catalog
from brandmood.topics.corpus import (
    Corpus,
    GroupTerms,
    posts_to_documents,
    compute_group_sizes,
)


def _posts(spark: SparkSession, data_dir: str) -> DataFrame:
    return Catalog(spark, data_dir).read("posts")


def topic_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each (brand, sentiment) group and whether it is eligible for topic modelling."""
    return compute_group_sizes(Catalog(spark, data_dir).read("posts"))


def post_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize each post with the topic job's tokenizer."""
    return _posts(spark, data_dir).select(
        "post_id", "brand", topic_tokens("text").alias("tokens")
    )


def term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank all terms in each group."""
    return GroupTerms(
        posts_to_documents(_posts(spark, data_dir)), count_posts=True
    ).ranked()


def stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's most frequent terms, which the topic job removes as stop words."""
    return GroupTerms(posts_to_documents(_posts(spark, data_dir))).stop_words()


def group_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's indexed vocabulary."""
    return GroupTerms(posts_to_documents(_posts(spark, data_dir))).vocabulary()


def post_term_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each post as a sparse vector of term counts over its group's vocabulary."""
    return Corpus(_posts(spark, data_dir), carry=["post_id"]).vectors()


def corpus_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each group's vocabulary size and its counts of documents, tokens and empty documents."""
    return Corpus(_posts(spark, data_dir)).summary()


def staged_corpus_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a text file per group and day, read each back as one document and return its size statistics."""
    staging_dir = new_work_dir(spark, "staging")
    stage_documents(Catalog(spark, data_dir).read("posts"), staging_dir)
    return compute_document_stats(read_staged_files(spark, staging_dir))


def stemmed_term_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each brand's terms by stem."""
    return terms.count_stems(_posts(spark, data_dir))


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 terms with the highest lift in each brand's negative posts."""
    return terms.rank_complaint_terms(_posts(spark, data_dir))


def approx_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each brand's most frequent terms without counting the rare ones."""
    return terms.estimate_frequent_terms(_posts(spark, data_dir))
