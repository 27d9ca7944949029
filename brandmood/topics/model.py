"""Per-group topic models, stored as DataFrames."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    asc,
    col,
    desc,
    lit,
    posexplode,
)
from pyspark.sql.types import ArrayType, DoubleType, IntegerType, StructType

from brandmood.config import TopicSettings
from brandmood.functions.labels import sentiment_to_label
from brandmood.operators.clusters import CLUSTER_KEYS
from brandmood.scaling.frames import with_row_id
from brandmood.scaling.lookup import LookupTable
from brandmood.scaling.ranking import collect_ordered_list, top_n_per_group
from brandmood.sources.editions import current_version_path, create_version
from brandmood.topics import lda, tasks
from brandmood.topics.blocks import DocumentBlocks, count_docs_and_tokens
from brandmood.topics.corpus import GROUP_KEYS, Corpus, posts_to_documents

GROUPS_SCHEMA = (
    "brand string, sentiment string, num_docs bigint, vocab_size bigint, num_topics int"
)


@dataclass(frozen=True)
class TopicModels:
    """A collection of topic models, one per group with a non-empty vocabulary.

    Attributes:
        terms: every group's vocabulary, with each term's expected ``counts`` and its ``weights`` per topic.
        groups: the document count, vocabulary size and number of topics of each group.
    """

    terms: DataFrame
    groups: DataFrame

    @classmethod
    def train(cls, corpus: Corpus) -> TopicModels:
        """Fit a model for each group on all of its documents."""
        num_topics = corpus.settings.num_topics
        groups = corpus.terms.groups.rows.filter("vocab_size > 0").select(
            *GROUP_KEYS, "num_docs", "vocab_size"
        )
        return cls(
            lda.fit(corpus, [num_topics]),
            groups.withColumn("num_topics", lit(num_topics)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TopicModels:
        """Load the latest version of the models saved under ``path``."""
        version_dir = current_version_path(spark, path)
        return cls(
            spark.read.schema(lda.TERMS_SCHEMA).parquet(f"{version_dir}/terms"),
            spark.read.schema(GROUPS_SCHEMA).parquet(f"{version_dir}/groups"),
        )

    def save(self, path: str) -> None:
        """Save the models and their vocabularies, replacing any previous version."""
        with create_version(self.terms.sparkSession, path) as version_dir:
            self.terms.write.parquet(f"{version_dir}/terms")
            self.groups.write.parquet(f"{version_dir}/groups")

    def weights(self) -> DataFrame:
        """Return one row per group, ``topic`` and ``term``, with the term's probability in the topic as ``weight``."""
        exploded = self.terms.select(
            *GROUP_KEYS, "term", posexplode("weights").alias("topic", "weight")
        )
        return exploded.select(*GROUP_KEYS, "topic", "term", "weight")

    def top_terms(self, n: int) -> DataFrame:
        """Return the top ``n`` terms per topic by ``weight``, with a 1-based ``term_rank``."""
        ranked_terms = top_n_per_group(
            self.weights(),
            [*GROUP_KEYS, "topic"],
            [desc("weight"), asc("term")],
            n,
            "term_rank",
        )
        return ranked_terms.select(*GROUP_KEYS, "topic", "term_rank", "term", "weight")

    def topic_words(self, n: int) -> DataFrame:
        """Return the top ``n`` terms as a ``words`` array for each cluster key (``brand``, ``result``, ``topic``)."""
        words = collect_ordered_list("term_rank", col("term")).alias("words")
        return (
            self.top_terms(n).groupBy("brand", sentiment_to_label(), "topic").agg(words)
        )

    def infer(
        self,
        posts: DataFrame,
        carry: Sequence[str],
        settings: TopicSettings = TopicSettings(),
    ) -> DataFrame:
        """Infer the topic distribution of each post without updating the models.

        Returns the group keys, ``carry`` columns, ``known_tokens``, ``mixture``, dominant ``topic`` and
        ``topic_share``. The last three are null for posts with no in-vocabulary tokens.
        """
        documents = with_row_id(posts_to_documents(posts, carry))
        blocks = DocumentBlocks(
            documents,
            LookupTable(count_docs_and_tokens(documents), GROUP_KEYS),
            settings.block_tokens,
        )
        return self._infer(blocks, documents.select(*GROUP_KEYS, *carry).schema)

    def assign(self, corpus: Corpus) -> DataFrame:
        """Like ``infer``, but reuse a tokenised corpus and return only documents whose group has a model."""
        inferred = self._infer(
            corpus.blocks, corpus.documents.select(*GROUP_KEYS, *corpus.carry).schema
        )
        return (
            corpus.terms.groups.join(inferred)
            .filter("vocab_size > 0")
            .select(*inferred.columns)
        )

    def typical_posts(self, corpus: Corpus, n: int = 3) -> DataFrame:
        """Return each topic's ``words`` and its top ``n`` distinct posts by ``topic_share``.

        ``corpus.carry`` must include ``post_id``.
        """
        posts = (
            self.assign(corpus)
            .filter("topic IS NOT NULL")
            .groupBy("brand", sentiment_to_label(), "topic", "post_id")
            .agg(F.max("topic_share").alias("topic_share"))
        )
        top_posts = top_n_per_group(
            posts, CLUSTER_KEYS, [desc("topic_share"), desc("post_id")], n, "post_rank"
        )
        with_words = top_posts.join(
            self.topic_words(corpus.settings.words_per_topic), list(CLUSTER_KEYS)
        )
        return with_words.select(
            *CLUSTER_KEYS, "post_rank", "post_id", "topic_share", "words"
        )

    def _infer(
        self, blocks: DocumentBlocks, passthrough_schema: StructType
    ) -> DataFrame:
        schema = (
            StructType(list(passthrough_schema))
            .add("known_tokens", IntegerType())
            .add("mixture", ArrayType(DoubleType()))
        )
        carry = [name for name in passthrough_schema.names if name not in GROUP_KEYS]
        inferred = blocks.apply(
            partial(tasks.infer, keep=passthrough_schema.names),
            carry,
            self.terms,
            schema,
        )
        max_share = array_max("mixture")
        topic = (array_position("mixture", max_share) - 1).cast("int")
        return inferred.withColumns({"topic": topic, "topic_share": max_share})
