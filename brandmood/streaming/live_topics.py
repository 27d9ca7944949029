"""Online topic models, updated from the stream with incremental expectation maximisation (EM).

A model is stored as expected token counts per term and topic. Each micro-batch computes its expected counts under
the current model and merges them in, so historical posts are never rescanned. A new term starts with zero counts, so
its topics are determined by the posts it first appears in. Existing stop words are never re-evaluated.

Posts from groups without a model are buffered. Once the brand has enough posts, a model is trained on all of them.
"""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    bool_and,
    coalesce,
    col,
    explode,
    lit,
    posexplode,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from brandmood.config import TriggerSettings, TopicSettings
from brandmood.functions.labels import sums, total
from brandmood.operators.classifier import Classifier
from brandmood.operators.parsing import parse_valid_posts
from brandmood.scaling.frames import ROW_ID, cached
from brandmood.scaling.lookup import LookupTable, join_lookup
from brandmood.sources.tables import Table, UpsertTable
from brandmood.streaming.runner import run_stream
from brandmood.topics import lda, tasks
from brandmood.topics.blocks import DocumentBlocks, count_docs_and_tokens
from brandmood.topics.corpus import GROUP_KEYS, Corpus, posts_to_documents

TERM_KEYS = (*GROUP_KEYS, "term")
BLOCK_COUNTS_SCHEMA = (
    "brand string, sentiment string, term string, counts array<double>, tokens bigint"
)
# ``counts`` is null for stop words. ``admitted`` is 1 in the row that added the term to the vocabulary.
TERMS_SCHEMA = (
    "brand string, sentiment string, term string, "
    "counts array<double>, stream_tokens bigint, admitted bigint, is_new boolean"
)
GROUP_TOTALS_SCHEMA = "brand string, sentiment string, topic_totals array<double>, vocab_size bigint, num_posts bigint"
PENDING_POSTS_SCHEMA = (
    "brand string, sentiment string, result string, text string, msg_id bigint"
)


class LiveTopics:
    """Maintains three tables under ``path``: ``waiting`` (pending posts), ``terms`` and ``groups`` (per-group totals).

    Each batch writes the tables in that order and bases all decisions on the small ``groups`` table. If the query
    stops between two writes, the replayed batch therefore makes the same decisions.
    """

    def __init__(
        self, spark: SparkSession, path: str, settings: TopicSettings = TopicSettings()
    ):
        self._settings = settings
        self._waiting = Table(spark, f"{path}/waiting", PENDING_POSTS_SCHEMA)
        self._terms = UpsertTable(
            spark, f"{path}/terms", TERMS_SCHEMA, self._merge_terms
        )
        self._groups = UpsertTable(
            spark, f"{path}/groups", GROUP_TOTALS_SCHEMA, self._merge_groups
        )

    def start_with(self, posts: DataFrame) -> None:
        """Bootstrap the models from historical posts. Does nothing if they are already initialised."""
        if not self._groups.is_new():
            return
        if self._terms.is_new():
            self._terms.start_with(self._trained_terms(posts, self._settings))
        documents = posts_to_documents(posts, ["result", "text"])
        groups = self._group_rows(self._terms.read(), documents)
        self._waiting.start_with(
            join_lookup(
                documents.drop("tokens"),
                _filter_groups_with_model(groups),
                GROUP_KEYS,
                "anti",
            )
        )
        self._groups.start_with(groups)

    def start(
        self,
        messages: DataFrame,
        classifier: Classifier,
        checkpoint_dir: str,
        trigger_settings: TriggerSettings = TriggerSettings("1 minute"),
    ) -> StreamingQuery:
        """Start a streaming query that updates the models from ``messages``."""

        def process_batch(batch_df: DataFrame, batch_name: str) -> None:
            if not self._groups.has_batch(batch_name):
                posts = classifier.classify(parse_valid_posts(batch_df)).withColumn(
                    ROW_ID, col("msg_id")
                )
                with cached(
                    posts_to_documents(posts, [ROW_ID, "result", "text", "msg_id"])
                ) as documents:
                    self._learn(documents, batch_name)

        return run_stream(messages, process_batch, checkpoint_dir, trigger_settings)

    def read(self) -> DataFrame:
        """Return each term's ``weight`` per topic, with ``stream_tokens`` and ``is_new`` (added after bootstrap)."""
        term_deltas = self._terms.read_unmerged().filter("counts IS NOT NULL")
        # Recompute the totals, because the groups table may lag the terms table by one batch.
        totals = LookupTable(
            self._merge_groups(_terms_to_group_totals(term_deltas)), GROUP_KEYS
        )
        exploded = lda.with_weights(self._merge_terms(term_deltas), totals).select(
            "*", posexplode("weights")
        )
        return exploded.selectExpr(
            *GROUP_KEYS,
            "pos AS topic",
            "term",
            "col AS weight",
            "stream_tokens",
            "is_new",
        )

    @cached_property
    def _num_topics(self) -> int:
        """The number of topics in the persisted models, or the configured number if there are none yet."""
        stored_term = self._terms.read_unmerged().filter("counts IS NOT NULL").first()
        return len(stored_term.counts) if stored_term else self._settings.num_topics

    def _learn(self, documents: DataFrame, batch_name: str) -> None:
        with cached(self._groups.read()) as groups:
            trained_groups = LookupTable(
                _filter_groups_with_model(groups), GROUP_KEYS, checkpoint=False
            )
            self._waiting.append(
                trained_groups.join(documents, "anti").drop("tokens", ROW_ID),
                batch_name,
            )
            with cached(
                self._weigh_terms(
                    trained_groups.join(documents, "semi"), trained_groups
                )
            ) as terms:
                term_deltas = self._additions(
                    trained_groups.join(documents, "semi"), terms
                )
                ready_groups = LookupTable(
                    self._ready_groups(groups, documents), GROUP_KEYS, checkpoint=False
                )
                if ready_groups.sums["bytes"]:
                    term_deltas = term_deltas.unionByName(
                        self._admitted_terms(ready_groups)
                    )
                self._terms.append(term_deltas, batch_name)
        self._groups.append(
            self._group_rows(self._terms.read_batch(batch_name), documents), batch_name
        )

    def _trained_terms(self, posts: DataFrame, settings: TopicSettings) -> DataFrame:
        """Fit models and return their vocabulary and stop word rows. Groups with no vocabulary remain pending."""
        corpus = Corpus(posts, settings)
        vocabulary = lda.fit(corpus, [self._num_topics]).select(*TERM_KEYS, "counts")
        stop_words = corpus.terms.groups.join(
            corpus.terms.stop_words().select(*TERM_KEYS)
        ).filter("vocab_size > 0")
        terms = vocabulary.unionByName(
            stop_words.select(*TERM_KEYS), allowMissingColumns=True
        )
        return terms.selectExpr(
            "*",
            "0L AS stream_tokens",
            "bigint(counts IS NOT NULL) AS admitted",
            "false AS is_new",
        )

    def _ready_groups(self, groups: DataFrame, documents: DataFrame) -> DataFrame:
        """Return the eligible groups without a model that became eligible or received posts in this batch."""
        brand_window = Window.partitionBy("brand")
        min_posts = self._settings.min_brand_posts
        joined = groups.join(
            count_docs_and_tokens(documents), list(GROUP_KEYS), "full"
        ).fillna(0)
        with_brand_totals = joined.withColumns(
            {
                "before": F.sum("num_posts").over(brand_window),
                "added": F.sum("num_docs").over(brand_window),
            }
        )
        has_changed = (col("before") < min_posts) | (col("num_docs") > 0)
        is_eligible = col("before") + col("added") >= min_posts
        return with_brand_totals.filter(
            (col("vocab_size") == 0) & is_eligible & has_changed
        ).select(*GROUP_KEYS)

    def _admitted_terms(self, ready_groups: LookupTable) -> DataFrame:
        """Train initial models for ``ready_groups`` on all their pending posts and return the term rows."""
        posts = ready_groups.join(self._waiting.read(), "semi")
        terms = self._trained_terms(
            posts, replace(self._settings, min_brand_posts=0)
        ).withColumn("is_new", lit(True))
        stream_docs = posts_to_documents(posts.filter("msg_id IS NOT NULL"))
        tokens = stream_docs.select(
            *GROUP_KEYS, explode("tokens").alias("term"), lit(1).alias("stream_tokens")
        )
        return terms.unionByName(
            join_lookup(tokens, terms.select(*GROUP_KEYS).distinct(), GROUP_KEYS),
            allowMissingColumns=True,
        )

    def _additions(self, documents: DataFrame, terms: DataFrame) -> DataFrame:
        """Compute the term deltas that ``documents`` contribute to their groups' existing models."""
        group_sizes = LookupTable(
            count_docs_and_tokens(documents), GROUP_KEYS, checkpoint=False
        )
        counts = (
            DocumentBlocks(documents, group_sizes, self._settings.block_tokens)
            .apply(
                tasks.compute_expected_counts,
                [],
                terms.select(*TERM_KEYS, "weights"),
                BLOCK_COUNTS_SCHEMA,
            )
            .withColumnRenamed("tokens", "stream_tokens")
        )
        vocab_deltas = terms.select(
            *TERM_KEYS,
            (1 - col("admitted")).alias("admitted"),
            lit(True).alias("is_new"),
        )
        return counts.unionByName(vocab_deltas, allowMissingColumns=True)

    def _weigh_terms(
        self, documents: DataFrame, trained_groups: LookupTable
    ) -> DataFrame:
        """Compute ``weights`` for the documents' terms, excluding stop words. Only matching term rows are shuffled."""
        batch_terms = documents.select(
            *GROUP_KEYS, explode("tokens").alias("term")
        ).distinct()
        existing_terms = LookupTable(batch_terms, TERM_KEYS, checkpoint=False).join(
            self._terms.read_unmerged(), "semi"
        )
        terms = self._merge_terms(
            existing_terms.unionByName(batch_terms, allowMissingColumns=True)
        )
        zero_counts = array_repeat(lit(0.0), self._num_topics)
        terms = terms.filter("counts IS NOT NULL OR admitted IS NULL").select(
            *TERM_KEYS,
            coalesce("counts", zero_counts).alias("counts"),
            zeroifnull("admitted").alias("admitted"),
        )
        return lda.with_weights(terms, trained_groups)

    def _group_rows(self, terms: DataFrame, documents: DataFrame) -> DataFrame:
        """Aggregate term rows and their source documents into deltas for the group totals."""
        post_counts = documents.selectExpr(*GROUP_KEYS, "1L AS num_posts")
        return self._merge_groups(
            _terms_to_group_totals(terms).unionByName(
                post_counts, allowMissingColumns=True
            )
        )

    def _merge_groups(self, deltas: DataFrame) -> DataFrame:
        topic_totals = lda.sum_arrays("topic_totals", self._num_topics).alias(
            "topic_totals"
        )
        return deltas.groupBy(*GROUP_KEYS).agg(
            topic_totals, total("vocab_size").alias("vocab_size"), *sums("num_posts")
        )

    def _merge_terms(self, deltas: DataFrame) -> DataFrame:
        return deltas.groupBy(*TERM_KEYS).agg(
            lda.sum_arrays("counts", self._num_topics).alias("counts"),
            *sums("stream_tokens", "admitted"),
            bool_and("is_new").alias("is_new"),
        )


def _terms_to_group_totals(terms: DataFrame) -> DataFrame:
    return terms.selectExpr(
        *GROUP_KEYS,
        "counts AS topic_totals",
        "admitted AS vocab_size",
        "0L AS num_posts",
    )


def _filter_groups_with_model(groups: DataFrame) -> DataFrame:
    return groups.filter("vocab_size > 0")
