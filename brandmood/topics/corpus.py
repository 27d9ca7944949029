"""Build the documents and vocabulary of each (brand, sentiment) group from stored posts.

All groups are processed together, and no step requires a group's posts or terms to fit in a single partition.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    asc,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    desc,
    exists,
    floor,
    get,
    least,
    lit,
    monotonically_increasing_id,
    posexplode_outer,
    size,
    sort_array,
    transform,
    when,
    zeroifnull,
)

from brandmood.config import TopicSettings
from brandmood.functions.labels import label_to_sentiment, total
from brandmood.functions.text import topic_tokens
from brandmood.operators.terms import count_terms, count_terms_and_posts
from brandmood.scaling.frames import (
    ROW_ID,
    compute_once,
    materialize_with_sums,
    with_row_id,
)
from brandmood.scaling.lookup import LookupDictionary, LookupTable
from brandmood.scaling.ranking import with_row_number
from brandmood.topics.blocks import DocumentBlocks
from brandmood.topics.tasks import GROUP_KEYS

# Appended to every document so that documents and terms can be counted in a single pass.
DOCUMENT_SENTINEL = ""


def compute_group_sizes(
    posts: DataFrame, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Return each group's ``num_docs``, its ``brand_posts`` total, and whether it is ``eligible`` for modelling."""
    return (
        posts.groupBy("brand", label_to_sentiment())
        .agg(count("*").alias("num_docs"))
        .withColumn("brand_posts", F.sum("num_docs").over(Window.partitionBy("brand")))
        .withColumn("eligible", col("brand_posts") >= settings.min_brand_posts)
    )


def posts_to_documents(posts: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Tokenise each post, returning its group keys, ``tokens`` and the passthrough columns in ``carry``."""
    return posts.select(
        "brand", label_to_sentiment(), topic_tokens("text").alias("tokens"), *carry
    )


class GroupTerms:
    """Term statistics for the eligible groups, computed in a single pass over the documents.

    Set ``count_posts`` to also compute each term's document frequency (``num_posts``), which training doesn't need.

    Attributes:
        groups: one row per eligible group with ``group_id``, ``num_docs``, ``num_tokens``, ``distinct_terms``, the
            nullable stop word frequency ``threshold``, and ``vocab_size`` and ``kept_tokens`` after stop word removal.
    """

    def __init__(
        self,
        documents: DataFrame,
        settings: TopicSettings = TopicSettings(),
        count_posts: bool = False,
    ):
        with_sentinel = documents.select(
            *GROUP_KEYS, array_append("tokens", DOCUMENT_SENTINEL).alias("tokens")
        )
        counts = (
            count_terms_and_posts(with_sentinel, GROUP_KEYS)
            if count_posts
            else count_terms(with_sentinel, GROUP_KEYS)
        )
        self._counts, sums = materialize_with_sums(counts, rows=lit(1))
        self._num_rows = sums["rows"]
        groups = self._cut_stop_words(settings).withColumn(
            "group_id", monotonically_increasing_id()
        )
        self.groups = LookupTable(groups, GROUP_KEYS)

    def ranked(self) -> DataFrame:
        """Return term counts with a 1-based ``term_rank``, ordered by descending ``occurrences`` and then ``term``."""
        return self._by_frequency(self._terms().select(*self._counts.columns))

    def stop_words(self) -> DataFrame:
        """Return the most frequent third of each group's terms, capped at ``stop_word_limit``, plus any ties."""
        return (
            self._terms()
            .filter("occurrences >= threshold")
            .select(*GROUP_KEYS, "term", "occurrences", "threshold")
        )

    def vocabulary(self) -> DataFrame:
        """Return all terms except stop words, with a 0-based ``term_idx`` in ``ranked`` order. The size is uncapped."""
        vocab_terms = (
            self._terms()
            .filter("threshold IS NULL OR occurrences < threshold")
            .select(*GROUP_KEYS, "term", "occurrences")
        )
        term_idx = (col("term_rank") - 1).cast("int")
        return self._by_frequency(vocab_terms).select(
            *GROUP_KEYS, "term", term_idx.alias("term_idx"), "occurrences"
        )

    def token_counts(self) -> DataFrame:
        """Return the ``count`` of each term per group, including ineligible groups."""
        return self._counts.select(
            *GROUP_KEYS, "term", col("occurrences").alias("count")
        )

    def _terms(self) -> DataFrame:
        return self.groups.join(self._counts.filter(col("term") != DOCUMENT_SENTINEL))

    def _by_frequency(self, terms: DataFrame) -> DataFrame:
        return with_row_number(
            terms,
            GROUP_KEYS,
            [desc("occurrences"), asc("term")],
            "term_rank",
            self._num_rows,
        )

    def _cut_stop_words(self, settings: TopicSettings) -> DataFrame:
        """Compute ``groups`` from a term frequency histogram, which has fewer than sqrt(2N) bins for N tokens."""
        is_sentinel = col("term") == DOCUMENT_SENTINEL
        num_terms = col("terms")
        occurrences = col("occurrences")
        histogram = self._counts.groupBy(*GROUP_KEYS, "occurrences").agg(
            count_if(~is_sentinel).alias("terms"),
            F.sum(when(is_sentinel, occurrences)).alias("docs"),
        )
        group_window = Window.partitionBy(*GROUP_KEYS)
        num_more_frequent = (
            F.sum(num_terms).over(group_window.orderBy(occurrences.desc())) - num_terms
        )
        num_stop_words = least(
            floor(F.sum(num_terms).over(group_window) / 3),
            lit(settings.stop_word_limit),
        )
        in_vocab = col("is_kept")
        return (
            histogram.withColumn(
                "brand_posts", F.sum("docs").over(Window.partitionBy("brand"))
            )
            .filter(col("brand_posts") >= settings.min_brand_posts)
            .withColumn("is_kept", num_more_frequent >= num_stop_words)
            .groupBy(*GROUP_KEYS)
            .agg(
                F.sum("docs").alias("num_docs"),
                F.sum(num_terms * occurrences).alias("num_tokens"),
                F.sum(num_terms).alias("distinct_terms"),
                total(when(in_vocab, num_terms)).alias("vocab_size"),
                total(when(in_vocab, num_terms * occurrences)).alias("kept_tokens"),
                F.min(when(~in_vocab & (num_terms > 0), occurrences)).alias(
                    "threshold"
                ),
            )
        )


class Corpus:
    """Posts tokenised once into documents for reuse by downstream steps.

    Attributes:
        documents: one row per post, checkpointed with a ``ROW_ID`` and the passthrough columns in ``carry``.
        terms: the term statistics of the eligible groups.
    """

    def __init__(
        self,
        posts: DataFrame,
        settings: TopicSettings = TopicSettings(),
        carry: Sequence[str] = (),
    ):
        self.settings = settings
        self.carry = list(carry)
        self.documents = with_row_id(posts_to_documents(posts, carry))
        self.terms = GroupTerms(self.documents, settings)

    @cached_property
    def blocks(self) -> DocumentBlocks:
        """The documents of the eligible groups, partitioned into blocks for training."""
        return DocumentBlocks(
            self.documents, self.terms.groups, self.settings.block_tokens
        )

    def vectors(self) -> DataFrame:
        """Encode each eligible document as a sparse vector: ``vocab_size``, sorted term ``indices`` and ``counts``."""
        doc_cols = [ROW_ID, *self.carry, *GROUP_KEYS]
        tokens = self.documents.select(
            *doc_cols, posexplode_outer("tokens").alias("place", "term")
        )
        vocabulary = LookupTable(
            self.terms.vocabulary().drop("occurrences"), [*GROUP_KEYS, "term"]
        )
        # Drop out-of-vocabulary tokens except at position 0, so that every document keeps at least one row.
        indexed_docs = (
            vocabulary.join(tokens, "left", self.terms.token_counts())
            .filter("term_idx IS NOT NULL OR coalesce(place, 0) = 0")
            .groupBy(*doc_cols)
            .agg(sort_array(collect_list("term_idx")).alias("found"))
        )
        # Run-length encode the sorted indices. Each run ends where the next one starts.
        run_starts = transform(
            "found", lambda idx, pos: when(~idx.eqNullSafe(get("found", pos - 1)), pos)
        )
        runs = compute_once(
            self.terms.groups.join(indexed_docs), starts=array_compact(run_starts)
        )
        indices = transform("starts", lambda start: get("found", start))
        counts = transform(
            "starts",
            lambda start, run_idx: coalesce(get("starts", run_idx + 1), size("found"))
            - start,
        )
        return runs.select(
            *self.carry,
            *GROUP_KEYS,
            "vocab_size",
            indices.alias("indices"),
            counts.alias("counts"),
        )

    def summary(self) -> DataFrame:
        """Return per-group statistics, including ``empty_docs`` (no vocabulary terms) and the ``num_topics`` to fit."""

        def build_lookup_key(term: Column) -> Column:
            return concat_ws(" ", term, "sentiment", "brand")

        entries = self.terms.stop_words().select(
            build_lookup_key(col("term")).alias("key"), lit(True).alias("value")
        )
        flagged_docs = LookupDictionary(entries).look_up(
            self.documents, transform("tokens", build_lookup_key), "is_stop_word"
        )
        has_vocab_term = exists("is_stop_word", lambda flag: flag.isNull())
        non_empty_counts = flagged_docs.groupBy(*GROUP_KEYS).agg(
            count_if(has_vocab_term).alias("filled_docs")
        )
        groups = self.terms.groups.rows.drop("threshold", "group_id")
        return groups.join(non_empty_counts, list(GROUP_KEYS), "left").select(
            *groups.columns,
            (col("num_docs") - zeroifnull("filled_docs")).alias("empty_docs"),
            when(col("vocab_size") > 0, self.settings.num_topics)
            .otherwise(0)
            .alias("num_topics"),
        )
