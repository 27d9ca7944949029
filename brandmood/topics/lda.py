"""Latent Dirichlet allocation for many groups at once, fitted by expectation maximisation (Asuncion et al., 2009).

Spark ML fits one randomly initialised model per call and collects its topics on one machine. Here each group's
documents are partitioned into cached blocks of bounded size, and all groups are trained together. An iteration takes
two shuffles. Each block sends its term counts to its group's vocabulary shards (as many shards as blocks), then each
shard aggregates them and sends every block the totals for that block's terms. This prevents skew from large groups,
large vocabularies and frequent terms. Initialisation is deterministic, and partitioning only affects rounding error.

The iterations run on pair RDDs because, unlike DataFrames, they preserve partitioning through Python code. The
per-document topic counts therefore stay with their block and are never shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, when, zip_with

from brandmood.scaling.frames import empty_frame, materialize
from brandmood.scaling.lookup import LookupTable
from brandmood.topics import passes
from brandmood.topics.corpus import GROUP_KEYS, Corpus
from brandmood.topics.em import TERM_PRIOR

TERMS_SCHEMA = "brand string, sentiment string, term string, counts array<double>, weights array<double>"
# Checkpointing writes out every block, but limits how many iterations are recomputed after an executor is lost.
PASSES_PER_CHECKPOINT = 12


def fit(
    corpus: Corpus, topic_counts: Sequence[int], train_filter: Column | None = None
) -> DataFrame:
    """Fit one model per group and number of topics, on the documents matching ``train_filter`` (all by default).

    Returns one row per group and vocabulary ``term``. Its arrays have one element per topic, concatenated across
    models: ``counts`` holds the term's expected token count in each topic, and ``weights`` its probability.
    """
    vocabulary = materialize(corpus.terms.vocabulary().drop("occurrences"))
    if vocabulary.isEmpty():
        return empty_frame(vocabulary.sparkSession, TERMS_SCHEMA)

    extra_cols = [
        (lit(True) if train_filter is None else train_filter).alias("trains"),
        "group_id",
        "num_blocks",
        "vocab_size",
    ]
    packed_blocks = corpus.blocks.apply(
        passes.pack_block, extra_cols, vocabulary, passes.PACKED_BLOCK_SCHEMA
    )
    counts = _run_em_iterations(
        packed_blocks,
        corpus.blocks.partitions,
        topic_counts,
        corpus.settings.iterations,
    )
    topic_totals = counts.filter(col("term_idx") == passes.ALL_TERMS).selectExpr(
        "group_id", "counts AS topic_totals"
    )
    group_totals = LookupTable(
        corpus.terms.groups.rows.join(topic_totals, "group_id"), GROUP_KEYS
    )
    terms = corpus.terms.groups.join(vocabulary).join(
        counts.hint("merge"), ["group_id", "term_idx"]
    )
    return materialize(
        with_weights(terms.select(*GROUP_KEYS, "term", "counts"), group_totals)
    )


def with_weights(terms: DataFrame, group_totals: LookupTable) -> DataFrame:
    """Add ``weights`` to terms with ``counts``, given each group's ``topic_totals`` and ``vocab_size``."""
    smoothing = TERM_PRIOR * col("vocab_size")
    weights = zip_with(
        "counts",
        "topic_totals",
        lambda count, total: (count + TERM_PRIOR) / (total + smoothing),
    )
    return group_totals.join(terms).select(*terms.columns, weights.alias("weights"))


def sum_arrays(column: str, length: int) -> Column:
    """Return an aggregate expression that sums arrays element-wise. The result is null if all inputs are null."""
    sums = [F.sum(get(column, i)) for i in range(length)]
    return when(sums[0].isNotNull(), array(*sums))


def _run_em_iterations(
    packed_blocks: DataFrame,
    num_partitions: int,
    topic_counts: Sequence[int],
    iterations: int,
) -> DataFrame:
    """Run EM on ``PACKED_BLOCK_SCHEMA`` rows and return the final counts as ``TERM_TOTALS_SCHEMA`` rows.

    At most two iterations are cached at a time.
    """
    run_first_iteration, run_next_iteration = (
        partial(task, topic_counts=topic_counts)
        for task in (passes.run_first_iteration, passes.run_next_iteration)
    )
    blocks = packed_blocks.rdd.keyBy(passes.get_block_key).partitionBy(num_partitions)
    state = blocks.mapPartitions(run_first_iteration, preservesPartitioning=True)
    persisted_rdds = []
    try:
        for iteration in range(1, iterations + 1):
            persisted_rdds.append(state.persist(StorageLevel.MEMORY_AND_DISK))
            if iteration % PASSES_PER_CHECKPOINT == 0:
                state.checkpoint()
            shard_totals = _materialize_shuffle(
                _by_shard(state)
                .flatMap(passes.reduce_shard)
                .partitionBy(num_partitions)
            )
            if iteration > 1:
                persisted_rdds.pop(0).unpersist()
            # A union of co-partitioned RDDs concatenates corresponding partitions without a shuffle.
            state = shard_totals.union(state).mapPartitions(
                run_next_iteration, preservesPartitioning=True
            )
        term_totals = _by_shard(state).flatMap(passes.compute_term_totals)
        return materialize(
            packed_blocks.sparkSession.createDataFrame(
                term_totals, passes.TERM_TOTALS_SCHEMA, verifySchema=False
            )
        )
    finally:
        for state in persisted_rdds:
            state.unpersist()


def _by_shard(state: RDD) -> RDD:
    return state.flatMap(passes.split_into_shards).groupByKey(state.getNumPartitions())


def _materialize_shuffle(shuffled_rdd: RDD) -> RDD:
    """Force a shuffle's upstream stages to run by reading one of its output partitions."""
    shuffled_rdd.context.runJob(
        shuffled_rdd, lambda records: [sum(1 for _ in records)], [0]
    )
    return shuffled_rdd
