"""Partition each group's documents into blocks that fit in one task, and cogroup each block with its terms."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat_ws,
    count,
    explode,
    pmod,
    size,
    xxhash64,
)
from pyspark.sql.types import StructType

from brandmood.scaling.frames import ROW_ID
from brandmood.scaling.lookup import LookupTable
from brandmood.topics.tasks import BLOCK_KEYS, GROUP_KEYS, Task, run_and_release_memory

# Blocks are hash-partitioned, so extra partitions reduce collisions.
PARTITIONS_PER_BLOCK = 2
# Below this many tokens, task startup takes longer than the iteration itself.
MIN_TASK_TOKENS = 250_000


def count_docs_and_tokens(documents: DataFrame) -> DataFrame:
    """Return ``num_docs`` and ``num_tokens`` for each group."""
    return documents.groupBy(*GROUP_KEYS).agg(
        count("*").alias("num_docs"), F.sum(size("tokens")).alias("num_tokens")
    )


class DocumentBlocks:
    """Documents split into blocks of up to roughly ``block_tokens``, regardless of group skew or duplicate text.

    Args:
        documents: rows with the ``GROUP_KEYS`` columns, ``tokens`` and a ``ROW_ID``, which is hashed to assign blocks.
        groups: ``num_docs`` and ``num_tokens`` per group. Documents from other groups are dropped.
        block_tokens: target block size in tokens, counting one extra token per document.

    Attributes:
        partitions: number of partitions, set explicitly so Spark doesn't coalesce blocks that are small in bytes.
    """

    def __init__(self, documents: DataFrame, groups: LookupTable, block_tokens: int):
        group_size = col("num_docs") + col("num_tokens")
        with_num_blocks = groups.join(documents).withColumn(
            "num_blocks", ceil(group_size / block_tokens).cast("int")
        )
        self._documents = with_num_blocks.withColumn(
            "block", pmod(xxhash64(ROW_ID), "num_blocks").cast("int")
        )
        total_size = groups.rows.agg(F.sum(group_size)).first()[0] or 0
        parallelism = documents.sparkSession.sparkContext.defaultParallelism
        target_partitions = max(
            parallelism, PARTITIONS_PER_BLOCK * total_size // block_tokens
        )
        self.partitions = min(target_partitions, 1 + total_size // MIN_TASK_TOKENS)

    def apply(
        self, task: Task, extra_cols: list, terms: DataFrame, schema: StructType | str
    ) -> DataFrame:
        """Call ``task(documents, terms)`` on each non-empty block, passing only the terms that occur in it.

        The documents have the ``BLOCK_KEYS`` columns, any ``extra_cols``, and ``tokens`` as a space-delimited string,
        which is half the size of an array.
        """
        block_terms = self._documents.select(
            *BLOCK_KEYS, explode("tokens").alias("term")
        ).distinct()
        documents = self._documents.select(
            *BLOCK_KEYS, concat_ws(" ", "tokens").alias("tokens"), *extra_cols
        )
        # Re-alias the columns to avoid ambiguous references when cogrouping DataFrames with shared lineage.
        left, right = (
            df.toDF(*df.columns)
            .repartition(self.partitions, *BLOCK_KEYS)
            .groupBy(*BLOCK_KEYS)
            for df in (
                documents,
                block_terms.join(terms.hint("merge"), [*GROUP_KEYS, "term"]),
            )
        )
        return left.cogroup(right).applyInArrow(
            partial(run_and_release_memory, task=task), schema
        )
