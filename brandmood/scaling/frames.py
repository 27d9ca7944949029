"""DataFrame helpers, mostly for avoiding recomputation of DataFrames and columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    monotonically_increasing_id,
    struct,
)

from brandmood.session import ensure_checkpoint_dir

ROW_ID = "_row_id"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared checkpoint directory so that it survives executor loss."""
    ensure_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def observe_sums(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
    """Return a DataFrame that sums integer ``metrics`` during its first action, and a function to fetch the sums."""
    observation = Observation()
    observed = frame.observe(
        observation,
        *(F.sum(expr.cast("bigint")).alias(name) for name, expr in metrics.items()),
    )
    return observed, lambda: {name: observation.get.get(name) or 0 for name in metrics}


def materialize_with_sums(
    frame: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize a DataFrame and sum its integer ``metrics`` in the same pass."""
    observed, get_sums = observe_sums(frame, **metrics)
    return materialize(observed), get_sums()


def with_row_id(frame: DataFrame) -> DataFrame:
    """Add a ``ROW_ID`` surrogate key if missing, checkpointed so that task retries can't change the IDs."""
    if ROW_ID in frame.columns:
        return frame
    return materialize(frame.withColumn(ROW_ID, monotonically_increasing_id()))


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for the duration of a ``with`` block."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def compute_once(frame: DataFrame, **exprs: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    Catalyst inlines a projected expression into every filter that references it, but does not inline generator output.
    """
    return frame.select(
        "*", inline(array(struct(*(expr.alias(name) for name, expr in exprs.items()))))
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name. They must all have the same columns."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from unions and joins."""
    return (
        spark.range(0)
        .select(lit(None).cast(f"struct<{schema}>").alias("row"))
        .select("row.*")
        .limit(0)
    )
