"""Ranking within groups that may be too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    monotonically_increasing_id,
    sort_array,
    spark_partition_id,
    struct,
    when,
)

from brandmood.scaling.frames import materialize
from brandmood.scaling.lookup import join_lookup

WINDOW_ROWS = 2_000_000


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit within each input partition first, so only each partition's top rows are shuffled.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    rank_col: str,
    max_rows: int,
) -> DataFrame:
    """Number each group's rows from 1 in the bigint column ``rank_col``. ``df`` must have at most ``max_rows`` rows.

    A window sorts a whole group in one task, so it is used only up to ``WINDOW_ROWS``. Larger inputs are
    range-partitioned and sorted, and each row's number is its position within its group in that partition plus the
    group's row count in preceding partitions.
    """
    if max_rows <= WINDOW_ROWS:
        return df.withColumn(
            rank_col,
            F.row_number()
            .over(Window.partitionBy(*keys).orderBy(*order))
            .cast("bigint"),
        )
    sorted_df = materialize(
        df.repartitionByRange(*keys, *order)
        .sortWithinPartitions(*keys, *order)
        .withColumns(
            {
                "_partition": spark_partition_id(),
                "_place": monotonically_increasing_id(),
            }
        )
    )
    preceding_rows = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_partition")
    ) - col("_rows")
    offsets = (
        sorted_df.groupBy(*keys, "_partition")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first_place"))
        .select(
            *keys,
            "_partition",
            (preceding_rows + 1 - col("_first_place")).alias("_shift"),
        )
    )
    with_offsets = join_lookup(sorted_df, offsets, [*keys, "_partition"])
    return with_offsets.select(
        *df.columns, (col("_place") + col("_shift")).alias(rank_col)
    )


def collect_ordered_list(
    sort_key: Column | str, value: Column, condition: Column | None = None
) -> Column:
    """Collect ``value`` into an array by ascending ``sort_key``, keeping nulls. Only for groups of bounded size."""
    entry = struct(sort_key, value.alias("_value"))
    return sort_array(
        collect_list(entry if condition is None else when(condition, entry))
    )["_value"]
