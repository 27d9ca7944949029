"""Lookup joins that handle tables of any size and skewed join keys.

A table is broadcast only after its size has been checked.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    posexplode,
    sort_array,
    struct,
    transform,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.types import BooleanType, DateType, NumericType, TimestampType

from brandmood.scaling.frames import ROW_ID, materialize_with_sums, with_row_id

BROADCAST_BYTES = 64 * 2**20
HOT_KEYS = 50_000
INLINE_ROWS = 20_000
MAX_INLINE_BYTES = 2 * 2**20

_FIXED_WIDTH_TYPES = (BooleanType, DateType, NumericType, TimestampType)


def collect_if_small(table: DataFrame, limit: int) -> list[Row] | None:
    """Collect a table to the driver, or return None if it has more than ``limit`` rows."""
    rows = table.take(limit + 1)
    return rows if len(rows) <= limit else None


class LookupTable:
    """A lookup table with one or a few rows per key, materialized and sized once for joins with large inputs.

    With ``checkpoint=False``, only the sums are computed and no files are written. Use this for a table that is
    already cached or stored.

    Attributes:
        rows: the lookup DataFrame.
        sums: the estimated size under ``bytes``, and the sums of any additional integer ``metrics``.
    """

    def __init__(
        self,
        table: DataFrame,
        on: Sequence[str],
        checkpoint: bool = True,
        **metrics: Column,
    ):
        self.on = list(on)
        metrics = {"bytes": _estimate_row_bytes(table), **metrics}
        if checkpoint:
            self.rows, self.sums = materialize_with_sums(table, **metrics)
        else:
            sum_exprs = (
                zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()
            )
            self.rows = table
            self.sums = table.agg(*sum_exprs).first().asDict()
        self.is_small = self.sums["bytes"] <= BROADCAST_BYTES

    def join(
        self, df: DataFrame, how: str = "inner", key_counts: DataFrame | None = None
    ) -> DataFrame:
        """Join ``df`` to the lookup table (``inner``, ``left``, ``semi`` or ``anti``), handling key skew.

        A table within ``BROADCAST_BYTES`` is broadcast. For a larger one, only rows with hot keys are broadcast and
        the rest use a sort-merge join. A key is hot if it accounts for more than ``1 / HOT_KEYS`` of the rows in
        ``df``, so there are always fewer than ``HOT_KEYS`` of them.
        Pass precomputed ``key_counts`` (the join keys and their row ``count``) to skip the counting pass.
        """
        if self.is_small:
            return self._join(df, how)
        key_counts = (key_counts or df.groupBy(*self.on).count()).select(
            *self.on, col("count").alias("_hot_rows")
        )
        key_counts, sums = materialize_with_sums(key_counts, rows=col("_hot_rows"))
        hot_keys = LookupTable(
            key_counts.filter(col("_hot_rows") > sums["rows"] / HOT_KEYS), self.on
        )
        hot_lookup = LookupTable(hot_keys._join(self.rows, "semi"), self.on)
        flagged = hot_keys._join(df, "left")
        # Treat null keys as hot: they never match, but a shuffle would send them all to one task.
        is_hot = reduce(or_, map(isnull, self.on), isnotnull("_hot_rows"))
        joined = hot_lookup._join(flagged.filter(is_hot), how).unionByName(
            self._join(flagged.filter(~is_hot), how)
        )
        return joined.drop("_hot_rows")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            self.rows.hint("broadcast" if self.is_small else "merge"), self.on, how
        )


def join_lookup(
    df: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large, possibly skewed DataFrame to a single-use lookup table; see ``LookupTable.join``."""
    return LookupTable(table, on).join(df, how)


class LookupDictionary:
    """A mapping from a unique string ``key`` to a ``value`` of any type, for per-word or per-character lookups.

    A small dictionary is inlined in the query plan, so the input is neither exploded nor shuffled. Above
    ``INLINE_ROWS`` or ``MAX_INLINE_BYTES``, the input keys are exploded, joined and regrouped, with the same result.
    """

    def __init__(self, entries: DataFrame):
        self._buckets = _build_inline_buckets(entries)
        self._table = LookupTable(entries, ["key"]) if self._buckets is None else None

    def look_up(self, df: DataFrame, keys: Column, output_col: str) -> DataFrame:
        """Add the array column ``output_col`` with the value for each element of ``keys``, or null if not found."""
        if self._table is not None:
            return self._join_and_gather(df, keys, output_col)
        buckets, num_buckets = self._buckets

        def get_value(key: Column) -> Column:
            return try_element_at(get(buckets, pmod(F.hash(key), num_buckets)), key)

        return df.withColumn(output_col, transform(coalesce(keys, array()), get_value))

    def _join_and_gather(
        self, df: DataFrame, keys: Column, output_col: str
    ) -> DataFrame:
        indexed = with_row_id(df)
        exploded = indexed.select(ROW_ID, posexplode(keys).alias("place", "key"))
        ordered_values = sort_array(collect_list(struct("place", "value")))["value"]
        values_by_row = (
            self._table.join(exploded, "left")
            .groupBy(ROW_ID)
            .agg(ordered_values.alias(output_col))
        )
        joined = indexed.join(values_by_row.hint("merge"), ROW_ID, "left")
        return joined.select(
            *df.columns, coalesce(output_col, array()).alias(output_col)
        )


def _build_inline_buckets(entries: DataFrame) -> tuple[Column, int] | None:
    """Return the entries as a literal array of maps with its bucket count, or None if too large to inline.

    Entries are bucketed by key hash because a Spark map lookup is a linear scan.
    """
    rows = collect_if_small(
        entries.select("key", "value", F.hash("key").alias("key_hash")), INLINE_ROWS
    )
    if rows is None:
        return None
    buckets: list[dict] = [{} for _ in range(len(rows) // 2 + 1)]
    for row in rows:
        buckets[row.key_hash % len(buckets)][row.key] = row.asDict(recursive=True)[
            "value"
        ]
    buckets_json = json.dumps(buckets)
    if len(buckets_json) > MAX_INLINE_BYTES:
        return None
    value_type = entries.schema["value"].dataType.simpleString()
    return from_json(lit(buckets_json), f"array<map<string, {value_type}>>"), len(
        buckets
    )


def _estimate_row_bytes(table: DataFrame) -> Column:
    """Estimate the in-memory size of each row in bytes."""
    fields = table.schema.fields
    var_width_cols = [
        col(field.name)
        for field in fields
        if not isinstance(field.dataType, _FIXED_WIDTH_TYPES)
    ]
    lengths = (
        coalesce(octet_length(column.cast("string")), lit(0))
        for column in var_width_cols
    )
    return sum(lengths, lit(8 * (len(fields) + 1)))
