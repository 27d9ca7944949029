"""Mergeable HyperLogLog sketches for approximate distinct user counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg, hll_sketch_estimate, hll_union_agg

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 kB, and near-exact counts of small sets.
SKETCH_BITS = 14


def distinct_sketch(ids: Column | str) -> Column:
    """Aggregate the non-null ids into a HyperLogLog sketch."""
    return hll_sketch_agg(ids, SKETCH_BITS)


def merge_sketches(sketch: Column | str) -> Column:
    """Aggregate sketches into their union, so an id present in several is counted once."""
    return hll_union_agg(sketch)


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate the number of distinct ids in a sketch."""
    return hll_sketch_estimate(sketch)
