"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step is a min aggregation, combined map-side before the shuffle, and a join of two materialised tables, whose
skewed partitions are split by adaptive query execution. The number of steps is logarithmic in the component size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
)

from brandmood.llm.storage import stored


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node reachable over the edges ``(a, b)``. Roots have no row."""
    oriented = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("root")
    )
    edges = stored(oriented.filter(col("node") != col("root")).distinct())
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a smaller node has no other edge."""
    endpoints = edges.select(posexplode(array("root", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter((col("points") == 1) & (col("edges") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return stored(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it has a smaller one."""
    joined = edges.join(
        _min_neighbours(edges).withColumnRenamed("node", "root"), "root", "left"
    )
    return stored(joined.select("node", coalesce("lowest", "root").alias("root")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    min_neighbours = _min_neighbours(edges)
    relinked = (
        edges.join(min_neighbours, "node")
        .filter(col("root") != col("lowest"))
        .select("root", "lowest")
    )
    return stored(min_neighbours.union(relinked).toDF("node", "root").distinct())
