"""Select one surviving row per duplicate group and drop the rest, allowing for heavily skewed group sizes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    xxhash64,
)

from brandmood.llm.batches import text_or_empty
from brandmood.llm.storage import shuffle_partitions, stored

MAX_ID = 2**63 - 1


def join_salted(df: DataFrame, lookup: DataFrame, join_key: str) -> DataFrame:
    """Left-join a materialised ``df`` to a ``lookup`` with unique keys, salting by ``row`` to spread skewed keys."""
    salted = df.withColumn(
        "salt", pmod(xxhash64("row"), lit(shuffle_partitions(df.sparkSession)))
    )
    salted_lookup = salted.select(join_key, "salt").distinct().join(lookup, join_key)
    return salted.join(salted_lookup, [join_key, "salt"], "left").drop("salt")


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` id and materialise the result so that task retries can't change the ids."""
    return stored(df.withColumn("row", monotonically_increasing_id()))


def mark_survivors(df: DataFrame, group_col: str, largest_id_stays: bool) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to the output of ``with_row_id``.

    Exactly one row per group is kept, even if several share the selected id. A null id is selected only if all ids in
    the group are null. A row with a null ``group_col`` forms its own group.
    """
    agg_fn, agg_by_fn, null_sentinel = (
        (F.max, max_by, -MAX_ID - 1) if largest_id_stays else (F.min, min_by, MAX_ID)
    )
    grouped = df.filter(col(group_col).isNotNull())
    survivors = grouped.groupBy(group_col).agg(
        agg_fn("doc_id").alias("keep_id"),
        agg_by_fn("row", coalesce("doc_id", lit(null_sentinel))).alias("keep_row"),
        count("*").alias("group_size"),
    )
    joined = join_salted(
        grouped, stored(survivors.filter(col("group_size") > 1)), group_col
    )
    result_cols = {
        "keep_id": coalesce("keep_id", "doc_id"),
        "group_size": coalesce("group_size", lit(1)),
        "kept": coalesce(col("row") == col("keep_row"), lit(True)),
    }
    ungrouped = df.filter(col(group_col).isNull())
    return (
        joined.unionByName(ungrouped, allowMissingColumns=True)
        .withColumns(result_cols)
        .drop("keep_row")
    )


def text_key(text: Column | str = "text") -> Column:
    """Hash the text to distinguish different documents that share an id."""
    return xxhash64(text_or_empty(text))


def filter_survivors(docs: DataFrame, marked: DataFrame) -> DataFrame:
    """Return the unchanged rows of ``docs`` that are ``kept`` in ``marked``, matching on ``doc_id`` and ``text_key``.

    Only the keys of dropped rows are joined, so no text is shuffled as long as they are small enough to broadcast.
    """
    by_key = marked.groupBy("doc_id", "text_key").agg(
        bool_or("kept").alias("any"), bool_and("kept").alias("all")
    )
    drop_keys = stored(by_key.filter(~col("all")))
    join_condition = docs["doc_id"].eqNullSafe(drop_keys["doc_id"]) & (
        text_key(docs["text"]) == drop_keys["text_key"]
    )
    unique_survivors = docs.join(drop_keys, join_condition, "left_anti")
    repeated_survivor_keys = drop_keys.filter(col("any"))
    if repeated_survivor_keys.isEmpty():
        return unique_survivors
    return unique_survivors.union(
        _deduplicate_by_key(
            docs.join(repeated_survivor_keys, join_condition, "left_semi")
        )
    )


def _deduplicate_by_key(docs: DataFrame) -> DataFrame:
    keyed = docs.select(
        "doc_id", text_key().alias("text_key"), struct("*").alias("whole")
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_key").orderBy(to_json("whole"))
    )
    return (
        keyed.withColumn("place", row_number)
        .filter(col("place") == 1)
        .select("whole.*")
    )
