"""Table readers that detect the storage layout automatically."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandmood import schemas
from brandmood.sources.editions import current_version_path
from brandmood.sources.files import Folder
from brandmood.sources.store import DAY_LIST, PostStore
from brandmood.sources.tables import Table


def open_table(spark: SparkSession, path: str, schema: str) -> Table:
    """Open ``path`` as a ``PostStore`` if it is partitioned by day, otherwise as a plain ``Table``."""
    is_partitioned_by_day = Folder(spark, current_version_path(spark, path)).exists(
        DAY_LIST
    )
    return (
        PostStore(spark, path) if is_partitioned_by_day else Table(spark, path, schema)
    )


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read plain Parquet, a versioned table, a ``Table`` or the post store from ``path``.

    Read live tables through their own classes instead, since those define how their batches are merged.
    """
    if Table(spark, path, schema).is_new():
        return spark.read.schema(schema).parquet(path)
    return open_table(spark, path, schema).read().select(*schemas.column_names(schema))
