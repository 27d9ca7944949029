"""Access to the input tables in a data directory, using their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from brandmood import schemas
from brandmood.functions.labels import LABELS
from brandmood.sources.channels import stream_parquet
from brandmood.sources.files import Folder

TABLE_SCHEMAS = {
    "feed_lines": schemas.FEED_LINES,
    "messages": schemas.MESSAGES,
    "posts": schemas.POSTS,
    "neg_posts": schemas.CLUSTER_POSTS,
    "neu_posts": schemas.CLUSTER_POSTS,
    "pos_posts": schemas.CLUSTER_POSTS,
    "cluster_topics": schemas.CLUSTER_TOPICS,
    "report_requests": schemas.REPORT_REQUESTS,
    "brands": schemas.BRANDS,
    "lexicon": schemas.LEXICON,
    "social_lexicon": schemas.LEXICON,
    "ascii_map": schemas.ASCII_MAP,
}


class Catalog:
    """A directory with one Parquet file or subdirectory per table, named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, table: str) -> str:
        """Return the path of a table."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether a table exists."""
        return Folder(self.spark, self.path(table)).exists()

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[table]).parquet(self.path(table))

    def stream(self, table: str) -> DataFrame:
        """Read a table's existing and new files as a stream."""
        return stream_parquet(self.spark, self.path(table), TABLE_SCHEMAS[table])

    def write(self, table: str, df: DataFrame) -> None:
        """Write a new table with its declared columns. Fails if the table already exists."""
        df.select(*schemas.column_names(TABLE_SCHEMAS[table])).write.parquet(
            self.path(table)
        )

    def cluster_tables(self) -> dict[str, DataFrame]:
        """Read the three tables of posts with topic assignments, keyed by label."""
        return {label: self.read(f"{label}_posts") for label in LABELS}

    def topic_words(self) -> DataFrame:
        """Read the word list of each cluster topic."""
        return self.read("cluster_topics")
