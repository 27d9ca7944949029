"""Stage posts as one text file per brand, sentiment and day, for topic models that treat each file as a document."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    concat,
    count,
    count_distinct,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    translate,
    url_decode,
    url_encode,
    when,
    xxhash64,
    zeroifnull,
)

from brandmood.config import TopicSettings
from brandmood.functions.labels import label_to_sentiment
from brandmood.functions.text import topic_tokens
from brandmood.scaling.frames import compute_once
from brandmood.scaling.lookup import LookupTable
from brandmood.sources.editions import current_version_path, create_version

DOCUMENT_KEYS = ("brand", "sentiment", "created_date")
DOCUMENT_PATH_PATTERN = r".*/sentiment=(\w+)(/.*)/month=[^/]*/day=([^/]*)/[^/]*$"
# Directory names are limited to 255 bytes, so long brand names are split across nested directories.
MAX_NAME_LENGTH = 200
# The largest text that Spark can hold as a single value alongside its lowercase copy and tokens.
READABLE_BYTES = 2**29
TASK_BYTES = 128 * 2**20
# On a mounted disk, Hadoop writes a checksum file per output file, which would double an already large file count.
NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


def stage_documents(
    posts: DataFrame,
    path: str,
    settings: TopicSettings = TopicSettings(),
    max_file_bytes: int | None = None,
) -> None:
    """Replace the staged corpus under ``path`` with the newline-terminated post texts of the eligible brands.

    Each document is one file in ``sentiment=<sentiment>/brand0=_<brand>/month=<month>/day=<day>``. The brand is
    URL-encoded with ``~`` in place of ``%``. If ``max_file_bytes`` is set, larger documents are split into files of
    about that size; ``posts`` must then be read directly from files, so that task retries partition rows identically.

    Raises:
        ValueError: if a file would be too large to read as a single value.
    """
    spark = posts.sparkSession
    day = col("created_date").cast("string")
    texts = posts.select("brand", label_to_sentiment(), "created_date", "text")
    documents = LookupTable(
        texts.groupBy(*DOCUMENT_KEYS)
        .agg(count("*").alias("posts"), F.sum(octet_length("text") + 1).alias("bytes"))
        .withColumn("brand_posts", F.sum("posts").over(Window.partitionBy("brand")))
        .filter(col("brand_posts") >= settings.min_brand_posts)
        .withColumn(
            "name",
            translate(replace(url_encode("brand"), lit("*"), lit("%2A")), "%", "~"),
        )
        .withColumn(
            "files", ceil(col("bytes") / max_file_bytes) if max_file_bytes else lit(1)
        ),
        DOCUMENT_KEYS,
    )
    sizes = documents.rows.agg(
        F.sum("bytes"), F.max(col("bytes") / col("files")), F.max(length("name"))
    ).first()
    total_bytes, largest_file_bytes, longest_name_length = (size or 0 for size in sizes)
    if largest_file_bytes > READABLE_BYTES:
        raise ValueError(
            f"A file of {largest_file_bytes:.0f} bytes couldn't be read whole; split days with max_file_bytes"
        )

    chunk_starts = enumerate(range(1, longest_name_length + 2, MAX_NAME_LENGTH))
    partition_cols = {
        f"brand{depth}": concat(lit("_"), substring("name", start, MAX_NAME_LENGTH))
        for depth, start in chunk_starts
    }
    partition_cols |= {"month": left(day, lit(7)), "day": day}
    num_partitions = max(
        spark.sparkContext.defaultParallelism, total_bytes // TASK_BYTES
    )
    with_row_ids = texts.filter("text IS NOT NULL").withColumn(
        "row", monotonically_increasing_id()
    )
    repartitioned = documents.join(with_row_ids).repartition(
        num_partitions, *DOCUMENT_KEYS, pmod(xxhash64("row"), "files")
    )
    lines = repartitioned.withColumns(partition_cols).select(
        "sentiment", *partition_cols, "text"
    )
    with create_version(spark, path) as version_dir:
        lines.write.options(**NO_CHECKSUM_OPTIONS).partitionBy(
            "sentiment", *partition_cols
        ).text(version_dir)


def read_staged_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each staged file as a single ``text`` row, parsing the brand, sentiment and day from its path."""
    files = spark.read.text(
        current_version_path(spark, path), wholetext=True, recursiveFileLookup=True
    )
    sentiment, brand_dirs, day = (
        regexp_extract("_metadata.file_path", DOCUMENT_PATH_PATTERN, group)
        for group in (1, 2, 3)
    )
    brand = url_decode(
        translate(regexp_replace(brand_dirs, r"/brand\d+=_", ""), "~", "%")
    )
    return files.select(brand, sentiment, day.try_cast("date"), "value").toDF(
        *DOCUMENT_KEYS, "text"
    )


def compute_document_stats(files: DataFrame) -> DataFrame:
    """Count each document's code points, tokens and distinct terms across all of its files."""
    tokenised = compute_once(files, tokens=topic_tokens("text"), chars=length("text"))
    # Each file is exploded into one row per term, so sum its sizes from the first row only to avoid double counting.
    is_first = zeroifnull("place") == 0
    return (
        tokenised.withColumn("length", F.size("tokens"))
        .select(
            *DOCUMENT_KEYS,
            "chars",
            "length",
            posexplode_outer(array_distinct("tokens")).alias("place", "term"),
        )
        .groupBy(*DOCUMENT_KEYS)
        .agg(
            F.sum(when(is_first, col("chars"))).alias("num_chars"),
            F.sum(when(is_first, col("length"))).alias("num_tokens"),
            count_distinct("term").alias("num_terms"),
        )
    )
