"""Message channels between the collector and the classifier, backed by a Kafka topic or a Parquet folder.

Both use the ``schemas.MESSAGES`` schema.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftleft, xxhash64
from pyspark.sql.streaming import DataStreamReader

from brandmood import schemas
from brandmood.config import DEFAULT_CHANNEL
from brandmood.scaling.frames import empty_frame
from brandmood.sources.files import Folder
from brandmood.sources.tables import Table

KAFKA_SCHEME = "kafka://"
KAFKA_PARTITION_BITS = 16

# Cap the micro-batch size so that a failure while processing a backlog only retries one bounded batch.
MAX_BATCH_BYTES = 16 * 2**30
MAX_BATCH_MESSAGES = 100_000_000
# By default Spark ignores files more than a week older than the newest one, which would skip backfilled archives.
UNLIMITED_FILE_AGE = "3650000d"


def stream_parquet(
    spark: SparkSession, path: str, schema: str, max_files: int | None = None
) -> DataFrame:
    """Stream Parquet data from a folder (recursively) or from a single file."""
    reader = _file_stream_reader(spark, max_files).schema(schema)
    # The file source rejects a path to a single file, but accepts a glob that matches only that file.
    return reader.parquet(
        f"{path[:-1]}[{path[-1]}]" if Folder(spark, path).is_file() else path
    )


def stream_feed(
    spark: SparkSession, path: str, as_text: bool = False, max_files: int | None = None
) -> DataFrame:
    """Stream the platform feed from Parquet files or, if ``as_text`` is set, from text files with one post per line.

    For text files, ``received_ts`` is the file modification time and ``line_id`` is a hash of the path and line,
    so duplicate lines within a file share an ID.
    """
    if not as_text:
        return stream_parquet(spark, path, schemas.FEED_LINES, max_files)
    lines = _file_stream_reader(spark, max_files).text(path)
    return lines.select(
        xxhash64("_metadata.file_path", "value").alias("line_id"),
        col("value").alias("body"),
        col("_metadata.file_modification_time").alias("received_ts"),
    )


def _file_stream_reader(spark: SparkSession, max_files: int | None) -> DataStreamReader:
    rate_limit = (
        {"maxFilesPerTrigger": max_files}
        if max_files
        else {"maxBytesPerTrigger": MAX_BATCH_BYTES}
    )
    return spark.readStream.options(
        recursiveFileLookup=True, maxFileAge=UNLIMITED_FILE_AGE, **rate_limit
    )


@dataclass(frozen=True)
class FolderChannel:
    """A channel backed by a Parquet folder. ``batch_limit`` is the maximum number of files per micro-batch."""

    path: str
    batch_limit: int | None = None

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Append messages atomically. The write is idempotent if ``batch_name`` is given."""
        table = Table(messages.sparkSession, self.path, schemas.MESSAGES)
        # Disable compaction: a streaming reader would treat compacted files as new messages.
        table.max_small_batches = None
        table.append(
            messages.select(*schemas.column_names(schemas.MESSAGES)), batch_name
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""
        if not Folder(spark, self.path).exists():
            return empty_frame(spark, schemas.MESSAGES)
        return (
            spark.read.schema(schemas.MESSAGES)
            .option("recursiveFileLookup", True)
            .parquet(self.path)
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, creating the folder if needed so the query can start before any are published."""
        folder = Folder(spark, self.path)
        if not folder.exists():
            folder.create()
        return stream_parquet(spark, self.path, schemas.MESSAGES, self.batch_limit)


@dataclass(frozen=True)
class KafkaChannel:
    """A channel backed by a Kafka topic. Requires the Spark Kafka connector.

    ``batch_limit`` is the maximum number of messages per micro-batch.
    """

    servers: str
    topic: str = DEFAULT_CHANNEL
    batch_limit: int | None = None

    def publish(self, messages: DataFrame, batch_name: str | None = None) -> None:
        """Write messages to the topic. Delivery is at-least-once, so a retried batch may produce duplicates."""
        options = {"kafka.bootstrap.servers": self.servers, "topic": self.topic}
        to_kafka_records(messages).write.format("kafka").options(**options).save()

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages still retained in the topic."""
        return from_kafka_records(
            spark.read.format("kafka").options(**self.source_options).load()
        )

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream messages, starting from the earliest offsets."""
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.source_options).load()
        )

    @property
    def source_options(self) -> dict[str, str]:
        """Spark Kafka source options for this topic."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.topic,
            "startingOffsets": "earliest",
            "maxOffsetsPerTrigger": str(self.batch_limit or MAX_BATCH_MESSAGES),
        }


Channel = FolderChannel | KafkaChannel


def open_channel(uri: str, batch_limit: int | None = None) -> Channel:
    """Return a ``KafkaChannel`` for ``kafka://host:port[,host:port]/topic``, otherwise a ``FolderChannel``."""
    if uri.startswith(KAFKA_SCHEME):
        servers, _, topic = uri.removeprefix(KAFKA_SCHEME).partition("/")
        return KafkaChannel(servers, topic or DEFAULT_CHANNEL, batch_limit)
    return FolderChannel(uri, batch_limit)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the binary key and value columns expected by the Kafka sink."""
    return messages.select(
        col("msg_key").cast("binary").alias("key"),
        col("msg_value").cast("binary").alias("value"),
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, deriving a unique ``msg_id`` from the offset and partition."""
    return records.select(
        (shiftleft("offset", KAFKA_PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
        col("timestamp").alias("ingest_ts"),
    )
