"""Storage for intermediate tables and files that must survive executor loss.

Tasks write files directly when Spark doesn't support the format. Each task attempt uses unique file names and returns
them as rows, which Spark commits to a manifest table. Readers open only the files listed in the manifest, so orphaned
files from failed or speculative attempts are never read.
"""

from __future__ import annotations

import uuid

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from brandmood.session import ensure_checkpoint_dir
from brandmood.sources.files import Folder

MANIFEST = "manifest"


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory under the shared checkpoint directory, valid for the application's lifetime."""
    return Folder(spark, ensure_checkpoint_dir(spark)).temporary(purpose)


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table. Unlike a checkpoint, it is compressed and has size statistics."""
    path = create_scratch_dir(df.sparkSession, "table")
    df.write.mode("append").parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def create_output_dir(spark: SparkSession, path: str) -> str:
    """Create a directory for task output files and return its URI. Fails if it already contains a manifest."""
    output_dir = Folder(spark, path)
    if output_dir.exists(MANIFEST):
        raise FileExistsError(f"{path} already holds an output")
    output_dir.create()
    return output_dir.uri


def write_manifest(files_df: DataFrame, path: str) -> None:
    """Run the tasks that write the files in ``files_df`` and commit the manifest."""
    files_df.write.parquet(f"{path}/{MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a directory's manifest, which has one row per committed file."""
    return spark.read.parquet(f"{path}/{MANIFEST}")


def repartition_manifest(manifest: DataFrame) -> DataFrame:
    """Repartition manifest rows evenly across tasks, since Spark can't estimate the work each row represents."""
    return manifest.repartition(
        max(1, min(manifest.count(), shuffle_partitions(manifest.sparkSession)))
    )


def new_file_name(suffix: str) -> str:
    """Generate a file name that is unique across task attempts and sorts by partition id. Must be called in a task."""
    return f"{TaskContext.get().partitionId():07d}-{uuid.uuid4().hex[:16]}{suffix}"


def create_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a new file for writing from within a task."""
    fs, dir_path = FileSystem.from_uri(dir_uri)
    return fs.open_output_stream(
        f"{dir_path}/{name}", compression=None, buffer_size=2**20
    )


def open_file(dir_uri: str, name: str) -> pa.NativeFile:
    """Open a file for random-access reads from within a task."""
    fs, dir_path = FileSystem.from_uri(dir_uri)
    return fs.open_input_file(f"{dir_path}/{name}")
