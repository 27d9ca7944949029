"""Versioned outputs that each run fully replaces: reports, exports, models and groups of related tables.

Each run writes the next numbered ``edition-*`` subfolder, and the highest number is the current version. Versions are
committed atomically, so an interrupted run leaves the previous version current and readers never see partial output.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from brandmood.sources.files import Folder

_VERSION_PATTERN = re.compile(r"edition-(\d+)")


def list_versions(names: Iterable[str]) -> list[str]:
    """Return the version folder names in ``names``, oldest first."""
    return sorted(filter(_VERSION_PATTERN.fullmatch, names), key=_parse_version_number)


def next_version_name(edition: str | None) -> str:
    """Return the version name that follows ``edition``, or the first version name if it is None."""
    return f"edition-{_parse_version_number(edition) + 1 if edition else 1:06d}"


@contextmanager
def create_version(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a staging path and commit it as the current version if the block succeeds."""
    folder = Folder(spark, path)
    version_name = next_version_name(_latest(folder))
    with folder.draft() as staging_name:
        yield folder / staging_name
        folder.publish(staging_name, version_name)


def current_version_path(spark: SparkSession, path: str) -> str:
    """Return the path of the current version, or ``path`` itself if it is unversioned."""
    folder = Folder(spark, path)
    latest_version = _latest(folder)
    return folder / latest_version if latest_version else folder.path


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a new version of a Parquet table and read it back."""
    spark = df.sparkSession
    with create_version(spark, path) as staging_path:
        df.write.parquet(staging_path)
    return spark.read.schema(df.schema).parquet(current_version_path(spark, path))


def _latest(folder: Folder) -> str | None:
    versions = list_versions(folder.names())
    return versions[-1] if versions else None


def _parse_version_number(edition: str) -> int:
    return int(_VERSION_PATTERN.fullmatch(edition)[1])
