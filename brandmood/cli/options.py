"""Command registration helpers and shared CLI options."""

from __future__ import annotations

import os
from argparse import Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession

from brandmood import schemas
from brandmood.config import TopicSettings
from brandmood.operators.classifier import Classifier
from brandmood.sources.catalog import Catalog
from brandmood.sources.database import Database, PostTable
from brandmood.sources.reading import read_table

PASSWORD_ENV_VAR = "BRANDMOOD_DB_PASSWORD"

# A flag and the keyword arguments for ``ArgumentParser.add_argument``.
Option = tuple[str, dict]
Job = Callable[[SparkSession, Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand that runs a job. The docstring of ``run`` is its help text."""

    name: str
    run: Job
    options: Sequence[Option]
    epilog: str | None


class Commands(list[Command]):
    """Registry of the commands defined in a module."""

    def add(
        self, name: str, *options: Option, epilog: str | None = None
    ) -> Callable[[Job], Job]:
        """Return a decorator that registers a job as a command."""

        def register(job: Job) -> Job:
            self.append(Command(name, job, options, epilog))
            return job

        return register


def required(flag: str, description: str, **more) -> Option:
    """Define a required argument."""
    return flag, {"required": True, "help": description, **more}


def optional(flag: str, description: str, **more) -> Option:
    """Define an optional argument."""
    return flag, {"help": description, **more}


CLASSIFIER_OPTIONS = (
    required(
        "--tables", "folder with brands.parquet, lexicon.parquet and ascii_map.parquet"
    ),
    optional(
        "--social-rules",
        "also score capitals, punctuation, 'but', idioms and emoji",
        action="store_true",
    ),
)
STORE_OPTION = required("--store", "folder of the post store")
POSTS_OPTION = required("--posts", "the post store, or a plain Parquet table of posts")
QUARANTINE_OPTION = required("--quarantine", "folder of the table of unusable messages")
REQUESTS_OPTION = required("--requests", "Parquet table of report forms")
CHANNEL_OPTION = required(
    "--channel", "message channel: a folder, or kafka://host:port/topic"
)
OUT_OPTION = required("--out", "folder to write to")
TOPIC_OPTIONS = tuple(
    optional(
        f"--{setting.name.replace('_', '-')}",
        f"default {setting.default}",
        type=int,
        default=setting.default,
    )
    for setting in fields(TopicSettings)
)


def database_options(make_option: Callable[[str, str], Option]) -> tuple[Option, ...]:
    """Return the JDBC options, defining ``--url`` with ``make_option`` (``required`` or ``optional``)."""
    return (
        make_option(
            "--url",
            f"JDBC address of the database; the password is taken from ${PASSWORD_ENV_VAR}",
        ),
        optional(
            "--table",
            "name of the relational table (default %(default)s)",
            default="posts",
        ),
        optional("--user", "database user"),
        optional(
            "--jdbc-class",
            "entry class of the JDBC library, if Spark doesn't find it by the address",
        ),
        optional(
            "--connections",
            "tasks that may use the database at once",
            type=int,
            default=Database.connections,
        ),
    )


def build_post_table(spark: SparkSession, args: Namespace) -> PostTable:
    """Build a JDBC ``PostTable`` from the ``database_options`` arguments."""
    database = Database(
        args.url,
        args.user,
        os.environ.get(PASSWORD_ENV_VAR),
        args.jdbc_class,
        args.connections,
    )
    return PostTable(spark, database, args.table)


def build_classifier(spark: SparkSession, args: Namespace) -> Classifier:
    """Build a ``Classifier`` from the ``CLASSIFIER_OPTIONS`` arguments."""
    return Classifier(Catalog(spark, args.tables), args.social_rules)


def load_posts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the posts from the ``--posts`` path."""
    return read_table(spark, args.posts, schemas.STORED_POSTS)


def load_requests(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the report requests from the ``--requests`` path."""
    return read_table(spark, args.requests, schemas.REPORT_REQUESTS)


def build_topic_settings(args: Namespace) -> TopicSettings:
    """Build ``TopicSettings`` from the ``TOPIC_OPTIONS`` arguments."""
    return TopicSettings(
        **{
            setting.name: getattr(args, setting.name)
            for setting in fields(TopicSettings)
        }
    )


def print_row(df: DataFrame) -> None:
    """Print a single-row DataFrame as JSON."""
    print(df.selectExpr("to_json(struct(*))").first()[0])
