"""Commands that generate reports, build profiles and run the predefined queries."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from brandmood.cli.options import (
    OUT_OPTION,
    POSTS_OPTION,
    REQUESTS_OPTION,
    Commands,
    database_options,
    optional,
    build_post_table,
    load_posts,
    print_row,
    load_requests,
    required,
)
from brandmood.functions.labels import LABELS
from brandmood.operators.profiles import profiles_to_json
from brandmood.operators.range_reports import ReportSummaries
from brandmood.plans import reporting
from brandmood.queries.index import discover_queries
from brandmood.sources.catalog import Catalog
from brandmood.sources.editions import current_version_path, publish_table
from brandmood.sources.starter_tables import build_brand_table
from brandmood.streaming.clustering import LiveClusters
from brandmood.streaming.dashboard import LiveDashboard

BRAND_OPTION = required("--brand", "the brand, exactly as stored")
CLUSTERS_OPTION = required(
    "--clusters",
    "folder with the three cluster tables and their topic words, published or live",
)
FORM_SOURCE_OPTIONS = (
    optional("--posts", "the post store, or a plain Parquet table of posts"),
    optional(
        "--dashboard",
        "instead, the folder of the summaries that follow-dashboard keeps",
    ),
)

commands = Commands()


@commands.add(
    "report",
    *FORM_SOURCE_OPTIONS,
    BRAND_OPTION,
    required("--from-date", "first day, as MM/DD/YYYY"),
    required("--to-date", "last day, as MM/DD/YYYY"),
)
def report(spark: SparkSession, args: Namespace) -> None:
    """Print a brand's post counts by label for a date range, with its latest posts, as JSON."""
    try:
        report_df = reporting.answer_form(
            _load_form_source(spark, args), args.brand, args.from_date, args.to_date
        )
    except ValueError as error:
        raise SystemExit(str(error)) from error
    print_row(report_df)


@commands.add("answer-forms", *FORM_SOURCE_OPTIONS, REQUESTS_OPTION, OUT_OPTION)
def answer_forms(spark: SparkSession, args: Namespace) -> None:
    """Generate reports for a table of requests, writing invalid requests separately."""
    reporting.answer_forms(
        load_requests(spark, args), _load_form_source(spark, args), args.out
    )


@commands.add(
    "database-report",
    BRAND_OPTION,
    optional("--result", "only this label", choices=LABELS),
    *database_options(required),
)
def database_report(spark: SparkSession, args: Namespace) -> None:
    """Print a brand's metrics from a database table, one JSON line per label."""
    metrics = reporting.database_report(
        build_post_table(spark, args),
        build_brand_table(spark, [args.brand]),
        args.result,
    )
    print(
        *(
            line
            for (line,) in metrics.orderBy("result")
            .selectExpr("to_json(struct(*))")
            .collect()
        ),
        sep="\n",
    )


@commands.add("profile", POSTS_OPTION, CLUSTERS_OPTION, BRAND_OPTION)
def profile(spark: SparkSession, args: Namespace) -> None:
    """Print one brand's profile as JSON."""
    profile_row = profiles_to_json(_load_profiles(spark, args, args.brand)).first()
    if profile_row is None:
        raise SystemExit(f"There are no posts about {args.brand}")
    print(profile_row.document)


@commands.add("export-profiles", POSTS_OPTION, CLUSTERS_OPTION, OUT_OPTION)
def export_profiles(spark: SparkSession, args: Namespace) -> None:
    """Export all brand profiles as JSON Lines."""
    reporting.export_profiles(_load_profiles(spark, args), args.out)


@commands.add(
    "query",
    optional(
        "name", "one of the queries below", choices=discover_queries(), metavar="NAME"
    ),
    required("--tables", "folder with all the input tables"),
    optional("--out", "folder to write the result to, instead of previewing it"),
    epilog="\n".join(
        f"{name}\n    {query_fn.__doc__}"
        for name, query_fn in discover_queries().items()
    ),
)
def query(spark: SparkSession, args: Namespace) -> None:
    """Run a predefined query."""
    result = discover_queries()[args.name](spark, args.tables)
    if args.out:
        publish_table(result, args.out)
    else:
        result.show()


def _load_form_source(
    spark: SparkSession, args: Namespace
) -> DataFrame | ReportSummaries:
    if bool(args.posts) == bool(args.dashboard):
        raise SystemExit("Give either --posts or --dashboard")
    return (
        load_posts(spark, args)
        if args.posts
        else LiveDashboard(spark, args.dashboard).summaries()
    )


def _load_profiles(
    spark: SparkSession, args: Namespace, brand: str | None = None
) -> DataFrame:
    live_clusters = LiveClusters(spark, args.clusters)
    clusters = (
        Catalog(spark, current_version_path(spark, args.clusters))
        if live_clusters.is_new()
        else live_clusters
    )
    return reporting.read_profiles(load_posts(spark, args), clusters, brand)
