"""Build and write the plain-text topic report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    asc_nulls_first,
    col,
    concat,
    flatten,
    format_string,
    lit,
    posexplode,
    struct,
)

from brandmood.scaling.ranking import collect_ordered_list
from brandmood.sources.editions import create_version
from brandmood.topics.corpus import GROUP_KEYS
from brandmood.topics.model import TopicModels

# Line templates, in the order they appear in the report.
TITLE = "----------CLUSTER ANALYSIS------------"
GROUP_HEADER = "*************  %s  %s  ****************"
TOPIC_HEADER_FORMAT = "Topic #%d"
TERM_LINE_FORMAT = "%s\t%s"
SUMMARY_LINE_FORMAT = "%d topics distributed over %d documents and %d unique words"
SEPARATOR_LINE = "-" * 67


def build_report_lines(models: TopicModels, words_per_topic: int) -> DataFrame:
    """Build each group's report section: one row per ``line``, with its 1-based ``line_no`` and its ``kind``."""
    term_lines = collect_ordered_list(
        "term_rank", _format_line("term", TERM_LINE_FORMAT, "term", "weight")
    )
    topic_lines = concat(
        array(_format_line("topic", TOPIC_HEADER_FORMAT, col("topic") + 1)),
        term_lines,
        array(_format_line("blank", "")),
    )
    section_lines = concat(
        array(_format_line("header", GROUP_HEADER, *GROUP_KEYS)),
        "topics",
        array(
            _format_line(
                "summary", SUMMARY_LINE_FORMAT, "num_topics", "num_docs", "vocab_size"
            ),
            _format_line("rule", SEPARATOR_LINE),
        ),
    )
    return (
        models.top_terms(words_per_topic)
        .groupBy(*GROUP_KEYS, "topic")
        .agg(topic_lines.alias("lines"))
        .groupBy(*GROUP_KEYS)
        .agg(flatten(collect_ordered_list("topic", col("lines"))).alias("topics"))
        .join(models.groups, list(GROUP_KEYS))
        .select(*GROUP_KEYS, posexplode(section_lines))
        .selectExpr(*GROUP_KEYS, "pos + 1 AS line_no", "col.kind", "col.line")
    )


def write_report(lines_df: DataFrame, path: str) -> None:
    """Replace the report at ``path``. Read in name order, its UTF-8 files contain the title and then each group."""
    spark = lines_df.sparkSession
    title_df = spark.range(1, numPartitions=1).select(lit(TITLE).alias("line"))
    report_df = lines_df.unionByName(title_df, allowMissingColumns=True)
    with create_version(spark, path) as version_dir:
        report_df.orderBy(asc_nulls_first("brand"), "sentiment", "line_no").select(
            "line"
        ).write.text(version_dir)


def _format_line(kind: str, template: str, *values: Column | str) -> Column:
    return struct(
        lit(kind).alias("kind"), format_string(template, *values).alias("line")
    )
