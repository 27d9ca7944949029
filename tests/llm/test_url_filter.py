import random
import re

from brandmood.llm import queries
from brandmood.llm.queries import URL_RULES
from brandmood.llm.url_filter import (
    UrlModel,
    UrlModelSettings,
    UrlRule,
    apply_rules,
    classify_urls,
)
from tests.llm.corpus import collect_multiset, documents, generate_text

PAGES_SCHEMA = "page_id bigint, url string"
LABELLED_URLS_SCHEMA = "url string, verdict string"


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    cases = {
        "https://WWW.Example.COM/en/A?x=/fr/#y": (
            "www.example.com",
            "/en/A",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.example.com/en/": (
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com?to=http://net/es/": ("example.com", "", None, None),
        "://net/es/\nmore": ("net", "/es/\nmore", "net/es/", "block"),
        "http://É.net:80/fr/": ("É.net:80", "/fr/", None, None),
        "example.com/en/": ("", "", None, None),
        "": ("", "", None, None),
        None: ("", "", None, None),
    }
    verdicts_df = apply_rules(
        documents(spark, [(None, url) for url in cases] * 2, PAGES_SCHEMA), URL_RULES
    )
    assert collect_multiset(verdicts_df, "url", "host", "path", "rule", "verdict") == {
        (url, *expected): 2 for url, expected in cases.items()
    }


def test_block_rule_takes_precedence_on_tie(spark):
    rules = [UrlRule("allow", "a.example"), UrlRule("block", "a.example")]
    assert (
        apply_rules(documents(spark, [(1, "http://a.example/")], PAGES_SCHEMA), rules)
        .first()
        .verdict
        == "block"
    )


def test_model_classifies_held_out_urls(spark):
    # The sites and labels are synthetic.
    rng, examples = random.Random(0), []
    for seed in range(600):
        verdict, (name, page) = (
            rng.choice(["allow", "block"]),
            generate_text(seed, 2).split(),
        )
        keyword = rng.choice(
            ["casino", "pills"] if verdict == "block" else ["library", "recipes"]
        )
        url = rng.choice(
            [
                f"http://{name}{keyword}.example/{page}",
                f"http://{name}.example/{keyword}/{page}",
            ]
        )
        examples.append((url, verdict))
    invalid_examples = [(None, None), ("http://library.example/", "maybe")]
    model = UrlModel.train(
        spark.createDataFrame(examples[:400] + invalid_examples, LABELLED_URLS_SCHEMA),
        UrlModelSettings(steps=10),
    )
    held_out_df = spark.createDataFrame(examples[400:], "url string, truth string")
    assert (
        classify_urls(held_out_df, [], model).filter("verdict = truth").count() >= 196
    )


def test_model_without_training_data_allows_edge_case_urls(spark):
    model = UrlModel.train(spark.createDataFrame([], LABELLED_URLS_SCHEMA))
    pages_df = documents(
        spark,
        [(1, None), (1, ""), (None, "http://a.example/" + "é" * 200_000)],
        PAGES_SCHEMA,
    )
    assert collect_multiset(
        classify_urls(pages_df, [], model), "verdict", "block_score"
    ) == {("allow", 0.5): 3}
    assert (
        classify_urls(documents(spark, [], PAGES_SCHEMA), URL_RULES, model).collect()
        == []
    )


def test_query_learns_rules_and_scores_without_python_udf_or_shuffle(
    spark, sample_dir, capsys
):
    verdicts_df = queries.url_verdicts(spark, str(sample_dir))
    rows = verdicts_df.collect()
    assert {row.verdict for row in rows} == {"allow", "block"}
    agrees_with_rule = [
        (row.block_score > 0.5) == (row.verdict == "block") for row in rows if row.rule
    ]
    assert sum(agrees_with_rule) >= 0.9 * len(agrees_with_rule)
    verdicts_df.explain()
    assert not re.search("Python|Arrow|Exchange", capsys.readouterr().out)
