"""Allow or block URLs by rule, falling back to logistic regression on character n-grams when no rule matches.

Parsing, features, gradients and scores all use built-in Spark expressions. Classification requires no shuffle.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    exp,
    explode,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    split,
    sqrt,
    transform,
    translate,
    when,
    xxhash64,
)

from brandmood.scaling.frames import cached, compute_once

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
MOMENTUM = 0.8


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on a lowercase ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in (ALLOW, BLOCK):
            raise ValueError(f"A verdict is {ALLOW} or {BLOCK}, not {self.verdict}")

    @property
    def name(self) -> str:
        """The host followed by the path prefix."""
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        """Return a boolean column indicating whether the rule matches a URL."""
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(
            self.path
        )


@dataclass(frozen=True)
class UrlModelSettings:
    """Feature settings and training hyperparameters for the logistic regression.

    Attributes:
        gram_sizes: character n-gram lengths.
        buckets: number of feature hashing buckets, with one weight each.
        max_examples: maximum number of distinct labelled URLs to train on, sampled by hash.
        steps: number of full-batch gradient descent iterations.
        learning_rate: initial step size for each weight.
        penalty: L2 regularization strength.
    """

    gram_sizes: tuple[int, ...] = (3, 4, 5)
    buckets: int = 2**14
    max_examples: int = 4000
    steps: int = 25
    learning_rate: float = 0.3
    penalty: float = 1e-4


@dataclass(frozen=True)
class UrlModel:
    """A logistic regression model with one weight per hash bucket."""

    weights: tuple[float, ...]
    settings: UrlModelSettings = UrlModelSettings()

    @classmethod
    def train(
        cls, labelled_urls: DataFrame, settings: UrlModelSettings = UrlModelSettings()
    ) -> UrlModel:
        """Train on ``url`` and ``verdict`` columns using AdaGrad with momentum, running one aggregation per gradient.

        Verdicts other than allow or block are ignored, and examples are deduplicated. With no examples, all weights
        are 0 and every URL is allowed.
        """
        host, path = parse_host_and_path(col("url"))
        examples = (
            labelled_urls.filter(col("verdict").isin(ALLOW, BLOCK))
            .select(
                host.alias("host"),
                path.alias("path"),
                (col("verdict") == BLOCK).cast("double").alias("target"),
            )
            .distinct()
            .orderBy(xxhash64("host", "path", "target"))
            .limit(settings.max_examples)
            .select(
                _hashed_ngram_features(col("host"), col("path"), settings).alias(
                    "features"
                ),
                "target",
            )
        )
        weights, velocity, squared_grad_sums = (
            [0.0] * settings.buckets for _ in range(3)
        )
        with cached(examples):
            num_examples = examples.count()
            for _ in range(settings.steps if num_examples else 0):
                for bucket, grad_sum in (
                    cls(tuple(weights), settings)._gradient(examples).collect()
                ):
                    grad = grad_sum / num_examples + settings.penalty * weights[bucket]
                    squared_grad_sums[bucket] += grad * grad
                    velocity[bucket] = MOMENTUM * velocity[bucket] + grad / (
                        math.sqrt(squared_grad_sums[bucket]) + 1e-3
                    )
                    weights[bucket] -= settings.learning_rate * velocity[bucket]
        return cls(tuple(weights), settings)

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        return self._probability(_hashed_ngram_features(host, path, self.settings))

    def _probability(self, features: Column) -> Column:
        weights = split(
            lit(",".join(f"{weight:.6g}" for weight in self.weights)), ","
        ).cast("array<double>")
        return aggregate(
            features,
            array(lit(0.0), lit(0.0)),
            lambda acc, bucket: array(acc[0] + weights[bucket], acc[1] + 1),
            lambda acc: 1 / (1 + exp(-acc[0] / sqrt(acc[1]))),
        )

    def _gradient(self, examples: DataFrame) -> DataFrame:
        error = (self._probability(col("features")) - col("target")) / sqrt(
            F.size("features")
        )
        bucket_errors = compute_once(examples, error=error).select(
            explode("features").alias("bucket"), "error"
        )
        return bucket_errors.groupBy("bucket").agg(F.sum("error"))


def parse_host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host after the first ``://``, and the path without its query string or fragment.

    Both are empty if the URL is null or has no ``://``.
    """
    url_string = coalesce(url.cast("string"), lit(""))
    host, path = (
        regexp_extract(url_string, HOST_AND_PATH_PATTERN, group) for group in (1, 2)
    )
    return translate(host, string.ascii_uppercase, string.ascii_lowercase), path


def apply_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, plus the matching ``rule`` and ``verdict`` (null if no match).

    The longest matching rule takes precedence. Ties are broken by the longer host, then by block over allow.
    """
    ranked_rules = sorted(
        rules,
        key=lambda rule: (len(rule.name), len(rule.host), rule.verdict == BLOCK),
        reverse=True,
    )

    def get_matching_rule_attribute(attribute: str) -> Column:
        cases = (
            when(rule.fits(col("host"), col("path")), getattr(rule, attribute))
            for rule in ranked_rules
        )
        return coalesce(*cases, lit(None).cast("string"))

    parsed = pages.withColumns(
        dict(zip(("host", "path"), parse_host_and_path(col("url"))))
    )
    return parsed.withColumns(
        {
            "rule": get_matching_rule_attribute("name"),
            "verdict": get_matching_rule_attribute("verdict"),
        }
    )


def classify_urls(
    pages: DataFrame, rules: Sequence[UrlRule], model: UrlModel, threshold: float = 0.5
) -> DataFrame:
    """Run ``apply_rules`` and add the model's ``block_score``, blocking unmatched URLs that score above ``threshold``.

    Each row is classified on its ``url`` alone, regardless of length, and other columns are preserved. Null or
    malformed URLs are scored as an empty host and path.
    """
    scored = apply_rules(pages, rules).withColumn(
        "block_score", model.block_probability(col("host"), col("path"))
    )
    model_verdict = when(col("block_score") > threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", coalesce("verdict", model_verdict))


def _hashed_ngram_features(
    host: Column, path: Column, settings: UrlModelSettings
) -> Column:
    """Return the hash bucket of every n-gram, including duplicates. Bucket 0 is the intercept and is always present."""

    def hash_ngrams(part: str, value: Column, size: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), value, lit("$")), lit(f"(?s)(?=(.{{{size}}}))"), 1
        )
        return transform(
            ngrams,
            lambda ngram: 1 + pmod(F.hash(lit(part), ngram), lit(settings.buckets - 1)),
        )

    parts = {"host": host, "path": path}
    hashed = (
        hash_ngrams(part, value, size)
        for part, value in parts.items()
        for size in settings.gram_sizes
    )
    return concat(array(lit(0)), *hashed)
