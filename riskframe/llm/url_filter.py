"""Allow or block URLs using explicit rules, falling back to logistic regression on hashed character n-grams.

The model is fitted with MLlib on a small labelled table. Parsing, rule matching, hashing and scoring run as one
projection of SQL functions with no shuffle, so host skew has no cost and streaming DataFrames work the same way.
"""

from __future__ import annotations

import csv
import math
from collections.abc import Sequence
from dataclasses import dataclass
from importlib.resources import files
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    coalesce,
    col,
    concat,
    count_if,
    exp,
    lit,
    pmod,
    regexp_extract,
    regexp_extract_all,
    struct,
    transform,
    when,
)

from riskframe.llm.frames import (
    ascii_lower,
    double_array_literal,
    create_indexed_df,
    null_to_empty,
    select_aliased,
    sample_per_class,
)
from riskframe.sources.storage import checkpoint

ALLOW, BLOCK = "allow", "block"
HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"


class Rule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, matching paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


@dataclass(frozen=True)
class UrlModel:
    """Linear model of the log odds of blocking: ``intercept`` plus the hash bucket weight of each distinct n-gram."""

    weights: Sequence[float]
    intercept: float
    gram_sizes: Sequence[int]

    def block_probability(self, host: Column, path: Column) -> Column:
        """Return the probability that a URL with this host and path should be blocked."""
        weights = double_array_literal(self.weights)
        margin = aggregate(
            hashed_ngrams(host, path, self.gram_sizes),
            lit(float(self.intercept)),
            lambda acc, ngram: acc
            + weights[pmod(F.hash(ngram), lit(len(self.weights)))],
        )
        return 1 / (1 + exp(-margin))


def host_and_path(url: Column | str) -> tuple[Column, Column]:
    """Extract the ASCII-lowercased host and the path from a URL.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``. The path follows, up to ``?`` or ``#``.
    """
    host, path = (
        regexp_extract(null_to_empty(url), HOST_AND_PATH, group) for group in (1, 2)
    )
    return ascii_lower(host), path


def hashed_ngrams(host: Column, path: Column, sizes: Sequence[int]) -> Column:
    """Return distinct character n-gram hashes, with boundary markers and separate namespaces for host and path."""

    def hash_part(name: str, part: Column, size: int) -> Column:
        ngrams = regexp_extract_all(
            concat(lit("^"), part, lit("$")), lit(f"(?s)(?=(.{{{size}}}))"), 1
        )
        return transform(ngrams, lambda ngram: F.hash(lit(name), ngram))

    parts = {"host": host, "path": path}
    return array_distinct(
        concat(
            *[
                hash_part(name, part, size)
                for name, part in parts.items()
                for size in sizes
            ]
        )
    )


def seed_url_labels(spark: SparkSession) -> DataFrame:
    """Load a small seed dataset (url, blocked) to use until you have labelled URLs from your own crawl.

    The URLs are synthetic and hand-labelled. Gambling, adult, drug, advertising and spam sites are blocked, as are
    such pages on benign hosts, login pages and shopping carts.
    """
    rows = list(
        csv.DictReader(
            files(__package__)
            .joinpath("url_labels.csv")
            .read_text("utf-8")
            .splitlines()
        )
    )
    df = create_indexed_df(
        spark, rows, "struct<url: string, blocked: string>", "position", "row"
    )
    return df.selectExpr("row.url", "int(row.blocked) AS blocked")


def fit_url_model(
    labelled_urls: DataFrame,
    gram_sizes: Sequence[int] = (3, 4, 5),
    buckets: int = 1 << 16,
    penalty: float = 0.01,
    max_per_class: int = 10_000,
    seed: int = 0,
    url_column: str = "url",
    label_column: str = "blocked",
) -> UrlModel:
    """Fit an L2-regularised model with balanced class weights on at most ``max_per_class`` URLs per label.

    Labels are 1 or true for block and 0 or false for allow; rows with any other label or a null URL are dropped.
    Rows are deduplicated. If a class is missing, the result is an intercept-only model based on the remaining rows.
    With no rows at all, the model allows everything.
    """
    df = select_aliased(labelled_urls, url=url_column, label=label_column).where(
        "url IS NOT NULL"
    )
    df = df.withColumn("label", col("label").try_cast("double"))
    sample = checkpoint(sample_per_class(df.distinct(), "url", max_per_class, seed)[0])
    n_allowed, n_blocked = sample.agg(
        *[count_if(col("label") == label) for label in (0, 1)]
    ).first()
    if not (n_allowed and n_blocked):
        return UrlModel([0.0], math.log((n_blocked + 1) / (n_allowed + 1)), gram_sizes)

    examples = sample.select(
        "label",
        when(col("label") == 1, n_allowed / n_blocked).otherwise(1.0).alias("weight"),
        hashed_ngrams(*host_and_path("url"), gram_sizes).alias("grams"),
    )
    # HashingTF maps an integer term to bucket pmod(hash(term), buckets), which matches the scoring expression.
    examples = HashingTF(
        inputCol="grams", outputCol="features", numFeatures=buckets
    ).transform(examples)
    model = LogisticRegression(
        regParam=penalty, weightCol="weight", standardization=False, maxIter=40
    ).fit(examples)
    return UrlModel(
        model.coefficients.toArray().round(6).tolist(), model.intercept, gram_sizes
    )


def filter_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[Rule] = (),
    threshold: float = 0.5,
    id_column: str = "page_id",
    url_column: str = "url",
) -> DataFrame:
    """Classify each URL by its longest matching rule. If none matches, block it when it scores above ``threshold``.

    Returns one row per input row: the id, ``host``, ``path``, ``rule`` (the matched rule's host and path, or null),
    ``verdict`` and the model's ``block_probability``. Block rules take precedence over allow rules of equal length.

    A URL that is null or has no ``://`` gets an empty host and path and is classified by the model. Long URLs are
    not truncated. Rows are classified independently, so duplicate rows and null ids have no effect. Other columns
    are ignored, and empty input returns an empty result.
    """
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    host, path = host_and_path("url")
    df = select_aliased(pages, id=id_column, url=url_column).select(
        "id", host.alias("host"), path.alias("path")
    )
    parts = col("host"), col("path")
    df = df.withColumns(
        {
            "fit": _longest_matching_rule(rules, *parts),
            "block_probability": model.block_probability(*parts),
        }
    )
    model_verdict = when(col("block_probability") > threshold, BLOCK).otherwise(ALLOW)
    verdict = coalesce("fit.verdict", model_verdict).alias("verdict")
    return df.select(
        col("id").alias(id_column),
        "host",
        "path",
        "fit.rule",
        verdict,
        "block_probability",
    )


def _longest_matching_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    matches = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    ):
        in_domain = concat(lit("."), host).endswith(ascii_lower(lit(f".{rule.host}")))
        rule_struct = struct(
            lit(rule.host + rule.path).alias("rule"), lit(rule.verdict).alias("verdict")
        )
        matches.append(when(in_domain & path.startswith(rule.path), rule_struct))
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))
