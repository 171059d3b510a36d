"""URL filtering by rules and, where none fits, by a learnt classifier.

All work on pages is done by Spark's own expressions.
"""

from __future__ import annotations

import json
import math
from collections.abc import Mapping
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from behaviorhour.llm.staging import staged

#: Hashed features; the last one is always on.
FEATURES = 4096
#: Characters of an n-gram.
NGRAM = 4
STEPS = 30
RATE = 4.0
#: Share of a weight that is lost in each step.
DECAY = 0.002

_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, A-Z lower-cased; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 1)
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), _PARTS, 2)


def fitting_rule(host: Column, path: Column, rules: Mapping[str, bool]) -> Column:
    """The longest rule, such as ``example.com/shop/``, for the host or a domain above it and the path's start."""
    ordered = sorted(rules, key=lambda rule: (-len(rule), rule))
    fits = []
    for rule in ordered:
        domain, slash, start = rule.partition("/")
        inside = (host == domain) | host.endswith(f".{domain}")
        fits.append(F.when(inside & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits) if fits else F.lit(None).cast("string")


def _ngram_features(text: Column, kind: str) -> Column:
    """Distinct feature numbers of a text's n-grams."""
    marked = F.concat(F.lit("^"), text, F.lit("$"))
    last = F.greatest(F.length(marked) - NGRAM + 1, F.lit(1))
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), last),
        lambda at: F.pmod(F.xxhash64(F.lit(kind), F.substr(marked, at, F.lit(NGRAM))), F.lit(FEATURES - 1)).cast("int"),
    ))


def url_features(host: Column, path: Column) -> Column:
    """Hashed character n-grams of the host and of the path, and the feature that is always on."""
    return F.concat(_ngram_features(host, "host"), _ngram_features(path, "path"), F.array(F.lit(FEATURES - 1)))


def _chance(features: Column, weights: list[float]) -> Column:
    """The logistic function of the features' mean weight, scaled by the square root of their number."""
    known = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    total = F.aggregate(features, F.lit(0.0), lambda total, at: total + F.get(known, at))
    return 1 / (1 + F.exp(-total / F.sqrt(F.size(features))))


def learn_weights(labelled: DataFrame, url: str = "url", blocked: str = "blocked") -> list[float]:
    """Fit a logistic regression to a small table of URLs labelled as blocked or not.

    Each step sums the errors by feature with one aggregation; only the
    ``FEATURES`` weights are held by the driver. Rows without a label are left
    out. Without labelled rows, all weights are zero.
    """
    examples = staged(
        labelled.where(F.col(blocked).isNotNull()).select(
            url_features(url_host(F.col(url)), url_path(F.col(url))).alias("features"),
            F.col(blocked).cast("double").alias("target"),
        ).coalesce(1),
        "labelled-urls",
    )
    rows = examples.count()
    weights = [0.0] * FEATURES
    for _ in range(STEPS if rows else 0):
        errors = examples.select(
            F.explode("features").alias("feature"),
            ((F.col("target") - _chance(F.col("features"), weights)) / F.sqrt(F.size("features"))).alias("error"),
        ).groupBy("feature").agg(F.sum("error").alias("error")).collect()
        weights = [weight * (1 - DECAY) for weight in weights]
        for row in errors:
            weights[row.feature] += RATE * row.error / math.sqrt(rows)
    return weights


def judge_urls(
    pages: DataFrame, rules: Mapping[str, bool], labelled: DataFrame, key: str = "page_id", url: str = "url"
) -> DataFrame:
    """Block or allow the URL of every page.

    ``rules`` maps rules such as ``example.com/shop/`` to whether they block;
    there may be some hundreds of them. The longest fitting rule decides. If
    none fits, a logistic regression learnt from ``labelled`` does, and blocks
    from a probability of one half.

    Returns one row per input row: the key, ``host``, ``path``, ``rule`` (null
    if none fits), ``blocked_chance`` (by the regression) and ``verdict``
    (``block`` or ``allow``). A null URL and one without ``://`` have an empty
    host and path.
    """
    weights = learn_weights(labelled)
    split = pages.select(F.col(key), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    host, path = F.col("host"), F.col("path")
    judged = split.withColumns({
        "rule": fitting_rule(host, path, rules),
        "blocked_chance": _chance(url_features(host, path), weights),
    })
    blocking = [rule for rule, blocks in rules.items() if blocks]
    blocks = F.when(F.col("rule").isNull(), F.col("blocked_chance") > 0.5).otherwise(F.col("rule").isin(blocking))
    return judged.withColumn("verdict", F.when(blocks, "block").otherwise("allow"))
