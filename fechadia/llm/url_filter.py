"""URL filtering with explicit allow/block rules, falling back to a model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Its fixed-size
weights are embedded in the query plan, so classification is a single projection with no shuffle.
"""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fechadia.llm.text import ascii_lower, null_to_empty

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"
_NGRAM_LENGTHS = (3, 4, 5)
_CERTAIN_LOG_ODDS = 10.0


class UrlRule(NamedTuple):
    """An allow/block rule for a host and its subdomains, matching paths prefixed by ``path``."""

    verdict: str
    host: str
    path: str


class UrlModel(NamedTuple):
    """Linear model for the log-odds of blocking, with one weight per n-gram hash bucket."""

    intercept: float
    weights: list[float]


def fit_url_model(
    labelled: DataFrame, n_buckets: int = 1 << 16, reg_param: float = 0.003
) -> UrlModel:
    """Fit a model on ``url`` and the boolean ``blocked``, dropping rows where either is null.

    If all examples are blocked the model blocks every URL; if none are, it allows every URL.
    """
    examples = labelled.select(
        "url", F.col("blocked").cast("double").alias("label")
    ).dropna()
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return UrlModel(_CERTAIN_LOG_ODDS if max_label else -_CERTAIN_LOG_ODDS, [0.0])
    ngrams = examples.select("label", *_host_and_path()).select(
        "label", _ngram_hashes().alias("grams")
    )
    hashing_tf = HashingTF(
        numFeatures=n_buckets, binary=True, inputCol="grams", outputCol="features"
    )
    estimator = LogisticRegression(
        regParam=reg_param, standardization=False, maxIter=50, tol=1e-4
    )
    model = estimator.fit(hashing_tf.transform(ngrams))
    return UrlModel(
        model.intercept, [round(w, 5) for w in model.coefficients.toArray().tolist()]
    )


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``score`` for each page.

    The longest matching rule applies, with ties going to the first. If none matches, ``rule`` is
    null and the URL is blocked when ``score``, the model's probability, is at least ``threshold``.
    A null URL or one without ``://`` has an empty host and path and is scored by the intercept
    alone. URLs are never truncated, duplicate rows are preserved, extra columns are ignored, and
    empty input produces no rows.
    """
    parsed = pages.select("page_id", *_host_and_path())
    scored = parsed.withColumns(
        {"fit": _longest_matching_rule(rules), "score": _block_probability(model)}
    )
    prediction = F.when(F.col("score") >= threshold, BLOCK).otherwise(ALLOW)
    verdict = F.coalesce("fit.verdict", prediction).alias("verdict")
    return scored.select("page_id", "host", "path", "fit.rule", verdict, "score")


def _host_and_path() -> list[Column]:
    host, path = (
        F.regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    return [ascii_lower(host).alias("host"), path.alias("path")]


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    dotted_host = F.concat(F.lit("."), "host")
    matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return F.coalesce(
        *matches, F.lit(None).cast("struct<rule: string, verdict: string>")
    )


def _ngram_hashes() -> Column:
    """Hash the host and path n-grams in separate namespaces, normalizing all digits to 0."""

    def hash_ngrams(col_name: str, length: int) -> Column:
        normalized = F.regexp_replace(F.lower(col_name), "[0-9]", "0")
        ngrams = F.regexp_extract_all(normalized, F.lit(f"(?s)(?=(.{{{length}}}))"), 1)
        return F.transform(ngrams, lambda ngram: F.xxhash64(F.lit(col_name), ngram))

    return F.concat(
        *[hash_ngrams(c, n) for c in ("host", "path") for n in _NGRAM_LENGTHS]
    )


def _block_probability(model: UrlModel) -> Column:
    # One JSON string is far cheaper to send than a literal per weight, and gets constant-folded.
    weights = F.from_json(
        F.lit(json.dumps(model.weights, separators=(",", ":"))), "array<double>"
    )
    # For 64-bit values, this matches the bucket that HashingTF assigns during training.
    buckets = F.transform(
        _ngram_hashes(), lambda ngram: F.pmod(F.hash(ngram), len(model.weights))
    )
    log_odds = F.aggregate(
        F.array_distinct(buckets),
        F.lit(model.intercept),
        lambda acc, bucket: acc + weights[bucket],
    )
    return 1 / (1 + F.exp(-log_odds))
