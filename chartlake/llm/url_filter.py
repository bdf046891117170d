"""Allow or block URLs by rule, falling back to a trained model when no rule matches.

The model is a logistic regression on hashed character n-grams of the host and path. Classification
is a single projection of built-in functions that reads only the URL and needs no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, Normalizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.arrays import bind_once
from chartlake.llm.expressions import logistic, lower_ascii
from chartlake.llm.training import log_odds
from chartlake.sources.scratch import Scratch

ALLOW, BLOCK = "allow", "block"
_HOST_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_NGRAM_SIZES = (3, 4, 5)


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host and its subdomains, on paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModel:
    """A linear model with one weight per hash bucket, so its size is independent of the data."""

    weights: Sequence[float]
    intercept: float

    def block_probability(self, host: Column, path: Column) -> Column:
        # Pass the weights as one string literal, which the optimizer constant-folds into an array.
        weights_csv = F.lit(",".join(f"{weight:.6g}" for weight in self.weights))
        weights = F.split(weights_csv, ",").cast("array<double>")

        def compute_margin(buckets: Column) -> Column:
            total = F.aggregate(
                buckets, F.lit(0.0), lambda acc, bucket: acc + weights[bucket]
            )
            return self.intercept + total / F.sqrt(F.size(buckets))

        # For a bigint, ``hash`` matches the function HashingTF uses to assign buckets in training.
        buckets = F.transform(
            _hash_ngrams(host, path), lambda g: F.pmod(F.hash(g), len(self.weights))
        )
        return logistic(bind_once(F.array_distinct(buckets), compute_margin))


def train_url_model(
    labelled_urls: DataFrame,
    num_buckets: int = 2**15,
    reg_param: float = 1e-4,
    max_iter: int = 25,
) -> UrlModel:
    """Train a URL classifier on ``url, verdict`` rows.

    Verdicts other than allow or block are ignored. If only one verdict occurs, the model always
    predicts it. With no examples, it allows everything.
    """
    spark = labelled_urls.sparkSession
    with Scratch(spark) as scratch:
        parsed_urls = _with_host_and_path(
            labelled_urls.filter(F.col("verdict").isin(ALLOW, BLOCK))
        )
        examples = scratch.keep(
            parsed_urls.select(
                _hash_ngrams(F.col("host"), F.col("path")).alias("grams"),
                (F.col("verdict") == BLOCK).cast("double").alias("label"),
            )
        )
        block_rate = examples.agg(F.avg("label")).first()[0] or 0
        if block_rate in (0, 1):
            return UrlModel([0.0], log_odds(block_rate))
        hasher = HashingTF(
            inputCol="grams", outputCol="present", numFeatures=num_buckets, binary=True
        )
        normalizer = Normalizer(inputCol="present", outputCol="features")
        estimator = LogisticRegression(
            regParam=reg_param, maxIter=max_iter, standardization=False
        )
        model = estimator.fit(normalizer.transform(hasher.transform(examples)))
        return UrlModel(model.coefficients.toArray().tolist(), model.intercept)


def label_by_rules(
    pages: DataFrame, rules: Sequence[UrlRule], max_examples: int = 10_000
) -> DataFrame:
    """Label distinct URLs with their matching rule's ``verdict``, to train without manual labels.

    At most ``max_examples`` are sampled, by a hash of the URL.
    """
    matched = _with_matching_rule(
        _with_host_and_path(pages.select("url")), rules
    ).dropna(subset="rule")
    distinct_urls = matched.select("url", "verdict").distinct()
    return distinct_urls.orderBy(F.xxhash64("url"), "url").limit(max_examples)


def classify_urls(
    pages: DataFrame,
    model: UrlModel,
    rules: Sequence[UrlRule] = (),
    threshold: float = 0.5,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and ``block_score`` based on ``url``.

    The host follows the first ``://`` and has its ASCII letters lowercased; the path ends before
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``, which the model scores as
    usual. The longest matching rule takes precedence, with ties going to the first listed. If no
    rule matches, ``rule`` is null and the URL is blocked when its score is at least ``threshold``.

    Returns one row per input row, including duplicates. Columns with these names are replaced.
    """
    with_rules = _with_matching_rule(_with_host_and_path(pages), rules)
    scored = with_rules.withColumn(
        "block_score", model.block_probability(F.col("host"), F.col("path"))
    )
    model_verdict = F.when(F.col("block_score") >= threshold, BLOCK).otherwise(ALLOW)
    return scored.withColumn("verdict", F.coalesce("verdict", model_verdict))


def _with_host_and_path(pages: DataFrame) -> DataFrame:
    url = F.coalesce("url", F.lit(""))
    host, path = (F.regexp_extract(url, _HOST_PATH_PATTERN, group) for group in (1, 2))
    parts = F.struct(bind_once(host, lower_ascii).alias("host"), path.alias("path"))
    # The generator ensures the parts are computed once, after the weights are constant-folded.
    return pages.drop("host", "path").select("*", F.inline(F.array(parts)))


def _with_matching_rule(parsed_urls: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    dotted_host = F.concat(F.lit("."), "host")
    path = F.col("path")
    conditions = [
        (rule, dotted_host.endswith(f".{rule.host}") & path.startswith(rule.path))
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    ]
    null = F.lit(None).cast("string")
    return parsed_urls.withColumns(
        {
            "rule": F.coalesce(
                *(F.when(cond, rule.name) for rule, cond in conditions), null
            ),
            "verdict": F.coalesce(
                *(F.when(cond, rule.verdict) for rule, cond in conditions), null
            ),
        }
    )


def _hash_ngrams(host: Column, path: Column) -> Column:
    """Hash character n-grams. The same n-gram hashes differently in the host and the path."""

    def hash_part(part: str, text: Column) -> Column:
        def hash_windows(chars: Column, length: int) -> Column:
            def hash_ngram(start: Column) -> Column:
                return F.xxhash64(
                    F.lit(part), *(F.get(chars, start + i) for i in range(length))
                )

            last_start = F.greatest(F.size(chars) - length, F.lit(0))
            return F.transform(F.sequence(F.lit(0), last_start), hash_ngram)

        # Index characters individually, since ``substring`` and ``slice`` scan the whole value.
        chars = F.split(F.concat(F.lit("^"), F.lower(text), F.lit("$")), "")
        return bind_once(
            chars, lambda arr: F.concat(*(hash_windows(arr, n) for n in _NGRAM_SIZES))
        )

    return F.concat(hash_part("host", host), hash_part("path", path))
