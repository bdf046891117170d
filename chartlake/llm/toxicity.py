"""Toxicity scoring with a factorization machine over hashed terms.

A factorization machine (Rendle, 2010) learns a weight and a short latent vector for each term, and
adds the pairwise dot products of a text's terms to its score. It can therefore learn that an insult
together with a group name is toxic when neither is alone. The pairwise sum takes linear time.

A text's terms are the hashes of its distinct lowercased words and word prefixes. Features encode
presence rather than frequency, so one abusive sentence is not diluted by a long text around it.

No term is discarded. The most informative and most frequent terms get dedicated model rows, and the
rest share a fixed-size table through feature hashing (Weinberger et al., 2009).
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.llm.training import sample_labelled_texts, log_odds, sigmoid
from chartlake.llm.workers import apply_text_udf
from chartlake.sources.scratch import Scratch

_IS_ALPHANUMERIC = np.strings.isalnum(
    np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")
)

# A word's terms are its prefixes of 3 to 8 characters, plus the whole word.
_TERM_LENGTHS = np.array([3, 4, 5, 6, 7, 8, sys.maxsize])
_CODE_POINT_BITS = 21

_SHARED_ROWS = 2**17

_BATCH_SIZE = 256
_LEARNING_RATE = 0.05
_L2_PENALTY = 1e-3
_MOMENTUM, _VARIANCE_MEMORY = 0.9, 0.99

# Insults often co-occur. Dropping this fraction of terms per step makes each predictive on its own.
_DROPOUT = 0.15

# A term's input stays near this baseline unless it is clearly associated with the label. That
# requires a G statistic that only about 1 in 600 terms would exceed by chance.
_NEUTRAL_INPUT = 0.15
_MIN_TERM_EVIDENCE = 10.0


def hash_terms(text: bytes) -> np.ndarray:
    """Return the sorted, distinct 32-bit hashes of a UTF-8 text's words and word prefixes.

    A term's hash is the sum of the hashes of its (character, position in word) pairs, so every
    prefix hash is a difference of two entries in one cumulative sum over the text.
    """
    code_points = np.frombuffer(
        text.decode(errors="replace").lower().encode("utf-32-le"), "<u4"
    )
    in_word = _IS_ALPHANUMERIC.take(code_points)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    chars = code_points[in_word]
    lengths = boundaries[1::2] - boundaries[::2]
    starts = np.cumsum(lengths) - lengths
    positions = np.arange(len(chars), dtype=np.uint32) - starts.astype(
        np.uint32
    ).repeat(lengths)
    sums = np.zeros(len(chars) + 1, np.uint32)
    np.cumsum(_murmur3_fmix32(chars | positions << _CODE_POINT_BITS), out=sums[1:])
    ends = starts + np.minimum(lengths, _TERM_LENGTHS[:, None])
    hashes = np.sort(sums[ends] - sums[starts], axis=None).astype(np.int64)
    return hashes[np.diff(hashes, prepend=-1) > 0]


@dataclass(frozen=True)
class ToxicityModel:
    """A weight and ``factors`` for each sorted hash in ``terms``, followed by the shared rows."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float

    def probability(self, text: bytes) -> float:
        indices = _rows(self.terms, hash_terms(text))
        factors = self.factors.take(indices, axis=0)
        interactions = (
            np.square(factors.sum(axis=0)).sum() - np.square(factors).sum()
        ) / 2
        return float(sigmoid(self.bias + self.weights[indices].sum() + interactions))


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 16_000,
    max_bytes: int = 128 * 1024**2,
    max_terms: int = 4_096,
    rank: int = 8,
    steps: int = 500,
) -> ToxicityModel:
    """Train on documents (``doc_id, text``) and their labels (``doc_id, label``; 1 is toxic).

    Uses ``sample_labelled_texts`` to sample whole texts, up to ``max_examples`` and ``max_bytes``.
    Spark counts their terms and assigns dedicated rows to at most ``max_terms`` of the most
    informative and most frequent. Fitting collects four bytes per term per example to the driver.

    If the sample has only one class, the model always predicts it. If the sample is empty, the
    model always predicts non-toxic.
    """
    spark = docs.sparkSession
    with Scratch(spark) as scratch:
        sample = sample_labelled_texts(docs, labels, max_examples, max_bytes, scratch)
        terms_col = apply_text_udf(spark, _hash_terms_batch, "array<bigint>").alias(
            "terms"
        )
        examples = scratch.keep(sample.select(terms_col, "label"))
        n_total, n_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        if n_toxic in (0, n_total):
            weights = np.zeros(_SHARED_ROWS)
            factors = np.zeros((_SHARED_ROWS, rank), np.float32)
            return ToxicityModel(np.zeros(0), weights, factors, log_odds(n_toxic > 0))
        terms, inputs = _select_features(examples, n_total, n_toxic, max_terms, scratch)

        def pack_indices(term_lists: pa.Array) -> pa.Array:
            packed = [
                _rows(terms, hashes.values.to_numpy()).tobytes()
                for hashes in term_lists
            ]
            return pa.array(packed, pa.binary())

        indices_col = F.arrow_udf(pack_indices, "binary")("terms")
        collected = sorted(examples.select(indices_col, "label").collect())
    features = [np.frombuffer(index_bytes, np.int32) for index_bytes, _ in collected]
    targets = np.array([label for _, label in collected], np.float32)
    inputs = np.append(inputs, np.full(_SHARED_ROWS, _NEUTRAL_INPUT, np.float32))
    return ToxicityModel(terms, *_fit_adam(features, targets, inputs, rank, steps))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is toxic.

    Returns one row per input row, including duplicates, without a shuffle. Null and empty texts
    have no terms, so their score depends only on the model's bias.
    """

    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array([model.probability(text) for text in texts], pa.float64())

    return docs.withColumn(
        "score", apply_text_udf(docs.sparkSession, score_batch, "double")
    )


def _murmur3_fmix32(values: np.ndarray) -> np.ndarray:
    """Apply the MurmurHash3 finalizer to unsigned 32-bit integers."""
    for shift, multiplier in ((16, 0x85EBCA6B), (13, 0xC2B2AE35)):
        values = (values ^ values >> shift) * np.uint32(multiplier)
    return values ^ values >> 16


def _hash_terms_batch(texts: list[bytes]) -> pa.Array:
    return pa.array([hash_terms(text) for text in texts], pa.list_(pa.int64()))


def _rows(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Map each hash to a model row: its index in sorted ``terms``, or a shared row if absent."""
    rows = len(terms) + hashes % _SHARED_ROWS
    if len(terms):
        positions = np.searchsorted(terms, hashes)
        rows = np.where(terms.take(positions, mode="clip") == hashes, positions, rows)
    return rows.astype(np.int32)


def _select_features(
    examples: DataFrame, n_total: int, n_toxic: int, max_terms: int, scratch: Scratch
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted terms that get dedicated rows, and each term's input value when present.

    Scaling inputs by the log ratio of their rates in the two classes (Wang and Manning, 2012) lets
    the model learn rare, informative words from few examples.
    """
    toxic_freq = F.sum("label")
    clean_freq = F.sum(1 - F.col("label"))
    prior = n_toxic / n_total

    def g_component(count: Column, expected_rate: float) -> Column:
        return F.when(
            count > 0, count * F.log(count / F.count("*") / expected_rate)
        ).otherwise(0)

    log_ratio = F.log((toxic_freq + prior) / n_toxic) - F.log(
        (clean_freq + 1 - prior) / (n_total - n_toxic)
    )
    term_stats = scratch.keep(
        examples.select(F.explode("terms").alias("term"), "label")
        .groupBy("term")
        .agg(
            F.count("*").alias("texts"),
            (
                2
                * (g_component(toxic_freq, prior) + g_component(clean_freq, 1 - prior))
            ).alias("evidence"),
            F.abs(log_ratio).alias("ratio"),
        )
        .filter("texts > 1")
    )
    informative = term_stats.orderBy(F.desc("evidence"), "term").limit(max_terms // 2)
    frequent = term_stats.orderBy(F.desc("texts"), "term").limit(max_terms // 2)
    shrinkage = 1 - 1 / (1 + F.pow(F.col("evidence") / _MIN_TERM_EVIDENCE, 4))
    inputs = informative.union(frequent).select(
        "term", _NEUTRAL_INPUT + F.col("ratio") * shrinkage
    )
    selected = dict(sorted(inputs.collect()))
    return np.fromiter(selected, np.int64), np.fromiter(selected.values(), np.float32)


@dataclass(frozen=True)
class _SparseBatch:
    """A sparse input matrix, stored as concatenated model ``rows`` and per-example ``counts``."""

    rows: np.ndarray
    counts: np.ndarray
    inputs: np.ndarray

    def per_example(self, row_values: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.counts), np.float32)
        nonempty = self.counts > 0
        starts = np.cumsum(self.counts) - self.counts
        sums[nonempty] = np.add.reduceat(
            (row_values * self.inputs).take(self.rows), starts[nonempty]
        )
        return sums

    def per_row(self, example_values: np.ndarray) -> np.ndarray:
        repeated = example_values.astype(float).repeat(self.counts)
        return (
            np.bincount(self.rows, repeated, len(self.inputs)).astype(np.float32)
            * self.inputs
        )


def _fit_adam(
    features: list[np.ndarray],
    targets: np.ndarray,
    inputs: np.ndarray,
    rank: int,
    steps: int,
) -> tuple[np.ndarray, np.ndarray, float]:
    """Fit weights, factors and bias with Adam, minimizing L2-regularized logistic loss."""
    rng = np.random.default_rng(0)
    weights = np.zeros(len(inputs), np.float32)
    factors = rng.normal(0, 0.01, (rank, len(inputs))).astype(np.float32)
    bias = np.array([log_odds(targets.mean())], np.float32)
    states = [(p, np.zeros_like(p), np.zeros_like(p)) for p in (weights, factors, bias)]
    for step in range(1, steps + 1):
        batch = rng.integers(len(targets), size=_BATCH_SIZE)
        rows = np.concatenate([features[example] for example in batch], dtype=np.intp)
        retained = np.flatnonzero(rng.random(len(rows), np.float32) >= _DROPOUT)
        ends = np.searchsorted(
            retained, np.cumsum([len(features[example]) for example in batch])
        )
        x = _SparseBatch(rows[retained], np.diff(ends, prepend=0), inputs)
        sums = np.array([x.per_example(factor) for factor in factors])
        self_interactions = inputs * np.square(factors).sum(axis=0)
        margins = (
            bias
            + x.per_example(weights - self_interactions / 2)
            + np.square(sums).sum(axis=0) / 2
        )
        errors = (sigmoid(margins) - targets[batch]) / _BATCH_SIZE
        weight_grad = x.per_row(errors)
        factor_grad = (
            np.array([x.per_row(errors * s) for s in sums])
            - weight_grad * inputs * factors
        )
        gradients = (
            weight_grad + _L2_PENALTY * weights,
            factor_grad + _L2_PENALTY * factors,
            errors.sum(),
        )
        step_size = _LEARNING_RATE * (1 - (step - 1) / steps)
        step_size *= (1 - _VARIANCE_MEMORY**step) ** 0.5 / (1 - _MOMENTUM**step)
        for (param, mean, variance), gradient in zip(states, gradients):
            mean += (1 - _MOMENTUM) * (gradient - mean)
            variance += (1 - _VARIANCE_MEMORY) * (np.square(gradient) - variance)
            param -= step_size * mean / (np.sqrt(variance) + 1e-8)
    return (weights * inputs).astype(float), (factors * inputs).T.copy(), bias.item()
