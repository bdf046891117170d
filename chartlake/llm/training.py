"""Shared classifier utilities: held-out folds, bounded training samples and calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.sources.scratch import Scratch

# Maximum fraction of a sample's byte budget per text, so that no single text dominates.
_MAX_DOC_BYTES_FRACTION = 0.1
_MAX_NEWTON_ITERATIONS = 100
_MIN_STEP_SIZE = 1e-9
_PROBABILITY_EPSILON = 1e-6


def in_fold(fold: int, num_folds: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int,
    max_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Sample whole texts as ``text, label`` rows, up to ``max_examples`` and ``max_bytes``.

    ``labels`` has ``doc_id`` and ``label`` (0 or 1). Other labels, null ids and ids with
    conflicting labels are ignored. Examples are deduplicated by id and by text. They are sampled by
    a hash of their id, so the result does not depend on row order or partitioning.
    """
    sample_order = [F.xxhash64("doc_id"), "doc_id"]
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg(F.col("label").cast("int")).alias("label"))
        .filter(F.col("label").isin(0, 1))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(*sample_order)
        .limit(max_examples)
    )
    texts = scratch.keep(
        docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", F.col("label").cast("int").alias("label"))
        .agg(F.min("text").alias("text"))
    )
    within_budget = (
        texts.groupBy(F.xxhash64("text"), F.octet_length("text").alias("bytes"))
        .agg(F.min("doc_id").alias("doc_id"))
        .filter(F.col("bytes") <= _MAX_DOC_BYTES_FRACTION * max_bytes)
        .withColumn("bytes", F.sum("bytes").over(Window.orderBy(*sample_order)))
        .filter(F.col("bytes") <= max_bytes)
    )
    return texts.join(F.broadcast(within_budget), "doc_id", "left_semi").select(
        "text", "label"
    )


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def log_odds(probability: float) -> float:
    """Return the logit of a probability, clipped so that it is finite at 0 and 1."""
    probability = min(max(probability, _PROBABILITY_EPSILON), 1 - _PROBABILITY_EPSILON)
    return float(np.log(probability / (1 - probability)))


@dataclass(frozen=True)
class Calibration:
    """Maps rows of raw scores to probabilities: ``sigmoid(scores @ slopes + intercept)``."""

    slopes: tuple[float, ...]
    intercept: float

    def __call__(self, scores: np.ndarray) -> np.ndarray:
        return sigmoid(scores @ self.slopes + self.intercept)


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> Calibration:
    """Fit a sigmoid to the scores of held-out examples (Platt, 1999).

    Targets are smoothed away from 0 and 1, which keeps the slopes finite when the scores
    perfectly separate the classes.
    """
    positives = np.sum(labels == 1)
    negatives = np.sum(labels == 0)
    targets = np.where(
        labels == 1, (positives + 1) / (positives + 2), 1 / (negatives + 2)
    )
    inputs = np.column_stack([scores, np.ones(len(scores))])

    def loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return np.sum(np.logaddexp(0, margins) - targets * margins)

    weights = np.zeros(inputs.shape[1])
    for _ in range(_MAX_NEWTON_ITERATIONS):
        predicted = sigmoid(inputs @ weights)
        hessian = (inputs.T * predicted * (1 - predicted)) @ inputs
        step = np.linalg.pinv(hessian) @ inputs.T @ (targets - predicted)
        while np.abs(step).max() > _MIN_STEP_SIZE and loss(weights + step) >= loss(
            weights
        ):
            step /= 2
        if np.abs(step).max() <= _MIN_STEP_SIZE:
            break
        weights += step
    return Calibration(tuple(weights[:-1].tolist()), float(weights[-1]))
