"""Compression-based text quality classification.

One zstandard dictionary is trained on good text and one on bad. A text compresses better with the
dictionary of its own class, so the difference between its two compressed sizes, per byte of text,
separates the classes. A sigmoid fitted on held-out examples maps that difference to a probability.

Highly repetitive text compresses to almost nothing with either dictionary, so the difference is
negligible. The sigmoid therefore takes the compression ratio with the good dictionary as a second
feature; in effect it weights the two sizes unequally.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from xxhash import xxh64_intdigest

from chartlake.llm.training import (
    Calibration,
    fit_platt_scaling,
    sample_labelled_texts,
    log_odds,
)
from chartlake.llm.workers import apply_text_udf, text_bytes
from chartlake.sources.scratch import Scratch

_COMPRESSION_LEVEL = 3
_FRAME_BYTES = 9

# Compress in chunks of this size; otherwise back-references in a long text outweigh the dictionary.
_PART_BYTES = 512

# Dictionary training parameters: segment size (k) and the substring size (d) used to score segments.
_SEGMENT_BYTES, _SUBSTRING_BYTES = 1_500, 8


@dataclass(frozen=True)
class QualityModel:
    good_dictionary: bytes
    bad_dictionary: bytes
    calibration: Calibration

    def probabilities(self, texts: Sequence[bytes]) -> np.ndarray:
        return self.calibration(
            _compute_compression_features(
                texts, self.good_dictionary, self.bad_dictionary
            )
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 10_000,
    max_bytes: int = 32 * 1024**2,
    dictionary_bytes: int = 256 * 1024,
) -> QualityModel:
    """Train a model on documents (``doc_id, text``) and labels (``doc_id, label``; 1 is good).

    Collects at most ``max_examples`` full texts and ``max_bytes`` via ``sample_labelled_texts``.
    Half of each class trains its dictionary, and the other half calibrates the score.

    If the sample has only one class, the model always predicts it. If the sample is empty, the
    model classifies every text as good.
    """
    with Scratch(docs.sparkSession) as scratch:
        sample = sample_labelled_texts(docs, labels, max_examples, max_bytes, scratch)
        examples = sample.filter("text != ''").select(text_bytes(), "label").collect()
    good, bad = (
        sorted(
            (bytes(text) for text, label in examples if label == target),
            key=xxh64_intdigest,
        )
        for target in (1, 0)
    )
    if not (good and bad):
        return QualityModel(b"", b"", Calibration((0.0, 0.0), log_odds(not bad)))
    training_sets = good[::2], _remove_shared_lines(good[::2], bad[::2])
    dictionaries = [
        _train_dictionary(texts, dictionary_bytes) for texts in training_sets
    ]
    held_out_good = good[1::2] or good
    held_out_bad = bad[1::2] or bad
    is_good = np.repeat([1, 0], [len(held_out_good), len(held_out_bad)])
    features = _compute_compression_features(
        held_out_good + held_out_bad, *dictionaries
    )
    return QualityModel(*dictionaries, fit_platt_scaling(features, is_good))


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace the ``score`` column, the probability that the full ``text`` is good.

    Returns one row per input row, including duplicates, without a shuffle. Null and empty texts
    score 0.
    """
    return docs.withColumn("score", _score(docs, model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Keep rows whose ``score_quality`` score is at least ``threshold``, preserving all columns."""
    return docs.filter(_score(docs, model) >= threshold)


def _score(docs: DataFrame, model: QualityModel) -> Column:
    def score_batch(texts: list[bytes]) -> pa.Array:
        return pa.array(
            model.probabilities(texts) * np.fromiter(map(bool, texts), bool)
        )

    return apply_text_udf(docs.sparkSession, score_batch, "double")


def _remove_shared_lines(good: list[bytes], bad: list[bytes]) -> list[bytes]:
    """Strip lines found in good texts from bad texts; shared boilerplate is not a quality signal."""
    shared = {line for text in good for line in text.split(b"\n")}
    return [
        b"\n".join(line for line in text.split(b"\n") if line not in shared)
        for text in bad
    ]


def _train_dictionary(texts: list[bytes], size: int) -> bytes:
    try:
        dictionary = zstandard.train_dictionary(
            size, texts, k=_SEGMENT_BYTES, d=_SUBSTRING_BYTES, level=_COMPRESSION_LEVEL
        )
        return dictionary.as_bytes()
    except zstandard.ZstdError:
        # Too few samples to train on. Fall back to a raw-content dictionary, which can be any bytes.
        return b"\n".join(texts)[-size:]


def _compute_compression_features(
    texts: Sequence[bytes], good_dictionary: bytes, bad_dictionary: bytes
) -> np.ndarray:
    """Return the compressed sizes ``[bad - good, good]`` of each text, divided by its byte length."""
    lengths = np.maximum(1, np.fromiter(map(len, texts), np.int64))
    good, bad = (
        _compressed_sizes(texts, dictionary) / lengths
        for dictionary in (good_dictionary, bad_dictionary)
    )
    return np.column_stack([bad - good, good])


def _compressed_sizes(texts: Sequence[bytes], dictionary: bytes) -> np.ndarray:
    compressor = zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=zstandard.ZstdCompressionDict(dictionary),
        write_content_size=False,
        write_dict_id=False,
    )

    def compute_size(text: bytes) -> int:
        num_chunks = len(text) // _PART_BYTES + 1
        bounds = pairwise(len(text) * i // num_chunks for i in range(num_chunks + 1))
        return sum(
            len(compressor.compress(text[start:end])) - _FRAME_BYTES
            for start, end in bounds
        )

    return np.fromiter(map(compute_size, texts), np.int64)
