"""Detect and redact personal data (PII) by scoring candidate spans with gradient-boosted trees.

Strict patterns with checksums find definite matches. Loose patterns generate many more, overlapping
candidates; boosted trees score those by format and context, and each kind has a threshold on the
calibrated score. Detection and redaction are projections of built-in functions, with no shuffle.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.arrays import bind_once, prefix_scan
from chartlake.llm.personal_data.boosting import BoostedTrees, fit_boosted_trees
from chartlake.llm.personal_data.candidates import (
    KINDS,
    LOOSE_GENERATORS,
    STRICT_GENERATORS,
    features,
    find_candidate_spans,
    text_between,
    with_context,
)
from chartlake.llm.training import Calibration, fit_platt_scaling, log_odds
from chartlake.operators.frames import with_pushdown_barrier

_CALIBRATION_FOLDS = 3
_UNREACHABLE_THRESHOLD = 2.0


@dataclass(frozen=True)
class SpanModel:
    trees: BoostedTrees
    calibration: Calibration
    thresholds: Mapping[str, float]

    def probability_sql(self, features: str) -> str:
        (slope,), intercept = self.calibration.slopes, self.calibration.intercept
        return f"1 / (1 + exp({-slope}D * ({self.trees.margin_sql(features)}) + {-intercept}D))"


def train_span_model(
    annotations: DataFrame,
    min_precision: float = 0.97,
    max_candidates: int = 50_000,
    num_trees: int = 30,
    max_depth: int = 5,
) -> SpanModel:
    """Train a span classifier on rows of ``text`` and ``spans``, an array of ``kind, start, end``.

    A candidate is positive if it exactly matches an annotated span. At most ``max_candidates`` are
    sampled by hash and collected to the driver. Candidates from a third of the texts are held out
    to calibrate the score and select each kind's threshold: the lowest value of at least 0.5 that
    achieves ``min_precision``. Without training candidates, the model rejects every candidate.
    """
    text, span = F.col("text"), F.col("span")
    candidate_spans = with_context(text, find_candidate_spans(text, LOOSE_GENERATORS))
    span_key = F.struct("span.kind", "span.start", "span.end")
    is_match = F.exists(
        "spans", lambda s: F.struct(s["kind"], s["start"], s["end"]) == span_key
    )
    candidates = (
        annotations.select("text", "spans", F.explode(candidate_spans).alias("span"))
        .select(
            F.xxhash64("text", span_key).alias("draw"),
            F.pmod(F.xxhash64("text"), _CALIBRATION_FOLDS) == 0,
            span["kind"],
            features(span),
            F.coalesce(is_match, F.lit(False)).cast("int"),
        )
        .toDF("draw", "is_held_out", "kind", "features", "label")
    )
    sample = with_pushdown_barrier(candidates).orderBy("draw").take(max_candidates)
    if len({row.is_held_out for row in sample}) < 2:
        reject_all = Calibration((0.0,), log_odds(0))
        return SpanModel(
            BoostedTrees((0.0,)),
            reject_all,
            dict.fromkeys(KINDS, _UNREACHABLE_THRESHOLD),
        )

    _, held_out, kinds, feature_matrix, labels = map(np.array, zip(*sample))
    trees = fit_boosted_trees(
        feature_matrix[~held_out], labels[~held_out], num_trees, max_depth
    )
    margins = trees.margins(feature_matrix[held_out])[:, None]
    kinds, labels = kinds[held_out], labels[held_out]
    calibration = fit_platt_scaling(margins, labels)
    scores = calibration(margins)
    thresholds = {
        k: _select_threshold(scores[kinds == k], labels[kinds == k], min_precision)
        for k in KINDS
    }
    return SpanModel(trees, calibration, thresholds)


def find_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Add a ``spans`` column of the personal data in the full ``text``, sorted by start, then kind.

    A span has ``kind``, ``start`` and ``end`` (0-based code point offsets, end exclusive),
    ``score``, and ``is_strict``. Every strict span is included with a score of 1. A span accepted
    by the model is included unless it is nested in another included span.

    Returns one row per input row, including duplicates. Null and empty texts have no spans. An
    existing ``spans`` column is replaced.
    """
    text = F.col("text")
    candidates = with_context(text, find_candidate_spans(text, LOOSE_GENERATORS))
    featurized = F.transform(
        candidates, lambda span: span.withField("f", features(span))
    )
    fields = "span.kind, span.start, span.end"
    strict = (
        f"transform(strict, span -> struct({fields}, 1D AS score, true AS is_strict))"
    )
    score = f"transform(array(span.f), f -> {model.probability_sql('f')})[0]"
    loose = f"transform(loose, span -> struct({fields}, {score} AS score, false AS is_strict))"
    thresholds = F.create_map(
        *(F.lit(part) for item in model.thresholds.items() for part in item)
    )
    accepted = F.filter(
        F.expr(loose), lambda span: span["score"] >= thresholds[span["kind"]]
    )
    spans = _drop_nested_spans(F.concat(F.expr(strict), accepted))

    packed = docs.select(
        F.struct("*").alias("row"), F.coalesce("text", F.lit("")).alias("text")
    )
    with_candidates = packed.select(
        "row",
        find_candidate_spans(text, STRICT_GENERATORS).alias("strict"),
        featurized.alias("loose"),
    )
    with_spans = with_pushdown_barrier(
        with_candidates.select("row", spans.alias("spans")), "spans"
    )
    row = F.col("row").withField("spans", F.col("spans"))
    return with_spans.select(row.alias("row")).select("row.*")


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each of the ``spans`` in the text with a placeholder for its kind, e.g. ``[EMAIL]``."""

    def build_redacted_text(code_points: Column, max_ends: Column) -> Column:
        def slice_gap(index: Column, end: Column) -> Column:
            return text_between(
                code_points, F.coalesce(F.get(max_ends, index - 1), F.lit(0)), end
            )

        def redact_span(span: Column, index: Column) -> Column:
            placeholder = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            is_covered = F.get(max_ends, index - 1) >= span["end"]
            return F.when(is_covered, "").otherwise(
                F.concat(slice_gap(index, span["start"]), placeholder)
            )

        redacted_prefix = F.array_join(F.transform(spans, redact_span), "")
        return F.concat(redacted_prefix, slice_gap(F.size(spans), F.length(text)))

    max_ends = prefix_scan(spans["end"], F.greatest)
    inputs = F.struct(
        F.encode(text, "UTF-32").alias("code_points"), max_ends.alias("reached")
    )
    redacted = bind_once(
        inputs, lambda x: build_redacted_text(x["code_points"], x["reached"])
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def redact_personal_data(docs: DataFrame, model: SpanModel) -> DataFrame:
    """Run ``find_personal_data`` and redact ``text``. Span offsets refer to the original text."""
    with_spans = find_personal_data(docs, model)
    return with_spans.withColumn("text", redact_spans(F.col("text"), F.col("spans")))


def _select_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    for threshold in [0.5, *np.unique(scores[scores > 0.5]).tolist()]:
        accepted = labels[scores >= threshold]
        if accepted.sum() >= min_precision * len(accepted):
            return threshold
    return _UNREACHABLE_THRESHOLD


def _drop_nested_spans(spans: Column) -> Column:
    def drop_nested(sorted_spans: Column) -> Column:
        def filter_spans(max_ends: Column) -> Column:
            def should_keep(span: Column, index: Column) -> Column:
                return (
                    span["is_strict"]
                    | (index == 0)
                    | (span["end"] > F.get(max_ends, index - 1))
                )

            return F.filter(sorted_spans, should_keep)

        return bind_once(prefix_scan(sorted_spans["end"], F.greatest), filter_spans)

    kinds = F.array(*map(F.lit, KINDS))
    filtered = bind_once(_sort_array_by(spans, _span_sort_key), drop_nested)
    return _sort_array_by(
        filtered, lambda span: [span["start"], F.array_position(kinds, span["kind"])]
    )


def _span_sort_key(span: Column) -> list[Column]:
    return [span["start"], -span["end"], ~span["is_strict"], -span["score"]]


def _sort_array_by(values: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = F.transform(
        values, lambda value: F.struct(*key(value), value.alias("value"))
    )
    return F.sort_array(keyed)["value"]
