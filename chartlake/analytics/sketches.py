"""Approximate aggregations using fixed-size sketches that are built per task and then merged.

Each makes a single pass over the observations and shuffles sketches instead of patients or values.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import QUANTITY_FIELDS
from chartlake.functions.documents import extract
from chartlake.functions.references import event_patient_id
from chartlake.functions.times import utc_day
from chartlake.operators.frames import with_pushdown_barrier

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# The rank error of a percentile is at most 1/2000 of the group size.
_PERCENTILE_ACCURACY = 2_000
_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}

# Merge frequent-item sketches in two stages so that no single task receives every partial sketch.
_MERGE_GROUPS = 512


def build_patient_sketches(observations: DataFrame) -> DataFrame:
    """Count staged observations and build a HyperLogLog patient sketch per code and UTC year."""
    valid_observations = observations.filter(
        F.col("code").isNotNull() & (event_patient_id() != "")
    )
    year = F.year(utc_day("effective_at")).alias("year")
    return (
        with_pushdown_barrier(
            valid_observations.select("code", year, event_patient_id())
        )
        .dropna()
        .groupBy("code", "year")
        .agg(
            F.count("*").alias("observations"),
            F.hll_sketch_agg("patient_id", _HLL_PRECISION).alias("patients"),
        )
    )


def estimate_cohort_sizes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct patients per code and year, with an ``all`` total across years.

    The sketches may come from any number of loads; a patient in several of them counts once.
    """
    periods = F.explode(F.array(F.format_string("%04d", "year"), F.lit("all")))
    return (
        sketches.withColumn("period", periods)
        .groupBy("code", "period")
        .agg(
            F.sum("observations").alias("observations"),
            F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("approx_patients"),
        )
    )


def estimate_measurement_distribution(observations: DataFrame) -> DataFrame:
    """Compute the exact count, min and max, and approximate percentiles, per code and unit."""
    measurements = extract(
        observations.filter("code IS NOT NULL"), "resource", **QUANTITY_FIELDS
    )
    percentiles = F.percentile_approx(
        "value", list(_PERCENTILES.values()), _PERCENTILE_ACCURACY
    )
    return (
        measurements.filter("value IS NOT NULL")
        .groupBy("code", F.coalesce("unit", F.lit("")).alias("unit"))
        .agg(
            F.count("*").alias("readings"),
            F.min("value").alias("lowest"),
            *[
                percentiles[index].alias(name)
                for index, name in enumerate(_PERCENTILES)
            ],
            F.max("value").alias("highest"),
        )
    )


def find_frequent_patients(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all patients with at least ``min_share`` of the events, and none below half of that.

    A Misra-Gries sketch with 20 / min_share counters has a frequency error below min_share / 5,
    so a threshold of 0.75 * min_share satisfies both guarantees.
    """
    num_counters = math.ceil(20 / min_share)
    threshold = 0.75 * min_share
    partial_sketches = (
        events.select(
            event_patient_id(), (F.spark_partition_id() % _MERGE_GROUPS).alias("group")
        )
        .groupBy("group")
        .agg(
            F.expr(f"approx_top_k_accumulate(patient_id, {num_counters})").alias(
                "summary"
            ),
            F.count("*").alias("events"),
        )
    )
    merge_expr = f"approx_top_k_combine(summary, {num_counters})"
    global_top_k = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(
            f"approx_top_k_estimate({merge_expr}, {math.ceil(2 / min_share)})"
        ).alias("leaders"),
        F.sum("events").alias("total_observations"),
    )
    candidates = global_top_k.select(
        F.inline("leaders").alias("patient_id", "approx_observations"),
        "total_observations",
    )
    return candidates.filter(
        F.col("approx_observations") >= threshold * F.col("total_observations")
    )
