"""Tests for the ML models: accuracy on held-out patients and absence of data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from chartlake.learning import cholesterol, queries, segments, uptake
from chartlake.learning.features import is_held_out
from chartlake.plans.staging import Staging
from chartlake.resources import IMMUNIZATION, OBSERVATION, PATIENT
from tests.support.records import (
    immunization,
    observation,
    patient,
    quantity,
    make_raw_df,
    make_staged_df,
)
from tests.support.results import query_reference_rows, collect_sorted_rows


@pytest.fixture(scope="module")
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.1")


def area_under_curve(scores, labels) -> float:
    ranks = pd.Series(scores).rank().to_numpy()
    is_positive = np.array(labels)
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (ranks[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def test_uptake_matches_past_dose_baseline_auc_and_ignores_held_out_labels(
    spark, data_dir
):
    staging = Staging.of_folder(spark, data_dir)
    examples_df = uptake.build_uptake_examples(
        staging.patients, staging.immunizations, staging.observations
    )
    ids, labels, probabilities = zip(
        *collect_sorted_rows(uptake.predict_uptake(examples_df))
    )
    doses_sql = """
        SELECT patient_id, count(*) FILTER (is_influenza AND day >= '2024-07-01') > 0,
            count(*) FILTER (is_influenza AND day < '2024-07-01')
        FROM raw_patient LEFT JOIN immunizations USING (patient_id)
        WHERE patient_id SIMILAR TO '.*[0-3]' GROUP BY 1 ORDER BY 1
    """
    expected_ids, expected_labels, past_doses = zip(
        *query_reference_rows(doses_sql, data_dir)
    )
    assert (ids, labels) == (expected_ids, expected_labels)
    assert (
        area_under_curve(probabilities, labels)
        >= area_under_curve(past_doses, labels) - 0.03
    )
    assert np.mean(probabilities) == pytest.approx(np.mean(labels), abs=0.08)

    flipped_df = examples_df.withColumn(
        "vaccinated", F.col("vaccinated") != is_held_out()
    )
    assert [
        row[2] for row in collect_sorted_rows(uptake.predict_uptake(flipped_df))
    ] == pytest.approx(probabilities)


def test_uptake_features_exclude_target_season_data(spark):
    season_start = "2024-07-01T00:00:00Z"
    doses = [
        immunization("1", "a", at=season_start),
        immunization("2", "a", "08", at=None),
    ]
    examples_df = uptake.build_uptake_examples(
        make_staged_df(
            spark, PATIENT, patient("a", deceasedDateTime=season_start), patient("b")
        ),
        make_staged_df(spark, IMMUNIZATION, *doses),
        make_staged_df(spark, OBSERVATION, observation("1", "a", at=season_start)),
    )
    with_events, without_events = collect_sorted_rows(examples_df)
    assert (with_events[1], without_events[1]) == (True, False)
    assert with_events[2:] == without_events[2:]


def test_cholesterol_beats_median_baseline_and_ignores_held_out_targets(
    spark, data_dir
):
    staging = Staging.of_folder(spark, data_dir)
    examples_df = cholesterol.build_cholesterol_examples(
        staging.patients, staging.observations
    )
    prediction_rows = collect_sorted_rows(cholesterol.predict_cholesterol(examples_df))
    latest_reading_sql = """
        SELECT patient_id, first(resource_id ORDER BY event_at DESC, resource_id),
            first(value ORDER BY event_at DESC, resource_id)
        FROM observations SEMI JOIN raw_patient USING (patient_id)
        WHERE code = '2093-3' AND day IS NOT NULL AND unit = 'mg/dL' AND value BETWEEN 40 AND 700
        GROUP BY 1 HAVING count(DISTINCT day) > 1 ORDER BY 1
    """
    targets = query_reference_rows(latest_reading_sql, data_dir)
    assert [row[:3] for row in prediction_rows] == [
        row for row in targets if row[0][-1] in "0123"
    ]
    median = np.median([value for id, _, value in targets if id[-1] not in "0123"])
    actual, predicted = np.array([row[2:] for row in prediction_rows]).T
    assert np.abs(actual - predicted).mean() <= 0.7 * np.abs(actual - median).mean()

    masked_df = examples_df.withColumn(
        "actual", F.when(~is_held_out(), F.col("actual")).otherwise(0.0)
    )
    masked_predictions = [
        row[3]
        for row in collect_sorted_rows(cholesterol.predict_cholesterol(masked_df))
    ]
    assert masked_predictions == pytest.approx(predicted)


def test_cholesterol_is_predicted_from_earlier_days_only(spark):
    readings = [
        ("2024-01-01", 150),
        ("2024-05-01T08:00:00Z", 290),
        ("2024-05-01T09:00:00Z", 300),
    ]
    rows = [
        observation(timestamp, "p0", at=timestamp, **quantity(value))
        for timestamp, value in readings
    ]
    examples_df = cholesterol.build_cholesterol_examples(
        make_staged_df(spark, PATIENT, patient("p0")),
        make_raw_df(spark, OBSERVATION, *rows),
    )
    assert collect_sorted_rows(
        cholesterol.predict_cholesterol(examples_df), "actual", "predicted"
    ) == [(300, 150)]


def test_learns_cholesterol_increase_from_ten_training_patients(spark):
    ids = [f"{i}f" for i in range(10)] + ["p0"]
    rows = [
        observation(f"{id}{day}", id, at=day, **quantity(150 + i + increase))
        for i, id in enumerate(ids)
        for day, increase in (("2024-01-01", 0), ("2024-05-01", 30 + i % 2))
    ]
    examples_df = cholesterol.build_cholesterol_examples(
        make_staged_df(spark, PATIENT, *map(patient, ids)),
        make_raw_df(spark, OBSERVATION, *rows),
    )
    (held_out,) = cholesterol.predict_cholesterol(examples_df).collect()
    assert held_out.predicted == pytest.approx(190.5, abs=1)


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_segments_are_compact_and_ordered_by_utilization(spark, sample_data, size):
    segments_pdf = queries.segment_patients(spark, str(sample_data / size)).toPandas()
    points = np.log1p(
        segments_pdf[["immunizations", "vital_signs", "reports"]].to_numpy()
    )
    centroids = np.array(
        [points[segments_pdf.segment == i].mean(axis=0) for i in range(4)]
    )
    sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(segments_pdf)), segments_pdf.segment
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.4 * ((points - points.mean(axis=0)) ** 2).sum()
    )
    assert (np.diff(centroids.sum(axis=1)) > 0).all()


@pytest.mark.parametrize("distinct", [1, 3, 4, 5])
def test_segments_are_populated_when_most_points_are_identical(spark, distinct):
    patients_df = spark.range(1_000).selectExpr(
        "id", f"if(id < {distinct}, id, 0) AS visits"
    )
    segments_df = (
        segments.segment_by_counts(patients_df, ["visits"])
        .select("visits", "segment")
        .distinct()
    )
    assert segments_df.count() == distinct
    assert {row.segment for row in segments_df.collect()} == set(
        range(min(distinct, 4))
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_influenza_uptake,
        queries.predict_total_cholesterol,
        queries.segment_patients,
    ],
)
def test_models_handle_edge_case_and_empty_data(spark, awkward_data, empty_data, query):
    assert not query(spark, awkward_data).toPandas().isna().any(axis=None)
    assert query(spark, empty_data).isEmpty()
