"""Tests for clinical analytics queries, using synthetic records and hand-computed results."""

import json
from datetime import date
from decimal import Decimal

import pytest

from chartlake.analytics import queries
from tests.support.records import (
    NOON,
    immunization,
    observation,
    patient,
    quantity,
    refers_to,
    report,
    vital_sign,
)
from tests.support.results import utc

LATE_EVENING = "2024-05-01T23:00:00-02:00"


def test_influenza_coverage_counts_patients_alive_at_season_start(result_of):
    assert result_of(
        queries.influenza_coverage,
        patient("minor", birthDate="2005-07-02"),
        patient("newborn", birthDate="2023-07-01"),
        patient("adult", birthDate="2005-07-01"),
        patient("senior", birthDate="1958-07", deceasedDateTime="2023-07-01T00:00:00Z"),
        patient("dead", birthDate="1950", deceasedDateTime="2023-07-01T01:00:00+02:00"),
        patient("unborn", birthDate="2023-07-02"),
        patient("ageless"),
        immunization("i1", "minor", at="2023-07-01"),
        immunization("i2", "minor", at="2024-07-01T01:00:00+02:00"),
        immunization("i3", "adult", "999", "Nasal INFLUENZA", status="not-done"),
        immunization("i4", "senior", "08", at="2020"),
    ) == [
        (2023, "0-17", 2, 1, 0.5),
        (2023, "18-64", 1, 1, 1.0),
        (2023, "65+", 1, 0, 0.0),
    ]


def test_only_in_season_dose_closes_care_gap(result_of):
    assert result_of(
        queries.influenza_care_gaps,
        *map(patient, ["covered", "early", "untimed"]),
        patient("flagged", deceasedBoolean=True),
        patient("dated", deceasedDateTime="2030"),
        patient("unreadable", deceasedDateTime="unknown"),
        immunization("i1", "covered", at="2024-07"),
        immunization("i2", "early", at="2024-07-01T01:00:00+02:00"),
        immunization("i3", "early", "08", at="2024-10-01"),
        immunization("i4", "untimed", at=None),
        vital_sign("o1", "early"),
        observation("o2", "early", at="2024-12-01"),
    ) == [
        ("early", utc("2024-06-30T23:00"), utc(NOON)),
        ("unreadable", None, None),
        ("untimed", None, None),
    ]


def test_yearly_share_denominator_includes_vaccines_outside_top_n(result_of):
    codings = [
        ("z", None),
        ("x", "z"),
        ("x", ""),
        ("x", "b"),
        ("x", "B"),
        ("c", None),
        (None, None),
    ]
    doses = [immunization(f"i{n}", "a", *coding) for n, coding in enumerate(codings)]
    year_boundary_dose = immunization("eve", "a", None, at="2024-01-01T00:30:00+01:00")
    undated_dose = immunization("untimed", "a", at="")
    assert result_of(
        queries.top_vaccines_by_year, *doses, year_boundary_dose, undated_dose
    ) == [
        (2023, 1, None, 1, 1.0),
        (2024, 1, "z", 2, 2 / 7),
        *(
            (2024, rank, name, 1, 1 / 7)
            for rank, name in enumerate(["", "B", "b", "c"], 2)
        ),
    ]


def test_dose_intervals_are_utc_calendar_days(result_of):
    actual = result_of(
        queries.vaccine_dose_intervals,
        immunization("i1", "a", at=LATE_EVENING),
        immunization("i10", "a"),
        immunization("i2", "a"),
        immunization("i3", "a", "08"),
        immunization("uncoded", "a", None),
        immunization("nobody", ""),
        immunization("untimed", "a", at="later"),
    )
    expected = [
        ("i1", 3, 1, 3),
        ("i10", 1, None, 3),
        ("i2", 2, 0, 3),
        ("i3", 1, None, 1),
    ]
    assert [(row[0], *row[-3:]) for row in actual] == expected


def test_lot_usage_counts_only_administered_doses(result_of):
    assert result_of(
        queries.vaccine_lot_usage,
        immunization("i1", "a", lotNumber="L", location=refers_to("Location/s")),
        immunization("i2", "a", at="2024", lotNumber="L"),
        immunization("i3", "", lotNumber="L", location=refers_to("s")),
        immunization("i4", "b", lotNumber="L", status="not-done"),
        immunization("i5", "b", lotNumber=""),
    ) == [("140", "L", 3, 1, 1, utc("2024-01-01"), utc(NOON))]


def test_latest_vital_signs_returns_latest_numeric_reading(result_of):
    assert result_of(
        queries.latest_vital_signs,
        vital_sign("o1", "a", "2024", **quantity(50)),
        vital_sign("o2", "a", "2024-05-01T14:00:00+02:00", **quantity(60)),
        vital_sign("o10", "a", **quantity(70, None)),
        vital_sign("quoted", "a", "2025", **quantity("80")),
        vital_sign("untimed", "a", None, **quantity(90)),
        observation("capitals", "a", "pulse", "2025", "Vital-Signs", **quantity(99)),
    ) == [("a", "pulse", "o10", utc(NOON), 70, None, 3)]


def test_demographic_averages_round_half_up(result_of):
    assert result_of(
        queries.vital_signs_by_demographics,
        *(patient(f"p{n}", gender="female", birthDate=f"197{n}") for n in range(2, 10)),
        patient("blank", birthDate="1970-02-30"),
        vital_sign("o1", "p2"),
        vital_sign("o2", "unknown"),
        observation("o3", "blank"),
    ) == [("N/A", -1, 1, 0, 0, 0, None), ("female", 1970, 8, 1, 1, Decimal("0.13"), 1)]


def test_timeline_breaks_ties_by_type_and_sorts_null_timestamps_last(result_of):
    actual = result_of(
        queries.patient_timeline,
        observation("1", "a"),
        immunization("2", "a"),
        report("3", "a"),
        report("4", "a", at=None),
        observation("5", "a", at=LATE_EVENING),
        observation("6", ""),
    )
    sorted_events = sorted(
        (event_number, id, days) for _, id, _, event_number, _, _, days in actual
    )
    assert sorted_events == [
        (1, "3", None),
        (2, "2", 0),
        (3, "1", 0),
        (4, "5", 1),
        (5, "4", None),
    ]


def test_care_episodes_split_on_gaps_over_thirty_days(result_of):
    days = ["2024-01-01", "2024-01-01", "2024-01-31", "2024-03-02", None]
    events = [report(f"r{n}", "a", day) for n, day in enumerate(days)]
    assert result_of(queries.care_episodes, *events) == [
        ("a", 1, date(2024, 1, 1), date(2024, 1, 31), 2, 3),
        ("a", 2, date(2024, 3, 2), date(2024, 3, 2), 1, 1),
    ]


def test_monthly_activity_subtotals_count_distinct_patients(result_of):
    events = report("r1", "a"), report("r2", "a", at="?"), immunization("i1", "")
    assert result_of(queries.monthly_activity, *events) == [
        ("DiagnosticReport", "2024-05", 1, 1),
        ("DiagnosticReport", "all", 2, 1),
        ("DiagnosticReport", "unknown", 1, 1),
        ("Immunization", "2024-05", 1, 0),
        ("Immunization", "all", 1, 0),
        ("all", "2024-05", 2, 1),
        ("all", "all", 3, 1),
        ("all", "unknown", 1, 1),
    ]


def test_observation_counts_once_per_value_set(result_of):
    assert result_of(
        queries.value_set_cohorts,
        observation("o1", "a", "x", at=None),
        observation("o2", "a", "y"),
        observation("o3", "a", None),
        observation("o4", "a", "X"),
        observation("o5", "", "x"),
        value_sets=[
            ("both", "x"),
            ("both", "x"),
            ("both", "y"),
            ("one", "x"),
            ("none", None),
        ],
    ) == [("both", "a", 2, 2, utc(NOON), utc(NOON)), ("one", "a", 1, 1, None, None)]


def test_result_links_distinguish_missing_from_mismatched_observations(result_of):
    references = ["Observation/o1", "Observation/o1/_history/2", "Observation/o2", "o3"]
    assert result_of(
        queries.report_result_links,
        report(
            "r1", "a", result=[*map(refers_to, references), {"display": "no reference"}]
        ),
        report("r2", "a", result=[]),
        observation("o1", "a", at=LATE_EVENING),
        observation("o2", "b", "x", at=None),
        observation("o3", "a"),
    ) == [
        ("r1", "", False, None, None, None),
        ("r1", "o1", True, "2093-3", True, False),
        ("r1", "o2", True, "x", False, None),
    ]


def test_reports_count_all_results_but_show_only_numeric_values_in_standard_unit(
    result_of,
):
    records = (
        report("r1", "a", "2024-05-01"),
        report("r2", "a"),
        report("r3", "a", "2024-06-01"),
        report("r4", ""),
        observation("o1", "a", at="2024-05-01", **quantity(190)),
        observation("o2", "a", **quantity(200)),
        observation("o3", "a", **quantity(210)),
        observation("o4", "a", "2089-1", **quantity(3, "mmol/L")),
        observation("o5", "", "2571-8", **quantity("150")),
    )
    assert result_of(queries.cholesterol_reports, *records) == [
        ("r1", "a", utc("2024-05-01"), 4, 2),
        ("r2", "a", utc(NOON), 4, 1),
        ("r4", "", utc(NOON), 1, 1),
    ]
    assert result_of(queries.recent_report_lipid_values, *records) == [
        ("", "r4", date(2024, 5, 1), None, None, None),
        ("a", "r2", date(2024, 5, 1), 200, None, None),
    ]


def test_report_day_rules_differ_on_utc_offsets_and_unparseable_timestamps(result_of):
    timestamps = {
        "agreed": (NOON, NOON),
        "utc": (LATE_EVENING, "2024-05-02"),
        "written": (LATE_EVENING, NOON),
        "words": ("spring", "spring"),
    }
    reports = [
        report(f"r-{patient_id}", patient_id, at)
        for patient_id, (at, _) in timestamps.items()
    ]
    observations = [
        observation(f"o-{patient_id}", patient_id, at=at)
        for patient_id, (_, at) in timestamps.items()
    ]
    assert result_of(queries.compare_report_day_rules, *reports, *observations) == [
        ("utc", "r-utc", None),
        ("words", None, "r-words"),
        ("written", None, "r-written"),
    ]


def test_lipid_trend_requires_valid_readings_on_two_distinct_days(result_of):
    assert result_of(
        queries.lipid_trends,
        observation("o1", "a", at="2020", **quantity(200)),
        observation("o2", "a", at="2024", **quantity(160)),
        observation("o3", "a", at="2025", **quantity(4, "mmol/L")),
        observation("o4", "b", **quantity(180)),
        observation("o5", "b", at="2024-05-01", **quantity(190)),
        observation("o6", "b", at="2025", **quantity(-1)),
    ) == [
        ("a", "2093-3", 2, date(2020, 1, 1), date(2024, 1, 1), 160, pytest.approx(-10))
    ]


def test_location_rollup_counts_doses_once_in_cyclic_hierarchy(result_of):
    parent_ids = {"top": "unknown", "ward": "top", "x": "y", "y": "x", "z": "x"}
    locations = [
        (id, json.dumps({"partOf": refers_to(f"Location/{parent_id}")}))
        for id, parent_id in parent_ids.items()
    ]
    administrations = [
        ("top", "a"),
        ("ward", "a"),
        ("ward", ""),
        ("y", "a"),
        ("z", "b"),
        ("unknown", "c"),
    ]
    doses = [
        immunization(f"i{n}", patient_id, location=refers_to(f"Location/{location_id}"))
        for n, (location_id, patient_id) in enumerate(administrations)
    ]
    assert result_of(
        queries.location_immunization_rollup, *doses, raw_location=locations
    ) == [
        ("top", "top", 0, 1, 3, 1),
        ("ward", "top", 1, 2, 2, 1),
        ("x", None, None, 0, 2, 2),
        ("y", None, None, 1, 2, 2),
        ("z", None, None, 1, 1, 1),
    ]
