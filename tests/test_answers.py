"""Tests for the mart and direct implementations of the five questions, on hand-computed cases."""

import datetime
import json
from decimal import Decimal

from chartlake.functions.clinical import VaccineGroup
from chartlake.plans import direct, marts
from chartlake.plans.staging import stage
from chartlake.resources import (
    CLINICAL_TYPES,
    IMMUNIZATION,
    OBSERVATION,
    PATIENT,
    REPORT,
)
from tests.support.records import (
    export_lines,
    immunization,
    observation,
    patient,
    make_raw_df,
    report,
    make_staged_df,
    vital_sign,
)
from tests.support.results import collect_sorted_rows


def exported(spark, *resources: dict):
    files = {
        t.name: [r for r in resources if r["resourceType"] == t.name]
        for t in CLINICAL_TYPES
    }
    return direct.parse_export_resources(export_lines(spark, **files))


def test_influenza_patients(spark):
    second_coding = {"coding": [{"code": "08"}, {"code": "140"}]}
    doses = [
        immunization("1", "by code"),
        immunization("2", "by code"),
        immunization("3", "by name", "88", "INFLUENZA, seasonal"),
        immunization("4", "by name/_history/2"),
        immunization("5", "other", "08", "Hepatitis B"),
        immunization("6", "second coding", vaccineCode=second_coding),
        immunization("7", "", patient={"reference": "urn:uuid:x"}),
    ]
    stats_df = marts.immunization_stats(make_staged_df(spark, IMMUNIZATION, *doses))
    assert stats_df.first().patients_with_influenza_vaccine == len(
        ["by code", "by name", ""]
    )
    cohort_df = direct.number_cohort(
        direct.find_vaccinated_patients(exported(spark, *doses))
    )
    assert cohort_df.collect() == [
        ("by code", 1, 3),
        ("by name", 2, 3),
        ("by name/_history/2", 3, 3),
    ]


def test_immunization_stats_accepts_custom_vaccine_group(spark):
    doses_df = make_staged_df(
        spark, IMMUNIZATION, immunization("1", "a", "08"), immunization("2", "b")
    )
    stats_df = marts.immunization_stats(doses_df, VaccineGroup("hepatitis", ("08",)))
    assert stats_df.first().patients_with_hepatitis_vaccine == 1


def test_top_vaccines(spark):
    codings = [
        ("1", "b"),
        ("1", "b"),
        ("1", "B"),
        ("2", ""),
        ("3", None),
        (None, None),
        ("1", "c"),
    ]
    doses = [immunization(str(n), "p", *coding) for n, coding in enumerate(codings)]
    stats_df = marts.immunization_stats(make_staged_df(spark, IMMUNIZATION, *doses))
    expected_mart = [(1, "b", 2), (2, "", 1), (3, "3", 1), (4, "B", 1), (5, "c", 1)]
    assert collect_sorted_rows(marts.explode_top_vaccines(stats_df)) == expected_mart
    expected_direct = [
        (1, "b", 2),
        (2, "2", 1),
        (3, "3", 1),
        (4, "B", 1),
        (5, "Unknown", 1),
    ]
    assert (
        collect_sorted_rows(direct.top_vaccines(exported(spark, *doses)))
        == expected_direct
    )


def test_average_vital_signs(spark):
    observations = [
        vital_sign(str(n), patient_id)
        for n, patient_id in enumerate(["a", "a", "a", "unknown"])
    ]
    observations.append(observation("lab", "b"))
    mart_df = marts.vital_signs_per_patient(
        make_staged_df(spark, OBSERVATION, *observations)
    )
    assert collect_sorted_rows(mart_df) == [(Decimal("2.00"),)]
    resources = exported(spark, patient("a"), patient("b"), patient("b"), *observations)
    assert collect_sorted_rows(direct.average_vital_signs(resources)) == [
        (2, 3, 1.5, "1.50")
    ]


def test_aggregates_handle_empty_input(spark):
    assert collect_sorted_rows(
        marts.immunization_stats(make_staged_df(spark, IMMUNIZATION))
    ) == [(0, None)]
    assert collect_sorted_rows(
        marts.vital_signs_per_patient(make_staged_df(spark, OBSERVATION))
    ) == [(None,)]
    assert collect_sorted_rows(direct.average_vital_signs(exported(spark))) == [
        (0, 0, 0.0, "0.00")
    ]


def test_latest_cholesterol_report(spark):
    reports = [
        report("m", "midnight", "2024-05-01T23:30:00-04:00"),
        report("greater text", "offsets", "2024-05-01T10:00:00+00:00"),
        report("later instant", "offsets", "2024-05-01T08:00:00-05:00"),
        report("no result that day", "offsets", "2024-06-01"),
        report("y first line", "tie"),
        report("x smaller id", "tie"),
        report("untimed", "untimed", None),
        report("other test", "other test"),
    ]
    observations = [
        observation("1", "midnight", at="2024-05-02T01:00:00+00:00"),
        observation("2", "offsets", "2089-1"),
        observation("3", "tie", "2571-8"),
        observation("4", "tie"),
        observation("5", "untimed", at=None),
        observation("6", "other test", "glucose"),
    ]
    mart_df = marts.recent_cholesterol_report(
        make_staged_df(spark, REPORT, *reports),
        make_staged_df(spark, OBSERVATION, *observations),
    )
    assert collect_sorted_rows(mart_df, "patient_id", "diagnostic_report_id") == [
        ("midnight", "m"),
        ("offsets", "later instant"),
        ("tie", "x smaller id"),
    ]
    direct_df = direct.recent_cholesterol_report(
        exported(spark, *reports, *observations)
    )
    assert collect_sorted_rows(direct_df, "patient_id", "report_id") == [
        ("offsets", "greater text"),
        ("tie", "y first line"),
    ]


def test_patient_profile_record_and_facts(spark):
    patients = [
        patient("b"),
        patient("a", birthDate="1990-05", name=[{"family": "Ash"}]),
    ]
    doses = [immunization("1", "a")]
    vitals = [vital_sign("1", "a"), vital_sign("2", "a")]
    staged_dfs = [
        make_staged_df(spark, t, *rows)
        for t, rows in zip(CLINICAL_TYPES, (patients, doses, vitals))
    ]

    assert collect_sorted_rows(marts.patient_profile(*staged_dfs)) == [
        ("a", None, datetime.date(1990, 5, 1), None, '"Ash"', None, 1, 2),
        ("b", None, None, None, None, None, 0, 0),
    ]
    record = json.loads(marts.build_profile_record(*staged_dfs).first().record)
    assert list(record.values()) == ["a", None, "1990-05-01", None, '"Ash"', None, 1, 2]
    assert marts.build_profile_record(*staged_dfs, patient_id="b").first()[:3] == (
        "b",
        0,
        0,
    )

    assert direct.patient_facts(
        exported(spark, *patients, *doses, *vitals), "a"
    ).collect() == [
        (
            "a",
            "N/A Ash",
            "N/A",
            "1990-05",
            "This patient has 1 immunization(s) recorded and received the influenza vaccine.",
            "This patient has 2 vital sign observation(s) recorded in the dataset.",
        )
    ]


def test_staged_names_are_json_encoded_unless_plain_names_is_set(spark):
    raw_df = make_raw_df(
        spark, PATIENT, patient("a", name=[{"family": None, "given": ["Jo", "Ann"]}])
    )
    name_columns = ["family_name", "given_name"]
    assert collect_sorted_rows(stage(raw_df, PATIENT), *name_columns) == [
        ("null", '"Jo"')
    ]
    assert collect_sorted_rows(
        stage(raw_df, PATIENT, plain_names=True), *name_columns
    ) == [(None, "Jo")]
