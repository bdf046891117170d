"""Tests for dimension, fact and staging models, using synthetic data and hand-computed results."""

from chartlake.plans import queries
from tests.support.records import (
    NOON,
    concept,
    delete,
    make_export_rows,
    immunization,
    observation,
    patient,
    quantity,
    refers_to,
    report,
    upsert,
    version,
    vital_sign,
)
from tests.support.results import utc


def test_component_index_is_preserved_when_non_numeric_components_are_dropped(
    result_of,
):
    components = [
        {"code": concept("quoted"), **quantity("120")},
        {"code": concept("diastolic"), **quantity(80, "mmHg")},
        quantity(-1.5, None),
    ]
    noon = utc(NOON)
    assert result_of(
        queries.fact_measurement,
        vital_sign("o1", "a", component=components, **quantity(60, "/min")),
        observation("o2", "a", valueString="high"),
        observation(
            "o3", "a", at="never", subject=refers_to("urn:uuid:a"), **quantity(0)
        ),
    ) == [
        ("o1", 0, "a", "vital-signs", "pulse", noon, 60, "/min"),
        ("o1", 2, "a", "vital-signs", "diastolic", noon, 80, "mmHg"),
        ("o1", 3, "a", "vital-signs", None, noon, -1.5, None),
        ("o3", 0, "", "laboratory", "2093-3", None, 0, "mg/dL"),
    ]


def test_fact_encounter_combines_observations_and_reports_and_uses_min_patient_id(
    result_of,
):
    first_ref = refers_to("Encounter/e1")
    second_ref = refers_to("Encounter/e2/_history/1")
    assert result_of(
        queries.fact_encounter,
        vital_sign("o1", "b", "2024-05-02", encounter=first_ref),
        observation("o2", "", at=None, encounter=first_ref),
        report("r1", "a", "2024-05", encounter=first_ref),
        report("r2", "", "unknown", encounter=second_ref, code=concept("2093-3")),
        observation("o3", "a", encounter=refers_to("e1")),
        observation("o4", "a"),
    ) == [
        ("e1", "a", utc("2024-05-01"), utc("2024-05-02"), 2, 1, 1, True),
        ("e2", None, None, None, 0, 1, 0, False),
    ]


def test_dim_code_counts_distinct_resources_and_all_display_occurrences(result_of):
    def make_concept(*entries: tuple) -> dict:
        return {
            "coding": [
                dict(zip(("system", "code", "display"), entry)) for entry in entries
            ]
        }

    assert result_of(
        queries.dim_code,
        immunization(
            "i1", "a", vaccineCode=make_concept(("s", "1", "one"), ("s", "1", "one"))
        ),
        report(
            "r1",
            "a",
            code=make_concept(("s", None, "none"), ("s", "1", "One"), ("s", "2", "b")),
        ),
        report("r2", "a", code=make_concept(("s", "2", "B"), (None, "1", ""))),
        report("r3", "a", code=make_concept(("", "1", None))),
    ) == [
        ("", "1", None, 0, 2, 1),
        ("s", "1", "one", 2, 2, 1),
        ("s", "2", "B", 2, 2, 1),
    ]


def test_patient_history_closes_period_on_tracked_change_or_delete(result_of):
    relocated_patient = patient("a", gender="female", address=[{"city": "Dunwich"}])
    feed = [
        upsert(1, patient("a", gender="stale"), 2),
        upsert(2, patient("a", gender="female", birthDate="1970"), 3),
        upsert(4, relocated_patient, 4),
        upsert(3, patient("a", gender="outranked"), 4),
        delete(5, "Patient", "a", 6),
        delete(6, "Patient", "a", 7),
        *[upsert(7, relocated_patient, 9)] * 2,
        delete(8, "Patient", "b", 1),
        upsert(9, patient("c", name=[{"family": 'O"Hara'}]), 0),
    ]
    existing_patient = patient("a", gender="female", **version(2))
    assert result_of(queries.patient_history, existing_patient, resource_feed=feed) == [
        ("a", 2, 4, "female", None, None, False),
        ("a", 4, 6, "female", None, "Dunwich", False),
        ("a", 9, None, "female", None, "Dunwich", True),
        ("c", 0, None, None, 'O"Hara', None, True),
    ]


def test_fact_immunization_derives_season_and_age_from_utc_date(result_of):
    actual = result_of(
        queries.fact_immunization,
        patient("a", birthDate="2000-07-01"),
        immunization("i1", "a", at="2024-07-01T01:00:00+02:00"),
        immunization("i2", "a", at="2024-07-01"),
        immunization("i3", "a", at="1999-12-31"),
        immunization("i4", "unknown", at=None),
    )
    assert [row[3:5] for row in actual] == [
        (2023, 23),
        (2024, 24),
        (1999, None),
        (None, None),
    ]


def test_incremental_refresh_returns_only_changed_profiles(result_of):
    feed = [
        upsert(1, immunization("i1", "b")),
        upsert(2, patient("new")),
        delete(3, "Patient", "gone", 1),
        delete(4, "Observation", "o2", 5),
        upsert(5, observation("o3", "b")),
    ]
    assert result_of(
        queries.refresh_profiles_incrementally,
        *map(patient, ["a", "b", "gone", "same"]),
        immunization("i1", "a"),
        vital_sign("o1", "new"),
        vital_sign("o2", "same", **version(5)),
        vital_sign("o3", "b"),
        resource_feed=feed,
    ) == [
        ("a", "recounted", 1, 0, 0, 0),
        ("b", "recounted", 0, 1, 1, 0),
        ("gone", "removed", 0, 0, None, None),
        ("new", "added", None, None, 0, 1),
    ]


def test_allergy_without_manifestations_is_retained(result_of):
    patient_field = {"patient": refers_to("Patient/a")}
    reactions = [{}, {"manifestation": [concept("rash"), {}, concept("rash")]}]
    lines = [
        {"id": "x", "criticality": "no patient"},
        {"id": "x", **patient_field, "reaction": reactions},
        {"id": "x", **patient_field, "criticality": "repeated"},
        {
            "id": "y",
            **patient_field,
            "reaction": [{"manifestation": []}],
            "recordedDate": "2020",
        },
    ]
    export = make_export_rows({"AllergyIntolerance.000.ndjson": lines})
    assert result_of(queries.stg_allergy_reactions, export_lines=export) == [
        ("x", 2, 1, "a", None, None, None, None, "rash"),
        ("x", 2, 2, "a", None, None, None, None, None),
        ("x", 2, 3, "a", None, None, None, None, "rash"),
        ("y", 0, 0, "a", None, None, None, utc("2020-01-01"), None),
    ]


def test_device_without_patient_is_retained(result_of):
    lines = [
        {"id": "d1", "lotNumber": "007", "expirationDate": "2030-02"},
        {"id": "d2", "patient": refers_to("a"), "manufactureDate": "2020-02-30"},
        {"id": "d1", "lotNumber": "repeated"},
        {"id": ""},
    ]
    export = make_export_rows(
        {"Device.1.ndjson": lines, "Device.2.ndjson.tmp": [{"id": "d3"}]}
    )
    assert result_of(queries.stg_device, export_lines=export) == [
        ("d1", None, None, None, "007", None, None, utc("2030-02-01")),
        ("d2", "", None, None, None, None, None, None),
    ]
