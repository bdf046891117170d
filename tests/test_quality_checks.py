"""Test data quality checks on synthetic resources with hand-computed expected results."""

import math

from chartlake.quality import queries
from tests.support.records import (
    immunization,
    observation,
    patient,
    quantity,
    refers_to,
    report,
)


def test_invalid_references_are_classified_by_first_matching_rule(result_of):
    references = [
        "Patient/a",
        "a",
        "Patient/",
        "https://host/Patient/a",
        "Group/a",
        "patient/b",
    ]
    references += ["Patient/A", "Patient/b/_history/2", "Patient/a/", "Group/a"]
    events = [
        report(f"r{n}", "a", subject=refers_to(ref))
        for n, ref in enumerate(references, 1)
    ]
    actual = result_of(queries.check_patient_references, patient("a"), *events)
    assert [row[1:] for row in actual] == [
        ("Group/a", "wrong_type", 2, "r10"),
        ("Patient/", "no_patient_id", 1, "r3"),
        ("Patient/A", "unknown_patient", 1, "r7"),
        ("Patient/a/", "extra_path", 1, "r9"),
        ("Patient/b/_history/2", "unknown_patient", 1, "r8"),
        ("a", "no_patient_id", 1, "r2"),
        ("https://host/Patient/a", "no_patient_id", 1, "r4"),
        ("patient/b", "wrong_type", 1, "r6"),
    ]


def test_range_bounds_are_inclusive_and_unit_errors_take_precedence(result_of):
    readings = {
        "on_low": ("mass", 1, "kg"),
        "on_high": ("mass", 300, "kg"),
        "low": ("mass", 0.5, "kg"),
        "high": ("mass", 301, "kg"),
        "capitals": ("mass", 301, "KG"),
        "no_unit": ("mass", 70, None),
        "quoted": ("mass", "999", "kg"),
        "unlimited": ("score", -5, "any"),
        "any_unit": ("score", 11, "any"),
        "no_range": ("other", 1e9, "kg"),
    }
    events = [
        observation(id, "a", code, **quantity(*q))
        for id, (code, *q) in readings.items()
    ]
    ranges = [("mass", "kg", 1.0, 300.0), ("score", None, math.nan, 10.0)]
    assert result_of(
        queries.check_clinical_ranges, *events, clinical_ranges=ranges
    ) == [
        ("any_unit", "a", "score", 11, "any", "too_high"),
        ("capitals", "a", "mass", 301, "KG", "wrong_unit"),
        ("high", "a", "mass", 301, "kg", "too_high"),
        ("low", "a", "mass", 0.5, "kg", "too_low"),
        ("no_unit", "a", "mass", 70, None, "wrong_unit"),
    ]


def test_lifetime_includes_utc_birth_and_death_dates(result_of):
    assert result_of(
        queries.check_events_in_lifetime,
        patient("a", birthDate="2000-03", deceasedDateTime="2020-01-01T23:00:00-02:00"),
        patient("swapped", birthDate="2010-01-10", deceasedDateTime="2010-01-01"),
        immunization("at_birth", "a", at="2000-03-01"),
        immunization("eve", "a", at="2000-03-01T00:30:00+01:00"),
        observation("last_day", "a", at="2020-01-02T23:59:59Z"),
        observation("untimed", "a", at="soon"),
        observation("stranger", "unknown", at="1800"),
        report("late", "a", at="2020-01-05"),
        report("both", "swapped", at="2010-01-04"),
    ) == [
        ("raw_diagnostic_report", "both", "swapped", "before_birth", 6),
        ("raw_diagnostic_report", "late", "a", "after_death", 3),
        ("raw_immunization", "eve", "a", "before_birth", 1),
    ]


def test_duplicate_events_match_on_table_patient_code_and_timestamp(result_of):
    assert result_of(
        queries.double_entered_events,
        immunization("i10", "a"),
        immunization("i2", "a", at="2024-05-01T14:00:00+02:00"),
        immunization("i3", "a", status="not-done"),
        immunization("i4", "a", at="2024-05-01T12:00:01Z"),
        immunization("i5", "b"),
        observation("o1", "a", "140"),
        *(immunization(f"uncoded{n}", "a", code=None) for n in (1, 2)),
        *(observation(f"nobody{n}", "") for n in (1, 2)),
        *(observation(f"untimed{n}", "a", at=None) for n in (1, 2)),
    ) == [("raw_immunization", "i2", "i10", 3), ("raw_immunization", "i3", "i10", 3)]


def test_distinguishes_partial_from_unparseable_dates(result_of):
    times = [None, "2024-02-29", "2024-02-29T10:00:00.5-03:00"]
    times += ["2024", "2024-13", "2023-02-29", "", " 2024-05-01", "2024-05-01T10:00"]
    events = [report(f"r{n}", "a", event_time) for n, event_time in enumerate(times)]
    person = patient("a", birthDate="1970-06", deceasedDateTime="31/12/2020")
    assert [
        row[1:] for row in result_of(queries.check_dates_readable, person, *events)
    ] == [
        ("r3", "effectiveDateTime", "2024", "partial"),
        *((f"r{n}", "effectiveDateTime", times[n], "unreadable") for n in range(4, 9)),
        ("a", "birthDate", "1970-06", "partial"),
        ("a", "deceasedDateTime", "31/12/2020", "unreadable"),
    ]


def test_measurement_jumps_use_previous_positive_reading_with_same_unit(result_of):
    values = [(10, "kg"), (49, "kg"), (49_000, "g"), (0, "kg"), (245, "kg"), (49, "kg")]
    readings = [
        observation(f"o{day}", "a", "mass", f"2024-05-0{day}", **quantity(*value))
        for day, value in enumerate(values, 1)
    ]
    jumps = result_of(queries.check_measurement_jumps, *readings)
    assert [(row[0], *row[-3:]) for row in jumps] == [
        ("o5", 245, "o2", 49),
        ("o6", 49, "o5", 245),
    ]
