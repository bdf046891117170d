"""Tests for patient merging and linkage, using synthetic records and hand-computed results."""

from chartlake.identity import queries
from tests.support.records import (
    immunization,
    observation,
    patient,
    refers_to,
    report,
    vital_sign,
)


def link(target_id: str, link_type: str = "replaced-by") -> dict:
    return {"type": link_type, "other": refers_to(f"Patient/{target_id}")}


def patient_with_identifiers(id: str, *identifiers: tuple) -> dict:
    return patient(
        id, identifier=[dict(zip(("system", "value"), pair)) for pair in identifiers]
    )


def test_merge_follows_only_first_replacement_and_resolves_cycles_to_null(result_of):
    assert result_of(
        queries.resolve_merged_patients,
        patient("a", link=[link("loop", "seealso"), link("b"), link("loop")]),
        patient("b", link=[link("c")]),
        patient("c"),
        patient("dangling", link=[link("unknown"), link("c")]),
        patient("into", link=[link("loop")]),
        patient("loop", link=[link("loop")]),
        *(
            immunization(f"i-{patient_id}", patient_id)
            for patient_id in ("a", "c", "loop", "unknown")
        ),
    ) == [
        ("a", "c", 2, 2),
        ("b", "c", 1, 2),
        ("c", "c", 0, 2),
        ("dangling", "dangling", 0, 0),
        ("into", None, None, None),
        ("loop", None, None, None),
    ]


def test_links_patients_transitively_on_exact_match_of_complete_identifiers(result_of):
    records = (
        patient_with_identifiers("a", ("mrn", "1"), ("mrn", "1"), ("", "9")),
        patient_with_identifiers("b", ("ssn", "2"), ("mrn", "")),
        patient_with_identifiers("c", ("ssn", "2"), ("mrn", "1")),
        patient_with_identifiers("d", ("MRN", "1"), ("", "9"), ("mrn", "")),
        immunization("i1", "a"),
        vital_sign("o1", "b"),
        vital_sign("o2", "c"),
        observation("o3", "c"),
        report("r1", "unknown"),
    )
    expected_links = [("a", "a", 3), ("b", "a", 3), ("c", "a", 3), ("d", "d", 1)]
    assert result_of(queries.link_patient_identities, *records) == expected_links
    assert result_of(queries.person_profile, *records) == [
        ("a", 3, 1, 2, 0),
        ("d", 1, 0, 0, 0),
    ]
