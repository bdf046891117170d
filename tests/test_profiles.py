"""Tests for validation against FHIR structure rules. Invalid resources are synthetic."""

from pyspark.sql import functions as F

from chartlake.quality import profiles, queries
from tests.support.records import export_lines
from tests.support.results import query_reference_rows, collect_sorted_rows

VALID_OBSERVATION = {
    "resourceType": "Observation",
    "id": "o1",
    "status": "final",
    "_status": {"extension": [{"url": "urn:example:origin", "valueCode": "typed"}]},
    "code": {"coding": [{"system": "http://loinc.org", "code": "2093-3"}]},
    "subject": {"reference": "Patient/p/_history/2"},
    "effectiveDateTime": "2024-05",
    "valueQuantity": {"value": 180.5, "unit": "mg/dL"},
    "identifier": [{"period": {"start": "2024-05-02T10:00:00Z", "end": "2024-05"}}],
}
ENCOUNTER = {
    "resourceType": "Encounter",
    "id": "e",
    "status": "finished",
    "class": {"code": "AMB"},
}
ALLERGY = {
    "resourceType": "AllergyIntolerance",
    "patient": {"reference": "Patient/p"},
    "clinicalStatus": {"coding": [{"code": "banana"}]},
}
REVERSED_PERIOD = {"start": "2024-05-02T10:00:00-04:00", "end": "2024-05-02T11:00:00Z"}


def make_extension(**value: dict) -> dict:
    return {"extension": [{"url": "urn:example:part", **value}]}


def make_nested_extension(depth: int, extension: dict) -> dict:
    for _ in range(depth):
        extension = {"url": "urn:example:part", "extension": [extension]}
    return extension


# Each case is (overrides to VALID_OBSERVATION, path, rule) and causes exactly one violation.
VIOLATION_CASES = [
    ({"status": "done"}, "status", "code_not_allowed"),
    ({"resourceType": "Patient"}, "resourceType", "code_not_allowed"),
    ({"colour": "red"}, "colour", "unknown_element"),
    ({"valueString": "high"}, "value[x]", "several_choices"),
    ({"dataAbsentReason": {"text": "lost"}}, "value[x]", "excluded_element"),
    ({"valueQuantity": {"code": "mg"}}, "valueQuantity.system", "missing_element"),
    (
        {"referenceRange": [{"id": "r"}]},
        "referenceRange[0].low|high|text",
        "missing_element",
    ),
    ({"category": {"text": "lab"}}, "category", "expected_list"),
    ({"code": [{"text": "lab"}]}, "code", "unexpected_list"),
    ({"issued": None}, "issued", "null_value"),
    ({"note": []}, "note", "empty_value"),
    ({"method": {}}, "method", "empty_value"),
    ({"id": "no spaces"}, "id", "bad_format"),
    ({"effectiveDateTime": "2023-02-29"}, "effectiveDateTime", "bad_format"),
    ({"effectiveDateTime": "2024-05-01T10:00:00"}, "effectiveDateTime", "bad_format"),
    ({"valueQuantity": {"value": "72"}}, "valueQuantity.value", "wrong_kind"),
    ({"subject": {"reference": "Encounter/e"}}, "subject.reference", "bad_reference"),
    ({"component": [{"valueString": "a"}]}, "component[0].code", "missing_element"),
    (
        {"code": {"coding": [{"code": "a"}, {"code": " b"}]}},
        "code.coding[1].code",
        "bad_format",
    ),
    ({"contained": [{"colour": "red"}]}, "contained[0]", "unknown_resource_type"),
    (
        {"contained": [VALID_OBSERVATION | {"status": "done"}]},
        "contained[0].status",
        "code_not_allowed",
    ),
    ({"contained": [ENCOUNTER | {"id": "no spaces"}]}, "contained[0].id", "bad_format"),
    ({"contained": [ALLERGY]}, "contained[0].clinicalStatus", "code_not_allowed"),
    (
        make_extension(valueTiming={"colour": "red"}),
        "extension[0].valueTiming.colour",
        "unknown_element",
    ),
    (
        make_extension(valuePeriod=REVERSED_PERIOD),
        "extension[0].valuePeriod",
        "ends_before_start",
    ),
    ({"specimen": {"reference": "Patient/p"}}, "specimen.reference", "bad_reference"),
    (
        {"extension": [make_nested_extension(5, {"valueBoolean": True})]},
        "extension[0]." * 6 + "url",
        "missing_element",
    ),
]


def test_each_violation_is_reported_once_with_its_path(spark):
    lines_df = export_lines(
        spark,
        Observation=[
            *[VALID_OBSERVATION | overrides for overrides, _, _ in VIOLATION_CASES],
            "{cut",
            VALID_OBSERVATION,
            "",
        ],
        Spaceship=[{"id": "s"}],
        Encounter=[ENCOUNTER],
        Location=[
            {"resourceType": "Location", "position": {"longitude": 1, "latitude": 2.5}}
        ],
    )
    expected = [
        (n, f"Observation.{path}", rule)
        for n, (_, path, rule) in enumerate(VIOLATION_CASES, 1)
    ]
    expected.append((len(VIOLATION_CASES) + 1, "Observation", "malformed"))
    expected.append((len(VIOLATION_CASES) + 4, "Spaceship", "unknown_resource_type"))
    assert (
        collect_sorted_rows(profiles.violations(lines_df), "line_id", "path", "rule")
        == expected
    )


def test_violation_summary_matches_reference_query(spark, awkward_data):
    reference_sql = """
        SELECT resource_type || '.' || name, 'missing_element',
            count(*) FILTER (NOT json_exists(doc, name)),
            min(line_id) FILTER (NOT json_exists(doc, name))
        FROM exported,
            unnest(['status', if(resource_type = 'Immunization', 'vaccineCode', 'code')]) t (name)
        WHERE resource_type != 'Patient' GROUP BY 1
        UNION ALL
        SELECT 'Observation', 'malformed', count(*), min(line_id) FROM judged_lines
        WHERE resource_type = 'Observation' AND fault = 'malformed'
        UNION ALL
        SELECT 'Observation.component.valueQuantity.unit', 'null_value', count(*), min(line_id)
        FROM exported WHERE 'NULL' IN json_type(doc, '$.component[*].valueQuantity.unit')
    """
    summary_df = queries.profile_violation_summary(spark, awkward_data)
    actual = collect_sorted_rows(
        summary_df, "element", "rule", "lines", "first_line_id"
    )
    reference_by_key = {
        row[:2]: row for row in query_reference_rows(reference_sql, awkward_data)
    }
    expected = sorted(row for row in reference_by_key.values() if row[2] > 0)
    assert {rule for _, rule, _, _ in expected} == {
        "missing_element",
        "malformed",
        "null_value",
    }
    assert [row for row in actual if row[:2] in reference_by_key] == expected
    assert summary_df.filter(F.col("violations") < F.col("lines")).isEmpty()
