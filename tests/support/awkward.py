"""Generate a small data folder in which most rows are edge cases.

All data is synthetic, and much of it is deliberately corrupted. Fields have low cardinality so
that ties, duplicates, cycles and collisions are frequent.
"""

import json
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

from chartlake.resources import CLINICAL_TYPES
from tests.support.records import make_export_rows, make_raw_row, write_data_folder

ABSENT = object()

# The last two IDs sort differently by code point than by UTF-16 code unit.
EDGE_CASE_PATIENT_IDS = [
    "a0",
    "A0",
    "a0 ",
    "b1",
    "c2",
    "d7",
    "e8",
    "f9",
    "é3",
    "ｚ",
    "😀",
]
VALID_TIMESTAMPS = [
    "2024-05-01T23:30:00-04:00",
    "2024-05-02T03:30:00Z",
    "2024-05-02T05:30:00+02:00",
    "2024-05-01T10:00:00.25",
    "2024-05-01T10:00:00.123456789+05:30",
    "2024-05-01",
    "2024-05-02",
    "2024-05",
    "2024",
    "2024-07-01T00:00:00Z",
    "2024-07-01T01:00:00+02:00",
    "2023-10-09T08:00:00",
    "2006-07-01",
    "2006-07-02",
    "1969-12-31T23:59:59.5Z",
    "1959-07-01T23:00:00-05:00",
    "1582-10-10",
    "9999-12-31T10:00:00Z",
]
NEXT_DAY_TIMESTAMP = datetime(2024, 5, 3, 3, 30, tzinfo=UTC)
INVALID_TIMESTAMPS = [
    "",
    "unknown",
    "T10",
    "2023-02-29",
    "0000",
    "2024-13",
    "2024-5-1",
    " 2024-05-01",
    "2024-05-01\n",
    "2024-05-01 10:00:00",
    "2024-05-01T10:00",
    "2024-05-01T24:00:00Z",
    "2024-05-01T23:59:60Z",
    "2024-05-01T10:00:00+0200",
]
INVALID_JSON_OBJECTS = [
    "[]",
    "null",
    "7",
    '"text"',
    "<html>502</html>",
    "{'id': 'r1'}",
    '{"id": NaN}',
]
BLANK_LINES = ["", " ", "\t", " \r"]
CODES = ["2093-3", "2093-3", "2089-1", "2571-8", "pulse", "weight", "2093-3 ", ""]
IGNORED_FILE_NAMES = [
    "log.ndjson",
    "Patient.ndjson",
    "patient.000.ndjson",
    "Patient.000.ndjson.tmp",
    "Patient.000.ndjson.gz",
    "Patient.0a.ndjson",
    "_Patient.000.ndjson",
    "notes 100%+[é].txt",
]


class _EdgeCaseGenerator(random.Random):
    def spoiled(self, value):
        """Return ``value``, occasionally replacing it with ``ABSENT``, null or an invalid value."""
        if self.random() < 0.88:
            return value
        invalid_values = (
            [[], {}, "text", [value]] if isinstance(value, list | dict) else ["", 140]
        )
        return self.choice([ABSENT, None, *invalid_values])

    def object(self, **members) -> dict:
        fuzzed_fields = {name: self.spoiled(value) for name, value in members.items()}
        return {
            name: value for name, value in fuzzed_fields.items() if value is not ABSENT
        }

    def some(self, factory, max_count: int = 3) -> list:
        return [factory() for _ in range(self.randint(1, max_count))]

    def time(self) -> str:
        return self.choice(
            VALID_TIMESTAMPS if self.random() < 0.85 else INVALID_TIMESTAMPS
        )

    def reference(self, type_name: str, ids: list[str]) -> dict:
        id = self.choice(ids)
        standard_ref = f"{type_name}/{id}"
        edge_case_refs = [
            f"{standard_ref}/_history/2",
            f"https://host.example/{standard_ref}",
            f"urn:uuid:{id}",
            id,
            "",
        ]
        edge_case_refs += [
            f"Group/{id}",
            f"{type_name}/",
            f"{type_name}/nobody",
            "/",
            f"/{id}",
        ]
        return self.object(
            reference=(
                standard_ref if self.random() < 0.8 else self.choice(edge_case_refs)
            )
        )

    def concept(self, codes: list[str], displays=("one", "One", "")) -> dict:
        def make_coding() -> dict:
            system = self.choice("st")
            display = self.choice(displays)
            return self.object(system=system, code=self.choice(codes), display=display)

        return self.object(coding=self.some(make_coding))

    def quantity(self) -> dict:
        values = [
            40,
            100,
            100.5,
            180.25,
            300,
            700,
            -1,
            1e3,
            2.5e-7,
            "72",
            "<72",
            True,
            [5],
        ]
        return self.object(
            value=self.choice(values), unit=self.choice(["mg/dL"] * 4 + ["mg/dl"])
        )

    def members(self, type_name: str) -> dict:
        patient_ref = self.reference("Patient", EDGE_CASE_PATIENT_IDS)
        event_fields = {
            "subject": patient_ref,
            "code": self.concept(CODES),
            "effectiveDateTime": self.time(),
            "encounter": self.reference("Encounter", _make_ids(12)),
        }
        match type_name:
            case "Patient":
                return self.demographics()
            case "Immunization":
                displays = [
                    "INFLUENZA, seasonal",
                    "Parainfluenza",
                    "Tetanus",
                    "tetanus",
                    "😀",
                    "ｚ",
                ]
                return {
                    "patient": patient_ref,
                    "vaccineCode": self.concept(["140", "08", "8", "115"], displays),
                    "occurrenceDateTime": self.time(),
                    "location": self.reference("Location", _make_ids(16)),
                    "lotNumber": self.choice(["L1", "L2", "l2"]),
                }
            case "Observation":
                categories = ["vital-signs", "vital-signs", "laboratory", "Vital-Signs"]
                return event_fields | {
                    "category": self.some(lambda: self.concept(categories), 2),
                    "valueQuantity": self.quantity(),
                    "component": self.some(
                        lambda: self.object(
                            code=self.concept(CODES), valueQuantity=self.quantity()
                        )
                    ),
                }
            case "DiagnosticReport":
                results = self.some(
                    lambda: self.reference("Observation", _make_ids(20)), 4
                )
                category = [self.concept(["vital-signs"])]
                return event_fields | {"result": results, "category": category}
            case "AllergyIntolerance":
                return {
                    "patient": patient_ref,
                    "code": self.concept(["egg", "latex"]),
                    "clinicalStatus": self.concept(["active", "resolved"]),
                    "criticality": self.choice(["low", "high"]),
                    "recordedDate": self.time(),
                    "reaction": self.some(
                        lambda: self.object(
                            manifestation=self.some(lambda: self.concept(["rash"]))
                        )
                    ),
                }
            case "Device":
                return {
                    "patient": patient_ref,
                    "manufactureDate": self.time(),
                    "expirationDate": self.time(),
                    "type": self.concept(["pump"]),
                    "lotNumber": "007",
                }
        return {
            "name": self.choice(["North", "South"]),
            "partOf": self.reference("Location", _make_ids(14)),
            "managingOrganization": self.object(
                display=self.choice(["Trust", "Board"])
            ),
        }

    def demographics(self) -> dict:
        names = ["Ash", 'O"Neil', "back\\slash", "tab\there", "a/b", " Zoë ", "😀"]

        def make_link() -> dict:
            link_type = self.choice(["replaced-by", "replaced-by", "seealso"])
            return self.object(
                other=self.reference("Patient", EDGE_CASE_PATIENT_IDS), type=link_type
            )

        def make_identifier() -> dict:
            return self.object(
                system=self.choice("st"), value=self.choice(_make_ids(12))
            )

        return {
            "name": self.some(
                lambda: self.object(family=self.choice(names), given=names[:2]), 2
            ),
            "gender": self.choice(["female", "male", "MALE"]),
            "birthDate": self.time(),
            "deceasedDateTime": self.choice([ABSENT, ABSENT, self.time()]),
            "deceasedBoolean": self.choice([ABSENT, ABSENT, False, True]),
            "address": [self.object(city=self.choice(["Elm", "Oak"]))],
            "identifier": self.some(make_identifier),
            "link": self.some(make_link, 2),
        }

    def resource(self, type_name: str, id: str) -> dict:
        versions = ["1", "2", "3", "03", "10", "v2", "-1", "9" * 19]
        return self.object(
            resourceType=type_name,
            id=id,
            meta=self.object(versionId=self.choice(versions), lastUpdated=self.time()),
            status=self.choice(["final", "completed", "entered-in-error"]),
            Status="differs in case",
            **self.members(type_name),
        )

    def spelling(self, resource: dict) -> str:
        """Serialize the resource with random formatting, occasionally as an invalid JSON object."""
        ensure_ascii = self.random() < 0.5
        sort_keys = self.random() < 0.3
        text = json.dumps(resource, ensure_ascii=ensure_ascii, sort_keys=sort_keys)
        if self.random() < 0.08:
            malformed = [
                text[:-9],
                f"{text} x",
                text * 2,
                f"{text},{text}",
                f"[{text}]",
            ]
            return self.choice(
                [
                    *malformed,
                    f"{text[:-1]},}}",
                    f"{text}]",
                    *INVALID_JSON_OBJECTS,
                    *BLANK_LINES,
                ]
            )
        duplicate_keys_prefix = '{"id": "first", "status": "first", "subject": {"reference": "Patient/b1"}, '
        return self.choice(
            [text, text, text, f"\t {text} \r", duplicate_keys_prefix + text[1:]]
        )

    def message(self, message_id: int) -> tuple:
        type_name = self.choice(
            [t.name for t in CLINICAL_TYPES] + ["Observation"] * 2 + ["Device"]
        )
        id = self.choice(
            [*EDGE_CASE_PATIENT_IDS, "nobody"]
            if type_name == "Patient"
            else _make_ids(260)[::4]
        )
        operation = self.choice(["upsert"] * 8 + ["delete"] * 2 + ["patch", "Upsert"])
        has_payload = self.random() < (0.2 if operation == "delete" else 0.97)
        payload = self.spelling(self.resource(type_name, id)) if has_payload else None
        sent_at = NEXT_DAY_TIMESTAMP + timedelta(microseconds=self.randint(0, 1))
        return (
            message_id,
            sent_at,
            type_name,
            id,
            self.choice([1, 1, 2, 3, 4]),
            operation,
            payload,
        )


def write_edge_case_folder(folder: Path, seed: int = 0) -> str:
    generator = _EdgeCaseGenerator(seed)
    ids_by_type = {"Patient": EDGE_CASE_PATIENT_IDS, "Observation": _make_ids(240)}
    tables, files = {}, {}
    for resource_type in CLINICAL_TYPES:
        resources = {
            id: generator.resource(resource_type.name, id)
            for id in ids_by_type.get(resource_type.name, _make_ids(90))
        }
        tables[resource_type.table] = []
        for id, resource in resources.items():
            row = dict(
                zip(
                    resource_type.columns,
                    make_raw_row(resource | {"id": id}, resource_type),
                )
            )
            if "patient_reference" in row:
                row["patient_reference"] = row["patient_reference"] or ""
            row["resource"] = generator.spelling(resource)
            tables[resource_type.table].append(tuple(row.values()))

        exported_ids = [*resources, "new1", "new2", "new3"]
        for chunk in ("000", "9", "10"):
            sampled_ids = generator.choices(exported_ids, k=len(exported_ids) // 2)
            lines = [
                resources.get(id) if generator.random() < 0.4 else None
                for id in sampled_ids
            ]
            lines = [
                line or generator.resource(resource_type.name, id)
                for id, line in zip(sampled_ids, lines)
            ]
            files[f"{resource_type.name}.{chunk}.ndjson"] = map(
                generator.spelling, lines
            )

    for name in ("AllergyIntolerance", "Device"):
        lines = [
            generator.resource(name, id)
            for id in generator.choices(_make_ids(25), k=40)
        ]
        files[f"{name}.000.ndjson"] = map(generator.spelling, lines)
    for name in IGNORED_FILE_NAMES:
        files[name] = [generator.resource("Patient", "stray"), "", "cut {"]

    messages = [generator.message(message_id) for message_id in range(500)]
    messages += generator.choices(messages, k=60)
    generator.shuffle(messages)
    return write_data_folder(
        folder,
        **tables,
        export_lines=generator.sample(lines := make_export_rows(files), len(lines)),
        resource_feed=messages,
        raw_location=[
            (id, json.dumps(generator.resource("Location", id))) for id in _make_ids(14)
        ],
        value_sets=[
            (generator.choice("xyz"), generator.choice([*CODES, None]))
            for _ in range(20)
        ],
        clinical_ranges=[
            ("2093-3", "mg/dL", 100.0, 300.0),
            ("2089-1", None, None, 100.0),
            ("2571-8", "mg/dl", float("nan"), float("nan")),
            ("pulse", None, 40.0, None),
            ("weight", "mg/dL", 500.0, 50.0),
        ],
    )


def _make_ids(count: int) -> list[str]:
    return [f"r{i}" for i in range(count)]
