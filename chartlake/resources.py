"""FHIR resource types that have raw tables: the four clinical types and Location."""

from dataclasses import dataclass

from pyspark.sql.types import StringType, StructField, StructType

CODE_PATH = "code.coding[0].code"
CATEGORY_PATH = "category[0].coding[0].code"
VACCINE_CODING_PATH = "vaccineCode.coding[0]"


@dataclass(frozen=True, eq=False)
class ResourceType:
    """A FHIR resource type and the schema of its raw table.

    A raw table holds the key, the ``extracted`` columns (column name to JSON path) and the full
    resource as a JSON string. The extracted columns let common filters run without parsing JSON.
    """

    name: str
    source: str
    extracted: dict[str, str]
    time_path: str | None = None

    @property
    def table(self) -> str:
        return f"raw_{self.source}"

    @property
    def staging_model(self) -> str:
        return f"stg_{self.source}"

    @property
    def key(self) -> str:
        return f"{self.source}_id"

    @property
    def sort_column(self) -> str:
        """The column that each loaded file is sorted by, so filters on it can skip most data."""
        return "code" if "code" in self.extracted else self.key

    @property
    def columns(self) -> list[str]:
        return [self.key, *self.extracted, "resource"]

    @property
    def schema(self) -> StructType:
        required = {self.key, "patient_reference", "resource"}
        return StructType(
            [StructField(c, StringType(), c not in required) for c in self.columns]
        )


PATIENT = ResourceType("Patient", "patient", {})
IMMUNIZATION = ResourceType(
    "Immunization",
    "immunization",
    {"patient_reference": "patient.reference"},
    time_path="occurrenceDateTime",
)
OBSERVATION = ResourceType(
    "Observation",
    "observation",
    {
        "patient_reference": "subject.reference",
        "category": CATEGORY_PATH,
        "code": CODE_PATH,
    },
    time_path="effectiveDateTime",
)
REPORT = ResourceType(
    "DiagnosticReport",
    "diagnostic_report",
    {"patient_reference": "subject.reference", "code": CODE_PATH},
    time_path="effectiveDateTime",
)
LOCATION = ResourceType("Location", "location", {})

EVENT_TYPES = (IMMUNIZATION, OBSERVATION, REPORT)
CLINICAL_TYPES = (PATIENT, *EVENT_TYPES)
