"""Builders for synthetic FHIR resources, export lines and change feed messages."""

import json
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.operators.frames import literal_frame
from chartlake.plans.staging import stage
from chartlake.resources import CLINICAL_TYPES, ResourceType
from chartlake.sources.data_folder import SCHEMAS

NOON = "2024-05-01T12:00:00Z"
SENT_AT = datetime(2024, 5, 1, 13, tzinfo=UTC)


def concept(code: str | None, display: str | None = None) -> dict:
    return {"coding": [{"code": code, "display": display}]}


def patient(id: str, **members) -> dict:
    return {"resourceType": "Patient", "id": id, **members}


def immunization(
    id: str,
    owner: str,
    code: str | None = "140",
    display: str | None = None,
    at=NOON,
    **members,
) -> dict:
    return {
        "resourceType": "Immunization",
        "id": id,
        "patient": {"reference": f"Patient/{owner}"},
        "vaccineCode": concept(code, display),
        "occurrenceDateTime": at,
        **members,
    }


def observation(
    id: str,
    owner: str,
    code: str = "2093-3",
    at=NOON,
    kind: str = "laboratory",
    **members,
) -> dict:
    return {
        "resourceType": "Observation",
        "id": id,
        "subject": {"reference": f"Patient/{owner}"},
        "category": [concept(kind)],
        "code": concept(code),
        "effectiveDateTime": at,
        **members,
    }


def vital_sign(id: str, owner: str, at=NOON, **members) -> dict:
    return observation(id, owner, "pulse", at, "vital-signs", **members)


def report(id: str, owner: str, at=NOON, **members) -> dict:
    return {
        "resourceType": "DiagnosticReport",
        "id": id,
        "subject": {"reference": f"Patient/{owner}"},
        "code": concept("panel"),
        "effectiveDateTime": at,
        **members,
    }


def refers_to(target: str) -> dict:
    return {"reference": target}


def quantity(value, unit: str | None = "mg/dL") -> dict:
    return {"valueQuantity": {"value": value, "unit": unit}}


def version(version_id: int) -> dict:
    return {"meta": {"versionId": str(version_id)}}


def to_json_text(resource: dict | str) -> str:
    return resource if isinstance(resource, str) else json.dumps(resource)


def make_raw_row(resource: dict, resource_type: ResourceType) -> tuple:
    extracted = [
        _extract_json_path(resource, path) for path in resource_type.extracted.values()
    ]
    return resource["id"], *extracted, to_json_text(resource)


def make_raw_df(
    spark: SparkSession, resource_type: ResourceType, *resources: dict
) -> DataFrame:
    rows = [make_raw_row(resource, resource_type) for resource in resources]
    return literal_frame(spark, rows, resource_type.schema.toNullable().toDDL())


def make_staged_df(
    spark: SparkSession, resource_type: ResourceType, *resources: dict
) -> DataFrame:
    return stage(make_raw_df(spark, resource_type, *resources), resource_type)


def make_export_rows(files: Mapping[str, Iterable[dict | str]]) -> list[tuple]:
    """Return one row per line, numbered from 1 across all files in input order."""
    lines = [
        (name, to_json_text(line))
        for name, content in files.items()
        for line in content
    ]
    return [(line_number, *line) for line_number, line in enumerate(lines, 1)]


def export_lines(
    spark: SparkSession, **lines_by_type: Iterable[dict | str]
) -> DataFrame:
    """Build an ``export_lines`` DataFrame with one chunk file per given resource type."""
    files = {f"{name}.000.ndjson": content for name, content in lines_by_type.items()}
    return literal_frame(spark, make_export_rows(files), SCHEMAS["export_lines"])


def write_export(folder: Path, files: Mapping[str, Iterable[dict | str]]) -> str:
    folder.mkdir(parents=True, exist_ok=True)
    for name, content in files.items():
        (folder / name).write_bytes(
            "".join(f"{to_json_text(line)}\n" for line in content).encode()
        )
    return str(folder)


def upsert(
    message_id: int, resource: dict, version_id: int = 1, sent_at: datetime = SENT_AT
) -> tuple:
    resource_key = resource["resourceType"], resource["id"]
    return (
        message_id,
        sent_at,
        *resource_key,
        version_id,
        "upsert",
        to_json_text(resource),
    )


def delete(message_id: int, resource_type: str, id: str, version_id: int) -> tuple:
    return message_id, SENT_AT, resource_type, id, version_id, "delete", None


def make_feed_df(spark: SparkSession, *messages: tuple) -> DataFrame:
    return literal_frame(spark, messages, SCHEMAS["resource_feed"])


def write_table(path: Path, table_name: str, rows: Sequence[tuple]) -> None:
    """Write the rows to a single Parquet file using the named table's schema."""
    declared_schema = SCHEMAS[table_name]
    spark_schema = (
        StructType.fromDDL(declared_schema)
        if isinstance(declared_schema, str)
        else declared_schema
    )
    schema = to_arrow_schema(spark_schema)
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema), path
    )


def write_data_folder(folder: Path, *resources: dict, **tables: Sequence[tuple]) -> str:
    """Write a data folder with ``resources`` in the raw tables. Unspecified tables are empty."""
    raw_tables = {
        t.table: [make_raw_row(r, t) for r in resources if r["resourceType"] == t.name]
        for t in CLINICAL_TYPES
    }
    for name in SCHEMAS:
        write_table(
            folder / f"{name}.parquet", name, (raw_tables | tables).get(name, [])
        )
    return str(folder)


def _extract_json_path(value, path: str) -> str | None:
    for segment in path.replace("[0]", ".0").split("."):
        if segment == "0":
            value = value[0] if isinstance(value, list) and value else None
        else:
            value = value.get(segment) if isinstance(value, dict) else None
    return value if value is None or isinstance(value, str) else json.dumps(value)
