"""Column-level lineage from every model to its source columns, loads and input files."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.ingest.load import STORED_OUTCOMES, build_audit_rows, audit_table
from chartlake.ingest.screening import REJECTED_OUTCOMES
from chartlake.operators.frames import literal_frame, union_all
from chartlake.plans import staging
from chartlake.plans.models import Models
from chartlake.resources import (
    CLINICAL_TYPES,
    IMMUNIZATION,
    OBSERVATION,
    PATIENT,
    REPORT,
    ResourceType,
)
from chartlake.sources.warehouse import Warehouse

LINEAGE_TABLE = "model_lineage"

_REPORT_SELECTION_INPUTS = {
    REPORT: ["diagnostic_report_id", "patient_reference", "effective_at"],
    OBSERVATION: ["patient_reference", "code", "effective_at"],
}

# For each mart column, the staging columns used to derive or filter its values.
MART_INPUTS: dict[str, dict[str, dict[ResourceType, list[str]]]] = {
    "mart_immunization_stats": {
        "patients_with_influenza_vaccine": {
            IMMUNIZATION: ["patient_reference", "cvx_code", "vaccine_display"]
        },
        "top_5_vaccines": {IMMUNIZATION: ["cvx_code", "vaccine_display"]},
    },
    "mart_vital_signs_per_patient": {
        "avg_vital_signs_per_patient": {OBSERVATION: ["patient_reference", "category"]},
    },
    "mart_recent_cholesterol_report_per_patient": {
        "patient_id": _REPORT_SELECTION_INPUTS,
        "diagnostic_report_id": _REPORT_SELECTION_INPUTS,
        "effective_at": _REPORT_SELECTION_INPUTS,
        "code": _REPORT_SELECTION_INPUTS
        | {REPORT: [*_REPORT_SELECTION_INPUTS[REPORT], "code"]},
        "resource": _REPORT_SELECTION_INPUTS
        | {REPORT: [*_REPORT_SELECTION_INPUTS[REPORT], "resource"]},
    },
    "mart_patient_profile": {
        **{
            column: {PATIENT: [column]}
            for column in ["patient_id", *staging.FIELDS[PATIENT]]
        },
        "immunization_count": {
            PATIENT: ["patient_id"],
            IMMUNIZATION: ["patient_reference"],
        },
        "vital_sign_observation_count": {
            PATIENT: ["patient_id"],
            OBSERVATION: ["patient_reference", "category"],
        },
    },
}

_WRITERS_SCHEMA = "source_table string, written_by array<string>"
_ORIGIN_SCHEMA = "model string, column_name string, source_table string, source_column string, json_path string"


def iter_column_lineage() -> Iterator[tuple[str, str, str, str, str]]:
    """Yield (model, column, raw table, raw column, JSON path) for each column dependency.

    Raw and staging lineage is derived from the same declarations that build those models.
    """
    for resource in CLINICAL_TYPES:
        for column in resource.columns:
            yield resource.table, column, *_origin(resource, column)
        for column in staging.get_staging_columns(resource):
            yield resource.staging_model, column, *_origin(resource, column)
    for mart, columns in MART_INPUTS.items():
        for column, inputs in columns.items():
            for resource, input_columns in inputs.items():
                yield from (
                    (mart, column, *_origin(resource, name)) for name in input_columns
                )


def backfill_load_audits(warehouse: Warehouse, load_id: str = "stored-tables") -> None:
    """Backfill missing audit tables from the raw tables' current data files."""
    writes = []
    file_name = F.substring_index(F.input_file_name(), "/", -1)
    for resource in CLINICAL_TYPES:
        if not warehouse.exists(audit_table(resource)):
            rows = warehouse.read(
                resource.table, lambda df: df.withColumn("file_name", file_name)
            )
            accepted = rows.withColumn("outcome", F.lit("accepted"))
            writes.append(
                (
                    audit_table(resource),
                    build_audit_rows(accepted, resource, load_id),
                    (),
                )
            )
    if writes:
        warehouse.commit(*warehouse.stage_all(*writes), operation="audit")


def record_lineage(warehouse: Warehouse, models: Models) -> DataFrame:
    """Write and return the lineage table: one row per model column, source column, load and file.

    ``rows_stored`` and ``lines_rejected`` count what the load stored and rejected from the file.
    ``model_rows`` is the model's current row count. ``written_by`` lists every operation that has
    written to the source table, including the change feed, whose rows have no source file.
    """

    def count_lines(outcomes: tuple[str, ...]) -> Column:
        return F.sum(
            F.when(F.col("outcome").isin(*outcomes), F.col("lines")).otherwise(0)
        )

    audits = union_all(
        warehouse.read(audit_table(resource)) for resource in CLINICAL_TYPES
    )
    file_stats = audits.groupBy(
        F.col("table_name").alias("source_table"), "load_id", "file_name"
    ).agg(
        F.sum("lines").alias("lines_read"),
        count_lines(STORED_OUTCOMES).alias("rows_stored"),
        count_lines(REJECTED_OUTCOMES).alias("lines_rejected"),
    )
    column_lineage = literal_frame(
        warehouse.spark, list(iter_column_lineage()), _ORIGIN_SCHEMA
    )
    row_counts = models.row_counts().withColumnRenamed("row_count", "model_rows")
    operations = [
        (t.table, warehouse.state(t.table).written_by) for t in CLINICAL_TYPES
    ]
    writers = literal_frame(warehouse.spark, operations, _WRITERS_SCHEMA)
    sources = writers.join(file_stats, "source_table", "left")
    joined = column_lineage.join(row_counts, "model").join(sources, "source_table")
    lineage = joined.select(
        *row_counts.columns, *column_lineage.columns[1:], *sources.columns[1:]
    )
    return warehouse.replace(LINEAGE_TABLE, lineage)


def _origin(resource: ResourceType, column: str) -> tuple[str, str, str]:
    if field := staging.FIELDS[resource].get(column):
        return resource.table, "resource", f"$.{field.path}"
    path = (resource.extracted | {resource.key: "id"}).get(column)
    return resource.table, column, f"$.{path}" if path else "$"
