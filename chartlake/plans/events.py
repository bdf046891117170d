"""A unified view of immunizations, observations and reports as patient events."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import is_vital_sign
from chartlake.functions.numbers import coalesce_zero
from chartlake.functions.references import event_patient_id
from chartlake.operators.frames import union_all
from chartlake.plans.staging import Staging, TableSource
from chartlake.resources import (
    EVENT_TYPES,
    IMMUNIZATION,
    OBSERVATION,
    REPORT,
    ResourceType,
)

_TIME_AND_CODE_COLUMNS = {
    IMMUNIZATION: ("occurrence_at", "cvx_code"),
    OBSERVATION: ("effective_at", "code"),
    REPORT: ("effective_at", "code"),
}


def union_events(
    staging: Staging, types: Sequence[ResourceType] = EVENT_TYPES
) -> DataFrame:
    """Return one row per event with its type, table, id, reference, patient, time and code."""
    return union_all(
        staging.model(resource_type).select(
            F.lit(resource_type.name).alias("resource_type"),
            F.lit(resource_type.table).alias("table_name"),
            F.col(resource_type.key).alias("resource_id"),
            "patient_reference",
            event_patient_id(),
            F.col(time_col).alias("event_at"),
            F.col(code_col).alias("code"),
        )
        for resource_type, (time_col, code_col) in _TIME_AND_CODE_COLUMNS.items()
        if resource_type in types
    )


def with_event_counts(patients: DataFrame, **events: DataFrame) -> DataFrame:
    """Add one count column per named event DataFrame, with 0 for patients without events.

    All DataFrames are counted in one aggregation before the join, so even a patient with very many
    events shuffles only one row per task. Events of unknown patients are ignored.
    """
    tagged = union_all(
        df.select(event_patient_id(), F.lit(name).alias("counted_as"))
        for name, df in events.items()
    )
    counts = tagged.groupBy("patient_id").agg(
        *[F.count_if(F.col("counted_as") == name).alias(name) for name in events]
    )
    joined = patients.join(counts, "patient_id", "left")
    return joined.withColumns({name: coalesce_zero(name) for name in events})


def get_care_events(source: TableSource) -> dict[str, DataFrame]:
    """Return the events that measure care utilization, keyed by name for ``with_event_counts``."""
    return {
        "immunizations": source.read(IMMUNIZATION.table),
        "vital_signs": source.read(OBSERVATION.table).filter(is_vital_sign()),
        "reports": source.read(REPORT.table),
    }
