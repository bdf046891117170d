"""Staging models: the raw tables with typed columns extracted from each resource.

Each model is a projection with one row per raw row. Queries that use only the raw table's columns
never read the JSON, and filters on those columns are pushed down to the Parquet scan.
"""

from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from chartlake.functions.clinical import VACCINE_FIELDS
from chartlake.functions.documents import (
    Field,
    date,
    instant,
    json_text,
    select_fields_sql,
    text,
    with_fields,
)
from chartlake.resources import (
    IMMUNIZATION,
    OBSERVATION,
    PATIENT,
    REPORT,
    VACCINE_CODING_PATH,
    ResourceType,
)
from chartlake.sources.data_folder import DataFolder

FIELDS: dict[ResourceType, dict[str, Field]] = {
    PATIENT: {
        "gender": text("gender"),
        "birth_date": date("birthDate"),
        "deceased_at": instant("deceasedDateTime"),
        "family_name": json_text("name[0].family"),
        "given_name": json_text("name[0].given[0]"),
    },
    IMMUNIZATION: {
        "status": text("status"),
        "occurrence_at": instant(IMMUNIZATION.time_path),
        "cvx_system": text(f"{VACCINE_CODING_PATH}.system"),
        **VACCINE_FIELDS,
    },
    OBSERVATION: {
        "status": text("status"),
        "effective_at": instant(OBSERVATION.time_path),
    },
    REPORT: {"status": text("status"), "effective_at": instant(REPORT.time_path)},
}


class TableSource(Protocol):
    """Interface for reading raw tables by name, implemented by ``DataFolder`` and ``Warehouse``."""

    root: str

    def read(self, name: str) -> DataFrame: ...

    def is_current(self, name: str, *inputs: str) -> bool: ...


def get_staging_columns(resource_type: ResourceType) -> list[str]:
    return [
        resource_type.key,
        *resource_type.extracted,
        *FIELDS[resource_type],
        "resource",
    ]


def stage(
    raw_df: DataFrame, resource_type: ResourceType, plain_names: bool = False
) -> DataFrame:
    """Build the staging model for a raw table.

    Patient names are JSON text, including the quotes, unless ``plain_names`` is set.
    """
    typed_df = with_fields(
        raw_df, "resource", **_resolve_fields(resource_type, plain_names)
    )
    return typed_df.select(*get_staging_columns(resource_type))


def build_view_sql(
    raw_table: str, resource_type: ResourceType, plain_names: bool = False
) -> str:
    """Return the SQL defining the staging model as a view over the catalog table ``raw_table``."""
    subquery = select_fields_sql(
        raw_table, "resource", _resolve_fields(resource_type, plain_names)
    )
    return f"SELECT {', '.join(get_staging_columns(resource_type))} FROM ({subquery})"


def _resolve_fields(resource_type: ResourceType, plain_names: bool) -> dict[str, Field]:
    plain_columns = ("family_name", "given_name") if plain_names else ()
    return {
        name: text(f.path) if name in plain_columns else f
        for name, f in FIELDS[resource_type].items()
    }


class Staging:
    """The four staging models over a source of raw tables."""

    def __init__(self, source: TableSource):
        self.source = source

    @classmethod
    def of_folder(cls, spark: SparkSession, data_dir: str) -> "Staging":
        return cls(DataFolder(spark, data_dir))

    def model(self, resource_type: ResourceType) -> DataFrame:
        """Return a resource type's staging model, using the materialized table if it is current."""
        if self.source.is_current(resource_type.staging_model, resource_type.table):
            return self.source.read(resource_type.staging_model)
        return stage(self.source.read(resource_type.table), resource_type)

    @property
    def patients(self) -> DataFrame:
        return self.model(PATIENT)

    @property
    def immunizations(self) -> DataFrame:
        return self.model(IMMUNIZATION)

    @property
    def observations(self) -> DataFrame:
        return self.model(OBSERVATION)

    @property
    def reports(self) -> DataFrame:
        return self.model(REPORT)
