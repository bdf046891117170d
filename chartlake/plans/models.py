"""The twelve models, published to the Spark catalog as views with descriptions.

Each layer has its own database: ``<prefix>_raw``, ``<prefix>_staging`` and ``<prefix>_marts``.
Raw models read the source's current files in place, so a build copies no resources. A build
materializes the marts, making them cheap to read while their inputs are unchanged. Once a load or
merge changes an input, the mart is computed from the staging models at query time until the next
build, so the models are never stale.
"""

from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.errors import MissingInputError
from chartlake.operators.frames import literal_frame, run_concurrent_jobs, union_all
from chartlake.plans import mart_views, marts, staging
from chartlake.resources import (
    CLINICAL_TYPES,
    EVENT_TYPES,
    IMMUNIZATION,
    OBSERVATION,
    PATIENT,
    REPORT,
    ResourceType,
)
from chartlake.sources.buckets import sql_text
from chartlake.sources.catalog import FileTables
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.warehouse import StagedWrite, Warehouse

DEFAULT_PREFIX = "chartlake"

_LAST_BUILD_KEY = "models/last_build"


@dataclass(frozen=True)
class Mart:
    """A mart's builder function, view SQL and input resource types, in builder argument order."""

    build: Callable[..., DataFrame]
    view: str
    inputs: tuple[ResourceType, ...]

    def of(self, read_staging_model: Callable[[ResourceType], DataFrame]) -> DataFrame:
        return self.build(*map(read_staging_model, self.inputs))


MARTS = {
    "mart_immunization_stats": Mart(
        marts.immunization_stats, mart_views.IMMUNIZATION_STATS, (IMMUNIZATION,)
    ),
    "mart_vital_signs_per_patient": Mart(
        marts.vital_signs_per_patient,
        mart_views.VITAL_SIGNS_PER_PATIENT,
        (OBSERVATION,),
    ),
    "mart_recent_cholesterol_report_per_patient": Mart(
        marts.recent_cholesterol_report,
        mart_views.RECENT_CHOLESTEROL_REPORT,
        (REPORT, OBSERVATION),
    ),
    "mart_patient_profile": Mart(
        marts.patient_profile,
        mart_views.PATIENT_PROFILE,
        (PATIENT, IMMUNIZATION, OBSERVATION),
    ),
}

MODEL_LAYERS = {
    **{resource.table: "raw" for resource in CLINICAL_TYPES},
    **{resource.staging_model: "staging" for resource in CLINICAL_TYPES},
    **dict.fromkeys(MARTS, "marts"),
}

DESCRIPTIONS = {
    "raw_patient": "Patient resources as loaded, one JSON document per id.",
    "raw_immunization": "Immunization resources as loaded, with whose dose each is.",
    "raw_observation": "Observation resources as loaded, with their subject, category and code.",
    "raw_diagnostic_report": "DiagnosticReport resources as loaded, with their subject and code.",
    "stg_patient": "Patients with their gender, birth date, time of death and name.",
    "stg_immunization": "Vaccine doses with their status, time and vaccine coding.",
    "stg_observation": "Measurements and answers with their status and time.",
    "stg_diagnostic_report": "Lab panels, notes and scans with their status and time.",
    "mart_immunization_stats": "Patients vaccinated against influenza, and the top five vaccines.",
    "mart_vital_signs_per_patient": "The mean number of vital signs of the patients who have any.",
    "mart_recent_cholesterol_report_per_patient": (
        "Each patient's latest report on a day with a cholesterol result."
    ),
    "mart_patient_profile": "Each patient's demographics, with counts of doses and vital signs.",
}


@dataclass(frozen=True)
class Models:
    """Provides access by unqualified name to the models built under a database prefix."""

    spark: SparkSession
    prefix: str = DEFAULT_PREFIX

    def __post_init__(self):
        if not self.prefix.isidentifier():
            raise ValueError(f"{self.prefix!r} cannot start a database name")

    def qualified(self, model: str) -> str:
        return f"{self.prefix}_{MODEL_LAYERS[model]}.{model}"

    def read(self, model: str) -> DataFrame:
        return self.spark.table(self.qualified(model))

    def staging_model(self, resource: ResourceType) -> DataFrame:
        return self.read(resource.staging_model)

    def sql(self, statement: str) -> DataFrame:
        """Run Spark SQL with each model registered as a temp view under its unqualified name."""
        for model in MODEL_LAYERS:
            self.spark.sql(
                f"CREATE OR REPLACE TEMP VIEW {model} AS TABLE {self.qualified(model)}"
            )
        return self.spark.sql(statement)

    def row_counts(self) -> DataFrame:
        """Return the layer and current row count of every model."""
        rows = union_all(
            self.read(model).select(F.lit(model).alias("model"))
            for model in MODEL_LAYERS
        )
        counts = rows.groupBy("model").agg(F.count("*").alias("row_count"))
        layers = literal_frame(
            self.spark, list(MODEL_LAYERS.items()), "model string, layer string"
        )
        return layers.join(counts, "model", "left").fillna(0)

    def dictionary(self) -> DataFrame:
        """Return a data dictionary of each column's key test flag, nulls and model description."""

        def profile_columns(model: str) -> DataFrame:
            df, layer = self.read(model), MODEL_LAYERS[model]
            structs_sql = ", ".join(
                f"named_struct('column_name', '{name}', 'layer', '{layer}', "
                f"'column_position', {position}, 'key_tested', {layer == 'staging' and position == 1}, "
                f"'row_count', count(*), 'null_count', count_if({name} IS NULL))"
                for position, name in enumerate(df.columns, 1)
            )
            description = self.spark.catalog.getTable(self.qualified(model)).description
            return df.agg(F.expr(f"array({structs_sql})").alias("columns")).select(
                F.lit(model).alias("model"),
                F.inline("columns"),
                F.lit(description).alias("description"),
            )

        return union_all(map(profile_columns, MODEL_LAYERS))


def build_models(
    source: staging.TableSource,
    warehouse: Warehouse,
    prefix: str = DEFAULT_PREFIX,
    plain_names: bool = False,
    store_staging: bool = False,
) -> Models:
    """Build all models, layer by layer, from the raw tables of ``source``.

    The marts are materialized in ``warehouse``, which may be the source itself. They are written
    in one commit that also records the raw table versions they were built from.

    ``store_staging`` also materializes the event staging models. This doubles their storage, but
    later queries on the warehouse avoid parsing the resources again.
    """
    models = Models(warehouse.spark, prefix)
    raw = DataFolder(warehouse.spark, source.root)
    build_info = {
        "source": raw.root,
        "prefix": prefix,
        "plain_names": plain_names,
        "versions": {t.table: raw.files(t.table).last_change for t in CLINICAL_TYPES},
        "stored": [],
    }
    if store_staging:
        staging_tables = [
            (t.staging_model, staging.stage(raw.read(t.table), t), ())
            for t in EVENT_TYPES
        ]
        build_info["stored"] = [name for name, _, _ in staging_tables]
        staging_writes = warehouse.stage_all(*staging_tables)
        warehouse.commit(
            *staging_writes, operation="build", marks={_LAST_BUILD_KEY: build_info}
        )
    file_tables = _publish(models, warehouse, raw, build_info, ["raw", "staging"])

    def write_mart(name: str) -> StagedWrite:
        return warehouse.stage(name, MARTS[name].of(models.staging_model))

    mart_writes = list(run_concurrent_jobs(warehouse.spark, write_mart, MARTS))
    build_info = build_info | {"stored": [*build_info["stored"], *MARTS]}
    warehouse.commit(
        *mart_writes, operation="build", marks={_LAST_BUILD_KEY: build_info}
    )
    _publish(models, warehouse, raw, build_info, ["marts"], file_tables).drop_unused()
    return models


def open_models(warehouse: Warehouse, prefix: str = DEFAULT_PREFIX) -> Models:
    """Publish the model views over the current raw tables without rebuilding anything."""
    if _LAST_BUILD_KEY not in warehouse.marks:
        raise MissingInputError(f"no models have been built in {warehouse.root}")
    models = Models(warehouse.spark, prefix)
    build_info = warehouse.marks[_LAST_BUILD_KEY]
    raw = DataFolder(warehouse.spark, build_info["source"])
    _publish(models, warehouse, raw, build_info, MODEL_LAYERS.values()).drop_unused()
    return models


@contextmanager
def models_following(warehouse: Warehouse) -> Iterator[None]:
    """Refresh this warehouse's published models after a block that commits to raw tables."""
    try:
        yield
    finally:
        prefix = warehouse.marks.get(_LAST_BUILD_KEY, {}).get("prefix")
        is_published = prefix and warehouse.spark.catalog.databaseExists(
            f"{prefix}_files"
        )
        if (
            is_published
            and _get_prefix_owner(warehouse.spark, prefix) == warehouse.root
        ):
            open_models(warehouse, prefix)


def _get_prefix_owner(spark: SparkSession, prefix: str) -> str:
    """Return the root of the warehouse that last published models under ``prefix``."""
    view = Models(spark, prefix).qualified(PATIENT.table)
    return spark.sql(f"SHOW TBLPROPERTIES {view} ('warehouse')").first().value


def _publish(
    models: Models,
    warehouse: Warehouse,
    raw: DataFolder,
    build_info: dict,
    layers: Collection[str],
    file_tables: FileTables | None = None,
) -> FileTables:
    spark = models.spark
    if file_tables is None:
        for database in ("files", *dict.fromkeys(MODEL_LAYERS.values())):
            location = sql_text(f"{warehouse.root}/_catalog/{database}")
            spark.sql(
                f"CREATE DATABASE IF NOT EXISTS {models.prefix}_{database} LOCATION {location}"
            )
        file_tables = FileTables(spark, f"{models.prefix}_files")

    def resolve_query(
        model: str, inputs: Collection[ResourceType], fallback_sql: str
    ) -> str:
        versions = {t.table: raw.files(t.table).last_change for t in inputs}
        inputs_unchanged = versions.items() <= build_info["versions"].items()
        if inputs_unchanged and model in build_info["stored"]:
            return file_tables.select(
                model, warehouse.files(model), DESCRIPTIONS[model]
            )
        return fallback_sql

    def get_view_sql(model: str) -> str:
        if mart := MARTS.get(model):
            view_names = {
                t.staging_model: models.qualified(t.staging_model) for t in mart.inputs
            }
            return resolve_query(model, mart.inputs, mart.view.format(**view_names))
        if MODEL_LAYERS[model] == "raw":
            return file_tables.select(model, raw.files(model), DESCRIPTIONS[model])
        (resource,) = (t for t in CLINICAL_TYPES if t.staging_model == model)
        staging_sql = staging.build_view_sql(
            models.qualified(resource.table), resource, build_info["plain_names"]
        )
        return resolve_query(model, [resource], staging_sql)

    for model in (model for model, layer in MODEL_LAYERS.items() if layer in layers):
        spark.sql(
            f"CREATE OR REPLACE VIEW {models.qualified(model)} "
            f"COMMENT {sql_text(DESCRIPTIONS[model])} "
            f"TBLPROPERTIES ('warehouse' = {sql_text(warehouse.root)}) AS {get_view_sql(model)}"
        )
    return file_tables
