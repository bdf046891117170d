"""Build the star schema's dimension and fact tables and check their referential integrity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.numbers import coalesce_zero
from chartlake.operators.frames import literal_frame, run_concurrent_jobs, union_all
from chartlake.plans import dimensions
from chartlake.plans.staging import TableSource, stage
from chartlake.resources import CLINICAL_TYPES, LOCATION, PATIENT
from chartlake.sources.scratch import Scratch
from chartlake.sources.warehouse import StagedWrite, Warehouse

# Orphan count column -> ((dimension table, key column), {fact table: foreign key column}).
FOREIGN_KEYS = {
    "unknown_patients": (
        ("dim_patient", "patient_id"),
        dict.fromkeys(
            ["fact_encounter", "fact_measurement", "fact_immunization"], "patient_id"
        ),
    ),
    "unknown_codes": (
        ("dim_code", "code"),
        {"fact_measurement": "code", "fact_immunization": "cvx_code"},
    ),
    "unknown_facilities": (
        ("dim_facility", "location_id"),
        {"fact_immunization": "location_id"},
    ),
}


def build_star_schema(source: TableSource, warehouse: Warehouse) -> list[str]:
    """Write all six tables from one source snapshot in a single commit and return their names."""
    patients, immunizations, observations, reports, locations = (
        source.read(resource_type.table)
        for resource_type in (*CLINICAL_TYPES, LOCATION)
    )
    builders = {
        "dim_patient": lambda: stage(patients, PATIENT).drop("resource"),
        "dim_code": lambda: dimensions.build_code_dimension(
            immunizations, observations, reports
        ),
        "dim_facility": lambda: dimensions.build_facility_dimension(
            locations, immunizations
        ),
        "fact_encounter": lambda: dimensions.build_encounter_facts(
            observations, reports
        ),
        "fact_measurement": lambda: dimensions.build_measurement_facts(observations),
        "fact_immunization": lambda: dimensions.build_immunization_facts(
            immunizations, patients, locations, scratch
        ),
    }

    def stage_table(name: str) -> StagedWrite:
        return warehouse.stage(name, builders[name]())

    with Scratch(warehouse.spark) as scratch:
        warehouse.commit(
            *run_concurrent_jobs(warehouse.spark, stage_table, builders),
            operation="build",
        )
    return list(builders)


def check_foreign_keys(warehouse: Warehouse, tables: list[str]) -> DataFrame:
    """Return each table's row count and orphan count per foreign key (null if not applicable).

    Fact and dimension keys are unioned and aggregated by value to avoid a skewed join.
    """

    def select_keys(fk_name: str, table: str, column: str, is_fact: bool) -> DataFrame:
        fact_table = F.lit(table if is_fact else None).cast("string")
        keys = warehouse.read(table).select(F.lit(fk_name), F.col(column), fact_table)
        return keys.toDF("link", "value", "table_name").dropna(subset="value")

    dim_keys = [
        select_keys(fk_name, *dimension, False)
        for fk_name, (dimension, _) in FOREIGN_KEYS.items()
    ]
    fact_keys = [
        select_keys(fk_name, *fact, True)
        for fk_name, (_, facts) in FOREIGN_KEYS.items()
        for fact in facts.items()
    ]
    key_counts = (
        union_all(dim_keys + fact_keys).groupBy("link", "value", "table_name").count()
    )
    in_dimension = F.max(F.isnull("table_name")).over(
        Window.partitionBy("link", "value")
    )
    orphan_keys = key_counts.withColumn("is_known", in_dimension).filter("NOT is_known")

    row_markers = [
        warehouse.read(t).selectExpr(f"'{t}' AS table_name", "1L AS rows")
        for t in tables
    ]
    tables_df = literal_frame(
        warehouse.spark, [(name,) for name in tables], "table_name string"
    )
    orphan_counts = [
        F.when(
            F.col("table_name").isin(*facts),
            coalesce_zero(F.sum(F.when(F.col("link") == fk_name, F.col("count")))),
        ).alias(fk_name)
        for fk_name, (_, facts) in FOREIGN_KEYS.items()
    ]
    per_table = union_all([tables_df, orphan_keys, *row_markers]).groupBy("table_name")
    return per_table.agg(
        coalesce_zero(F.sum("rows")).alias("row_count"), *orphan_counts
    )
