"""Select patient cohorts and export all of their resources."""

import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import INFLUENZA, VaccineGroup
from chartlake.functions.references import event_patient_id
from chartlake.operators.frames import (
    with_pushdown_barrier,
    literal_frame,
    run_concurrent_jobs,
    union_all,
)
from chartlake.operators.joins import KeySet, join_lookup, join_small_lookup
from chartlake.resources import PATIENT, ResourceType
from chartlake.sources.export import filter_lines_by_type, write_chunks
from chartlake.sources.scratch import Scratch
from chartlake.sources.warehouse import Warehouse

_EXPORTS_TABLE = "cohort_exports"


def find_value_set_members(observations: DataFrame, value_sets: DataFrame) -> DataFrame:
    """For each value set, return the patients with a staged observation matching one of its codes.

    Observations are pre-aggregated by patient and code to limit join fan-out from overlapping sets.
    """
    value_set_codes = value_sets.select("set_name", "code").distinct()
    patient_code_stats = (
        KeySet(value_sets, ["code"])
        .prefilter(observations)
        .filter(F.col("code").isNotNull() & (event_patient_id() != ""))
        .groupBy(event_patient_id(), "code")
        .agg(
            F.count("*").alias("observations"),
            F.min("effective_at").alias("first_at"),
            F.max("effective_at").alias("last_at"),
        )
    )
    return (
        join_small_lookup(
            patient_code_stats, value_set_codes, ["code"], spread_by="patient_id"
        )
        .groupBy("set_name", "patient_id")
        .agg(
            F.sum("observations").alias("observations"),
            F.count("*").alias("distinct_codes"),
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
        )
    )


def find_vaccinated_patients(
    patients: DataFrame, immunizations: DataFrame, vaccine: VaccineGroup = INFLUENZA
) -> DataFrame:
    """Return the IDs in ``patients`` that have a staged dose of the vaccine."""
    doses = with_pushdown_barrier(
        immunizations.select(event_patient_id(), vaccine.matches().alias("matches"))
    )
    vaccinated_ids = doses.filter("matches").select("patient_id").distinct()
    return patients.select("patient_id").join(vaccinated_ids, "patient_id")


def sample_patients(
    patients: DataFrame, fraction: float = 0.1, seed: int = 0
) -> DataFrame:
    """Return a deterministic sample of patient IDs, based only on a hash of the ID and seed."""
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), "patient_id"), 11)
        / 2.0**53
    )
    return patients.select("patient_id").filter(normalized_hash < fraction)


def write_cohort_tables(
    cohort: DataFrame, raw_tables: Mapping[ResourceType, DataFrame], target: Warehouse
) -> None:
    """Overwrite the raw tables in ``target`` with all of the cohort's rows in a single commit."""
    staged_writes = _write_resource_types(
        cohort, raw_tables, lambda t, df: target.stage(t.table, df)
    )
    target.commit(*staged_writes, operation="extract")


def write_cohort_export(
    cohort: DataFrame,
    raw_tables: Mapping[ResourceType, DataFrame],
    target: Warehouse,
    name: str,
) -> str:
    """Write all resources of the cohort as a bulk export that the loader can read.

    Files are written to a new folder, which supersedes any previous export with this name only
    once it is complete. Returns the new path, which is also available from ``cohort_exports``.
    """
    folder = f"{name}/{uuid.uuid4().hex}"
    path = f"{target.root}/{folder}"
    _write_resource_types(
        cohort, raw_tables, lambda t, df: write_chunks(df, t.name, path)
    )
    current_exports = target.marks.get(_EXPORTS_TABLE, {}) | {name: folder}
    target.commit(operation="extract", marks={_EXPORTS_TABLE: current_exports})
    return path


def cohort_exports(target: Warehouse) -> dict[str, str]:
    """Return a mapping from each export name to its current path."""
    folders = target.marks.get(_EXPORTS_TABLE, {})
    return {name: f"{target.root}/{folder}" for name, folder in folders.items()}


def list_stale_exports(target: Warehouse) -> list[str]:
    """List the paths of superseded and uncommitted exports for a retention job to delete."""
    current_exports = cohort_exports(target)
    export_paths = [
        f"{target.root}/{name}/{run_id}"
        for name in current_exports
        for run_id in target.folder.names(name)
    ]
    return [path for path in export_paths if path not in current_exports.values()]


def summarize_cohort_export(
    lines: DataFrame, cohort: DataFrame, raw_tables: Mapping[ResourceType, DataFrame]
) -> DataFrame:
    """For each resource type, count the exported lines and the cohort patients with that type."""
    resource_counts = (
        filter_lines_by_type(lines, raw_tables)
        .groupBy("resource_type")
        .agg(F.count("*").alias("resources"))
    )
    patients_by_type = union_all(
        df.select(
            F.lit(resource.name).alias("resource_type"), _patient_id_column(resource)
        )
        for resource, df in raw_tables.items()
    )
    members = patients_by_type.distinct().join(cohort, "patient_id")
    patient_counts = members.groupBy("resource_type").agg(
        F.count("*").alias("patients")
    )
    resource_types = literal_frame(
        lines.sparkSession, [(t.name,) for t in raw_tables], "resource_type string"
    )
    summary = resource_types.join(resource_counts, "resource_type", "left")
    return summary.join(patient_counts, "resource_type", "left").fillna(0)


def _patient_id_column(resource: ResourceType) -> Column:
    return F.col("patient_id") if resource is PATIENT else event_patient_id()


def _write_resource_types[R](
    cohort: DataFrame,
    raw_tables: Mapping[ResourceType, DataFrame],
    write: Callable[[ResourceType, DataFrame], R],
) -> list[R]:
    """Filter each raw table to the cohort and call ``write`` on the results concurrently."""
    with Scratch(cohort.sparkSession) as scratch:
        members = scratch.keep(cohort)
        cohort_keys = KeySet(members, ["patient_id"])

        def filter_and_write(resource: ResourceType) -> R:
            candidates = cohort_keys.prefilter(
                raw_tables[resource].withColumn(
                    "patient_id", _patient_id_column(resource)
                )
            )
            cohort_rows = join_lookup(
                candidates, members, ["patient_id"], "semi", spread_by=resource.key
            )
            return write(resource, cohort_rows.select(resource.columns))

        return list(
            run_concurrent_jobs(cohort.sparkSession, filter_and_write, raw_tables)
        )
