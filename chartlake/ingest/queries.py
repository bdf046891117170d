"""Load, merge and export inspection queries that run against a data folder.

The data folder is treated as read-only. Tables are written to the warehouse at ``target``, which
defaults to a new warehouse in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.ingest import feed, inspection, load, recovery, screening
from chartlake.resources import IMMUNIZATION, OBSERVATION, PATIENT, REPORT, ResourceType
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.export import read_export, restore_export
from chartlake.sources.scratch import Scratch, new_scratch_path
from chartlake.sources.warehouse import Warehouse


def load_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export's NDJSON files into four raw tables and return line counts by outcome."""
    with DataFolder(spark, data_dir).export_files() as export_dir:
        return load.summarize_load(
            load.load_export(spark, export_dir, target, allow_missing=True)
        )


def load_patients(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export's patients, quarantine invalid lines, and return the written table."""
    return _load_table(spark, data_dir, target, PATIENT)


def load_immunizations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export's immunizations, quarantine invalid lines, and return the written table."""
    return _load_table(spark, data_dir, target, IMMUNIZATION)


def load_observations(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export's observations, quarantine invalid lines, and return the written table."""
    return _load_table(spark, data_dir, target, OBSERVATION)


def load_diagnostic_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export's reports, quarantine invalid lines, and return the written table."""
    return _load_table(spark, data_dir, target, REPORT)


def load_restart_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt and restart a load into clones of the raw tables, and report what readers see."""
    data = DataFolder(spark, data_dir)
    warehouse = data.clone_into(Warehouse(spark))
    return recovery.simulate_restart(data.read("export_lines"), warehouse)


def quarantine_lines(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write every line that would abort a strict load to a quarantine table, with its reason."""
    lines = DataFolder(spark, data_dir).read("export_lines")
    with Scratch(spark) as scratch:
        rejected = screening.get_rejected_lines(screening.screen_lines(lines, scratch))
        return Warehouse(spark, target).replace("export_quarantine", rejected)


def upsert_export(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the export into clones of the raw tables by id and version, and return a summary."""
    data = DataFolder(spark, data_dir)
    warehouse = data.clone_into(Warehouse(spark, target))
    return load.summarize_upsert(
        warehouse, load.upsert_lines(data.read("export_lines"), warehouse)
    )


def merge_observation_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the feed's upserts and deletes to a clone of the raw observations, and return it."""
    data = DataFolder(spark, data_dir)
    warehouse = data.clone_into(Warehouse(spark, target), [OBSERVATION])
    messages = feed.filter_messages_by_type(data.read("resource_feed"), [OBSERVATION])
    feed.apply_feed(messages, warehouse, [OBSERVATION])
    return warehouse.read(OBSERVATION.table)


def scan_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the export to files, read them back, and return an inventory of their contents."""
    archived_lines = DataFolder(spark, data_dir).read("export_lines")
    export_dir = restore_export(archived_lines, new_scratch_path(spark, "export"))
    return inspection.build_file_inventory(read_export(spark, export_dir))


def duplicate_resource_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the export's duplicate ids, distinguishing identical payloads from conflicting ones."""
    return inspection.find_duplicate_ids(
        DataFolder(spark, data_dir).read("export_lines")
    )


def export_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resources that a full load of the export would add, change or remove."""
    data = DataFolder(spark, data_dir)
    return inspection.compute_refresh_diff(data.read("export_lines"), data.raw_tables())


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the export's fields and JSON types with those of the stored resources."""
    data = DataFolder(spark, data_dir)
    return inspection.detect_schema_drift(data.read("export_lines"), data.raw_tables())


def _load_table(
    spark: SparkSession, data_dir: str, target: str | None, resource: ResourceType
) -> DataFrame:
    warehouse = Warehouse(spark, target)
    load.load_lines(
        DataFolder(spark, data_dir).read("export_lines"), warehouse, [resource]
    )
    return warehouse.read(resource.table)
