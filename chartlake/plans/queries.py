"""Entry points for running the models and analytical queries on a data folder.

The data folder is read-only. Tables are written to the warehouse at ``target``, which defaults to
a new warehouse in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.clinical import CHOLESTEROL_CODES, VITAL_SIGNS
from chartlake.ingest.feed import apply_feed
from chartlake.ingest.load import compute_content_id, load_lines, upsert_lines
from chartlake.operators.frames import union_all
from chartlake.plans import (
    answers,
    dimensions,
    direct,
    flatten,
    full_answers,
    incremental,
    lineage,
    marts,
    models,
    other_resources,
    star,
)
from chartlake.plans.staging import Staging
from chartlake.resources import IMMUNIZATION, OBSERVATION, PATIENT, REPORT
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.scratch import Scratch, materialize
from chartlake.sources.warehouse import Warehouse

# Shared placeholder patient ID that a ward uses for observations of unidentified patients.
WARD_RECORD_ID = "7e57bed5-0a11-4c0d-9e55-0b5e7fa11b0c"


def stg_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return patients with typed demographic columns."""
    return Staging.of_folder(spark, data_dir).patients


def stg_immunization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return immunizations with their status, timestamp and vaccine."""
    return Staging.of_folder(spark, data_dir).immunizations


def stg_observation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return observations with their status and timestamp."""
    return Staging.of_folder(spark, data_dir).observations


def stg_diagnostic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return diagnostic reports with their status and timestamp."""
    return Staging.of_folder(spark, data_dir).reports


def stg_allergy_reactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's allergies, one row per reaction manifestation."""
    return other_resources.extract_allergy_reactions(
        _read_export_lines(spark, data_dir)
    )


def stg_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export's devices with typed columns."""
    return other_resources.extract_devices(_read_export_lines(spark, data_dir))


def mart_immunization_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of patients vaccinated against influenza and the top five vaccines."""
    return marts.immunization_stats(Staging.of_folder(spark, data_dir).immunizations)


def mart_vital_signs_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of vital signs among patients who have at least one."""
    return marts.vital_signs_per_patient(
        Staging.of_folder(spark, data_dir).observations
    )


def mart_recent_cholesterol_report_per_patient(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Return each patient's latest report with a same-day cholesterol result."""
    staging = Staging.of_folder(spark, data_dir)
    return marts.recent_cholesterol_report(staging.reports, staging.observations)


def mart_patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's demographics with immunization and vital sign counts."""
    staging = Staging.of_folder(spark, data_dir)
    return marts.patient_profile(
        staging.patients, staging.immunizations, staging.observations
    )


def top_vaccines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the immunization mart's five most common vaccines as ranked rows."""
    return marts.top_vaccines(Staging.of_folder(spark, data_dir).immunizations)


def first_patient_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile of the patient with the lowest ID, including its JSON representation."""
    staging = Staging.of_folder(spark, data_dir)
    return marts.build_profile_record(
        staging.patients, staging.immunizations, staging.observations
    )


def patient_resource_lookup(
    spark: SparkSession, data_dir: str, patient_id: str = WARD_RECORD_ID
) -> DataFrame:
    """Return the full stored resource for one patient."""
    return marts.get_patient_resource(
        DataFolder(spark, data_dir).read("raw_patient"), patient_id
    )


def build_models(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the raw, staging and mart models in the catalog and return their row counts."""
    catalog = models.build_models(DataFolder(spark, data_dir), Warehouse(spark, target))
    return catalog.row_counts()


def model_data_dictionary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Build the models and list their descriptions, columns, key tests and completeness."""
    catalog = models.build_models(
        DataFolder(spark, data_dir), Warehouse(spark, target), "described"
    )
    return catalog.dictionary()


def models_follow_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the models once on cloned raw tables and report metrics after build, merge and reload."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.clone_into(Warehouse(spark))
    catalog = models.build_models(warehouse, warehouse, prefix="following")

    def snapshot_metrics(phase: str) -> DataFrame:
        metrics = union_all(
            mart.select(
                F.lit(name).alias("model"),
                mart[0].cast("decimal(20,2)").alias("answer"),
            )
            for name in ("mart_immunization_stats", "mart_vital_signs_per_patient")
            for mart in [catalog.read(name)]
        )
        counts = catalog.row_counts().join(metrics, "model", "left")
        return materialize(
            counts.select(F.lit(phase).alias("phase"), "*").drop("layer")
        )

    snapshots = [snapshot_metrics("built")]
    apply_feed(data_folder.read("resource_feed"), warehouse)
    snapshots.append(snapshot_metrics("merged"))
    load_lines(data_folder.read("export_lines"), warehouse)
    return union_all([*snapshots, snapshot_metrics("reloaded")])


def run_export_to_answers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Load the export files, build and test the models, and answer the five questions."""
    with DataFolder(spark, data_dir).export_files() as export:
        catalog = answers.run_export_pipeline(
            spark, export, target, prefix="export", allow_missing=True
        )
    return answers.answers_from_marts(catalog.read)


def direct_export_to_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer the five questions directly from the export files, without a warehouse."""
    with DataFolder(spark, data_dir).export_files() as export:
        return answers.answers_from_resources(
            answers.scan_export(spark, export).resources
        )


def full_answer_reports(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the export's full report using both the mart and direct rules, and return all cells."""
    lines = _read_export_lines(spark, data_dir)
    warehouse = Warehouse(spark, target)
    load_lines(lines, warehouse)
    staging = Staging(warehouse)
    with Scratch(spark) as scratch:
        return full_answers.write_reports(
            warehouse,
            marts=full_answers.cells_from_marts(
                lambda name: models.MARTS[name].of(staging.model)
            ),
            direct=full_answers.cells_from_resources(
                scratch.keep(direct.parse_export_resources(lines))
            ),
        )


def compare_answer_rules(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Return the answers that differ between the marts and direct queries on the same export."""
    return answers.find_answer_mismatches(
        _read_export_lines(spark, data_dir), Warehouse(spark, target)
    )


def direct_influenza_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a numbered list of the export's patients vaccinated against influenza."""
    immunizations = direct.parse_export_resources(
        _read_export_lines(spark, data_dir), [IMMUNIZATION]
    )
    return direct.number_cohort(direct.find_vaccinated_patients(immunizations))


def direct_top_vaccines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most common vaccines in the export."""
    return direct.top_vaccines(
        direct.parse_export_resources(
            _read_export_lines(spark, data_dir), [IMMUNIZATION]
        )
    )


def direct_average_vital_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean number of vital signs across all patients in the export."""
    lines = direct.prefilter_observations(
        _read_export_lines(spark, data_dir), VITAL_SIGNS
    )
    return direct.average_vital_signs(
        direct.parse_export_resources(lines, [PATIENT, OBSERVATION])
    )


def direct_recent_cholesterol_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest cholesterol report, using dates as written in the export."""
    lines = direct.prefilter_observations(
        _read_export_lines(spark, data_dir), *CHOLESTEROL_CODES
    )
    return direct.recent_cholesterol_report(
        direct.parse_export_resources(lines, [OBSERVATION, REPORT])
    )


def direct_patient_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a heading and two summary sentences for each patient in the export."""
    lines = direct.prefilter_observations(
        _read_export_lines(spark, data_dir), VITAL_SIGNS
    )
    return direct.patient_facts(direct.parse_export_resources(lines))


def refresh_profiles_incrementally(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Refresh the per-patient counts from the feed and list the patients whose counts changed."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.clone_into(
        Warehouse(spark, target), incremental.COUNTED_TYPES
    )
    return incremental.refresh_counts(data_folder.read("resource_feed"), warehouse)


def patient_history(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the SCD Type 2 patient dimension, one row per demographics version."""
    data_folder = DataFolder(spark, data_dir)
    tables = map(data_folder.read, ["raw_patient", "resource_feed"])
    with Scratch(spark) as scratch:
        history = dimensions.patient_history(*tables, scratch)
        return Warehouse(spark, target).replace("patient_history", history)


def build_star_schema(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all dimension and fact tables in one commit and count the orphaned fact rows."""
    warehouse = Warehouse(spark, target)
    tables = star.build_star_schema(DataFolder(spark, data_dir), warehouse)
    return star.check_foreign_keys(warehouse, tables)


def dim_facility(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the dimension of facilities stored or referenced by an immunization."""
    tables = map(DataFolder(spark, data_dir).read, ["raw_location", "raw_immunization"])
    return Warehouse(spark, target).replace(
        "dim_facility", dimensions.build_facility_dimension(*tables)
    )


def dim_code(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the dimension of all codes in use."""
    data_folder = DataFolder(spark, data_dir)
    tables = map(
        data_folder.read,
        ["raw_immunization", "raw_observation", "raw_diagnostic_report"],
    )
    return Warehouse(spark, target).replace(
        "dim_code", dimensions.build_code_dimension(*tables)
    )


def fact_measurement(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the fact table of all numeric observation values."""
    facts = dimensions.build_measurement_facts(
        DataFolder(spark, data_dir).read("raw_observation")
    )
    return Warehouse(spark, target).replace("fact_measurement", facts)


def fact_encounter(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the fact table of encounters referenced by observations and reports."""
    data_folder = DataFolder(spark, data_dir)
    facts = dimensions.build_encounter_facts(
        data_folder.read("raw_observation"), data_folder.read("raw_diagnostic_report")
    )
    return Warehouse(spark, target).replace("fact_encounter", facts)


def fact_immunization(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write and return the immunization fact table, including patient age and facility."""
    data_folder = DataFolder(spark, data_dir)
    tables = map(data_folder.read, ["raw_immunization", "raw_patient", "raw_location"])
    with Scratch(spark) as scratch:
        facts = dimensions.build_immunization_facts(*tables, scratch)
        return Warehouse(spark, target).replace("fact_immunization", facts)


def flatten_all_resource_types(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write a typed table for each resource type in the export and describe its columns."""
    warehouse = Warehouse(spark, target)
    tables = flatten.flatten_export(_read_export_lines(spark, data_dir), warehouse)
    return flatten.describe_tables(warehouse, tables)


def model_lineage_catalog(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Upsert the export into cloned raw tables, build the models, and record column lineage."""
    data_folder = DataFolder(spark, data_dir)
    warehouse = data_folder.clone_into(Warehouse(spark, target))
    lineage.backfill_load_audits(warehouse)
    lines = data_folder.read("export_lines")
    upsert_lines(lines, warehouse, load_id=compute_content_id(lines))
    catalog = models.build_models(warehouse, warehouse, prefix="merged")
    return lineage.record_lineage(warehouse, catalog)


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return DataFolder(spark, data_dir).read("export_lines")
