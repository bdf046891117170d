"""Entry points for running the analyses and extracts on a data folder.

The data folder is never modified. Tables are written to the warehouse at ``target``, which
defaults to a new warehouse in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import activity, cohorts, lipids, sketches, vaccines, vitals
from chartlake.plans.events import union_events, with_event_counts
from chartlake.plans.staging import Staging
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.export import read_export
from chartlake.sources.scratch import materialize
from chartlake.sources.warehouse import Warehouse


def cholesterol_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports with a same-day cholesterol result and the number of matching results."""
    staging = Staging.of_folder(spark, data_dir)
    return lipids.cholesterol_reports(staging.reports, staging.observations)


def recent_report_lipid_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each patient's latest cholesterol report with the lipid values measured that day."""
    data = DataFolder(spark, data_dir)
    return lipids.get_latest_lipid_values(
        Staging(data).reports, data.read("raw_observation")
    )


def lipid_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the annual rate of change in each patient's cholesterol, LDL and triglycerides."""
    return lipids.compute_lipid_trends(
        DataFolder(spark, data_dir).read("raw_observation")
    )


def compare_report_day_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patients whose latest cholesterol report differs when matched by UTC vs. source date."""
    data = DataFolder(spark, data_dir)
    return lipids.find_day_rule_differences(
        data.read("raw_diagnostic_report"), data.read("raw_observation")
    )


def report_result_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each report's referenced observations and whether the same-day rule would match them."""
    data = DataFolder(spark, data_dir)
    return lipids.check_result_links(
        data.read("raw_diagnostic_report"), data.read("raw_observation")
    )


def influenza_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the influenza vaccination rate among living patients by season and age band."""
    staging = Staging.of_folder(spark, data_dir)
    return vaccines.compute_seasonal_coverage(staging.patients, staging.immunizations)


def influenza_care_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an outreach list of living patients without an influenza vaccine this season."""
    staging = Staging.of_folder(spark, data_dir)
    return vaccines.find_influenza_care_gaps(
        staging.patients, staging.immunizations, staging.observations
    )


def top_vaccines_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five vaccines per year with their share of that year's doses."""
    return vaccines.top_vaccines_by_year(
        Staging.of_folder(spark, data_dir).immunizations
    )


def vaccine_dose_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the doses per patient and vaccine, and compute the days between consecutive doses."""
    return vaccines.compute_dose_intervals(
        Staging.of_folder(spark, data_dir).immunizations
    )


def vaccine_lot_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize doses, patients, sites and date range per vaccine lot to assess recall impact."""
    return vaccines.summarize_lot_usage(
        DataFolder(spark, data_dir).read("raw_immunization")
    )


def vital_signs_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average vital sign counts by gender and birth decade, over all and over measured patients."""
    data = DataFolder(spark, data_dir)
    return vitals.summarize_by_demographics(
        Staging(data).patients, data.read("raw_observation")
    )


def latest_vital_signs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per patient and vital sign."""
    return vitals.get_latest_values(DataFolder(spark, data_dir).read("raw_observation"))


def patient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine each patient's immunizations, observations and reports into a numbered timeline."""
    return activity.build_patient_timeline(
        union_events(Staging.of_folder(spark, data_dir))
    )


def care_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's events into care episodes, split at gaps of more than 30 days."""
    return activity.build_care_episodes(
        union_events(Staging.of_folder(spark, data_dir))
    )


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count monthly events and active patients per type, with subtotals, to detect load gaps."""
    return activity.compute_monthly_volumes(
        union_events(Staging.of_folder(spark, data_dir))
    )


def location_immunization_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up dose and vaccinated patient counts through the care site hierarchy."""
    data = DataFolder(spark, data_dir)
    return activity.count_doses_by_location(
        data.read("raw_location"), data.read("raw_immunization")
    )


def value_set_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a patient cohort for each maintained value set."""
    data = DataFolder(spark, data_dir)
    return cohorts.find_value_set_members(
        Staging(data).observations, data.read("value_sets")
    )


def export_cohort_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write the influenza cohort's resources as a new NDJSON export and return counts per type."""
    data = DataFolder(spark, data_dir)
    patients = data.read("raw_patient")
    doses = Staging(data).immunizations
    cohort = materialize(cohorts.find_vaccinated_patients(patients, doses))
    raw_tables = data.raw_tables()
    warehouse = Warehouse(spark, target)
    export_path = cohorts.write_cohort_export(
        cohort, raw_tables, warehouse, "influenza_cohort"
    )
    return cohorts.summarize_cohort_export(
        read_export(spark, export_path), cohort, raw_tables
    )


def sample_patient_dataset(
    spark: SparkSession, data_dir: str, target: str | None = None, seed: int = 0
) -> DataFrame:
    """Write a 10% sample of patients with all their resources and return their event counts."""
    data = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    sampled_ids = cohorts.sample_patients(data.read("raw_patient"), seed=seed)
    cohorts.write_cohort_tables(sampled_ids, data.raw_tables(), warehouse)
    return with_event_counts(
        warehouse.read("raw_patient").select("patient_id"),
        immunizations=warehouse.read("raw_immunization"),
        observations=warehouse.read("raw_observation"),
        reports=warehouse.read("raw_diagnostic_report"),
    )


def approx_patients_per_code(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store mergeable patient sketches per code and year, and estimate cohort sizes from them."""
    patient_sketches = sketches.build_patient_sketches(
        Staging.of_folder(spark, data_dir).observations
    )
    return sketches.estimate_cohort_sizes(
        Warehouse(spark, target).replace("code_sketches", patient_sketches)
    )


def approx_measurement_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distribution of each measurement as a basis for plausible value ranges."""
    return sketches.estimate_measurement_distribution(
        DataFolder(spark, data_dir).read("raw_observation")
    )


def approx_frequent_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the patients with enough observations to skew per-patient averages."""
    return sketches.find_frequent_patients(
        DataFolder(spark, data_dir).read("raw_observation")
    )
