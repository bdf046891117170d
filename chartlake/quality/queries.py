"""Entry points for running the data quality checks on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.plans.events import union_events
from chartlake.plans.staging import Staging
from chartlake.quality import checks, keys, profiles
from chartlake.resources import IMMUNIZATION, OBSERVATION
from chartlake.sources.data_folder import DataFolder


def check_export_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the eight key tests on the export as if it had been loaded without constraints."""
    return keys.check_export_keys(DataFolder(spark, data_dir).read("export_lines"))


def check_dates_readable(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stored dates and times that are partial or unreadable."""
    return checks.find_irregular_times(DataFolder(spark, data_dir).raw_tables())


def check_patient_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the patient references that are malformed or orphaned."""
    staging = Staging.of_folder(spark, data_dir)
    return checks.find_broken_references(union_events(staging), staging.patients)


def check_clinical_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measurements outside their plausible range or in the wrong unit."""
    data_folder = DataFolder(spark, data_dir)
    observations = data_folder.read("raw_observation")
    ranges = data_folder.read("clinical_ranges")
    return checks.find_implausible_measurements(observations, ranges)


def check_measurement_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the measurements that differ fivefold or more from the patient's previous one."""
    return checks.find_delta_check_failures(
        DataFolder(spark, data_dir).read("raw_observation")
    )


def recording_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per month, how many events were recorded within a day, a week and a month."""
    return checks.summarize_recording_delays(DataFolder(spark, data_dir).raw_tables())


def check_events_in_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the events dated before the patient's birth or after their death."""
    staging = Staging.of_folder(spark, data_dir)
    return checks.find_events_outside_lifetime(union_events(staging), staging.patients)


def double_entered_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the duplicate immunizations and observations recorded under a different ID."""
    staging = Staging.of_folder(spark, data_dir)
    return checks.find_duplicate_events(
        union_events(staging, [IMMUNIZATION, OBSERVATION])
    )


def validate_resource_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all violations of the FHIR R4 structure rules in the exported resources."""
    return profiles.violations(DataFolder(spark, data_dir).read("export_lines"))


def profile_violation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count structure violations per element and rule, for reporting to the export's producer."""
    return profiles.summarize_violations(validate_resource_profiles(spark, data_dir))
