"""Record linkage queries that run against a data folder."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.identity import links, matching
from chartlake.plans.events import get_care_events
from chartlake.sources.data_folder import DataFolder


def resolve_merged_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each record to its survivor, with the immunizations of all records merged into it."""
    data = DataFolder(spark, data_dir)
    resolved = links.resolve_survivors(data.read("raw_patient"))
    return links.with_pooled_immunizations(resolved, data.read("raw_immunization"))


def link_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group records into persons by shared identifiers to avoid double counting."""
    return links.resolve_persons(DataFolder(spark, data_dir).read("raw_patient"))


def person_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each person's immunizations, vital signs and reports across their linked records."""
    data = DataFolder(spark, data_dir)
    return links.count_events_per_person(
        links.resolve_persons(data.read("raw_patient")), **get_care_events(data)
    )


def match_similar_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score potential duplicate patients, tolerating misspelled or missing demographics."""
    return matching.find_similar_pairs(DataFolder(spark, data_dir).read("raw_patient"))
