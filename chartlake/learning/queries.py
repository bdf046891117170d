"""Entry points that train and apply the models on a data folder."""

from pyspark.sql import DataFrame, SparkSession

from chartlake.learning import cholesterol, segments, uptake
from chartlake.plans.events import get_care_events, with_event_counts
from chartlake.plans.staging import Staging
from chartlake.sources.data_folder import DataFolder


def predict_influenza_uptake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of this season's influenza vaccine uptake and score the held-out patients."""
    staging = Staging.of_folder(spark, data_dir)
    examples = uptake.build_uptake_examples(
        staging.patients, staging.immunizations, staging.observations
    )
    return uptake.predict_uptake(examples)


def predict_total_cholesterol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of the next total cholesterol reading and score the held-out patients."""
    data = DataFolder(spark, data_dir)
    patients = Staging(data).patients
    observations = data.read("raw_observation")
    return cholesterol.predict_cholesterol(
        cholesterol.build_cholesterol_examples(patients, observations)
    )


def segment_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patients into four segments by their immunization, vital sign and report counts."""
    data = DataFolder(spark, data_dir)
    events = get_care_events(data)
    event_counts = with_event_counts(
        data.read("raw_patient").select("patient_id"), **events
    )
    return segments.segment_by_counts(event_counts, list(events))
