"""Marts built from the staging models, and the queries derived from them.

An event's patient id is the second segment of its reference. Unless a mart is driven by the
patient table, unknown ids and the empty id also count as patients.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import (
    CHOLESTEROL_CODES,
    INFLUENZA,
    VaccineGroup,
    is_vital_sign,
    vaccine_name,
)
from chartlake.functions.numbers import divide_to_two_decimals
from chartlake.functions.references import event_patient_id
from chartlake.operators.frames import with_pushdown_barrier
from chartlake.operators.joins import LargeKeySet, fits_broadcast
from chartlake.operators.ranking import top
from chartlake.plans.events import with_event_counts
from chartlake.plans.reports import latest_report_with_result
from chartlake.sources.scratch import materialize

RECORD_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def rank_vaccines(counts: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` vaccines by ``administrations``, breaking ties by name, nulls last."""
    order = [F.desc("administrations"), F.asc_nulls_last("vaccine_name")]
    ranked = top(counts, order, k, "vaccine_rank")
    return ranked.select("vaccine_rank", "vaccine_name", "administrations")


def immunization_stats(
    immunizations: DataFrame, vaccine: VaccineGroup = INFLUENZA
) -> DataFrame:
    """Return one row with the count of patients given ``vaccine`` and the top five vaccines.

    The list is null if there are no immunizations. Both metrics share one shuffle that counts doses
    by vaccine name and vaccinated patient, so the resources are parsed only once.
    """
    vaccinated = F.when(vaccine.matches(), event_patient_id()).alias(
        "vaccinated_patient"
    )
    doses = with_pushdown_barrier(
        immunizations.groupBy(vaccine_name(), vaccinated).count()
    )
    patient_count = doses.agg(F.count_distinct("vaccinated_patient")).scalar()
    counts = doses.groupBy("vaccine_name").agg(F.sum("count").alias("administrations"))
    ranked = rank_vaccines(counts).agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("ranked")
    )
    top_entries = F.transform("ranked", lambda entry: entry.dropFields("vaccine_rank"))
    return ranked.select(
        patient_count.alias(f"patients_with_{vaccine.keyword}_vaccine"),
        F.when(F.size("ranked") > 0, top_entries).alias("top_5_vaccines"),
    )


def vital_signs_per_patient(observations: DataFrame) -> DataFrame:
    """Return one row with the mean vital sign count of patients who have any (null if none do)."""
    counts = observations.filter(is_vital_sign()).groupBy(event_patient_id()).count()
    mean = divide_to_two_decimals(F.sum("count"), F.count("*"))
    return counts.agg(mean.alias("avg_vital_signs_per_patient"))


def recent_cholesterol_report(
    reports: DataFrame,
    observations: DataFrame,
    codes: Sequence[str] = CHOLESTEROL_CODES,
) -> DataFrame:
    """Return each patient's latest report that falls on a UTC day with a cholesterol result.

    Resources can contain large attachments, so reports are selected on a narrow projection and
    only their ids are materialized and joined back. The ids are broadcast if they fit. Otherwise,
    a hash or Bloom prefilter keeps most non-matching reports out of the shuffle, and a compacted
    table's bucketing avoids shuffling the reports altogether.
    """
    join_key = "diagnostic_report_id"
    latest_ids = materialize(
        latest_report_with_result(reports, observations, codes).select(join_key)
    )
    if fits_broadcast(latest_ids):
        matched = reports.join(F.broadcast(latest_ids), join_key, "left_semi")
    else:
        matched = (
            LargeKeySet(latest_ids, [join_key])
            .prefilter(reports)
            .join(latest_ids, join_key, "left_semi")
        )
    return matched.select(
        event_patient_id(), join_key, "effective_at", "code", "resource"
    )


def patient_profile(
    patients: DataFrame, immunizations: DataFrame, observations: DataFrame
) -> DataFrame:
    """Return one row per patient with demographics and counts of immunizations and vital signs."""
    return with_event_counts(
        patients.drop("resource"),
        immunization_count=immunizations,
        vital_sign_observation_count=observations.filter(is_vital_sign()),
    )


def top_vaccines(immunizations: DataFrame) -> DataFrame:
    """Compute the ``explode_top_vaccines`` result from counts by name, without the full mart."""
    counts = immunizations.groupBy(vaccine_name()).agg(
        F.count("*").alias("administrations")
    )
    return rank_vaccines(counts).withColumn(
        "administrations", F.col("administrations").cast("int")
    )


def explode_top_vaccines(stats: DataFrame) -> DataFrame:
    """Explode the ``top_5_vaccines`` array from ``immunization_stats`` into ranked rows."""
    return stats.select(F.posexplode("top_5_vaccines").alias("place", "entry")).select(
        (F.col("place") + 1).alias("vaccine_rank"),
        "entry.vaccine_name",
        F.col("entry.administrations").cast("int").alias("administrations"),
    )


def build_profile_record(
    patients: DataFrame,
    immunizations: DataFrame,
    observations: DataFrame,
    patient_id: str | None = None,
) -> DataFrame:
    """Return one patient's counts and their full profile as a JSON ``record``.

    Defaults to the patient with the smallest id. Other patients' rows are not shuffled.
    """
    target_id = (
        patients.agg(F.min("patient_id")).scalar() if patient_id is None else patient_id
    )
    profile = patient_profile(
        patients.filter(F.col("patient_id") == target_id),
        immunizations.filter(event_patient_id() == target_id),
        observations.filter(event_patient_id() == target_id),
    )
    return profile.select(
        "patient_id",
        "immunization_count",
        "vital_sign_observation_count",
        F.to_json(F.struct("*"), RECORD_JSON_OPTIONS).alias("record"),
    )


def get_patient_resource(patients: DataFrame, patient_id: str) -> DataFrame:
    """Return a patient's stored resource, or an empty DataFrame if the id is unknown."""
    return patients.filter(F.col("patient_id") == patient_id).select(
        "patient_id", "resource"
    )
