"""Vital signs per demographic group and per patient."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import EFFECTIVE_AT, QUANTITY_FIELDS, is_vital_sign
from chartlake.functions.documents import extract
from chartlake.functions.numbers import divide_to_two_decimals
from chartlake.functions.references import event_patient_id
from chartlake.functions.times import descending_time_key
from chartlake.plans.events import with_event_counts


def summarize_by_demographics(
    patients: DataFrame, observations: DataFrame
) -> DataFrame:
    """Compute mean vital sign counts by gender and birth decade (``N/A`` and -1 if unknown).

    ``avg_all`` divides by all of a group's patients, ``avg_measured`` by those with vital signs.
    """
    birth_year = F.year("birth_date")
    demographics = patients.select(
        "patient_id",
        F.coalesce("gender", F.lit("N/A")).alias("gender"),
        F.coalesce(birth_year - birth_year % 10, F.lit(-1)).alias("birth_decade"),
    )
    totals = (
        with_event_counts(demographics, signs=observations.filter(is_vital_sign()))
        .groupBy("gender", "birth_decade")
        .agg(
            F.count("*").alias("patients"),
            F.count_if(F.col("signs") > 0).alias("measured_patients"),
            F.sum("signs").alias("vital_signs"),
        )
    )
    denominators = {"avg_all": "patients", "avg_measured": "measured_patients"}
    return totals.withColumns(
        {
            name: divide_to_two_decimals(
                F.col("vital_signs"), F.col(denominator), digits=12
            )
            for name, denominator in denominators.items()
        }
    )


def get_latest_values(observations: DataFrame) -> DataFrame:
    """Return the latest numeric reading and the reading count per patient and vital sign."""
    vital_signs = observations.filter(is_vital_sign() & (event_patient_id() != ""))
    parsed = extract(vital_signs, "resource", **EFFECTIVE_AT, **QUANTITY_FIELDS)
    readings = parsed.filter(
        "code IS NOT NULL AND effective_at IS NOT NULL AND value IS NOT NULL"
    )
    output_columns = ["observation_id", "effective_at", *QUANTITY_FIELDS]
    latest = F.min(
        F.struct(descending_time_key("effective_at"), *output_columns)
    ).alias("latest")
    return (
        readings.groupBy(event_patient_id(), "code")
        .agg(latest, F.count("*").alias("readings"))
        .select(
            "patient_id",
            "code",
            *[f"latest.{column}" for column in output_columns],
            "readings",
        )
    )
