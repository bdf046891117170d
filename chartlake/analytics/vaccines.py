"""Vaccination coverage, care gaps, trends, dose series and lots.

As in the marts, doses are counted regardless of status, except in ``summarize_lot_usage``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import (
    INFLUENZA,
    LOT_AND_SITE,
    NOT_GIVEN_STATUSES,
    SEASON_START_MONTH,
    VaccineGroup,
    is_vital_sign,
    season_of,
    season_of_day,
    vaccine_name,
)
from chartlake.functions.documents import extract, instant, text
from chartlake.functions.references import (
    event_patient_id,
    event_patient_id_or_null,
    site_id,
)
from chartlake.functions.times import utc_day
from chartlake.operators.frames import with_pushdown_barrier, union_all
from chartlake.operators.numbering import number_rows
from chartlake.operators.ranking import top_per_key
from chartlake.plans.staging import FIELDS
from chartlake.resources import IMMUNIZATION

CURRENT_SEASON = 2024


def season_start(season: int) -> Column:
    return F.lit(datetime(season, SEASON_START_MONTH, 1, tzinfo=UTC))


def get_timestamped_doses(
    immunizations: DataFrame, vaccine: VaccineGroup = INFLUENZA
) -> DataFrame:
    """Return ``patient_id`` and ``occurrence_at`` for the vaccine's staged doses with a timestamp."""
    occurrence_at = F.when(vaccine.matches(), F.col("occurrence_at")).alias(
        "occurrence_at"
    )
    return with_pushdown_barrier(
        immunizations.select(event_patient_id(), occurrence_at)
    ).dropna()


def compute_seasonal_coverage(
    patients: DataFrame, immunizations: DataFrame, vaccine: VaccineGroup = INFLUENZA
) -> DataFrame:
    """Compute vaccination coverage by season and age band among patients alive at season start.

    Only seasons with doses are included. Patients are pre-aggregated by their first and last season
    alive, so only those few cohorts, not individual patients, are exploded across seasons. The
    supported date range limits the number of seasons to under 10,000.
    """
    first_season = season_of_day(F.date_sub("birth_date", 1)) + 1
    season_ranges = with_pushdown_barrier(
        patients.select(
            "patient_id",
            first_season.alias("first"),
            season_of("deceased_at").alias("last"),
        )
    )
    doses = get_timestamped_doses(immunizations, vaccine)
    vaccinated = with_pushdown_barrier(
        doses.select(
            "patient_id", season_of("occurrence_at").alias("season")
        ).distinct()
    )

    seasons = vaccinated.agg(F.collect_set("season")).scalar()
    cohorts = season_ranges.groupBy("first", "last").agg(F.count("*").alias("patients"))
    season_counts = union_all(
        [
            cohorts.withColumn("seasons", seasons).withColumn(
                "season", F.explode("seasons")
            ),
            vaccinated.join(season_ranges, "patient_id").withColumn(
                "vaccinated", F.lit(1)
            ),
        ]
    )
    age = F.col("season") - F.col("first")
    age_band = F.when(age < 18, "0-17").when(age < 65, "18-64").otherwise("65+")
    return (
        season_counts.filter("season >= first AND (last IS NULL OR season <= last)")
        .groupBy("season", age_band.alias("age_band"))
        .agg(
            F.sum("patients").alias("patients"),
            F.count("vaccinated").alias("vaccinated"),
        )
        .withColumn("coverage", F.col("vaccinated") / F.col("patients"))
    )


def find_influenza_care_gaps(
    patients: DataFrame,
    immunizations: DataFrame,
    observations: DataFrame,
    season: int = CURRENT_SEASON,
) -> DataFrame:
    """Find living patients with no dose since season start, with last dose and vital sign times."""
    living_patients = extract(
        patients,
        "resource",
        deceased_at=instant("deceasedDateTime"),
        flag=text("deceasedBoolean"),
    ).filter("deceased_at IS NULL AND flag IS DISTINCT FROM 'true'")
    vital_signs = observations.filter(is_vital_sign()).select(
        event_patient_id(), "effective_at"
    )
    last_seen = (
        union_all([get_timestamped_doses(immunizations), vital_signs])
        .groupBy("patient_id")
        .agg(
            F.max("occurrence_at").alias("last_influenza_at"),
            F.max("effective_at").alias("last_vital_sign_at"),
        )
    )
    last_dose_at = F.col("last_influenza_at")
    candidates = living_patients.select("patient_id").join(
        last_seen, "patient_id", "left"
    )
    return candidates.filter(
        last_dose_at.isNull() | (last_dose_at < season_start(season))
    )


def top_vaccines_by_year(immunizations: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` vaccines per UTC year with their share of that year's total doses."""
    year = F.year(utc_day("occurrence_at")).alias("dose_year")
    doses = with_pushdown_barrier(immunizations.select(year, vaccine_name())).filter(
        "dose_year IS NOT NULL"
    )
    counts = with_pushdown_barrier(
        doses.groupBy("dose_year", "vaccine_name").agg(
            F.count("*").alias("administrations")
        )
    )
    totals = counts.groupBy("dose_year").agg(F.sum("administrations").alias("doses"))
    sort_order = [F.desc("administrations"), F.asc_nulls_last("vaccine_name")]
    return (
        top_per_key(counts, ["dose_year"], sort_order, k, "vaccine_rank")
        .join(totals, "dose_year")
        .withColumn("share", F.col("administrations") / F.col("doses"))
        .select("dose_year", "vaccine_rank", "vaccine_name", "administrations", "share")
    )


def compute_dose_intervals(immunizations: DataFrame) -> DataFrame:
    """Number the doses per patient and vaccine code, and add UTC days since the previous dose."""
    columns = ["immunization_id", "patient_id", "cvx_code", "occurrence_at"]
    doses = with_pushdown_barrier(
        immunizations.select("*", event_patient_id()).select(columns)
    )
    numbered = number_rows(
        doses.dropna().filter("patient_id != ''"),
        ["patient_id", "cvx_code"],
        ["occurrence_at", "immunization_id"],
        lagged=["occurrence_at"],
    )
    gap_days = F.datediff(utc_day("occurrence_at"), utc_day("previous.occurrence_at"))
    return numbered.select(
        *columns,
        F.col("position").alias("dose_number"),
        gap_days.alias("days_since_previous"),
        F.col("group_size").alias("total_doses"),
    )


def summarize_lot_usage(immunizations: DataFrame) -> DataFrame:
    """Return dose, patient and site counts and the date range per vaccine code and lot.

    This measures recall impact, so records of doses that were not administered are excluded.
    """
    fields = {**FIELDS[IMMUNIZATION], **LOT_AND_SITE}
    doses = extract(immunizations, "resource", **fields).filter("lot_number != ''")
    return (
        doses.filter(
            F.col("status").isNull() | ~F.col("status").isin(*NOT_GIVEN_STATUSES)
        )
        .groupBy("cvx_code", "lot_number")
        .agg(
            F.count("*").alias("doses"),
            F.count_distinct(event_patient_id_or_null()).alias("patients"),
            F.count_distinct(site_id()).alias("sites"),
            F.min("occurrence_at").alias("first_at"),
            F.max("occurrence_at").alias("last_at"),
        )
    )
