"""Answer the five standard questions directly from an export, without a warehouse.

These queries follow looser rules than the marts:

* Every line holding a single JSON object counts, including duplicates and records without an id.
* The patient id is everything after a reference's first slash; events without one are excluded.
* Timestamps are compared as strings, not parsed. The day is the text before the ``T``.
* The mean number of vital signs covers all exported patients, including those with none.

The queries take the DataFrame returned by ``parse_export_resources``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import (
    CHOLESTEROL_CODES,
    INFLUENZA,
    VACCINE_FIELDS,
    VaccineGroup,
    is_vital_sign,
    vaccine_label,
)
from chartlake.functions.documents import may_hold, text
from chartlake.functions.numbers import coalesce_zero, format_two_decimals
from chartlake.functions.references import reference_tail
from chartlake.functions.times import written_day
from chartlake.ingest.screening import is_blank, with_raw_columns
from chartlake.operators.numbering import number_all
from chartlake.operators.ranking import first_per_key
from chartlake.plans.marts import rank_vaccines
from chartlake.plans.reports import latest_on_result_day
from chartlake.resources import (
    CLINICAL_TYPES,
    IMMUNIZATION,
    OBSERVATION,
    PATIENT,
    REPORT,
    ResourceType,
)
from chartlake.sources.export import is_in_chunk_files, filter_lines_by_type

# Sentence templates for patient facts, and the placeholder for missing values.
IMMUNIZATION_FACT = (
    "This patient has %d immunization(s) recorded and %s the influenza vaccine."
)
VITAL_SIGN_FACT = (
    "This patient has %d vital sign observation(s) recorded in the dataset."
)
NOT_AVAILABLE = "N/A"

_DEMOGRAPHIC_FIELDS = {
    "given_name": text("name[0].given[0]"),
    "family_name": text("name[0].family"),
    "gender": text("gender"),
    "birth_date": text("birthDate"),
}
_FIELDS = {
    PATIENT: _DEMOGRAPHIC_FIELDS,
    IMMUNIZATION: VACCINE_FIELDS,
    OBSERVATION: {"effective": text(OBSERVATION.time_path)},
    REPORT: {"effective": text(REPORT.time_path)},
}


def prefilter_observations(lines: DataFrame, *search_terms: str) -> DataFrame:
    """Drop observations that cannot match the given codes or categories, to avoid parsing them."""
    return lines.filter(
        ~is_in_chunk_files(OBSERVATION.name) | may_hold("line", *search_terms)
    )


def parse_export_resources(
    lines: DataFrame, types: Sequence[ResourceType] = CLINICAL_TYPES
) -> DataFrame:
    """Parse each line of the given types into a narrow row; ``malformed`` flags parse failures."""
    fields = {
        name: field
        for resource_type in types
        for name, field in _FIELDS[resource_type].items()
    }
    parsed = with_raw_columns(
        filter_lines_by_type(lines, types), "line", types, id=text("id"), **fields
    )
    patient_resource_id = F.when(_is_resource_type(PATIENT), F.nullif("id", F.lit("")))
    derived_cols = {
        "patient_id": F.coalesce(
            patient_resource_id, reference_tail("patient_reference")
        ),
        "malformed": ~F.col("well_formed") & ~is_blank(),
    }
    return parsed.withColumns(derived_cols).drop("line", "patient_reference")


def find_vaccinated_patients(
    resources: DataFrame, vaccine: VaccineGroup = INFLUENZA
) -> DataFrame:
    """Return the distinct ids of patients with at least one dose of the vaccine."""
    doses = _filter_well_formed(resources, IMMUNIZATION).filter(vaccine.matches())
    return doses.select("patient_id").filter("patient_id IS NOT NULL").distinct()


def number_cohort(patients: DataFrame) -> DataFrame:
    """Sort a cohort by id and add each patient's ``list_number`` and the ``cohort_size``."""
    numbered = number_all(patients, ["patient_id"]).orderBy("patient_id")
    return numbered.selectExpr(
        "patient_id", "position AS list_number", "group_size AS cohort_size"
    )


def top_vaccines(resources: DataFrame, k: int = 5) -> DataFrame:
    """Rank the top ``k`` vaccines by dose count; doses with no display or code are ``Unknown``."""
    doses = _filter_well_formed(resources, IMMUNIZATION).groupBy(vaccine_label())
    return rank_vaccines(doses.agg(F.count("*").alias("administrations")), k)


def average_vital_signs(resources: DataFrame) -> DataFrame:
    """Return one row with patient and vital sign counts, and the mean as a double and as text."""
    per_patient = (
        _filter_well_formed(resources, PATIENT, OBSERVATION)
        .filter(
            F.col("patient_id").isNotNull()
            & (_is_resource_type(PATIENT) | is_vital_sign())
        )
        .groupBy("patient_id")
        .agg(
            F.max(_is_resource_type(PATIENT)).alias("exported"),
            F.count_if(is_vital_sign()).alias("signs"),
        )
    )
    totals = per_patient.filter("exported").agg(
        F.count("*").alias("patient_count"),
        coalesce_zero(F.sum("signs")).alias("vital_signs"),
    )
    average = F.coalesce(F.try_divide("vital_signs", "patient_count"), F.lit(0.0))
    return totals.withColumns(
        {"average": average, "average_text": format_two_decimals(average)}
    )


def recent_cholesterol_report(
    resources: DataFrame, codes: Sequence[str] = CHOLESTEROL_CODES
) -> DataFrame:
    """Return each patient's latest report from a day with a cholesterol result.

    Ties are broken by the lowest ``line_id``.
    """
    timestamped = resources.filter("patient_id IS NOT NULL AND effective != ''")
    with_day = timestamped.withColumn("day", written_day("effective"))
    latest = latest_on_result_day(
        _filter_well_formed(with_day, REPORT).select(
            "patient_id", "day", "id", "effective", "code", "line_id"
        ),
        _filter_well_formed(with_day, OBSERVATION).filter(F.col("code").isin(*codes)),
        [F.desc("effective"), F.asc("line_id")],
    )
    return latest.select(
        "patient_id", F.col("id").alias("report_id"), "effective", "code"
    )


def summarize_patients(resources: DataFrame) -> DataFrame:
    """Return each patient's demographics (from their first line), counts and ``had_influenza``."""
    patients = _filter_well_formed(resources, PATIENT).filter("patient_id IS NOT NULL")
    deduplicated = first_per_key(patients, ["patient_id"], ["line_id"])
    counts = (
        _filter_well_formed(resources, IMMUNIZATION, OBSERVATION)
        .groupBy("patient_id")
        .agg(
            F.count_if(_is_resource_type(IMMUNIZATION)).alias("immunizations"),
            F.count_if(is_vital_sign()).alias("vital_signs"),
            F.max(_is_resource_type(IMMUNIZATION) & INFLUENZA.matches()).alias(
                "had_influenza"
            ),
        )
    )
    joined = deduplicated.select("patient_id", *_DEMOGRAPHIC_FIELDS).join(
        counts, "patient_id", "left"
    )
    return joined.fillna({"immunizations": 0, "vital_signs": 0, "had_influenza": False})


def patient_facts(resources: DataFrame, patient_id: str | None = None) -> DataFrame:
    """Return demographics and two summary sentences per patient, or only for ``patient_id``."""
    if patient_id is not None:
        resources = resources.filter(F.col("patient_id") == patient_id)
    summaries = summarize_patients(resources).fillna(
        NOT_AVAILABLE, list(_DEMOGRAPHIC_FIELDS)
    )
    verb = F.when(F.col("had_influenza"), "received").otherwise("did not receive")
    return summaries.select(
        "patient_id",
        F.concat_ws(" ", "given_name", "family_name").alias("full_name"),
        "gender",
        "birth_date",
        F.format_string(IMMUNIZATION_FACT, "immunizations", verb).alias("fact_1"),
        F.format_string(VITAL_SIGN_FACT, "vital_signs").alias("fact_2"),
    )


def filter_to_first_patient(resources: DataFrame) -> DataFrame:
    """Return the resources for the lowest exported patient id; empty if there are no patients."""
    min_patient_id = (
        _filter_well_formed(resources, PATIENT).agg(F.min("patient_id")).scalar()
    )
    return resources.filter(F.col("patient_id") == min_patient_id)


def _is_resource_type(resource_type: ResourceType) -> Column:
    return F.col("resource_type") == resource_type.name


def _filter_well_formed(resources: DataFrame, *types: ResourceType) -> DataFrame:
    return resources.filter(
        is_in_chunk_files(*[t.name for t in types]) & F.col("well_formed")
    )
