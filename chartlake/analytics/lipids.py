"""Cholesterol reports, lipid values and trends, and checks of the same-day matching rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import (
    CHOLESTEROL_CODES,
    CHOLESTEROL_UNIT,
    EFFECTIVE_AT,
    LDL_CHOLESTEROL,
    QUANTITY_FIELDS,
    TOTAL_CHOLESTEROL,
    TRIGLYCERIDES,
)
from chartlake.functions.documents import (
    extract,
    items,
    text,
    variant_text,
    with_fields,
)
from chartlake.functions.references import event_patient_id, referenced_id
from chartlake.functions.times import (
    DAYS_PER_YEAR,
    descending_time_key,
    utc_day,
    written_day,
)
from chartlake.operators.joins import join_lookup
from chartlake.operators.numbering import number_rows
from chartlake.operators.ranking import first_per_key
from chartlake.plans.reports import (
    PATIENT_DAY_KEY,
    key_by_patient_day,
    latest_on_result_day,
    most_recent_first,
)
from chartlake.sources.scratch import materialize

_LIPIDS = {
    "total_cholesterol": TOTAL_CHOLESTEROL,
    "ldl": LDL_CHOLESTEROL,
    "triglycerides": TRIGLYCERIDES,
}


def cholesterol_reports(reports: DataFrame, observations: DataFrame) -> DataFrame:
    """Return the staged reports that match a cholesterol result on patient and UTC day.

    ``matching_observations`` counts those results; ``recency`` is 1 for a patient's latest report.
    """
    results_by_day = key_by_patient_day(
        _filter_cholesterol_results(observations)
    ).groupBy(*PATIENT_DAY_KEY)
    matched_reports = join_lookup(
        materialize(
            key_by_patient_day(reports, "diagnostic_report_id", "effective_at")
        ),
        results_by_day.agg(F.count("*").alias("matching_observations")),
        PATIENT_DAY_KEY,
        spread_by="diagnostic_report_id",
    )
    columns = [
        "diagnostic_report_id",
        "patient_id",
        "effective_at",
        "matching_observations",
    ]
    numbered = number_rows(
        matched_reports.select(columns), ["patient_id"], most_recent_first()
    )
    return numbered.select(*columns, F.col("position").alias("recency"))


def get_latest_lipid_values(reports: DataFrame, observations: DataFrame) -> DataFrame:
    """Return each patient's latest cholesterol report with that day's last mg/dL value per lipid."""
    results = _parse_measured_results(observations)
    is_valid = F.col("value").isNotNull() & (F.col("unit") == CHOLESTEROL_UNIT)
    reading = F.struct(descending_time_key("effective_at"), "observation_id", "value")
    panels = results.groupBy(*PATIENT_DAY_KEY).agg(
        *[
            F.min(F.when(is_valid & (F.col("code") == code), reading))["value"].alias(
                lipid
            )
            for lipid, code in _LIPIDS.items()
        ]
    )
    keyed_reports = key_by_patient_day(reports, "diagnostic_report_id", "effective_at")
    matched_reports = first_per_key(
        keyed_reports, PATIENT_DAY_KEY, most_recent_first()
    ).join(panels, PATIENT_DAY_KEY)
    return first_per_key(matched_reports, ["patient_id"], most_recent_first()).select(
        "patient_id", "diagnostic_report_id", F.col("day").alias("report_day"), *_LIPIDS
    )


def compute_lipid_trends(observations: DataFrame) -> DataFrame:
    """Compute the latest value and annual rate of change per patient and lipid.

    The rate is the least-squares slope over all positive readings in mg/dL. Only lipids measured
    on at least two UTC days are included.
    """
    is_valid = (F.col("value") > 0) & (F.col("unit") == CHOLESTEROL_UNIT)
    latest = F.min(
        F.struct(descending_time_key("effective_at"), "observation_id", "value")
    )
    return (
        _parse_measured_results(observations.filter(event_patient_id() != ""))
        .filter(is_valid)
        .groupBy("patient_id", "code")
        .agg(
            F.count("*").alias("readings"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            latest["value"].alias("last_value"),
            (F.regr_slope("value", F.unix_date("day")) * DAYS_PER_YEAR).alias(
                "change_per_year"
            ),
        )
        .filter("first_day < last_day")
    )


def find_day_rule_differences(reports: DataFrame, observations: DataFrame) -> DataFrame:
    """Find patients whose latest cholesterol report differs when matched by UTC vs. source date."""
    sort_order = [
        F.desc("effective_at"),
        F.desc("effective"),
        F.asc("diagnostic_report_id"),
    ]
    latest_reports = latest_on_result_day(
        _explode_by_day_rule(reports, "diagnostic_report_id"),
        _explode_by_day_rule(_filter_cholesterol_results(observations)),
        sort_order,
        owner=["patient_id", "rule"],
    )
    report_id = F.col("diagnostic_report_id")
    pivot_columns = [
        F.max(F.when(F.col("rule") == rule, report_id)).alias(f"{rule}_report_id")
        for rule in ("utc", "written")
    ]
    pivoted = latest_reports.groupBy("patient_id").agg(*pivot_columns)
    return pivoted.filter("utc_report_id IS DISTINCT FROM written_report_id")


def check_result_links(reports: DataFrame, observations: DataFrame) -> DataFrame:
    """Flag whether each observation a report references exists and has the same patient and UTC day."""
    parsed = extract(reports, "resource", results=items("result"), **EFFECTIVE_AT)
    result_ids = F.transform(
        "results", lambda result: referenced_id(variant_text(result, "reference"))
    )
    links = parsed.select(
        "diagnostic_report_id",
        event_patient_id(),
        utc_day("effective_at").alias("day"),
        F.explode(F.array_distinct(F.array_compact(result_ids))).alias(
            "observation_id"
        ),
    )
    observation_lookup = with_fields(observations, "resource", **EFFECTIVE_AT).select(
        "observation_id",
        F.struct(
            "code", event_patient_id(), utc_day("effective_at").alias("day")
        ).alias("stored"),
    )
    joined = join_lookup(
        materialize(links),
        observation_lookup,
        ["observation_id"],
        "left",
        spread_by="diagnostic_report_id",
    )
    return joined.selectExpr(
        "diagnostic_report_id",
        "observation_id",
        "stored IS NOT NULL AS found",
        "stored.code",
        "stored.patient_id = patient_id AS same_patient",
        "stored.day = day AS same_day",
    )


def _filter_cholesterol_results(observations: DataFrame) -> DataFrame:
    return observations.filter(F.col("code").isin(*CHOLESTEROL_CODES))


def _parse_measured_results(observations: DataFrame) -> DataFrame:
    results = _filter_cholesterol_results(observations)
    parsed = with_fields(results, "resource", **EFFECTIVE_AT, **QUANTITY_FIELDS)
    return key_by_patient_day(
        parsed, "observation_id", "code", "effective_at", *QUANTITY_FIELDS
    )


def _explode_by_day_rule(events: DataFrame, *columns: str) -> DataFrame:
    """Emit one row per event and rule, with that rule's ``day`` and the other rule's time nulled."""
    parsed = extract(
        events, "resource", effective=text("effectiveDateTime"), **EFFECTIVE_AT
    )
    day_columns = {
        "utc": utc_day("effective_at").cast("string"),
        "written": written_day("effective"),
    }
    stack_expr = F.expr(
        "stack(2, 'utc', utc, effective_at, NULL, 'written', written, NULL, effective)"
    )
    dated_events = parsed.filter("effective != ''").withColumns(day_columns)
    stacked = stack_expr.alias("rule", "day", "effective_at", "effective")
    return dated_events.select(event_patient_id(), *columns, stacked).filter(
        "day IS NOT NULL"
    )
