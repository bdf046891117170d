"""Data quality checks for the timestamps, references and values of stored resources."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.errors import CheckFailedError
from chartlake.functions.clinical import EFFECTIVE_AT, QUANTITY_FIELDS
from chartlake.functions.documents import extract, instant, text
from chartlake.functions.references import event_patient_id
from chartlake.functions.times import to_instant, utc_day, utc_month
from chartlake.operators.frames import with_pushdown_barrier, union_all
from chartlake.operators.groups import with_group_aggregates
from chartlake.operators.joins import (
    KeySet,
    broadcast_if_small,
    join_lookup,
    join_small_lookup,
)
from chartlake.operators.numbering import number_rows
from chartlake.resources import EVENT_TYPES, ResourceType
from chartlake.sources.scratch import materialize

_PATIENT_TIME_PATHS = ["birthDate", "deceasedDateTime"]
_DELAY_THRESHOLD_DAYS = {"within_a_day": 1, "within_a_week": 7, "within_a_month": 30}


def find_irregular_times(raw_tables: Mapping[ResourceType, DataFrame]) -> DataFrame:
    """Return date and time values that are ``partial`` (year or month only) or ``unreadable``."""

    def extract_time_values(resource_type: ResourceType, df: DataFrame) -> DataFrame:
        paths = (
            [resource_type.time_path]
            if resource_type.time_path
            else _PATIENT_TIME_PATHS
        )
        parsed = extract(df, "resource", **{path: text(path) for path in paths})
        id_columns = [
            F.lit(resource_type.table).alias("table_name"),
            F.col(resource_type.key).alias("resource_id"),
        ]
        return parsed.unpivot(id_columns, paths, "field", "value")

    time_values = union_all(
        extract_time_values(*table) for table in raw_tables.items()
    ).filter("value IS NOT NULL")
    problem = F.when(to_instant("value").isNull(), "unreadable").when(
        F.length("value") < len("YYYY-MM-DD"), "partial"
    )
    return time_values.withColumn("problem", problem).filter("problem IS NOT NULL")


def require_regular_times(raw_tables: Mapping[ResourceType, DataFrame]) -> None:
    """Raise ``CheckFailedError`` if staging would pad a partial time or parse a time as null."""
    if irregular_count := find_irregular_times(raw_tables).count():
        raise CheckFailedError(
            f"{irregular_count} time value(s) are partial or unreadable"
        )


def summarize_recording_delays(
    raw_tables: Mapping[ResourceType, DataFrame],
) -> DataFrame:
    """Summarize the delay from event to last update, in calendar days, per table and UTC month.

    This shows the lookback window an incremental load needs and when monthly metrics stabilize.
    Events without both a parseable event time and ``meta.lastUpdated`` are excluded. Negative
    delays indicate an incorrect date and are counted separately.
    """

    def compute_delays(resource_type: ResourceType) -> DataFrame:
        time_fields = {
            "at": instant(resource_type.time_path),
            "recorded": instant("meta.lastUpdated"),
        }
        return extract(raw_tables[resource_type], "resource", **time_fields).select(
            F.lit(resource_type.table).alias("table_name"),
            utc_month("at").alias("event_month"),
            F.datediff(utc_day("recorded"), utc_day("at")).alias("delay"),
        )

    return (
        union_all(map(compute_delays, EVENT_TYPES))
        .filter("delay IS NOT NULL")
        .groupBy("table_name", "event_month")
        .agg(
            F.count("*").alias("events"),
            F.count_if(F.col("delay") < 0).alias("recorded_before_event"),
            *[
                F.count_if(F.col("delay").between(0, days)).alias(name)
                for name, days in _DELAY_THRESHOLD_DAYS.items()
            ],
            F.max("delay").alias("longest_delay_days"),
        )
    )


def find_broken_references(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the distinct malformed or orphaned patient references, each with its ``problem``."""
    references = materialize(
        events.groupBy("table_name", "patient_reference")
        .agg(
            F.count("*").alias("row_count"),
            F.min("resource_id").alias("first_resource_id"),
        )
        .select("*", event_patient_id())
    )
    known_patients = patients.select("patient_id", F.lit(True).alias("known"))
    problem = (
        F.when(F.col("patient_id") == "", "no_patient_id")
        .when(~F.col("patient_reference").startswith("Patient/"), "wrong_type")
        .when(F.col("known").isNull(), "unknown_patient")
        .when(
            F.col("patient_reference") != F.concat(F.lit("Patient/"), "patient_id"),
            "extra_path",
        )
    )
    return (
        join_lookup(
            references,
            known_patients,
            ["patient_id"],
            "left",
            spread_by="patient_reference",
        )
        .withColumn("problem", problem)
        .filter("problem IS NOT NULL")
        .select(
            "table_name",
            "patient_reference",
            "problem",
            "row_count",
            "first_resource_id",
        )
    )


def find_range_violations(measurements: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return rows whose ``value`` or ``unit`` violates their code's range, with the ``problem``.

    Bounds are inclusive, null or NaN bounds are ignored, and a range with no unit accepts any unit.
    """

    def nan_to_null(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name)).alias(name)

    expected_unit = F.col("unit").alias("expected_unit")
    bounds = ranges.select(
        "code", expected_unit, nan_to_null("low"), nan_to_null("high")
    )
    unit_mismatch = F.col("expected_unit").isNotNull() & ~F.equal_null(
        "unit", "expected_unit"
    )
    problem = (
        F.when(unit_mismatch, "wrong_unit")
        .when(F.col("value") < F.col("low"), "too_low")
        .when(F.col("value") > F.col("high"), "too_high")
    )
    non_null = measurements.filter("value IS NOT NULL")
    if non_null.isStreaming:
        # A stream cannot be sampled for skewed codes, but the micro-batch size limits the skew.
        joined = non_null.join(broadcast_if_small(bounds), "code")
    else:
        joined = join_small_lookup(
            non_null, bounds, ["code"], spread_by=non_null.columns[0]
        )
    return joined.select(*measurements.columns, problem.alias("problem")).dropna(
        subset="problem"
    )


def find_implausible_measurements(
    observations: DataFrame, ranges: DataFrame
) -> DataFrame:
    """Return observations whose numeric value is out of range or in the wrong unit."""
    candidates = KeySet(ranges, ["code"]).prefilter(observations)
    measurements = extract(candidates, "resource", **QUANTITY_FIELDS).select(
        "observation_id", event_patient_id(), "code", *QUANTITY_FIELDS
    )
    return find_range_violations(measurements, ranges)


def find_delta_check_failures(observations: DataFrame, factor: float = 5) -> DataFrame:
    """Return measurements that rose or fell at least ``factor``-fold from the patient's prior one.

    This is a laboratory delta check. It catches misplaced decimal points and swapped samples
    even when the value is in range. Only positive values with the same code and unit are compared.
    """
    partition_by = ["patient_id", "code", "unit"]
    order_by = ["effective_at", "observation_id"]
    parsed = extract(observations, "resource", **EFFECTIVE_AT, **QUANTITY_FIELDS)
    measurements = parsed.select(
        "observation_id", event_patient_id(), "code", "unit", "effective_at", "value"
    ).filter(
        "patient_id != '' AND code IS NOT NULL AND effective_at IS NOT NULL AND value > 0"
    )
    value = F.col("value")
    previous_value = F.col("previous.value")
    return (
        number_rows(
            measurements, partition_by, order_by, lagged=["observation_id", "value"]
        )
        .filter((value >= factor * previous_value) | (previous_value >= factor * value))
        .select(
            *measurements.columns,
            F.col("previous.observation_id").alias("previous_id"),
            previous_value.alias("previous_value"),
        )
    )


def find_events_outside_lifetime(events: DataFrame, patients: DataFrame) -> DataFrame:
    """Return events whose UTC date is before the patient's birth or after their death."""
    id_columns = ["table_name", "resource_id", "patient_id"]
    event_days = events.select(*id_columns, utc_day("event_at").alias("day"))
    lifespans = with_pushdown_barrier(
        patients.select(
            "patient_id", "birth_date", utc_day("deceased_at").alias("death_date")
        )
    )
    days_before = F.datediff("birth_date", "day")
    days_after = F.datediff("day", "death_date")
    return (
        join_lookup(event_days, lifespans, ["patient_id"], spread_by="resource_id")
        .filter((days_before > 0) | (days_after > 0))
        .select(
            *id_columns,
            F.when(days_before > 0, "before_birth")
            .otherwise("after_death")
            .alias("problem"),
            F.when(days_before > 0, days_before)
            .otherwise(days_after)
            .alias("days_outside"),
        )
    )


def find_duplicate_events(events: DataFrame) -> DataFrame:
    """Return duplicates by table, patient, code and timestamp, excluding each group's lowest ID."""
    dedup_key = ["table_name", "patient_id", "code", "event_at"]
    candidates = with_pushdown_barrier(
        events.filter("patient_id != ''").select("resource_id", *dedup_key)
    )
    with_group_stats = with_group_aggregates(
        materialize(candidates.dropna()),
        dedup_key,
        kept_id=F.min("resource_id"),
        group_size=F.count("*"),
    )
    duplicates = with_group_stats.filter("resource_id != kept_id")
    return duplicates.select("table_name", "resource_id", "kept_id", "group_size")
