"""Match diagnostic reports to lab results by patient and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import CHOLESTEROL_CODES
from chartlake.functions.references import event_patient_id
from chartlake.functions.times import utc_day
from chartlake.operators.frames import with_pushdown_barrier
from chartlake.operators.ranking import first_per_key

PATIENT_DAY_KEY = ["patient_id", "day"]


def key_by_patient_day(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``patient_id``, UTC ``day`` and ``columns`` from staged events with a timestamp."""
    keyed_events = events.select(
        event_patient_id(), utc_day("effective_at").alias("day"), *columns
    )
    return with_pushdown_barrier(keyed_events).filter("day IS NOT NULL")


def most_recent_first() -> list[Column]:
    return [F.desc("effective_at"), F.asc("diagnostic_report_id")]


def latest_on_result_day(
    reports: DataFrame,
    results: DataFrame,
    order: Sequence[Column],
    owner: Sequence[str] = ("patient_id",),
) -> DataFrame:
    """Return the first report by ``order`` per ``owner`` key, among those with a same-day result.

    Both sides are deduplicated on ``owner`` and ``day`` before the join to avoid row fan-out
    and key skew.
    """
    join_key = [*owner, "day"]
    matched_reports = first_per_key(reports, join_key, order).join(
        results.select(*join_key).distinct(), join_key
    )
    return first_per_key(matched_reports, owner, order)


def latest_report_with_result(
    reports: DataFrame,
    observations: DataFrame,
    codes: Sequence[str] = CHOLESTEROL_CODES,
) -> DataFrame:
    """Return each patient's latest staged report on a UTC day with an observation in ``codes``."""
    return latest_on_result_day(
        key_by_patient_day(reports, "diagnostic_report_id", "effective_at", "code"),
        key_by_patient_day(observations.filter(F.col("code").isin(*codes))),
        most_recent_first(),
    )
