"""Data marts maintained incrementally from the change feed, including updates and deletes.

Spark's streaming aggregations don't support retractions, so each job maintains a narrow state
table with the latest message for every resource, including deletes. Each micro-batch is compared
with that table, and only the affected result rows are rewritten.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.functions.clinical import (
    CHOLESTEROL_CODES,
    EFFECTIVE_AT,
    VACCINE_FIELDS,
    vaccine_label,
)
from chartlake.functions.references import event_patient_id
from chartlake.functions.times import utc_day
from chartlake.ingest import feed
from chartlake.ingest.screening import RESOURCE_KEY
from chartlake.operators.joins import KeySet
from chartlake.plans.reports import latest_on_result_day, most_recent_first
from chartlake.resources import IMMUNIZATION, OBSERVATION, REPORT
from chartlake.sources.scratch import Scratch
from chartlake.sources.tables import DELETED_COLUMN
from chartlake.sources.warehouse import StagedWrite, Warehouse
from chartlake.streaming.runner import start_stream
from chartlake.streaming.totals import TotalsTable

VACCINE_COUNTS_TABLE = "live_vaccine_counts"
RECENT_REPORTS_TABLE = "live_recent_cholesterol_reports"

_DOSES_TABLE = "live_doses"
_DOSES_PER_PATIENT_TABLE = "live_doses_per_patient"
_LIPID_VERSIONS_TABLE = "live_lipid_versions"
_LIPID_EVENTS_TABLE = "live_lipid_events_by_patient"
_PATIENT_EVENT_KEY = ["patient_id", *RESOURCE_KEY]


def start_vaccine_counts(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain dose and distinct patient counts per vaccine name in ``live_vaccine_counts``."""
    dose = F.when(
        ~feed.is_delete(), F.struct(vaccine_label(), event_patient_id())
    ).alias("dose")
    valid_messages = feed.get_valid_messages(messages, [IMMUNIZATION], **VACCINE_FIELDS)
    doses = valid_messages.select(*RESOURCE_KEY, *feed.PRECEDENCE_COLUMNS, dose)
    warehouse.create_if_absent(
        {
            _DOSES_TABLE: doses.schema,
            _DOSES_PER_PATIENT_TABLE: "vaccine_name string, patient_id string, doses bigint",
            VACCINE_COUNTS_TABLE: "vaccine_name string, administrations bigint, patients bigint",
        }
    )
    patient_totals = TotalsTable(
        warehouse, _DOSES_PER_PATIENT_TABLE, ["vaccine_name", "patient_id"]
    )
    vaccine_totals = TotalsTable(warehouse, VACCINE_COUNTS_TABLE, ["vaccine_name"])

    def stage_batch(batch: DataFrame, scratch: Scratch) -> list[StagedWrite]:
        changes = _get_effective_changes(batch, warehouse, _DOSES_TABLE, scratch)
        dose_deltas = changes.selectExpr(
            "stack(2, dose, 1, previous.dose, -1) AS (dose, doses)"
        ).dropna()
        per_patient = scratch.keep(
            patient_totals.plus(dose_deltas.select("dose.*", "doses"))
        )

        # A vaccine's patient count is +1 on a patient's first dose, -1 when their last is removed.
        patient_delta = F.sign("doses") - F.sign("doses_before")
        vaccine_deltas = per_patient.select(
            "vaccine_name",
            (F.col("doses") - F.col("doses_before")).alias("administrations"),
            F.when(F.col("patient_id") != "", patient_delta.cast("bigint")).alias(
                "patients"
            ),
        )
        return warehouse.stage_all(
            (_DOSES_TABLE, changes.drop("previous"), RESOURCE_KEY),
            patient_totals.as_write(per_patient),
            vaccine_totals.as_write(vaccine_totals.plus(vaccine_deltas)),
        )

    return start_stream(doses, warehouse, "vaccine_counts", stage_batch, every)


def start_recent_cholesterol_reports(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Maintain each patient's latest report that shares a UTC day with a cholesterol result.

    Each micro-batch recomputes the patients referenced by the old or new version of a changed
    resource, so deleting a result can restore an earlier report. Reports and cholesterol results
    are keyed by patient in a table separate from the resource versions, so only the affected
    patients' rows are read.
    """
    valid_messages = feed.get_valid_messages(
        messages, [OBSERVATION, REPORT], **EFFECTIVE_AT
    )
    is_report = F.col("resource_type") == REPORT.name
    is_relevant = ~feed.is_delete() & (
        is_report | F.col("code").isin(*CHOLESTEROL_CODES)
    )
    event = F.when(
        is_relevant, F.struct(event_patient_id(), "effective_at", "code")
    ).alias("event")
    events = valid_messages.select(*RESOURCE_KEY, *feed.PRECEDENCE_COLUMNS, event)
    schema = "patient_id string, diagnostic_report_id string, effective_at timestamp, code string"
    warehouse.create_if_absent(
        {_LIPID_VERSIONS_TABLE: events.schema, RECENT_REPORTS_TABLE: schema}
    )

    def stage_batch(batch: DataFrame, scratch: Scratch) -> list[StagedWrite]:
        changes = _get_effective_changes(
            batch, warehouse, _LIPID_VERSIONS_TABLE, scratch
        )
        retraction_expr = (
            "if(event.patient_id <=> previous.event.patient_id, NULL, previous.event)"
        )
        stack_expr = f"stack(2, event, false, {retraction_expr}, true) AS (event, {DELETED_COLUMN})"
        event_changes = changes.selectExpr(*RESOURCE_KEY, stack_expr).filter(
            "event IS NOT NULL"
        )
        versions_write, events_write = warehouse.stage_all(
            (_LIPID_VERSIONS_TABLE, changes.drop("previous"), RESOURCE_KEY),
            (
                _LIPID_EVENTS_TABLE,
                event_changes.select("event.*", *RESOURCE_KEY, DELETED_COLUMN),
                _PATIENT_EVENT_KEY,
            ),
        )
        affected_patients = event_changes.select("event.patient_id").distinct()
        patient_events = warehouse.preview(
            events_write, KeySet(affected_patients, ["patient_id"]).prefilter
        )
        dated_events = patient_events.withColumns(
            {
                "day": utc_day("effective_at"),
                "diagnostic_report_id": F.col("resource_id"),
            }
        )
        latest_reports = latest_on_result_day(
            dated_events.filter(is_report),
            dated_events.filter(~is_report),
            most_recent_first(),
        )
        report_changes = affected_patients.join(
            latest_reports, "patient_id", "left"
        ).select(
            *warehouse.state(RECENT_REPORTS_TABLE).columns.names,
            F.col("diagnostic_report_id").isNull().alias(DELETED_COLUMN),
        )
        return [
            versions_write,
            events_write,
            warehouse.stage(RECENT_REPORTS_TABLE, report_changes, ["patient_id"]),
        ]

    return start_stream(
        events, warehouse, "recent_cholesterol_reports", stage_batch, every
    )


def _get_effective_changes(
    batch: DataFrame, warehouse: Warehouse, state: str, scratch: Scratch
) -> DataFrame:
    """Return the messages that supersede stored state, with each replaced row as ``previous``."""
    latest_messages = scratch.keep(feed.get_latest_messages(batch))
    existing = warehouse.read(state, KeySet(latest_messages, RESOURCE_KEY).prefilter)
    previous = existing.select(
        *RESOURCE_KEY, F.struct(*existing.columns[2:]).alias("previous")
    )
    joined = latest_messages.join(previous, RESOURCE_KEY, "left")
    return scratch.keep(joined.filter(feed.supersedes_previous()))
