"""Per-patient counts maintained incrementally from the change feed.

``patient_counts`` has a row for every id that exists as a patient or is referenced by an event,
with ``registered`` set to 1 or 0. A late-arriving patient therefore picks up their earlier events
without a scan of the event tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import is_vital_sign
from chartlake.functions.numbers import coalesce_zero
from chartlake.functions.references import referenced_id
from chartlake.ingest import feed
from chartlake.ingest.load import read_keyed_rows
from chartlake.ingest.screening import RESOURCE_KEY
from chartlake.operators.frames import union_all
from chartlake.operators.joins import KeySet
from chartlake.plans.models import models_following
from chartlake.resources import IMMUNIZATION, OBSERVATION, PATIENT
from chartlake.sources.scratch import Scratch
from chartlake.sources.tables import DELETED_COLUMN
from chartlake.sources.warehouse import Warehouse

COUNTS_TABLE = "patient_counts"
CHANGES_TABLE = "patient_count_changes"
COUNTED_TYPES = (PATIENT, IMMUNIZATION, OBSERVATION)

_MEASURES = ["registered", "immunizations", "vital_signs"]


def rebuild_counts(warehouse: Warehouse) -> DataFrame:
    """Recompute all counts from the raw tables."""
    rows = union_all(read_keyed_rows(warehouse, resource) for resource in COUNTED_TYPES)
    return warehouse.replace(
        COUNTS_TABLE, _sum_weights(rows.withColumn("weight", F.lit(1)))
    )


def refresh_counts(messages: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Apply messages to the raw tables and counts in one commit, and return the changed patients.

    Each effective message retracts the stored row's contribution and adds that of its payload.
    The result lists the patients who were ``added``, ``removed`` or ``recounted``.

    The counts are rebuilt first if another operation, such as a load, has changed a raw table
    since they were last updated.
    """
    feed.create_tables(warehouse, COUNTED_TYPES)
    if not warehouse.is_current(
        COUNTS_TABLE, *[resource.table for resource in COUNTED_TYPES]
    ):
        rebuild_counts(warehouse)
    relevant = feed.filter_messages_by_type(messages, COUNTED_TYPES)
    with models_following(warehouse), Scratch(warehouse.spark) as scratch:
        effective, writes = feed.stage_feed(relevant, warehouse, scratch, COUNTED_TYPES)
        changes = scratch.keep(
            _apply_deltas(scratch.keep(_compute_deltas(effective)), warehouse)
        )
        is_empty = F.greatest(*_MEASURES) == 0
        counts = changes.select("patient_id", "new.*").withColumn(
            DELETED_COLUMN, is_empty
        )
        writes += warehouse.stage_all(
            (COUNTS_TABLE, counts, ["patient_id"]),
            (CHANGES_TABLE, _build_change_report(changes), ()),
        )
        warehouse.commit(*writes, operation=feed.OPERATION)
    return warehouse.read(CHANGES_TABLE)


def _sum_weights(rows: DataFrame) -> DataFrame:
    """Sum the ``weight`` of resource rows per patient and measure."""
    is_patient = F.col("resource_type") == PATIENT.name
    patient_id = F.when(is_patient, F.col("resource_id")).otherwise(
        referenced_id("patient_reference")
    )
    conditions = [
        is_patient,
        F.col("resource_type") == IMMUNIZATION.name,
        is_vital_sign(),
    ]
    sums = [
        F.sum(F.when(condition, F.col("weight")).otherwise(0)).alias(measure)
        for measure, condition in zip(_MEASURES, conditions)
    ]
    totals = rows.groupBy(patient_id.alias("patient_id")).agg(*sums)
    return totals.filter(F.greatest(*map(F.abs, _MEASURES)) > 0)


def _compute_deltas(effective_messages: DataFrame) -> DataFrame:
    additions = effective_messages.filter(~feed.is_delete()).select(
        *RESOURCE_KEY, "patient_reference", "category", F.lit(1).alias("weight")
    )
    retractions = effective_messages.filter("previous.payload_hash IS NOT NULL").select(
        *RESOURCE_KEY,
        "previous.patient_reference",
        "previous.category",
        F.lit(-1).alias("weight"),
    )
    return _sum_weights(additions.unionByName(retractions))


def _apply_deltas(deltas: DataFrame, warehouse: Warehouse) -> DataFrame:
    current = warehouse.read(COUNTS_TABLE, KeySet(deltas, ["patient_id"]).prefilter)
    old = current.select("patient_id", F.struct(*_MEASURES).alias("old"))
    new = F.struct(
        *[
            (coalesce_zero(f"old.{name}") + F.col(name)).alias(name)
            for name in _MEASURES
        ]
    )
    return deltas.join(old, "patient_id", "left").select(
        "patient_id", "old", new.alias("new")
    )


def _build_change_report(changes: DataFrame) -> DataFrame:
    exists = {side: coalesce_zero(f"{side}.registered") > 0 for side in ("old", "new")}
    change_type = (
        F.when(~exists["old"], "added")
        .when(~exists["new"], "removed")
        .otherwise("recounted")
    )
    counts = [
        F.when(exists[side], F.col(side)[measure]).alias(f"{side}_{measure}")
        for side in exists
        for measure in ("immunizations", "vital_signs")
    ]
    patients = changes.filter(exists["old"] | exists["new"])
    return patients.select("patient_id", change_type.alias("change"), *counts)
