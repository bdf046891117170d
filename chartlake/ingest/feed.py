"""Apply a change feed to the raw tables.

A message is valid if it has a clinical type and is either a delete or an upsert whose payload is a
single JSON object with a patient reference (not required for patients). For each resource, the
valid message with the highest version takes precedence, with ties broken by highest message id.

The narrow ``feed_ledger`` table tracks the last message applied to each resource, including
deletes. It is committed atomically with the raw tables, so out-of-order and duplicate delivery are
safe: a late message never overwrites a newer row or restores a deleted one. A raw table is only
read if an operation other than the feed, such as a load, has written to it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.documents import Field, extract, stored_version
from chartlake.ingest.load import read_keyed_rows
from chartlake.ingest.screening import RESOURCE_KEY, lacks_reference, with_raw_columns
from chartlake.operators.frames import empty_frame, union_all
from chartlake.operators.joins import LargeKeySet, broadcast_if_small
from chartlake.operators.ranking import first_per_key
from chartlake.plans.models import models_following
from chartlake.resources import CLINICAL_TYPES, ResourceType
from chartlake.sources.scratch import Scratch
from chartlake.sources.tables import ADDED_COLUMN, DELETED_COLUMN
from chartlake.sources.warehouse import StagedWrite, Warehouse

OPERATION = "feed"
LEDGER_TABLE = "feed_ledger"
QUARANTINE_TABLE = "feed_quarantine"
PRECEDENCE_COLUMNS = ["resource_version", "message_id"]

# State tracked per resource. The payload hash is null for deleted resources.
_STATE_COLUMNS = [*PRECEDENCE_COLUMNS, "payload_hash", "patient_reference", "category"]
_LEDGER_SCHEMA = (
    "resource_type string, resource_id string, resource_version bigint, message_id bigint, "
    "payload_hash bigint, patient_reference string, category string"
)

# Bulk-loaded rows get the maximum message id, so only a higher version can replace them.
_MAX_MESSAGE_ID = 2**63 - 1


def classify_messages(
    messages: DataFrame, types: Sequence[ResourceType] = CLINICAL_TYPES, **fields: Field
) -> DataFrame:
    """Add the raw columns, extra payload ``fields``, and a ``problem`` for invalid messages."""
    rejection_reason = (
        F.when(~_has_resource_type(types), "unknown_type")
        .when(is_delete(), None)
        .when(F.col("change_type") != "upsert", "unknown_change")
        .when(F.col("payload").isNull(), "no_payload")
        .when(~F.col("well_formed"), "malformed")
        .when(lacks_reference(), "no_reference")
    )
    parsed = with_raw_columns(messages, "payload", types, **fields)
    return parsed.withColumn("problem", rejection_reason).drop("well_formed")


def filter_messages_by_type(
    messages: DataFrame, types: Sequence[ResourceType]
) -> DataFrame:
    return messages.filter(_has_resource_type(types))


def get_valid_messages(
    messages: DataFrame, types: Sequence[ResourceType], **fields: Field
) -> DataFrame:
    """Return valid messages for ``types``, with the raw columns and extra payload ``fields``."""
    classified = classify_messages(
        filter_messages_by_type(messages, types), types, **fields
    )
    return classified.filter("problem IS NULL").drop("problem")


def get_latest_messages(valid_messages: DataFrame) -> DataFrame:
    return first_per_key(
        valid_messages, RESOURCE_KEY, [F.desc(column) for column in PRECEDENCE_COLUMNS]
    )


def is_delete() -> Column:
    return F.col("change_type") == "delete"


def supersedes_previous() -> Column:
    """Check whether a row's message supersedes the one in its nullable ``previous`` struct."""
    previous = F.struct(*[f"previous.{column}" for column in PRECEDENCE_COLUMNS])
    return F.col("previous").isNull() | (F.struct(*PRECEDENCE_COLUMNS) > previous)


def create_tables(
    warehouse: Warehouse, types: Sequence[ResourceType] = CLINICAL_TYPES
) -> None:
    schemas = {resource.table: resource.schema for resource in types}
    warehouse.create_if_absent(schemas | {LEDGER_TABLE: _LEDGER_SCHEMA})


def apply_feed(
    messages: DataFrame,
    warehouse: Warehouse,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> None:
    """Merge messages into the raw tables for ``types``, quarantining each invalid message once."""
    with models_following(warehouse), Scratch(warehouse.spark) as scratch:
        _, writes = stage_feed(messages, warehouse, scratch, types)
        warehouse.commit(*writes, operation=OPERATION)


def stage_feed(
    messages: DataFrame,
    warehouse: Warehouse,
    scratch: Scratch,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
) -> tuple[DataFrame, list[StagedWrite]]:
    """Stage the writes for ``apply_feed``, so callers can commit them alongside their own.

    Also returns the messages that take effect. For an update or delete, the ``previous`` struct
    holds the existing row's ``payload_hash``, ``patient_reference`` and ``category``.
    """
    create_tables(warehouse, types)
    classified = scratch.keep(classify_messages(messages, types))
    valid_messages = classified.filter("problem IS NULL")
    effective = scratch.keep(_get_effective_messages(valid_messages, warehouse, types))

    invalid_messages = classified.filter("problem IS NOT NULL").select(
        *messages.columns, "problem"
    )
    return effective, warehouse.stage_all(
        *[(t.table, _build_row_changes(effective, t), [t.key]) for t in types],
        (LEDGER_TABLE, effective.select(*RESOURCE_KEY, *_STATE_COLUMNS), RESOURCE_KEY),
        (
            QUARANTINE_TABLE,
            invalid_messages.dropDuplicates(["message_id"]),
            ["message_id"],
        ),
    )


def fed_resources(warehouse: Warehouse) -> DataFrame:
    """Return the stored resources ingested from the feed, with their version and message id."""
    ledger = broadcast_if_small(
        warehouse.read(LEDGER_TABLE).select(*RESOURCE_KEY, *PRECEDENCE_COLUMNS)
    )

    def join_ledger(resource: ResourceType) -> DataFrame:
        entries = filter_messages_by_type(ledger, [resource]).withColumn(
            resource.key, F.col("resource_id")
        )
        return warehouse.read(resource.table, lambda df: df.join(entries, resource.key))

    joined = union_all(map(join_ledger, CLINICAL_TYPES))
    return joined.select(
        *RESOURCE_KEY, *PRECEDENCE_COLUMNS, "patient_reference", "resource"
    )


def _has_resource_type(types: Sequence[ResourceType]) -> Column:
    return F.col("resource_type").isin([resource.name for resource in types])


def _get_effective_messages(
    valid_messages: DataFrame, warehouse: Warehouse, types: Sequence[ResourceType]
) -> DataFrame:
    """Return the latest message per resource, if it is newer than the stored state."""
    affected_ids = LargeKeySet(valid_messages, ["resource_id"])
    ledger = warehouse.read(LEDGER_TABLE, affected_ids.prefilter)
    candidates = get_latest_messages(valid_messages).join(
        _pack_state(ledger, "previous"), RESOURCE_KEY, "left"
    )

    loaded_types = [
        t
        for t in types
        if set(warehouse.state(t.table).written_by) - {"create", OPERATION}
    ]
    if loaded_types:
        raw_rows = union_all(
            read_keyed_rows(warehouse, resource, affected_ids)
            for resource in loaded_types
        )
        stored_state = _pack_state(_to_ledger_rows(raw_rows), "stored")
        is_ledger_stale = _has_resource_type(loaded_types) & ~F.equal_null(
            "stored.payload_hash", "previous.payload_hash"
        )
        candidates = (
            candidates.join(stored_state, RESOURCE_KEY, "left")
            .withColumn(
                "previous",
                F.when(is_ledger_stale, F.col("stored")).otherwise(F.col("previous")),
            )
            .drop("stored")
        )
    payload_hash = F.when(~is_delete(), F.xxhash64("payload"))
    return candidates.filter(supersedes_previous()).withColumn(
        "payload_hash", payload_hash
    )


def _to_ledger_rows(raw_rows: DataFrame) -> DataFrame:
    """Convert raw table rows to the ledger schema."""
    state = extract(
        raw_rows, "resource", resource_version=stored_version()
    ).withColumns(
        {"message_id": F.lit(_MAX_MESSAGE_ID), "payload_hash": F.xxhash64("resource")}
    )
    return union_all([empty_frame(raw_rows.sparkSession, _LEDGER_SCHEMA), state])


def _pack_state(states: DataFrame, alias: str) -> DataFrame:
    return states.select(*RESOURCE_KEY, F.struct(*_STATE_COLUMNS).alias(alias))


def _build_row_changes(effective: DataFrame, resource: ResourceType) -> DataFrame:
    return filter_messages_by_type(effective, [resource]).select(
        F.col("resource_id").alias(resource.key),
        *resource.extracted,
        F.col("payload").alias("resource"),
        F.col("previous").isNull().alias(ADDED_COLUMN),
        is_delete().alias(DELETED_COLUMN),
    )
