"""Streaming jobs that monitor incoming observations and never retract results.

Redelivered messages are deduplicated in Spark's state store. There is no watermark, because
messages count no matter how late they arrive, so the library prefers the disk-backed RocksDB store.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from chartlake.functions.clinical import EFFECTIVE_AT, QUANTITY_FIELDS, is_vital_sign
from chartlake.functions.documents import extract, text
from chartlake.functions.references import event_patient_id
from chartlake.functions.times import utc_day
from chartlake.ingest import feed
from chartlake.quality.checks import find_range_violations
from chartlake.resources import CODE_PATH, OBSERVATION
from chartlake.sources.scratch import Scratch
from chartlake.sources.warehouse import StagedWrite, Warehouse
from chartlake.streaming.runner import has_checkpoint, start_stream
from chartlake.streaming.totals import TotalsTable

DAILY_VITAL_SIGNS_TABLE = "daily_vital_signs"
RANGE_ALERTS_TABLE = "range_alerts"

LATENESS_THRESHOLD = timedelta(hours=24)

_DAILY_SCHEMA = "measured_day date, on_time bigint, late bigint, patients bigint"


def start_daily_vital_signs(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Count first versions of vital signs per UTC measurement day in ``daily_vital_signs``.

    A message is ``late`` if it was sent more than a day after the measurement. Structured Streaming
    doesn't support distinct counts, so each message is exploded into two facts: one for the message
    and one for the patient-day. The facts are then deduplicated and counted.
    """
    first_versions = _filter_observation_upserts(messages).filter(
        "resource_version = 1"
    )
    valid_messages = feed.get_valid_messages(
        first_versions, [OBSERVATION], **EFFECTIVE_AT
    )
    vital_signs = valid_messages.filter(
        is_vital_sign() & F.col("effective_at").isNotNull()
    )

    delay = F.unix_micros("sent_at") - F.unix_micros("effective_at")
    timeliness = F.when(
        delay > LATENESS_THRESHOLD // timedelta(microseconds=1), "late"
    ).otherwise("on_time")
    message_fact = F.struct(
        timeliness.alias("kind"), F.col("message_id").cast("string").alias("id")
    )
    patient_fact = F.struct(
        F.lit("patients").alias("kind"), event_patient_id().alias("id")
    )
    facts = vital_signs.select(
        utc_day("effective_at").alias("measured_day"),
        F.inline(F.array(message_fact, patient_fact)),
    ).filter("id != ''")

    schema = StructType.fromDDL(_DAILY_SCHEMA)
    if not has_checkpoint(warehouse, DAILY_VITAL_SIGNS_TABLE):
        # Without deduplication state every fact is counted again, so reset the totals.
        warehouse.commit(
            StagedWrite(DAILY_VITAL_SIGNS_TABLE, schema), operation="create"
        )
    daily_totals = TotalsTable(warehouse, DAILY_VITAL_SIGNS_TABLE, ["measured_day"])

    def stage_batch(batch: DataFrame, scratch: Scratch) -> list[StagedWrite]:
        deltas = scratch.keep(
            batch.groupBy("measured_day").pivot("kind", schema.names[1:]).count()
        )
        return warehouse.stage_all(daily_totals.as_write(daily_totals.plus(deltas)))

    return start_stream(
        _deduplicate_stream(facts),
        warehouse,
        DAILY_VITAL_SIGNS_TABLE,
        stage_batch,
        every,
    )


def start_range_alerts(
    messages: DataFrame,
    ranges: DataFrame,
    warehouse: Warehouse,
    every: str | None = None,
) -> StreamingQuery:
    """Add one row to ``range_alerts`` for each message with a value outside its code's range.

    Values whose unit differs from the range's can't be compared and raise no alert. Only alerts
    are held in the state store, not every message.
    """
    measurements = extract(
        _filter_observation_upserts(messages),
        "payload",
        code=text(CODE_PATH),
        **QUANTITY_FIELDS
    )
    alerts = (
        find_range_violations(measurements, ranges)
        .filter("problem != 'wrong_unit'")
        .withColumnRenamed("resource_id", "observation_id")
        .select("message_id", "observation_id", "sent_at", "code", "value", "problem")
    )
    warehouse.create_if_absent({RANGE_ALERTS_TABLE: alerts.schema})

    def stage_batch(batch: DataFrame, scratch: Scratch) -> list[StagedWrite]:
        return [warehouse.stage(RANGE_ALERTS_TABLE, batch, ["message_id"])]

    return start_stream(
        _deduplicate_stream(alerts), warehouse, RANGE_ALERTS_TABLE, stage_batch, every
    )


def _filter_observation_upserts(messages: DataFrame) -> DataFrame:
    return feed.filter_messages_by_type(messages, [OBSERVATION]).filter(
        "change_type = 'upsert'"
    )


def _deduplicate_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas partial aggregation
    combines them before the shuffle. ``current_timestamp`` is fixed per micro-batch, even on retry.
    """
    timestamped = stream.withColumn("_batch", F.current_timestamp())
    is_new = (F.min("_batch") == F.max("_batch")).alias("_is_new")
    return (
        timestamped.groupBy(stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )
