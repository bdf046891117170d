"""Streaming ingestion of full resources from export files and the change feed."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chartlake.ingest import feed
from chartlake.ingest.screening import REJECTED_OUTCOMES, RESOURCE_KEY, classify_lines
from chartlake.operators.frames import empty_frame, union_all
from chartlake.operators.joins import KeySet, join_lookup
from chartlake.sources.export import stream_export, with_positions
from chartlake.sources.scratch import Scratch
from chartlake.sources.warehouse import StagedWrite, Warehouse
from chartlake.streaming.runner import start_stream

LANDED_TABLE = "landed_resources"
LANDING_QUARANTINE_TABLE = "landing_quarantine"

_LANDED_COLUMNS = [
    *RESOURCE_KEY,
    "line_id",
    "file_name",
    "patient_reference",
    "resource",
]


def start_raw_tables(
    messages: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Apply a stream of change messages to the four raw tables; see ``ingest.feed``."""
    feed.create_tables(warehouse)

    def stage_batch(batch: DataFrame, scratch: Scratch) -> list[StagedWrite]:
        _, writes = feed.stage_feed(batch, warehouse, scratch)
        return writes

    return start_stream(messages, warehouse, feed.OPERATION, stage_batch, every)


def start_landing(
    lines: DataFrame, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest a stream of export lines, converging on the same accepted lines as a batch load.

    Valid lines are deduplicated by resource type and ID, keeping the lowest ``line_id`` even if it
    arrives last. The superseded line is quarantined along with the rejected lines.
    """
    return _start_landing(lines, lambda batch: batch, warehouse, every)


def start_folder_landing(
    export_dir: str, warehouse: Warehouse, every: str | None = None
) -> StreamingQuery:
    """Ingest NDJSON files as they are moved into ``export_dir``; see ``start_landing``."""
    return _start_landing(
        stream_export(warehouse.spark, export_dir), with_positions, warehouse, every
    )


def _start_landing(
    stream: DataFrame,
    to_lines: Callable[[DataFrame], DataFrame],
    warehouse: Warehouse,
    every: str | None,
) -> StreamingQuery:
    def classify_batch(batch: DataFrame) -> DataFrame:
        return classify_lines(to_lines(batch)).withColumnRenamed("line", "resource")

    empty_df = classify_batch(empty_frame(warehouse.spark, stream.schema)).select(
        _LANDED_COLUMNS
    )
    warehouse.create_if_absent({LANDED_TABLE: empty_df.schema})

    def stage_batch(batch: DataFrame, scratch: Scratch) -> list[StagedWrite]:
        return _stage_lines(scratch.keep(classify_batch(batch)), warehouse, scratch)

    return start_stream(stream, warehouse, "landing", stage_batch, every)


def _stage_lines(
    batch: DataFrame, warehouse: Warehouse, scratch: Scratch
) -> list[StagedWrite]:
    valid = batch.filter("outcome = 'accepted'").select(_LANDED_COLUMNS)
    existing = warehouse.read(LANDED_TABLE, KeySet(valid, RESOURCE_KEY).prefilter)
    candidates = union_all([valid.withColumn("is_new", F.lit(True)), existing])
    existing_line_id = F.min(F.when(F.col("is_new").isNull(), F.col("line_id")))
    duplicate_keys = scratch.keep(
        candidates.groupBy(*RESOURCE_KEY)
        .agg(
            F.min("line_id").alias("kept_line_id"),
            (F.min("line_id") != existing_line_id).alias("displaces"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    if duplicate_keys.filter("displaces").isEmpty():
        # No existing line needs to be quarantined, so skip reading the existing resources.
        candidates = candidates.filter("is_new")

    joined = join_lookup(
        candidates, duplicate_keys, RESOURCE_KEY, "left", spread_by="line_id"
    )
    unique = joined.filter("is_new AND kept_line_id IS NULL")
    deduplicated = joined.filter("is_new AND line_id = kept_line_id").dropDuplicates(
        RESOURCE_KEY
    )

    duplicates = joined.filter("line_id != kept_line_id").withColumn(
        "outcome", F.lit("duplicate")
    )
    quarantine_exprs = [
        "line_id",
        "file_name",
        "outcome AS reason",
        "resource_id",
        "resource AS line",
    ]
    invalid = batch.filter(F.col("outcome").isin(*REJECTED_OUTCOMES))
    rejected = invalid.selectExpr(quarantine_exprs).unionByName(
        duplicates.selectExpr(quarantine_exprs)
    )
    return warehouse.stage_all(
        (
            LANDED_TABLE,
            unique.unionByName(deduplicated).select(_LANDED_COLUMNS),
            RESOURCE_KEY,
        ),
        (LANDING_QUARANTINE_TABLE, rejected.dropDuplicates(["line_id"]), ["line_id"]),
    )
