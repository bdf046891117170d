"""Load a bulk export into the raw tables as a full refresh or an upsert.

Each raw table is committed independently, along with two companion tables: ``<table>_quarantine``
holds the lines rejected by its latest load, and ``<table>_audit`` counts the source lines for its
current contents by load, file and outcome. Commits are atomic per table, so an interrupted load
leaves no table partially updated and is safe to rerun.
"""

import uuid
from collections.abc import Callable, Sequence
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.errors import LoadRejectedError, MissingFilesError
from chartlake.functions.documents import extract, stored_version
from chartlake.functions.numbers import coalesce_zero
from chartlake.ingest.screening import (
    OUTCOMES,
    REJECTED_OUTCOMES,
    get_rejected_lines,
    screen_lines,
)
from chartlake.operators.frames import literal_frame, run_concurrent_jobs, union_all
from chartlake.operators.joins import KeySet, LargeKeySet
from chartlake.plans.models import models_following
from chartlake.resources import CLINICAL_TYPES, ResourceType
from chartlake.sources.export import read_export, find_exported_types
from chartlake.sources.scratch import Scratch
from chartlake.sources.tables import ADDED_COLUMN
from chartlake.sources.warehouse import StagedWrite, Warehouse

STORED_OUTCOMES = ("accepted", "inserted", "updated")


def quarantine_table(resource: ResourceType) -> str:
    return f"{resource.table}_quarantine"


def audit_table(resource: ResourceType) -> str:
    return f"{resource.table}_audit"


def read_keyed_rows(
    warehouse: Warehouse, resource: ResourceType, ids: KeySet | None = None
) -> DataFrame:
    """Read a raw table keyed by resource type and id, optionally prefiltered by ``ids``."""
    key_filter = partial(ids.prefilter, key=[resource.key]) if ids else None
    df = warehouse.read(resource.table, key_filter).withColumnRenamed(
        resource.key, "resource_id"
    )
    return df.withColumn("resource_type", F.lit(resource.name))


def load_export(
    spark: SparkSession,
    export_dir: str,
    target: str | None,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
    strict: bool = False,
    load_id: str | None = None,
    allow_missing: bool = False,
) -> Warehouse:
    """Overwrite the raw tables in the warehouse at ``target`` with the NDJSON in ``export_dir``.

    An empty file truncates its table. The load stops with ``MissingFilesError`` at the first type
    that has no files, unless ``allow_missing`` is set, in which case that table is truncated too.
    """
    available_types = (
        types if allow_missing else find_exported_types(spark, export_dir, types)
    )
    loadable = list(takewhile(lambda resource: resource in available_types, types))
    warehouse = Warehouse(spark, target)
    load_lines(
        read_export(spark, export_dir, loadable), warehouse, loadable, strict, load_id
    )
    if len(loadable) < len(types):
        missing_type = types[len(loadable)]
        raise MissingFilesError(missing_type.table, missing_type.name)
    return warehouse


def compute_content_id(lines: DataFrame) -> str:
    """Compute a deterministic load id that identifies an archived export by its lines."""
    hashes = F.xxhash64("line_id", "file_name", "line")
    count, digest = lines.agg(
        F.count("*"), F.hex(coalesce_zero(F.bit_xor(hashes)))
    ).first()
    return f"export-{count}-{digest.lower()}"


def load_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
    strict: bool = False,
    load_id: str | None = None,
    before_commit: Callable[[StagedWrite], None] | None = None,
) -> None:
    """Overwrite the raw tables for ``types``, in order, with their accepted lines.

    A ``strict`` load raises ``LoadRejectedError`` at the first table with a rejected line instead
    of quarantining it. Restarting with the same ``load_id`` skips tables already committed.
    ``before_commit`` is called with each table's staged write and may raise to abort the commit.
    """
    load_id = load_id or uuid.uuid4().hex
    pending = _prepare_pending_tables(warehouse, types, load_id)
    if not pending:
        return
    with models_following(warehouse), Scratch(warehouse.spark) as scratch:
        screened = screen_lines(lines, scratch, pending)
        rejected_counts = _count_rejected_by_type(screened) if strict else {}
        failed_type = next(
            (resource for resource in pending if resource.name in rejected_counts), None
        )
        loadable = pending[: pending.index(failed_type)] if failed_type else pending

        def stage(resource: ResourceType) -> list[StagedWrite]:
            return _stage_lines(
                _filter_by_type(screened, resource), resource, warehouse, load_id
            )

        for writes in run_concurrent_jobs(warehouse.spark, stage, loadable):
            if before_commit:
                before_commit(writes[0])
            warehouse.commit(
                *writes, operation="load", marks={writes[0].table: load_id}
            )
    if failed_type:
        raise LoadRejectedError(failed_type.table, rejected_counts[failed_type.name])


def upsert_lines(
    lines: DataFrame,
    warehouse: Warehouse,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
    load_id: str | None = None,
) -> str:
    """Upsert accepted lines into the raw tables and return the load id.

    A line with a new id is ``inserted``, one with a higher ``meta.versionId`` than the stored
    resource is ``updated``, and the rest are ``ignored``. Only changed rows are written. As with
    ``load_lines``, restarting with the same ``load_id`` skips tables already committed.
    """
    load_id = load_id or uuid.uuid4().hex
    pending = _prepare_pending_tables(warehouse, types, load_id)
    if not pending:
        return load_id
    with models_following(warehouse), Scratch(warehouse.spark) as scratch:
        screened = screen_lines(lines, scratch, pending, version=stored_version())

        def stage(resource: ResourceType) -> list[StagedWrite]:
            exported = _filter_by_type(screened, resource)
            stored = read_keyed_rows(
                warehouse, resource, LargeKeySet(exported, ["resource_id"])
            )
            classified = _compare_versions(exported, stored)
            return _stage_lines(classified, resource, warehouse, load_id, merge=True)

        for writes in run_concurrent_jobs(warehouse.spark, stage, pending):
            warehouse.commit(
                *writes, operation="upsert", marks={writes[0].table: load_id}
            )
    return load_id


def count_outcomes(
    warehouse: Warehouse,
    types: Sequence[ResourceType],
    outcomes: Sequence[str],
    load_id: str | None = None,
) -> DataFrame:
    """Return ``lines_read`` and counts by outcome per raw table, across all loads by default."""
    audit = union_all(warehouse.read(audit_table(resource)) for resource in types)
    if load_id:
        audit = audit.filter(F.col("load_id") == load_id)
    table_names = [(resource.table,) for resource in types]
    all_tables = literal_frame(warehouse.spark, table_names, "table_name string")
    counts = [
        coalesce_zero(F.sum(F.when(F.col("outcome") == outcome, F.col("lines")))).alias(
            outcome
        )
        for outcome in outcomes
    ]
    per_table = union_all([audit, all_tables]).groupBy("table_name")
    return per_table.agg(coalesce_zero(F.sum("lines")).alias("lines_read"), *counts)


def summarize_load(
    warehouse: Warehouse, types: Sequence[ResourceType] = CLINICAL_TYPES
) -> DataFrame:
    """Summarize a full load by outcome. The counts sum to ``lines_read``."""
    return count_outcomes(warehouse, types, OUTCOMES).withColumnRenamed(
        "accepted", "loaded"
    )


def summarize_upsert(warehouse: Warehouse, load_id: str) -> DataFrame:
    """Summarize an upsert per table, with the row count and version sum for reconciliation."""
    versions = union_all(
        extract(
            warehouse.read(resource.table), "resource", version=stored_version()
        ).select(F.lit(resource.table).alias("table_name"), "version")
        for resource in CLINICAL_TYPES
    )
    totals = versions.groupBy("table_name").agg(
        F.count("*").alias("rows_after"), F.sum("version").alias("version_sum")
    )
    outcome_counts = count_outcomes(
        warehouse, CLINICAL_TYPES, ["inserted", "updated", "ignored"], load_id
    )
    return (
        outcome_counts.drop("lines_read").join(totals, "table_name", "left").fillna(0)
    )


def _prepare_pending_tables(
    warehouse: Warehouse, types: Sequence[ResourceType], load_id: str
) -> list[ResourceType]:
    """Create any missing raw tables and return the types this load has not yet committed."""
    warehouse.create_if_absent({resource.table: resource.schema for resource in types})
    return [
        resource for resource in types if warehouse.marks.get(resource.table) != load_id
    ]


def _filter_by_type(screened: DataFrame, resource: ResourceType) -> DataFrame:
    return screened.filter(F.col("resource_type") == resource.name)


def _count_rejected_by_type(screened: DataFrame) -> dict[str, int]:
    rejected = screened.filter(F.col("outcome").isin(*REJECTED_OUTCOMES))
    return dict(rejected.groupBy("resource_type").count().collect())


def _compare_versions(screened: DataFrame, stored: DataFrame) -> DataFrame:
    """Reclassify ``accepted`` lines as ``inserted``, ``updated`` or ``ignored``."""
    parsed = extract(stored, "resource", stored_version=stored_version())
    is_accepted = F.col("outcome") == "accepted"
    # Only accepted ids are unique. Other lines need no match, so key them by line id to avoid skew.
    join_key = F.when(is_accepted, F.col("resource_id")).otherwise(
        F.col("line_id").cast("string")
    )
    versions = parsed.selectExpr("resource_id AS stored_id", "stored_version")
    joined = screened.join(versions, join_key == F.col("stored_id"), "left")
    outcome = (
        F.when(~is_accepted, F.col("outcome"))
        .when(F.col("stored_version").isNull(), "inserted")
        .when(F.col("version") > F.col("stored_version"), "updated")
        .otherwise("ignored")
    )
    return joined.withColumn("outcome", outcome)


def _stage_lines(
    screened: DataFrame,
    resource: ResourceType,
    warehouse: Warehouse,
    load_id: str,
    merge: bool = False,
) -> list[StagedWrite]:
    """Stage the raw, quarantine and audit tables in a single pass over the screened lines.

    The lines are written once, partitioned by destination. The raw and quarantine tables each
    reference their own partition and project the columns they need.
    """
    is_stored = F.col("outcome").isin(*STORED_OUTCOMES)
    is_rejected = F.col("outcome").isin(*REJECTED_OUTCOMES)
    quarantine_schema = get_rejected_lines(screened).schema
    routed = screened.select(
        "file_name",
        F.col("outcome").alias("reason"),
        F.col("resource_id").alias(resource.key),
        *resource.extracted,
        F.when(is_stored, F.col("line")).alias("resource"),
        *[
            F.when(is_rejected, F.col(name)).alias(name)
            for name in ("line_id", "resource_id", "line")
        ],
        "kept_line_id",
        (F.col("outcome") == "inserted").alias(ADDED_COLUMN),
        F.when(is_stored, "table")
        .when(is_rejected, "quarantine")
        .otherwise("none")
        .alias("destination"),
    )
    clustered = routed.sortWithinPartitions("destination", resource.sort_column)
    output_dir = warehouse.write_files(
        resource.table, clustered, partition_by=["destination"]
    )

    def get_partition_paths(destination: str) -> list[str]:
        return list(
            filter(warehouse.folder.exists, [f"{output_dir}/destination={destination}"])
        )

    written = warehouse.spark.read.schema(routed.schema).parquet(
        f"{warehouse.root}/{output_dir}"
    )
    audit = build_audit_rows(
        written.withColumnRenamed("reason", "outcome"), resource, load_id
    )
    merge_key, audit_key = (
        ([resource.key], ["load_id", "file_name", "outcome"]) if merge else ((), ())
    )
    return [
        StagedWrite(
            resource.table, resource.schema, get_partition_paths("table"), merge_key
        ),
        StagedWrite(
            quarantine_table(resource),
            quarantine_schema,
            get_partition_paths("quarantine"),
        ),
        warehouse.stage(audit_table(resource), audit, audit_key),
    ]


def build_audit_rows(df: DataFrame, resource: ResourceType, load_id: str) -> DataFrame:
    """Count rows by ``file_name`` and ``outcome``, using the audit table schema."""
    counts = df.groupBy("file_name", "outcome").agg(F.count("*").alias("lines"))
    return counts.select(
        F.lit(load_id).alias("load_id"),
        F.current_timestamp().alias("loaded_at"),
        F.lit(resource.table).alias("table_name"),
        *counts.columns,
    )
