"""Report the reader-visible state of the raw tables after a rejected or interrupted load."""

import uuid
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.errors import LoadRejectedError, MissingFilesError
from chartlake.ingest.load import load_export, load_lines
from chartlake.operators.frames import literal_frame, union_all
from chartlake.resources import CLINICAL_TYPES, OBSERVATION, ResourceType
from chartlake.sources.warehouse import StagedWrite, Warehouse


class _SimulatedInterruption(Exception):
    """Raised to interrupt a load during a restart simulation."""


def summarize_visible_tables(warehouse: Warehouse) -> DataFrame:
    """Return each raw table's row count and id range as currently visible to a new reader."""
    reader = Warehouse(warehouse.spark, warehouse.root)
    table_names = [(resource.table,) for resource in CLINICAL_TYPES]
    key_dfs = [
        reader.read(t.table).select(
            F.lit(t.table).alias("table_name"), F.col(t.key).alias("id")
        )
        for t in CLINICAL_TYPES
    ]
    return (
        union_all(
            [*key_dfs, literal_frame(reader.spark, table_names, "table_name string")]
        )
        .groupBy("table_name")
        .agg(
            F.count("id").alias("row_count"),
            F.min("id").alias("smallest_id"),
            F.max("id").alias("largest_id"),
        )
    )


def attempt_strict_load(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Run a strict load and report each table as ``replaced``, ``rejected`` or ``not_run``."""
    load_id = uuid.uuid4().hex
    outcomes = {resource.table: ("not_run", None) for resource in CLINICAL_TYPES}
    try:
        load_lines(lines, warehouse, strict=True, load_id=load_id)
    except LoadRejectedError as error:
        outcomes[error.table] = ("rejected", error.fatal_lines)
    committed = [table for table in outcomes if warehouse.marks.get(table) == load_id]
    outcomes |= dict.fromkeys(committed, ("replaced", 0))

    rows = [(table, *outcome) for table, outcome in outcomes.items()]
    schema = "table_name string, status string, fatal_lines bigint"
    counts = summarize_visible_tables(warehouse).selectExpr(
        "table_name", "row_count AS rows_after"
    )
    return literal_frame(warehouse.spark, rows, schema).join(counts, "table_name")


def attempt_folder_load(export_dir: str, warehouse: Warehouse) -> DataFrame:
    """Load a folder and report each table as ``replaced``, ``missing`` or ``not_run``."""
    load_id = uuid.uuid4().hex
    statuses = {resource.table: "not_run" for resource in CLINICAL_TYPES}
    try:
        load_export(warehouse.spark, export_dir, warehouse.root, load_id=load_id)
    except MissingFilesError as error:
        statuses[error.table] = "missing"
    warehouse.refresh()
    statuses |= {
        table: "replaced" for table in statuses if warehouse.marks.get(table) == load_id
    }
    schema = "table_name string, status string"
    status_df = literal_frame(warehouse.spark, list(statuses.items()), schema)
    counts = summarize_visible_tables(warehouse).selectExpr(
        "table_name", "row_count AS rows_after"
    )
    return status_df.join(counts, "table_name")


def simulate_restart(
    lines: DataFrame, warehouse: Warehouse, interrupt_at: ResourceType = OBSERVATION
) -> DataFrame:
    """Interrupt a load after one table's write is staged but not committed, then restart it.

    Returns ``summarize_visible_tables`` for each ``phase``: ``stopped`` and ``restarted``.
    """

    def interrupt_load(write: StagedWrite) -> None:
        if write.table == interrupt_at.table:
            raise _SimulatedInterruption

    load_id = uuid.uuid4().hex
    with suppress(_SimulatedInterruption):
        load_lines(lines, warehouse, load_id=load_id, before_commit=interrupt_load)
    stopped = summarize_visible_tables(warehouse).select(
        F.lit("stopped").alias("phase"), "*"
    )

    load_lines(lines, Warehouse(warehouse.spark, warehouse.root), load_id=load_id)
    return stopped.unionByName(
        summarize_visible_tables(warehouse).withColumn("phase", F.lit("restarted"))
    )
