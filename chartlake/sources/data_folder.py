"""A read-only folder of tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from chartlake.resources import CLINICAL_TYPES, LOCATION, ResourceType
from chartlake.session import get_micro_batch_bytes
from chartlake.sources.export import restore_export
from chartlake.sources.scratch import Scratch
from chartlake.sources.tables import TableState
from chartlake.sources.warehouse import StagedWrite, Warehouse

SCHEMAS = {
    **{resource.table: resource.schema for resource in (*CLINICAL_TYPES, LOCATION)},
    "export_lines": "line_id bigint, file_name string, line string",
    "resource_feed": (
        "message_id bigint, sent_at timestamp, resource_type string, resource_id string, "
        "resource_version bigint, change_type string, payload string"
    ),
    "value_sets": "set_name string, code string",
    "clinical_ranges": "code string, unit string, low double, high double",
}


def stream_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Stream Parquet files with the named table's schema, in size-limited micro-batches."""
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.option("maxBytesPerTrigger", get_micro_batch_bytes(spark)).parquet(
        path
    )


class DataFolder:
    """Reads tables by name, each from the Parquet file or folder ``<table>.parquet``.

    A ``Warehouse`` root is also a data folder, so every job can run on warehouse tables. These
    take precedence; other tables, such as the clinical ranges, are read from the same root.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._loaded = Warehouse(spark, path)
        self.spark = spark
        self.root = self._loaded.root

    def files(self, name: str) -> TableState:
        if self._loaded.exists(name):
            return self._loaded.files(name)
        schema_def = SCHEMAS[name]
        schema = (
            StructType.fromDDL(schema_def)
            if isinstance(schema_def, str)
            else schema_def
        )
        return TableState(schema.jsonValue(), [f"{self.root}/{name}.parquet"])

    def read(self, name: str) -> DataFrame:
        return self.files(name).read(self.spark)

    def is_current(self, name: str, *inputs: str) -> bool:
        return self._loaded.is_current(name, *inputs)

    def raw_tables(self) -> dict[ResourceType, DataFrame]:
        return {resource: self.read(resource.table) for resource in CLINICAL_TYPES}

    @contextmanager
    def export_files(self) -> Iterator[str]:
        """Restore ``export_lines`` to a temporary folder of NDJSON files and yield its path."""
        with Scratch(self.spark) as scratch:
            yield restore_export(self.read("export_lines"), f"{scratch.path}/export")

    def stream(self, name: str) -> DataFrame:
        """Stream a table's base files. The table must have no merged changes."""
        # Use a glob so that the path can be either a single file or a folder.
        parent, _, basename = self.files(name).base[0].rpartition("/")
        return stream_table(self.spark, name, f"{parent}/{{{basename}}}")

    def clone_into(
        self, warehouse: Warehouse, types: Sequence[ResourceType] = CLINICAL_TYPES
    ) -> Warehouse:
        """Shallow-clone this folder's raw tables into a warehouse, skipping existing tables.

        The clones reference this folder's base files until they are overwritten or compacted;
        only merged changes are copied. All writes go to the warehouse.
        """
        writes = []
        for name in (
            resource.table for resource in types if not warehouse.exists(resource.table)
        ):
            table = self.files(name)
            bucket_key = table.key if table.buckets else ()
            writes.append(
                StagedWrite(name, table.columns, table.base, bucket_key, table.buckets)
            )
            if table.changes:
                writes.append(
                    warehouse.stage(name, table.net_changes(self.spark), table.key)
                )
        if writes:
            warehouse.commit(*writes, operation="clone")
        return warehouse
