"""Merge-on-read Parquet tables: base rows plus later change sets, merged by key.

Reads never shuffle the entire base. ``Warehouse`` guarantees that the replaced keys can be
broadcast, that a Bloom filter of them can be broadcast, or that the base is bucketed by the key.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chartlake.operators.bloom import BloomFilter
from chartlake.operators.frames import empty_frame
from chartlake.operators.joins import bloom_anti_join
from chartlake.operators.ranking import first_per_key
from chartlake.sources.buckets import read_buckets

ADDED_COLUMN = "_added"
DELETED_COLUMN = "_deleted"

type KeyFilter = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class TableState:
    """A table's data folders and metadata, as recorded in the commit log.

    ``buckets`` is 0 for an unbucketed base. ``last_change`` is the number of the last commit that
    wrote to the table, and ``written_by`` lists every operation that has written to it. Compaction
    changes no rows, so it updates neither. ``bloom_words`` is the size of the Bloom filter that
    readers need for the replaced keys, or 0 if none is needed.
    """

    schema: dict
    base: list[str] = field(default_factory=list)
    changes: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)
    buckets: int = 0
    last_change: int = 0
    written_by: list[str] = field(default_factory=list)
    bloom_words: int = 0

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def read(
        self, spark: SparkSession, key_filter: KeyFilter | None = None
    ) -> DataFrame:
        """Read the table. ``key_filter`` filters or joins base and changes by key, separately."""
        apply_filter = key_filter or (lambda df: df)
        base = apply_filter(self.base_rows(spark))
        if not self.changes:
            return base
        keys = self.replaced_keys(spark)
        if self.bloom_words:
            unchanged = bloom_anti_join(
                base, keys, BloomFilter(self.key, self.bloom_words)
            )
        else:
            unchanged = base.join(
                keys if self.buckets else F.broadcast(keys), self.key, "left_anti"
            )
        upserts = self.net_changes(spark, apply_filter).filter(
            f"{DELETED_COLUMN} IS NOT TRUE"
        )
        return upserts.drop(DELETED_COLUMN).unionByName(unchanged)

    def base_rows(self, spark: SparkSession) -> DataFrame:
        if not self.buckets:
            return _read_parquet_folders(spark, self.columns, self.base)
        schema_ddl = self.columns.toNullable().toDDL()
        return read_buckets(spark, self.base[0], schema_ddl, self.key, self.buckets)

    def changed_keys(self, spark: SparkSession) -> DataFrame:
        return _read_parquet_folders(spark, self.columns, self.changes).select(self.key)

    def replaced_keys(self, spark: SparkSession) -> DataFrame:
        """Return the changed keys that may exist in the base, excluding known inserts."""
        changes = _read_parquet_folders(
            spark, self.columns.add(ADDED_COLUMN, "boolean"), self.changes
        )
        return changes.filter(f"{ADDED_COLUMN} IS NOT TRUE").select(self.key)

    def may_repeat_keys(self, spark: SparkSession) -> bool:
        """Return False only if the changes have no duplicate keys. Shuffles only key hashes."""
        if len(self.changes) > 1:
            return True
        hash_counts = self.changed_keys(spark).groupBy(F.xxhash64(*self.key)).count()
        return not hash_counts.filter("count > 1").isEmpty()

    def net_changes(
        self, spark: SparkSession, key_filter: KeyFilter = lambda df: df
    ) -> DataFrame:
        """Return the latest change for each key."""
        raw_changes = _read_parquet_folders(
            spark, self.columns.add(DELETED_COLUMN, "boolean"), self.changes
        )
        changes = key_filter(
            raw_changes.withColumn("_path", F.col("_metadata.file_path"))
        )
        if len(self.changes) > 1:
            # Folder names start with the commit number, so paths sort in commit order.
            changes = first_per_key(changes, self.key, [F.desc("_path")])
        return changes.drop("_path")


def _read_parquet_folders(
    spark: SparkSession, schema: StructType, folders: Sequence[str]
) -> DataFrame:
    return (
        spark.read.schema(schema).parquet(*folders)
        if folders
        else empty_frame(spark, schema)
    )
