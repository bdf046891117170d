"""Register Parquet tables in the Spark catalog without copying their data."""

import hashlib

from pyspark.sql import SparkSession

from chartlake.operators.bloom import BloomFilter
from chartlake.sources.buckets import sql_text
from chartlake.sources.tables import ADDED_COLUMN, DELETED_COLUMN, TableState


class FileTables:
    """A database of external tables, each backed by files from one table snapshot.

    Views select from them, so replacing a view atomically switches readers to another snapshot.
    """

    def __init__(self, spark: SparkSession, database: str):
        self._spark, self._database = spark, database
        tables = spark.sql(f"SHOW TABLES IN {database} LIKE 'files_*'").collect()
        self._unused = {table.tableName for table in tables if not table.isTemporary}

    def select(self, name: str, table: TableState, description: str) -> str:
        """Register a table's files and return a SQL query equivalent to ``TableState.read``."""
        ddl = table.columns.toNullable().toDDL()
        key = ", ".join(table.key)
        comment = f"COMMENT {sql_text(description)}"
        base = f"(SELECT inline(cast(NULL AS array<struct<{ddl}>>)) LIMIT 0)"
        if table.base:
            bucket_spec = (
                f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {table.buckets} BUCKETS"
            )
            storage = f"{bucket_spec if table.buckets else ''} LOCATION {sql_text(table.base[0])}"
            base = self._enter(name, f"({ddl}) USING parquet {comment} {storage}")
        if not table.changes:
            return f"SELECT * FROM {base}"

        location = sql_text(table.changes[0])
        changes = self._enter(
            name,
            f"({ddl}, {ADDED_COLUMN} boolean, {DELETED_COLUMN} boolean, change_set int) USING parquet "
            f"{comment} PARTITIONED BY (change_set) LOCATION {location}",
            " ".join(
                f"PARTITION (change_set = {index}) LOCATION {sql_text(path)}"
                for index, path in enumerate(table.changes)
            ),
        )
        latest = changes
        if table.may_repeat_keys(self._spark):
            rank_sql = f"row_number() OVER (PARTITION BY {key} ORDER BY change_set DESC) AS recency"
            latest = f"(SELECT * FROM (SELECT *, {rank_sql} FROM {changes}) WHERE recency = 1)"
        columns = ", ".join(table.columns.names)
        return f"""
            {_unchanged_rows_sql(table, base, changes)}
            UNION ALL
            SELECT {columns} FROM {latest} WHERE {DELETED_COLUMN} IS NOT TRUE"""

    def drop_unused(self) -> None:
        """Drop the external tables that no ``select`` call used, without deleting their files."""
        while self._unused:
            self._spark.sql(f"DROP TABLE {self._database}.{self._unused.pop()}")

    def _enter(self, name: str, definition: str, partitions: str = "") -> str:
        digest = hashlib.sha256((definition + partitions).encode()).hexdigest()
        table_name = f"files_{name}_{digest[:12]}"
        self._unused.discard(table_name)
        qualified_name = f"{self._database}.{table_name}"
        self._spark.sql(f"CREATE TABLE IF NOT EXISTS {qualified_name} {definition}")
        if partitions:
            self._spark.sql(
                f"ALTER TABLE {qualified_name} ADD IF NOT EXISTS {partitions}"
            )
        return qualified_name


def _unchanged_rows_sql(table: TableState, base: str, changes: str) -> str:
    """Build the SQL that selects the rows of ``base`` not updated or deleted by ``changes``."""
    key = ", ".join(table.key)
    columns = ", ".join(table.columns.names)
    replaced_keys = (
        f"(SELECT {key} FROM {changes} WHERE {ADDED_COLUMN} IS NOT TRUE) AS replaced"
    )
    exact_join = f"LEFT ANTI JOIN {replaced_keys} USING ({key})"
    if not table.bloom_words:
        hint = "" if table.buckets else "/*+ BROADCAST(replaced) */"
        return f"SELECT {hint} {columns} FROM {base} {exact_join}"
    bloom = BloomFilter(table.key, table.bloom_words)
    select = f"SELECT /*+ BROADCAST(bloom) */ {columns} FROM {base}"
    bloom_join = (
        f"JOIN ({bloom.select_sql(replaced_keys)}) AS bloom ON {bloom.passes_sql}"
    )
    return f"{select} LEFT SEMI {bloom_join} {exact_join} UNION ALL {select} LEFT ANTI {bloom_join}"
