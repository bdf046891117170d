"""Helpers for building and checking small test corpora. All generated text is synthetic."""

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chartlake.crosscheck import build_duckdb_statement

# Names that the operators use for their own output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "row",
    "row_key",
    "key",
    "count",
    "fingerprint",
    "dropped",
    "serial",
    "with.dot",
)


def make_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_column_names: str
) -> DataFrame:
    """Build a ``doc_id, text`` DataFrame with extra columns, each filled with its own name."""
    extra_columns = {
        name: F.lit(name) for name in (*CONFLICTING_COLUMN_NAMES, *extra_column_names)
    }
    return (
        make_df(spark, rows, "doc_id bigint, text string")
        .coalesce(3)
        .withColumns(extra_columns)
    )


def random_text(rng: random.Random, num_words: int, vocab_size: int = 5_000) -> str:
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def row_counts(df: DataFrame, *columns: str) -> Counter:
    """Count the occurrences of each combination of values in ``columns``."""
    return Counter(tuple(row) for row in df.select(*columns).collect())


def read_table_rows(data_dir: Path, table: str, *columns: str) -> list[tuple]:
    rows = pq.read_table(
        data_dir / f"{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def reference_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[set[int]]:
    """Return the connected component of each node from 0 to ``num_nodes - 1``."""
    components = [{node} for node in range(num_nodes)]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def smallest_id(ids: Iterable[int | None]) -> int | None:
    return min((row_id for row_id in ids if row_id is not None), default=None)


def assert_matches_duckdb(spark: SparkSession, query, data_dir: Path) -> None:
    with duckdb.connect() as conn:
        for name in ("documents", "benchmark"):
            conn.execute(f"CREATE VIEW {name} AS FROM '{data_dir / name}.parquet'")
        expected = conn.sql(build_duckdb_statement(query))
        result_df = query(spark, str(data_dir))
        assert result_df.columns == expected.columns
        assert row_counts(result_df, "*") == Counter(expected.fetchall())
