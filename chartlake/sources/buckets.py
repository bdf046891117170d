"""Read and write bucketed Parquet folders, which can be joined on their key without a shuffle.

Spark keeps bucketing metadata only in its catalog, so a folder is temporarily registered as an
external table while it is written or opened. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def write_buckets(
    df: DataFrame,
    path: str,
    key: Sequence[str],
    num_buckets: int,
    sort_columns: Sequence[str] = (),
) -> None:
    """Write a new folder with one file per bucket, sorted by ``sort_columns`` (default: key)."""
    writer = (
        df.repartition(num_buckets, *key).write.format("parquet").option("path", path)
    )
    with _temporary_table(df.sparkSession) as table_name:
        writer.bucketBy(num_buckets, *key).sortBy(*(sort_columns or key)).saveAsTable(
            table_name
        )


def read_buckets(
    spark: SparkSession,
    path: str,
    schema: str,
    key: Sequence[str],
    num_buckets: int,
    sort_columns: Sequence[str] = (),
) -> DataFrame:
    """Read ``write_buckets`` output. The key, bucket count and sort columns must match."""
    with _temporary_table(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet CLUSTERED BY ({', '.join(key)}) "
            f"SORTED BY ({', '.join(sort_columns or key)}) INTO {num_buckets} BUCKETS "
            f"LOCATION {sql_text(path)}"
        )
        return spark.table(table_name)


def sql_text(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"chartlake_buckets_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
