"""Small helpers for building and running DataFrames."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

_MAX_CONCURRENT_JOBS = 8


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it can eliminate joins against it."""
    columns = schema if isinstance(schema, str) else schema.toNullable().toDDL()
    return spark.sql(f"SELECT inline(cast(NULL AS array<struct<{columns}>>)) LIMIT 0")


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a DataFrame of a few constant rows, such as rules or names, embedded in the plan."""
    if not rows:
        return empty_frame(spark, schema)
    parsed = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), parsed.names), parsed
    )


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Return the same rows, with ``columns`` (default: all) computed at this point in the plan.

    Catalyst pushes filters and semi joins below projections by copying the projected
    expressions. For parsed columns that means parsing again, or shuffling whole documents to
    parse them later. Nothing that uses a generator's output is pushed below the generator, so the
    columns are passed through a one-row ``inline``. Filters on other columns still reach the scan.
    """
    barrier_cols = list(columns) or df.columns
    other_cols = [name for name in df.columns if name not in barrier_cols]
    return df.select(*other_cols, F.inline(F.array(F.struct(*barrier_cols))))


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan that has fewer partitions than cores, before expensive per-row work."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def run_concurrent_jobs[T, R](
    spark: SparkSession, job: Callable[[T], R], inputs: Iterable[T]
) -> Iterator[R]:
    """Run independent Spark jobs concurrently and yield their results in input order.

    This lets small tables use executors that sit idle while a large table's last tasks finish.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in inputs
        ]
        for future in futures:
            yield future.result()
