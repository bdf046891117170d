"""Materialize intermediate results in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates lineage, and gives the optimizer accurate
size statistics for choosing between a broadcast join and a shuffle join.
"""

import tempfile
import uuid
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from chartlake.sources.files import Folder


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="chartlake-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly write ``df`` to Parquet and read it back. The files remain after the call."""
    return _write_and_read(
        df.sparkSession, df, new_scratch_path(df.sparkSession, "table")
    )


class Scratch(Folder):
    """A temporary folder for a single job's intermediate tables.

    Use it as a context manager; the folder is deleted on exit.
    """

    def __init__(self, spark: SparkSession):
        super().__init__(spark, new_scratch_path(spark, "scratch"))
        self._spark = spark

    def keep(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` as a temporary table that is readable until the context exits."""
        return _write_and_read(self._spark, df, f"{self.path}/{uuid.uuid4().hex}")

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info) -> None:
        self._fs.delete(self._resolve(""), True)


def _write_and_read(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
