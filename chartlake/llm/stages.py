"""Checkpoint the tables of a multi-stage job so that an interrupted run can resume."""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.errors import DataError, MissingInputError
from chartlake.functions.numbers import coalesce_zero
from chartlake.operators.frames import union_all
from chartlake.sources.files import Folder

_INPUTS = "inputs"


class StageTables:
    """A directory with one Parquet table per stage, all derived from the same file-based ``inputs``.

    Each attempt at a stage writes to a new subdirectory and is committed once the ``<stage>.done``
    marker points to it. Nothing is deleted or overwritten. A directory initialized with different
    input files is rejected, so results are never older than their inputs. Use a new directory after
    changing code or configuration.
    """

    def __init__(self, spark: SparkSession, path: str, inputs: Iterable[DataFrame]):
        self._spark = spark
        self._folder = Folder(spark, path)
        digest = _compute_files_digest(inputs)
        if not self._folder.exists(_INPUTS):
            self._publish(_INPUTS, digest)
        elif self._folder.read_text(_INPUTS) != digest:
            raise DataError(f"{self._folder.path} holds a run over other input files")

    def table(self, stage: str, compute: Callable[[], DataFrame]) -> DataFrame:
        """Return the stage's table, computing and writing it unless it is already committed."""
        if not self._folder.exists(f"{stage}.done"):
            attempt_dir = f"{stage}-{uuid.uuid4().hex}"
            compute().write.parquet(f"{self._folder.path}/{attempt_dir}")
            self._publish(f"{stage}.done", attempt_dir)
        return self.read(stage)

    def read(self, stage: str) -> DataFrame:
        return self._spark.read.parquet(self.path(stage))

    def path(self, stage: str) -> str:
        """Return the path to a committed stage's table."""
        if not self._folder.exists(f"{stage}.done"):
            raise MissingInputError(
                f"the stage {stage} is not finished in {self._folder.path}"
            )
        return f"{self._folder.path}/{self._folder.read_text(f'{stage}.done')}"

    def _publish(self, name: str, content: str) -> None:
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self._folder.write_text(temp_name, content)
        self._folder.rename(temp_name, name)


def summarize_stages(stages: Iterable[tuple[str, DataFrame]]) -> DataFrame:
    """Return the ``documents`` count and total ``text_bytes`` of each stage, in order."""
    stage_stats = (
        docs.agg(
            F.lit(step).alias("step"),
            F.lit(stage).alias("stage"),
            F.count("*").alias("documents"),
            coalesce_zero(F.sum(F.octet_length("text"))).alias("text_bytes"),
        )
        for step, (stage, docs) in enumerate(stages)
    )
    return union_all(stage_stats).orderBy("step")


def _compute_files_digest(tables: Iterable[DataFrame]) -> str:
    """Hash the tables' file metadata without reading any data columns.

    The digest changes if a file containing rows is added, removed or rewritten.
    """
    metadata_cols = [
        f"file.file_{field}" for field in ("name", "size", "modification_time")
    ]
    files = union_all(
        df.select(df.metadataColumn("_metadata").alias("file")) for df in tables
    )
    hashes = files.select(F.xxhash64(*metadata_cols).alias("hash")).distinct()
    return hashes.agg(F.hex(coalesce_zero(F.bit_xor("hash")))).first()[0]
