"""Run this package's Python code inside Spark tasks, on small batches of whole texts."""

import io
import threading
import zipfile
from collections.abc import Callable
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

import chartlake
from chartlake.sources.files import Folder
from chartlake.sources.scratch import new_scratch_path

# Splitting a batch into words uses about 20x its size in memory, outside the executor's heap.
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 3 * 1024**2

_prepared_app_ids: set[str] = set()
_prepare_lock = threading.Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Make the package importable on executors, and set a small Arrow batch size if unset."""
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    package_dir = Path(chartlake.__file__).parent
    sc = spark.sparkContext
    with _prepare_lock:
        # A package imported from an archive was already submitted with the job.
        if package_dir.is_dir() and sc.applicationId not in _prepared_app_ids:
            folder = Folder(spark, new_scratch_path(spark, "code"))
            folder.write_bytes("chartlake-tasks.zip", _zip_package(package_dir))
            sc.addPyFile(quote(f"{folder.path}/chartlake-tasks.zip", safe=":/@"))
            _prepared_app_ids.add(sc.applicationId)


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def apply_text_udf(
    spark: SparkSession,
    func: Callable[[list[bytes]], pa.Array],
    return_type: DataType | str,
) -> Column:
    """Apply ``func`` to batches of ``text_bytes`` as an Arrow UDF, returning one value per text."""
    prepare_workers(spark)

    def compute_batch(texts: pa.Array) -> pa.Array:
        return func(texts.to_pylist())

    return F.arrow_udf(compute_batch, return_type)(text_bytes())


def _zip_package(package_dir: Path) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(package_dir.rglob("*.py")):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    return buffer.getvalue()
