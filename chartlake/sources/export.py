"""Read and write bulk exports: folders of NDJSON files named ``<Type>.<chunk>.ndjson``.

An export is represented as a DataFrame with one row per line: ``line_id``, ``file_name`` and
``line``. ``line_id`` is any unique, sortable value that increases within a file and across chunks.
It is a line number in an archived export, and a position struct for files read by this module.
"""

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.errors import MissingInputError
from chartlake.operators.frames import with_pushdown_barrier, empty_frame
from chartlake.operators.numbering import number_all
from chartlake.resources import CLINICAL_TYPES, ResourceType
from chartlake.session import MAX_LINES_PER_FILE, get_micro_batch_bytes, get_setting
from chartlake.sources.files import Folder

_CHUNK_FILE_PATTERN = r"^([A-Za-z]+)\.([0-9]+)\.ndjson\z"
_SAFE_FILE_NAME_PATTERN = re.compile(
    r"[A-Za-z0-9][A-Za-z0-9._-]*\.(ndjson|json|txt|tmp)"
)
_PARTITION_DIR_PREFIX = "file_name="
_TEXT_SCHEMA = "line string, path string, split_start bigint"

# Only the largest files are split into parts. Any other file has under 1/10,000 of all lines.
_MAX_SPLIT_FILES = 10_000


def file_type() -> Column:
    """Extract the resource type from ``file_name``, or ``''`` if it is not a chunk file."""
    return F.regexp_extract("file_name", _CHUNK_FILE_PATTERN, 1)


def is_in_chunk_files(*type_names: str) -> Column:
    """Match lines in the given types' chunk files. Prefix filters enable Parquet data skipping."""
    prefix_filters = (F.col("file_name").startswith(f"{name}.") for name in type_names)
    return reduce(or_, prefix_filters) & F.col("file_name").rlike(_CHUNK_FILE_PATTERN)


def filter_lines_by_type(
    lines: DataFrame, types: Iterable[ResourceType] = CLINICAL_TYPES
) -> DataFrame:
    """Filter to lines in the given types' chunk files and add a ``resource_type`` column."""
    filtered = lines.filter(is_in_chunk_files(*[resource.name for resource in types]))
    return filtered.withColumn("resource_type", file_type())


def read_export(
    spark: SparkSession, path: str, types: Iterable[ResourceType] | None = None
) -> DataFrame:
    """Read lines from all files in an export folder, or only from the given types' chunk files.

    Large files are split across tasks. Positions depend on the input splits, so they are only
    comparable within a single scan. Write the lines to a table to reuse positions across scans.
    """
    folder = _open_export_folder(spark, path)
    pattern = r"[^._].*" if types is None else _entry_pattern(types)
    paths = [
        f"{folder.path}/{name}"
        for name in folder.names()
        if re.fullmatch(pattern, name)
    ]
    if not paths:
        return with_positions(empty_frame(spark, _TEXT_SCHEMA))
    escaped_paths = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in paths]
    text = spark.read.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
    return with_positions(_with_file_metadata(text))


def find_exported_types(
    spark: SparkSession, path: str, types: Iterable[ResourceType]
) -> list[ResourceType]:
    """Return the ``types`` that have a chunk file in the export folder, even an empty one."""
    names = _open_export_folder(spark, path).names()
    return [
        t
        for t in types
        if any(re.fullmatch(_entry_pattern([t]), name) for name in names)
    ]


def _open_export_folder(spark: SparkSession, path: str) -> Folder:
    folder = Folder(spark, path)
    if not folder.exists():
        raise MissingInputError(f"there is no export at {path}")
    return folder


def _entry_pattern(types: Iterable[ResourceType]) -> str:
    return rf"({_PARTITION_DIR_PREFIX})?({'|'.join(t.name for t in types)})\.[0-9]+\.ndjson"


def stream_export(spark: SparkSession, path: str) -> DataFrame:
    """Stream incoming NDJSON files as text. Use ``with_positions`` to convert a batch to lines."""
    reader = spark.readStream.option("maxBytesPerTrigger", get_micro_batch_bytes(spark))
    return _with_file_metadata(
        reader.text(str(path), lineSep="\n", pathGlobFilter="*.ndjson")
    )


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "value AS line",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS split_start",
    )


def with_positions(text: DataFrame) -> DataFrame:
    """Convert the direct output of a text scan, with ``path`` and ``split_start``, to lines."""
    path = _percent_decode(F.substring_index("path", "/", -2))
    indexed = text.withColumn("path", path).withColumn(
        "row", F.monotonically_increasing_id()
    )
    parent = F.substring_index("path", "/", 1)
    name = F.substring_index("path", "/", -1)
    partition_value = _percent_decode(
        F.substr(parent, F.lit(len(_PARTITION_DIR_PREFIX) + 1))
    )
    file_name = F.when(
        parent.startswith(_PARTITION_DIR_PREFIX), partition_value
    ).otherwise(name)
    with_file_name = with_pushdown_barrier(
        indexed.withColumn("file_name", file_name), "file_name"
    )
    chunk = (
        F.split_part("file_name", F.lit("."), F.lit(2))
        .try_cast("bigint")
        .alias("chunk")
    )
    position = F.struct(chunk, "path", "split_start", "row")
    return with_file_name.select(position.alias("line_id"), "file_name", "line")


def _percent_decode(text: Column) -> Column:
    decoded = F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.when(text.contains("%"), decoded).otherwise(text)


def archive_lines(lines: DataFrame) -> DataFrame:
    """Build ``export_lines`` by numbering scanned lines from 1 by type, chunk and position."""
    numbered = number_all(lines, [file_type(), "line_id"])
    return numbered.select(F.col("position").alias("line_id"), "file_name", "line")


def restore_export(lines: DataFrame, path: str) -> str:
    """Write archived lines to a new folder, preserving line order and file names.

    Each output file is written by a single task, so a file exceeding
    ``spark.chartlake.maxLinesPerFile`` is written in parallel as ordered part files under
    ``file_name=<name>``, which ``read_export`` treats as one file. The same layout preserves file
    names that Spark would otherwise treat as hidden or compressed, or would misread.
    """
    max_lines = get_setting(lines.sparkSession, MAX_LINES_PER_FILE)
    line_counts = lines.groupBy("file_name").count().filter(F.col("count") > max_lines)
    largest_files = line_counts.orderBy(F.desc("count")).limit(_MAX_SPLIT_FILES)
    files_to_split = [row.file_name for row in largest_files.collect()]
    if files_to_split:
        split_key = F.when(F.col("file_name").isin(files_to_split), F.col("line_id"))
        partitioned = lines.repartitionByRange("file_name", split_key)
    else:
        partitioned = lines.repartition("file_name")
    ordered = partitioned.sortWithinPartitions("file_name", "line_id").select(
        "file_name", "line"
    )
    ordered.write.partitionBy("file_name").text(
        str(path), compression="none", lineSep="\n"
    )

    folder = Folder(lines.sparkSession, path)
    names = {
        entry: entry.removeprefix(_PARTITION_DIR_PREFIX) for entry in folder.names()
    }
    parts = folder.names_in_all(
        [entry for entry in names if _SAFE_FILE_NAME_PATTERN.fullmatch(names[entry])]
    )
    renames = {
        f"{entry}/{files[0]}": names[entry]
        for entry, files in parts.items()
        if len(files) == 1
    }
    folder.rename_all(renames)
    return folder.path


def write_chunks(resources: DataFrame, type_name: str, path: str) -> None:
    """Write the ``resource`` column to a type's chunk files in parallel, one resource per line.

    Valid JSON only has raw line breaks between tokens, so replacing them with spaces is safe.
    """
    folder = Folder(resources.sparkSession, path)
    staging_dir = f"_{type_name}"
    line = F.col("resource")
    for line_break in "\r\n":
        line = F.replace(line, F.lit(line_break), F.lit(" "))
    max_lines = get_setting(resources.sparkSession, MAX_LINES_PER_FILE)
    writer = resources.select(line.alias("line")).write.option(
        "maxRecordsPerFile", max_lines
    )
    writer.text(f"{folder.path}/{staging_dir}", compression="none", lineSep="\n")
    parts = [
        f"{staging_dir}/{name}"
        for name in folder.names(staging_dir)
        if name.startswith("part-")
    ]
    folder.rename_all(
        {part: f"{type_name}.{chunk:03d}.ndjson" for chunk, part in enumerate(parts)}
    )
