"""Validate and classify each line of an export.

Each line is assigned the first matching ``outcome``:

* ``blank``: only whitespace. Skipped.
* ``malformed``: not exactly one strict JSON object. Rejected.
* ``no_id``: its id is missing, null or empty. Skipped.
* ``no_reference``: an event without a patient reference (``''`` counts as a reference). Rejected.
* ``duplicate``: an earlier line of its type was accepted with the same id. Rejected.
* ``accepted``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions.documents import Field, extract, is_object, non_empty, text
from chartlake.operators.joins import join_small_lookup
from chartlake.resources import CLINICAL_TYPES, EVENT_TYPES, ResourceType
from chartlake.sources.export import filter_lines_by_type
from chartlake.sources.scratch import Scratch

OUTCOMES = ("blank", "malformed", "no_id", "no_reference", "duplicate", "accepted")
REJECTED_OUTCOMES = ("malformed", "no_reference", "duplicate")
RESOURCE_KEY = ["resource_type", "resource_id"]


def with_raw_columns(
    rows: DataFrame, source: str, types: Sequence[ResourceType], **extra_fields: Field
) -> DataFrame:
    """Add ``well_formed`` and the raw table columns, parsing mixed-type resources in one pass.

    ``patient_reference``, ``category`` and ``code`` are extracted from the JSON paths defined for
    the row's ``resource_type``, and are null for types without them.
    """
    paths = sorted({path for resource in types for path in resource.extracted.values()})
    path_aliases = {path: f"_path_{index}" for index, path in enumerate(paths)}
    fields = {alias: text(path) for path, alias in path_aliases.items()}
    parsed = extract(rows, source, well_formed=is_object(), **fields, **extra_fields)

    def resolve_column(column: str) -> Column:
        cases = [
            F.when(F.col("resource_type") == resource.name, F.col(path_aliases[path]))
            for resource in types
            if (path := resource.extracted.get(column))
        ]
        return F.coalesce(*cases, F.lit(None).cast("string"))

    columns = {
        name: resolve_column(name) for name in ("patient_reference", "category", "code")
    }
    return parsed.withColumns(columns).drop(*path_aliases.values())


def lacks_reference() -> Column:
    is_event = F.col("resource_type").isin([resource.name for resource in EVENT_TYPES])
    return is_event & F.col("patient_reference").isNull()


def is_blank() -> Column:
    return ~F.col("line").rlike(r"[^ \t\r\n]")


def classify_lines(
    lines: DataFrame,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
    **extra_fields: Field,
) -> DataFrame:
    """Filter to ``types`` and add the raw columns, ``extra_fields`` and a per-line ``outcome``."""
    filtered = filter_lines_by_type(lines, types)
    parsed = with_raw_columns(
        filtered, "line", types, resource_id=non_empty("id"), **extra_fields
    )
    outcome = (
        F.when(
            ~F.col("well_formed"), F.when(is_blank(), "blank").otherwise("malformed")
        )
        .when(F.col("resource_id").isNull(), "no_id")
        .when(lacks_reference(), "no_reference")
        .otherwise("accepted")
    )
    return parsed.withColumn("outcome", outcome).drop("well_formed")


def screen_lines(
    lines: DataFrame,
    scratch: Scratch,
    types: Sequence[ResourceType] = CLINICAL_TYPES,
    **extra_fields: Field,
) -> DataFrame:
    """Run ``classify_lines`` and flag duplicates, with ``kept_line_id`` set to the retained line.

    Lines are parsed once and materialized in scratch space. Duplicate ids are found by aggregating
    only the narrow columns, so heavily skewed ids are safe. When there are few duplicate ids they
    are broadcast, which avoids shuffling the resources themselves.
    """
    classified = scratch.keep(classify_lines(lines, types, **extra_fields))
    is_accepted = F.col("outcome") == "accepted"
    duplicates = scratch.keep(
        classified.filter(is_accepted)
        .groupBy(*RESOURCE_KEY)
        .agg(F.min("line_id").alias("kept_line_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    is_duplicate = is_accepted & (F.col("line_id") != F.col("kept_line_id"))
    joined = join_small_lookup(
        classified, duplicates, RESOURCE_KEY, "left", spread_by="line_id"
    )
    return joined.withColumns(
        {
            "outcome": F.when(is_duplicate, "duplicate").otherwise(F.col("outcome")),
            "kept_line_id": F.when(is_duplicate, F.col("kept_line_id")),
        }
    )


def get_rejected_lines(screened: DataFrame) -> DataFrame:
    """Return the rejected lines in the quarantine table schema."""
    reason = F.col("outcome").alias("reason")
    rejected = screened.filter(F.col("outcome").isin(*REJECTED_OUTCOMES))
    return rejected.select(
        "line_id", "file_name", reason, "resource_id", "kept_line_id", "line"
    )
