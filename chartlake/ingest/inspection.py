"""Profile an export before loading it."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions import documents
from chartlake.functions.documents import (
    extract,
    fingerprint,
    is_object,
    non_empty,
    text,
)
from chartlake.ingest.screening import RESOURCE_KEY, classify_lines, is_blank
from chartlake.operators.frames import repartition_small_scan, union_all
from chartlake.operators.groups import with_group_aggregates
from chartlake.operators.joins import KeySet
from chartlake.resources import ResourceType
from chartlake.sources.export import filter_lines_by_type
from chartlake.sources.scratch import Scratch, materialize


def build_file_inventory(lines: DataFrame) -> DataFrame:
    """Report line count, distinct ids and max line size by file, line kind and ``resourceType``."""
    parsed = extract(
        lines,
        "line",
        is_object=is_object(),
        named_type=text("resourceType"),
        id=non_empty("id"),
    )
    line_kind = F.when(F.col("is_object"), "object").when(is_blank(), "blank")
    return parsed.groupBy(
        "file_name",
        line_kind.otherwise("malformed").alias("line_kind"),
        F.coalesce("named_type", F.lit("")).alias("resource_type"),
    ).agg(
        F.count("*").alias("line_count"),
        F.count_distinct("id").alias("distinct_ids"),
        F.max(F.octet_length("line")).cast("bigint").alias("longest_line"),
    )


def find_duplicate_ids(lines: DataFrame) -> DataFrame:
    """Find duplicate ids within each resource type and count their distinct JSON payloads.

    Only lines with a duplicate id are fingerprinted; the rest are parsed for their id only.
    """
    parsed = extract(filter_lines_by_type(lines), "line", resource_id=non_empty("id"))
    with Scratch(lines.sparkSession) as scratch:
        ids = scratch.keep(
            parsed.filter("resource_id IS NOT NULL").select("line_id", *RESOURCE_KEY)
        )
        id_counts = with_group_aggregates(ids, RESOURCE_KEY, lines=F.count("*"))
        duplicates = materialize(id_counts.filter("lines > 1"))
    return (
        KeySet(duplicates, ["line_id"])
        .prefilter(lines)
        .join(duplicates, "line_id")
        .select(
            *RESOURCE_KEY, "line_id", "file_name", fingerprint("line").alias("payload")
        )
        .groupBy(*RESOURCE_KEY)
        .agg(
            F.count("*").alias("occurrences"),
            F.count_distinct("file_name").alias("files"),
            F.count_distinct("payload").alias("distinct_payloads"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
    )


def compute_refresh_diff(
    lines: DataFrame, raw_tables: Mapping[ResourceType, DataFrame]
) -> DataFrame:
    """Return the resources that a full load of ``lines`` would add, change or remove.

    Ids and text digests are compared first. Only resources whose text differs are reread and
    compared as JSON values.
    """
    stored = _union_stored_resources(raw_tables)
    accepted = classify_lines(lines, list(raw_tables)).filter("outcome = 'accepted'")
    first_line = F.min(
        F.struct("line_id", F.unhex(F.sha1("line")).alias("digest"))
    ).alias("new")
    stored_digests = stored.select(
        *RESOURCE_KEY, F.unhex(F.sha1("resource")).alias("old_digest")
    )
    change_type = (
        F.when(F.col("old_digest").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.col("new.digest") != F.col("old_digest"), "changed")
    )
    candidates = materialize(
        accepted.groupBy(*RESOURCE_KEY)
        .agg(first_line)
        .join(stored_digests, RESOURCE_KEY, "full")
        .select(*RESOURCE_KEY, change_type.alias("change"), "new.line_id")
        .filter("change IS NOT NULL")
    )

    digest_mismatches = candidates.filter("change = 'changed'")
    changed = (
        digest_mismatches.join(
            KeySet(digest_mismatches, ["resource_id"]).prefilter(stored), RESOURCE_KEY
        )
        .join(KeySet(digest_mismatches, ["line_id"]).prefilter(lines), "line_id")
        .filter(~fingerprint("resource").eqNullSafe(fingerprint("line")))
        .select(*candidates.columns)
    )
    table_by_type = F.create_map(
        *[F.lit(name) for t in raw_tables for name in (t.name, t.table)]
    )
    return (
        candidates.filter("change != 'changed'")
        .unionByName(changed)
        .select(
            table_by_type[F.col("resource_type")].alias("table_name"),
            "resource_id",
            "change",
            "line_id",
        )
    )


def detect_schema_drift(
    lines: DataFrame, raw_tables: Mapping[ResourceType, DataFrame]
) -> DataFrame:
    """Compare counts of each top-level field and JSON type between stored and exported data."""
    exported = filter_lines_by_type(lines, raw_tables)
    resources = union_all(
        [
            _union_stored_resources(raw_tables).select(
                "resource_type", "resource", F.lit(True).alias("stored")
            ),
            exported.selectExpr("resource_type", "line AS resource", "false AS stored"),
        ]
    )
    fields = repartition_small_scan(resources).select(
        "resource_type",
        "stored",
        F.explode(documents.parse_json_object("resource")).alias("member", "value"),
    )
    counts = fields.groupBy(
        "resource_type", "member", documents.kind("value").alias("json_kind")
    ).agg(
        F.count_if("stored").alias("stored_count"),
        F.count_if(~F.col("stored")).alias("export_count"),
    )
    drift = F.when(F.col("stored_count") == 0, "new").when(
        F.col("export_count") == 0, "gone"
    )
    return counts.withColumn("drift", drift.otherwise("kept"))


def _union_stored_resources(raw_tables: Mapping[ResourceType, DataFrame]) -> DataFrame:
    return union_all(
        df.select(
            F.lit(resource.name).alias("resource_type"),
            F.col(resource.key).alias("resource_id"),
            "resource",
        )
        for resource, df in raw_tables.items()
    )
