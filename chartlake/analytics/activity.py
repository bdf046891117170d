"""Care activity over time and across care sites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.documents import extract, text
from chartlake.functions.references import event_patient_id_or_null, referenced_id
from chartlake.functions.times import utc_day, utc_month
from chartlake.operators.frames import with_pushdown_barrier
from chartlake.operators.graphs import find_ancestors, nullify_unknown_parents
from chartlake.operators.joins import join_small_lookup
from chartlake.operators.numbering import number_rows
from chartlake.sources.scratch import materialize


def build_patient_timeline(events: DataFrame) -> DataFrame:
    """Number each patient's events by timestamp (nulls last) and add the gaps in UTC days."""
    columns = ["resource_type", "resource_id", "patient_id", "event_at", "code"]
    numbered = number_rows(
        events.filter("patient_id != ''").select(columns),
        ["patient_id"],
        [F.asc_nulls_last("event_at"), "resource_type", "resource_id"],
        lagged=["event_at"],
    )
    return numbered.select(
        *columns[:3],
        F.col("position").alias("event_number"),
        *columns[3:],
        F.datediff(utc_day("event_at"), utc_day("previous.event_at")).alias(
            "days_since_previous"
        ),
    )


def build_care_episodes(events: DataFrame, max_gap_days: int = 30) -> DataFrame:
    """Sessionize each patient's events into care episodes, split at gaps over ``max_gap_days``.

    Events are pre-aggregated by UTC day, so each window partition is bounded by the number of
    calendar days rather than the patient's event count.
    """
    event_days = events.filter("patient_id != ''").select(
        "patient_id", utc_day("event_at").alias("day")
    )
    daily_counts = (
        with_pushdown_barrier(event_days)
        .filter("day IS NOT NULL")
        .groupBy("patient_id", "day")
        .count()
    )
    patient_window = Window.partitionBy("patient_id").orderBy("day")
    gap_days = F.datediff("day", F.lag("day").over(patient_window))
    return (
        daily_counts.withColumn("starts", gap_days.isNull() | (gap_days > max_gap_days))
        .withColumn("episode_number", F.count_if("starts").over(patient_window))
        .groupBy("patient_id", "episode_number")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.count("*").alias("active_days"),
            F.sum("count").alias("events"),
        )
    )


def compute_monthly_volumes(events: DataFrame) -> DataFrame:
    """Count events and distinct patients per type and UTC month, with subtotals labelled ``all``.

    Events are pre-aggregated by patient and month, so the cube expands only those counts into its
    four grouping sets.
    """
    patient_counts = events.groupBy(
        "resource_type",
        F.coalesce(utc_month("event_at"), F.lit("unknown")).alias("event_month"),
        F.nullif("patient_id", F.lit("")).alias("patient_id"),
    ).count()
    return (
        patient_counts.cube("resource_type", "event_month")
        .agg(
            F.sum("count").alias("events"),
            F.count_distinct("patient_id").alias("patients"),
        )
        .fillna("all")
    )


def count_doses_by_location(
    locations: DataFrame, immunizations: DataFrame
) -> DataFrame:
    """Return each care site's root, depth, direct dose count and totals including descendants.

    A site with a cycle in its ancestry has a null root and depth, but its totals are still computed.
    """
    sites = extract(locations, "resource", part_of=text("partOf.reference"))
    raw_edges = sites.select("location_id", referenced_id("part_of")).toDF(
        "node", "parent"
    )
    edges = materialize(nullify_unknown_parents(raw_edges))
    ancestors = find_ancestors(edges)
    roots = edges.filter("parent IS NULL").select(F.col("node").alias("ancestor"))
    node_depths = ancestors.join(roots, "ancestor").toDF("root_id", "node", "depth")

    direct_doses = (
        extract(immunizations, "resource", site=text("location.reference"))
        .groupBy(referenced_id("site").alias("node"), event_patient_id_or_null())
        .count()
    )
    totals = (
        join_small_lookup(direct_doses, ancestors, ["node"], spread_by="patient_id")
        .groupBy(F.col("ancestor").alias("node"))
        .agg(
            F.sum(F.when(F.col("hops") == 0, F.col("count"))).alias("own_doses"),
            F.sum("count").alias("total_doses"),
            F.count_distinct("patient_id").alias("total_patients"),
        )
    )
    return (
        edges.select("node")
        .join(node_depths, "node", "left")
        .join(totals, "node", "left")
        .fillna(0, totals.columns[1:])
        .withColumnRenamed("node", "location_id")
    )
