"""Resolve patient records to persons using the records' links and identifiers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.documents import extract, items, variant_text
from chartlake.functions.references import referenced_id
from chartlake.operators.graphs import (
    connected_components,
    find_roots,
    nullify_unknown_parents,
)
from chartlake.operators.groups import with_group_aggregates
from chartlake.operators.joins import join_lookup
from chartlake.plans.events import with_event_counts
from chartlake.sources.scratch import Scratch, materialize

_IDENTIFIER_KEY = ["system", "value"]


def resolve_survivors(patients: DataFrame) -> DataFrame:
    """Follow each record's ``replaced-by`` links to its ``survivor_id``, counting the ``hops``.

    Only a record's first such link is used, and only if it references a stored record. Both columns
    are null if the links lead to a cycle.
    """
    patients_with_links = extract(patients, "resource", links=items("link"))
    replacement_links = F.filter(
        "links", lambda link: variant_text(link, "type") == "replaced-by"
    )
    successor_id = referenced_id(
        variant_text(F.get(replacement_links, 0), "other.reference")
    )
    edges = materialize(
        patients_with_links.select(
            F.col("patient_id").alias("node"), successor_id.alias("parent")
        )
    )
    return find_roots(nullify_unknown_parents(edges)).toDF(
        "patient_id", "survivor_id", "hops"
    )


def with_pooled_immunizations(
    survivors: DataFrame, immunizations: DataFrame
) -> DataFrame:
    """Add the total dose count per survivor to the output of ``resolve_survivors``."""
    record_counts = with_event_counts(
        survivors.filter("survivor_id IS NOT NULL"), doses=immunizations
    )
    survivor_totals = record_counts.groupBy("survivor_id").agg(
        F.sum("doses").alias("pooled_immunizations")
    )
    joined = join_lookup(
        survivors, survivor_totals, ["survivor_id"], "left", spread_by="patient_id"
    )
    return joined.select(*survivors.columns, "pooled_immunizations")


def resolve_persons(patients: DataFrame) -> DataFrame:
    """Group records that share identifiers, directly or transitively.

    ``person_id`` is the group's smallest patient id and ``records`` is its size.
    """
    with Scratch(patients.sparkSession) as scratch:
        edges = _build_identifier_edges(patients, scratch)
        non_root_members = connected_components(edges).toDF("patient_id", "person_id")

    component_sizes = non_root_members.groupBy("person_id").agg(
        (F.count("*") + 1).alias("records")
    )
    component_members = join_lookup(
        non_root_members, component_sizes, ["person_id"], spread_by="patient_id"
    ).unionByName(component_sizes.withColumn("patient_id", F.col("person_id")))
    all_patients = patients.select("patient_id").join(
        component_members, "patient_id", "left"
    )
    return all_patients.withColumn(
        "person_id", F.coalesce("person_id", "patient_id")
    ).fillna(1)


def count_events_per_person(persons: DataFrame, **events: DataFrame) -> DataFrame:
    """Count the named events for each person from ``resolve_persons``, across all their records."""
    counts_by_person = with_event_counts(persons, **events).groupBy(
        "person_id", "records"
    )
    return counts_by_person.agg(*[F.sum(name).alias(name) for name in events])


def _build_identifier_edges(patients: DataFrame, scratch: Scratch) -> DataFrame:
    """Build edges from each record to the smallest patient id sharing each of its identifiers.

    The edge count stays linear, not quadratic, even if millions share a placeholder identifier.
    """
    patients_with_identifiers = extract(
        patients, "resource", identifiers=items("identifier")
    )
    identifiers = scratch.keep(
        patients_with_identifiers.select(
            "patient_id", F.explode("identifiers").alias("identifier")
        )
        .select(
            "patient_id",
            *[variant_text("identifier", key).alias(key) for key in _IDENTIFIER_KEY]
        )
        .filter("system != '' AND value != ''")
    )
    edges = with_group_aggregates(identifiers, _IDENTIFIER_KEY, b=F.min("patient_id"))
    return edges.selectExpr("patient_id AS a", "b")
