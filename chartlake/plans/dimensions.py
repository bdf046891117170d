"""Shared dimension and fact tables.

Results built with a ``Scratch`` must be written out before it is closed.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.clinical import (
    CHOLESTEROL_CODES,
    EFFECTIVE_AT,
    INFLUENZA,
    LOT_AND_SITE,
    QUANTITY_FIELDS,
    is_vital_sign,
    season_of,
    vaccine_name,
)
from chartlake.functions.documents import (
    date,
    extract,
    variant_field,
    items,
    number,
    stored_version,
    text,
    variant_text,
    with_fields,
)
from chartlake.functions.references import event_patient_id, referenced_id, site_id
from chartlake.functions.times import completed_years, utc_day
from chartlake.ingest import feed
from chartlake.operators.frames import with_pushdown_barrier, union_all
from chartlake.operators.joins import join_lookup
from chartlake.operators.numbering import number_rows
from chartlake.operators.ranking import first_per_key
from chartlake.plans.staging import stage
from chartlake.resources import CODE_PATH, IMMUNIZATION, PATIENT
from chartlake.sources.scratch import Scratch

_TRACKED_FIELDS = {
    "gender": text("gender"),
    "family_name": text("name[0].family"),
    "city": text("address[0].city"),
}
_FACILITY_FIELDS = {
    "location_name": text("name"),
    "status": text("status"),
    "city": text("address.city"),
    "state": text("address.state"),
    "organization": text("managingOrganization.display"),
    "longitude": number("position.longitude"),
    "latitude": number("position.latitude"),
    "parent_id": text("partOf.reference"),
}


def build_code_dimension(
    immunizations: DataFrame, observations: DataFrame, reports: DataFrame
) -> DataFrame:
    """Build one row per code system and code used in any coding, with its most frequent display."""
    sources = [
        (immunizations, "vaccineCode"),
        (observations, "code"),
        (reports, "code"),
    ]
    codings = union_all(
        extract(df, "resource", codings=items(f"{code_field}.coding")).select("codings")
        for df, code_field in sources
    )
    keys = F.transform(
        "codings",
        lambda coding: F.struct(
            F.coalesce(variant_text(coding, "system"), F.lit("")).alias("code_system"),
            variant_text(coding, "code").alias("code"),
        ),
    )
    exploded = codings.withColumn("keys", keys).select(
        "*", F.posexplode("keys").alias("place", "key")
    )
    display = F.nullif(
        variant_text(F.get("codings", "place"), "display"), F.lit("")
    ).alias("display")
    is_first_occurrence = F.array_position("keys", F.col("key")) == F.col("place") + 1
    display_counts = (
        exploded.filter("key.code IS NOT NULL")
        .groupBy("key.code_system", "key.code", display)
        .agg(
            F.count("*").alias("uses"),
            F.count_if(is_first_occurrence).alias("resources"),
            F.count_if(F.col("place") == 0).alias("leading"),
        )
    )
    most_frequent = F.min(
        F.when(F.col("display").isNotNull(), F.struct(-F.col("uses"), "display"))
    )
    return display_counts.groupBy("code_system", "code").agg(
        most_frequent["display"].alias("display"),
        F.count("display").alias("display_variants"),
        F.sum("resources").alias("resources"),
        F.sum("leading").alias("first_coding_resources"),
    )


def build_facility_dimension(
    locations: DataFrame, immunizations: DataFrame
) -> DataFrame:
    """Build one row per care site, stored or referenced by a dose. Only stored sites have details."""
    stored_sites = with_fields(locations, "resource", **_FACILITY_FIELDS).withColumns(
        {"is_stored": F.lit(True), "parent_id": referenced_id("parent_id")}
    )
    doses = extract(immunizations, "resource", site=LOT_AND_SITE["site"])
    referenced_sites = doses.select(site_id()).dropna().distinct()
    sites = stored_sites.join(referenced_sites, "location_id", "full").fillna(
        {"is_stored": False}
    )
    return sites.select("location_id", "is_stored", *_FACILITY_FIELDS)


def build_measurement_facts(observations: DataFrame) -> DataFrame:
    """Build one row per numeric value of an observation (index 0) or its components (from 1)."""
    parsed = extract(
        observations,
        "resource",
        components=items("component"),
        **EFFECTIVE_AT,
        **QUANTITY_FIELDS,
    )
    indexes = F.sequence(F.lit(0), F.coalesce(F.array_size("components"), F.lit(0)))
    exploded = parsed.withColumn("component_index", F.explode(indexes)).withColumn(
        "component", F.get("components", F.col("component_index") - 1)
    )
    is_top_level = F.col("component_index") == 0
    measurement_cols = {
        name: F.when(is_top_level, F.col(name)).otherwise(
            variant_field("component", field)
        )
        for name, field in {"code": text(CODE_PATH), **QUANTITY_FIELDS}.items()
    }
    facts = exploded.withColumns(measurement_cols).select(
        "observation_id",
        "component_index",
        event_patient_id(),
        "category",
        "code",
        "effective_at",
        *QUANTITY_FIELDS,
    )
    return with_pushdown_barrier(facts).filter("value IS NOT NULL")


def build_encounter_facts(observations: DataFrame, reports: DataFrame) -> DataFrame:
    """Build one row per referenced encounter, with its patient, time span and event counts."""
    events = union_all(
        [
            observations.select("patient_reference", "resource", "category", "code"),
            reports.select(
                "patient_reference", "resource", F.lit(True).alias("is_report")
            ),
        ]
    )
    parsed = extract(
        events, "resource", encounter=text("encounter.reference"), **EFFECTIVE_AT
    )
    with_ids = parsed.select(
        "*", event_patient_id(), referenced_id("encounter").alias("encounter_id")
    )
    cholesterol_count = F.count_if(F.col("code").isin(*CHOLESTEROL_CODES))
    return (
        with_ids.filter("encounter_id != ''")
        .groupBy("encounter_id")
        .agg(
            F.min(F.nullif("patient_id", F.lit(""))).alias("patient_id"),
            F.min("effective_at").alias("started_at"),
            F.max("effective_at").alias("ended_at"),
            F.count_if(F.col("is_report").isNull()).alias("observations"),
            F.count("is_report").alias("reports"),
            F.count_if(is_vital_sign()).alias("vital_signs"),
            (cholesterol_count > 0).alias("has_cholesterol_result"),
        )
    )


def build_immunization_facts(
    immunizations: DataFrame,
    patients: DataFrame,
    locations: DataFrame,
    scratch: Scratch,
) -> DataFrame:
    """Build one row per dose, with its vaccine, lot, care site and patient age in whole years.

    Doses with an unknown patient or site are kept, with nulls in the corresponding columns.
    """
    parsed = with_fields(stage(immunizations, IMMUNIZATION), "resource", **LOT_AND_SITE)
    doses = scratch.keep(
        parsed.drop("resource").select("*", event_patient_id(), site_id())
    )
    birth_dates = extract(patients, "resource", birth_date=date("birthDate")).drop(
        "resource"
    )
    sites = extract(
        locations,
        "resource",
        site_name=text("name"),
        organization=text("managingOrganization.display"),
    ).drop("resource")
    enriched = join_lookup(
        doses, birth_dates, ["patient_id"], "left", spread_by="immunization_id"
    )
    return join_lookup(
        enriched, sites, ["location_id"], "left", spread_by="immunization_id"
    ).select(
        "immunization_id",
        "patient_id",
        "occurrence_at",
        season_of("occurrence_at").alias("season"),
        completed_years(F.col("birth_date"), utc_day("occurrence_at")).alias(
            "age_years"
        ),
        "status",
        "cvx_code",
        vaccine_name(),
        INFLUENZA.matches().alias("is_influenza"),
        "lot_number",
        *sites.columns,
    )


def patient_history(
    patients: DataFrame, messages: DataFrame, scratch: Scratch
) -> DataFrame:
    """Build an SCD Type 2 history of each patient's gender, family name and city.

    Versions come from the stored record and any newer feed messages. A period ends at the next
    change or delete; ``to_version`` is null for the current period.
    """
    state_cols = [*_TRACKED_FIELDS, "deleted"]
    versions = _build_patient_versions(patients, messages, scratch)
    oldest_first = number_rows(versions, ["patient_id"], ["version"], lagged=state_cols)
    changes = oldest_first.filter(~F.struct(*state_cols).eqNullSafe(F.col("previous")))
    newest_first = number_rows(
        changes.select("patient_id", "version", *state_cols),
        ["patient_id"],
        [F.desc("version")],
        lagged=["version"],
    )
    return newest_first.filter("NOT deleted").select(
        "patient_id",
        F.col("version").alias("from_version"),
        F.col("previous.version").alias("to_version"),
        *_TRACKED_FIELDS,
        F.col("previous").isNull().alias("is_current"),
    )


def _build_patient_versions(
    patients: DataFrame, messages: DataFrame, scratch: Scratch
) -> DataFrame:
    columns = ["patient_id", "version", *_TRACKED_FIELDS, "deleted"]
    stored = extract(patients, "resource", version=stored_version(), **_TRACKED_FIELDS)
    incoming = feed.get_valid_messages(messages, [PATIENT], **_TRACKED_FIELDS).select(
        F.col("resource_id").alias("patient_id"),
        F.col("resource_version").alias("version"),
        *_TRACKED_FIELDS,
        feed.is_delete().alias("deleted"),
        "message_id",
    )
    newer = join_lookup(
        scratch.keep(
            first_per_key(incoming, ["patient_id", "version"], [F.desc("message_id")])
        ),
        stored.selectExpr("patient_id", "version AS stored_version"),
        ["patient_id"],
        "left",
        spread_by="version",
    ).filter("stored_version IS NULL OR version > stored_version")
    return (
        stored.withColumn("deleted", F.lit(False))
        .select(columns)
        .union(newer.select(columns))
    )
