"""Typed models for an export's allergy and device resources, which have no raw tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions.documents import (
    extract,
    instant,
    items,
    non_empty,
    text,
    variant_text,
)
from chartlake.functions.references import event_patient_id
from chartlake.operators.ranking import first_per_key
from chartlake.resources import CODE_PATH
from chartlake.sources.export import is_in_chunk_files

_DEVICE_FIELDS = {
    "type_code": text("type.coding[0].code"),
    "status": text("status"),
    "lot_number": text("lotNumber"),
    "serial_number": text("serialNumber"),
    "manufactured_at": instant("manufactureDate"),
    "expires_at": instant("expirationDate"),
}

_ALLERGY_FIELDS = {
    "substance_code": text(CODE_PATH),
    "clinical_status": text("clinicalStatus.coding[0].code"),
    "criticality": text("criticality"),
    "recorded_at": instant("recordedDate"),
}


def extract_devices(lines: DataFrame) -> DataFrame:
    """Parse devices and deduplicate by id, keeping the first line.

    Unassigned devices have a null patient id.
    """
    parsed = extract(
        lines.filter(is_in_chunk_files("Device")),
        "line",
        device_id=non_empty("id"),
        patient_reference=text("patient.reference"),
        **_DEVICE_FIELDS,
    )
    deduplicated = first_per_key(
        parsed.filter("device_id IS NOT NULL"), ["device_id"], ["line_id"]
    )
    return deduplicated.select("device_id", event_patient_id(), *_DEVICE_FIELDS)


def extract_allergy_reactions(lines: DataFrame) -> DataFrame:
    """Flatten allergies to one row per reaction manifestation.

    Allergies are deduplicated by id, keeping the first line with a patient reference. Reaction and
    manifestation indexes are 1-based. An allergy with no manifestations yields one row with both
    indexes set to 0.
    """
    parsed = extract(
        lines.filter(is_in_chunk_files("AllergyIntolerance")),
        "line",
        allergy_id=non_empty("id"),
        patient_reference=text("patient.reference"),
        reactions=items("reaction"),
        **_ALLERGY_FIELDS,
    )
    nested_manifestations = F.transform(
        "reactions",
        lambda reaction, reaction_index: F.transform(
            F.try_variant_get(reaction, "$.manifestation", "array<variant>"),
            lambda manifestation, manifestation_index: F.struct(
                (reaction_index + 1).alias("reaction_index"),
                (manifestation_index + 1).alias("manifestation_index"),
                variant_text(manifestation, "coding[0].code").alias(
                    "manifestation_code"
                ),
            ),
        ),
    )
    valid = parsed.filter("allergy_id IS NOT NULL AND patient_reference IS NOT NULL")
    flattened = valid.withColumn(
        "signs", F.flatten(F.array_compact(nested_manifestations))
    )
    exploded = first_per_key(flattened, ["allergy_id"], ["line_id"]).select(
        "*", F.inline_outer("signs")
    )
    index_columns = ["reaction_index", "manifestation_index"]
    return exploded.select(
        "allergy_id",
        *index_columns,
        event_patient_id(),
        *_ALLERGY_FIELDS,
        "manifestation_code",
    ).fillna(0, index_columns)
