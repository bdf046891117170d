"""Tests for applying change feed messages to raw tables and per-patient counts."""

from chartlake.ingest import feed, load
from chartlake.plans import incremental
from chartlake.resources import IMMUNIZATION, OBSERVATION
from chartlake.sources.data_folder import DataFolder
from tests.support.records import (
    delete,
    export_lines,
    make_feed_df,
    immunization,
    observation,
    patient,
    make_raw_df,
    upsert,
    version,
)
from tests.support.results import query_reference_rows, collect_sorted_rows


def get_patient_ids_by_resource(warehouse) -> dict[str, str]:
    rows = collect_sorted_rows(
        warehouse.read("raw_observation"), "observation_id", "patient_reference"
    )
    return {id: reference.removeprefix("Patient/") for id, reference in rows}


def apply(warehouse, *messages) -> None:
    feed.apply_feed(make_feed_df(warehouse.spark, *messages), warehouse, [OBSERVATION])


def test_stale_and_duplicate_messages_are_ignored(spark, warehouse):
    existing_records = [observation(id, "stored", **version(2)) for id in "abcd"]
    warehouse.replace(
        "raw_observation", make_raw_df(spark, OBSERVATION, *existing_records)
    )
    invalid_message = upsert(5, {"resourceType": "Observation", "id": "a"}, 9)
    first_batch = [
        upsert(1, observation("a", "same version"), 2),
        delete(2, "Observation", "b", 5),
        delete(3, "Observation", "c", 3),
        upsert(4, observation("d", "first of two", **version(3)), 3),
        invalid_message,
        invalid_message,
    ]
    second_batch = [
        upsert(6, observation("b", "older than the delete"), 4),
        upsert(7, observation("c", "revived"), 4),
        upsert(8, observation("d", "second of two", **version(3)), 3),
    ]
    apply(warehouse, *first_batch)
    assert get_patient_ids_by_resource(warehouse) == {
        "a": "stored",
        "d": "first of two",
    }
    for batch in (second_batch, first_batch):
        apply(warehouse, *batch)
        assert get_patient_ids_by_resource(warehouse) == {
            "a": "stored",
            "c": "revived",
            "d": "second of two",
        }
    quarantined = collect_sorted_rows(
        warehouse.read(feed.QUARANTINE_TABLE), "message_id", "problem"
    )
    assert quarantined == [(5, "no_reference")]


def test_message_versions_are_compared_to_snapshot_after_load(spark, warehouse):
    messages = [
        upsert(message_id, observation(id, "fed"), 3)
        for message_id, id in enumerate("abc")
    ]
    messages.append(delete(3, "Observation", "d", 3))
    apply(warehouse, *messages)
    versions = {"a": 1, "b": 5, "d": 1}
    snapshot = [
        observation(id, "loaded", **version(version_id))
        for id, version_id in versions.items()
    ]
    load.load_lines(export_lines(spark, Observation=snapshot), warehouse, [OBSERVATION])

    apply(warehouse, *messages, upsert(4, observation("b", "fed"), 4))
    assert get_patient_ids_by_resource(warehouse) == {
        "a": "fed",
        "b": "loaded",
        "c": "fed",
    }


def test_incremental_counts_across_batches_match_full_rebuild(
    spark, warehouse, awkward_data
):
    data = DataFolder(spark, awkward_data)
    data.clone_into(warehouse, incremental.COUNTED_TYPES)
    messages_df = data.read("resource_feed")
    for batch_df in (
        messages_df.filter("message_id >= 250"),
        messages_df.filter("message_id < 300"),
    ):
        assert not incremental.refresh_counts(batch_df, warehouse).isEmpty()
    assert incremental.refresh_counts(messages_df, warehouse).isEmpty()

    reference_sql = """
        SELECT patient_id, count(*) FILTER (resource_type = 'Patient') AS registered,
            count(*) FILTER (resource_type = 'Immunization') AS doses,
            count(*) FILTER (is_vital_sign) AS signs
        FROM stored_after_feed GROUP BY 1 HAVING registered + doses + signs > 0 ORDER BY 1
    """
    assert collect_sorted_rows(
        warehouse.read(incremental.COUNTS_TABLE)
    ) == query_reference_rows(reference_sql, awkward_data)


def test_counts_are_rebuilt_after_load_changes_raw_tables(spark, warehouse):
    incremental.refresh_counts(make_feed_df(spark, upsert(1, patient("p"))), warehouse)
    lines_df = export_lines(spark, Immunization=[immunization("i1", "p")])
    load.load_lines(lines_df, warehouse, [IMMUNIZATION])

    messages_df = make_feed_df(spark, upsert(2, immunization("i2", "p")))
    changes_df = incremental.refresh_counts(messages_df, warehouse)
    assert collect_sorted_rows(changes_df) == [("p", "recounted", 1, 0, 2, 0)]
