"""Tests for overwriting and upserting raw tables from an export. Invalid lines are synthetic."""

import pytest

from chartlake.errors import LoadRejectedError, MissingFilesError
from chartlake.ingest import load
from chartlake.resources import CLINICAL_TYPES, OBSERVATION, PATIENT, REPORT
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.warehouse import Warehouse
from tests.support.records import (
    to_json_text,
    export_lines,
    immunization,
    observation,
    patient,
    report,
    version,
    vital_sign,
    write_data_folder,
    write_export,
)
from tests.support.results import collect_sorted_rows


def read_resource_ids(warehouse, resource) -> list[str]:
    reader = Warehouse(warehouse.spark, warehouse.root)
    return [
        id for (id,) in collect_sorted_rows(reader.read(resource.table), resource.key)
    ]


def make_resources_by_type(id: str) -> dict[str, list]:
    return {
        "Patient": [patient(id)],
        "Immunization": [immunization(id, "p")],
        "Observation": [observation(id, "p")],
        "DiagnosticReport": [report(id, "p")],
    }


@pytest.fixture
def stocked(spark, warehouse, tmp_path):
    """Return a warehouse seeded with one row per raw table, each with the ID ``old``."""
    resources = [resource for (resource,) in make_resources_by_type("old").values()]
    return DataFolder(
        spark, write_data_folder(tmp_path / "old", *resources)
    ).clone_into(warehouse)


def test_load_summary_accounts_for_every_line(spark, stocked, tmp_path):
    valid_record = vital_sign("o1", "p")
    empty_reference = {"id": "o2", "subject": {"reference": ""}}
    files = {
        "Observation.2.ndjson": [
            "",
            "\t",
            "{cut",
            {"id": ""},
            {"id": "o1", "subject": None},
            valid_record,
        ],
        "Observation.10.ndjson": [observation("o1", "q"), empty_reference],
        "Observation.3.ndjson.tmp": [observation("unfinished", "p")],
        "Patient.000.ndjson": [observation("misfiled", "p")],
    }
    export_dir = write_export(tmp_path / "export", files)
    loaded = load.load_export(spark, export_dir, stocked.root, allow_missing=True)

    assert collect_sorted_rows(load.summarize_load(loaded)) == [
        ("raw_diagnostic_report", 0, 0, 0, 0, 0, 0, 0),
        ("raw_immunization", 0, 0, 0, 0, 0, 0, 0),
        ("raw_observation", 8, 2, 1, 1, 1, 1, 2),
        ("raw_patient", 1, 0, 0, 0, 0, 0, 1),
    ]
    assert collect_sorted_rows(loaded.read("raw_observation")) == [
        ("o1", "Patient/p", "vital-signs", "pulse", to_json_text(valid_record)),
        ("o2", "", None, None, to_json_text(empty_reference)),
    ]
    quarantine_df = loaded.read(load.quarantine_table(OBSERVATION))
    assert collect_sorted_rows(quarantine_df, "reason", "file_name", "resource_id") == [
        ("duplicate", "Observation.10.ndjson", "o1"),
        ("malformed", "Observation.2.ndjson", None),
        ("no_reference", "Observation.2.ndjson", "o1"),
    ]
    assert (read_resource_ids(loaded, PATIENT), read_resource_ids(loaded, REPORT)) == (
        ["misfiled"],
        [],
    )


def test_load_fails_on_missing_file_but_accepts_empty_file(spark, stocked, tmp_path):
    files = {
        "Patient.000.ndjson": [patient("new")],
        "Immunization.000.ndjson": [],
        "Observation.000.ndjson.tmp": [observation("new", "p")],
        "DiagnosticReport.000.ndjson": [report("new", "p")],
    }
    with pytest.raises(MissingFilesError, match="no Observation file"):
        load.load_export(spark, write_export(tmp_path / "export", files), stocked.root)
    assert [read_resource_ids(stocked, t) for t in CLINICAL_TYPES] == [
        ["new"],
        [],
        ["old"],
        ["old"],
    ]


@pytest.mark.parametrize("bad_line", ["{cut", {"id": "lone"}, immunization("new", "q")])
def test_strict_load_aborts_at_first_table_with_invalid_line(spark, stocked, bad_line):
    files = make_resources_by_type("new")
    files["Patient"] += ["", {"id": None}]
    files["Immunization"].append(bad_line)
    with pytest.raises(LoadRejectedError) as exc_info:
        load.load_lines(export_lines(spark, **files), stocked, strict=True)
    assert (exc_info.value.table, exc_info.value.fatal_lines) == ("raw_immunization", 1)
    assert [read_resource_ids(stocked, t) for t in CLINICAL_TYPES] == [
        ["new"],
        ["old"],
        ["old"],
        ["old"],
    ]


def test_interrupted_load_is_atomic_per_table_and_resumable(spark, stocked):
    lines_df = export_lines(spark, **make_resources_by_type("new"))

    def interrupt_observation_commit(pending_write):
        if pending_write.table == OBSERVATION.table:
            assert collect_sorted_rows(
                stocked.preview(pending_write), "observation_id"
            ) == [("new",)]
            raise InterruptedError

    with pytest.raises(InterruptedError):
        load.load_lines(
            lines_df,
            stocked,
            load_id="nightly",
            before_commit=interrupt_observation_commit,
        )
    assert [read_resource_ids(stocked, t) for t in CLINICAL_TYPES] == [
        ["new"],
        ["new"],
        ["old"],
        ["old"],
    ]

    restarted = Warehouse(spark, stocked.root)
    load.load_lines(lines_df, restarted, load_id="nightly")
    assert [read_resource_ids(restarted, t) for t in CLINICAL_TYPES] == [["new"]] * 4
    loaded_tables = [
        entry["written"][0]
        for entry in restarted.history()
        if entry["operation"] == "load"
    ]
    assert loaded_tables == [t.table for t in CLINICAL_TYPES]


def test_upsert_applies_only_newer_versions_and_is_idempotent(
    spark, warehouse, tmp_path
):
    existing = [
        observation(id, "old", **version(9))
        for id in ("higher", "equal", "lower", "absent")
    ]
    DataFolder(spark, write_data_folder(tmp_path / "old", *existing)).clone_into(
        warehouse
    )
    versions = [("higher", 10), ("equal", 9), ("lower", 2), ("fresh", 1), ("lower", 99)]
    incoming = [
        vital_sign(id, "new", **version(version_id)) for id, version_id in versions
    ]
    lines_df = export_lines(spark, Observation=incoming)

    for action_counts in [(1, 1, 2), (0, 0, 4)]:
        summary_df = load.summarize_upsert(
            warehouse, load.upsert_lines(lines_df, warehouse)
        )
        assert ("raw_observation", *action_counts, 5, 38) in collect_sorted_rows(
            summary_df
        )
        assert collect_sorted_rows(
            warehouse.read("raw_observation").drop("code", "resource")
        ) == [
            ("absent", "Patient/old", "laboratory"),
            ("equal", "Patient/old", "laboratory"),
            ("fresh", "Patient/new", "vital-signs"),
            ("higher", "Patient/new", "vital-signs"),
            ("lower", "Patient/old", "laboratory"),
        ]
        quarantine_df = warehouse.read(load.quarantine_table(OBSERVATION))
        assert collect_sorted_rows(
            quarantine_df, "line_id", "reason", "kept_line_id"
        ) == [(5, "duplicate", 3)]
