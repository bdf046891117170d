"""End-to-end tests for CLI commands, checking printed output and exit codes."""

import json
from pathlib import Path

import pytest

from chartlake.cli import main
from chartlake.registry import discover_queries
from tests.support.records import (
    immunization,
    observation,
    patient,
    report,
    upsert,
    vital_sign,
    write_export,
    write_table,
)
from tests.support.results import collect_sorted_rows

FILES = {
    "Patient.000.ndjson": [patient("a", name=[{"family": "Ash"}]), patient("b")],
    "Immunization.000.ndjson": [immunization("i1", "a", "140", "Flu")],
    "Observation.000.ndjson": [
        vital_sign("1", "a"),
        observation("2", "a"),
        observation("3", "b"),
    ],
    "DiagnosticReport.000.ndjson": [report("r1", "a"), report("r2", "b")],
}


@pytest.fixture
def export(tmp_path) -> str:
    return write_export(tmp_path / "export", FILES)


@pytest.fixture
def command(spark, capsys):
    """Run a CLI command, assert its exit code, and return the captured stdout and stderr."""

    def run(*arguments, status: int = 0) -> str:
        assert main([str(argument) for argument in arguments]) == status
        return "".join(capsys.readouterr())

    return run


def test_full_run_prints_answers_and_builds_queryable_models(
    spark, command, export, warehouse
):
    assert command("run", export, warehouse.root).splitlines() == [
        "1. Which patients, and how many, had the influenza vaccine?",
        "  patients_with_influenza_vaccine: 1",
        "2. Which are the five commonest vaccines?",
        "  1 - vaccine_name: Flu; administrations: 1",
        "3. How many vital signs does a patient have on average?",
        "  avg_vital_signs_per_patient: 1.00",
        "4. Which is each patient's latest report with a cholesterol result?",
        "  a - diagnostic_report_id: r1; effective_at: 2024-05-01T12:00:00.000000Z; code: panel",
        "  b - diagnostic_report_id: r2; effective_at: 2024-05-01T12:00:00.000000Z; code: panel",
        "5. What is recorded for the first patient?",
        '  a - gender: none; birth_date: none; deceased_at: none; family_name: "Ash"; '
        "given_name: none; immunization_count: 1; vital_sign_observation_count: 1",
    ]
    profile_table = "chartlake_marts.mart_patient_profile"
    assert collect_sorted_rows(spark.table(profile_table), "family_name") == [
        (None,),
        ('"Ash"',),
    ]
    assert "false" not in command("test", warehouse.root)
    assert json.loads(command("patient", warehouse.root, "b")) == patient("b")
    assert "no patient" in command("patient", warehouse.root, "B")
    assert "|Flu " in command("query", "top_vaccines_by_year", warehouse.root)

    command("build", warehouse.root, "--strict", "--plain-names")
    assert collect_sorted_rows(spark.table(profile_table), "family_name") == [
        (None,),
        ("Ash",),
    ]
    join_sql = "SELECT s.family_name FROM stg_patient s JOIN mart_patient_profile USING (patient_id)"
    assert "|Ash " in command("sql", warehouse.root, join_sql, "--prefix", "reopened")
    assert "Patient.000.ndjson" in command("lineage", warehouse.root, "--rows", 100)
    command("query", "export_cohort_files", warehouse.root, "--target", warehouse.root)
    status_output = command("status", warehouse.root)
    assert "extract: influenza_cohort" in status_output
    assert "unused:" in status_output


def test_answer_and_facts_commands_read_export_directly(spark, command, tmp_path):
    files = {"Patient.000.ndjson": [patient("a"), "{cut", ""]}
    export = write_export(tmp_path / "export", files)
    output = command("answer", export)
    assert "with a cholesterol result?\n  Nothing was found.\n" in output
    assert "fact_2: This patient has 0 vital sign observation(s)" in output
    assert "Malformed lines passed over: 1" in output
    command("facts", export, "--patient", "a", "--output", tmp_path / "facts")
    assert (
        "did not receive" in spark.read.parquet(str(tmp_path / "facts")).first().fact_1
    )


def test_invalid_input_returns_nonzero_exit_code(command, warehouse, tmp_path):
    invalid_records = [patient("a", birthDate="1990"), patient("a"), {}]
    export = write_export(tmp_path / "export", {"Patient.000.ndjson": invalid_records})
    output = command("test-export", export, status=1)
    assert (
        "not_null on stg_patient.patient_id: 1; unique on stg_patient.patient_id: 1"
        in output
    )
    assert "not replaced" in command(
        "load", export, warehouse.root, "--strict", status=1
    )
    assert "no export" in command(
        "load", tmp_path / "mistyped", warehouse.root, status=1
    )
    for name in ("load", "run"):
        assert "no Patient file" in command(name, tmp_path, warehouse.root, status=1)

    command("upsert", export, warehouse.root)
    assert "partial or unreadable" in command(
        "build", warehouse.root, "--strict", status=1
    )
    assert "no models" in command("sql", warehouse.root, "SELECT 1", status=1)


def test_queries_read_loaded_locations_and_archived_export(
    spark, command, warehouse, tmp_path
):
    def run_query(name: str) -> list[tuple]:
        command("query", name, warehouse.root, "--output", tmp_path / name)
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / name)))

    dose = immunization("i1", "a", location={"reference": "Location/clinic"})
    files = {
        "Immunization.000.ndjson": [dose],
        "Location.000.ndjson": [{"id": "clinic"}],
    }
    old_export = write_export(tmp_path / "old", files)
    command("load", old_export, warehouse.root, "--locations", "--allow-missing")
    command("compact", warehouse.root)
    assert run_query("location_immunization_rollup") == [
        ("clinic", "clinic", 0, 1, 1, 1)
    ]

    new_export = write_export(tmp_path / "new", {"Patient.000.ndjson": [patient("a")]})
    command("archive", new_export, warehouse.root)
    assert run_query("export_diff") == [
        ("raw_immunization", "i1", "removed", None),
        ("raw_patient", "a", "added", 1),
    ]
    assert run_query("stream_export_files") == [
        ("Patient", "a", 1, "Patient.000.ndjson", None)
    ]


def test_messages_are_applied_in_batch_and_streaming_modes(
    command, warehouse, tmp_path
):
    messages_dir = tmp_path / "messages"
    write_table(
        messages_dir / "1.parquet", "resource_feed", [upsert(1, vital_sign("o1", "a"))]
    )
    command("apply", messages_dir, warehouse.root)
    command("stream", "daily_vital_signs", messages_dir, warehouse.root)
    warehouse.refresh()
    assert collect_sorted_rows(warehouse.read("raw_observation"), "observation_id") == [
        ("o1",)
    ]
    assert collect_sorted_rows(
        warehouse.read("daily_vital_signs"), "on_time", "late"
    ) == [(1, 0)]


def test_every_query_is_listed_and_documented_with_its_description(command):
    descriptions = dict(line.split(": ", 1) for line in command("list").splitlines())
    assert descriptions.keys() == discover_queries().keys()
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    assert [
        name
        for name, text in descriptions.items()
        if f"`{name}` | {text}" not in query_docs
    ] == []
    for invalid_args in ("no_such_query here", "top_vaccines here --target there"):
        with pytest.raises(SystemExit):
            main(["query", *invalid_args.split()])
