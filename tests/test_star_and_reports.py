"""Test the star schema, full reports and two checks against hand-computed expected results."""

import json
from pathlib import Path

from chartlake.plans import full_answers, queries
from chartlake.quality.queries import recording_delays
from chartlake.sources.warehouse import Warehouse
from tests.support.records import (
    concept,
    make_export_rows,
    immunization,
    observation,
    patient,
    quantity,
    report,
    vital_sign,
    write_data_folder,
)
from tests.support.results import collect_sorted_rows

CLEAN_EXPORT = {
    "Patient.000.ndjson": [patient("a", birthDate="1990-05", name=[{"family": "Ash"}])],
    "Immunization.000.ndjson": [immunization("i", "a", "140", "Flu")],
    "Observation.000.ndjson": [vital_sign("1", "a"), observation("2", "a")],
    "DiagnosticReport.000.ndjson": [report("r", "a", "2024-05-01T10:00:00.5-04:00")],
}


def test_star_schema_counts_and_retains_orphaned_facts(spark, tmp_path):
    position = {"longitude": 1, "latitude": "2"}
    location = {"name": "Ward", "position": position, "partOf": {"reference": "x"}}
    component = {"code": concept("in no coding"), **quantity(1)}
    data_dir = write_data_folder(
        tmp_path / "data",
        patient("a"),
        immunization("1", "a", location={"reference": "Location/gone"}),
        immunization(
            "2", "stranger", location={"reference": "Location/gone/_history/2"}
        ),
        immunization("3", "", code=None, location={"reference": "Location/"}),
        observation("4", "stranger", component=[component], **quantity(5)),
        report("5", "a", encounter={"reference": "Encounter/e"}),
        raw_location=[("ward", json.dumps(location))],
    )
    assert collect_sorted_rows(
        queries.build_star_schema(spark, data_dir, str(tmp_path / "lake"))
    ) == [
        ("dim_code", 3, None, None, None),
        ("dim_facility", 2, None, None, None),
        ("dim_patient", 1, None, None, None),
        ("fact_encounter", 1, 0, None, None),
        ("fact_immunization", 3, 2, 0, 0),
        ("fact_measurement", 2, 2, 1, None),
    ]
    assert collect_sorted_rows(
        Warehouse(spark, str(tmp_path / "lake")).read("dim_facility")
    ) == [
        ("gone", False, *[None] * 8),
        ("ward", True, "Ward", None, None, None, None, 1.0, None, ""),
    ]


def test_mart_and_direct_reports_contain_all_cells(spark, tmp_path, set_conf):
    set_conf("spark.sql.session.timeZone", "Pacific/Auckland")
    data_dir = write_data_folder(
        tmp_path / "data", export_lines=make_export_rows(CLEAN_EXPORT)
    )
    result_df = queries.full_answer_reports(spark, data_dir, str(tmp_path / "lake"))
    cells = {row[:4]: row[4] for row in collect_sorted_rows(result_df)}
    assert len(cells) == (1 + 2 + 1 + 3 + 7) + (2 + 2 + 2 + 3 + 5)
    assert (
        cells.items()
        >= {
            ("marts", 3, "", "avg_vital_signs_per_patient"): "1.00",
            ("marts", 4, "a", "effective_at"): "2024-05-01T14:00:00.500000Z",
            ("marts", 5, "a", "birth_date"): "1990-05-01",
            ("marts", 5, "a", "deceased_at"): None,
            ("direct", 1, "a", "cohort_size"): "1",
            ("direct", 2, "1", "vaccine_name"): "Flu",
            ("direct", 5, "a", "full_name"): "N/A Ash",
        }.items()
    )
    report_dirs = Warehouse(spark, str(tmp_path / "lake")).marks[
        full_answers.REPORTS_DIR
    ]
    part_files = sorted(
        Path(report_dirs["direct"].removeprefix("file:")).glob("part-*")
    )
    lines = "".join(part_file.read_text() for part_file in part_files).splitlines()
    assert lines[::2] == [
        f"{number}. {text}" for number, text in full_answers.QUESTIONS.items()
    ]
    assert lines[1] == "  a - list_number: 1; cohort_size: 1"


def test_mart_and_direct_rules_agree_on_clean_export(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, export_lines=make_export_rows(CLEAN_EXPORT))
    assert collect_sorted_rows(queries.compare_answer_rules(spark, data_dir)) == []


def test_negative_recording_delay_is_not_counted_as_timely(spark, tmp_path):
    metadata = {"meta": {"lastUpdated": "2024-05-09T00:00:00Z"}}
    days = ["2024-05-01", "2024-05-02", "2024-05-08", "2024-05-10"]
    data_dir = write_data_folder(
        tmp_path, *[report(day, "a", day, **metadata) for day in days]
    )
    assert collect_sorted_rows(recording_delays(spark, data_dir)) == [
        ("raw_diagnostic_report", "2024-05", 4, 1, 1, 2, 3, 8)
    ]
