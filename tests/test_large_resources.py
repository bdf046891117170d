"""Test that a report with a synthetic 21-million-character attachment is processed normally."""

import json

from chartlake.ingest import queries as ingest
from chartlake.plans import flatten
from chartlake.quality import profiles
from chartlake.sources.data_folder import DataFolder
from tests.support.records import make_export_rows, report, write_data_folder
from tests.support.results import collect_sorted_rows


def test_large_resource_is_counted_compared_flattened_and_validated(
    spark, warehouse, tmp_path
):
    attachment = {"contentType": "image/png", "data": "QUJD" * 5_250_000}
    large_report = report(
        "r", "p", status="done", code={"text": "scan"}, presentedForm=[attachment]
    )
    compact_json = json.dumps(large_report, sort_keys=True, separators=(",", ":"))
    lines = make_export_rows(
        {"DiagnosticReport.000.ndjson": [compact_json, large_report]}
    )
    data_dir = write_data_folder(tmp_path / "data", large_report, export_lines=lines)

    drift_df = ingest.schema_drift(spark, data_dir).filter("member = 'presentedForm'")
    assert collect_sorted_rows(
        drift_df, "json_kind", "stored_count", "export_count"
    ) == [("array", 1, 2)]
    assert collect_sorted_rows(ingest.export_diff(spark, data_dir)) == []
    assert collect_sorted_rows(
        ingest.duplicate_resource_ids(spark, data_dir), "distinct_payloads"
    ) == [(1,)]

    first_line_df = (
        DataFolder(spark, data_dir).read("export_lines").filter("line_id = 1")
    )
    assert collect_sorted_rows(profiles.violations(first_line_df), "path") == [
        ("DiagnosticReport.status",)
    ]
    (table,) = flatten.flatten_export(first_line_df, warehouse)
    assert collect_sorted_rows(
        warehouse.read(table).selectExpr("length(presented_form[0].data)")
    ) == [(21e6,)]
