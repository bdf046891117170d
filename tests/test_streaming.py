"""Test that streams match batch results across micro-batch splits, replays and restarts."""

from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from chartlake.crosscheck import build_duckdb_statement
from chartlake.ingest.feed import fed_resources
from chartlake.session import BATCH_BYTES_PER_CORE
from chartlake.sources.data_folder import DataFolder, stream_table
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming import landing, live_marts, monitors, queries
from tests.support.records import (
    delete,
    immunization,
    observation,
    patient,
    report,
    upsert,
    vital_sign,
    write_export,
    write_table,
)
from tests.support.results import assert_matches_sql, collect_sorted_rows


def start_alerts(messages, warehouse):
    ranges_df = DataFolder(warehouse.spark, warehouse.root).read("clinical_ranges")
    return monitors.start_range_alerts(messages, ranges_df, warehouse)


def table(name: str):
    return lambda warehouse: warehouse.read(name).drop("resource")


# Maps each query name to the functions that start its stream and read its result.
STREAMS = {
    "stream_export_files": (landing.start_landing, table(landing.LANDED_TABLE)),
    "stream_raw_tables": (landing.start_raw_tables, fed_resources),
    "stream_vaccine_counts": (
        live_marts.start_vaccine_counts,
        table(live_marts.VACCINE_COUNTS_TABLE),
    ),
    "stream_recent_cholesterol_report": (
        live_marts.start_recent_cholesterol_reports,
        table(live_marts.RECENT_REPORTS_TABLE),
    ),
    "stream_daily_vital_signs": (
        monitors.start_daily_vital_signs,
        table(monitors.DAILY_VITAL_SIGNS_TABLE),
    ),
    "stream_range_alerts": (start_alerts, table(monitors.RANGE_ALERTS_TABLE)),
}


@contextmanager
def stopped(moment: str):
    """Inject a failure ``before`` or ``after`` a micro-batch commit and assert the stream fails."""
    original_commit = Warehouse.commit

    def failing_commit(self, *writes, marks=None, **kwargs):
        if not marks or moment == "after":
            original_commit(self, *writes, marks=marks, **kwargs)
        if marks:
            raise InterruptedError("stopped on purpose")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Warehouse, "commit", failing_commit)
        with pytest.raises(StreamingQueryException, match="stopped on purpose"):
            yield


@pytest.mark.parametrize("name", STREAMS)
def test_stream_matches_batch_result_with_overlapping_input_and_restarts(
    spark, set_conf, awkward_data, tmp_path, name
):
    set_conf("spark.sql.shuffle.partitions", 2)
    start_stream, read_result = STREAMS[name]
    source = "export_lines" if name == "stream_export_files" else "resource_feed"
    rows = pq.read_table(Path(awkward_data) / f"{source}.parquet")
    input_dir = tmp_path / "inbox"
    root = tmp_path / "warehouse"
    input_dir.mkdir()
    root.mkdir()
    (root / "clinical_ranges.parquet").symlink_to(
        Path(awkward_data) / "clinical_ranges.parquet"
    )

    def run_stream() -> None:
        start_stream(
            stream_table(spark, source, str(input_dir)), Warehouse(spark, root)
        ).awaitTermination()

    pq.write_table(rows[:350], input_dir / "1.parquet")
    with stopped("after"):
        run_stream()
    run_stream()
    pq.write_table(rows[250:], input_dir / "2.parquet")
    with stopped("before"):
        run_stream()
    run_stream()

    result = read_result(Warehouse(spark, root)).toArrow()
    assert_matches_sql(
        result, build_duckdb_statement(getattr(queries, name)), awkward_data
    )


def test_backlog_split_into_micro_batches_matches_batch_result(
    spark, set_conf, warehouse, awkward_data, tmp_path
):
    set_conf(BATCH_BYTES_PER_CORE, 1)
    messages_df = DataFolder(spark, awkward_data).read("resource_feed")
    messages_df.repartition(10).write.parquet(str(tmp_path / "resource_feed.parquet"))
    backlog_df = DataFolder(spark, str(tmp_path)).stream("resource_feed")
    live_marts.start_vaccine_counts(backlog_df, warehouse).awaitTermination()

    operations = [commit["operation"] for commit in warehouse.history()]
    assert (operations.count("vaccine_counts"), "compact" in operations) == (10, True)
    result = warehouse.read(live_marts.VACCINE_COUNTS_TABLE).toArrow()
    assert_matches_sql(
        result, build_duckdb_statement(queries.stream_vaccine_counts), awkward_data
    )


@pytest.mark.parametrize(
    ("name", "counts"),
    [("stream_vaccine_counts", (2, 2)), ("stream_daily_vital_signs", (2, 0, 2))],
)
def test_checkpoint_loss_causes_no_data_loss_or_duplicates(
    spark, warehouse, tmp_path, name, counts
):
    start_stream, read_result = STREAMS[name]
    for index, patient_id in enumerate("ab"):
        dose = immunization(patient_id, patient_id)
        reading = vital_sign(patient_id, patient_id)
        messages = [upsert(2 * index, dose), upsert(2 * index + 1, reading)]
        write_table(tmp_path / "inbox" / f"{index}.parquet", "resource_feed", messages)
        stream_df = stream_table(spark, "resource_feed", str(tmp_path / "inbox"))
        start_stream(stream_df, warehouse).awaitTermination()
        warehouse.folder.rename("_streams", f"_lost_{index}")
    assert [row[1:] for row in collect_sorted_rows(read_result(warehouse))] == [counts]


def test_running_stream_ingests_new_files(spark, warehouse, tmp_path):
    export_dir = write_export(tmp_path / "export", {})
    query = landing.start_folder_landing(
        export_dir, warehouse, every="100 milliseconds"
    )
    try:
        for chunk, patient_id in enumerate("ab"):
            write_export(tmp_path / "export", {"next.tmp": [patient(patient_id)]})
            Path(export_dir, "next.tmp").rename(
                Path(export_dir, f"Patient.{chunk}.ndjson")
            )
            query.processAllAvailable()
            assert (
                Warehouse(spark, warehouse.root).read(landing.LANDED_TABLE).count()
                == chunk + 1
            )
    finally:
        query.stop()


def test_deduplication_prefers_earlier_chunk_even_if_it_arrives_late(
    warehouse, tmp_path
):
    incoming_files = {
        "Patient.002.ndjson": [patient("a"), patient("b"), "{cut"],
        "Patient.003.ndjson.tmp": [patient("unfinished")],
        "Patient.001.ndjson": [patient("a")],
    }
    for name, lines in incoming_files.items():
        export_dir = write_export(tmp_path / "export", {name: lines})
        landing.start_folder_landing(export_dir, warehouse).awaitTermination()
    assert collect_sorted_rows(
        warehouse.read(landing.LANDED_TABLE), "resource_id", "file_name"
    ) == [
        ("a", "Patient.001.ndjson"),
        ("b", "Patient.002.ndjson"),
    ]
    assert collect_sorted_rows(
        warehouse.read(landing.LANDING_QUARANTINE_TABLE), "reason", "file_name"
    ) == [
        ("duplicate", "Patient.002.ndjson"),
        ("malformed", "Patient.002.ndjson"),
    ]


def test_falls_back_to_earlier_report_when_observation_is_deleted(
    spark, warehouse, tmp_path
):
    resources = [
        report("spring", "p", "2024-05-01"),
        observation("o1", "p", at="2024-05-01"),
        report("autumn", "p", "2024-10-01"),
        observation("o2", "p", at="2024-10-01"),
    ]
    steps = [
        (
            [upsert(index, resource) for index, resource in enumerate(resources)],
            [("autumn",)],
        ),
        ([delete(4, "Observation", "o2", 2)], [("spring",)]),
        ([upsert(5, observation("o1", "another patient", at="2024-05-01"), 2)], []),
    ]
    for step, (messages, expected) in enumerate(steps):
        write_table(tmp_path / "inbox" / f"{step}.parquet", "resource_feed", messages)
        stream_df = stream_table(spark, "resource_feed", str(tmp_path / "inbox"))
        live_marts.start_recent_cholesterol_reports(
            stream_df, warehouse
        ).awaitTermination()
        result_df = warehouse.read(live_marts.RECENT_REPORTS_TABLE)
        assert collect_sorted_rows(result_df, "diagnostic_report_id") == expected


def test_micro_batch_reprocesses_only_lipid_events_of_affected_patients(
    spark, warehouse, tmp_path, monkeypatch
):
    original_fn = live_marts.latest_on_result_day
    processed_ids = []

    def spy(reports, results, order):
        processed_ids.append(
            [id for (id,) in collect_sorted_rows(reports.union(results), "resource_id")]
        )
        return original_fn(reports, results, order)

    monkeypatch.setattr(live_marts, "latest_on_result_day", spy)
    initial_events = [report("r1", "p"), observation("o1", "p"), vital_sign("o2", "p")]
    initial_events += [report("r2", "other"), observation("o3", "other")]
    batches = [
        [upsert(*entry) for entry in enumerate(initial_events)],
        [upsert(9, report("r3", "p"))],
    ]
    for step, messages in enumerate(batches):
        write_table(tmp_path / "inbox" / f"{step}.parquet", "resource_feed", messages)
        stream_df = stream_table(spark, "resource_feed", str(tmp_path / "inbox"))
        live_marts.start_recent_cholesterol_reports(
            stream_df, warehouse
        ).awaitTermination()
    assert processed_ids == [["o1", "o3", "r1", "r2"], ["o1", "r1", "r3"]]
