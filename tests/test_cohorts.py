"""Tests that cohort extracts contain all resources for the selected patients and no others."""

import math

from chartlake.analytics import cohorts, queries
from chartlake.ingest import load
from chartlake.plans.staging import Staging
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.scratch import new_scratch_path
from chartlake.sources.warehouse import Warehouse
from tests.support.records import immunization, patient, write_data_folder
from tests.support.results import query_reference_rows, collect_sorted_rows


def test_cohort_export_overwrites_previous_export_and_round_trips(
    spark, warehouse, sample_data
):
    data_dir = str(sample_data / "sf0.001")
    data = DataFolder(spark, data_dir)
    patients_df = data.read("raw_patient")
    raw_tables = data.raw_tables()
    cohorts.write_cohort_export(
        patients_df.select("patient_id"), raw_tables, warehouse, "study"
    )
    cohort_df = cohorts.find_vaccinated_patients(
        patients_df, Staging(data).immunizations
    )
    cohorts.write_cohort_export(cohort_df, raw_tables, warehouse, "study")

    export = cohorts.cohort_exports(Warehouse(spark, warehouse.root))["study"]
    loaded = load.load_export(
        spark, export, new_scratch_path(spark, "loaded"), strict=True
    )
    reference_sql = """
        SELECT table_name, resource_id FROM stored
        WHERE patient_id IN (SELECT patient_id FROM immunizations WHERE is_influenza)
            AND patient_id IN (SELECT patient_id FROM raw_patient)
    """
    expected_keys = set(query_reference_rows(reference_sql, data_dir))
    for resource, raw_df in raw_tables.items():
        expected = [
            row
            for row in collect_sorted_rows(raw_df)
            if (resource.table, row[0]) in expected_keys
        ]
        assert 0 < len(expected) < raw_df.count()
        assert collect_sorted_rows(loaded.read(resource.table)) == expected


def test_cohort_export_counts_patient_whose_only_report_is_malformed(spark, tmp_path):
    # The malformed payload is synthetic test data.
    malformed_reports = [("r1", "Patient/a", None, "{cut")]
    data_dir = write_data_folder(
        tmp_path,
        patient("a"),
        immunization("i1", "a"),
        raw_diagnostic_report=malformed_reports,
    )
    assert ("DiagnosticReport", 1, 1) in collect_sorted_rows(
        queries.export_cohort_files(spark, data_dir)
    )


def test_sample_includes_all_events_for_sampled_patients(spark, sample_data):
    data_dir = str(sample_data / "sf0.01")
    reference_sql = """
        SELECT patient_id, count(*) FILTER (resource_type = 'Immunization'),
            count(*) FILTER (resource_type = 'Observation'),
            count(*) FILTER (resource_type = 'DiagnosticReport')
        FROM raw_patient LEFT JOIN clinical_events USING (patient_id) GROUP BY patient_id
    """
    population = query_reference_rows(reference_sql, data_dir)
    sample = collect_sorted_rows(queries.sample_patient_dataset(spark, data_dir))
    assert set(sample) <= set(population)
    assert (
        abs(len(sample) - 0.1 * len(population)) <= 1.5 * math.sqrt(len(population)) + 1
    )


def test_sampling_depends_only_on_patient_id_and_seed(spark):
    def sample_ids(start: int, end: int, seed: int) -> set[int]:
        patients_df = spark.range(start, end).selectExpr(
            "cast(id AS string) AS patient_id"
        )
        return {
            int(id)
            for (id,) in collect_sorted_rows(
                cohorts.sample_patients(patients_df, seed=seed)
            )
        }

    sample = sample_ids(0, 10_000, seed=1)
    assert abs(len(sample) - 1_000) <= 151
    assert sample_ids(5_000, 10_000, seed=1) == {id for id in sample if id >= 5_000}
    assert len(sample & sample_ids(0, 10_000, seed=2)) < 200
