"""Tests for building and rebuilding the raw, staging and mart models."""

import pytest

from chartlake.ingest.feed import apply_feed
from chartlake.ingest.load import load_lines, upsert_lines
from chartlake.plans import models, queries
from chartlake.plans.staging import Staging
from chartlake.resources import CLINICAL_TYPES, OBSERVATION
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.warehouse import Warehouse
from tests.support.records import (
    delete,
    export_lines,
    make_export_rows,
    immunization,
    patient,
    make_staged_df,
    upsert,
    vital_sign,
    write_data_folder,
)
from tests.support.results import get_physical_plan, collect_sorted_rows


@pytest.fixture
def loaded(spark, warehouse, tmp_path):
    data_dir = write_data_folder(
        tmp_path / "data", patient("a"), vital_sign("first", "a")
    )
    return DataFolder(spark, data_dir).clone_into(warehouse)


def add_vital_sign(warehouse, id: str = "second") -> None:
    lines_df = export_lines(warehouse.spark, Observation=[vital_sign(id, "a")])
    upsert_lines(lines_df, warehouse, [OBSERVATION])


def test_models_reflect_upserts_and_loads_and_rebuild_preserves_raw_files(
    spark, loaded
):
    def count_vital_signs_per_layer() -> list[tuple]:
        counts_sql = """
            SELECT (SELECT count(*) FROM clinic_raw.raw_observation),
                (SELECT count(effective_at) FROM clinic_staging.stg_observation),
                vital_sign_observation_count
            FROM clinic_marts.mart_patient_profile
        """
        return collect_sorted_rows(
            spark.sql(counts_sql).toDF("raw", "staging", "marts")
        )

    models.build_models(loaded, loaded, "clinic")
    assert count_vital_signs_per_layer() == [(1, 1, 1)]
    add_vital_sign(loaded)
    assert count_vital_signs_per_layer() == [(2, 2, 2)]

    files_before = loaded.files(OBSERVATION.table)
    built_models = models.build_models(loaded, loaded, "clinic")
    assert (
        count_vital_signs_per_layer() == [(2, 2, 2)]
        and loaded.files(OBSERVATION.table) == files_before
    )
    assert "Join" not in get_physical_plan(built_models.read("mart_patient_profile"))

    load_lines(export_lines(spark), loaded, [OBSERVATION])
    assert count_vital_signs_per_layer() == [(0, 0, 0)]
    reopened_models = models.open_models(
        Warehouse(spark.newSession(), loaded.root), "later"
    )
    assert collect_sorted_rows(
        reopened_models.read("mart_vital_signs_per_patient")
    ) == [(None,)]


def test_marts_after_merge_match_full_rebuild(spark, warehouse, awkward_data):
    data_folder = DataFolder(spark, awkward_data)
    built_models = models.build_models(
        data_folder.clone_into(warehouse), warehouse, "merging"
    )
    apply_feed(data_folder.read("resource_feed"), warehouse)
    for name, mart in models.MARTS.items():
        live_df = built_models.read(name)
        rebuilt_df = mart.of(Staging(warehouse).model)
        assert "LeftAnti" in get_physical_plan(live_df)
        assert (live_df.dtypes, collect_sorted_rows(live_df)) == (
            rebuilt_df.dtypes,
            collect_sorted_rows(rebuilt_df),
        )


def test_model_metrics_after_merge_and_reload(spark, tmp_path):
    messages = [
        upsert(1, vital_sign("second", "a")),
        delete(2, "Immunization", "dose", 1),
    ]
    lines = make_export_rows({"Patient.000.ndjson": [patient("b"), patient("c")]})
    existing = patient("a"), vital_sign("first", "a"), immunization("dose", "a")
    data_dir = write_data_folder(
        tmp_path, *existing, resource_feed=messages, export_lines=lines
    )
    metrics = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            queries.models_follow_raw_tables(spark, data_dir)
        )
    }
    model_names = (
        "stg_patient",
        "mart_immunization_stats",
        "mart_vital_signs_per_patient",
    )
    assert len(metrics) == 36
    phases = ("built", "merged", "reloaded")
    assert [[metrics[phase, model] for model in model_names] for phase in phases] == [
        [(1, None), (1, 1), (1, 1)],
        [(1, None), (1, 0), (1, 2)],
        [(2, None), (1, 0), (1, None)],
    ]


def test_data_dictionary_describes_every_column(spark, tmp_path):
    data_dir = write_data_folder(tmp_path, patient("a", gender=""), patient("b"))
    entries = queries.model_data_dictionary(spark, data_dir).collect()
    assert len(entries) == 58 and len({row.description for row in entries}) == 12
    tested_keys = {row[:2] for row in entries if row.key_tested}
    assert tested_keys == {
        (resource.staging_model, resource.key) for resource in CLINICAL_TYPES
    }
    by_name = {row[:2]: row[2:7] for row in entries}
    assert by_name["stg_patient", "gender"] == ("staging", 2, False, 2, 1)
    assert by_name["raw_observation", "code"] == ("raw", 4, False, 0, 0)
    assert by_name["mart_immunization_stats", "top_5_vaccines"] == (
        "marts",
        2,
        False,
        1,
        1,
    )


def test_materialized_staging_skips_json_parsing_until_raw_table_changes(spark, loaded):
    built_models = models.build_models(loaded, loaded, "stored", store_staging=True)
    observations_df = Staging.of_folder(spark, loaded.root).observations
    for model_df in (built_models.read("stg_observation"), observations_df):
        assert "from_json" not in get_physical_plan(model_df)
        assert collect_sorted_rows(model_df) == collect_sorted_rows(
            make_staged_df(spark, OBSERVATION, vital_sign("first", "a"))
        )

    add_vital_sign(loaded)
    assert Staging.of_folder(spark, loaded.root).observations.count() == 2


def test_rejects_invalid_database_prefix(loaded):
    with pytest.raises(ValueError, match="database name"):
        models.build_models(loaded, loaded, "no; name")
