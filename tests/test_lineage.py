"""Tests for the completeness and accuracy of the column lineage catalog."""

import pytest
from pyspark.sql import functions as F

from chartlake.ingest.load import compute_content_id
from chartlake.plans import lineage, models, queries
from chartlake.plans.staging import Staging
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.warehouse import Warehouse
from tests.support.records import make_export_rows, patient, write_data_folder
from tests.support.results import collect_sorted_rows


def test_every_column_is_traced_to_its_loads_and_files(spark, tmp_path):
    files = {"Patient.000.ndjson": [patient("old"), patient("new"), "{cut"]}
    data_dir = write_data_folder(
        tmp_path, patient("old"), export_lines=make_export_rows(files)
    )
    catalog_df = queries.model_lineage_catalog(spark, data_dir)

    built_models = models.Models(spark, "merged")
    columns = [
        (name, column)
        for name in models.MODEL_LAYERS
        for column in built_models.read(name).columns
    ]
    assert collect_sorted_rows(
        catalog_df.select("model", "column_name").distinct()
    ) == sorted(columns)
    export_id = compute_content_id(DataFolder(spark, data_dir).read("export_lines"))
    lineage_df = catalog_df.filter(
        "model = 'mart_patient_profile' AND column_name = 'birth_date'"
    )
    assert collect_sorted_rows(lineage_df.drop("model", "layer", "column_name")) == [
        (
            2,
            "raw_patient",
            "resource",
            "$.birthDate",
            ("clone", "upsert"),
            load_id,
            *file_stats,
        )
        for load_id, file_stats in {
            export_id: ("Patient.000.ndjson", 3, 1, 1),
            "stored-tables": ("raw_patient.parquet", 1, 1, 0),
        }.items()
    ]


def test_changed_export_at_same_path_is_ingested_without_table_rewrite(spark, tmp_path):
    warehouse_dir = str(tmp_path / "lake")
    for ids in ("ab", "abcd"):
        lines = make_export_rows({"Patient.000.ndjson": map(patient, ids)})
        data_dir = write_data_folder(
            tmp_path / "data", patient("a"), export_lines=lines
        )
        catalog_df = queries.model_lineage_catalog(spark, data_dir, warehouse_dir)
        assert catalog_df.filter("model = 'raw_patient'").first().model_rows == len(ids)
    (base_path,) = Warehouse(spark, warehouse_dir).files("raw_patient").base
    assert base_path == f"file:{data_dir}/raw_patient.parquet"


@pytest.mark.parametrize(
    ("mart", "column"),
    [
        (mart, column)
        for mart, columns in lineage.MART_INPUTS.items()
        for column in columns
    ],
)
def test_mart_column_depends_only_on_declared_inputs(spark, awkward_data, mart, column):
    staging = Staging.of_folder(spark, awkward_data)

    def nullify_undeclared_columns(resource):
        model_df = staging.model(resource)
        declared_cols = lineage.MART_INPUTS[mart][column].get(resource, [])
        null_cols = {
            name: F.lit(None).cast(dtype)
            for name, dtype in model_df.dtypes
            if name not in declared_cols
        }
        return model_df.withColumns(null_cols)

    build = models.MARTS[mart].of
    assert collect_sorted_rows(
        build(nullify_undeclared_columns), column
    ) == collect_sorted_rows(build(staging.model), column)
