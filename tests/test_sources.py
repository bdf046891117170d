"""Test atomic table commits, scratch storage, data folders and NDJSON I/O."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from chartlake.errors import MissingInputError
from chartlake.operators.frames import literal_frame
from chartlake.operators.joins import KeySet
from chartlake.resources import PATIENT
from chartlake.session import MAX_BROADCAST_BYTES, MAX_LINES_PER_FILE
from chartlake.sources.data_folder import SCHEMAS, DataFolder
from chartlake.sources.export import (
    archive_lines,
    read_export,
    restore_export,
    write_chunks,
)
from chartlake.sources.files import Folder
from chartlake.sources.scratch import Scratch, materialize, get_shared_folder
from chartlake.sources.tables import DELETED_COLUMN
from chartlake.sources.warehouse import Warehouse
from tests.support.awkward import IGNORED_FILE_NAMES
from tests.support.records import (
    make_export_rows,
    patient,
    make_raw_df,
    write_export,
    write_table,
)
from tests.support.results import (
    get_physical_plan,
    collect_sorted_rows,
    get_shuffled_columns,
)


@pytest.fixture
def pairs(spark):
    """Return a factory for ``key``/``value`` DataFrames, where a null value marks a delete."""

    def make_df(**values: int | None):
        df = literal_frame(spark, list(values.items()), "key string, value bigint")
        return df.withColumn(DELETED_COLUMN, F.col("value").isNull())

    return make_df


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def test_staged_writes_become_visible_atomically_on_commit(spark, warehouse, pairs):
    snapshot_df = warehouse.replace("one", pairs(a=1))
    writes = warehouse.stage_all(("one", pairs(b=2), ()), ("two", pairs(c=3), ()))
    reader = Warehouse(spark, warehouse.root)
    assert (reader.table_names(), collect_sorted_rows(reader.read("one"))) == (
        ["one"],
        [("a", 1)],
    )

    warehouse.commit(*writes, marks={"batch": 7})
    reader.refresh()
    assert collect_sorted_rows(reader.read("one").union(reader.read("two"))) == [
        ("b", 2),
        ("c", 3),
    ]
    assert reader.marks == {"batch": 7}
    assert collect_sorted_rows(snapshot_df) == [("a", 1)]


def test_failed_write_preserves_existing_rows(spark, warehouse, pairs):
    warehouse.replace("table", pairs(a=1))
    failing_df = spark.range(2).selectExpr(
        "'b' AS key", "if(id = 1, raise_error('no'), id) AS value"
    )
    with pytest.raises(PySparkException):
        warehouse.replace("table", failing_df)
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read("table")) == [
        ("a", 1)
    ]
    assert len(warehouse.unused_folders()) == 1


def test_concurrent_writer_cannot_overwrite_commit(spark, warehouse, pairs):
    concurrent_writer = Warehouse(spark, warehouse.root)
    warehouse.replace("table", pairs(a=1))
    with pytest.raises(FileExistsError):
        concurrent_writer.replace("table", pairs(b=2))
    assert collect_sorted_rows(Warehouse(spark, warehouse.root).read("table")) == [
        ("a", 1)
    ]


@pytest.mark.parametrize(
    ("stored", "broadcast_bytes", "rewrites"),
    [(2, 10**7, 1), (500, 10**7, 0), (500, 0, 1)],
)
def test_repeated_merges_apply_upserts_and_deletes(
    spark, warehouse, pairs, set_conf, stored, broadcast_bytes, rewrites
):
    set_conf(MAX_BROADCAST_BYTES, broadcast_bytes)
    expected = {f"k{index}": 0 for index in range(stored)}
    warehouse.replace("table", pairs(**expected))
    for step in range(1, 11):
        changes = {f"k{step % 4}": step, f"k{(step + 1) % 4}": None, f"new{step}": step}
        warehouse.commit(
            warehouse.stage("table", pairs(**changes).coalesce(1), ["key"])
        )
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
    assert [commit["operation"] for commit in warehouse.history()].count(
        "compact"
    ) == rewrites
    assert (
        dict(collect_sorted_rows(Warehouse(spark, warehouse.root).read("table")))
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [0, 16_000_000])
def test_merge_on_read_does_not_shuffle_base_rows(
    warehouse, pairs, set_conf, broadcast_bytes
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(MAX_BROADCAST_BYTES, broadcast_bytes)
    warehouse.replace("table", pairs(a=1, b=2, c=3))
    for changes_df in (pairs(a=4), pairs(c=None))[: 1 if broadcast_bytes else 2]:
        warehouse.commit(warehouse.stage("table", changes_df, ["key"]))
    assert warehouse.state("table").changes
    assert not any(
        "value" in columns for columns in get_shuffled_columns(warehouse.read("table"))
    )


def test_key_lookup_on_merged_table_filters_before_shuffle(warehouse, set_conf, pairs):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    warehouse.replace("table", pairs(a=1, b=2, c=3))
    for changes_df in (pairs(a=4), pairs(a=5, c=None)):
        warehouse.commit(warehouse.stage("table", changes_df, ["key"]))
    result_df = warehouse.read("table", KeySet(pairs(a=0, c=0), ["key"]).prefilter)
    assert collect_sorted_rows(result_df) == [("a", 5)]
    plan_tree = get_physical_plan(result_df).partition("\n\n")[0]
    assert "LeftSemi" in plan_tree.partition("LeftAnti")[2].partition("Scan")[0]


def test_missing_table_error_includes_table_name(warehouse):
    with pytest.raises(MissingInputError, match="no table raw_patient"):
        warehouse.read("raw_patient")


def test_reading_warehouse_as_data_folder_does_not_modify_it(spark, warehouse):
    warehouse.replace("raw_patient", make_raw_df(spark, PATIENT, patient("a")))
    new_patient_df = make_raw_df(spark, PATIENT, patient("b"))
    warehouse.commit(warehouse.stage("raw_patient", new_patient_df, ["patient_id"]))
    write_table(
        local(warehouse.root) / "value_sets.parquet",
        "value_sets",
        [("lipids", "2093-3")],
    )

    data_folder = DataFolder(spark, warehouse.root)
    clone = data_folder.clone_into(Warehouse(spark), [PATIENT])
    assert collect_sorted_rows(clone.read("raw_patient"), "patient_id") == [
        ("a",),
        ("b",),
    ]
    assert collect_sorted_rows(data_folder.read("value_sets")) == [("lipids", "2093-3")]
    assert len(Warehouse(spark, warehouse.root).history()) == 2


def test_scratch_uses_checkpoint_dir_and_deletes_only_its_own_files(spark):
    materialized_df = materialize(spark.range(3))
    with Scratch(spark) as scratch:
        assert scratch.keep(spark.range(2)).count() == 2
        assert local(scratch.path).parent == Path(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not local(scratch.path).exists()
    assert materialized_df.count() == 3


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_line_ids_increase_across_file_splits_and_chunks(spark, set_conf, tmp_path):
    set_conf("spark.sql.files.maxPartitionBytes", 300)
    lines = [f"line {index}" for index in range(300)]
    files = {
        "Patient.10.ndjson": lines[200:],
        "Patient.9.ndjson": lines[:200],
        "log.ndjson": ["x"],
    }
    export_df = read_export(
        spark, write_export(tmp_path / "an export [1]", files), [PATIENT]
    )
    assert [row.line for row in export_df.orderBy("line_id").collect()] == lines
    assert collect_sorted_rows(archive_lines(export_df), "line_id", "line") == list(
        enumerate(lines, 1)
    )


def test_restore_export_preserves_line_content_and_order(spark, set_conf, tmp_path):
    set_conf(MAX_LINES_PER_FILE, 20)
    set_conf("spark.sql.adaptive.coalescePartitions.enabled", False)
    files = {
        name: ["", " padded\r", "é😀", ""]
        for name in [*IGNORED_FILE_NAMES, "Device.000.ndjson"]
    }
    files["Patient.000.ndjson"] = [str(index) for index in range(200)]
    archived_df = literal_frame(
        spark, make_export_rows(files)[::-1], SCHEMAS["export_lines"]
    )
    export_dir = restore_export(archived_df, str(tmp_path / "export"))

    restored_files = {}
    for row in read_export(spark, export_dir).orderBy("line_id").collect():
        restored_files.setdefault(row.file_name, []).append(row.line)
    assert restored_files == files
    assert (local(export_dir) / "Device.000.ndjson").is_file()
    assert len(list(local(export_dir).glob("file_name=Patient.000.ndjson/part-*"))) > 1


def test_chunk_files_contain_one_resource_per_line(spark, set_conf, tmp_path):
    set_conf(MAX_LINES_PER_FILE, 2)
    resources_df = spark.range(0, 3, 1, 1).select(
        F.format_string('{\r\n"id": %d}', "id")
    )
    write_chunks(resources_df.toDF("resource"), "Patient", str(tmp_path))
    assert {path.name: path.read_text() for path in tmp_path.glob("*.ndjson")} == {
        "Patient.000.ndjson": '{  "id": 0}\n{  "id": 1}\n',
        "Patient.001.ndjson": '{  "id": 2}\n',
    }


def test_read_export_raises_on_missing_directory(spark, tmp_path):
    with pytest.raises(MissingInputError):
        read_export(spark, str(tmp_path / "mistyped"))


def test_directory_listing_preserves_special_characters(spark, tmp_path):
    names = sorted(["plain", "with space", "50%25", "a,b", "line\nfeed", "é#?"])
    write_export(tmp_path / "full", dict.fromkeys(names, []))
    (tmp_path / "empty").mkdir()
    listings = Folder(spark, str(tmp_path)).names_in_all(["full", "empty", "missing"])
    assert listings == {"full": names, "empty": [], "missing": []}
