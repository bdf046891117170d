"""Tests for flattening an export into typed tables with inferred schemas."""

from chartlake.plans import flatten, queries
from tests.support.records import export_lines, patient, quantity
from tests.support.results import query_reference_rows, collect_sorted_rows, utc


def test_schema_is_inferred_and_evolves_with_new_fields(spark, warehouse):
    first_batch = [
        {
            "id": "a",
            "active": True,
            "position": {"latitude": 38},
            "alias": [{"text": "North"}],
        },
        {"id": "a", "active": False},
        {"id": "b", "position": {"latitude": 38.5}},
        {"active": True},
        "{cut",
    ]
    second_batch = [
        {"id": "b", "active": "yes", "alias": [{"text": "South", "use": "old"}]},
        {"id": "c", "bedCount": 12, "resource": "taken name"},
    ]
    for resources in (first_batch, second_batch):
        tables = flatten.flatten_export(
            export_lines(spark, CareSite=resources), warehouse
        )
        assert tables == ["flat_care_site"]

    flat_df = warehouse.read("flat_care_site").drop("resource")
    assert flat_df.dtypes == [
        ("resource_id", "string"),
        ("position_latitude", "double"),
        ("active", "boolean"),
        ("alias", "array<struct<text:string,use:string>>"),
        ("active_string", "string"),
        ("bed_count", "double"),
        ("resource_string", "string"),
    ]
    assert collect_sorted_rows(flat_df) == [
        ("a", 38.0, True, (("North", None),), None, None, None),
        ("b", None, None, (("South", "old"),), "yes", None, None),
        ("c", None, None, None, None, 12.0, "taken name"),
    ]


def test_array_values_are_preserved(spark, warehouse):
    large_int = 2**53 + 1
    parts = [{"v": 1.5, "n": "x", "N": "y"}, {"v": 2}, {"v": large_int}]
    first_resource = {"id": "a", "part": parts, "tag": ["t"]}
    second_resource = {
        "id": "b",
        "part": [{"v": "<60"}, {"v": 3}],
        "tag": [7, "u", [True]],
    }
    for resource in (first_resource, second_resource):
        flatten.flatten_export(export_lines(spark, Basic=[resource]), warehouse)
    flat_df = warehouse.read("flat_basic")
    exploded_df = flat_df.selectExpr("inline(part)")
    assert collect_sorted_rows(
        exploded_df, "v", "v_string", "v_integer", "n", "n_string"
    ) == [
        (None, None, large_int, None, None),
        (None, "<60", None, None, None),
        (1.5, None, None, "y", "x"),
        (2.0, None, None, None, None),
        (3.0, None, None, None, None),
    ]
    second_resource_df = flat_df.filter("resource_id = 'b'")
    assert collect_sorted_rows(
        second_resource_df, "tag", "tag_number_list", "tag_boolean_list_list"
    ) == [((None, "u", None), (7.0, None, None), (None, None, (True,)))]


def test_fields_over_max_typed_go_to_other_values_without_blocking_tables(
    spark, warehouse
):
    wide_resource = {
        "id": "x",
        **{f"m{number:05d}": number for number in range(10_001)},
    }
    lines_df = export_lines(spark, Basic=[wide_resource], Patient=[patient("a")])
    assert flatten.flatten_export(lines_df, warehouse, max_typed=3) == [
        "flat_basic",
        "flat_patient",
    ]
    row = warehouse.read("flat_basic").first()
    assert row[1:4] == (0, 1, 2)
    assert row.other_values == {
        f'$["m{number:05d}"]': str(number) for number in range(3, 10_001)
    }
    assert collect_sorted_rows(warehouse.read("flat_patient").drop("resource")) == [
        ("a", "Patient")
    ]


def test_occasional_string_values_do_not_widen_numeric_column(spark, warehouse):
    readings = [
        {"id": id, **quantity(value)} for id, value in zip("abc", [72, 80.5, "<60"])
    ]
    flatten.flatten_export(export_lines(spark, Observation=readings), warehouse)
    flat_df = warehouse.read("flat_observation")
    actual = collect_sorted_rows(
        flat_df, "resource_id", "value_quantity_value", "value_quantity_value_string"
    )
    assert actual == [("a", 72.0, None), ("b", 80.5, None), ("c", None, "<60")]


def test_fhir_date_and_timestamp_fields_are_parsed(spark, warehouse):
    meta = {"lastUpdated": "2024-05-01T23:30:00-04:00", "versionId": "2024"}
    patients = [
        patient("a", birthDate="1990-05", meta=meta),
        patient("b", birthDate="unknown"),
    ]
    flatten.flatten_export(export_lines(spark, Patient=patients), warehouse)
    flat_df = warehouse.read("flat_patient")
    assert collect_sorted_rows(
        flat_df, "birth_date", "meta_last_updated", "meta_version_id"
    ) == [
        (None, None, None),
        (utc("1990-05-01").date(), utc("2024-05-02T03:30"), "2024"),
    ]


def test_field_names_with_special_characters_become_columns(spark, warehouse):
    special_fields = {
        "a.b": "1",
        "a b": "2",
        "A`B": "3",
        "it's": {'"quoted"': "4"},
        "": "5",
        "é": "6",
    }
    flatten.flatten_export(
        export_lines(spark, Basic=[{"id": "x", **special_fields}]), warehouse
    )
    (row,) = collect_sorted_rows(
        warehouse.read("flat_basic").drop("resource_id", "resource")
    )
    assert sorted(row) == list("123456")


def test_edge_case_export_produces_one_row_per_resource_type_and_id(
    spark, awkward_data, empty_data
):
    reference_sql = """
        SELECT count(DISTINCT resource_id) FROM lines
        WHERE resource_type != '' AND resource_id != '' GROUP BY lower(resource_type)
        ORDER BY lower(resource_type)
    """
    summary_df = queries.flatten_all_resource_types(spark, awkward_data)
    row_counts = collect_sorted_rows(
        summary_df.select("table_name", "table_rows").distinct()
    )
    assert [(count,) for _, count in row_counts] == query_reference_rows(
        reference_sql, awkward_data
    )
    assert queries.flatten_all_resource_types(spark, empty_data).isEmpty()
