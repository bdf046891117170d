"""Test the marts' physical plans for predicate pushdown, column pruning and shuffles."""

import re

import pytest

from chartlake.plans import marts, reports
from chartlake.plans.staging import Staging
from chartlake.registry import discover_queries
from chartlake.resources import REPORT
from chartlake.session import MAX_BROADCAST_BYTES
from chartlake.sources.data_folder import DataFolder
from tests.support.results import get_physical_plan, get_shuffled_columns


@pytest.fixture
def plan(spark, set_conf, sample_data):
    """Return a function that gets a query's physical plan with auto-broadcast joins disabled."""
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    return lambda name: get_physical_plan(
        discover_queries()[name](spark, str(sample_data / "sf0.001"))
    )


@pytest.mark.parametrize(
    ("name", "parses", "shuffles", "pushed_filter"),
    [
        ("stg_observation", 1, 0, ""),
        ("patient_resource_lookup", 0, 0, "EqualTo(patient_id,"),
        ("mart_vital_signs_per_patient", 0, 2, "EqualTo(category,vital-signs)"),
        ("mart_patient_profile", 1, 2, "EqualTo(category,vital-signs)"),
        ("mart_recent_cholesterol_report_per_patient", 1, 0, ""),
        ("top_vaccines", 1, 1, ""),
        ("latest_vital_signs", 1, 1, "EqualTo(category,vital-signs)"),
        ("direct_top_vaccines", 1, 1, "StringStartsWith(file_name,Immunization.)"),
    ],
)
def test_plan_has_expected_parses_shuffles_and_filters(
    plan, name, parses, shuffles, pushed_filter
):
    plan_text = plan(name)
    assert plan_text.count("from_json(") == parses
    assert len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE)) == shuffles
    assert pushed_filter in plan_text
    assert not re.search("Python|Cartesian|NestedLoop", plan_text)


def test_vital_sign_count_prunes_resource_column(plan):
    read_schemas = re.findall("ReadSchema: (.*)", plan("mart_vital_signs_per_patient"))
    assert read_schemas == ["struct<patient_reference:string,category:string>"]


def test_report_payloads_are_not_shuffled_even_with_broadcast_disabled(
    spark, set_conf, sample_data, warehouse
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    set_conf(MAX_BROADCAST_BYTES, 0)
    DataFolder(spark, str(sample_data / "sf0.001")).clone_into(warehouse)
    warehouse.compact(REPORT.table, [REPORT.key])
    staging_dfs = Staging(warehouse).reports, Staging(warehouse).observations
    latest_reports_df = reports.latest_report_with_result(*staging_dfs)
    mart_df = marts.recent_cholesterol_report(*staging_dfs)
    assert "In(code, [2089-1,2093-3,2571-8])" in get_physical_plan(latest_reports_df)
    assert get_physical_plan(latest_reports_df).count("from_json(") == 2
    shuffles = get_shuffled_columns(latest_reports_df) + get_shuffled_columns(mart_df)
    assert len(shuffles) == 4 and not any("resource" in columns for columns in shuffles)
