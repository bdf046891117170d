"""Tests that every query with a SQL equivalent matches its DuckDB reference result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from chartlake.crosscheck import build_duckdb_statement
from chartlake.registry import discover_queries
from chartlake.session import HOT_KEY_ROWS, MAX_BROADCAST_BYTES, MAX_LINES_PER_FILE
from tests.support.results import (
    assert_matches_sql,
    query_reference_rows,
    collect_sorted_rows,
)

QUERIES_WITH_SQL = {
    name: query
    for name, query in discover_queries().items()
    if build_duckdb_statement(query)
}

# Use a time zone far from UTC, and thresholds low enough to force large-data plans on small inputs.
EDGE_CASE_SPARK_CONF = {
    "spark.sql.session.timeZone": "Pacific/Auckland",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    HOT_KEY_ROWS: "2",
    MAX_BROADCAST_BYTES: "0",
    MAX_LINES_PER_FILE: "100",
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def run(request, spark, sample_data, awkward_data, empty_data):
    """Run the selected queries concurrently and yield the data folder and futures by query name."""
    data_dirs = {
        "sample": str(sample_data / "sf0.01"),
        "awkward": awkward_data,
        "empty": empty_data,
    }
    session = spark.newSession()
    data_dir = data_dirs[request.param]
    if request.param == "awkward":
        for name, value in EDGE_CASE_SPARK_CONF.items():
            session.conf.set(name, value)

    dependent_tests = [
        item for item in request.session.items if "run" in item.fixturenames
    ]
    selected_queries = dict.fromkeys(
        item.callspec.params["name"] for item in dependent_tests
    )
    pool = ThreadPoolExecutor(6)
    yield data_dir, {
        name: pool.submit(
            lambda query: query(session, data_dir).toArrow(), QUERIES_WITH_SQL[name]
        )
        for name in selected_queries
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(run, name):
    data_dir, futures = run
    assert_matches_sql(
        futures[name].result(), build_duckdb_statement(QUERIES_WITH_SQL[name]), data_dir
    )


def test_compare_answer_rules_matches_reference_sql_diff(spark, awkward_data):
    mart_answers, direct_answers = (
        {
            row[:2]: row[2:]
            for row in query_reference_rows(
                build_duckdb_statement(QUERIES_WITH_SQL[name]), awkward_data
            )
        }
        for name in ("run_export_to_answers", "direct_export_to_answers")
    )
    expected = [
        (
            *key,
            *mart_answers.get(key, (None, None)),
            *direct_answers.get(key, (None, None)),
        )
        for key in sorted(mart_answers | direct_answers)
        if mart_answers.get(key) != direct_answers.get(key) and key != (5, "influenza")
    ]
    assert expected
    assert (
        collect_sorted_rows(
            discover_queries()["compare_answer_rules"](spark, awkward_data)
        )
        == expected
    )
