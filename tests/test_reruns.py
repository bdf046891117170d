"""Test that write queries are idempotent when rerun against the same target."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from chartlake.analytics.cohorts import cohort_exports
from chartlake.operators.frames import union_all
from chartlake.registry import discover_queries, accepts_target
from chartlake.sources.export import read_export
from chartlake.sources.warehouse import Warehouse
from tests.support.results import collect_sorted_rows

WRITE_QUERIES = {
    name: query for name, query in discover_queries().items() if accepts_target(query)
}

# Excluded from snapshots because these tables log the latest run rather than store data.
LOG_TABLES = ("_audit", "patient_count_changes")


def snapshot_warehouse(warehouse) -> list[tuple]:
    """Collect all data table rows and cohort export lines as sorted (source, text) tuples."""
    table_dfs = [
        warehouse.read(name)
        .select(F.lit(name), F.to_json(F.struct("*")))
        .toDF("table", "row")
        for name in warehouse.table_names()
        if not name.endswith(LOG_TABLES)
    ]
    export_dfs = [
        read_export(warehouse.spark, folder)
        .select("file_name", "line")
        .toDF("table", "row")
        for folder in cohort_exports(warehouse).values()
    ]
    return collect_sorted_rows(union_all(table_dfs + export_dfs))


@pytest.fixture(scope="module")
def runs(request, spark, awkward_data, tmp_path_factory):
    """Run the selected queries concurrently, twice each, snapshotting the target after each run."""
    targets_dir = tmp_path_factory.mktemp("targets")

    def run_twice(name: str) -> list:
        target, snapshots = str(targets_dir / name), []
        for _ in range(2):
            WRITE_QUERIES[name](spark, awkward_data, target)
            snapshots.append(snapshot_warehouse(Warehouse(spark, target)))
        return snapshots

    module_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    selected_queries = [item.callspec.params["name"] for item in module_tests]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_twice, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", WRITE_QUERIES)
def test_write_query_is_idempotent(runs, name):
    first_snapshot, second_snapshot = runs[name].result()
    assert first_snapshot
    assert first_snapshot == second_snapshot
