"""Test that sketch estimates stay within their documented error bounds."""

import pytest

from chartlake.analytics import queries, sketches
from tests.support.results import query_reference_rows, collect_sorted_rows


@pytest.fixture(params=["sample", "awkward", "empty"])
def data_dir(request, sample_data, awkward_data, empty_data) -> str:
    folders = {
        "sample": str(sample_data / "sf0.1"),
        "awkward": awkward_data,
        "empty": empty_data,
    }
    return folders[request.param]


def test_cohort_sizes(spark, data_dir):
    exact_sql = """
        SELECT code, coalesce(period, 'all'), count(*), count(DISTINCT patient_id)
        FROM (SELECT *, strftime(day, '%Y') AS period FROM observations)
        WHERE code IS NOT NULL AND patient_id != '' AND day IS NOT NULL
        GROUP BY code, ROLLUP (period) ORDER BY 1, 2
    """
    rows = collect_sorted_rows(queries.approx_patients_per_code(spark, data_dir))
    for estimated, exact in zip(
        rows, query_reference_rows(exact_sql, data_dir), strict=True
    ):
        assert estimated[:3] == exact[:3]
        assert estimated[3] == pytest.approx(exact[3], rel=0.05, abs=2)


def test_merges_sketches_from_separate_batches(spark):
    def build_batch(start_id: int, end_id: int, year: int):
        return sketches.build_patient_sketches(
            spark.range(start_id, end_id).selectExpr(
                "'pulse' AS code",
                "'Patient/' || id AS patient_reference",
                f"timestamp '{year}-06-01' AS effective_at",
            )
        )

    sizes_df = sketches.estimate_cohort_sizes(
        build_batch(0, 60_000, 2023).union(build_batch(30_000, 90_000, 2024))
    )
    estimates = dict(collect_sorted_rows(sizes_df, "period", "approx_patients"))
    assert estimates == pytest.approx(
        {"2023": 60_000, "2024": 60_000, "all": 90_000}, rel=0.05
    )


def test_percentiles(spark, data_dir):
    exact_sql = """
        SELECT code, coalesce(unit, ''), list(value) FROM observations
        WHERE code IS NOT NULL AND value IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2
    """
    rows = collect_sorted_rows(queries.approx_measurement_percentiles(spark, data_dir))
    for row, (code, unit, values) in zip(
        rows, query_reference_rows(exact_sql, data_dir), strict=True
    ):
        assert (*row[:4], row[7]) == (code, unit, len(values), min(values), max(values))
        for quantile, estimate in zip((0.05, 0.5, 0.95), row[4:7]):
            assert estimate in values
            assert sum(value <= estimate for value in values) >= (
                quantile - 0.01
            ) * len(values)
            assert sum(value < estimate for value in values) <= (quantile + 0.01) * len(
                values
            )


def assert_heavy_hitters(rows: list[tuple], exact_counts: dict[str, int]) -> None:
    total = sum(exact_counts.values())
    reported_ids = {patient_id for patient_id, _, _ in rows}
    assert {
        id for id, count in exact_counts.items() if count >= 0.01 * total
    } <= reported_ids
    for patient_id, estimate, reported_total in rows:
        assert reported_total == total
        assert exact_counts[patient_id] >= 0.005 * total
        assert abs(estimate - exact_counts[patient_id]) <= 0.005 * total


def test_frequent_patients(spark, data_dir):
    counts = query_reference_rows(
        "SELECT patient_id, count(*) FROM observations GROUP BY 1", data_dir
    )
    assert_heavy_hitters(
        collect_sorted_rows(queries.approx_frequent_patients(spark, data_dir)),
        dict(counts),
    )


def test_frequent_patients_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = """CASE WHEN id % 100 = 1 THEN 'one percent' WHEN id % 250 = 2 THEN 'too few'
        WHEN id % 3 = 0 THEN 'ward' ELSE cast(id AS string) END"""
    events_df = spark.range(300_000).selectExpr(
        f"{id_expr} AS id", f"'/' || {id_expr} patient_reference"
    )
    counts = dict(collect_sorted_rows(events_df.groupBy("id").count()))
    assert_heavy_hitters(
        collect_sorted_rows(sketches.find_frequent_patients(events_df)), counts
    )
