"""The ``not_null`` and ``unique`` tests on the primary keys of the staging models.

``not_null`` counts rows with a null key, and ``unique`` counts duplicated keys. All tests run in
one aggregation, and each produces a result row whether or not others fail.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.errors import CheckFailedError
from chartlake.functions.documents import extract, is_object, text
from chartlake.operators.frames import literal_frame, union_all
from chartlake.resources import CLINICAL_TYPES, ResourceType
from chartlake.sources.export import filter_lines_by_type


def check_staging_keys(get_model: Callable[[ResourceType], DataFrame]) -> DataFrame:
    """Run the eight key tests on the clinical staging models returned by ``get_model``."""
    key_dfs = (get_model(t).select(F.lit(t.name), t.key) for t in CLINICAL_TYPES)
    return _run_key_tests(union_all(df.toDF("resource_type", "key") for df in key_dfs))


def check_export_keys(lines: DataFrame) -> DataFrame:
    """Run the eight key tests on an export as if every JSON object in it had been loaded."""
    parsed = extract(
        filter_lines_by_type(lines), "line", is_object=is_object(), key=text("id")
    )
    return _run_key_tests(parsed.filter("is_object"))


def require_passed(results: DataFrame) -> None:
    """Raise ``CheckFailedError`` listing all failed tests, if there are any."""
    if failed_tests := sorted(results.filter("NOT passed").collect()):
        messages = (
            f"{row.test} on {row.model}.{row.column_name}: {row.failures}"
            for row in failed_tests
        )
        raise CheckFailedError(f"key tests failed: {'; '.join(messages)}")


def _run_key_tests(keys: DataFrame) -> DataFrame:
    is_null_key = F.col("key").isNull()
    failures = (
        keys.groupBy("resource_type", "key")
        .count()
        .groupBy("resource_type")
        .agg(
            F.sum(F.when(is_null_key, F.col("count"))).alias("not_null"),
            F.count_if(~is_null_key & (F.col("count") > 1)).alias("unique"),
        )
    )
    test_targets = [(t.name, t.staging_model, t.key) for t in CLINICAL_TYPES]
    schema = "resource_type string, model string, column_name string"
    return (
        literal_frame(keys.sparkSession, test_targets, schema)
        .join(failures, "resource_type", "left")
        .fillna(0)
        .unpivot(["model", "column_name"], ["not_null", "unique"], "test", "failures")
        .selectExpr(
            "model", "test", "column_name", "failures", "failures = 0 AS passed"
        )
    )
