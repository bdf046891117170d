"""Helpers for collecting and comparing query results."""

import re
from collections import Counter
from contextlib import redirect_stdout
from datetime import UTC, datetime
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame

from chartlake.crosscheck import with_shared_relations
from chartlake.sources.data_folder import SCHEMAS


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect ``columns`` (default: all) as tuples with UTC timestamps, ascending, nulls first."""
    table = (df.select(*columns) if columns else df).toArrow()
    return sorted(
        _to_tuples(table), key=lambda row: [(value is not None, value) for value in row]
    )


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffled_columns(df: DataFrame) -> list[str]:
    """Return the input columns of each shuffle exchange in the physical plan."""
    return re.findall(
        r"^\(\d+\) Exchange\nInput (.*)", get_physical_plan(df), re.MULTILINE
    )


def run_duckdb_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement against the tables in a data folder."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM '{Path(data_dir) / name}.parquet'"
            )
        return conn.sql(statement).to_arrow_table()


def query_reference_rows(select_sql: str, data_dir: str) -> list[tuple]:
    """Run a ``SELECT`` against the shared relations in ``chartlake.crosscheck`` and return its rows."""
    return _to_tuples(run_duckdb_sql(with_shared_relations(select_sql), data_dir))


def assert_matches_sql(result: pa.Table, statement: str, data_dir: str) -> None:
    """Assert that column names, types and rows match a DuckDB statement run on ``data_dir``."""
    expected = run_duckdb_sql(statement, data_dir)
    assert _get_column_types(result) == _get_column_types(expected)
    actual_rows = Counter(_to_tuples(result))
    expected_rows = Counter(_to_tuples(expected))
    unexpected, missing = (
        sorted(rows, key=repr)
        for rows in (actual_rows - expected_rows, expected_rows - actual_rows)
    )
    assert unexpected == [tuple(map(_approx_floats, row)) for row in missing]


def _approx_floats(value):
    """Wrap floats in ``pytest.approx``, since rounding error depends on summation order."""
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).split("[")[0].split("<")[0])
        for field in table.schema
    ]


def _to_tuples(table: pa.Table) -> list[tuple]:
    return [_normalize_value(row) for row in table.to_pylist()]


def _normalize_value(value):
    if isinstance(value, dict | list):
        return tuple(
            map(_normalize_value, value.values() if isinstance(value, dict) else value)
        )
    return value.astimezone(UTC) if isinstance(value, datetime) else value
