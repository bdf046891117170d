"""Tests for stage output checkpointing and stage size summaries."""

import pytest
from pyspark.sql import functions as F

from chartlake.errors import DataError, MissingInputError
from chartlake.llm.stages import StageTables, summarize_stages
from tests.llm.support import row_counts, documents


@pytest.fixture
def source(spark, tmp_path) -> str:
    documents(spark, [(1, "é"), (2, None)], "_metadata", "file").write.parquet(
        f"{tmp_path}/docs"
    )
    return f"{tmp_path}/docs"


def test_ignores_failed_write_and_reuses_completed_write(spark, source, tmp_path):
    docs = spark.read.parquet(source)
    tables = StageTables(spark, f"{tmp_path}/run", [docs])
    with pytest.raises(Exception, match="stopped"):
        tables.table(
            "copy", lambda: docs.filter(F.raise_error(F.lit("stopped")).isNull())
        )
    with pytest.raises(MissingInputError):
        tables.read("copy")
    tables.table("copy", lambda: docs)
    resumed_tables = StageTables(spark, f"{tmp_path}/run", [docs])
    assert row_counts(resumed_tables.table("copy", pytest.fail), "doc_id") == {
        (1,): 1,
        (2,): 1,
    }
    assert (
        resumed_tables.table("nothing", lambda: docs.limit(0)).columns == docs.columns
    )


def test_rejects_resume_when_input_files_changed(spark, source, tmp_path):
    StageTables(spark, f"{tmp_path}/run", [spark.read.parquet(source)])
    documents(spark, [(3, "new")], "_metadata", "file").write.parquet(
        source, mode="append"
    )
    with pytest.raises(DataError, match="other input files"):
        StageTables(spark, f"{tmp_path}/run", [spark.read.parquet(source)])


def test_summary_counts_documents_and_bytes_in_stage_order(spark, source):
    docs = spark.read.parquet(source)
    sizes = summarize_stages([("raw", docs), ("empty", docs.limit(0))]).collect()
    assert sizes == [(0, "raw", 2, 2), (1, "empty", 0, 0)]
