"""Compute the answers to the five standard questions from an export directory.

Answers are returned as rows of ``question``, ``item``, ``label`` and ``amount``.
"""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.ingest.load import load_export, load_lines
from chartlake.operators.frames import union_all
from chartlake.plans import direct, marts
from chartlake.plans.models import DEFAULT_PREFIX, MARTS, Models, build_models
from chartlake.plans.staging import Staging
from chartlake.quality.keys import check_staging_keys, require_passed
from chartlake.resources import CLINICAL_TYPES
from chartlake.sources.export import read_export
from chartlake.sources.scratch import materialize
from chartlake.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ScannedExport:
    resources: DataFrame
    malformed_lines: int


def run_export_pipeline(
    spark: SparkSession,
    export_path: str,
    warehouse_path: str | None,
    prefix: str = DEFAULT_PREFIX,
    allow_missing: bool = False,
) -> Models:
    """Load an export into the warehouse at ``warehouse_path``, then build and validate the models.

    Raises ``CheckFailedError`` if a data quality check fails. Every step fully overwrites its
    output, so an interrupted run can safely be restarted.
    """
    warehouse = load_export(
        spark, export_path, warehouse_path, allow_missing=allow_missing
    )
    models = build_models(warehouse, warehouse, prefix)
    require_passed(check_staging_keys(models.staging_model))
    return models


def answers_from_marts(read_mart: Callable[[str], DataFrame]) -> DataFrame:
    """Build the answers from the four marts, using ``read_mart`` to load each by name."""
    stats = read_mart("mart_immunization_stats")
    vital_signs = read_mart("mart_vital_signs_per_patient")
    reports = read_mart("mart_recent_cholesterol_report_per_patient")
    first_patient = read_mart("mart_patient_profile").orderBy("patient_id").limit(1)
    return union_all(
        [
            _to_answer_rows(
                stats, 1, F.lit("patients"), amount="patients_with_influenza_vaccine"
            ),
            _vaccine_answers(marts.explode_top_vaccines(stats)),
            _to_answer_rows(
                vital_signs, 3, F.lit("average"), amount="avg_vital_signs_per_patient"
            ),
            _to_answer_rows(
                reports, 4, F.col("patient_id"), label="diagnostic_report_id"
            ),
            _patient_answers(
                first_patient,
                immunizations="immunization_count",
                vital_signs="vital_sign_observation_count",
            ),
        ]
    )


def scan_export(spark: SparkSession, export_path: str) -> ScannedExport:
    """Materialize the data needed by the ``direct`` queries in a single pass over the export."""
    resources = materialize(
        direct.parse_export_resources(read_export(spark, export_path, CLINICAL_TYPES))
    )
    malformed_count = resources.filter("malformed").count()
    if malformed_count:
        log.warning(
            "passed over %d malformed line(s) in %s", malformed_count, export_path
        )
    return ScannedExport(resources, malformed_count)


def answers_from_resources(resources: DataFrame) -> DataFrame:
    """Compute the answers from the materialized output of ``direct.parse_export_resources``."""
    cohort_size = direct.find_vaccinated_patients(resources).groupBy().count()
    vital_signs = direct.average_vital_signs(resources)
    reports = direct.recent_cholesterol_report(resources)
    answers = [
        _to_answer_rows(cohort_size, 1, F.lit("patients"), amount="count"),
        _vaccine_answers(direct.top_vaccines(resources)),
        _to_answer_rows(vital_signs, 3, F.lit("average"), amount="average_text"),
        _to_answer_rows(reports, 4, F.col("patient_id"), label="report_id"),
        _patient_answers(
            direct.summarize_patients(direct.filter_to_first_patient(resources)),
            immunizations="immunizations",
            vital_signs="vital_signs",
            influenza="had_influenza",
        ),
    ]
    return union_all(answers)


def find_answer_mismatches(lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load an export and return the answers that differ between the marts and direct queries."""
    load_lines(lines, warehouse)
    staging = Staging(warehouse)
    mart_answers = answers_from_marts(lambda name: MARTS[name].of(staging.model))
    direct_answers = answers_from_resources(
        materialize(direct.parse_export_resources(lines))
    )
    # The marts omit the first patient's influenza vaccination status, so it cannot be compared.
    direct_answers = direct_answers.filter("question != 5 OR item != 'influenza'")
    answer = F.struct("label", "amount")
    joined = mart_answers.select("question", "item", answer.alias("marts")).join(
        direct_answers.select("question", "item", answer.alias("direct")),
        ["question", "item"],
        "full",
    )
    return joined.filter("marts IS DISTINCT FROM direct").selectExpr(
        "question",
        "item",
        "marts.label AS marts_label",
        "marts.amount AS marts_amount",
        "direct.label AS direct_label",
        "direct.amount AS direct_amount",
    )


def _to_answer_rows(
    df: DataFrame,
    question: int,
    item: Column,
    label: str | None = None,
    amount: str | None = None,
) -> DataFrame:
    return df.select(
        F.lit(question).alias("question"),
        item.cast("string").alias("item"),
        (F.col(label) if label else F.lit(None)).cast("string").alias("label"),
        (F.col(amount) if amount else F.lit(None))
        .cast("decimal(20,2)")
        .alias("amount"),
    )


def _vaccine_answers(ranked: DataFrame) -> DataFrame:
    return _to_answer_rows(
        ranked, 2, F.col("vaccine_rank"), "vaccine_name", "administrations"
    )


def _patient_answers(patient: DataFrame, **item_columns: str) -> DataFrame:
    amounts = [
        F.col(column).cast("bigint").alias(item)
        for item, column in item_columns.items()
    ]
    unpivoted = patient.unpivot("patient_id", amounts, "item", "amount")
    return _to_answer_rows(unpivoted, 5, F.col("item"), "patient_id", "amount")
