"""Full answers to the five questions, as long-format cells and as a text report.

Each cell has a ``question`` number, an ``item`` row key (empty for single-row answers), a ``field``
name and its ``value`` as a string. ``place`` is the field's position within its row.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from chartlake.operators.frames import literal_frame, union_all
from chartlake.plans import direct, marts
from chartlake.sources.warehouse import Warehouse

QUESTIONS = {
    1: "Which patients, and how many, had the influenza vaccine?",
    2: "Which are the five commonest vaccines?",
    3: "How many vital signs does a patient have on average?",
    4: "Which is each patient's latest report with a cholesterol result?",
    5: "What is recorded for the first patient?",
}
REPORTS_DIR = "answer_reports"


def cells_from_marts(read_mart: Callable[[str], DataFrame]) -> DataFrame:
    """Build the answer cells from the four marts, loading each by name with ``read_mart``."""
    stats = read_mart("mart_immunization_stats")
    reports = read_mart("mart_recent_cholesterol_report_per_patient")
    return _to_cells(
        (stats.drop("top_5_vaccines"), None),
        (marts.explode_top_vaccines(stats), "vaccine_rank"),
        (read_mart("mart_vital_signs_per_patient"), None),
        (reports.drop("resource"), "patient_id"),
        (
            read_mart("mart_patient_profile").orderBy("patient_id").limit(1),
            "patient_id",
        ),
    )


def cells_from_resources(resources: DataFrame) -> DataFrame:
    """Build the answer cells using the ``direct`` queries.

    ``resources`` is the materialized output of ``direct.parse_export_resources``.
    """
    return _to_cells(
        (
            direct.number_cohort(direct.find_vaccinated_patients(resources)),
            "patient_id",
        ),
        (direct.top_vaccines(resources), "vaccine_rank"),
        (
            direct.average_vital_signs(resources).select(
                "patient_count", "average_text"
            ),
            None,
        ),
        (direct.recent_cholesterol_report(resources), "patient_id"),
        (direct.patient_facts(direct.filter_to_first_patient(resources)), "patient_id"),
    )


def format_report_lines(cells: DataFrame) -> DataFrame:
    """Format stored cells as ordered report lines.

    Each question heading is followed by one line per item, or a placeholder if there are none.
    """
    field_text = F.concat("field", F.lit(": "), F.coalesce("value", F.lit("none")))
    fields = F.sort_array(F.collect_list(F.struct("place", field_text.alias("text"))))[
        "text"
    ]
    label = F.when(F.col("item") != "", F.concat("item", F.lit(" - "))).otherwise("")
    line_text = F.translate(
        F.concat(F.lit("  "), label, F.array_join(fields, "; ")), "\r\n", "  "
    )
    item_lines = cells.groupBy("question", "item").agg(line_text.alias("line"))

    heading_rows = [
        (number, f"{number}. {question}") for number, question in QUESTIONS.items()
    ]
    headings = literal_frame(
        cells.sparkSession, heading_rows, "question int, line string"
    )
    unanswered = headings.join(
        cells.select("question").distinct(), "question", "left_anti"
    )
    placeholders = unanswered.selectExpr(
        "question", "'' AS item", "'  Nothing was found.' AS line"
    )
    return (
        union_all([item_lines, headings, placeholders])
        .orderBy("question", "item")
        .select("line")
    )


def write_reports(warehouse: Warehouse, **cells_by_path: DataFrame) -> DataFrame:
    """Write the cells to the ``answer_cells`` table and each answer path's report to text files.

    The warehouse's ``answer_reports`` mark maps each answer path to its report directory. Read the
    part files in filename order.
    """
    labeled = (
        df.selectExpr(f"'{path}' AS answer_path", "*")
        for path, df in cells_by_path.items()
    )
    write = warehouse.stage("answer_cells", union_all(labeled))
    staged_cells = warehouse.preview(write)
    report_dirs = {
        path: f"{warehouse.root}/{write.folders[0]}/_{path}" for path in cells_by_path
    }
    for path, report_dir in report_dirs.items():
        format_report_lines(
            staged_cells.filter(F.col("answer_path") == path)
        ).write.text(report_dir)
    warehouse.commit(write, operation="report", marks={REPORTS_DIR: report_dirs})
    return staged_cells.drop("place")


def _to_cells(*answers: tuple[DataFrame, str | None]) -> DataFrame:
    """Unpivot answers into cells, given a (DataFrame, key column or None) pair per question."""

    def cast_to_string(df: DataFrame, column: str) -> Column:
        if df.schema[column].dataType != TimestampType():
            return F.col(column).cast("string")
        json_array = F.to_json(F.array(column), marts.RECORD_JSON_OPTIONS)
        return F.when(F.isnotnull(column), F.get_json_object(json_array, "$[0]"))

    def unpivot(question: int, df: DataFrame, key: str | None) -> DataFrame:
        fields = [
            F.struct(
                F.lit(name).alias("field"), cast_to_string(df, name).alias("value")
            )
            for name in df.columns
            if name != key
        ]
        item = F.col(key).cast("string") if key else F.lit("")
        explode_fields = F.posexplode(F.array(*fields)).alias("place", "cell")
        exploded = df.select(item.alias("item"), explode_fields)
        return exploded.select(
            F.lit(question).alias("question"), "item", "cell.*", "place"
        )

    return union_all(
        unpivot(question, *answer) for question, answer in enumerate(answers, 1)
    )
