"""Load, validate, model and analyse FHIR health records with Apache Spark.

Paths may be on any file system that Spark can access. The exit status is 1 if a load is rejected or
a test fails.
"""

import argparse
import inspect
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from chartlake.analytics import cohorts
from chartlake.errors import DataError
from chartlake.ingest import feed, load
from chartlake.plans import answers, direct, full_answers, lineage, marts, models
from chartlake.plans.staging import Staging
from chartlake.quality import checks, keys
from chartlake.registry import discover_queries, accepts_target
from chartlake.resources import CLINICAL_TYPES, LOCATION
from chartlake.session import get_session
from chartlake.sources.data_folder import SCHEMAS, DataFolder, stream_table
from chartlake.sources.export import archive_lines, read_export
from chartlake.sources.scratch import Scratch, materialize
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming import landing, live_marts, monitors

_FEED_STREAMS = {
    "raw_tables": landing.start_raw_tables,
    "vaccine_counts": live_marts.start_vaccine_counts,
    "cholesterol_reports": live_marts.start_recent_cholesterol_reports,
    "daily_vital_signs": monitors.start_daily_vital_signs,
}

_ARGUMENTS = {
    "export": {"help": "folder of <Type>.<chunk>.ndjson files"},
    "warehouse": {"help": "folder of the loaded tables"},
    "messages": {"help": "folder of Parquet files with change messages"},
    "data_dir": {"help": "a warehouse, or a folder of <table>.parquet tables"},
    "patient_id": {},
    "statement": {"help": "Spark SQL over the models' plain or qualified names"},
    "name": {"help": "one of the names that the command 'list' prints"},
    "job": {"choices": [*_FEED_STREAMS, "range_alerts", "export_files"]},
    "source": {"help": "folder in which Parquet messages, or NDJSON files, arrive"},
    "--strict": {
        "action": "store_true",
        "help": "fail on bad input instead of passing over it",
    },
    "--allow-missing": {
        "action": "store_true",
        "help": "empty the tables of types without files",
    },
    "--report": {
        "help": "write the report to this new folder of text files instead of printing"
    },
    "--locations": {"action": "store_true", "help": "also load the care sites"},
    "--load-id": {
        "help": "a load restarted under its id skips the tables it has finished"
    },
    "--prefix": {
        "default": models.DEFAULT_PREFIX,
        "help": "start of the models' database names",
    },
    "--plain-names": {
        "action": "store_true",
        "help": "patients' names without JSON quotes",
    },
    "--store-staging": {
        "action": "store_true",
        "help": "parse the events once, for all queries",
    },
    "--patient": {"help": "one patient's id, instead of all"},
    "--every": {"help": "keep running, at an interval such as '1 minute'"},
    "--target": {"help": "the warehouse for a query that writes tables or extracts"},
    "--rows": {"type": int, "default": 20, "help": "how many rows to print"},
    "--output": {"help": "write the whole result to this new Parquet folder instead"},
}


def load_tables(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the four raw tables with an export, and print a load summary."""
    resource_types = (*CLINICAL_TYPES, LOCATION) if args.locations else CLINICAL_TYPES
    load_result = load.load_export(
        spark,
        args.export,
        args.warehouse,
        resource_types,
        args.strict,
        args.load_id,
        args.allow_missing,
    )
    load.summarize_load(load_result, resource_types).show(truncate=False)


def upsert_tables(spark: SparkSession, args: Namespace) -> None:
    """Upsert an export into the raw tables by id and version."""
    warehouse = Warehouse(spark, args.warehouse)
    lines = read_export(spark, args.export, CLINICAL_TYPES)
    load_id = load.upsert_lines(lines, warehouse, load_id=args.load_id)
    load.summarize_upsert(warehouse, load_id).show(truncate=False)


def archive(spark: SparkSession, args: Namespace) -> None:
    """Write an export's lines to the export_lines table, for queries that inspect exports."""
    lines = archive_lines(read_export(spark, args.export))
    Warehouse(spark, args.warehouse).replace("export_lines", lines)


def apply_messages(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of change messages to the raw tables."""
    messages = spark.read.schema(SCHEMAS["resource_feed"]).parquet(args.messages)
    feed.apply_feed(messages, Warehouse(spark, args.warehouse))


def compact(spark: SparkSession, args: Namespace) -> None:
    """Rewrite the raw tables bucketed by id, so merges and joins on id don't shuffle resources."""
    warehouse = Warehouse(spark, args.warehouse)
    with models.models_following(warehouse):
        for resource_type in CLINICAL_TYPES:
            warehouse.compact(resource_type.table, [resource_type.key])


def run_stream(spark: SparkSession, args: Namespace) -> None:
    """Update tables from a stream of incoming files, resuming from the last checkpoint."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.job == "export_files":
        stream = landing.start_folder_landing(args.source, warehouse, args.every)
    else:
        messages = stream_table(spark, "resource_feed", args.source)
        if args.job == "range_alerts":
            ranges = DataFolder(spark, args.warehouse).read("clinical_ranges")
            stream = monitors.start_range_alerts(
                messages, ranges, warehouse, args.every
            )
        else:
            stream = _FEED_STREAMS[args.job](messages, warehouse, args.every)
    stream.awaitTermination()


def build(spark: SparkSession, args: Namespace) -> None:
    """Build the raw, staging and mart models."""
    if args.strict:
        checks.require_regular_times(DataFolder(spark, args.warehouse).raw_tables())
    warehouse = Warehouse(spark, args.warehouse)
    built_models = models.build_models(
        warehouse, warehouse, args.prefix, args.plain_names, args.store_staging
    )
    built_models.row_counts().show(truncate=False)


def trace(spark: SparkSession, args: Namespace) -> None:
    """Record the lineage of each column in the built models: source columns, loads and files."""
    warehouse = Warehouse(spark, args.warehouse)
    built_models = models.open_models(warehouse, args.prefix)
    lineage.backfill_load_audits(warehouse)
    _output_result(lineage.record_lineage(warehouse, built_models), args)


def check_models(spark: SparkSession, args: Namespace) -> None:
    """Test that the staging models' keys are present and unique."""
    _report_test_results(
        keys.check_staging_keys(Staging.of_folder(spark, args.data_dir).model)
    )


def check_export(spark: SparkSession, args: Namespace) -> None:
    """Test that an export's keys are present and unique, before it is loaded."""
    _report_test_results(
        keys.check_export_keys(read_export(spark, args.export, CLINICAL_TYPES))
    )


def run_all(spark: SparkSession, args: Namespace) -> None:
    """Load an export, build and test the models, and answer the five questions."""
    built_models = answers.run_export_pipeline(
        spark, args.export, args.warehouse, args.prefix, args.allow_missing
    )
    _output_answers(full_answers.cells_from_marts(built_models.read), args)


def answer(spark: SparkSession, args: Namespace) -> None:
    """Answer the five questions directly from an export."""
    result = answers.scan_export(spark, args.export)
    _output_answers(full_answers.cells_from_resources(result.resources), args)
    print(f"Malformed lines passed over: {result.malformed_lines}")


def facts(spark: SparkSession, args: Namespace) -> None:
    """Report two facts about each patient in an export."""
    resources = direct.parse_export_resources(
        read_export(spark, args.export, CLINICAL_TYPES)
    )
    _output_result(direct.patient_facts(resources, args.patient), args)


def look_up(spark: SparkSession, args: Namespace) -> None:
    """Print the full stored resource for one patient."""
    patients = DataFolder(spark, args.data_dir).read("raw_patient")
    patient_row = marts.get_patient_resource(patients, args.patient_id).first()
    print(
        patient_row.resource
        if patient_row
        else f"There is no patient {args.patient_id}."
    )


def run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run SQL against a warehouse's models."""
    built_models = models.open_models(Warehouse(spark, args.warehouse), args.prefix)
    _output_result(built_models.sql(args.statement), args)


def run_query(spark: SparkSession, args: Namespace) -> None:
    """Run one of the ready-made checks and analyses."""
    options = {"target": args.target} if args.target else {}
    _output_result(discover_queries()[args.name](spark, args.data_dir, **options), args)


def status(spark: SparkSession, args: Namespace) -> None:
    """Show a warehouse's tables, extracts, latest commits and unused folders."""
    warehouse = Warehouse(spark, args.warehouse)
    print("tables:", *warehouse.table_names())
    for name, folder in cohorts.cohort_exports(warehouse).items():
        print("extract:", name, folder)
    for name, folder in warehouse.marks.get(full_answers.REPORTS_DIR, {}).items():
        print("report:", name, folder)
    for commit in warehouse.history(args.rows):
        print(
            "commit:",
            commit["number"],
            commit["time"],
            commit["operation"],
            *commit["written"],
        )
    for folder in warehouse.unused_folders() + cohorts.list_stale_exports(warehouse):
        print("unused:", folder)


_COMMANDS: dict[str, tuple[Callable[[SparkSession, Namespace], None], str]] = {
    "run": (run_all, "export warehouse --prefix --allow-missing --report --output"),
    "answer": (answer, "export --report --output"),
    "load": (
        load_tables,
        "export warehouse --strict --allow-missing --locations --load-id",
    ),
    "upsert": (upsert_tables, "export warehouse --load-id"),
    "archive": (archive, "export warehouse"),
    "apply": (apply_messages, "messages warehouse"),
    "compact": (compact, "warehouse"),
    "stream": (run_stream, "job source warehouse --every"),
    "build": (build, "warehouse --prefix --strict --plain-names --store-staging"),
    "lineage": (trace, "warehouse --prefix --rows --output"),
    "test": (check_models, "data_dir"),
    "test-export": (check_export, "export"),
    "facts": (facts, "export --patient --rows --output"),
    "patient": (look_up, "data_dir patient_id"),
    "sql": (run_sql, "warehouse statement --prefix --rows --output"),
    "query": (run_query, "name data_dir --target --rows --output"),
    "status": (status, "warehouse --rows"),
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
        return 0
    if args.command == "query" and args.name not in discover_queries():
        parser.error(
            f"there is no query {args.name}; the command 'list' prints their names"
        )
    if (
        args.command == "query"
        and args.target
        and not accepts_target(discover_queries()[args.name])
    ):
        parser.error(f"{args.name} writes no tables; --output keeps its result")

    handler, _ = _COMMANDS[args.command]
    try:
        handler(get_session(args.master), args)
    except DataError as error:
        print(f"chartlake: {error}", file=sys.stderr)
        return 1
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="chartlake", description=__doc__)
    parser.add_argument("--master", help="Spark master, if not set by spark-submit")
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in arg_names.split():
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    subparsers.add_parser("list", help="List the ready-made checks and analyses.")
    return parser


def _output_result(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=False)


def _output_answers(cells: DataFrame, args: Namespace) -> None:
    with Scratch(cells.sparkSession) as scratch:
        materialized_cells = scratch.keep(cells)
        if args.output:
            materialized_cells.drop("place").write.parquet(args.output)
        if args.report:
            full_answers.format_report_lines(materialized_cells).write.text(args.report)
        elif not args.output:
            for (line,) in full_answers.format_report_lines(
                materialized_cells
            ).toLocalIterator():
                print(line)


def _report_test_results(results: DataFrame) -> None:
    materialized_results = materialize(results)
    materialized_results.orderBy("model", "test").show(truncate=False)
    keys.require_passed(materialized_results)
