"""Entry points that run the streaming jobs over all available data in a data folder.

Each job processes its stream into the warehouse at ``target`` and returns its output table. Reruns
resume from the checkpoint. ``target`` defaults to a new warehouse in the cluster's shared folder.
"""

from pyspark.sql import DataFrame, SparkSession

from chartlake.ingest.feed import fed_resources
from chartlake.sources.data_folder import DataFolder
from chartlake.sources.warehouse import Warehouse
from chartlake.streaming import landing, live_marts, monitors


def stream_export_files(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Ingest export lines as they arrive and return the line retained for each resource."""
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    landing.start_landing(source.stream("export_lines"), warehouse).awaitTermination()
    return warehouse.read(landing.LANDED_TABLE).drop("resource")


def stream_raw_tables(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Apply the change feed to the four raw tables and return their resources."""
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    landing.start_raw_tables(
        source.stream("resource_feed"), warehouse
    ).awaitTermination()
    return fed_resources(warehouse)


def stream_vaccine_counts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain dose and patient counts per vaccine, retracting corrected and deleted doses."""
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    live_marts.start_vaccine_counts(
        source.stream("resource_feed"), warehouse
    ).awaitTermination()
    return warehouse.read(live_marts.VACCINE_COUNTS_TABLE)


def stream_recent_cholesterol_report(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Maintain each patient's latest cholesterol report as reports and results arrive."""
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    messages = source.stream("resource_feed")
    live_marts.start_recent_cholesterol_reports(messages, warehouse).awaitTermination()
    return warehouse.read(live_marts.RECENT_REPORTS_TABLE)


def stream_daily_vital_signs(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Count newly reported vital signs per measurement day, tracking late arrivals separately."""
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    monitors.start_daily_vital_signs(
        source.stream("resource_feed"), warehouse
    ).awaitTermination()
    return warehouse.read(monitors.DAILY_VITAL_SIGNS_TABLE)


def stream_range_alerts(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Raise one alert for each incoming measurement outside its plausible range."""
    source = DataFolder(spark, data_dir)
    warehouse = Warehouse(spark, target)
    messages = source.stream("resource_feed")
    ranges = source.read("clinical_ranges")
    monitors.start_range_alerts(messages, ranges, warehouse).awaitTermination()
    return warehouse.read(monitors.RANGE_ALERTS_TABLE)
