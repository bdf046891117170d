"""Spark session settings."""

from pyspark.sql import SparkSession

REQUIRED_SETTINGS = {
    # Allow duplicate keys in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Spark 4.1 treats a union of bucketed scans as bucketed, but concatenates their partitions.
    "spark.sql.unionOutputPartitioning": "false",
}

# Applied only if the session has not already set them.
PREFERRED_SETTINGS = {
    # Streaming state retains every message ID seen, so it would outgrow the executor heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Let sort-merge joins skip the sort when each bucket was written as one sorted file.
    "spark.sql.legacy.bucketedTableScan.outputOrdering": "true",
}

# Applied to sessions that the library creates.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Above 2,000 shuffle partitions, AQE detects skew only if skewed block sizes are recorded.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Loads and micro-batches plan dozens of stages. Cache their generated code, and don't record a
    # Python call site for every expression.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Library-specific tuning settings. They affect execution plans but never results.
HOT_KEY_ROWS = "spark.chartlake.hotKeyRows"
MAX_BROADCAST_BYTES = "spark.chartlake.maxBroadcastBytes"
MAX_LINES_PER_FILE = "spark.chartlake.maxLinesPerFile"
BATCH_BYTES_PER_CORE = "spark.chartlake.batchBytesPerCore"
_DEFAULTS = {
    HOT_KEY_ROWS: 50_000,
    MAX_BROADCAST_BYTES: 16_000_000,
    MAX_LINES_PER_FILE: 250_000,
    BATCH_BYTES_PER_CORE: 1024**3,
}


def get_setting(spark: SparkSession, name: str) -> int:
    """Return the session's value for a ``spark.chartlake`` setting, or its default."""
    return int(spark.conf.get(name, str(_DEFAULTS[name])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_micro_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch byte limit. It is large because each batch scans stored tables."""
    return (
        get_setting(spark, BATCH_BYTES_PER_CORE) * spark.sparkContext.defaultParallelism
    )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the required settings and any unset preferred settings to an existing session."""
    for name, value in (REQUIRED_SETTINGS | PREFERRED_SETTINGS).items():
        if name in REQUIRED_SETTINGS or spark.conf.get(name, None) is None:
            spark.conf.set(name, value)
    return spark


def get_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Return a session with the library's settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("chartlake")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map=STARTUP_SETTINGS | (settings or {})).getOrCreate()
    )
