"""SparkSession setup and the library's recommended settings."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_SQL_SETTINGS = {
    # The default, INT96, has no column statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Keep the last value of a duplicate JSON key instead of failing to parse the object.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Split skewed join partitions even if that adds a shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A cached batch is read a few times and dropped, so compressing it costs more than it saves.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # An Arrow batch of 10,000 long strings would exceed a Python worker's memory.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}

_SINGLE_MACHINE_SQL_SETTINGS = {
    # Listing a local directory on the driver is faster than launching a task to list it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "4096",
    # Task overhead is low in local mode, so use all cores to read and write even small tables.
    "spark.sql.files.openCostInBytes": "1m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    # The default manager spawns a process for each link it resolves on the local file system.
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing."
        "FileSystemBasedCheckpointFileManager"
    ),
}

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Micro-batches reuse more generated classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for each column expression makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def is_single_machine(spark: SparkSession) -> bool:
    """Return whether Spark is in local mode, with all tasks running in the driver process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library's default SQL settings without overriding any already set."""
    settings = dict(_SQL_SETTINGS)
    if is_single_machine(spark):
        settings |= _SINGLE_MACHINE_SQL_SETTINGS
        settings["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override one SQL setting for the duration of a block."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        elif previous_value != value:
            spark.conf.set(key, previous_value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the ``spark-submit`` setting."""
    builder = SparkSession.builder.appName("tidemill")
    if master:
        builder = builder.master(master)
    return configure(
        builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    )
