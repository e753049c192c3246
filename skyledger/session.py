"""Spark sessions and the settings that the library depends on."""

import sys

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Required for correct results, so these are always applied.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Performance defaults only, so values already set on the session take precedence.
PREFERRED_SETTINGS = {
    # Split skewed join keys even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Readings compress so well that a small file or shuffle block is still worth its own task.
    "spark.sql.files.openCostInBytes": "131072",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "262144",
    # For the same reason, default-sized tasks would sort millions of rows and spill to disk.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32m",
    # Use concurrent writers to avoid a sort when a task writes to only a few partitions.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # Listing a few months of daily partitions on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Jobs persist each step's result, so its shuffle files can be deleted to free disk space.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small, since several copies of each are held outside the JVM heap.
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
}


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the library's settings to an existing session and return it."""
    conf = spark.conf
    for key, value in REQUIRED_SETTINGS.items():
        conf.set(key, value)
    for key, value in PREFERRED_SETTINGS.items():
        if conf.get(key, None) is None:
            conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session. ``master`` defaults to the one set by spark-submit."""
    builder = SparkSession.builder.appName("skyledger").config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            **(settings or {}),
        }
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so they ship with the tasks that use them.

    This avoids having to install the package on executors.
    """
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
