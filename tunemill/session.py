"""Spark session settings. They affect speed, memory and disk usage, but not results."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

PREFERRED_SETTINGS = {
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Small partitions can be expensive: they may write hundreds of date folders or explode pairs.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "2k",
    # The default, INT96, has no row-group statistics, so timestamp filters cannot skip data.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Otherwise shuffle files from completed writes remain until driver garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Spark picks broadcast joins by file size, which underestimates highly compressed tables.
    "spark.sql.sources.fileCompressionFactor": "2",
}
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # A full run has far more distinct stages than fit in the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark sizes tasks by compressed bytes. Rows of ids need 10-20x that in memory to sort or group.
TASK_SIZES = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32m",
}
INITIAL_PARTITIONS_SETTING = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
INPUT_BYTES_PER_PARTITION = 6 << 20


def tune_session(spark: SparkSession) -> SparkSession:
    """Apply the preferred settings without overriding any already set on the session."""
    listing_tasks = max(spark.sparkContext.defaultParallelism, 8)
    _set_defaults(spark, {**PREFERRED_SETTINGS, LISTING_TASKS: str(listing_tasks)})
    return spark


def size_tasks(spark: SparkSession, input_bytes: int) -> None:
    """Scale the number of tasks with the input size so that individual tasks stay small.

    Adaptive execution coalesces small shuffle partitions but never splits uniformly large ones, so
    the initial partition count is raised to fit the input. It is never lowered.
    """
    _set_defaults(spark, TASK_SIZES)
    default_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    required_partitions = math.ceil(input_bytes / INPUT_BYTES_PER_PARTITION)
    if required_partitions > int(
        spark.conf.get(INITIAL_PARTITIONS_SETTING, None) or default_partitions
    ):
        spark.conf.set(INITIAL_PARTITIONS_SETTING, str(required_partitions))


def _set_defaults(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. `master` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("tunemill")
    builder = builder.config(map={**STARTUP_SETTINGS, **(settings or {})})
    return tune_session((builder.master(master) if master else builder).getOrCreate())
