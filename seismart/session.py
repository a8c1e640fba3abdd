"""Create a SparkSession tuned for the library's jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Static settings that can only be set at application startup.
STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Lets AQE detect skewed keys across thousands of partitions, avoiding the need for salting.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Batches and iterations rerun the same stages, so keep their compiled code cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of each expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
# Defaults that apply unless overridden by the cluster or the caller.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.useIdInClassName": "false",
    # Split skewed partitions across tasks even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Hashing and writing triples are expensive per input byte, so even small inputs should use all cores.
    "spark.sql.files.openCostInBytes": "512k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the default INT96, this type has the statistics that let scans skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


def get_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. Results do not depend on these settings, so any other session also works."""
    builder = SparkSession.builder.appName("seismart").config(
        map={**STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark
