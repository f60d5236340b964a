"""SparkSession builders and configuration for this library's jobs."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    # Joins and writes rely on adaptive query execution to split skewed keys and partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A single refresh compiles more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every column expression triples planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Without its native library, Hadoop spawns a process for each local file and folder it creates.
# On Linux, vfork lets the JVM do so without an intermediate helper process.
_VFORK_SETTINGS = {
    "spark.driver.defaultJavaOptions": "-Djdk.lang.Process.launchMechanism=VFORK"
}


def get_cluster_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master configured by ``spark-submit``."""
    builder = SparkSession.builder.appName("airstrata")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def get_local_session(
    cores: int, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session for development and tests."""
    return get_cluster_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.sql.session.timeZone": "UTC",
            # Listing local folders on the driver is faster than launching a listing job.
            "spark.sql.sources.parallelPartitionDiscovery.threshold": "100000",
            # Even small inputs benefit from being parallelized across all cores.
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
            # Let streaming queries, which run in their own sessions, reuse compiled classes.
            "spark.sql.artifact.isolation.enabled": "false",
            **(_VFORK_SETTINGS if sys.platform == "linux" else {}),
            **(settings or {}),
        }
    )


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
