"""SparkSession factory with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Running charges keep one state row per MSISDN and month, which is too much for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Write metrics (row count and max id) arrive as listener events, which must not be dropped.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    # Loads repeat many small query plans; the default of 100 entries would force recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression doubles the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``master`` defaults to the cluster's configuration."""
    builder = SparkSession.builder.appName("airledger").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
