"""Spark session configuration tuned for these jobs."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Pages and file bodies compress 10x, so even small inputs benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "256k",
    # Outputs have few partition directories; concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # A run has more stages than the default codegen cache holds, and each micro-batch reruns them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Sketches per year and period fit in memory; the default falls back to a sort at 128 groups.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Use RocksDB because streaming state that never expires would exhaust the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Job results do not depend on these settings."""
    builder = SparkSession.builder.appName("statmirror")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(overrides or {})}).getOrCreate()
