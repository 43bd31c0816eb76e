"""Spark session setup for CLI jobs.

These settings do not affect results, so the library also works with an externally created session.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Rendering plans for the UI and capturing each column's Python call site both slow down planning.
    "spark.sql.ui.explainMode": "simple",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A single conversion generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Applied only when neither the cluster nor the caller has set a value.
_SQL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, so per-operator codegen is faster above this limit.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Staged tables have few partitions, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Sketches are aggregated per concept, and a task sees far more concepts than the default of 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Per-person state for a large population does not fit on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def get_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If `master` is omitted, the one set by `spark-submit` is used."""
    builder = SparkSession.builder.appName("chartloom").config(
        map={**_STARTUP_CONFIG, **(config or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in _SQL_DEFAULTS.items():
        if not spark_conf.contains(name):
            spark.conf.set(name, value)
    return spark
