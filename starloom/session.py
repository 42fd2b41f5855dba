"""Spark session factory with the settings that the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Let AQE choose broadcast joins and split skewed partitions based on runtime statistics.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join if all dimension partitions are below this, to avoid sorting facts.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Write a staged table's few partitions concurrently instead of sorting rows by partition.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # One load generates more classes than the default of 100, so each batch would recompile.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Very wide tables run faster without whole-stage codegen if the method is too large to JIT.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Recording the Python call site of every expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Under ``spark-submit``, set ``master`` on the command line."""
    builder = SparkSession.builder.appName("starloom").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
