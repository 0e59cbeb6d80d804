"""Build a SparkSession with the configuration that the jobs are tuned for."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    # Joins on hot keys are written so that AQE can split their skewed partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # AQE detects skew by compressed size, which understates it: same-key rows compress better.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.session.timeZone": "UTC",
}

_STARTUP_SETTINGS = {
    # Recording the Python call site of every expression makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, it is taken from `spark-submit`.

    Recommended settings apply only where neither `settings` nor the cluster sets a value.
    """
    builder = SparkSession.builder.appName("tablelift")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    for key, value in RECOMMENDED_SETTINGS.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark
