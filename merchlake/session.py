"""Recommended Spark settings. They only affect performance, not job results."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A job over many tables generates more classes than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    cores: int | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on the cluster set by ``spark-submit``, or in local mode if ``cores`` is given."""
    builder = SparkSession.builder.appName("merchlake").config(map=SPARK_CONFIG)
    if cores is not None:
        builder = (
            builder.master(f"local[{cores}]")
            .config("spark.sql.shuffle.partitions", cores)
            .config("spark.sql.sources.parallelPartitionDiscovery.threshold", 1000)
            .config("spark.ui.showConsoleProgress", False)
        )
    return builder.config(map=dict(settings or {})).getOrCreate()
