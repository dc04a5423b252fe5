"""Spark session setup for the CLI."""

from pyspark.sql import SparkSession

# Performance tuning only. Job results do not depend on the session configuration.
SPARK_CONFIG = {
    # Optimize skewed joins even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Reuse compiled code across micro-batches and iterations.
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording the Python call site of every column operation makes building plans several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(app_name: str = "shelfwise") -> SparkSession:
    """Return the active session or create one. Master and resource settings are left to ``spark-submit``."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName(app_name).config(map=SPARK_CONFIG).getOrCreate()
    )
