"""SparkSession configuration tuned for these jobs. Job results do not depend on these settings."""

from pyspark.sql import SparkSession

# Jobs run many short queries. These settings reduce per-query planning and compilation overhead.
SPARK_CONF = {
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_session_builder(enable_ui: bool = False) -> SparkSession.Builder:
    """Start a session's builder. Master, memory and ``spark.checkpoint.dir`` are left to the cluster."""
    return (
        SparkSession.builder.appName("fieldmark")
        .config(map=SPARK_CONF)
        .config("spark.ui.enabled", enable_ui)
    )
