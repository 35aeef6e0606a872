"""SparkSession factory with the settings the jobs are tuned for."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULT_SPARK_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Limit generated method size, because the JVM does not JIT-compile larger methods.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.session.timeZone": "UTC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession. Job results do not depend on these settings."""
    spark_conf = {**_DEFAULT_SPARK_SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName("salesweave").config(map=spark_conf).getOrCreate()
    )
