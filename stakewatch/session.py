"""SparkSession setup for the CLI and the tests."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Recording a Python call site for every column operation adds noticeable latency to each micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. The master, memory and shuffle partitions are left to ``spark-submit``."""
    return (
        SparkSession.builder.appName("stakewatch")
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
