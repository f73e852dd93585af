"""Spark session configuration for the CLI."""

from collections.abc import Mapping

from pyspark import SparkConf, SparkContext
from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Graph joins fan out small shuffle inputs into many rows, so limit AQE partition coalescing.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Iterative jobs rerun the same stages, so cache generated code to avoid recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # They also build many plans, so skip per-expression call site capture and retain fewer plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.retainedExecutions": "20",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session. Config precedence is ``settings``, then ``spark-submit``, then defaults."""
    overrides = list((settings or {}).items())
    # Settings from spark-submit are only visible after the JVM gateway is initialized.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    return SparkSession.builder.config(conf=conf).appName("nestweave").getOrCreate()
