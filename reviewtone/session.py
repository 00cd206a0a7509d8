"""Build a Spark session with the default configuration for the jobs."""

from pyspark.sql import SparkSession

_SPARK_CONF = {
    # Adaptive execution sizes shuffles, picks broadcasts by measured size and splits skewed joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A training job runs more distinct stages than fit in the default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "reviewtone", extra_conf: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session, with ``extra_conf`` overriding the defaults.

    The master, resources and ``spark.checkpoint.dir`` are set through ``spark-submit``.
    """
    return (
        SparkSession.builder.appName(app_name)
        .config(map=_SPARK_CONF | (extra_conf or {}))
        .getOrCreate()
    )
