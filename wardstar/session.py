"""Spark session setup with configuration tuned for the jobs.

Results do not depend on these settings, so the library also works with a caller's own session.
"""

from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One hospital can have a third of the rows. Split skewed partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the legacy default, this type has statistics, enabling data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # One build generates more classes than the default cache holds, and later steps reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column operation slows down building a query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_spark_session(
    app_name: str = "wardstar", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. The master and resources come from `settings` or spark-submit."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def without_file_packing(spark: SparkSession) -> SparkSession:
    """Return a copy of the session that never packs multiple files into one scan partition."""
    new_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - new_session.conf.getAll.items():
        try:
            new_session.conf.set(key, value)
        except AnalysisException as error:
            # A reused session also lists cluster-level configs, which cannot be set at runtime.
            if not error.getCondition().startswith("CANNOT_MODIFY"):
                raise
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    new_session.conf.set("spark.sql.files.openCostInBytes", max_partition_bytes)
    new_session.conf.unset("spark.sql.files.maxPartitionNum")
    return new_session
