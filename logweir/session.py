"""SparkSession factories for the CLI and local development.

The library itself works with any session: these settings affect performance only, never results.
"""

from pyspark.sql import SparkSession

# Defaults, applied unless the cluster or the caller overrides them.
SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # A task usually writes only one or two date partitions, so concurrent writers avoid a sort before the write.
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}

# Tuned for small inputs in local mode, where query planning and codegen take longer than processing the data.
LOCAL_SPARK_CONF = {
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def get_cluster_session(app_name: str = "logweir") -> SparkSession:
    """Get or create a session using the `spark-submit` configuration."""
    return _configure_session(SparkSession.builder.appName(app_name).getOrCreate())


def get_local_session(
    cores: int = 8, memory: str = "8g", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session sized for `cores` threads."""
    resource_conf = {
        "spark.driver.memory": memory,
        "spark.sql.shuffle.partitions": str(cores),
    }
    builder = SparkSession.builder.master(f"local[{cores}]").appName("logweir")
    return _configure_session(
        builder.config(
            map=LOCAL_SPARK_CONF | resource_conf | (settings or {})
        ).getOrCreate()
    )


def _configure_session(spark: SparkSession) -> SparkSession:
    existing_conf = spark.sparkContext.getConf()
    for key, value in SPARK_CONF.items():
        if not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark
