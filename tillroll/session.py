"""SparkSession setup with the configuration the jobs are tuned for. Any other session also works."""

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording a Python call site for every Column makes long plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Most plans share the cleaning stages, so their generated code is worth caching.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def build_session(
    local_cores: int | None = None, conf_overrides: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession.

    If `local_cores` is set, run in local mode with partitions sized for small data. Otherwise,
    leave the master and partition settings to `spark-submit`.
    """
    conf = dict(DEFAULT_SPARK_CONF)
    if local_cores:
        conf["spark.master"] = f"local[{local_cores}]"
        conf["spark.sql.shuffle.partitions"] = str(local_cores)
        conf["spark.sql.files.openCostInBytes"] = "256k"
        conf["spark.ui.showConsoleProgress"] = "false"
    conf.update(conf_overrides or {})
    return SparkSession.builder.appName("tillroll").config(map=conf).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in single-process local mode."""
    return spark.sparkContext.master.split("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
