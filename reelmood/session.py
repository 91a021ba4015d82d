"""SparkSession builders with settings tuned for these jobs.

The library gives the same results in any session; these settings only affect performance and
cleanup.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Applied only if neither the cluster nor the caller has set a value.
DEFAULTS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches are aggregated per corpus and genre; the default threshold of 128 groups would
    # trigger a fallback to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state grows with the vocabulary, so it must be stored off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# These can only be set before the session starts.
_STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}
_LOCAL_JVM_OPTIONS = (
    "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages "
    "-XX:MetaspaceSize=256m -XX:ReservedCodeCacheSize=512m"
)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session on the master specified by `spark-submit`."""
    startup_conf = {**_STARTUP_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("reelmood").config(map=startup_conf).getOrCreate()
    )
    existing_conf = spark.sparkContext.getConf()
    for key, value in DEFAULTS.items():
        if key not in startup_conf and not existing_conf.contains(key):
            spark.conf.set(key, value)
    return spark


def local_session(
    cores: int, memory: str = "8g", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a local-mode session with partitions sized for inputs of a few megabytes."""
    local_conf = {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": _LOCAL_JVM_OPTIONS,
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "512k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
        "spark.sql.ui.explainMode": "simple",
        "spark.buffer.pageSize": "2m",
    }
    return build_session({**local_conf, **(settings or {})})
