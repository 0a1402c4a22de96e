"""SparkSession setup and recommended configuration.

Every job also runs on a caller-provided session. No job depends on the session time zone or on
ANSI mode.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# By default, AQE skips skew join optimization if it would introduce an extra shuffle. The jobs
# force it on for their own writes unless the session sets this option explicitly.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

RECOMMENDED_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Local mode has few cores and a fast disk, so use smaller tasks and buffers and avoid distributed
# file listing.
SINGLE_MACHINE_SETTINGS = {
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.buffer.pageSize": "2m",
    "spark.driver.memory": "6g",
    "spark.driver.extraJavaOptions": (
        "-XX:+IgnoreUnrecognizedVMOptions -XX:+UseParallelGC -XX:+UseTransparentHugePages"
    ),
    "spark.ui.showConsoleProgress": "false",
}


def is_single_machine(master: str) -> bool:
    """Return whether the master URL selects local mode, where all tasks run in the driver."""
    return master.partition("[")[0] == "local"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def build_session(
    app_name: str = "tillworks",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(map=RECOMMENDED_SETTINGS)
    if master:
        builder = builder.master(master)
    if master and is_single_machine(master):
        builder = builder.config(map=SINGLE_MACHINE_SETTINGS)
    return builder.config(map=dict(settings or {})).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of the given settings that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
