"""A Spark session tuned for these jobs. Every job also runs in a user-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # At the default of 1 MB of compressed rows, one task may have to write hundreds of files.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # By default, partition discovery launches one task per directory.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}

_STARTUP_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site for each column expression dominates plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "arpent", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, catalog and sizing come from ``conf`` or spark-submit."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONF, **(conf or {})}
    )
    spark = builder.getOrCreate()
    _apply_default_conf(spark, TUNING_CONF)
    return spark


@contextmanager
def defaults(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    applied_keys = _apply_default_conf(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_default_conf(spark: SparkSession, settings: Mapping[str, str]) -> list[str]:
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys
