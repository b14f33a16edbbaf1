"""Spark session configuration and library-specific settings."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8000 bytes, and whole-stage codegen exceeds that at
# around 40 columns. This limit makes Spark split such stages.
WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    # The jobs run many short queries, so planning and codegen overhead is significant.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    **WIDE_ROW_SETTINGS,
}

# Size thresholds for operator fast paths. Each is checked against the data first, can be
# overridden in the session config, and does not affect results.
MAX_BROADCAST_BYTES = "spark.tenderlens.maxBroadcastBytes"
MAX_VALUES_PER_GROUP = "spark.tenderlens.maxValuesPerGroup"
MAX_EDGES_PER_TASK = "spark.tenderlens.maxEdgesPerTask"
_DEFAULT_LIMITS = {
    MAX_BROADCAST_BYTES: 64 * 2**20,
    MAX_VALUES_PER_GROUP: 200_000,
    MAX_EDGES_PER_TASK: 100_000,
}


def get_size_limit(spark: SparkSession, key: str) -> int:
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and shuffle partitions are left to the deployment."""
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def ship_modules_with_tasks(*modules: str) -> None:
    """Register modules to be pickled by value, so executors do not need them installed."""
    for name in modules:
        cloudpickle.register_pickle_by_value(sys.modules[name])


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any of ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
