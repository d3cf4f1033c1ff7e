"""Spark session setup, with settings tuned for the jobs."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

# Lets streaming queries share generated code instead of compiling it once per session clone.
CODEGEN_CACHE_SETTINGS = {"spark.sql.artifact.isolation.enabled": "false"}

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.ui.enabled": "false",
    **CODEGEN_CACHE_SETTINGS,
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every Column triples the time taken to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MIN_LISTING_TASKS = 16


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session, or return the running one. Results do not depend on these settings."""
    builder = SparkSession.builder.appName("faultlog").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override runtime settings for the duration of a ``with`` block."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """List folders with a task per core. Spark's default is a task per folder, up to 10,000."""
    n_tasks = str(max(spark.sparkContext.defaultParallelism, _MIN_LISTING_TASKS))
    return configured(
        spark, {"spark.sql.sources.parallelPartitionDiscovery.parallelism": n_tasks}
    )
