"""Shared SparkSession fixtures."""

from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from faultlog.runtime.session import build_session
from tests.support import make_low_threshold_session

# Tests run thousands of tiny jobs, for which the JVM's optimising JIT compiler only adds overhead.
FAST_STARTUP_JVM_OPTIONS = (
    "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
)


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    """Provide a session in a daylight saving time zone, to catch time-zone-dependent results."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def slicing_spark(spark: SparkSession) -> SparkSession:
    """Provide a session with thresholds low enough that groups of a few rows count as oversized."""
    return make_low_threshold_session(spark)
