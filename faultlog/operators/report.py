"""Build the report from forecasts: the most recent fault and its estimated downtime."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlog.functions.text import format_plain_decimal
from faultlog.functions.times import format_time, timestamp_ntz_literal

# Column headings and row limit for the status page.
PAGE_HEADINGS = {"cause": "Error Type", "downtime": "Time - Estimate downtime"}
PAGE_ROWS = 5

NO_ESTIMATE = "n/a"


def latest_forecast(forecasts: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Return the latest cause's forecast, overall or ``per`` group, breaking ties by cause name."""
    if not per:
        return forecasts.orderBy(*_most_recent_first()).limit(1)
    window = Window.partitionBy(*per).orderBy(*_most_recent_first())
    ranked = forecasts.withColumn("_rank", F.row_number().over(window))
    return ranked.filter("_rank = 1").drop("_rank")


def recent_forecasts(forecasts: DataFrame, k: int = PAGE_ROWS) -> DataFrame:
    """Return the forecasts for the ``k`` most recent causes, with a 1-based ``position``."""
    recent = forecasts.orderBy(*_most_recent_first()).limit(k)
    age = timestamp_ntz_literal(datetime.max) - F.col("event_ts")
    sorted_rows = F.sort_array(
        F.collect_list(F.struct(age, "cause", F.struct("*").alias("forecast")))
    )
    ranked = recent.agg(sorted_rows.alias("rows")).select(F.posexplode("rows.forecast"))
    return ranked.selectExpr("col.*", "pos + 1 AS position")


def mark_reported(forecasts: DataFrame) -> DataFrame:
    """Add ``is_reported``, true only for the cause shown in the report."""
    reported_cause = latest_forecast(forecasts).select("cause").scalar()
    return forecasts.withColumn("is_reported", F.col("cause") == reported_cause)


def report_text() -> Column:
    """Format a forecast as ``<time> - <estimate>``."""
    estimate = F.coalesce(format_plain_decimal("predicted_min"), F.lit(NO_ESTIMATE))
    return F.concat_ws(" - ", format_time("event_ts"), estimate)


def format_report(forecasts: DataFrame, display: bool = False) -> DataFrame:
    """Return ``cause`` and ``downtime`` as strings, renamed to the page headings if ``display``."""
    report = forecasts.select("cause", report_text().alias("downtime"))
    return report.withColumnsRenamed(PAGE_HEADINGS) if display else report


def _most_recent_first() -> list[Column]:
    return [F.desc("event_ts"), F.asc("cause")]
