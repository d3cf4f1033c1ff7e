"""Queries that replay stored tables through the streaming jobs and return the final results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.runtime.scratch import create_scratch_folder
from faultlog.sources.tables import read_feeds, read_log_types, read_table
from faultlog.streaming.forecasts import ForecastStream
from faultlog.streaming.log_archive import LogArchiveStream
from faultlog.streaming.log_events import LogEventStream
from faultlog.streaming.monitor import Monitor
from faultlog.streaming.outages import DowntimeStream, LongOutageAlertStream
from faultlog.streaming.replay import replay
from faultlog.streaming.status import MachineStatusStream
from faultlog.streaming.windows import AlarmFloodStream, FaultCountStream


def stream_log_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract deduplicated error and resume events from the landed log copies."""
    job = LogEventStream(spark, create_scratch_folder(spark, "log-events"))
    return replay(job, [read_table(spark, data_dir, "log_copies")], "polled_at")


def follow_overwritten_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return complete lines, deduplicated across log copies and numbered in arrival order."""
    job = LogArchiveStream(spark, create_scratch_folder(spark, "log-archive"))
    return replay(job, [read_table(spark, data_dir, "log_copies")], "polled_at")


def stream_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return closed outages, excluding late-arriving events."""
    job = DowntimeStream(spark, create_scratch_folder(spark, "downtime"))
    return replay(job, read_feeds(spark, data_dir), "received_at", close=True)


def stream_long_outage_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit one alert for each stoppage longer than an hour."""
    job = LongOutageAlertStream(spark, create_scratch_folder(spark, "alerts"))
    return replay(job, read_feeds(spark, data_dir), "received_at", close=True)


def stream_machine_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which machines are down, since when, and their latest fault."""
    job = MachineStatusStream(spark, create_scratch_folder(spark, "status"))
    return replay(job, read_feeds(spark, data_dir), "received_at", close=True)


def stream_fault_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count faults and affected machines per cause over a one-hour sliding window."""
    job = FaultCountStream(spark, create_scratch_folder(spark, "fault-counts"))
    return replay(
        job, [read_table(spark, data_dir, "error_events")], "received_at", close=True
    )


def stream_alarm_floods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of ten or more errors on one machine."""
    job = AlarmFloodStream(spark, create_scratch_folder(spark, "floods"))
    return replay(
        job, [read_table(spark, data_dir, "error_events")], "received_at", close=True
    )


def stream_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecasts after replaying all stored outages in append order."""
    job = ForecastStream(
        spark, create_scratch_folder(spark, "forecast"), period="month"
    )
    return replay(job, [read_table(spark, data_dir, "downtime_history")], "seq")


def monitor_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the collect, measure and forecast stages over all polls and return the forecasts."""
    job = Monitor(
        spark,
        create_scratch_folder(spark, "monitor"),
        list(read_log_types(spark, data_dir)),
    )
    return replay(
        job, [read_table(spark, data_dir, "log_copies")], "polled_at", deliveries=2
    )
