"""Queries on the collected log lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.analytics import logs, measurement
from faultlog.operators import events
from faultlog.plans import forecast, measure
from faultlog.runtime.scratch import create_scratch_folder
from faultlog.sources.tables import read_log_types, read_table


def logs_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fleet's latest measured fault and its estimated downtime from raw logs."""
    return forecast.logs_to_report(
        _lines(spark, data_dir), create_scratch_folder(spark, "report")
    )


def logs_to_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the closed outages in the logs and store them as a history by cause."""
    history = measure.logs_to_downtime(
        _lines(spark, data_dir), create_scratch_folder(spark, "measure")
    )
    return history.drop("file_name", "line_id")


def filter_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines that mention an error, across all files."""
    return events.filter_error_lines(_lines(spark, data_dir)).distinct()


def filter_resume_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct lines that mention a resume, across all files."""
    return events.filter_resume_lines(_lines(spark, data_dir)).distinct()


def extract_error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each error line's timestamp, cause and level, and flag whether it is measurable."""
    return events.extract_error_events(_lines(spark, data_dir))


def extract_resume_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each machine's resume timestamps from its treatment logs."""
    return events.extract_resume_events(_lines(spark, data_dir))


def log_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each file for duplicate, unreadable and out-of-order lines and missing timestamps."""
    return logs.log_quality_audit(_lines(spark, data_dir))


def subsystem_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log volume and error rate per subsystem and day."""
    return logs.subsystem_error_rates(
        _lines(spark, data_dir), read_log_types(spark, data_dir)
    )


def multiline_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each timestamped line and its continuation lines into one log record."""
    return logs.multiline_records(_lines(spark, data_dir))


def error_context_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each error with the five preceding lines from the same machine."""
    return logs.error_context_lines(_lines(spark, data_dir))


def log_silence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of over twelve hours in each machine's logs."""
    return logs.log_silence_gaps(_lines(spark, data_dir))


def message_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often, how widely and when each message template appears."""
    return logs.message_templates(_lines(spark, data_dir))


def approx_frequent_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the messages that each account for at least 1% of the log volume."""
    return logs.approx_frequent_messages(_lines(spark, data_dir))


def warning_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often a warning precedes each fault code, and its lead time."""
    return logs.warning_lead_times(_lines(spark, data_dir))


def sample_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of twenty error lines per cause."""
    return logs.sample_error_lines(_lines(spark, data_dir))


def machine_clock_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far each machine's clock runs ahead of the collector's."""
    return measurement.machine_clock_skew(_lines(spark, data_dir))


def doubtful_resume_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the downtime missed per cause due to false resume matches such as "presumed"."""
    return measurement.doubtful_resume_impact(_lines(spark, data_dir))


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_lines")
