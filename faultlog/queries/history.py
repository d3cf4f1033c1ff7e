"""Queries that read, validate, maintain and summarise downtime histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.analytics import downtime
from faultlog.operators import files, history, history_files
from faultlog.plans import maintain
from faultlog.plans.forecast import load_history_files
from faultlog.runtime.scratch import create_scratch_folder
from faultlog.sources.tables import read_table


def filter_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files in the history folders that match the event history naming pattern."""
    return files.filter_event_files(_files(spark, data_dir)).drop("content")


def extract_cause_from_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cause from each history file's name."""
    return files.extract_cause_from_file(filter_event_files(spark, data_dir))


def normalize_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each history row's raw date string and parsed timestamp."""
    rows = history_files.extract_raw_history_rows(_files(spark, data_dir))
    return history_files.normalize_event_times(
        rows.select("file_id", "row_no", "date_text")
    )


def scan_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the histories as files, one folder per machine, and read them back as typed rows."""
    dest = create_scratch_folder(spark, "histories")
    landed = maintain.land_history_files(_files(spark, data_dir), f"{dest}/landing")
    rows = load_history_files(landed, dest)
    return rows.select(
        "file_id", "row_no", "machine_id", "cause", "event_ts", "downtime_min"
    )


def validate_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each history file is usable for forecasting, and report validation errors."""
    return history_files.validate_history_files(_files(spark, data_dir))


def project_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the columns used for forecasting from the stored history."""
    return history.project_history(_read_history(spark, data_dir))


def drop_incomplete_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored outages that have a timestamp and a finite downtime."""
    return history.drop_incomplete_events(_read_history(spark, data_dir))


def union_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the CSV histories with the stored history, and write the result to one table."""
    dest = create_scratch_folder(spark, "union")
    return maintain.combine_histories(
        _files(spark, data_dir), _read_history(spark, data_dir), dest
    )


def compact_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the stored history to one row per outage."""
    dest = create_scratch_folder(spark, "compact")
    maintain.add_to_compacted_history(_read_history(spark, data_dir), dest)
    return maintain.compact_history(spark, dest)


def export_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export one CSV file per cause, then read the files back and summarise them."""
    dest = create_scratch_folder(spark, "export")
    maintain.export_event_history(_read_history(spark, data_dir), dest)
    return maintain.describe_export(spark, dest)


def cause_downtime_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank causes by total downtime, with cumulative shares."""
    return downtime.cause_downtime_pareto(_read_history(spark, data_dir))


def fleet_downtime_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate downtime by site, model and month, with all subtotals."""
    machines = read_table(spark, data_dir, "machines")
    return downtime.fleet_downtime_rollup(_read_history(spark, data_dir), machines)


def monthly_downtime_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly trend in typical downtime for each cause."""
    return downtime.monthly_downtime_trend(_read_history(spark, data_dir))


def downtime_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outages that are abnormally long for their cause."""
    return downtime.downtime_outliers(_read_history(spark, data_dir))


def worst_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten machines per model by downtime above that expected for their faults."""
    machines = read_table(spark, data_dir, "machines")
    return downtime.worst_machines(_read_history(spark, data_dir), machines)


def approx_downtime_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cause's typical and worst-case downtime as approximate percentiles."""
    return downtime.approx_downtime_quantiles(_read_history(spark, data_dir))


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_files")


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "downtime_history")
