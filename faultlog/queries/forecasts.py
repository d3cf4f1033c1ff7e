"""Queries for each step of the standard forecast, and for the reports built from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.models.evaluation import HOLDOUT_RATIO
from faultlog.operators import forecast, report
from faultlog.operators.ordered import position, lag_value
from faultlog.plans import forecast as jobs
from faultlog.runtime.scratch import create_scratch_folder
from faultlog.sources import reports
from faultlog.sources.tables import read_table


def lag_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored outage with the previous downtime for its cause."""
    return forecast.lag_downtime(_read_history(spark, data_dir))


def rolling_mean_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous downtime and the mean of the previous five, per cause, to each outage."""
    return forecast.rolling_mean_downtime(
        _read_history(spark, data_dir),
        event_no=position(),
        prev_downtime=lag_value("downtime_min"),
    ).select(
        "seq",
        "cause",
        "event_ts",
        "downtime_min",
        "event_no",
        "prev_downtime",
        "prev_mean",
    )


def select_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages that have a feature value, along with that value."""
    return forecast.select_training_rows(_build_features(spark, data_dir))


def count_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training rows available for each cause."""
    return forecast.count_training_rows(_build_features(spark, data_dir))


def split_train_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 80% of each cause's training rows."""
    return forecast.split_train_prefix(
        select_training_rows(spark, data_dir), HOLDOUT_RATIO
    )


def fit_downtime_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and store one linear regression model per cause."""
    return jobs.store_models(
        _read_history(spark, data_dir), create_scratch_folder(spark, "models")
    )


def latest_event_per_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp and feature value of each cause's latest outage."""
    return forecast.latest_event_per_cause(_build_features(spark, data_dir))


def predict_downtime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each cause's latest outage with that cause's model."""
    features = _build_features(spark, data_dir)
    models = forecast.fit_downtime_models(features)
    return forecast.predict_downtime(models, forecast.latest_event_per_cause(features))


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast for the cause of the latest outage in the stored history."""
    return report.latest_forecast(_forecasts(spark, data_dir))


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each cause's forecast as report text."""
    return report.format_report(_forecasts(spark, data_dir))


def write_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the one-row CSV report for the latest fault, and read it back."""
    latest = report.format_report(latest_forecast(spark, data_dir))
    return reports.scan_report(
        spark, reports.write_report(latest, create_scratch_folder(spark, "report"))
    )


def recent_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the forecasts, and return the status page's five most recent causes."""
    page = jobs.publish_status_page(
        _forecasts(spark, data_dir), create_scratch_folder(spark, "page")
    )
    return page.selectExpr(
        "position",
        "cause AS error_type",
        "event_ts",
        "predicted_min",
        "downtime AS time_estimate",
    )


def history_to_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast downtime per cause from the CSV histories of the whole fleet."""
    files = read_table(spark, data_dir, "history_files")
    return jobs.history_to_forecasts(files, create_scratch_folder(spark, "forecasts"))


def history_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the forecast for each machine's latest fault, using its own CSV histories."""
    files = read_table(spark, data_dir, "history_files")
    return jobs.history_to_report(files, create_scratch_folder(spark, "reports"))


def extend_history_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast downtime per machine and cause from both CSV histories and logged outages."""
    return jobs.extend_history_and_forecast(
        read_table(spark, data_dir, "history_files"),
        read_table(spark, data_dir, "log_lines"),
        create_scratch_folder(spark, "extended"),
    )


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "downtime_history")


def _build_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.rolling_mean_downtime(_read_history(spark, data_dir))


def _forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.history_to_forecasts(_read_history(spark, data_dir))
