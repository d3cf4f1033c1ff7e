"""Queries that evaluate the standard forecast or fit other models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.models import (
    anomalies,
    clusters,
    evaluation,
    missing_causes,
    patterns,
    pooled,
    risk,
    robust,
    weibull,
)
from faultlog.sources.tables import read_table


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each cause's model on the last 20% of its history."""
    return evaluation.holdout_evaluation(_read_history(spark, data_dir))


def window_length_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare holdout errors for rolling windows of 3, 5, 10 and 20 outages."""
    return evaluation.window_length_sweep(_read_history(spark, data_dir))


def walk_forward_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each outage's downtime using only earlier outages."""
    return evaluation.walk_forward_backtest(_read_history(spark, data_dir)).drop(
        "prev_mean"
    )


def monthly_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly backtest errors against the rolling mean baseline."""
    return evaluation.monthly_forecast_accuracy(_read_history(spark, data_dir))


def next_outage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the duration of each cause's next outage, with a standard error."""
    return evaluation.next_outage_forecast(_read_history(spark, data_dir))


def robust_downtime_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a robust linear regression per cause, so that very long outages do not dominate."""
    return robust.robust_downtime_models(_read_history(spark, data_dir))


def fault_interval_weibull(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Weibull distribution to the time between occurrences of each cause."""
    return weibull.fault_interval_weibull(_read_history(spark, data_dir))


def pooled_downtime_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict downtimes for the last sixty days with one fleet-wide model."""
    machines = read_table(spark, data_dir, "machines")
    return pooled.pooled_downtime_model(_read_history(spark, data_dir), machines)


def long_outage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each outage in the last sixty days exceeds 30 minutes."""
    machines = read_table(spark, data_dir, "machines")
    return pooled.long_outage_classifier(_read_history(spark, data_dir), machines)


def next_day_fault_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each machine's daily fault risk for the last three days from earlier logs."""
    return risk.next_day_fault_risk(read_table(spark, data_dir, "log_lines"))


def machine_fault_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group machines into up to six clusters by their fault distribution across subsystems."""
    return clusters.machine_fault_clusters(read_table(spark, data_dir, "error_events"))


def infer_missing_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a cause for each error line that has no fault code."""
    return missing_causes.infer_missing_causes(read_table(spark, data_dir, "log_lines"))


def mine_log_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each log line with the learned pattern that it matches."""
    return patterns.mine_log_patterns(read_table(spark, data_dir, "log_lines"))


def log_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily anomaly score for each machine's message distribution."""
    return anomalies.log_anomaly_scores(read_table(spark, data_dir, "log_lines"))


def _read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "downtime_history")
