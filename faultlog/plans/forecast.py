"""Forecast and report: build and publish downtime forecasts from histories or raw logs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.operators import forecast, history_files
from faultlog.operators.forecast import TRAIN_RATIO, WINDOW
from faultlog.operators.history import drop_incomplete_events
from faultlog.operators.matching import BY_MACHINE
from faultlog.operators.report import (
    PAGE_HEADINGS,
    PAGE_ROWS,
    format_report,
    latest_forecast,
    recent_forecasts,
    report_text,
)
from faultlog.plans.measure import logs_to_downtime, measure_outages
from faultlog.runtime.scratch import materialize, scratch_scope
from faultlog.runtime.sizing import repartition_across_cores
from faultlog.sources.layouts import BY_CAUSE_BUCKET, forecast_table
from faultlog.sources.reports import scan_report, write_machine_reports, write_report
from faultlog.sources.store import Table

_PER_MACHINE = ("machine_id", "cause")
_IN_FILE_ORDER = ("event_ts", "file_id", "row_no")


def model_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of per-cause linear models, with the last outage's timestamp and feature."""
    schema = (
        "cause string, n_train bigint, slope double, intercept double, last_ts timestamp_ntz, "
        "last_x double"
    )
    return Table(spark, f"{dest}/models", schema)


def rejected_history_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of rows and files rejected by the last run, with the reason for each.

    ``row_no`` is null when the entire file was rejected.
    """
    schema = (
        "file_id bigint, machine_id bigint, file_name string, problem string, row_no bigint, "
        "date_text string, downtime_text string"
    )
    return Table(spark, f"{dest}/rejected_history", schema)


def extended_history_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of outages from CSV histories and logs.

    ``is_new`` flags outages from logs, and ``seq`` is the position in the source file.
    """
    schema = (
        "machine_id bigint, cause string, event_ts timestamp_ntz, downtime_min double, "
        "is_new boolean, file_name string, file_id bigint, seq bigint, line_id bigint"
    )
    sort_cols = ("cause", "machine_id", "event_ts")
    return Table(
        spark, f"{dest}/extended_history", schema, BY_CAUSE_BUCKET, sort_by=sort_cols
    )


def page_table(spark: SparkSession, dest: str) -> Table:
    """Return the status page's CSV table, with display headings and the most recent rows first."""
    schema = ", ".join(f"`{heading}` string" for heading in PAGE_HEADINGS.values())
    return Table(spark, f"{dest}/page", schema, file_format="csv")


def load_history_files(files: DataFrame, dest: str) -> DataFrame:
    """Parse history files once, write rejected records to ``dest``, and return all data rows."""
    rows = materialize(
        history_files.parse_history_files(repartition_across_cores(files, "file_id"))
    )
    rejected = history_files.find_invalid_history_rows(rows).unionByName(
        history_files.find_invalid_history_files(files), allowMissingColumns=True
    )
    rejected_history_table(files.sparkSession, dest).replace(rejected)
    return rows


def store_models(history: DataFrame, dest: str, window: int = WINDOW) -> DataFrame:
    """Fit one model per cause, overwrite the model table at ``dest`` and return it."""
    models = model_table(history.sparkSession, dest)
    models.replace(
        forecast.fit_downtime_models(forecast.rolling_mean_downtime(history, window))
    )
    return models.read()


def publish_latest(forecasts: DataFrame, dest: str) -> DataFrame:
    """Overwrite the report at ``dest`` with the latest fault, and return that forecast."""
    latest = latest_forecast(forecasts)
    write_report(format_report(latest), dest)
    return latest


@scratch_scope()
def history_to_forecasts(
    files: DataFrame, dest: str, window: int = WINDOW, ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Forecast downtime per cause from all machines' CSV histories, and store the forecasts."""
    history = load_history_files(files, dest)
    forecasts = forecast_table(files.sparkSession, dest)
    forecasts.replace(
        forecast.history_to_forecasts(history, window, ratio, order=_IN_FILE_ORDER)
    )
    return forecasts.read()


def history_to_report(
    files: DataFrame, dest: str, window: int = WINDOW, ratio: float = TRAIN_RATIO
) -> DataFrame:
    """Report the forecast for each machine's latest fault, using only that machine's histories.

    Overwrites ``<dest>/reports`` with one ``machine_id=<id>`` partition per machine.
    """
    history = load_history_files(files, dest)
    forecasts = forecast.history_to_forecasts(
        history, window, ratio, _PER_MACHINE, _IN_FILE_ORDER
    )
    latest = latest_forecast(forecasts, per=BY_MACHINE).drop("n_events")
    reports = materialize(latest.withColumn("downtime", report_text()))
    write_machine_reports(reports, f"{dest}/reports")
    return reports


@scratch_scope()
def logs_to_report(
    lines: DataFrame,
    dest: str,
    log_format: LogFormat = STANDARD_FORMAT,
    match_keys: Sequence[str] = BY_MACHINE,
    window: int = WINDOW,
    ratio: float = TRAIN_RATIO,
) -> DataFrame:
    """Report the fleet's latest measured fault and its predicted downtime from raw log lines.

    Writes ``rejected_lines``, ``history``, ``forecasts`` and ``report`` under ``dest``.
    """
    history = logs_to_downtime(lines, dest, log_format, match_keys)
    # Lines read from a folder are numbered per file, so use the file key as a tiebreaker.
    sort_cols = (*forecast.TIME_ORDER, "machine_id", "file_name")
    forecasts = forecast_table(lines.sparkSession, dest)
    forecasts.replace(
        forecast.history_to_forecasts(history, window, ratio, order=sort_cols)
    )
    return publish_latest(forecasts.read(), dest).drop("n_events")


def extend_history_and_forecast(
    files: DataFrame,
    lines: DataFrame,
    dest: str,
    log_format: LogFormat = STANDARD_FORMAT,
    window: int = WINDOW,
) -> DataFrame:
    """Extend each machine's CSV histories with outages from its logs, and forecast from both."""
    csv_outages = drop_incomplete_events(load_history_files(files, dest)).withColumns(
        {"is_new": F.lit(False), "seq": F.col("row_no"), "line_id": F.col("row_no")}
    )
    log_outages = measure_outages(lines, dest, log_format).withColumn(
        "is_new", F.lit(True)
    )
    sort_cols = ("is_new", "event_ts", "file_id", "seq", "file_name")
    table = extended_history_table(files.sparkSession, dest)
    key_cols = [*_PER_MACHINE, "is_new", "event_ts", "file_id", "file_name", "line_id"]
    table.append_missing(
        csv_outages.unionByName(log_outages, allowMissingColumns=True), key_cols
    )

    features = forecast.rolling_mean_downtime(
        table.read(), window, _PER_MACHINE, sort_cols
    )
    count_exprs = F.expr("count_if(NOT is_new) AS n_old"), F.expr(
        "count_if(is_new) AS n_new"
    )
    models = forecast.fit_downtime_models(
        features, _PER_MACHINE, sort_cols, also=count_exprs
    )
    return forecast.score_last_rows(models).select(
        *_PER_MACHINE, "n_old", "n_new", "event_ts", "predicted_min"
    )


def publish_status_page(
    forecasts: DataFrame, dest: str, k: int = PAGE_ROWS
) -> DataFrame:
    """Write all forecasts to the report, and the ``k`` most recent to the status page table.

    Returns the page's forecasts with their ``position`` and the report's ``downtime`` text.
    """
    spark = forecasts.sparkSession
    table = forecast_table(spark, dest)
    table.replace(forecasts)
    forecasts = table.read()
    report = scan_report(spark, write_report(format_report(forecasts), dest))

    # The report truncates to whole seconds, so sort by the forecasts' full-precision timestamps.
    page = recent_forecasts(report.join(forecasts, "cause"), k)
    page_table(spark, dest).replace(page.withColumnsRenamed(PAGE_HEADINGS))
    return page
