"""Incrementally update forecasts and the report as outages arrive."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.operators.forecast import TIME_ORDER, WINDOW
from faultlog.operators.forecast_summaries import (
    SUMMARY_SCHEMA,
    forecast_from_summaries,
    summarise_periods,
)
from faultlog.operators.history import drop_incomplete_events
from faultlog.operators.lookup import join_lookup
from faultlog.operators.report import mark_reported
from faultlog.plans.forecast import publish_latest
from faultlog.runtime.scratch import materialize
from faultlog.sources.layouts import BY_CAUSE_BUCKET, by_event_period, forecast_table
from faultlog.sources.store import Table
from faultlog.sources.tables import SCHEMAS
from faultlog.streaming.job import BatchwiseJob, get_latest_versions


class IncrementalForecasts:
    """Maintains forecasts and the report for a growing history table partitioned by period only.

    A refresh recomputes summaries only for the causes and periods that changed, and reuses the
    stored summaries for the rest. It appends new versions of the affected summaries and forecasts
    without rewriting anything else.
    """

    def __init__(
        self,
        history: Table,
        dest: str,
        window: int = WINDOW,
        order: Sequence[str] = TIME_ORDER,
    ):
        self.history = history
        self.dest = dest
        self.window = window
        self.order = order
        base_table = forecast_table(history.spark, dest)
        self._forecasts = replace(
            base_table, schema=f"{base_table.schema}, batch_id bigint"
        )
        schema = f"{SUMMARY_SCHEMA}, batch_id bigint"
        path = f"{dest}/period_summaries"
        self._summaries = Table(
            history.spark, path, schema, BY_CAUSE_BUCKET, sort_by=["cause"]
        )

    def read(self) -> DataFrame:
        """Return each cause's forecast, with ``is_reported`` flagging the one in the report."""
        return mark_reported(self._current())

    def refresh(self, changed_df: DataFrame, batch_id: int) -> None:
        """Idempotently refresh the forecasts affected by inserted or updated history rows."""
        (period,) = (
            F.expr(sql).alias("period") for sql in self.history.partitions.values()
        )
        version = F.lit(batch_id).cast("bigint").alias("batch_id")
        changed_keys_df = changed_df.select("cause", period).distinct()
        history_df = self.history.read_near(changed_df).select("*", period)
        affected_df = join_lookup(
            history_df, changed_keys_df, changed_keys_df.columns, "left_semi"
        )
        new_summaries_df = summarise_periods(affected_df, self.window, self.order)
        new_summaries_df = materialize(new_summaries_df.select("*", version))
        self._summaries.append_and_fold(new_summaries_df, _get_latest_summaries)

        causes_df = new_summaries_df.select("cause").distinct()
        summaries_df = join_lookup(
            self._summaries.read_near(new_summaries_df),
            causes_df,
            ["cause"],
            "left_semi",
        )
        forecasts_df = forecast_from_summaries(
            _get_latest_summaries(summaries_df), self.window
        )
        self._forecasts.append_and_fold(
            forecasts_df.select("*", version), _get_latest_forecasts
        )
        publish_latest(self._current(), self.dest)

    def _current(self) -> DataFrame:
        return _get_latest_forecasts(self._forecasts.read()).drop("batch_id")


class ForecastStream(BatchwiseJob):
    """Appends outages of any age to the history and refreshes affected forecasts. Source: outages.

    A batch rereads its causes in each affected ``period``, so use ``day`` for a live feed and
    ``month`` for a backfill. Neither ``period`` nor ``window`` can change once the history exists.
    """

    def __init__(
        self, spark: SparkSession, dest: str, window: int = WINDOW, period: str = "day"
    ):
        super().__init__(spark, dest)
        schema = SCHEMAS["downtime_history"]
        self.history = Table(
            spark, f"{dest}/history", schema, by_event_period(period), ["cause"]
        )
        self._live = IncrementalForecasts(self.history, dest, window)

    def result(self) -> DataFrame:
        return self._live.read()

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        outages_df = drop_incomplete_events(batch_df)
        self.history.append_batch(outages_df, ["seq"])
        self._live.refresh(outages_df, batch_id)


def _get_latest_summaries(summaries: DataFrame) -> DataFrame:
    return get_latest_versions(summaries, "cause", "period")


def _get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    return get_latest_versions(forecasts, "cause")
