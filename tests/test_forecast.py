"""Test the standard forecast against expected values computed with exact fractions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from faultlog.operators.forecast import history_to_forecasts
from faultlog.operators.forecast_summaries import (
    forecast_from_summaries,
    summarise_periods,
)
from faultlog.operators.report import format_report, latest_forecast, recent_forecasts
from tests.support import assert_same_rows, at, frame, collect_rows

# Maps each test case to its chronological downtimes and expected forecast.
KNOWN_SERIES = {
    "falling line": ([1, 1, 2, 2, 1, 2, 3, 2, 3, 1, 2, 1, 3, 1, 2, 2], 437 / 206),
    "one training row": ([1, 1, 2, 2, 2, 2], 2.0),
    "rising line": ([3, 1, 2, 2, 3, 4, 3, 4], 53 / 14),
    "outlier": ([5, 6, 5, 20, 3, 4, 11, 173], 7069 / 42),
    "exact fit": ([20, 28, 26, 18, 18, 25, 27], 27.0),
    "constant feature": ([20, 27, 25, 20, 19, 20, 21], 20.5),
    "ordinary": ([30, 26, 15, 21, 15, 21, 19, 20, 21], 20.1455223880597),
    "too short": ([1, 2, 3, 4, 5], None),
}


@pytest.fixture(scope="module")
def history(spark):
    rows = [
        (100 * series_index - step, 1, cause, at(600 * step), float(value))
        for series_index, (cause, (values, _)) in enumerate(KNOWN_SERIES.items())
        for step, value in enumerate(values)
    ]
    incomplete_rows = [
        (901, 1, "ordinary", at(3001), float("nan")),
        (902, 1, "ordinary", None, 5.0),
    ]
    return frame(spark, "downtime_history", rows + incomplete_rows)


def test_forecasts_match_known_values(history):
    expected = [
        (cause, len(values), forecast)
        for cause, (values, forecast) in KNOWN_SERIES.items()
    ]
    assert_same_rows(history_to_forecasts(history).drop("event_ts"), expected)


def test_model_trained_on_prefix_scores_last_row(history):
    values = np.array(KNOWN_SERIES["falling line"][0])
    rolling_means = np.convolve(values, np.ones(3) / 3, "valid")[:-1]
    expected = np.polyval(
        np.polyfit(rolling_means[:6], values[3:9], 1), rolling_means[-1]
    )
    forecasts = dict(
        collect_rows(history_to_forecasts(history, 3, 0.5), "cause", "predicted_min")
    )
    assert forecasts["falling line"] == pytest.approx(expected)
    assert forecasts["too short"] == 4


@pytest.mark.parametrize("settings", [{"window": 0}, {"ratio": 0}, {"ratio": 1.5}])
def test_invalid_settings_raise_value_error(history, settings):
    with pytest.raises(ValueError, match="must"):
        history_to_forecasts(history, **settings)


@pytest.mark.parametrize("window", [1, 5])
def test_forecasts_from_daily_summaries_match_full_history(history, window):
    summaries = summarise_periods(
        history.withColumn("period", F.to_date("event_ts")), window
    )
    expected = collect_rows(history_to_forecasts(history, window))
    assert_same_rows(forecast_from_summaries(summaries, window), expected)


def test_report_sorts_by_timestamp_then_cause_ignoring_downtime(spark):
    rows = [("b", at(150), 1.5), ("a", at(150), None), ("c", at(0), 99.0)]
    forecasts = frame(
        spark, "cause string, event_ts timestamp_ntz, predicted_min double", rows
    )
    assert collect_rows(recent_forecasts(forecasts, 2), "position", "cause") == [
        (1, "a"),
        (2, "b"),
    ]
    assert format_report(latest_forecast(forecasts), display=True).first().asDict() == {
        "Error Type": "a",
        "Time - Estimate downtime": "2024-03-10 02:30:00 - n/a",
    }
