"""Forecast downtime per cause by linear regression on the rolling mean of previous downtimes.

A *series* is a group of rows partitioned by the ``by`` columns and sorted by the ``order`` columns.
The default is a cause's outages across all machines, by timestamp and then sequence number. Large
histories are sampled before sorting, so they should be read from a stored table.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.functions.columns import ColumnOrName, as_column
from faultlog.functions.regression import LinearFit, predict_linear
from faultlog.operators.history import drop_incomplete_events, project_history
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import (
    Lookback,
    WindowAggregate,
    with_window_columns,
    group_sum,
    position,
    lag_value,
    trailing_mean,
)

# Rolling window size in outages, and the fraction of each series used for training.
WINDOW = 5
TRAIN_RATIO = 1.0

BY_CAUSE = ("cause",)
TIME_ORDER = ("event_ts", "seq")


def with_series_columns(
    history: DataFrame,
    by: Sequence[str] = BY_CAUSE,
    order: Sequence[str] = TIME_ORDER,
    **columns: WindowAggregate | Lookback,
) -> DataFrame:
    """Drop incomplete rows, then compute the window ``columns`` over each series."""
    series = drop_incomplete_events(project_history(history, [*by, *order]))
    return with_window_columns(series, by, order, cheap_to_reread=True, **columns)


def lag_downtime(
    history: DataFrame,
    n: int = 1,
    by: Sequence[str] = BY_CAUSE,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Add ``prev_downtime``: the downtime ``n`` outages earlier in the series."""
    return with_series_columns(
        history, by, order, prev_downtime=lag_value("downtime_min", n)
    )


def rolling_mean_downtime(
    history: DataFrame,
    window: int = WINDOW,
    by: Sequence[str] = BY_CAUSE,
    order: Sequence[str] = TIME_ORDER,
    **extra_columns: WindowAggregate | Lookback,
) -> DataFrame:
    """Add the feature ``prev_mean``: the mean of the previous ``window`` downtimes.

    It is null until the window is full. ``extra_columns`` are computed in the same pass.
    """
    if window < 1:
        raise ValueError(f"The window must hold at least one outage, not {window}.")
    return with_series_columns(
        history,
        by,
        order,
        **extra_columns,
        prev_mean=trailing_mean("downtime_min", window),
    )


def select_training_rows(features: DataFrame) -> DataFrame:
    """Drop the leading rows of each series, where ``prev_mean`` is null."""
    return features.filter("prev_mean IS NOT NULL")


def count_training_rows(features: DataFrame, by: Sequence[str] = BY_CAUSE) -> DataFrame:
    """Count the rows usable for training in each series, as ``n_train``."""
    return features.groupBy(*by).agg(F.expr("count(prev_mean) AS n_train"))


def train_prefix_length(n_usable: ColumnOrName, ratio: float) -> Column:
    """Return the training set size, ``floor(ratio * n_usable)``, using exact decimal arithmetic."""
    if not 0 < ratio <= 1:
        raise ValueError(
            f"The training ratio must be above 0 and at most 1, not {ratio}."
        )
    return F.floor(as_column(n_usable) * F.lit(Decimal(str(ratio)))).cast("bigint")


def split_train_prefix(
    df: DataFrame,
    ratio: float = TRAIN_RATIO,
    by: Sequence[str] = BY_CAUSE,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Keep the first ``ratio`` of each series' rows, rounded down, without random sampling."""
    if ratio == 1:
        return df
    numbered_df = with_window_columns(
        df, by, order, _number=position(), _size=group_sum(F.lit(1))
    )
    train_df = numbered_df.filter(
        F.col("_number") <= train_prefix_length("_size", ratio)
    )
    return train_df.drop("_number", "_size")


def fit_downtime_models(
    features: DataFrame,
    by: Sequence[str] = BY_CAUSE,
    order: Sequence[str] = TIME_ORDER,
    also: Sequence[Column] = (),
) -> DataFrame:
    """Fit a least-squares regression of downtime on non-null ``prev_mean`` for each series.

    Returns ``n_events``, ``n_train``, ``slope`` and ``intercept`` (null without training rows),
    ``last_ts`` and ``last_x`` from the last input row, and any extra aggregates in ``also``.
    """
    fit = LinearFit.aggregate("prev_mean", "downtime_min")
    last_row = _last_row(order)
    return features.groupBy(*by).agg(
        F.expr("count(*) AS n_events"),
        F.expr("count(prev_mean) AS n_train"),
        fit.slope.alias("slope"),
        fit.intercept.alias("intercept"),
        last_row["event_ts"].alias("last_ts"),
        last_row["prev_mean"].alias("last_x"),
        *also,
    )


def score_last_rows(models: DataFrame) -> DataFrame:
    """Add the last row's ``event_ts`` and fitted value, ``predicted_min``, to each model."""
    return models.withColumns(
        {"event_ts": F.col("last_ts"), "predicted_min": predict_linear("last_x")}
    )


def latest_event_per_cause(
    features: DataFrame, by: Sequence[str] = BY_CAUSE, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Return each series' row count, and the timestamp and feature of its last row."""
    last_row = _last_row(order)
    return features.groupBy(*by).agg(
        F.expr("count(*) AS n_events"),
        last_row["event_ts"].alias("event_ts"),
        last_row["prev_mean"].alias("prev_mean"),
    )


def predict_downtime(
    models: DataFrame, features: DataFrame, by: Sequence[str] = BY_CAUSE
) -> DataFrame:
    """Add ``predicted_min`` to each feature row using its series' model; null if there is none."""
    joined_df = join_lookup(
        features, models.select(*by, "slope", "intercept"), by, "left"
    )
    return joined_df.select(
        *features.columns, predict_linear("prev_mean").alias("predicted_min")
    )


def history_to_forecasts(
    history: DataFrame,
    window: int = WINDOW,
    ratio: float = TRAIN_RATIO,
    by: Sequence[str] = BY_CAUSE,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Predict the downtime of each series' latest fault from the preceding faults.

    Returns ``n_events``, the latest fault's ``event_ts``, and ``predicted_min``. A series too
    short to fit a model is kept with a null prediction, so its fault can still be reported.
    """
    features = rolling_mean_downtime(history, window, by, order)
    if ratio == 1:
        # Training includes the last row, so one aggregation yields the model and the row to score.
        forecasts = score_last_rows(fit_downtime_models(features, by, order))
    else:
        train_df = split_train_prefix(select_training_rows(features), ratio, by, order)
        latest_df = latest_event_per_cause(features, by, order)
        forecasts = predict_downtime(
            fit_downtime_models(train_df, by, order), latest_df, by
        )
    return forecasts.select(*by, "n_events", "event_ts", "predicted_min")


def _last_row(order: Sequence[str]) -> Column:
    return F.max_by(F.struct("event_ts", "prev_mean"), F.struct(*order))
