"""Accuracy evaluation for the standard forecast, and standard errors for next-outage predictions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlog.functions.regression import LinearFit, predict_linear
from faultlog.operators.forecast import (
    BY_CAUSE,
    TIME_ORDER,
    WINDOW,
    with_series_columns,
    fit_downtime_models,
    rolling_mean_downtime,
    select_training_rows,
    train_prefix_length,
)
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import (
    with_window_columns,
    group_sum,
    position,
    lag_value,
    running_sum,
    trailing_mean,
)
from faultlog.runtime.scratch import materialize_if_large

HOLDOUT_RATIO = 0.8
SWEPT_WINDOWS = (3, 5, 10, 20)

_EPSILON_MINUTES = 1e-6


def holdout_evaluation(
    history: DataFrame, window: int = WINDOW, train_ratio: float = HOLDOUT_RATIO
) -> DataFrame:
    """Train on the first ``train_ratio`` of each cause's rows and evaluate on the rest.

    ``baseline_mae`` is the error of the rolling mean itself, which the model should beat.
    """
    return _compute_holdout_errors(history, [window], train_ratio).drop("window_size")


def window_length_sweep(
    history: DataFrame,
    windows: Sequence[int] = SWEPT_WINDOWS,
    train_ratio: float = HOLDOUT_RATIO,
) -> DataFrame:
    """Compare window lengths on the same holdout set.

    ``is_best`` flags the window with the lowest MAE per cause; ties go to the shortest window.
    """
    cause_window = Window.partitionBy("cause")
    has_min_mae = F.col("mae") - F.col("least_mae") <= _EPSILON_MINUTES
    best_size = F.min(F.when(has_min_mae, F.col("window_size"))).over(cause_window)
    return (
        _compute_holdout_errors(history, windows, train_ratio)
        .withColumn("least_mae", F.min("mae").over(cause_window))
        .withColumn("is_best", F.col("window_size") == best_size)
        .select("cause", "window_size", "n_train", "n_test", "mae", "is_best")
    )


def walk_forward_backtest(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Predict each outage's downtime with a model fitted only on earlier outages.

    All fits are computed from running sums in one pass. Values are centred on the cause's first
    feature value, which keeps the sums precise enough to distinguish a constant feature from noise.
    """
    # ``before_window`` is null only for the first training row of each cause.
    features = rolling_mean_downtime(
        history, window, before_window=lag_value("seq", window + 1)
    )
    train = materialize_if_large(select_training_rows(features))
    origins = train.filter("before_window IS NULL").selectExpr(
        "cause", "prev_mean AS origin"
    )
    centred = join_lookup(train, origins, BY_CAUSE).selectExpr(
        "*", "prev_mean - origin AS x", "downtime_min - origin AS y"
    )
    terms = {
        "n_train": "1",
        "sum_x": "x",
        "sum_y": "y",
        "sum_xx": "x * x",
        "sum_xy": "x * y",
    }
    prior_sums = {
        name: running_sum(F.expr(term), inclusive=False) for name, term in terms.items()
    }
    fit = LinearFit(
        mean_x=F.expr("origin + sum_x / n_train"),
        mean_y=F.expr("origin + sum_y / n_train"),
        var_x=F.expr("(sum_xx - sum_x * sum_x / n_train) / n_train"),
        cov_xy=F.expr("(sum_xy - sum_x * sum_y / n_train) / n_train"),
    )
    predicted = fit.mean_y + fit.slope * F.expr("x - sum_x / n_train")
    return (
        with_window_columns(
            centred, BY_CAUSE, TIME_ORDER, cheap_to_reread=True, **prior_sums
        )
        .filter("n_train > 0")
        .withColumn("predicted_min", predicted)
        .select(
            "seq",
            "cause",
            "event_ts",
            "downtime_min",
            "prev_mean",
            "n_train",
            "predicted_min",
        )
    )


def monthly_forecast_accuracy(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Aggregate backtest errors by month across all causes to monitor forecast accuracy.

    ``bias_min`` is positive when the model overpredicts. ``baseline_mae`` is the error of the
    rolling mean itself, and ``n_negative`` counts negative predictions.
    """
    return (
        walk_forward_backtest(history, window)
        .groupBy(F.expr("trunc(date(event_ts), 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("avg(abs(predicted_min - downtime_min)) AS mae"),
            F.expr("avg(abs(prev_mean - downtime_min)) AS baseline_mae"),
            F.expr("avg(predicted_min - downtime_min) AS bias_min"),
            F.expr(f"count_if(predicted_min < -{_EPSILON_MINUTES}) AS n_negative"),
        )
    )


def next_outage_forecast(history: DataFrame, window: int = WINDOW) -> DataFrame:
    """Predict the downtime of each cause's next outage, with the prediction's standard error.

    The error is null with fewer than three training rows or a constant feature. Residuals are
    summed in a second pass, because deriving them from the moments loses precision for close fits.
    """
    inclusive_mean = trailing_mean("downtime_min", window, inclusive=True)
    features = rolling_mean_downtime(history, window, next_mean=inclusive_mean)
    train = materialize_if_large(select_training_rows(features))
    fit = LinearFit.aggregate("prev_mean", "downtime_min")
    next_x = F.max_by("next_mean", F.struct(*TIME_ORDER))
    z_squared = F.when(fit.x_varies, (next_x - fit.mean_x) ** 2 / fit.var_x)
    models = fit_downtime_models(
        train, also=[next_x.alias("next_x"), z_squared.alias("remoteness")]
    ).withColumn("predicted_min", predict_linear("next_x"))

    columns = ("cause", "n_train", "next_x", "predicted_min")
    variance = "rss / (n_train - 2) * (1 + (1 + remoteness) / n_train)"
    return (
        join_lookup(train, models, BY_CAUSE)
        .groupBy(*columns, "remoteness")
        .agg(
            F.sum((F.col("downtime_min") - predict_linear("prev_mean")) ** 2).alias(
                "rss"
            )
        )
        .selectExpr(*columns, f"if(n_train > 2, sqrt({variance}), NULL) AS std_error")
    )


def _compute_holdout_errors(
    history: DataFrame, windows: Sequence[int], train_ratio: float
) -> DataFrame:
    """Compute holdout errors per cause and window size, using only rows valid for every size."""
    warm_up = max(windows)
    means = {f"mean_{size}": trailing_mean("downtime_min", size) for size in windows}
    n_train = train_prefix_length(F.col("n_events") - warm_up, train_ratio)
    stack_args = ", ".join(f"{size}, mean_{size}" for size in windows)
    features = materialize_if_large(
        with_series_columns(
            history, event_no=position(), n_events=group_sum(F.lit(1)), **means
        )
        .filter(F.col("event_no") > warm_up)
        .withColumn("trains", F.col("event_no") - warm_up <= n_train)
        .select("cause", "event_no", "downtime_min", "trains", *means)
    )
    unpivoted = features.selectExpr(
        "*", f"stack({len(windows)}, {stack_args}) AS (window_size, x)"
    )
    group_keys = ["cause", "window_size"]
    fit = LinearFit.aggregate("x", "downtime_min")
    models = (
        unpivoted.filter("trains")
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_train"),
            fit.slope.alias("slope"),
            fit.intercept.alias("intercept"),
        )
    )
    return (
        join_lookup(unpivoted.filter("NOT trains"), models, group_keys)
        .withColumn("estimate", predict_linear("x"))
        .groupBy(*group_keys, "n_train")
        .agg(
            F.expr("count(*) AS n_test"),
            F.expr("avg(abs(estimate - downtime_min)) AS mae"),
            F.expr("sqrt(avg(pow(estimate - downtime_min, 2))) AS rmse"),
            F.expr("avg(abs(x - downtime_min)) AS baseline_mae"),
            F.expr("max_by(estimate, event_no) AS predicted_min"),
        )
    )
