"""Fleet-wide downtime models that also cover causes with sparse history.

Both models train on all but the last ``test_period`` of the history and score that holdout period.
Features are target encodings of cause, machine and machine model, plus time of day and a trend.
The encodings are smoothed towards the fleet mean, so unseen causes and unregistered machines
fall back to that mean.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.models.learning import fit_logistic_regression, fit_linear_regression
from faultlog.operators.history import drop_incomplete_events
from faultlog.operators.lookup import join_lookup
from faultlog.runtime.scratch import materialize

TEST_PERIOD = timedelta(days=60)

# Smoothing weight of the fleet mean for each categorical column, as a number of outages.
_PRIOR_OUTAGES = {"cause": 2, "machine_id": 15, "model": 15}

_MAX_LOG_MINUTES = 700.0


def pooled_downtime_model(
    history: DataFrame, machines: DataFrame, test_period: timedelta = TEST_PERIOD
) -> DataFrame:
    """Predict the downtime of each test-period outage with a single model for all causes."""
    features_df, features = _with_features(history, machines, test_period)
    log_minutes = fit_linear_regression(
        features_df.filter("NOT is_test"), features, "log_min"
    )
    minutes = F.expm1(
        F.least(F.greatest(log_minutes, F.lit(0.0)), F.lit(_MAX_LOG_MINUTES))
    )
    return features_df.filter("is_test").select(
        "seq", "cause", "downtime_min", minutes.alias("predicted_min")
    )


def long_outage_classifier(
    history: DataFrame,
    machines: DataFrame,
    threshold_minutes: float = 30,
    test_period: timedelta = TEST_PERIOD,
) -> DataFrame:
    """Predict the probability that each test-period outage exceeds ``threshold_minutes``."""
    features_df, features = _with_features(history, machines, test_period)
    features_df = features_df.withColumn(
        "is_long", F.col("downtime_min") > threshold_minutes
    )
    prob = fit_logistic_regression(
        features_df.filter("NOT is_test"), features, "is_long"
    )
    return features_df.filter("is_test").select(
        "seq", "cause", "is_long", prob.alias("p_long")
    )


def _with_features(
    history: DataFrame, machines: DataFrame, test_period: timedelta
) -> tuple[DataFrame, list[Column]]:
    complete_df = drop_incomplete_events(history)
    cutoff = complete_df.agg(F.max("event_ts") - F.lit(test_period)).scalar()
    machine_models = machines.select("machine_id", "model")
    df = join_lookup(complete_df, machine_models, ["machine_id"], "left").withColumns(
        {
            "is_test": F.col("event_ts") > cutoff,
            "years_back": F.greatest(F.datediff(cutoff, "event_ts"), F.lit(0)) / 365,
            "log_min": F.expr("log1p(greatest(downtime_min, 0))"),
        }
    )
    totals = materialize(
        df.filter("NOT is_test")
        .groupingSets([[factor] for factor in _PRIOR_OUTAGES], *_PRIOR_OUTAGES)
        .agg(F.expr("count(*) AS n"), F.expr("sum(log_min) AS total"))
    )
    fleet_mean = totals.agg(F.expr("coalesce(sum(total) / sum(n), 0)")).first()[0]
    for factor, prior_weight in _PRIOR_OUTAGES.items():
        # Use leave-one-out encoding for training rows to avoid target leakage.
        loo_count = F.expr("coalesce(n - int(NOT is_test), 0)")
        loo_sum = F.expr("coalesce(total - if(is_test, 0, log_min), 0)")
        smoothed_mean = (loo_sum + prior_weight * fleet_mean) / (
            loo_count + prior_weight
        )
        factor_totals = totals.filter(F.isnotnull(factor)).select(factor, "n", "total")
        df = join_lookup(df, factor_totals, [factor], "left")
        df = df.withColumn(f"typical_{factor}", smoothed_mean).drop("n", "total")

    day_angle = F.expr("hour(event_ts) + minute(event_ts) / 60") * (2 * math.pi / 24)
    features = [
        F.col("years_back"),
        *(F.col(f"typical_{factor}") for factor in _PRIOR_OUTAGES),
    ]
    features += [
        trig_fn(day_angle * harmonic)
        for harmonic in (1, 2)
        for trig_fn in (F.sin, F.cos)
    ]
    return materialize(df), features
