"""Robust linear regression that limits the influence of downtime outliers on forecasts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from types import ModuleType
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.functions.regression import LinearFit, predict_linear
from faultlog.models.solver import MAX_TASK_ROWS, Optimizer, fit_per_cause
from faultlog.operators.forecast import (
    WINDOW,
    rolling_mean_downtime,
    select_training_rows,
)
from faultlog.operators.ordered import position

_MAX_STEPS = 500
_RELATIVE_LOSS_TOLERANCE = 1e-13


def robust_downtime_models(
    history: DataFrame,
    window: int = WINDOW,
    scale_minutes: float = 5.0,
    max_task_rows: int = MAX_TASK_ROWS,
) -> DataFrame:
    """Fit a linear model per cause, minimising the mean ``sqrt(scale_minutes**2 + residual**2)``.

    This pseudo-Huber loss is quadratic for residuals below ``scale_minutes`` and linear above it.
    """
    train_df = select_training_rows(
        rolling_mean_downtime(history, window, event_no=position())
    )
    samples = train_df.selectExpr(
        "cause", "event_no", "prev_mean AS x", "downtime_min AS y"
    )
    return fit_per_cause(
        samples, _PseudoHuberRegression(scale_minutes), max_task_rows
    ).select(
        "cause",
        F.col("n").alias("n_train"),
        "mean_loss",
        "slope",
        "intercept",
        predict_linear("last_x").alias("predicted_min"),
    )


@dataclass(frozen=True)
class _PseudoHuberRegression:
    """Fit the intercept and slope on a standardised feature using damped Newton steps."""

    scale: float
    outputs = ("mean_loss", "slope", "intercept")

    def summarise(self, df: DataFrame) -> DataFrame:
        fit = LinearFit.aggregate("x", "y")
        return df.groupBy("cause").agg(
            F.expr("count(*) AS n"),
            F.expr("max_by(x, event_no) AS last_x"),
            fit.mean_x.alias("mean_x"),
            fit.mean_y.alias("mean_y"),
            F.when(fit.x_varies, 1 / F.sqrt(fit.var_x)).otherwise(0.0).alias("per_sd"),
        )

    def terms(
        self, backend: ModuleType, columns: Mapping[str, Any], params: Any
    ) -> list[Any]:
        intercept, slope, mean_x, inv_std = (params[i] for i in range(4))
        z = (columns["x"] - mean_x) * inv_std
        residual = columns["y"] - intercept - slope * z
        loss = backend.sqrt(residual * residual + self.scale**2)
        weight = 1 / loss
        curvature = weight * weight * weight * self.scale**2
        return [
            loss,
            *(residual * weight * factor for factor in (1, z)),
            *(curvature * factor for factor in (1, z, z, z * z)),
            *(weight * factor for factor in (1, z, z, z * z)),
        ]

    def search(self, summary: Mapping[str, Any]) -> Optimizer:
        """Blend Newton steps (fast) with reweighted least squares (guaranteed descent)."""
        scaling = (summary["mean_x"], summary["per_sd"])
        coefs = np.array([summary["mean_y"], 0.0])
        means = yield (*coefs, *scaling)
        damping = 1.0
        for _ in range(_MAX_STEPS):
            loss, neg_grad = means[0], means[1:3]
            hessian = means[3:7].reshape(2, 2)
            hessian_bound = means[7:].reshape(2, 2)
            if (
                neg_grad @ np.linalg.pinv(hessian) @ neg_grad
                <= _RELATIVE_LOSS_TOLERANCE * loss
            ):
                break
            step = (
                np.linalg.pinv(hessian + damping * (hessian_bound - hessian)) @ neg_grad
            )
            trial_means = yield (*(coefs + step), *scaling)
            if trial_means[0] < loss:
                coefs = coefs + step
                means = trial_means
                damping = damping / 8
            elif damping < 1:
                damping = min(1.0, max(16 * damping, 1e-9))
            else:
                break
        slope = coefs[1] * summary["per_sd"]
        return means[0], slope, coefs[0] - slope * summary["mean_x"]
