"""Model the time between recurrences of a fault with a Weibull distribution."""

from __future__ import annotations

from collections.abc import Mapping
from types import ModuleType
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.functions.times import minutes_between
from faultlog.models.solver import MAX_TASK_ROWS, Optimizer, fit_per_cause
from faultlog.operators.history import OUTAGE_KEY
from faultlog.operators.ordered import with_window_columns, lag_value

_MAX_STEPS = 200
_RELATIVE_STEP_TOLERANCE = 1e-11


def fault_interval_weibull(
    history: DataFrame, min_gaps: int = 10, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Fit a maximum-likelihood Weibull per cause to the hours between faults on the same machine.

    A ``shape`` below 1 indicates clustered faults; a ``shape`` above 1 indicates wear-out.
    """
    event_times = history.filter("event_ts IS NOT NULL").select(*OUTAGE_KEY)
    lagged_df = with_window_columns(
        event_times,
        ["machine_id", "cause"],
        ["event_ts"],
        distinct=True,
        cheap_to_reread=True,
        since=lag_value("event_ts"),
    )
    hours = (minutes_between("since", "event_ts") / 60).alias("hours")
    gaps = lagged_df.filter("since IS NOT NULL").select("cause", hours)
    fitted_df = fit_per_cause(gaps, _WeibullLikelihood(min_gaps), max_task_rows)
    return fitted_df.selectExpr("cause", "n AS n_gaps", "shape", "scale_hours")


class _WeibullLikelihood:
    """Solve the shape's likelihood equation, which has a unique root, with Newton's method."""

    outputs = ("shape", "scale_hours")

    def __init__(self, min_gaps: int):
        self.min_gaps = min_gaps

    def summarise(self, df: DataFrame) -> DataFrame:
        summaries = df.groupBy("cause").agg(
            F.expr("count(*) AS n"),
            F.expr("min(hours) AS shortest"),
            F.expr("max(hours) AS longest"),
            F.expr("stddev_pop(ln(hours)) AS log_spread"),
        )
        return summaries.filter(f"n >= {self.min_gaps} AND shortest < longest")

    def terms(
        self, backend: ModuleType, columns: Mapping[str, Any], params: Any
    ) -> list[Any]:
        # Normalise by the longest gap to prevent overflow during exponentiation.
        log_gap = backend.log(columns["hours"] / params[1])
        power = backend.exp(log_gap * params[0])
        return [log_gap, power, power * log_gap, power * log_gap * log_gap]

    def search(self, summary: Mapping[str, Any]) -> Optimizer:
        low, high = 0.0, np.inf
        next_shape = (
            np.pi / np.sqrt(6) / max(summary["log_spread"], np.finfo(float).eps)
        )
        for _ in range(_MAX_STEPS):
            shape = next_shape
            mean_log, mean_power, moment1, moment2 = yield (shape, summary["longest"])
            residual = moment1 / mean_power - 1 / shape - mean_log
            step = residual / (
                moment2 / mean_power - (moment1 / mean_power) ** 2 + 1 / shape**2
            )
            if abs(step) <= _RELATIVE_STEP_TOLERANCE * shape:
                break
            low, high = (low, shape) if residual > 0 else (shape, high)
            next_shape = shape - step if low < shape - step < high else (low + high) / 2
        return shape, summary["longest"] * mean_power ** (1 / shape)
