"""Compute the standard forecast incrementally from summaries, without rescanning old outages.

Each cause's history is summarised per period. For most rows the rolling window lies within the
period, so only their moments are stored. The first few rows depend on earlier periods, so each
period's head and tail values are stored too. Merging the summaries gives the full-history fit.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlog.functions.regression import LinearFit
from faultlog.operators.forecast import TIME_ORDER, WINDOW, rolling_mean_downtime
from faultlog.operators.ordered import lag_values

SUMMARY_SCHEMA = (
    "cause string, period date, n_events bigint, last_ts timestamp_ntz, "
    "head array<double>, tail array<double>, "
    "moments struct<n: bigint, mean_x: double, mean_y: double, var_x: double, cov_xy: double>"
)


def summarise_periods(
    history: DataFrame, window: int = WINDOW, order: Sequence[str] = TIME_ORDER
) -> DataFrame:
    """Summarise by cause and ``period``, a date column that must be non-decreasing in ``order``."""
    group_keys = ("cause", "period")
    prev_downtimes = lag_values("downtime_min", window)
    order_sql = ", ".join(order)
    return (
        rolling_mean_downtime(history, window, group_keys, order, before=prev_downtimes)
        .groupBy(*group_keys)
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("max(event_ts) AS last_ts"),
            F.expr(
                f"""sort_array(collect_list(struct({order_sql}, downtime_min))
                               FILTER (WHERE prev_mean IS NULL)).downtime_min AS head"""
            ),
            F.expr(
                f"array_compact(max_by(before || array(downtime_min), struct({order_sql}))) AS tail"
            ),
            F.expr("""struct(count(prev_mean) AS n,
                          avg(prev_mean) AS mean_x,
                          regr_avgy(downtime_min, prev_mean) AS mean_y,
                          var_pop(prev_mean) AS var_x,
                          covar_pop(prev_mean, downtime_min) AS cov_xy) AS moments"""),
        )
    )


def forecast_from_summaries(summaries: DataFrame, window: int = WINDOW) -> DataFrame:
    """Forecast each cause's downtime. Work per cause is bounded by the number of periods."""
    by_cause = Window.partitionBy("cause")
    prev_tails = F.collect_list("tail").over(
        by_cause.orderBy("period").rowsBetween(-window, -1)
    )

    def prev_mean_sql(values: str, index: str) -> str:
        """Build SQL for the rolling mean before ``values[index]``, including earlier periods."""
        n_preceding = f"size(earlier) + {index}"
        window_values = (
            f"slice(earlier || {values}, {n_preceding} - {window} + 1, {window})"
        )
        window_sum = f"reduce({window_values}, 0D, (a, b) -> a + b)"
        return f"if({n_preceding} < {window}, NULL, {window_sum} / {window})"

    # Merge each row in a period's head into the moments as a single-row group.
    row_moments = f"""named_struct('n', 1L, 'mean_x', {prev_mean_sql("head", "i")}, 'mean_y', y,
                              'var_x', 0D, 'cov_xy', 0D)"""
    moments_df = (
        summaries.withColumns(
            {
                "earlier": F.flatten(prev_tails),
                "n_events": F.sum("n_events").over(by_cause),
            }
        )
        .selectExpr(
            "cause",
            "n_events",
            "last_ts",
            f"{prev_mean_sql('tail', 'size(tail) - 1')} AS last_x",
            f"""inline_outer(filter(array(moments) || transform(head, (y, i) -> {row_moments}),
                                    part -> part.mean_x IS NOT NULL))""",
        )
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY cause) AS weight")
        .selectExpr(
            "*",
            "mean_x - sum(weight * mean_x) OVER (PARTITION BY cause) AS dx",
            "mean_y - sum(weight * mean_y) OVER (PARTITION BY cause) AS dy",
        )
    )
    fit = LinearFit(
        mean_x=F.expr("sum(weight * mean_x)"),
        mean_y=F.expr("sum(weight * mean_y)"),
        var_x=F.expr("sum(weight * (var_x + dx * dx))"),
        cov_xy=F.expr("sum(weight * (cov_xy + dx * dy))"),
    )
    return moments_df.groupBy("cause", "n_events").agg(
        F.expr("max(last_ts) AS event_ts"),
        (fit.intercept + fit.slope * F.max_by("last_x", "last_ts")).alias(
            "predicted_min"
        ),
    )
