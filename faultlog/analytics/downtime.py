"""Breakdowns of recorded downtime. All reports exclude incomplete history rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faultlog.operators.forecast import BY_CAUSE, WINDOW
from faultlog.operators.history import drop_incomplete_events
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import (
    with_window_columns,
    group_sum,
    position,
    running_sum,
)
from faultlog.operators.quantiles import order_statistics

UNKNOWN = "(unknown)"
ALL = "(all)"

# Round sums to this many decimals before ranking, so floating-point error cannot affect the order.
_RANKING_DECIMALS = 3
_OUTLIER_TOLERANCE_MIN = 1e-6


def cause_downtime_pareto(history: DataFrame) -> DataFrame:
    """Rank causes by total downtime, with each one's share and the cumulative share."""
    cause_totals = (
        drop_incomplete_events(history)
        .groupBy("cause")
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("count(DISTINCT machine_id) AS n_machines"),
            F.expr("sum(downtime_min) AS total_min"),
            F.expr(f"-round(sum(downtime_min), {_RANKING_DECIMALS}) AS largest_first"),
        )
    )
    ranked = with_window_columns(
        cause_totals,
        by=(),
        order=["largest_first", "cause"],
        position=position(),
        so_far=running_sum("total_min"),
        fleet_min=group_sum("total_min"),
    )
    return ranked.selectExpr(
        "cause",
        "position",
        "n_events",
        "n_machines",
        "total_min",
        "total_min / n_events AS mean_min",
        "try_divide(total_min, fleet_min) AS share",
        "try_divide(so_far, fleet_min) AS cumulative_share",
    )


def fleet_downtime_rollup(history: DataFrame, machines: DataFrame) -> DataFrame:
    """Aggregate downtime by site, model and month, including all subtotals.

    ``rolled_up`` is a bitmask of the rolled-up dimensions: site (4), model (2) and month (1).
    Outages are pre-aggregated per machine and month because the cube expands each row eightfold.
    """
    dimensions = ("site", "model", "event_month")
    monthly = (
        drop_incomplete_events(history)
        .groupBy("machine_id", F.expr("trunc(date(event_ts), 'month') AS month_start"))
        .agg(
            F.expr("count(*) AS n"),
            F.expr("sum(downtime_min) AS total"),
            F.expr("max(downtime_min) AS longest"),
        )
    )
    enriched = monthly.join(machines, "machine_id", "left").withColumns(
        {
            "site": F.coalesce("site", F.lit(UNKNOWN)),
            "model": F.coalesce("model", F.lit(UNKNOWN)),
            "event_month": F.date_format("month_start", "yyyy-MM"),
        }
    )
    cube = enriched.cube(*dimensions).agg(
        F.expr("int(grouping_id()) AS rolled_up"),
        F.expr("sum(n) AS n_events"),
        F.expr("count(DISTINCT machine_id) AS n_machines"),
        F.expr("sum(total) AS total_min"),
        F.expr("max(longest) AS max_min"),
    )
    labels = (F.coalesce(name, F.lit(ALL)).alias(name) for name in dimensions)
    return cube.select(
        "rolled_up", *labels, "n_events", "n_machines", "total_min", "max_min"
    )


def monthly_downtime_trend(history: DataFrame) -> DataFrame:
    """Compute monthly mean and exact median downtime per cause, with month-over-month change."""
    with_month = drop_incomplete_events(history).withColumn(
        "month_start", F.expr("trunc(date(event_ts), 'month')")
    )
    monthly = order_statistics(
        with_month,
        ["cause", "month_start"],
        "downtime_min",
        lower="(n + 1) DIV 2",
        upper="n DIV 2 + 1",
    ).selectExpr(
        "cause",
        "month_start",
        "n AS n_events",
        "mean AS mean_min",
        "(lower + upper) / 2 AS median_min",
    )
    # There is one row per cause and month, so the date range bounds the window partition size.
    window = Window.partitionBy("cause").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(window) == F.add_months(
        "month_start", -1
    )
    prev_median = F.when(is_consecutive, F.lag("median_min").over(window))
    ratio = F.expr("if(prev_median_min > 0, median_min / prev_median_min, NULL)")
    return monthly.withColumn("prev_median_min", prev_median).withColumn(
        "median_ratio", ratio
    )


def downtime_outliers(history: DataFrame, iqr_multiplier: float = 3.0) -> DataFrame:
    """Return outages whose downtime exceeds ``Q3 + iqr_multiplier * IQR`` for their cause.

    Causes with too few outages to fit a forecast model are skipped.
    """
    outages = drop_incomplete_events(history)
    quartiles = order_statistics(
        outages, BY_CAUSE, "downtime_min", q1="(n + 3) DIV 4", q3="(3 * n + 3) DIV 4"
    )
    upper_fence = F.col("q3") + F.expr("q3 - q1") * iqr_multiplier
    fences = quartiles.filter(f"n > {WINDOW}").select(
        "cause", upper_fence.alias("fence_min")
    )
    return (
        join_lookup(outages, fences, BY_CAUSE)
        .filter(F.expr("downtime_min - fence_min") > _OUTLIER_TOLERANCE_MIN)
        .select("seq", "machine_id", "cause", "event_ts", "downtime_min", "fence_min")
    )


def worst_machines(history: DataFrame, machines: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` machines per model by downtime in excess of the per-cause means."""
    outages = drop_incomplete_events(history)
    cause_means = outages.groupBy("cause").agg(
        F.expr("avg(downtime_min) AS typical_min")
    )
    machine_totals = (
        join_lookup(outages, cause_means, BY_CAUSE)
        .groupBy("machine_id")
        .agg(
            F.expr("count(*) AS n_events"),
            F.expr("sum(downtime_min) AS total_min"),
            F.expr("sum(typical_min) AS expected_min"),
        )
    )
    excess = F.round(F.expr("total_min - expected_min"), _RANKING_DECIMALS)
    # Spark keeps only each task's top k before the shuffle, so a common model does not cause skew.
    window = Window.partitionBy("model").orderBy(excess.desc(), "machine_id")
    return (
        machine_totals.join(machines.filter("model IS NOT NULL"), "machine_id")
        .withColumn("position", F.row_number().over(window))
        .filter(F.col("position") <= k)
        .select(
            "model", "position", "machine_id", "n_events", "total_min", "expected_min"
        )
    )


def approx_downtime_quantiles(history: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 downtime per cause, with relative rank error ``1 / accuracy``."""
    quantiles = F.percentile_approx("downtime_min", [0.5, 0.9, 0.99], accuracy)
    return (
        drop_incomplete_events(history)
        .groupBy("cause")
        .agg(F.expr("count(*) AS n_events"), quantiles.alias("q"))
        .selectExpr(
            "cause", "n_events", "q[0] AS p50_min", "q[1] AS p90_min", "q[2] AS p99_min"
        )
    )
