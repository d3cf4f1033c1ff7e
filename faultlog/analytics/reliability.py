"""Availability and repair statistics from the error and resume feeds.

Durations are summed as exact decimal seconds and converted to minutes after aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.functions.times import (
    MINUTES_PER_DAY,
    minutes_between,
    seconds_between,
    to_minutes,
)
from faultlog.operators.events import latest_event_time, filter_valid_errors
from faultlog.operators.lookup import join_lookup
from faultlog.operators.matching import BY_MACHINE
from faultlog.operators.ordered import with_window_columns, lag_value, running_sum
from faultlog.operators.stoppages import (
    machine_stoppages,
    observed_stoppages,
    with_previous_stoppage,
)

RECOVERY_HORIZONS_MIN = (5, 15, 30, 60, 240, 1440)


def daily_availability(errors: DataFrame, resumes: DataFrame) -> DataFrame:
    """Compute daily downtime minutes and availability per machine, for days with downtime."""
    midnight = F.expr("CAST(down_date AS timestamp_ntz)")
    next_midnight = F.expr("CAST(down_date + 1 AS timestamp_ntz)")
    downtime_s = seconds_between(
        F.greatest("start_ts", midnight), F.least("end_ts", next_midnight)
    )
    days = F.expr("sequence(unix_date(date(start_ts)), unix_date(date(end_ts)))")
    return (
        observed_stoppages(errors, resumes)
        .withColumn("day", F.explode(days))
        .withColumn("down_date", F.date_from_unix_date("day"))
        .groupBy("machine_id", "down_date")
        .agg(to_minutes(F.sum(downtime_s)).alias("down_min"))
        .filter("down_min > 0")
        .withColumn(
            "availability", (MINUTES_PER_DAY - F.col("down_min")) / MINUTES_PER_DAY
        )
    )


def machine_reliability(
    errors: DataFrame, resumes: DataFrame, machines: DataFrame
) -> DataFrame:
    """Compute mean time to repair (MTTR) and between failures (MTBF) for every known machine.

    Uptime is the span from the first to the last stoppage minus the repair time within it,
    which avoids sorting the stoppages.
    """
    totals = (
        machine_stoppages(errors, resumes)
        .withColumn("repair_s", seconds_between("start_ts", "resume_ts"))
        .groupBy("machine_id")
        .agg(
            F.expr("count(*) AS n"),
            F.expr("count(repair_s) AS n_closed"),
            F.expr("sum(repair_s) AS repairs_s"),
            F.expr("coalesce(max_by(repair_s, start_ts), 0) AS last_repair_s"),
            seconds_between(F.min("start_ts"), F.max("start_ts")).alias("span_s"),
        )
    )
    uptime_s = F.expr("span_s - (repairs_s - last_repair_s)")
    return machines.join(totals, "machine_id", "full").select(
        "machine_id",
        "site",
        "model",
        F.zeroifnull("n").alias("n_stoppages"),
        F.try_divide(to_minutes(F.col("repairs_s")), "n_closed").alias("mttr_min"),
        F.try_divide(to_minutes(uptime_s), F.expr("n - 1")).alias("mtbf_min"),
    )


def site_concurrent_outages(
    errors: DataFrame, resumes: DataFrame, machines: DataFrame
) -> DataFrame:
    """Compute each site's peak concurrent outages and minutes with 1+ and 2+ machines down."""
    sites = machines.filter("site IS NOT NULL").select("machine_id", "site")
    # A start (+1) and an end (-1) at the same timestamp cancel out, so they do not overlap.
    deltas = (
        join_lookup(observed_stoppages(errors, resumes), sites, BY_MACHINE)
        .selectExpr("site", "stack(2, start_ts, 1, end_ts, -1) AS (step_ts, step)")
        .groupBy("site", "step_ts")
        .agg(F.expr("sum(step) AS step"))
    )
    down_counts = with_window_columns(
        deltas,
        ["site"],
        ["step_ts"],
        n_down=running_sum("step"),
        since=lag_value("step_ts"),
    )

    def sum_downtime_minutes(min_machines: int) -> Column:
        meets_threshold = F.expr("n_down - step") >= min_machines
        return to_minutes(
            F.sum(
                F.when(meets_threshold, seconds_between("since", "step_ts")).otherwise(
                    0
                )
            )
        )

    return (
        down_counts.groupBy("site")
        .agg(
            F.expr("max(n_down) AS peak_down"),
            F.expr("min_by(step_ts, struct(-n_down, step_ts)) AS peak_ts"),
            sum_downtime_minutes(1).alias("any_down_min"),
            sum_downtime_minutes(2).alias("multi_down_min"),
        )
        .filter("peak_down > 0")
    )


def repeat_faults(
    errors: DataFrame, resumes: DataFrame, within: timedelta = timedelta(minutes=30)
) -> DataFrame:
    """Compute how often each cause recurs on a machine ``within`` the given time after repair."""
    stoppages = with_previous_stoppage(machine_stoppages(errors, resumes))
    is_repeat = F.expr("previous_cause = lead_cause") & (
        F.col("uptime_s") <= within.total_seconds()
    )
    return (
        stoppages.groupBy(F.col("lead_cause").alias("cause"))
        .agg(
            F.count("resume_ts").alias("n_closed"),
            F.count_if(is_repeat).alias("n_relapsed"),
            F.count_distinct(F.when(is_repeat, F.col("machine_id"))).alias(
                "n_machines"
            ),
        )
        .filter("n_closed > 0")
        .selectExpr(
            "cause",
            "n_closed",
            "n_relapsed",
            "n_relapsed / n_closed AS relapse_rate",
            "n_machines",
        )
    )


def recovery_curve(
    errors: DataFrame,
    resumes: DataFrame,
    horizons_min: Sequence[int] = RECOVERY_HORIZONS_MIN,
) -> DataFrame:
    """Estimate the Kaplan-Meier probability of still being down after each horizon, per cause.

    Open stoppages are right-censored at their observed duration.
    """
    # Durations beyond the largest horizon are equivalent, so cap them into a single group.
    capped_duration_s = F.least(
        seconds_between("start_ts", "end_ts"), F.lit(60 * max(horizons_min) + 1)
    )
    duration_counts = (
        observed_stoppages(errors, resumes)
        .select(
            F.col("lead_cause").alias("cause"),
            capped_duration_s.alias("seconds"),
            "resume_ts",
        )
        .groupBy("cause", "seconds")
        .agg(F.expr("count(*) AS n"), F.expr("count(resume_ts) AS n_ended"))
    )
    risk_sets = with_window_columns(
        duration_counts,
        ["cause"],
        ["seconds"],
        descending=True,
        at_risk=running_sum("n"),
    )
    points = (
        F.struct(
            F.lit(minutes).alias("after_min"),
            F.expr(f"sum(if(seconds >= {60 * minutes}, n, 0)) AS n_at_risk"),
            F.product(
                F.expr(f"if(seconds <= {60 * minutes}, 1 - n_ended / at_risk, 1)")
            ).alias("still_down"),
        )
        for minutes in horizons_min
    )
    curves = risk_sets.groupBy("cause").agg(F.array(*points).alias("points"))
    return curves.select("cause", F.inline("points"))


def predict_open_outages(
    errors: DataFrame, resumes: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return elapsed and predicted remaining minutes for each error without a later resume.

    An error is open unless it precedes its machine's last resume, so no matching is needed.
    """
    last_resumes = resumes.groupBy("machine_id").agg(
        F.expr("max(resume_ts) AS last_resume_ts")
    )
    elapsed = minutes_between("event_ts", latest_event_time(errors, resumes))
    remaining = F.expr(
        "if(predicted_min < elapsed_min, 0, predicted_min - elapsed_min)"
    )
    open_errors = join_lookup(
        filter_valid_errors(errors).distinct(), last_resumes, BY_MACHINE, "left"
    ).filter("last_resume_ts IS NULL OR last_resume_ts <= event_ts")
    error_columns = ("seq", "machine_id", "cause", "event_ts")
    return (
        join_lookup(
            open_errors, forecasts.select("cause", "predicted_min"), ["cause"], "left"
        )
        .select(*error_columns, elapsed.alias("elapsed_min"), "predicted_min")
        .withColumn("remaining_min", remaining)
    )
