"""Predict each machine's next-day fault risk from its recent logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.analytics.logs import WARNING_LEVEL, is_coded_error
from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.models.learning import fit_logistic_regression
from faultlog.operators.events import filter_timestamped_lines
from faultlog.runtime.scratch import materialize

_COUNT_COLUMNS = ("lines", "errors", "warnings")
_LOOKBACK_DAYS = (1, 3, 14)


def next_day_fault_risk(
    lines: DataFrame,
    scored_days: int = 3,
    training_days: int = 14,
    log_format: LogFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Return each machine's predicted risk and actual outcome for the latest complete days.

    Features are the machine's daily line, error and warning rates before the target date. The
    model trains only on the ``training_days`` before the first scored day.
    """
    as_of_date = lines.agg(F.expr("date(max(received_at))")).scalar()
    is_warning = (log_format.level() == WARNING_LEVEL) & log_format.code().isNotNull()
    daily_counts = (
        filter_timestamped_lines(lines, log_format)
        .select(
            "seq",
            "machine_id",
            F.expr("date(event_ts) AS log_date"),
            is_coded_error(log_format).alias("is_error"),
            is_warning.alias("is_warning"),
        )
        .distinct()
        .groupBy("machine_id", "log_date")
        .agg(
            F.expr("count(*) AS lines"),
            F.expr("count_if(is_error) AS errors"),
            F.expr("count_if(is_warning) AS warnings"),
        )
    )
    rates = {
        f"{metric}_{days}d": F.expr(
            f"try_divide(sum(if(age BETWEEN 1 AND {days}, {metric}, 0)), least(max(age), {days}))"
        )
        for metric in _COUNT_COLUMNS
        for days in _LOOKBACK_DAYS
    }
    day_offsets = F.expr(f"explode(sequence(1, {scored_days + training_days}))")
    features_df = materialize(
        daily_counts.withColumn("days_ago", day_offsets)
        .withColumn("target_date", F.date_sub(as_of_date, "days_ago"))
        .withColumn("age", F.datediff("target_date", "log_date"))
        .filter("age >= 0")
        .groupBy("machine_id", "target_date", "days_ago")
        .agg(
            F.expr("bool_or(age = 0 AND errors > 0) AS had_error"),
            F.expr("max(age) > 0 AS seen_before"),
            *(rate.alias(name) for name, rate in rates.items()),
        )
        .filter("seen_before")
    )
    is_test = F.col("days_ago") <= scored_days
    features = [F.log1p(name) for name in rates]
    risk = fit_logistic_regression(
        features_df.filter(~is_test), features, "had_error"
    ).alias("risk")
    return features_df.filter(is_test).select(
        "machine_id", "target_date", "had_error", risk
    )
