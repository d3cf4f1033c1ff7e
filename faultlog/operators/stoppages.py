"""Build stoppages: downtime periods that group a machine's errors ended by the same resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.functions.times import minutes_between, seconds_between
from faultlog.operators.events import latest_event_time, filter_valid_errors
from faultlog.operators.matching import BY_MACHINE, match_next_resume
from faultlog.operators.ordered import with_window_columns, lag_value


def collapse_outages(outages: DataFrame) -> DataFrame:
    """Aggregate matched errors into stoppages.

    The earliest error determines ``lead_cause``. Open stoppages have a null ``resume_ts``.
    """
    return (
        outages.groupBy("machine_id", "resume_ts")
        .agg(
            F.expr("min(event_ts) AS start_ts"),
            F.expr("min_by(cause, struct(event_ts, seq)) AS lead_cause"),
            F.expr("count(*) AS n_errors"),
            F.expr("sort_array(collect_set(cause)) AS causes"),
        )
        .select(
            "machine_id",
            "start_ts",
            "lead_cause",
            "resume_ts",
            minutes_between("start_ts", "resume_ts").alias("downtime_min"),
            "n_errors",
            "causes",
        )
    )


def machine_stoppages(errors: DataFrame, resumes: DataFrame) -> DataFrame:
    """Build stoppages from the error and resume feeds. A machine's stoppages never overlap."""
    return collapse_outages(
        match_next_resume(filter_valid_errors(errors), resumes, BY_MACHINE)
    )


def observed_stoppages(errors: DataFrame, resumes: DataFrame) -> DataFrame:
    """Return stoppages with ``end_ts``: the resume time or, if open, the fleet's latest event."""
    end_ts = F.coalesce("resume_ts", latest_event_time(errors, resumes))
    return machine_stoppages(errors, resumes).withColumn("end_ts", end_ts)


def with_previous_stoppage(stoppages: DataFrame) -> DataFrame:
    """Add the cause of the machine's previous stoppage and the uptime since then, in seconds."""
    lagged = with_window_columns(
        stoppages.select("machine_id", "start_ts", "lead_cause", "resume_ts"),
        BY_MACHINE,
        ["start_ts"],
        previous_cause=lag_value("lead_cause"),
        previous_resume_ts=lag_value("resume_ts"),
    )
    return lagged.withColumn(
        "uptime_s", seconds_between("previous_resume_ts", "start_ts")
    )
