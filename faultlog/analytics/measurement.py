"""Data quality audits for downtime measurements derived from logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.functions.times import SECONDS_PER_DAY, seconds_between, to_minutes
from faultlog.operators.events import (
    extract_error_events,
    extract_resume_events,
    filter_timestamped_lines,
)
from faultlog.operators.matching import BY_MACHINE, machine_outages, match_next_resume
from faultlog.runtime.scratch import materialize


def machine_clock_skew(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Per machine, count lines timestamped after they were received and report the maximum skew.

    A clock that runs ahead makes the machine's faults appear to be the most recent in the fleet.
    """
    clock_skew = seconds_between("received_at", "event_ts")
    return (
        filter_timestamped_lines(lines, log_format)
        .select("seq", "machine_id", clock_skew.alias("lead_s"))
        .distinct()
        .groupBy("machine_id")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count_if(lead_s > 0) AS n_ahead"),
            to_minutes(F.expr("greatest(max(lead_s), 0)")).alias("max_ahead_min"),
        )
    )


def doubtful_resume_impact(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Per cause, count outages closed early by a false-positive resume match such as ``presumed``.

    Of the ``n_outages`` measured, ``n_cut_short`` were closed early, and ``n_still_open`` of those
    have no true resume yet. ``missed_min`` is the uncounted downtime up to the true resume.
    """
    errors = extract_error_events(lines, log_format).filter("status = 'ok'")
    resumes = materialize(extract_resume_events(lines, log_format))

    def match_resumes(error_events: DataFrame, resume_events: DataFrame) -> DataFrame:
        return match_next_resume(
            error_events, resume_events, BY_MACHINE, cheap_to_reread=False
        )

    measured_outages = (
        match_resumes(errors.select("seq", "machine_id", "cause", "event_ts"), resumes)
        .filter("resume_ts IS NOT NULL")
        .withColumnRenamed("resume_ts", "measured_ts")
    )
    missed_seconds = F.sum(seconds_between("measured_ts", "resume_ts"))
    return (
        match_resumes(measured_outages, resumes.filter("NOT doubtful"))
        .groupBy("cause")
        .agg(
            F.expr("count(*) AS n_outages"),
            F.expr("count_if(resume_ts IS DISTINCT FROM measured_ts) AS n_cut_short"),
            F.expr("count_if(resume_ts IS NULL) AS n_still_open"),
            to_minutes(F.zeroifnull(missed_seconds)).alias("missed_min"),
        )
    )


def wrapped_downtime_audit(errors: DataFrame, resumes: DataFrame) -> DataFrame:
    """Per cause, report the downtime legacy histories lost by wrapping durations at 24 hours."""
    return (
        machine_outages(errors, resumes)
        .filter("resume_ts IS NOT NULL")
        .withColumn("seconds", seconds_between("event_ts", "resume_ts"))
        .groupBy("cause")
        .agg(
            F.expr("count(*) AS n_outages"),
            F.expr(f"count_if(seconds >= {SECONDS_PER_DAY}) AS n_wrapped"),
            to_minutes(F.sum("seconds")).alias("true_min"),
            to_minutes(F.expr(f"sum(seconds % {SECONDS_PER_DAY})")).alias(
                "wrapped_min"
            ),
            F.expr(f"sum(seconds DIV {SECONDS_PER_DAY}) AS lost_days"),
        )
    )
