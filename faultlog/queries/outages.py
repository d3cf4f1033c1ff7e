"""Queries on the error and resume event feeds."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.analytics import cascades, causes, measurement, reliability
from faultlog.operators import matching, stoppages
from faultlog.operators.events import filter_valid_errors
from faultlog.operators.forecast import history_to_forecasts
from faultlog.plans import measure
from faultlog.runtime.scratch import create_scratch_folder
from faultlog.sources.tables import read_feeds, read_table

# Time between the first of two weekly batch runs and the end of the feed.
RUN_INTERVAL = timedelta(days=7)


def match_next_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each error to its machine's next resume, which is null for open errors."""
    return matching.machine_outages(*read_feeds(spark, data_dir))


def match_next_resume_unkeyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each error to the next resume, treating all events as one installation's timeline."""
    errors, resumes = read_feeds(spark, data_dir)
    matched = matching.match_next_resume(
        filter_valid_errors(errors).drop("machine_id"), resumes
    )
    return matching.compute_downtime_minutes(matched)


def join_error_resume_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each error to every resume on the same machine in the next 24 hours."""
    errors, resumes = read_feeds(spark, data_dir)
    pairs = matching.join_error_resume_pairs(
        filter_valid_errors(errors),
        resumes,
        matching.BY_MACHINE,
        horizon=timedelta(days=1),
    )
    return matching.compute_downtime_minutes(pairs, name="gap_min").select(
        "seq", "resume_ts", "machine_id", "cause", "event_ts", "gap_min", "resume_no"
    )


def compute_downtime_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downtime minutes per closed outage, plus the legacy value that drops whole days."""
    closed_outages = matching.machine_outages(*read_feeds(spark, data_dir)).filter(
        "resume_ts IS NOT NULL"
    )
    return matching.compute_downtime_minutes(
        closed_outages, wrap_day=True, name="wrapped_min"
    )


def wrapped_downtime_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how much the legacy calculation undercounts downtime per cause."""
    return measurement.wrapped_downtime_audit(*read_feeds(spark, data_dir))


def machine_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group errors closed by the same resume into one stoppage with a lead cause."""
    return stoppages.machine_stoppages(*read_feeds(spark, data_dir))


def daily_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute downtime minutes and availability per machine and day."""
    return reliability.daily_availability(*read_feeds(spark, data_dir))


def machine_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each machine's mean time to repair and mean time between stoppages."""
    machines = read_table(spark, data_dir, "machines")
    return reliability.machine_reliability(*read_feeds(spark, data_dir), machines)


def site_concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number and duration of concurrent machine outages per site."""
    machines = read_table(spark, data_dir, "machines")
    return reliability.site_concurrent_outages(*read_feeds(spark, data_dir), machines)


def repeat_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each cause stops the same machine again within 30 minutes."""
    return reliability.repeat_faults(*read_feeds(spark, data_dir))


def recovery_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate, per cause, the probability that a machine is still down after a given time."""
    return reliability.recovery_curve(*read_feeds(spark, data_dir))


def predict_open_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each open fault's elapsed downtime and the remainder forecast for its cause."""
    forecasts = history_to_forecasts(read_table(spark, data_dir, "downtime_history"))
    return reliability.predict_open_outages(*read_feeds(spark, data_dir), forecasts)


def fault_rate_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each cause's daily count of affected machines with the preceding two weeks."""
    return causes.fault_rate_spikes(read_table(spark, data_dir, "error_events"))


def approx_affected_machines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct machines affected by each cause per day and per trailing week."""
    errors = read_table(spark, data_dir, "error_events")
    return causes.approx_affected_machines(
        errors, create_scratch_folder(spark, "sketches")
    )


def cause_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find causes that co-occur on a machine within the same ten minutes."""
    return causes.cause_cooccurrence(read_table(spark, data_dir, "error_events"))


def fault_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group causes into families linked by direct or transitive co-occurrence."""
    return causes.fault_families(read_table(spark, data_dir, "error_events"))


def cause_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize cause transitions and the time between a machine's consecutive stoppages."""
    return causes.cause_transitions(*read_feeds(spark, data_dir))


def root_cause_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score causes by how strongly other faults trace back to them."""
    return causes.root_cause_rank(*read_feeds(spark, data_dir))


def frequent_fault_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent cause sequences within stoppages, with the confidence of the last cause."""
    return cascades.frequent_fault_sequences(*read_feeds(spark, data_dir))


def similar_past_stoppages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five most similar closed stoppages, with durations, for each open stoppage."""
    return cascades.similar_past_stoppages(*read_feeds(spark, data_dir))


def append_event_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages that two consecutive weekly runs append to the stored history."""
    errors, resumes = read_feeds(spark, data_dir)
    history = measure.event_history_table(spark, create_scratch_folder(spark, "append"))
    measure.append_event_history(
        read_table(spark, data_dir, "downtime_history"), history, run=0
    )
    for run, is_seen in enumerate(
        [_seen_by_previous_run(errors), F.lit(True)], start=1
    ):
        outages = matching.machine_outages(
            errors.filter(is_seen), resumes.filter(is_seen)
        )
        measure.append_event_history(
            outages.filter("resume_ts IS NOT NULL"), history, run
        )
    return history.read().filter("run > 0")


def repair_late_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build last week's outage table, then merge in all events received since."""
    errors, resumes = read_feeds(spark, data_dir)
    is_seen = _seen_by_previous_run(errors)
    dest = create_scratch_folder(spark, "repair")
    measure.repair_late_outages(
        errors.filter(is_seen), resumes.filter(is_seen), dest, run=1
    )
    return measure.repair_late_outages(
        errors.filter(~is_seen),
        resumes.filter(~is_seen),
        dest,
        run=2,
        earlier_resumes=resumes.filter(is_seen),
    )


def _seen_by_previous_run(errors: DataFrame) -> Column:
    return (
        F.col("received_at")
        <= errors.agg(F.max("received_at") - F.lit(RUN_INTERVAL)).scalar()
    )
