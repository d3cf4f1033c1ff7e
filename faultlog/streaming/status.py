"""Streaming job that maintains the current up/down status of each machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.operators.lookup import join_lookup
from faultlog.operators.matching import BY_MACHINE
from faultlog.runtime.scratch import materialize
from faultlog.sources.layouts import BY_MACHINE_BUCKET
from faultlog.sources.store import Table
from faultlog.streaming.feeds import union_feeds
from faultlog.streaming.job import BatchwiseJob, get_latest_versions

_EVENT_SCHEMA = "seq bigint, machine_id bigint, cause string, event_ts timestamp_ntz"
_STATUS_SCHEMA = (
    "machine_id bigint, status string, down_since timestamp_ntz, open_errors bigint, "
    "last_cause string, last_error_ts timestamp_ntz, last_resume_ts timestamp_ntz, batch_id bigint"
)


class MachineStatusStream(BatchwiseJob):
    """Tracks each machine's status, open errors and latest fault. Sources: errors and resumes.

    Late events are always accepted. A machine's status depends only on its last resume, its last
    error and any errors with no later resume, so only those events are retained. Each batch
    re-aggregates the machines it contains and upserts their rows by appending them with its
    ``batch_id``.
    """

    def __init__(self, spark: SparkSession, dest: str):
        super().__init__(spark, dest)
        self._status = Table(spark, f"{dest}/machine_status", _STATUS_SCHEMA)
        self._events = Table(
            spark,
            f"{dest}/telling_events",
            _EVENT_SCHEMA,
            BY_MACHINE_BUCKET,
            BY_MACHINE,
        )

    def result(self) -> DataFrame:
        return _get_latest_status(self._status.read()).drop("batch_id")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        new_events = materialize(_compact_events(batch.select(self._events.columns)))
        self._events.append_and_fold(new_events, _compact_events)

        machines = new_events.select(*BY_MACHINE).distinct()
        events = join_lookup(
            self._events.read_near(new_events), machines, BY_MACHINE, "left_semi"
        )
        status = _compute_status(_compact_events(events)).selectExpr(
            "*", f"{batch_id}L AS batch_id"
        )
        self._status.append_and_fold(status, _get_latest_status)

    def _combine(self, errors: DataFrame, resumes: DataFrame) -> DataFrame:
        return union_feeds(errors, resumes)


def _get_latest_status(versions: DataFrame) -> DataFrame:
    return get_latest_versions(versions, *BY_MACHINE)


def _compact_events(events: DataFrame) -> DataFrame:
    """Return the distinct events that still affect a machine's status, with an ``is_open`` flag."""
    latest_timestamps = events.groupBy(*BY_MACHINE).agg(
        F.expr("max(event_ts) FILTER (WHERE cause IS NULL) AS last_resume_ts"),
        F.expr("max(event_ts) FILTER (WHERE cause IS NOT NULL) AS last_error_ts"),
    )
    no_later_resume = "(last_resume_ts IS NULL OR last_resume_ts <= event_ts)"
    return (
        join_lookup(events, latest_timestamps, BY_MACHINE)
        .filter(f"{no_later_resume} OR event_ts = last_error_ts")
        .selectExpr(
            *events.columns, f"cause IS NOT NULL AND {no_later_resume} AS is_open"
        )
        .distinct()
    )


def _compute_status(events: DataFrame) -> DataFrame:
    error_filter = "FILTER (WHERE cause IS NOT NULL)"
    return events.groupBy("machine_id").agg(
        F.expr("if(bool_or(is_open), 'down', 'up') AS status"),
        F.expr("min(event_ts) FILTER (WHERE is_open) AS down_since"),
        F.expr("count_if(is_open) AS open_errors"),
        F.expr(f"max_by(cause, struct(event_ts, seq)) {error_filter} AS last_cause"),
        F.expr(f"max(event_ts) {error_filter} AS last_error_ts"),
        F.expr("max(event_ts) FILTER (WHERE cause IS NULL) AS last_resume_ts"),
    )
