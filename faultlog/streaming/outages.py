"""Streaming jobs that emit finalised outages and long-outage alerts from the live feeds."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.times import timestamp_ntz_literal
from faultlog.operators.lookup import join_lookup
from faultlog.operators.matching import (
    BY_MACHINE,
    compute_downtime_minutes,
    match_next_resume,
)
from faultlog.operators.stoppages import collapse_outages
from faultlog.sources.store import Table
from faultlog.streaming.feeds import (
    MAX_TIMESTAMP,
    ALLOWED_LATENESS,
    ArrivalTimeJob,
    union_feeds,
)
from faultlog.streaming.job import BatchwiseJob, BatchStateStore

_ERROR_SCHEMA = "seq bigint, machine_id bigint, cause string, event_ts timestamp_ntz"


@dataclass(frozen=True)
class _FeedWatermarks:
    """Per-feed watermarks and the latest time observed across the fleet.

    All of a feed's on-time events have been received up to its watermark.
    """

    errors_complete: datetime = datetime.min
    resumes_complete: datetime = datetime.min
    watched_until: datetime = datetime.min

    @property
    def complete(self) -> datetime:
        """The minimum feed watermark, so a stalled feed delays results but keeps them correct."""
        return min(self.errors_complete, self.resumes_complete)


class _OutageTracker(ArrivalTimeJob, BatchwiseJob):
    """Matches errors to resumes across each batch and the pending state from earlier batches.

    An error is finalised once the watermark reaches its resume, since no earlier resume can arrive
    after that. A resume stays in state for as long as an earlier error can still arrive. Late
    events are written to ``late_events``.
    """

    def __init__(
        self,
        spark: SparkSession,
        dest: str,
        lateness: timedelta = ALLOWED_LATENESS,
        by: Sequence[str] = BY_MACHINE,
    ):
        super().__init__(spark, dest, lateness)
        self.by = by
        self.late_events = self._batch_log(
            "late_events", f"{_ERROR_SCHEMA}, received_at timestamp_ntz"
        )
        self._carry = BatchStateStore(
            spark, f"{dest}/unsettled", f"{_ERROR_SCHEMA}, resume_ts timestamp_ntz"
        )

    def late_feeds(self) -> tuple[DataFrame, DataFrame]:
        """Return the late errors and resumes in the schemas expected by the batch repair."""
        late = self.late_events.read()
        resumes = late.filter("cause IS NULL").withColumnRenamed(
            "event_ts", "resume_ts"
        )
        return late.filter("cause IS NOT NULL"), resumes.drop("seq", "cause")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        previous = _FeedWatermarks(**self._carry.times_for(batch_id))
        # Out-of-order rows behind the watermark also count as late, so they cannot reopen final results.
        is_on_time = self._is_timely() & (
            F.col("event_ts") >= timestamp_ntz_literal(previous.complete)
        )
        current = self._progress_after(batch, is_on_time, previous)

        matched = self._match(batch.filter(is_on_time), batch_id, previous, current)
        self._emit(matched, batch_id, previous, current)
        self._log(self.late_events, batch.filter(~is_on_time), batch_id)
        self._carry.leave_times(batch_id, asdict(current))

    @abstractmethod
    def _emit(
        self,
        matched: DataFrame,
        batch_id: int,
        previous: _FeedWatermarks,
        current: _FeedWatermarks,
    ) -> None:
        """Write newly finalised results. ``matched`` holds all errors not finalised before this batch."""

    def _combine(self, errors: DataFrame, resumes: DataFrame) -> DataFrame:
        return union_feeds(errors, resumes).unionByName(
            self._ticks(), allowMissingColumns=True
        )

    def _progress_after(
        self, batch: DataFrame, is_on_time: Column, previous: _FeedWatermarks
    ) -> _FeedWatermarks:
        def advance_watermark(
            timestamp: Column, condition: Column, watermark: datetime
        ) -> Column:
            return F.greatest(
                F.max(F.when(condition, timestamp)), timestamp_ntz_literal(watermark)
            )

        # A heartbeat has a null cause and event time, and advances the watermarks of both feeds.
        arrival_watermark = F.col("received_at") - F.lit(self.lateness)
        # The end-of-feed heartbeat must not extend the observed duration of open outages.
        is_live_heartbeat = F.isnull("event_ts") & (
            F.col("received_at") < timestamp_ntz_literal(MAX_TIMESTAMP)
        )
        watermarks = batch.agg(
            advance_watermark(
                arrival_watermark,
                F.isnotnull("cause") | F.isnull("event_ts"),
                previous.errors_complete,
            ),
            advance_watermark(
                arrival_watermark, F.isnull("cause"), previous.resumes_complete
            ),
            advance_watermark(
                F.coalesce("event_ts", arrival_watermark),
                is_on_time | is_live_heartbeat,
                previous.watched_until,
            ),
        )
        return _FeedWatermarks(*watermarks.first())

    def _match(
        self,
        events: DataFrame,
        batch_id: int,
        previous: _FeedWatermarks,
        current: _FeedWatermarks,
    ) -> DataFrame:
        is_final = F.col("resume_ts") <= timestamp_ntz_literal(previous.complete)
        pending_events = self._carry.rows_for(batch_id).filter(
            F.isnull("resume_ts") | ~is_final
        )
        events = pending_events.drop("resume_ts").unionByName(
            events.drop("received_at")
        )

        resumes = events.filter("cause IS NULL").withColumn(
            "resume_ts", F.col("event_ts")
        )
        matched = match_next_resume(
            events.filter("cause IS NOT NULL"), resumes, self.by
        )
        pending_resumes = resumes.filter(
            F.col("resume_ts") > timestamp_ntz_literal(current.complete)
        ).distinct()
        state = self._carry.leave_rows(batch_id, matched.unionByName(pending_resumes))
        return state.filter("cause IS NOT NULL")

    def _batch_log(self, name: str, schema: str) -> Table:
        """Return a table partitioned by ``batch_id``, so rewriting a batch is idempotent."""
        partitions = {"batch_id": "batch_id"}
        return Table(
            self.spark, f"{self.dest}/{name}", f"{schema}, batch_id bigint", partitions
        )

    @staticmethod
    def _log(table: Table, df: DataFrame, batch_id: int) -> None:
        table.replace_partitions(df.withColumn("batch_id", F.lit(batch_id)))


class DowntimeStream(_OutageTracker):
    """Appends each outage once, when its resume is final. Sources: errors and resumes.

    With ``by=()``, all machines share one timeline.
    """

    @property
    def outages(self) -> Table:
        return self._batch_log(
            "outages", f"{_ERROR_SCHEMA}, resume_ts timestamp_ntz, downtime_min double"
        )

    def result(self) -> DataFrame:
        return self.outages.read().drop("batch_id")

    def _emit(
        self,
        matched: DataFrame,
        batch_id: int,
        previous: _FeedWatermarks,
        current: _FeedWatermarks,
    ) -> None:
        final_outages = matched.filter(
            F.col("resume_ts") <= timestamp_ntz_literal(current.complete)
        )
        self._log(self.outages, compute_downtime_minutes(final_outages), batch_id)


class LongOutageAlertStream(_OutageTracker):
    """Appends one alert per stoppage longer than ``alert_after``. Sources: errors and resumes.

    Time advances with events from any machine and with ``keep_time`` heartbeats, so a machine
    that stops reporting still triggers an alert, even if it is the only one in the fleet.
    """

    def __init__(
        self,
        spark: SparkSession,
        dest: str,
        lateness: timedelta = ALLOWED_LATENESS,
        alert_after: timedelta = timedelta(minutes=60),
    ):
        super().__init__(spark, dest, lateness)
        self.alert_after = alert_after
        self.alerts = self._batch_log(
            "alerts",
            "machine_id bigint, start_ts timestamp_ntz, cause string, alert_ts timestamp_ntz, "
            "n_errors bigint",
        )

    def result(self) -> DataFrame:
        return self.alerts.read().drop("batch_id")

    def _emit(
        self,
        matched: DataFrame,
        batch_id: int,
        previous: _FeedWatermarks,
        current: _FeedWatermarks,
    ) -> None:
        # Batches cover contiguous ranges of alert times, so each alert belongs to exactly one batch.
        range_start, range_end = (
            timestamp_ntz_literal(min(wm.complete, wm.watched_until))
            for wm in (previous, current)
        )
        # Wrap resume_ts in an array for a null-safe join key, since it is null for open stoppages.
        resume_key_expr = "array(resume_ts) AS ending"
        due_alerts = (
            collapse_outages(matched)
            .withColumn("alert_ts", F.col("start_ts") + F.lit(self.alert_after))
            .filter(
                (F.col("alert_ts") >= range_start) & (F.col("alert_ts") < range_end)
            )
            .filter("resume_ts IS NULL OR resume_ts > alert_ts")
            .selectExpr(
                "machine_id",
                resume_key_expr,
                "start_ts",
                "lead_cause AS cause",
                "alert_ts",
            )
        )
        errors = matched.selectExpr("machine_id", resume_key_expr, "seq", "event_ts")
        alerts = (
            join_lookup(errors, due_alerts, ["machine_id", "ending"])
            .groupBy("machine_id", "start_ts", "cause", "alert_ts")
            .agg(F.expr("count_if(event_ts <= alert_ts) AS n_errors"))
        )
        self._log(self.alerts, alerts, batch_id)
