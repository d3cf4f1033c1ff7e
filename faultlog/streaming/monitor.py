"""End-to-end streaming pipeline: ingest polled logs, compute outages and refresh forecasts."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.operators.files import filter_log_files, filter_log_types
from faultlog.operators.forecast import WINDOW
from faultlog.operators.lookup import join_lookup
from faultlog.operators.matching import BY_MACHINE, revise_outages
from faultlog.runtime.scratch import materialize
from faultlog.sources.layouts import BY_MACHINE_BUCKET, by_event_period
from faultlog.sources.store import Table
from faultlog.streaming.forecasts import IncrementalForecasts
from faultlog.streaming.job import BatchwiseJob, BatchStateStore, WriteAheadLog
from faultlog.streaming.log_events import LogEventStream

# Delay before the single retry of a failed stage.
RETRY_DELAY = timedelta(seconds=30)

_ERROR_KEY = ["machine_id", "file_name", "line"]
_OUTAGE_SCHEMA = (
    "machine_id bigint, file_name string, line string, seq bigint, cause string, "
    "event_ts timestamp_ntz, resume_ts timestamp_ntz, downtime_min double, cycle bigint"
)

# Per machine and day: the first resume, and the latest end time of the outages that started that day.
_DAY_SUMMARY_SCHEMA = "machine_id bigint, day date, first_resume_ts timestamp_ntz, last_end_ts timestamp_ntz"

logger = logging.getLogger(__name__)


class Monitor(BatchwiseJob):
    """Incrementally updates events, outages, forecasts and the report. Source: log snapshots.

    Each micro-batch runs one cycle of the pipeline. Stages pass data through persisted tables, so
    any stage can be rerun on the same input after a failure or restart. Cost scales with the days
    the batch touches and the number of open errors, not with the full history: all other days are
    summarised as one row per machine. Events are retained indefinitely, so an outage survives log
    rotation and is corrected if an earlier resume arrives late.
    """

    def __init__(
        self,
        spark: SparkSession,
        dest: str,
        types: Sequence[str] = (),
        log_format: LogFormat = STANDARD_FORMAT,
        window: int = WINDOW,
        period: str = "day",
        retry_delay: timedelta = RETRY_DELAY,
    ):
        super().__init__(spark, dest)
        self.types, self.retry_delay = types, retry_delay
        self.outages = Table(
            spark,
            f"{dest}/outages",
            _OUTAGE_SCHEMA,
            by_event_period(period),
            ["resume_ts"],
        )
        self._open_errors = BatchStateStore(
            spark, f"{dest}/open_errors", _OUTAGE_SCHEMA
        )
        self._revised = WriteAheadLog(spark, f"{dest}/revised_outages", _OUTAGE_SCHEMA)
        self._days = Table(
            spark,
            f"{dest}/machine_days",
            _DAY_SUMMARY_SCHEMA,
            BY_MACHINE_BUCKET,
            BY_MACHINE,
        )
        self._log_events = LogEventStream(spark, dest, log_format)
        self._new_events = Table(
            spark, f"{dest}/new_events", self._log_events.events.schema
        )
        self._live = IncrementalForecasts(
            self.outages, dest, window, ("event_ts", "machine_id", "seq")
        )

    def result(self) -> DataFrame:
        return self._live.read()

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self._retry_once(self.collect, batch, batch_id)
        self._retry_once(self.measure, batch_id)
        self._retry_once(self.forecast, batch_id)

    def collect(self, snapshots: DataFrame, batch_id: int) -> None:
        """Ingest events from the selected logs, skipping those seen in earlier polls."""
        selected_logs = filter_log_types(filter_log_files(snapshots), self.types)
        parsed_events = self._log_events.store_events(selected_logs, batch_id)
        stored_events = self._log_events.events.read_near(parsed_events)
        self._new_events.replace(stored_events.filter(F.col("batch_id") == batch_id))

    def measure(self, batch_id: int) -> None:
        """Match new errors to resumes, and close or shorten outages ended by new resumes."""
        new_events = self._new_events.read()
        open_errors = self._open_errors.rows_for(batch_id)
        revised = self._revised.made_once(
            batch_id, lambda: self._revise(new_events, open_errors, batch_id)
        )
        closed = revised.filter("resume_ts IS NOT NULL")

        still_open = open_errors.join(revised, _ERROR_KEY, "left_anti")
        newly_open = revised.filter("resume_ts IS NULL")
        self._open_errors.leave_rows(batch_id, still_open.unionByName(newly_open))
        self.outages.merge(closed, _ERROR_KEY, cheap_to_reread=True)

        new_resumes = _select_resumes(new_events)
        resume_times = new_resumes.selectExpr(
            "machine_id", "date(resume_ts)", "resume_ts", "NULL"
        )
        end_times = closed.selectExpr(
            "machine_id", "date(event_ts)", "NULL", "resume_ts"
        )
        days = resume_times.union(end_times).toDF(*self._days.columns)
        self._days.append_and_fold(_merge_days(days), _merge_days)

    def forecast(self, batch_id: int) -> None:
        """Refit forecasts for causes whose outages changed in this batch, and overwrite the report."""
        self._live.refresh(
            self._revised.read().filter("resume_ts IS NOT NULL"), batch_id
        )

    def _revise(
        self, new_events: DataFrame, open_errors: DataFrame, batch_id: int
    ) -> DataFrame:
        """Return the outages added or updated by the new events."""
        machines = new_events.select(*BY_MACHINE).distinct()

        def read_for_batch_machines(table: Table) -> DataFrame:
            return join_lookup(
                table.read_near(new_events), machines, BY_MACHINE, "left_semi"
            )

        days = materialize(_merge_days(read_for_batch_machines(self._days)))
        new_resumes = _select_resumes(new_events)
        first_resumes = new_resumes.groupBy(
            "machine_id", F.to_date("resume_ts").alias("resume_day")
        )
        first_resumes = first_resumes.agg(F.min("resume_ts").alias("resume_ts"))
        affected_days = (
            days.join(first_resumes, "machine_id")
            .filter("day <= resume_day AND last_end_ts > resume_ts")
            .selectExpr("CAST(day AS timestamp_ntz) AS event_ts")
        )
        closed = self.outages.read_near(affected_days)

        # An error matches either a resume on the same day or the first resume of a later day.
        same_day_resumes = _select_resumes(
            read_for_batch_machines(self._log_events.events)
        )
        resumes = same_day_resumes.union(days.select("machine_id", "first_resume_ts"))
        errors = new_events.filter("kind = 'error'").selectExpr(
            *_ERROR_KEY, "xxhash64(file_name, line) AS seq", "cause", "event_ts"
        )
        revised = revise_outages(
            open_errors.unionByName(closed), errors, new_resumes, resumes
        )
        return revised.selectExpr("*", f"{batch_id}L AS cycle")

    def _retry_once(self, stage: Callable[..., None], *args: object) -> None:
        """Run a stage, retrying once on failure.

        A second failure stops the stream before later stages run. A restart reprocesses the batch.
        """
        try:
            stage(*args)
        except Exception:
            logger.exception(
                "Stage %s failed; retrying in %s", stage.__name__, self.retry_delay
            )
            time.sleep(self.retry_delay.total_seconds())
            stage(*args)


def _select_resumes(events: DataFrame) -> DataFrame:
    return events.filter("kind = 'resume'").selectExpr(
        "machine_id", "event_ts AS resume_ts"
    )


def _merge_days(days: DataFrame) -> DataFrame:
    return days.groupBy("machine_id", "day").agg(
        F.expr("min(first_resume_ts) AS first_resume_ts"),
        F.expr("max(last_end_ts) AS last_end_ts"),
    )
