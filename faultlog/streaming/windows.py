"""Windowed aggregations over the live error feed, using Spark's state store and watermarks."""

from __future__ import annotations

from abc import abstractmethod
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultlog.functions.times import from_instant, to_instant
from faultlog.runtime.session import configured
from faultlog.sources.store import Table
from faultlog.streaming.feeds import ALLOWED_LATENESS, ArrivalTimeJob
from faultlog.streaming.job import DEFAULT_TRIGGER_INTERVAL

_MERGE_LOCAL_SESSIONS_CONF = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)


class _WindowedErrorStream(ArrivalTimeJob):
    """Appends each window to a table once the watermark has passed it. Source: errors."""

    table: Table

    def result(self) -> DataFrame:
        return self.table.read()

    @abstractmethod
    def _summarise(self, errors: DataFrame) -> DataFrame:
        """Aggregate deduplicated errors over windows of ``instant``. Heartbeats have a null ``seq``."""

    def _writer(self, errors: DataFrame) -> DataStreamWriter:
        summary = self._summarise(
            self._watermarked(errors).dropDuplicates(["seq", "instant"])
        )
        return summary.writeStream.format("parquet").option("path", self.table.path)

    def _watermarked(self, errors: DataFrame) -> DataFrame:
        """Return the on-time errors with a watermark that never advances past arrival time.

        Spark uses the minimum of a query's watermarks. The second watermarked stream tracks
        arrival times and contributes no rows.
        """
        # Add one second because Spark drops rows that fall exactly on the watermark.
        delay = _format_duration(self.lateness + timedelta(seconds=1))
        arrival_time = to_instant("received_at").alias("instant")
        heartbeats = self._ticks().select(arrival_time)
        events = (
            errors.filter(F.isnotnull("cause") & self._is_timely())
            .select(
                "seq",
                "machine_id",
                "cause",
                "event_ts",
                to_instant("event_ts").alias("instant"),
            )
            .unionByName(heartbeats, allowMissingColumns=True)
            .withWatermark("instant", delay)
        )
        arrivals = (
            errors.select(arrival_time)
            .union(heartbeats)
            .withWatermark("instant", delay)
        )
        return events.unionByName(
            arrivals.filter("instant IS NULL"), allowMissingColumns=True
        )


class FaultCountStream(_WindowedErrorStream):
    """Counts errors and distinct machines per cause in sliding windows."""

    def __init__(
        self,
        spark: SparkSession,
        dest: str,
        lateness: timedelta = ALLOWED_LATENESS,
        length: timedelta = timedelta(minutes=60),
        slide: timedelta = timedelta(minutes=15),
    ):
        super().__init__(spark, dest, lateness)
        self.length, self.slide = length, slide
        schema = "window_start timestamp_ntz, cause string, n_errors bigint, n_machines bigint"
        self.table = Table(spark, f"{dest}/fault_counts", schema)

    def _summarise(self, errors: DataFrame) -> DataFrame:
        # Pre-aggregate by machine to get an exact distinct count with one counter per state row.
        window = F.window(
            "instant", _format_duration(self.length), _format_duration(self.slide)
        )
        return (
            errors.groupBy(window, "cause", "machine_id")
            .agg(F.expr("count(seq) AS n"))
            .groupBy("window", "cause")
            .agg(F.expr("sum(n) AS n_errors"), F.expr("count(*) AS n_machines"))
            .filter("n_errors > 0")
            .select(
                from_instant("window.start").alias("window_start"),
                "cause",
                "n_errors",
                "n_machines",
            )
        )


class AlarmFloodStream(_WindowedErrorStream):
    """Detects bursts of at least ``min_errors`` errors on a machine, with gaps of at most ``max_gap``."""

    def __init__(
        self,
        spark: SparkSession,
        dest: str,
        lateness: timedelta = ALLOWED_LATENESS,
        max_gap: timedelta = timedelta(seconds=120),
        min_errors: int = 10,
    ):
        super().__init__(spark, dest, lateness)
        self.max_gap = max_gap
        self.min_errors = min_errors
        schema = (
            "machine_id bigint, start_ts timestamp_ntz, end_ts timestamp_ntz, n_errors bigint, "
            "n_causes bigint, first_cause string"
        )
        self.table = Table(spark, f"{dest}/alarm_floods", schema)

    def start(
        self, *sources: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        # Merge session windows before the shuffle, so each task shuffles only one row per flood.
        with configured(self.spark, {_MERGE_LOCAL_SESSIONS_CONF: "true"}):
            return super().start(*sources, every=every)

    def _summarise(self, errors: DataFrame) -> DataFrame:
        return (
            errors.groupBy(
                "machine_id",
                F.session_window("instant", _format_duration(self.max_gap)),
            )
            .agg(
                F.expr("min(event_ts) AS start_ts"),
                F.expr("max(event_ts) AS end_ts"),
                F.expr("count(seq) AS n_errors"),
                F.expr("bigint(size(collect_set(cause))) AS n_causes"),
                F.expr("min_by(cause, struct(event_ts, seq)) AS first_cause"),
            )
            .filter(F.col("n_errors") >= self.min_errors)
            .drop("session_window")
        )


def _format_duration(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"
