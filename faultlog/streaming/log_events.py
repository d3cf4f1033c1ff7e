"""Extract deduplicated events from incoming copies of log files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.operators.events import extract_distinct_events
from faultlog.runtime.scratch import materialize
from faultlog.sources.store import Table
from faultlog.streaming.job import BatchwiseJob
from faultlog.streaming.landing import read_batch_lines


class LogEventStream(BatchwiseJob):
    """Appends previously unseen error and resume events. Source: log copies.

    A poll can redeliver a line of any age, so a watermark cannot safely expire deduplication
    state. Instead, each batch is deduplicated against the event table's affected date partitions.
    """

    def __init__(
        self, spark: SparkSession, dest: str, log_format: LogFormat = STANDARD_FORMAT
    ):
        super().__init__(spark, dest)
        self.log_format = log_format
        self.events = Table(
            spark,
            f"{dest}/events",
            "machine_id bigint, file_name string, line string, kind string, "
            "event_ts timestamp_ntz, cause string, batch_id bigint, event_date date",
            partitions={"event_date": "event_date"},
        )

    def result(self) -> DataFrame:
        return self.events.read().drop("batch_id", "event_date")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.store_events(batch_df, batch_id)

    def store_events(self, copies_df: DataFrame, batch_id: int) -> DataFrame:
        """Append new events tagged with ``batch_id`` and return all events in ``copies_df``."""
        lines_df = read_batch_lines(copies_df.filter(self.log_format.may_report()))
        events_df = materialize(
            extract_distinct_events(lines_df, self.log_format).selectExpr(
                "*", f"{batch_id}L AS batch_id", "date(event_ts) AS event_date"
            )
        )
        self.events.append_batch(events_df, ["machine_id", "file_name", "line", "kind"])
        return events_df
