"""Streaming error and resume feeds, and the arrival-time watermark that finalizes their events.

Each feed arrives in ``received_at`` order. An event received more than the allowed lateness after
its event time is *late* and is excluded. Once a feed reaches arrival time T, it therefore cannot
deliver an on-time event older than T minus the lateness. The watermark uses arrival time rather
than event time so that one machine with a fast clock cannot make the others' events appear late.
"""

from __future__ import annotations

import json
import time
from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.times import timestamp_ntz_literal
from faultlog.runtime.jvm import HadoopPath
from faultlog.sources.tables import SCHEMAS
from faultlog.streaming.job import StreamJob

ALLOWED_LATENESS = timedelta(minutes=60)

# Maximum delay between a row being received and becoming visible in its feed.
IDLE_ALLOWANCE = timedelta(minutes=5)

MAX_TIMESTAMP = datetime(9999, 1, 1)


def stream_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Stream Parquet files from a directory using the schema of the named table.

    Each batch reads all available files. File order does not reflect row order, so reading only
    part of a backlog could advance the watermark past on-time rows in the remaining files.
    """
    return spark.readStream.schema(SCHEMAS[table]).parquet(
        path, recursiveFileLookup=True
    )


def union_feeds(errors: DataFrame, resumes: DataFrame) -> DataFrame:
    """Union both feeds' valid rows with a common ``event_ts``. Resumes have a null ``cause``."""
    errors = errors.filter("event_ts IS NOT NULL AND cause IS NOT NULL")
    resumes = resumes.filter("resume_ts IS NOT NULL")
    return errors.select(
        "seq", "machine_id", "cause", "event_ts", "received_at"
    ).unionByName(
        resumes.selectExpr("machine_id", "resume_ts AS event_ts", "received_at"),
        allowMissingColumns=True,
    )


class ArrivalTimeJob(StreamJob):
    """A streaming job that emits results only once the arrival-time watermark finalizes them."""

    def __init__(
        self, spark: SparkSession, dest: str, lateness: timedelta = ALLOWED_LATENESS
    ):
        super().__init__(spark, dest)
        self.lateness = lateness
        self._clock_path = f"{dest}/clock"

    def advance_clock(self, timestamp: datetime) -> None:
        """Write a heartbeat for idle feeds, marking all arrivals before ``timestamp`` as delivered.

        The next batch still processes any rows delivered by then.
        """
        heartbeat_df = self.spark.range(1, numPartitions=1).select(
            timestamp_ntz_literal(timestamp).alias("received_at")
        )
        heartbeat_df.write.parquet(self._clock_path, mode="append")

    def keep_time(
        self, feeds: Sequence[DataFrame], idle: timedelta = IDLE_ALLOWANCE
    ) -> None:
        """Advance the clock to the current time minus ``idle`` so idle feeds do not block output.

        The current time is the latest arrival in ``feeds`` (batch DataFrames) plus the time elapsed
        since it was first seen. This needs no time zone and also works for historical data.
        """
        state_file = HadoopPath(self.spark, f"{self.dest}/last_arrival.json")
        latest_iso, seen_at = json.loads(
            state_file.read_note() or '["0001-01-01", null]'
        )
        latest_ts = datetime.fromisoformat(latest_iso)
        arrivals_df = reduce(
            lambda a, b: a.union(b), (feed.select("received_at") for feed in feeds)
        )
        new_arrivals_df = arrivals_df.filter(
            F.col("received_at") > timestamp_ntz_literal(latest_ts)
        )
        if max_received_at := new_arrivals_df.agg(F.max("received_at")).first()[0]:
            latest_ts, seen_at = max_received_at, time.time()
            state_file.write_note(json.dumps([latest_ts.isoformat(), seen_at]))
        if seen_at:
            self.advance_clock(
                latest_ts + timedelta(seconds=time.time() - seen_at) - idle
            )

    def close_feed(self) -> None:
        self.advance_clock(MAX_TIMESTAMP)

    def _ticks(self) -> DataFrame:
        HadoopPath(self.spark, self._clock_path).make_folder()
        return self.spark.readStream.schema("received_at timestamp_ntz").parquet(
            self._clock_path
        )

    def _is_timely(self) -> Column:
        return F.expr("received_at - event_ts") <= F.lit(self.lateness)
