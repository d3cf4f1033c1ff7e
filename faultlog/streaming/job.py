"""Shared streaming job infrastructure: startup, checkpoint recovery and cross-batch state."""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faultlog.runtime.jvm import HadoopPath
from faultlog.runtime.scratch import scratch_scope
from faultlog.sources.store import Table

# Default processing-time trigger for all streaming jobs.
DEFAULT_TRIGGER_INTERVAL = "1 minute"


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoint under ``dest``.

    Restarting with the same ``dest`` resumes from the checkpoint without data loss or duplicates.
    """

    def __init__(self, spark: SparkSession, dest: str):
        self.spark = spark
        self.dest = dest

    def start(
        self, *sources: DataFrame, every: str | None = DEFAULT_TRIGGER_INTERVAL
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every``, or ``availableNow`` if it is None."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = self._writer(*sources).trigger(**trigger)
        return writer.start(checkpointLocation=f"{self.dest}/checkpoint")

    def catch_up(self, *sources: DataFrame) -> None:
        """Process all available input, then stop."""
        self.start(*sources, every=None).awaitTermination()

    def close_feed(self) -> None:
        """Signal end of input so that the next batch flushes all pending results."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main output table."""

    @abstractmethod
    def _writer(self, *sources: DataFrame) -> DataStreamWriter:
        """Build the stream writer, leaving the trigger and checkpoint location unset."""


class BatchwiseJob(StreamJob):
    """A streaming job that applies batch operators to each micro-batch.

    Spark replays uncommitted batches, so ``process`` must be idempotent.
    """

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the job's tables."""

    def _combine(self, *sources: DataFrame) -> DataFrame:
        (source,) = sources
        return source

    def _writer(self, *sources: DataFrame) -> DataStreamWriter:
        def process_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                self.process(batch_df, batch_id)

        return self._combine(*sources).writeStream.foreachBatch(process_with_cleanup)


def get_latest_versions(df: DataFrame, *key: str) -> DataFrame:
    """Return the row with the highest ``batch_id`` for each key."""
    latest_df = df.groupBy(*key).agg(F.max_by(F.struct("*"), "batch_id").alias("_row"))
    return latest_df.select("_row.*")


class WriteAheadLog:
    """Persists a micro-batch's output before it is written to multiple tables.

    A replayed batch reuses the logged rows instead of recomputing them from tables that an
    earlier attempt may have partially updated.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._rows = Table(spark, f"{path}/rows", schema)
        self._made_by = HadoopPath(spark, f"{path}/batch")

    def made_once(
        self, batch_id: int, compute_fn: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return this batch's rows, calling ``compute_fn`` only if they are not already logged."""
        if self._made_by.read_note() != str(batch_id):
            self._rows.replace(compute_fn())
            self._made_by.write_note(str(batch_id))
        return self.read()

    def read(self) -> DataFrame:
        """Read the rows of the most recently logged batch."""
        return self._rows.read()


class BatchStateStore:
    """Persists rows and timestamps from one micro-batch to the next.

    A machine that never resumes accumulates unbounded open errors, too many for a single key in
    Spark's state store. Storing them in a table distributes them across the cluster instead.
    Batches alternate between two slots, so the previous state stays intact if a batch is replayed.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._slots = [Table(spark, f"{path}/rows-{slot}", schema) for slot in range(2)]
        self._notes = [
            HadoopPath(spark, f"{path}/times-{slot}.json") for slot in range(2)
        ]

    def rows_for(self, batch_id: int) -> DataFrame:
        """Load the rows saved by the previous batch."""
        return self._slots[(batch_id - 1) % 2].read()

    def leave_rows(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Save rows for the next batch and return them as read back from storage."""
        slot = self._slots[batch_id % 2]
        slot.replace(df)
        return slot.read()

    def times_for(self, batch_id: int) -> dict[str, datetime]:
        """Load the named timestamps saved by the previous batch."""
        iso_timestamps = json.loads(self._notes[(batch_id - 1) % 2].read_note() or "{}")
        return {
            name: datetime.fromisoformat(value)
            for name, value in iso_timestamps.items()
        }

    def leave_times(self, batch_id: int, timestamps: dict[str, datetime]) -> None:
        """Save named timestamps for the next batch."""
        self._notes[batch_id % 2].write_note(
            json.dumps(timestamps, default=datetime.isoformat)
        )
