"""Monitor a landing directory where polls add log files or overwrite them in place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.operators.files import get_latest_copies
from faultlog.runtime.jvm import HadoopPath
from faultlog.runtime.scratch import materialize, scratch_scope
from faultlog.sources.folders import explode_copy_lines, scan_log_copies
from faultlog.sources.store import Table

_LISTED_COPY_SCHEMA = (
    "copy_id bigint, machine_id bigint, file_name string, polled_at timestamp_ntz, path string, "
    "size_bytes bigint"
)


class LandingFolder:
    """Emits a log copy whenever a file is added or its size or modification time changes.

    Spark's file source never rereads a path, so each directory listing is diffed against the
    previous one. The changes are appended to a table under ``dest``, which is read as a stream.
    """

    def __init__(self, spark: SparkSession, folder: str, dest: str):
        self._spark, self._folder = spark, folder
        self._arrivals = Table(spark, f"{dest}/landing/arrivals", _LISTED_COPY_SCHEMA)
        self._last_listing = Table(spark, f"{dest}/landing/listing", "copy_id bigint")

    @scratch_scope()
    def poll(self) -> None:
        """Emit the changes since the last poll. Some may be emitted again after an interruption."""
        listing_df = scan_log_copies(self._spark, self._folder)
        changed_df = materialize(
            listing_df.join(self._last_listing.read(), "copy_id", "left_anti")
        )
        if not changed_df.isEmpty():
            self._arrivals.append(changed_df)
            self._last_listing.replace(listing_df)

    def stream(self) -> DataFrame:
        """Return a stream of the emitted log copies, with the schema of ``scan_log_copies``."""
        HadoopPath(self._spark, self._arrivals.path).make_folder()
        return self._spark.readStream.schema(_LISTED_COPY_SCHEMA).parquet(
            self._arrivals.path
        )


def read_batch_lines(batch_df: DataFrame, finished_only: bool = False) -> DataFrame:
    """Read the lines from a batch of log copies, deduplicating the copies by path."""
    copies_df = (
        get_latest_copies(batch_df, per=["path"])
        if "path" in batch_df.columns
        else batch_df
    )
    return explode_copy_lines(copies_df, finished_only=finished_only, missing_ok=True)
