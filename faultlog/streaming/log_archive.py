"""Archive each line of logs that grow, rotate or are truncated at either end between polls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.operators.files import (
    FILE_KEY,
    LINE_IDENTITY,
    filter_log_files,
    number_duplicate_lines,
)
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import with_window_columns, position
from faultlog.runtime.scratch import materialize
from faultlog.sources.store import Table, hash_bucket
from faultlog.sources.tables import SCHEMAS
from faultlog.streaming.job import BatchwiseJob, WriteAheadLog
from faultlog.streaming.landing import read_batch_lines

_UNDATED_BUCKETS = 8


class LogArchiveStream(BatchwiseJob):
    """Appends complete, previously unseen lines from ``.log`` files. Source: log copies.

    Lines are deduplicated by text and occurrence number within a copy, so their position in the
    file may change. The archive extends the ``log_lines`` schema, with ``seq`` numbering the lines
    of each file. It is partitioned by log timestamp date, and a batch reads only the affected days.
    """

    def __init__(
        self, spark: SparkSession, dest: str, log_format: LogFormat = STANDARD_FORMAT
    ):
        super().__init__(spark, dest)
        self.log_format = log_format
        schema = (
            f"{SCHEMAS['log_lines']}, occurrence bigint, copy_id bigint, day string"
        )
        self.archive = Table(
            spark, f"{dest}/archive", schema, {"day": "day"}, (*FILE_KEY, "seq")
        )
        lengths_schema = "machine_id bigint, file_name string, seq bigint"
        self._lengths = Table(spark, f"{dest}/archive_lengths", lengths_schema)

    def result(self) -> DataFrame:
        return self.archive.read().selectExpr(
            *FILE_KEY,
            "seq AS line_no",
            "line",
            "occurrence",
            "copy_id",
            "received_at AS polled_at",
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        wal = WriteAheadLog(self.spark, f"{self.dest}/new_lines", self.archive.schema)
        new_lines_df = wal.made_once(
            batch_id, lambda: self._numbered(self._unseen(batch_df))
        )
        self.archive.append_batch(new_lines_df, [*FILE_KEY, "seq"])
        self._lengths.append_and_fold(
            _get_max_seq_per_file(new_lines_df), _get_max_seq_per_file
        )

    def _unseen(self, copies_df: DataFrame) -> DataFrame:
        """Return lines not yet archived, each taken from the earliest copy that contains it."""
        lines_df = number_duplicate_lines(
            read_batch_lines(filter_log_files(copies_df), finished_only=True)
        )
        undated_bucket = F.expr(
            f"'undated-' || {hash_bucket(_UNDATED_BUCKETS, *FILE_KEY)}"
        )
        day = F.coalesce(
            F.to_date(self.log_format.stamp()).cast("string"), undated_bucket
        )
        deduped_df = materialize(
            lines_df.groupBy(*LINE_IDENTITY)
            .agg(F.min(F.struct("polled_at", "copy_id", "line_no")).alias("first"))
            .select(*LINE_IDENTITY, "first.*", day.alias("day"))
        )
        return deduped_df.join(
            self.archive.read_near(deduped_df), list(LINE_IDENTITY), "left_anti"
        )

    def _numbered(self, lines_df: DataFrame) -> DataFrame:
        arrival_order = ["polled_at", "copy_id", "line_no"]
        numbered_df = with_window_columns(
            lines_df, FILE_KEY, arrival_order, place=position()
        )
        with_offsets_df = join_lookup(
            numbered_df, _get_max_seq_per_file(self._lengths.read()), FILE_KEY, "left"
        )
        return with_offsets_df.withColumns(
            {
                "seq": F.zeroifnull("seq") + F.col("place"),
                "received_at": F.col("polled_at"),
            }
        )


def _get_max_seq_per_file(lines: DataFrame) -> DataFrame:
    return lines.groupBy(*FILE_KEY).agg(F.max("seq").alias("seq"))
