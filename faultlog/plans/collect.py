"""Collect: load the landed copies of log files into line tables.

Every poll copies entire files, so a load replaces the lines of the files in its batch and leaves
other files unchanged. Loads are idempotent and can run in any order.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.operators.files import (
    FILE_KEY,
    filter_desired_types,
    filter_log_files,
    filter_log_types,
    is_downloaded,
)
from faultlog.operators.lookup import join_lookup
from faultlog.runtime.scratch import materialize, scratch_scope
from faultlog.sources.folders import explode_copy_lines
from faultlog.sources.store import Table

# Date format for snapshot labels, e.g. 2025-Jan-06.
SNAPSHOT_LABEL = "yyyy-MMM-dd"

_COPY_SCHEMA = (
    "machine_id bigint, file_name string, copy_id bigint, polled_at timestamp_ntz"
)


class CollectedLines:
    """Stores the lines of the latest copy per file and, optionally, per ``labels`` columns.

    Each load appends its lines to a new partition, then commits the copies to a manifest with
    one row per file. Its cost therefore scales with the poll size, and readers never see an
    interrupted load. Superseded lines stay on disk until ``compact`` is run.
    """

    def __init__(self, spark: SparkSession, path: str, labels: Sequence[str] = ()):
        self._key = [*labels, *FILE_KEY]
        base_schema = (
            "".join(f"{label} string, " for label in labels)
            + f"{_COPY_SCHEMA}, load_id string"
        )
        self._manifest = Table(
            spark, f"{path}_manifest", f"{base_schema}, n_lines bigint, n_chars bigint"
        )
        self._lines = Table(
            spark,
            path,
            f"{base_schema}, line_no bigint, line string, part string",
            partitions={name: name for name in (*labels, "part")},
            sort_by=(*FILE_KEY, "line_no"),
        )

    def manifest(self) -> DataFrame:
        """Return the current copies with their stored line and character counts."""
        return self._manifest.read().drop("load_id")

    def read(self) -> DataFrame:
        """Return the lines of the current copies."""
        return (
            self._current_lines().filter("line_no IS NOT NULL").drop("load_id", "part")
        )

    @scratch_scope()
    def load(self, copies: DataFrame) -> None:
        """Load the latest copy of each file, unless the same or a newer copy is already stored."""
        version = F.struct("polled_at", "copy_id")
        load_id = F.lit(uuid.uuid4().hex)
        stored_versions = self._manifest.read().select(
            *self._key, version.alias("stored")
        )
        new_versions = materialize(
            copies.filter(is_downloaded(copies))
            .groupBy(self._key)
            .agg(F.max(version).alias("newest"))
            .join(stored_versions, self._key, "left")
            .filter("stored IS NULL OR newest > stored")
            .select(*self._key, "newest.copy_id", load_id.alias("part"))
        )
        if new_versions.isEmpty():
            return
        new_copies = join_lookup(
            copies, new_versions.select("copy_id"), ["copy_id"], "left_semi"
        )
        # Write an empty copy as one row with a null line so it still gets a manifest entry.
        lines = explode_copy_lines(new_copies, keep_empty=True)
        self._lines.append(lines.withColumns({"load_id": load_id, "part": load_id}))

        written_lines = self._lines.read_near(new_versions).filter(
            F.col("part") == load_id
        )
        manifest_entries = written_lines.groupBy(
            *self._key, "copy_id", "polled_at", "load_id"
        ).agg(
            F.expr("count(line) AS n_lines"),
            F.expr("coalesce(sum(length(line)), 0) AS n_chars"),
        )
        self._manifest.merge(manifest_entries, self._key)

    @scratch_scope()
    def compact(self) -> None:
        """Rewrite the table, dropping lines from superseded copies and uncommitted loads."""
        self._lines.rewrite(
            self._current_lines().withColumn("part", F.lit("compacted"))
        )

    def _current_lines(self) -> DataFrame:
        current_keys = self._manifest.read().select("copy_id", "load_id")
        lines = join_lookup(
            self._lines.read(), current_keys, current_keys.columns, "left_semi"
        )
        return lines.select(self._lines.columns)


def line_table(spark: SparkSession, dest: str) -> CollectedLines:
    """Return the table of lines from each file's latest copy."""
    return CollectedLines(spark, f"{dest}/lines")


def snapshot_table(spark: SparkSession, dest: str) -> CollectedLines:
    """Return the table of lines from each file's latest copy per day, partitioned by day."""
    return CollectedLines(spark, f"{dest}/snapshots", ["snapshot"])


def failed_download_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of copies that landed without content."""
    return Table(spark, f"{dest}/failed_downloads", _COPY_SCHEMA)


def ingest_logs(copies: DataFrame, log_types: Sequence[str], dest: str) -> DataFrame:
    """Load the ``.log`` files of the given types, or of any type if none is given.

    Returns the manifest of the whole table, with counts computed from the stored data. Failed
    downloads leave existing lines unchanged and are recorded in ``failed_download_table``.
    """
    spark = copies.sparkSession
    log_copies = filter_log_types(filter_log_files(copies), log_types)
    failed_downloads = log_copies.filter(~is_downloaded(log_copies))
    failed_download_table(spark, dest).append_missing(failed_downloads, ["copy_id"])

    table = line_table(spark, dest)
    table.load(log_copies)
    return table.manifest()


def snapshot_logs(
    copies: DataFrame,
    dest: str,
    machines: DataFrame | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Store a daily snapshot of the logs matching each machine's ``desired_types``.

    The snapshot date is the poll date, unless ``as_of`` overrides it for all copies. Returns the
    stored copies with their line counts.
    """
    log_copies = filter_log_files(copies)
    if machines is not None:
        log_copies = filter_desired_types(log_copies, machines)
    snapshot_date = F.to_date("polled_at") if as_of is None else F.lit(as_of)

    snapshots = snapshot_table(copies.sparkSession, dest)
    snapshots.load(
        log_copies.withColumn("snapshot", F.date_format(snapshot_date, SNAPSHOT_LABEL))
    )
    return snapshots.manifest().drop("polled_at", "n_chars")
