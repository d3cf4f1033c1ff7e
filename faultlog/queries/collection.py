"""Queries on the file listings and log copies collected by polling the machines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.analytics import collection
from faultlog.operators import files
from faultlog.plans import backfill, collect
from faultlog.runtime.scratch import create_scratch_folder
from faultlog.sources import folders
from faultlog.sources.named_files import land_files
from faultlog.sources.tables import read_feeds, read_log_types, read_table


def scan_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files currently in each machine's log folder, with their roles."""
    return collection.current_file_catalog(
        read_table(spark, data_dir, "remote_files"),
        read_table(spark, data_dir, "machines"),
        read_log_types(spark, data_dir),
    )


def filter_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files from any listing that have a log extension."""
    return files.filter_log_files(_read_listed_files(spark, data_dir))


def filter_log_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files from any listing whose name contains a collected log type."""
    log_types = list(read_log_types(spark, data_dir))
    return files.filter_log_types(_read_listed_files(spark, data_dir), log_types)


def filter_treatment_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return treatment files, which record resume events, from any listing."""
    return files.filter_treatment_files(_read_listed_files(spark, data_dir))


def scan_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land each machine's current logs as text files and read them back as numbered lines."""
    landing_dir = create_scratch_folder(spark, "logs")
    logs = files.filter_log_files(read_table(spark, data_dir, "log_copies"))
    land_files(files.get_latest_copies(logs), landing_dir)
    return folders.scan_log_lines(spark, landing_dir)


def ingest_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the latest copy of each collected log into a line table, and return the manifest."""
    copies = read_table(spark, data_dir, "log_copies")
    log_types = read_log_types(spark, data_dir)
    return collect.ingest_logs(
        copies, list(log_types), create_scratch_folder(spark, "ingest")
    )


def snapshot_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily snapshots of each machine's desired log types, and return their line counts."""
    copies = read_table(spark, data_dir, "log_copies")
    machines = read_table(spark, data_dir, "machines")
    return collect.snapshot_logs(
        copies, create_scratch_folder(spark, "snapshots"), machines
    )


def backfill_compressed_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land current logs and gzip archives of older copies, then measure outages from both."""
    dest = create_scratch_folder(spark, "backfill")
    backfill.land_with_archives(
        read_table(spark, data_dir, "log_copies"), f"{dest}/landing"
    )
    return backfill.backfill_compressed_logs(spark, f"{dest}/landing", dest)


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each listed log was fully downloaded, and its last complete download time."""
    return collection.collection_gaps(
        read_table(spark, data_dir, "remote_files"),
        read_table(spark, data_dir, "log_copies"),
        read_log_types(spark, data_dir),
    )


def log_copy_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each copy of a log with the previous copy."""
    return collection.log_copy_changes(read_table(spark, data_dir, "log_copies"))


def arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that the streaming jobs would drop at each allowed lateness threshold."""
    return collection.arrival_lateness(*read_feeds(spark, data_dir))


def _read_listed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "remote_files").select(*files.FILE_KEY).distinct()
    )
