"""Read folders of log and history files as tables.

A file's machine ID comes from the innermost ``machine_id=<number>`` folder in its path and
defaults to 0. All readers start from the full listing, so they also include files that are
empty or whose names start with a dot or an underscore. A ``name_filter`` is a predicate on
``file_name``; files that do not match are never opened.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.file_names import is_event_file
from faultlog.functions.times import from_instant
from faultlog.operators.files import FILE_KEY, explode_lines
from faultlog.operators.history_files import parse_history_files
from faultlog.runtime.scratch import materialize
from faultlog.sources.listing import list_files
from faultlog.sources.text_files import read_chunks, read_chunks_with_header


def scan_file_catalog(spark: SparkSession, path: str) -> DataFrame:
    """List a folder's files recursively, without reading their contents."""
    machine_id = F.regexp_extract("path", r"^.*/machine_id=(-?\d+)/", 1).try_cast(
        "bigint"
    )
    return list_files(spark, path).select(
        F.zeroifnull(machine_id).alias("machine_id"),
        "file_name",
        "path",
        "size_bytes",
        from_instant("modified").alias("modified_at"),
    )


def scan_log_copies(
    spark: SparkSession, path: str, name_filter: Column | None = None
) -> DataFrame:
    """List landed files as log copies, using the modification time as ``polled_at``.

    The schema matches ``log_copies``, with ``path`` and ``size_bytes`` in place of ``content``.
    Jobs filter the copies first, and open only those that they pass to ``explode_copy_lines``.
    """
    return _snapshot_listing(spark, path, name_filter).select(
        F.xxhash64("path", "modified_at", "size_bytes").alias("copy_id"),
        *FILE_KEY,
        F.col("modified_at").alias("polled_at"),
        "path",
        "size_bytes",
    )


def explode_copy_lines(
    copies: DataFrame,
    keep_empty: bool = False,
    finished_only: bool = False,
    missing_ok: bool = False,
) -> DataFrame:
    """Apply ``explode_lines`` to log copies from either a table or ``scan_log_copies``."""
    if "content" in copies.columns:
        return explode_lines(copies, keep_empty, finished_only)
    chunks = read_chunks(copies, missing_ok).filter("lines_before = 0 OR content != ''")
    lines = explode_lines(chunks, keep_empty, finished_only)
    return lines.withColumn("line_no", F.expr("lines_before + line_no")).drop(
        "lines_before"
    )


def scan_log_lines(
    spark: SparkSession, path: str, name_filter: Column | None = None
) -> DataFrame:
    """Read text files as rows of ``machine_id``, ``file_name``, ``line_no`` and ``line``."""
    lines = explode_copy_lines(scan_log_copies(spark, path, name_filter))
    return lines.select(*FILE_KEY, "line_no", "line")


def scan_history_files(spark: SparkSession, path: str) -> DataFrame:
    """Read event files with the ``history_files`` schema; content is null if not valid UTF-8.

    A large file is split into several rows, each with the header and a ``rows_before`` offset.
    ``subfolder`` is the file's folder relative to its machine's folder, and is normally empty.
    """
    subfolder = F.regexp_extract("path", r"^.*/machine_id=-?\d+/(?:(.*)/)?", 1)
    return read_chunks_with_header(
        _snapshot_listing(spark, path, is_event_file())
    ).select(
        F.xxhash64("machine_id", subfolder, "file_name").alias("file_id"),
        *FILE_KEY,
        "content",
        "rows_before",
        subfolder.alias("subfolder"),
    )


def scan_event_history(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of per-cause CSV histories as one typed table, with nulls for bad values."""
    return parse_history_files(scan_history_files(spark, path))


def _snapshot_listing(
    spark: SparkSession, path: str, name_filter: Column | None
) -> DataFrame:
    """Materialize the listing so that all steps and retries of a job see the same files."""
    catalog = scan_file_catalog(spark, path)
    return materialize(catalog if name_filter is None else catalog.filter(name_filter))
