"""Backfill: measure outages from current logs and their compressed archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.operators.events import parse_keyword_lines
from faultlog.operators.files import FILE_KEY, LINE_IDENTITY, number_duplicate_lines
from faultlog.operators.lookup import join_lookup
from faultlog.operators.matching import (
    BY_MACHINE,
    compute_downtime_minutes,
    match_next_resume,
)
from faultlog.runtime.scratch import materialize, scratch_scope
from faultlog.sources.folders import explode_copy_lines, scan_log_copies
from faultlog.sources.layouts import BY_CAUSE_BUCKET
from faultlog.sources.named_files import land_files
from faultlog.sources.store import Table

# Suffix that log rotation adds to an archive: an optional number, then the codec extension.
_ARCHIVE_SUFFIX = r"(\.-?[0-9]+)?\.(gz|bz2|zst)\z"


def backfilled_history_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of backfilled closed outages, partitioned by cause bucket.

    ``recovered`` is true if the error appeared only in compressed logs when last measured.
    """
    schema = (
        "machine_id bigint, file_name string, line string, occurrence bigint, cause string, "
        "event_ts timestamp_ntz, resume_ts timestamp_ntz, downtime_min double, recovered boolean"
    )
    path = f"{dest}/backfilled_history"
    return Table(spark, path, schema, BY_CAUSE_BUCKET, sort_by=("cause", "event_ts"))


@scratch_scope()
def land_with_archives(copies: DataFrame, dest: str) -> None:
    """Write each file's latest copy uncompressed and older copies as ``<name>.<copy_id>.gz``."""
    copies = copies.filter("content IS NOT NULL")
    latest = copies.groupBy(*FILE_KEY).agg(
        F.max(F.struct("polled_at", "copy_id")).alias("newest")
    )
    with_latest = join_lookup(copies, latest, FILE_KEY)
    land_files(with_latest.filter("copy_id = newest.copy_id"), dest)
    archive_name = F.expr("concat_ws('.', file_name, copy_id, 'gz')")
    archives = with_latest.filter("copy_id != newest.copy_id").withColumn(
        "file_name", archive_name
    )
    land_files(archives, dest, codec="gzip")


@scratch_scope()
def backfill_compressed_logs(
    spark: SparkSession, folder: str, dest: str, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Upsert outages from a folder of logs and archives, and return the updated history.

    Archives are mapped to their original log name. Copies overlap, so lines are deduplicated by
    their text and their occurrence number among identical lines in the same copy.
    """
    log_name = F.regexp_replace("file_name", _ARCHIVE_SUFFIX, "")
    lines = explode_copy_lines(
        scan_log_copies(spark, folder, log_format.may_report(log_name))
    ).withColumn(
        "file_name",
        F.when(F.col("is_compressed"), log_name).otherwise(F.col("file_name")),
    )
    parsed = materialize(
        parse_keyword_lines(lines, log_format).filter("is_error OR is_resume")
    )
    events = materialize(
        number_duplicate_lines(parsed)
        .groupBy(*LINE_IDENTITY, "cause", "event_ts", "is_error", "is_resume")
        .agg(F.bool_and("is_compressed").alias("recovered"))
    )
    errors = events.filter("is_error").drop("is_error", "is_resume")
    resumes = events.filter("is_resume").selectExpr(
        "machine_id", "event_ts AS resume_ts"
    )
    closed_outages = match_next_resume(errors, resumes, BY_MACHINE).filter(
        "resume_ts IS NOT NULL"
    )

    history = backfilled_history_table(spark, dest)
    history.merge(compute_downtime_minutes(closed_outages), LINE_IDENTITY)
    return history.read()
