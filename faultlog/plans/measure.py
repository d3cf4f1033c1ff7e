"""Measure: derive outages from logs and event feeds, and write them to history tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.operators.events import LINE_KEY, parse_keyword_lines, filter_valid_errors
from faultlog.operators.files import FILE_KEY, number_duplicate_lines
from faultlog.operators.history import OUTAGE_KEY, number_occurrences
from faultlog.operators.matching import (
    BY_MACHINE,
    compute_downtime_minutes,
    machine_outages,
    match_next_resume,
    revise_outages,
)
from faultlog.runtime.scratch import materialize, materialize_if_large, scratch_scope
from faultlog.sources.layouts import BY_CAUSE_BUCKET, FOLDER_PER_CAUSE, by_event_period
from faultlog.sources.store import Table

_OUTAGE_SCHEMA = (
    "seq bigint, machine_id bigint, cause string, event_ts timestamp_ntz, "
    "resume_ts timestamp_ntz, downtime_min double"
)


def measured_history_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of closed outages measured from logs.

    It is partitioned by cause bucket and month, so a run rewrites only the months it measured.
    """
    partitions = BY_CAUSE_BUCKET | by_event_period("month")
    schema = f"{_OUTAGE_SCHEMA}, file_name string, line_id bigint"
    return Table(
        spark, f"{dest}/history", schema, partitions, sort_by=("cause", "event_ts")
    )


def rejected_line_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of keyword lines the last run could not parse, with the reason for each."""
    schema = (
        "seq bigint, machine_id bigint, file_name string, line string, problem string"
    )
    return Table(spark, f"{dest}/rejected_lines", schema)


def event_history_table(
    spark: SparkSession,
    dest: str,
    file_format: str = "parquet",
    folder_per_cause: bool = False,
) -> Table:
    """Return the append-only history table, partitioned by cause or cause bucket.

    ``run`` identifies the run that inserted each row.
    """
    schema = (
        "machine_id bigint, cause string, event_ts timestamp_ntz, occurrence int, "
        "downtime_min double, run int"
    )
    partitions = FOLDER_PER_CAUSE if folder_per_cause else BY_CAUSE_BUCKET
    path = f"{dest}/event_history"
    return Table(spark, path, schema, partitions, ("cause", "event_ts"), file_format)


def outage_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of open and closed outages, with each row's last ``change`` and ``run``."""
    schema = f"{_OUTAGE_SCHEMA}, change string, run int"
    return Table(
        spark,
        f"{dest}/outages",
        schema,
        by_event_period("week"),
        sort_by=("resume_ts",),
    )


def measure_outages(
    lines: DataFrame,
    dest: str,
    log_format: LogFormat = STANDARD_FORMAT,
    match_keys: Sequence[str] = BY_MACHINE,
) -> DataFrame:
    """Return the closed outages in ``lines``, and quarantine unparseable keyword lines.

    The logs are scanned once. Only the few lines with a keyword are materialized, and only
    rejected lines retain their text. ``lines`` has the ``log_lines`` schema or comes from
    ``explode_copy_lines``; either way, ``line_id`` identifies an error's line across runs.
    """
    parsed = _deduplicate_keyword_lines(lines, log_format)
    parsed = materialize(
        parsed.withColumn("line", F.expr("if(problem IS NULL, NULL, line)"))
    )

    rejected = rejected_line_table(lines.sparkSession, dest)
    rejected.replace(
        parsed.filter("problem IS NOT NULL").select(*rejected.columns).distinct()
    )

    errors = parsed.filter("is_error").select(*LINE_KEY, "line_id", "cause", "event_ts")
    resumes = parsed.filter("is_resume").select(
        *match_keys, F.col("event_ts").alias("resume_ts")
    )
    closed_outages = match_next_resume(errors, resumes, match_keys).filter(
        "resume_ts IS NOT NULL"
    )
    return compute_downtime_minutes(closed_outages)


@scratch_scope()
def logs_to_downtime(
    lines: DataFrame,
    dest: str,
    log_format: LogFormat = STANDARD_FORMAT,
    match_keys: Sequence[str] = BY_MACHINE,
) -> DataFrame:
    """Measure the outages in ``lines``, upsert them into the history at ``dest`` and return it.

    Reruns add no duplicates. An outage is updated if the logs now show an earlier resume, and
    is retained if its source lines are no longer present.
    """
    history = measured_history_table(lines.sparkSession, dest)
    key_cols = [*FILE_KEY, "line_id", "cause", "event_ts"]
    history.merge(measure_outages(lines, dest, log_format, match_keys), key_cols)
    return history.read()


@scratch_scope()
def append_event_history(outages: DataFrame, history: Table, run: int) -> None:
    """Append new outages to an ``event_history_table`` without modifying existing rows.

    Histories store no line numbers, so an outage is keyed by machine, cause, timestamp and its
    occurrence number within that group. Each run must include all outages seen so far in a group.
    """
    outages = materialize_if_large(outages.select("seq", *OUTAGE_KEY, "downtime_min"))
    is_before_batch = F.col("event_ts") < outages.agg(F.min("event_ts")).scalar()
    history.append_missing(
        number_occurrences(outages).withColumn("run", F.lit(run)),
        key=[*OUTAGE_KEY, "occurrence"],
        among=F.isnull("event_ts") | ~is_before_batch,
    )


@scratch_scope()
def repair_late_outages(
    errors: DataFrame,
    resumes: DataFrame,
    dest: str,
    run: int,
    earlier_resumes: DataFrame | None = None,
) -> DataFrame:
    """Merge arbitrarily late errors and resumes into the outage table at ``dest`` and return it.

    ``change`` records how this ``run`` affected each row: ``inserted``, ``closed``, ``shortened``
    or ``unchanged``. Pass either all resumes, or the new ones and ``earlier_resumes`` separately.
    The latter avoids rematching existing outages that the new events cannot affect.
    """
    table = outage_table(errors.sparkSession, dest)
    if table.exists() or earlier_resumes is not None:
        existing = table.read()
        new_errors = (
            filter_valid_errors(errors).distinct().join(existing, "seq", "left_anti")
        )
        updates = revise_outages(existing, new_errors, resumes, earlier_resumes)
    else:
        updates = machine_outages(errors, resumes).withColumn(
            "change", F.lit("inserted")
        )
    table.merge(updates.withColumn("run", F.lit(run)), ["seq"])

    change_type = F.when(F.col("run") == run, F.col("change")).otherwise("unchanged")
    return table.read().withColumn("change", change_type).drop("run")


def _deduplicate_keyword_lines(lines: DataFrame, log_format: LogFormat) -> DataFrame:
    """Parse keyword lines and assign each a stable ``line_id``.

    A collector's ``seq`` is stable, but line numbers shift when a file is trimmed. Without
    ``seq``, lines are deduplicated across a file's copies by text and occurrence number.
    """
    if "seq" in lines.columns:
        return parse_keyword_lines(
            lines.selectExpr(*LINE_KEY, "line", "seq AS line_id"), log_format
        )
    keyword_lines = lines.filter(
        log_format.reports_error() | log_format.reports_resume()
    )
    deduplicated = (
        number_duplicate_lines(keyword_lines)
        .groupBy(*FILE_KEY, "line", F.xxhash64("line", "occurrence").alias("line_id"))
        .agg(F.max("line_no").alias("seq"))
    )
    return parse_keyword_lines(deduplicated, log_format)
