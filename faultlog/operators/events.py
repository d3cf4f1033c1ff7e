"""Extract error and resume events from log lines, and clean event feeds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.functions.columns import evaluate_once
from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.functions.text import literal_pattern, contains_keyword
from faultlog.operators.files import FILE_KEY

LINE_KEY = ("seq", *FILE_KEY)


def filter_error_lines(
    lines: DataFrame, level: str = STANDARD_FORMAT.error_keyword
) -> DataFrame:
    """Keep lines containing ``level`` as a case-insensitive substring, even ``errors=0``."""
    return lines.filter(contains_keyword("line", level))


def filter_resume_lines(
    lines: DataFrame, keyword: str = STANDARD_FORMAT.resume_keyword
) -> DataFrame:
    """Keep lines containing ``keyword`` as a case-insensitive substring, even ``presumed``."""
    return lines.filter(contains_keyword("line", keyword))


def with_event_timestamp(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Add ``event_ts``: the line's parsed timestamp, or null."""
    return lines.withColumn("event_ts", evaluate_once(log_format.stamp()))


def filter_timestamped_lines(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Keep lines that have a timestamp, and add it as ``event_ts``."""
    return with_event_timestamp(lines, log_format).filter("event_ts IS NOT NULL")


def extract_error_events(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Parse each error line into timestamp, cause and level.

    ``status`` is ``ok`` or the reason the line is unusable: ``no_stamp`` or ``no_code``.
    """
    parsed_df = with_event_timestamp(
        lines.filter(log_format.reports_error()), log_format
    ).select(
        *LINE_KEY,
        "event_ts",
        log_format.code().alias("cause"),
        F.when(F.isnotnull("event_ts"), log_format.level()).alias("level"),
    )
    status = F.coalesce(_rejection_reason(needs_code=F.lit(True)), F.lit("ok"))
    return parsed_df.distinct().withColumn("status", status)


def extract_resume_events(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return each machine's distinct resume timestamps, with their line count and first ``seq``.

    An event is ``doubtful`` if the keyword only appears mid-word, as in ``presumed``.
    """
    word_start_pattern = f"(?i)(?<![a-z]){literal_pattern(log_format.resume_keyword)}"
    return (
        filter_timestamped_lines(lines.filter(log_format.reports_resume()), log_format)
        .select(
            *LINE_KEY,
            "event_ts",
            F.col("line").rlike(word_start_pattern).alias("is_clear"),
        )
        .distinct()
        .groupBy("machine_id", F.col("event_ts").alias("resume_ts"))
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("min(seq) AS first_seq"),
            F.expr("NOT bool_or(is_clear) AS doubtful"),
        )
    )


def parse_keyword_lines(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Find and parse error and resume lines in a single pass over the logs.

    Adds ``event_ts``, ``cause``, the valid-event flags ``is_error`` and ``is_resume`` (both may
    be true), and ``problem`` if a required timestamp or error code is missing.
    """
    reports_error = log_format.reports_error()
    reports_resume = log_format.reports_resume()
    has_timestamp = F.isnotnull("event_ts")
    return (
        with_event_timestamp(lines.filter(reports_error | reports_resume), log_format)
        .withColumns({"_reports_error": reports_error, "cause": log_format.code()})
        .withColumns(
            {
                "is_error": F.col("_reports_error")
                & has_timestamp
                & F.isnotnull("cause"),
                "is_resume": reports_resume & has_timestamp,
                "problem": _rejection_reason(needs_code=F.col("_reports_error")),
            }
        )
        .drop("_reports_error")
    )


def extract_distinct_events(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Extract distinct events from file copies; a line that is both error and resume yields two.

    Copies of a file share most of their lines, so deduplicate before parsing timestamps.
    """
    lines = lines.select(*FILE_KEY, "line")
    deduped_df = lines.filter(
        log_format.reports_error() | log_format.reports_resume()
    ).distinct()
    return (
        parse_keyword_lines(deduped_df, log_format)
        .selectExpr(
            "*", "stack(2, 'error', is_error, 'resume', is_resume) AS (kind, applies)"
        )
        .filter("applies")
        .selectExpr(
            *lines.columns,
            "kind",
            "event_ts",
            "if(kind = 'error', cause, NULL) AS cause",
        )
    )


def filter_valid_errors(errors: DataFrame) -> DataFrame:
    """Keep errors that have a timestamp and a cause. Duplicate deliveries are not removed."""
    return errors.filter("event_ts IS NOT NULL AND cause IS NOT NULL").select(
        "seq", "machine_id", "cause", "event_ts"
    )


def latest_event_time(errors: DataFrame, resumes: DataFrame) -> Column:
    """Return the fleet's latest valid error or resume timestamp, used as the feeds' as-of time."""
    event_times = (
        filter_valid_errors(errors)
        .select("event_ts")
        .union(resumes.select("resume_ts"))
    )
    return event_times.agg(F.max("event_ts")).scalar()


def _rejection_reason(needs_code: Column) -> Column:
    return F.when(F.isnull("event_ts"), "no_stamp").when(
        needs_code & F.isnull("cause"), "no_code"
    )
