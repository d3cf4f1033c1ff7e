"""Reading downtime histories kept as one ``Date,downtime`` CSV file per cause.

The input has one row per file, with ``file_id``, ``machine_id``, ``file_name`` and ``content``.
A long file may instead come in pieces that repeat its header and tell their ``rows_before``.
Every file is read by its own header, which Spark's CSV source cannot do for a folder of files
whose columns differ. Fields are split at commas, without quoting or trimming. No content is
shuffled here: a file is taken apart in the task that reads it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.functions.columns import evaluate_once
from faultlog.functions.file_names import is_event_file
from faultlog.functions.text import is_blank, split_lines
from faultlog.operators.files import extract_cause_from_file, filter_event_files
from faultlog.operators.forecast import WINDOW

# Required header columns of a history file.
DATE_COLUMN = "Date"
DOWNTIME_COLUMN = "downtime"

# The time separator is a colon or, in manually edited files, a hyphen.
_DATE_PATTERN = r"^\d{4}-\d\d-\d\d \d\d([:-])\d\d\1\d\d\z"
_DOWNTIME_PATTERN = r"^-?\d+(\.\d+)?\z"


def extract_raw_history_rows(files: DataFrame) -> DataFrame:
    """Return the data rows of all valid files, with raw ``date_text`` and ``downtime_text``.

    ``row_no`` is the 1-based row number within a file, excluding the header and blank lines.
    """
    row_offset = F.col("rows_before") if "rows_before" in files.columns else F.lit(0)
    exploded = (
        extract_cause_from_file(_split_header_and_rows(filter_event_files(files)))
        .filter("problem IS NULL")
        .select(
            "file_id",
            "machine_id",
            "file_name",
            "cause",
            "_date_at",
            "_downtime_at",
            row_offset.alias("_rows_before"),
            F.posexplode("_rows").alias("_index", "_row"),
        )
    )
    return exploded.selectExpr(
        "file_id",
        "_rows_before + _index + 1L AS row_no",
        "machine_id",
        "file_name",
        "cause",
        "split_part(_row, ',', _date_at) AS date_text",
        "split_part(_row, ',', _downtime_at) AS downtime_text",
    )


def normalize_event_times(df: DataFrame, source_col: str = "date_text") -> DataFrame:
    """Parse ``yyyy-MM-dd HH:mm:ss`` or ``yyyy-MM-dd HH-mm-ss`` into ``event_ts``, else null."""
    return df.withColumn("event_ts", evaluate_once(_parse_date(F.col(source_col))))


def parse_history_files(files: DataFrame) -> DataFrame:
    """Parse all valid files into rows; invalid ``event_ts`` or ``downtime_min`` values are null."""
    df = normalize_event_times(extract_raw_history_rows(files))
    return df.withColumn(
        "downtime_min", evaluate_once(_parse_downtime(F.col("downtime_text")))
    )


def find_invalid_history_files(files: DataFrame) -> DataFrame:
    """Return the event files rejected as ``unreadable``, ``empty`` or ``bad_header``."""
    invalid_files = _split_header_and_rows(filter_event_files(files)).filter(
        "problem IS NOT NULL"
    )
    return invalid_files.select(
        "file_id", "machine_id", "file_name", "problem"
    ).distinct()


def find_invalid_history_rows(df: DataFrame) -> DataFrame:
    """Return the parsed rows rejected as ``bad_date`` or ``bad_downtime``."""
    return df.filter("event_ts IS NULL OR downtime_min IS NULL").selectExpr(
        "file_id",
        "machine_id",
        "file_name",
        "if(event_ts IS NULL, 'bad_date', 'bad_downtime') AS problem",
        "row_no",
        "date_text",
        "downtime_text",
    )


def validate_history_files(files: DataFrame, window: int = WINDOW) -> DataFrame:
    """Report whether each file can be used to fit a model, along with data quality counts.

    ``status`` is ``not_event``, ``unreadable``, ``empty``, ``bad_header``, ``too_short`` or ``ok``.
    """

    def parse_row(row: Column) -> Column:
        delimiter = F.lit(",")
        downtime = _parse_downtime(F.split_part(row, delimiter, F.col("_downtime_at")))
        event_ts = _parse_date(F.split_part(row, delimiter, F.col("_date_at")))
        return F.struct(
            event_ts.alias("ts"), downtime.isNotNull().alias("has_downtime")
        )

    parsed = _split_header_and_rows(files).select(
        "file_id", "problem", F.transform("_rows", parse_row).alias("parsed")
    )
    with_timestamps = parsed.selectExpr(
        "*", "filter(parsed, r -> r.ts IS NOT NULL AND r.has_downtime).ts AS ts"
    )
    return with_timestamps.selectExpr(
        "file_id",
        f"coalesce(problem, if(size(ts) > {window}, 'ok', 'too_short')) AS status",
        "bigint(size(parsed)) AS n_rows",
        "bigint(size(filter(parsed, r -> r.ts IS NULL))) AS n_bad_date",
        "bigint(size(filter(parsed, r -> NOT r.has_downtime))) AS n_bad_downtime",
        "bigint(size(ts)) AS n_complete",
        "bigint(size(filter(ts, (t, i) -> t < get(ts, i - 1)))) AS n_out_of_order",
        "bigint(size(ts) - size(array_distinct(ts))) AS n_repeated",
    )


def _split_header_and_rows(files: DataFrame) -> DataFrame:
    """Add each file's ``problem``, if any, its data ``_rows`` and its two column positions."""
    lines = F.filter(split_lines("content"), lambda line: ~is_blank(line))
    header = "split(get(_lines, 0), ',')"
    problem = (
        F.when(~is_event_file(), "not_event")
        .when(F.isnull("_lines"), "unreadable")
        .when(F.expr("size(_lines) = 0"), "empty")
        .when(F.expr("_date_at = 0 OR _downtime_at = 0"), "bad_header")
    )
    return (
        files.withColumn("_lines", evaluate_once(lines))
        .withColumns(
            {
                "_date_at": F.expr(f"int(array_position({header}, '{DATE_COLUMN}'))"),
                "_downtime_at": F.expr(
                    f"int(array_position({header}, '{DOWNTIME_COLUMN}'))"
                ),
            }
        )
        .withColumn("problem", problem)
        .withColumn(
            "_rows",
            F.expr("if(problem IS NULL, slice(_lines, 2, size(_lines)), array())"),
        )
    )


def _parse_date(text: Column) -> Column:
    with_colons = F.overlay(F.overlay(text, F.lit(":"), 14), F.lit(":"), 17)
    return F.when(text.rlike(_DATE_PATTERN), with_colons.try_cast("timestamp_ntz"))


def _parse_downtime(text: Column) -> Column:
    return F.when(text.rlike(_DOWNTIME_PATTERN), text.try_cast("double"))
