"""Filter files by name and split their contents into lines.

The filters accept any DataFrame with a ``file_name`` column: listings, file copies or lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlog.functions import file_names
from faultlog.functions.text import split_lines
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import with_window_columns, position

FILE_KEY = ("machine_id", "file_name")

# A line key that stays stable when the file is truncated, rotated or copied again.
LINE_IDENTITY = (*FILE_KEY, "line", "occurrence")


def filter_log_files(files: DataFrame) -> DataFrame:
    """Keep files whose extension is exactly ``log``."""
    return files.filter(file_names.is_log_file())


def filter_log_types(
    files: DataFrame, types: Sequence[str], regex: bool = False
) -> DataFrame:
    """Keep files whose name contains one of ``types``, or all files if ``types`` is empty.

    With ``regex``, the types are unanchored regular expressions rather than plain text.
    """
    if not types:
        return files
    return files.filter(
        file_names.matches_any(types) if regex else file_names.contains_any(types)
    )


def filter_desired_types(files: DataFrame, machines: DataFrame) -> DataFrame:
    """Keep files that match one of their machine's ``desired_types``.

    All files are kept for machines that are unregistered or have no types configured.
    """
    machine_types = machines.select(
        "machine_id", F.array_compact("desired_types").alias("_types")
    )
    matches_type = F.exists(
        "_types", lambda log_type: F.col("file_name").contains(log_type)
    )
    return (
        join_lookup(
            files, machine_types.filter("size(_types) > 0"), ["machine_id"], "left"
        )
        .filter(F.coalesce(matches_type, F.lit(True)))
        .select(*files.columns)
    )


def filter_treatment_files(
    files: DataFrame, marker: str = file_names.TREATMENT_MARKER
) -> DataFrame:
    """Keep treatment files, which contain the resume events, regardless of extension."""
    return files.filter(file_names.is_treatment_file(marker=marker))


def filter_event_files(files: DataFrame) -> DataFrame:
    """Keep the per-cause history files, named like ``<cause>.event.csv``."""
    return files.filter(file_names.is_event_file())


def extract_cause_from_file(files: DataFrame) -> DataFrame:
    """Add ``cause``: the file name up to the first dot."""
    return files.withColumn("cause", file_names.extract_cause())


def is_downloaded(copies: DataFrame) -> Column:
    """Check for non-null ``content``, or non-null ``path`` if there is no ``content`` column."""
    return F.isnotnull("content" if "content" in copies.columns else "path")


def get_latest_copies(copies: DataFrame, per: Sequence[str] = FILE_KEY) -> DataFrame:
    """Keep the latest successful download of each file.

    Spark discards older copies on the map side, which avoids shuffling their contents.
    """
    newest_first = Window.partitionBy(*per).orderBy(
        F.desc("polled_at"), F.desc("copy_id")
    )
    return (
        copies.filter(is_downloaded(copies))
        .withColumn("_age", F.row_number().over(newest_first))
        .filter("_age = 1")
        .drop("_age")
    )


def explode_lines(
    files: DataFrame, keep_empty: bool = False, complete_only: bool = False
) -> DataFrame:
    """Explode ``content`` into one row per line, with a 1-based ``line_no`` and ``line``.

    With ``keep_empty``, a file without lines produces one row in which both are null.
    """
    explode = F.posexplode_outer if keep_empty else F.posexplode
    other_columns = [name for name in files.columns if name != "content"]
    line_array = split_lines("content", complete_only)
    lines = files.select(*other_columns, explode(line_array).alias("line_no", "line"))
    return lines.withColumn("line_no", F.expr("line_no + 1L"))


def number_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Add ``occurrence``: the 1-based row number among identical lines in a file copy."""
    return with_window_columns(
        lines, ["copy_id", "line"], ["line_no"], occurrence=position()
    )
