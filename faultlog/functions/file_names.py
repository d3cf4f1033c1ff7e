"""Column expressions that classify files by name. All matching is case-sensitive."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlog.functions.columns import ColumnOrName, as_column
from faultlog.functions.text import literal_pattern

# The log file extension, the second-to-last segment of a history file name, and the substring
# that identifies the logs in which a machine reports its return to service.
LOG_EXTENSION = "log"
EVENT_NAME_SEGMENT = "event"
TREATMENT_MARKER = "treatment"


def is_log_file(file_name: ColumnOrName = "file_name") -> Column:
    """Check if the last dot-separated segment is ``log``: ``x.log``, ``log``, not ``x.log.1``."""
    return F.substring_index(file_name, ".", -1) == LOG_EXTENSION


def is_treatment_file(
    file_name: ColumnOrName = "file_name", marker: str = TREATMENT_MARKER
) -> Column:
    """Check if the file name contains ``marker``, regardless of extension."""
    return as_column(file_name).contains(marker)


def is_event_file(file_name: ColumnOrName = "file_name") -> Column:
    """Check if the file name matches ``<cause>[.more].event.<any extension>``."""
    return as_column(file_name).rlike(rf"\.{EVENT_NAME_SEGMENT}\.[^.]*\z")


def extract_cause(file_name: ColumnOrName = "file_name") -> Column:
    """Return the file name up to its first dot, without normalization."""
    return F.substring_index(file_name, ".", 1)


def matches_any(
    patterns: Iterable[str], file_name: ColumnOrName = "file_name"
) -> Column:
    """Check if any regex matches anywhere in the file name; false if ``patterns`` is empty."""
    combined_pattern = "|".join(f"(?:{pattern})" for pattern in patterns)
    return (
        as_column(file_name).rlike(combined_pattern)
        if combined_pattern
        else F.lit(False)
    )


def contains_any(
    substrings: Iterable[str], file_name: ColumnOrName = "file_name"
) -> Column:
    """Check if the file name contains any of the literal substrings; false if none are given."""
    return matches_any(map(literal_pattern, substrings), file_name)
