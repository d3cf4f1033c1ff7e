"""Arithmetic on wall-clock times (``timestamp_ntz``) that ignores the session time zone.

Log timestamps have no time zone, and every day is treated as 24 hours. Several built-ins
(``timestampdiff``, ``date_format``, ``date_trunc``) first convert such values to the session
time zone, which shifts them around daylight saving transitions. These helpers avoid that.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlog.functions.columns import ColumnOrName, as_column

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86_400

_EPOCH = datetime(1970, 1, 1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat()}'")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed seconds as an exact decimal, so that sums do not depend on row order."""
    return (as_column(end) - as_column(start)).cast("decimal(18,6)")


def to_minutes(seconds: Column) -> Column:
    """Convert seconds to minutes without rounding."""
    return seconds.cast("double") / 60


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return elapsed minutes without rounding."""
    return to_minutes(seconds_between(start, end))


def time_bucket(timestamp: ColumnOrName, interval_s: int) -> Column:
    """Return the timestamp's bucket index, for epoch-aligned buckets of ``interval_s`` seconds."""
    return F.floor(
        F.floor(seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)) / interval_s
    )


def to_instant(timestamp: ColumnOrName) -> Column:
    """Interpret a ``timestamp_ntz`` as a UTC instant. Watermarks accept only instants."""
    return F.timestamp_seconds(
        seconds_between(timestamp_ntz_literal(_EPOCH), timestamp)
    )


def from_instant(instant: ColumnOrName) -> Column:
    """Convert an instant to a ``timestamp_ntz`` in UTC; the inverse of ``to_instant``."""
    return timestamp_ntz_literal(_EPOCH) + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(instant)


def parse_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse text as a ``timestamp_ntz`` using a Spark datetime pattern; null if invalid."""
    return from_instant(
        F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{pattern} X"))
    )


def format_time(timestamp: ColumnOrName) -> Column:
    """Format a ``timestamp_ntz`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(timestamp).cast("string"), ".", 1)
