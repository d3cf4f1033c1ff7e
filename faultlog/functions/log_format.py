"""Parsing for log lines such as ``12-28-24 17:40:47 ERROR (PUMP_STUCK) jammed at step 52``."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlog.functions.columns import ColumnOrName, as_column
from faultlog.functions.file_names import (
    TREATMENT_MARKER,
    is_log_file,
    is_treatment_file,
)
from faultlog.functions.text import literal_pattern, contains_keyword
from faultlog.functions.times import parse_time

# Month first, with a two-digit year from 2000 to 2099. Other fields need no leading zero.
STANDARD_TIMESTAMP_FORMAT = "M-d-yy H:m:s"


@dataclass(frozen=True)
class LogFormat:
    """Log parsing configuration for a fleet of machines.

    Attributes:
        stamp_format: Spark datetime pattern of the timestamp at the start of a line.
        code_pattern: Regular expression whose first group is the fault code.
        error_keyword: Keyword that identifies a fault line in a ``.log`` file.
        resume_keyword: Keyword that identifies a return-to-service line in a resume log.
        resume_marker: File name substring that identifies resume logs.
    """

    stamp_format: str = STANDARD_TIMESTAMP_FORMAT
    code_pattern: str = r"\(([A-Za-z0-9_]+)\)"
    error_keyword: str = "error"
    resume_keyword: str = "resume"
    resume_marker: str = TREATMENT_MARKER

    def stamp(self, line: ColumnOrName = "line") -> Column:
        """Parse the leading timestamp; null unless valid and followed by a space or end of line."""
        well_formed = as_column(line).rlike(
            rf"^{_datetime_pattern_to_regex(self.stamp_format)}(?: |\z)"
        )
        text = self._stamp_text(line)
        if self.stamp_format == STANDARD_TIMESTAMP_FORMAT:
            return F.when(well_formed, _parse_standard_timestamp(text))
        return F.when(well_formed, parse_time(text, self.stamp_format))

    def message(self, line: ColumnOrName = "line") -> Column:
        """Return the text after the timestamp and one space. Only valid for timestamped lines."""
        return F.substr(line, F.length(self._stamp_text(line)) + 2)

    def level(self, line: ColumnOrName = "line") -> Column:
        """Return the log level (the message's first word). Only valid for timestamped lines."""
        return F.substring_index(self.message(line), " ", 1)

    def code(self, line: ColumnOrName = "line") -> Column:
        """Extract the first fault code anywhere in the line, or null if there is none."""
        return F.nullif(F.regexp_extract(line, self.code_pattern, 1), F.lit(""))

    def may_report(self, file_name: ColumnOrName = "file_name") -> Column:
        """Check if a file with this name can contain errors or resumes."""
        return is_log_file(file_name) | is_treatment_file(file_name, self.resume_marker)

    def reports_error(self) -> Column:
        """Check if ``file_name`` and ``line`` identify an error line, even a malformed one."""
        return is_log_file() & contains_keyword("line", self.error_keyword)

    def reports_resume(self) -> Column:
        """Check if ``file_name`` and ``line`` identify a resume line, even a malformed one."""
        return is_treatment_file(marker=self.resume_marker) & contains_keyword(
            "line", self.resume_keyword
        )

    def _stamp_text(self, line: ColumnOrName) -> Column:
        return F.substring_index(line, " ", self.stamp_format.count(" ") + 1)


STANDARD_FORMAT = LogFormat()


def _parse_standard_timestamp(text: Column) -> Column:
    """Reorder to ISO format and cast, which is several times faster than parsing by pattern."""
    date_part = F.substring_index(text, " ", 1)
    time_part = F.substring_index(text, " ", -1)
    year = F.substring_index(date_part, "-", -1)
    month_and_day = F.substring_index(date_part, "-", 2)
    iso = F.concat(F.lit("20"), year, F.lit("-"), month_and_day, F.lit(" "), time_part)
    return iso.try_cast("timestamp_ntz")


def _datetime_pattern_to_regex(datetime_pattern: str) -> str:
    """Convert a Spark datetime pattern to a regex for validating text before parsing.

    Spark's parser accepts overlong fields such as ``001``, and rejects other text only by
    throwing an exception, which is slow. Validating the format first avoids both.
    """

    def token_to_regex(match: re.Match[str]) -> str:
        token = match.group()
        if token.startswith("'"):
            return literal_pattern(token[1:-1])
        if not token.isalpha():
            return literal_pattern(token)
        if token.startswith(("MMM", "a")):
            return "[A-Za-z]+"
        return "[0-9]{1,2}" if len(token) == 1 else f"[0-9]{{{len(token)}}}"

    return re.sub(r"'[^']*'|([A-Za-z])\1*|.", token_to_regex, datetime_pattern)
