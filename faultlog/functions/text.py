"""Helpers for splitting and formatting text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultlog.functions.columns import ColumnOrName, as_column

# Match one line and its terminator. A byte order mark is skipped only at the start of the input.
_LINE_PATTERN = r"(?:\A\x{FEFF})?+(?!\z)([^\r\n]*)(?:\r\n?|\n)?"
_TERMINATED_LINE_PATTERN = r"\G(?:\A\x{FEFF})?+([^\r\n]*+)(?:\r\n?|\n)"

# Enough decimal places for every digit of the smallest double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def literal_pattern(text: str) -> str:
    """Return a regex that matches ``text`` literally."""
    return re.escape(text)


def split_lines(content: ColumnOrName, terminated_only: bool = False) -> Column:
    """Split file content into lines on CRLF, LF or CR.

    A trailing terminator adds no extra line, and empty content yields no lines. An
    unterminated last line is included unless ``terminated_only`` is set.
    """
    return F.regexp_extract_all(
        content,
        F.lit(_TERMINATED_LINE_PATTERN if terminated_only else _LINE_PATTERN),
        1,
    )


def is_blank(line: ColumnOrName) -> Column:
    """Check if the line is empty or contains only spaces."""
    return F.trim(line) == ""


def contains_keyword(line: ColumnOrName, keyword: str) -> Column:
    """Check if the keyword occurs anywhere in the line, ignoring ASCII case."""
    return as_column(line).rlike(f"(?i){literal_pattern(keyword)}")


def mask_digits(text: ColumnOrName) -> Column:
    """Replace every run of ASCII digits with a single ``#``."""
    return F.regexp_replace(text, "[0-9]+", "#")


def format_plain_decimal(number: ColumnOrName) -> Column:
    """Format a double without scientific notation, preserving round-trip precision."""
    text = as_column(number).cast("string")
    expanded = F.call_function(
        "format_number", as_column(number), F.lit(_FULL_PRECISION_FORMAT)
    )
    return F.when(text.contains("E"), expanded).otherwise(text)
