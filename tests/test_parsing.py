"""Tests for file name parsing, log line parsing and number formatting.

All inputs, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from faultlog.functions import file_names
from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.functions.text import format_plain_decimal, split_lines
from faultlog.operators.files import filter_log_types
from tests.support import assert_same_rows, frame, collect_rows


def test_derives_file_types_and_cause_from_file_name(spark):
    cases = [
        ("controller.log", True, False, False, "controller"),
        ("controller.log.1", False, False, False, "controller"),
        ("controller.LOG", False, False, False, "controller"),
        ("log", True, False, False, "log"),
        ("treatment.txt", False, True, False, "treatment"),
        ("Treatment.log", True, False, False, "Treatment"),
        ("event.csv", False, False, False, "event"),
        ("a.event.csv.bak", False, False, False, "a"),
        ("Pump, a+b 5%.event.csv", False, False, True, "Pump, a+b 5%"),
        ("007.b.event.logs", False, False, True, "007"),
    ]
    result_df = frame(spark, "file_name string", [case[:1] for case in cases]).select(
        "file_name",
        file_names.is_log_file(),
        file_names.is_treatment_file(),
        file_names.is_event_file(),
        file_names.extract_cause(),
    )
    assert_same_rows(result_df, cases)


@pytest.mark.parametrize(
    ("types", "regex", "kept"),
    [
        ([], False, ["a+b.log", "aab.log", "c.log"]),
        (["a+b", "C"], False, ["a+b.log"]),
        (["a+b", "^c"], True, ["aab.log", "c.log"]),
    ],
)
def test_filters_log_types_by_literal_or_regex(spark, types, regex, kept):
    files_df = frame(
        spark, "file_name string", [("a+b.log",), ("aab.log",), ("c.log",)]
    )
    assert_same_rows(filter_log_types(files_df, types, regex), zip(kept))


def test_parses_timestamp_level_and_code(spark):
    cases = [
        (
            "12-17-22 07:40:26 Error (BEAM_X) (SECOND)",
            datetime(2022, 12, 17, 7, 40, 26),
            "BEAM_X",
        ),
        ("3-10-24 2:30:5 ERROR (a b) () (007)", datetime(2024, 3, 10, 2, 30, 5), "007"),
        ("02-29-96 23:59:59", datetime(2096, 2, 29, 23, 59, 59), None),
        ("02-29-23 00:00:00 ERROR (NOT_LEAP)", None, "NOT_LEAP"),
        ("13-01-22 07:47:00 ERROR", None, None),
        ("12-17-22 24:00:00 ERROR", None, None),
        ("12-17-22 23:59:60 ERROR", None, None),
        ("12-17-22 07:40:26.5 ERROR", None, None),
        ("12-17-22 07:40:26\n", None, None),
        (None, None, None),
    ]
    lines_df = frame(spark, "line string", [case[:1] for case in cases])
    assert_same_rows(
        lines_df.select("line", STANDARD_FORMAT.stamp(), STANDARD_FORMAT.code()), cases
    )
    assert collect_rows(lines_df.select(STANDARD_FORMAT.level()))[:3] == [
        ("Error",),
        ("ERROR",),
        ("",),
    ]


@pytest.mark.parametrize(
    ("stamp_format", "stamp", "microseconds"),
    [
        ("yyyy-MM-dd'T'HH:mm:ss.SSS", "2024-03-10T02:30:00.250", 250_000),
        ("d MMM yyyy H.mm", "10 Mar 2024 2.30", 0),
    ],
)
def test_parses_custom_log_formats(spark, stamp_format, stamp, microseconds):
    log_format = LogFormat(stamp_format, code_pattern=r"\[(.+?)\]")
    lines_df = frame(spark, "line string", [(f"{stamp} FATAL [pump, left]",)])
    expected = (datetime(2024, 3, 10, 2, 30, 0, microseconds), "FATAL", "pump, left")
    assert collect_rows(
        lines_df.select(log_format.stamp(), log_format.level(), log_format.code())
    ) == [expected]


def test_split_lines_handles_mixed_line_endings(spark):
    cases = [
        ("", []),
        ("\n", [""]),
        ("a\r\nb\rc\n\nd", ["a", "b", "c", "", "d"]),
        ("\N{BOM}a\n\N{BOM}b\n", ["a", "\N{BOM}b"]),
        ("a\N{LINE SEPARATOR}b\x85", ["a\N{LINE SEPARATOR}b\x85"]),
        (None, None),
    ]
    contents_df = frame(spark, "content string", [case[:1] for case in cases])
    assert_same_rows(contents_df.select("content", split_lines("content")), cases)


def test_plain_decimals_round_trip_without_scientific_notation(spark):
    numbers = [
        0.0,
        -1.5,
        1 / 3,
        5e-4,
        -1.2345678901234567e-30,
        5e-324,
        123456789.125,
        1.7e308,
    ]
    formatted = collect_rows(
        frame(spark, "n double", zip(numbers)).select(format_plain_decimal("n"))
    )
    assert [float(text) for (text,) in formatted] == numbers
    assert all(set(text) <= set("-.0123456789") for (text,) in formatted)
