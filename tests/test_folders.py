"""Test reading and writing directories of files."""

from __future__ import annotations

import bz2
import gzip
import os
from datetime import UTC

import pytest

from faultlog.functions.file_names import is_log_file
from faultlog.runtime.session import configured
from faultlog.runtime.sizing import SPLIT_BYTES, is_small
from faultlog.sources import text_files
from faultlog.sources.folders import (
    explode_copy_lines,
    scan_event_history,
    scan_file_catalog,
    scan_history_files,
    scan_log_copies,
    scan_log_lines,
)
from faultlog.sources.named_files import land_files
from faultlog.sources.reports import scan_report, write_machine_reports, write_report
from tests.support import assert_same_rows, at, read_csv_text, frame, write_text

REPORT_SCHEMA = "machine_id bigint, cause string, downtime string"


def test_catalog_parses_machine_id_and_file_name_from_path(spark, tmp_path):
    write_text(tmp_path / "poll 1/machine_id=7/a+b 20%25.log", "12345")
    write_text(tmp_path / "loose.txt", "1")
    write_text(tmp_path / "a/b/machine_id=8/c/.lock", "")
    catalog = scan_file_catalog(spark, str(tmp_path)).select(
        "machine_id", "file_name", "size_bytes"
    )
    assert_same_rows(
        catalog, [(7, "a+b 20%25.log", 5), (0, "loose.txt", 1), (8, ".lock", 0)]
    )


def test_scan_log_copies_includes_empty_and_hidden_files(spark, tmp_path):
    for name, text in {"a.log": "x\n", "emptied.log": "", "_hidden.log": "y"}.items():
        file = tmp_path / "machine_id=3" / name
        write_text(file, text)
        os.utime(file, (0, at(150).replace(tzinfo=UTC).timestamp()))
    copies = scan_log_copies(spark, str(tmp_path))
    assert_same_rows(
        copies.select("machine_id", "polled_at").distinct(), [(3, at(150))]
    )
    lines = explode_copy_lines(copies, keep_empty=True).select("file_name", "line")
    assert_same_rows(
        lines, [("a.log", "x"), ("emptied.log", None), ("_hidden.log", "y")]
    )


@pytest.mark.parametrize("split_bytes", [7, 500, 1 << 20])
def test_lines_are_independent_of_split_size_and_codec(
    spark, tmp_path, monkeypatch, split_bytes
):
    lines = [
        f"line {number} é" if number % 7 else "\N{BOM}" * number
        for number in range(1, 90)
    ]
    lines[20:22] = "", ""
    line_endings = ["\r\n", "\n", "\r"] * 30
    data = (
        ("\N{BOM}" + "".join(map(str.__add__, lines, line_endings))).rstrip().encode()
    )
    multi_member_gzip = gzip.compress(data[:99]) + gzip.compress(data[99:])
    files = {"_a+b 5%.log": data, ".log": data + b"\r"}
    files |= {"t.log.gz": multi_member_gzip, "x": bz2.compress(data)}
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    monkeypatch.setattr(text_files, "_PIECE_BYTES", 16)
    with configured(spark, {SPLIT_BYTES: str(split_bytes)}):
        lines_df = scan_log_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df, [(0, name, *line) for name in files for line in enumerate(lines, 1)]
    )


def test_large_files_are_not_classified_as_small_inputs(spark, tmp_path):
    write_text(tmp_path / "a.log", "x\n")
    assert is_small(scan_log_lines(spark, str(tmp_path)))
    os.truncate(tmp_path / "a.log", 10 << 20)
    assert not is_small(scan_log_lines(spark, str(tmp_path)))


def test_arbitrary_file_names_round_trip_and_metadata_files_are_ignored(
    spark, tmp_path
):
    names = [
        "",
        ".",
        "..",
        "_x",
        "a/b",
        "a:b",
        "%%",
        ".a.crc",
        "a._COPYING_",
        "é" * 300,
    ]
    schema = "machine_id bigint, file_name string, content string"
    land_files(frame(spark, schema, [(1, name, "x") for name in names]), str(tmp_path))
    write_text(tmp_path / "machine_id=1/._x.crc", "checksum")
    assert (tmp_path / "machine_id=1/_x").exists()
    assert_same_rows(
        scan_log_lines(spark, str(tmp_path)), [(1, name, 1, "x") for name in names]
    )


def test_files_excluded_by_name_filter_are_never_opened(spark, tmp_path):
    write_text(tmp_path / "a b.log", "kept")
    write_text(tmp_path / "a b.txt", "gone before it could be read")
    lines_df = scan_log_lines(spark, str(tmp_path), is_log_file())
    (tmp_path / "a b.txt").unlink()
    assert_same_rows(lines_df, [(0, "a b.log", 1, "kept")])


@pytest.mark.parametrize("piece_bytes", [2, 1 << 20])
def test_each_history_file_is_parsed_with_its_own_header(
    spark, tmp_path, monkeypatch, piece_bytes
):
    monkeypatch.setattr(text_files, "_PIECE_BYTES", piece_bytes)
    write_text(
        tmp_path / "007.event.csv", "Date,downtime\n\n2024-03-10 02-30-00,4\nsoon,5\n"
    )
    write_text(
        tmp_path / "a, b.event.logs", "downtime,note,Date\r\nn/a,,2024-03-10 00:00:00"
    )
    write_text(tmp_path / "a.csv", "Date,downtime\n2024-03-10 00:00:00,1")
    history = scan_event_history(spark, str(tmp_path))
    assert_same_rows(
        history.select("cause", "row_no", "event_ts", "downtime_min"),
        [("007", 1, at(150), 4.0), ("007", 2, None, 5.0), ("a, b", 1, at(0), None)],
    )


def test_history_file_with_invalid_utf8_has_null_content(spark, tmp_path):
    # Synthetic bytes that are not valid UTF-8.
    (tmp_path / "x.event.csv").write_bytes(b"Date,downtime\n\xff\xfe")
    files = scan_history_files(spark, str(tmp_path))
    assert_same_rows(files.select("file_name", "content"), [("x.event.csv", None)])


def test_report_overwrites_previous_output_and_quotes_causes(spark, tmp_path):
    write_report(frame(spark, REPORT_SCHEMA, [(1, "old", "x")]), str(tmp_path))
    path = write_report(
        frame(spark, REPORT_SCHEMA, [(1, ' Pump, "left"', "then - 2.0")]), str(tmp_path)
    )
    assert (
        read_csv_text(tmp_path / "report")
        == 'cause, downtime\n" Pump, ""left""",then - 2.0\n'
    )
    assert_same_rows(scan_report(spark, path), [(' Pump, "left"', "then - 2.0")])


def test_report_round_trips_arbitrary_cause_names(spark, tmp_path):
    causes = ["", " ", "007", "\\N", "a\\", "#first", "two\nlines", '"', "Kühl 🔧"]
    path = write_report(
        frame(spark, REPORT_SCHEMA, [(1, cause, "x") for cause in causes]),
        str(tmp_path),
    )
    assert_same_rows(scan_report(spark, path), [(cause, "x") for cause in causes])


def test_scan_report_rejects_unexpected_header(spark, tmp_path):
    write_text(tmp_path / "other.csv", "Date,downtime\n1,2\n")
    with pytest.raises(Exception, match="header does not conform"):
        scan_report(spark, str(tmp_path)).collect()


def test_machine_reports_overwrite_all_previous_reports(spark, tmp_path):
    dest = tmp_path / "reports"
    write_machine_reports(
        frame(spark, REPORT_SCHEMA, [(1, "a", "x"), (2, "b", "y")]), str(dest)
    )
    write_machine_reports(frame(spark, REPORT_SCHEMA, [(2, "c, d", "z")]), str(dest))
    assert read_csv_text(dest / "machine_id=1") == "cause, downtime\n"
    assert read_csv_text(dest / "machine_id=2") == 'cause, downtime\n"c, d",z\n'
    assert_same_rows(scan_report(spark, str(dest)), [("c, d", "z", 2)])
