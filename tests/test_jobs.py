"""Test batch job outputs and rerun behavior. All logs are synthetic."""

from __future__ import annotations

import pytest

from faultlog.plans import collect, forecast, maintain, measure
from faultlog.sources.layouts import filter_history_by_cause
from tests.support import (
    assert_same_rows,
    at,
    read_csv_text,
    list_parquet_files,
    frame,
    collect_rows,
)


def log_lines(spark, *lines: tuple[int, str, str]):
    return frame(
        spark, "log_lines", [(seq, 1, name, line, at(0)) for seq, name, line in lines]
    )


def test_ingest_replaces_only_older_copies_per_machine_and_file(spark, tmp_path):
    first_batch = [
        (1, 1, "a.log", at(5), "x\ny\n"),
        (2, 2, "a.log", at(5), "z"),
        (3, 1, "b.log", at(5), ""),
    ]
    second_batch = [
        (4, 1, "a.log", at(9), ""),
        (5, 2, "a.log", at(9), None),
        (6, 1, "b.log", at(1), "old"),
    ]
    dest = str(tmp_path)
    for copies in (first_batch, second_batch, second_batch):
        manifest = collect.ingest_logs(frame(spark, "log_copies", copies), [], dest)
    assert_same_rows(manifest.select("copy_id", "n_lines"), [(4, 0), (2, 1), (3, 0)])
    assert collect_rows(
        collect.failed_download_table(spark, dest).read(), "copy_id"
    ) == [(5,)]


def test_ingest_writes_only_changed_files_and_compaction_drops_stale_rows(
    spark, tmp_path
):
    first_batch = [(machine, machine, "a.log", at(0), "x\ny") for machine in range(100)]
    second_batch = [
        (100 + machine, machine, "a.log", at(1), "z") for machine in range(3)
    ] + first_batch[3:]
    files_by_run = []
    for copies in (first_batch, second_batch, second_batch):
        collect.ingest_logs(frame(spark, "log_copies", copies), [], str(tmp_path))
        files_by_run.append(list_parquet_files(tmp_path / "lines"))
    assert files_by_run[0] < files_by_run[1] == files_by_run[2]
    assert spark.read.parquet(*files_by_run[1] - files_by_run[0]).count() == 3

    table = collect.line_table(spark, str(tmp_path))
    current_rows = collect_rows(table.read())
    table.compact()
    assert_same_rows(table.read(), current_rows)
    assert (
        spark.read.parquet(str(tmp_path / "lines")).count() == len(current_rows) == 197
    )


def test_later_poll_replaces_only_same_day_snapshot_of_file(spark, tmp_path):
    first_batch = [
        (1, 1, "a.log", at(0), "x"),
        (2, 1, "a.log", at(1440), "x"),
        (3, 2, "a.log", at(1440), "x"),
    ]
    for copies in (first_batch, [(4, 1, "a.log", at(1500), "x\n\n")]):
        snapshots = collect.snapshot_logs(
            frame(spark, "log_copies", copies), str(tmp_path)
        )
    expected = [("2024-Mar-10", 1, 1), ("2024-Mar-11", 4, 2), ("2024-Mar-11", 3, 1)]
    assert_same_rows(snapshots.select("snapshot", "copy_id", "n_lines"), expected)
    assert (tmp_path / "snapshots/snapshot=2024-Mar-11").is_dir()


def test_measure_rerun_updates_outages_and_preserves_history_after_log_rotation(
    spark, tmp_path
):
    rotated_lines = [
        (1, "pump.log", "03-10-24 01:00:00 ERROR (007) old"),
        (2, "treatment.log", "03-10-24 01:05:00 resumed"),
    ]
    retained_lines = [
        (3, "pump.log", "03-10-24 02:00:00 ERROR (007) new"),
        (4, "treatment.txt", "03-10-24 03:00:00 resumed"),
        (5, "pump.log", "03-10-24 02:00:00 ERROR without code"),
        (6, "treatment.log", "resumed without stamp"),
    ]
    dest = str(tmp_path)
    earlier_resume = (7, "treatment.log", "03-10-24 02:30:00 resumed")
    measure.logs_to_downtime(log_lines(spark, *rotated_lines, *retained_lines), dest)
    history = measure.logs_to_downtime(
        log_lines(spark, *retained_lines, earlier_resume), dest
    )
    assert_same_rows(
        history.select("seq", "cause", "downtime_min"),
        [(1, "007", 5.0), (3, "007", 30.0)],
    )
    rejected = measure.rejected_line_table(spark, dest).read()
    assert_same_rows(
        rejected.select("seq", "problem"), [(5, "no_code"), (6, "no_stamp")]
    )


@pytest.mark.parametrize(
    ("file_format", "folder_per_cause"), [("parquet", False), ("csv", True)]
)
def test_append_adds_only_new_occurrences(
    spark, tmp_path, file_format, folder_per_cause
):
    history = measure.event_history_table(
        spark, str(tmp_path), file_format, folder_per_cause
    )
    first_batch = [
        (1, 1, "007", at(150.01), 9.0),
        (2, 1, "7", None, None),
        (3, 1, "", at(0), 1.0),
    ]
    second_batch = [
        (1, 1, "007", at(150.01), 4.0),
        (4, 1, "007", at(150.01), 4.0),
        *first_batch[1:],
    ]
    for run_id, outages in enumerate([first_batch, second_batch]):
        measure.append_event_history(
            frame(spark, "downtime_history", outages), history, run_id
        )
    assert history.read().count() == 4
    expected = [(1, "007", at(150.01), 1, 9.0, 0), (1, "007", at(150.01), 2, 4.0, 1)]
    assert_same_rows(filter_history_by_cause(history, "007"), expected)


def test_repair_is_idempotent(spark, tmp_path):
    errors = [(seq, seq, "A", at(0), "a.log", at(0)) for seq in (1, 2, 3, 4)]
    resumes = [
        (1, at(5), at(5)),
        (2, at(9), at(9)),
        (2, at(4), at(99)),
        (3, at(7), at(99)),
    ]
    for run_id, n_errors, n_resumes in [(1, 3, 2), (2, 4, 4), (2, 4, 4)]:
        outages = measure.repair_late_outages(
            frame(spark, "error_events", errors[:n_errors]),
            frame(spark, "resume_events", resumes[:n_resumes]),
            str(tmp_path),
            run_id,
        )
    expected = [
        (1, 5.0, "unchanged"),
        (2, 4.0, "shortened"),
        (3, 7.0, "closed"),
        (4, None, "inserted"),
    ]
    assert_same_rows(outages.select("seq", "downtime_min", "change"), expected)


def test_extend_is_idempotent_and_quarantines_invalid_input(spark, tmp_path):
    files = [
        (
            1,
            1,
            "A.event.csv",
            "Date,downtime\n2022-01-01 00:00:00,3\nsoon,3\n2022-01-02 00:00:00,n/a",
        ),
        (2, 1, "B.event.csv", "date,minutes\n"),
        (3, 1, "C.event.csv", None),
    ]
    lines = log_lines(
        spark,
        (1, "treatment.log", "03-10-24 01:00:00 ERROR (A)"),
        (2, "treatment.log", "03-10-24 01:05:00 resumed"),
    )
    dest = str(tmp_path)
    for _ in range(2):
        result = forecast.extend_history_and_forecast(
            frame(spark, "history_files", files), lines, dest
        )
    assert_same_rows(result, [(1, "A", 1, 1, at(60), None)])
    assert_same_rows(
        forecast.rejected_history_table(spark, dest)
        .read()
        .select("file_id", "row_no", "problem"),
        [
            (1, 2, "bad_date"),
            (1, 3, "bad_downtime"),
            (2, None, "bad_header"),
            (3, None, "unreadable"),
        ],
    )


def test_status_page_uses_display_headers(spark, tmp_path):
    schema = (
        "cause string, n_events bigint, event_ts timestamp_ntz, predicted_min double"
    )
    rows = [("old", 9, at(0), 1.0), ("a, b", 9, at(1), 2.5), ("new", 1, at(2), None)]
    forecast.publish_status_page(frame(spark, schema, rows), str(tmp_path), k=2)
    assert read_csv_text(tmp_path / "page").splitlines() == [
        "Error Type,Time - Estimate downtime",
        "new,2024-03-10 00:02:00 - n/a",
        '"a, b",2024-03-10 00:01:00 - 2.5',
    ]


def test_compaction_is_idempotent(spark, tmp_path):
    rows = [(1, 1, "A", at(0), 3.0), (2, 1, "A", at(0), 4.0), (3, 1, "A", at(0), None)]
    maintain.add_to_compacted_history(
        frame(spark, "downtime_history", rows), str(tmp_path)
    )
    for _ in range(2):
        compacted = maintain.compact_history(spark, str(tmp_path))
        assert_same_rows(compacted, [(1, "A", at(0), 2, 4.0, 2, True)])


def test_export_is_sorted_across_parts_and_overwrites_previous_output(spark, tmp_path):
    maintain.export_event_history(
        frame(spark, "downtime_history", [(1, 1, "gone", at(0), 1.0)]), str(tmp_path)
    )
    rows = [(-step, 1, "007", at(step), step / 4) for step in range(25_000)]
    maintain.export_event_history(
        frame(spark, "downtime_history", rows[::-1]), str(tmp_path)
    )

    export_dir = tmp_path / "export"
    assert [file.name for file in export_dir.glob("*.csv")] == ["007.event.csv"]
    assert read_csv_text(export_dir).splitlines() == [
        "Date,downtime",
        *(f"{r[3]},{r[4]}" for r in rows),
    ]
