"""Tests for streaming output across micro-batches, restarts and failures. Logs are synthetic."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from faultlog.streaming.feeds import stream_table
from faultlog.streaming.forecasts import ForecastStream
from faultlog.streaming.log_archive import LogArchiveStream
from faultlog.streaming.monitor import Monitor
from faultlog.streaming.outages import DowntimeStream, LongOutageAlertStream
from faultlog.streaming.status import MachineStatusStream
from faultlog.streaming.windows import AlarmFloodStream
from tests.support import (
    assert_same_rows,
    at,
    read_csv_text,
    list_parquet_files,
    frame,
    collect_rows,
    write_table,
)

FEED_SCHEMA = "seq bigint, machine_id bigint, cause string, event_ts timestamp_ntz, received_at timestamp_ntz"
DAILY_LINES = [(0, "ERROR (DAILY)"), (1, "resumed")]


class FileStreamSource:
    """A streaming source backed by a directory that tests write Parquet files to."""

    def __init__(self, spark, parent_dir: Path, table: str):
        self.folder = parent_dir / table
        self.table = table
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), table)

    def land(self, *rows: tuple) -> None:
        write_table(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            rows,
        )


def make_error_row(
    seq: int, event_minute: float, received: float, machine: int = 1
) -> tuple:
    return seq, machine, "A", at(event_minute), "a.log", at(received)


def test_outage_is_emitted_only_once_no_earlier_resume_can_arrive(spark, tmp_path):
    errors = FileStreamSource(spark, tmp_path, "error_events")
    resumes = FileStreamSource(spark, tmp_path, "resume_events")

    def restart_job() -> DowntimeStream:
        job = DowntimeStream(spark, str(tmp_path / "job"))
        job.catch_up(errors.stream, resumes.stream)
        return job

    errors.land(make_error_row(1, 0, received=1))
    resumes.land((1, at(30), at(31)))
    assert restart_job().result().isEmpty()

    errors.land(
        make_error_row(2, 25, received=70),
        make_error_row(3, 5, received=70),
        make_error_row(4, 200, received=200),
    )
    assert restart_job().result().isEmpty(), "the feed of resumes has stalled"

    resumes.land((1, at(2), at(70)), (1, at(20), at(70)), (2, at(200), at(200)))
    job = restart_job()
    assert_same_rows(job.result().select("seq", "downtime_min"), [(1, 20.0), (2, 5.0)])
    late_errors_df, late_resumes_df = job.late_feeds()
    assert collect_rows(late_errors_df, "seq") == [(3,)]
    assert collect_rows(late_resumes_df, "resume_ts") == [(at(2),)]


def test_out_of_order_backlog_drops_no_events(spark, tmp_path):
    errors = FileStreamSource(spark, tmp_path, "error_events")
    resumes = FileStreamSource(spark, tmp_path, "resume_events")
    for minute in (900, 0):
        errors.land(make_error_row(minute, minute, received=minute))
        resumes.land((1, at(minute + 5), at(minute + 5)))
    job = DowntimeStream(spark, str(tmp_path / "job"))
    job.catch_up(errors.stream, resumes.stream)
    assert_same_rows(job.result().select("seq", "downtime_min"), [(0, 5.0)])
    assert job.late_events.read().isEmpty()


def test_inactive_machine_triggers_one_alert_despite_batch_replay(spark, tmp_path):
    job = LongOutageAlertStream(spark, str(tmp_path))
    batches = [
        [
            (1, 1, "A", at(0), at(0)),
            (2, 1, "B", at(60), at(60)),
            (3, 1, "C", at(61), at(61)),
        ],
        [(None, 2, None, at(121), at(121)), (4, 2, "A", at(120), at(121))],
        [(None, 2, None, at(400), at(400)), (5, 1, "D", at(400), at(400))],
    ]
    alert_snapshots = []
    for batch_id in (0, 1, 1, 2):
        job.process(frame(spark, FEED_SCHEMA, batches[batch_id]), batch_id)
        alert_snapshots.append(collect_rows(job.result()))
    assert alert_snapshots == [[], *[[(1, at(0), "A", at(60), 2)]] * 3]


def test_late_resume_closes_only_earlier_errors(spark, tmp_path):
    job = MachineStatusStream(spark, str(tmp_path))
    batches = [
        [
            (1, 1, "A", at(0), at(0)),
            (2, 1, "B", at(10), at(10)),
            (None, 2, None, at(0), at(0)),
        ],
        [(None, 1, None, at(10), at(9000)), (3, 1, "C", at(1), at(9000))],
    ]
    for batch_id in (0, 1, 1):
        job.process(frame(spark, FEED_SCHEMA, batches[batch_id]), batch_id)
    expected = [
        (1, "down", at(10), 1, "B", at(10), at(10)),
        (2, "up", None, 0, None, None, at(0)),
    ]
    assert_same_rows(job.result(), expected)


def test_late_event_merges_bursts_despite_clock_skew_on_another_machine(
    spark, tmp_path
):
    errors = FileStreamSource(spark, tmp_path, "error_events")
    job = AlarmFloodStream(spark, str(tmp_path / "job"), min_errors=3)
    errors.land(
        make_error_row(1, 0, 0),
        make_error_row(2, 4, 4),
        make_error_row(3, 9000, received=62, machine=2),
    )
    job.catch_up(errors.stream)
    errors.land(make_error_row(4, 2, received=62))
    job.advance_clock(at(70))
    job.catch_up(errors.stream)
    assert_same_rows(job.result(), [(1, at(0), at(4), 3, 1, "A")])


def test_replaying_outage_batch_is_idempotent(spark, tmp_path):
    job = ForecastStream(spark, str(tmp_path))
    outages_df = frame(
        spark, "downtime_history", [(n, 1, "A", at(n), float(n)) for n in range(6)]
    )
    for _ in range(2):
        job.process(outages_df, 0)
    assert_same_rows(job.result(), [("A", 6, at(5), 5.0, True)])
    assert (
        read_csv_text(tmp_path / "report")
        == "cause, downtime\nA,2024-03-10 00:05:00 - 5.0\n"
    )


def corrupt_files(paths: set[str]) -> None:
    """Deliberately corrupt files so that a job fails if it reads them."""
    assert paths
    for path in paths:
        Path(path).write_bytes(b"made-up bytes")


def test_late_outage_reprocesses_only_its_cause_and_day(spark, tmp_path):
    job = ForecastStream(spark, str(tmp_path))
    history = [(n, 1, "AB"[n % 2], at(720 * n), 3.0) for n in range(16)]
    job.process(frame(spark, "downtime_history", history), 0)
    files_before = list_parquet_files(tmp_path)
    corrupt_files(
        {
            path
            for path in list_parquet_files(tmp_path / "history")
            if "2024-03-11" not in path
        }
    )

    job.process(frame(spark, "downtime_history", [(99, 1, "A", at(1500), 3.0)]), 1)
    assert files_before < list_parquet_files(tmp_path)
    assert spark.read.parquet(*list_parquet_files(tmp_path) - files_before).count() == 3
    assert_same_rows(job.result().select("cause", "n_events"), [("A", 9), ("B", 8)])


def test_event_writes_status_only_for_affected_machine(spark, tmp_path):
    job = MachineStatusStream(spark, str(tmp_path))
    job.process(
        frame(spark, FEED_SCHEMA, [(n, n, "A", at(0), at(0)) for n in range(50)]), 0
    )
    files_before = list_parquet_files(tmp_path)
    job.process(frame(spark, FEED_SCHEMA, [(None, 7, None, at(1), at(1))]), 1)
    assert files_before < list_parquet_files(tmp_path)
    assert (
        collect_rows(
            spark.read.parquet(*list_parquet_files(tmp_path) - files_before),
            "machine_id",
        )
        == [(7,)] * 2
    )
    assert_same_rows(job.result().groupBy("status").count(), [("up", 1), ("down", 49)])


def test_monitor_reads_only_affected_date_partitions_for_late_events(spark, tmp_path):
    def process_lines(cycle: int, *lines: str) -> None:
        log_copies = [(cycle, 1, "treatment.log", at(cycle), "\n".join(lines))]
        job.process(frame(spark, "log_copies", log_copies), cycle)

    job = Monitor(spark, str(tmp_path), retry_delay=timedelta(0))
    daily_lines = (
        f"03-{day}-24 0{hour}:00:00 {text}"
        for day in range(15, 20)
        for hour, text in DAILY_LINES
    )
    process_lines(0, "03-10-24 23:00:00 ERROR (LONG)", *daily_lines)
    stored_files = list_parquet_files(tmp_path / "events") | list_parquet_files(
        tmp_path / "outages"
    )
    corrupt_files({path for path in stored_files if "2024-03-10" not in path})

    process_lines(1, "03-12-24 00:00:00 resumed", "03-12-24 01:00:00 ERROR (OLD)")
    revised_df = job.outages.read_folders(lambda day: day < "2024-03-15")
    assert_same_rows(
        revised_df.select("cause", "downtime_min"), [("LONG", 1500.0), ("OLD", 4320.0)]
    )


def test_archive_ingests_each_line_exactly_once_across_file_changes(spark, tmp_path):
    job = LogArchiveStream(spark, str(tmp_path))
    contents = ["a\na\nb", "a\r\nb\r\n\r\n", None, "c\na\na\na\n"]
    for batch_id in (0, 1, 1, 2, 3, 3):
        log_copies = [(batch_id, 1, "x.log", at(batch_id), contents[batch_id])]
        job.process(frame(spark, "log_copies", log_copies), batch_id)
    archived_rows = sorted(
        collect_rows(job.result(), "line_no", "line", "occurrence", "copy_id")
    )
    expected = [
        ("a", 1, 0),
        ("a", 2, 0),
        ("b", 1, 1),
        ("", 1, 1),
        ("c", 1, 3),
        ("a", 3, 3),
    ]
    assert archived_rows == [
        (line_no, *line) for line_no, line in enumerate(expected, 1)
    ]


class FlakyMonitor(Monitor):
    """A monitor whose measure stage completes and then raises, for the next ``failures`` calls."""

    failures = 0

    def measure(self, cycle: int) -> None:
        super().measure(cycle)
        if self.failures:
            self.failures -= 1
            raise OSError("made-up failure")


def test_monitor_retries_once_and_corrects_outages_after_restart(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "log_copies")
    job = FlakyMonitor(spark, str(tmp_path / "job"), retry_delay=timedelta(0))
    initial_log = "03-10-24 00:00:00 ERROR (A)\n03-10-24 00:30:00 resumed\n03-10-24 00:40:00 ERROR (B)\n"
    source.land((1, 1, "treatment.log", at(50), initial_log))
    job.failures = 2
    with pytest.raises(StreamingQueryException, match="made-up failure"):
        job.catch_up(source.stream)
    assert not (tmp_path / "job/report").exists()

    rotated_log = "03-10-24 00:10:00 resumed\n03-10-24 00:45:00 resumed\n"
    source.land((2, 1, "treatment.log", at(60), rotated_log))
    job.failures = 1
    job.catch_up(source.stream)
    assert_same_rows(
        job.outages.read().select("cause", "downtime_min"), [("A", 10.0), ("B", 5.0)]
    )
    assert_same_rows(
        job.result(), [("A", 1, at(0), None, False), ("B", 1, at(40), None, True)]
    )
    assert (
        read_csv_text(tmp_path / "job/report")
        == "cause, downtime\nB,2024-03-10 00:40:00 - n/a\n"
    )
