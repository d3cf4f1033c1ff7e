"""End-to-end CLI tests on directories of synthetic input files."""

from __future__ import annotations

import gzip
from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from faultlog.cli import main
from faultlog.plans.measure import measured_history_table
from faultlog.streaming import feeds
from faultlog.streaming.outages import DowntimeStream, LongOutageAlertStream
from faultlog.streaming.replay import replay
from tests.queries.awkward_fleet import make_edge_case_tables
from tests.support import (
    assert_same_rows,
    at,
    read_csv_text,
    frame,
    write_table,
    write_text,
)

# Maps each command that reads tables to an output table it must populate.
TABLE_COMMANDS = {
    "ingest {log_copies} {dest} --tables --types drive": "lines",
    "snapshot {log_copies} {dest} --tables --machines {machines} --as-of 2025-01-06": (
        "snapshots/snapshot=2025-Jan-06"
    ),
    "measure {log_lines} {dest} --tables --one-timeline": "history",
    "machine-reports {history_files} {dest} --tables --ratio 0.5": "rejected_history",
    "extend {history_files} {log_lines} {dest} --tables --window 3": "extended_history",
    "page {downtime_history} {dest}": "forecasts",
    "append {error_events} {resume_events} {dest} --run 1": "event_history",
    "repair {error_events} {resume_events} {dest} --run 1": "outages",
    "compact {dest} --add {downtime_history}": "compacted_history",
    "monitor {log_copies} {dest} --tables --once": "forecasts",
    "stream-downtime {error_events} {resume_events} {dest} --once --one-timeline": "outages",
    "stream-alerts {error_events} {resume_events} {dest} --once --lateness 5": "alerts",
    "stream-status {error_events} {resume_events} {dest} --once": "machine_status",
    "stream-counts {error_events} {dest} --once": "fault_counts",
    "stream-floods {error_events} {dest} --once": "alarm_floods",
    "stream-forecast {downtime_history} {dest} --once": "forecasts",
    "query daily_availability {tables} --output {dest}/days": "days",
}

FAULT = "03-10-24 00:00:00 ERROR (A)\n"
RESUME = "03-10-24 00:30:00 resumed\n"


@pytest.fixture
def command(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command_line: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command_line.split()], spark
    )


@pytest.fixture
def stored(spark, tmp_path):
    """Return a function that reads columns from a Parquet table under ``tmp_path``."""
    return lambda path, *columns: spark.read.parquet(str(tmp_path / path)).select(
        *columns
    )


def test_forecast_from_history_directory(spark, tmp_path):
    downtimes = [30, 26, 15, 21, 15, 21, 19, 20, 21]
    rows = [
        f"2022-12-{day:02} 07:29:56,{value}"
        for day, value in enumerate(downtimes, start=9)
    ]
    rows[0] = rows[0].replace(":", "-")
    write_text(
        tmp_path / "in/door sensor.event.csv",
        "\r\n".join(["Date,downtime", *rows, "", ""]),
    )
    write_text(
        tmp_path / "in/Pump, left.event.csv", "Date,downtime\n2022-11-01 00:00:00,500\n"
    )

    main(["forecast", str(tmp_path / "in"), str(tmp_path / "out")], spark)
    text, estimate = read_csv_text(tmp_path / "out/report").split(" - ")
    assert text == "cause, downtime\ndoor sensor,2022-12-17 07:29:56"
    assert float(estimate) == pytest.approx(20.1455223880597, abs=1e-9)


def test_measure_from_log_directory(spark, tmp_path):
    resumes = [
        "12-17-22 07:00:00 INFO treatment resumed",
        "12-17-22 07:29:56 INFO Resume requested",
        "12-17-22 07:50:56 INFO treatment RESUMED",
        "12-19-22 08:00:00 INFO treatment resumed",
    ]
    faults = [
        "12-17-22 07:29:56 ERROR (TOUCH_1) in the same second as a resume",
        "12-17-22 07:40:26 Error (BEAM_X) drift (SECOND)",
        "12-17-22 07:45:00 INFO (BEAM_X) nominal",
        "12-17-22 07:46:00 ERROR no code here",
        "13-45-22 07:47:00 ERROR (BAD_TS) bad date",
        "12-18-22 07:00:00 ERROR (VACUUM) longer than a day",
        "12-19-22 09:00:00 ERROR (TOUCH_1) still down",
    ]
    write_text(tmp_path / "in/treatment.log", "\n".join(resumes))
    write_text(tmp_path / "in/controller.log", "\n".join(faults))
    dest = str(tmp_path / "out")
    for _ in range(2):
        main(["measure", str(tmp_path / "in"), dest], spark)
    history = measured_history_table(spark, dest).read().select("cause", "downtime_min")
    assert_same_rows(history, [("TOUCH_1", 21.0), ("BEAM_X", 10.5), ("VACUUM", 1500.0)])


def test_report_from_logs_in_custom_format(spark, tmp_path):
    write_text(
        tmp_path / "in/pump.log",
        "2024/03/10 02:00 FATAL [low flow]\n2024/03/10 09:00 FATAL [open]",
    )
    write_text(tmp_path / "in/door.log", "2024/03/10 02:00 FATAL [low flow]\n")
    write_text(tmp_path / "in/service.txt", "2024/03/10 02:45 back online\n")
    options = {
        "--stamp-format": "yyyy/MM/dd HH:mm",
        "--code-pattern": r"\[(.+)\]",
        "--error-keyword": "fatal",
        "--resume-keyword": "back online",
        "--resume-marker": "service",
    }
    dest = str(tmp_path / "out")
    main(
        ["run", str(tmp_path / "in"), dest, *(f"{k}={v}" for k, v in options.items())],
        spark,
    )
    history = (
        measured_history_table(spark, dest).read().select("file_name", "downtime_min")
    )
    assert_same_rows(history, [("pump.log", 45.0), ("door.log", 45.0)])
    report = read_csv_text(tmp_path / "out/report")
    assert report == "cause, downtime\nlow flow,2024-03-10 02:00:00 - n/a\n"


def test_stream_events_from_poll_directories(spark, tmp_path, capsys):
    lines = ["03-10-24 00:00:00 ERROR (FIRST)\n", "03-10-24 00:01:00 ERROR (SECOND)\n"]
    for poll in (1, 2):
        write_text(
            tmp_path / f"in/poll-{poll}/machine_id=4/pump.log", "".join(lines[:poll])
        )
        main(
            ["stream-events", str(tmp_path / "in"), str(tmp_path / "out"), "--once"],
            spark,
        )
        assert capsys.readouterr().out.count("pump.log") == poll


def test_hidden_empty_and_compressed_files_are_processed(command, stored, tmp_path):
    files = {"_drive.log": FAULT, ".log": FAULT, "empty.log": "", "E.event.csv": ""}
    for name, text in files.items():
        write_text(tmp_path / "in" / name, text)
    write_text(tmp_path / "in/_X.event.csv", "Date,downtime\n2022-11-01 00:00:00,5\n")
    (tmp_path / "in/treatment.log.gz").write_bytes(gzip.compress(RESUME.encode()))
    for job in ("measure", "forecast", "ingest"):
        command(f"{job} @in @out")
    assert_same_rows(stored("out/history", "file_name"), [("_drive.log",), (".log",)])
    assert_same_rows(stored("out/forecasts", "cause"), [("_X",)])
    rejected = stored("out/rejected_history", "file_name", "problem")
    assert_same_rows(rejected, [("E.event.csv", "empty")])
    expected_manifest = [("_drive.log", 1), (".log", 1), ("empty.log", 0)]
    assert_same_rows(
        stored("out/lines_manifest", "file_name", "n_lines"), expected_manifest
    )


def test_truncating_start_of_log_does_not_duplicate_outages(command, stored, tmp_path):
    for prefix in ("old line\n", ""):
        write_text(tmp_path / "in/treatment.log", prefix + FAULT * 2 + RESUME)
        command("run @in @out")
        command("extend @in @in @out")
    for table in ("history", "extended_history"):
        assert_same_rows(
            stored(f"out/{table}", "cause", "downtime_min"), [("A", 30.0)] * 2
        )


def test_overwritten_log_updates_report_and_archive(command, stored, tmp_path):
    second_outage = "03-10-24 01:00:00 ERROR (B)\n03-10-24 01:05:00 resumed\n"
    for text, latest_cause in [
        (FAULT + RESUME + second_outage[:9], "A"),
        (RESUME + second_outage, "B"),
    ]:
        write_text(tmp_path / "in/_treatment.log", text)
        command("monitor @in @live --once")
        command("stream-archive @in @kept --once")
        assert f"\n{latest_cause},2024-03-10" in read_csv_text(tmp_path / "live/report")
    lines = (FAULT + RESUME + second_outage).splitlines()
    assert_same_rows(stored("kept/archive", "seq", "line"), enumerate(lines, 1))
    command("measure @kept/archive @out --tables")
    assert_same_rows(
        stored("out/history", "cause", "downtime_min"), [("A", 30.0), ("B", 5.0)]
    )


def test_alert_fires_when_sources_are_idle(command, spark, tmp_path, monkeypatch):
    write_table(
        tmp_path / "errors/0.parquet",
        "error_events",
        [(1, 1, "A", at(0), "a.log", at(0))],
    )
    (tmp_path / "resumes").mkdir()
    alerts = LongOutageAlertStream(spark, str(tmp_path / "out"))
    for elapsed_minutes, expected in [
        (0, []),
        (124, []),
        (126, [(1, at(0), "A", at(60), 1)]),
    ]:
        now = 1e9 + 60 * elapsed_minutes
        monkeypatch.setattr(feeds, "time", SimpleNamespace(time=lambda now=now: now))
        command("stream-alerts @errors @resumes @out --once")
        assert_same_rows(alerts.result(), expected)


def test_streaming_job_resumes_after_backfill(command, spark, tmp_path):
    errors = [(seq, 1, "A", at(500 * seq), "a.log", at(500 * seq)) for seq in range(4)]
    resumes = [(1, at(500 * seq + 7), at(500 * seq + 7)) for seq in range(3)]
    job = DowntimeStream(spark, str(tmp_path / "out"))
    backfill_dfs = [
        frame(spark, "error_events", errors[:2]),
        frame(spark, "resume_events", resumes[:1]),
    ]
    replay(job, backfill_dfs, "received_at", deliveries=1)
    write_table(tmp_path / "errors/0.parquet", "error_events", errors[2:])
    write_table(tmp_path / "resumes/0.parquet", "resume_events", resumes[1:])
    command("stream-downtime @errors @resumes @out --once")
    assert_same_rows(
        job.result().select("seq", "downtime_min"), [(0, 7.0), (1, 7.0), (2, 7.0)]
    )


def test_export_overwrites_previous_output_and_preserves_cause_names(
    command, stored, tmp_path
):
    downtimes = [30.0, 26.0, 15.0, 21.0, 15.0, 21.0, 19.0, 20.0, 21.0]
    rows = [(n, 1, "Pump, left", at(n), minutes) for n, minutes in enumerate(downtimes)]
    for extra_cause in ("removed", "x" * 260):
        history = [*rows, (99, 1, extra_cause, at(0), 1.0)]
        write_table(tmp_path / "history/rows.parquet", "downtime_history", history)
        command("export @history @csv")
    command("catalog @csv")
    command("forecast @csv @out")
    expected = [("Pump, left", 9, 20.1455223880597), ("x" * 260, 1, None)]
    assert_same_rows(
        stored("out/forecasts", "cause", "n_events", "predicted_min"), expected
    )


def test_every_job_writes_rows_from_table_inputs(spark, tmp_path):
    paths = {"tables": tmp_path}
    for name, rows in make_edge_case_tables().items():
        paths[name] = tmp_path / f"{name}.parquet"
        write_table(paths[name] / "rows.parquet", name, rows)

    def run_and_check_output(command: str) -> bool:
        dest = tmp_path / command.split()[0]
        main(
            [arg.format(dest=dest, **paths) for arg in command.split()],
            spark.newSession(),
        )
        return not spark.read.parquet(str(dest / TABLE_COMMANDS[command])).isEmpty()

    with ThreadPoolExecutor() as pool:
        results = dict(
            zip(
                TABLE_COMMANDS,
                pool.map(run_and_check_output, TABLE_COMMANDS),
                strict=True,
            )
        )
    assert results == dict.fromkeys(TABLE_COMMANDS, True)
