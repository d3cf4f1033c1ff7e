"""Command-line interface with one subcommand per job."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, timedelta

from pandas import Timedelta
from pyspark.sql import DataFrame, SparkSession

from faultlog.functions.log_format import LogFormat
from faultlog.operators.files import filter_log_types
from faultlog.operators.forecast import TRAIN_RATIO, WINDOW, history_to_forecasts
from faultlog.operators.matching import BY_MACHINE, machine_outages
from faultlog.plans import backfill, collect, forecast, maintain, measure
from faultlog.queries.catalog import QUERIES
from faultlog.runtime.session import build_session
from faultlog.sources import folders
from faultlog.sources.layouts import PERIOD_START_EXPRS
from faultlog.sources.tables import SCHEMAS, read_parquet
from faultlog.streaming.feeds import (
    IDLE_ALLOWANCE,
    ALLOWED_LATENESS,
    ArrivalTimeJob,
    stream_table,
)
from faultlog.streaming.forecasts import ForecastStream
from faultlog.streaming.job import DEFAULT_TRIGGER_INTERVAL, StreamJob
from faultlog.streaming.landing import LandingFolder
from faultlog.streaming.log_archive import LogArchiveStream
from faultlog.streaming.log_events import LogEventStream
from faultlog.streaming.monitor import Monitor
from faultlog.streaming.outages import DowntimeStream, LongOutageAlertStream
from faultlog.streaming.status import MachineStatusStream
from faultlog.streaming.windows import AlarmFloodStream, FaultCountStream

Command = Callable[[SparkSession, Namespace], DataFrame]

_ARGUMENTS: dict[str, dict] = {
    "copies": {"help": "landed log files, or a table like log_copies"},
    "logs": {"help": "log files, or a table like log_lines"},
    "histories": {"help": "<cause>.event.csv files, or a table like history_files"},
    "history": {"help": "a table like downtime_history"},
    "errors": {"help": "a table like error_events"},
    "resumes": {"help": "a table like resume_events"},
    "folder": {"help": "a folder of files"},
    "dest": {"help": "the folder under which the job keeps its tables"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "the folder that holds the input tables"},
    "--output": {"help": "a new folder in which to store the result as Parquet"},
    "--tables": {
        "action": "store_true",
        "help": "read Parquet tables, not folders of files",
    },
    "--types": {
        "nargs": "+",
        "default": [],
        "help": "the log types to take (default: all)",
    },
    "--machines": {
        "help": "a table like machines, whose desired_types choose the logs"
    },
    "--as-of": {"type": date.fromisoformat, "help": "the day to file all copies under"},
    "--one-timeline": {
        "dest": "by",
        "action": "store_const",
        "const": (),
        "default": BY_MACHINE,
        "help": "let any machine's resume end an error",
    },
    "--window": {"type": int, "default": WINDOW, "help": "earlier outages to average"},
    "--ratio": {
        "type": float,
        "default": TRAIN_RATIO,
        "help": "share of each history to train on",
    },
    "--run": {
        "type": int,
        "required": True,
        "help": "a number to mark this run's rows with",
    },
    "--format": {
        "choices": ["parquet", "csv"],
        "default": "parquet",
        "help": "of the history",
    },
    "--folder-per-cause": {
        "action": "store_true",
        "help": "give each cause a folder of its own",
    },
    "--add": {"help": "a table like downtime_history to append first"},
    "--period": {
        "choices": list(PERIOD_START_EXPRS),
        "default": "day",
        "help": "the span of history per folder, which a refresh rereads (default: %(default)s)",
    },
    "--compact": {
        "action": "store_true",
        "help": "then drop the lines of replaced copies",
    },
    "--every": {
        "type": Timedelta,
        "default": DEFAULT_TRIGGER_INTERVAL,
        "help": "the refresh interval (default: %(default)s)",
    },
    "--once": {"action": "store_true", "help": "process what has arrived, then stop"},
    "--lateness": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "default": ALLOWED_LATENESS,
        "help": "minutes by which an event may arrive after its time",
    },
    "--idle": {
        "type": lambda minutes: timedelta(minutes=float(minutes)),
        "default": IDLE_ALLOWANCE,
        "help": "minutes after which a feed that shows nothing is taken to have had nothing",
    },
}
_LOG_FORMAT_ARGS = {
    f"--{field.name.replace('_', '-')}": {
        "default": field.default,
        "help": "default: %(default)s",
    }
    for field in fields(LogFormat)
}
_MODEL_ARGS = ("--window", "--ratio")
_STREAMING_MODEL_ARGS = ("--window", "--period")
_TRIGGER_ARGS = ("--every", "--once")
_WATERMARK_ARGS = ("--lateness", "--idle", *_TRIGGER_ARGS)

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run the command and show the first rows of its result."""
    parser = ArgumentParser(
        prog="faultlog", description="Fault and downtime analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for argument in arguments:
            subparser.add_argument(
                argument, **(_ARGUMENTS | _LOG_FORMAT_ARGS)[argument]
            )
    args = parser.parse_args(argv)
    args.command(spark or build_session(), args).show(truncate=60)


def _command(name: str, *arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, arguments)
        return command

    return register


@_command(
    "run", "logs", "dest", "--tables", "--one-timeline", *_LOG_FORMAT_ARGS, *_MODEL_ARGS
)
def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline on logs and report the latest fault."""
    lines = _lines(spark, args)
    log_format = _build_log_format(args)
    return forecast.logs_to_report(
        lines, args.dest, log_format, args.by, args.window, args.ratio
    )


@_command("catalog", "folder")
def _catalog(spark: SparkSession, args: Namespace) -> DataFrame:
    """List the files in a folder."""
    return folders.scan_file_catalog(spark, args.folder)


@_command("ingest", "copies", "dest", "--tables", "--types", "--compact")
def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load landed logs into the line table."""
    manifest = collect.ingest_logs(_read_log_copies(spark, args), args.types, args.dest)
    if args.compact:
        collect.line_table(spark, args.dest).compact()
    return manifest


@_command(
    "snapshot",
    "copies",
    "dest",
    "--tables",
    "--types",
    "--machines",
    "--as-of",
    "--compact",
)
def _snapshot(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store a daily snapshot of the logs."""
    machines = read_parquet(spark, args.machines, "machines") if args.machines else None
    copies = filter_log_types(_read_log_copies(spark, args), args.types)
    manifest = collect.snapshot_logs(copies, args.dest, machines, args.as_of)
    if args.compact:
        collect.snapshot_table(spark, args.dest).compact()
    return manifest


@_command("backfill", "folder", "dest", *_LOG_FORMAT_ARGS)
def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill outages from current logs and their compressed older copies."""
    return backfill.backfill_compressed_logs(
        spark, args.folder, args.dest, _build_log_format(args)
    )


@_command("measure", "logs", "dest", "--tables", "--one-timeline", *_LOG_FORMAT_ARGS)
def _measure(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build an outage history from logs."""
    return measure.logs_to_downtime(
        _lines(spark, args), args.dest, _build_log_format(args), args.by
    )


@_command("forecast", "histories", "dest", "--tables", *_MODEL_ARGS)
def _forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Forecast downtime per cause from CSV histories and report the latest fault."""
    files = _read_history_files(spark, args)
    forecasts = forecast.history_to_forecasts(files, args.dest, args.window, args.ratio)
    return forecast.publish_latest(forecasts, args.dest)


@_command("machine-reports", "histories", "dest", "--tables", *_MODEL_ARGS)
def _machine_reports(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report each machine's latest fault from its own CSV histories."""
    files = _read_history_files(spark, args)
    return forecast.history_to_report(files, args.dest, args.window, args.ratio)


@_command(
    "extend", "histories", "logs", "dest", "--tables", "--window", *_LOG_FORMAT_ARGS
)
def _extend(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extend CSV histories with outages from logs and forecast on the combined data."""
    files = _read_history_files(spark, args)
    lines = _lines(spark, args)
    log_format = _build_log_format(args)
    return forecast.extend_history_and_forecast(
        files, lines, args.dest, log_format, args.window
    )


@_command("page", "history", "dest", *_MODEL_ARGS)
def _page(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish all forecasts and the table for the status page."""
    history = read_parquet(spark, args.history, "downtime_history")
    forecasts = history_to_forecasts(history, args.window, args.ratio)
    return forecast.publish_status_page(forecasts, args.dest)


@_command(
    "append", "errors", "resumes", "dest", "--run", "--format", "--folder-per-cause"
)
def _append(spark: SparkSession, args: Namespace) -> DataFrame:
    """Append the feeds' newly closed outages to the history."""
    history = measure.event_history_table(
        spark, args.dest, args.format, args.folder_per_cause
    )
    closed_outages = machine_outages(*_read_feeds(spark, args)).where(
        "resume_ts IS NOT NULL"
    )
    measure.append_event_history(closed_outages, history, args.run)
    return history.read().where(f"run = {args.run}")


@_command("repair", "errors", "resumes", "dest", "--run")
def _repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge late errors and resumes into the outage table."""
    outages = measure.repair_late_outages(
        *_read_feeds(spark, args), args.dest, args.run
    )
    return outages.groupBy("change").count()


@_command("compact", "dest", "--add")
def _compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compact a history and deduplicate its outages."""
    if args.add:
        new_history = read_parquet(spark, args.add, "downtime_history")
        maintain.add_to_compacted_history(new_history, args.dest)
    return maintain.compact_history(spark, args.dest)


@_command("export", "history", "dest")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write a history as one CSV file per cause."""
    maintain.export_event_history(
        read_parquet(spark, args.history, "downtime_history"), args.dest
    )
    return maintain.describe_export(spark, args.dest)


@_command(
    "monitor",
    "copies",
    "dest",
    "--tables",
    "--types",
    *_STREAMING_MODEL_ARGS,
    *_LOG_FORMAT_ARGS,
    *_TRIGGER_ARGS,
)
def _monitor(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest polled logs as they arrive, measure outages and update forecasts."""
    job = Monitor(
        spark, args.dest, args.types, _build_log_format(args), args.window, args.period
    )
    return _run_log_copy_stream(job, args)


@_command(
    "stream-events", "copies", "dest", "--tables", *_LOG_FORMAT_ARGS, *_TRIGGER_ARGS
)
def _stream_events(spark: SparkSession, args: Namespace) -> DataFrame:
    """Parse incoming logs into deduplicated error and resume events."""
    job = LogEventStream(spark, args.dest, _build_log_format(args))
    return _run_log_copy_stream(job, args)


@_command(
    "stream-archive", "copies", "dest", "--tables", *_LOG_FORMAT_ARGS, *_TRIGGER_ARGS
)
def _stream_archive(spark: SparkSession, args: Namespace) -> DataFrame:
    """Archive deduplicated lines from logs that are overwritten on each poll."""
    return _run_log_copy_stream(
        LogArchiveStream(spark, args.dest, _build_log_format(args)), args
    )


@_command(
    "stream-downtime", "errors", "resumes", "dest", "--one-timeline", *_WATERMARK_ARGS
)
def _stream_downtime(spark: SparkSession, args: Namespace) -> DataFrame:
    """Emit each outage once its resume is final."""
    job = DowntimeStream(spark, args.dest, args.lateness, args.by)
    return _run_feed_stream(
        job, args, error_events=args.errors, resume_events=args.resumes
    )


@_command("stream-alerts", "errors", "resumes", "dest", *_WATERMARK_ARGS)
def _stream_alerts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Alert on machines that stay down for over an hour."""
    job = LongOutageAlertStream(spark, args.dest, args.lateness)
    return _run_feed_stream(
        job, args, error_events=args.errors, resume_events=args.resumes
    )


@_command("stream-status", "errors", "resumes", "dest", *_TRIGGER_ARGS)
def _stream_status(spark: SparkSession, args: Namespace) -> DataFrame:
    """Maintain a status table showing which machines are down."""
    return _run_stream(
        MachineStatusStream(spark, args.dest),
        args,
        *_read_feeds(spark, args, stream_table),
    )


@_command("stream-counts", "errors", "dest", *_WATERMARK_ARGS)
def _stream_counts(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count faults and machines per cause over a one-hour sliding window."""
    job = FaultCountStream(spark, args.dest, args.lateness)
    return _run_feed_stream(job, args, error_events=args.errors)


@_command("stream-floods", "errors", "dest", *_WATERMARK_ARGS)
def _stream_floods(spark: SparkSession, args: Namespace) -> DataFrame:
    """Detect bursts of errors on one machine."""
    job = AlarmFloodStream(spark, args.dest, args.lateness)
    return _run_feed_stream(job, args, error_events=args.errors)


@_command("stream-forecast", "history", "dest", *_STREAMING_MODEL_ARGS, *_TRIGGER_ARGS)
def _stream_forecast(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update the forecasts and the report as outages arrive."""
    job = ForecastStream(spark, args.dest, args.window, args.period)
    return _run_stream(job, args, stream_table(spark, args.history, "downtime_history"))


@_command("query", "name", "data_dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run any query by name on a folder of tables."""
    result = QUERIES[args.name](spark, args.data_dir)
    if args.output is None:
        return result
    result.write.parquet(args.output)
    return spark.read.schema(result.schema).parquet(args.output)


def _build_log_format(args: Namespace) -> LogFormat:
    return LogFormat(
        **{field.name: getattr(args, field.name) for field in fields(LogFormat)}
    )


def _lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.tables:
        return read_parquet(spark, args.logs, "log_lines")
    copies = folders.scan_log_copies(
        spark, args.logs, _build_log_format(args).may_report()
    )
    return folders.explode_copy_lines(copies)


def _read_log_copies(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.tables:
        return read_parquet(spark, args.copies, "log_copies")
    return folders.scan_log_copies(spark, args.copies)


def _read_history_files(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.tables:
        return read_parquet(spark, args.histories, "history_files")
    return folders.scan_history_files(spark, args.histories)


def _read_feeds(
    spark: SparkSession,
    args: Namespace,
    reader: Callable[..., DataFrame] = read_parquet,
) -> tuple[DataFrame, DataFrame]:
    return reader(spark, args.errors, "error_events"), reader(
        spark, args.resumes, "resume_events"
    )


def _run_log_copy_stream(job: StreamJob, args: Namespace) -> DataFrame:
    if args.tables:
        return _run_stream(
            job, args, stream_table(job.spark, args.copies, "log_copies")
        )
    landing = LandingFolder(job.spark, args.copies, args.dest)
    return _run_stream(job, args, landing.stream(), prepare=landing.poll)


def _run_feed_stream(job: ArrivalTimeJob, args: Namespace, **paths: str) -> DataFrame:
    def advance_clock() -> None:
        feeds = [
            job.spark.read.schema(SCHEMAS[table]).parquet(
                path, recursiveFileLookup=True
            )
            for table, path in paths.items()
        ]
        job.keep_time(feeds, args.idle)

    streams = (stream_table(job.spark, path, table) for table, path in paths.items())
    return _run_stream(job, args, *streams, prepare=advance_clock)


def _run_stream(
    job: StreamJob,
    args: Namespace,
    *sources: DataFrame,
    prepare: Callable[[], None] = lambda: None,
) -> DataFrame:
    """Run the stream, calling ``prepare`` to stage input at startup and once per interval."""
    interval_s = args.every.total_seconds()
    prepare()
    query = job.start(*sources, every=None if args.once else f"{interval_s} seconds")
    try:
        while not query.awaitTermination(interval_s):
            if not args.once:
                prepare()
    finally:
        query.stop()
    return job.result()
