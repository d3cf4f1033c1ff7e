"""Maintain: land, combine, compact and export stored histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.functions.file_names import EVENT_NAME_SEGMENT
from faultlog.functions.text import format_plain_decimal
from faultlog.functions.times import format_time
from faultlog.operators.files import FILE_KEY, filter_event_files
from faultlog.operators.forecast import with_series_columns
from faultlog.operators.history import (
    OUTAGE_KEY,
    as_single_copies,
    drop_incomplete_events,
    merge_repeated_outages,
    union_histories,
)
from faultlog.operators.history_files import (
    DATE_COLUMN,
    DOWNTIME_COLUMN,
    parse_history_files,
)
from faultlog.operators.ordered import with_window_columns, position
from faultlog.runtime.jvm import ManagedFolder, HadoopPath
from faultlog.runtime.scratch import materialize, scratch_scope
from faultlog.sources.folders import scan_history_files, scan_log_lines
from faultlog.sources.named_files import land_files, write_files_in_parts
from faultlog.sources.store import Table
from faultlog.sources.stored_names import UNPUBLISHED_FOLDER

_EXPORT_SUFFIX = f".{EVENT_NAME_SEGMENT}.csv"
_ROWS_PER_PART = 10_000


def combined_history_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of outages from CSV files and the stored history, tagged by ``source``."""
    schema = (
        "source string, machine_id bigint, cause string, event_ts timestamp_ntz, "
        "downtime_min double"
    )
    return Table(spark, f"{dest}/combined_history", schema)


def compacted_history_table(spark: SparkSession, dest: str) -> Table:
    """Return the compacted history table; ``n_copies`` counts the records merged into each row."""
    schema = (
        "machine_id bigint, cause string, event_ts timestamp_ntz, seq bigint, "
        "downtime_min double, n_copies bigint, conflicting boolean"
    )
    return Table(spark, f"{dest}/compacted_history", schema)


def land_history_files(files: DataFrame, dest: str) -> DataFrame:
    """Write a table of history files to one folder per machine, and read them back.

    If a machine has duplicate file names, all but the first go into numbered subfolders.
    """
    with_subfolder = with_window_columns(
        filter_event_files(files),
        FILE_KEY,
        ["file_id"],
        cheap_to_reread=True,
        number=position(),
    ).withColumn("subfolder", F.expr("if(number = 1, '', string(number))"))
    land_files(with_subfolder, dest, F.nullif("subfolder", F.lit("")))

    # Unreadable files were not written; the left join keeps them in the result.
    join_keys = [*FILE_KEY, "subfolder"]
    landed = scan_history_files(files.sparkSession, dest).drop("file_id")
    expected = with_subfolder.select("file_id", *join_keys)
    return materialize(expected.join(landed, join_keys, "left").drop("subfolder"))


def combine_histories(files: DataFrame, history: DataFrame, dest: str) -> DataFrame:
    """Union the CSV histories and the stored history into one table, dropping incomplete rows."""

    def select_complete_rows(df: DataFrame, source: str) -> DataFrame:
        with_source = df.select(
            F.lit(source).alias("source"), *OUTAGE_KEY, "downtime_min"
        )
        return drop_incomplete_events(with_source)

    table = combined_history_table(files.sparkSession, dest)
    csv_outages = select_complete_rows(parse_history_files(files), "file")
    table.replace(union_histories(csv_outages, select_complete_rows(history, "table")))
    return table.read()


def add_to_compacted_history(history: DataFrame, dest: str) -> None:
    """Append outages without deduplicating; the next compaction merges any duplicates."""
    compacted_history_table(history.sparkSession, dest).append(
        as_single_copies(history)
    )


def compact_history(spark: SparkSession, dest: str) -> DataFrame:
    """Deduplicate the history at ``dest`` to one row per outage, and return it.

    The old rows are retained until the new ones are committed, so an interruption loses no data.
    """
    table = compacted_history_table(spark, dest)
    table.rewrite(merge_repeated_outages(table.read()))
    return table.read()


@scratch_scope()
def export_event_history(history: DataFrame, dest: str) -> str:
    """Write one chronological ``<cause>.event.csv`` per cause, and return the export path.

    The export is written to a staging directory, then replaces all of ``<dest>/export``. The
    previous export is moved to a directory that folder scans skip. Rows are sorted and formatted
    in parallel, in parts of bounded size, regardless of how many rows a cause has.
    """
    spark = history.sparkSession
    csv_row = F.concat(
        format_time("event_ts"),
        F.lit(","),
        format_plain_decimal("downtime_min"),
        F.lit("\n"),
    )
    header = F.when(F.col("part_no") == 0, f"{DATE_COLUMN},{DOWNTIME_COLUMN}\n")
    sorted_rows = F.sort_array(
        F.collect_list(F.struct("row_no", csv_row.alias("row")))
    )["row"]
    parts = (
        with_series_columns(history, row_no=position())
        .withColumn("part_no", F.expr(f"row_no DIV {_ROWS_PER_PART}"))
        .groupBy("cause", "part_no")
        .agg(F.concat_ws("", header, sorted_rows).alias("text"))
        .withColumn("file_name", F.concat("cause", F.lit(_EXPORT_SUFFIX)))
    )
    staging_dir = ManagedFolder(spark, f"{dest}/{UNPUBLISHED_FOLDER}", "export").path
    write_files_in_parts(parts, f"{staging_dir}/new")
    export_path = HadoopPath(spark, export_folder(dest))
    if export_path.exists():
        export_path.move_to(HadoopPath(spark, f"{staging_dir}/replaced"))
    HadoopPath(spark, f"{staging_dir}/new").move_to(export_path)
    return export_folder(dest)


def export_folder(dest: str) -> str:
    """Return the path of the current export."""
    return f"{dest}/export"


def describe_export(spark: SparkSession, dest: str) -> DataFrame:
    """Read the current export back and summarise each cause's file."""
    rows = (
        scan_log_lines(spark, export_folder(dest))
        .filter("line_no > 1")
        .selectExpr(
            f"left(file_name, length(file_name) - {len(_EXPORT_SUFFIX)}) AS cause",
            "line_no",
            "CAST(substring_index(line, ',', 1) AS timestamp_ntz) AS event_ts",
            "double(substring_index(line, ',', -1)) AS downtime_min",
        )
    )
    return rows.groupBy("cause").agg(
        F.expr("count(*) AS n_rows"),
        F.expr("min_by(event_ts, line_no) AS first_ts"),
        F.expr("max_by(event_ts, line_no) AS last_ts"),
        F.expr("max_by(downtime_min, line_no) AS last_downtime_min"),
        F.expr("sum(downtime_min) AS total_min"),
    )
