"""Reports on raw log contents. Redelivered lines are deduplicated unless noted otherwise."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.functions.text import is_blank, mask_digits
from faultlog.functions.times import time_bucket, minutes_between
from faultlog.operators.events import (
    LINE_KEY,
    filter_timestamped_lines,
    with_event_timestamp,
)
from faultlog.operators.files import FILE_KEY, filter_log_files
from faultlog.operators.ordered import (
    with_window_columns,
    lag_value,
    lag_values,
    running_max,
    running_min,
    slice_at_run_boundaries,
)
from faultlog.runtime.scratch import materialize

WARNING_LEVEL = "WARN"
OTHER_SUBSYSTEM = "other"

_SKETCH_MERGE_PARTITIONS = 512


def with_template(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return timestamped lines with a ``template`` column: the message with numbers masked."""
    template = mask_digits(log_format.message())
    return filter_timestamped_lines(lines, log_format).withColumn("template", template)


def is_coded_error(log_format: LogFormat = STANDARD_FORMAT) -> Column:
    """Return a predicate for timestamped lines that report an error with an error code."""
    return log_format.reports_error() & log_format.code().isNotNull()


def log_quality_audit(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Count duplicate, unreadable, blank, untimestamped and out-of-order lines per file."""
    line_metrics = with_event_timestamp(lines, log_format).select(
        *LINE_KEY,
        "event_ts",
        F.isnotnull("event_ts").alias("stamped"),
        F.length("line").alias("size"),
        is_blank("line").alias("blank"),
    )
    # Sort timestamped lines together so that the lag returns the previous timestamped line.
    with_previous = with_window_columns(
        line_metrics,
        FILE_KEY,
        ["stamped", "seq"],
        distinct=True,
        previous_ts=lag_value("event_ts"),
    )
    audit = with_previous.groupBy(*FILE_KEY).agg(
        F.expr("count(*) AS n_lines"),
        F.expr("count_if(size IS NULL) AS n_unreadable"),
        F.expr("count_if(blank) AS n_blank"),
        F.expr("count_if(stamped) AS n_stamped"),
        F.expr("count_if(NOT stamped AND NOT blank) AS n_unstamped"),
        F.expr("count_if(event_ts < previous_ts) AS n_backwards"),
        F.expr("min(event_ts) AS first_ts"),
        F.expr("max(event_ts) AS last_ts"),
        F.expr("max(size) AS max_length"),
    )
    raw_counts = lines.groupBy(*FILE_KEY).agg(F.expr("count(*) AS n_rows"))
    leading_cols = audit.columns[:3]
    metric_cols = audit.columns[3:]
    return audit.join(raw_counts, list(FILE_KEY)).selectExpr(
        *leading_cols, "n_rows - n_lines AS n_repeats", *metric_cols
    )


def subsystem_error_rates(
    lines: DataFrame,
    subsystems: Mapping[str, str],
    log_format: LogFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Count lines, errors and machines with errors per subsystem and day.

    ``subsystems`` maps log types to subsystems; the longest match in the file name is used.
    """
    longest_first = sorted(subsystems, key=lambda log_type: (-len(log_type), log_type))
    name = F.col("file_name")
    cases = (
        F.when(name.contains(log_type), subsystems[log_type])
        for log_type in longest_first
    )
    return (
        filter_timestamped_lines(filter_log_files(lines), log_format)
        .select(
            "seq",
            F.coalesce(*cases, F.lit(OTHER_SUBSYSTEM)).alias("subsystem"),
            F.expr("date(event_ts) AS log_date"),
            F.when(is_coded_error(log_format), F.col("machine_id")).alias(
                "failing_machine"
            ),
        )
        .distinct()
        .groupBy("subsystem", "log_date")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(failing_machine) AS n_errors"),
            F.expr("count(DISTINCT failing_machine) AS n_machines"),
            F.expr("count(failing_machine) / count(*) AS error_rate"),
        )
    )


def multiline_records(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Merge each timestamped line and its untimestamped continuation lines into one record.

    Null and blank lines are dropped. Lines before a file's first timestamp form one record. Large
    files are split at record boundaries, so the text is shuffled only once.
    """
    non_blank = with_event_timestamp(
        lines.filter(~is_blank("line")).select(*LINE_KEY, "line"), log_format
    )
    has_timestamp = F.isnotnull("event_ts")
    sliced, keys = slice_at_run_boundaries(non_blank, FILE_KEY, ["seq"], has_timestamp)
    window = (
        Window.partitionBy(*keys)
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sorted_lines = F.expr("sort_array(collect_list(struct(seq, line))).line")
    return (
        sliced.withColumn(
            "start", F.max(F.when(has_timestamp, F.col("seq"))).over(window)
        )
        .groupBy(*keys, "start")
        .agg(
            F.expr("min(seq) AS seq"),
            F.expr("max(event_ts) AS event_ts"),
            F.expr("count(*) AS n_lines"),
            F.array_join(sorted_lines, "\n").alias("record"),
        )
        .select(*LINE_KEY, "event_ts", "n_lines", "record")
    )


def error_context_lines(
    lines: DataFrame, n_lines: int = 5, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return each error with its machine's preceding timestamped lines, across all files."""
    cause = F.when(log_format.reports_error(), log_format.code())
    timeline = filter_timestamped_lines(lines, log_format).select(
        "seq", "machine_id", cause.alias("cause"), "event_ts", "line"
    )
    with_context = with_window_columns(
        timeline,
        ["machine_id"],
        ["event_ts", "seq"],
        distinct=True,
        cheap_to_reread=True,
        before=lag_values("line", n_lines),
    )
    return with_context.filter("cause IS NOT NULL").selectExpr(
        "seq", "machine_id", "cause", "event_ts", "array_compact(before) AS context"
    )


def log_silence_gaps(
    lines: DataFrame,
    gap_threshold: timedelta = timedelta(hours=12),
    log_format: LogFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Find logging gaps per machine; an ``ongoing`` gap ends at the latest timestamp in the data.

    A gap longer than ``gap_threshold`` cannot fit in a time bucket of that size, so only each
    bucket's min and max timestamps are shuffled, and the date range bounds each window partition.
    """
    bucket = time_bucket("event_ts", int(gap_threshold.total_seconds()))
    buckets = materialize(
        filter_timestamped_lines(lines, log_format)
        .groupBy("machine_id", bucket.alias("slot"))
        .agg(F.expr("min(event_ts) AS first_ts"), F.expr("max(event_ts) AS gap_start"))
    )
    next_ts = F.lead("first_ts").over(Window.partitionBy("machine_id").orderBy("slot"))
    max_ts = buckets.agg(F.max("gap_start")).scalar()
    return (
        buckets.withColumn("next_ts", next_ts)
        .withColumn("gap_end", F.coalesce("next_ts", max_ts))
        .filter(F.expr("gap_end - gap_start") > F.lit(gap_threshold))
        .select(
            "machine_id",
            "gap_start",
            "gap_end",
            minutes_between("gap_start", "gap_end").alias("gap_min"),
            F.isnull("next_ts").alias("ongoing"),
        )
    )


def message_templates(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Return the line count, machine count and time range of each message template."""
    return (
        with_template(lines, log_format)
        .select("seq", "machine_id", "event_ts", "template")
        .distinct()
        .groupBy("template")
        .agg(
            F.expr("count(*) AS n_lines"),
            F.expr("count(DISTINCT machine_id) AS n_machines"),
            F.expr("min(event_ts) AS first_ts"),
            F.expr("max(event_ts) AS last_ts"),
            F.expr("min(seq) AS example_seq"),
        )
    )


def approx_frequent_messages(
    lines: DataFrame, min_support: float = 0.01, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Find templates that account for at least ``min_support`` of lines, including duplicates.

    A single pass builds a frequent-items sketch whose size is independent of template cardinality.
    Its error is below ``min_support / 10``, so a threshold of ``0.75 * min_support`` returns every
    frequent template and none with support below ``min_support / 2``.
    """
    n_candidates = round(2 / min_support)
    max_items_tracked = round(40 / min_support)
    # Merge sketches in two stages so that no single task receives one from every input split.
    summary = (
        with_template(lines, log_format)
        .groupBy(F.spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .agg(
            F.expr(f"approx_top_k_accumulate(template, {max_items_tracked}) AS sketch"),
            F.expr("count(*) AS n"),
        )
        # Group by a constant: an ungrouped approx_top_k_combine fails on empty partitions.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.expr("sum(n) AS total_lines"),
        )
        .selectExpr(
            f"approx_top_k_estimate(sketch, {n_candidates}) AS top", "total_lines"
        )
    )
    top_templates = summary.select(
        F.inline("top").alias("template", "est_lines"), "total_lines"
    )
    return top_templates.filter(
        F.col("est_lines") >= F.col("total_lines") * (0.75 * min_support)
    )


def warning_lead_times(
    lines: DataFrame,
    horizon: timedelta = timedelta(hours=24),
    log_format: LogFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Per code, count errors preceded by a warning on the same machine, with the mean lead time.

    Only each error's latest warning and each warning's next error are needed, which avoids
    joining warnings to errors.
    """
    is_error = log_format.reports_error()
    candidates = filter_log_files(lines).filter(
        is_error | (log_format.level() == WARNING_LEVEL)
    )
    series_key = ["machine_id", "cause"]
    counts = (
        filter_timestamped_lines(candidates, log_format)
        .withColumns({"cause": log_format.code(), "is_error": is_error})
        .filter("cause IS NOT NULL")
        .select("seq", *series_key, "event_ts", "is_error")
        .distinct()
        .groupBy(*series_key, "event_ts")
        .agg(
            F.expr("count_if(is_error) AS errors"),
            F.expr("count_if(NOT is_error) AS warnings"),
        )
    )
    last_warning = running_max(
        F.expr("if(warnings > 0, event_ts, NULL)"), inclusive=False
    )
    next_error = running_min(F.expr("if(errors > 0, event_ts, NULL)"), inclusive=False)
    counts = with_window_columns(
        counts, series_key, ["event_ts"], warned_ts=last_warning
    )
    counts = with_window_columns(
        counts, series_key, ["event_ts"], descending=True, failed_ts=next_error
    )

    warned_errors = F.when(
        F.expr("event_ts - warned_ts") <= F.lit(horizon), F.col("errors")
    )
    escalated_warnings = F.when(
        F.expr("failed_ts - event_ts") <= F.lit(horizon), F.col("warnings")
    )
    lead_time = minutes_between("warned_ts", "event_ts")
    return counts.groupBy("cause").agg(
        F.expr("sum(errors) AS n_errors"),
        F.expr("sum(warnings) AS n_warnings"),
        F.zeroifnull(F.sum(warned_errors)).alias("n_announced"),
        F.zeroifnull(F.sum(escalated_warnings)).alias("n_followed"),
        F.try_divide(F.sum(warned_errors * lead_time), F.sum(warned_errors)).alias(
            "mean_lead_min"
        ),
    )


def sample_error_lines(
    lines: DataFrame,
    per_cause: int = 20,
    seed: int = 0,
    log_format: LogFormat = STANDARD_FORMAT,
) -> DataFrame:
    """Sample up to ``per_cause`` error lines per cause; ``weight`` is the inverse sampling rate.

    Lines are ranked by a seeded hash, so the sample is independent of row order and each task
    shuffles only its top-ranked rows.
    """
    errors = materialize(
        filter_timestamped_lines(lines.filter(log_format.reports_error()), log_format)
        .select("seq", "machine_id", log_format.code().alias("cause"), "line")
        .filter("cause IS NOT NULL")
        .distinct()
    )
    window = Window.partitionBy("cause").orderBy(F.xxhash64(F.lit(seed), "seq"), "seq")
    sampled = errors.withColumn("draw_no", F.row_number().over(window)).filter(
        f"draw_no <= {per_cause}"
    )
    cause_counts = errors.groupBy("cause").agg(F.expr("count(*) AS n_errors"))
    return sampled.join(cause_counts, "cause").selectExpr(
        *errors.columns,
        "n_errors",
        f"n_errors / least(n_errors, {per_cause}) AS weight",
    )
