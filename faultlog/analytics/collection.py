"""Log collection reports: file listings, copy reconciliation and late-arriving events."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.functions import file_names
from faultlog.functions.times import seconds_between
from faultlog.operators.files import FILE_KEY, filter_log_files
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import with_window_columns, lag_value, running_max

LATENESS_THRESHOLDS_MIN = (1, 5, 15, 60, 360, 1440, 10080)


def current_file_catalog(
    listings: DataFrame, machines: DataFrame, log_types: Collection[str]
) -> DataFrame:
    """Return the latest file listing for each machine, classifying each file by its name."""
    latest_polls = listings.groupBy("machine_id").agg(
        F.expr("max(polled_at) AS polled_at")
    )
    is_log = file_names.is_log_file()
    is_event = file_names.is_event_file()
    latest_files = join_lookup(
        listings.distinct(), latest_polls, latest_polls.columns, "left_semi"
    )
    log_dirs = machines.select("machine_id", "log_dir")
    return join_lookup(latest_files, log_dirs, ["machine_id"], "left").select(
        *FILE_KEY,
        F.expr("concat(log_dir, '/', file_name) AS path"),
        "size_bytes",
        "modified_at",
        is_log.alias("is_log"),
        (is_log & file_names.contains_any(log_types)).alias("is_collected"),
        file_names.is_treatment_file().alias("is_treatment"),
        is_event.alias("is_event"),
        F.when(is_event, file_names.extract_cause()).alias("cause"),
    )


def collection_gaps(
    listings: DataFrame, copies: DataFrame, log_types: Collection[str]
) -> DataFrame:
    """Reconcile each listed log file with the copies ingested by the same poll.

    ``status`` is ``missing``, ``failed``, ``unverified`` (no size was listed), ``short`` or
    ``ok``; ``last_ok_at`` is the poll time of the last good copy. Only file sizes are shuffled.
    """
    poll_key = [*FILE_KEY, "polled_at"]
    listed_logs = filter_log_files(listings).filter(file_names.contains_any(log_types))
    attempts = copies.groupBy(*poll_key).agg(
        F.expr("count(*) AS n_attempts"),
        F.expr(
            "max_by(bigint(octet_length(content)), if(content IS NULL, NULL, copy_id))"
        ).alias("copied_bytes"),
    )
    reconciled = (
        listed_logs.select(*poll_key, "size_bytes")
        .distinct()
        .join(attempts, poll_key, "left")
        .selectExpr(
            *poll_key,
            "coalesce(n_attempts, 0) AS n_attempts",
            "copied_bytes",
            """CASE WHEN n_attempts IS NULL THEN 'missing'
                    WHEN copied_bytes IS NULL THEN 'failed'
                    WHEN size_bytes IS NULL THEN 'unverified'
                    WHEN copied_bytes < size_bytes THEN 'short'
                    ELSE 'ok' END AS status""",
        )
    )
    last_ok = running_max(F.expr("if(status = 'ok', polled_at, NULL)"))
    return with_window_columns(reconciled, FILE_KEY, ["polled_at"], last_ok_at=last_ok)


def log_copy_changes(copies: DataFrame) -> DataFrame:
    """Detect appends, truncations and replacements by comparing consecutive copies in full."""
    with_previous = with_window_columns(
        copies.filter("content IS NOT NULL"),
        FILE_KEY,
        ["polled_at", "copy_id"],
        cheap_to_reread=True,
        prev_copy_id=lag_value("copy_id"),
        earlier=lag_value("content"),
    )
    changes = with_previous.selectExpr(
        "copy_id",
        *FILE_KEY,
        "prev_copy_id",
        """CASE WHEN earlier IS NULL THEN 'first'
                WHEN content = earlier THEN 'unchanged'
                WHEN startswith(content, earlier) THEN 'grown'
                WHEN startswith(earlier, content) THEN 'shrunk'
                ELSE 'replaced' END AS change""",
        "bigint(octet_length(content)) AS size_bytes",
        "octet_length(earlier) AS earlier_bytes",
    )
    new_bytes = F.expr("""CASE WHEN change IN ('first', 'replaced') THEN size_bytes
                WHEN change = 'grown' THEN size_bytes - earlier_bytes
                ELSE 0 END""")
    return changes.withColumn("new_bytes", new_bytes).drop("earlier_bytes")


def arrival_lateness(
    errors: DataFrame,
    resumes: DataFrame,
    thresholds_min: Sequence[int] = LATENESS_THRESHOLDS_MIN,
) -> DataFrame:
    """Count late events and affected machines per event kind and allowed-lateness threshold.

    All thresholds are evaluated in a single per-machine aggregation.
    """
    error_arrivals = (
        errors.select("seq", "machine_id", "event_ts", "received_at")
        .distinct()
        .selectExpr("'error' AS kind", "machine_id", "event_ts", "received_at")
    )
    resume_arrivals = (
        resumes.groupBy("machine_id", "resume_ts")
        .agg(F.expr("min(received_at) AS received_at"))
        .selectExpr(
            "'resume' AS kind", "machine_id", "resume_ts AS event_ts", "received_at"
        )
    )
    machine_counts = (
        error_arrivals.unionByName(resume_arrivals)
        .filter("event_ts IS NOT NULL")
        .withColumn("delay_s", seconds_between("event_ts", "received_at"))
        .groupBy("kind", "machine_id")
        .agg(
            F.expr("count(*) AS n"),
            *(
                F.expr(f"count_if(delay_s > {60 * m}) AS late_{m}")
                for m in thresholds_min
            ),
        )
    )
    # A global aggregate returns a row even on empty input, so every kind and threshold is reported.
    row_structs = (
        F.expr(f"""struct('{kind}' AS kind, {m} AS allowed_min,
                       coalesce(sum(if(kind = '{kind}', n, 0)), 0) AS n_events,
                       coalesce(sum(if(kind = '{kind}', late_{m}, 0)), 0) AS n_late,
                       count_if(kind = '{kind}' AND late_{m} > 0) AS n_machines)""")
        for kind in ("error", "resume")
        for m in thresholds_min
    )
    report = machine_counts.agg(F.array(*row_structs).alias("lines")).select(
        F.inline("lines")
    )
    return report.withColumn("late_share", F.try_divide("n_late", "n_events"))
