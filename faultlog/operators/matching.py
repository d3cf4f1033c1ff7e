"""Match errors to the resume events that end them.

Errors require ``event_ts`` and ``seq``; other columns are passed through, and exact duplicates are
removed. Resumes require ``resume_ts``. ``by`` lists the join keys, normally the machine ID. If it
is empty, all events are treated as one group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.functions.times import (
    SECONDS_PER_DAY,
    seconds_between,
    to_minutes,
    timestamp_ntz_literal,
)
from faultlog.operators.events import filter_valid_errors
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import with_window_columns, running_min, running_sum
from faultlog.runtime.scratch import materialize

BY_MACHINE = ("machine_id",)

_RESUMES_PER_BLOCK = 32


def match_next_resume(
    errors: DataFrame,
    resumes: DataFrame,
    by: Sequence[str] = (),
    cheap_to_reread: bool = True,
) -> DataFrame:
    """Add ``resume_ts`` to each error: the first strictly later resume, or null if still open.

    This forward as-of join unions both event types and scans them in reverse time order, so it
    costs a sort rather than a comparison of every error with every resume. Large inputs are read
    several times; pass ``cheap_to_reread=False`` if they are expensive to recompute.
    """
    # In descending order, an error sorts before a resume with the same timestamp, so they never match.
    tie_breakers = (name for name in errors.columns if name not in (*by, "event_ts"))
    matched = with_window_columns(
        _build_timeline(errors, resumes, by),
        by,
        ["event_ts", "_is_error", *tie_breakers],
        descending=True,
        distinct=True,
        cheap_to_reread=cheap_to_reread,
        resume_ts=running_min(F.expr("CASE WHEN NOT _is_error THEN event_ts END")),
    )
    return matched.filter("_is_error").drop("_is_error")


def join_error_resume_pairs(
    errors: DataFrame, resumes: DataFrame, by: Sequence[str], horizon: timedelta | None
) -> DataFrame:
    """Join each error to every strictly later resume that occurs less than ``horizon`` after it.

    Adds ``resume_ts`` and ``resume_no``, the 1-based resume number per error. Resumes are numbered
    in time order, so each error matches a contiguous range. A range join bucketed into blocks
    keeps the cost proportional to the output size. Without a horizon the output is quadratic in
    the group size, so the caller must pass ``None`` explicitly.
    """
    horizon_end = (
        timestamp_ntz_literal(datetime.max)
        if horizon is None
        else F.col("event_ts") + F.lit(horizon)
    )
    # Emit both range bounds per error. Timestamp ties sort as: range end, resume, range start.
    probe_times = F.when(
        F.col("_is_error"), F.create_map(F.lit(0), horizon_end, F.lit(2), "event_ts")
    )
    probe_times = probe_times.otherwise(F.create_map(F.lit(1), "event_ts"))
    events = _build_timeline(errors, resumes, by).distinct()
    with_resume_counts = materialize(
        with_window_columns(
            events.select("*", F.explode(probe_times).alias("_turn", "_at")),
            by,
            ["_at", "_turn", "seq"],
            _seen=running_sum(F.expr("int(NOT _is_error)")),
        )
    )
    numbered_resumes = with_resume_counts.filter("NOT _is_error").select(
        *by,
        F.col("event_ts").alias("resume_ts"),
        "_seen",
        _resume_block_id("_seen").alias("_block"),
    )
    error_ranges = (
        with_resume_counts.filter("_is_error")
        .groupBy(*errors.columns)
        .agg(
            F.expr("max_by(_seen, _turn) + 1 AS _first"),
            F.expr("min_by(_seen, _turn) AS _last"),
        )
        .filter("_first <= _last")
        .withColumn(
            "_block",
            F.explode(
                F.sequence(_resume_block_id("_first"), _resume_block_id("_last"))
            ),
        )
    )
    return (
        join_lookup(error_ranges, numbered_resumes, [*by, "_block"])
        .filter("_seen BETWEEN _first AND _last")
        .select(
            *errors.columns, "resume_ts", F.expr("int(_seen - _first + 1) AS resume_no")
        )
    )


def compute_downtime_minutes(
    pairs: DataFrame, wrap_day: bool = False, name: str = "downtime_min"
) -> DataFrame:
    """Add the unrounded minutes from ``event_ts`` to ``resume_ts``.

    ``wrap_day`` drops whole days to match legacy histories, so 25 hours becomes 60 minutes.
    """
    seconds = seconds_between("event_ts", "resume_ts")
    if wrap_day:
        seconds = F.pmod(seconds, F.lit(SECONDS_PER_DAY))
    return pairs.withColumn(name, to_minutes(seconds))


def machine_outages(errors: DataFrame, resumes: DataFrame) -> DataFrame:
    """Return each valid error with its machine's next resume and the downtime in minutes."""
    return compute_downtime_minutes(
        match_next_resume(filter_valid_errors(errors), resumes, BY_MACHINE)
    )


def revise_outages(
    existing_outages: DataFrame,
    new_errors: DataFrame,
    new_resumes: DataFrame,
    earlier_resumes: DataFrame | None = None,
) -> DataFrame:
    """Return the rows to upsert into an outage table for a batch of new events.

    Only new errors, and existing outages that could contain a new resume, are matched.
    ``change`` is ``inserted``, ``closed`` (previously open) or ``shortened`` (an earlier resume).

    Args:
        existing_outages: Stored outages: the error columns and ``resume_ts``, null while open.
        new_errors: Errors that are not stored yet.
        new_resumes: Resumes that have arrived since the table was last updated.
        earlier_resumes: All other resumes. Those before the first new error may be omitted.
    """
    resume_bounds = new_resumes.groupBy("machine_id").agg(
        F.expr("min(resume_ts) AS _first_new"), F.expr("max(resume_ts) AS _last_new")
    )
    affected = (
        join_lookup(existing_outages, resume_bounds, BY_MACHINE)
        .filter(
            "event_ts < _last_new AND (resume_ts IS NULL OR resume_ts > _first_new)"
        )
        .select(
            *new_errors.columns,
            F.expr("resume_ts AS _stored_ts"),
            F.expr("true AS _stored"),
        )
    )
    candidates = affected.unionByName(new_errors, allowMissingColumns=True)
    resumes = new_resumes.select("machine_id", "resume_ts")
    if earlier_resumes is not None:
        resumes = resumes.union(earlier_resumes.select("machine_id", "resume_ts"))
    change_type = F.expr("""CASE WHEN _stored IS NULL THEN 'inserted'
                WHEN _stored_ts IS NULL AND resume_ts IS NOT NULL THEN 'closed'
                WHEN resume_ts < _stored_ts THEN 'shortened' END""")
    matched = match_next_resume(candidates, resumes, BY_MACHINE, cheap_to_reread=False)
    changes = matched.withColumn("change", change_type).filter("change IS NOT NULL")
    return compute_downtime_minutes(changes.drop("_stored", "_stored_ts"))


def _build_timeline(
    errors: DataFrame, resumes: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Union errors and resumes with a common ``event_ts`` column, dropping null timestamps."""
    resume_events = resumes.select(
        *by, F.expr("resume_ts AS event_ts"), F.expr("false AS _is_error")
    )
    events = errors.withColumn("_is_error", F.lit(True)).unionByName(
        resume_events, True
    )
    return events.filter("event_ts IS NOT NULL")


def _resume_block_id(resume_number_col: str) -> Column:
    return F.expr(f"{resume_number_col} DIV {_RESUMES_PER_BLOCK}")
