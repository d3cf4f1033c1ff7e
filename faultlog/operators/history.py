"""Clean and combine downtime histories: one row per outage, with its downtime in minutes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.operators.ordered import with_window_columns, position

OUTAGE_KEY = ("machine_id", "cause", "event_ts")


def project_history(
    history: DataFrame, keys: Sequence[str] = ("cause", "seq")
) -> DataFrame:
    """Select the grouping and ordering ``keys``, plus the timestamp and downtime columns."""
    return history.select(*dict.fromkeys([*keys, "event_ts", "downtime_min"]))


def drop_incomplete_events(history: DataFrame) -> DataFrame:
    """Drop rows that lack a timestamp or a finite downtime. Zero and negative values are kept."""
    # Spark orders NaN above infinity, so a single comparison rejects both.
    return history.filter(
        "event_ts IS NOT NULL AND abs(downtime_min) < double('infinity')"
    )


def union_histories(*histories: DataFrame) -> DataFrame:
    """Union the histories by column name, without deduplicating."""
    return reduce(lambda left, right: left.unionByName(right), histories)


def number_occurrences(history: DataFrame) -> DataFrame:
    """Add ``occurrence``: the 1-based row number within each machine, cause and timestamp."""
    numbered_df = with_window_columns(
        history, OUTAGE_KEY, ["seq"], cheap_to_reread=True, occurrence=position()
    )
    return numbered_df.withColumn("occurrence", F.expr("int(occurrence)"))


def as_single_copies(history: DataFrame) -> DataFrame:
    """Initialise the ``n_copies`` and ``conflicting`` columns for ``merge_repeated_outages``."""
    return history.selectExpr("*", "1L AS n_copies", "false AS conflicting")


def merge_repeated_outages(history: DataFrame) -> DataFrame:
    """Deduplicate outages, keeping the latest complete version of each.

    ``n_copies`` counts the versions and ``conflicting`` indicates whether their downtimes differ.
    Both are aggregated from the input columns, so the merge is idempotent.
    """
    return (
        drop_incomplete_events(history)
        .groupBy(*OUTAGE_KEY)
        .agg(
            F.expr("max(seq) AS seq"),
            F.expr("max_by(downtime_min, seq) AS downtime_min"),
            F.expr("sum(n_copies) AS n_copies"),
            F.expr(
                "bool_or(conflicting) OR min(downtime_min) < max(downtime_min) AS conflicting"
            ),
        )
    )
