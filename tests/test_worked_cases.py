"""Tests that compare reports with hand-computed results on small synthetic logs."""

from __future__ import annotations

import math
from datetime import date

import pytest

from faultlog.analytics import logs
from faultlog.operators import ordered
from faultlog.queries.catalog import QUERIES
from faultlog.sources.tables import SCHEMAS
from tests.support import assert_same_rows, at, frame, get_physical_plan, write_table


@pytest.fixture
def ask(spark, tmp_path):
    """Return a function that runs a named query on the given tables, with all others empty."""

    def run_query(query_name: str, **tables: list[tuple]):
        for table in SCHEMAS:
            write_table(tmp_path / f"{table}.parquet", table, tables.get(table, []))
        return QUERIES[query_name](spark, str(tmp_path))

    return run_query


def make_feeds(
    *stoppages: tuple[int, str, float, float | None]
) -> dict[str, list[tuple]]:
    """Build error and resume rows from (machine, causes, start, end) tuples.

    ``causes`` is a string with one letter per cause.
    """
    errors = [
        (machine, cause, start)
        for machine, causes, start, _ in stoppages
        for cause in causes
    ]
    return {
        "error_events": [
            (seq, machine, cause, at(start), "a.log", at(start))
            for seq, (machine, cause, start) in enumerate(errors)
        ],
        "resume_events": [
            (machine, at(end), at(end)) for machine, _, _, end in stoppages if end
        ],
    }


def history(*downtimes: float) -> list[tuple]:
    return [
        (seq, 1, "A", at(seq), float(minutes)) for seq, minutes in enumerate(downtimes)
    ]


def log(*lines: str) -> list[tuple]:
    return [
        (seq, 1, "treatment.log", f"03-10-24 {line}", at(60))
        for seq, line in enumerate(lines)
    ]


def test_recovery_curve_treats_open_stoppage_as_censored(ask):
    feeds = make_feeds(
        (1, "A", 0, 5), (2, "A", 0, 20), (3, "A", 0, 50), (4, "A", 40, None)
    )
    expected = [
        (5, 4, 3 / 4),
        (15, 2, 3 / 4),
        (30, 1, 3 / 8),
        (60, 0, 0.0),
        (240, 0, 0.0),
    ]
    assert_same_rows(
        ask("recovery_curve", **feeds).drop("cause"), [*expected, (1440, 0, 0.0)]
    )


def test_back_to_back_outages_are_not_concurrent(ask):
    machines = [
        (machine, "host", "/logs", None, "north", None) for machine in (1, 2, 3)
    ]
    feeds = make_feeds(
        (1, "A", 0, 10), (2, "AB", 4, 20), (3, "A", 10, 12), (9, "A", 0, 99)
    )
    overlaps_df = ask("site_concurrent_outages", machines=machines, **feeds)
    assert_same_rows(overlaps_df, [("north", 2, at(4), 20.0, 8.0)])


def test_downtime_is_split_at_midnight_without_double_counting(ask):
    availability_df = ask(
        "daily_availability",
        **make_feeds((1, "AB", 1080, 2880 + 144), (1, "C", 1200, None)),
    )
    expected = [(10, 360.0, 0.75), (11, 1440.0, 0.0), (12, 144.0, 0.9)]
    assert_same_rows(
        availability_df, [(1, date(2024, 3, day), *rest) for day, *rest in expected]
    )


def test_forecasts_next_outage_with_standard_error(ask):
    # The points are (0, 5), (1, 5) and (2, 11): slope 3, intercept 4, residuals 1, -2 and 1.
    forecast_df = ask(
        "next_outage_forecast", downtime_history=history(0, 0, 0, 0, 0, 5, 5, 11)
    )
    assert_same_rows(
        forecast_df, [("A", 3, 4.2, 16.6, math.sqrt(6 * (1 + 1 / 3 + 3.2**2 / 2)))]
    )


def test_monthly_accuracy_uses_earlier_outages_only(ask):
    # Both predictions are 5; the actual downtimes are 5 and 11, and the rolling means are 1 and 2.
    accuracy_df = ask(
        "monthly_forecast_accuracy", downtime_history=history(0, 0, 0, 0, 0, 5, 5, 11)
    )
    assert_same_rows(accuracy_df, [(date(2024, 3, 1), 2, 3.0, 6.5, -3.0, 0)])


def test_error_is_counted_in_four_sliding_windows(ask):
    counts_df = ask(
        "stream_fault_counts", **make_feeds((1, "AA", 59, None), (2, "A", 60, None))
    )
    expected = [(0, 2, 1), (15, 3, 2), (30, 3, 2), (45, 3, 2), (60, 1, 1)]
    assert_same_rows(counts_df, [(at(start), "A", *rest) for start, *rest in expected])


def test_detects_clock_skew_when_event_time_is_after_arrival_time(ask):
    skew_df = ask(
        "machine_clock_skew", log_lines=log("00:10:00", "01:00:00", "01:07:30", "soon")
    )
    assert_same_rows(skew_df, [(1, 3, 1, 7.5)])


def test_matching_presumed_as_resume_understates_downtime(ask):
    lines = log(
        *("00:00:00 ERROR (A)", "00:02:00 presumed", "00:10:00 resumed"),
        *(
            "00:20:00 ERROR (A)",
            "00:21:00 resumed",
            "00:30:00 ERROR (A)",
            "00:31:00 presumed",
        ),
    )
    assert_same_rows(
        ask("doubtful_resume_impact", log_lines=lines), [("A", 3, 2, 1, 8.0)]
    )


def test_fault_sequences_allow_gaps_and_count_only_closed_stoppages(ask):
    sequences = ["ABAC"] * 5 + ["AC"] * 3 + ["CA"] * 2
    feeds = make_feeds(
        *((n, sequence, 0, 9) for n, sequence in enumerate(sequences)),
        (99, "ABC", 0, None),
    )
    expected = [("AB", 5, 0.5), ("AC", 8, 0.8), ("BC", 5, 1.0), ("ABC", 5, 1.0)]
    sequences_df = ask("frequent_fault_sequences", **feeds)
    assert_same_rows(
        sequences_df, [(list(causes), *rest) for causes, *rest in expected]
    )


def test_closest_match_ranks_above_many_smaller_sets(ask):
    single_cause_stoppages = [(10 + n, "AB"[n % 2], 0, 20 + n) for n in range(14)]
    feeds = make_feeds(
        (1, "AB", 50, None),
        (2, "ABC", 0, 3),
        (3, "Z", 50, None),
        *single_cause_stoppages,
    )
    matches_df = ask("similar_past_stoppages", **feeds).drop(
        "start_ts", "match_start_ts"
    )
    latest_matches = [
        (1, position, 25 - position, 0.5, 35.0 - position) for position in range(2, 6)
    ]
    assert_same_rows(matches_df, [(1, 1, 2, 2 / 3, 3.0), *latest_matches])


@pytest.mark.parametrize("report", [logs.multiline_records, logs.error_context_lines])
def test_log_text_is_not_materialized(slicing_spark, monkeypatch, report):
    monkeypatch.setattr(ordered, "materialize", None)
    monkeypatch.setattr(logs, "materialize", None)
    lines_df = frame(slicing_spark, "log_lines", log(*["00:00:00 ERROR (A)"] * 40))
    assert report(lines_df).count() == 40


def test_multiline_records_use_one_shuffle_for_large_file(slicing_spark):
    lines_df = frame(
        slicing_spark, "log_lines", log(*["00:00:00 ERROR (A)", "at b", "at c"] * 40)
    )
    records_df = logs.multiline_records(lines_df)
    plan = get_physical_plan(records_df)
    assert "_slice" in plan and plan.count(") Exchange") == 1
    assert [row.n_lines for row in records_df.collect()] == [3] * 40
