"""Tests for matching error events to resume events."""

from __future__ import annotations

from datetime import timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultlog.operators.matching import (
    BY_MACHINE,
    compute_downtime_minutes,
    join_error_resume_pairs,
    match_next_resume,
)
from tests.support import assert_same_rows, at, frame

ERRORS_SCHEMA = "seq bigint, machine_id bigint, event_ts timestamp_ntz"
RESUMES_SCHEMA = "machine_id bigint, resume_ts timestamp_ntz"

events = st.lists(
    st.tuples(st.integers(1, 2), st.integers(118, 130).map(at)),
    min_size=12,
    max_size=30,
)


def test_downtime_ends_at_first_strictly_later_resume(spark):
    errors = [
        (1, 1, at(0)),
        (1, 1, at(0)),
        (2, 1, at(10.5)),
        (3, 1, at(60)),
        (4, 1, at(1560)),
    ]
    resumes = [
        (1, at(0)),
        (1, at(21)),
        (1, at(21)),
        (1, at(1560)),
        (1, None),
        (2, at(1600)),
    ]
    matched_df = match_next_resume(
        frame(spark, ERRORS_SCHEMA, errors),
        frame(spark, RESUMES_SCHEMA, resumes),
        BY_MACHINE,
    )
    downtime_df = compute_downtime_minutes(
        compute_downtime_minutes(matched_df), wrap_day=True, name="wrapped"
    )
    expected = [(1, 21.0, 21.0), (2, 10.5, 10.5), (3, 1500.0, 60.0), (4, None, None)]
    assert_same_rows(downtime_df.select("seq", "downtime_min", "wrapped"), expected)


@pytest.mark.parametrize(
    ("by", "horizon"), [(BY_MACHINE, timedelta(minutes=4)), ((), None)]
)
@settings(max_examples=2, deadline=None, derandomize=True, database=None)
@given(errors=events, resumes=events)
def test_pairs_and_matches_agree_with_brute_force(
    slicing_spark, by, horizon, errors, resumes
):
    later_resumes = {
        seq: sorted(
            {
                ts
                for resume_machine, ts in resumes
                if ts > error_ts and (resume_machine == machine or not by)
            }
        )
        for seq, (machine, error_ts) in enumerate(errors)
    }
    input_dfs = (
        frame(
            slicing_spark,
            ERRORS_SCHEMA,
            [(seq, *error) for seq, error in enumerate(errors)],
        ),
        frame(slicing_spark, RESUMES_SCHEMA, resumes),
    )
    assert_same_rows(
        match_next_resume(*input_dfs, by).select("seq", "resume_ts"),
        [
            (seq, min(timestamps, default=None))
            for seq, timestamps in later_resumes.items()
        ],
    )
    assert_same_rows(
        join_error_resume_pairs(*input_dfs, by, horizon).select(
            "seq", "resume_no", "resume_ts"
        ),
        [
            (seq, resume_no, ts)
            for seq, timestamps in later_resumes.items()
            for resume_no, ts in enumerate(timestamps, start=1)
            if horizon is None or ts - errors[seq][1] < horizon
        ],
    )
