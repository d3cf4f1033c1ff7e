"""Check that queries implement their SQL definitions with scalable physical plans."""

from __future__ import annotations

import pytest

from faultlog.queries.catalog import QUERIES


@pytest.mark.parametrize("query", sorted(QUERIES))
def test_result_and_write_plans_avoid_nested_loop_joins_and_row_wise_udfs(run):
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"):
        assert not any(operator in plan for plan in (run.plan, *run.write_plans))


@pytest.mark.parametrize(("fleet", "query"), [("sample", "logs_to_report")])
def test_logs_are_scanned_once_and_filtered_before_shuffle(run):
    (scan_plan,) = (plan for plan in run.write_plans if "line:string>" in plan)
    assert "Exchange" not in scan_plan


@pytest.mark.parametrize(("fleet", "query"), [("sample", "match_next_resume")])
def test_matching_uses_column_pruning_and_filter_pushdown_without_joins(run):
    assert "PushedFilters: [IsNotNull(event_ts), IsNotNull(cause)]" in run.plan
    assert "received_at" not in run.plan
    assert "Join" not in run.plan


@pytest.mark.parametrize(("fleet", "query"), [("sample", "match_next_resume_unkeyed")])
def test_unkeyed_matching_avoids_single_partition_sort(run):
    assert "SinglePartition" not in run.plan


@pytest.mark.parametrize(("fleet", "query"), [("sample", "latest_forecast")])
def test_feature_computation_and_model_fit_share_one_shuffle(run):
    assert run.plan.count(") Exchange") == 1
