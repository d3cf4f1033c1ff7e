"""Validate sketches, samples and iterative algorithms against exact or brute-force results."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tests.support import lookup


@pytest.mark.parametrize("query", ["approx_downtime_quantiles"])
def test_approx_quantiles_are_observed_values_within_rank_tolerance(result, data_dir):
    history = lookup(data_dir, "SELECT cause, downtime_min FROM complete_history")
    assert sorted(result["cause"].to_pylist()) == sorted(set(history.cause))
    for row in result.to_pylist():
        values = sorted(history.downtime_min[history.cause == row["cause"]])
        n = len(values)
        assert row["n_events"] == n
        for quantile, column in [(0.5, "p50_min"), (0.9, "p90_min"), (0.99, "p99_min")]:
            min_rank = max(math.floor((quantile - 0.005) * n), 1)
            assert (
                row[column] in values[min_rank - 1 : math.ceil((quantile + 0.005) * n)]
            )


@pytest.mark.parametrize("query", ["approx_affected_machines"])
def test_approx_distinct_machine_counts_are_within_five_percent(result, data_dir):
    exact_counts = lookup(
        data_dir,
        """SELECT cause, event_date, count(*) FILTER (event_ts::DATE = event_date) AS n_errors,
                  count(DISTINCT machine_id) FILTER (event_ts::DATE = event_date) AS day,
                  count(DISTINCT machine_id) AS week
           FROM (SELECT DISTINCT cause, event_ts::DATE AS event_date FROM errors)
           JOIN errors USING (cause)
           WHERE event_date - event_ts::DATE BETWEEN 0 AND 6
           GROUP BY cause, event_date""",
    )
    joined = exact_counts.merge(
        result.to_pandas(), on=["cause", "event_date", "n_errors"]
    )
    assert len(joined) == len(exact_counts) == len(result)
    np.testing.assert_allclose(joined.machines_1d, joined.day, rtol=0.05)
    np.testing.assert_allclose(joined.machines_7d, joined.week, rtol=0.05)


@pytest.mark.parametrize("query", ["approx_frequent_messages"])
def test_frequent_messages_include_all_heavy_hitters_and_no_rare_templates(
    result, data_dir
):
    exact_counts = lookup(
        data_dir,
        """SELECT template, count(*) AS n FROM parsed_lines JOIN log_lines USING (seq)
           WHERE template IS NOT NULL GROUP BY template""",
    ).set_index("template")["n"]
    total = exact_counts.sum()
    actual_templates = set(result["template"].to_pylist())
    assert set(exact_counts.index[exact_counts >= 0.01 * total]) <= actual_templates
    for row in result.to_pylist():
        assert row["total_lines"] == total
        assert exact_counts[row["template"]] >= 0.005 * total
        assert abs(row["est_lines"] - exact_counts[row["template"]]) <= 0.005 * total


@pytest.mark.parametrize("query", ["sample_error_lines"])
def test_stratified_sample_draws_up_to_twenty_rows_per_cause_uniformly(
    result, data_dir, fleet
):
    errors = lookup(
        data_dir,
        """SELECT seq, machine_id, cause, line, count(*) OVER (PARTITION BY cause) AS n_errors,
                  cume_dist() OVER (PARTITION BY cause ORDER BY seq) AS place
           FROM parsed_lines WHERE is_error""",
    )
    sample = result.to_pandas().merge(errors)
    assert len(sample) == len(result) == sample.seq.nunique()
    stratum_sizes = errors.groupby("cause").size()
    assert (
        sample.groupby("cause").size().to_dict()
        == stratum_sizes.clip(upper=20).to_dict()
    )
    np.testing.assert_allclose(sample.groupby("cause").weight.sum(), stratum_sizes)
    if fleet == "sample":
        assert 0.45 < sample.place[sample.n_errors > 20].mean() < 0.55


@pytest.mark.parametrize("query", ["root_cause_rank"])
def test_root_cause_scores_satisfy_page_rank_equations(result, data_dir):
    ranks = result.to_pandas()
    cause_to_index = {cause: index for index, cause in enumerate(ranks.cause)}
    weights = np.zeros((len(cause_to_index), len(cause_to_index)))
    edges = lookup(
        data_dir, "SELECT unnest(causes) AS cause, lead_cause FROM stoppages"
    )
    for cause, lead_cause in edges.itertuples(index=False):
        weights[cause_to_index[cause], cause_to_index[lead_cause]] += 1
    assert set(cause_to_index) == set(edges.cause)
    assert ranks.n_led.tolist() == weights.diagonal().tolist()

    np.fill_diagonal(weights, 0)
    weights[weights.sum(axis=1) == 0] = 1
    contributions = ranks.score.to_numpy() @ (
        weights / weights.sum(axis=1, keepdims=True)
    )
    np.testing.assert_allclose(
        ranks.score,
        0.15 / max(len(cause_to_index), 1) + 0.85 * contributions,
        rtol=1e-9,
    )


@pytest.mark.parametrize("query", ["fault_interval_weibull"])
def test_weibull_fits_satisfy_likelihood_equations(result, data_dir):
    intervals = lookup(
        data_dir,
        """SELECT cause, list(hours) AS hours
           FROM (SELECT cause, epoch(event_ts - lag(event_ts) OVER (
                            PARTITION BY machine_id, cause ORDER BY event_ts)) / 3600 AS hours
                 FROM downtime_history WHERE event_ts IS NOT NULL)
           WHERE hours > 0
           GROUP BY cause HAVING count(*) >= 10 AND count(DISTINCT hours) > 1""",
    ).set_index("cause")["hours"]
    assert sorted(result["cause"].to_pylist()) == sorted(intervals.index)
    for row in result.to_pylist():
        scaled = (intervals[row["cause"]] / row["scale_hours"]) ** row["shape"]
        assert row["n_gaps"] == len(scaled)
        assert scaled.mean() == pytest.approx(1, rel=1e-8)
        assert ((scaled - 1) * np.log(scaled)).mean() == pytest.approx(1, rel=1e-8)


@pytest.mark.parametrize("query", ["robust_downtime_models"])
def test_robust_regression_loss_is_not_reduced_by_further_reweighting(result, data_dir):
    features = lookup(
        data_dir, "SELECT * EXCLUDE (place) FROM features WHERE event_no > 5"
    )
    assert sorted(result["cause"].to_pylist()) == sorted(set(features.cause))
    for model in result.to_pylist():
        train_rows = features[features.cause == model["cause"]].sort_values("event_no")
        x = train_rows.prev_mean.to_numpy()
        y = train_rows.downtime_min.to_numpy()
        fitted = model["intercept"] + model["slope"] * x
        assert model["n_train"] == len(train_rows)
        assert model["predicted_min"] == pytest.approx(fitted[-1])
        assert model["mean_loss"] == pytest.approx(
            np.hypot(5, y - fitted).mean(), rel=1e-10
        )

        is_constant = x.var() <= 1e-20 * max(1, x.mean() ** 2)
        assert not is_constant or model["slope"] == 0
        design = np.vander(x - x.mean(), 1 if is_constant else 2)
        for _ in range(100):
            sqrt_weights = np.hypot(5, y - fitted) ** -0.5
            fitted = (
                design
                @ np.linalg.lstsq(design * sqrt_weights[:, None], y * sqrt_weights)[0]
            )
        assert np.hypot(5, y - fitted).mean() >= model["mean_loss"] * (1 - 1e-10)
