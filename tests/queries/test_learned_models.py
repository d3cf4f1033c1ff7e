"""Test ML models for row coverage on every fleet and for accuracy on the sample fleet."""

from __future__ import annotations

import re

import numpy as np
import pandas as pd
import pytest

from tests.support import lookup

_TRAIN_TEST_SPLIT_SQL = """
    SELECT *, event_ts > max(event_ts) OVER () - INTERVAL 60 DAY AS is_test FROM complete_history
"""


def compute_roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_positives = labels.sum()
    u_statistic = scores.rank()[labels].sum() - n_positives * (n_positives + 1) / 2
    return u_statistic / n_positives / (len(labels) - n_positives)


def log_transform_minutes(minutes: pd.Series) -> pd.Series:
    return np.log1p(minutes.clip(lower=0))


@pytest.mark.parametrize("query", ["pooled_downtime_model"])
def test_pooled_model_outperforms_median_baseline(result, data_dir, fleet):
    history = lookup(data_dir, _TRAIN_TEST_SPLIT_SQL)
    scored = result.to_pandas()
    assert sorted(scored.seq) == sorted(history.seq[history.is_test])
    assert scored.predicted_min.between(0, np.inf, inclusive="left").all()
    if fleet == "sample":
        actual = log_transform_minutes(scored.downtime_min)
        median = log_transform_minutes(history.downtime_min[~history.is_test]).median()
        mae = (log_transform_minutes(scored.predicted_min) - actual).abs().mean()
        assert mae < 0.7 * (median - actual).abs().mean()


@pytest.mark.parametrize("query", ["long_outage_classifier"])
def test_classifier_separates_long_and_short_outages(result, data_dir, fleet):
    history = lookup(data_dir, _TRAIN_TEST_SPLIT_SQL)
    scored = result.to_pandas()
    expected = history[history.is_test].set_index("seq").downtime_min > 30
    assert scored.set_index("seq").is_long.to_dict() == expected.to_dict()
    assert scored.p_long.between(0, 1).all()
    if fleet == "sample":
        assert compute_roc_auc(scored.is_long, scored.p_long) > 0.8


@pytest.mark.parametrize("query", ["next_day_fault_risk"])
def test_risk_score_predicts_days_with_errors(result, data_dir, fleet):
    machine_days = lookup(
        data_dir,
        """SELECT machine_id, target_date,
                  bool_or(is_error AND event_ts::DATE = target_date) IS TRUE AS had_error
           FROM (SELECT *, (SELECT max(received_at)::DATE FROM log_lines) - unnest([1, 2, 3])
                               AS target_date
                 FROM parsed_lines)
           GROUP BY machine_id, target_date HAVING min(event_ts) < target_date""",
    )
    scored = result.to_pandas()
    assert len(scored.merge(machine_days)) == len(scored) == len(machine_days)
    assert scored.risk.between(0, 1).all()
    if fleet == "sample":
        assert compute_roc_auc(scored.had_error, scored.risk) > 0.7


@pytest.mark.parametrize("query", ["machine_fault_clusters"])
def test_clusters_are_compact_and_centroid_distances_are_correct(
    result, data_dir, fleet
):
    errors = lookup(
        data_dir,
        """SELECT * FROM (SELECT DISTINCT * FROM error_events)
           QUALIFY count(*) OVER (PARTITION BY machine_id) >= 10""",
    )
    machines = result.to_pandas().set_index("machine_id").sort_index()
    assert machines.n_errors.to_dict() == errors.groupby("machine_id").size().to_dict()
    if fleet == "empty":
        return
    profiles = pd.crosstab(errors.machine_id, errors.file_name, normalize="index")
    centroids = profiles.groupby(machines.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assigned_distances = np.linalg.norm(
        profiles.to_numpy() - centroids.loc[machines.cluster].to_numpy(), axis=1
    )
    assert machines.cluster.between(0, 5).all()
    np.testing.assert_allclose(machines.distance, assigned_distances, atol=1e-6)
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.98
    assert (assigned_distances**2).sum() < 0.6 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


@pytest.mark.parametrize("query", ["infer_missing_causes"])
def test_inferred_cause_matches_labeled_lines_with_same_wording(result, data_dir):
    lines = lookup(
        data_dir,
        r"""SELECT seq, cause, lower(array_to_string(regexp_extract_all(
                       regexp_replace(message, '\(\w+\)', ' ', 'g'), '[A-Za-z]+'), ' ')) AS wording
            FROM parsed_lines WHERE in_log AND contains(lower(message), 'error')""",
    )
    labeled = lines.dropna()
    predictions = result.to_pandas().merge(lines)
    assert sorted(predictions.seq) == sorted(lines.seq[lines.cause.isna()])
    assert predictions.suggested_cause.isin(labeled.cause).all()
    assert predictions.confidence.between(0, 1).all()
    for wording, group in predictions.groupby("wording"):
        assert len(group.drop_duplicates(["suggested_cause", "confidence"])) == 1
        known_causes = set(labeled.cause[labeled.wording == wording])
        assert not known_causes or group.suggested_cause.iloc[0] in known_causes


@pytest.mark.parametrize("query", ["mine_log_patterns"])
def test_every_line_matches_its_assigned_pattern(result, data_dir, fleet):
    lines = lookup(
        data_dir, "SELECT seq, coalesce(message, line) AS text FROM parsed_lines"
    )
    assigned = result.to_pandas().merge(lines)
    assert sorted(assigned.seq) == sorted(lines.seq)
    for pattern, texts in assigned.dropna(subset="text").groupby("pattern").text:
        regex = re.compile(".+".join(map(re.escape, pattern.split("<*>"))), re.DOTALL)
        for text in set(texts):
            assert regex.fullmatch(re.sub(r"[ \t]+", " ", text).strip(" ")), (
                pattern,
                text,
            )
    if fleet == "sample":
        patterns = set(assigned.pattern)
        assert {"INFO session <*> opened", "INFO <*> reading <*>"} <= patterns
        assert {"INFO treatment resumed", "DEBUG heartbeat <*> ok"} <= patterns
        assert len(patterns) < len(lines) / 100


@pytest.mark.parametrize("query", ["log_anomaly_scores"])
def test_every_machine_day_is_scored(result, data_dir):
    machine_days = lookup(
        data_dir,
        """SELECT machine_id, event_ts::DATE AS log_date, count(*) AS n_lines
           FROM parsed_lines WHERE event_ts IS NOT NULL GROUP BY ALL""",
    )
    scored = result.to_pandas()
    assert len(scored.merge(machine_days)) == len(scored) == len(machine_days)
    assert scored.score.between(0, np.inf, inclusive="left").all()
