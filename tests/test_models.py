"""Tests for properties of the statistical and ML models, using small synthetic logs."""

from __future__ import annotations

import random
from itertools import product

import pytest

from faultlog.analytics.logs import sample_error_lines
from faultlog.models.anomalies import log_anomaly_scores
from faultlog.models.clusters import machine_fault_clusters
from faultlog.models.missing_causes import infer_missing_causes
from faultlog.models.patterns import mine_log_patterns
from faultlog.models.pooled import pooled_downtime_model
from faultlog.models.robust import robust_downtime_models
from faultlog.models.weibull import fault_interval_weibull
from tests.support import assert_same_rows, at, frame, collect_rows


def make_random_history(n_rows: int = 200) -> list[tuple]:
    rng = random.Random(3)
    return [
        (
            seq,
            1 + seq % 2,
            rng.choice("AAB"),
            at(rng.randrange(200_000)),
            rng.lognormvariate(2, 1),
        )
        for seq in range(n_rows)
    ]


def log_lines(spark, lines: list[tuple[int, str]]):
    rows = [
        (seq, machine, "a.log", line, at(0))
        for seq, (machine, line) in enumerate(lines)
    ]
    return frame(spark, "log_lines", rows)


@pytest.mark.parametrize("fit", [robust_downtime_models, fault_interval_weibull])
def test_fit_is_unchanged_when_cause_exceeds_max_task_rows(spark, fit):
    history_df = frame(spark, "downtime_history", make_random_history())
    assert_same_rows(fit(history_df, max_task_rows=100), collect_rows(fit(history_df)))


def test_pooled_model_has_no_target_leakage(spark):
    def collect_predictions(recent_minutes: float) -> list[tuple]:
        recent_rows = [
            (900, 1, "A", at(500_000), recent_minutes),
            (901, 9, "new", at(500_000), recent_minutes),
        ]
        history_df = frame(
            spark, "downtime_history", make_random_history() + recent_rows
        )
        return collect_rows(
            pooled_downtime_model(history_df, frame(spark, "machines", [])),
            "seq",
            "predicted_min",
        )

    assert_same_rows(collect_predictions(1.0), collect_predictions(5000.0))


def test_infers_cause_of_unseen_message_from_most_informative_tokens(spark):
    messages = ["ERROR (PUMP) pump jammed at 4"] * 3 + [
        "ERROR (DOOR) door jammed at 4"
    ] * 9
    lines = [
        (1, f"03-10-24 01:00:00 {text}")
        for text in [*messages, "ERROR the pump is hot"]
    ]
    assert_same_rows(
        infer_missing_causes(log_lines(spark, lines)), [(12, 1, "PUMP", 0.75)]
    )


def test_anomaly_scores_flag_new_messages_but_not_variable_tokens(spark):
    rng = random.Random(5)
    lines = [
        (machine, f"03-10-24 01:00:00 {text}")
        for machine in range(8)
        for _ in range(10)
        for text in (
            "DEBUG heartbeat 4 ok",
            f"INFO session {''.join(rng.sample('abcdefghij', 6))} opened",
        )
    ]
    lines += [(3, "03-10-24 02:00:00 WARN coolant smells odd")] * 6
    scores_df = log_anomaly_scores(log_lines(spark, lines))
    first, second, *_ = sorted(
        collect_rows(scores_df, "score", "machine_id", "top_pattern"), reverse=True
    )
    assert first[1:] == (3, "WARN coolant smells odd")
    assert first[0] > 10 > 1 > second[0]


def test_template_with_three_variable_length_fields_yields_one_pattern(spark):
    parts = ["pump", "door", "left fan", "upper rear main cooling valve"]
    combinations = product(
        ["ann", "bo", "cy", "di"], parts, ["red", "green", "blue", "grey"]
    )
    template = (
        "03-10-24 01:00:00 INFO the user {} has just moved {} over to the {} bay today"
    )
    lines_df = log_lines(
        spark, [(1, template.format(*values)) for values in combinations]
    )
    expected = [("INFO the user <*> has just moved <*> over to the <*> bay today",)]
    assert_same_rows(mine_log_patterns(lines_df).select("pattern").distinct(), expected)
    assert_same_rows(log_anomaly_scores(lines_df).select("top_pattern"), expected)


def test_clustering_distinguishes_high_cardinality_file_names(spark):
    files = [
        (machine, f"{machine % 2}-{n}.log")
        for machine in range(6)
        for n in range(1_100)
    ]
    errors = [
        (seq, machine, "A", at(0), name, at(0))
        for seq, (machine, name) in enumerate(files)
    ]
    clusters_df = machine_fault_clusters(frame(spark, "error_events", errors))
    groups_df = clusters_df.selectExpr(
        "machine_id % 2", "cluster", "distance < 1e-6"
    ).distinct()
    assert sorted(group[1:] for group in groups_df.collect()) == [(0, True), (1, True)]


def test_sample_depends_on_seed_not_row_order(spark):
    lines_df = log_lines(spark, [(1, "03-10-24 01:00:00 ERROR (A)")] * 60)
    sampled_rows = sorted(collect_rows(sample_error_lines(lines_df), "seq"))
    assert (
        sorted(collect_rows(sample_error_lines(lines_df.repartition(5)), "seq"))
        == sampled_rows
    )
    assert (
        sorted(collect_rows(sample_error_lines(lines_df, seed=1), "seq"))
        != sampled_rows
    )
