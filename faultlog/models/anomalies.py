"""Anomaly detection for machine-days whose message distribution deviates from the fleet's."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.models.patterns import learn_patterns
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import with_window_columns, group_sum
from faultlog.runtime.scratch import materialize


def log_anomaly_scores(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Score each machine-day by its most significantly overrepresented message pattern.

    Messages are counted by learned pattern, so variable names and tokens are not anomalous. A
    pattern's expected count is based on its relative frequency on all other machine-days.
    ``score`` is the highest Poisson log-likelihood ratio among overrepresented patterns, roughly
    a negative log probability: normal days stay in single digits regardless of log volume.
    ``top_pattern`` is the pattern with that score, and ``divergence`` compares the day's full
    distribution with the fleet's, in nats per line.
    """
    day_keys = ["machine_id", "log_date"]
    line_shapes, patterns = learn_patterns(lines, log_format=log_format)
    shape_counts = (
        line_shapes.filter("event_ts IS NOT NULL")
        .groupBy("machine_id", F.expr("date(event_ts) AS log_date"), "shape_id")
        .count()
    )
    by_pattern = join_lookup(shape_counts, patterns, ["shape_id"]).groupBy(
        *day_keys, "pattern"
    )
    counts = materialize(by_pattern.agg(F.sum("count").alias("n")))
    fleet_counts = counts.groupBy("pattern").agg(F.expr("sum(n) AS n_fleet"))
    total_lines = counts.agg(F.sum("n")).scalar()
    baseline_rate = F.expr("n_fleet - n + 0.5D") / (total_lines - F.col("n_lines") + 1)
    counts_with_totals = with_window_columns(
        counts, day_keys, ["pattern"], cheap_to_reread=True, n_lines=group_sum("n")
    )
    pattern_scores = (
        join_lookup(counts_with_totals, fleet_counts, ["pattern"])
        .withColumn("expected", F.col("n_lines") * baseline_rate)
        .withColumn(
            "surprise",
            F.expr("if(n > expected, n * ln(n / expected) - n + expected, 0)"),
        )
    )
    daily_scores = pattern_scores.groupBy(*day_keys, "n_lines").agg(
        F.expr("max(struct(surprise, pattern, n, expected)) AS top"),
        F.expr("greatest(sum(n * ln(n / expected)) / n_lines, 0) AS divergence"),
    )
    return daily_scores.selectExpr(
        *day_keys,
        "n_lines",
        "top.surprise AS score",
        "divergence",
        "top.pattern AS top_pattern",
        "top.n AS top_lines",
        "top.expected AS top_expected",
    )
