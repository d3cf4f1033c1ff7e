"""Frequent fault sequence mining and similarity search over stoppages."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from faultlog.operators.events import filter_valid_errors
from faultlog.operators.lookup import join_lookup
from faultlog.operators.matching import BY_MACHINE, match_next_resume
from faultlog.operators.similar_sets import most_similar_sets
from faultlog.operators.stoppages import machine_stoppages
from faultlog.runtime.scratch import materialize
from faultlog.sources.store import empty_frame

# Fixed-size key for a cause set. Causes are hex-encoded so they cannot contain the separator.
_CAUSE_SET_HASH_SQL = (
    "unhex(sha2(array_join(transform(causes, cause -> hex(cause)), ','), 256))"
)


def frequent_fault_sequences(
    errors: DataFrame,
    resumes: DataFrame,
    min_stoppages: int = 5,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Mine closed stoppages for frequent sequences of two or more ``causes``, with no length limit.

    A stoppage supports a sequence if its causes first occurred in that order, not necessarily
    consecutively. ``confidence`` is the support of the sequence divided by that of its prefix
    (all but the last cause).
    """
    sequences = materialize(
        match_next_resume(filter_valid_errors(errors), resumes, BY_MACHINE)
        .filter("resume_ts IS NOT NULL")
        .groupBy("machine_id", "resume_ts", "cause")
        .agg(F.expr("min(struct(event_ts, seq)) AS first"))
        .groupBy("machine_id", "resume_ts")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(first, array(cause) AS step))).step AS trace"
            )
        )
        .select("trace")
    )
    n_sequences, max_length = sequences.selectExpr(
        "count(*)", "max(size(trace))"
    ).first()
    min_count = max(min_stoppages, math.ceil(n_sequences * min_support), 1)
    if n_sequences < min_count:
        schema = "causes array<string>, n_stoppages bigint, confidence double"
        return empty_frame(errors.sparkSession, schema)

    prefix_span = PrefixSpan(
        minSupport=(min_count - 0.5) / n_sequences,
        maxPatternLength=max_length,
        sequenceCol="trace",
    )
    mined = prefix_span.findFrequentSequentialPatterns(sequences)
    patterns = materialize(
        mined.selectExpr("flatten(sequence) AS causes", "freq AS n_stoppages")
    )
    with_prefix = patterns.withColumn(
        "start", F.expr("slice(causes, 1, size(causes) - 1)")
    )
    return join_lookup(
        with_prefix, patterns.toDF("start", "n_started"), ["start"]
    ).selectExpr("causes", "n_stoppages", "n_stoppages / n_started AS confidence")


def similar_past_stoppages(
    errors: DataFrame, resumes: DataFrame, k: int = 5
) -> DataFrame:
    """For each open stoppage, find the ``k`` closed stoppages with the most similar cause sets.

    Matches are ranked by Jaccard similarity, then latest resume, then lowest machine id. The
    search is exact and runs on distinct cause sets, keeping the ``k`` latest stoppages per set.
    """
    latest_first = F.desc("resume_ts"), F.col("match_machine_id")
    stoppages = materialize(machine_stoppages(errors, resumes))
    closed_stoppages = stoppages.filter("resume_ts IS NOT NULL").selectExpr(
        "causes",
        "resume_ts",
        *(
            f"{name} AS match_{name}"
            for name in ("machine_id", "start_ts", "downtime_min")
        ),
    )
    match_struct = F.struct(*closed_stoppages.drop("causes").columns)
    latest_per_set = _top_k_per_group(closed_stoppages, "causes", k, *latest_first)
    closed_sets = latest_per_set.groupBy("causes").agg(
        F.expr("max(resume_ts) AS latest_resume_ts"),
        F.expr("min_by(match_machine_id, position) AS latest_machine_id"),
        F.collect_list(match_struct).alias("precedents"),
    )
    open_stoppages = stoppages.filter("resume_ts IS NULL").selectExpr(
        "machine_id", "start_ts", "causes", f"{_CAUSE_SET_HASH_SQL} AS open_set"
    )
    open_sets = open_stoppages.select("open_set", "causes").distinct()

    # Breaking ties on each set's latest stoppage ensures the top k sets hold the top k stoppages.
    tie_breakers = ("latest_resume_ts", "descending"), (
        "latest_machine_id",
        "ascending",
    )
    nearest_sets = most_similar_sets(open_sets, closed_sets, "causes", k, tie_breakers)
    candidates = nearest_sets.select("open_set", "similarity", F.inline("precedents"))
    matches = _top_k_per_group(
        candidates, "open_set", k, F.desc("similarity"), *latest_first
    )
    return join_lookup(open_stoppages.drop("causes"), matches, ["open_set"]).select(
        *("machine_id", "position", "start_ts", "match_machine_id", "match_start_ts"),
        *("similarity", "match_downtime_min"),
    )


def _top_k_per_group(
    df: DataFrame, group_col: str, k: int, *order_by: Column
) -> DataFrame:
    """Return the top ``k`` rows per group. Spark prunes most other rows before the shuffle."""
    position = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)
