"""Reports on the fleet-wide impact of fault causes and the relationships between them."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from faultlog.functions.times import time_bucket
from faultlog.operators.components import connected_components
from faultlog.operators.events import filter_valid_errors
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import with_window_columns, group_sum
from faultlog.operators.page_rank import page_rank
from faultlog.operators.stoppages import machine_stoppages, with_previous_stoppage
from faultlog.runtime.scratch import materialize
from faultlog.sources.store import Table

SLOT_SECONDS = 600

# 2**14 registers: at most 16 KB per sketch, for a standard error below 1%.
_HLL_LG_CONFIG_K = 14
_CAUSES_PER_BLOCK = 64


def fault_rate_spikes(
    errors: DataFrame, baseline_days: int = 14, factor: int = 3, min_machines: int = 3
) -> DataFrame:
    """Flag days on which a cause affects more than ``factor`` times its baseline machine count.

    The baseline is the mean over the preceding ``baseline_days`` days, and is null until that
    much history is available.
    """
    errors = filter_valid_errors(errors)
    daily_counts = errors.groupBy("cause", F.expr("date(event_ts) AS event_date")).agg(
        F.expr("count(DISTINCT machine_id) AS n_machines")
    )
    # There is one row per cause and day, so the date range bounds the window partition size.
    window = Window.partitionBy("cause").orderBy(F.unix_date("event_date"))
    rolling_sum = F.zeroifnull(
        F.sum("n_machines").over(window.rangeBetween(-baseline_days, -1))
    )
    first_date = errors.agg(F.expr("date(min(event_ts))")).scalar()
    has_history = F.datediff("event_date", first_date) >= baseline_days
    spike = F.expr(
        f"(n_machines >= {min_machines} AND n_machines > {factor} * baseline) IS TRUE"
    )
    with_baseline = daily_counts.withColumn(
        "baseline", F.when(has_history, rolling_sum / baseline_days)
    )
    return with_baseline.withColumn("is_spike", spike)


def machine_sketch_table(spark: SparkSession, dest: str) -> Table:
    """Return the table of mergeable HyperLogLog sketches of affected machines per cause and day."""
    schema = "cause string, event_date date, n_errors bigint, machines binary"
    return Table(spark, f"{dest}/machine_sketches", schema, sort_by=("event_date",))


def approx_affected_machines(errors: DataFrame, dest: str) -> DataFrame:
    """Write the daily sketches and estimate daily and rolling 7-day affected machine counts."""
    table = machine_sketch_table(errors.sparkSession, dest)
    table.replace(
        filter_valid_errors(errors)
        .distinct()
        .groupBy("cause", F.expr("date(event_ts) AS event_date"))
        .agg(
            F.expr("count(*) AS n_errors"),
            F.hll_sketch_agg("machine_id", _HLL_LG_CONFIG_K).alias("machines"),
        )
    )
    # Each sketch contributes to the 7-day windows ending on its own date and the next six days.
    return (
        table.read()
        .withColumn("age", F.expr("explode(sequence(0, 6))"))
        .groupBy("cause", F.expr("event_date + age AS event_date"))
        .agg(
            F.expr("sum(n_errors) FILTER (WHERE age = 0) AS n_errors"),
            F.expr(
                "sum(hll_sketch_estimate(machines)) FILTER (WHERE age = 0) AS machines_1d"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(machines)) AS machines_7d"),
        )
        .filter("n_errors IS NOT NULL")
    )


def cause_cooccurrence(
    errors: DataFrame, slot_seconds: int = SLOT_SECONDS, min_shared_slots: int = 1
) -> DataFrame:
    """Compute Jaccard index and lift for cause pairs that share a machine and time slot.

    To avoid a self-join on errors, each slot is first reduced to its cause set, however many
    errors it has, and identical sets are aggregated. Causes that occur in fewer than
    ``min_shared_slots`` slots are pruned before pairs are generated.
    """
    slot_key = ["machine_id", "slot"]
    slot_causes = materialize(
        filter_valid_errors(errors)
        .select(
            "machine_id", time_bucket("event_ts", slot_seconds).alias("slot"), "cause"
        )
        .distinct()
    )
    total_slots = slot_causes.agg(F.count_distinct(*slot_key)).scalar()
    cause_counts = slot_causes.groupBy("cause").count()
    if min_shared_slots > 1:
        frequent_causes = cause_counts.filter(F.col("count") >= min_shared_slots)
        slot_causes = join_lookup(slot_causes, frequent_causes, ["cause"], "left_semi")
    cause_sets = (
        slot_causes.groupBy(*slot_key)
        .agg(F.expr("sort_array(collect_list(cause)) AS causes"))
        .filter("size(causes) > 1")
        .groupBy("causes")
        .agg(F.expr("count(*) AS n_slots"))
    )
    pairs = _count_shared_slots(cause_sets).filter(F.col("n_both") >= min_shared_slots)
    pairs = join_lookup(pairs, cause_counts.toDF("cause_a", "n_a"), ["cause_a"])
    pairs = join_lookup(pairs, cause_counts.toDF("cause_b", "n_b"), ["cause_b"])
    return pairs.select(
        "cause_a",
        "cause_b",
        "n_both",
        "n_a",
        "n_b",
        F.expr("n_both / (n_a + n_b - n_both) AS jaccard"),
        (F.expr("n_both / n_a / n_b") * total_slots).alias("lift"),
    )


def fault_families(
    errors: DataFrame,
    min_shared_slots: int = 3,
    min_jaccard: Fraction = Fraction(1, 20),
) -> DataFrame:
    """Group co-occurring causes into connected components, each labelled by its minimum cause."""
    union_size = F.expr("n_a + n_b - n_both")
    is_similar = (
        F.col("n_both") * min_jaccard.denominator >= union_size * min_jaccard.numerator
    )
    edges = materialize(
        cause_cooccurrence(errors, min_shared_slots=min_shared_slots)
        .filter(is_similar)
        .selectExpr("cause_a AS src", "cause_b AS dst")
    )
    families = connected_components(edges).toDF("cause", "family")
    family_sizes = families.groupBy("family").agg(F.expr("count(*) AS size"))
    degrees = (
        edges.selectExpr("explode(array(src, dst)) AS cause").groupBy("cause").count()
    )
    connected_causes = join_lookup(families, family_sizes, ["family"]).join(
        degrees, "cause"
    )
    causes = filter_valid_errors(errors).select("cause").distinct()
    return causes.join(connected_causes, "cause", "left").selectExpr(
        "cause",
        "coalesce(family, cause) AS family",
        "coalesce(size, 1) AS family_size",
        "coalesce(count, 0) AS n_links",
    )


def cause_transitions(errors: DataFrame, resumes: DataFrame) -> DataFrame:
    """Compute cause transition probabilities and mean uptime between a machine's stoppages."""
    transitions = (
        with_previous_stoppage(machine_stoppages(errors, resumes))
        .filter("previous_cause IS NOT NULL")
        .groupBy(
            F.expr("previous_cause AS from_cause"), F.expr("lead_cause AS to_cause")
        )
        .agg(
            F.expr("count(*) AS n_transitions"),
            F.expr("double(sum(uptime_s)) AS uptime_s"),
        )
    )
    with_totals = with_window_columns(
        transitions, ["from_cause"], ["to_cause"], n_from=group_sum("n_transitions")
    )
    return with_totals.selectExpr(
        "from_cause",
        "to_cause",
        "n_transitions",
        "n_transitions / n_from AS probability",
        "uptime_s / 60 / n_transitions AS mean_uptime_min",
    )


def root_cause_rank(errors: DataFrame, resumes: DataFrame) -> DataFrame:
    """Score causes by PageRank, with an edge from each cause in a stoppage to its lead cause."""
    edges = materialize(
        machine_stoppages(errors, resumes)
        .selectExpr("explode(causes) AS src", "lead_cause AS dst")
        .groupBy("src", "dst")
        .agg(F.expr("count(*) AS weight"))
    )
    nodes = edges.groupBy(F.col("src").alias("node")).agg(
        F.expr("sum(if(src = dst, weight, 0)) AS n_led")
    )
    return page_rank(nodes, edges.filter("src != dst")).withColumnRenamed(
        "node", "cause"
    )


def _count_shared_slots(cause_sets: DataFrame) -> DataFrame:
    """Count shared slots per cause pair, splitting large sets into block pairs to avoid skew."""
    blocks_sql = f"""transform(sequence(1, size(causes), {_CAUSES_PER_BLOCK}),
                           start -> slice(causes, start, {_CAUSES_PER_BLOCK}))"""
    return (
        cause_sets.selectExpr("n_slots", f"{blocks_sql} AS blocks")
        .selectExpr("*", "posexplode(blocks) AS (place, lesser)")
        .selectExpr(
            "n_slots",
            "lesser",
            "explode(slice(blocks, place + 1, size(blocks))) AS greater",
        )
        .repartition("lesser", "greater")
        .selectExpr("n_slots", "explode(lesser) AS cause_a", "greater")
        .selectExpr("n_slots", "cause_a", "explode(greater) AS cause_b")
        .filter("cause_a < cause_b")
        .groupBy("cause_a", "cause_b")
        .agg(F.expr("sum(n_slots) AS n_both"))
    )
