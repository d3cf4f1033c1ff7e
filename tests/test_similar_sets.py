"""Tests for set similarity search and past stoppage matching. All faults are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from faultlog.analytics.cascades import similar_past_stoppages
from faultlog.operators.similar_sets import most_similar_sets
from tests.support import assert_same_rows, at, frame, collect_rows

Stoppage = tuple[int | None, set[str], int, int | None]


def make_feeds(
    spark: SparkSession, stoppages: list[Stoppage]
) -> tuple[DataFrame, DataFrame]:
    """Build the error and resume DataFrames from (machine, causes, start, end) tuples."""
    faults = [
        (m, cause, start) for m, causes, start, _ in stoppages for cause in causes
    ]
    errors = [
        (seq, machine, cause, at(start), "a.log", at(start))
        for seq, (machine, cause, start) in enumerate(faults)
    ]
    resumes = [(machine, at(end), at(end)) for machine, _, _, end in stoppages if end]
    return frame(spark, "error_events", errors), frame(spark, "resume_events", resumes)


def make_random_sets(n_sets: int, max_items: int, seed: int) -> list[set[str]]:
    """Generate sets with skewed item frequencies, so that ties and duplicates are common."""
    rng = random.Random(seed)
    items = ["A", "B", "A,B", "", "a", "é", *map(str, range(20))]
    weights = [1 / rank for rank in range(1, len(items) + 1)]
    return [
        set(rng.choices(items, weights, k=rng.randint(1, max_items)))
        for _ in range(n_sets)
    ]


def jaccard(left: set[str], right: set[str]) -> float:
    return len(left & right) / len(left | right)


def rows_moved(result: DataFrame) -> int:
    """Execute ``result`` and return its output row count plus the shuffle records written."""
    total = len(result.collect())
    nodes = [result._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "AdaptiveSparkPlan":
            nodes.append(node.executedPlan())
        elif node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        elif node.nodeName() == "Exchange":
            total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += (node.children().apply(i) for i in range(node.children().size()))
    return total


def test_shuffled_and_output_rows_scale_linearly_with_stoppage_count(
    spark, monkeypatch
):
    original_write = DataFrameWriter.parquet
    written_dfs = []

    def record_and_write(writer: DataFrameWriter, path: str) -> None:
        written_dfs.append(writer._df)
        original_write(writer, path)

    def measure_cost(n: int) -> int:
        written_dfs.clear()
        stoppages = [
            (m, {"A", "B", "C", str(m)}, 0, 9 if m < n else None) for m in range(2 * n)
        ]
        matches_df = similar_past_stoppages(*make_feeds(spark, stoppages))
        expected = [
            (m, index + 1, index) for m in range(n, 2 * n) for index in range(5)
        ]
        assert_same_rows(
            matches_df.select("machine_id", "position", "match_machine_id"), expected
        )
        return sum(map(rows_moved, [*written_dfs, matches_df]))

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    assert measure_cost(400) < 5 * measure_cost(100)


@pytest.mark.parametrize(
    ("session", "k"), [("spark", 1), ("spark", 5), ("slicing_spark", 12)]
)
def test_similar_past_stoppages_match_brute_force(request, session, k):
    closed_stoppages = [
        (m, causes, 0, 1 + m % 7)
        for m, causes in enumerate(make_random_sets(500, 5, seed=1))
    ]
    open_stoppages = [
        (m, causes, 20, None)
        for m, causes in enumerate(make_random_sets(80, 12, seed=2))
    ]
    edge_cases = {
        None: {"A", "B"},
        900: {"A,B"},
        901: {"new"},
        902: {"new", "A"},
        903: {"A", "B"},
    }
    open_stoppages += [(m, causes, 20, None) for m, causes in edge_cases.items()]

    expected = []
    for machine, causes, start, _ in open_stoppages:
        ranked = sorted(
            (-jaccard(causes, past_causes), -end, m)
            for m, past_causes, _, end in closed_stoppages
        )
        expected += [
            (machine, position, at(start), m, at(0), -score, float(-end))
            for position, (score, end, m) in enumerate(ranked[:k], 1)
            if score
        ]
    errors_df, resumes_df = make_feeds(
        request.getfixturevalue(session), closed_stoppages + open_stoppages
    )
    assert_same_rows(
        similar_past_stoppages(errors_df.union(errors_df), resumes_df, k), expected
    )


def test_small_block_size_preserves_top_k_matches(spark):
    queries = make_random_sets(60, 12, seed=3)
    candidates = make_random_sets(200, 5, seed=4)
    matches_df = most_similar_sets(
        frame(spark, "query int, items array<string>", enumerate(map(sorted, queries))),
        frame(
            spark, "match int, items array<string>", enumerate(map(sorted, candidates))
        ),
        "items",
        k=3,
        ties=[("match", "ascending")],
        block_items=60,
    )
    ranked = sorted(
        (-similarity, match, query)
        for query, match, similarity in collect_rows(matches_df)
    )
    for query, items in enumerate(queries):
        pairs = [
            (-jaccard(items, other), i)
            for i, other in enumerate(candidates)
            if items & other
        ]
        assert [row[:2] for row in ranked if row[2] == query][:3] == sorted(pairs)[:3]


@pytest.mark.parametrize("end", [None, 9])
def test_no_matches_when_stoppages_are_all_open_or_all_closed(spark, end):
    feeds = make_feeds(spark, [(machine, {"A"}, 0, end) for machine in range(3)])
    assert collect_rows(similar_past_stoppages(*feeds)) == []
