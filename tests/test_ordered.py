"""Tests that slicing groups changes how rows are partitioned without changing the results."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from faultlog.operators import ordered
from faultlog.operators.ordered import with_window_columns
from faultlog.operators.quantiles import order_statistics
from faultlog.runtime.sizing import MIN_SLICE_ROWS, SMALL_INPUT_BYTES
from tests.support import assert_same_rows, frame

SCHEMA = "key string, tick int, id int, value bigint"


def brute_force_expected_rows(
    rows: list[tuple], grouped: bool, descending: bool
) -> list[tuple]:
    def get_group_key(row: tuple) -> str:
        return repr(row[0]) if grouped else ""

    expected = []
    for _, group_rows in groupby(sorted(rows, key=get_group_key), get_group_key):
        group = sorted(
            group_rows, key=lambda r: (r[1] is not None, r[1], r[2]), reverse=descending
        )
        values = [row[3] for row in group]
        for index, row in enumerate(group):
            non_null_values = [value for value in values if value is not None]
            preceding = [value for value in values[:index] if value is not None]
            last_four = ([None] * 4 + values[:index])[-4:]
            mean = None if None in last_four else sum(last_four) / 4
            total = sum(non_null_values) if non_null_values else None
            expected.append(
                (*row, max(preceding, default=None), last_four, mean, index + 1, total)
            )
    return expected


def insensitive_to_copies() -> dict:
    return {
        "highest": ordered.running_max("value", inclusive=False),
        "last_four": ordered.lag_values("value", 4),
        "mean": ordered.trailing_mean("value", 4),
    }


def all_columns() -> dict:
    sum_columns = {"place": ordered.position(), "total": ordered.group_sum("value")}
    return insensitive_to_copies() | sum_columns


def make_random_rows(seed: int, n_rows: int = 120) -> list[tuple]:
    rng = random.Random(seed)
    keys = ["hot"] * 5 + [None, None, "a", "b"]
    ticks = [None, 1, 1, 1, 2]
    values = [None, -3, 5, 9]
    return [
        (rng.choice(keys), rng.choice(ticks), i, rng.choice(values))
        for i in range(n_rows)
    ]


@pytest.mark.parametrize(
    ("by", "descending"), [(["key"], False), (["key"], True), ([], False)]
)
@settings(max_examples=2, deadline=None, derandomize=True, database=None)
@given(seed=st.integers())
def test_sliced_groups_match_brute_force(slicing_spark, by, descending, seed):
    rows = make_random_rows(seed)
    df = frame(slicing_spark, SCHEMA, rows)
    result_df = with_window_columns(
        df, by, ["tick", "id"], descending=descending, **all_columns()
    )
    assert_same_rows(result_df, brute_force_expected_rows(rows, bool(by), descending))


@pytest.mark.parametrize(
    ("n_copies", "columns"),
    [(1, insensitive_to_copies), (60, insensitive_to_copies), (1, all_columns)],
)
def test_distinct_counts_duplicate_rows_once(slicing_spark, n_copies, columns):
    rows = make_random_rows(1)
    duplicated_df = frame(slicing_spark, SCHEMA, rows + rows[:2] * n_copies)
    result_df = with_window_columns(
        duplicated_df, ["key"], ["tick", "id"], distinct=True, **columns()
    )
    n_columns = len(result_df.columns)
    assert_same_rows(
        result_df,
        [row[:n_columns] for row in brute_force_expected_rows(rows, True, False)],
    )


def test_skewed_group_with_tied_timestamps_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, 0)
    session.conf.set(MIN_SLICE_ROWS, 500)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(60_000).selectExpr(
        "if(id < 40000, 0, id) AS key", "0 AS tick", "id"
    )
    result_df = with_window_columns(
        df,
        ["key"],
        ["tick", "id"],
        place=ordered.position(),
        back=ordered.lag_value("id", 20),
    )
    is_correct = "key > 0 OR (place = id + 1 AND back <=> if(id < 20, NULL, id - 20))"
    partition_counts = (
        result_df.groupBy(F.spark_partition_id())
        .agg(F.expr(f"count_if({is_correct})"))
        .collect()
    )
    assert sum(n_correct for _, n_correct in partition_counts) == 60_000
    assert max(n_correct for _, n_correct in partition_counts) < 15_000


def test_order_statistics_are_exact(slicing_spark):
    values = [float(value % 37) for value in range(101)]
    df = frame(
        slicing_spark, "key int, v double", [(1, v) for v in values] + [(2, -1.0)]
    )
    stats_df = order_statistics(
        df, ["key"], "v", least="1", middle="(n + 1) DIV 2", greatest="n"
    )
    expected = (1, 101, sum(values) / 101, 0.0, sorted(values)[50], 36.0)
    assert_same_rows(stats_df, [expected, (2, 1, -1.0, -1.0, -1.0, -1.0)])


@pytest.mark.parametrize("n_copies", [1, 300])
def test_large_group_is_sliced_at_run_boundaries(slicing_spark, n_copies):
    rows = [(None, n) for n in range(700)]
    df = frame(slicing_spark, "key string, id int", rows + rows[1:2] * n_copies)
    sliced_df, keys = ordered.slice_at_run_boundaries(
        df, ["key"], ["id"], F.expr("id % 7 = 0")
    )
    slices = sliced_df.groupBy(*keys).agg(F.sort_array(F.collect_list("id"))).collect()
    ids_per_slice = sorted(ids for *_, ids in slices)
    assert len(ids_per_slice) > 2 and all(ids[0] % 7 == 0 for ids in ids_per_slice)
    assert [n for ids in ids_per_slice for n in ids] == list(range(700))
