"""Tests that every lookup join strategy returns the same rows as a regular join."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faultlog.operators.lookup import join_lookup
from faultlog.runtime.sizing import MAX_BROADCAST_BYTES, SMALL_INPUT_BYTES
from tests.support import assert_same_rows, get_physical_plan, collect_rows


def make_skewed_inputs(spark, max_broadcast_bytes: int):
    """Return a skewed DataFrame and a lookup table of the even keys.

    Two thirds of the rows share one join key, and some rows have a null key.
    """
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, 0)
    session.conf.set(MAX_BROADCAST_BYTES, max_broadcast_bytes)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    df = session.range(3000).selectExpr(
        "nullif(if(id < 2000, 0, id % 100), 7) AS key", "id"
    )
    return df, session.range(0, 100, 2).selectExpr("id AS key", "-id AS value")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_large_lookup_spreads_skewed_key_across_partitions(spark, how):
    df, lookup_df = make_skewed_inputs(spark, max_broadcast_bytes=0)
    joined_df = join_lookup(df, lookup_df, ["key"], how)
    assert "Broadcast" not in get_physical_plan(joined_df)
    assert_same_rows(joined_df, collect_rows(df.join(lookup_df, "key", how)))
    partition_sizes = [
        n for _, n in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_small_lookup_avoids_shuffle(spark):
    df, lookup_df = make_skewed_inputs(spark, max_broadcast_bytes=1 << 20)
    assert "hashpartitioning" not in get_physical_plan(
        join_lookup(df, lookup_df, ["key"])
    )
