"""Skew-tolerant joins of events to a lookup table with one row per machine, cause or other key.

Adaptive query execution (AQE) is unreliable for these joins. It does not split a skewed partition
when one side is an aggregate on the join key, or when such an aggregate follows the join, and it
detects that one side is small only after it has started shuffling the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.functions.columns import deterministic_bucket
from faultlog.runtime.jvm import estimate_input_bytes
from faultlog.runtime.scratch import materialize
from faultlog.runtime.sizing import (
    MAX_BROADCAST_BYTES,
    is_small,
    get_shuffle_partitions,
    get_size_setting,
)

_MAX_BROADCAST_ROWS = 2_000_000
_DECOMPRESSION_FACTOR = 4
_SALTS_PER_PARTITION = 4
_MAX_SALTS = 2_000
_SAMPLED_ROWS = 100 * _MAX_SALTS


def join_lookup(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup`` with few rows per key; ``how`` is inner, left or left_semi.

    Unless ``df`` is small, the lookup is materialized and sized first. A small lookup is broadcast
    to avoid shuffling ``df``. Otherwise, hot keys are salted to spread their rows across tasks.
    """
    if is_small(df):
        return df.join(lookup, list(on), how)
    lookup = materialize(lookup)
    max_bytes = get_size_setting(df.sparkSession, MAX_BROADCAST_BYTES)
    if estimate_input_bytes(lookup) <= max_bytes and _fits_broadcast_limits(
        lookup, _DECOMPRESSION_FACTOR * max_bytes
    ):
        return df.join(F.broadcast(lookup), list(on), how)
    return _salted_join(df, lookup, on, how)


def splittable_aggregate(
    df: DataFrame, by: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Compute ``df.groupBy(by).agg(agg_exprs)`` so that AQE can split a downstream skewed join.

    Grouping by a struct of the keys forces the join to reshuffle the aggregate, which is cheap.
    """
    grouped = df.groupBy(F.struct(*by).alias("_key")).agg(*agg_exprs)
    return grouped.select("_key.*", *grouped.columns[1:])


def _fits_broadcast_limits(lookup: DataFrame, max_string_bytes: int) -> bool:
    """Check the row count and string bytes, as either can be large in small compressed files."""
    size_exprs = [
        f"sum(octet_length(`{name}`))"
        for name, dtype in lookup.dtypes
        if dtype == "string"
    ]
    n_rows, *string_bytes = lookup.selectExpr("count(*)", *size_exprs).first()
    return (
        n_rows <= _MAX_BROADCAST_ROWS
        and sum(filter(None, string_bytes)) <= max_string_bytes
    )


def _salted_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str
) -> DataFrame:
    n_salts = min(
        _SALTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession), _MAX_SALTS
    )
    is_hot_key = F.xxhash64(*on).isin(_hot_key_hashes(df, on, share=1 / n_salts))
    salt = F.when(is_hot_key, deterministic_bucket(df, n_salts)).otherwise(0)
    all_salts = F.explode(
        F.sequence(F.lit(0), F.when(is_hot_key, n_salts - 1).otherwise(0))
    )
    salted = df.withColumn("_salt", salt)
    replicated_lookup = lookup.withColumn("_salt", all_salts)
    return salted.join(replicated_lookup, [*on, "_salt"], how).drop("_salt")


def _hot_key_hashes(df: DataFrame, on: Sequence[str], share: float) -> list[int]:
    """Return hashes of the keys exceeding ``share`` of a sample (at most about ``1 / share``)."""
    n_rows = max(df.count(), 1)
    n_sampled = min(n_rows, _SAMPLED_ROWS)
    key_counts = df.sample(n_sampled / n_rows, seed=0).groupBy(F.xxhash64(*on)).count()
    return [
        key
        for key, _ in key_counts.filter(F.col("count") > share * n_sampled).collect()
    ]
