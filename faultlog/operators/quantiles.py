"""Exact order statistics for groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.operators.ordered import with_window_columns, group_sum, running_sum


def order_statistics(
    df: DataFrame, by: Sequence[str], value_col: str, **ranks: str
) -> DataFrame:
    """Return each group's row count ``n``, its ``mean`` and its values at the ascending ``ranks``.

    Each rank is a 1-based SQL expression in terms of ``n``, such as ``"(n + 1) DIV 2"``.
    Spark's exact ``percentile`` holds all of a group's values in one task's memory. This uses
    cumulative counts of the distinct values instead, so no task needs an entire group.
    """
    cumulative_counts = with_window_columns(
        df.groupBy(*by, value_col).agg(F.expr("count(*) AS _count")),
        by,
        [value_col],
        _through=running_sum("_count"),
        n=group_sum("_count"),
    )
    return cumulative_counts.groupBy(*by).agg(
        F.expr("sum(_count) AS n"),
        F.expr(f"sum({value_col} * _count) / sum(_count) AS mean"),
        *(
            F.expr(f"min({value_col}) FILTER (WHERE _through >= {rank})").alias(name)
            for name, rank in ranks.items()
        ),
    )
