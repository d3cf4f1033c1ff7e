"""Iteratively fit a small model per cause, regardless of the cause's row count.

Each iteration needs only the means of a few per-row terms. Causes that fit in a single task are
solved there on numpy arrays. Larger causes stay distributed and share one aggregation per
iteration; only their current parameters are held on the driver.
"""

from __future__ import annotations

from collections.abc import Generator, Mapping, Sequence
from itertools import batched
from types import ModuleType
from typing import Any, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from faultlog.operators.lookup import join_lookup
from faultlog.runtime.scratch import materialize
from faultlog.runtime.sizing import get_shuffle_partitions

MAX_TASK_ROWS = 200_000

_CAUSES_PER_BATCH = 10_000

Optimizer = Generator[Sequence[float], np.ndarray, Sequence[float]]


class IterativeModel(Protocol):
    """The model interface required by ``fit_per_cause``."""

    outputs: tuple[str, ...]

    def summarise(self, df: DataFrame) -> DataFrame:
        """Return one row per cause to fit: ``cause``, row count ``n`` and initial statistics."""

    def terms(
        self, backend: ModuleType, columns: Mapping[str, Any], params: Any
    ) -> list[Any]:
        """Evaluate the per-row terms at ``params``. ``backend`` is numpy or Spark's functions."""

    def search(self, summary: Mapping[str, Any]) -> Optimizer:
        """Yield trial parameters, receive the term means for each trial, and return the outputs."""


def fit_per_cause(
    df: DataFrame, model: IterativeModel, max_task_rows: int = MAX_TASK_ROWS
) -> DataFrame:
    """Return each cause's summary and model outputs. ``df`` has ``cause`` and numeric columns."""
    df = materialize(df)
    summaries = materialize(model.summarise(df))
    schema = StructType(
        [*summaries.schema, *(StructField(n, DoubleType()) for n in model.outputs)]
    )

    summary_columns = summaries.columns

    def fit_group(group: pa.Table) -> pa.Table:
        (summary,) = group.slice(0, 1).select(summary_columns).to_pylist()
        columns = {
            col: group[col].to_numpy()
            for col in group.column_names
            if col not in summary
        }
        return pa.Table.from_pylist([_fit_in_task(columns, model, summary)])

    fits_in_task = F.col("n") <= max_task_rows
    # Fitting is CPU-bound, so set the partition count to stop AQE from coalescing by data size.
    fitted_df = (
        join_lookup(df, summaries.filter(fits_in_task), ["cause"])
        .repartition(get_shuffle_partitions(df.sparkSession), "cause")
        .groupBy("cause")
        .applyInArrow(fit_group, schema)
    )

    large_summaries = (
        row.asDict() for row in summaries.filter(~fits_in_task).toLocalIterator()
    )
    for batch in batched(large_summaries, _CAUSES_PER_BATCH):
        results = pa.Table.from_pylist(_fit_distributed(df, model, batch))
        fitted_df = fitted_df.unionByName(
            df.sparkSession.createDataFrame(results, schema)
        )
    return fitted_df


def _fit_in_task(
    columns: Mapping[str, np.ndarray], model: IterativeModel, summary: dict[str, Any]
) -> dict[str, Any]:
    optimizer = model.search(summary)
    params = next(optimizer)
    while True:
        try:
            params = optimizer.send(np.mean(model.terms(np, columns, params), axis=1))
        except StopIteration as stop:
            return _build_result_row(model, summary, stop.value)


def _fit_distributed(
    df: DataFrame, model: IterativeModel, summaries: Sequence[dict[str, Any]]
) -> list[dict[str, Any]]:
    optimizers = {
        summary["cause"]: (summary, model.search(summary)) for summary in summaries
    }
    params = {cause: next(optimizer) for cause, (_, optimizer) in optimizers.items()}
    terms = model.terms(F, {name: F.col(name) for name in df.columns}, F.col("point"))
    means = F.array(*(F.avg(term) for term in terms))
    results = []
    while params:
        trials = pa.table(
            {"cause": list(params), "point": [list(p) for p in params.values()]}
        )
        trials = df.sparkSession.createDataFrame(
            trials, "cause string, point array<double>"
        )
        means_df = df.join(F.broadcast(trials), "cause").groupBy("cause").agg(means)
        for cause, values in means_df.collect():
            summary, optimizer = optimizers[cause]
            try:
                params[cause] = optimizer.send(np.array(values))
            except StopIteration as stop:
                results.append(_build_result_row(model, summary, stop.value))
                del params[cause]
    return results


def _build_result_row(
    model: IterativeModel, summary: dict[str, Any], outputs: Sequence[float]
) -> dict[str, Any]:
    return summary | dict(zip(model.outputs, map(float, outputs), strict=True))
