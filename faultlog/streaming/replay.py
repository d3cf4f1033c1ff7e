"""Replay stored tables through a streaming job, to backfill it or backtest its settings."""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.runtime.jvm import HadoopPath
from faultlog.runtime.scratch import create_scratch_folder, scratch_scope
from faultlog.runtime.session import CODEGEN_CACHE_SETTINGS, configured
from faultlog.sources.store import Table
from faultlog.streaming.job import StreamJob

MAX_DELIVERY_ROWS = 50_000_000


def replay(
    job: StreamJob,
    tables: Sequence[DataFrame],
    order_col: str,
    deliveries: int = 3,
    close: bool = False,
) -> DataFrame:
    """Replay ``tables`` through the job in ascending ``order_col`` order and return its result.

    Rows are passed unchanged in at least ``deliveries`` chunks of similar size, or more if the
    chunks would be too large. The job restarts from its checkpoint for each delivery. It can then
    continue on live data, unless ``close`` permanently closes its feed to flush the final results.
    """
    spark = job.spark
    # A delivery is much smaller than the table, so one wave of tasks per shuffle performs best.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with scratch_scope():
        delivery_expr, n_deliveries = _assign_deliveries(tables, order_col, deliveries)
        sources = [_ReplaySource(table, delivery_expr) for table in tables]
        for delivery_id in range(n_deliveries):
            for source in sources:
                source.deliver(delivery_id)
            if close and delivery_id == n_deliveries - 1:
                job.close_feed()
            with configured(spark, shuffle_conf | CODEGEN_CACHE_SETTINGS):
                job.catch_up(*(source.stream for source in sources))
    return job.result()


class _ReplaySource:
    """A file stream source that stages a table and moves it into the input folder one delivery at a time."""

    def __init__(self, table: DataFrame, delivery: str):
        self._spark = table.sparkSession
        self._waiting = f"{create_scratch_folder(self._spark, 'waiting')}/rows"
        self._arrived = create_scratch_folder(self._spark, "inbox")
        staging_table = Table(
            self._spark, self._waiting, table.schema.toDDL(), {"delivery": delivery}
        )
        staging_table.append(table)
        reader = self._spark.readStream.schema(table.schema)
        self.stream = reader.parquet(self._arrived, recursiveFileLookup=True)

    def deliver(self, delivery_id: int) -> None:
        partition_path = HadoopPath(
            self._spark, f"{self._waiting}/delivery={delivery_id}"
        )
        if partition_path.exists():
            partition_path.move_to(
                HadoopPath(self._spark, f"{self._arrived}/{delivery_id}")
            )


def _assign_deliveries(
    tables: Sequence[DataFrame], order_col: str, min_deliveries: int
) -> tuple[str, int]:
    """Return a SQL expression for each row's zero-based delivery ID, and the number of deliveries."""
    order_values = reduce(
        lambda a, b: a.union(b), (table.select(order_col) for table in tables)
    )
    n_deliveries = max(
        min_deliveries, math.ceil(order_values.count() / MAX_DELIVERY_ROWS)
    )
    quantiles = F.percentile_approx(
        order_col, [i / n_deliveries for i in range(1, n_deliveries + 1)]
    )
    # Collect as strings to avoid converting timestamps through the local time zone.
    (upper_bounds,) = order_values.agg(quantiles.cast("array<string>")).first()
    data_type = order_values.schema[order_col].dataType.simpleString()
    literals = ", ".join(
        f"CAST('{bound}' AS {data_type})" for bound in upper_bounds or []
    )
    return f"size(filter(array({literals}), last -> {order_col} > last))", n_deliveries
