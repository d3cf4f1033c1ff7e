"""Table definitions and partition schemes shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.sources.store import Table, hash_bucket

CAUSE_BUCKETS = 16
MACHINE_BUCKETS = 16

# Any word in parentheses can be a cause, so by default causes are hashed into a fixed number of
# partitions and clustered by sorting. This avoids writing a small file per cause on each append.
BY_CAUSE_BUCKET = {"cause_bucket": hash_bucket(CAUSE_BUCKETS, "cause")}
FOLDER_PER_CAUSE = {"cause_folder": "cause"}

BY_MACHINE_BUCKET = {"machine_bucket": hash_bucket(MACHINE_BUCKETS, "machine_id")}

# SQL expressions for the start date of the period containing an event.
PERIOD_START_EXPRS = {
    "day": "date(event_ts)",
    "week": "trunc(date(event_ts), 'week')",
    "month": "trunc(date(event_ts), 'month')",
}


def by_event_period(period: str) -> dict[str, str]:
    """Return a spec that partitions by ``day``, ``week`` or ``month`` of ``event_ts``."""
    return {f"event_{period}": PERIOD_START_EXPRS[period]}


def forecast_table(spark: SparkSession, dest: str) -> Table:
    """Return the forecast table, which holds one row per cause."""
    schema = (
        "cause string, n_events bigint, event_ts timestamp_ntz, predicted_min double"
    )
    return Table(spark, f"{dest}/forecasts", schema)


def filter_history_by_cause(history: Table, cause: str) -> DataFrame:
    """Read one cause's rows from a cause-partitioned history, pruning the other partitions."""
    partition_expr = next(iter(history.partitions.values()))
    partition_df = history.spark.sql(
        f"SELECT string({partition_expr}) FROM VALUES (?) AS t(cause)", [cause]
    )
    (partition_value,) = partition_df.first()
    return history.read_folders(lambda value: value == partition_value).filter(
        F.col("cause") == cause
    )
