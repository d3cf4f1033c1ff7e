"""Size thresholds that select operator strategies. Each is a Spark setting; none affects results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultlog.runtime.jvm import estimate_input_bytes, single_task_threshold_bytes

SMALL_INPUT_BYTES = "spark.faultlog.smallInputBytes"
MIN_SLICE_ROWS = "spark.faultlog.minSliceRows"
MAX_BROADCAST_BYTES = "spark.faultlog.maxBroadcastBytes"
SPLIT_BYTES = "spark.faultlog.splitBytes"

_DEFAULTS = {
    SMALL_INPUT_BYTES: 4 << 20,
    MIN_SLICE_ROWS: 5_000,
    MAX_BROADCAST_BYTES: 16 << 20,
    SPLIT_BYTES: 64 << 20,
}

# By default Spark reads files in splits of at least this size.
_MIN_SPLIT_BYTES = 4 << 20


def get_size_setting(spark: SparkSession, key: str) -> int:
    """Return the session's value for one of the keys above, or its default."""
    return int(spark.conf.get(key, str(_DEFAULTS[key])))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_small(df: DataFrame) -> bool:
    """Return whether the input of ``df`` is small enough for one task, regardless of skew."""
    spark = df.sparkSession
    return estimate_input_bytes(df) <= min(
        get_size_setting(spark, SMALL_INPUT_BYTES), single_task_threshold_bytes(spark)
    )


def with_size_estimate(listing: DataFrame, n_bytes: int) -> DataFrame:
    """Add ``n_bytes`` to the size estimate of ``listing`` to cover the files that tasks will read.

    Estimates come from a plan's sources, so this adds a dummy source that the optimizer prunes.
    """
    dummy_source = listing.sparkSession.range(n_bytes // 8).filter("false").select()
    return listing.unionByName(dummy_source, allowMissingColumns=True)


def repartition_across_cores(df: DataFrame, key: str) -> DataFrame:
    """Repartition a compute-heavy input by ``key`` if it is too small for one split per core."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    needs_repartition = estimate_input_bytes(df) < n_cores * _MIN_SPLIT_BYTES
    return df.repartition(n_cores, key) if needs_repartition else df
