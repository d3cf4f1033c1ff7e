"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import math
import pickle
from functools import partial

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.runtime.jvm import estimate_input_bytes
from faultlog.runtime.scratch import create_scratch_folder
from faultlog.runtime.session import configured

_STAGE_SETTINGS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}

_ROW_GROUP_BYTES = 32 << 20
_MIN_TASK_BYTES = 1 << 20
_SPLIT_BYTES = 4 << 20


def utf8_text() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")


def select_id_and_bytes(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and binary ``text`` to avoid column name collisions."""
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), utf8_text().alias("text")
    )


def repartition_small_input(df: DataFrame) -> DataFrame:
    """Repartition by ``doc_id`` if the input is too small for Spark to split across all cores."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    input_bytes = estimate_input_bytes(df)
    if input_bytes >= parallelism * _SPLIT_BYTES:
        return df
    n_partitions = min(parallelism, 1 + input_bytes // _MIN_TASK_BYTES)
    return df.repartition(n_partitions, "doc_id").sortWithinPartitions("doc_id")


def estimate_num_partitions(docs: DataFrame, partition_bytes: int) -> int:
    """Return the number of partitions of ``partition_bytes`` needed to hold the texts.

    Uses the text lengths because compressed file sizes would underestimate repetitive text.
    """
    total_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return max(1, math.ceil(total_bytes / partition_bytes))


def materialize(df: DataFrame, path: str | None = None) -> DataFrame:
    """Write ``df`` to Parquet, clean up its shuffle files, and read it back.

    ``path`` defaults to a folder in shared scratch space.
    """
    spark = df.sparkSession
    path = path or f"{create_scratch_folder(spark, 'stage')}/rows"
    with configured(spark, _STAGE_SETTINGS):
        df.write.option("parquet.block.size", _ROW_GROUP_BYTES).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its code, so executors do not need this package installed."""
    return spark.sparkContext.broadcast(_CodeBundle(value))


class _CodeBundle:
    """Wrapper that unpickles as ``value``. Arrays use out-of-band buffers to avoid copies."""

    def __init__(self, value: object):
        self._value = value

    def __reduce__(self) -> tuple:
        buffers: list[pickle.PickleBuffer] = []
        payload = cloudpickle.dumps(
            self._value, protocol=5, buffer_callback=buffers.append
        )
        return partial(pickle.loads, buffers=buffers), (payload,)
