"""Recursive file listing that includes the empty and hidden files Spark's own listing skips."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.runtime.arrow_files import open_filesystem
from faultlog.runtime.jvm import HadoopPath
from faultlog.sources.stored_names import is_data_file, resolve_original_name

_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_file": pa.bool_(),
        "file_name": pa.string(),
        "size_bytes": pa.int64(),
        "mtime_ns": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively with full ``path``, ``file_name``, ``size_bytes`` and ``modified``.

    The first two folder levels, such as polls and machines, are distributed across tasks.
    """
    root_uri = HadoopPath(spark, folder).resolved()
    entries = spark.createDataFrame(
        pa.Table.from_pylist([{"path": "", "is_file": False}], _ENTRY_SCHEMA)
    )
    entries = entries.mapInArrow(
        partial(_expand_folders, root_uri, False), entries.schema
    )
    for recursive in (False, True):
        repartitioned = entries.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries = repartitioned.mapInArrow(
            partial(_expand_folders, root_uri, recursive), entries.schema
        )
    return entries.filter("is_file").select(
        F.concat(F.lit(root_uri), "path").alias("path"),
        "file_name",
        "size_bytes",
        F.expr("timestamp_micros(mtime_ns DIV 1000) AS modified"),
    )


def _expand_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield file entries unchanged and replace each folder entry with its contents."""
    filesystem, root = open_filesystem(root_uri)

    def list_entries(folder: str) -> Iterator[tuple]:
        for info in filesystem.get_file_info(
            FileSelector(root + folder, recursive=recursive)
        ):
            if is_data_file(path := info.path.removeprefix(root)):
                name = resolve_original_name(filesystem, info.path)
                yield path, info.is_file, name, info.size, info.mtime_ns

    for batch in batches:
        yield batch.filter(batch["is_file"])
        folders = (entry["path"] for entry in batch.to_pylist() if not entry["is_file"])
        entries = (entry for folder in folders for entry in list_entries(folder))
        for entry_batch in batched(entries, _ENTRIES_PER_BATCH):
            yield pa.record_batch(
                list(zip(*entry_batch, strict=True)), schema=_ENTRY_SCHEMA
            )
