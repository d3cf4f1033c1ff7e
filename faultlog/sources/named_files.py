"""Write files with names taken from a column, which Spark's built-in writers cannot do."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.runtime.arrow_files import open_filesystem
from faultlog.runtime.jvm import HadoopPath
from faultlog.sources.stored_names import IN_PROGRESS_SUFFIX, reserve_path


def land_files(
    files: DataFrame,
    dest: str,
    subfolder: Column | None = None,
    codec: str | None = None,
) -> None:
    """Write each row's ``content``, unless null, to ``<dest>/machine_id=<id>/<file_name>``.

    A non-null ``subfolder`` places the file in that subfolder of the machine's folder. A
    ``codec`` such as ``gzip`` compresses the files.
    """
    path_segments = [
        F.expr("'/machine_id=' || machine_id"),
        *([] if subfolder is None else [subfolder]),
    ]
    files_to_write = files.filter("content IS NOT NULL")
    _write_grouped_files(
        files_to_write.select(F.concat_ws("/", *path_segments), "file_name", "content"),
        dest,
        codec,
    )


def write_files_in_parts(parts: DataFrame, dest: str) -> None:
    """Write each ``<dest>/<file_name>`` by concatenating its rows' ``text`` in ``part_no`` order.

    Each file is written by one task, which streams the parts without holding the file in memory.
    """
    sorted_parts = parts.repartition("file_name").sortWithinPartitions(
        "file_name", "part_no"
    )
    _write_grouped_files(
        sorted_parts.select(F.lit(""), "file_name", "text"), dest, None
    )


def _write_grouped_files(parts: DataFrame, dest: str, codec: str | None) -> None:
    """Write consecutive rows with the same subfolder and name (first two columns) as one file."""
    folder = HadoopPath(parts.sparkSession, dest)
    folder.make_folder()
    write_partition = partial(_write_partition, folder.resolved(), codec)
    file_counts = parts.toDF("subfolder", "name", "text").mapInArrow(
        write_partition, "n_files bigint"
    )
    file_counts.write.format("noop").mode("append").save()


def _write_partition(
    root_uri: str, codec: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = open_filesystem(root_uri)
    rows = (
        (subfolder.as_py(), name.as_py(), text)
        for batch in batches
        for subfolder, name, text in zip(*batch.columns, strict=True)
    )
    n_files = 0
    for (subfolder, name), parts in groupby(rows, itemgetter(0, 1)):
        folder = root + subfolder
        filesystem.create_dir(folder)
        # Use a temp file that readers skip, so failed or retried tasks never expose partial output.
        temp_path = f"{folder}/.{uuid.uuid4().hex}{IN_PROGRESS_SUFFIX}"
        with filesystem.open_output_stream(temp_path, compression=codec) as stream:
            for *_, text in parts:
                stream.write(text.as_buffer())
        filesystem.move(temp_path, reserve_path(filesystem, folder, name))
        n_files += 1
    yield pa.record_batch({"n_files": [n_files]})
