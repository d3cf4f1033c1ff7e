"""Read listed files on executors in line-aligned chunks.

All files use the same reader, regardless of name or size. Uncompressed files are divided into
splits, and each line belongs to the split it starts in. Compressed files, detected by their magic
bytes, are not splittable and are streamed by a single task. A task buffers at most a few chunks,
or one very long line.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from faultlog.runtime.arrow_files import open_filesystem
from faultlog.runtime.sizing import (
    SPLIT_BYTES,
    get_shuffle_partitions,
    get_size_setting,
    with_size_estimate,
)

_PIECE_BYTES = 1 << 20
_BYTE_ORDER_MARK = "\N{BOM}".encode()
_LINE_END_PATTERN = re.compile(rb"\n|\r(?=[^\n])")

# Magic bytes for gzip, bzip2 and Zstandard.
_CODEC_MAGIC_PATTERNS = {
    "gzip": rb"\x1f\x8b",
    "bz2": rb"BZh[1-9](1AY&SY|\x17rE8P)",
    "zstd": rb"\x28\xb5\x2f\xfd",
}

_COUNT_SCHEMA = pa.schema({"n": pa.int64()})
_CHUNK_SCHEMA = pa.schema(
    {"lines_before": pa.int64(), "is_compressed": pa.bool_(), "content": pa.binary()}
)
_CHUNK_WITH_HEADER_SCHEMA = pa.schema(
    {"rows_before": pa.int64(), "content": pa.binary()}
)


def read_chunks(files_df: DataFrame, missing_ok: bool = False) -> DataFrame:
    """Read each file into one or more ``content`` rows, dropping ``path`` and ``size_bytes``.

    Adds ``is_compressed`` and ``lines_before``, the chunk's line offset within its file.
    Invalid UTF-8 is replaced with U+FFFD. With ``missing_ok``, files deleted since they were
    listed are skipped; any other read error fails the job.
    """
    split_bytes = get_size_setting(files_df.sparkSession, SPLIT_BYTES)

    def count_lines(file: pa.NativeFile, split: dict) -> Iterator[tuple]:
        is_last = split["_start"] + split_bytes >= split["size_bytes"]
        chunks = (
            []
            if is_last or _detect_codec(file)
            else _iter_split_chunks(file, split["_start"], split_bytes)
        )
        yield (sum(map(_count_line_ends, chunks)),)

    def read_split(file: pa.NativeFile, split: dict) -> Iterator[tuple]:
        lines_before = split.get("_lines_before") or 0
        is_compressed = _detect_codec(file) is not None
        for chunk in _iter_split_chunks(file, split["_start"], split_bytes):
            yield lines_before, is_compressed, (
                _preserve_bom(chunk) if lines_before else chunk
            )
            lines_before += _count_line_ends(chunk)

    total_bytes, max_file_bytes = files_df.agg(
        F.sum("size_bytes"), F.max("size_bytes")
    ).first()
    split_starts = F.expr(f"sequence(0L, greatest(size_bytes - 1, 0), {split_bytes}L)")
    splits_df = files_df.withColumn("_start", F.explode(split_starts))
    split_key = ["path", "size_bytes", "_start"]
    if (max_file_bytes or 0) > split_bytes:
        large_file_splits_df = (
            splits_df.where(F.col("size_bytes") > split_bytes)
            .select(split_key)
            .distinct()
        )
        counts_df = _flat_map_files(
            large_file_splits_df, count_lines, _COUNT_SCHEMA, missing_ok
        )
        running_total = F.sum("n").over(
            Window.partitionBy("path", "size_bytes").orderBy("_start")
        )
        offsets_df = counts_df.select(
            *split_key, (running_total - F.col("n")).alias("_lines_before")
        )
        splits_df = splits_df.join(offsets_df, split_key, "left")
    return (
        _flat_map_files(
            with_size_estimate(splits_df, total_bytes or 0),
            read_split,
            _CHUNK_SCHEMA,
            missing_ok,
        )
        .withColumn("content", F.make_valid_utf8(F.col("content").cast("string")))
        .drop(*split_key, "_lines_before")
    )


def read_chunks_with_header(files_df: DataFrame) -> DataFrame:
    """Expand each file row into ``content`` chunks that each start with the file's header line.

    Lines containing only spaces count as neither header nor data. ``rows_before`` is the number of
    data rows in earlier chunks. A file with any invalid UTF-8 yields one row with null content.
    """

    def read_file(file: pa.NativeFile, _row: dict) -> Iterator[tuple]:
        if not all(map(_is_utf8, _iter_split_chunks(file, 0, file.size()))):
            yield 0, None
            return
        header, n_lines = b"", 0
        for chunk_index, chunk in enumerate(_iter_split_chunks(file, 0, file.size())):
            chunk = chunk if chunk_index else chunk.removeprefix(_BYTE_ORDER_MARK)
            if lines := [line for line in chunk.splitlines() if line.strip(b" ")]:
                yield max(n_lines - 1, 0), _preserve_bom(header + chunk)
                header = header or lines[0] + b"\n"
                n_lines = n_lines + len(lines)
        if not header:
            yield 0, b""

    files_df = with_size_estimate(
        files_df, files_df.agg(F.sum("size_bytes")).first()[0] or 0
    )
    chunks_df = _flat_map_files(
        files_df, read_file, _CHUNK_WITH_HEADER_SCHEMA, missing_ok=False
    )
    return chunks_df.withColumn("content", F.col("content").cast("string"))


def _flat_map_files(
    df: DataFrame,
    read_fn: Callable[[pa.NativeFile, dict], Iterable[tuple]],
    added_schema: pa.Schema,
    missing_ok: bool,
) -> DataFrame:
    """Open each row's ``path`` on an executor and emit the row with each ``read_fn`` result."""

    def build_output_batch(
        batch: pa.RecordBatch, results: list[tuple]
    ) -> pa.RecordBatch:
        row_indices, *columns = zip(*results, strict=True)
        schema = pa.schema([*batch.schema, *added_schema])
        return pa.record_batch(
            [*batch.take(list(row_indices)).columns, *columns], schema=schema
        )

    def read_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_filesystem_cached = cache(open_filesystem)
        for batch in batches:
            results, n_bytes = [], 0
            for row_index, row in enumerate(batch.to_pylist()):
                directory_uri, _, name = row["path"].rpartition("/")
                filesystem, directory = open_filesystem_cached(directory_uri)
                if (
                    missing_ok
                    and not filesystem.get_file_info(f"{directory}/{name}").is_file
                ):
                    continue
                with filesystem.open_input_file(f"{directory}/{name}") as file:
                    for values in read_fn(file, row):
                        results.append((row_index, *values))
                        n_bytes += sum(
                            len(value) for value in values if isinstance(value, bytes)
                        )
                        if n_bytes >= _PIECE_BYTES:
                            yield build_output_batch(batch, results)
                            results, n_bytes = [], 0
            if results:
                yield build_output_batch(batch, results)

    # Use a fixed partition count, since each row represents far more work than its size suggests.
    repartitioned_df = df.repartition(
        get_shuffle_partitions(df.sparkSession), *df.columns
    )
    return repartitioned_df.mapInArrow(
        read_files, StructType([*df.schema, *from_arrow_schema(added_schema)])
    )


def _detect_codec(file: pa.NativeFile) -> str | None:
    header = file.read_at(min(10, file.size()), 0)
    return next(
        (
            codec
            for codec, magic in _CODEC_MAGIC_PATTERNS.items()
            if re.match(magic, header)
        ),
        None,
    )


def _iter_split_chunks(file: pa.NativeFile, start: int, length: int) -> Iterator[bytes]:
    """Yield chunks of the lines starting in a split. The first split yields one even if empty."""
    codec = _detect_codec(file)
    read_start, read_end = (
        (start, start)
        if codec
        else (_find_line_start(file, start + n) for n in (0, length))
    )
    if start and read_start >= read_end:
        return
    if codec:
        stream = pa.CompressedInputStream(file.get_stream(0, file.size()), codec)
    else:
        stream = file.get_stream(read_start, read_end - read_start)
    buffer: list[bytes] = []
    while block := stream.read(_PIECE_BYTES):
        # A trailing carriage return may be the first half of a CRLF.
        boundary = max(block.rfind(b"\n"), block.rfind(b"\r", 0, -1)) + 1
        if boundary and buffer:
            yield b"".join([*buffer, block[:boundary]])
            buffer, block = [], block[boundary:]
        buffer.append(block)
    yield b"".join(buffer)


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    while 0 < offset < file.size():
        if line_end := _LINE_END_PATTERN.search(
            file.read_at(_PIECE_BYTES + 1, offset - 1)
        ):
            return offset + line_end.start()
        offset += _PIECE_BYTES
    return min(offset, file.size())


def _count_line_ends(chunk: bytes) -> int:
    return chunk.count(b"\n") + chunk.count(b"\r") - chunk.count(b"\r\n")


def _preserve_bom(chunk: bytes) -> bytes:
    """Duplicate a leading BOM that is part of the content, since line splitting strips one."""
    return _BYTE_ORDER_MARK + chunk if chunk.startswith(_BYTE_ORDER_MARK) else chunk


def _is_utf8(chunk: bytes) -> bool:
    return chunk.decode(errors="ignore").encode() == chunk
