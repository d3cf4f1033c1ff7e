"""On-disk storage for token ids, with Re-Pair grammar compression per shard.

A store consists of two Parquet tables. ``shards`` has one row per group of consecutive whole
documents, holding their ids, their lengths and the fields of the shard's ``Grammar``. ``index``
records each shard's start offset in the corpus-wide token stream. Symbol arrays are stored as
32-bit integers split into byte planes (least significant bytes first), so the unused high bits
compress to almost nothing.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlog.llm.arrays import to_binary_array, lengths_to_offsets
from faultlog.llm.chunks import ByteLevelEncoder
from faultlog.llm.frames import select_id_and_bytes
from faultlog.llm.grammar import Grammar, compress
from faultlog.operators.lookup import join_lookup
from faultlog.operators.ordered import with_window_columns, running_sum

_GRAMMAR_ARRAYS = ("left", "right", "lengths", "sequence")
_SHARD_SCHEMA = pa.schema(
    [
        ("shard", pa.int64()),
        ("n_tokens", pa.int64()),
        ("doc_ids", pa.list_(pa.int64())),
        ("doc_tokens", pa.list_(pa.int64())),
        ("n_terminals", pa.int64()),
        *((name, pa.binary()) for name in _GRAMMAR_ARRAYS),
    ]
)
_INDEX_SCHEMA = "shard long, n_tokens long, start long"


def write_token_store(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    shard_tokens: int = 1 << 19,
    min_pair_count: int = 4,
) -> None:
    """Tokenize ``docs`` (``doc_id``, ``text``) and write a new store in ascending ``doc_id`` order.

    Each document is terminated by ``end_id``, which is the only token for a null or empty text.
    Documents are never split, so a very long text produces a larger shard. Every row is stored:
    null ids sort first, and rows with the same id are ordered by text. Other columns are ignored,
    and empty input produces an empty store. ``min_pair_count`` defaults to four because a grammar
    rule costs three integers, so rarer pairs save no space.
    """
    encoder = ByteLevelEncoder(docs.sparkSession, tokenizer_file, end_id)

    def compress_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups = encoder.encode_in_groups(batches, shard_tokens)
        for shard_id, (doc_ids, encoded_docs) in enumerate(
            groups, TaskContext.get().partitionId() << 32
        ):
            grammar = compress(np.concatenate(encoded_docs), min_pair_count)
            lengths = [len(ids) for ids in encoded_docs]
            planes = (
                _to_byte_planes(getattr(grammar, name)) for name in _GRAMMAR_ARRAYS
            )
            row = (
                shard_id,
                sum(lengths),
                doc_ids,
                lengths,
                grammar.n_terminals,
                *planes,
            )
            yield pa.record_batch([[value] for value in row], schema=_SHARD_SCHEMA)

    partitioned_docs = select_id_and_bytes(docs).repartitionByRange("doc_id")
    sorted_docs = partitioned_docs.sortWithinPartitions("doc_id", "text")
    shards = sorted_docs.mapInArrow(compress_shards, from_arrow_schema(_SHARD_SCHEMA))
    writer = shards.write.option("parquet.enable.dictionary", "false")
    writer.parquet(f"{path}/shards", compression="zstd")

    shard_sizes = _read_shards(docs.sparkSession, path).select("shard", "n_tokens")
    shard_ends = with_window_columns(
        shard_sizes, [], ["shard"], end=running_sum("n_tokens")
    )
    shard_ends.selectExpr("shard", "n_tokens", "end - n_tokens AS start").write.parquet(
        f"{path}/index"
    )


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""

    def decompress_shards(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            offsets = lengths_to_offsets(shard["doc_tokens"])
            yield pa.record_batch(
                {
                    "doc_id": pa.array(shard["doc_ids"], pa.int64()),
                    "start": shard["start"] + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(
                        grammar.expand(0, shard["n_tokens"]), offsets
                    ),
                }
            )

    shard_starts = _read_index(spark, path).select("shard", "start")
    shards = join_lookup(_read_shards(spark, path), shard_starts, ["shard"])
    return shards.mapInArrow(
        decompress_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


def read_range(spark: SparkSession, path: str, start: int, stop: int) -> DataFrame:
    """Read the token range ``[start, stop)`` as one (``start``, ``ids``) row per shard.

    Only the shards that overlap the range are read, and only the rules inside it are expanded.
    """

    def decompress_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard, grammar in _iter_grammars(batches):
            shard_start = shard["start"]
            ids = grammar.expand(
                max(start - shard_start, 0), min(stop - shard_start, shard["n_tokens"])
            )
            yield pa.record_batch(
                {"start": [max(start, shard_start)], "ids": [ids.tobytes()]}
            )

    shard_end = F.col("start") + F.col("n_tokens")
    overlaps = F.greatest("start", F.lit(start)) < F.least(shard_end, F.lit(stop))
    overlapping_shards = (
        _read_index(spark, path).where(overlaps).select("shard", "start")
    )
    min_shard_id, max_shard_id = overlapping_shards.agg(
        F.min("shard"), F.max("shard")
    ).first()
    shards = _read_shards(spark, path).where(
        F.col("shard").between(min_shard_id, max_shard_id)
    )
    return join_lookup(shards, overlapping_shards, ["shard"]).mapInArrow(
        decompress_range, "start long, ids binary"
    )


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(from_arrow_schema(_SHARD_SCHEMA)).parquet(f"{path}/shards")


def _read_index(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_INDEX_SCHEMA).parquet(f"{path}/index")


def _iter_grammars(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Grammar]]:
    for batch in batches:
        for row in range(len(batch)):
            (shard,) = batch.slice(row, 1).to_pylist()
            arrays = (_from_byte_planes(shard[name]) for name in _GRAMMAR_ARRAYS)
            yield shard, Grammar(shard["n_terminals"], *arrays)


def _to_byte_planes(values: np.ndarray) -> bytes:
    return values.astype("<u4").view(np.uint8).reshape(-1, 4).tobytes(order="F")


def _from_byte_planes(planes: bytes) -> np.ndarray:
    interleaved = np.stack(np.frombuffer(planes, np.uint8).reshape(4, -1), axis=1)
    return interleaved.view("<u4").ravel().astype(np.int64)
