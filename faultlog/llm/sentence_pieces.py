"""SentencePiece encoding and decoding, with a broadcast word lookup table for encoding.

SentencePiece replaces spaces with markers, and most models have no piece with a marker after
another character. Texts can therefore be split into marker-prefixed words that are segmented
independently. Spark counts the distinct words in the corpus and segments each once; tasks join the
resulting table to their texts by position. This avoids shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from faultlog.llm.arrays import flatten, lengths_to_offsets, split_batches_by_size
from faultlog.llm.chunks import (
    BATCH_BYTES,
    ID_LISTS,
    ChunkCache,
    Segmenter,
    split_chunks,
    segment_chunks,
)
from faultlog.llm.frames import (
    broadcast_with_code,
    select_id_and_bytes,
    repartition_small_input,
    materialize,
)

_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
_COUNT_BATCH_BYTES = 16 << 20


def encode_documents(
    docs: DataFrame,
    model_file: str,
    decode: bool = False,
    max_table_bytes: int = 12 << 20,
) -> DataFrame:
    """Tokenize ``docs`` (``doc_id``, ``text``) into the same ``ids`` that SentencePiece produces.

    If ``decode`` is set, a ``decoded`` column holds the round-tripped text. The broadcast lookup
    table contains the most frequent words, up to ``max_table_bytes``. Workers add missing words to
    their local copy, so the limit does not affect results.

    Null or empty texts yield no ids and decode to an empty string; long texts are not truncated.
    Every input row produces an output row, including duplicates and rows with a null id. Other
    columns are ignored, and empty input produces empty output. Raises ``ValueError`` if the
    model's pieces can cross whitespace markers.
    """
    model = _read_model(model_file)
    texts = repartition_small_input(select_id_and_bytes(docs))
    word_table = _segment_words(
        _find_frequent_words(texts, max_table_bytes), model
    ).toArrow()
    broadcast_cache = broadcast_with_code(
        docs.sparkSession, ChunkCache(partial(_build_segmenter, model), word_table)
    )

    def encode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            ids, offsets = broadcast_cache.value.join(*_split_at_markers(batch["text"]))
            id_lists = pa.ListArray.from_arrays(offsets.astype(np.int32), ids)
            decoded = {"decoded": _decode(processor, id_lists)} if decode else {}
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": id_lists, **decoded}
            )

    return texts.mapInArrow(
        encode_batches, "doc_id long, ids array<int>" + ", decoded string" * decode
    )


def decode_documents(encoded: DataFrame, model_file: str) -> DataFrame:
    """Decode (``doc_id``, ``ids``) rows to (``doc_id``, ``text``).

    Null token ids are skipped, and a null list decodes to an empty string.
    """
    model = Path(model_file).read_bytes()

    def decode_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=model)
        for batch in batches:
            texts = _decode(processor, batch["ids"])
            yield pa.record_batch({"doc_id": batch["doc_id"], "text": texts})

    ids = F.coalesce(F.array_compact("ids"), F.array()).cast("array<int>").alias("ids")
    id_lists = encoded.select(F.col("doc_id").cast("long"), ids)
    return id_lists.mapInArrow(decode_batches, "doc_id long, text string")


def _read_model(path: str) -> bytes:
    model = Path(path).read_bytes()
    processor = SentencePieceProcessor(model_proto=model)
    pieces = processor.id_to_piece(list(range(len(processor))))
    if any(_MARKER in piece.lstrip(_MARKER) for piece in pieces):
        raise ValueError(f"{path} has pieces that cross white-space markers.")
    probe = " a  \N{FULLWIDTH LATIN CAPITAL LETTER A}\t"
    if processor.normalize(probe) != f" {probe}".replace(" ", _MARKER):
        raise ValueError(
            f"{path} must put a marker before a text and otherwise leave it as it is."
        )
    return model


def _split_at_markers(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prepend a space to each non-empty text and split before each run of markers."""
    data, offsets = flatten(texts)
    lengths = np.diff(offsets)
    data = np.insert(data, offsets[:-1][lengths > 0], ord(" "))
    is_space = data == ord(" ")
    may_end_marker = is_space | (data == _MARKER.encode()[-1])
    word_ends = is_space[1:] & ~may_end_marker[:-1]
    return split_chunks(data, lengths_to_offsets(lengths + (lengths > 0)), word_ends)


def _find_frequent_words(texts: DataFrame, max_bytes: int) -> DataFrame:
    """Return the most frequent distinct words, totalling at most ``max_bytes``.

    The count threshold is the lowest power of two at which the selected words still fit.
    """

    def count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _COUNT_BATCH_BYTES):
            word_counts = pc.value_counts(_split_at_markers(batch["text"])[0])
            yield pa.record_batch(word_counts.flatten(), ["chunk", "n"])

    partial_counts = texts.mapInArrow(count_words, "chunk binary, n long")
    words = materialize(
        partial_counts.groupBy("chunk").agg(F.expr("floor(log2(sum(n))) AS level"))
    )
    level_sizes = words.groupBy("level").agg(F.sum(F.length("chunk"))).collect()
    selected_levels, total_bytes = [], 0
    for level, n_bytes in sorted(level_sizes, reverse=True):
        total_bytes += n_bytes
        if total_bytes <= max_bytes:
            selected_levels.append(level)
    return words.filter(F.col("level").isin(selected_levels)).select("chunk")


def _segment_words(words: DataFrame, model: bytes) -> DataFrame:
    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        segmenter = _build_segmenter(model)
        for batch in batches:
            yield batch.append_column("ids", segment_chunks(batch["chunk"], segmenter))

    return words.mapInArrow(segment_batches, "chunk binary, ids array<int>")


def _build_segmenter(model: bytes) -> Segmenter:
    """Build a segmenter for marker-prefixed words.

    The leading marker is stripped because SentencePiece adds it back. It does not do so for empty
    input, so a word that is only a marker falls back to the marker's id.
    """
    processor = SentencePieceProcessor(model_proto=model)
    marker_ids = [processor.piece_to_id(_MARKER)]

    def segment(words: list[str]) -> pa.Array:
        id_lists = processor.encode([word[1:] for word in words], num_threads=1)
        return pa.array([ids or marker_ids for ids in id_lists], ID_LISTS)

    return segment


def _decode(processor: SentencePieceProcessor, id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.values.to_numpy()
    offsets = id_lists.offsets.to_pylist()
    texts = [
        processor.decode(ids[start:end].tolist()) or ""
        for start, end in pairwise(offsets)
    ]
    return pa.array(texts, pa.string())
