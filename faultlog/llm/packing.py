"""Hierarchical multi-length packing of documents into training sequences.

Attention cost is quadratic in context length, so short documents are cheaper in short contexts.
Each document is assigned to the shortest tier that fits it. Tiers are packed from longest to
shortest, and unused window capacity is filled from the shorter tiers. Sequences are then grouped
into steps in which every data-parallel rank has the same token count and a similar attention cost.

Each task packs its own documents in bounded-size pools. This avoids a shuffle and leaves at most
one partially filled sequence per pool. Tasks sort their documents first for determinism: a retry
after executor loss must produce pieces consistent with those already fetched downstream.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, count, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlog.llm.chunks import ByteLevelEncoder
from faultlog.llm.frames import select_id_and_bytes, repartition_small_input

_INT_COLUMNS = (
    "doc_id start length doc_tokens sequence_id offset context step_id rank".split()
)
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)


class Piece(NamedTuple):
    """A contiguous slice of the token ids of one document in a pool. Pieces sort by length."""

    length: int
    document: int
    start: int


Window = list[Piece]


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    tiers: Sequence[int] = (512, 1024, 2048),
    ranks: int = 8,
    pool_tokens: int = 1 << 22,
) -> DataFrame:
    """Tokenize and pack ``docs`` (``doc_id``, ``text``), returning one row per document piece.

    A piece holds ``length`` token ``ids`` (little-endian 32-bit), beginning at ``start`` in a
    document of ``doc_tokens`` tokens. It is placed at ``offset`` in sequence ``sequence_id``,
    which has size ``context`` and is assigned to ``rank`` in step ``step_id``. Sequence and step
    ids are unique but not consecutive.

    A null or empty text is encoded as just ``end_id``. Texts longer than the longest tier are
    split. Every row is packed, including duplicates and rows with a null id; ties in length are
    broken by id and text. Other columns are ignored, and empty input produces empty output.
    """
    if min(tiers) < 1 or ranks < 1:
        raise ValueError("Tiers and ranks must be positive.")
    encoder = ByteLevelEncoder(docs.sparkSession, tokenizer_file, end_id)

    def pack_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, partition_batches in groupby(
            batches, lambda batch: batch["part"][0].as_py()
        ):
            id_counters = count(partition_id << 32), count(partition_id << 32)
            for pool in encoder.encode_in_groups(partition_batches, pool_tokens):
                rows = _pack_pool(*pool, tiers, ranks, *id_counters)
                yield pa.record_batch(
                    list(zip(*rows, strict=True)), schema=_PIECE_SCHEMA
                )

    texts = repartition_small_input(select_id_and_bytes(docs)).sortWithinPartitions(
        "doc_id", "text"
    )
    texts = texts.withColumn("part", F.spark_partition_id())
    return texts.mapInArrow(pack_batches, from_arrow_schema(_PIECE_SCHEMA))


def _pack_pool(
    doc_ids: Sequence[int | None],
    documents: Sequence[np.ndarray],
    tiers: Sequence[int],
    ranks: int,
    sequence_ids: Iterator[int],
    step_ids: Iterator[int],
) -> Iterator[tuple]:
    for context_size, windows in pack_tiers(
        [len(token_ids) for token_ids in documents], tiers
    ).items():
        for step in balance_steps(windows, ranks, max(tiers) // context_size):
            step_id = next(step_ids)
            for rank, window in step:
                sequence_id, offset = next(sequence_ids), 0
                for length, doc_index, start in window:
                    token_ids = documents[doc_index]
                    doc_fields = doc_ids[doc_index], start, length, len(token_ids)
                    sequence_fields = sequence_id, offset, context_size, step_id, rank
                    yield *doc_fields, *sequence_fields, token_ids[
                        start : start + length
                    ].tobytes()
                    offset += length


def pack_tiers(lengths: Sequence[int], tiers: Sequence[int]) -> dict[int, list[Window]]:
    """Pack documents into windows per tier. Only the last window created can be partly filled."""
    pending = sorted(
        Piece(length, doc_index, 0) for doc_index, length in enumerate(lengths)
    )
    windows: dict[int, list[Window]] = {}
    for size, next_size in pairwise([*sorted(set(tiers), reverse=True), 0]):
        windows[size] = []
        while pending and pending[-1].length > next_size:
            windows[size].append(_fill_window(pending, size))
    return windows


def _fill_window(pending: list[Piece], size: int) -> Window:
    """Fill a window with the longest piece, then by best fit; if none fits, split the shortest."""
    window, remaining, next_index = [], size, -1
    while remaining and pending:
        length, doc_index, start = pending.pop(next_index)
        if length > remaining:
            insort(pending, Piece(length - remaining, doc_index, start + remaining))
            length = remaining
        window.append(Piece(length, doc_index, start))
        remaining -= length
        next_index = max(bisect_left(pending, (remaining + 1,)) - 1, 0)
    return window


def attention_cost(window: Window) -> int:
    """Count the token pairs that attend to each other when cross-piece attention is masked."""
    return sum(piece.length**2 for piece in window)


def balance_steps(
    windows: Sequence[Window], ranks: int, per_rank: int
) -> Iterator[list[tuple[int, Window]]]:
    """Group windows of similar cost into steps, and assign them to ranks in zigzag order."""
    rank_order = [*range(ranks), *reversed(range(ranks))]
    for step in batched(
        sorted(windows, key=attention_cost, reverse=True), ranks * per_rank
    ):
        yield [
            (rank_order[i % len(rank_order)], window) for i, window in enumerate(step)
        ]
