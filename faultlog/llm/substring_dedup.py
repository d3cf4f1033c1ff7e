"""Exact substring deduplication using run-length indexes.

A byte is removed if it lies in a window of ``min_length`` bytes that also occurs earlier in the
corpus. A corpus is too large for a single index, so the work is partitioned without losing matches:

1. Texts are split into passages, keyed so that identical windows have the same key. A first pass
   over the keys alone finds duplicates; passages with a unique key cannot match and are never
   shuffled.
2. Passages are deduplicated within each batch and shuffled by key. In each group, earlier passages
   are indexed and later ones are queried against the index. Windows whose matching statistics
   reach the window length are marked as duplicates.
3. Skewed keys are salted. Windows still unmarked in the salted groups are split again with longer
   anchors, which give more selective keys, and step 2 is repeated.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlog.llm.arrays import (
    to_binary_array,
    extract_byte_ranges,
    flatten,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    hash_to_bucket,
    split_batches_by_size,
    sort_with_indices,
    find_true_runs,
)
from faultlog.llm.frames import (
    estimate_num_partitions,
    select_id_and_bytes,
    repartition_small_input,
    materialize,
    utf8_text,
)
from faultlog.llm.passages import Passages, split_passages
from faultlog.llm.run_length_index import RunLengthIndex
from faultlog.operators.lookup import join_lookup
from faultlog.runtime.scratch import create_scratch_folder, scratch_scope

_BATCH_BYTES = 8 << 20
_SHARD_BYTES = 16 << 20
_INDEX_BYTES = 2 << 20
_BYTES_PER_KEY_BUCKET = 4 << 20
_MIN_KEY_BUCKETS = 128
_PASSAGES_PER_BATCH = 100_000

# Sentinel for any key that is already known to be a duplicate.
_REPEATED = 0

# ``variant`` is a hash of the text that distinguishes different texts with the same id.
_POSITION_COLUMNS = ("doc_id", "variant", "start")

# Rows with a ``key`` and ``text`` are candidate passages; rows without are duplicate spans.
_PASSAGE_SCHEMA = pa.schema(
    dict.fromkeys((*_POSITION_COLUMNS, "end", "key"), pa.int64())
    | {"text": pa.binary()}
)
_SPANS_TYPE = "array<struct<start: long, end: long>>"


def find_repeats(
    docs: DataFrame, min_length: int = 100, max_group: int = 512
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, duplicate ``spans`` and remaining bytes (``kept``) per row.

    Texts are compared as UTF-8 bytes, and matches never cross document boundaries. Occurrences are
    ordered by document id, then start offset. Spans are maximal and end-exclusive. ``max_group``
    roughly caps how many passages of one key a task compares; it does not affect results.

    ``docs`` is read several times, and a retried task must receive its rows in the same order.
    Tables on disk guarantee this; pass shuffle output through ``materialize`` first.

    Null texts are treated as empty, texts shorter than ``min_length`` are unchanged, and long texts
    are not truncated. Rows with a null id are excluded from matching and left unchanged. Duplicate
    rows count as one document and each receives its result; different texts with the same id are
    ordered by hash. Other columns are ignored, and empty input produces empty output.
    """

    def build_report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            data, offsets = flatten(batch["text"])
            remove_mask, spans = _merge_spans(batch["marks"], offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["row"].field("doc_id"),
                    "n_bytes": np.diff(offsets),
                    "spans": spans,
                    "kept": _remove_bytes(data, offsets, remove_mask),
                }
            )

    docs_with_spans = _with_duplicate_spans(
        select_id_and_bytes(docs), min_length, max_group
    )
    return docs_with_spans.mapInArrow(
        build_report, f"doc_id long, n_bytes long, spans {_SPANS_TYPE}, kept binary"
    )


def remove_repeats(
    docs: DataFrame, min_length: int = 100, max_group: int = 512
) -> DataFrame:
    """Remove the ``find_repeats`` spans from ``text``, preserving nulls and other columns.

    Characters that only partially overlap a span are kept, so the text remains valid UTF-8.
    """

    def remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _BATCH_BYTES):
            data, offsets = flatten(batch["text"])
            remove_mask, _ = _merge_spans(batch["marks"], offsets)
            continuations = np.flatnonzero(data[1:] & 0xC0 == 0x80) + 1
            while (
                splits_char := remove_mask[continuations]
                != remove_mask[continuations - 1]
            ).any():
                remove_mask[continuations[splits_char]] = remove_mask[
                    continuations[splits_char] - 1
                ] = False
            yield pa.record_batch(
                {"row": batch["row"], "kept": _remove_bytes(data, offsets, remove_mask)}
            )

    docs_with_spans = _with_duplicate_spans(docs, min_length, max_group)
    deduplicated = docs_with_spans.mapInArrow(
        remove_spans, docs_with_spans.select("row", F.col("text").alias("kept")).schema
    )
    text = F.when(F.col("row.text"), F.col("kept").cast("string"))
    return deduplicated.select(
        F.col("row").withField("text", text).alias("row")
    ).select("row.*")


def _with_duplicate_spans(
    docs: DataFrame, min_length: int, max_group: int
) -> DataFrame:
    """Return each input ``row`` as a struct, with its ``text`` and duplicate spans (``marks``).

    Inside the struct, ``text`` is replaced by a flag indicating whether it was non-null.
    """
    if min_length < 2 or max_group < 2:
        raise ValueError("min_length and max_group must be at least 2.")
    rows = docs.select(
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("row"),
        F.col("doc_id").cast("long").alias("doc_id"),
        utf8_text().alias("text"),
    ).withColumn("variant", F.hash("text").cast("long"))
    texts = rows.drop("row").where(F.col("doc_id").isNotNull())
    path = f"{create_scratch_folder(docs.sparkSession, 'marks')}/rows"
    with scratch_scope():
        spans = _find_duplicate_spans(texts, min_length, max_group).groupBy(
            "doc_id", "variant"
        )
        spans = materialize(
            spans.agg(F.collect_list(F.struct("start", "end")).alias("marks")), path
        )
    return rows.join(spans, ["doc_id", "variant"], "left").select(
        "row", "text", "marks"
    )


def _find_duplicate_spans(texts: DataFrame, window: int, max_group: int) -> DataFrame:
    """Return the spans to remove, which may overlap."""
    schema = from_arrow_schema(_PASSAGE_SCHEMA)
    gram = max(1, window // 3 - 1)
    candidate_docs = texts.join(_find_repeated_passages(texts, window, gram), "doc_id")
    results = [
        materialize(
            candidate_docs.mapInArrow(
                partial(_extract_candidate_passages, window=window, gram=gram), schema
            )
        )
    ]
    while not (passages := results[-1].where(F.col("key").isNotNull())).isEmpty():
        gram = window - (window - gram) // 8
        match_batches = partial(_match, window=window, next_gram=gram)
        results.append(
            materialize(
                _group_passages(passages, max_group).mapInArrow(match_batches, schema)
            )
        )
    return reduce(DataFrame.union, results).where(F.col("key").isNull())


def _find_repeated_passages(texts: DataFrame, window: int, gram: int) -> DataFrame:
    """Return the ``starts`` of passages whose key occurs more than once, grouped by ``doc_id``."""
    n_buckets = max(
        estimate_num_partitions(texts, _BYTES_PER_KEY_BUCKET), _MIN_KEY_BUCKETS
    )
    keys = repartition_small_input(texts.drop("variant")).mapInArrow(
        partial(_partition_keys, window=window, gram=gram, n_buckets=n_buckets),
        "bucket long, keys binary, doc_ids binary, starts binary",
    )
    repeated = keys.groupBy("bucket").applyInArrow(
        _filter_repeated_keys, "doc_id long, start int"
    )
    by_document = repeated.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(F.collect_list("start").alias("starts"))


def _partition_keys(
    batches: Iterable[pa.RecordBatch], window: int, gram: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition passage keys and positions, packing each batch into one row per bucket.

    To limit skew, a batch sends each key to its bucket at most twice. Further occurrences are
    replaced with ``_REPEATED`` and spread across buckets.
    """
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        data, offsets = flatten(batch["text"])
        passages = split_passages(data, offsets, window, gram)
        keys, text_indices, starts, _ = passages.select(np.argsort(passages.keys))
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        starts = starts - offsets[text_indices]
        keys[2:][keys[2:] == keys[:-2]] = _REPEATED
        position_hashes = mix64((doc_ids + starts).view(np.uint64))
        bucket_ids = hash_to_bucket(
            np.where(keys == _REPEATED, position_hashes, keys.view(np.uint64)),
            n_buckets,
        )
        sorted_buckets, order = sort_with_indices(bucket_ids)
        bucket_offsets = find_run_offsets(sorted_buckets)
        columns = {"keys": keys, "doc_ids": doc_ids, "starts": starts.astype(np.int32)}
        packed = {
            name: to_binary_array(values[order], bucket_offsets)
            for name, values in columns.items()
        }
        yield pa.record_batch({"bucket": sorted_buckets[bucket_offsets[:-1]], **packed})


def _filter_repeated_keys(bucket: pa.Table) -> pa.Table:
    keys = flatten(bucket["keys"], np.int64)[0]
    order = np.argsort(keys)
    counts = np.diff(find_run_offsets(keys[order]))
    is_repeated = keys == _REPEATED
    is_repeated[order[np.repeat(counts > 1, counts)]] = True
    doc_ids = flatten(bucket["doc_ids"], np.int64)[0]
    starts = flatten(bucket["starts"], np.int32)[0]
    return pa.table({"doc_id": doc_ids[is_repeated], "start": starts[is_repeated]})


def _extract_candidate_passages(
    batches: Iterable[pa.RecordBatch], window: int, gram: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _BATCH_BYTES):
        data, offsets = flatten(batch["text"])
        is_candidate = np.zeros(len(data) + 1, bool)
        n_candidates = batch["starts"].value_lengths()
        candidate_starts = (
            np.repeat(offsets[:-1], n_candidates) + batch["starts"].flatten().to_numpy()
        )
        is_candidate[np.minimum(candidate_starts, len(data))] = True
        passages = split_passages(data, offsets, window, gram)
        yield from _build_passage_rows(
            batch, -offsets[:-1], data, passages.select(is_candidate[passages.starts])
        )


def _build_passage_rows(
    source_batch: pa.RecordBatch,
    shifts: np.ndarray,
    data: np.ndarray,
    passages: Passages,
) -> Iterator[pa.RecordBatch]:
    """Yield passage rows, keeping the earliest copy per batch and emitting later ones as spans."""
    for batch_start in range(0, len(passages.keys), _PASSAGES_PER_BATCH):
        keys, text_indices, starts, ends = passages.select(
            slice(batch_start, batch_start + _PASSAGES_PER_BATCH)
        )
        rows = _to_document_spans(source_batch, shifts, text_indices, starts, ends)
        encoded = extract_byte_ranges(data, starts, ends).dictionary_encode()
        content_ids, position_columns = encoded.indices.to_numpy(), [
            rows[name].to_numpy() for name in _POSITION_COLUMNS
        ]
        order = np.lexsort([*reversed(position_columns), content_ids])
        earliest = order[find_run_offsets(content_ids[order])[:-1]]
        is_duplicate = np.any(
            [column != column[earliest[content_ids]] for column in position_columns],
            axis=0,
        )
        yield rows.filter(is_duplicate)
        span_columns = rows.take(earliest).columns[:-2]
        yield pa.record_batch(
            [*span_columns, keys[earliest], encoded.dictionary], schema=_PASSAGE_SCHEMA
        )


def _to_document_spans(
    source_batch: pa.RecordBatch,
    shifts: np.ndarray,
    text_indices: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> pa.RecordBatch:
    """Build span rows, adding ``shifts`` to convert flat buffer offsets to document offsets."""
    doc_columns = source_batch.select(["doc_id", "variant"]).take(text_indices).columns
    null_columns = pa.nulls(len(text_indices), pa.int64()), pa.nulls(
        len(text_indices), pa.binary()
    )
    spans = starts + shifts[text_indices], ends + shifts[text_indices]
    return pa.record_batch(
        [*doc_columns, *spans, *null_columns], schema=_PASSAGE_SCHEMA
    )


def _group_passages(passages: DataFrame, max_group: int) -> DataFrame:
    """Repartition by ``key`` and salt (``share``), then sort by key, salt and position.

    Only skewed keys are salted; all other keys get a ``share`` of -1.
    """
    n_salts = F.ceil(F.count("*") / max_group).alias("n_shares")
    skewed_keys = passages.groupBy("key").agg(n_salts).where("n_shares > 1")
    salt = F.coalesce(
        F.pmod(F.xxhash64(*_POSITION_COLUMNS, "n_shares"), "n_shares"), F.lit(-1)
    )
    salted = join_lookup(
        passages, materialize(skewed_keys), ["key"], "left"
    ).withColumn("share", salt)
    partitioned = salted.drop("n_shares", "end").repartition("key", "share")
    return partitioned.sortWithinPartitions("key", "share", *_POSITION_COLUMNS)


def _match(
    batches: Iterable[pa.RecordBatch], window: int, next_gram: int
) -> Iterator[pa.RecordBatch]:
    """Yield the duplicate spans within each group, plus next-round passages for salted groups."""
    for shard in _batch_by_group(batches):
        dedup_columns = [
            shard[name].to_numpy() for name in ("key", "share", *_POSITION_COLUMNS)
        ]
        shard = shard.take(find_run_offsets(*dedup_columns)[:-1])
        data, offsets = flatten(shard["text"])
        salts = shard["share"].to_numpy()
        shifts = shard["start"].to_numpy() - offsets[:-1]
        group_offsets = find_run_offsets(shard["key"].to_numpy(), salts)
        is_duplicate = _find_earlier_matches(shard["text"], group_offsets, window)

        starts, ends = find_true_runs(is_duplicate)
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        yield _to_document_spans(shard, shifts, text_indices, starts, ends + window - 1)

        edges = np.zeros(len(data), np.int8)
        edges[offsets[:-1][salts >= 0]], edges[offsets[1:][salts >= 0] - window + 1] = (
            1,
            -1,
        )
        starts, ends = find_true_runs(
            np.cumsum(edges, dtype=np.int8).view(bool) & ~is_duplicate
        )
        text_indices = np.searchsorted(offsets, starts, "right") - 1
        data, offsets = flatten(extract_byte_ranges(data, starts, ends + window - 1))
        passages = split_passages(data, offsets, window, next_gram)
        shifts = starts + shifts[text_indices] - offsets[:-1]
        yield from _build_passage_rows(shard.take(text_indices), shifts, data, passages)


def _batch_by_group(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted passages so that no group is split across batches."""
    pending: list[pa.RecordBatch] = []
    for batch in split_batches_by_size(batches, _SHARD_BYTES):
        batch = pa.concat_batches([*pending, batch])
        last_group_start = find_run_offsets(
            batch["key"].to_numpy(), batch["share"].to_numpy()
        )[-2]
        if last_group_start and batch["text"].nbytes >= _SHARD_BYTES:
            yield batch.slice(0, last_group_start)
            batch = batch.slice(last_group_start)
        pending = [batch]
    yield from pending


def _find_earlier_matches(
    texts: pa.Array, group_offsets: np.ndarray, window: int
) -> np.ndarray:
    """Return a mask of byte offsets whose window occurs in an earlier passage of the same group.

    A passage whose windows are all duplicates adds nothing to an index, so later rounds skip it.
    """
    lengths = pc.binary_length(texts).to_numpy()
    offsets = lengths_to_offsets(lengths)
    is_duplicate = np.zeros(offsets[-1], bool)
    is_active = np.ones(len(texts), bool)
    for block_ids, is_earlier, is_later in _iter_comparison_rounds(group_offsets):
        is_earlier = is_earlier & is_active
        is_later = is_later & is_active
        has_both_sides = np.isin(block_ids, block_ids[is_earlier]) & np.isin(
            block_ids, block_ids[is_later]
        )
        side_masks = is_earlier & has_both_sides, is_later & has_both_sides
        cumulative_bytes = lengths_to_offsets(
            lengths * (side_masks[0] | side_masks[1])
        )[group_offsets[:-1]]
        for start, stop in pairwise(
            group_offsets[find_run_offsets(cumulative_bytes // _INDEX_BYTES)]
        ):
            index_rows, query_rows = (
                start + np.flatnonzero(mask[start:stop]) for mask in side_masks
            )
            if not len(query_rows):
                continue
            index = RunLengthIndex(
                texts.take(index_rows),
                offsets_to_parent_indices(find_run_offsets(block_ids[index_rows])),
            )
            collection_ids = offsets_to_parent_indices(
                find_run_offsets(block_ids[query_rows])
            )
            query_offsets = lengths_to_offsets(lengths[query_rows])
            match_lengths = index.matching_statistics(
                texts.take(query_rows), collection_ids, window
            )
            shifts = np.repeat(
                offsets[query_rows] - query_offsets[:-1], lengths[query_rows]
            )
            positions = np.arange(query_offsets[-1]) + shifts
            is_duplicate[positions[match_lengths >= window]] = True
            n_duplicates = np.add.reduceat(
                is_duplicate[positions], query_offsets[:-1], dtype=np.int32
            )
            is_active[query_rows] = n_duplicates <= lengths[query_rows] - window
    return is_duplicate


def _iter_comparison_rounds(
    group_offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield ``(block_ids, is_earlier, is_later)`` for each round of comparisons.

    Across all rounds, every passage is compared with all earlier passages in its group. The first
    round compares a group's first passage with the rest, which eliminates its duplicates. Later
    rounds compare the two halves of each block of 2, 4, 8 ... passages, for ``n log n`` total work.
    """
    group_starts = group_offsets[offsets_to_parent_indices(group_offsets)]
    rank = np.arange(group_offsets[-1]) - group_starts - 1
    yield group_starts, rank < 0, rank >= 0
    for level in range(int(max(rank.max(), 0)).bit_length()):
        is_later = rank >> level & 1 == 1
        yield group_starts + (rank >> level + 1), ~is_later, is_later & (rank >= 0)


def _merge_spans(
    spans: pa.ListArray, offsets: np.ndarray
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge overlapping or adjacent spans, returning a byte coverage mask and each text's spans."""
    # Pad each text by one position so that spans from adjacent texts are not merged.
    padded_offsets = offsets + np.arange(len(offsets))
    base_offsets = np.repeat(padded_offsets[:-1], spans.value_lengths().fill_null(0))
    starts, ends = (
        np.sort(base_offsets + column.to_numpy())
        for column in spans.flatten().flatten()
    )
    is_gap = np.ones(len(starts) + 1, bool)
    is_gap[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_gap[:-1]]
    ends = ends[is_gap[1:]]
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_indices = offsets_to_parent_indices(span_offsets)

    edges = np.stack([starts - text_indices, ends - text_indices], axis=1).ravel()
    lengths = np.diff(edges, prepend=0, append=offsets[-1])
    is_covered = np.repeat(np.arange(len(lengths)) % 2 == 1, lengths)
    starts = starts - padded_offsets[text_indices]
    ends = ends - padded_offsets[text_indices]
    merged_spans = pc.make_struct(starts, ends, field_names=["start", "end"])
    return is_covered, pa.ListArray.from_arrays(
        span_offsets.astype(np.int32), merged_spans
    )


def _remove_bytes(
    data: np.ndarray, offsets: np.ndarray, remove_mask: np.ndarray
) -> pa.Array:
    n_removed_before = np.searchsorted(np.flatnonzero(remove_mask), offsets)
    return to_binary_array(data[~remove_mask], offsets - n_removed_before)
