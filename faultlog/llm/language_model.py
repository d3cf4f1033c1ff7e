"""An n-gram language model backed by a log-frequency Bloom filter.

Tokens are the words of a text, with A-Z lowercased, followed by one end token. Words and n-grams
are keyed by 64-bit hashes. All training n-grams are counted, without pruning. A token's unigram
probability is its smoothed frequency, and for each longer context ``h``

    P(w | h) = (c(h w) + prior_weight * P(w | shorter h)) / (c(h) + prior_weight)

where every count ``c`` is estimated from the filter. The model also stores exact word counts,
which provide a unigram baseline for comparison.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
    find_run_offsets,
    hash_to_bucket,
    split_batches_by_size,
)
from faultlog.llm.count_filter import CountFilter, build_slice, expected_counts
from faultlog.llm.frames import (
    broadcast_with_code,
    estimate_num_partitions,
    select_id_and_bytes,
    repartition_small_input,
    materialize,
)
from faultlog.llm.words import extend_ngram_hashes, word_hashes

_END_TOKEN = GOLDEN_GAMMA
_SMOOTHING_COUNT = 0.1

_COUNT_BATCH_BYTES = 4 << 20
_SCORE_BATCH_BYTES = 2 << 20
_TEXT_BYTES_PER_SLICE = 4 << 20
_MIN_SLICES = 128

_SCORE_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Takes sorted keys and a mask of which are words; returns filter levels and exact word counts.
Lookup = Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


class ModelStats(NamedTuple):
    """A model's n-gram order, slice count, and total and distinct training token counts."""

    order: int
    n_slices: int
    n_tokens: int
    n_distinct: int


@dataclass(frozen=True)
class BloomModel:
    """A model with one row per ``slice``: filter ``bits``, sorted ``words`` and their ``counts``."""

    slices: DataFrame
    totals: ModelStats


def train(docs: DataFrame, order: int = 2) -> BloomModel:
    """Train a model by counting all n-grams up to ``order`` in ``docs`` (``doc_id``, ``text``)."""
    texts = select_id_and_bytes(docs)
    n_slices = max(estimate_num_partitions(texts, _TEXT_BYTES_PER_SLICE), _MIN_SLICES)

    def count_ngrams(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _COUNT_BATCH_BYTES):
            ngrams, doc_offsets = _hash_ngrams(batch["text"], order)
            for length, keys in enumerate(ngrams, 1):
                keys, counts = np.unique(
                    keys[_has_context(doc_offsets, length)], return_counts=True
                )
                slice_ids = hash_to_bucket(keys, n_slices)
                offsets = find_run_offsets(slice_ids)
                yield pa.record_batch(
                    {
                        "slice": slice_ids[offsets[:-1]],
                        "is_word": np.full(len(offsets) - 1, length == 1),
                        "keys": to_binary_array(keys, offsets),
                        "counts": to_binary_array(counts.astype(np.int32), offsets),
                    }
                )

    def build_slice_row(group: pa.Table) -> pa.Table:
        words, counts = _sum_counts(group.filter(group["is_word"]))
        row = {
            "slice": group["slice"][0].as_py(),
            "bits": build_slice(*_sum_counts(group)),
        }
        row |= {
            "words": words.tobytes(),
            "counts": counts.tobytes(),
            "n_tokens": counts.sum(),
        }
        return pa.Table.from_pylist([row])

    partial_counts = repartition_small_input(texts).mapInArrow(
        count_ngrams, "slice long, is_word boolean, keys binary, counts binary"
    )
    schema = "slice long, bits binary, words binary, counts binary, n_tokens long"
    slices = materialize(
        partial_counts.groupBy("slice").applyInArrow(build_slice_row, schema)
    )
    n_tokens, word_bytes = slices.agg(
        F.sum("n_tokens"), F.sum(F.length("words"))
    ).first()
    return BloomModel(
        slices, ModelStats(order, n_slices, n_tokens or 0, (word_bytes or 0) // 8)
    )


def score_documents(
    docs: DataFrame,
    model: BloomModel,
    prior_weight: float = 1_000.0,
    max_broadcast_bytes: int = 192 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each row.

    ``score`` is the model's log10 probability of the text. ``base_score`` is the unigram baseline
    from exact word counts with add-0.1 smoothing, and ``n_known`` counts the tokens seen in
    training. Models up to ``max_broadcast_bytes`` are broadcast. For larger models the lookup keys
    are shuffled to the slices instead, with identical results.

    A null or blank text is scored as a single end token; long texts are not truncated. Every row
    gets a result, including duplicates and rows with a null id. A model trained on empty input
    gives scores of 0. Other columns are ignored, and empty input gives empty output.
    """
    texts = select_id_and_bytes(docs)
    stats = model.totals

    def score_batches(
        batches: Iterable[pa.RecordBatch], lookup: Lookup
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_size(batches, _SCORE_BATCH_BYTES):
            yield _score_batch(batch, stats, lookup, prior_weight)

    filter_bytes = model.slices.agg(F.sum(F.length("bits"))).first()[0] or 0
    if filter_bytes + 16 * stats.n_distinct > max_broadcast_bytes:
        return _score_by_shuffle(texts, model, score_batches)
    broadcast_model = broadcast_with_code(
        docs.sparkSession, _collect_model(model, filter_bytes)
    )
    return repartition_small_input(texts).mapInArrow(
        lambda batches: score_batches(batches, broadcast_model.value.lookup),
        _SCORE_SCHEMA,
    )


class _NgramCounts(NamedTuple):
    """In-memory counts for some or all of a model's slices."""

    ngrams: CountFilter
    words: np.ndarray
    word_counts: np.ndarray

    def lookup(
        self, keys: np.ndarray, is_word: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        exact_counts = np.zeros(len(keys), np.int64)
        if len(self.words):
            rows = np.minimum(
                np.searchsorted(self.words, keys[is_word]), len(self.words) - 1
            )
            exact_counts[is_word] = self.word_counts[rows] * (
                self.words[rows] == keys[is_word]
            )
        return self.ngrams.levels(keys), exact_counts


def _collect_model(model: BloomModel, filter_bytes: int) -> _NgramCounts:
    """Collect all slices into preallocated arrays on the driver, one partition at a time."""
    n_slices = model.totals.n_slices
    sizes = np.zeros((n_slices, 2), np.int64)
    sizes_df = model.slices.select("slice", F.length("bits"), F.length("words"))
    for slice_id, *lengths in sizes_df.collect():
        sizes[slice_id] = lengths
    filter_offsets = lengths_to_offsets(sizes[:, 0])
    word_offsets = lengths_to_offsets(sizes[:, 1] // 8)
    data = np.empty(filter_bytes, np.uint8)
    words = np.empty(word_offsets[-1], np.uint64)
    counts = np.empty(word_offsets[-1], np.int64)
    for row in model.slices.toLocalIterator():
        data[slice(*filter_offsets[row.slice : row.slice + 2])] = np.frombuffer(
            row.bits, np.uint8
        )
        word_range = slice(*word_offsets[row.slice : row.slice + 2])
        words[word_range] = np.frombuffer(row.words, np.uint64)
        counts[word_range] = np.frombuffer(row.counts, np.int64)
    return _NgramCounts(CountFilter(data, filter_offsets, 0, n_slices), words, counts)


def _score_by_shuffle(
    texts: DataFrame,
    model: BloomModel,
    score_batches: Callable[
        [Iterable[pa.RecordBatch], Lookup], Iterator[pa.RecordBatch]
    ],
) -> DataFrame:
    """Score blocks of documents by shuffling their distinct keys to the slices for lookup."""
    order = model.totals.order
    n_slices = model.totals.n_slices

    def build_requests(block: pa.Table) -> pa.Table:
        keys = np.unique(np.concatenate(_hash_ngrams(block["text"], order)[0]))
        slice_ids = hash_to_bucket(keys, n_slices)
        offsets = find_run_offsets(slice_ids)
        block_ids = pa.repeat(block["block"][0], len(offsets) - 1)
        packed_keys = to_binary_array(keys, offsets)
        return pa.table(
            {"block": block_ids, "slice": slice_ids[offsets[:-1]], "keys": packed_keys}
        )

    def probe_slice(
        key: tuple[pa.Scalar], requests: pa.Table, model_slice: pa.Table
    ) -> pa.Table:
        bits, (keys, offsets) = flatten(model_slice["bits"])[0], flatten(
            requests["keys"], np.uint64
        )
        counts = _NgramCounts(
            CountFilter(
                bits, lengths_to_offsets([len(bits)]), key[0].as_py(), n_slices
            ),
            flatten(model_slice["words"], np.uint64)[0],
            flatten(model_slice["counts"], np.int64)[0],
        )
        levels, exact_counts = counts.lookup(keys, np.ones(len(keys), bool))
        results = {
            "levels": to_binary_array(levels, offsets),
            "exact": to_binary_array(exact_counts, offsets),
        }
        return pa.table(
            {"block": requests["block"], "keys": requests["keys"], **results}
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        response_keys = flatten(responses["keys"], np.uint64)[0]
        levels = flatten(responses["levels"])[0]
        exact_counts = flatten(responses["exact"], np.int64)[0]
        sort_order = np.argsort(response_keys)

        def lookup(
            keys: np.ndarray, _is_word: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            rows = sort_order[np.searchsorted(response_keys, keys, sorter=sort_order)]
            return levels[rows], exact_counts[rows]

        return pa.Table.from_batches(score_batches(block.to_batches(), lookup))

    n_blocks = estimate_num_partitions(texts, _COUNT_BATCH_BYTES)
    block_id = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(n_blocks))
    blocks_df = materialize(texts.withColumn("block", block_id))
    requests_df = blocks_df.groupBy("block").applyInArrow(
        build_requests, "block long, slice long, keys binary"
    )
    by_slice = requests_df.groupBy("slice").cogroup(model.slices.groupBy("slice"))
    responses_df = by_slice.applyInArrow(
        probe_slice, "block long, keys binary, levels binary, exact binary"
    )
    by_block = blocks_df.groupBy("block").cogroup(
        materialize(responses_df).groupBy("block")
    )
    return by_block.applyInArrow(score_block, _SCORE_SCHEMA)


def _hash_ngrams(
    texts: pa.Array | pa.ChunkedArray, order: int
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the hashes of the n-grams ending at each token, by length, and per-text token offsets.

    The first word of each text uses an end token as its context.
    """
    words, offsets = word_hashes(texts)
    ngrams = [np.insert(words, offsets[1:], _END_TOKEN)]
    for _ in range(1, order):
        ngrams.append(extend_ngram_hashes(np.roll(ngrams[-1], 1), ngrams[0]))
    return ngrams, offsets + np.arange(len(offsets))


def _has_context(doc_offsets: np.ndarray, length: int) -> np.ndarray | slice:
    """Select the tokens whose n-gram of this length does not extend into the previous document."""
    if length <= 2:
        return slice(None)
    return (
        np.arange(doc_offsets[-1]) - doc_offsets[offsets_to_parent_indices(doc_offsets)]
        >= length - 2
    )


def _sum_counts(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    keys = flatten(partial_counts["keys"], np.uint64)[0]
    counts = flatten(partial_counts["counts"], np.int32)[0]
    sort_order = np.argsort(keys)
    run_offsets = find_run_offsets(keys := keys[sort_order])
    return keys[run_offsets[:-1]], np.diff(
        lengths_to_offsets(counts[sort_order])[run_offsets]
    )


def _score_batch(
    batch: pa.RecordBatch, stats: ModelStats, lookup: Lookup, prior_weight: float
) -> pa.RecordBatch:
    ngrams, doc_offsets = _hash_ngrams(batch["text"], stats.order)
    keys, key_indices = np.unique(np.concatenate(ngrams), return_inverse=True)
    word_indices, *higher_order_indices = key_indices.reshape(stats.order, -1)
    is_word = np.zeros(len(keys), bool)
    is_word[word_indices] = True
    levels, exact_counts = lookup(keys, is_word)

    smoothed_total = stats.n_tokens + _SMOOTHING_COUNT * (stats.n_distinct + 1)
    counts = expected_counts(levels[word_indices])
    probability = np.minimum((counts + _SMOOTHING_COUNT) / smoothed_total, 1)
    for length, ngram_indices in enumerate(higher_order_indices, 2):
        context_counts = np.roll(counts, 1)
        # An n-gram's count cannot exceed its sub-n-grams'. Capping it removes many false positives.
        counts = np.minimum(
            expected_counts(levels[ngram_indices]), np.minimum(context_counts, counts)
        )
        interpolated = (counts + prior_weight * probability) / (
            context_counts + prior_weight
        )
        has_context = _has_context(doc_offsets, length)
        probability[has_context] = interpolated[has_context]

    exact_counts = exact_counts[word_indices]
    starts = doc_offsets[:-1]
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(doc_offsets),
            "n_known": np.add.reduceat(exact_counts > 0, starts, dtype=np.int64),
            "base_score": np.add.reduceat(
                np.log10((exact_counts + _SMOOTHING_COUNT) / smoothed_total), starts
            ),
            "score": np.add.reduceat(np.log10(probability), starts),
        }
    )
