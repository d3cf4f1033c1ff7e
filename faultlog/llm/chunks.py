"""Chunked tokenization: split texts at safe token boundaries and encode each unique chunk once."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Iterator
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from faultlog.llm.arrays import to_binary_array, flatten, split_batches_by_size
from faultlog.llm.frames import broadcast_with_code
from faultlog.llm.words import hash_byte_ranges, is_ascii_space

Segmenter = Callable[[list[str]], pa.Array]

ID_LISTS = pa.list_(pa.int32())
BATCH_BYTES = 4 << 20

_LEARNED_BYTES = 20 << 20
_CHUNKS_PER_CALL = 1_000

# All whitespace characters, and the letters of the Unicode Latin blocks.
_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))
_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x250))))


def split_chunks(
    data: np.ndarray, offsets: np.ndarray, split_after: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts after the flagged bytes and return the chunks and per-text chunk offsets."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = split_after
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


def segment_chunks(chunks: pa.Array, segmenter: Segmenter) -> pa.Array:
    """Return the token ids of each chunk. Invalid UTF-8 is decoded as U+FFFD."""
    id_arrays = [pa.array([], ID_LISTS)]
    for start in range(0, len(chunks), _CHUNKS_PER_CALL):
        batch = chunks.slice(start, _CHUNKS_PER_CALL).to_numpy(zero_copy_only=False)
        id_arrays.append(segmenter([chunk.decode(errors="replace") for chunk in batch]))
    return pa.concat_arrays(id_arrays)


class ChunkCache:
    """Cache of token ids by chunk. Cache misses are added up to a fixed size limit.

    When broadcast, the cache and its added entries persist across tasks in the same worker.
    """

    def __init__(
        self, load_segmenter: Callable[[], Segmenter], preloaded: pa.Table | None = None
    ):
        self._load_segmenter = load_segmenter
        # Row 0 is a sentinel (empty chunk, maximum hash) that keeps every search in bounds.
        self._chunks = pa.array([b""])
        self._ids = pa.array([[]], ID_LISTS)
        self._sorted_hashes = np.array([2**64 - 1], np.uint64)
        self._rows = np.zeros(1, np.int32)
        self._room = _LEARNED_BYTES
        if preloaded is not None:
            chunks = preloaded["chunk"].combine_chunks().cast(pa.binary())
            self._ids = pa.concat_arrays(
                [self._ids, preloaded["ids"].combine_chunks().cast(ID_LISTS)]
            )
            self._index(chunks)

    def join(
        self, chunks: pa.Array, chunk_offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the chunks' concatenated token ids, and ``chunk_offsets`` as token offsets."""
        encoded = chunks.dictionary_encode()
        hashes = _hash_chunks(encoded.dictionary)
        sort_order = np.argsort(hashes)
        rows = np.empty(len(hashes), np.int32)
        rows[sort_order] = self._rows[
            np.searchsorted(self._sorted_hashes, hashes[sort_order])
        ]
        misses = pc.indices_nonzero(
            pc.not_equal(self._chunks.take(rows), encoded.dictionary)
        )
        rows[misses.to_numpy()] = len(self._chunks) + np.arange(len(misses))
        new_chunks = encoded.dictionary.take(misses)
        ids = pa.concat_arrays([self._ids, segment_chunks(new_chunks, self._segment)])
        if new_chunks.nbytes <= self._room:
            self._room -= new_chunks.nbytes
            self._ids = ids
            self._index(new_chunks)
        tokens = ids.take(rows).take(encoded.indices)
        return tokens.values.to_numpy(), tokens.offsets.to_numpy()[
            chunk_offsets
        ].astype(np.int64)

    @cached_property
    def _segment(self) -> Segmenter:
        return self._load_segmenter()

    def _index(self, chunks: pa.Array) -> None:
        hashes = _hash_chunks(chunks)
        sort_order = np.argsort(hashes)
        positions = np.searchsorted(self._sorted_hashes, hashes[sort_order])
        self._sorted_hashes = np.insert(
            self._sorted_hashes, positions, hashes[sort_order]
        )
        self._rows = np.insert(self._rows, positions, len(self._chunks) + sort_order)
        self._chunks = pa.concat_arrays([self._chunks, chunks])


def _hash_chunks(chunks: pa.Array) -> np.ndarray:
    data, offsets = flatten(chunks)
    return hash_byte_ranges(data, offsets[:-1], np.diff(offsets))


class ByteLevelEncoder:
    """Byte-level BPE encoder that produces the same ids as the ``tokenizers`` library.

    The tokenizer file is read on the driver and broadcast. Special tokens are not added, but any
    that appear literally in a text are encoded to their ids, matching the library's default.
    """

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        if not _splits_at_word_ends(json.loads(tokenizer_json)):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer.")
        self._table = broadcast_with_code(
            spark, ChunkCache(partial(_build_bpe_segmenter, tokenizer_json))
        )
        self._end_id = end_id

    def encode(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        """Yield each row's ``doc_id`` and the token ids of its ``text``, followed by ``end_id``."""
        for batch in split_batches_by_size(batches, BATCH_BYTES):
            data, offsets = flatten(batch["text"])
            ids, token_offsets = self._table.value.join(
                *split_chunks(data, offsets, _find_word_ends(data))
            )
            ids = np.insert(ids, token_offsets[1:], self._end_id)
            doc_ends = token_offsets[1:-1] + np.arange(1, len(batch))
            yield from zip(
                batch["doc_id"].to_pylist(), np.split(ids, doc_ends), strict=True
            )

    def encode_in_groups(
        self, batches: Iterable[pa.RecordBatch], target_tokens: int
    ) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
        """Yield groups of whole encoded documents, flushing on reaching ``target_tokens``."""
        doc_ids, documents, n_tokens = [], [], 0
        for doc_id, ids in self.encode(batches):
            doc_ids.append(doc_id)
            documents.append(ids)
            n_tokens += len(ids)
            if n_tokens >= target_tokens:
                yield doc_ids, documents
                doc_ids, documents, n_tokens = [], [], 0
        if documents:
            yield doc_ids, documents


def _find_word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of word ends, covering all bytes but the last.

    A word ends where a whitespace run starts, or where a period or comma follows a Latin letter.
    """
    is_end = is_ascii_space(data[1:])
    before_space = np.flatnonzero(is_end)
    is_end[before_space] = ~_matches_utf8_suffix(data, before_space, _WHITE_SPACE)
    before_punctuation = np.flatnonzero((data[1:] == ord(".")) | (data[1:] == ord(",")))
    is_end[before_punctuation] = _matches_utf8_suffix(
        data, before_punctuation, _LATIN_LETTERS
    )
    return is_end


def _matches_utf8_suffix(
    data: np.ndarray, positions: np.ndarray, characters: str
) -> np.ndarray:
    """Check if the two bytes ending at each position match any given character's UTF-8 suffix."""
    suffix_table = np.zeros((256, 256), bool)
    for *leading, last in (character.encode() for character in characters):
        suffix_table[leading[-1] if leading else slice(None), last] = True
    return suffix_table[data[positions - 1], data[positions]]


def _build_bpe_segmenter(tokenizer_json: str) -> Segmenter:
    """Build a BPE segmenter that skips pre-tokenization for chunks that are a single Latin word."""
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    apply_merges = tokenizer.model.tokenize
    byte_symbol_table = {
        ord(char): pre_tokenize(char)[0][0] for char in f" {_LATIN_LETTERS}"
    }
    is_word = re.compile(f" ?[{_LATIN_LETTERS}]+").fullmatch

    def encode_chunk(chunk: str) -> list[int]:
        if is_word(chunk):
            return [
                token.id for token in apply_merges(chunk.translate(byte_symbol_table))
            ]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return lambda chunks: pa.array(list(map(encode_chunk, chunks)), ID_LISTS)


def _splits_at_word_ends(config: dict) -> bool:
    """Check that the tokenizer never merges across word ends or modifies the input bytes."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    plain_added_tokens = all(
        re.fullmatch(r"[<\[][^\s.,]+", token["content"])
        and not (token["lstrip"] or token["rstrip"])
        for token in config["added_tokens"]
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and plain_added_tokens
    )
