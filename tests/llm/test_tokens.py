"""Check token IDs from token stores, SentencePiece and packing against the tokenizer libraries."""

from __future__ import annotations

import subprocess
import sys
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultlog.llm import chunks
from faultlog.llm.grammar import compress
from faultlog.llm.packing import (
    attention_cost,
    balance_steps,
    pack_documents,
    pack_tiers,
)
from faultlog.llm.sentence_pieces import decode_documents, encode_documents
from faultlog.llm.tables import BYTE_BPE_FILE, SENTENCEPIECE_FILE, tokenizer_path
from faultlog.llm.token_store import read_documents, read_range, write_token_store
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    sort_rows,
)

ROWS = [
    *make_edge_case_rows(),
    *((100 + n, make_random_text(n, 7 * n)) for n in range(60)),
]


@pytest.fixture(scope="module")
def bpe_file() -> str:
    return tokenizer_path(BYTE_BPE_FILE)


@pytest.fixture(scope="module")
def bpe_ids(bpe_file):
    tokenizer = Tokenizer.from_file(bpe_file)
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(data: bytes) -> list[int]:
    return np.frombuffer(data, "<u4").tolist()


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=300), st.integers(2, 4), st.data()
)
def test_grammar_compression_round_trips_any_range(ids, min_count, data):
    grammar = compress(np.array(ids), min_count)
    start = data.draw(st.integers(0, len(ids)))
    stop = data.draw(st.integers(start, len(ids)))
    assert grammar.expand(0, len(ids)).tolist() == ids
    assert grammar.expand(start, stop).tolist() == ids[start:stop]


@pytest.mark.parametrize("ids", [[7] * 4096, list(range(500)) * 8])
def test_repetitive_input_compresses_to_few_symbols(ids):
    assert len(compress(np.array(ids), min_count=2).sequence) <= 8


@pytest.mark.parametrize("room", [0, 1 << 20])
def test_chunks_split_only_at_token_boundaries(
    spark, bpe_file, bpe_ids, monkeypatch, room
):
    monkeypatch.setattr(chunks, "_LEARNED_BYTES", room)
    texts = [f"a{c}  b {c}\n\n{c}'s, {c}. it.'s{c}" for c in map(chr, range(0x3100))]
    batch = pa.record_batch(
        {"doc_id": range(len(texts)), "text": pa.array(texts, pa.binary())}
    )
    encoded = chunks.ByteLevelEncoder(spark, bpe_file, 9).encode(
        [batch, batch.slice(5, 300)]
    )
    expected = [[*bpe_ids(text), 9] for text in texts + texts[5:305]]
    assert [ids.tolist() for _, ids in encoded] == expected


def test_broadcast_table_unpickles_without_package_installed(spark, bpe_file):
    encoder = chunks.ByteLevelEncoder(spark, bpe_file, 0)
    script = "import pickle, sys; sys.modules['faultlog'] = None; pickle.load(sys.stdin.buffer)"
    with open(encoder._table._path, "rb") as pickle_file:
        subprocess.run([sys.executable, "-c", script], stdin=pickle_file, check=True)


def test_rejects_tokenizer_that_alters_text(spark):
    with pytest.raises(ValueError, match="not a plain byte-level"):
        chunks.ByteLevelEncoder(spark, tokenizer_path("word_bpe_49k.json"), 0)


def test_token_store_full_and_range_reads_follow_doc_id_order(
    spark, tmp_path, bpe_file, bpe_ids
):
    session, path = spark.newSession(), str(tmp_path)
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    write_token_store(
        make_documents_df(session, ROWS[::-1]), path, bpe_file, 0, shard_tokens=2_000
    )

    sorted_rows = sorted(ROWS, key=lambda row: -1 if row[0] is None else row[0])
    expected = [[*bpe_ids(text), 0] for _, text in sorted_rows]
    stored = read_documents(session, path).orderBy("start").collect()
    assert [row.doc_id for row in stored] == [doc_id for doc_id, _ in sorted_rows]
    assert [unpack_token_ids(row.ids) for row in stored] == expected
    assert [row.start + row.n_tokens for row in stored] == list(
        accumulate(map(len, expected))
    )

    stream = [token for ids in expected for token in ids]
    for start, stop in [(3, 4), (len(stream) - 9_000, len(stream) + 5), (8, 8)]:
        range_rows = read_range(session, path, start, stop).orderBy("start").collect()
        assert (
            unpack_token_ids(b"".join(row.ids for row in range_rows))
            == stream[start:stop]
        )


@pytest.mark.parametrize("max_table_bytes", [0, 2_000, 1 << 20])
def test_sentencepiece_encode_and_decode_match_library(spark, max_table_bytes):
    model_file = tokenizer_path(SENTENCEPIECE_FILE)
    tokenizer = SentencePieceProcessor(model_file=model_file)
    expected = [(doc_id, tokenizer.encode(text or "")) for doc_id, text in ROWS]
    expected = [
        (doc_id, ids, tokenizer.decode(ids) if ids else "") for doc_id, ids in expected
    ]
    encoded = encode_documents(
        make_documents_df(spark, ROWS), model_file, True, max_table_bytes
    )
    assert sort_rows(encoded.collect()) == sort_rows(expected)
    decoded = decode_documents(encoded, model_file).collect()
    assert sort_rows(decoded) == sort_rows(
        (doc_id, text) for doc_id, _, text in expected
    )


def test_packing_emits_each_token_once_and_fills_sequences(spark, bpe_file, bpe_ids):
    segments = pack_documents(
        make_documents_df(spark, ROWS), bpe_file, end_id=1
    ).collect()
    packed_tokens = Counter(
        (segment.doc_id, segment.doc_tokens, *token)
        for segment in segments
        for token in enumerate(unpack_token_ids(segment.ids), segment.start)
    )
    encoded = [(doc_id, [*bpe_ids(text), 1]) for doc_id, text in ROWS]
    expected = ((i, len(ids), *token) for i, ids in encoded for token in enumerate(ids))
    assert packed_tokens == Counter(expected)

    sequence_lengths = defaultdict(int)
    for segment in sorted(segments, key=lambda segment: segment.offset):
        assert segment.offset == sequence_lengths[segment.sequence_id, segment.context]
        sequence_lengths[segment.sequence_id, segment.context] += segment.length
    assert all(length <= context for (_, context), length in sequence_lengths.items())
    assert (
        sum(length < context for (_, context), length in sequence_lengths.items()) <= 1
    )


def test_sequence_ids_stay_unique_after_coalesce(spark, bpe_file):
    docs = spark.createDataFrame(
        [(n, "a") for n in range(40)], "doc_id long, text string"
    )
    segments = (
        pack_documents(docs.repartition(4), bpe_file, end_id=1).coalesce(1).collect()
    )
    assert len({(segment.sequence_id, segment.offset) for segment in segments}) == 40


def test_packing_is_independent_of_row_order_within_partition(spark, bpe_file):
    rows = [(n % 20, make_random_text(n, 40 + n % 3)) for n in range(60)]

    def pack_rows(input_rows):
        docs = spark.createDataFrame(input_rows, "doc_id long, text string").coalesce(1)
        return sort_rows(
            pack_documents(docs, bpe_file, end_id=1, pool_tokens=2_000).collect()
        )

    assert pack_rows(rows) == pack_rows(rows[::-1])


def test_assigns_tiers_by_length_and_fills_gaps_with_short_documents():
    windows_by_tier = pack_tiers([20, 12, 7, 4, 3, 1, 1], tiers=(4, 8, 16))
    lengths = {
        tier: [[s.length for s in window] for window in windows]
        for tier, windows in windows_by_tier.items()
    }
    assert lengths == {16: [[16], [12, 4]], 8: [[7, 1]], 4: [[4], [3, 1]]}


def test_balances_tokens_and_attention_cost_across_ranks():
    windows = pack_tiers(
        np.random.default_rng(0).integers(1, 256, 2_000).tolist(), [256]
    )[256]
    *full_steps, _ = balance_steps(windows, ranks=4, per_rank=4)
    for step in full_steps:
        assert Counter(rank for rank, _ in step) == dict.fromkeys(range(4), 4)
        costs = [
            sum(attention_cost(w) for rank, w in step if rank == i) for i in range(4)
        ]
        assert max(costs) <= 1.1 * min(costs)


def test_empty_input_returns_no_rows(spark, tmp_path, bpe_file):
    empty_df = make_documents_df(spark, [])
    write_token_store(empty_df, str(tmp_path), bpe_file, 0)
    assert read_documents(spark, str(tmp_path)).isEmpty()
    assert encode_documents(empty_df, tokenizer_path(SENTENCEPIECE_FILE)).isEmpty()
    assert pack_documents(empty_df, bpe_file, 1).isEmpty()
