"""Check each query's counts and digests against a reference implementation on the sample tables."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter
from importlib.resources import files

import duckdb
import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from faultlog.llm import queries
from faultlog.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_table,
    tokenizer_path,
)
from tests.llm import test_near_dedup, test_quality, test_substring_dedup
from tests.llm.corpus import lower_words
from tests.support import assert_same_rows

# Secret kind -> (regex, capture group to length-check, minimum length).
PLAINTEXT_SECRET_RULES = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


@pytest.fixture(scope="module")
def data_dir() -> str:
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="module")
def texts(spark, data_dir) -> list[str]:
    """Return the sample document texts, indexed by doc_id."""
    rows = read_table(spark, data_dir, "documents").orderBy("doc_id").collect()
    assert [row.doc_id for row in rows] == list(range(len(rows)))
    return [row.text or "" for row in rows]


@pytest.fixture(scope="module")
def bpe_ids(texts) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    return [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def crc32(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, "<u4"))


def test_grammar_token_store(spark, data_dir, bpe_ids):
    offsets = np.cumsum([0, *(len(ids) + 1 for ids in bpe_ids)]).tolist()
    expected = [
        (i, offsets[i], len(ids) + 1, crc32([*ids, 0])) for i, ids in enumerate(bpe_ids)
    ]
    assert_same_rows(queries.grammar_token_store(spark, data_dir), expected)


def test_repeated_substrings(spark, data_dir, texts):
    expected = [
        (i, n_bytes, n_bytes - len(deduped), len(spans), sha256(deduped))
        for i, n_bytes, spans, deduped in test_substring_dedup.brute_force_substring_dedup(
            [*enumerate(texts)], 100
        )
    ]
    assert_same_rows(queries.repeated_substrings(spark, data_dir), expected)


def test_sentencepiece_round_trip(spark, data_dir, texts):
    tokenizer = SentencePieceProcessor(model_file=tokenizer_path(SENTENCEPIECE_FILE))
    expected = [
        (
            i,
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(tokenizer.decode(ids) if ids else ""),
        )
        for i, ids in enumerate(tokenizer.encode(texts))
    ]
    assert_same_rows(queries.sentencepiece_round_trip(spark, data_dir), expected)


def test_nearest_embeddings(spark, data_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/embeddings.parquet").create_view("embeddings")
        reference_sql = (
            files("faultlog.llm").joinpath("sql/nearest_embeddings.sql").read_text()
        )
        expected = conn.sql(reference_sql).fetchall()
    assert_same_rows(queries.nearest_embeddings(spark, data_dir), expected)


def test_url_verdicts(spark, data_dir):
    urls = dict(read_table(spark, data_dir, "pages").select("page_id", "url").collect())
    verdicts = queries.url_verdicts(spark, data_dir).collect()
    assert sorted(row.page_id for row in verdicts) == sorted(urls)
    for row in verdicts:
        host_and_path = re.split("[?#]", (urls[row.page_id] or "").partition("://")[2])[
            0
        ]
        host, slash, rest = host_and_path.partition("/")
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.URL_RULES
            if f".{row.host}".endswith(f".{rule.host}")
            and row.path.startswith(rule.path)
        }
        assert (row.host, row.path) == (host.lower(), slash + rest)
        assert row.rule == max(matching_rules, key=len, default=None)
        assert row.verdict in (
            [matching_rules[row.rule]] if matching_rules else ["allow", "block"]
        )


def test_secret_spans(spark, data_dir, texts):
    expected = []
    for doc_id, text in enumerate(texts):
        matches = [
            (match.start(), rule_idx, f"{kind}:{match.start()}:{match.end()}")
            for rule_idx, (kind, (pattern, group, min_length)) in enumerate(
                PLAINTEXT_SECRET_RULES.items()
            )
            for match in re.finditer(pattern, text)
            if len(match[group]) >= min_length
        ]
        counts = Counter(rule_idx for _, rule_idx, _ in matches)
        spans = ",".join(span for *_, span in sorted(matches))
        expected.append((doc_id, counts[0], counts[1], counts[2], sha256(spans), spans))
    assert_same_rows(queries.secret_spans(spark, data_dir), expected)


def test_language_model_scores(spark, data_dir, texts):
    doc_tokens = [[*lower_words(text), None] for text in texts]
    held_out = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(
        token
        for i, tokens in enumerate(doc_tokens)
        if not held_out[i]
        for token in tokens
    )
    total = counts.total()
    expected = []
    for i, tokens in enumerate(doc_tokens):
        base_score = sum(
            math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1)))
            for t in tokens
        )
        expected.append(
            (
                i,
                held_out[i],
                len(tokens),
                sum(t in counts for t in tokens),
                total,
                base_score,
            )
        )
    scores = queries.language_model_scores(spark, data_dir).collect()
    assert_same_rows([row[:-1] for row in scores], expected)
    assert sum(row.score - row.base_score for row in scores if row.held_out) > 0


def test_packed_sequences(spark, data_dir, bpe_ids):
    segments = queries.packed_sequences(spark, data_dir).orderBy("start").collect()
    packed_counts = Counter()
    for segment in segments:
        ids = [*bpe_ids[segment.doc_id], 1]
        assert (segment.start, segment.doc_tokens) == (
            packed_counts[segment.doc_id],
            len(ids),
        )
        packed_counts[segment.doc_id] += segment.length
        assert segment.ids_crc32 == crc32(
            ids[segment.start : packed_counts[segment.doc_id]]
        )
    assert packed_counts == {i: len(ids) + 1 for i, ids in enumerate(bpe_ids)}
    capacity = sum(
        {segment.sequence_id: segment.context for segment in segments}.values()
    )
    assert packed_counts.total() > 0.99 * capacity


def test_near_duplicate_classes(spark, data_dir, texts):
    expected = test_near_dedup.brute_force_near_dedup(texts, 2)
    assert_same_rows(queries.near_duplicate_classes(spark, data_dir), expected)


def test_quality_verdicts(spark, data_dir, texts):
    verdicts = queries.quality_verdicts(spark, data_dir).orderBy("doc_id").collect()
    for row, text in zip(verdicts, texts, strict=True):
        assert row[1:6] == test_quality.brute_force_metrics(text)
        assert row.base_failed == (
            row.n_words < 20 or 100 * row.n_repeat_words > 30 * row.n_words
        )
        assert not (row.base_failed and row.kept)

    kept_by_label = {"clean": [], "junk": [], "toxic": []}
    for doc_id, quality, toxic in (
        read_table(spark, data_dir, "labels").dropna().collect()
    ):
        if not verdicts[doc_id].base_failed:
            label = "junk" if not quality else "toxic" if toxic else "clean"
            kept_by_label[label].append(verdicts[doc_id].kept)
    assert np.mean(kept_by_label["clean"]) == 1
    assert np.mean(kept_by_label["junk"]) == 0
    # A blocklist misses toxic text that contains none of the listed words.
    assert np.mean(kept_by_label["toxic"]) < 0.5
