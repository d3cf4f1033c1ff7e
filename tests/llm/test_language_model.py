"""Tests for count filter error rates and language model scoring."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from faultlog.llm.count_filter import CountFilter, build_slice, expected_counts
from faultlog.llm.language_model import score_documents, train
from tests.llm.corpus import (
    make_documents_df,
    lower_words,
    make_edge_case_rows,
    make_random_text,
    sort_rows,
)


def test_count_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(0, 2**64, (2, 20_000), np.uint64)
    counts = rng.zipf(1.7, len(keys))
    bits = np.frombuffer(build_slice(keys, counts), np.uint8)
    count_filter = CountFilter(bits, np.array([0, len(bits)]), 0, 1)
    errors = count_filter.levels(keys) - np.array(
        [count.bit_length() for count in counts.tolist()]
    )
    assert errors.min() == 0
    assert (errors > 0).mean() < 0.02
    assert (count_filter.levels(absent_keys) > 0).mean() < 0.02
    assert expected_counts(np.arange(4)).tolist() == [0, 1, 2.5, 5.5]


def test_baseline_is_exact_and_scores_match_with_and_without_broadcast(spark):
    train_rows = [*make_edge_case_rows(), (50, "y" * 70 + "a One ONE É")]
    rows = [
        *train_rows,
        (51, "y" * 70 + "b one é unseen"),
        (52, make_random_text(9, 300)),
    ]
    model = train(make_documents_df(spark, train_rows), order=3)
    docs = make_documents_df(spark, rows)
    scores = sort_rows(score_documents(docs, model).collect())
    assert (
        sort_rows(score_documents(docs, model, max_broadcast_bytes=0).collect())
        == scores
    )

    counts = Counter(
        token for _, text in train_rows for token in [*lower_words(text), None]
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert model.totals.n_tokens == counts.total()
    for (doc_id, text), (*exact_fields, base_score, score) in zip(
        sort_rows(rows), scores, strict=True
    ):
        token_counts = [counts[token] for token in [*lower_words(text), None]]
        assert exact_fields == [doc_id, len(token_counts), sum(map(bool, token_counts))]
        assert base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in token_counts)
        )
        assert -math.inf < score < 0


def test_held_out_text_scores_higher_than_baseline_and_shuffled_text(spark):
    rng = random.Random(0)
    phrases = [make_random_text(seed, 6) for seed in range(30)]
    fluent_text, *train_texts = (
        " ".join(rng.choices(phrases, k=40)) for _ in range(300)
    )
    shuffled_text = " ".join(rng.sample(fluent_text.split(), 240))
    model = train(make_documents_df(spark, enumerate(train_texts)))
    held_out = make_documents_df(spark, enumerate([fluent_text, shuffled_text]))
    fluent_row, shuffled_row = sorted(score_documents(held_out, model).collect())
    assert fluent_row.base_score == pytest.approx(shuffled_row.base_score)
    assert fluent_row.score > 0.6 * fluent_row.base_score
    assert fluent_row.score > 0.6 * shuffled_row.score


def test_empty_input_returns_no_rows_and_empty_model_scores_zero(spark):
    empty_df = make_documents_df(spark, [])
    model = train(empty_df)
    assert score_documents(empty_df, model).isEmpty()
    assert score_documents(make_documents_df(spark, [(1, "a b")]), model).collect() == [
        (1, 3, 0, 0.0, 0.0)
    ]
