"""Tests for sketch similarity estimates and near-duplicate clustering against an all-pairs reference."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from faultlog.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from faultlog.llm.sketches import compute_sketches
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    lower_words,
    make_random_text,
    sort_rows,
)


def brute_force_near_dedup(texts: list[str | None], n_words: int) -> list[tuple]:
    shingles = [
        {
            tuple(words[i : i + n_words])
            for i in range(max(len(words) - n_words + 1, bool(words)))
        }
        for words in map(lower_words, texts)
    ]
    cluster_labels = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            labels_to_merge = cluster_labels[a], cluster_labels[b]
            cluster_labels = [
                min(labels_to_merge) if label in labels_to_merge else label
                for label in cluster_labels
            ]
    return sort_rows(
        (i, len(shingles[i]), label, i == label)
        for i, label in enumerate(cluster_labels)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize("size", [5, 50, 5_000])
def test_sketches_fill_every_bin_and_estimate_jaccard_similarity(size):
    elements = np.random.default_rng(size).integers(0, 2**63, size, np.uint64)
    sketches = compute_sketches(
        [elements, elements[: size * 4 // 5], elements[:1]], 240
    )
    assert (sketches < 2**64 - 1).all()
    assert (sketches[0] == sketches[1]).mean() == pytest.approx(0.8, abs=0.09)


@pytest.mark.parametrize(("n_words", "block_shingles"), [(2, 3_000), (5, 300_000)])
def test_clusters_match_brute_force(spark, n_words, block_shingles):
    edit_chain = [make_random_text(1, 120)]
    for step in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 10 // n_words))
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *edit_chain,
        *(
            apply_random_edits(make_random_text(2, 100), seed, seed % 8)
            for seed in range(120)
        ),
        *(
            f"{make_random_text(3, 60)} {make_random_text(seed, seed % 25)}"
            for seed in range(10, 70)
        ),
        *("ONE", "two\nwords", "a b c d e", "a b c d e f", "a b c d e f g h"),
    ]
    random.Random(0).shuffle(texts)
    docs = make_documents_df(spark, enumerate(texts))
    clusters = find_near_duplicates(docs, SimilarityConfig(n_words), block_shingles)
    assert sort_rows(clusters.collect()) == brute_force_near_dedup(texts, n_words)


def test_drop_near_duplicates_keeps_all_rows_and_columns_of_min_id(spark):
    text = make_random_text(1, 200)
    retained_rows = [(None, text), (1, text), (1, text), (4, None), (5, None), (6, "")]
    docs = make_documents_df(
        spark,
        [*retained_rows, (2, text), (2, text), (3, apply_random_edits(text, 0, 1))],
    )
    expected = sort_rows((*row, *CLASHING_COLUMNS) for row in retained_rows)
    assert sort_rows(drop_near_duplicates(docs).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).isEmpty()
