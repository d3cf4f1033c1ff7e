"""Check that a learned word list rejects unlabelled abusive documents and keeps clean ones."""

from __future__ import annotations

import random

from faultlog.llm.quality import TextMetrics, filter_documents
from faultlog.llm.word_lists import (
    learn_word_list,
    build_rules_from_labels,
    build_word_list_rule,
)
from tests.llm.corpus import make_documents_df, make_edge_case_rows, make_random_text
from tests.support import frame

LABELS_SCHEMA = "doc_id long, is_bad boolean"

# Nonsense words used as placeholders for abusive terms.
ABUSIVE_WORDS = ["zorg", "grök", "snarf", "blét", "krump", "wexx"]
BLOCKLIST = frozenset(word.encode() for word in ABUSIVE_WORDS)


def make_abusive_text(seed: int) -> str:
    first, second = random.Random(seed).sample(ABUSIVE_WORDS, 2)
    return f"{make_random_text(seed, 30)} {first.capitalize()}! {make_random_text(seed + 5_000, 30)} {second},"


ROWS = [
    (n, make_abusive_text(n) if n % 5 == 0 else make_random_text(n, 60))
    for n in range(100, 700)
]
LABEL_ROWS = [(n, n % 5 == 0) for n in range(100, 500)]


def test_learned_rules_generalize_to_held_out_documents(spark):
    docs = make_documents_df(spark, ROWS)
    filtered_df = filter_documents(
        docs, build_rules_from_labels(docs, frame(spark, LABELS_SCHEMA, LABEL_ROWS))
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        n for n, _ in ROWS if n % 5
    ]


def test_near_duplicates_edge_cases_and_noisy_labels_add_no_words(spark):
    near_duplicates = [
        (n, f"{make_abusive_text(0)} copy{n}") for n in range(1_000, 1_300)
    ]
    docs = make_documents_df(spark, [*ROWS, *make_edge_case_rows(), *near_duplicates])
    noisy_labels = [
        (None, True),
        (101, None),
        (100, False),
        *((n, n < 6) for n in range(12)),
    ]
    labels = frame(
        spark,
        LABELS_SCHEMA,
        [*LABEL_ROWS, *noisy_labels, *((n, True) for n, _ in near_duplicates)],
    )
    assert learn_word_list(docs, labels) == BLOCKLIST


def test_respects_sample_and_word_list_size_limits(spark):
    docs = make_documents_df(spark, ROWS)
    labels = frame(spark, LABELS_SCHEMA, LABEL_ROWS)
    assert learn_word_list(docs, labels, max_labelled=3) == frozenset()
    truncated = learn_word_list(docs, labels, max_words=2)
    assert len(truncated) == 2 and truncated < BLOCKLIST


def test_allows_single_distinct_match_or_low_match_density():
    rejects = build_word_list_rule("abuse", BLOCKLIST).rejects
    assert rejects(TextMetrics(f"{make_random_text(1, 397)} zorg wexx".encode()))
    assert not rejects(TextMetrics(f"{make_random_text(1, 398)} zorg wexx".encode()))
    assert not rejects(
        TextMetrics(f"{make_random_text(1, 30)} zorg zorg zorg".encode())
    )


def test_empty_documents_or_labels_return_empty_word_list(spark):
    assert not learn_word_list(
        make_documents_df(spark, []), frame(spark, LABELS_SCHEMA, LABEL_ROWS)
    )
    assert not learn_word_list(
        make_documents_df(spark, ROWS), frame(spark, LABELS_SCHEMA, [])
    )
