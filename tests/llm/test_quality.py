"""Tests for quality metrics and the rule cascade, whose order must affect only cost, not results."""

from __future__ import annotations

import random

import pytest

from faultlog.llm.quality import (
    RULES,
    Rule,
    TextMetrics,
    order_rules_by_cost,
    filter_documents,
    evaluate_documents,
    plan_cascade,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    sort_rows,
    words,
)

METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = make_random_text(1, 100)

# Synthetic low-quality texts, keyed by the rule that each should trigger.
LOW_QUALITY_TEXTS = {
    "too_short": make_random_text(1, 19),
    "repeated_phrases": f"{CLEAN_TEXT} {make_random_text(1, 20)}",
    "repeated_lines": CLEAN_TEXT + "\nread more" * 3 + "\nmenu" * 3,
    "dominant_word": CLEAN_TEXT.replace(" ", " buy "),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "many_symbols": CLEAN_TEXT.replace(" ", "# "),
    "few_letters": " ".join(map(str, range(1_000, 1_100))),
    "shouting": CLEAN_TEXT.upper(),
    "odd_word_length": " ".join(CLEAN_TEXT),
    "abusive": f"{CLEAN_TEXT} you Idiot, you stupid clown.",
}


def brute_force_metrics(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngram_starts: dict[tuple, list[int]] = {}
    for start in range(len(tokens) - 7):
        ngram_starts.setdefault(tuple(tokens[start : start + 8]), []).append(start)
    repeated_positions = {
        s + i
        for starts in ngram_starts.values()
        if len(starts) > 1
        for s in starts
        for i in range(8)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@pytest.mark.parametrize("rule", RULES, ids=lambda rule: rule.name)
def test_rule_rejects_low_quality_text_and_accepts_clean_text(rule):
    assert rule.rejects(TextMetrics(LOW_QUALITY_TEXTS[rule.name].encode()))
    assert not any(
        rule.rejects(TextMetrics(make_random_text(seed, 20 + seed).encode()))
        for seed in range(50)
    )


def test_metrics_and_filter_results_match_brute_force(spark):
    rng = random.Random(0)
    fuzz_texts = [
        "".join(rng.choices(["a ", "é| ", "\n", "a\r\n"], k=n))
        for n in range(0, 200, 4)
    ]
    rows = [
        *make_edge_case_rows(),
        *enumerate([CLEAN_TEXT, *LOW_QUALITY_TEXTS.values(), *fuzz_texts], 100),
    ]
    pass_flags = [
        not any(r.rejects(TextMetrics((text or "").encode())) for r in RULES)
        for _, text in rows
    ]
    docs = make_documents_df(spark, rows)
    labelled_rows = list(zip(rows, pass_flags, strict=True))

    evaluated = evaluate_documents(docs, measures=METRIC_COLUMNS).collect()
    assert sort_rows(evaluated) == sort_rows(
        (i, *brute_force_metrics(text), passed) for (i, text), passed in labelled_rows
    )
    expected = sort_rows(
        (*row, *CLASHING_COLUMNS) for row, passed in labelled_rows if passed
    )
    assert expected and sort_rows(filter_documents(docs).collect()) == expected


def test_rule_ordering_ignores_documents_rejected_by_earlier_rules():
    outcome_counts = {(True, True, False, False): 50, (False, False, True, False): 5}
    assert order_rules_by_cost([3, 2, 10, 1], outcome_counts) == [1, 2, 3, 0]


def test_plan_cascade_puts_cheap_selective_rules_first(spark):
    rules = [
        Rule("idle", lambda metrics: False),
        Rule("slow", lambda metrics: sum(range(200_000)) > 0 and metrics.data == b"a"),
        Rule("quick", lambda metrics: metrics.data == b"b"),
    ]
    cascade = plan_cascade(make_documents_df(spark, enumerate("ab" * 10)), rules)
    assert [rule.name for rule in cascade] == ["quick", "slow", "idle"]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_documents(make_documents_df(spark, [])).isEmpty()
