"""Quality rules, run as a cascade that short-circuits on the first rule to reject a document.

Each rule's cost and selectivity are measured on a sample, and the rules are ordered by rejections
per unit of cost. The order only affects performance: a document is kept if and only if no rule
rejects it.
"""

from __future__ import annotations

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cached_property
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.llm.frames import select_id_and_bytes, repartition_small_input

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 8

# Common abusive words in English.
INSULTS = frozenset(
    b"asshole bastard bitch clown cretin disgusting dumbass idiot idiots imbecile jerk loser "
    b"losers moron morons pathetic scum scumbag stupid trash worthless".split()
)

_UPPER_CASE = string.ascii_uppercase.encode()
_LOWER_CASE = string.ascii_lowercase.encode()
_PUNCTUATION = string.punctuation.encode()
_DIGITS = string.digits.encode()
_SPACES = string.whitespace.encode()
_UTF8_CONTINUATIONS = bytes(range(0x80, 0xC0))


class TextMetrics:
    """Lazily computed quality metrics over one document's UTF-8 bytes."""

    def __init__(self, data: bytes):
        self.data = data

    def count(self, byte_values: bytes) -> int:
        return len(self.data) - len(self.data.translate(None, byte_values))

    @cached_property
    def words(self) -> list[bytes]:
        return self.data.split()

    @cached_property
    def plain_words(self) -> list[bytes]:
        """The words with A-Z lowercased and ASCII punctuation removed."""
        return self.data.lower().translate(None, _PUNCTUATION).split()

    @cached_property
    def lines(self) -> list[bytes]:
        return [line for line in self.data.split(b"\n") if line.strip()]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        """The number of code points, excluding ASCII whitespace."""
        return len(self.data) - self.count(_SPACES + _UTF8_CONTINUATIONS)

    @cached_property
    def n_symbols(self) -> int:
        return self.count(SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """The number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """The number of words covered by any occurrence of a repeated word 8-gram."""
        if len(set(map(hash, self._windows()))) > self.n_words - WINDOW_WORDS:
            return 0
        counts = Counter(self._windows())
        n_covered = last_end = 0
        for end, window in enumerate(self._windows(), WINDOW_WORDS):
            if counts[window] > 1:
                n_covered += min(WINDOW_WORDS, end - last_end)
                last_end = end
        return n_covered

    def n_listed(self, word_list: frozenset[bytes]) -> int:
        """Count the words found in the lowercase ``word_list``, ignoring case and punctuation."""
        words = self.plain_words
        return (
            0
            if word_list.isdisjoint(words)
            else sum(word in word_list for word in words)
        )

    def _windows(self) -> Iterator[tuple[bytes, ...]]:
        return zip(
            *(self.words[offset:] for offset in range(WINDOW_WORDS)), strict=False
        )


class Rule(NamedTuple):
    name: str
    rejects: Callable[[TextMetrics], bool]


MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MAX_LISTED_SHARE = 0.005

RULES = (
    Rule("too_short", lambda t: t.n_words < MIN_WORDS),
    Rule(
        "repeated_phrases",
        lambda t: 100 * t.n_repeat_words > MAX_REPEAT_PERCENT * t.n_words,
    ),
    Rule("repeated_lines", lambda t: t.n_dup_lines > 0.5 * len(t.lines)),
    Rule(
        "dominant_word",
        lambda t: max(Counter(t.words).values(), default=0) > 0.3 * t.n_words,
    ),
    Rule(
        "stutter",
        lambda t: sum(map(operator.eq, t.words, t.words[1:])) > 0.3 * t.n_words,
    ),
    Rule("many_symbols", lambda t: t.n_symbols > 0.2 * t.n_words),
    Rule("few_letters", lambda t: t.count(_DIGITS + _PUNCTUATION) > 0.5 * t.word_chars),
    Rule(
        "shouting",
        lambda t: t.count(_UPPER_CASE) > t.count(_LOWER_CASE) + 0.1 * t.word_chars,
    ),
    Rule(
        "odd_word_length", lambda t: not 2 * t.n_words <= t.word_chars <= 15 * t.n_words
    ),
    Rule("abusive", lambda t: t.n_listed(INSULTS) > MAX_LISTED_SHARE * t.n_words),
)


def plan_cascade(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_rows: int = 1_000
) -> list[Rule]:
    """Order ``rules`` by profiling each on a sample of about ``sample_rows`` documents."""

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            profiles = [
                _profile_rules(metrics.data, rules)
                for metrics in _iter_text_metrics(batch)
            ]
            rejections = pa.array(
                [rejections for rejections, _ in profiles], pa.list_(pa.bool_())
            )
            costs = pa.array([costs for _, costs in profiles], pa.list_(pa.int64()))
            yield pa.record_batch({"verdicts": rejections, "costs": costs})

    sample = select_id_and_bytes(docs).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    profiles = sample.mapInArrow(
        profile_batches, "verdicts array<boolean>, costs array<long>"
    )
    total_costs = F.array(*(F.sum(F.col("costs")[i]) for i in range(len(rules))))
    outcomes = profiles.groupBy("verdicts").agg(F.count("*"), total_costs).collect()
    costs = [
        sum(group_costs[i] for _, _, group_costs in outcomes) for i in range(len(rules))
    ]
    order = order_rules_by_cost(
        costs, {tuple(rejections): n for rejections, n, _ in outcomes}
    )
    return [rules[i] for i in order]


def order_rules_by_cost(
    costs: Sequence[float], outcomes: dict[tuple[bool, ...], int]
) -> list[int]:
    """Order rules given their costs and the document count for each combination of rule results.

    Greedily picks the rule with the most rejections per unit of cost among the remaining
    documents, so a rule gets no credit for overlapping an earlier one. Ties go to the cheaper rule.
    """

    def rejections_per_cost(rule_index: int) -> float:
        return sum(
            n for rejections, n in outcomes.items() if rejections[rule_index]
        ) / max(costs[rule_index], 1)

    order = []
    remaining = sorted(range(len(costs)), key=costs.__getitem__)
    while remaining:
        best = max(remaining, key=rejections_per_cost)
        remaining.remove(best)
        order.append(best)
        outcomes = {
            rejections: n for rejections, n in outcomes.items() if not rejections[best]
        }
    return order


def evaluate_documents(
    docs: DataFrame, rules: Sequence[Rule] = RULES, measures: Sequence[str] = ()
) -> DataFrame:
    """Return each row's ``doc_id``, requested ``measures`` from ``TextMetrics`` and ``kept`` flag.

    A null text is treated as empty: its metrics are 0 and it is rejected as too short. Long texts
    are not truncated, and a metric exactly at its threshold passes. Every row is evaluated
    independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces empty output.
    """
    cascade = plan_cascade(docs, rules)
    result_schema = pa.schema(
        [*((name, pa.int64()) for name in measures), ("kept", pa.bool_())]
    )

    def evaluate_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [
                {"kept": _passes_rules(metrics, cascade)}
                | {name: getattr(metrics, name) for name in measures}
                for metrics in _iter_text_metrics(batch)
            ]
            yield pa.RecordBatch.from_pylist(rows, result_schema).add_column(
                0, "doc_id", batch["doc_id"]
            )

    columns = ["doc_id long", *(f"{name} long" for name in measures), "kept boolean"]
    return repartition_small_input(select_id_and_bytes(docs)).mapInArrow(
        evaluate_batches, ", ".join(columns)
    )


def filter_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that ``evaluate_documents`` would keep, with all their columns unchanged."""
    cascade = plan_cascade(docs, rules)

    def filter_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            passed = [
                _passes_rules(metrics, cascade) for metrics in _iter_text_metrics(batch)
            ]
            yield batch.filter(pa.array(passed, pa.bool_()))

    return repartition_small_input(docs).mapInArrow(filter_batches, docs.schema)


def _iter_text_metrics(batch: pa.RecordBatch) -> Iterator[TextMetrics]:
    return (
        TextMetrics(value.as_py() or b"")
        for value in batch["text"].cast(pa.large_binary())
    )


def _passes_rules(metrics: TextMetrics, cascade: Sequence[Rule]) -> bool:
    return not any(rule.rejects(metrics) for rule in cascade)


def _profile_rules(data: bytes, rules: Sequence[Rule]) -> tuple[list[bool], list[int]]:
    """Return each rule's rejection flag and CPU nanoseconds, without sharing cached metrics."""
    rejections, costs = [], []
    for rule in rules:
        start_ns = time.thread_time_ns()
        rejections.append(bool(rule.rejects(TextMetrics(data))))
        costs.append(time.thread_time_ns() - start_ns)
    return rejections, costs
