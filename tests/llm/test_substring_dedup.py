"""Check the run-length index and substring deduplication against brute-force implementations."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faultlog.llm.run_length_index import RunLengthIndex
from faultlog.llm.substring_dedup import find_repeats, remove_repeats
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_random_text,
    sort_rows,
)

SHORT_TEXTS = st.lists(
    st.lists(st.sampled_from(b"ab\x00\xff"), max_size=40).map(bytes), min_size=1
)


def brute_force_substring_dedup(
    rows: list[tuple[int, str | None]], min_length: int
) -> list[tuple]:
    seen, results = set(), []
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if data[start : start + min_length] in seen:
                duplicate_mask[start : start + min_length] = b"\1" * min_length
            seen.add(data[start : start + min_length])
        spans = [match.span() for match in re.finditer(b"\1+", duplicate_mask)]
        deduped = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results.append((doc_id, len(data), spans, deduped))
    return results


def run_substring_dedup(docs, *args) -> list[tuple]:
    rows = find_repeats(docs, *args).collect()
    return sort_rows(
        (r.doc_id, r.n_bytes, list(map(tuple, r.spans)), bytes(r.kept)) for r in rows
    )


@settings(max_examples=150, deadline=None)
@given(st.lists(st.tuples(SHORT_TEXTS, SHORT_TEXTS), min_size=1, max_size=3))
def test_matching_statistics_return_longest_match_within_collection(collections):
    texts = [(n, text) for n, (corpus, _) in enumerate(collections) for text in corpus]
    patterns = [
        (n, corpus[0] + suffix)
        for n, (corpus, suffixes) in enumerate(collections)
        for suffix in suffixes
    ]
    expected = [
        max(
            length
            for length in range(len(pattern) - start + 1)
            if any(
                pattern[start : start + length] in text for text in collections[n][0]
            )
        )
        for n, pattern in patterns
        for start in range(len(pattern))
    ]

    def to_columns(rows):
        return pa.array([text for _, text in rows], pa.binary()), np.array(
            [n for n, _ in rows]
        )

    index = RunLengthIndex(*to_columns(texts))
    assert index.matching_statistics(*to_columns(patterns)).tolist() == expected
    meets_min_length = (
        index.matching_statistics(*to_columns(patterns), min_length=6) >= 6
    )
    assert meets_min_length.tolist() == [length >= 6 for length in expected]


def test_duplicate_texts_do_not_increase_run_count():
    single, duplicated = (
        pa.array([make_random_text(1, 20).encode()] * n) for n in (1, 50)
    )
    assert (
        RunLengthIndex(duplicated, np.zeros(50)).n_runs
        == RunLengthIndex(single, np.zeros(1)).n_runs
    )


@pytest.mark.parametrize("max_group", [4, 512])
def test_removes_exactly_the_duplicate_bytes(spark, max_group):
    passage = make_random_text(1, 60)
    line = make_random_text(2, 9)
    texts = [
        *EDGE_CASE_TEXTS,
        *[make_random_text(3, 100)] * 5,
        *(
            f"{make_random_text(n, 30)} {passage[n % 7 :]} {make_random_text(-n, n % 20)}"
            for n in range(10, 50)
        ),
        *(
            f"{make_random_text(n, 15)} {line} {make_random_text(n + 900, 15)}"
            for n in range(50, 90)
        ),
        *(
            "<" + passage.encode()[:size].decode(errors="ignore") + ">"
            for size in (98, 99, 100)
        ),
        "la " * 500,
        make_random_text(4, 40) * 3,
        EDGE_CASE_TEXTS[-1][20_000:90_000],
    ]
    rows = list(enumerate(texts, -5))
    random.Random(0).shuffle(rows)
    assert run_substring_dedup(
        make_documents_df(spark, rows), 100, max_group
    ) == sort_rows(brute_force_substring_dedup(rows, 100))


def test_finds_all_repeats_in_low_entropy_text(spark):
    rng = random.Random(1)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(150)]
    assert run_substring_dedup(make_documents_df(spark, rows), 12, 40) == sort_rows(
        brute_force_substring_dedup(rows, 12)
    )


def test_treats_duplicate_rows_as_one_document_and_keeps_null_ids(spark):
    text = "".join(map(str, range(100)))
    unchanged = (len(text), [], text.encode())
    removed = (len(text), [(0, len(text))], b"")
    rows = [(None, text), (1, text), (1, text), (2, text), (2, text), (2, "other")]
    expected = [
        (None, *unchanged),
        *[(1, *unchanged), (2, *removed)] * 2,
        (2, 5, [], b"other"),
    ]
    assert run_substring_dedup(make_documents_df(spark, rows)) == sort_rows(expected)


def test_dedup_preserves_multibyte_characters_nulls_and_other_columns(spark):
    shared = "".join(map(str, range(100)))
    docs = make_documents_df(
        spark, [(1, f"ä{shared}é"), (2, f"Ĥ{shared}è"), (3, None), (4, shared)]
    )
    expected = [(1, f"ä{shared}é"), (2, "Ĥè"), (3, None), (4, "")]
    deduped_df = remove_repeats(docs)
    assert deduped_df.columns == docs.columns
    assert sort_rows(deduped_df.collect()) == [
        (*row, *CLASHING_COLUMNS) for row in expected
    ]


def test_empty_input_returns_no_rows(spark):
    assert run_substring_dedup(make_documents_df(spark, [])) == []
