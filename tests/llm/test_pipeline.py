"""End-to-end and per-stage tests for the corpus pipeline."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from faultlog.llm.tables import BYTE_BPE_FILE, SCHEMAS, tokenizer_path
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    sort_rows,
)
from tests.support import write_table


def run_pipeline(spark, data_dir, texts):
    rows = [(doc_id, text, "en", None, None) for doc_id, text in enumerate(texts)]
    write_table(data_dir / "documents.parquet", SCHEMAS["documents"], rows)
    return (
        corpus_pipeline.run(spark, str(data_dir)).orderBy("doc_id", "start").collect()
    )


def test_pipeline_filters_deduplicates_and_redacts_before_packing(spark, tmp_path):
    base_text = make_random_text(1, 300)
    shared_passage = make_random_text(2, 60)
    unique_text = make_random_text(3, 200)
    # The password is a dummy value for this test.
    texts = [
        f"{base_text} ({shared_passage})",
        None,
        "too short",
        f"{base_text} ({shared_passage})",
        f"Well, {base_text} ({shared_passage})",
        f"{unique_text} [{shared_passage}] password=Swordfish",
    ]
    tokens_by_doc: dict[int, list[int]] = {}
    for segment in run_pipeline(spark, tmp_path, texts):
        tokens_by_doc.setdefault(segment.doc_id, []).extend(
            np.frombuffer(segment.ids, "<u4").tolist()
        )
    tokenizer = Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))
    decoded_texts = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in tokens_by_doc.items()
    }
    assert decoded_texts == {0: texts[0], 5: f"{unique_text} [] [SECRET]"}


def test_empty_input_returns_no_sequences(spark, tmp_path):
    assert run_pipeline(spark, tmp_path, []) == []


@pytest.mark.parametrize("name", ["substring_dedup", "secret_scan"])
def test_rewrite_stages_preserve_edge_case_rows_and_recompute_n_chars(spark, name):
    docs = make_documents_df(spark, make_edge_case_rows()).withColumn(
        "n_chars", F.lit(-1)
    )
    rewritten = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    rows = rewritten.collect()
    assert rewritten.columns == docs.columns and len(rows) == len(make_edge_case_rows())
    assert all(
        row.n_chars == (None if row.text is None else len(row.text)) for row in rows
    )


def test_quality_stage_filters_edge_case_rows_by_text_only(spark, tmp_path):
    valid_rows = [
        (50, make_random_text(1, 50)),
        (50, make_random_text(1, 50)),
        (None, make_random_text(2, 50)),
    ]
    docs = make_documents_df(spark, [*make_edge_case_rows(), *valid_rows])
    actual = corpus_pipeline.keep_good_documents(spark, docs, str(tmp_path)).collect()
    long_text_row = len(EDGE_CASE_TEXTS) - 1, EDGE_CASE_TEXTS[-1]
    assert sort_rows(actual) == sort_rows(
        (*row, *CLASHING_COLUMNS) for row in [long_text_row, *valid_rows]
    )


def test_near_dedup_stage_preserves_edge_case_rows_and_drops_long_near_duplicate(spark):
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), (50, f"{EDGE_CASE_TEXTS[-1]} more"), (51, None)]
    )
    actual = corpus_pipeline.keep_one_of_each_group(spark, docs, "").collect()
    expected = [*make_edge_case_rows(), (51, None)]
    assert sort_rows(actual) == sort_rows((*row, *CLASHING_COLUMNS) for row in expected)


def test_packing_stage_ends_each_edge_case_row_with_one_eos_token(spark):
    segments = corpus_pipeline.pack_sequences(
        spark, make_documents_df(spark, make_edge_case_rows()), ""
    ).collect()
    last_segments = [
        segment
        for segment in segments
        if segment.start + segment.length == segment.doc_tokens
    ]
    last_tokens = (
        (segment.doc_id, int.from_bytes(segment.ids[-4:], "little"))
        for segment in last_segments
    )
    assert sort_rows(last_tokens) == sort_rows(
        (doc_id, 1) for doc_id, _ in make_edge_case_rows()
    )
