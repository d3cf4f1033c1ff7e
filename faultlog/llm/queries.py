"""Queries that run each corpus operator with production parameters on a directory of tables.

They report counts and digests instead of full token ids and texts, so that runs can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.llm import (
    language_model,
    near_dedup,
    packing,
    quality,
    secret_scan,
    sentence_pieces,
    substring_dedup,
    token_store,
    top_k,
    url_filter,
    word_lists,
)
from faultlog.llm.tables import (
    BYTE_BPE_FILE,
    SENTENCEPIECE_FILE,
    read_table,
    tokenizer_path,
    read_toxicity_labels,
)
from faultlog.runtime.scratch import create_scratch_folder

URL_RULES = (
    url_filter.UrlRule("allow", "com", "/"),
    url_filter.UrlRule("block", "example.com", "/en/"),
    url_filter.UrlRule("allow", "www.example.com", "/en/"),
    url_filter.UrlRule("block", "net", "/es/"),
    url_filter.UrlRule("block", "net", "/fr/"),
)


def grammar_token_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a compressed token store, then read back and checksum each one."""
    path = create_scratch_folder(spark, "tokens")
    docs = read_table(spark, data_dir, "documents")
    token_store.write_token_store(docs, path, tokenizer_path(BYTE_BPE_FILE), end_id=0)
    stored_docs = token_store.read_documents(spark, path)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by previously seen 100-byte substrings."""
    return substring_dedup.find_repeats(
        read_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sentencepiece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode every document and decode it again."""
    docs = read_table(spark, data_dir, "documents")
    model_file = tokenizer_path(SENTENCEPIECE_FILE)
    return sentence_pieces.encode_documents(docs, model_file, decode=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 neighbors by inner product for every 20th embedding, excluding itself."""
    vectors = top_k.quantize(read_table(spark, data_dir, "embeddings"))
    return top_k.top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to templates learned from weak labels."""
    pages = read_table(spark, data_dir, "pages")
    return url_filter.classify_urls(
        pages, url_filter.generate_weak_labels(pages), URL_RULES
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's plaintext secret counts and the spans of all detected secrets."""

    def count_secrets(kind: str) -> Column:
        return F.size(F.filter("plain", lambda secret: secret.kind == kind)).cast(
            "long"
        )

    def format_spans(secrets_col: str) -> Column:
        spans = F.transform(
            secrets_col, lambda s: F.concat_ws(":", s.kind, s.start, s.end)
        )
        return F.array_join(spans, ",")

    scanned = secret_scan.scan_documents(read_table(spark, data_dir, "documents"))
    plaintext_secrets = F.filter("secrets", lambda secret: secret.depth == 0)
    return scanned.withColumn("plain", plaintext_secrets).select(
        "doc_id",
        *(count_secrets(kind).alias(f"n_{kind}") for kind in secret_scan.DETECTORS),
        F.sha2(format_spans("plain"), 256).alias("base_sha256"),
        format_spans("secrets").alias("spans"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on a 90% split."""
    docs = read_table(spark, data_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string")) % 10).eqNullSafe(0)
    model = language_model.train(docs.filter(~held_out))
    train_tokens = F.lit(model.totals.n_tokens).cast("long")
    return language_model.score_documents(docs, model).select(
        *("doc_id", held_out.alias("held_out"), "n_tokens", "n_known"),
        *(train_tokens.alias("train_tokens"), "base_score", "score"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in packed sequences of 512, 1024 and 2048 tokens."""
    docs = read_table(spark, data_dir, "documents")
    return packing.pack_documents(docs, tokenizer_path(BYTE_BPE_FILE), end_id=1).select(
        *("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
        *("sequence_id", "offset", "context", "step_id", "rank"),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose word bigrams have a Jaccard similarity of at least 80%."""
    docs = read_table(spark, data_dir, "documents")
    return near_dedup.find_near_duplicates(
        docs, near_dedup.SimilarityConfig(shingle_words=2)
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's base metrics, whether it fails on those alone, and if it is kept."""
    metric_names = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    docs = read_table(spark, data_dir, "documents")
    rules = word_lists.build_rules_from_labels(
        docs, read_toxicity_labels(spark, data_dir)
    )
    results = quality.evaluate_documents(docs, rules, metric_names)
    too_short = F.col("n_words") < quality.MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > quality.MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return results.select(
        "doc_id", *metric_names, (too_short | repetitive).alias("base_failed"), "kept"
    )
