"""Pipeline that turns raw documents into packed training sequences.

Each stage reads the previous stage's output from Parquet on the cluster's shared storage, so a
lost executor only triggers recomputation within the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faultlog.llm.frames import materialize
from faultlog.llm.near_dedup import drop_near_duplicates
from faultlog.llm.packing import pack_documents
from faultlog.llm.quality import filter_documents
from faultlog.llm.secret_scan import redact_documents
from faultlog.llm.substring_dedup import remove_repeats
from faultlog.llm.tables import (
    BYTE_BPE_FILE,
    read_table,
    tokenizer_path,
    read_toxicity_labels,
)
from faultlog.llm.word_lists import build_rules_from_labels


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out documents that fail a quality rule, including null and empty documents.

    If ``sf_dir`` has a ``labels`` table, one rule checks for words typical of toxic documents.
    """
    return filter_documents(
        docs, build_rules_from_labels(docs, read_toxicity_labels(spark, sf_dir))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their word 5-grams, keeping the lowest id.

    Documents with no words or no id never match another document and are always retained.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeat occurrences of 100-byte substrings, preserving all rows and null texts."""
    return _recompute_n_chars(remove_repeats(docs))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask plaintext and encoded secrets with a placeholder, preserving all rows and null texts."""
    return _recompute_n_chars(redact_documents(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return segments of packed sequences (max 2048 tokens). Null or empty text yields only EOS."""
    segments = pack_documents(docs, tokenizer_path(BYTE_BPE_FILE), end_id=1)
    return segments.withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, pack) = STAGES
    for _, clean in cleaning_stages:
        docs = materialize(clean(spark, docs, sf_dir))
    return pack(spark, docs, sf_dir)


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long"))
