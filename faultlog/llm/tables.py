"""Corpus table schemas, table readers and tokenizer file paths."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from faultlog.runtime.jvm import HadoopPath

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "pages": "page_id bigint, url string, html string",
    "labels": "doc_id bigint, quality int, toxic int",
}

BYTE_BPE_FILE = "byte_bpe_50k.json"
SENTENCEPIECE_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet``."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def read_toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read toxicity labels as (``doc_id``, ``is_bad``); return no rows if ``labels`` is missing."""
    if not HadoopPath(spark, f"{data_dir}/labels.parquet").exists():
        return spark.range(0).selectExpr("id AS doc_id", "false AS is_bad")
    return read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic = 1 AS is_bad"
    )


def tokenizer_path(file_name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], file_name)
