"""Cause inference for error lines without a fault code, trained on lines that have one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faultlog.functions.log_format import STANDARD_FORMAT, LogFormat
from faultlog.operators.events import filter_timestamped_lines
from faultlog.operators.lookup import join_lookup
from faultlog.runtime.scratch import materialize

# A message's features are its hash (prefixed with "=", for exact matches), its bigrams, its
# unigrams, and an empty fallback feature shared by all messages.
_NGRAM_FEATURES_EXPR = """explode(array_distinct(concat(
    array('=' || wording_id, ''),
    words,
    zip_with(words, slice(words, 2, size(words)), (word, next) -> concat_ws(' ', word, next))
))) AS clue"""


def infer_missing_causes(
    lines: DataFrame, log_format: LogFormat = STANDARD_FORMAT
) -> DataFrame:
    """Suggest a cause and a confidence from 0 to 1 for each timestamped error line without a code.

    A normalized message that exactly matches labelled lines gets their most frequent code. Other
    messages use their most predictive unigram or bigram. Only the top code is kept per feature, so
    the cost scales with the number of distinct messages rather than with messages times causes.
    """
    stripped = F.regexp_replace(log_format.message(), log_format.code_pattern, " ")
    normalized = F.lower(F.trim(F.regexp_replace(stripped, "[^A-Za-z]+", " ")))
    errors = materialize(
        filter_timestamped_lines(lines.filter(log_format.reports_error()), log_format)
        .select(
            "seq",
            "machine_id",
            log_format.code().alias("cause"),
            normalized.alias("wording"),
        )
        .distinct()
    )
    labelled = errors.filter("cause IS NOT NULL").groupBy("wording", "cause").count()
    feature_causes = (
        _explode_ngram_features(labelled)
        .groupBy("clue", "cause")
        .agg(F.expr("sum(count) AS n"))
        .groupBy("clue")
        .agg(
            F.expr("min_by(cause, struct(-n, cause)) AS suggested_cause"),
            F.expr("max(n) / (sum(n) + 1) AS confidence"),
        )
    )
    unlabelled = errors.filter("cause IS NULL").withColumn(
        "wording_id", _wording_hash()
    )
    suggestions = (
        join_lookup(
            _explode_ngram_features(unlabelled.select("wording").distinct()),
            feature_causes,
            ["clue"],
        )
        .groupBy("wording_id")
        .agg(
            F.expr(
                "max(struct(startswith(clue, '='), confidence, suggested_cause)) AS best"
            )
        )
    )
    return join_lookup(unlabelled, suggestions, ["wording_id"], "left").select(
        "seq", "machine_id", "best.suggested_cause", "best.confidence"
    )


def _wording_hash() -> Column:
    """Hash ``wording`` so exploded feature rows carry a fixed-size key instead of the full text."""
    return F.md5("wording")


def _explode_ngram_features(df: DataFrame) -> DataFrame:
    tokenized = df.withColumns(
        {"wording_id": _wording_hash(), "words": F.split("wording", " ")}
    )
    return tokenized.selectExpr("*", _NGRAM_FEATURES_EXPR).drop("wording", "words")
