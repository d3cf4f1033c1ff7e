"""A quality rule whose word blocklist is learned from labelled documents.

A static blocklist covers abusive words in only one language. Labels identify the equivalent words
in the current corpus: those that occur almost exclusively in bad documents.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import repeat

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from faultlog.llm.arrays import split_batches_by_size
from faultlog.llm.frames import select_id_and_bytes
from faultlog.llm.quality import MAX_LISTED_SHARE, RULES, Rule, TextMetrics

_COUNT_BATCH_BYTES = 4 << 20
_MAX_WORD_BYTES = 64

# ``n`` counts the bad documents in which ``word`` follows ``before``. If ``before`` is null, it
# counts the good documents that contain ``word``.
_COUNT_SCHEMA = pa.schema({"word": pa.binary(), "before": pa.binary(), "n": pa.int64()})


def build_rules_from_labels(docs: DataFrame, labels: DataFrame) -> tuple[Rule, ...]:
    """Return the standard rules plus a rule for the blocklist from ``learn_word_list``."""
    return (
        *RULES,
        build_word_list_rule("learned_words", learn_word_list(docs, labels)),
    )


def build_word_list_rule(name: str, blocklist: frozenset[bytes]) -> Rule:
    """Build a rule that rejects texts with a high fraction of blocklisted words.

    At least two distinct words must match, since a single one may be a false positive.
    """

    def should_reject(metrics: TextMetrics) -> bool:
        has_multiple = len(blocklist.intersection(metrics.plain_words)) > 1
        return (
            has_multiple
            and metrics.n_listed(blocklist) > MAX_LISTED_SHARE * metrics.n_words
        )

    return Rule(name, should_reject)


def learn_word_list(
    docs: DataFrame,
    labels: DataFrame,
    max_labelled: int = 20_000,
    min_count: int = 4,
    min_purity: float = 0.9,
    max_words: int = 10_000,
) -> frozenset[bytes]:
    """Learn a word blocklist from ``docs`` and their ``labels`` (``doc_id``, ``is_bad``).

    The list is fitted on the full texts of at most ``max_labelled`` ids, sampled by hash. A word
    counts once per document, and across bad documents only once per preceding word, so duplicates
    of a bad document do not blocklist its ordinary words. A word qualifies if its bad count is at
    least ``min_count`` and at least ``min_purity`` of its total count. Returns the top
    ``max_words`` words by bad count.

    Null ids and labels are ignored, and an id with multiple labels is bad if any of them is true.
    Null text is treated as empty. Extra columns are ignored. Empty input gives an empty set.
    """
    doc_labels = (
        labels.groupBy("doc_id").agg(F.bool_or("is_bad").alias("is_bad")).dropna()
    )
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_labelled)
    labelled = select_id_and_bytes(docs).join(F.broadcast(sample), "doc_id")
    partial_counts = labelled.mapInArrow(_count_words, from_arrow_schema(_COUNT_SCHEMA))
    word_counts = partial_counts.groupBy("word").agg(
        F.expr("count(DISTINCT before) AS bad"),
        F.expr("sum(if(before IS NULL, n, 0)) AS good"),
    )
    n_bad, n_good = F.col("bad"), F.col("good")
    is_predictive = (n_bad >= min_count) & (n_bad >= min_purity * (n_bad + n_good))
    candidates = word_counts.where(
        is_predictive & (F.length("word") <= _MAX_WORD_BYTES)
    )
    top_words = candidates.orderBy(n_bad.desc(), "word").limit(max_words)
    return frozenset(bytes(row.word) for row in top_words.collect())


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, _COUNT_BATCH_BYTES):
        counts: Counter[tuple[bytes, bytes | None]] = Counter()
        for row in batch.to_pylist():
            words = TextMetrics(row["text"]).plain_words
            prev_words = [b"", *words] if row["is_bad"] else repeat(None)
            counts.update(dict(zip(words, prev_words, strict=False)).items())
        if counts:
            yield pa.record_batch(
                [*zip(*counts, strict=True), [*counts.values()]], schema=_COUNT_SCHEMA
            )
