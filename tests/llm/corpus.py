"""Small test corpora and helpers. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

# Column names that the operators use internally, included to test for name collisions.
CLASHING_COLUMNS = (
    "row marks variant start key ids kept component bucket block score".split()
)

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def make_random_text(seed: int, n_words: int) -> str:
    """Generate random text that is unlikely to overlap with text from other seeds."""
    rng = random.Random(seed)
    syllables = "an ber ci do é fu ga hi jo ka lu me ni ö pa qui ro su ta vi".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\t \r\x0b\x0c",
    "one",
    "  two  Words ",
    "It's  here ,\n\n and\xa0 there\u2003 \u3000x\x1c y\x85 z\r\n",
    "a <|endoftext|> b<|endoftext|>",
    "\u2581 a \u2581\u2581 b\u2581 c <s> <0x41>",
    "ÀÉ İ 漢字 \U0001f600 \x00 à ā \ufffd",
    "x" * 3_000,
    make_random_text(0, 30_000),
]


def words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")


def lower_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters, then split on ASCII whitespace."""
    return words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, adding the ``CLASHING_COLUMNS``."""
    docs = frame(spark, "doc_id long, text string", rows)
    return docs.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return a row for each edge-case text, plus a duplicate row and a row with a null ID."""
    return [*enumerate(EDGE_CASE_TEXTS), (4, EDGE_CASE_TEXTS[4]), (None, "no id")]


def sort_rows(rows: Iterable[Iterable]) -> list[tuple]:
    """Return rows as deterministically sorted tuples, for order-independent comparison."""
    return sorted(map(tuple, rows), key=repr)
