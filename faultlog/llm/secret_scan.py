"""Secret detection and redaction, including secrets inside nested encodings.

Decoded layers are traversed breadth-first, starting from the document. Each layer is scanned and
then passed to every decoder, until no new layers are produced. Layers are deduplicated by text and
source span, which breaks cycles and merges the results of decoders that commute. Matches are
mapped back through each layer to code point offsets in the original document.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faultlog.llm.decoders import (
    BASE64,
    COMPRESSED,
    UNICODE_ESCAPE,
    URL_ESCAPE,
    Span,
    unwrap,
)
from faultlog.llm.frames import repartition_small_input


class Detector(NamedTuple):
    """A rule that flags ``pattern`` matches whose ``group`` is at least ``min_length`` long."""

    pattern: re.Pattern
    group: int
    min_length: int


_ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""

DETECTORS = {
    "assign": Detector(re.compile(_ASSIGNMENT_PATTERN, re.ASCII), 1, 6),
    "access": Detector(re.compile("AKIA[A-Z0-9]+"), 0, 20),
    "hex": Detector(re.compile("[0-9a-f]{24,}"), 0, 24),
}

# Kind reported for a span that exceeds the decode budget, such as a decompression bomb.
OPAQUE = "opaque"
KINDS = (*DETECTORS, OPAQUE)

_DECODE_BUDGET_CHARS = 1 << 24
_DECODE_BUDGET_PER_CHAR = 64

_SPANS_TYPE = "array<struct<kind: string, start: long, end: long, depth: int>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "depth": pa.int32(),
        }
    )
)


class Secret(NamedTuple):
    """A secret at code points ``[start, end)``, nested in ``depth`` layers of encoding."""

    kind: str
    start: int
    end: int
    depth: int


def scan_documents(docs: DataFrame) -> DataFrame:
    """Run ``find_secrets`` on ``docs`` (``doc_id``, ``text``), returning each row's ``secrets``.

    Null or empty texts yield an empty array; long texts are not truncated. Every input row produces
    an output row, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces empty output.
    """

    def scan_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            findings = [
                find_secrets(text) if text else []
                for text in _prefilter_texts(batch["text"])
            ]
            secrets = pa.array(findings, _SPANS_ARROW_TYPE)
            yield pa.record_batch({"doc_id": batch["doc_id"], "secrets": secrets})

    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return repartition_small_input(texts).mapInArrow(
        scan_batches, f"doc_id long, secrets {_SPANS_TYPE}"
    )


def redact_documents(docs: DataFrame, placeholder: str = "[SECRET]") -> DataFrame:
    """Redact secrets in ``text``, merging overlaps. Nulls and other columns are preserved."""

    def redact_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, text_index = batch["text"], batch.schema.get_field_index("text")
            redacted = [
                redact(text, placeholder) if text else None
                for text in _prefilter_texts(texts)
            ]
            texts = pc.coalesce(pa.array(redacted, texts.type), texts)
            yield batch.set_column(text_index, batch.schema.field(text_index), texts)

    return repartition_small_input(docs).mapInArrow(redact_batches, docs.schema)


def find_secrets(text: str) -> list[Secret]:
    """Return the secrets in ``text``, each at its minimum depth, sorted by start, kind and end.

    The decode budget is 16 million characters plus 64 per input character. A span that exceeds
    the budget is reported as an ``opaque`` secret rather than skipped.
    """
    budget = _DECODE_BUDGET_CHARS + _DECODE_BUDGET_PER_CHAR * len(text)
    depths: dict[tuple[str, int, int], int] = {}
    seen: set[tuple[Span, bytes]] = set()
    worklist = deque([(text, ())])
    while worklist:
        layer, span_mappers = worklist.popleft()
        for kind, (pattern, group, min_length) in DETECTORS.items():
            for match in pattern.finditer(layer):
                if len(match[group]) >= min_length:
                    depths.setdefault(
                        (kind, *_map_span_to_source(span_mappers, match.span())),
                        len(span_mappers),
                    )
        for decoded, span_mapper in unwrap(layer, budget + 1):
            decoded_mappers = (span_mapper, *span_mappers)
            source_span = _map_span_to_source(decoded_mappers, (0, len(decoded)))
            dedup_key = source_span, xxhash.xxh3_128_digest(
                decoded.encode(errors="surrogatepass")
            )
            if dedup_key in seen:
                continue
            seen.add(dedup_key)
            if len(decoded) > budget:
                depths.setdefault((OPAQUE, *source_span), len(decoded_mappers))
            else:
                budget -= len(decoded)
                worklist.append((decoded, decoded_mappers))
    secrets = (Secret(*span, depth) for span, depth in depths.items())
    return sorted(
        secrets, key=lambda secret: (secret.start, KINDS.index(secret.kind), secret.end)
    )


def redact(text: str, placeholder: str) -> str:
    """Replace each secret in ``text`` with ``placeholder``, merging overlapping secrets."""
    parts, cursor = [], 0
    for secret in find_secrets(text):
        if secret.start >= cursor:
            parts += [text[cursor : secret.start], placeholder]
        cursor = max(cursor, secret.end)
    return "".join(parts) + text[cursor:]


def _map_span_to_source(
    span_mappers: Iterable[Callable[[int, int], Span]], span: Span
) -> Span:
    for span_mapper in span_mappers:
        span = span_mapper(*span)
    return span


def _prefilter_texts(texts: pa.Array) -> Iterator[str | None]:
    """Yield each text that matches a detector or decoder pattern, and None for the rest.

    Arrow evaluates all patterns in a single regex pass, so most texts never become Python objects.
    """
    patterns = [detector.pattern for detector in DETECTORS.values()]
    patterns += [URL_ESCAPE, UNICODE_ESCAPE, BASE64, COMPRESSED]
    match_mask = pc.match_substring_regex(
        texts, "|".join(f"(?:{regex.pattern})" for regex in patterns)
    )
    data = texts.cast(pa.large_binary())
    for row, is_match in enumerate(match_mask.to_pylist()):
        yield data[row].as_py().decode(errors="replace") if is_match else None
