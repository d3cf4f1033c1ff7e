"""Decoders for encodings that can obscure a secret.

Each decoder yields the decoded segments of a text, each paired with a function that maps a span of
the decoded text back to its source span. Binary data is represented as Latin-1 text.
"""

from __future__ import annotations

import base64
import bz2
import lzma
import re
import sys
import unicodedata
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator
from functools import partial

import zstandard

Span = tuple[int, int]
DecodedText = tuple[str, Callable[[int, int], Span]]

# Non-printing characters. NUL is included because it appears between ASCII letters in UTF-16.
_INVISIBLE = (
    "\x00\N{SOFT HYPHEN}\N{ZERO WIDTH SPACE}\N{ZERO WIDTH NON-JOINER}\N{ZERO WIDTH JOINER}"
    "\N{WORD JOINER}\N{ZERO WIDTH NO-BREAK SPACE}"
)
_FULL_WIDTH = "\N{FULLWIDTH EXCLAMATION MARK}-\N{FULLWIDTH TILDE}"

# Control character escapes in string literals. Other one-character escapes just drop the backslash.
_CONTROLS = {"n": "\n", "r": "\r", "t": "\t"}

URL_ESCAPE = re.compile("%[0-9A-Fa-f]{2}")
_FORM_ESCAPE = re.compile(rf"{URL_ESCAPE.pattern}|\+")
UNICODE_ESCAPE = re.compile(
    r"\\u[0-9A-Fa-f]{4}|\\U[0-9A-Fa-f]{8}|\\x[0-9A-Fa-f]{2}|\\u\{[0-9A-Fa-f]{1,6}\}"
    r"|%u[0-9A-Fa-f]{4}|&#[xX][0-9A-Fa-f]{1,6};|&#[0-9]{1,7};|\\[nrt\x22'/\\]"
    f"|[\xe2\xef][\x80-\xbf][\x80-\xbf]|[{_INVISIBLE}{_FULL_WIDTH}]"
)
BASE64 = re.compile(
    r"(?:[A-Za-z0-9+/]{60,76}\r?\n)+[A-Za-z0-9+/]+={0,2}|[A-Za-z0-9+/_-]{16,}={0,2}"
)

# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
COMPRESSED = re.compile(
    r"\x1f\x8b\x08|\x78[\x01\x5e\x9c\xda]|BZh[1-9]|\xfd7zXZ\x00|\x28\xb5/\xfd"
)

_DECOMPRESS_CHUNK_BYTES = 256


def unwrap(text: str, max_chars: int) -> Iterator[DecodedText]:
    """Yield all single-layer decodings of ``text``. Decompression stops at ``max_chars``."""
    for line_span in _find_matching_lines(URL_ESCAPE, text):
        yield _unescape(text, line_span, URL_ESCAPE, _decode_url_escape)
        # A plus sign encodes a space in form data, but is literal in URL paths and base64.
        if text.find("+", *line_span) >= 0:
            yield _unescape(text, line_span, _FORM_ESCAPE, _decode_url_escape)
    for line_span in _find_matching_lines(UNICODE_ESCAPE, text):
        yield _unescape(text, line_span, UNICODE_ESCAPE, _decode_unicode_escape)
    yield from _decode_base64(text)
    yield from _decompress(text, max_chars)


def _decode_url_escape(escape: str) -> str:
    return " " if escape == "+" else chr(int(escape[1:], 16))


def _decode_unicode_escape(escape: str) -> str:
    if len(escape) == 1:
        return "" if escape in _INVISIBLE else unicodedata.normalize("NFKC", escape)
    if len(escape) == 2:
        return _CONTROLS.get(escape[1], escape[1])
    if not escape.isascii():
        return escape.encode("latin-1").decode()
    digits = escape[2:].strip("xX{};")
    is_decimal = escape.startswith("&#") and escape[2].isdigit()
    return chr(min(int(digits, 10 if is_decimal else 16), sys.maxunicode))


def _find_matching_lines(pattern: re.Pattern, text: str) -> Iterator[Span]:
    line_end = 0
    while match := pattern.search(text, line_end):
        line_end = text.find("\n", match.end()) % (len(text) + 1)
        yield text.rfind("\n", 0, match.start()) + 1, line_end


def _unescape(
    text: str, line_span: Span, pattern: re.Pattern, decode_escape: Callable[[str], str]
) -> DecodedText:
    """Unescape one line of ``text`` and return it with its span mapping function."""
    line_start, line_end = line_span
    parts = []
    starts = []
    ends = []
    shifts = [line_start]
    cursor = line_start
    for match in pattern.finditer(text, line_start, line_end):
        parts += [text[cursor : match.start()], decode_escape(match[0])]
        starts.append(match.start() - shifts[-1])
        ends.append(starts[-1] + len(parts[-1]))
        shifts.append(match.end() - ends[-1])
        cursor = match.end()
    unescaped = "".join(parts) + text[cursor:line_end]
    return unescaped, partial(_map_unescaped_span_to_source, starts, ends, shifts)


def _map_unescaped_span_to_source(
    starts: list[int], ends: list[int], shifts: list[int], start: int, end: int
) -> Span:
    return (
        start + shifts[bisect_right(ends, start)],
        end + shifts[bisect_left(starts, end)],
    )


def _decode_base64(text: str) -> Iterator[DecodedText]:
    """Decode each base64 run at all four alignments, since it may include an unrelated prefix."""
    for match in BASE64.finditer(text):
        if match[0].isalpha() and match[0][1:].islower():
            continue
        lines = match[0].rstrip("=").splitlines(keepends=True)
        encoded, line_breaks = "", []
        for line in lines:
            encoded += line.rstrip()
            line_breaks += [len(encoded)] * (len(line) - len(line.rstrip()))
        for offset in range(4):
            aligned = encoded[
                offset : len(encoded) - ((len(encoded) - offset) % 4 == 1)
            ]
            decoded = base64.urlsafe_b64decode(aligned + "==").decode("latin-1")
            yield decoded, partial(
                _map_base64_span_to_source,
                match.span(),
                line_breaks,
                offset,
                len(decoded),
            )


def _map_base64_span_to_source(
    run: Span, line_breaks: list[int], offset: int, n_decoded: int, start: int, end: int
) -> Span:
    """Map a decoded span to whole 4-character groups, including padding if it reaches the end."""
    first = offset + start // 3 * 4
    stop = offset + (end + 2) // 3 * 4
    source_end = (
        run[1] if end == n_decoded else run[0] + stop + bisect_left(line_breaks, stop)
    )
    return run[0] + first + bisect_right(line_breaks, first), min(source_end, run[1])


def _decompress(text: str, max_chars: int) -> Iterator[DecodedText]:
    """Decompress each run of concatenated streams, at any offset. Spans map to the entire run."""
    end = 0
    while match := COMPRESSED.search(text, end):
        output, end = bytearray(), match.start()
        while COMPRESSED.match(text, end):
            member, end = _read_stream(
                text, end, max_chars - len(output), bytewise_from=len(text)
            )
            output += member
        if output:
            yield output.decode("latin-1"), lambda _start, _end, run=(
                match.start(),
                end,
            ): run


def _read_stream(
    text: str, start: int, max_chars: int, bytewise_from: int
) -> tuple[bytearray, int]:
    """Decompress one stream up to any corruption and return its output and end offset.

    If the output reaches ``max_chars``, the end offset is the end of ``text``. A failed call
    discards its output, so the stream is retried with the corrupt chunk fed byte by byte.
    """
    decompressor = _create_decompressor(text[start])
    output = bytearray()
    end = start
    while end < len(text) and not decompressor.eof:
        step = _DECOMPRESS_CHUNK_BYTES if end < bytewise_from else 1
        data = text[end : end + step].encode("latin-1", "replace")
        try:
            output += decompressor.decompress(data, max_chars - len(output))
        except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
            return (
                (output, end + 1)
                if step == 1
                else _read_stream(text, start, max_chars, end)
            )
        if len(output) >= max_chars:
            return output, len(text)
        end += len(data)
    return output, end - len(decompressor.unused_data)


class _ZstandardDecompressor:
    """Adapter that gives Zstandard the standard library's decompressor interface.

    The maximum length is ignored, so output is bounded only by the small size of each input chunk.
    """

    def __init__(self) -> None:
        self._stream = zstandard.ZstdDecompressor().decompressobj()
        self.eof, self.unused_data = False, b""

    def decompress(self, data: bytes, _max_length: int) -> bytes:
        output = self._stream.decompress(data)
        self.eof, self.unused_data = self._stream.eof, self._stream.unused_data
        return output


def _create_decompressor(first_byte: str):
    factories = {
        "B": bz2.BZ2Decompressor,
        "\xfd": lzma.LZMADecompressor,
        "(": _ZstandardDecompressor,
    }
    return factories.get(first_byte, partial(zlib.decompressobj, zlib.MAX_WBITS | 32))()
