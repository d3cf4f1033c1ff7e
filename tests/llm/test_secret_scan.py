"""Tests for secret detection and redaction in plaintext and nested encodings."""

from __future__ import annotations

import base64
import bz2
import gzip
import json
import lzma
import zlib
from urllib.parse import quote, quote_plus

import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from faultlog.llm import secret_scan
from faultlog.llm.secret_scan import (
    find_secrets,
    redact,
    redact_documents,
    scan_documents,
)
from tests.llm.corpus import (
    CLASHING_COLUMNS,
    make_documents_df,
    make_edge_case_rows,
    make_random_text,
    sort_rows,
)

# All credentials in this file are fake test values.
PASSWORD = "password=Swordfish.Test"
ACCESS_KEY = "AKIA" + "TESTONLY" * 2


def encode_base64(data: bytes) -> str:
    return base64.b64encode(data).decode()


COMPRESSORS = [
    gzip.compress,
    zlib.compress,
    bz2.compress,
    lzma.compress,
    zstandard.compress,
]

ENCODERS = {
    "url": lambda text: "".join(f"%{ord(c):02X}" for c in text),
    "backslash": lambda text: "".join(f"\\u{ord(c):04x}" for c in text),
    "entity": lambda text: "".join(f"&#{ord(c)};" for c in text),
    "base64": lambda text: encode_base64(text.encode()),
    "url-safe": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "utf-16": lambda text: encode_base64(text.encode("utf-16-be")),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: encode_base64(zlib.compress(text.encode())),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: encode_base64(lzma.compress(text.encode())),
    "zstandard": lambda text: encode_base64(zstandard.compress(text.encode())),
}


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("\U0001f600 API_Key' : 'abcdef'", [("assign", 2, 20)]),
        ("token=abcde to\N{KELVIN SIGN}en=abcdef token\t=abcdef", []),
        ("secret: token : abcdefgh", []),
        (f"{ACCESS_KEY[:-1]} {ACCESS_KEY}", [("access", 20, 40)]),
        (f"{'a' * 23} token={'0f' * 12}", [("assign", 24, 54), ("hex", 30, 54)]),
        (f"a%20b {PASSWORD}", [("assign", 6, 29)]),
    ],
)
def test_detects_plaintext_secrets(text, expected):
    assert find_secrets(text) == [(*span, 0) for span in expected]


@settings(max_examples=120, deadline=None)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=4))
def test_encoded_secret_maps_to_source_span_and_is_redacted(encodings):
    encoded = PASSWORD
    for name in encodings:
        encoded = ENCODERS[name](encoded)
    text = f"é\nsee {encoded} there"
    spans = [secret for secret in find_secrets(text) if secret.kind == "assign"]
    assert spans and all(
        6 <= s.start < s.end <= 6 + len(encoded) and s.depth for s in spans
    )
    assert max(s.end - s.start for s in spans) >= 0.9 * len(encoded)
    assert find_secrets(redact(text, "[SECRET]")) == []


@pytest.mark.parametrize(
    ("text", "redacted"),
    [
        (f"a%20b?q={quote(quote(PASSWORD))}&c=%41", "a%20b?q=#&c=%41"),
        (quote_plus('my "password" : "abcdef"'), "my+%22#%22"),
        (json.dumps(json.dumps({"token": "abcdef"})), r'"{\"#\"}"'),
        (r"1+1 is 100%25 of C:\new\\token", r"1+1 is 100%25 of C:\new\\token"),
        ("my pass\N{ZERO WIDTH SPACE}word\N{FULLWIDTH COLON}abcdef!", "my #!"),
        (
            "x/" + encode_base64(f"start {ACCESS_KEY} the end".encode()),
            "x/c3RhcnQg#dGhlIGVuZA==",
        ),
    ],
)
def test_redacts_only_secret_span(text, redacted):
    assert redact(text, "#") == redacted


def test_decodes_base64_across_line_breaks():
    text = base64.encodebytes(f"{'. ' * 24}{ACCESS_KEY}{' .' * 60}".encode()).decode()
    assert find_secrets(text) == [("access", 64, 93, 1)]


def test_decodes_base64_across_string_literal_escapes():
    encoded = base64.encodebytes(
        gzip.compress(f"{make_random_text(1, 200)} {PASSWORD}".encode(), mtime=0)
    )
    literal = json.dumps(encoded.decode().strip()).replace("/", r"\/")
    assert redact(literal, "#") == '"#"'


@pytest.mark.parametrize("compress", COMPRESSORS)
def test_detects_secret_split_across_concatenated_streams(compress):
    head = (". " * 300 + PASSWORD[:4]).encode()
    tail = (PASSWORD[4:] + " ." * 300).encode()
    text = encode_base64(compress(head) + compress(b"") + compress(tail))
    assert find_secrets(text) == [("assign", 0, len(text), 2)]


@pytest.mark.parametrize("compress", COMPRESSORS)
@pytest.mark.parametrize("folder", ["p", "pa", "pat", "path"])
def test_detects_compressed_stream_in_url(compress, folder):
    base_url = f"https://host.test/{folder}/"
    encoded = encode_base64(compress(f"{'. ' * 300}{PASSWORD}".encode()))
    assert redact(base_url + encoded, "#") == f"{base_url}#"


@pytest.mark.parametrize("ending", [b"", bytes(8)])
def test_scans_readable_prefix_of_corrupt_stream(ending):
    # Deliberately truncate or overwrite the checksum.
    corrupt = (
        gzip.compress(f"{make_random_text(1, 500)} {PASSWORD}".encode(), mtime=0)[:-8]
        + ending
    )
    assert [
        (s.kind, s.start, s.depth) for s in find_secrets(encode_base64(corrupt))
    ] == [("assign", 0, 2)]


def test_ignores_magic_bytes_without_valid_stream():
    assert find_secrets("x^2 + BZh9 " * 5_000 + "\x1f\x8b\x08\x08" * 50_000) == []


def test_reports_decompression_bomb_as_opaque():
    bomb = encode_base64(bz2.compress(b" " * 20_000_000))
    assert find_secrets(f"x {bomb}") == [("opaque", 2, 2 + len(bomb), 2)]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        secret_scan, "unwrap", lambda text, _: [(text, lambda *span: span)]
    )
    assert find_secrets(PASSWORD) == [("assign", 0, len(PASSWORD), 0)]


def test_scans_and_redacts_full_text_of_every_row(spark):
    long_text = make_random_text(1, 20_000)
    encoded_rows = [
        (50 + n, encode(PASSWORD)) for n, encode in enumerate(ENCODERS.values())
    ]
    encoded_rows.append((98, bz2.compress(PASSWORD.encode()).decode("latin-1")))
    rows = [
        *make_edge_case_rows(),
        *encoded_rows,
        (99, f"{long_text} token={'ab' * 12}"),
    ]
    docs = make_documents_df(spark, rows)
    scanned = [
        (i, list(map(tuple, secrets))) for i, secrets in scan_documents(docs).collect()
    ]
    expected = [
        (doc_id, list(map(tuple, find_secrets(text or "")))) for doc_id, text in rows
    ]
    assert sort_rows(scanned) == sort_rows(expected)

    expected_redacted = [
        *make_edge_case_rows(),
        *((doc_id, "#") for doc_id, _ in encoded_rows),
        (99, f"{long_text} #"),
    ]
    redacted = redact_documents(docs, "#").collect()
    assert sort_rows(redacted) == sort_rows(
        (*row, *CLASHING_COLUMNS) for row in expected_redacted
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_documents(make_documents_df(spark, [])).isEmpty()
