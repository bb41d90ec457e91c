"""Tests for secret scanning and redaction. All credentials and corrupt streams are synthetic."""

import base64
import bz2
import gzip
import itertools
import lzma
import re
import zlib
from urllib.parse import quote, quote_plus

import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import strategies as st

from flagfall.llm import decoding
from flagfall.llm.secret_scan import (
    RULES,
    Secret,
    _find_secrets_in_batch,
    redact_secrets,
    scan_secrets,
    find_secrets,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_texts_df, with_clashing_columns

FAKE_ACCESS_KEY = "AKIA" + "MADEUP0123456789"
PASSWORD_ASSIGNMENT = 'password = "made-up/Pass_Word"'


def b64(data: str | bytes) -> str:
    return base64.b64encode(data.encode() if isinstance(data, str) else data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "unicode": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "html": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "zero width": "\u200b".join,
    "base64": b64,
    "base64 lines": lambda text: base64.encodebytes(f"{'.' * 50} {text}".encode())
    .decode()
    .strip(),
    "utf16": lambda text: b64(
        text.encode("ascii", "xmlcharrefreplace").decode().encode("utf-16-le")
    ),
    "gzip": lambda text: b64(gzip.compress(text.encode(), mtime=0)),
    "zlib": lambda text: base64.urlsafe_b64encode(
        zlib.compress(text.encode())
    ).decode(),
    "bzip2": lambda text: quote(bz2.compress(text.encode())),
    "xz": lambda text: b64(lzma.compress(text.encode(), preset=0)),
    "zstd": lambda text: b64(zstandard.compress(text.encode())),
}
COMPRESSORS = {
    "gzip": gzip.compress,
    "zlib": zlib.compress,
    "bzip2": bz2.compress,
    "xz": lzma.compress,
    "zstd": zstandard.ZstdCompressor(write_checksum=True).compress,
}


def reference_spans(text: str, whole_match: bool = False) -> list[tuple[str, int, int]]:
    assign_pattern = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span(0 if whole_match else group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_single_text(text: str) -> list[Secret]:
    return _find_secrets_in_batch(pa.array([text]), RULES)[0]


TEXT_FRAGMENTS = [
    "Token",
    "api_key",
    "ſecret",
    "=",
    ": ",
    '"',
    " ",
    "\n",
    "😀",
    "AKIA",
    "ABCDEFG",
    "0123abcd",
    "%41",
    "\\",
    "+",
]


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join))
def test_plaintext_secrets_match_reference_patterns(text):
    assert [
        secret[:3] for secret in scan_single_text(text) if not secret.encodings
    ] == reference_spans(text)
    assert scan_single_text(text) == find_secrets(text)


@pytest.mark.parametrize("depth", [1, 2, 3])
def test_nested_encodings_are_decoded_and_spans_stay_within_encoded_text(depth):
    for encoder_names in itertools.product(ENCODERS, repeat=depth):
        encoded = f"{FAKE_ACCESS_KEY} {PASSWORD_ASSIGNMENT}"
        for name in encoder_names:
            encoded = ENCODERS[name](encoded)
        secrets = scan_single_text(f"é😀 {encoded} end")
        assert {"access", "assign"} <= {
            secret.kind for secret in secrets
        }, encoder_names
        assert all(
            3 <= secret.start < secret.end <= 3 + len(encoded) for secret in secrets
        ), encoder_names


@pytest.mark.parametrize(
    ("text", "encoded_secret", "encodings"),
    [
        (
            "😀 ?q=" + quote(PASSWORD_ASSIGNMENT, safe=""),
            "made-up%2FPass_Word",
            ["escapes"],
        ),
        (
            "😀 ?q=" + quote(quote_plus(PASSWORD_ASSIGNMENT)),
            "made-up%252FPass_Word",
            ["escapes", "escapes"],
        ),
        (
            '{"a": "{\\"token\\": \\"made\\/up\\u002dtoken1\\"}"}',
            "made\\/up\\u002dtoken1",
            ["escapes"],
        ),
        (
            "see /x/" + b64(f"key:  {FAKE_ACCESS_KEY}A and more"),
            b64(f"{FAKE_ACCESS_KEY}A"),
            ["base64"],
        ),
    ],
)
def test_span_exactly_covers_encoded_secret(text, encoded_secret, encodings):
    (secret,) = scan_single_text(text)
    assert (text[secret.start : secret.end], secret.encodings) == (
        encoded_secret,
        encodings,
    )


def test_decoding_depth_is_unlimited():
    (secret,) = scan_single_text("&" + "amp;" * 1_100 + "#65;" + FAKE_ACCESS_KEY[1:])
    assert (secret.start, len(secret.encodings)) == (0, 1_101)


def test_decoding_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        decoding, "_decompress", lambda kind, data: (bytes(data), len(data))
    )
    assert [
        layer.encodings()
        for layer, _ in decoding.iter_decoded_layers("\x1f\x8b\x08 quine")
    ] == [[], ["gzip"]]


def test_decompression_bomb_is_reported_and_scan_continues():
    bomb = b64(bz2.compress(bytes(decoding.MAX_LAYER_CHARS * 2)))
    assert [
        secret.kind for secret in scan_single_text(f"{bomb} {b64(FAKE_ACCESS_KEY)}")
    ] == ["opaque", "access"]


def test_detects_secret_despite_malformed_and_truncated_encodings():
    truncated = b64(gzip.compress(f"{FAKE_ACCESS_KEY} and so on".encode())[:-8])
    assert {
        secret.kind
        for secret in scan_single_text(
            f"\\ud800 %zz &#999999; BZh9 x^ {'A' * 17} {truncated}"
        )
    } == {"access"}


@pytest.mark.parametrize("compress", COMPRESSORS.values(), ids=COMPRESSORS)
def test_compressed_secret_span_ends_at_stream_boundary(compress):
    encoded = quote(compress(f"{FAKE_ACCESS_KEY} {'so on ' * 50}".encode()))
    assert max(
        secret.end for secret in scan_single_text(f"{encoded} and clean words")
    ) == len(encoded)


@pytest.mark.parametrize("kind", COMPRESSORS)
def test_decodes_stream_with_corrupt_trailer(kind):
    stream = bytearray(COMPRESSORS[kind](f"{FAKE_ACCESS_KEY} {'so on ' * 50}".encode()))
    stream[-3] ^= 0xFF
    layers = [
        layer
        for layer, _ in decoding.iter_decoded_layers(b64(stream))
        if layer.encoding == kind
    ]
    assert any(FAKE_ACCESS_KEY in layer.text for layer in layers)


@pytest.mark.parametrize("level", range(10))
@pytest.mark.parametrize(
    "wrap", [b64, lambda stream: stream.decode("latin-1")], ids=["base64", "bare"]
)
def test_detects_secret_despite_corrupt_zlib_checksum_at_any_compression_level(
    level, wrap
):
    stream = bytearray(
        zlib.compress(f"{FAKE_ACCESS_KEY} {'so on ' * 50}".encode(), level)
    )
    stream[-3] ^= 0xFF
    assert any(
        secret.kind == "access" and "zlib" in secret.encodings
        for secret in scan_single_text(f"x^2 {wrap(stream)}")
    )


def test_scan_and_redact_handle_edge_case_rows(spark):
    filler = "x^2 and words " * 200_000
    rows = [
        (1, None),
        (None, ""),
        *[(2, f"token={'0a' * 8} or {b64(FAKE_ACCESS_KEY + '1')}.")] * 2,
        (3, filler + FAKE_ACCESS_KEY),
    ]
    docs_df = with_clashing_columns(make_texts_df(spark, rows))
    expected_kinds = [
        (1, []),
        (None, []),
        *[(2, ["assign", "hex", "access"])] * 2,
        (3, ["access"]),
    ]
    assert_same_rows(
        scan_secrets(docs_df).select("doc_id", "secrets.kind"), expected_kinds
    )

    expected_redacted = [
        (1, None),
        (None, ""),
        *[(2, "token=# or #.")] * 2,
        (3, filler + "#"),
    ]
    assert_same_rows(
        redact_secrets(docs_df, mask="#"),
        with_clashing_columns(make_texts_df(spark, expected_redacted)),
    )
    assert scan_secrets(docs_df.limit(0)).isEmpty()
