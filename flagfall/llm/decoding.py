"""Decode the nested encodings in a text, using a worklist that runs until no new layers are found.

Decoded bytes are stored as Latin-1 strings so that the same patterns apply to every layer. Each layer can map a span
back to its source text.
"""

import base64
import bz2
import html
import lzma
import math
import re
import zlib
from bisect import bisect_right
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import accumulate, chain, pairwise

import xxhash
import zstandard

# Limits on the total expansion ratio of an encoded span and on the length of a single layer. Deflate reaches a ratio
# of 1,032 at most, so it takes a decompression bomb to exceed MAX_EXPANSION.
MAX_EXPANSION = 4_096
MAX_LAYER_CHARS = 1 << 25

# Characters used for obfuscation: full-width ASCII, non-standard spaces and invisible characters.
_OBFUSCATED_CHARS = (
    {chr(code + 0xFEE0): chr(code) for code in range(0x21, 0x7F)}
    | dict.fromkeys("\u00a0\u3000", " ")
    | dict.fromkeys("\u00ad\u200b\u200c\u200d\u2060\ufeff", "")
)
_OBFUSCATED_BYTES = {
    char.encode().decode("latin-1"): replacement
    for char, replacement in _OBFUSCATED_CHARS.items()
}
_REPLACEMENTS = (
    _OBFUSCATED_CHARS | _OBFUSCATED_BYTES | {r"\n": "\n", r"\r": "\r", r"\t": "\t"}
)
_ESCAPE = re.compile(
    "|".join(
        [
            # In form-encoded data, the spaces around an encoded colon or equals sign are plus signs.
            r"\+{0,8}%(3[ADad])\+{0,8}",
            r"(?:%|\\x)([0-9A-Fa-f]{2})",
            r"[%\\]u([0-9A-Fa-f]{4})",
            r"\\U(000[0-9A-Fa-f]{5})",
            r"\\u\{([0-9A-Fa-f]{1,5})\}",
            r"""\\["'/\\nrt]""",
            r"&(?:#[0-9]{1,6}|#[Xx][0-9A-Fa-f]{1,5}|amp|apos|colon|equals|lowbar|nbsp|plus|quot|sol);",
            *_OBFUSCATED_BYTES,
            f"[{''.join(_OBFUSCATED_CHARS)}]",
        ]
    )
)
_BASE64_DIGIT = "[A-Za-z0-9+/_-]"
_BASE64 = re.compile(
    rf"(?:{_BASE64_DIGIT}{{60,}}\r?\n)+{_BASE64_DIGIT}*|{_BASE64_DIGIT}{{16,}}"
)
_LINE_BREAK = re.compile(r"\r?\n")
# A newline after a long run of non-whitespace may be base64 line wrapping, so it doesn't count as a line end.
_LINE_END = re.compile(r"\n(?<!\S{60}\n)(?<!\S{60}\r\n)")
_UTF16 = re.compile(r"(?:[\t-~]\x00){15,}[\t-~]?")
# Magic bytes of gzip, zlib, bzip2, xz and Zstandard streams.
_COMPRESSED = re.compile(
    r"(?P<gzip>\x1f\x8b\x08)|(?P<zlib>\x78[\x01\x5e\x9c\xda])|(?P<bzip2>BZh[1-9])|(?P<xz>\xfd7zXZ\x00)"
    r"|(?P<zstd>\x28\xb5\x2f\xfd)"
)
_CHUNK_BYTES = 1_024
_DECOMPRESSORS = {
    "gzip": lambda: zlib.decompressobj(zlib.MAX_WBITS | 16),
    "zlib": zlib.decompressobj,
    "bzip2": bz2.BZ2Decompressor,
    "xz": lambda: lzma.LZMADecompressor(memlimit=1 << 27),
    "zstd": lambda: zstandard.ZstdDecompressor().decompressobj(),
}

# Text that doesn't match this pattern has nothing to decode. The pattern is also valid in RE2.
ENCODED_PATTERN = "|".join(
    pattern.pattern for pattern in (_ESCAPE, _BASE64, _UTF16, _COMPRESSED)
)

Span = tuple[int, int]


@dataclass(frozen=True)
class Layer:
    """Decoded text with its ``parent`` layer, its source encoding, and a function that maps spans to the parent."""

    text: str
    parent: "Layer | None" = None
    encoding: str = ""
    in_parent: Callable[[int, int], Span] | None = None

    def locate(self, start: int, end: int) -> Span:
        """Map a span of this layer to the shortest span of the original text that encodes it."""
        for layer in self._outwards():
            start, end = layer.in_parent(start, end)
        return start, end

    def encodings(self) -> list[str]:
        """Return the encodings that were decoded to reach this layer, outermost first."""
        return [layer.encoding for layer in self._outwards() if layer.encoding][::-1]

    def _outwards(self) -> Iterator["Layer"]:
        layer = self
        while layer.parent:
            yield layer
            layer = layer.parent


def iter_decoded_layers(text: str) -> Iterator[tuple[Layer, bool]]:
    """Yield the root layer and all nested layers, each with a flag for whether it is too large to decode further.

    Layers are deduplicated by source span and content, which breaks any cycle.
    """
    yield (root := Layer(text)), False
    seen = set()
    worklist = [_decode_layer(root)]
    remaining_chars = 0
    while worklist:
        layer = next(worklist[-1], None)
        if layer is None:
            worklist.pop()
            continue
        start, end = layer.locate(0, len(layer.text))
        dedup_key = (
            start,
            end,
            xxhash.xxh3_128_digest(layer.text.encode(errors="surrogatepass")),
        )
        if dedup_key in seen:
            continue
        seen.add(dedup_key)
        if len(worklist) == 1:
            remaining_chars = MAX_EXPANSION * (end - start)
        remaining_chars -= len(layer.text)
        is_too_large = remaining_chars < 0 or len(layer.text) > max(
            MAX_LAYER_CHARS, len(layer.parent.text)
        )
        yield layer, is_too_large
        if not is_too_large:
            worklist.append(_decode_layer(layer))


def _decode_layer(layer: Layer) -> Iterator[Layer]:
    children = chain(
        _unescape_lines(layer),
        _decode_base64_runs(layer),
        _decode_utf16_runs(layer),
        _decompress_streams(layer),
    )
    return (child for child in children if child.text)


def _unescape_lines(layer: Layer) -> Iterator[Layer]:
    """Yield each line that has URL, Unicode or HTML escapes or obfuscated characters, unescaped by one level."""

    def unescape(match: re.Match) -> str:
        if match.lastindex:
            return chr(int(match[match.lastindex], 16))
        return (
            html.unescape(match[0])
            if match[0].startswith("&")
            else _REPLACEMENTS.get(match[0], match[0][-1])
        )

    if _ESCAPE.search(layer.text):
        ends = [line_end.end() for line_end in _LINE_END.finditer(layer.text)]
        for start, end in pairwise([0, *ends, len(layer.text)]):
            if _ESCAPE.search(layer.text, start, end):
                yield _substitute_matches(
                    layer, start, end, _ESCAPE, unescape, "escapes"
                )


def _decode_base64_runs(layer: Layer) -> Iterator[Layer]:
    """Decode standard and URL-safe base64 runs, including line-wrapped ones.

    A run may start with unrelated text, so all four alignments are tried.
    """
    for match in _BASE64.finditer(layer.text):
        unwrapped = _substitute_matches(
            layer, *match.span(), _LINE_BREAK, lambda _: "", ""
        )
        for offset in range(4):
            aligned = unwrapped.text[offset:]
            decoded = base64.urlsafe_b64decode(
                aligned[: len(aligned) - (len(aligned) % 4 == 1)] + "=="
            )
            yield Layer(
                decoded.decode("latin-1"),
                unwrapped,
                "base64",
                _make_span_mapper(offset, len(unwrapped.text), 4, 3),
            )


def _decode_utf16_runs(layer: Layer) -> Iterator[Layer]:
    for match in _UTF16.finditer(layer.text):
        yield Layer(
            match[0][::2], layer, "utf16", _make_span_mapper(*match.span(), 2, 1)
        )


def _decompress_streams(layer: Layer) -> Iterator[Layer]:
    """Decompress as much of each stream as is readable. Any span of the output maps to the whole stream."""
    data = None
    for header in _COMPRESSED.finditer(layer.text):
        data = data or memoryview(layer.text.encode("latin-1", "replace"))
        content, consumed = _decompress(header.lastgroup, data[header.start() :])
        span = (header.start(), header.start() + consumed)
        yield Layer(
            content.decode("latin-1"),
            layer,
            header.lastgroup,
            lambda *_, span=span: span,
        )


def _decompress(
    kind: str, data: memoryview, damaged_from: float = math.inf
) -> tuple[bytes, int]:
    """Return up to ``MAX_LAYER_CHARS + 1`` decompressed bytes and an upper bound on the input bytes consumed.

    Plain text such as ``x^2`` often looks like a header, and small chunks keep these false positives cheap. An error
    discards the output of the failing chunk, so the stream is then retried, reading byte by byte from that chunk on.
    """
    decompressor = _DECOMPRESSORS[kind]()
    content = bytearray()
    consumed = 0
    try:
        while (
            consumed < len(data)
            and not decompressor.eof
            and (max_length := MAX_LAYER_CHARS + 1 - len(content))
        ):
            chunk = data[
                consumed : consumed + (_CHUNK_BYTES if consumed < damaged_from else 1)
            ]
            # Zstandard accepts no output limit, but one chunk can't expand to more than about 32 MB.
            content += (
                decompressor.decompress(chunk)[:max_length]
                if kind == "zstd"
                else decompressor.decompress(chunk, max_length)
            )
            consumed += len(chunk) - len(decompressor.unused_data)
    except (OSError, zlib.error, lzma.LZMAError, zstandard.ZstdError):
        if consumed < damaged_from:
            return _decompress(kind, data, damaged_from=consumed)
    return bytes(content), consumed


def _make_span_mapper(
    offset: int, limit: int, encoded_width: int, decoded_width: int
) -> Callable[[int, int], Span]:
    """Build a span mapper for the encoded run from ``offset`` to ``limit``.

    Every ``encoded_width`` characters of the run decode to ``decoded_width`` characters.
    """
    return lambda start, end: (
        offset + start * encoded_width // decoded_width,
        min(offset - (-end * encoded_width // decoded_width), limit),
    )


def _substitute_matches(
    layer: Layer,
    start: int,
    end: int,
    pattern: re.Pattern,
    replace: Callable[[re.Match], str],
    encoding: str,
) -> Layer:
    """Build a child layer from a span of ``layer``, replacing each match with at most one character."""
    # Segment i starts at output_offsets[i] and comes from source_offsets[i:i + 2]. Odd segments are replacements.
    segments, source_offsets = [], [start]
    for match in pattern.finditer(layer.text, start, end):
        segments += [layer.text[source_offsets[-1] : match.start()], replace(match)]
        source_offsets += match.span()
    output_offsets = [0, *accumulate(map(len, segments))]

    def get_source_span(position: int) -> Span:
        index = bisect_right(output_offsets, position) - 1
        source_pos = source_offsets[index] + position - output_offsets[index]
        return (
            (source_offsets[index], source_offsets[index + 1])
            if index % 2
            else (source_pos, source_pos + 1)
        )

    text = "".join([*segments, layer.text[source_offsets[-1] : end]])
    return Layer(
        text,
        layer,
        encoding,
        lambda lo, hi: (get_source_span(lo)[0], get_source_span(hi - 1)[1]),
    )
