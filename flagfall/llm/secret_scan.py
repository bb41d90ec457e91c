"""Detect and redact secrets, including those nested in URL, Unicode, base64 and compression layers."""

import re
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any, NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, when

from flagfall.llm.decoding import ENCODED_PATTERN, iter_decoded_layers
from flagfall.llm.frames import doc_id, map_texts, sanitized_text

# The kind reported for an encoded span whose decoded content is too large to scan in full.
OPAQUE = "opaque"


@dataclass(frozen=True)
class Rule:
    """A secret detection rule whose ``pattern`` must be valid in both Python and RE2.

    Capture group ``group`` is a secret if it has at least ``min_length`` characters. The reported span covers that
    group, or the entire match (such as a name and its value) if ``whole_match`` is set.
    """

    pattern: str
    min_length: int
    group: int = 0
    whole_match: bool = False


# Match values assigned to credential-like names, access key ids, and long hexadecimal strings.
RULES = {
    "assign": Rule(
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    "access": Rule(r"AKIA[A-Z0-9]{14,}", 18),
    "hex": Rule(r"[0-9a-f]{16,}", 16),
}


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    encodings: list[str]


def scan_secrets(docs_df: DataFrame, rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """Scan each document's full ``text`` and return one row of ``doc_id`` and ``secrets`` per input row.

    Each secret has its rule's ``kind``, a ``start`` and exclusive ``end`` as code point offsets into the original text,
    and its ``encodings``, outermost first (empty for plaintext). Within a layer, each rule yields its leftmost
    non-overlapping matches. Secrets are deduplicated and sorted by start, then rule order, then end. A decompression
    bomb is reported as ``opaque`` rather than treated as clean.

    Null text is treated as empty. Ids may be null or duplicated, other columns are ignored, and empty input produces
    empty output.
    """

    def scan_batch(texts: pa.Array) -> dict[str, Any]:
        return {"secrets": _find_secrets_in_batch(texts, rules)}

    schema = "secrets array<struct<kind string, start long, end long, encodings array<string>>>"
    return map_texts(docs_df.select(doc_id(), sanitized_text()), schema, scan_batch)


def redact_secrets(
    docs_df: DataFrame, rules: Mapping[str, Rule] = RULES, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each contiguous span of ``text`` reported by :func:`scan_secrets` with a single ``mask``.

    Null text stays null, and all other columns are unchanged.
    """

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        scan_results = zip(texts, _find_secrets_in_batch(texts, rules), strict=True)
        return pa.array(
            (
                _mask_secrets(text.as_py(), secrets, mask)
                for text, secrets in scan_results
            ),
            pa.string(),
        )

    return docs_df.withColumn(
        "text", when(col("text").isNotNull(), redact_batch(sanitized_text()))
    )


def find_secrets(text: str, rules: Mapping[str, Rule] = RULES) -> list[Secret]:
    encodings_by_match: dict[tuple[str, int, int], list[str]] = {}
    for layer, is_too_large in iter_decoded_layers(text):
        if is_too_large:
            encodings_by_match.setdefault(
                (OPAQUE, *layer.locate(0, len(layer.text))), layer.encodings()
            )
            continue
        for kind, rule in rules.items():
            for match in re.finditer(rule.pattern, layer.text, re.ASCII):
                if len(match[rule.group]) >= rule.min_length:
                    span = match.span(0 if rule.whole_match else rule.group)
                    encodings_by_match.setdefault(
                        (kind, *layer.locate(*span)), layer.encodings()
                    )
    kind_order = [*rules, OPAQUE]
    secrets = (
        Secret(*match_key, encodings)
        for match_key, encodings in encodings_by_match.items()
    )
    return sorted(
        secrets,
        key=lambda secret: (secret.start, kind_order.index(secret.kind), secret.end),
    )


def _find_secrets_in_batch(
    texts: pa.Array, rules: Mapping[str, Rule]
) -> list[list[Secret]]:
    """Find the secrets in each text, using a vectorised prefilter to skip texts with nothing to match or decode."""
    prefilter_pattern = "|".join(
        [ENCODED_PATTERN, *(rule.pattern for rule in rules.values())]
    )
    prefilter_hits = pc.match_substring_regex(texts, prefilter_pattern).to_pylist()
    return [
        find_secrets(text.as_py(), rules) if hit else []
        for text, hit in zip(texts, prefilter_hits, strict=True)
    ]


def _mask_secrets(text: str, secrets: list[Secret], mask: str) -> str:
    parts, masked_end = [], 0
    for secret in secrets:
        if secret.start > masked_end or not parts:
            parts += [text[masked_end : secret.start], mask]
        masked_end = max(masked_end, secret.end)
    return "".join([*parts, text[masked_end:]])
