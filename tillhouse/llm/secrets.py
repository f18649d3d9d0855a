"""Detect and redact credentials, including those inside nested encodings.

Each text is scanned breadth-first. After a layer is scanned, any layers that `decoding` extracts from it
are queued, until no new ones remain. Findings are reported as spans of the original text.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import readable, text_udf
from tillhouse.llm.decoding import DecodedLayer

# One pattern per kind of secret: a value assigned to a credential keyword, an access key id, a long hex string.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
}
_MIN_ASSIGNED_CHARS = 8
# Encoded text whose decoded size exceeds the scan budget. It could contain anything, so it is treated as a secret.
OVERSIZED = "oversized"
_KINDS = [*PATTERNS, OVERSIZED]

_FINDING_TYPE = pa.struct(
    [
        ("kind", pa.string()),
        ("start", pa.int64()),
        ("end", pa.int64()),
        ("codecs", pa.list_(pa.string())),
    ]
)
_FINDINGS_SCHEMA = (
    "array<struct<kind: string, start: long, end: long, codecs: array<string>>>"
)


class Finding(NamedTuple):
    """A secret at code points [`start`, `end`). `codecs` is ordered outermost first and is empty for plaintext."""

    kind: str
    start: int
    end: int
    codecs: tuple[str, ...]


def find_secrets(documents: DataFrame) -> DataFrame:
    """Add a `secrets` column listing the `Finding`s in `text`. The list is empty for null or empty text.

    Rows are scanned independently, including duplicates. An existing `secrets` column is overwritten.
    """

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                [tuple(finding) for finding in scan_secrets(text)]
                for text in texts.to_pylist()
            ],
            pa.list_(_FINDING_TYPE),
        )

    return documents.withColumn(
        "secrets", text_udf(scan_batch, _FINDINGS_SCHEMA)(F.col("text"))
    )


def redact_secrets(documents: DataFrame, marker: str = "[REDACTED]") -> DataFrame:
    """Replace each contiguous span of secrets in `text` with `marker`, preserving nulls."""

    def redact_batch(texts: pa.Array) -> pa.Array:
        split_texts = (list(_non_secret_segments(text)) for text in texts.to_pylist())
        return pa.array(
            [marker.join(parts) if len(parts) > 1 else None for parts in split_texts],
            pa.string(),
        )

    # The UDF returns null for unchanged texts, so only redacted ones are serialised back from Python.
    redacted = F.coalesce(
        text_udf(redact_batch, "string")(F.col("text")), readable("text")
    )
    return documents.withColumn("text", F.when(F.isnotnull("text"), redacted))


def scan_secrets(
    text: str, max_growth: int = 64, spare_chars: int = 16 << 20
) -> list[Finding]:
    """Return findings sorted by start, kind and end. Each is reported once, with its shortest codec chain.

    A layer with the same content and source span as an earlier one is skipped to break cycles. To
    guard against decompression bombs, the total decoded size is capped at `spare_chars` plus `max_growth`
    times the text length. Each layer over that budget is reported as a single `oversized` finding.
    """
    char_budget = spare_chars + max_growth * len(text)
    queue = deque([DecodedLayer(text)])
    seen = set()
    codecs_by_span = {}
    while queue:
        layer = queue.popleft()
        for kind, start, end in _find_matches(layer.text):
            codecs_by_span.setdefault((kind, *layer.source(start, end)), layer.codecs)
        for inner in layer.unwrapped(max(char_budget, 0) + 1):
            source_span = inner.source(0, len(inner.text))
            if (inner.text, source_span) in seen:
                continue
            char_budget -= len(inner.text)
            if char_budget < 0:
                codecs_by_span.setdefault((OVERSIZED, *source_span), inner.codecs)
                continue
            seen.add((inner.text, source_span))
            queue.append(inner)
    findings = (Finding(*span, codecs) for span, codecs in codecs_by_span.items())
    return sorted(
        findings,
        key=lambda finding: (finding.start, _KINDS.index(finding.kind), finding.end),
    )


def _find_matches(text: str) -> Iterator[tuple[str, int, int]]:
    """Yield leftmost non-overlapping matches per kind. Assignments of short values are dropped after matching."""
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            if kind != "assign" or len(match[1]) >= _MIN_ASSIGNED_CHARS:
                yield kind, *match.span()


def _non_secret_segments(text: str) -> Iterator[str]:
    """Yield the segments before, between and after secrets, merging overlapping or adjacent secret spans."""
    prev_end = None
    for finding in scan_secrets(text):
        if prev_end is None or finding.start > prev_end:
            yield text[prev_end : finding.start]
        prev_end = max(prev_end or 0, finding.end)
    yield text[prev_end:]
