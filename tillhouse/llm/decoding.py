"""Decoding nested text encodings layer by layer, while tracking each character's source offsets.

Decoded bytes are stored as Latin-1 characters (U+0000 to U+00FF), so the same patterns work on every layer.
"""

from __future__ import annotations

import binascii
import bz2
import io
import lzma
import re
import unicodedata
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard

_PERCENT_ESCAPE = re.compile(r"%([0-9A-Fa-f]{2})")
_UNICODE_ESCAPE = re.compile(
    r"\\u([0-9A-Fa-f]{4})|\\U(000[0-9A-Fa-f]{5})|\\u\{([0-9A-Fa-f]{1,5})\}|\\x([0-9A-Fa-f]{2})"
    r"|&#[xX]([0-9A-Fa-f]{1,5});|&#(?P<decimal>[0-9]{1,6});"
)
# UTF-16 null bytes, zero-width characters and full-width forms, as code points or as raw UTF-8 bytes.
_OBFUSCATED_CHARACTER = re.compile(
    r"[\x00\u200b-\u200d\u2060\ufeff\uff01-\uff5e]|\xe2[\x80\x81][\x80-\xbf]|\xef[\xbb-\xbd][\x80-\xbf]"
)
# Standard or URL-safe alphabet. Lines of 60 or more characters may wrap, as in MIME and PEM.
_BASE64 = re.compile(r"[\w+/-]{16,}(?:(?<=[\w+/-]{60})\r?\n[\w+/-]+)*={0,2}", re.ASCII)
_TO_STANDARD_BASE64 = str.maketrans("-_", "+/", "\r\n=")
# File signatures of the supported compression formats.
_MAGIC_BYTES = re.compile(
    "(?P<gzip>\x1f\x8b\x08)|(?P<zlib>x[\x01\x9c\xda]|^x\\^)|(?P<bzip2>BZh[1-9]1AY&SY)"
    "|(?P<xz>\xfd7zXZ\x00)|(?P<zstd>\\(\xb5/\xfd)"
)
_DECOMPRESSORS: dict[str, Callable[[bytes, int], bytes]] = {
    "gzip": lambda data, limit: zlib.decompressobj(16 + zlib.MAX_WBITS).decompress(
        data, limit
    ),
    "zlib": lambda data, limit: zlib.decompressobj().decompress(data, limit),
    "bzip2": lambda data, limit: bz2.BZ2Decompressor().decompress(data, limit),
    "xz": lambda data, limit: lzma.LZMADecompressor().decompress(data, limit),
    "zstd": lambda data, limit: zstandard.ZstdDecompressor()
    .stream_reader(io.BytesIO(data))
    .read(limit),
}


@dataclass(frozen=True)
class DecodedLayer:
    """Text produced by decoding part of a document with `codecs`.

    Character `i` maps to the document span `starts[i]:ends[i]`. A layer without offsets is the original document.
    """

    text: str
    codecs: tuple[str, ...] = ()
    starts: np.ndarray | None = None
    ends: np.ndarray | None = None

    def source(self, start: int, end: int) -> tuple[int, int]:
        """Map a non-empty span of this layer back to its span in the original document."""
        return (
            (start, end)
            if self.starts is None
            else (int(self.starts[start]), int(self.ends[end - 1]))
        )

    def unwrapped(self, max_chars: int) -> Iterator[DecodedLayer]:
        """Yield the non-empty layers from one more decoding step. Decompression stops after `max_chars`."""
        for codec, pattern, decode in (
            ("url", _PERCENT_ESCAPE, _decode_escape),
            ("unicode", _UNICODE_ESCAPE, _decode_escape),
            ("unicode", _OBFUSCATED_CHARACTER, _deobfuscate_character),
        ):
            yield from self._unescaped_lines(codec, pattern, decode)
        for match in _BASE64.finditer(self.text):
            yield from (
                self._block("base64", data, *match.span())
                for data in _decode_base64_alignments(match[0])
            )
        if self.codecs:
            yield from self._decompressed(max_chars)

    def _unescaped_lines(
        self, codec: str, pattern: re.Pattern, decode: Callable[[re.Match], str]
    ) -> Iterator[DecodedLayer]:
        """Yield each line that has escapes, decoded in place, so that partially escaped secrets can be detected."""
        end = 0
        while match := pattern.search(self.text, end):
            start = self.text.rfind("\n", 0, match.start()) + 1
            end = self.text.find("\n", match.end()) % (len(self.text) + 1)
            parts = []
            widths = np.ones(end - start, np.int64)
            cursor = start
            for escape in pattern.finditer(self.text, start, end):
                character = decode(escape)
                parts += [self.text[cursor : escape.start()], character]
                widths[escape.start() - start : escape.end() - start] = 0
                widths[escape.start() - start] = len(escape[0]) if character else 0
                cursor = escape.end()
            first_indices = np.flatnonzero(widths) + start
            last_indices = first_indices + widths[first_indices - start] - 1
            source_offsets = (
                (first_indices, last_indices + 1)
                if self.starts is None
                else (self.starts[first_indices], self.ends[last_indices])
            )
            if len(first_indices):
                yield DecodedLayer(
                    "".join(parts) + self.text[cursor:end],
                    (*self.codecs, codec),
                    *source_offsets,
                )

    def _decompressed(self, max_chars: int) -> Iterator[DecodedLayer]:
        data = None
        for magic in _MAGIC_BYTES.finditer(self.text):
            data = data or memoryview(self.text.encode("latin-1", "replace"))
            try:
                content = _DECOMPRESSORS[magic.lastgroup](
                    data[magic.start() :], max_chars
                )
            except (zlib.error, OSError, lzma.LZMAError, zstandard.ZstdError):
                continue
            if content:
                yield self._block(
                    magic.lastgroup, content, magic.start(), len(self.text)
                )

    def _block(self, codec: str, data: bytes, start: int, end: int) -> DecodedLayer:
        """Build a layer in which every character maps to the entire encoded span."""
        starts, ends = (
            np.broadcast_to(bound, len(data)) for bound in self.source(start, end)
        )
        return DecodedLayer(data.decode("latin-1"), (*self.codecs, codec), starts, ends)


def _decode_escape(escape: re.Match) -> str:
    return chr(
        int(escape[escape.lastindex], 10 if escape.lastgroup == "decimal" else 16)
    )


def _deobfuscate_character(found: re.Match) -> str:
    """Normalize an obfuscated character with NFKC, or return an empty string if it is invisible."""
    character = found[0].encode("latin-1").decode() if len(found[0]) > 1 else found[0]
    return (
        ""
        if unicodedata.category(character)[0] == "C"
        else unicodedata.normalize("NFKC", character)[:1]
    )


def _decode_base64_alignments(encoded: str) -> list[bytes]:
    """Decode base64 at all four alignments, since the match may include an unrelated prefix."""
    if encoded.isalpha() and (encoded[1:].islower() or encoded.isupper()):
        return []
    normalized = encoded.translate(_TO_STANDARD_BASE64)
    alignments = (normalized[offset:] for offset in range(4))
    return [
        binascii.a2b_base64((part[:-1] if len(part) % 4 == 1 else part) + "==")
        for part in alignments
    ]
