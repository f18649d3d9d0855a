"""Tests for secret scanning. All credentials are fake and grant no access."""

import base64
import bz2
import gzip
import hashlib
import lzma
import re
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import collect_sorted_rows
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    create_documents_df,
    create_documents_from_texts,
    read_pandas_table,
)
from tillhouse.llm.decoding import DecodedLayer
from tillhouse.llm.queries import secret_findings
from tillhouse.llm.secrets import Finding, find_secrets, redact_secrets, scan_secrets

SECRET = "password: 'made-up-value-1"
ACCESS_KEY = "AKIA" + "MADEUP00" * 2


def encode_base64(data):
    return base64.b64encode(data).decode()


ENCODERS = {
    "url": lambda text: "".join(f"%{byte:02X}" for byte in text.encode()),
    "backslash": lambda text: "".join(f"\\u{ord(character):04x}" for character in text),
    "entity": lambda text: "".join(f"&#{ord(character)};" for character in text),
    "full width": lambda text: text.translate(
        {code: code + 0xFEE0 for code in range(0x21, 0x7F)}
    ),
    "base64": lambda text: encode_base64(text.encode()),
    "url-safe base64": lambda text: base64.urlsafe_b64encode(text.encode())
    .decode()
    .rstrip("="),
    "gzip": lambda text: encode_base64(gzip.compress(text.encode())),
    "zlib": lambda text: encode_base64(zlib.compress(text.encode())),
    "bzip2": lambda text: encode_base64(bz2.compress(text.encode())),
    "xz": lambda text: encode_base64(lzma.compress(text.encode())),
    "zstd": lambda text: encode_base64(zstandard.compress(text.encode())),
}


def find_plaintext_spans(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(
            [
                "token",
                "Api_Key",
                "toKen",
                "=",
                ": ",
                '"',
                "AKIA",
                "ABCDEF12",
                "0a" * 8,
                " ",
                "🛒",
            ]
        )
    )
)
def test_plaintext_findings_are_leftmost_matches_meeting_min_length(fragments):
    text = "".join(fragments)
    assert [
        finding[:3] for finding in scan_secrets(text) if not finding.codecs
    ] == find_plaintext_spans(text)


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(list(ENCODERS)), min_size=1, max_size=3))
def test_nested_encodings_are_decoded_and_mapped_to_source_offsets(encoder_names):
    encoded = SECRET
    for name in encoder_names:
        encoded = ENCODERS[name](encoded)
    assert ("assign", 6, 6 + len(encoded)) in [
        finding[:3] for finding in scan_secrets(f"🛒 see\n{encoded} and so on")
    ]


@pytest.mark.parametrize(
    "text, secret, codecs",
    [
        ("a%20b?token%3Dmade-up-value&c", "token%3Dmade-up-value", ("url",)),
        ("x sec\u200bret=made-up-value y", "sec\u200bret=made-up-value", ("unicode",)),
        ("x token%25253Dmade-up-value y", "token%25253Dmade-up-value", ("url",) * 3),
        (
            f"a.example/v/{encode_base64(ACCESS_KEY.encode())}",
            f"example/v/{encode_base64(ACCESS_KEY.encode())}",
            ("base64",),
        ),
        (
            encode_base64(SECRET.encode("utf-16")),
            encode_base64(SECRET.encode("utf-16")),
            ("base64", "unicode"),
        ),
    ],
)
def test_finding_span_covers_encoded_secret(text, secret, codecs):
    (finding,) = scan_secrets(text)
    assert (text[finding.start : finding.end], finding.codecs) == (secret, codecs)


def test_detects_secret_in_line_wrapped_base64():
    assert [
        finding.kind
        for finding in scan_secrets(
            base64.encodebytes(f"{'.' * 50}{SECRET}".encode()).decode()
        )
    ] == ["assign"]


def test_scan_terminates_when_layer_decodes_to_itself(monkeypatch):
    monkeypatch.setattr(
        DecodedLayer,
        "unwrapped",
        lambda layer, _: [DecodedLayer(layer.text, (*layer.codecs, "loop"))],
    )
    assert scan_secrets(ACCESS_KEY) == [Finding("access", 0, 20, ())]


def test_decompression_bomb_is_reported_as_oversized():
    bomb = encode_base64(gzip.compress(gzip.compress(b" " * 40_000_000)))
    assert scan_secrets(bomb) == [
        Finding("oversized", 0, len(bomb), ("base64", "gzip", "gzip"))
    ]


@settings(deadline=None)
@given(
    st.binary(max_size=60),
    st.sampled_from(
        [b"", b"\x1f\x8b\x08", b"x\x9c", b"BZh91AY&SY", b"\xfd7zXZ\0", b"(\xb5/\xfd"]
    ),
)
def test_scan_tolerates_malformed_encodings(noise, magic_bytes):
    text = f"{encode_base64(magic_bytes + noise)} %zz%0 \\ud800 &#999999; \0\n\u200b\n{noise.decode('latin-1')}"
    assert all(
        0 <= finding.start < finding.end <= len(text) for finding in scan_secrets(text)
    )


def test_redaction_merges_overlapping_secrets_and_preserves_other_text(spark):
    texts = [
        f'{ACCESS_KEY} é token = "{"0a" * 20}" {ENCODERS["gzip"](SECRET)}',
        f"{LONG_TEXT} {ACCESS_KEY}.",
    ]
    actual = collect_sorted_rows(
        redact_secrets(create_documents_from_texts(spark, texts), "#")
    )
    assert actual == [(0, '# é #" #'), (1, f"{LONG_TEXT} #.")]


def test_scan_tolerates_invalid_utf8(spark):
    malformed_df = spark.range(1).selectExpr(
        "id AS doc_id", f"concat(string(x'ff20'), '{ACCESS_KEY}') AS text"
    )
    assert collect_sorted_rows(redact_secrets(malformed_df, "#")) == [
        (0, "\N{REPLACEMENT CHARACTER} #")
    ]


def test_edge_case_rows_have_no_findings(spark):
    documents_df = create_documents_df(spark, EDGE_CASE_ROWS, "secrets")
    assert collect_sorted_rows(find_secrets(documents_df), "secrets") == [([],)] * len(
        EDGE_CASE_ROWS
    )
    assert collect_sorted_rows(redact_secrets(documents_df)) == collect_sorted_rows(
        documents_df
    )
    assert find_secrets(create_documents_df(spark, [])).collect() == []


def test_job_counts_and_hashes_only_plaintext_findings(spark, small_export, tmp_path):
    texts = [
        f"{ENCODERS['base64'](SECRET)} {ACCESS_KEY}",
        None,
        *read_pandas_table(small_export, "documents").text,
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    actual = collect_sorted_rows(secret_findings(spark, str(tmp_path)))
    for text, (_, *counts, digest, _) in zip(texts, actual, strict=True):
        spans = find_plaintext_spans(text or "")
        assert counts == [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        assert (
            digest
            == hashlib.sha256(
                ",".join(":".join(map(str, span)) for span in spans).encode()
            ).hexdigest()
        )
    assert actual[0][-1] == "assign:0:36,access:37:57"
