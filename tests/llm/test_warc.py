"""Tests for the content-addressed WARC archive. Pages, records and corrupt data are synthetic."""

import gzip
import hashlib
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.compare import collect_sorted_rows, collect_sorted_values
from tests.llm.corpus import LONG_TEXT, read_pandas_table
from tillhouse.llm.queries import archived_pages
from tillhouse.llm.warc import (
    WarcArchive,
    header_field,
    read_warc_files,
    write_warc_files,
)

SHARED, SMALL = "é" * 50, "é" * 49 + "x"
PAGES = [
    (9, "http://a.example/9", SHARED),
    (3, "http://a.example/3\r\nWARC-Type: revisit", SHARED),
    (None, None, SHARED),
    (4, "http://a.example/4", SMALL),
    (5, "http://a.example/5", SMALL),
    (6, "http://a.example/6", None),
    (7, "http://a.example/7", ""),
    (8, "http://a.example/8", LONG_TEXT + "\r\n\r\nWARC/1.1\r\n"),
    (8, "http://a.example/8", LONG_TEXT + "\r\n\r\nWARC/1.1\r\n"),
]


def digest(html):
    return hashlib.sha256((html or "").encode()).hexdigest()


def write_pages(folder, pages):
    schema = pa.schema(
        {
            "page_id": "int64",
            "url": "string",
            "html": "string",
            "payload": "int64",
            "size": "string",
        }
    )
    rows = [dict(zip(schema.names, page)) for page in pages]
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / "pages.parquet")
    return str(folder)


def build_external_warc_record(record_type, content_type, block):
    header = (
        f"WARC/1.0\r\nwarc-type:  {record_type}\r\ncontent-type: {content_type}\r\n"
    )
    header += f"WARC-Payload-Digest: sha256:{'0' * 64}\r\n"
    return (
        f"{header}X-Note: caf\xe9\r\ncontent-length: {len(block)}\r\n\r\n".encode(
            "latin-1"
        )
        + block
        + b"\r\n\r\n"
    )


def test_duplicate_payloads_of_at_least_100_bytes_become_revisits_of_lowest_page_id(
    spark, tmp_path, folder
):
    result_df = archived_pages(
        spark, write_pages(tmp_path, PAGES), (folder / "archive").path
    )
    long_page_values = len(PAGES[-1][2]), digest(PAGES[-1][2]), "response", None
    assert collect_sorted_rows(result_df) == [
        (None, 100, digest(SHARED), "revisit", 3),
        (3, 100, digest(SHARED), "response", None),
        (4, 99, digest(SMALL), "response", None),
        (5, 99, digest(SMALL), "response", None),
        (6, 0, digest(""), "response", None),
        (7, 0, digest(""), "response", None),
        (8, *long_page_values),
        (8, *long_page_values),
        (9, 100, digest(SHARED), "revisit", 3),
    ]
    archive = WarcArchive(folder / "archive")
    assert archive.payloads().count() == 4
    record_id_by_page = dict(
        collect_sorted_rows(
            archive.records(), header_field("Page-ID"), header_field("WARC-Record-ID")
        )
    )
    assert set(
        collect_sorted_values(archive.records(), header_field("WARC-Refers-To"))
    ) == {None, record_id_by_page["3"]}


def test_archive_round_trips_through_warc_files(spark, tmp_path, folder):
    archived_pages(spark, write_pages(tmp_path, PAGES), (folder / "first").path)
    source_archive = WarcArchive(folder / "first")
    target_archive = WarcArchive(folder / "second")
    write_warc_files(source_archive.records(), folder / "files", records_per_file=2)
    target_archive.add_records(
        read_warc_files(spark, (folder / "files" / "*.warc").path)
    )
    assert collect_sorted_rows(target_archive.records()) == collect_sorted_rows(
        source_archive.records()
    )


def test_external_records_round_trip_exactly_with_deduplicated_payloads(
    spark, tmp_path, folder
):
    payload = bytes(range(256)) + b"\r\n\r\n"
    records = [
        build_external_warc_record("resource", "image/png", payload),
        build_external_warc_record(
            "response", "application/http", b"HTTP/1.0 200 OK\r\n\r\n" + payload
        ),
        build_external_warc_record("request", "application/http", b"GET / HTTP/1.0"),
    ]
    (tmp_path / "a.warc").write_bytes(records[0])
    (tmp_path / "b.warc.gz").write_bytes(b"".join(map(gzip.compress, records[1:])))
    archive = WarcArchive(folder / "archive")
    for name in ("a.warc", "b.warc.gz"):
        archive.add_records(read_warc_files(spark, str(tmp_path / name)))
    assert collect_sorted_values(archive.records(), "record") == sorted(records)
    assert collect_sorted_values(archive.payloads(), "payload") == [b"", payload]

    write_warc_files(archive.records().orderBy("record").coalesce(1), folder / "files")
    assert b"".join(
        path.read_bytes() for path in (tmp_path / "files").glob("*.warc")
    ) == b"".join(sorted(records))


@pytest.mark.parametrize(
    "stored_as, message", [(digest(SHARED), "Damaged"), (digest("other"), "Missing")]
)
def test_corrupt_or_missing_payload_raises(spark, tmp_path, folder, stored_as, message):
    archived_pages(spark, write_pages(tmp_path, PAGES[:1]), (folder / "sound").path)
    for table in ("heads", "payloads"):
        (row,) = pq.read_table(tmp_path / "sound" / table).to_pylist()
        Path(tmp_path / "changed" / table).mkdir(parents=True)
        row = (
            {"payload_digest": stored_as, "payload": b"other"}
            if table == "payloads"
            else row
        )
        pq.write_table(
            pa.Table.from_pylist([row]), tmp_path / "changed" / table / "part.parquet"
        )
    with pytest.raises(Exception, match=f"{message} payload"):
        WarcArchive(folder / "changed").records().select("record").collect()


def test_truncated_file_raises(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        build_external_warc_record("resource", "text/plain", b"some content")[:-6]
    )
    with pytest.raises(Exception, match="does not end where"):
        read_warc_files(spark, str(tmp_path / "cut.warc")).collect()


def test_empty_input_produces_no_records(spark, tmp_path):
    assert archived_pages(spark, write_pages(tmp_path, [])).count() == 0


def test_archived_payloads_match_source_pages(spark, small_export):
    pages_pdf = read_pandas_table(small_export, "pages")
    expected = sorted(
        (page.page_id, len(page.html.encode()), digest(page.html))
        for page in pages_pdf.itertuples()
    )
    assert (
        collect_sorted_rows(
            archived_pages(spark, str(small_export)),
            "page_id",
            "payload_bytes",
            "payload_digest",
        )
        == expected
    )
