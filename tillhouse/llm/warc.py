"""A content-addressed web archive.

A WARC record (ISO 28500) consists of a *head* (the WARC header plus any HTTP header), a *payload*
and two CRLFs. The archive stores every head byte for byte in one table, and deduplicated payloads,
keyed by SHA-256, in another. Joining the two reconstructs the original records.
"""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterator, Mapping
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import first_per_group
from tillhouse.parallel import parallel_map
from tillhouse.shipping import ship_library
from tillhouse.storage.locations import Location
from tillhouse.storage.scratch import materialize

_LINE_END = "\r\n"
_RECORD_END = b"\r\n\r\n"
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_CONTENT_LENGTH = re.compile(
    rb"^Content-Length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^Content-Type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_RECORDS_PER_BATCH = 256


class WarcArchive:
    """An archive's head and payload tables in one folder. Supports repeated appends, but not concurrent writers."""

    def __init__(self, folder: Location):
        self._spark = folder.spark
        self._heads = folder / "heads"
        self._payloads = folder / "payloads"

    def add_pages(
        self,
        pages: DataFrame,
        crawled_at: str = "1970-01-01T00:00:00Z",
        revisit_bytes: int = 100,
    ) -> None:
        """Write one record per row of `pages` (`page_id`, `url`, `html`), with the UTF-8 html as its payload.

        Among identical payloads of at least `revisit_bytes`, the smallest `page_id` gets a response
        record and the others get revisit records that refer to it. Rows that tie for the smallest id
        are all responses, and null ids sort last. Null html is treated as empty. The header field for
        a null id or url is omitted, and line breaks in a url are percent-encoded. Other columns are ignored.
        """
        payload = F.coalesce("html", F.lit("")).cast("binary")
        pages = pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            F.sha2(payload, 256).alias("payload_digest"),
        )
        captures = materialize(
            pages.withColumn("size", F.octet_length("payload")).drop("payload")
        )
        duplicates = captures.filter(F.col("size") >= revisit_bytes).groupBy(
            "payload_digest"
        )
        duplicates = duplicates.agg(
            F.min("page_id").alias("original"), F.count("*").alias("captures")
        ).filter("captures > 1")
        captures = lookup_join(captures, duplicates, "payload_digest", "left")
        captures = captures.withColumn(
            "elided", F.expr("original IS NOT NULL AND NOT page_id <=> original")
        )
        self._add(captures.withColumn("head", _build_page_head(crawled_at)), pages)

    def add_records(self, records: DataFrame) -> None:
        """Store records (`head`, `payload`) under their computed payload digest, ignoring the declared one.

        The exception is a revisit record with no payload, whose declared digest is used if it is a hex SHA-256.
        """
        head, payload = (F.coalesce(name, F.lit(b"")) for name in ("head", "payload"))
        declared_digest = F.regexp_extract(
            header_field("WARC-Payload-Digest"), "^sha256:([0-9a-f]{64})$", 1
        )
        is_revisit = (
            (header_field("WARC-Type") == "revisit")
            & (F.octet_length(payload) == 0)
            & (declared_digest != "")
        )
        records = records.select(
            head.alias("head"),
            payload.alias("payload"),
            F.when(is_revisit, declared_digest)
            .otherwise(F.sha2(payload, 256))
            .alias("payload_digest"),
            F.coalesce(is_revisit, F.lit(False)).alias("elided"),
        )
        self._add(records, records.filter("NOT elided"))

    def records(self) -> DataFrame:
        """Return each record's `head`, `payload_digest`, `payload_bytes`, `payload` and original bytes (`record`).

        A revisit resolves to the payload it refers to, or null if that was never archived. Otherwise,
        a missing payload fails the read, as does any payload that no longer matches its digest.
        """
        corrupt_error = F.raise_error(
            F.concat(F.lit("Damaged payload "), "payload_digest")
        )
        missing_error = F.raise_error(
            F.concat(F.lit("Missing payload "), "payload_digest")
        )
        digest_matches = F.sha2("payload", 256) == F.col("payload_digest")
        size = F.when(digest_matches, F.octet_length("payload").cast("long")).otherwise(
            corrupt_error
        )
        heads = self._spark.read.schema(
            "head binary, payload_digest string, elided boolean"
        ).parquet(self._heads.path)
        joined = heads.join(
            self.payloads().withColumn("size", size), "payload_digest", "left"
        )

        # Every payload-derived column depends on the validated size, so column pruning cannot drop the check.
        size = F.when(F.col("elided"), F.col("size")).otherwise(
            F.coalesce("size", missing_error)
        )
        payload = F.when(size.isNotNull(), F.col("payload"))
        body = F.when(F.col("elided"), F.lit(b"")).otherwise(payload)
        return joined.select(
            "head",
            "payload_digest",
            size.alias("payload_bytes"),
            payload.alias("payload"),
            F.concat("head", body, F.lit(_RECORD_END)).alias("record"),
        )

    def payloads(self) -> DataFrame:
        """Return each distinct `payload` with its `payload_digest`."""
        return self._spark.read.schema("payload_digest string, payload binary").parquet(
            self._payloads.path
        )

    def _add(self, heads: DataFrame, payloads: DataFrame) -> None:
        """Append new payloads before the heads, so that an interrupted run leaves no orphaned heads."""
        new_payloads = first_per_group(
            payloads.select("payload_digest", "payload"),
            ["payload_digest"],
            ["payload_digest"],
        )
        if self._payloads.exists():
            new_payloads = new_payloads.join(
                self.payloads(), "payload_digest", "left_anti"
            )
        new_payloads.write.parquet(
            self._payloads.path, mode="append", compression="zstd"
        )
        heads = heads.select("head", "payload_digest", "elided")
        heads.write.parquet(self._heads.path, mode="append", compression="zstd")


def header_field(name: str) -> Column:
    """Extract a field from the WARC header in `head`, or null if it is missing or empty."""
    header = F.substring_index(
        F.make_valid_utf8(F.col("head").cast("string")), _LINE_END * 2, 1
    )
    return F.nullif(
        F.regexp_extract(header, rf"(?i)\n{name}:[ \t]*([^\r\n]*)", 1), F.lit("")
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the `head` and `payload` of each record in the plain or gzipped WARC files at `path`.

    Each file is loaded by a single task, so its stored size must fit in executor memory. Malformed files raise an error.
    """

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("head", pa.binary()), ("payload", pa.binary())])
        for content in (
            content.as_py() for batch in batches for content in batch["content"]
        ):
            stream = io.BytesIO(content)
            records = _parse_records(
                gzip.open(stream) if content.startswith(b"\x1f\x8b") else stream
            )
            while chunk := list(islice(records, _RECORDS_PER_BATCH)):
                yield pa.record_batch(list(zip(*chunk)), schema=schema)

    ship_library(spark)
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("content")
        .mapInArrow(parse, "head binary, payload binary")
    )


def write_warc_files(
    records: DataFrame, folder: Location, records_per_file: int = 10_000
) -> None:
    """Write the `record` column as `.warc` files into a new folder."""
    without_last_byte = F.substring("record", 1, F.octet_length("record") - 1).cast(
        "string"
    )
    writer = records.select(without_last_byte).write.option(
        "maxRecordsPerFile", records_per_file
    )
    writer.text(folder.path, lineSep="\n")
    parallel_map(
        folder.spark,
        lambda name: (folder / name).rename(folder / name.replace(".txt", ".warc")),
        folder.names("part-*.txt"),
    )


def _parse_records(stream: BinaryIO) -> Iterator[tuple[bytes, bytes]]:
    while header := stream.readline():
        while not header.endswith(_RECORD_END) and (line := stream.readline()):
            header += line
        length_match = _CONTENT_LENGTH.search(header)
        if not header.startswith(b"WARC/") or not length_match:
            raise ValueError(f"Not a WARC header: {header[:200]!r}")
        block = stream.read(int(length_match[1]))
        if stream.read(len(_RECORD_END)) != _RECORD_END:
            raise ValueError(
                f"A WARC record does not end where its header says: {header[:200]!r}"
            )
        http_header, separator, _ = (
            block.partition(_RECORD_END)
            if _HTTP_CONTENT_TYPE.search(header)
            else (b"", b"", b"")
        )
        yield header + http_header + separator, block[len(http_header + separator) :]


def _build_page_head(crawled_at: str) -> Column:
    is_revisit = F.col("elided")
    http_fields = {
        "Content-Type": F.lit("text/html; charset=utf-8"),
        "Content-Length": F.col("size"),
    }
    http_header = _build_header("HTTP/1.1 200 OK", http_fields)
    url = F.replace(
        F.replace("url", F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": F.lit(crawled_at),
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original")),
        "Page-ID": F.col("page_id"),
        "Refers-To-Page-ID": F.when(is_revisit, F.col("original")),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": F.octet_length(http_header)
        + F.when(is_revisit, 0).otherwise(F.col("size")),
    }
    return F.concat(_build_header("WARC/1.1", warc_fields), http_header).cast("binary")


def _build_header(first_line: str, fields: Mapping[str, Column]) -> Column:
    """Build a header, including its terminating blank line. Null fields are omitted."""
    lines = [
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    ]
    return F.concat_ws(_LINE_END, F.lit(first_line), *lines, F.lit(_LINE_END))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID from the page id and payload digest, so that task retries write the same id."""
    name_hash = F.md5(
        F.concat_ws(":", F.col(page_id_col).cast("string"), "payload_digest")
    )
    return F.regexp_replace(
        name_hash, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
